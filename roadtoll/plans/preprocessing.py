"""Jobs that clean the crash tables and impute missing values."""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.concurrency import run_concurrently
from roadtoll.operators.filtering import all_not_null
from roadtoll.operators.imputation import impute_from_group
from roadtoll.operators.small_tables import create_literal_df
from roadtoll.records import accidents, holidays, persons, vehicles
from roadtoll.records.cleaning import Cleaning
from roadtoll.sources.csv_files import read_csv_lossless, write_csv
from roadtoll.sources.tables import load_table, load_tables
from roadtoll.workspace import resolve_output_folder

# Maps each task name to its cleaning function and raw input tables.
CLEANING_TASKS = {
    "vehicle": (vehicles.clean, ("vehicle",)),
    "person": (persons.clean, ("person", "vehicle")),
    "accident": (accidents.clean, ("accident", "holiday")),
}


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the holiday table to one row per city and date, skipping unparseable dates.

    A national holiday applies to every city. Dates are parsed as ``d/M/yyyy``.
    """
    return holidays.build_holiday_calendar(load_table(spark, data_dir, "holiday"))


def clean_vehicles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Standardise body styles and infer missing vehicle types.

    Writes ``vehicle`` and ``vehicle_complete`` as CSV.
    """
    return _clean_and_publish(spark, data_dir, output_dir, "vehicle", cleaning)


def clean_persons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    invert_protection: bool = False,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Replace placeholders with null, and derive or impute the enclosure and protection flags.

    Writes ``person`` and ``person_complete`` as CSV. ``invert_protection`` imputes protection
    with the observed proportions inverted, as a worst case.
    """
    return _clean_and_publish(
        spark,
        data_dir,
        output_dir,
        "person",
        cleaning,
        invert_protection=invert_protection,
    )


def clean_accidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str = codes.HOME_CITY,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Correct weekday numbers, and flag public holidays and intersections.

    Writes ``accident`` and ``accident_complete`` as CSV.
    """
    return _clean_and_publish(
        spark, data_dir, output_dir, "accident", cleaning, city=city
    )


def preprocess_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tasks: Sequence[str] = tuple(CLEANING_TASKS),
    cleaning: Cleaning = Cleaning(),
    compression: str | None = "gzip",
) -> DataFrame:
    """Clean all three tables, write each in full and as complete cases, and return row counts.

    Downstream analyses can read the output folder via ``Cleaning(saved_dir=...)``.
    An unknown name in ``tasks`` raises ``ValueError`` before anything is written.

    Uncompressed CSV is many times the size of the Parquet input, so the default is ``.csv.gz``.
    Set ``compression`` to None for uncompressed files.
    """
    unknown = sorted(set(tasks) - set(CLEANING_TASKS))
    if unknown:
        raise ValueError(
            f"Unknown tasks {unknown}. Choose from {list(CLEANING_TASKS)}."
        )
    folder = resolve_output_folder(spark, output_dir)

    def run_task(task: str) -> list[tuple]:
        schema = _clean_and_publish(
            spark, data_dir, folder, task, cleaning, compression
        ).schema
        names = (task, f"{task}_complete")
        tables = [
            read_csv_lossless(spark, f"{folder}/{name}", schema) for name in names
        ]
        *output_counts, input_count = run_concurrently(
            spark,
            (table.count for table in [*tables, *cleaning.raw(spark, data_dir, task)]),
        )
        return [
            (name, input_count, count, len(schema))
            for name, count in zip(names, output_counts, strict=True)
        ]

    summaries = run_concurrently(
        spark, (partial(run_task, task) for task in dict.fromkeys(tasks))
    )
    return create_literal_df(
        spark,
        chain.from_iterable(summaries),
        "output_name string, input_rows bigint, written_rows bigint, column_count int",
    )


def classify_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's vehicle type, and enclosure and protection flags (0, 1 or 2 if unknown).

    Enclosure is derived from the vehicle type, falling back to the road user type. Nothing is
    imputed.
    """
    classified = persons.classify(*load_tables(spark, data_dir, "person", "vehicle"))
    return classified.select(
        "accident_no", "person_id", "vehicle_id", "vehicle_type", *persons.FLAGS
    )


def protection_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed proportions used for imputation, and the number of people affected."""
    counts = (
        classify_persons(spark, data_dir)
        .groupBy("in_metal_box")
        .agg(
            F.count("*").alias("persons"),
            F.count_if(F.col("unprotected") == 0).alias("protected_persons"),
            F.count_if(F.col("unprotected") == 1).alias("unprotected_persons"),
            F.count_if(F.col("unprotected") == codes.UNKNOWN).alias("unknown_persons"),
        )
    )
    is_known = F.col("in_metal_box") != codes.UNKNOWN
    known_enclosure_count = F.sum("persons").over(Window.partitionBy(is_known))
    known_protection_count = F.col("persons") - F.col("unknown_persons")
    return counts.select(
        "in_metal_box",
        "persons",
        F.when(is_known, F.col("persons") / known_enclosure_count).alias(
            "enclosure_share"
        ),
        "protected_persons",
        "unprotected_persons",
        "unknown_persons",
        F.try_divide("unprotected_persons", known_protection_count).alias(
            "unprotected_share"
        ),
    )


def impute_by_group(
    spark: SparkSession, data_dir: str, seed: int = persons.IMPUTATION_SEED
) -> DataFrame:
    """Impute missing age groups by sampling from those observed for the same road user type."""
    age_groups = load_table(spark, data_dir, "person").select(
        "accident_no",
        "person_id",
        "road_user_type",
        persons.text_cleaning_expressions()["age_group"].alias("known_age_group"),
    )
    imputed = impute_from_group(
        age_groups, "known_age_group", "road_user_type", "filled_age_group", seed
    )
    return imputed.withColumn(
        "was_imputed", F.isnull("known_age_group") & F.isnotnull("filled_age_group")
    )


def _clean_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    task: str,
    cleaning: Cleaning,
    compression: str | None = None,
    **options,
) -> DataFrame:
    clean_fn, input_tables = CLEANING_TASKS[task]
    if task == "person":
        options["placeholders"] = cleaning.placeholders
    cleaned = clean_fn(*cleaning.raw(spark, data_dir, *input_tables), **options)
    complete = cleaned.filter(all_not_null(cleaning.required_columns(task)))
    folder = resolve_output_folder(spark, output_dir)
    run_concurrently(
        spark,
        [
            partial(write_csv, cleaned, f"{folder}/{task}", compression=compression),
            partial(
                write_csv,
                complete,
                f"{folder}/{task}_complete",
                compression=compression,
            ),
        ],
    )
    return cleaned
