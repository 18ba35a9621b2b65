"""Jobs that validate source CSV extracts and ingest them into typed tables."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadtoll import codes
from roadtoll.concurrency import run_concurrently
from roadtoll.operators.filtering import all_not_null
from roadtoll.plans.preprocessing import clean_persons
from roadtoll.records.cleaning import Cleaning
from roadtoll.sources import extracts
from roadtoll.sources.tables import load_extract_lines
from roadtoll.sources.text_fields import NULL_TOKENS
from roadtoll.workspace import resolve_output_folder

# The default null tokens and placeholders treat the pedestrian seat code as a missing value.
KEEP_PEDESTRIANS_CONFIG = Cleaning(
    required_person_columns=("sex", "age_group", "road_user_type", "inj_level"),
    null_tokens=[token for token in NULL_TOKENS if token != codes.PEDESTRIAN_SEAT],
    placeholders=[
        token for token in codes.PERSON_PLACEHOLDERS if token != codes.PEDESTRIAN_SEAT
    ],
)


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and count its blank, valid and malformed lines before ingestion.

    A valid line has exactly one well-formed field per schema column. Values are not validated.
    """
    return extracts.validate_files(load_extract_lines(spark, data_dir))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each source column and count the values of each type.

    A single ``1996.0`` or ``#VALUE!`` widens the type of a whole column, so ingestion uses the
    declared schema instead.
    """
    return extracts.infer_column_types(load_extract_lines(spark, data_dir))


def ingest_accident_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_tokens: Collection[str] = NULL_TOKENS,
) -> DataFrame:
    """Load the accident extracts into ``accident.parquet`` and quarantine malformed lines."""
    return _ingest(spark, data_dir, output_dir, "accident", null_tokens)


def ingest_person_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_tokens: Collection[str] = NULL_TOKENS,
) -> DataFrame:
    """Load the person extracts into ``person.parquet`` and quarantine malformed lines."""
    return _ingest(spark, data_dir, output_dir, "person", null_tokens)


def ingest_vehicle_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_tokens: Collection[str] = NULL_TOKENS,
) -> DataFrame:
    """Load the vehicle extracts into ``vehicle.parquet`` and quarantine malformed lines."""
    return _ingest(spark, data_dir, output_dir, "vehicle", null_tokens)


def clean_delivered_persons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaning: Cleaning = KEEP_PEDESTRIANS_CONFIG,
) -> DataFrame:
    """Ingest and clean the person extracts, and return rows with no nulls in required columns.

    Pedestrians have no seat or vehicle, so the standard complete-case filter drops them. By default
    this job keeps their seat code and requires only sex, age, road user type and injury level.
    Writes the person and vehicle ingestion outputs, plus ``person`` and ``person_complete`` as CSV.
    """
    folder = resolve_output_folder(spark, output_dir)
    ingest = partial(_ingest, spark, data_dir, folder, null_tokens=cleaning.null_tokens)
    run_concurrently(spark, [partial(ingest, "person"), partial(ingest, "vehicle")])
    cleaned = clean_persons(spark, folder, folder, cleaning=cleaning)
    return cleaned.filter(all_not_null(cleaning.required_person_columns))


def ingest_lines(
    lines: DataFrame,
    dataset: str,
    folder: str,
    null_tokens: Collection[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Write each non-empty data line to ``<dataset>.parquet`` or ``quarantine/<dataset>``.

    Returns the written table, with the ``passthrough_columns`` of ``lines`` first.
    """
    spark = lines.sparkSession
    path = f"{folder}/{dataset}.parquet"
    parsed = extracts.parse_valid_lines(
        lines, dataset, null_tokens, passthrough_columns
    )
    malformed = extracts.get_malformed_lines(lines, dataset)
    run_concurrently(
        spark,
        [
            lambda: parsed.write.parquet(path, mode="overwrite"),
            lambda: malformed.write.parquet(
                f"{folder}/quarantine/{dataset}", mode="overwrite"
            ),
        ],
    )
    return spark.read.schema(parsed.schema).parquet(path)


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    dataset: str,
    null_tokens: Collection[str],
) -> DataFrame:
    lines = load_extract_lines(spark, data_dir)
    return ingest_lines(
        lines, dataset, resolve_output_folder(spark, output_dir), null_tokens
    )
