"""Streaming aggregations. None uses a watermark, so late records are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtoll.functions import crash
from roadtoll.functions.numeric import sum_or_zero
from roadtoll.records.accidents import count_by_hour_of_week, with_weighted_deaths
from roadtoll.records.revisions import (
    INITIAL_BATCH,
    get_effective_revisions,
    open_accident_store,
    get_superseded_records,
)
from roadtoll.sources.incremental import (
    BATCH_COLUMN,
    BatchTable,
    filter_to_key_range,
    get_latest_per_key,
)
from roadtoll.sources.tables import load_table, stream_table
from roadtoll.streaming.runner import run_available_now, use_rocksdb_state_store
from roadtoll.workspace import resolve_output_folder, checkpoint

_GRID_SCHEMA = (
    "hour int, day_of_week int, accidents bigint, fatal_accidents bigint, deaths bigint,"
    " weighted_deaths double"
)
_PERSON_COUNT_SCHEMA = (
    "accident_no string, severity int, persons bigint, deaths bigint, known_persons bigint,"
    " unprotected_ratio double"
)
_TOLL_INPUT_COLUMNS = (
    "accident_no",
    "accident_date",
    "no_persons_killed",
    "no_persons_inj_2",
)
_TOLL_MEASURES = ("accidents", "lethal_accidents", "deaths", "serious_injuries")


def stream_death_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate crashes, deaths and weighted deaths by hour of the week.

    Every new crash changes the weights of other hours, so each micro-batch writes a full snapshot
    of the grid under ``live_death_grid``.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/live_death_grid"
    grid_table = BatchTable(spark, f"{path}/table", StructType.fromDDL(_GRID_SCHEMA))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpointing forces the batch to run and commit the streaming state, even if its grid
        # has already been written.
        grid_table.append(with_weighted_deaths(checkpoint(batch_df)), batch_id)

    counts = count_by_hour_of_week(
        stream_table(spark, data_dir, "accident", files_per_batch)
    )
    run_available_now(counts, write_batch, path, mode="complete")
    return grid_table.read_latest()


def stream_unprotected_ratio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate the person count, deaths and unprotected ratio of each crash.

    Under ``live_head_counts``, each micro-batch appends its updated crashes to ``changes``. Once
    the stream has caught up, ``table`` is overwritten with the latest row for each crash.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/live_head_counts"
    schema = StructType.fromDDL(_PERSON_COUNT_SCHEMA)
    changelog = BatchTable(spark, f"{path}/changes", schema)
    accident = load_table(spark, data_dir, "accident").select("accident_no", "severity")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        severities = filter_to_key_range(accident, batch_df, "accident_no")
        changelog.append(batch_df.join(severities, "accident_no"), batch_id)

    person_counts = (
        stream_table(spark, data_dir, "person", files_per_batch)
        .withColumn("unprotected", crash.unprotected_flag())
        .groupBy("accident_no")
        .agg(
            F.count("*").alias("persons"),
            F.sum(crash.died()).alias("deaths"),
            F.count("unprotected").alias("known_persons"),
            F.avg("unprotected").alias("unprotected_ratio"),
        )
    )
    with use_rocksdb_state_store(spark):
        run_available_now(person_counts, write_batch, path, mode="update")
    latest = get_latest_per_key(changelog.read(), "accident_no", [BATCH_COLUMN]).drop(
        BATCH_COLUMN
    )
    latest.write.parquet(f"{path}/table", mode="overwrite")
    return spark.read.schema(schema).parquet(f"{path}/table")


def stream_revised_toll(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the monthly road toll as revisions insert or update crashes, including their dates.

    Each micro-batch subtracts the superseded records from the totals and adds their replacements,
    so the full table is aggregated only once. Records and totals are stored under ``live_toll``.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/live_toll"
    accident = load_table(spark, data_dir, "accident").select(*_TOLL_INPUT_COLUMNS)
    records = open_accident_store(accident, f"{path}/records")
    initial_toll = _sum_toll_deltas(
        _build_toll_deltas(records.read(before=INITIAL_BATCH + 1), sign=1)
    )
    toll_table = BatchTable(spark, f"{path}/table", initial_toll.schema)
    toll_table.append(initial_toll, INITIAL_BATCH)

    def apply_revisions(batch_df: DataFrame, batch_id: int) -> None:
        revisions = get_effective_revisions(batch_df, records, before=batch_id)
        toll_with_deltas = (
            toll_table.read_latest(before=batch_id)
            .unionByName(_build_toll_deltas(revisions, sign=1))
            .unionByName(
                _build_toll_deltas(
                    get_superseded_records(revisions, records, batch_id), sign=-1
                )
            )
        )
        records.append(revisions, batch_id)
        toll_table.append(_sum_toll_deltas(toll_with_deltas), batch_id)

    run_available_now(
        stream_table(spark, data_dir, "accident_revision", files_per_batch),
        apply_revisions,
        path,
    )
    return toll_table.read_latest()


def _build_toll_deltas(records: DataFrame, sign: int) -> DataFrame:
    """Return each dated crash's contribution to its monthly totals, negated if ``sign`` is -1."""
    measures = (
        F.lit(1),
        crash.is_lethal(),
        F.col("no_persons_killed"),
        F.col("no_persons_inj_2"),
    )
    return records.filter(F.isnotnull("accident_date")).select(
        F.trunc("accident_date", "month").alias("month_start"),
        *(
            (sign * measure.cast("bigint")).alias(name)
            for name, measure in zip(_TOLL_MEASURES, measures, strict=True)
        ),
    )


def _sum_toll_deltas(deltas: DataFrame) -> DataFrame:
    totals = (sum_or_zero(name).alias(name) for name in _TOLL_MEASURES)
    return deltas.groupBy("month_start").agg(*totals).filter(F.col("accidents") > 0)
