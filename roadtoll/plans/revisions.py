"""Job that upserts corrections and late-arriving records into the stored accident table."""

from pyspark.sql import DataFrame, SparkSession

from roadtoll.records.revisions import (
    get_latest_records,
    get_effective_revisions,
    open_accident_store,
)
from roadtoll.sources.tables import load_tables
from roadtoll.workspace import resolve_output_folder


def upsert_accident_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revisions into the ``current_accidents`` table and return its latest records.

    The first run initialises the table from ``accident``. Each run appends only changed records.
    The upsert is idempotent and independent of arrival order and batching: the latest revision wins.
    """
    accident, revisions = load_tables(spark, data_dir, "accident", "accident_revision")
    table = open_accident_store(
        accident, f"{resolve_output_folder(spark, output_dir)}/current_accidents"
    )
    changes = get_effective_revisions(revisions, table)
    if not changes.isEmpty():
        table.append(changes, table.last_batch() + 1)
    return get_latest_records(table).drop("revised_at")
