"""Run streaming queries over all available data with exactly-once semantics."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from roadtoll.session import default_settings
from roadtoll.sources.incremental import BATCH_COLUMN, BatchTable, filter_to_key_range
from roadtoll.workspace import checkpoint

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch of the available data, then stop.

    Progress is checkpointed under ``path``. After a failure, the uncommitted batch is replayed with
    the same ID and rows, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{path}/checkpoint"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_deduplicated(stream: DataFrame, key: str, path: str) -> DataFrame:
    """Append the stream to ``<path>/table``, deduplicated by ``key``, and return the full table.

    Rows with the same key must be identical. Deduplication uses an anti-join against the table
    rather than streaming state: duplicates can arrive arbitrarily late, so state would grow without
    bound, and a stateful operator would also shuffle all duplicates of a row to one task.
    """
    table = BatchTable(stream.sparkSession, f"{path}/table", stream.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.distinct()
        if table.last_batch(before=batch_id) is not None:
            batch_df = checkpoint(batch_df)
            batch_df = batch_df.join(
                filter_to_key_range(table.read(before=batch_id), batch_df, key),
                key,
                "left_anti",
            )
        table.append(batch_df, batch_id)

    run_available_now(stream, append_batch, path)
    return table.read().drop(BATCH_COLUMN)


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use the RocksDB state store within this context, unless the session configures another."""
    return default_settings(spark, _ROCKSDB_STATE_CONFIG)
