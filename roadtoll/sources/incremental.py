"""Append-only Parquet tables with batch writes that are safe to interrupt at any point.

They are ordinary tables partitioned by batch number, which any Parquet reader can open. A row is
updated by appending its new version, and ``get_latest_per_key`` returns the current versions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadtoll import filesystem
from roadtoll.operators.small_tables import create_literal_df

BATCH_COLUMN = "batch"


class BatchTable:
    """An append-only table with one ``batch=<number>`` partition per batch.

    Batches must be appended in ascending order. A batch is committed once its marker file exists,
    and is never rewritten after that.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self.columns = schema.names
        self._schema = StructType(
            [*schema.toNullable(), StructField(BATCH_COLUMN, LongType())]
        )

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch number (below ``before``, if given), or None."""
        batch_ids = map(
            int, filesystem.list_child_names(self._spark, f"{self._path}/_finished")
        )
        return max((n for n in batch_ids if before is None or n < before), default=None)

    def append(self, df: DataFrame, batch_id: int) -> None:
        marker = f"{self._path}/_finished/{batch_id}"
        if not filesystem.exists(self._spark, marker):
            df.select(*self.columns).write.parquet(
                f"{self._path}/{BATCH_COLUMN}={batch_id}", "overwrite"
            )
            filesystem.touch(self._spark, marker)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches (below ``before``, if given), including ``BATCH_COLUMN``."""
        last_batch_id = self.last_batch(before)
        if last_batch_id is None:
            return create_literal_df(self._spark, [], self._schema.toDDL())
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._path)
            .filter(F.col(BATCH_COLUMN) <= last_batch_id)
        )

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for tables where each batch is a full snapshot."""
        return (
            self.read(before)
            .filter(F.col(BATCH_COLUMN) == self.last_batch(before))
            .drop(BATCH_COLUMN)
        )


def get_latest_per_key(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_columns``. Nulls sort lowest."""
    latest = F.max_by(F.struct(*df.columns), F.struct(*version_columns)).alias("newest")
    return df.groupBy(key).agg(latest).select("newest.*")


def filter_to_key_range(stored: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter ``stored`` to the batch's min/max key range, enabling Parquet predicate pushdown."""
    return stored.filter(
        F.col(key).between(*batch_df.agg(F.min(key), F.max(key)).first())
    )
