"""Helpers for running vectorised code on bounded chunks of Spark rows and attaching the results."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtoll.llm.arrays import bounded_slices
from roadtoll.llm.texts import Texts
from roadtoll.session import default_settings
from roadtoll.workspace import stage

# A task's working memory is a small multiple of this, or of its longest text if that is longer.
CHUNK_BYTES = 512 * 1024
CHUNK_ROWS = 1024

# Spark's default batch size suits short rows. With texts, every worker would hold hundreds of MB.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Set these when building a session so that operators do not have to set them temporarily.
CORPUS_CONF = ARROW_BATCH_CONF | SHUFFLE_CLEANUP_CONF

Fields = Mapping[str, Iterable]

# Each session has its own Python workers, so reuse one batch-limited session per caller session.
_batch_limited_sessions: WeakKeyDictionary[SparkSession, SparkSession] = (
    WeakKeyDictionary()
)


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int % 10**12}"


def with_batch_limit(df: DataFrame) -> DataFrame:
    """Return ``df`` in a session with an Arrow batch size limit, for lazily evaluated results.

    The caller's session config is never modified. If it sets no limit, a separate session copies
    its config, adds ``ARROW_BATCH_CONF``, and runs any query built on the returned DataFrame.
    """
    spark = df.sparkSession
    session_conf = df.sparkSession.conf.getAll
    if ARROW_BATCH_CONF.keys() <= session_conf.keys():
        return df
    if spark not in _batch_limited_sessions:
        _batch_limited_sessions[spark] = spark.newSession()
    limited_session = _batch_limited_sessions[spark]
    target_conf = ARROW_BATCH_CONF | session_conf
    view = temp_column_name("texts")
    current_conf = limited_session.conf.getAll
    for name in current_conf.keys() - target_conf.keys():
        limited_session.conf.unset(name)
    for name, value in target_conf.items() - current_conf.items():
        limited_session.conf.set(name, value)
    # Add a dummy column, because dropping a view of ``df`` itself would also uncache ``df``.
    df.withColumn(view, F.lit(0)).createGlobalTempView(view)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        return limited_session.table(f"{database}.{view}").drop(view)
    finally:
        spark.catalog.dropGlobalTempView(view)


def stage_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Stage a DataFrame and have Spark delete its upstream shuffle files immediately."""
    with default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return stage(df)


def text_bytes(text: Column | str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("binary"), F.lit(b""))


def text_digest(text: Column | str) -> Column:
    """Return a 16-byte hash of a text, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(text_bytes(text), 256), 1, 32))


def row_digest(id_col: str, text_col: str) -> Column:
    """Return a 16-byte hash of each row's id and text."""
    return text_digest(
        F.concat(text_digest(text_col), text_bytes(F.col(id_col).cast("string")))
    )


def iter_text_chunks(column: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """Yield a (row slice, texts) pair for each chunk of a ``text_bytes`` column."""
    for row_slice in bounded_slices(
        pc.binary_length(column).to_numpy(), CHUNK_BYTES, CHUNK_ROWS
    ):
        yield row_slice, Texts(column[row_slice].to_pylist())


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield large rows as dicts, copying only about ``CHUNK_BYTES`` into Python at a time."""
    for batch in batches:
        rows_per_chunk = 1 + CHUNK_BYTES * len(batch) // (1 + batch.nbytes)
        for start in range(0, len(batch), rows_per_chunk):
            yield from batch.slice(start, rows_per_chunk).to_pylist()


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts_to_struct(
    func: Callable[[Texts], Fields], text: Column | str, ddl: str
) -> Column:
    """Build a struct column with schema ``ddl``. ``func`` returns one value per field per text."""
    schema = ddl_to_arrow_schema(ddl)

    def apply(column: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(func(texts), schema)
            for _, texts in iter_text_chunks(column)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each filter on its result.
    return F.arrow_udf(apply, StructType.fromDDL(ddl)).asNondeterministic()(
        text_bytes(text)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_col = temp_column_name("result")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct into leading columns, skipping fields shadowed by a top-level column."""
    other_cols = [name for name in df.columns if name != struct_col]
    fields = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in other_cols
    ]
    return df.select(
        *(F.col(struct_col)[name].alias(name) for name in fields), *other_cols
    )


def map_text_partitions(
    docs: DataFrame,
    text_col: str,
    func: Callable[[Iterator[Texts]], Iterator[Fields]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's text chunks. It may produce any number of rows."""
    schema = ddl_to_arrow_schema(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            texts for batch in batches for _, texts in iter_text_chunks(batch.column(0))
        )
        return (pa.record_batch(fields, schema) for fields in func(chunks))

    return docs.select(text_bytes(text_col).alias("text")).mapInArrow(apply, ddl)


def map_sorted_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterator[Fields]],
    ddl: str,
) -> DataFrame:
    """Repartition by an integer key and apply ``func`` to sorted batches of complete groups.

    Unlike ``applyInArrow``, this handles thousands of small groups in one call. The caller must
    ensure that group sizes are bounded.
    """
    schema = ddl_to_arrow_schema(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            yield from (pa.record_batch(fields, schema) for fields in func(batch))

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, ddl)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Buffer the last group of each sorted batch, since it may continue in the next batch."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch.slice(0, last_group_start)
        buffered = [batch.slice(last_group_start)]
    yield from buffered
