"""Read and write CSV files with a header row."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from roadtoll.functions.csv_text import has_unclosed_quote
from roadtoll.sources.text_fields import (
    NULL_TOKENS,
    infer_types,
    cast_fields,
    replace_null_tokens,
)

# Use RFC 4180 quoting and preserve whitespace. Spark defaults to backslash escapes and trims on write.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The reader only distinguishes an empty string ("") from null if ``nullValue`` is non-empty.
_NULL_SENTINEL = "\0null\0"

# Repetitive codes and descriptions compress well even at the fastest level.
_FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write CSV files with headers, overwriting the whole directory at ``path``.

    ``compression`` is a Spark codec name such as ``gzip``. Readers infer it from the file extension.
    """
    writer = df.write.options(**_DIALECT, **_FAST_GZIP, partitionOverwriteMode="static")
    writer.partitionBy(*partition_by).csv(path, "overwrite", compression, lineSep="\n")


def read_csv_lossless(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output losslessly, preserving empty strings and embedded newlines."""
    return spark.read.options(
        **_DIALECT, lineSep="\n", multiLine=True, nullValue=_NULL_SENTINEL
    ).csv(path, schema=schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: Collection[str] = NULL_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files produced by other tools.

    Fields map to the schema by position, and values that cannot be cast become null. Without a
    schema, column names come from the header and types are inferred from all rows.

    Quoted newlines require ``multi_line``, which reads each file in a single task. Otherwise an
    unclosed quote raises ``ValueError``. Use ``sources.extracts`` to quarantine malformed lines.
    """
    if not multi_line:
        malformed_lines = spark.read.text(path).filter(
            has_unclosed_quote(F.col("value"))
        )
        if first_malformed := malformed_lines.select("_metadata.file_path").first():
            raise ValueError(
                f"A line of {first_malformed[0]} ends inside quotes. Set multi_line to go on."
            )
    reader = spark.read.options(**_DIALECT, multiLine=multi_line)
    if schema is not None:
        string_fields = [StructField(name, StringType()) for name in schema.names]
        reader = reader.schema(StructType(string_fields))
    raw = reader.csv(path)
    records = raw.select(replace_null_tokens(F.array("*"), null_tokens).alias("fields"))
    if schema is None:
        inferred_types = dict(
            infer_types(records).select("position", "inferred_type").collect()
        )
        schema = StructType(
            [
                StructField(
                    name, DataType.fromDDL(inferred_types.get(position) or "string")
                )
                for position, name in enumerate(raw.columns)
            ]
        )
    return records.select(*cast_fields(F.col("fields"), schema))
