"""Load the input tables from a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import filesystem
from roadtoll.sources import extracts
from roadtoll.sources.csv_files import read_csv
from roadtoll.sources.schemas import TABLES
from roadtoll.sources.text_fields import NULL_TOKENS

EXTRACTS_FOLDER = "extracts"


def load_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    null_tokens: Collection[str] = NULL_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv``. Either may be a file or directory.

    ``null_tokens`` and ``multi_line`` apply only to CSV; see ``read_csv``.
    """
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if not filesystem.exists(spark, parquet_path) and filesystem.exists(
        spark, csv_path
    ):
        return read_csv(spark, csv_path, TABLES[name], null_tokens, multi_line)
    # Select the schema's columns to drop any extras added by partition discovery.
    return (
        spark.read.schema(TABLES[name])
        .parquet(parquet_path)
        .selectExpr(*TABLES[name].names)
    )


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def compute_input_signature(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Hash the paths, sizes and modification times of the tables' files."""
    paths = (
        f"{data_dir}/{name}.{extension}"
        for name in names
        for extension in ("parquet", "csv")
    )
    existing_paths = [path for path in paths if filesystem.exists(spark, path)]
    files = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    (digest,) = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{(digest or 0) % 2**64:016x}"


def load_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV lines under ``extracts/``, falling back to the ``extract_line`` table."""
    extracts_dir = f"{data_dir}/{EXTRACTS_FOLDER}"
    if filesystem.exists(spark, extracts_dir):
        return extracts.read_lines(spark, extracts_dir)
    return load_table(spark, data_dir, "extract_line")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream that processes each file once."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, so use a glob pattern to also support a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}").selectExpr(
        *TABLES[name].names
    )
