"""Validate and parse raw CSV extracts line by line.

The functions take a DataFrame of lines with ``file_name``, ``dataset``, ``line_no`` and
``raw_line``, so uneven file sizes do not cause skew.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions import csv_text
from roadtoll.functions.recoding import map_values
from roadtoll.operators.ordering import with_row_number
from roadtoll.sources import text_fields
from roadtoll.sources.schemas import CRASH_TABLES

HEADER_LINE = 1


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all CSV files under ``path``. File names must contain the dataset name."""
    raw = spark.read.text(
        path, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    # Large files are split across tasks, and line order is preserved within each split.
    sort_key = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line_id")
    )
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.regexp_extract("_metadata.file_name", "|".join(CRASH_TABLES), 0).alias(
            "dataset"
        ),
        sort_key.alias("place"),
        F.col("value").alias("raw_line"),
    )
    line_no = (F.col("lines_before") + HEADER_LINE).cast("int").alias("line_no")
    return with_row_number(lines, ["place"], "lines_before", by=["file_name"]).select(
        "place.line_id", "file_name", "dataset", line_no, "raw_line"
    )


def parse_valid_lines(
    lines: DataFrame,
    dataset: str,
    null_tokens: Collection[str] = text_fields.NULL_TOKENS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse the dataset's well-formed data lines into typed columns, passing through ``keep``."""
    columns = text_fields.cast_fields(F.col("fields"), CRASH_TABLES[dataset])
    return _parse_records(
        lines.filter(F.col("dataset") == dataset), null_tokens
    ).select(*keep, *columns)


def get_malformed_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """Return the dataset's raw, non-empty data lines that ``parse_valid_lines`` rejects."""
    return lines.filter(
        (F.col("dataset") == dataset)
        & _is_data_line()
        & (_text() != "")
        & ~_is_well_formed()
    ).select("file_name", "line_no", "raw_line")


def validate_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count its blank, well-formed and malformed lines."""
    headers = {
        name: ",".join(schema.names).upper() for name, schema in CRASH_TABLES.items()
    }
    expected_header = map_values(F.col("dataset"), headers)
    is_valid_header = _text().isin(
        expected_header, F.concat(F.lit(csv_text.BYTE_ORDER_MARK), expected_header)
    )
    line_status = (
        F.when(
            ~_is_data_line(),
            F.when(is_valid_header, "header").otherwise("wrong header"),
        )
        .when(_text() == "", "blank")
        .when(_is_well_formed(), "good")
        .otherwise("bad")
    )

    def count_lines(status: str) -> Column:
        return F.count_if(F.col("verdict") == status)

    return (
        lines.filter(F.col("dataset").isin(*CRASH_TABLES))
        .withColumn("verdict", line_status)
        .groupBy("file_name", "dataset")
        .agg(
            ((count_lines("header") > 0) & (count_lines("wrong header") == 0)).alias(
                "header_ok"
            ),
            count_lines("blank").alias("blank_lines"),
            count_lines("good").alias("good_lines"),
            count_lines("bad").alias("bad_lines"),
            F.min(F.when(F.col("verdict") == "bad", F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each dataset's column types from its well-formed lines."""
    columns_by_dataset = {
        dataset: schema.names for dataset, schema in CRASH_TABLES.items()
    }
    column_name = F.get(
        map_values(F.col("dataset"), columns_by_dataset), F.col("position")
    )
    inferred = text_fields.infer_types(_parse_records(lines), by=["dataset"])
    return inferred.withColumn("position", column_name).withColumnRenamed(
        "position", "column_name"
    )


def _parse_records(
    lines: DataFrame, null_tokens: Collection[str] = text_fields.NULL_TOKENS
) -> DataFrame:
    fields = text_fields.replace_null_tokens(
        csv_text.split_record(F.col("text")), null_tokens
    )
    return (
        lines.filter(_is_data_line() & _is_well_formed())
        .withColumn("text", _text())
        .withColumn("fields", fields)
    )


def _text() -> Column:
    return csv_text.without_carriage_return(F.col("raw_line"))


def _is_data_line() -> Column:
    return F.col("line_no") != HEADER_LINE


def _is_well_formed() -> Column:
    text = _text()
    return F.coalesce(
        *(
            F.when(
                F.col("dataset") == dataset, csv_text.is_valid_record(text, len(schema))
            )
            for dataset, schema in CRASH_TABLES.items()
        )
    )
