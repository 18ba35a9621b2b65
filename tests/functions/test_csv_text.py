import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadtoll.functions.csv_text import (
    is_valid_record,
    split_record,
    without_carriage_return,
)
from tests.support import evaluate_column_function

RECORDS = st.lists(
    st.text(' ,"\\\r#aé路\N{AUTOMOBILE}', max_size=6), min_size=3, max_size=3
)


def to_csv_line(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def parse(line):
    return F.when(is_valid_record(line, 3), split_record(line))


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(RECORDS, min_size=20, max_size=40))
def test_round_trips_csv_writer_output(spark, records):
    assert (
        evaluate_column_function(
            spark, parse, [to_csv_line(fields) for fields in records]
        )
        == records
    )


def test_rejects_malformed_lines(spark):
    # Synthetic input: each line violates the format in one way.
    lines = [
        "a,b",
        "a,b,c,d",
        'a,"b,c',
        'a,b"b,c',
        'a,"b"b,c',
        'a, "b",c',
        'a,""",c',
        "a,b\r,c",
        "",
    ]
    assert evaluate_column_function(spark, parse, lines) == [None] * len(lines)


def test_long_fields_are_not_truncated(spark):
    fields = ['say ""hi"", ' * 50_000, "x" * 500_000, ""]
    assert evaluate_column_function(spark, parse, [to_csv_line(fields)]) == [fields]


def test_strips_only_one_trailing_carriage_return(spark):
    assert evaluate_column_function(
        spark, without_carriage_return, ["é\r", "a\r\r", "\r", "a"]
    ) == ["é", "a\r", "", "a"]
