import pytest
from pyspark.sql.types import StructType

from roadtoll.operators.small_tables import create_literal_df
from roadtoll.sources.incremental import (
    BATCH_COLUMN,
    BatchTable,
    filter_to_key_range,
    get_latest_per_key,
)
from roadtoll.streaming.runner import append_deduplicated

SCHEMA = "key string, value int"


@pytest.fixture
def batch(spark):
    return lambda **values: create_literal_df(spark, values.items(), SCHEMA)


def test_partial_batch_is_ignored_and_committed_batch_is_immutable(
    spark, batch, tmp_path
):
    table = BatchTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    batch(leftover=0).write.parquet(str(tmp_path / "batch=0"))
    assert table.read().count() == 0
    table.append(batch(a=1), 0)
    table.append(batch(repeated=2), 0)
    table.append(batch(b=3), 1)
    assert sorted(table.read().collect()) == [("a", 1, 0), ("b", 3, 1)]
    assert table.read_latest(before=1).collect() == [("a", 1)]


def test_partial_batch_after_committed_batch_is_ignored_and_overwritten(
    spark, batch, tmp_path
):
    table = BatchTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    assert table.read_latest().count() == 0
    table.append(batch(a=1), 0)
    batch(leftover=0).write.parquet(str(tmp_path / "batch=1"))
    assert table.read().collect() == [("a", 1, 0)]
    table.append(batch(b=2), 1)
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == [
        ("a", 1, 0),
        ("b", 2, 1),
    ]


def test_stream_deduplicates_across_many_batches(spark, batch, tmp_path):
    input_dir = str(tmp_path / "inbox")

    def write_and_ingest(df):
        df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
            input_dir, mode="append"
        )
        stream_df = (
            spark.readStream.schema(SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .parquet(input_dir)
        )
        return append_deduplicated(stream_df, "key", str(tmp_path / "out"))

    initial_values = {f"k{i}": i for i in range(16)}
    assert dict(write_and_ingest(batch(**initial_values)).collect()) == initial_values
    assert sorted(write_and_ingest(batch(k3=3, z=0)).collect()) == [
        *sorted(initial_values.items()),
        ("z", 0),
    ]


def test_batches_upsert_rows_and_earlier_snapshots_stay_readable(
    spark, batch, tmp_path
):
    table = BatchTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))

    def read_snapshot(before: int | None = None) -> list:
        return sorted(
            get_latest_per_key(table.read(before), "key", [BATCH_COLUMN])
            .drop(BATCH_COLUMN)
            .collect()
        )

    history = [{}]
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {"a": 3, "c": 3}, {}, {"b": None}]
    ):
        table.append(batch(**changes), batch_id)
        table.append(batch(repeated=0), batch_id)
        history.append({**history[-1], **changes})
        assert read_snapshot() == sorted(history[-1].items())
    assert dict(read_snapshot(before=2)) == history[2]


def test_batch_and_key_range_filters_are_pushed_down(spark, batch, tmp_path, capsys):
    table = BatchTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    table.append(batch(a=1, c=1, e=1), 0)
    table.append(batch(c=2), 1)
    filtered_df = filter_to_key_range(
        table.read(before=1), batch(b=None, d=None), "key"
    )
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "<= 0)]" in plan and "GreaterThanOrEqual(key,b), LessThanOrEqual(key,d)" in plan
    )
    assert filtered_df.collect() == [("c", 1, 0)]
    assert filter_to_key_range(table.read(), batch(), "key").isEmpty()
