import pytest
from pyspark.sql import functions as F

from roadtoll.operators.copies import COPY, number_copies
from roadtoll.operators.joins import (
    JOIN_TYPES,
    join_lookup,
    join_parent,
    join_aggregated,
    aggregate_by_keys,
)
from tests.support import assert_same_rows


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def children(spark):
    """Return a skewed DataFrame where half the rows share one key and some keys are null."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 101 != 0, F.col("id") % 3000
    )
    return spark.range(16_000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def parents(spark):
    """Return a DataFrame whose join key type (int) is narrower than in `children` (bigint)."""
    return spark.range(2500).select(F.col("id").cast("int").alias("key"), "id")


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("join", [join_parent, join_lookup])
def test_skewed_join_matches_native_join(as_if_large, children, parents, join, how):
    joined = join(children, parents, ["key"], how)
    assert_same_rows(joined.collect(), children.join(parents, "key", how).collect())


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_handles_partially_null_and_unmatched_hot_keys(spark, as_if_large, how):
    rows = (
        [("a", None)] * 50
        + [("a", "x")] * 50
        + [("b", "y")] * 50
        + [(None, "a"), ("a", "y")]
    )
    children = spark.createDataFrame(rows, "crash string, unit string")
    parents = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", 2), ("a", None, 3)],
        "crash string, unit string, kind int",
    )
    join_keys = ["crash", "unit"]
    joined = join_parent(children, parents, join_keys, how)
    assert_same_rows(joined.collect(), children.join(parents, join_keys, how).collect())


def test_hot_key_is_spread_across_partitions(as_if_large, children, parents):
    assert largest_partition_share(children.join(parents, "key")) > 0.5
    assert largest_partition_share(join_parent(children, parents, ["key"])) < 0.25


def test_broadcasts_lookup_only_below_threshold(
    as_if_large, children, parents, monkeypatch, capsys
):
    unskewed_df = children.filter("key != 0")
    join_lookup(unskewed_df, parents, ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out
    monkeypatch.undo()
    join_lookup(unskewed_df, parents, ["key"]).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_falls_back_to_aqe_skew_join_when_hot_parents_are_too_large_to_broadcast(
    as_if_large, children, parents, configure, capsys
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    joined = join_lookup(children.withColumn("noise", F.rand(0)), parents, ["key"])
    assert len(joined.collect()) == 16_000
    joined.explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and "skew=true" in plan


def test_empty_lookup_matches_no_rows(children, parents):
    assert join_lookup(children, parents.limit(0), ["key"], "inner").count() == 0


def test_rejects_join_types_that_keep_unmatched_parents(children, parents):
    with pytest.raises(ValueError, match="join type"):
        join_parent(children, parents, ["key"], "full")


def test_duplicates_are_numbered_without_gaps_or_partition_skew(spark):
    sizes = {"crowd": 150_001, "some": 33, "few": 2, None: 3, "one": 1}
    df = spark.createDataFrame(sizes.items(), "name string, size int").select(
        F.explode(F.array_repeat("name", F.col("size"))).alias("name")
    )
    numbered = number_copies(df)
    summary = numbered.groupBy("name").agg(
        F.count("*"), F.count_distinct(COPY), F.max(COPY) + 1
    )
    assert_same_rows(summary.collect(), [(name, n, n, n) for name, n in sizes.items()])
    assert largest_partition_share(numbered) < 0.25


def count_per_key(df):
    return df.groupBy("key").count()


def test_aggregate_by_keys_is_unaffected_by_task_limit(limit_tasks, children):
    limit_tasks(2000)
    aggregated = aggregate_by_keys(children, ["key"], count_per_key)
    assert_same_rows(aggregated.collect(), count_per_key(children).collect())


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_join_aggregated_is_unaffected_by_task_limit(
    limit_tasks, children, parents, how
):
    limit_tasks(3000)
    for left, right in ((children, parents), (parents, children)):
        joined = join_aggregated(
            left, right, ["key"], count_per_key, how, key_source=left
        )
        assert_same_rows(
            joined.collect(), left.join(count_per_key(right), "key", how).collect()
        )
