import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from roadtoll.operators import profiles
from roadtoll.operators.encoding import factorize
from roadtoll.operators.filtering import complete_cases
from roadtoll.operators.frequencies import cross_tabulate, compute_entropies
from roadtoll.operators.scaling import scale_to_range
from roadtoll.operators.small_tables import create_literal_df
from tests.support import assert_same_rows


def test_group_statistics_match_python_statistics(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        1: [float(rng.randrange(40)) for _ in range(500)],
        2: [1e9 + rng.random() * 1000 for _ in range(301)],
        3: [0.1] * 7,
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    rows += [(1, None), (4, 2.5), (5, None), (None, 1.0)]
    df = create_literal_df(spark, rows, "kind int, x double")
    expected = [
        (
            g,
            "x",
            len(v),
            statistics.mean(v),
            statistics.median(v),
            statistics.stdev(v),
            min(v),
            max(v),
        )
        for g, v in groups.items()
    ]
    expected += [
        (4, "x", 1, 2.5, 2.5, None, 2.5, 2.5),
        (5, "x", 0, None, None, None, None, None),
    ]
    assert_same_rows(profiles.describe_groups(df, "kind", ["x"]).collect(), expected)


def test_approximate_medians_are_within_tolerance(spark):
    df = spark.range(100_000).select(
        (F.col("id") % 2).alias("kind"),
        "id",
        F.lit(None).cast("bigint").alias("absent"),
    )
    rows = profiles.approximate_medians(df, "kind", ["id", "absent"]).collect()
    assert [(row.column_name, row.value_count) for row in rows] == [("id", 50_000)] * 2
    assert all(abs(row.approx_median - 50_000) <= 200 for row in rows)


def test_approximate_cardinalities_are_within_tolerance_and_ignore_duplicates(spark):
    base_df = spark.range(200_000, numPartitions=1).select(
        "id", F.lit("").alias("empty"), F.lit(None).cast("date").alias("absent")
    )
    original, duplicated = (
        {
            row.column_name: row.approx_distinct
            for row in profiles.approximate_cardinalities(df).collect()
        }
        for df in (base_df, base_df.union(base_df).repartition(5))
    )
    assert (
        original
        == duplicated
        == {"id": pytest.approx(200_000, rel=0.03), "empty": 1, "absent": 0}
    )


def test_entropy_of_uniform_constant_and_all_null_columns(spark):
    df = create_literal_df(
        spark, [(n % 4, "x", None) for n in range(12)], "a int, b string, c int"
    )
    assert_same_rows(
        compute_entropies(df, df.columns).collect(),
        [("a", 12, 4, 3, 2.0), ("b", 12, 1, 12, 0.0), ("c", 0, 0, None, None)],
    )


def test_cross_tabulation_includes_empty_cells(spark, as_if_large):
    df = create_literal_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, None), (None, "c")], "x int, y string"
    )
    assert_same_rows(
        cross_tabulate(df, "x", "y", "n").collect(),
        [(1, "a", 2), (1, "b", 0), (2, "a", 0), (2, "b", 1)],
    )


def test_factorize_assigns_codes_in_order_of_first_appearance(spark, as_if_large):
    rows = [(3, "a"), (1, "z"), (2, ""), (2, "Z"), (0, None), (4, "z")]
    encoded = factorize(
        create_literal_df(spark, rows, "id int, v string"), {"v": "code"}, ["id"]
    )
    assert dict(encoded.select("v", "code").collect()) == {
        "z": 0,
        "": 1,
        "Z": 2,
        "a": 3,
        None: -1,
    }


def test_scaling_skips_non_finite_values_and_maps_constants_to_lower_bound(spark):
    rows = [
        (2.0, 5, None),
        (4.0, 5, None),
        (3.0, None, None),
        (math.inf, 5, None),
        (math.nan, 5, None),
    ]
    df = create_literal_df(spark, rows, "x double, constant int, absent int")
    scaled = scale_to_range(df, {name: name for name in df.columns}, low=-1.0, high=1.0)
    assert list(zip(*scaled.collect())) == [
        (-1.0, 1.0, 0.0, None, None),
        (-1.0, -1.0, None, -1.0, -1.0),
        (None,) * 5,
    ]


def test_complete_cases_drops_only_rows_with_nulls(spark):
    df = create_literal_df(
        spark, [(math.nan, ""), (None, "a"), (1.0, None)], "x double, y string"
    )
    assert [row.y for row in complete_cases(df).collect()] == [""]


def test_scaling_handles_range_overflow(spark):
    df = create_literal_df(spark, [(-1e308,), (0.0,), (1e308,)], "x double")
    assert [row.x for row in scale_to_range(df, {"x": "x"}).collect()] == [0, 0.5, 1]


def test_sketches_merge_across_input_partitions(spark, monkeypatch):
    monkeypatch.setattr(profiles, "SKETCH_LANES", 3)
    df = spark.range(0, 60_000, numPartitions=10).withColumn("group", F.col("id") % 2)
    medians = sorted(profiles.approximate_medians(df, "group", ["id"]).collect())
    assert [row[2:5] for row in medians] == [(30_000, 0, 59_998), (30_000, 1, 59_999)]
    assert [row.approx_median for row in medians] == pytest.approx(
        [30_000] * 2, abs=200
    )
    group_row, id_row = sorted(profiles.approximate_cardinalities(df).collect())
    assert group_row == (
        "group",
        60_000,
        2,
    ) and id_row.approx_distinct == pytest.approx(60_000, 0.03)
    assert profiles.approximate_cardinalities(spark.range(0)).collect() == [
        ("id", 0, 0)
    ]
