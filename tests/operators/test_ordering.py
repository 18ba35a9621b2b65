"""Test that the block-wise operators match the equivalent Spark window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadtoll.operators.ordering import (
    with_row_number,
    with_running_total,
    with_group_totals,
    with_lag_lead,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return a DataFrame skewed towards one group, with ties and nulls in the sort key."""
    return spark.range(400).select(
        "id",
        F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id") % 7).alias("group"),
        F.nullif(F.col("id") * 37 % 23, F.lit(0)).alias("key"),
        (F.col("id") % 4).alias("weight"),
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_row_numbers(rows, by):
    order = [F.desc_nulls_last("key"), "id"]
    expected = rows.select(
        "id", F.row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1
    )
    numbered = with_row_number(rows, order, "number", by)
    assert_same_rows(numbered.select("id", "number").collect(), expected.collect())


def test_running_totals(rows):
    running_total = F.sum("weight").over(
        Window.partitionBy("group").orderBy("key", "id")
    )
    totals = with_running_total(rows, "weight", ["key", "id"], "before", ["group"])
    expected = rows.select("id", running_total - F.col("weight"))
    assert_same_rows(totals.select("id", "before").collect(), expected.collect())


@pytest.mark.parametrize("by", [[], ["group"], ["group", "weight"], ["id"]])
def test_group_totals_within_and_across_blocks(rows, by):
    window = Window.partitionBy(*by)
    exprs = {"weight": F.col("weight"), "half": F.col("key") / 2}
    expected = []
    for expr in (F.coalesce(expr, F.lit(0)) for expr in exprs.values()):
        expected += [
            F.sum(expr).over(window.orderBy("key", "id")) - expr,
            F.sum(expr).over(window),
        ]
    totals = with_group_totals(rows, exprs, ["key", "id"], by)
    assert totals.columns[4:] == [
        "weight_before",
        "weight_total",
        "half_before",
        "half_total",
    ]
    assert_same_rows(totals.collect(), rows.select("*", *expected).collect())


def test_lag_lead_across_block_boundaries(rows):
    window = Window.partitionBy("group").orderBy("key", "id")
    actual = with_lag_lead(
        rows, "id", {"earlier": -3, "later": 1}, ["key", "id"], ["group"]
    )
    expected = rows.select("id", F.lag("id", 3).over(window), F.lead("id").over(window))
    assert_same_rows(
        actual.select("id", "earlier", "later").collect(), expected.collect()
    )


def test_empty_input(rows):
    assert with_row_number(rows.filter("id < 0"), ["id"], "number").count() == 0
