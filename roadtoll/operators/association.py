"""Association between categorical columns: mutual information, chi-square and Cramer's V.

``count_pairs`` aggregates the rows into contingency table cells in one pass. Every measure is
computed from those cells, which stay distributed, so column cardinality is not limited.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.numeric import snap_to_zero
from roadtoll.operators.joins import join_lookup
from roadtoll.operators.small_tables import create_literal_df
from roadtoll.workspace import checkpoint

# Types that cast losslessly to double, which is a much cheaper grouping key than string.
_DOUBLE_SAFE_TYPES = {"boolean", "tinyint", "smallint", "int", "float", "double"}

# The product of two row counts can overflow a bigint, so counts are multiplied as decimals.
_COUNT_DECIMAL_TYPE = "decimal(18, 0)"


@dataclass(frozen=True)
class Contingency:
    """A sparse representation of several two-way contingency tables.

    ``cells`` holds the non-empty cells as ``table``, ``x``, ``y`` and ``observed``. ``tables`` has
    one row per ``table``, with ``x_name``, ``y_name`` and any other metadata. The caller lists the
    tables explicitly, so any DataFrame with one row per table is small enough to broadcast.
    """

    cells: DataFrame
    tables: DataFrame

    def cells_with_totals(self) -> DataFrame:
        """Return the cells with ``n``, the total row count of their table."""
        totals = self.cells.groupBy("table").agg(F.sum("observed").alias("n"))
        return self.cells.join(F.broadcast(totals), "table")

    def split_by(self, column: str, count: int) -> "Contingency":
        """Split each table into one table per value of ``column``, from 0 to ``count - 1``."""
        table_id = F.col("table") * count + F.col(column)
        tables = self.tables.withColumn(
            column, F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        )
        cells = self.cells.withColumn("table", table_id).drop(column)
        return Contingency(cells, tables.withColumn("table", table_id))

    def describe(self, measures: DataFrame, count_columns: Sequence[str]) -> DataFrame:
        """Join ``measures`` to the table metadata, returning one row per table.

        An empty table gets null measures and 0 in ``count_columns``.
        """
        joined = self.tables.join(F.broadcast(measures), "table", "left")
        return joined.fillna(0, list(count_columns)).drop("table")


def count_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> Contingency:
    """Build a contingency table for each column pair from the rows where both are non-null.

    The cells are also grouped by the ``by`` columns, for callers that re-aggregate them.
    """
    dtypes = dict(df.dtypes)
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    common_type = (
        "double" if {dtypes[name] for name in names} <= _DOUBLE_SAFE_TYPES else "string"
    )
    # Cast up front so that each column is converted once, even if it appears in many pairs.
    values = df.select(*by, *(F.col(name).cast(common_type) for name in names))
    value_pairs = F.array(*(F.array(x, y) for x, y in pairs))
    cells = (
        values.select(*by, F.posexplode(value_pairs).alias("table", "cell"))
        .select(*by, "table", F.get("cell", 0).alias("x"), F.get("cell", 1).alias("y"))
        .filter(F.isnotnull("x") & F.isnotnull("y"))
        .groupBy(*by, "table", "x", "y")
        .agg(F.count("*").alias("observed"))
    )
    tables = create_literal_df(
        df.sparkSession,
        [(table_id, x, y) for table_id, (x, y) in enumerate(pairs)],
        "table int, x_name string, y_name string",
    )
    return Contingency(checkpoint(cells), tables)


def mutual_information(contingency: Contingency) -> DataFrame:
    """Compute ``n``, ``x_classes``, ``mean_entropy``, ``mi`` and ``nmi`` for each table.

    ``mean_entropy`` and ``mi`` are in nats. Mutual information is computed as
    H(x) + H(y) - H(x, y), which avoids joining the cells to their marginal totals.
    """
    keys = [F.col("table"), F.col("n")]
    x = F.col("x")
    y = F.col("y")
    probabilities = (
        contingency.cells_with_totals()
        .groupingSets([[*keys, x, y], [*keys, x], [*keys, y]], *keys, x, y)
        .agg(F.sum("observed").alias("observed"))
        .withColumn("p", F.col("observed") / F.col("n"))
    )

    def entropy(condition: Column) -> Column:
        return F.sum(F.when(condition, -F.col("p") * F.ln("p")))

    marginal_entropy_sum = entropy(y.isNull()) + entropy(x.isNull())
    joint_entropy = entropy(x.isNotNull() & y.isNotNull())
    measures = probabilities.groupBy(*keys).agg(
        F.count_if(y.isNull()).alias("x_classes"),
        (marginal_entropy_sum / 2).alias("mean_entropy"),
        snap_to_zero(marginal_entropy_sum - joint_entropy).alias("mi"),
    )
    nmi = normalise_mutual_information(
        F.least("mi", "mean_entropy"), F.col("mean_entropy")
    )
    return contingency.describe(measures.withColumn("nmi", nmi), ["n", "x_classes"])


def normalise_mutual_information(
    mi: Column, mean_entropy: Column, per_bit: bool = False
) -> Column:
    """Divide mutual information by the two columns' mean entropy; null if both are constant.

    Identical columns score 1. With ``per_bit``, the entropy is in bits and they score ln 2.
    """
    return F.try_divide(mi, mean_entropy / math.log(2) if per_bit else mean_entropy)


def chi_square(contingency: Contingency) -> DataFrame:
    """Run Pearson's chi-square test of independence on each table.

    The result includes the sample size ``n`` and the table's dimensions, ``r`` rows by ``k``
    columns. ``chi_square`` uses Yates' correction for 2x2 tables. ``cramers_v`` uses the bias
    correction of Bergsma (2013).
    """
    cells = contingency.cells_with_totals()
    for axis, other_axis in (("x", "y"), ("y", "x")):
        marginals = contingency.cells.groupBy("table", axis).agg(
            F.sum("observed").alias(f"{axis}_total"),
            F.min(other_axis).alias(f"first_{other_axis}"),
        )
        cells = join_lookup(cells, marginals, ["table", axis], "inner")

    n, x_total, y_total = (
        F.col(name).cast("double") for name in ("n", "x_total", "y_total")
    )
    expected = x_total * y_total / n
    deviation = F.abs(F.col("observed") - expected)
    summary = cells.groupBy("table", "n").agg(
        # Each row and column has exactly one first cell, so counting those avoids a count distinct.
        F.count_if(F.col("y") == F.col("first_y")).alias("r"),
        F.count_if(F.col("x") == F.col("first_x")).alias("k"),
        F.sum(deviation * deviation / expected).alias("from_filled_cells"),
        F.sum(_exact_product("x_total", "y_total")).alias("filled_margin_products"),
        F.max(deviation).alias("deviation"),
        F.max(x_total * (n - x_total) * y_total * (n - y_total)).alias(
            "all_four_margins"
        ),
    )

    # An empty cell contributes its expected count, and the expected counts of all cells sum to n.
    empty_cell_term = (_exact_product("n", "n") - F.col("filled_margin_products")) / n
    # All four cells of a 2x2 table have the same absolute deviation.
    yates_deviation = F.greatest(F.col("deviation") - 0.5, F.lit(0.0))
    yates_statistic = (
        F.pow(yates_deviation, 2) * F.pow(n, 3) / F.col("all_four_margins")
    )
    dof = (F.col("r") - 1) * (F.col("k") - 1)
    statistic = (
        F.when(dof == 0, 0.0)
        .when(dof == 1, yates_statistic)
        .otherwise(F.col("from_filled_cells") + empty_cell_term)
    )
    results = summary.select(
        "table",
        "n",
        "r",
        "k",
        dof.alias("degrees_of_freedom"),
        statistic.alias("chi_square"),
    )
    return contingency.describe(
        results.withColumn("cramers_v", _cramers_v()), ["n", "r", "k"]
    )


def _exact_product(left: str, right: str) -> Column:
    return F.col(left).cast(_COUNT_DECIMAL_TYPE) * F.col(right).cast(
        _COUNT_DECIMAL_TYPE
    )


def _cramers_v() -> Column:
    n, r, k = (F.col(name).cast("double") for name in ("n", "r", "k"))
    corrected_phi2 = F.col("chi_square") / n - F.try_divide((r - 1) * (k - 1), n - 1)
    max_phi2 = F.try_divide(F.least((r - 1) * (n - r), (k - 1) * (n - k)), n - 1)
    return F.sqrt(F.try_divide(F.greatest(corrected_phi2, F.lit(0.0)), max_phi2))
