"""Simple linear regression trend lines with analytic or bootstrap 95% confidence bands.

The input is aggregated once into distinct (x, y) points with row counts. Lines, bands and all
bootstrap resamples are computed from those points.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from roadtoll.operators.distributions import t_critical_value
from roadtoll.operators.regression import CONFIDENCE, solve_normal_equations
from roadtoll.operators.small_tables import create_literal_df
from roadtoll.workspace import checkpoint

# The bootstrap hash-partitions points into at most MAX_BLOCKS blocks of about POINTS_PER_BLOCK.
MAX_BLOCKS = 4096
POINTS_PER_BLOCK = 2000

_LINE_SCHEMA = (
    "predictor string, n bigint, x_mean double, y_mean double, x_squares double,"
    " intercept double, slope double, band_scale double"
)


def count_points(df: DataFrame, target: str, predictors: Sequence[str]) -> DataFrame:
    """Count the ``rows`` per ``predictor``, ``x`` and ``y``, excluding null x or y values."""
    return checkpoint(
        df.select(
            F.col(target).cast("double").alias("y"),
            *(F.col(name).cast("double") for name in predictors),
        )
        .unpivot("y", list(predictors), "predictor", "x")
        .where(F.isnotnull("x") & F.isnotnull("y"))
        .groupBy("predictor", "x", "y")
        .agg(F.count("*").alias("rows"))
    )


def trend_lines(points: DataFrame) -> DataFrame:
    """Evaluate each predictor's least-squares line and Student's t band at every distinct ``x``.

    Returns ``n``, ``rows``, ``mean_y``, ``intercept``, ``slope``, ``fitted``, ``band_low`` and
    ``band_high``. The line is null for fewer than three rows or a constant predictor.
    """
    leverage = 1 / F.col("n") + F.try_divide(
        F.pow(F.col("x") - F.col("x_mean"), 2), "x_squares"
    )
    margin = F.col("band_scale") * F.sqrt(leverage)
    return _evaluate_lines(points, _fit_lines(points)).select(
        "predictor",
        "x",
        "n",
        "rows",
        "mean_y",
        "intercept",
        "slope",
        "fitted",
        (F.col("fitted") - margin).alias("band_low"),
        (F.col("fitted") + margin).alias("band_high"),
    )


def bootstrap_bands(
    points: DataFrame, resamples: int = 1000, seed: int = 42
) -> DataFrame:
    """Return ``n``, ``fitted`` and a bootstrap percentile band per predictor and distinct ``x``."""
    lines = _fit_lines(points)
    bootstrap_lines = (
        _fit_bootstrap_lines(points, lines.where(F.isnotnull("slope")), resamples, seed)
        .groupBy("predictor")
        .agg(F.collect_list(F.struct("level", "slope")).alias("resampled"))
    )
    predictions = F.transform(
        "resampled",
        lambda line: line.level + line.slope * (F.col("x") - F.col("x_mean")),
    )
    tail_probability = (1 - CONFIDENCE) / 2
    return (
        _evaluate_lines(points, lines)
        .join(F.broadcast(bootstrap_lines), "predictor", "left")
        .withColumn("heights", F.sort_array(predictions))
        .select(
            "predictor",
            "x",
            "n",
            "fitted",
            _quantile(F.col("heights"), tail_probability).alias("band_low"),
            _quantile(F.col("heights"), 1 - tail_probability).alias("band_high"),
        )
    )


def _weighted_mean(name: str) -> Column:
    return F.sum(F.col(name) * F.col("rows")) / F.sum("rows")


def _fit_lines(points: DataFrame) -> DataFrame:
    """Fit one least-squares line per predictor. The result is small enough to broadcast."""

    def stable_mean(name: str) -> Column:
        # Special-case constant columns: rounding in the sum could give them a nonzero variance.
        mean = F.when(F.min(name) == F.max(name), F.min(name)).otherwise(
            _weighted_mean(name)
        )
        return mean.alias(f"{name}_mean")

    means = points.groupBy("predictor").agg(
        F.sum("rows").alias("n"), stable_mean("x"), stable_mean("y")
    )
    dx = F.col("x") - F.col("x_mean")
    dy = F.col("y") - F.col("y_mean")
    weight = F.col("rows")
    moments = (
        points.join(F.broadcast(means), "predictor")
        .groupBy(*means.columns)
        .agg(
            F.sum(weight * dx * dx).alias("xx"),
            F.sum(weight * dx * dy).alias("xy"),
            F.sum(weight * dy * dy).alias("yy"),
        )
    )
    return create_literal_df(
        points.sparkSession, map(_solve_line, moments.collect()), _LINE_SCHEMA
    )


def _solve_line(m: Row) -> tuple:
    summary_stats = (m.predictor, m.n, m.x_mean, m.y_mean, m.xx)
    solution = solve_normal_equations(
        m.n, np.array([m.x_mean, m.y_mean]), np.array([[m.xx, m.xy], [m.xy, m.yy]])
    )
    if solution is None:
        return (*summary_stats, None, None, None)
    residual_std_error = math.sqrt(solution.residual_squares / solution.freedom)
    band_scale = residual_std_error * t_critical_value(CONFIDENCE, solution.freedom)
    return (*summary_stats, *solution.coefficients.tolist(), band_scale)


def _evaluate_lines(points: DataFrame, lines: DataFrame) -> DataFrame:
    return (
        points.groupBy("predictor", "x")
        .agg(F.sum("rows").alias("rows"), _weighted_mean("y").alias("mean_y"))
        .join(F.broadcast(lines), "predictor")
        .withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("x"))
    )


def _fit_bootstrap_lines(
    points: DataFrame, lines: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """Return each resample's ``slope`` and ``level``, its fitted value at the original mean of x.

    Sampling n rows with replacement gives multinomial counts over the points. These are sampled
    exactly in two stages: first across blocks, then across the points within each block.
    """
    block_count = min(points.count() // POINTS_PER_BLOCK + 1, MAX_BLOCKS)
    blocks = points.join(F.broadcast(lines), "predictor").withColumn(
        "block", F.pmod(F.xxhash64("x", "y"), F.lit(block_count))
    )

    def allocate_draws(block_sizes: pd.DataFrame) -> pd.DataFrame:
        block_sizes = block_sizes.sort_values("block")
        n = block_sizes["rows"].sum()
        draws = np.random.default_rng(seed).multinomial(
            n, block_sizes["rows"] / n, resamples
        )
        return block_sizes[["predictor", "block"]].assign(draws=list(draws.T))

    def compute_partial_sums(
        block: pd.DataFrame, allocation: pd.DataFrame
    ) -> pd.DataFrame:
        block = block.sort_values(["x", "y"])
        dx, dy = ((block[axis] - block[f"{axis}_mean"]).to_numpy() for axis in "xy")
        terms = np.column_stack([dx, dy, dx * dx, dx * dy])
        probabilities = (block["rows"] / block["rows"].sum()).to_numpy()
        predictor, block_id, draws = allocation.iloc[0]
        rng = np.random.default_rng([seed, block_id + 1])
        sums = []
        for resample in np.flatnonzero(draws):
            counts = rng.multinomial(draws[resample], probabilities)
            sampled_dx = dx[counts > 0]
            sums.append(
                (predictor, resample, sampled_dx[0], sampled_dx[-1], *(counts @ terms))
            )
        return pd.DataFrame(sums)

    allocations = (
        blocks.groupBy("predictor", "block")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("predictor")
        .applyInPandas(
            allocate_draws, "predictor string, block bigint, draws array<bigint>"
        )
    )
    partial_sums = (
        blocks.groupBy("predictor", "block")
        .cogroup(allocations.groupBy("predictor", "block"))
        .applyInPandas(
            compute_partial_sums,
            "predictor string, resample bigint, least double, greatest double,"
            " dx double, dy double, xx double, xy double",
        )
    )
    dx, dy, xx, xy = (F.sum(name) / F.col("n") for name in ("dx", "dy", "xx", "xy"))
    slope = F.when(
        F.min("least") < F.max("greatest"), F.try_divide(xy - dx * dy, xx - dx * dx)
    )
    return (
        partial_sums.join(F.broadcast(lines.drop("slope")), "predictor")
        .groupBy("predictor", "resample", "n", "y_mean")
        .agg((F.col("y_mean") + dy - slope * dx).alias("level"), slope.alias("slope"))
        .where(F.isnotnull("slope"))
    )


def _quantile(sorted_values: Column, probability: float) -> Column:
    """Return a quantile of an array sorted in ascending order, using linear interpolation."""
    position = (F.size(sorted_values) - 1) * probability
    lower = F.get(sorted_values, F.floor(position).cast("int"))
    upper = F.get(sorted_values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - F.floor(position))
