"""Imputation of missing values by reproducible random sampling from the observed values."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.numeric import integer_divide
from roadtoll.functions.randomness import ticket
from roadtoll.functions.recoding import map_values
from roadtoll.operators.copies import number_copies
from roadtoll.operators.joins import join_lookup
from roadtoll.operators.ordering import with_running_total
from roadtoll.operators.small_tables import collect_at_most
from roadtoll.workspace import checkpoint

MAX_FLAG_STATES = 100

# Column holding the run index of a repeated randomised analysis.
RUN = "run"


@dataclass(frozen=True)
class FlagProbabilities:
    """The probability that a binary column is 1, conditional on the state of another flag."""

    column: str
    state: Column
    chances: Mapping[int, float]

    def fill(self, uniform: Column) -> Column:
        """Impute nulls from a ``uniform`` random value. States with no probability stay null."""
        return F.coalesce(
            self.column, (uniform < map_values(self.state, self.chances)).cast("int")
        )

    def inverted(self) -> Self:
        """Return the complementary probabilities, for sensitivity analysis of the imputation."""
        return replace(
            self, chances={state: 1 - p for state, p in self.chances.items()}
        )


def fit_flag_probabilities(
    df: DataFrame,
    column: str,
    weight: str,
    within: str | None = None,
    runs: int | None = None,
) -> FlagProbabilities:
    """Estimate the probability that ``column`` is 1 from its non-null rows, weighted by ``weight``.

    ``within`` names another flag to stratify by, with null as a separate state. If ``runs`` is
    given, the estimates are also stratified by the ``RUN`` column.
    """
    state = F.lit(0) if within is None else F.coalesce(within, F.lit(-1))
    if runs is not None:
        state = state * runs + F.col(RUN)
    rates = (
        df.filter(F.isnotnull(column))
        .groupBy(state.alias("_state"))
        .agg(F.sum(F.col(column) * F.col(weight)) / F.sum(weight))
    )
    probabilities = dict(
        collect_at_most(rates, MAX_FLAG_STATES * (runs or 1), f"states of {within}")
    )
    return FlagProbabilities(column, state, probabilities)


def replicate_per_run(df: DataFrame, runs: int) -> DataFrame:
    """Replicate each row ``runs`` times, adding a zero-based ``RUN`` index."""
    return df.withColumn(RUN, F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))


def impute_from_group(
    df: DataFrame, column: str, group: str, output_col: str, seed: int
) -> DataFrame:
    """Copy ``column`` to ``output_col``, filling nulls from a random donor row in the same group.

    A value stays null if its group is null or has no non-null values. This hot-deck imputation
    scales to any number of groups and distinct values, and passes rows that need no imputation
    through without a shuffle.
    """
    needs_imputation = F.col(column).isNull() & F.col(group).isNotNull()
    donor_counts = checkpoint(
        df.dropna(subset=[group, column])
        .groupBy(group, F.col(column).alias(output_col))
        .agg(F.count("*").alias("_donors"))
    )
    # Each group's donors are ordered by value, and each recipient samples a position in that order.
    # Positions are split into equal-width buckets, one per distinct value, so the range lookup
    # becomes an equi-join that matches two values per recipient on average.
    group_stats = donor_counts.groupBy(group).agg(
        F.sum("_donors").alias("_pool"), F.ceil(F.avg("_donors")).alias("_slot_width")
    )
    start = F.col("_first")
    end = F.col("_first") + F.col("_donors") - 1
    buckets = (
        join_lookup(
            with_running_total(
                donor_counts, "_donors", [output_col], "_first", [group]
            ),
            group_stats,
            [group],
        )
        .withColumn(
            "_slot", F.explode(F.sequence(_slot_index(start), _slot_index(end)))
        )
        .select(group, "_slot", "_first", "_donors", output_col)
    )

    recipients = number_copies(df.filter(needs_imputation))
    position = F.pmod(ticket(recipients.columns, seed, f"impute {column}"), "_pool")
    samples = (
        join_lookup(recipients, group_stats, [group])
        .withColumn("_place", position)
        .withColumn("_slot", _slot_index(F.col("_place")))
    )
    imputed = join_lookup(samples, buckets, [group, "_slot"]).filter(
        F.col("_place").isNull() | F.col("_place").between(start, end)
    )
    unchanged = df.filter(~needs_imputation).withColumn(output_col, F.col(column))
    return unchanged.unionByName(imputed.select(*unchanged.columns))


def _slot_index(position: Column) -> Column:
    return integer_divide(position, F.col("_slot_width"))
