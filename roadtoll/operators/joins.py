"""Skew-resistant many-to-one joins and aggregations."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.session import shuffle_partitions
from roadtoll.workspace import checkpoint

JOIN_TYPES = ("inner", "left", "left_anti")

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Hot keys are detected from a sample. A missed key is still joined correctly, via a shuffle.
HOT_KEY_SAMPLE = 0.01
HOT_KEY_MIN_SIGHTINGS = 10
MAX_HOT_KEYS = 1000

# Spark sizes tasks by compressed bytes, which for ids and codes can mean many millions of rows.
# This is the target row count for tasks that build a hash table, regardless of input size.
ROWS_PER_TASK = 500_000

Summariser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _KeyDistribution:
    """Estimated task count (None if one is enough) and hot-key predicate (None if no skew)."""

    tasks: int | None = None
    is_hot: Column | None = None

    def cold(self, df: DataFrame) -> DataFrame:
        return df if self.is_hot is None else df.filter(~self.is_hot.eqNullSafe(True))


def join_parent(
    children: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
    measure: bool = False,
) -> DataFrame:
    """Join two large tables, where ``parents`` has one or a few rows per join key.

    For up to ``MAX_HOT_KEYS`` hot keys, the parent rows are broadcast so that the child rows are
    not shuffled. Spark's own skew handling does not apply when the parents come directly from an
    aggregation, and cannot split rows read by a single task. Pass ``key_source`` to detect hot
    keys from a DataFrame that is cheaper to compute than ``children``.

    Set ``measure`` if a key can have many or large parent rows. The hot keys' parents are then
    checkpointed and size-checked. If they are too large to broadcast, the join falls back to a
    plan that Spark's skew handling can split.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"The join type must be one of {JOIN_TYPES}, not {how!r}.")
    is_hot = _estimate_key_distribution(
        children if key_source is None else key_source, keys
    ).is_hot
    if is_hot is None:
        return children.join(parents, list(keys), how)

    is_cold = ~is_hot.eqNullSafe(True)
    cold_df = children.filter(is_cold).join(parents, list(keys), how)
    hot_parents = (
        checkpoint(parents.filter(is_hot)) if measure else parents.filter(is_hot)
    )
    if not measure or _fits_broadcast(hot_parents):
        hot_parents = F.broadcast(hot_parents)
    return cold_df.unionByName(
        children.filter(is_hot).join(hot_parents, list(keys), how)
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a computed lookup table that is expected, but not guaranteed, to be small.

    The lookup is checkpointed and size-checked first. If it fits, it is broadcast to avoid
    shuffling ``rows``. Otherwise the join falls back to ``join_parent``.
    """
    lookup = checkpoint(lookup)
    if _fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return join_parent(rows, lookup, keys, how, measure=True)


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], agg_fn: Summariser
) -> DataFrame:
    """Run ``agg_fn(df)`` in tasks of bounded size, for a table with few rows for most keys.

    Every grouping in ``agg_fn`` must include ``keys``. Map-side aggregation saves little on such
    data and holds a whole input split in memory, so the rows are first repartitioned by key, once.
    Rows with hot keys are distributed round-robin instead, and merged as partial aggregates.
    """
    key_stats = _estimate_key_distribution(df, keys)
    if key_stats.tasks is None:
        return agg_fn(df)
    cold_df = agg_fn(key_stats.cold(df).repartition(key_stats.tasks, *keys))
    if key_stats.is_hot is None:
        return cold_df
    return cold_df.unionByName(
        agg_fn(df.filter(key_stats.is_hot).repartition(key_stats.tasks))
    )


def join_aggregated(
    rows: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    agg_fn: Summariser,
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``agg_fn(details)``, which has one row per key, using a single shuffle.

    Partitions are sized for a shuffle hash join, which avoids a sort. Hot keys are aggregated
    map-side and their aggregates are broadcast. If ``rows`` can also be skewed, pass it, or a
    cheaper DataFrame with the same keys, as ``key_source``.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"The join type must be one of {JOIN_TYPES}, not {how!r}.")
    keys, all_keys = list(keys), details.select(*keys)
    if key_source is not None:
        all_keys = all_keys.union(key_source.select(*keys))
    stats = _estimate_key_distribution(all_keys, keys)
    if stats.tasks is not None:
        agg_df = agg_fn(stats.cold(details).repartition(stats.tasks, *keys)).hint(
            "shuffle_hash"
        )
    elif key_source is not None:
        agg_df = agg_fn(details)
    else:
        return rows.join(agg_fn(details), keys, how)

    cold_df = stats.cold(rows).join(agg_df, keys, how)
    if stats.is_hot is None:
        return cold_df
    hot_agg_df = F.broadcast(agg_fn(details.filter(stats.is_hot)))
    return cold_df.unionByName(rows.filter(stats.is_hot).join(hot_agg_df, keys, how))


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's size, serialised as JSON, is within the broadcast limit."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def _estimate_key_distribution(df: DataFrame, keys: Sequence[str]) -> _KeyDistribution:
    """Estimate task count and skew from a sample. A hot key fills over half of a shuffle task."""
    key_counts = (
        df.select(F.struct(*keys).alias("key"))
        .sample(HOT_KEY_SAMPLE, seed=0)
        .rollup("key")
        .agg(F.count("*").alias("seen"))
        .filter(F.col("seen") >= HOT_KEY_MIN_SIGHTINGS)
        .orderBy(F.desc("seen"), F.asc_nulls_first("key"))
        .withColumn("digest", F.xxhash64("key"))
        .take(MAX_HOT_KEYS + 1)
    )
    if not key_counts:
        return _KeyDistribution()
    grand_total, *candidates = key_counts
    min_tasks = math.ceil(grand_total.seen / HOT_KEY_SAMPLE / ROWS_PER_TASK)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = math.ceil(min_tasks / cores) * cores if min_tasks > 1 else None
    samples_per_task = grand_total.seen / max(
        shuffle_partitions(df.sparkSession), min_tasks
    )
    hot_keys = [
        candidate for candidate in candidates if candidate.seen > samples_per_task / 2
    ]
    if not hot_keys:
        return _KeyDistribution(num_tasks)

    # Cast first, since equal keys of different types, such as int and bigint, hash differently.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    is_hot = key_hash.isin([candidate.digest for candidate in hot_keys])
    # Also filter on the literal values to enable Parquet predicate pushdown.
    for name in keys:
        values = list({candidate.key[name] for candidate in hot_keys} - {None})
        is_hot = (F.isnull(name) | F.col(name).isin(values)) & is_hot
    return _KeyDistribution(num_tasks, is_hot)
