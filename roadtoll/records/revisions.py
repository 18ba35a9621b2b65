"""Resolve the current version of each crash record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.operators.joins import join_lookup
from roadtoll.sources.incremental import (
    BATCH_COLUMN,
    BatchTable,
    filter_to_key_range,
    get_latest_per_key,
)
from roadtoll.workspace import checkpoint

# Versions are ordered by revision time, with the higher ID breaking ties.
VERSION_COLUMNS = ("revised_at", "revision_id")

# Batch number of the initial accident load.
INITIAL_BATCH = -1


def open_accident_store(accidents: DataFrame, path: str) -> BatchTable:
    """Open the versioned accident table at ``path``, initialising it from ``accidents`` if new.

    The initial rows have a null version, so any revision supersedes them.
    """
    null_value = F.lit(None)
    initial = accidents.withColumns(
        {
            "revised_at": null_value.cast("timestamp_ntz"),
            "revision_id": null_value.cast("bigint"),
        }
    )
    table = BatchTable(accidents.sparkSession, path, initial.schema)
    table.append(initial, INITIAL_BATCH)
    return table


def get_latest_records(store: BatchTable) -> DataFrame:
    """Return the latest record for each crash, comparing versions only for revised crashes."""
    stored = store.read()
    initial = stored.filter(F.col(BATCH_COLUMN) == INITIAL_BATCH)
    revised = _exclude_initial_batch(stored)
    unrevised = initial.join(revised, "accident_no", "left_anti")
    return unrevised.unionByName(
        get_latest_per_key(revised, "accident_no", VERSION_COLUMNS)
    ).drop(BATCH_COLUMN)


def get_effective_revisions(
    messages: DataFrame, store: BatchTable, before: int | None = None
) -> DataFrame:
    """Return each crash's latest message, if newer than all versions prior to batch ``before``.

    The result has the store's columns. The initial batch is not read.
    """
    latest = checkpoint(
        get_latest_per_key(
            messages.select(*store.columns), "accident_no", VERSION_COLUMNS
        )
    )
    if store.last_batch(before) == INITIAL_BATCH:
        return latest
    version = F.struct(*VERSION_COLUMNS)
    prior_revisions = filter_to_key_range(
        _exclude_initial_batch(store.read(before)), latest, "accident_no"
    )
    stored_versions = prior_revisions.groupBy("accident_no").agg(
        F.max(version).alias("stored_version")
    )
    return checkpoint(
        latest.join(stored_versions, "accident_no", "left")
        .filter(F.isnull("stored_version") | (version > F.col("stored_version")))
        .drop("stored_version")
    )


def get_superseded_records(
    revisions: DataFrame, store: BatchTable, before: int
) -> DataFrame:
    """Return the stored records superseded by the output of ``get_effective_revisions``.

    A revision for a new crash supersedes nothing.
    """
    stored = filter_to_key_range(store.read(before), revisions, "accident_no")
    versions = join_lookup(
        stored, revisions.select("accident_no"), ["accident_no"], "inner"
    )
    return get_latest_per_key(versions, "accident_no", VERSION_COLUMNS)


def _exclude_initial_batch(stored: DataFrame) -> DataFrame:
    return stored.filter(F.col(BATCH_COLUMN) > INITIAL_BATCH)
