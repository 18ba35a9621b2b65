"""Export results as small reports, sorted CSV per group and JSON profiles.

Every writer overwrites its whole directory, so a rerun with fewer groups leaves no stale partitions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.concurrency import run_concurrently
from roadtoll.functions.numeric import round_half_even
from roadtoll.operators.ordering import PLACE, SortKeys, range_partition_and_sort
from roadtoll.operators.profiles import describe_groups
from roadtoll.sources.csv_files import write_csv
from roadtoll.workspace import checkpoint

PUBLISHED_DECIMALS = 2

# Maps each JSON profile key to its statistic column.
PROFILE_KEYS = {
    "mean": "mean",
    "median": "median",
    "std_dev": "std_dev",
    "min": "min_value",
    "max": "max_value",
    "count": "value_count",
}


def round_for_export(df: DataFrame) -> DataFrame:
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {
            name: round_half_even(F.col(name), PUBLISHED_DECIMALS)
            for name in double_columns
        }
    )


def write_report(df: DataFrame, order: SortKeys, path: str) -> None:
    """Write a single sorted CSV file. Use only for results that do not grow with the input."""
    write_csv(df.repartition(1).sortWithinPartitions(*order), path)


def write_sorted_groups(
    df: DataFrame, group: str, columns: Sequence[str], order: SortKeys, path: str
) -> DataFrame:
    """Write ``columns`` as CSV partitioned by ``group`` and sorted by ``order``.

    A large group spans many tasks and files, and is sorted when they are read in file name order.
    Tied rows go to the same task, so end ``order`` with a unique key to avoid skew. Returns the
    range-partitioned, sorted DataFrame for use with ``with_presorted_row_number``.
    """
    sorted_df = range_partition_and_sort(
        df.filter(F.col(group).isNotNull()), [group, *order]
    )
    # Sort explicitly, or the writer adds its own sort by group, which may reorder rows within it.
    write_csv(
        sorted_df.sortWithinPartitions(group, PLACE).select(group, *columns),
        path,
        [group],
    )
    return sorted_df


def write_profiles(
    df: DataFrame, group: str, measures: Sequence[str], path: str
) -> DataFrame:
    """Write one ``{measure: {statistic: value}}`` document per group, and return the statistics."""
    profiles = checkpoint(describe_groups(df, group, measures))
    statistics = F.struct(
        *(F.col(name).alias(key) for key, name in PROFILE_KEYS.items())
    )
    documents = profiles.groupBy(group).agg(
        *(
            F.max(F.when(F.col("column_name") == name, statistics)).alias(name)
            for name in measures
        )
    )
    documents.write.partitionBy(group).options(
        ignoreNullFields=False, partitionOverwriteMode="static"
    ).json(path, mode="overwrite")
    return profiles


def write_clusters(
    labelled: DataFrame, columns: Sequence[str], order: SortKeys, path: str
) -> None:
    """Write each cluster's rounded ``columns`` to ``rows`` and their statistics to ``profiles``.

    Rows with a null cluster are excluded. The input is scanned several times.
    """
    rounded = round_for_export(labelled)
    write_tasks = [
        partial(
            write_sorted_groups, rounded, "cluster", columns, order, f"{path}/rows"
        ),
        partial(write_profiles, rounded, "cluster", columns, f"{path}/profiles"),
    ]
    run_concurrently(labelled.sparkSession, write_tasks)
