"""Helpers for comparing results and building small test data directories."""

import csv
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from roadtoll.operators.small_tables import create_literal_df
from roadtoll.sources.schemas import TABLES


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using the table's schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name])), path
    )


def complete_row(table_name: str, **overrides) -> dict:
    """Build a row from the given values, filling the other columns with defaults."""
    defaults_by_type = {"string": "x", "date": date(2020, 1, 1)}
    # These columns need valid values, or cleaning would set them to null.
    defaults_by_name = {
        "accident_time": "9:00:00",
        "day_week_desc": "Monday",
        "helmet_belt_worn": "1",
    }
    return {
        field.name: defaults_by_name.get(
            field.name, defaults_by_type.get(field.dataType.typeName(), 1)
        )
        for field in TABLES[table_name]
    } | overrides


def make_extract_lines(**datasets: Sequence[Mapping | str]) -> list[dict]:
    """Build ``extract_line`` rows for one file per dataset, from records or raw lines."""
    rows = []
    for dataset, records in datasets.items():
        for line_no, record in enumerate(["header", *records], 1):
            if not isinstance(record, str):
                record = ",".join(
                    str(record.get(name, "")) for name in TABLES[dataset].names
                )
            metadata = {
                "file_name": f"{dataset}.csv",
                "dataset": dataset,
                "line_no": line_no,
            }
            rows.append({"line_id": len(rows), **metadata, "raw_line": record})
    return rows


def make_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Create a data directory with the given rows. Unspecified tables are written empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""

    def sort_key(row: Sequence) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13) or (
                a != a and b != b
            )
        return a == b

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, column types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(as_tuples(actual), as_tuples(expected))


def read_csv_rows(csv_dir: Path) -> list[dict[str, str]]:
    """Read a directory's CSV files in filename order using Python's ``csv`` module."""
    rows = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def within_binomial_tolerance(successes: int, trials: int, p: float) -> bool:
    """Return whether a binomial count is within five standard deviations of its mean."""
    return abs(successes - trials * p) <= 1 + 5 * math.sqrt(trials * p * (1 - p))


def evaluate_column_function(
    spark: SparkSession, function: Callable, values: Sequence, data_type: str = "string"
) -> list:
    """Apply a column function to each value and collect the results."""
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def brute_force_mutual_information(pairs: Sequence[tuple]) -> tuple[float, float]:
    """Return the mutual information and mean marginal entropy of the observed pairs, in nats."""
    n = len(pairs)
    x_counts = Counter(x for x, _ in pairs)
    y_counts = Counter(y for _, y in pairs)
    joint_counts = Counter(pairs).items()
    mi = sum(
        count / n * math.log(count * n / (x_counts[x] * y_counts[y]))
        for (x, y), count in joint_counts
    )
    entropy_sum = -sum(
        count / n * math.log(count / n)
        for count in [*x_counts.values(), *y_counts.values()]
    )
    return mi, entropy_sum / 2


def assert_converged(points: np.ndarray, labels: Sequence[int], k: int) -> None:
    """Assert that no cluster is empty and every point is assigned to its nearest centroid."""
    labels = np.asarray(labels, dtype=int)
    k = min(k, len(np.unique(points, axis=0)))
    assert sorted(set(labels)) == list(range(k))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(k)])
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    assert (
        distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-3
    ).all()


def assert_fixed_point(
    points: np.ndarray, centroids: Sequence, sizes: list, inertia: float
) -> None:
    """Assert that each centroid is the mean of its cluster and that sizes and inertia match."""
    squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    assert np.bincount(labels).tolist() == sizes and min(sizes) > 0
    means = [points[labels == label].mean(axis=0) for label in range(len(centroids))]
    np.testing.assert_allclose(centroids, means, atol=1e-9)
    assert math.isclose(inertia, squared_distances.min(axis=1).sum(), abs_tol=1e-9)


def brute_force_knn_mutual_information(values: np.ndarray, labels: np.ndarray) -> float:
    """Compute the k-nearest-neighbour (k=3) estimate of mutual information, row by row."""
    harmonic = np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(values)))])
    total = 0.0
    for value, label in zip(values, labels, strict=True):
        distances = np.abs(values - value)
        same_class_distances = distances[labels == label]
        k = min(3, len(same_class_distances) - 1)
        count_in_radius = (distances < np.partition(same_class_distances, k)[k]).sum()
        total += (
            harmonic[k]
            - harmonic[len(same_class_distances)]
            - harmonic[count_in_radius]
        )
    return max(0.0, harmonic[len(values)] + total / len(values))


def balanced_accuracy(actual: Sequence[int], predicted: Sequence[int]) -> float:
    """Return the mean recall of the two classes."""
    actual, predicted = np.asarray(actual), np.asarray(predicted)
    return np.mean([(predicted[actual == label] == label).mean() for label in (0, 1)])
