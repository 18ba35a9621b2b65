"""Hand-computed statistics and ingestion results for eight synthetic crashes and a few CSV lines."""

from datetime import date
from math import log, sqrt

import pytest

from roadtoll.plans import (
    associations,
    hazards,
    ingestion,
    profiling,
    reports,
    speed_rule,
)
from tests.support import complete_row, read_csv_rows, make_extract_lines, make_data_dir

# The first four crashes are lethal. Type predicts this fully, speed partly and geometry not at all.
COLUMNS = {
    "accident_no": ["C1", "C2", "C3", "C4", "C5", "C6", "C7", "C8"],
    "accident_date": [
        date(2020 + year_offset, 1, 1) for year_offset in (1, 2, 2, 2, 1, 2, 2, 1)
    ],
    "no_persons_killed": [1, 1, 1, 2, 0, 0, 0, 0],
    "no_persons": [1, 3, 8, 2, 1, 1, 1, 1],
    "severity": [1, 1, 1, 1, 2, 2, 3, 3],
    "accident_type": [1, 1, 1, 1, 2, 2, 2, 2],
    "speed_zone": [100, 100, 60, 60, 60, 60, 20, 20],
    "road_geometry": [1, 5, 1, 5, 1, 5, 1, 5],
}
# Belt code of the single person in each crash. Code 2 means unprotected.
BELTS = "22212111"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rows = [
        dict(zip(COLUMNS, row, strict=True))
        for row in zip(*COLUMNS.values(), strict=True)
    ]
    return make_data_dir(
        tmp_path_factory.mktemp("worked"),
        accident=[complete_row("accident", **row) for row in rows],
        person=[
            complete_row(
                "person", accident_no=row["accident_no"], helmet_belt_worn=belt
            )
            for row, belt in zip(rows, BELTS, strict=True)
        ],
        extract_line=make_extract_lines(
            accident=[
                {
                    "accident_no": "007",
                    "accident_date": "2020-02-29",
                    "speed_zone": " 60.0 ",
                },
                {
                    "accident_no": "8",
                    "accident_date": "2021-02-29",
                    "rma": '"a, ""b"""\r',
                },
                {
                    "accident_no": '"NaN"',
                    "speed_zone": 80,
                    "severity": "1.5",
                    "node_id": 2**40,
                },
                "too,few",
                "\r",
            ],
            vehicle=[
                {
                    "vehicle_id": " A",
                    "vehicle_year_manuf": "1996.0",
                    "vehicle_power": "7.5",
                },
                {
                    "vehicle_id": "B",
                    "vehicle_year_manuf": "#VALUE!",
                    "tare_weight": 2**31,
                },
                {"vehicle_id": '"unclosed'},
            ],
        ),
    )


@pytest.fixture
def result_of(spark, data_dir):
    """Run a job and return its rows as approximate values keyed by their leading columns."""

    def run_job(job, num_keys: int = 1) -> dict:
        rows = job(spark, data_dir).collect()
        keys = (row[0] if num_keys == 1 else row[:num_keys] for row in rows)
        return {
            key: pytest.approx(row[num_keys:])
            for key, row in zip(keys, rows, strict=True)
        }

    return run_job


def collect_non_null_values(df, sort_column: str) -> list[dict]:
    rows = df.orderBy(sort_column).collect()
    return [
        {name: row[name] for name in df.columns if row[name] is not None}
        for row in rows
    ]


def test_infer_csv_schema(result_of):
    actual = result_of(ingestion.infer_csv_schema, 2)
    assert len(actual) == 23 + 37
    assert actual["accident", "accident_no"] == ("bigint", 1, 2, 0, 0)
    assert actual["accident", "speed_zone"] == ("double", 1, 1, 1, 0)
    assert actual["accident", "dca_code"] == (None, 3, 0, 0, 0)
    assert actual["vehicle", "vehicle_year_manuf"] == ("string", 0, 0, 1, 1)


def test_ingest_accident_csv(spark, data_dir):
    assert collect_non_null_values(
        ingestion.ingest_accident_csv(spark, data_dir), "accident_no"
    ) == [
        {"speed_zone": 80, "node_id": 2**40},
        {"accident_no": "007", "accident_date": date(2020, 2, 29), "speed_zone": 60},
        {"accident_no": "8", "rma": 'a, "b"'},
    ]


def test_ingest_vehicle_csv(spark, data_dir):
    assert collect_non_null_values(
        ingestion.ingest_vehicle_csv(spark, data_dir), "vehicle_id"
    ) == [
        {"vehicle_id": " A", "vehicle_year_manuf": 1996, "vehicle_power": 7.5},
        {"vehicle_id": "B"},
    ]


def test_column_entropy(result_of):
    actual = result_of(profiling.column_entropy)
    assert len(actual) == 22
    assert actual["severity"] == (8, 3, 2, 1.5)
    assert actual["accident_type"] == (8, 2, 4, 1.0)
    assert actual["rma"] == (8, 1, 8, 0.0)


def test_group_profiles(result_of):
    actual = result_of(profiling.group_profiles, 2)
    assert actual[1, "speed_zone"] == (4, 80, 80, sqrt(1600 / 3), 60, 100)
    assert actual[2, "no_persons"] == (4, 1, 1, 0, 1, 1)
    # The ratios 1, 1/3, 1/8 and 1 are first rounded to 1, 0.33, 0.12 and 1.
    assert actual[1, "fatal_ratio"] == (4, 0.6125, 0.665, sqrt(0.622675 / 3), 0.12, 1)


def test_mutual_information_matrix(result_of):
    actual = result_of(associations.mutual_information_matrix, 2)
    assert len(actual) == 15
    assert actual["accident_type", "is_lethal"] == (8, log(2), 1)
    assert actual["accident_type", "severity"] == (8, log(2), 1 / 1.25)
    assert actual["at_intersection", "is_lethal"] == (8, 0, 0)
    expected_mi = 3 / 4 * log(3 / 2) + 1 / 4 * log(1 / 2)
    assert actual["unprotected_ratio", "is_lethal"] == (
        8,
        expected_mi,
        expected_mi / log(2),
    )


def test_chi_square_tests(result_of):
    actual = result_of(associations.chi_square_tests)
    # Four cells deviate by 2 from an expected 2. Yates' correction makes that 1.5 (2x2 table only).
    assert actual["accident_type"] == (8, 1, 4 * 1.5**2 / 2)
    assert actual["speed_zone"] == (8, 2, 4)
    assert actual["road_geometry"] == (8, 1, 0)
    assert actual["light_condition"] == (8, 0, 0)


def test_cramers_v_matrix(result_of):
    actual = result_of(associations.cramers_v_matrix, 2)
    assert len(actual) == 36
    assert actual["accident_type", "severity"] == (
        8,
        2,
        3,
        8,
        sqrt((1 - 2 / 7) / (6 / 7)),
    )
    assert actual["accident_type", "speed_zone"] == (8, 2, 3, 4, 0.5)
    assert actual["accident_type", "road_geometry"] == (8, 2, 2, 0, 0)
    assert actual["accident_type", "rma"] == (8, 2, 1, 0, None)


def test_assign_clusters(result_of):
    actual = result_of(hazards.assign_clusters)
    # A speed of 60 scales to 0.5, which is equidistant from the low- and high-speed centroids.
    assignments = zip(
        COLUMNS["speed_zone"], BELTS, [3, 3, 2, 0, 2, 0, 0, 0], strict=True
    )
    expected = [
        ("x", speed, int(belt) - 1, cluster, 1 / 16)
        for speed, belt, cluster in assignments
    ]
    assert [actual[accident_no] for accident_no in COLUMNS["accident_no"]] == expected


def test_confusion_matrix(result_of):
    counts_by_year = {2021: (1, 0, 0, 2), 2022: (1, 2, 0, 2)}
    assert result_of(speed_rule.confusion_matrix, 3) == {
        (year, *labels): (count,)
        for year, counts in counts_by_year.items()
        for labels, count in zip([(1, 1), (1, 0), (0, 1), (0, 0)], counts, strict=True)
    }


def test_classification_scores(result_of):
    scores = (5, 100, 60, 40, 1, 2, 0, 2, 1, 1 / 3, 1 / 2)
    assert result_of(speed_rule.classification_scores) == {3: scores}


def test_export_sorted_groups(spark, data_dir, tmp_path):
    df = reports.export_sorted_groups(spark, data_dir, str(tmp_path))
    sorted_rows = (
        df.orderBy("severity", "position").select("accident_no", "position").collect()
    )
    accident_numbers, positions = zip(*sorted_rows, strict=True)
    assert accident_numbers == ("C2", "C3", "C4", "C1", "C6", "C5", "C7", "C8")
    assert positions == (1, 2, 3, 4, 1, 2, 1, 2)
    written_rows = read_csv_rows(tmp_path / "accidents_by_severity/severity=1")
    assert [row["fatal_ratio"] for row in written_rows] == [
        "0.33",
        "0.12",
        "1.0",
        "1.0",
    ]
