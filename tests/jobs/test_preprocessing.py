import gzip
from collections import Counter
from datetime import date

import pytest

from roadtoll.operators.filtering import complete_cases
from roadtoll.plans import preprocessing
from roadtoll.plans.preprocessing_sql import UNIMPUTED_PERSONS
from roadtoll.records import persons, vehicles
from roadtoll.records.cleaning import Cleaning
from roadtoll.sources.csv_files import read_csv_lossless
from roadtoll.sources.tables import load_table, load_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_data_dir,
    within_binomial_tolerance,
)

UNKNOWN = 2


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_clean_persons_imputes_only_unknown_flags(spark, request, data):
    data_dir = request.getfixturevalue(data)
    cleaned = preprocessing.clean_persons(spark, data_dir).collect()
    unimputed = connect_duckdb(data_dir).sql(UNIMPUTED_PERSONS).fetchall()
    assert Counter(row[:-2] for row in cleaned) == Counter(
        row[:-2] for row in unimputed
    )

    original_flags = {row[:-2]: row[-2:] for row in unimputed}
    for row in cleaned:
        for original, final in zip(original_flags[row[:-2]], row[-2:], strict=True):
            assert final in (0, 1) and original in (final, UNKNOWN)


@pytest.mark.parametrize(
    ("invert", "in_cabin", "outside"), [(False, 0.1, 0.6), (True, 0.9, 0.4)]
)
def test_duplicate_persons_are_imputed_independently_at_observed_rates(
    spark, tmp_path, invert, in_cabin, outside
):
    def make_persons(count, road_user, belt):
        person = {"road_user_type_desc": road_user, "helmet_belt_worn": belt}
        return [{"accident_no": "C1", "person_id": "1", **person}] * count

    enclosed = make_persons(720, "Passengers", "1") + make_persons(
        80, "Passengers", "2"
    )
    exposed = make_persons(80, "Bicyclists", "6") + make_persons(120, "Bicyclists", "7")
    data_dir = make_data_dir(
        tmp_path, person=enclosed + exposed + make_persons(5000, "Drivers", "9")
    )
    cleaned_df = preprocessing.clean_persons(spark, data_dir, invert_protection=invert)
    imputed_df = cleaned_df.filter("helmet_belt_worn = 9")
    counts = Counter(map(tuple, imputed_df.select(*persons.FLAGS).collect()))

    assert within_binomial_tolerance(counts[1, 0] + counts[1, 1], 5000, 0.8)
    assert within_binomial_tolerance(
        counts[1, 1], counts[1, 0] + counts[1, 1], in_cabin
    )
    assert within_binomial_tolerance(counts[0, 1], counts[0, 0] + counts[0, 1], outside)


def test_flags_stay_unknown_without_observed_values(spark, tmp_path):
    data_dir = make_data_dir(tmp_path, person=[{"accident_no": "C1", "person_id": "1"}])
    assert preprocessing.clean_persons(spark, data_dir).first()[-2:] == (
        UNKNOWN,
        UNKNOWN,
    )


def test_imputation_is_independent_of_row_order_projection_and_filtering(
    spark, awkward_dir
):
    person_df, vehicle_df = load_tables(spark, awkward_dir, "person", "vehicle")
    full_df = persons.clean(person_df, vehicle_df)
    columns = ["accident_no", *persons.FLAGS]
    reordered_df = persons.clean(person_df.repartition(5), vehicle_df, ["accident_no"])
    assert_same_rows(reordered_df.collect(), full_df.select(*columns).collect())
    complete_df = persons.clean(
        person_df, vehicle_df, ["accident_no"], required=person_df.columns
    )
    assert_same_rows(
        complete_df.collect(), complete_cases(full_df).select(*columns).collect()
    )


def test_shuffles_only_rows_to_impute_and_stages_only_requested_rows(
    spark, tiny_dir, monkeypatch
):
    captured_inputs = {}

    def spy_on(name: str):
        original = getattr(persons, name)
        monkeypatch.setattr(
            persons, name, lambda df: original(captured_inputs.setdefault(name, df))
        )

    spy_on("stage")
    spy_on("number_copies")
    motorists_df = (
        Cleaning().motorists(spark, tiny_dir).select("accident_no", "person_id")
    )
    staged_df = (
        captured_inputs["stage"].select("accident_no", "person_id").dropna("all")
    )
    assert_same_rows(staged_df.collect(), motorists_df.collect())
    numbered_rows = captured_inputs["number_copies"].select(*persons.FLAGS).collect()
    assert numbered_rows and all(None in tuple(flags) for flags in numbered_rows)


def test_vehicle_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = vehicles.clean(load_table(spark, awkward_dir, "vehicle"))
    assert vehicles.clean(cleaned_df).exceptAll(cleaned_df).isEmpty()


def test_public_holiday_flag_uses_selected_city(spark, tmp_path):
    crashes = [{"accident_no": "C1", "accident_date": date(2020, 3, 2)}]
    holidays = [{"holiday_date": "2/3/2020", "perth": 1}]
    data_dir = make_data_dir(tmp_path, accident=crashes, holiday=holidays)
    assert preprocessing.clean_accidents(spark, data_dir).first().public_holiday == 0
    assert (
        preprocessing.clean_accidents(spark, data_dir, city="perth")
        .first()
        .public_holiday
        == 1
    )


def test_cleaning_counts_match_for_csv_and_parquet(spark, tiny_dir, tmp_path):
    for name in ("accident", "person", "vehicle", "holiday"):
        connect_duckdb(tiny_dir).execute(f"COPY {name} TO '{tmp_path / name}.csv'")
    from_csv, from_parquet = (
        preprocessing.preprocess_all(spark, data_dir).collect()
        for data_dir in (
            str(tmp_path),
            tiny_dir,
        )
    )
    assert from_csv == from_parquet


def test_output_tables_round_trip_after_overwrite(
    spark, awkward_dir, tiny_dir, tmp_path
):
    preprocessing.preprocess_all(spark, tiny_dir, str(tmp_path))
    preprocessing.preprocess_all(spark, awkward_dir, str(tmp_path))
    for name, (clean, inputs) in preprocessing.CLEANING_TASKS.items():
        cleaned_df = clean(*load_tables(spark, awkward_dir, *inputs))
        all_rows, complete_rows = (
            read_csv_lossless(
                spark, str(tmp_path / subdir), cleaned_df.schema
            ).collect()
            for subdir in (name, f"{name}_complete")
        )
        assert_same_rows(all_rows, cleaned_df.collect())
        assert_same_rows(
            complete_rows, [row for row in all_rows if None not in tuple(row)]
        )


def test_unknown_task_is_rejected_before_writing_output(spark, tiny_dir, tmp_path):
    with pytest.raises(ValueError, match="bicycle"):
        preprocessing.preprocess_all(
            spark, tiny_dir, str(tmp_path), tasks=["vehicle", "bicycle"]
        )
    assert not list(tmp_path.iterdir())


def test_missing_age_groups_are_imputed_within_road_user_type(spark, awkward_dir):
    rows = preprocessing.impute_by_group(spark, awkward_dir).collect()
    assert len(rows) == load_table(spark, awkward_dir, "person").count()
    observed = {
        (row.road_user_type, row.known_age_group) for row in rows if row.known_age_group
    }
    assert any(row.was_imputed for row in rows)
    for row in rows:
        assert row.was_imputed == (
            row.known_age_group is None and row.road_user_type is not None
        )
        if row.was_imputed:
            assert (row.road_user_type, row.filled_age_group) in observed
        else:
            assert row.filled_age_group == row.known_age_group != "NK"


def test_compressed_output_matches_uncompressed_output(spark, tiny_dir, tmp_path):
    gzip_dir = tmp_path / "packed"
    plain_dir = tmp_path / "plain"
    summary = preprocessing.preprocess_all(spark, tiny_dir, str(gzip_dir)).collect()
    preprocessing.preprocess_all(spark, tiny_dir, str(plain_dir), compression=None)

    def get_size(output_dir) -> int:
        return sum(path.stat().st_size for path in output_dir.glob("*/part-*"))

    def split_headers_and_rows(texts) -> tuple[set, Counter]:
        files = [text.splitlines() for text in texts]
        return {file[0] for file in files}, Counter(
            line for file in files for line in file[1:]
        )

    assert len(summary) == 6 and 3 * get_size(gzip_dir) < get_size(plain_dir)
    for name, *_ in summary:
        actual = [
            gzip.decompress(path.read_bytes())
            for path in gzip_dir.glob(f"{name}/*.csv.gz")
        ]
        expected = [path.read_bytes() for path in plain_dir.glob(f"{name}/*.csv")]
        assert actual and split_headers_and_rows(actual) == split_headers_and_rows(
            expected
        )
