"""Check jobs against hand-computed results for synthetic records with nulls, duplicates and ties."""

import math
from datetime import date

import pytest

from roadtoll.plans import (
    associations,
    audits,
    features,
    hazards,
    preprocessing,
    profiling,
    reports,
    speed_rule,
    time_clusters,
)
from tests.support import assert_same_rows, complete_row, make_data_dir


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


ACCIDENTS = [
    time_fields | outcome_fields
    for time_fields, outcome_fields in zip(
        make_records(
            "accident_no accident_date accident_time day_week_desc day_of_week light_condition",
            ("C1", date(2020, 1, 1), "9:30:00", "Monday", 5, 1),
            ("C2", date(2020, 1, 1), "09:00:00", "Monday", 2, 2),
            ("C3", date(2021, 3, 1), "18:00:00", "Sunday", 1, None),
            ("C4", None, "24:00:00", "Monday", None, 3),
            ("C5", date(2021, 3, 2), "9:05:00", "monday", 2, 3),
        ),
        make_records(
            "no_persons_killed no_persons_inj_2 no_persons_inj_3 no_persons severity"
            " speed_zone node_id accident_type_desc",
            (2, 1, 0, 4, 1, 100, 7, "Struck animal"),
            (0, 4, 0, 1, 2, 60, 5, "struck animal"),
            (1, None, 1, 0, 1, 60, 5, None),
            (None, 0, 0, None, 1, 999, 0, None),
            (0, 0, 2, 1, 3, 80, None, None),
        ),
        strict=True,
    )
]
PERSONS = make_records(
    "accident_no person_id vehicle_id sex age_group inj_level helmet_belt_worn"
    " road_user_type road_user_type_desc seating_position",
    ("C1", "A", "A", "M", "18-21", 1, "2", 2, "Drivers", None),
    ("C1", "A", "A", "M", "18-21", 1, "2", 2, "Drivers", None),
    ("C1", "1", "A", "F", "70+", 1, " 1", 3, "Passengers", "LF"),
    ("C1", "2", "A", "F", "70", 4, "1.0", None, None, None),
    ("C2", "1", None, "M", "18-21", None, None, 1, "Pedestrians", "NA"),
    ("C3", "B", "B", "M", "Unknown", 1, "9", 2, "Drivers", "D"),
    ("C4", "A", "A", "m", "30-39", 4, "7", 4, "Motorcyclists", None),
    ("C9", "A", "A", None, None, 4, "worn", 3, "Passengers", None),
)
VEHICLES = make_records(
    "accident_no vehicle_id vehicle_type vehicle_type_desc vehicle_body_style vehicle_make",
    ("C1", "A", 10, "Motor Cycle", None, "X"),
    ("C1", "A", 18, "Not Applicable", "SEDAN", "X"),
    ("C2", "A", 1, "Car", "SED", "Y"),
    ("C4", "A", 10, "Motor Cycle", None, "x"),
    ("C8", "A", None, None, None, None),
)
HOLIDAYS = make_records(
    "holiday_date national_holiday perth",
    ("1/1/2020", True, 1),
    ("1/1/2020", True, 1),
    ("1/3/2021", False, 1),
)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables = {
        "accident": ACCIDENTS,
        "person": PERSONS,
        "vehicle": VEHICLES,
        "holiday": HOLIDAYS,
    }
    data_dir = make_data_dir(tmp_path_factory.mktemp("worked"), **tables)
    return lambda job: job(spark, data_dir)


def assert_result_rows(result_df, *expected_rows: tuple) -> None:
    assert_same_rows(result_df.collect(), expected_rows)


def test_enclosure_uses_minimum_repaired_vehicle_type(run):
    assert_result_rows(
        run(preprocessing.classify_persons),
        ("C1", "A", "A", 1, 1, 1),
        ("C1", "A", "A", 1, 1, 1),
        ("C1", "1", "A", 1, 1, 0),
        ("C1", "2", "A", 1, 1, 0),
        ("C2", "1", None, None, 0, 2),
        ("C3", "B", "B", None, 2, 2),
        ("C4", "A", "A", 10, 0, 1),
        ("C9", "A", "A", None, 1, 2),
    )


def test_protection_shares_exclude_unknowns_from_denominators(run):
    assert_result_rows(
        run(preprocessing.protection_shares),
        (0, 2, 2 / 7, 0, 1, 1, 1.0),
        (1, 5, 5 / 7, 2, 2, 1, 0.5),
        (2, 1, None, 0, 0, 1, None),
    )


def test_link_audit_does_not_flag_pedestrians_or_null_person_counts(run):
    assert_result_rows(
        run(audits.link_audit),
        ("C1", True, 4, 4, 2, 1, 1, 0),
        ("C3", True, 0, 1, 0, 0, 0, 1),
        ("C5", True, 1, 0, 0, 0, 0, 0),
        ("C8", False, None, 0, 1, 0, 0, 0),
        ("C9", False, None, 1, 0, 0, 0, 1),
    )


def test_repair_audit_counts_changes_to_and_from_null(run):
    assert_result_rows(
        run(audits.repair_audit),
        ("accident", "day_of_week", "5", "2", 1),
        ("accident", "day_of_week", None, "2", 1),
        ("accident", "day_of_week", "2", None, 1),
        ("vehicle", "vehicle_body_style", "SEDAN", "SED", 1),
        ("vehicle", "vehicle_type_desc", "Not Applicable", "Car", 1),
        ("vehicle", "vehicle_type", "18", "1", 1),
        ("person", "seating_position", None, "D", 2),
        ("person", "seating_position", "NA", None, 1),
        ("person", "age_group", "Unknown", None, 1),
    )


def test_death_grid_weights_include_crashes_with_only_day_or_hour(run):
    sqrt_half = math.sqrt(0.5)
    assert_result_rows(
        run(time_clusters.death_grid),
        (
            9,
            2,
            1,
            2,
            2e8 / 9,
            0.97492791218,
            -0.22252093396,
            sqrt_half,
            -sqrt_half,
            1.0,
            -1.0,
        ),
        (18, 1, 1, 1, 1e8, 0.78183148247, 0.62348980186, -1.0, 0.0, -1.0, 1.0),
    )


def test_inverse_frequency_weight_is_null_only_when_its_key_is_null(run):
    assert_result_rows(
        run(features.inverse_frequency_weights),
        ("C1", 9, 2, 1e4 / 3, 1e4 / 3, 2e8 / 9),
        ("C2", 9, 2, 1e4 / 3, 1e4 / 3, 0.0),
        ("C3", 18, 1, 1e4, 1e4, 1e8),
        ("C4", None, 2, 1e4 / 3, None, None),
        ("C5", 9, None, None, 1e4 / 3, None),
    )


def test_outcome_flags_default_to_zero_and_ratios_propagate_null(run):
    assert_result_rows(
        run(features.accident_outcomes),
        ("C1", 1, 1, 0.5, 8),
        ("C2", 1, 0, 0.0, 8),
        ("C3", 0, 1, None, None),
        ("C4", 0, 0, None, None),
        ("C5", 0, 0, 0.0, 2),
    )


def test_unlisted_age_and_sex_categories_count_only_in_denominator(run):
    share_columns = ["unprotected_ratio", "age_18_21", "age_70_plus", "sex_f", "sex_m"]
    assert_result_rows(
        run(features.accident_person_shares).select(
            "accident_no", "persons", *share_columns
        ),
        ("C1", 4, 0.5, 0.5, 0.25, 0.5, 0.5),
        ("C2", 1, None, 1.0, 0.0, 0.0, 1.0),
        ("C3", 1, None, 0.0, 0.0, 0.0, 1.0),
        ("C4", 1, 1.0, 0.0, 0.0, 0.0, 0.0),
        ("C5", 0, None, None, None, None, None),
    )


def test_hazard_population_keeps_duplicates_and_unknown_road_users(run):
    assert_result_rows(
        run(hazards.hazard_population),
        ("C1", "A", 1, 100, 21, 1, 1, 8, 1),
        ("C1", "A", 1, 100, 21, 1, 1, 8, 1),
        ("C1", "1", 0, 100, 70, 0, 1, 8, 1),
        ("C1", "2", 0, 100, 70, 0, 1, 8, 1),
    )


def test_value_counts_use_raw_values(run):
    counts_df = run(profiling.value_counts)
    assert_result_rows(
        counts_df.filter("column_name in ('sex', 'seating_position', 'ejected_code')"),
        ("sex", "M", 4, 4 / 7),
        ("sex", "F", 2, 2 / 7),
        ("sex", "m", 1, 1 / 7),
        ("seating_position", "LF", 1, 1 / 3),
        ("seating_position", "NA", 1, 1 / 3),
        ("seating_position", "D", 1, 1 / 3),
    )


def test_distribution_percentages_exclude_nulls(run):
    comparison_df = run(profiling.compare_distributions)
    assert_result_rows(
        comparison_df.filter("column_name not in ('day_week_desc', 'speed_zone')"),
        ("accident_type_desc", "Struck animal", 1, 1, 50.0, 100.0),
        ("accident_type_desc", "struck animal", 1, 0, 50.0, 0.0),
        ("light_condition", "1", 1, 1, 25.0, 50.0),
        ("light_condition", "2", 1, 0, 25.0, 0.0),
        ("light_condition", "3", 2, 1, 50.0, 50.0),
    )


def test_vehicle_associations_keep_duplicate_vehicles_without_occupant_fan_out(run):
    outcome_entropy = math.log(3) - 2 / 3 * math.log(2)
    vehicle_type_mi = 2 * outcome_entropy - math.log(3)
    assert_result_rows(
        run(associations.vehicle_associations),
        ("vehicle_type", 3, 2, vehicle_type_mi, vehicle_type_mi / outcome_entropy),
        ("vehicle_body_style", 1, 1, 0.0, None),
        ("vehicle_make", 3, 2, outcome_entropy, 1.0),
        ("vehicle_model", 0, 0, None, None),
        ("vehicle_year_manuf", 0, 0, None, None),
    )


def test_threshold_search_breaks_ties_by_lowest_threshold(run):
    assert_result_rows(
        run(speed_rule.threshold_search),
        *((speed, 2, 2 / 3, 1.0, 0.5, speed == 30) for speed in (30, 40, 50, 60)),
        *((speed, 2, 0.5, 0.5, 0.5, False) for speed in (70, 80, 90, 100)),
        (110, 2, 0.0, 0.0, 0.0, False),
    )


def test_holiday_lethality_ignores_duplicate_holidays_and_other_cities(run):
    assert_result_rows(
        run(reports.holiday_lethality),
        (2020, 1, 1, 2, 1, 1, 2, 0.5),
        (2021, 0, 0, 2, 2, 1, 1, 0.5),
    )


def test_relative_risk_is_null_without_protected_baseline(run):
    assert_result_rows(
        run(reports.death_rates_by_protection),
        (100, 1, 1, 2, 2, 1.0, 2.0),
        (100, 1, 0, 2, 1, 0.5, 1.0),
        (60, 0, 2, 1, 0, 0.0, None),
        (60, 2, 2, 1, 1, 1.0, None),
    )


def test_worst_locations_breaks_ties_by_node_id_and_excludes_uncoded_nodes(run):
    assert_result_rows(run(reports.worst_locations), (5, 1, 2, 1, 8), (7, 2, 1, 1, 8))


def test_complete_case_loss_counts_sole_cause_only_for_rows_with_one_null(
    spark, tmp_path
):
    overrides = [
        {},
        {"sex": " "},
        {"sex": "NK"},
        {"sex": "NK"},
        {"sex": None, "ejected_code": None},
    ]
    data_dir = make_data_dir(
        tmp_path,
        accident=[complete_row("accident", day_of_week=None)],
        person=[complete_row("person", **override) for override in overrides],
    )
    loss_df = audits.complete_case_loss(spark, data_dir)
    assert_result_rows(
        loss_df.filter(
            "null_rows > 0 OR column_name IN ('day_of_week', 'unprotected', 'lamps')"
        ),
        ("accident", "day_of_week", 1, 1, 0, 0),
        ("person", "sex", 5, 2, 3, 2),
        ("person", "ejected_code", 5, 2, 1, 0),
        ("person", "unprotected", 5, 2, 0, 0),
        ("vehicle", "lamps", 0, 0, 0, 0),
    )
