"""Check that the jobs' physical plans scale to large inputs."""

import re

import pytest

from roadtoll.plans import (
    audits,
    features,
    hazards,
    preprocessing,
    profiling,
    reports,
    samples,
)


@pytest.fixture
def plan_of(spark, small_dir, configure, capsys):
    """Return a function that captures a job's physical plan with auto-broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(job) -> str:
        job(spark, small_dir).explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        return plan

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        preprocessing.clean_vehicles,
        features.encode_accidents,
        features.minmax_scale,
        features.factorize_categories,
        features.inverse_frequency_weights,
        samples.sample_exact,
        samples.undersample_negatives,
        samples.stratified_split,
        samples.stratified_folds,
    ],
)
def test_plan_has_no_shuffle(plan_of, job):
    assert count_shuffles(plan_of(job)) == 0


def test_person_aggregation_reuses_join_shuffle(plan_of):
    plan = plan_of(features.accident_person_shares)
    assert (
        count_shuffles(plan) == 2 and "ReadSchema: struct<accident_no:string>" in plan
    )


def test_link_audit_has_no_joins(plan_of):
    assert "Join" not in plan_of(audits.link_audit)


def test_filters_are_pushed_down_to_both_join_inputs(plan_of):
    plan = plan_of(hazards.hazard_population)
    assert "EqualTo(severity,1)" in plan and "In(sex, [F,M])" in plan


def test_top_n_avoids_global_sort(plan_of):
    plan = plan_of(reports.worst_locations)
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 1


def test_death_rates_scan_each_table_once(plan_of):
    scanned_tables = re.findall(
        r"Location: .*/(\w+)\.parquet", plan_of(reports.death_rates_by_protection)
    )
    assert sorted(scanned_tables) == ["accident", "person", "vehicle"]


@pytest.mark.parametrize(
    "job", [profiling.approx_group_medians, profiling.approx_distinct_counts]
)
def test_approximate_aggregations_do_not_coalesce_input_partitions(plan_of, job):
    assert not re.search(r"^\(\d+\) Coalesce", plan_of(job), re.MULTILINE)
