"""Check that large inputs are split into more tasks of bounded size without changing results."""

from pyspark.sql import functions as F

from roadtoll.operators import copies
from roadtoll.plans.audits import link_audit
from roadtoll.plans.audits_sql import LINK_AUDIT
from roadtoll.plans.stability import association_stability
from roadtoll.records import persons
from roadtoll.records.cleaning import Cleaning
from roadtoll.records.features import build_model_table
from roadtoll.sources.tables import load_tables
from roadtoll.workspace import stage
from tests import support


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_person_vehicle_join_uses_shuffled_hash_join(
    spark, awkward_dir, limit_tasks, capsys
):
    person_df, vehicle_df = load_tables(spark, awkward_dir, "person", "vehicle")
    expected = persons.clean(person_df, vehicle_df).collect()
    limit_tasks(person_df.count() // 8)
    support.assert_same_rows(persons.clean(person_df, vehicle_df).collect(), expected)
    plan = get_query_plan(persons.classify(person_df, vehicle_df), capsys)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_crash_person_join_uses_shuffled_hash_join(
    spark, tiny_dir, limit_tasks, capsys
):
    crash_df, person_df = Cleaning().model_inputs(spark, tiny_dir)
    expected = build_model_table(crash_df, person_df).collect()
    limit_tasks(person_df.count() // 8)
    model_df = build_model_table(crash_df, person_df)
    plan = get_query_plan(model_df, capsys)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    support.assert_same_rows(model_df.collect(), expected)


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_link_audit_bounds_partition_size(spark, tmp_path, limit_tasks):
    # These crashes have no person records, so the audit reports all of them.
    crashes = [{"accident_no": f"C{index}"} for index in range(4000)]
    limit_tasks(100)
    audit_df = link_audit(spark, support.make_data_dir(tmp_path, accident=crashes))
    assert audit_df.count() == 4000 and max_partition_rows(audit_df) <= 150


def test_link_audit_matches_sql_with_bounded_partitions(
    spark, awkward_dir, tiny_dir, limit_tasks
):
    for data_dir in (awkward_dir, tiny_dir):
        limit_tasks(load_tables(spark, data_dir, "person")[0].count() // 4)
        support.assert_matches_sql(link_audit(spark, data_dir), LINK_AUDIT, data_dir)


def test_stability_numbers_duplicates_in_bounded_tasks(
    spark, tiny_dir, limit_tasks, monkeypatch
):
    expected = association_stability(spark, tiny_dir, runs=3).collect()
    partition_sizes = []

    def measure_and_stage(df):
        partition_sizes.append(max_partition_rows(df))
        return stage(df)

    limit_tasks(300)
    monkeypatch.setattr(copies, "stage", measure_and_stage)
    support.assert_same_rows(
        association_stability(spark, tiny_dir, runs=3).collect(), expected
    )
    assert max(partition_sizes) <= 450
