"""Resumable pipeline that runs the study end to end."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadtoll import filesystem
from roadtoll.concurrency import run_concurrently
from roadtoll.operators.filtering import complete_cases
from roadtoll.operators.small_tables import create_literal_df
from roadtoll.plans import (
    associations,
    classification,
    hazards,
    preprocessing,
    regressions,
    time_clusters,
)
from roadtoll.records.balanced import (
    balanced_crashes,
    build_model_table_with_sample_flag,
    split_sample,
)
from roadtoll.records.features import motorists_in_fatal_crashes
from roadtoll.sources.tables import compute_input_signature
from roadtoll.workspace import resolve_output_folder

# A Phase maps names to mutually independent jobs. A ResultLoader reads an upstream job's result.
Phase = dict[str, Callable[[], DataFrame]]
ResultLoader = Callable[[str], DataFrame]


def run_full_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the tables once, then run the association, model and clustering jobs on the results.

    Each job's result is saved under ``results``, alongside the files that the job itself publishes.
    Rerunning with the same ``output_dir`` skips completed jobs, or raises ``ValueError`` if the
    input files have changed. Returns each job's ``status`` ("ran" or "skipped") and its row count.
    """
    folder = resolve_output_folder(spark, output_dir)
    signature = compute_input_signature(
        spark, data_dir, "accident", "person", "vehicle", "holiday"
    )
    if filesystem.list_child_names(spark, f"{folder}/_input") not in ([], [signature]):
        raise ValueError(
            f"{folder} holds a study of other input files. Choose a new folder."
        )
    filesystem.touch(spark, f"{folder}/_input/{signature}")

    def load_result(job: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/results/{job}")

    def run_or_skip(job: str, compute: Callable[[], DataFrame]) -> tuple[str, str, int]:
        success_marker = f"{folder}/_finished/{job}"
        if filesystem.exists(spark, success_marker):
            return job, "skipped", load_result(job).count()
        compute().write.parquet(f"{folder}/results/{job}", mode="overwrite")
        filesystem.touch(spark, success_marker)
        return job, "ran", load_result(job).count()

    phases = [
        _build_cleaning_phase(spark, data_dir, folder),
        _build_shared_inputs_phase(load_result),
        _build_analysis_phase(load_result, folder),
    ]
    job_statuses = []
    for phase in phases:
        job_statuses += run_concurrently(
            spark, (partial(run_or_skip, *step) for step in phase.items())
        )
    return create_literal_df(
        spark, job_statuses, "job string, status string, result_rows bigint"
    )


def _build_cleaning_phase(spark: SparkSession, data_dir: str, folder: str) -> Phase:
    return {
        "clean_vehicles": lambda: preprocessing.clean_vehicles(spark, data_dir, folder),
        "clean_persons": lambda: preprocessing.clean_persons(spark, data_dir, folder),
        "clean_accidents": lambda: preprocessing.clean_accidents(
            spark, data_dir, folder
        ),
    }


def _build_shared_inputs_phase(load_result: ResultLoader) -> Phase:
    load_accidents = partial(load_result, "clean_accidents")
    load_persons = partial(load_result, "clean_persons")
    return {
        "model_features": lambda: build_model_table_with_sample_flag(
            complete_cases(load_accidents()), complete_cases(load_persons())
        ),
        "balanced_crashes": lambda: balanced_crashes(load_accidents(), load_persons()),
        "death_grid": lambda: time_clusters.build_hour_of_week_grid(load_accidents()),
    }


def _build_analysis_phase(load_result: ResultLoader, folder: str) -> Phase:
    load_accidents = partial(load_result, "clean_accidents")
    load_persons = partial(load_result, "clean_persons")
    load_crash_sample = partial(load_result, "balanced_crashes")
    load_grid = partial(load_result, "death_grid")
    return {
        "evaluation_report": lambda: classification.publish_evaluation(
            split_sample(load_result("model_features")), folder
        ),
        "hazard_clusters": lambda: hazards.publish_hazard_clusters(
            motorists_in_fatal_crashes(load_accidents(), load_persons()), folder
        ),
        "crash_type_clusters": lambda: hazards.publish_crash_type_clusters(
            load_accidents(), folder
        ),
        "weighted_time_clusters": lambda: time_clusters.publish_weighted_clusters(
            load_grid(), folder
        ),
        "unweighted_time_clusters": lambda: time_clusters.publish_unweighted_clusters(
            load_grid(), folder
        ),
        "merged_time_clusters": lambda: time_clusters.publish_merged_clusters(
            load_grid(), folder
        ),
        "accident_associations": lambda: associations.publish_crash_associations(
            load_crash_sample(), folder
        ),
        "person_associations": lambda: associations.publish_person_associations(
            load_persons(), folder
        ),
        "fatal_ratio_regression": lambda: regressions.compare_models(
            load_crash_sample()
        ),
        "balanced_ols_diagnostics": lambda: regressions.diagnose_regression(
            load_crash_sample()
        ),
        "balanced_trend_line": lambda: regressions.fit_trend_lines(load_crash_sample()),
    }
