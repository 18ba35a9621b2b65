"""Streaming jobs that process each crash message exactly once, even if it is redelivered."""

from pyspark.sql import DataFrame, SparkSession

from roadtoll import filesystem
from roadtoll.operators.sampling import undersample
from roadtoll.operators.trees import Classifier, Examples, TrainingSet
from roadtoll.records import accidents
from roadtoll.records.features import (
    ACCIDENT_FEATURES,
    LABEL,
    build_accident_only_table,
)
from roadtoll.sources.tables import load_table, stream_table
from roadtoll.streaming.runner import append_deduplicated
from roadtoll.workspace import resolve_output_folder

TRIAGE_TREE_DEPTH = 6


def stream_clean_accidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean and deduplicate incoming crash messages, and append them to ``cleaned_messages``."""
    messages = stream_table(spark, data_dir, "accident_revision", files_per_batch)
    cleaned = accidents.clean(
        messages.drop("revised_at", "received_at"),
        load_table(spark, data_dir, "holiday"),
    )
    path = f"{resolve_output_folder(spark, output_dir)}/cleaned_messages"
    return append_deduplicated(cleaned, "revision_id", path)


def stream_score_accidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score crash messages for fatality risk before person records are available.

    The first run fits and saves a decision tree on historical crashes, and later runs reuse it.
    Messages that can be scored are deduplicated and appended to ``scored_messages``.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/scored_messages"
    model = _load_or_fit_triage_tree(
        load_table(spark, data_dir, "accident"), f"{path}/model"
    )
    messages = stream_table(spark, data_dir, "accident_revision", files_per_batch)
    scored = model.predict(
        build_accident_only_table(messages, keep=["revision_id", "accident_no"])
    )
    return append_deduplicated(scored.drop(*ACCIDENT_FEATURES), "revision_id", path)


def _load_or_fit_triage_tree(history: DataFrame, path: str) -> Classifier:
    spark = history.sparkSession
    marker = f"{path}/_finished"
    key = ["accident_no"]
    if filesystem.exists(spark, marker):
        return Classifier.load(path)
    sample = undersample(build_accident_only_table(history, key), LABEL, key).filter(
        "in_sample"
    )
    model = TrainingSet(Examples(sample, LABEL, key), ACCIDENT_FEATURES).fit_tree(
        TRIAGE_TREE_DEPTH
    )
    model.save(path)
    filesystem.touch(spark, marker)
    return model
