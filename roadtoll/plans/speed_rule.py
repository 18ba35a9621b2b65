"""Jobs that evaluate a speed zone threshold as a predictor of lethal crashes.

This rule is the baseline for the trained models.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions import crash
from roadtoll.functions.recoding import flag
from roadtoll.operators import metrics
from roadtoll.records.features import LABEL
from roadtoll.sources.tables import load_table

LETHAL_SPEED_THRESHOLD = 80
CANDIDATE_THRESHOLDS = range(30, 120, 10)
TEST_START_DATE = date(2022, 1, 1)
YEAR_FOLDS = 4


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: int = LETHAL_SPEED_THRESHOLD
) -> DataFrame:
    """Compute the lethality confusion matrix for each year, including zero-count cells."""
    predictions = _predict(_load_dated_crashes(spark, data_dir), F.lit(threshold))
    return metrics.confusion_cells(predictions, LABEL, ["accident_year"], "accidents")


def classification_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: int = LETHAL_SPEED_THRESHOLD,
    first_test_day: date = TEST_START_DATE,
) -> DataFrame:
    """Compute the rule's train and test accuracy and test metrics, using a date-based split."""
    predictions = _predict(_load_dated_crashes(spark, data_dir), F.lit(threshold))
    return metrics.evaluate(
        predictions, LABEL, is_test=F.col("accident_date") >= first_test_day
    )


def threshold_search(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Find the speed threshold with the best mean F1 across four year-based folds."""
    # Evaluate thresholds on counts pre-aggregated by speed zone, so the table is scanned only once.
    speed_zone_counts = (
        _load_dated_crashes(spark, data_dir)
        .groupBy(
            F.pmod("accident_year", F.lit(YEAR_FOLDS)).alias("fold"),
            "speed_zone",
            LABEL,
        )
        .count()
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
    )
    counts = (
        _predict(speed_zone_counts, F.col("threshold"))
        .groupBy("threshold", "fold")
        .agg(*metrics.confusion_counts(LABEL, rows=F.col("count")))
    )
    return metrics.mark_best(
        metrics.average_folds(counts, "threshold"), "mean_f1", ["threshold"]
    )


def _load_dated_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load_table(spark, data_dir, "accident")
        .filter(crash.is_in_model_speed_range() & F.isnotnull("accident_date"))
        .withColumns(
            {"accident_year": F.year("accident_date"), LABEL: crash.is_lethal()}
        )
    )


def _predict(crashes: DataFrame, threshold: Column) -> DataFrame:
    return crashes.withColumn("prediction", flag(F.col("speed_zone") >= threshold))
