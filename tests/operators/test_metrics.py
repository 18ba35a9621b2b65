import pytest
from pyspark.sql import functions as F

from roadtoll.operators import metrics
from roadtoll.operators.small_tables import create_literal_df


def make_predictions_df(spark, rows):
    return create_literal_df(spark, rows, "label int, prediction int, held_out boolean")


def test_metrics_match_known_values(spark):
    test_rows = (
        [(1, 1, True)] * 45
        + [(1, 0, True)] * 15
        + [(0, 1, True)] * 30
        + [(0, 0, True)] * 110
    )
    df = make_predictions_df(spark, test_rows + [(1, 1, False)] * 9 + [(0, 1, False)])
    assert metrics.evaluate(df, "label", F.col("held_out")).first() == pytest.approx(
        (10, 200, 90.0, 77.5, 12.5, 45, 15, 30, 110, 0.6, 0.75, 2 / 3)
    )


def test_undefined_scores_are_zero_and_undefined_accuracy_is_null(spark):
    scores = metrics.evaluate(
        make_predictions_df(spark, [(0, 0, True)]), "label", F.col("held_out")
    ).first()
    assert (scores.precision_score, scores.recall_score, scores.f1_score) == (0, 0, 0)
    assert (scores.train_accuracy, scores.test_accuracy, scores.accuracy_gap) == (
        None,
        100,
        None,
    )


def test_mark_best_breaks_ties_by_smallest_hyperparameters(spark):
    rows = [(6, 20, 0.7), (5, 60, 0.7), (5, 40, 0.7), (4, 20, 0.6)]
    results = create_literal_df(spark, rows, "depth int, trees int, f1 double")
    best = metrics.mark_best(results, "f1", ["depth", "trees"]).filter("is_best")
    assert best.select("depth", "trees").collect() == [(5, 40)]
