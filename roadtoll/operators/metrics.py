"""Binary classification metrics for 0/1 predictions, with 1 as the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.functions.numeric import sum_or_zero
from roadtoll.functions.recoding import named

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_CELLS = {"tp": (1, 1), "fn": (1, 0), "fp": (0, 1), "tn": (0, 0)}
SCORES = ("f1_score", "recall_score", "precision_score")
ACCURACIES = ("train_accuracy", "test_accuracy", "accuracy_gap")

# Scores that are equal when rounded to this many decimals are treated as ties.
TIE_DECIMALS = 12


def confusion_counts(label: str, rows: Column | None = None) -> list[Column]:
    """Return ``tp``, ``fn``, ``fp`` and ``tn`` aggregates for the ``prediction`` column.

    ``rows`` is the frequency weight of each row, and defaults to 1.
    """
    rows = F.lit(1) if rows is None else rows
    return [
        sum_or_zero(
            F.when((F.col(label) == actual) & (F.col("prediction") == predicted), rows)
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_cells(
    df: DataFrame, label: str, by: Sequence[str], name: str
) -> DataFrame:
    """Return each group's confusion matrix as four rows, including cells with a zero count."""
    cells = (
        F.struct(
            *named(
                {"actual": F.lit(actual), "predicted": F.lit(pred), name: F.col(cell)}
            )
        )
        for cell, (actual, pred) in CONFUSION_CELLS.items()
    )
    return (
        df.groupBy(*by)
        .agg(*confusion_counts(label))
        .select(*by, F.inline(F.array(*cells)))
    )


def with_scores(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to confusion counts. Undefined scores default to 0."""
    tp, fn, fp = F.col("tp"), F.col("fn"), F.col("fp")
    scores = {
        "precision_score": F.try_divide(tp, tp + fp),
        "recall_score": F.try_divide(tp, tp + fn),
        "f1_score": F.try_divide(2 * tp, 2 * tp + fp + fn),
    }
    return counts.withColumns(scores).fillna(0.0, list(scores))


def evaluate(df: DataFrame, label: str, is_test: Column) -> DataFrame:
    """Return one row with train and test accuracy, in percent, and the test set scores."""
    is_correct = F.col(label) == F.col("prediction")

    def accuracy(in_split: Column) -> Column:
        return F.try_divide(
            100.0 * F.count_if(in_split & is_correct), F.count_if(in_split)
        )

    metrics = {
        "train_rows": F.count_if(~is_test),
        "test_rows": F.count_if(is_test),
        "train_accuracy": accuracy(~is_test),
        "test_accuracy": accuracy(is_test),
        "accuracy_gap": accuracy(~is_test) - accuracy(is_test),
    }
    return with_scores(
        df.agg(*named(metrics), *confusion_counts(label, is_test.cast("int")))
    )


def average_folds(counts: DataFrame, param_col: str) -> DataFrame:
    """Return unweighted mean scores, given one row of counts per hyperparameter value and fold."""

    def mean(score: str) -> Column:
        # Sum in sorted order so that equal sets of scores give identical floating-point means.
        sorted_scores = F.sort_array(F.collect_list(score))
        total = F.aggregate(sorted_scores, F.lit(0.0), lambda acc, x: acc + x)
        return (total / F.count("*")).alias(f"mean_{score.removesuffix('_score')}")

    num_folds = F.count("*").cast("int").alias("folds")
    return with_scores(counts).groupBy(param_col).agg(num_folds, *map(mean, SCORES))


def mark_best(results: DataFrame, score: str, param_cols: Sequence[str]) -> DataFrame:
    """Add ``is_best``, given one row per hyperparameter combination. Smaller values win ties."""
    rank_window = Window.orderBy(F.round(score, TIE_DECIMALS).desc(), *param_cols)
    return results.withColumn("is_best", F.row_number().over(rank_window) == 1)
