import math

import numpy as np
import pytest
from roadtoll.plans.features import model_features
from roadtoll.plans.features_sql import UNSAMPLED_MODEL_FEATURES
from roadtoll.records.features import LABEL, MODEL_FEATURES, RECORDED_FEATURES
from tests.support import (
    connect_duckdb,
    make_data_dir,
)


@pytest.fixture(scope="module")
def sample(spark, small_dir):
    return model_features(spark, small_dir).where("in_sample").toPandas()


@pytest.fixture(scope="module")
def sizes(sample):
    test_size = math.ceil(len(sample) / 5)
    validation_size = math.ceil((len(sample) - test_size) / 5)
    return {
        "test": test_size,
        "validation": validation_size,
        "train": len(sample) - test_size - validation_size,
    }


def assert_scores_match_counts(scores: dict):
    tp, fn, fp, tn = (scores[key] for key in ("tp", "fn", "fp", "tn"))
    assert tp + fn + fp + tn == scores["test_rows"] and abs(tp + fn - fp - tn) <= 1
    assert scores["f1_score"] == pytest.approx(2 * tp / (2 * tp + fp + fn))
    assert scores["test_accuracy"] == pytest.approx(
        100 * (tp + tn) / scores["test_rows"]
    )
    assert scores["accuracy_gap"] == pytest.approx(
        scores["train_accuracy"] - scores["test_accuracy"]
    )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_model_features(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = (
        model_features(spark, data_dir).toPandas().set_index("accident_no").sort_index()
    )
    expected = (
        connect_duckdb(data_dir)
        .sql(UNSAMPLED_MODEL_FEATURES)
        .df()
        .set_index("accident_no")
        .sort_index()
    )
    assert (
        list(actual.columns)
        == [
            *MODEL_FEATURES,
            LABEL,
            "in_sample",
        ]
        and len(MODEL_FEATURES) == 48
    )
    assert list(actual.index) == list(expected.index) != []
    exact_columns = [*RECORDED_FEATURES, LABEL]
    np.testing.assert_allclose(
        actual[exact_columns], expected[exact_columns], rtol=1e-9
    )
    assert actual.unprotected_ratio.between(
        expected.least_unprotected_ratio, expected.greatest_unprotected_ratio
    ).all()
    lethal = actual[actual.is_lethal == 1]
    non_lethal = actual[actual.is_lethal == 0]
    assert lethal.in_sample.all() and non_lethal.in_sample.sum() == min(
        len(lethal), len(non_lethal)
    )
