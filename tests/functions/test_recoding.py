from pyspark.sql import functions as F

from roadtoll.functions import recoding
from tests.support import evaluate_column_function


def test_flag_treats_null_as_false(spark):
    assert evaluate_column_function(
        spark, lambda x: recoding.flag(x > 0), [1, 0, None], "int"
    ) == [1, 0, 0]


def test_is_not_in_returns_true_for_null(spark):
    mask = evaluate_column_function(
        spark, lambda x: recoding.is_not_in(x, [1, 6]), [1, 2, None], "int"
    )
    assert mask == [False, True, True]


def test_nullify_placeholders_requires_exact_match(spark):
    cleaned = evaluate_column_function(
        spark,
        lambda x: recoding.nullify_placeholders(x, ["NK", ""]),
        ["NK", "nk", "NK ", "", " "],
    )
    assert cleaned == [None, "nk", "NK ", None, " "]


def test_fill_blank_applies_only_when_condition_is_true(spark):
    values = [None, "", "  ", "\t", "LF"]
    filled = evaluate_column_function(
        spark, lambda x: recoding.fill_blank(x, "D", F.lit(True)), values
    )
    assert filled == ["D", "D", "D", "\t", "LF"]
    assert (
        evaluate_column_function(
            spark, lambda x: recoding.fill_blank(x, "D", F.lit(False)), values
        )
        == values
    )


def test_recode_preserves_unmapped_values(spark):
    assert evaluate_column_function(
        spark, lambda x: recoding.recode(x, {"a": "b"}), ["a", "c", None]
    ) == ["b", "c", None]
    assert evaluate_column_function(spark, lambda x: recoding.recode(x, {}), ["a"]) == [
        "a"
    ]


def test_one_hot_is_all_zero_for_null_and_unknown_categories(spark):
    def encode(value):
        return F.array(*recoding.one_hot(value, {"is_a": "a", "is_b": "b"}).values())

    assert evaluate_column_function(spark, encode, ["b", "B", None]) == [
        [0, 1],
        [0, 0],
        [0, 0],
    ]


def test_cyclic_encode_returns_identical_values_for_symmetric_hours(spark):
    def encode(hour):
        return F.array(*recoding.cyclic_encode(hour, 24, "hour").values())

    sines, cosines = zip(*evaluate_column_function(spark, encode, range(24), "int"))
    assert len(set(sines)) == len(set(cosines)) == 13
    assert str(sines[12]) == str(cosines[18]) == "0.0"
