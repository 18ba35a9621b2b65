import math
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtoll.llm import jobs
from roadtoll.llm.language import (
    OneVsOneClassifier,
    fit_language_model,
    fit_linear_svm,
    identify_language,
    filter_by_language_score,
)
from roadtoll.llm.sampling import sample_per_label
from roadtoll.operators.small_tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    in_fold,
    make_corpus_dir,
    generate_text,
    read_rows,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def labelled(spark, languages, docs_per_lang=30):
    rows = [
        (generate_text(seed, 60, lang), lang)
        for lang in languages
        for seed in range(docs_per_lang)
    ]
    return create_literal_df(
        spark, [*rows, (None, "en"), ("abc", None)], "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled(spark, SYLLABLES))


def reference_features(text: str) -> dict[int, float]:
    normalized = re.sub(rb"[^a-z\x80-\xFF]", b"\0", f" {text} ".encode().lower())
    trigrams = Counter(zip(normalized, normalized[1:], normalized[2:], strict=False))
    counts = Counter()
    for (before, letter, after), count in trigrams.items():
        for ngram in (
            (0, 0, letter, 0),
            (1, 0, letter, after),
            (2, before, letter, after),
        ):
            counts[int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 20] += count * bool(
                letter
            )
    return {
        bucket: math.sqrt(count / counts.total()) for bucket, count in counts.items()
    }


def reference_vote(
    classifier: OneVsOneClassifier, features: dict[int, float]
) -> tuple[str, float]:
    margins = {label: [] for label in classifier.options}
    for (first, second), weights in zip(
        combinations(classifier.options, 2), classifier.weights, strict=True
    ):
        margins[first].append(
            sum(weights[bucket] * value for bucket, value in features.items())
        )
        margins[second].append(-margins[first][-1])
    best_label = max(
        margins,
        key=lambda label: (sum(m > 0 for m in margins[label]), min(margins[label])),
    )
    return best_label, 1 / (1 + math.exp(-4 * min(margins[best_label])))


def test_job_matches_reference_predictions(spark, corpus_dir):
    train_df = jobs.read_table(spark, corpus_dir, "documents").filter(
        ~jobs.held_out(5, 0)
    )
    model, expected = fit_language_model(train_df), []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        prediction = ("und", 0.0, None)
        if any(map(str.isalpha, text or "")):
            features = reference_features(text)
            family, family_score = reference_vote(model.family_vote, features)
            lang, lang_score = reference_vote(model.language_votes[family], features)
            prediction = (lang, round(family_score * lang_score, 9), family)
        expected.append((doc_id, in_fold(doc_id, 5, 0), *prediction))
    assert_same_rows(jobs.predict_languages(spark, corpus_dir).collect(), expected)


def test_vote_ties_are_broken_by_min_margin_then_label():
    # Pairwise margins for a vs. b, a vs. c and b vs. c. In each row, all labels tie on votes.
    margins = np.array(
        [[1.0, -3.0, 2.0], [2.0, -3.0, 1.0], [1.0, -1.0, 1.0], [0.0, 0.0, 0.0]]
    )
    predictions, _ = OneVsOneClassifier(("a", "b", "c"), np.eye(3)).decide(margins)
    assert predictions.tolist() == ["b", "c", "a", "a"]


def test_enforces_configurable_label_limit_and_model_size_limit(spark):
    rows = [(f"text {i}", f"l{i}") for i in range(251)]
    docs_df = create_literal_df(spark, rows, "text string, lang string")
    with pytest.raises(ValueError, match="at most 250 labels"):
        fit_language_model(docs_df)
    with pytest.raises(ValueError, match="31375 machines"):
        fit_language_model(docs_df, max_languages=251)


def test_model_classifies_by_family_then_language(model):
    assert model.family_vote.options == ("germanic", "romance")
    assert [clf.options for clf in model.language_votes.values()] == [
        ("de", "en"),
        ("es", "fr"),
    ]


def test_identifies_language_of_short_and_long_unseen_texts(spark, model):
    rows = [
        (lang, generate_text(99, num_words, lang))
        for lang in SYLLABLES
        for num_words in (4, 500)
    ]
    result_df = identify_language(
        create_literal_df(spark, rows, "truth string, text string"), model
    )
    assert all(
        row.lang_pred == row.truth and row.score > 0.5 for row in result_df.collect()
    )


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 20_000, 'en')} {generate_text(1, 200_000, 'fr')}"
    assert (
        identify_language(make_text_df(spark, [(1, text)]), model).first().lang_pred
        == "fr"
    )


def test_predicts_dominant_language_for_mixed_text(spark, small_dir):
    model = fit_language_model(
        jobs.read_table(spark, small_dir, "documents").filter("doc_id < 600")
    )
    held_out = sorted(read_rows(small_dir, "documents", "doc_id", "lang", "text"))[600:]
    texts = {
        code: " ".join(text for _, lang, text in held_out if lang == code)
        for code in SYLLABLES
    }
    rows = [
        (b, f"{texts[a][:1400]} {texts[b][:2600]}") for a, b in permutations(texts, 2)
    ]
    result_df = identify_language(
        create_literal_df(spark, rows, "truth string, text string"), model
    )
    assert result_df.filter("truth != lang_pred").isEmpty()


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs_df = with_conflicting_columns(
        make_text_df(spark, EDGE_CASE_TEXTS), "score", "lang_pred"
    )
    for row in identify_language(docs_df, model).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [
        row.score for row in filtered_df.filter("doc_id in (1, 2, 3, 6, 8)").collect()
    ] == ["extra"] * 3


def test_unmapped_languages_form_singleton_families(spark):
    flat_model = fit_language_model(labelled(spark, ["de", "es", "fr"]), families={})
    assert flat_model.family_vote.weights.shape[0] == 3
    result_df = identify_language(
        labelled(spark, ["de", "es", "fr"], 40).dropna(), flat_model
    )
    assert result_df.filter("lang != lang_pred").isEmpty()


@pytest.mark.parametrize(
    ("languages", "expected"), [([], ("und", 0)), (["es"], ("es", 1))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(
    spark, languages, expected
):
    model = fit_language_model(labelled(spark, languages))
    row = identify_language(make_text_df(spark, [(1, "some text")]), model).first()
    assert (row.lang_pred, row.score) == expected


def test_linear_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    labels = np.repeat([1, -1], 50)
    features = (rng.normal(size=(100, 30)) + 0.3 * labels[:, None]) / 6
    weights = fit_linear_svm(features, labels, cost=1.0)
    violations = np.maximum(0, 1 - labels * (features @ weights))
    assert np.allclose(weights, 2 * (violations * labels) @ features, atol=0.01)


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(20_000).select(
        (F.col("id") < 5).alias("label"),
        F.xxhash64(F.col("id") % 9_000).alias("ticket"),
    )
    sample = sample_per_label(df, 100)[0].collect()
    assert sorted(row.label for row in sample) == [False] * 100 + [True] * 5
    assert_same_rows(sample_per_label(df.repartition(5), 100)[0].collect(), sample)


def test_held_out_documents_are_scored_but_excluded_from_training(
    spark, tiny_dir, tmp_path
):
    docs = read_rows(tiny_dir, "documents", "doc_id", "text", "lang")
    predictions = jobs.predict_languages(spark, tiny_dir).collect()
    true_labels = {doc_id: lang for doc_id, _, lang in docs if in_fold(doc_id, 5, 0)}
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(is_correct) == len(true_labels) and np.mean(is_correct) >= 0.95

    relabelled = [
        (doc_id, text, "xx" if doc_id in true_labels else lang)
        for doc_id, text, lang in docs
    ]
    rerun_df = jobs.predict_languages(
        spark, make_corpus_dir(tmp_path, documents=relabelled[::-1])
    )
    assert_same_rows(rerun_df.collect(), predictions)
