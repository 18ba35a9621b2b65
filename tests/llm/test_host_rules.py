import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtoll.llm import jobs
from roadtoll.llm.host_rules import (
    RuleThresholds,
    apply_host_rules,
    domain_of,
    fit_beta_prior,
)
from roadtoll.llm.measures import measure
from roadtoll.llm.texts import Texts
from roadtoll.operators.small_tables import create_literal_df
from tests.llm.corpus import (
    make_corpus_dir,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, evaluate_column_function

FRAGMENTS = ["a ", "a a a a ", "b\n", "\n", " ", "\r\n", "é#", "< >"]


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, gram in enumerate(ngrams) if counts[gram] > 1 for n in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        num_duplicate_lines,
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_text_metrics_match_reference(texts):
    metrics = measure(Texts([text.encode() for text in texts]))
    assert list(zip(*metrics.values(), strict=True)) == list(map(plain_measures, texts))


def test_job_keeps_passing_documents_from_normal_hosts(spark, corpus_dir):
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        counts = plain_measures(text)
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        expected.append((doc_id, *counts, failed, not failed))
    assert_same_rows(
        [row[:8] for row in jobs.judge_by_host(spark, corpus_dir).collect()], expected
    )


def test_rejects_high_failure_rate_host_unless_sample_is_small(spark, as_if_large):
    hosts = {f"fine{n}.example": (18, 2) for n in range(30)}
    hosts |= {
        "https://www.Spam.example/x": (3, 17),
        "small.example": (1, 2),
        None: (1, 30),
    }
    rows = [
        (source, text)
        for source, (num_passed, num_failed) in hosts.items()
        for text in [generate_text(0, 20)] * num_passed
        + [generate_text(0, 19)] * num_failed
    ]
    docs_df = with_conflicting_columns(
        create_literal_df(spark, rows, "source string, text string"), "kept"
    )
    actual = apply_host_rules(docs_df, keep=["source", "kept", "row"]).collect()
    assert len(actual) == len(rows) and {row.row for row in actual} == {"extra"}
    assert {row.host for row in actual if row.host_rejected} == {"spam.example"}
    kept_counts = Counter(row.source for row in actual if row.kept)
    assert kept_counts == {
        host: num_passed
        for host, (num_passed, _) in hosts.items()
        if "Spam" not in str(host)
    }


def test_job_rejects_hosts_by_smoothed_failure_rate(spark, tmp_path):
    failures = {"a": 1, "b": 2, "c": 3, "d": 6, "e": 8}
    # Each host has ten pages. The mean failure rate is 0.4 and the overdispersion is 34 / 9.6,
    # giving a prior strength of 9 / (34 / 9.6 - 1) - 1 = 2.541 pages.
    rates = {
        host: (num_failed + 0.4 * 2.541) / 12.541
        for host, num_failed in failures.items()
    }
    pages = [
        (host, n < num_failed)
        for host, num_failed in failures.items()
        for n in range(10)
    ]
    docs = [
        (n, generate_text(n, 30) + "#" * 9 * failed, "en", host)
        for n, (host, failed) in enumerate(pages)
    ]
    actual = sorted(
        jobs.judge_by_host(spark, make_corpus_dir(tmp_path, documents=docs)).collect()
    )
    assert [row.host_failure_rate for row in actual] == pytest.approx(
        [rates[h] for h, _ in pages]
    )
    assert [(row.base_failed, row.kept) for row in actual] == [
        (False, h < "d") for h, _ in pages
    ]


@pytest.mark.parametrize(("limit", "kept"), [(0.5, 2), (0.499, 0)])
def test_max_host_failure_rate_is_inclusive(spark, limit, kept):
    rows = [
        (host, generate_text(0, num_words)) for host in "ab" for num_words in (19, 20)
    ]
    docs_df = create_literal_df(spark, rows, "source string, text string")
    rules = RuleThresholds(max_host_failure_rate=limit)
    assert (
        apply_host_rules(docs_df, keep=["source"], rules=rules).filter("kept").count()
        == kept
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 80, 5000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    rows = zip(doc_counts.tolist(), failures.tolist(), strict=True)
    prior = fit_beta_prior(
        create_literal_df(spark, rows, "documents long, failures long")
    )
    assert prior == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    "rows", [[], [(5, 5)], [(1, 0), (1, 1)], [(9, 0), (9, 9)], [(4, 0)] * 3]
)
def test_prior_is_finite_for_degenerate_input(spark, rows):
    alpha, beta = fit_beta_prior(
        create_literal_df(spark, rows, "documents long, failures long")
    )
    assert min(alpha, beta) >= 0 and 2 <= alpha + beta <= 1e6


def test_extracts_domain_from_urls_and_bare_hostnames(spark):
    values = ["HTTPS://me@WWW.A.example.:80/b@c?d", "a.example/x", " src 7 ", "", None]
    assert evaluate_column_function(spark, domain_of, values) == [
        "a.example",
        "a.example",
        "src 7",
        None,
        None,
    ]
