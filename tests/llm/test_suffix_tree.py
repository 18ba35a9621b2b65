import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtoll.llm import contexts, jobs, routing, suffix_tree
from roadtoll.llm.arrays import fast_argsort
from roadtoll.llm.bloom import BloomFilter
from roadtoll.llm.packing import pack, unpack
from roadtoll.llm.suffix_tree import fit_suffix_tree, score_texts
from roadtoll.llm.texts import Texts
from tests.llm.corpus import (
    in_fold,
    lower_ascii,
    read_rows,
    make_text_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

END = ""
SETTINGS = {"max_depth": 3, "min_share": 0.002, "min_count": 5, "min_divergence": 3.0}


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), END]


class ReferenceSuffixTree:
    """Pure-Python reference model. A context is a tuple of tokens, most recent last."""

    def __init__(self, texts, max_depth, min_share, min_count, min_divergence):
        self.max_depth = max_depth
        self.counts = defaultdict(Counter)
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.counts[history[start:]][token] += 1
        self.totals = {
            context: next_counts.total() for context, next_counts in self.counts.items()
        }
        min_support = max(min_count, min_share * self.totals[()])
        self.states = {()} | {
            context[start:]
            for context, counts in self.counts.items()
            if context
            and counts.total() >= min_support
            and self.gain(context) >= min_divergence
            for start in range(len(context))
        }

    def events(self, text):
        tokens = (END, *tokenize(text))
        return [
            (tokens[max(0, i - self.max_depth) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, context, token, left_out=0):
        next_counts = self.counts[context]
        count = next_counts[token] - left_out
        total = self.totals[context] - left_out
        if not context:
            return (count + 1) / (total + len(next_counts) + 1)
        backoff_weight = 20 + 0.9 * (len(next_counts) - (left_out and not count))
        parent_prob = self.chance(context[1:], token, left_out)
        return (max(count - 0.9, 0) + backoff_weight * parent_prob) / (total + 20)

    def gain(self, context):
        return sum(
            count
            * math.log(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, count in self.counts[context].items()
        )

    def score(self, text):
        log_prob = 0
        for history, token in self.events(text):
            while history not in self.states:
                history = history[1:]
            log_prob += math.log10(self.chance(history, token))
        return log_prob


def phrases(seed: int) -> str:
    """Generate random phrases in which the word before "b" determines the word after it."""
    rng = random.Random(seed)
    phrase_pool = ["a b c", "x b y", "p", "q", "r", f"rare{rng.randrange(300)}"]
    return " ".join(rng.choices(phrase_pool, k=rng.randrange(40)))


@pytest.fixture(scope="module")
def plain_model():
    return ReferenceSuffixTree(map(phrases, range(200)), **SETTINGS)


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 2**63 - 1)] * 2)))
def test_pack_unpack_round_trip(rows):
    columns = np.array(sorted(rows), np.int64).reshape(-1, 2).T
    assert np.array_equal(unpack(pack(*columns)), columns)


@settings(deadline=None)
@given(
    st.lists(
        st.builds(
            int.__add__, st.sampled_from([0, 2**40, 2**64 - 9]), st.integers(0, 8)
        )
    )
)
def test_fast_argsort_matches_stable_argsort(values):
    values = np.array(values, np.uint64)
    assert np.array_equal(fast_argsort(values), np.argsort(values, kind="stable"))


def test_word_hashes_depend_on_every_byte_and_length():
    words = [
        bytes(n) + x + bytes(m)
        for n in range(20)
        for m in range(20)
        for x in (b"a", b"b")
    ]
    hashes = contexts.hash_words(
        Texts([b" ".join(words), b"\t".join(words[::-1])]).words()
    )
    assert len(set(hashes)) == len(words) and np.array_equal(hashes, hashes[::-1])


def test_retains_only_informative_contexts_and_probabilities_sum_to_one(plain_model):
    assert {("a", "b"), ("x", "b")} <= plain_model.states
    assert ("p", "a", "b") not in plain_model.states
    vocabulary = [*plain_model.counts[()], "unseen"]
    for state in plain_model.states:
        assert sum(
            plain_model.chance(state, token) for token in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("partitions", [1, 7])
def test_scores_match_reference_model(
    spark, plain_model, partitions, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    monkeypatch.setattr(contexts, "STREAM_TOKENS", 3000)
    docs = make_text_df(
        spark, [(seed, phrases(seed)) for seed in range(260)]
    ).repartition(partitions)
    docs = with_conflicting_columns(docs, "score", "shard")
    model = fit_suffix_tree(
        docs.filter("doc_id < 200"), **SETTINGS, discount=0.9, strength=20
    )
    assert model.retained.sum() == len(plain_model.states)
    scores = [row.score for row in score_texts(docs, model).orderBy("doc_id").collect()]
    assert scores == pytest.approx(
        [plain_model.score(phrases(seed)) for seed in range(260)]
    )


def test_retains_rare_context_in_large_corpus(spark):
    # Synthetic data: six informative phrases, at a frequency below 1 in 100,000 tokens.
    texts = ["filler " * 10_000] * 80 + ["seldom seen"] * 6
    reference = ReferenceSuffixTree(
        texts, max_depth=4, min_share=0, min_count=5, min_divergence=3.0
    )
    assert ("seldom",) in reference.states
    model = fit_suffix_tree(make_text_df(spark, list(enumerate(texts))))
    (row,) = score_texts(make_text_df(spark, [(0, "seldom seen")]), model).collect()
    assert row.score == pytest.approx(reference.score("seldom seen"))


@pytest.mark.parametrize(
    ("trunk_share", "pass_tokens"),
    [(1e-5, 10**6), (0.02, 3000), (0.2, 10**6), (1.0, 10**6)],
)
def test_trunk_share_and_pass_size_preserve_scores(
    spark, trunk_share, pass_tokens, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "MIN_TOKENS_PER_PASS", pass_tokens)
    monkeypatch.setattr(suffix_tree, "TRUNK_SHARE", trunk_share)
    monkeypatch.setattr(suffix_tree, "LOAD_SAMPLE", 1.0)
    texts = [*map(phrases, range(260)), None, "", "unseen words"]
    reference = ReferenceSuffixTree(
        texts[:200], max_depth=4, min_share=0, min_count=5, min_divergence=3.0
    )
    docs = make_text_df(spark, list(enumerate(texts))).repartition(3)
    model = fit_suffix_tree(docs.filter("doc_id < 200"))
    branch_state_count = sum(len(row["keys"]) for row in model.branches.collect())
    assert model.retained.sum() + branch_state_count == len(reference.states)
    saturated_filter = BloomFilter(np.full(1024, 2**64 - 1, np.uint64))
    for variant in (model, replace(model, branch_filter=saturated_filter)):
        scores = [row.score for row in sorted(score_texts(docs, variant).collect())]
        assert scores == pytest.approx(list(map(reference.score, texts)))


def test_multi_hop_routing_blocks_and_small_trunk_sample_preserve_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(routing, "FAN_OUT", 8)
    monkeypatch.setattr(suffix_tree, "TRUNK_SAMPLE_TEXTS", 3)
    monkeypatch.setattr(contexts, "BLOCK_TOKENS", 50)
    monkeypatch.setattr(contexts, "STREAM_TOKENS", 1000)
    texts = [*map(phrases, range(260)), None]
    reference = ReferenceSuffixTree(
        texts[:200], max_depth=4, min_share=0, min_count=5, min_divergence=3.0
    )
    docs = make_text_df(spark, list(enumerate(texts))).repartition(3)
    model = fit_suffix_tree(docs.filter("doc_id < 200"))
    assert sum(len(row["keys"]) for row in model.branches.collect()) > 0
    assert (len(model.layout.trunk.spans), len(model.layout.branches.spans)) == (2, 3)
    scores = [row.score for row in sorted(score_texts(docs, model).collect())]
    assert scores == pytest.approx(list(map(reference.score, texts)))


def test_salts_context_that_is_hot_only_at_scoring_time(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "TRUNK_SHARE", 0.05)
    train_texts = [*map(phrases, range(200)), *["seldom seen"] * 6]
    reference = ReferenceSuffixTree(
        train_texts, max_depth=4, min_share=0, min_count=5, min_divergence=3.0
    )
    model = fit_suffix_tree(make_text_df(spark, list(enumerate(train_texts))))
    skewed_docs = make_text_df(
        spark, [(None, "seldom seen " * 100)] * 1000
    ).repartition(12)
    shard_loads, _ = suffix_tree._estimate_shard_loads(skewed_docs, model)
    assert not shard_loads.filter("branch IS NOT NULL AND lanes > 4").isEmpty()
    scores = [row.score for row in score_texts(skewed_docs, model).collect()]
    assert scores == pytest.approx([reference.score("seldom seen " * 100)] * 1000)


def test_job_matches_reference_model_fit_on_training_split(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    train_texts = [text for doc_id, text in rows if not in_fold(doc_id, 7, 2)]
    reference = ReferenceSuffixTree(
        train_texts, max_depth=4, min_share=0, min_count=5, min_divergence=3.0
    )
    docs = [(doc_id, in_fold(doc_id, 7, 2), tokenize(text)) for doc_id, text in rows]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
            reference.score(" ".join(tokens)),
        )
        for doc_id, held_out, tokens in docs
    ]
    scored = jobs.score_with_suffix_tree(spark, corpus_dir)
    assert_same_rows(scored.collect(), expected)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    held_out = (
        jobs.score_with_suffix_tree(spark, small_dir).filter("held_out").collect()
    )
    assert np.mean([row.base_score < row.score < 0 for row in held_out]) > 0.8
