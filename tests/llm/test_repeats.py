import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtoll.llm import bwt, jobs
from roadtoll.llm.repeats import remove_repeats
from tests.llm.corpus import (
    make_corpus_dir,
    generate_text,
    read_rows,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

STRINGS = st.lists(st.sampled_from(b"ab\0\xff"), max_size=25).map(bytes)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4)


def reference_repeated_spans(
    texts: list[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's byte spans covered by repeated windows, using brute-force counting."""
    contents = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(c[i : i + window_size]) for i in range(len(c) - window_size + 1)]
        for c in contents
    ]
    counts = Counter(h for doc_hashes in window_hashes for h in doc_hashes)
    results = []
    for content, doc_hashes in zip(contents, window_hashes, strict=True):
        is_repeated = np.zeros(len(content) + 1, bool)
        for start in (start for start, h in enumerate(doc_hashes) if counts[h] > 1):
            is_repeated[start : start + window_size] = True
        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False)).tolist()
        results.append(list(zip(boundaries[::2], boundaries[1::2], strict=True)))
    return results


def reference_remove_repeats(
    texts: list[str | None], window_size: int
) -> list[tuple[int, int, int, bytes]]:
    """Return (byte count, removed byte count, removed span count, kept bytes) for each text."""
    results = []
    for text, spans in zip(
        texts, reference_repeated_spans(texts, window_size), strict=True
    ):
        content = (text or "").encode()
        boundaries = [0, *(offset for span in spans for offset in span), len(content)]
        kept_bytes = b"".join(
            content[a:b] for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        results.append(
            (len(content), len(content) - len(kept_bytes), len(spans), kept_bytes)
        )
    return results


def assert_removes_repeats(spark, texts: list[str], min_bytes: int, **options) -> None:
    docs_df = with_conflicting_columns(
        make_text_df(spark, enumerate(texts)), "n_bytes", "source", "weight"
    )
    actual = (
        remove_repeats(docs_df, min_bytes=min_bytes, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.n_bytes, row.n_removed, len(row.removed_spans), row.kept_bytes)
        for row in actual
    ] == reference_remove_repeats(texts, min_bytes)
    expected_spans = reference_repeated_spans(
        texts, options.get("report_bytes", min_bytes)
    )
    assert [row.repeated_spans for row in actual] == expected_spans
    assert {row.source for row in actual} == {"extra"}


@settings(deadline=None, max_examples=300)
@given(SHARDS, st.sampled_from([3, 30]))
def test_merged_bwt_shards_match_full_suffix_sort(shards, depth):
    strings = [string for shard in shards for string in shard]
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    merged, lcp = bwt.merge_bwts([bwt.compute_bwt(shard) for shard in shards], depth)

    prefixes = [suffixes[position][:depth] for position in merged.positions]
    assert prefixes == sorted(suffix[:depth] for suffix in suffixes)
    for previous, current, length in zip(prefixes, prefixes[1:], lcp[1:], strict=False):
        assert length == max(
            n for n in range(len(previous) + 1) if previous[:n] == current[:n]
        )
    if depth > max(map(len, strings)):
        assert np.array_equal(merged.symbols, bwt.compute_bwt(strings).symbols)


def test_job_matches_brute_force_reference(spark, corpus_dir):
    ids, texts = zip(*read_rows(corpus_dir, "documents", "doc_id", "text"), strict=True)
    columns = (
        ids,
        texts,
        reference_remove_repeats(texts, 400),
        reference_repeated_spans(texts, 256),
    )
    expected = []
    for doc_id, text, (size, num_removed, num_spans, kept_bytes), spans in zip(
        *columns, strict=True
    ):
        num_passages = sum(
            len(text.encode()[start:end].split()) > 50 for start, end in spans
        )
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                size,
                num_removed,
                num_spans,
                digest,
                num_removed / max(size, 1),
                num_passages,
            )
        )
    assert_same_rows(jobs.cut_repeated_passages(spark, corpus_dir).collect(), expected)


def test_reports_passages_below_removal_threshold(spark, tmp_path):
    longer, shorter = (
        " ".join(f"{num_words}w{n:02}" for n in range(num_words))
        for num_words in (51, 50)
    )
    docs = list(
        enumerate([f"x {longer}", f"{longer} y", shorter, shorter, generate_text(0)])
    )
    data_dir = make_corpus_dir(tmp_path, documents=docs)
    actual = sorted(jobs.cut_repeated_passages(spark, data_dir).collect())
    assert [(row.n_removed, row.n_passages) for row in actual] == [(0, 1)] * 2 + [
        (0, 0)
    ] * 3


def test_removal_is_byte_exact_and_may_split_multibyte_characters(spark):
    too_short = generate_text(1, 200)[:399]
    prefix = generate_text(2, 200)[:399]
    texts = [
        f"1{too_short}2",
        f"3{too_short}4",
        f"5{prefix}é6",
        f"7{prefix}è8",
        "z" * 400,
        "y" * 401,
    ]
    texts += [
        "abc" * 134,
        "def" * 135,
        too_short[:200],
        too_short[200:] + "2",
        generate_text(3, 70) * 2,
    ]
    assert_removes_repeats(spark, texts, 400)


@pytest.mark.parametrize(
    ("min_bytes", "report_bytes"), [(1, 1), (2, 14), (13, 13), (15, 11)]
)
def test_removes_short_repeats_from_random_binary_strings(
    spark, min_bytes, report_bytes
):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40)]
    assert_removes_repeats(spark, [*texts, "xyz"], min_bytes, report_bytes=report_bytes)


def test_splitting_skewed_anchors_finds_all_repeats(spark, as_if_large):
    passage = generate_text(0, 30)
    texts = [
        f"{generate_text(n, 12)} {passage[: 60 + n]} {generate_text(n % 50, 12)}"
        for n in range(1, 90)
    ]
    assert_removes_repeats(spark, texts, 100, max_segments=2, report_bytes=70)
