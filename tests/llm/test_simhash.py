import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from roadtoll.llm import golay, jobs
from roadtoll.llm.components import connected_components
from roadtoll.llm.simhash import drop_near_duplicates, group_fingerprints
from roadtoll.operators.small_tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    generate_text,
    read_rows,
    make_text_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(rows: list[tuple], max_distance: int = 4) -> list:
    """Return the minimum ID in each (id, fingerprint) row's component by comparing all pairs."""
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        is_near_duplicate = (
            (rows[a][1] ^ rows[b][1]) % 2**64
        ).bit_count() <= max_distance
        if is_near_duplicate and components[a] is not components[b]:
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    return [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]


def test_golay_code_is_perfect():
    assert sorted(golay.compute_syndromes(golay.SYNDROME_TABLE)) == list(range(2048))
    assert np.bitwise_count(golay.SYNDROME_TABLE).max() == 3


@pytest.mark.parametrize("distance", golay.TOLERANCES)
def test_fingerprints_within_hamming_distance_share_a_blocking_key(distance):
    rng = random.Random(distance)
    for error_counts in (
        e for e in product(range(distance + 1), repeat=3) if sum(e) <= distance
    ):
        pairs = []
        for _ in range(40):
            flip_masks = [
                1 << offset + bit
                for (offset, width), count in zip(
                    golay.SEGMENTS, error_counts, strict=True
                )
                for bit in rng.sample(range(width), count)
            ]
            pairs += [first := rng.getrandbits(64), first ^ sum(flip_masks)]
        row_indices, keys = golay.generate_blocking_keys(
            np.array(pairs, np.uint64).view(np.int64), distance
        )
        for first in range(0, len(pairs), 2):
            assert set(keys[row_indices == first]) & set(
                keys[row_indices == first + 1]
            ), error_counts


def test_unrelated_fingerprints_rarely_share_a_blocking_key():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 3000)
    _, keys = golay.generate_blocking_keys(fingerprints, 4)
    assert len(keys) < 130 * len(fingerprints) and len(keys) - len(np.unique(keys)) < 10


def test_job_matches_all_pairs_reference(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for (doc_id, fingerprint), component in zip(
            rows, reference_connected_components(rows), strict=True
        )
    ]
    assert_same_rows(jobs.group_near_duplicates(spark, corpus_dir).collect(), expected)


def test_splitting_hot_keys_into_blocks_preserves_components(spark, as_if_large):
    rng = random.Random(0)
    dense_cluster = [-(2**62) + rng.getrandbits(22) for _ in range(400)]
    chain = [(1 << 4 * step) - 1 << 2 for step in range(15)]
    rows = list(enumerate(dense_cluster + chain))
    fingerprints_df = create_literal_df(spark, rows, "id long, fingerprint long")
    actual = group_fingerprints(fingerprints_df, block_size=32).orderBy("id").collect()
    assert [row.component_id for row in actual] == reference_connected_components(rows)


def test_path_and_star_graphs_each_form_one_component(spark, as_if_large, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    path = random.Random(0).sample(range(200), 200)
    edges = [sorted(pair, reverse=True) for pair in zip(path, path[1:], strict=False)]
    edges += [(2000, leaf) for leaf in range(1000, 1100)]
    roots = connected_components(
        create_literal_df(spark, edges, "node long, parent long")
    ).collect()
    assert dict(roots) == {node: 0 for node in range(1, 200)} | dict.fromkeys(
        [*range(1001, 1100), 2000], 1000
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    original = generate_text(50, 3000)
    duplicates = [(52, original.upper()), (51, original + " tail"), (None, original)]
    docs_df = make_text_df(spark, EDGE_CASE_TEXTS + duplicates)
    docs_df = with_conflicting_columns(docs_df, "fingerprint", "component_id")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [1, 4, 5, 6, 7, 8, 8, None, -11, 12, 13, 51]
    assert_same_rows(
        deduped_df.select("doc_id", "fingerprint").collect(),
        [(i, "extra") for i in expected_ids],
    )
