"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and Golay-code blocking keys.

Fingerprints are deduplicated first, then shuffled by the blocking keys from ``golay``. Candidates
that share a key are verified by Hamming distance, and only the edges needed to connect them are
kept. No pair within the distance threshold is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.llm import golay
from roadtoll.llm.arrays import sizes_to_offsets
from roadtoll.llm.batches import (
    map_sorted_groups,
    map_texts_to_struct,
    row_digest,
    temp_column_name,
    with_struct_fields,
)
from roadtoll.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from roadtoll.llm.texts import Texts
from roadtoll.operators.joins import join_lookup, join_parent
from roadtoll.session import shuffle_partitions
from roadtoll.workspace import checkpoint, stage

HASH_SEED = 42

# Skewed keys are salted into blocks of about this many fingerprints. Each block pair is a group.
BLOCK_SIZE = 1024
# Skewed keys are detected by sampling, which affects only load balancing and not the result.
SAMPLES_PER_BLOCK = 16

BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add a long ``fingerprint`` column, the bitwise majority of the text's shingle hashes.

    Shingles are word n-grams, ASCII-lowercased, joined by spaces and hashed with XXH64. A text with
    fewer than ``shingle_words`` words is a single shingle. A text with no words has fingerprint 0,
    and tied bits are 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: Texts) -> dict[str, np.ndarray]:
        return {
            "fingerprint": _compute_majority_bits(
                *_hash_shingles(texts, shingle_words), len(texts)
            )
        }

    return with_struct_fields(
        docs, map_texts_to_struct(compute_fingerprints, text_col, "fingerprint long")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Null and empty texts have fingerprint 0 and are matched like any other. Every input row,
    including duplicates, produces one output row. Other columns are ignored.
    """
    texts_df = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fingerprints_df = with_fingerprints(texts_df, "text", shingle_words).drop("text")
    groups_df = group_fingerprints(fingerprints_df, max_distance)
    return groups_df.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, the one with lowest id.

    Null ids sort last, and ties on id are broken by text digest. Among rows with the same id and
    text, an arbitrary one is kept. Only those exact duplicates are shuffled, provided the list of
    rows to drop is small enough to broadcast.
    """
    key_col = temp_column_name("digest")
    keyed_df = docs.withColumn(key_col, row_digest(id_col, text_col))
    rank = F.struct(
        F.isnull(id_col).alias("unnamed"), F.col(id_col).alias("name"), key_col
    )
    ranked_df = keyed_df.select(rank.alias("rank"), F.col(text_col).alias("text"))
    groups_df = find_near_duplicate_groups(
        ranked_df, "rank", "text", shingle_words, max_distance
    )
    digest = F.col("rank")[key_col]
    keep_col = temp_column_name("wins")
    duplicate_keys_df = checkpoint(
        groups_df.groupBy(
            digest.alias(key_col),
            (digest == F.col("component_id")[key_col]).alias(keep_col),
        )
        .count()
        .filter(~F.col(keep_col) | (F.col("count") > 1))
        .drop("count")
    )
    deduped_df = join_lookup(
        keyed_df, duplicate_keys_df.select(key_col), [key_col], "left_anti"
    )
    repeated_canonical_keys_df = duplicate_keys_df.filter(keep_col).select(key_col)
    if not repeated_canonical_keys_df.isEmpty():
        exact_duplicates_df = join_lookup(
            keyed_df, repeated_canonical_keys_df, [key_col], "inner"
        )
        deduped_df = deduped_df.union(exact_duplicates_df.dropDuplicates([key_col]))
    return deduped_df.drop(key_col)


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``id`` and ``fingerprint`` columns."""
    golay.get_key_tolerances(max_distance)
    fingerprints_df = stage(fingerprints_df)
    # Key generation expands each row about 100x, so repartition to keep parallelism high.
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("id").alias("id"))
        .repartition(shuffle_partitions(fingerprints_df.sparkSession), "fingerprint")
    )
    edges_df = _find_near_duplicate_edges(
        distinct_df.select("fingerprint"), max_distance, block_size
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")

    root = F.coalesce("root", "fingerprint")
    members_df = checkpoint(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn("root", root)
    )
    component_ids_df = members_df.groupBy("root").agg(F.min("id").alias("component_id"))
    mapping_df = join_parent(members_df, component_ids_df, ["root"]).select(
        "fingerprint", "component_id"
    )
    return join_parent(fingerprints_df, mapping_df, ["fingerprint"])


def _hash_shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle and the index of the text that contains it."""
    words = texts.lower().words()
    all_words = pa.LargeListArray.from_arrays([0, len(words)], words.to_arrow())
    joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    word_starts = sizes_to_offsets(words.sizes + 1)
    text_idx = words.owners
    remaining = words.remaining

    first_word_idx = np.flatnonzero(
        remaining >= np.minimum(words.counts, shingle_words)[text_idx]
    )
    ends = (
        word_starts[
            first_word_idx + np.minimum(remaining[first_word_idx], shingle_words)
        ]
        - 1
    )
    spans = zip(word_starts[first_word_idx].tolist(), ends.tolist(), strict=True)
    hashes = (
        xxhash.xxh64_intdigest(joined[start:end], HASH_SEED) for start, end in spans
    )
    return np.fromiter(hashes, "<u8", len(first_word_idx)), text_idx[first_word_idx]


def _compute_majority_bits(
    hashes: np.ndarray, text_idx: np.ndarray, text_count: int
) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, counting bits with per-byte histograms."""
    histograms = (
        np.bincount(text_idx * 256 + values, minlength=text_count * 256).reshape(
            text_count, 256
        )
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack([histogram @ BYTE_TO_BITS for histogram in histograms])
    majority = 2 * bit_counts > np.bincount(text_idx, minlength=text_count)[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges that connect all distinct fingerprints within ``max_distance`` of each other."""
    sample_df = fingerprints_df.sample(min(1.0, SAMPLES_PER_BLOCK / block_size), seed=0)
    skewed_keys_df = (
        _with_blocking_keys(sample_df, max_distance)
        .groupBy("key")
        .agg(F.ceil(F.count("*") / min(block_size, SAMPLES_PER_BLOCK)).alias("blocks"))
        .filter(F.col("blocks") > 2)
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    other_salt = F.col("other")
    candidates_df = (
        join_lookup(
            _with_blocking_keys(fingerprints_df, max_distance), skewed_keys_df, ["key"]
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(
            F.xxhash64(
                "key", F.least(salt, other_salt), F.greatest(salt, other_salt)
            ).alias("group"),
            "fingerprint",
        )
    )
    return map_sorted_groups(
        candidates_df,
        "group",
        lambda batch: _verify_candidates(batch, max_distance),
        EDGE_SCHEMA,
    )


def _with_blocking_keys(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_SIZE):
                values = batch["fingerprint"].slice(start, BLOCK_SIZE).to_numpy()
                row_idx, keys = golay.generate_blocking_keys(values, max_distance)
                yield pa.record_batch({"key": keys, "fingerprint": values[row_idx]})

    return fingerprints_df.mapInArrow(add_keys, "key long, fingerprint long")


def _verify_candidates(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[dict[str, np.ndarray]]:
    """Compare all pairs in each group and yield edges connecting those within ``max_distance``."""
    groups = batch["group"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    group_ends = np.searchsorted(groups, groups, "right")
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(groups))
    offset = 1
    while len(left := left[left + offset < group_ends[left]]):
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        matches = left[np.bitwise_count(diff_bits) <= max_distance]
        roots = union_sets(roots, node_idx[matches], node_idx[matches + offset])
        offset += 1
    yield build_star_edges(nodes, roots)
