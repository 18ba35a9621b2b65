"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

Repeats are the intervals of a merged Burrows-Wheeler transform (BWT) whose suffixes share a long
prefix. A corpus-wide BWT would need a shuffle for every merge pass, so texts are first split into
overlapping *segments*, partitioned so that equal strings are always processed by the same task:

- A *window* is a substring of the minimum length. Its *anchor* is the smallest hash of its shorter
  substrings (a minimizer; Roberts et al., Bioinformatics 2004). Equal windows have equal anchors.
- A segment is a run of windows with the same anchor. Most segments are filtered out early because
  their anchor occurs nowhere else. Identical segments are deduplicated and shuffled once, with
  their occurrence count as a weight.
- Each task computes a BWT per shard of its segments, merges the shards, and emits the intervals.
- Segments of a skewed anchor are split again using longer anchors, and finally whole windows.

One merge can handle several window lengths, since equal long windows start with equal short ones.
Segments are then partitioned by the shortest windows and extended to cover the longest.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.llm import bwt
from roadtoll.llm.arrays import (
    bounded_slices,
    chain_hashes,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from roadtoll.llm.batches import (
    ddl_to_arrow_schema,
    map_sorted_groups,
    row_digest,
    stage_and_clean_shuffles,
    text_bytes,
    iter_text_chunks,
    temp_column_name,
)
from roadtoll.llm.spans import (
    extract_span_bytes,
    remove_span_bytes,
    merge_spans,
    total_span_length,
)
from roadtoll.llm.texts import Texts
from roadtoll.operators.joins import join_lookup, join_parent
from roadtoll.workspace import checkpoint, stage

ANCHOR_BYTES = 64
MAX_SEGMENT_WINDOWS = 512
MAX_SEGMENTS_PER_ANCHOR = 1024

SHARD_BYTES = 30_000
MERGE_BYTES = 4 * SHARD_BYTES
SCAN_BYTES = 1 << 16
DIGEST_BYTES = 16

# The ``only`` column limits a string or segment to one window length. This value searches them all.
ALL_LENGTHS = 0

CUT_SCHEMA = (
    "source binary, start int, length int, windows int, anchor long, segment binary, weight long,"
    " only int, recurs boolean"
)
SPAN_SCHEMA = "segment binary, min_bytes int, start int, end int"


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 400,
    max_segments: int = MAX_SEGMENTS_PER_ANCHOR,
    report_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same text, but
    never span two texts, and a duplicate row counts as another occurrence. Adds ``n_bytes``,
    ``n_removed``, ``removed_spans`` as (start, end) UTF-8 byte offsets, and ``kept_bytes``, which
    is binary because a span boundary can fall inside a character. Ids are only used to distribute
    copies of a text across tasks. No task merges more than ``max_segments`` segments per anchor.

    ``repeated_spans`` holds the spans that a minimum length of ``report_bytes`` would remove, so
    shorter repeats can be reported without being removed. By default it equals ``removed_spans``.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. All rows are
    kept, and existing columns with the output names are overwritten.
    """
    lengths = {"removed_spans": min_bytes, "repeated_spans": report_bytes or min_bytes}
    if min(*lengths.values(), max_segments) < 1:
        raise ValueError(
            "The minimum lengths and the number of segments must be positive."
        )
    join_key = temp_column_name("source")
    span_cols = {name: temp_column_name(name) for name in lengths}
    content = text_bytes(text_col)
    removed_col = span_cols["removed_spans"]
    keyed_docs = docs.withColumn(join_key, row_digest(id_col, text_col))

    strings = keyed_docs.select(
        join_key, content, F.lit(1).cast("long"), F.lit(ALL_LENGTHS)
    )
    strings = strings.toDF("source", "content", "weight", "only")
    spans_by_source = (
        _find_repeated_spans(strings, sorted({*lengths.values()}), max_segments)
        .groupBy(F.col("source").alias(join_key))
        .agg(
            *(_collect_spans(lengths[name]).alias(span_cols[name]) for name in lengths)
        )
        .withColumns({column: merge_spans(column) for column in span_cols.values()})
    )
    return (
        join_lookup(keyed_docs, spans_by_source, [join_key])
        .withColumns(
            {column: F.coalesce(column, F.array()) for column in span_cols.values()}
        )
        .withColumns(
            {
                "n_bytes": F.length(content).cast("long"),
                "n_removed": total_span_length(removed_col),
                **{name: F.col(column) for name, column in span_cols.items()},
                "kept_bytes": remove_span_bytes(content, removed_col),
            }
        )
        .drop(join_key, *span_cols.values())
    )


def count_passages(
    min_words: int, text_col: str = "text", spans_col: str = "repeated_spans"
) -> Column:
    """Count the spans of a text that contain at least ``min_words`` words."""
    passages = extract_span_bytes(text_bytes(text_col), spans_col).cast("array<string>")
    min_words_pattern = rf"^(?:\s*+\S++){{{min_words}}}"
    return F.size(
        F.filter(passages, lambda passage: passage.rlike(min_words_pattern))
    ).cast("long")


def _collect_spans(min_bytes: int) -> Column:
    return F.collect_set(
        F.when(F.col("min_bytes") == min_bytes, F.struct("start", "end"))
    )


def _get_anchor_lengths(min_bytes: int) -> list[int]:
    """Return the anchor length for each recursion level.

    Short anchors produce few segments. Each later length splits a segment into a few dozen.
    """
    shortest = min(ANCHOR_BYTES, math.ceil(min_bytes / 2))
    return [shortest, min_bytes - math.isqrt(min_bytes - shortest), min_bytes]


def _find_repeated_spans(
    strings: DataFrame, lengths: Sequence[int], max_segments: int, level: int = 0
) -> DataFrame:
    """Find repeats in (source, content, weight, only) rows, as (source, min_bytes, start, end)."""
    occurrences = stage(_cut(strings, lengths, level))
    shared_anchors = (
        occurrences.groupBy("anchor")
        .agg(((F.sum("weight") > 1) | F.bool_or("recurs")).alias("shared"))
        .filter("shared")
        .select("anchor")
    )
    occurrences = stage_and_clean_shuffles(
        join_parent(occurrences.drop("recurs"), shared_anchors, ["anchor"])
    )
    segments = stage_and_clean_shuffles(_deduplicate_segments(occurrences, strings))

    skewed_anchors = checkpoint(
        segments.groupBy("anchor").count().filter(F.col("count") > max_segments)
    )
    if (
        _get_anchor_lengths(lengths[-1])[level] == lengths[-1]
        or skewed_anchors.isEmpty()
    ):
        spans = _find_segment_repeats(segments, lengths)
    else:
        segments = join_lookup(segments, skewed_anchors, ["anchor"])
        skewed_spans = _resegment_skewed(
            segments.filter(F.isnotnull("count")), lengths, max_segments, level
        )
        spans = _find_segment_repeats(
            segments.filter(F.isnull("count")), lengths
        ).unionByName(skewed_spans)

    spans_by_segment = stage_and_clean_shuffles(
        spans.groupBy("segment", "min_bytes")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .withColumn("spans", merge_spans("spans"))
    )
    source_offsets = (
        (F.col("start") + F.col("span")[bound]).alias(bound)
        for bound in ("start", "end")
    )
    return (
        join_parent(occurrences, spans_by_segment, ["segment"])
        .withColumn("span", F.explode("spans"))
        .select("source", "min_bytes", *source_offsets)
    )


def _resegment_skewed(
    segments: DataFrame, lengths: Sequence[int], max_segments: int, level: int
) -> DataFrame:
    """Find repeated spans in segments of skewed anchors, searching each length separately."""
    window_length = F.col("only")
    exploded_lengths = F.explode(
        F.when(window_length == ALL_LENGTHS, F.lit(list(lengths))).otherwise(
            F.array(window_length)
        )
    )
    strings = segments.withColumn("only", exploded_lengths).select(
        F.concat("segment", text_bytes(window_length.cast("string"))).alias("source"),
        F.substring("content", 1, F.col("windows") + window_length - 1).alias(
            "content"
        ),
        "weight",
        "only",
    )
    spans = _find_repeated_spans(strings, lengths, max_segments, level + 1)
    return spans.withColumn("segment", F.substring("source", 1, DIGEST_BYTES)).drop(
        "source"
    )


def _cut(strings: DataFrame, lengths: Sequence[int], level: int) -> DataFrame:
    """Split strings into segments and return their positions, anchors and digests, not content."""
    schema = ddl_to_arrow_schema(CUT_SCHEMA)

    def segment_batch(
        batch: pa.RecordBatch, batch_lengths: Sequence[int]
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batch["content"]):
            text_ids, fields = split_into_segments(
                texts,
                _get_anchor_lengths(batch_lengths[0])[level],
                batch_lengths[0],
                batch_lengths[-1],
            )
            for name in ("source", "weight", "only"):
                fields[name] = batch[name][rows].take(text_ids)
            yield pa.record_batch(fields, schema)

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if level == 0:
                yield from segment_batch(batch, lengths)
            else:
                for length in lengths:
                    yield from segment_batch(
                        batch.filter(batch["only"].to_numpy() == length), [length]
                    )

    is_long_enough = F.length("content") >= F.greatest("only", F.lit(lengths[0]))
    return strings.filter(is_long_enough).mapInArrow(segment_partition, CUT_SCHEMA)


def split_into_segments(
    texts: Texts, anchor_bytes: int, min_bytes: int, max_bytes: int
) -> tuple[np.ndarray, dict]:
    """Return each segment's text index and fields. Every text must have at least ``min_bytes``.

    ``windows`` is the number of windows assigned to a segment, one starting at each of its leading
    bytes. ``recurs`` flags a segment whose anchor occurs twice, so two windows could be equal.
    """
    hashes, anchors = _compute_hashes_and_anchors(texts.data, anchor_bytes, min_bytes)
    text_starts = texts.offsets[:-1]
    text_ends = text_starts + texts.sizes
    window_ends = text_ends - min_bytes + 1
    bounds = np.union1d(
        find_run_starts(anchors), np.concatenate([text_starts, window_ends])
    )
    oversized_runs = np.flatnonzero(np.diff(bounds) > MAX_SEGMENT_WINDOWS)
    split_points = [
        np.arange(bounds[run], bounds[run + 1], MAX_SEGMENT_WINDOWS)
        for run in oversized_runs
    ]
    bounds = np.unique(np.concatenate([bounds, *split_points]))

    text_ids = np.searchsorted(text_starts, bounds[:-1], "right") - 1
    in_text = bounds[:-1] < window_ends[text_ids]
    text_ids = text_ids[in_text]
    starts = bounds[:-1][in_text]
    window_counts = np.diff(bounds)[in_text]
    ends = np.minimum(starts + window_counts + max_bytes - 1, text_ends[text_ids])
    spans = list(
        zip(starts.tolist(), ends.tolist(), window_counts.tolist(), strict=True)
    )
    return text_ids, {
        "start": starts - text_starts[text_ids],
        "length": ends - starts,
        "windows": window_counts,
        "anchor": anchors[starts].view(np.int64),
        "segment": [
            xxhash.xxh3_128_digest(texts.data[start:end], seed)
            for start, end, seed in spans
        ],
        "recurs": [
            np.count_nonzero(
                hashes[start : start + n_windows + min_bytes - anchor_bytes] == anchor
            )
            > 1
            for (start, _, n_windows), anchor in zip(
                spans, anchors[starts], strict=True
            )
        ],
    }


def _compute_hashes_and_anchors(
    data: bytes, anchor_bytes: int, min_bytes: int
) -> np.ndarray:
    """Return the substring hash and the window anchor starting at each byte position."""
    result = np.empty((2, len(data)), np.uint64)
    word_bytes = 8 if anchor_bytes >= 8 else 1
    for start in range(0, len(data), SCAN_BYTES):
        count = min(SCAN_BYTES, len(data) - start)
        chunk = data[start : start + count + min_bytes].ljust(count + min_bytes)
        words = np.ndarray(
            len(chunk) - word_bytes + 1, f"<u{word_bytes}", chunk, strides=1
        ).astype(np.uint64)
        hashes = _widen_windows(
            chain_hashes(words, words), word_bytes, anchor_bytes, chain_hashes
        )
        anchors = _widen_windows(
            hashes, anchor_bytes, min_bytes, np.minimum, anchor_bytes - 1
        )
        result[:, start : start + count] = hashes[:count], anchors[:count]
    return result


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine, overlap: int = 0
) -> np.ndarray:
    """Combine values of ``width``-byte sliding windows into values of ``target_width``-byte ones."""
    while width < target_width:
        step = min(width - overlap, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _deduplicate_segments(occurrences: DataFrame, strings: DataFrame) -> DataFrame:
    """Return one row per segment, with its total weight and the content of one occurrence."""
    key_cols = ("anchor", "segment", "windows", "only")
    segments_by_source = stage_and_clean_shuffles(
        occurrences.groupBy(*key_cols, "length")
        .agg(
            F.sum("weight").alias("weight"),
            F.min(F.struct("source", "start")).alias("first"),
        )
        .groupBy("first.source")
        .agg(F.collect_list(F.struct(*key_cols, "weight", "first.start", "length")))
        .toDF("source", "segments")
    )
    return (
        join_lookup(strings, segments_by_source.select("source"), ["source"], "inner")
        .select("source", "content")
        .dropDuplicates(["source"])
        .join(segments_by_source, "source")
        .select("content", F.inline("segments"))
        .withColumn(
            "content", F.substring("content", F.col("start") + 1, F.col("length"))
        )
        .select(*key_cols, "weight", "content")
    )


def _find_segment_repeats(segments: DataFrame, lengths: Sequence[int]) -> DataFrame:
    def find_batch_repeats(batch: pa.RecordBatch) -> Iterator[dict]:
        contents = batch["content"].to_pylist()
        group_offsets = np.append(
            find_run_starts(batch["anchor"].to_numpy()), len(batch)
        )
        group_bytes = np.diff(
            sizes_to_offsets([len(content) for content in contents])[group_offsets]
        )
        for groups in bounded_slices(group_bytes, MERGE_BYTES, len(batch)):
            rows = slice(group_offsets[groups.start], group_offsets[groups.stop])
            yield from _iter_repeat_spans(batch[rows], contents[rows], lengths)

    projected = segments.select(
        "anchor", "segment", "windows", "only", "weight", "content"
    )
    return map_sorted_groups(projected, "anchor", find_batch_repeats, SPAN_SCHEMA)


def _iter_repeat_spans(
    batch: pa.RecordBatch, strings: Sequence[bytes], lengths: Sequence[int]
) -> Iterator[dict]:
    """For each length, yield spans of consecutive windows whose BWT interval has weight above 1."""
    sizes = np.array([len(string) + 1 for string in strings])
    shards = bounded_slices(sizes, SHARD_BYTES, math.ceil(len(strings) / 2))
    merged, lcp = bwt.merge_bwts(
        [bwt.compute_bwt(strings[shard]) for shard in shards], lengths[-1]
    )

    window_counts, length_filters, weights = (
        batch[name].to_numpy() for name in ("windows", "only", "weight")
    )
    offsets = sizes_to_offsets(sizes)
    interval_ids = np.empty(len(lcp), np.int64)
    for length in lengths:
        counts = np.clip(sizes - length, 0, window_counts) * np.isin(
            length_filters, [ALL_LENGTHS, length]
        )
        positions = concat_ranges(offsets[:-1], counts)
        interval_ids[merged.positions] = np.cumsum(lcp < length)
        is_repeated = np.zeros(len(lcp), bool)
        is_repeated[positions] = (
            np.bincount(interval_ids[positions], np.repeat(weights, counts))[
                interval_ids[positions]
            ]
            > 1
        )

        starts, stops = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        row_ids = np.searchsorted(offsets, starts, "right") - 1
        yield {
            "segment": batch["segment"].take(row_ids),
            "min_bytes": np.full(len(row_ids), length),
            "start": starts - offsets[row_ids],
            "end": stops - 1 + length - offsets[row_ids],
        }
