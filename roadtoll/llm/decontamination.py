"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, and each window is a set of word shingles sorted
by ascending corpus frequency. A text that contains enough of a window's shingles must contain one
of the first few in that order, the window's *prefix* (Xiao et al., WWW 2008). Only prefixes are
therefore joined to the texts. Length and position filters prune the candidates further, and the
remainder are verified by comparing the actual words.

Neither table has to be small: a fixed-size Bloom filter discards nearly all corpus shingles during
the scan, and the joins do the exact matching. Shingles that pass the filter are emitted as
*probes*, rows of bounded size, so a long, repetitive text needs no more memory than any other.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    chain_hashes,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from roadtoll.llm.batches import (
    CHUNK_BYTES,
    ddl_to_arrow_schema,
    map_text_partitions,
    map_texts_to_struct,
    text_bytes,
    iter_text_chunks,
    text_digest,
    flatten_struct,
    temp_column_name,
    with_struct_fields,
)
from roadtoll.llm.bloom import BloomFilter
from roadtoll.llm.spans import merge_spans, total_span_length
from roadtoll.llm.texts import Texts, Words, byte_class
from roadtoll.operators.joins import join_lookup
from roadtoll.workspace import checkpoint, stage

ALPHANUMERIC = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

WINDOW_SCHEMA = "windows array<struct<words: array<binary>, shingles: array<long>>>"
PROBE_SCHEMA = "shingle long, lead int, context array<binary>, positions array<long>"
# Identical probes are deduplicated within each batch of up to this many.
PROBES_PER_BATCH = 8192


@dataclass(frozen=True)
class MatchConfig:
    """A window matches when at least ``min_containment`` of its shingles match by position.

    A containment of 1 requires an exact match. An item shorter than ``window_words`` forms a single
    window, and a window shorter than ``shingle_words`` forms a single shingle.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Lengths must be positive, and the containment over 0 and at most 1."
            )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return each document's ``keep`` columns and its matches against benchmark ``items``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Adds ``n_words``, ``n_hit`` (the number of words covered by a match), ``hit_spans`` (start and
    end word offsets), ``item_ids`` (sorted and distinct) and ``contaminated``. These columns
    overwrite ``keep`` columns of the same name. There is one output row per input row, including
    duplicates.

    An item with no words matches nothing. An item with a null id still matches, but is omitted from
    ``item_ids``. A null text is treated as empty, and an empty ``items`` table yields no matches.
    """
    windows = stage(_build_item_windows(items, item_id_col, item_text_col, matching))
    distinct_windows = windows.drop("item_id").dropDuplicates(["window"])
    exploded_shingles = F.posexplode("shingles").alias("offset", "shingle")
    shingles = checkpoint(distinct_windows.select("window", "words", exploded_shingles))
    widths = [
        width
        for (width,) in shingles.select(_shingle_width(matching)).distinct().collect()
    ]
    frequencies = _count_corpus_shingles(
        docs, text_col, widths, BloomFilter.of(shingles, "shingle")
    )
    prefixes = checkpoint(_select_prefix_shingles(shingles, frequencies, matching))
    prefix_filter = BloomFilter.of(prefixes, "shingle")

    rows = docs.select(F.struct(*keep).alias("row"), text_bytes(text_col).alias("text"))
    scanned = stage(_scan_documents(rows, widths, prefix_filter, matching))
    hits = stage(
        _verify_candidates(scanned.filter(F.isnotnull("shingle")), prefixes, matching)
    )

    # Collect spans and item ids separately to avoid duplicating each hit for every matching item.
    spans = hits.select("serial", F.explode("spans").alias("span"))
    window_items = windows.select("window", "item_id").distinct()
    matched_items = join_lookup(
        hits.select("serial", "window").distinct(), window_items, ["window"], "inner"
    )
    hits_by_doc = (
        spans.unionByName(matched_items, allowMissingColumns=True)
        .groupBy("serial")
        .agg(
            F.collect_set("span").alias("hit_spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("hit_spans", merge_spans("hit_spans"))
    )
    result = (
        scanned.filter(F.isnotnull("n_words"))
        .select("serial", "row", "n_words")
        .join(hits_by_doc, "serial", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
        )
        .withColumn("n_hit", total_span_length("hit_spans"))
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
    return flatten_struct(result.drop("serial"), "row")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_text_col: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    digest_col = temp_column_name("digest")
    keyed_docs = docs.withColumn(digest_col, text_digest(text_col))
    items = items.select(F.lit(0).alias("item_id"), F.col(item_text_col).alias("text"))
    report = find_contamination(
        keyed_docs, items, text_col, [digest_col], matching=matching
    )
    contaminated_keys = report.filter("contaminated").select(digest_col).distinct()
    return join_lookup(keyed_docs, contaminated_keys, [digest_col], "left_anti").drop(
        digest_col
    )


def _shingle_width(matching: MatchConfig) -> Column:
    return F.least(F.size("words"), F.lit(matching.shingle_words))


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete run of ``width`` consecutive words."""
    hashes = word_hashes * GOLDEN_RATIO_64
    for offset in range(1, width):
        hashes = chain_hashes(hashes[:-1], word_hashes[offset:])
    return hashes


def _slice_to_lists(
    values: pa.Array, starts: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    """Build a list array with one slice of ``values`` per start and size."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), values.take(concat_ranges(starts, sizes))
    )


def _build_item_windows(
    items: DataFrame, id_col: str, text_col: str, matching: MatchConfig
) -> DataFrame:
    """Return one row per window: ``item_id``, ``words``, ``shingles`` and a ``window`` digest."""

    def split_into_windows(texts: Texts) -> dict:
        words = texts.lower().words(ALPHANUMERIC)
        sizes = np.minimum(words.counts, matching.window_words)[words.owners]
        starts = np.flatnonzero(words.remaining >= sizes)
        sizes, word_hashes = sizes[starts], words.hashes()
        widths = np.minimum(sizes, matching.shingle_words)
        hashes_by_width = [
            _hash_shingles(word_hashes, 1 + n) for n in range(matching.shingle_words)
        ]
        hashes = pa.array(np.concatenate(hashes_by_width).view(np.int64))
        base_offsets = sizes_to_offsets([len(part) for part in hashes_by_width])[
            widths - 1
        ]
        columns = [
            _slice_to_lists(words.to_arrow(), starts, sizes),
            _slice_to_lists(hashes, base_offsets + starts, sizes - widths + 1),
        ]
        windows = pa.StructArray.from_arrays(columns, ["words", "shingles"])
        offsets = np.searchsorted(starts, words.offsets)
        return {"windows": pa.ListArray.from_arrays(offsets, windows)}

    rows = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    return (
        with_struct_fields(
            rows, map_texts_to_struct(split_into_windows, "text", WINDOW_SCHEMA)
        )
        .select("item_id", F.inline("windows"))
        .withColumn(
            "window",
            text_digest(F.array_join(F.col("words").cast("array<string>"), " ")),
        )
    )


def _filter_shingles(
    words: Words, widths: Sequence[int], bloom_filter: BloomFilter
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the start indices and hashes of the shingles that pass the filter."""
    word_hashes = words.hashes()
    remaining = words.remaining
    for width in widths:
        hashes = _hash_shingles(word_hashes, width)
        starts = np.flatnonzero(bloom_filter.may_contain(hashes))
        starts = starts[remaining[starts] >= width]
        yield width, starts, hashes[starts].view(np.int64)


def _count_corpus_shingles(
    docs: DataFrame, text_col: str, widths: Sequence[int], bloom_filter: BloomFilter
) -> DataFrame:
    def count_partition(chunks: Iterator[Texts]) -> Iterator[dict]:
        for texts in chunks:
            for *_, hashes in _filter_shingles(
                texts.lower().words(ALPHANUMERIC), widths, bloom_filter
            ):
                distinct_hashes, counts = np.unique(hashes, return_counts=True)
                yield {"shingle": distinct_hashes, "seen": counts}

    return map_text_partitions(
        docs, text_col, count_partition, "shingle long, seen long"
    )


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Select each window's rarest shingles, one more than a match is allowed to miss."""
    shingle_counts = (
        frequencies.unionByName(shingles.select("shingle", F.lit(1).alias("seen")))
        .groupBy("shingle")
        .agg(F.sum("seen").alias("seen"))
    )
    n_shingles = F.size("words") - _shingle_width(matching) + 1
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy("seen", "shingle", "offset")
    )
    return (
        join_lookup(shingles, shingle_counts, ["shingle"], "inner")
        .withColumn("needed", F.ceil(F.round(n_shingles * matching.min_containment, 9)))
        .withColumn("place", rank)
        .filter(F.col("place") <= n_shingles - F.col("needed") + 1)
        .select("shingle", "offset", "window", "words", "needed")
    )


def _scan_documents(
    rows: DataFrame,
    widths: Sequence[int],
    bloom_filter: BloomFilter,
    matching: MatchConfig,
) -> DataFrame:
    """Emit a (``row``, ``n_words``) record and the probes of each document, keyed by ``serial``."""
    doc_fields = (
        f"serial long, {rows.select('row').schema.toNullable().toDDL()}, n_words long"
    )
    schema = ddl_to_arrow_schema(f"{doc_fields}, {PROBE_SCHEMA}")

    def pad_with_nulls(columns: dict) -> pa.RecordBatch:
        nulls = {
            field.name: pa.nulls(len(columns["serial"]), field.type) for field in schema
        }
        return pa.record_batch(nulls | columns, schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"]):
                words = texts.lower().words(ALPHANUMERIC)
                doc_columns = {
                    name: batch[name][row_slice] for name in ("serial", "row")
                }
                yield pad_with_nulls(doc_columns | {"n_words": words.counts})
                for text_indices, probes in _iter_probe_batches(
                    words, widths, bloom_filter, matching
                ):
                    yield pad_with_nulls(
                        probes | {"serial": doc_columns["serial"].take(text_indices)}
                    )

    rows_with_ids = rows.withColumn("serial", F.monotonically_increasing_id())
    return rows_with_ids.mapInArrow(scan_partition, f"{doc_fields}, {PROBE_SCHEMA}")


def _iter_probe_batches(
    words: Words,
    widths: Sequence[int],
    bloom_filter: BloomFilter,
    matching: MatchConfig,
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield batches of (text indices, probe columns) for the shingles that may be in a prefix.

    ``context`` holds the words that a window containing the shingle could cover, and ``lead`` is
    how many of them precede the shingle. Identical probes from the same text are merged into one
    that lists all their ``positions``.
    """
    word_array = words.to_arrow()
    for width, starts, hashes in _filter_shingles(words, widths, bloom_filter):
        # A shingle narrower than shingle_words is a whole window, so it needs no extra context.
        margin = matching.window_words - width if width == matching.shingle_words else 0
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        context_starts = np.maximum(starts - margin, words.offsets[text_indices])
        context_ends = np.minimum(
            starts + width + margin, words.offsets[text_indices + 1]
        )
        context_bytes = (
            words.edges[2 * context_ends - 1] - words.edges[2 * context_starts]
        )
        for batch in bounded_slices(context_bytes, CHUNK_BYTES, PROBES_PER_BATCH):
            contexts = _slice_to_lists(
                word_array,
                context_starts[batch],
                context_ends[batch] - context_starts[batch],
            )
            encoded = pc.binary_join(
                contexts, pa.scalar(b" ", word_array.type)
            ).dictionary_encode()
            dedup_keys = np.stack(
                [
                    hashes[batch],
                    starts[batch] - context_starts[batch],
                    encoded.indices,
                    text_indices[batch],
                ]
            )
            order = np.lexsort(dedup_keys)
            run_starts = find_run_starts(*dedup_keys[:, order])
            shingles, leads, _, probe_text_indices = dedup_keys[:, order[run_starts]]
            positions = (starts[batch] - words.offsets[text_indices[batch]])[order]
            probes = {
                "shingle": shingles,
                "lead": leads,
                "context": contexts.take(order[run_starts]),
                "positions": pa.ListArray.from_arrays(
                    np.append(run_starts, len(order)), positions
                ),
            }
            yield probe_text_indices, probes


def _verify_candidates(
    probes: DataFrame, prefixes: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return ``serial``, ``window`` and merged ``spans`` for each verified probe-prefix pair."""
    size = F.size("words")
    width = _shingle_width(matching)
    # Offset of the window within the context, which is only truncated at the text's boundaries.
    start = F.col("lead") - F.col("offset")
    long_enough = F.size("context") >= size
    in_bounds = (start >= 0) & (start + size <= F.size("context"))

    def shingle_matches(index: Column) -> Column:
        return F.slice("context", start + index, width) == F.slice(
            "words", index, width
        )

    def to_span(position: Column) -> Column:
        span_start = position - F.col("offset")
        return F.struct(span_start.alias("start"), (span_start + size).alias("end"))

    matches = F.filter(F.sequence(F.lit(1), size - width + 1), shingle_matches)
    meets_containment = F.size(matches) >= F.col("needed")
    return (
        join_lookup(probes, prefixes, ["shingle"], "inner")
        .filter(F.when(long_enough & in_bounds, meets_containment).eqNullSafe(True))
        .select("serial", "window", F.transform("positions", to_span).alias("spans"))
        .withColumn("spans", merge_spans("spans"))
    )
