"""Token alignment between two tokenizers, for transferring labels, logits or embeddings.

Both tokenizations decode to the same bytes. For each side, a hash table maps each token's end byte
offset to its index. The sorted intersection of the two key sets splits both id sequences into
*groups* that cover the same bytes. Within a group, every A token is *linked* to every B token.
Corpus-wide counts then show which B id each A id is linked to in the most documents.

Texts are tokenised once, during the scan, and stored in packed chunks. Texts and tokens are not
shuffled for counting: each task pre-aggregates its own pairs, and the most frequent pairs are
broadcast with their counts. The remaining pairs are rare, so they can be joined without skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas import Index
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_starts,
    segment_sum,
)
from roadtoll.llm.batches import (
    CHUNK_ROWS,
    ARROW_BATCH_CONF,
    ddl_to_arrow_schema,
    iter_rows,
    text_bytes,
    iter_text_chunks,
)
from roadtoll.llm.encoders import Encoder, Tokenizer
from roadtoll.llm.packing import pack, unpack
from roadtoll.llm.texts import Texts
from roadtoll.session import default_settings
from roadtoll.workspace import stage

# Bits per id when a pair is packed into one integer. The higher bits can hold a document index.
ID_BITS = (63 - CHUNK_ROWS.bit_length()) // 2
ID_MASK = (1 << ID_BITS) - 1

# Maximum number of pairs to broadcast, at 16 bytes each.
MAX_BROADCAST_PAIRS = 1 << 20
# A task aggregates and flushes its buffer once it holds this many pairs.
MAX_BUFFERED_PAIRS = 1 << 20
# Groups with more links than this use weighted pairs of distinct ids to avoid quadratic cost.
LARGE_GROUP_LINKS = 1024

CHUNK_SCHEMA = "chunk long, groups binary, tokens_a binary, tokens_b binary"
SCORE_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
)


@dataclass(frozen=True)
class Side:
    """One tokenizer's ``ids`` for a chunk. Group i spans ``offsets[i]`` to ``offsets[i + 1]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def unpacked(packed: bytes) -> "Side":
        group_ids, ids = unpack(packed)
        return Side(ids, np.append(find_run_starts(group_ids), len(ids)))

    def packed(self) -> bytes:
        return pack(sizes_to_segment_ids(np.diff(self.offsets)), self.ids)

    def group(self, index: int) -> np.ndarray:
        return self.ids[self.offsets[index] : self.offsets[index + 1]]


@dataclass(frozen=True)
class Alignment:
    """Token groups for a chunk. Text i spans groups ``offsets[i]`` to ``offsets[i + 1]``."""

    a: Side
    b: Side
    offsets: np.ndarray

    @staticmethod
    def of(texts: Texts, prefix: bytes, *encoders: Encoder) -> "Alignment":
        """Align the texts. Those that are empty or fail to round-trip exactly get no tokens."""
        expected = pa.array([prefix + item for item in texts.items], pa.large_binary())
        decoded, is_valid, encoded = texts.decoded(), texts.sizes > 0, []
        for encoder in encoders:
            id_lists = encoder.encode(decoded)
            ids, counts = np.concatenate(id_lists), [
                len(id_list) for id_list in id_lists
            ]
            tokens = pa.LargeListArray.from_arrays(
                sizes_to_offsets(counts), encoder.contents.take(ids)
            )
            reconstructed = pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))
            is_valid &= pc.equal(reconstructed, expected).to_numpy(zero_copy_only=False)
            encoded.append((ids, counts))

        ids_a, ids_b = (ids[np.repeat(is_valid, counts)] for ids, counts in encoded)
        ends_a, ends_b = (
            np.cumsum(encoder.sizes.take(ids))
            for encoder, ids in zip(encoders, (ids_a, ids_b), strict=True)
        )
        common_ends, splits_a, splits_b = find_common_boundaries(ends_a, ends_b)
        text_ends = sizes_to_offsets(is_valid * (texts.sizes + len(prefix)))
        sides = Side(ids_a, np.append(0, splits_a)), Side(ids_b, np.append(0, splits_b))
        return Alignment(*sides, np.searchsorted(common_ends, text_ends, "right"))

    @staticmethod
    def unpacked(row: dict) -> "Alignment":
        sides = (Side.unpacked(row[name]) for name in ("tokens_a", "tokens_b"))
        return Alignment(*sides, *unpack(row["groups"]))

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the linked pairs, their weights (link counts) and each text's pair offsets."""
        sizes_a = np.diff(self.a.offsets)
        sizes_b = np.diff(self.b.offsets)
        large_groups = np.flatnonzero(sizes_a * sizes_b > LARGE_GROUP_LINKS)
        sizes_b[large_groups] = 0
        group_ids = sizes_to_segment_ids(sizes_a)
        link_counts = sizes_b[group_ids]
        pairs = np.repeat(self.a.ids.astype(np.int64) << ID_BITS, link_counts)
        pairs |= self.b.ids[concat_ranges(self.b.offsets[group_ids], link_counts)]
        weights = np.ones(len(pairs), np.int64)
        sizes = sizes_a * sizes_b
        if len(large_groups):
            weighted_links = [self._folded_links(group_id) for group_id in large_groups]
            insert_positions = sizes_to_offsets(sizes)[large_groups]
            sizes[large_groups] = [
                group_links.shape[1] for group_links in weighted_links
            ]
            pairs, weights = np.insert(
                [pairs, weights],
                np.repeat(insert_positions, sizes[large_groups]),
                np.hstack(weighted_links),
                axis=1,
            )
        return pairs, weights, sizes_to_offsets(sizes)[self.offsets]

    def _folded_links(self, group_id: int) -> np.ndarray:
        ids_a, counts_a = np.unique(
            self.a.group(group_id).astype(np.int64), return_counts=True
        )
        ids_b, counts_b = np.unique(self.b.group(group_id), return_counts=True)
        pairs = np.bitwise_or.outer(ids_a << ID_BITS, ids_b)
        return np.stack([pairs.ravel(), np.outer(counts_a, counts_b).ravel()])

    def notation(self, labels: pa.Array) -> pa.Array:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``, using ``_build_id_labels`` output."""
        a, b = self.a, self.b
        labels_a, labels_b = 4 * a.ids, 4 * b.ids
        labels_a[a.offsets[1:] - 1] += 1
        labels_b[b.offsets[1:] - 1] += 2
        labels_b[b.offsets[self.offsets[1:][np.diff(self.offsets) > 0]] - 1] += 1
        sizes = np.stack([np.diff(a.offsets), np.diff(b.offsets)], axis=1).ravel()
        is_a = np.repeat(np.resize([True, False], len(sizes)), sizes)
        interleaved = np.empty(len(is_a), np.int64)
        interleaved[np.flatnonzero(is_a)], interleaved[np.flatnonzero(~is_a)] = (
            labels_a,
            labels_b,
        )
        text_offsets = (a.offsets + b.offsets)[self.offsets]
        return pc.binary_join(
            pa.ListArray.from_arrays(text_offsets, labels.take(interleaved)), ""
        )


@dataclass(frozen=True)
class AlignedCorpus:
    """An aligned corpus. Each ``chunks`` row holds document ``ids`` and a packed ``Alignment``."""

    chunks: DataFrame
    id_col: str

    def map_chunks(self, func, ddl: str, chunks: DataFrame | None = None) -> DataFrame:
        """Apply ``func`` to each partition's iterator of ``(row, alignment)`` tuples."""
        schema = ddl_to_arrow_schema(ddl)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = func((row, Alignment.unpacked(row)) for row in iter_rows(batches))
            return (pa.record_batch(result, schema) for result in results)

        return (self.chunks if chunks is None else chunks).mapInArrow(
            map_partition, ddl
        )

    @property
    def id_field(self) -> str:
        return f"id {self.chunks.schema['ids'].dataType.elementType.simpleString()}"


def find_common_boundaries(
    ends_a: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted token end offsets common to both sides, and each side's token count so far.

    Arrow builds a hash table from end offset to index for each side. Probing B's table with A's
    ascending offsets yields the intersection already sorted.
    """
    indices_b = pc.index_in(ends_a, value_set=pa.array(ends_b))
    common_ends = pc.filter(ends_a, indices_b.is_valid())
    indices_a = pc.index_in(common_ends, value_set=pa.array(ends_a))
    return (
        common_ends.to_numpy(),
        indices_a.to_numpy() + 1,
        indices_b.drop_null().to_numpy() + 1,
    )


def align_corpus(
    docs: DataFrame,
    tokenizer_a: Tokenizer,
    tokenizer_b: Tokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix: str = " ",
) -> AlignedCorpus:
    """Tokenise and align every text in full. Both tokenizers must prepend ``prefix`` to each text.

    A text has no tokens if it is null or empty, or if either side's tokens do not decode to the
    prefix plus the text, for example when a tokenizer normalises its input. Every row is treated as
    a document, including duplicates. Other columns are ignored.
    """
    texts_df = docs.select(
        F.col(id_col).alias("id"), text_bytes(text_col).alias("text")
    )
    ddl = f"ids array<{texts_df.schema['id'].dataType.simpleString()}>, {CHUNK_SCHEMA}"
    schema = ddl_to_arrow_schema(ddl)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = tokenizer_a.encoder(), tokenizer_b.encoder()
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                alignment = Alignment.of(chunk, prefix.encode(), *encoders)
                ids = pa.ListArray.from_arrays([0, len(chunk)], batch["id"][rows])
                packed = (
                    [pack(alignment.offsets)],
                    [alignment.a.packed()],
                    [alignment.b.packed()],
                )
                yield pa.record_batch([ids, batch["serial"][rows][:1], *packed], schema)

    indexed_df = texts_df.withColumn("serial", F.monotonically_increasing_id())
    with default_settings(docs.sparkSession, ARROW_BATCH_CONF):
        return AlignedCorpus(stage(indexed_df.mapInArrow(align_partition, ddl)), id_col)


def get_token_groups(corpus: AlignedCorpus) -> DataFrame:
    """Return each document's id and ordered ``groups``, each with token ids ``a`` and ``b``."""

    def build_groups(chunks: Iterator[tuple[dict, Alignment]]) -> Iterator[dict]:
        for row, alignment in chunks:
            sides = [
                pa.ListArray.from_arrays(side.offsets, side.ids.astype(np.int32))
                for side in (alignment.a, alignment.b)
            ]
            groups = pa.StructArray.from_arrays(sides, ["a", "b"])
            yield {
                "id": row["ids"],
                "groups": pa.ListArray.from_arrays(alignment.offsets, groups),
            }

    ddl = f"{corpus.id_field}, groups array<struct<a: array<int>, b: array<int>>>"
    return corpus.map_chunks(build_groups, ddl).withColumnRenamed("id", corpus.id_col)


def count_pairs(corpus: AlignedCorpus) -> DataFrame:
    """Count the ``documents`` in which each ``(id_a, id_b)`` pair is linked at least once.

    ``is_best`` flags the pairs with the highest count for their A id, including ties.
    """

    def aggregate_pairs(buffer: list[np.ndarray]) -> dict:
        pairs = np.sort(np.concatenate(buffer))
        run_starts = find_run_starts(pairs)
        return {
            "pair": pairs[run_starts],
            "documents": np.diff(run_starts, append=len(pairs)),
        }

    def count_partition(chunks: Iterator[tuple[dict, Alignment]]) -> Iterator[dict]:
        buffer = []
        for _, alignment in chunks:
            pairs, _, offsets = alignment.links()
            keys = np.sort(
                sizes_to_segment_ids(np.diff(offsets)) << 2 * ID_BITS | pairs
            )
            buffer.append(keys[find_run_starts(keys)] & (1 << 2 * ID_BITS) - 1)
            if sum(map(len, buffer)) >= MAX_BUFFERED_PAIRS:
                yield aggregate_pairs(buffer)
                buffer = []
        if buffer:
            yield aggregate_pairs(buffer)

    # Each window partition has at most one row per B id, so its size is bounded.
    max_count = F.max("documents").over(Window.partitionBy("id_a"))
    counts_df = (
        corpus.map_chunks(count_partition, "pair long, documents long")
        .groupBy(
            F.shiftright("pair", ID_BITS).cast("int").alias("id_a"),
            F.col("pair").bitwiseAND(ID_MASK).cast("int").alias("id_b"),
        )
        .agg(F.sum("documents").alias("documents"))
        .withColumn("is_best", F.col("documents") == max_count)
    )
    with default_settings(counts_df.sparkSession, ARROW_BATCH_CONF):
        return stage(counts_df)


def score_documents(corpus: AlignedCorpus, pair_counts: DataFrame) -> DataFrame:
    """Score how typical each document's links are, using ``count_pairs`` output from any corpus.

    Returns the id, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair has ``is_best``), ``count_sum`` (the sum of the links' pair counts), and
    ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``. Unseen pairs have a count of 0. Documents without
    tokens get zero counts and an empty string.
    """
    pair = F.shiftleft(F.col("id_a").cast("long"), ID_BITS).bitwiseOR(F.col("id_b"))
    # The "standing" column packs is_best into the lowest bit and the count into the higher bits.
    packed_stats = 2 * F.col("documents") + F.col("is_best").cast("long")
    stats_df = pair_counts.select(pair.alias("pair"), packed_stats.alias("standing"))
    top_pairs = (
        stats_df.orderBy(F.desc("standing"), "pair")
        .limit(MAX_BROADCAST_PAIRS)
        .toArrow()
    )
    columns = {name: top_pairs[name].to_numpy() for name in top_pairs.column_names}
    broadcast_pairs = stats_df.sparkSession.sparkContext.broadcast(columns)

    def score_partition(chunks: Iterator[tuple[dict, Alignment]]) -> Iterator[dict]:
        labels = _build_id_labels(0)
        for row, alignment in chunks:
            pairs, weights, offsets = alignment.links()
            stats = _lookup_pairs(_get_cached_pair_index(broadcast_pairs), pairs)
            if row.get("rare_pairs"):
                stats += _lookup_pairs(
                    _build_pair_index(row["rare_pairs"], row["rare_standings"]), pairs
                )
            id_count = (
                max(side.ids.max(initial=0) for side in (alignment.a, alignment.b)) + 1
            )
            if len(labels) < 4 * id_count:
                labels = _build_id_labels(1 << int(id_count).bit_length())
            yield {
                "id": row["ids"],
                "n_a": np.diff(alignment.a.offsets[alignment.offsets]),
                "n_b": np.diff(alignment.b.offsets[alignment.offsets]),
                "n_groups": np.diff(alignment.offsets),
                "n_links": segment_sum(weights, offsets),
                "n_best": segment_sum(weights * (stats & 1), offsets),
                "count_sum": segment_sum(weights * (stats >> 1), offsets),
                "groups": alignment.notation(labels),
            }

    has_rare_pairs = len(top_pairs) == MAX_BROADCAST_PAIRS
    chunks_df = (
        _join_rare_pairs(corpus, stats_df, broadcast_pairs)
        if has_rare_pairs
        else corpus.chunks
    )
    scores_df = corpus.map_chunks(
        score_partition, f"{corpus.id_field}, {SCORE_SCHEMA}, groups string", chunks_df
    )
    return scores_df.withColumnRenamed("id", corpus.id_col)


def _join_rare_pairs(
    corpus: AlignedCorpus, stats_df: DataFrame, broadcast_pairs: Broadcast
) -> DataFrame:
    """Join each chunk to those of its pairs that were not broadcast, with their packed stats."""

    def find_rare_pairs(chunks: Iterator[tuple[dict, Alignment]]) -> Iterator[dict]:
        for row, alignment in chunks:
            pairs, _, _ = alignment.links()
            rare_pairs = np.unique(
                pairs[
                    _lookup_pairs(_get_cached_pair_index(broadcast_pairs), pairs) == 0
                ]
            )
            yield {"chunk": np.full(len(rare_pairs), row["chunk"]), "pair": rare_pairs}

    rare_pairs_df = (
        corpus.map_chunks(find_rare_pairs, "chunk long, pair long")
        .join(stats_df, "pair")
        .groupBy("chunk")
        .agg(F.collect_list(F.struct("pair", "standing")).alias("rare"))
        .selectExpr(
            "chunk", "rare.pair AS rare_pairs", "rare.standing AS rare_standings"
        )
    )
    return corpus.chunks.join(rare_pairs_df, "chunk", "left")


def _build_pair_index(pairs, stats) -> tuple[Index, np.ndarray]:
    """Return a hash index of the pairs, and their stats with a trailing 0 for lookup misses."""
    return Index(pairs, np.int64), np.append(stats, 0).astype(np.int64)


def _lookup_pairs(
    pair_index: tuple[Index, np.ndarray], pairs: np.ndarray
) -> np.ndarray:
    index, stats = pair_index
    return stats[index.get_indexer(pairs)]


def _get_cached_pair_index(broadcast_pairs: Broadcast) -> tuple[Index, np.ndarray]:
    """Return the pair index, caching it in the broadcast value that workers reuse across tasks."""
    if "table" not in broadcast_pairs.value:
        broadcast_pairs.value["table"] = _build_pair_index(
            broadcast_pairs.value["pair"], broadcast_pairs.value["standing"]
        )
    return broadcast_pairs.value["table"]


def _build_id_labels(id_count: int) -> pa.Array:
    """Build four decimal labels per id, suffixed with ``,``, ``|``, ``;`` and nothing, in order."""
    id_strings = pa.array(np.repeat(np.arange(id_count), 4)).cast(pa.string())
    suffixes = pa.array([",", "|", ";", ""]).take(np.arange(4 * id_count) % 4)
    return pc.binary_join_element_wise(id_strings, suffixes, "")
