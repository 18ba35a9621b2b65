"""Order-preserving packing of documents into fixed-length training sequences.

Splitting the token stream at fixed intervals needs no padding but truncates sentences, while
splitting only at document boundaries needs a lot of padding. Dynamic programming balances the two
by choosing the cuts that minimise padding plus penalties. The optimal predecessor of a cut is a
sliding-window minimum, so a monotonic queue finds it in amortised constant time.

Documents are range-partitioned (the ``stretch`` column) and each range is packed independently.
Whether a document starts a range depends on its own hash and size, so the result is the same on
any cluster, and adding a document changes only the sequences in its range. The texts are shuffled
once and tokenised once.
"""

from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.arrays import sizes_to_offsets, concat_ranges, find_run_starts
from roadtoll.llm.batches import ddl_to_arrow_schema, text_bytes, iter_text_chunks
from roadtoll.llm.encoders import Encoder, Tokenizer
from roadtoll.llm.texts import Texts

# Mean size of a range partition. The last sequence of each range may be nearly empty.
STRETCH_BYTES = 2 << 20
# Range boundaries are broadcast to every task, so cap their count. Past the cap, ranges get larger.
MAX_STRETCHES = 250_000
# Each range is packed in blocks of about this many tokens to bound task memory.
BLOCK_TOKENS = 2 << 20

# Terminal punctuation ends a sentence only if whitespace follows. A newline always ends one.
ENDS_WITH_STOP = r"""[.!?]["')\]]*$"""
ENDS_LINE = r"\n$"
STARTS_WITH_SPACE = r"^[ \t]"


@dataclass(frozen=True)
class Packing:
    """Packing settings. Penalties are in padding tokens, and cuts between documents have none.

    A sentence can be split only at multiples of ``long_sentence`` tokens. This lets sentences
    longer than a sequence fit, and limits the padding for text without sentence boundaries.
    """

    max_tokens: int = 2048
    separator_id: int = 1
    sentence_penalty: int = 16
    truncation_penalty: int = 64
    long_sentence: int = 64

    def __post_init__(self):
        if (
            min(self.max_tokens, self.long_sentence) < 1
            or not 0 <= self.separator_id < 2**31
        ):
            raise ValueError("Lengths must be positive, and the separator a token id.")
        if min(self.sentence_penalty, self.truncation_penalty) < 0:
            raise ValueError("Penalties must not be negative.")


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
    packing: Packing = Packing(),
    packed: bool = False,
) -> DataFrame:
    """Pack documents and return one row per *piece*, the part of a document within one sequence.

    Each document is encoded as its token ids plus the separator, ``doc_tokens`` in total. A piece
    has the document id, its ``start`` and ``length`` within the document, its ``token_ids``, and
    its ``offset`` within ``sequence_id``. ``token_ids`` is an array, or a binary of little-endian
    32-bit integers if ``packed`` is set. Sequence ids increase with document ids, with gaps between
    range partitions.

    A null or empty text yields only the separator, and a long text spans as many sequences as
    needed. Null ids sort first, and ties on id are broken by text hash. Duplicate rows are each
    packed. Other columns are ignored, and empty input produces no pieces.
    """
    texts_df = docs.select(
        F.col(id_col).alias("id"), text_bytes(text_col).alias("text")
    )
    output_ddl = (
        f"id {texts_df.schema['id'].dataType.simpleString()}, start long, length long,"
        f" token_ids {'binary' if packed else 'array<int>'}, doc_tokens long,"
        " sequence_id long, offset long"
    )
    schema = ddl_to_arrow_schema(output_ddl)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        detector = SentenceEnds.of(encoder)
        for range_id, chunks in groupby(_iter_chunks(batches), itemgetter(0)):
            base_seq_id = range_id << 32
            for ids, tokens, counts in _iter_token_blocks(
                chunks, encoder, packing.separator_id
            ):
                positions, penalties = find_candidate_cuts(
                    detector.find(tokens), counts, packing
                )
                cuts = choose_optimal_cuts(
                    positions.tolist(), penalties.tolist(), packing.max_tokens
                )
                pieces = _build_pieces(
                    ids, tokens, counts, np.array(cuts), base_seq_id, packed
                )
                yield pa.record_batch(pieces, schema)
                base_seq_id += len(cuts) - 1

    hashed_df = texts_df.withColumn("hash", F.xxhash64("text", "id"))
    return (
        hashed_df.withColumn("stretch", _range_partition_id(hashed_df))
        .repartition("stretch")
        .sortWithinPartitions("stretch", "id", "hash")
        .mapInArrow(pack_partition, output_ddl)
        .withColumnRenamed("id", id_col)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, id_col: str = "doc_id", packing: Packing = Packing()
) -> DataFrame:
    """Aggregate pieces with array-typed ``token_ids`` into one training row per ``sequence_id``.

    ``token_ids`` is right-padded to the full length with ``n_padding`` copies of ``pad_id``, unless
    its length is a power of two. ``doc_ids`` and ``offsets`` give the start of each document.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", F.col(id_col), "token_ids"))
    )
    n_tokens = F.sum("length").cast("int")
    n_padding = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(
        packing.max_tokens - n_tokens
    )
    pad_tokens = F.array_repeat(F.lit(pad_id), "n_padding")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), n_padding.alias("n_padding"))
        .select(
            "sequence_id",
            F.concat(F.flatten("pieces.token_ids"), pad_tokens).alias("token_ids"),
            "n_padding",
            F.col("pieces")[id_col].alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


@dataclass(frozen=True)
class SentenceEnds:
    """Sentence boundary detector with one boolean mask per pattern, indexed by token id."""

    stops: np.ndarray
    line_ends: np.ndarray
    spaces: np.ndarray

    @staticmethod
    def of(encoder: Encoder) -> "SentenceEnds":
        patterns = (ENDS_WITH_STOP, ENDS_LINE, STARTS_WITH_SPACE)
        masks = (
            pc.match_substring_regex(encoder.contents, pattern) for pattern in patterns
        )
        return SentenceEnds(*(np.append(mask, False) for mask in masks))

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Return the exclusive end offset of each sentence in ``tokens``."""
        idx = np.flatnonzero(
            (self.stops | self.line_ends).take(tokens[:-1], mode="clip")
        )
        return (
            idx[
                self.line_ends[tokens[idx]]
                | self.spaces.take(tokens[idx + 1], mode="clip")
            ]
            + 1
        )


def find_candidate_cuts(
    sentence_ends: np.ndarray, token_counts: np.ndarray, packing: Packing
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allowed cut positions, from 0 to the total token count, and their penalties."""
    document_ends = sizes_to_offsets(token_counts)
    boundaries = np.sort(np.concatenate([document_ends, sentence_ends]), kind="stable")
    boundaries = boundaries[find_run_starts(boundaries)]
    stride = min(packing.long_sentence, packing.max_tokens)
    segment_counts = np.append(-(-np.diff(boundaries) // stride), 1)
    positions = np.repeat(boundaries, segment_counts) + stride * concat_ranges(
        0, segment_counts
    )
    penalties = np.full(len(positions), packing.truncation_penalty)
    penalties[sizes_to_offsets(segment_counts)[:-1]] = packing.sentence_penalty
    penalties[np.searchsorted(positions, document_ends)] = 0
    return positions, penalties


def choose_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_tokens: int
) -> list[int]:
    """Return the minimum-cost cuts from the sorted ``positions``, including the first and last.

    The padding up to a cut is ``max_tokens`` per sequence minus the cut's position. Omitting the
    position from the cost does not change the optimum, and makes the cost of a transition
    independent of its length. Ties are broken in favour of the latest predecessor.
    """
    predecessors = {}
    # Monotonic queue of non-dominated (cost, position) pairs in the window, ascending in both.
    queue = deque([(0, positions[0])])
    for position, penalty in zip(positions[1:], penalties[1:], strict=True):
        while queue[0][1] < position - max_tokens:
            queue.popleft()
        cost, predecessors[position] = queue[0]
        cost += max_tokens + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))
    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _range_partition_id(df: DataFrame) -> Column:
    """Return each row's range id: the number of boundaries at or before its ``(id, hash)`` key."""
    uniform = F.shiftrightunsigned("hash", 11) / 2.0**53
    boundaries = (
        df.withColumn("wait", uniform * STRETCH_BYTES / (F.length("text") + 1))
        .filter(F.col("wait") < 1)
        .orderBy("wait", "id", "hash")
        .limit(MAX_STRETCHES)
        .select("id", "hash")
        .toArrow()
    )
    bounds_bc = df.sparkSession.sparkContext.broadcast(
        sorted(_iter_sort_keys(*boundaries.columns))
    )

    def assign_range_ids(ids: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds_bc.value, key) for key in _iter_sort_keys(ids, hashes)]
        )

    return F.arrow_udf(assign_range_ids, "long")("id", "hash")


def _iter_sort_keys(ids: pa.Array, hashes: pa.Array) -> Iterator[tuple]:
    return zip(
        *(column.to_pylist() for column in (ids.is_valid(), ids, hashes)), strict=True
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array, Texts]]:
    """Yield the range id, document ids and texts for each chunk of rows within one range."""
    for batch in batches:
        range_ids = batch["stretch"].to_numpy()
        boundaries = np.append(find_run_starts(range_ids), len(batch)).tolist()
        for start, end in zip(boundaries, boundaries[1:], strict=False):
            for rows, texts in iter_text_chunks(batch["text"][start:end]):
                yield int(range_ids[start]), batch["id"][start:end][rows], texts


def _iter_token_blocks(
    chunks: Iterable[tuple[int, pa.Array, Texts]], encoder: Encoder, separator_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield ids, tokens and token counts of whole documents in blocks of about ``BLOCK_TOKENS``."""

    def build_block(buffer: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        ids, encoded = zip(*buffer, strict=True)
        counts = np.array([len(tokens) for tokens in encoded])
        tokens = np.insert(np.concatenate(encoded), np.cumsum(counts), separator_id)
        return pa.array(ids, ids[0].type), tokens, counts + 1

    buffer, buffered_tokens = [], 0
    for _, ids, texts in chunks:
        for doc_id, tokens in zip(ids, encoder.encode(texts.decoded()), strict=True):
            buffer.append((doc_id, tokens))
            buffered_tokens += len(tokens) + 1
            if buffered_tokens >= BLOCK_TOKENS:
                yield build_block(buffer)
                buffer, buffered_tokens = [], 0
    if buffer:
        yield build_block(buffer)


def _build_pieces(
    ids: pa.Array,
    tokens: np.ndarray,
    token_counts: np.ndarray,
    cuts: np.ndarray,
    base_seq_id: int,
    packed: bool,
) -> dict:
    document_starts = sizes_to_offsets(token_counts)
    boundaries = np.union1d(document_starts, cuts)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(document_starts, starts, "right") - 1
    seq_indices = np.searchsorted(cuts, starts, "right") - 1
    if packed:
        buffers = map(
            pa.py_buffer, ((4 * boundaries).astype(np.int32), tokens.astype("<u4"))
        )
        token_ids = pa.Array.from_buffers(pa.binary(), len(starts), [None, *buffers])
    else:
        token_ids = pa.ListArray.from_arrays(boundaries, tokens)
    return {
        "id": ids.take(doc_indices),
        "start": starts - document_starts[doc_indices],
        "length": np.diff(boundaries),
        "token_ids": token_ids,
        "doc_tokens": token_counts[doc_indices],
        "sequence_id": base_seq_id + seq_indices,
        "offset": starts - cuts[seq_indices],
    }
