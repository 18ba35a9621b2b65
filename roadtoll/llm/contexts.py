"""Tokenize texts and build a suffix tree of the frequent token contexts in a corpus."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    chain_hashes,
    factorize,
    find,
    sizes_to_offsets,
    mix64,
)
from roadtoll.llm.batches import map_text_partitions
from roadtoll.llm.texts import Texts, Words
from roadtoll.workspace import checkpoint

ROOT = 0

# Set on every token hash so that tokens cannot collide with context ids.
TOKEN_BIT = 1 << 62
# Terminates every text. Used as a context, it marks the start of a text.
END_TOKEN = TOKEN_BIT

# Each task pre-aggregates counts over this many tokens before emitting rows.
STREAM_TOKENS = 1 << 20
# Sized so that the arrays for one block fit in the CPU cache.
BLOCK_TOKENS = 1 << 15


@dataclass(frozen=True)
class TokenStream:
    """Concatenated tokens of consecutive texts, with per-text counts that include ``END_TOKEN``."""

    tokens: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: Texts) -> "TokenStream":
        words = texts.lower().words()
        hashes = hash_words(words) >> np.uint64(2) | np.uint64(TOKEN_BIT)
        return TokenStream(
            np.insert(hashes, words.offsets[1:], END_TOKEN), words.counts + 1
        )

    @staticmethod
    def joined(streams: Sequence["TokenStream"]) -> "TokenStream":
        tokens = np.concatenate([stream.tokens for stream in streams])
        return TokenStream(
            tokens, np.concatenate([stream.counts for stream in streams])
        )

    def by_block(self, func: Callable[["TokenStream"], Sequence]) -> list[np.ndarray]:
        """Apply ``func`` to blocks of texts and concatenate each of its output arrays."""
        offsets = sizes_to_offsets(self.counts)
        results = []
        for block in bounded_slices(self.counts, BLOCK_TOKENS, BLOCK_TOKENS):
            tokens = self.tokens[offsets[block.start] : offsets[block.stop]]
            results.append(func(TokenStream(tokens, self.counts[block])))
        return [np.concatenate(arrays) for arrays in zip(*results, strict=True)]

    def one_token_contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return every position and its depth-1 context key, which is the preceding token."""
        return np.arange(len(self.tokens)), np.roll(self.tokens, 1)

    def lengthen(
        self, positions: np.ndarray, keys: np.ndarray, depth: int
    ) -> tuple[np.ndarray, ...]:
        """Extend contexts of ``depth`` tokens by one, dropping those already at the text's start.

        Returns the positions, keys and parent keys of the extended contexts.
        """
        can_extend = self.tokens[positions - depth] != END_TOKEN
        positions = positions[can_extend]
        keys = keys[can_extend]
        return positions, chain_hashes(keys, self.tokens[positions - (depth + 1)]), keys


def hash_words(words: Words) -> np.ndarray:
    """Hash each word to a uint64. Words of up to 16 bytes take a vectorized two-integer path."""
    starts = words.edges[::2]
    ends = words.edges[1::2]
    sizes = words.sizes
    uint64_windows = np.ndarray(
        len(words.data), "<u8", words.data + bytes(7), strides=1
    )
    unused_bits = (8 * np.maximum(8 - sizes, 0)).view(np.uint64)
    hashes = (
        mix64(uint64_windows[starts] << unused_bits)
        + sizes.view(np.uint64) * GOLDEN_RATIO_64
    )
    over_8_bytes = np.flatnonzero(sizes > 8)
    hashes[over_8_bytes] = mix64(
        hashes[over_8_bytes] ^ uint64_windows[ends[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
    spans = zip(
        starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist(), strict=True
    )
    digests = (xxhash.xxh3_64_intdigest(words.data[start:end]) for start, end in spans)
    hashes[over_16_bytes] = np.fromiter(digests, np.uint64, len(over_16_bytes))
    return hashes


def iter_token_streams(chunks: Iterator[Texts]) -> Iterator[TokenStream]:
    """Tokenize text chunks and batch them into streams of about ``STREAM_TOKENS`` tokens."""
    buffer: list[TokenStream] = []
    for texts in chunks:
        buffer.append(TokenStream.of(texts))
        if sum(len(part.tokens) for part in buffer) >= STREAM_TOKENS:
            stream, buffer = TokenStream.joined(buffer), []
            yield stream
    if buffer:
        yield TokenStream.joined(buffer)


@dataclass(frozen=True)
class ContextTree:
    """Contexts with ids assigned in key order. A parent is its child minus the oldest token."""

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    @cached_property
    def latest(self) -> np.ndarray:
        """The id of each context's depth-1 ancestor, which holds its most recent token."""
        ancestors = np.arange(len(self))
        while (too_deep := self.depths[ancestors] > 1).any():
            ancestors[too_deep] = self.parents[ancestors[too_deep]]
        return ancestors

    def with_suffixes(self, selected: np.ndarray) -> np.ndarray:
        """Return a mask of the ``selected`` contexts, their ancestors and the root."""
        mask = selected | (self.depths == 0)
        for _ in range(self.depths.max()):
            mask[self.parents[mask]] = True
        return mask

    def locate(
        self, stream: TokenStream, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and the id of the longest allowed context preceding it.

        A token that is itself a context in the tree is *frequent* and uses that context's id as
        its symbol. Any other token uses its hash.
        """
        positions, keys = stream.one_token_contexts()
        context_ids = self._numbers(keys)
        token_context_ids = np.roll(context_ids, -1)
        symbols = np.where(
            token_context_ids >= 0, token_context_ids, stream.tokens.view(np.int64)
        )
        states = np.full(len(positions), ROOT, np.int32)
        depth = 1
        # Unknown contexts have id -1, which indexes the appended False.
        allowed = np.append(allowed, False)
        while len(positions):
            matched = np.flatnonzero(allowed.take(context_ids))
            positions = positions[matched]
            states[positions] = context_ids[matched]
            positions, keys, _ = stream.lengthen(positions, keys[matched], depth)
            context_ids = self._numbers(keys)
            depth = depth + 1
        return symbols, states

    @cached_property
    def _directory(self) -> tuple[int, np.ndarray, np.ndarray]:
        """A key-prefix index: the bit shift, bucket offsets, and the keys plus a max sentinel."""
        shift = 61 - len(self).bit_length()
        bucket_offsets = sizes_to_offsets(
            np.bincount((self.keys >> shift).view(np.int64), None, 1 << 64 - shift)
        )
        return (
            shift,
            bucket_offsets.astype(np.int32),
            np.append(self.keys, ~np.uint64(0)),
        )

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        """Look up the context id of each key, or -1 if it is missing.

        Faster than ``find`` for many unsorted keys, because few hashes share a prefix bucket.
        """
        shift, bucket_offsets, sorted_keys = self._directory
        ids = bucket_offsets.take((keys >> shift).view(np.int64)).astype(np.int64)
        (pending,) = (sorted_keys.take(ids) < keys).nonzero()
        while len(pending):
            ids[pending] += 1
            pending = pending[sorted_keys.take(ids.take(pending)) < keys.take(pending)]
        return (ids + 1) * (sorted_keys.take(ids) == keys) - 1


def count_tokens(docs: DataFrame, text_col: str) -> int:
    def count_partition(chunks: Iterator[Texts]) -> Iterator[dict]:
        yield {"tokens": [sum(len(texts.words()) + len(texts) for texts in chunks)]}

    return (
        map_text_partitions(docs, text_col, count_partition, "tokens long")
        .agg(F.sum("tokens"))
        .first()[0]
        or 0
    )


def find_frequent_contexts(
    docs: DataFrame, text_col: str, max_depth: int, min_share: float, min_count: int
) -> tuple[ContextTree, int]:
    """Return a tree of all contexts meeting ``min_share`` and ``min_count``, and the token count.

    Each stream emits only contexts whose local share is at least ``min_share / 2``. This
    underestimates any global share by less than ``min_share / 2``, so lowering the threshold by
    that margin rules out false negatives. False positives are possible, but the tree never holds
    more than ``2 / min_share`` contexts per depth.
    """

    def count_partition(chunks: Iterator[Texts]) -> Iterator[dict]:
        for stream in iter_token_streams(chunks):
            size = len(stream.tokens)
            yield {"key": [ROOT], "parent": [ROOT], "depth": [0], "seen": [size]}
            (positions, keys), parents = stream.one_token_contexts(), np.zeros(
                size, np.uint64
            )
            for depth in range(1, max_depth + 1):
                ids = factorize(keys)
                local_counts = np.bincount(ids)
                representatives = np.zeros(len(local_counts), np.int64)
                representatives[ids] = np.arange(len(ids))
                is_frequent = local_counts >= size * min_share / 2
                frequent_ids = np.flatnonzero(is_frequent)
                to_extend = np.flatnonzero(is_frequent[ids])
                yield {
                    "key": keys[representatives[frequent_ids]].view(np.int64),
                    "parent": parents[representatives[frequent_ids]].view(np.int64),
                    "depth": np.full(len(frequent_ids), depth),
                    "seen": local_counts[frequent_ids],
                }
                positions, keys, parents = stream.lengthen(
                    positions[to_extend], keys[to_extend], depth
                )

    counts = checkpoint(
        map_text_partitions(
            docs,
            text_col,
            count_partition,
            "key long, parent long, depth int, seen long",
        )
        .groupBy("key", "parent", "depth")
        .agg(F.sum("seen").alias("seen"))
    )
    token_count = counts.filter(F.col("depth") == 0).agg(F.sum("seen")).first()[0] or 0
    threshold = max(token_count * min_share, min_count) - token_count * min_share / 2
    frequent = counts.filter(
        (F.col("depth") > 0) & (F.col("seen") >= threshold)
    ).toArrow()
    keys, parents, depths = (
        np.append(ROOT, frequent[name]) for name in ("key", "parent", "depth")
    )
    keys, parents = keys.view(np.uint64), parents.view(np.uint64)
    order = np.argsort(keys)
    return (
        ContextTree(keys[order], find(keys[order], parents[order]), depths[order]),
        token_count,
    )
