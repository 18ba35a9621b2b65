"""Compute Burrows-Wheeler transforms (BWTs) of string shards and merge them by interleave refinement.

The interleave maps each row of the merged BWT to its source shard (Holt and McMillan,
Bioinformatics 2014). It initially orders suffixes by their first symbol, and each pass refines it
for longer prefixes. Rows with equal prefixes form a block, and the passes in which blocks split
give the longest common prefix (LCP) lengths; resolved rows are skipped (Egidi and Manzini, SPIRE
2017). Here each pass doubles the prefix length instead of adding one symbol. The merge reads only
the transforms and preserves the row order within each shard.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from roadtoll.llm.arrays import sizes_to_offsets, find_run_starts

# String terminator. It sorts first, and terminators of different strings never compare equal.
END = 0


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The preceding symbol and start position of each suffix, in sorted suffix order.

    A symbol is a byte value plus one. Positions index the concatenated strings, including terminators.
    """

    symbols: np.ndarray
    positions: np.ndarray


def compute_bwt(strings: Sequence[bytes]) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard, which must have fewer than two million symbols."""
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    text[sizes_to_offsets([len(string) + 1 for string in strings])[1:] - 1] = END
    positions = _build_suffix_array(text)
    return BurrowsWheelerTransform(text[positions - 1], positions)


def merge_bwts(
    shards: Sequence[BurrowsWheelerTransform], max_depth: int
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Merge the shards' BWTs and return the merged BWT and its LCP array.

    Suffixes are only guaranteed to be sorted by their first ``max_depth`` symbols, and LCP values
    are capped at ``max_depth``.
    """
    offsets = sizes_to_offsets([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    shards_with_offsets = list(zip(shards, offsets, strict=False))
    # Inverse last-to-first (LF) mapping: the row of the suffix that starts one symbol later.
    next_rows = np.concatenate(
        [
            np.argsort(s.symbols, kind="stable") + offset
            for s, offset in shards_with_offsets
        ]
    )
    positions = np.concatenate(
        [shard.positions + offset for shard, offset in shards_with_offsets]
    )

    blocks = np.zeros(len(symbols), np.int32)
    next_rows = next_rows.astype(np.int32)
    unresolved = _refine_blocks(
        blocks, np.arange(len(symbols)), _rank_symbols(symbols[next_rows])
    )
    passes = [(blocks.copy(), next_rows)]
    while len(unresolved) and 1 << len(passes) - 1 < max_depth:
        unresolved = _refine_blocks(
            blocks, unresolved, blocks.take(next_rows.take(unresolved))
        )
        next_rows = next_rows.take(next_rows)
        passes.append((blocks.copy(), next_rows))

    interleave = np.argsort(blocks, kind="stable")
    lcp = np.minimum(_compute_lcp_array(interleave, passes), max_depth)
    return BurrowsWheelerTransform(symbols[interleave], positions[interleave]), lcp


def _rank_symbols(symbols: np.ndarray) -> np.ndarray:
    """Map symbols to order-preserving ranks, giving each terminator a unique rank."""
    is_end = symbols == END
    end_counts = np.cumsum(is_end)
    return np.where(is_end, end_counts, end_counts[-1] + symbols)


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by generalised prefix doubling, packing adjacent ranks and a position per key."""
    size = len(text)
    bits = (size + 256).bit_length()
    ranks_per_key = 63 // bits - 1
    if ranks_per_key < 2:
        raise ValueError("The shard is too large.")
    ranks, span = _rank_symbols(text), 1
    while True:
        keys = np.arange(size)
        for slot in range(ranks_per_key):
            shifted_ranks = ranks[slot * span :]
            keys[: len(shifted_ranks)] |= shifted_ranks << bits * (ranks_per_key - slot)
        keys.sort()
        order = keys & (1 << bits) - 1
        prefixes = keys >> bits
        differs = prefixes[1:] != prefixes[:-1]
        if differs.all():
            return order
        ranks[order] = sizes_to_offsets(differs)
        span *= ranks_per_key


def _refine_blocks(
    blocks: np.ndarray, rows: np.ndarray, next_ranks: np.ndarray
) -> np.ndarray:
    """Split blocks in place, ordering their rows by the rank of the text after the shared prefix.

    A block's id is the index of its first row in the merged BWT. Returns the rows that still share a block.
    """
    keys = blocks.take(rows).astype(np.int64) << 32 | next_ranks
    # Keys are already sorted within each shard, so the stable sort only merges one run per shard.
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    old_blocks = keys >> 32
    old_starts, _ = _find_runs(old_blocks)
    new_starts, sizes = _find_runs(keys)
    blocks[rows.take(order)] = old_blocks + new_starts - old_starts
    is_unresolved = np.empty(len(rows), bool)
    is_unresolved[order] = sizes > 1
    return rows[is_unresolved]


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of the run of equal values that contains each element."""
    starts = find_run_starts(values)
    sizes = np.diff(starts, append=len(values))
    return np.repeat(starts, sizes), np.repeat(sizes, sizes)


def _compute_lcp_array(interleave: np.ndarray, passes: Sequence[tuple]) -> np.ndarray:
    """Compute the LCP of adjacent rows by binary lifting over the passes, longest prefix first."""
    lcp = np.zeros(len(interleave), np.int64)
    upper = interleave[:-1].copy()
    lower = interleave[1:].copy()
    for level, (blocks, next_rows) in reversed(list(enumerate(passes))):
        matches = np.flatnonzero(blocks.take(upper) == blocks.take(lower))
        lcp[matches + 1] += 1 << level
        upper[matches], lower[matches] = next_rows.take(
            upper.take(matches)
        ), next_rows.take(lower.take(matches))
    return lcp
