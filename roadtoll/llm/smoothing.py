"""Per-context symbol counts and the smoothed probabilities estimated from them."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from roadtoll.llm.arrays import find, sizes_to_segment_ids, find_run_starts
from roadtoll.llm.contexts import ROOT, TOKEN_BIT, ContextTree
from roadtoll.llm.packing import pack, unpack

# Divergences are summed in fixed point with this unit, so results do not depend on summation order.
DIVERGENCE_UNIT = 2.0**-24


@dataclass(frozen=True)
class Shard:
    """Per-context counts for a subset of symbols. ``keys`` encode (symbol index, context) pairs."""

    symbols: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @staticmethod
    def unpacked(payload: bytes | None) -> "Shard":
        """Deserialise a shard. One that received no tokens has no payload and comes back empty."""
        return Shard.of(*(unpack(payload) if payload else np.zeros((3, 0), np.int64)))

    @staticmethod
    def of(symbols: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> "Shard":
        """Build a shard from distinct (symbol, context) pairs sorted in ascending order."""
        run_starts = find_run_starts(symbols)
        symbol_idx = sizes_to_segment_ids(np.diff(run_starts, append=len(symbols)))
        return Shard(symbols[run_starts], symbol_idx << 32 | contexts, counts)

    def packed(self) -> bytes:
        return pack(*self.pairs(), self.counts)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and context for each count."""
        return self.symbols[self.keys >> 32], self.keys & 0xFFFFFFFF

    def root_keys(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's root-context key. Add a context id to get that context's key."""
        return find(self.symbols, symbols) << 32

    @cached_property
    def root_counts(self) -> np.ndarray:
        """Root-context count of each symbol, plus a trailing 0 for symbols not in this shard."""
        counts = np.zeros(len(self.symbols) + 1, np.int64)
        root_idx = np.flatnonzero(self.keys & 0xFFFFFFFF == ROOT)
        counts[self.keys[root_idx] >> 32] = self.counts[root_idx]
        return counts

    def count(self, keys: np.ndarray) -> np.ndarray:
        idx = find(self.keys, keys)
        return self.counts[idx] * (idx >= 0) if len(self.keys) else np.zeros_like(idx)


@dataclass(frozen=True)
class Smoother:
    """Interpolates discounted counts with the parent context, using add-one smoothing at root."""

    tree: ContextTree
    totals: np.ndarray
    successors: np.ndarray
    discount: float
    strength: float

    def token_counts(
        self, shard: Shard, symbols: np.ndarray, root_keys: np.ndarray
    ) -> np.ndarray:
        """Return the unigram count of each symbol.

        A frequent token is split across shards, so its count is read from the total of its own
        context, which is the same number.
        """
        counts = self.totals.take(symbols, mode="clip")
        rare = np.flatnonzero(symbols >= TOKEN_BIT)
        counts[rare] = shard.root_counts[root_keys.take(rare) >> 32]
        return counts

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.totals[ROOT] + self.successors[ROOT] + 1)

    def probabilities(
        self, shard: Shard, symbols: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Return P(symbol | state), holding out ``left_out`` occurrences of each pair."""
        root_keys = shard.root_keys(symbols)
        probs, weights = self.above_root(shard, root_keys, states, left_out)
        root_probs = self.add_one(
            self.token_counts(shard, symbols, root_keys) - left_out
        )
        return probs + weights * root_probs

    def in_state(
        self, counts: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's discounted probability and the backoff weight for its parent."""
        successors = self.successors.take(states)
        if left_out:
            counts = counts - left_out
            successors = successors - (counts == 0)
        scale = 1 / (self.totals.take(states) + (self.strength - left_out))
        discounted = scale * np.maximum(counts - self.discount, 0)
        return discounted, scale * (self.strength + self.discount * successors)

    def above_root(
        self, shard: Shard, root_keys: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability mass from non-root contexts and the root's backoff weight."""
        probs = np.zeros(len(states))
        weights = np.ones(len(states))
        if len(idx := np.flatnonzero(states != ROOT)):
            root_keys = root_keys.take(idx)
            states = states.take(idx)
            discounted, backoff = self.in_state(
                shard.count(root_keys | states), states, left_out
            )
            parent_probs, parent_weights = self.above_root(
                shard, root_keys, self.tree.parents[states], left_out
            )
            probs[idx], weights[idx] = (
                discounted + backoff * parent_probs,
                backoff * parent_weights,
            )
        return probs, weights


def divergence_terms(
    counts: np.ndarray, probs: np.ndarray, parent_probs: np.ndarray
) -> np.ndarray:
    """Return each count's fixed-point contribution to its context's divergence from the parent."""
    return counts * np.rint(np.log(probs / parent_probs) / DIVERGENCE_UNIT).astype(
        np.int64
    )
