"""Suffix tree contexts outside the trunk, which holds the most frequent contexts.

A branch is a subtree rooted at a non-trunk context whose parent, the *anchor*, is in the trunk.
No branch is very frequent, so a single task can count all of its occurrences.
"""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from roadtoll.llm.arrays import (
    chain_hashes,
    find,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_starts,
    factorize_sorted,
    fast_argsort,
)
from roadtoll.llm.contexts import ROOT, ContextTree, TokenStream
from roadtoll.llm.packing import pack, unpack
from roadtoll.llm.smoothing import DIVERGENCE_UNIT, Shard, Smoother, divergence_terms


def extend_branch_states(
    trunk: ContextTree,
    stream: TokenStream,
    symbols: np.ndarray,
    states: np.ndarray,
    max_depth: int,
    should_extend: Callable[[int, np.ndarray], np.ndarray | bool],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Extend each token's context by one preceding symbol per step while ``should_extend`` holds.

    ``should_extend`` takes the step index and the extended context keys and returns a boolean mask.
    Each step yields the remaining token positions, the added symbols and the context keys.
    """
    # ``context_starts`` may not go below ``min_starts``, set by the text boundary and ``max_depth``.
    positions = np.arange(len(states))
    min_starts = np.maximum(
        np.repeat(sizes_to_offsets(stream.counts)[:-1] - 1, stream.counts),
        positions - max_depth,
    )
    context_starts = positions - trunk.depths.take(states)
    keys = trunk.keys.take(states)
    for step in range(max_depth):
        context_starts = context_starts - 1
        added_symbols = symbols.take(context_starts, mode="wrap")
        keys = chain_hashes(keys, added_symbols.view(np.uint64))
        (active,) = (
            (context_starts >= min_starts.take(positions)) & should_extend(step, keys)
        ).nonzero()
        positions = positions.take(active)
        context_starts = context_starts.take(active)
        keys = keys.take(active)
        yield positions, added_symbols.take(active), keys


@dataclass(frozen=True)
class Branches:
    """A set of complete branches and their next-symbol counts. The root represents every anchor."""

    tree: ContextTree
    anchors: np.ndarray
    following: Shard

    @staticmethod
    def none() -> "Branches":
        root = np.full(1, ROOT)
        tree = ContextTree(root.view(np.uint64), root, root)
        return Branches(tree, root, Shard(*np.zeros((3, 0), np.int64)))

    @staticmethod
    def grown(
        trunk: ContextTree, occurrences: np.ndarray, min_count: float
    ) -> "Branches":
        """Build branches from all contexts that occur at least ``min_count`` times.

        The rows of ``occurrences`` are the anchors, the next symbols, and then one row per step of
        the symbols that extend the anchors, padded with ``ROOT``.
        """
        anchors, next_symbols, *extensions = occurrences
        active = np.arange(len(anchors))
        keys = trunk.keys[anchors]
        parents, num_nodes = np.full(len(active), ROOT), 1
        levels = [np.zeros((4, 1), np.int64)]
        positions = []
        contexts = []
        for depth, extension in enumerate(extensions, 1):
            added_symbols = extension.take(active)
            keys = chain_hashes(keys, added_symbols.view(np.uint64))
            (order,) = (added_symbols != ROOT).nonzero()
            order = order.take(fast_argsort(keys.take(order)))
            run_starts = find_run_starts(keys.take(order))
            counts = np.diff(run_starts, append=len(order))
            run_starts = run_starts[counts >= min_count]
            counts = counts[counts >= min_count]
            representatives = order.take(run_starts)
            members = order.take(concat_ranges(run_starts, counts))
            node_fields = (
                keys[representatives].view(np.int64),
                parents[representatives],
                anchors[active[representatives]],
            )
            levels.append(np.stack([*node_fields, np.full(len(run_starts), depth)]))
            active = active.take(members)
            keys = keys.take(members)
            parents = sizes_to_segment_ids(counts) + num_nodes
            num_nodes += len(run_starts)
            positions.append(active)
            contexts.append(parents)

        keys, parents, anchors, depths = np.hstack(levels)
        order = np.argsort(keys.view(np.uint64))
        new_ids = np.argsort(order)
        tree = ContextTree(
            keys.view(np.uint64)[order], new_ids[parents[order]], depths[order]
        )
        distinct_symbols, symbol_ids = factorize_sorted(
            next_symbols.take(np.concatenate(positions))
        )
        pair_keys = np.sort(symbol_ids << 32 | new_ids[np.concatenate(contexts)])
        run_starts = find_run_starts(pair_keys)
        following = Shard(
            distinct_symbols,
            pair_keys[run_starts],
            np.diff(run_starts, append=len(pair_keys)),
        )
        return Branches(tree, anchors[order], following)

    @staticmethod
    def unpacked(data: bytes) -> "Branches":
        (size,) = struct.unpack_from("<I", data)
        keys, parents, depths, anchors = unpack(data[4 : 4 + size])
        tree = ContextTree(keys.view(np.uint64), parents, depths)
        return Branches(tree, anchors, Shard.unpacked(data[4 + size :]))

    def packed(self) -> bytes:
        contexts = pack(
            self.tree.keys, self.tree.parents, self.tree.depths, self.anchors
        )
        return struct.pack("<I", len(contexts)) + contexts + self.following.packed()

    def smoother(self, base_smoother: Smoother) -> Smoother:
        _, contexts = self.following.pairs()
        totals = np.bincount(contexts, self.following.counts, len(self.tree))
        successors = np.bincount(contexts, minlength=len(self.tree))
        return Smoother(
            self.tree,
            totals,
            successors,
            base_smoother.discount,
            base_smoother.strength,
        )

    def divergences(
        self, base_smoother: Smoother, anchor_probs: np.ndarray
    ) -> np.ndarray:
        """Return each context's divergence, given each pair's leave-one-out probability at its anchor."""
        smoother, (symbols, contexts) = (
            self.smoother(base_smoother),
            self.following.pairs(),
        )
        root_keys = self.following.keys - contexts
        parents = self.tree.parents[contexts]
        higher_order_probs, anchor_weights = smoother.above_root(
            self.following, root_keys, parents, left_out=1
        )
        parent_probs = higher_order_probs + anchor_weights * anchor_probs
        discounted_probs, backoff_weights = smoother.in_state(
            self.following.counts, contexts, left_out=1
        )
        probs = discounted_probs + backoff_weights * parent_probs, parent_probs
        sums = np.zeros(len(self.tree), np.int64)
        np.add.at(sums, contexts, divergence_terms(self.following.counts, *probs))
        return sums * DIVERGENCE_UNIT

    def pruned(self, retained: np.ndarray) -> "Branches":
        """Return a copy containing only the ``retained`` contexts and their suffixes."""
        keep_mask = self.tree.with_suffixes(retained)
        new_ids = np.cumsum(keep_mask) - 1
        keys = self.tree.keys
        parents = self.tree.parents
        depths = self.tree.depths
        tree = ContextTree(
            keys[keep_mask], new_ids[parents[keep_mask]], depths[keep_mask]
        )
        symbols, contexts = self.following.pairs()
        pair_indices = np.flatnonzero(keep_mask[contexts])
        following = Shard.of(
            symbols[pair_indices],
            new_ids[contexts[pair_indices]],
            self.following.counts[pair_indices],
        )
        return Branches(tree, self.anchors[keep_mask], following)

    def longest(self, keys: np.ndarray) -> np.ndarray:
        """Return the longest matching context, or ``ROOT``, for each column of keys ordered by depth."""
        active = np.arange(keys.shape[1])
        states = np.full(keys.shape[1], ROOT)
        for step_keys in keys:
            matches = find(self.tree.keys, step_keys[active])
            active = active[matches > ROOT]
            states[active] = matches[matches > ROOT]
        return states
