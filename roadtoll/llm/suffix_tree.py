"""A probabilistic suffix tree over words (Ron, Singer and Tishby, Machine Learning 1996).

A context is a candidate if it meets a minimum count, and is retained if its next-word distribution
diverges from its parent's. Each word is scored in the state of the longest retained suffix of its
history.

The tree grows with the corpus, so it is stored in two tables. The *trunk* holds the few contexts
frequent enough to cause skew: every task has their keys, and their counts are partitioned into
``shards`` by next symbol. All other contexts and their counts are in ``branches``, partitioned by
context hash. Scoring routes each token to its branch shard, if it may have one, then to one trunk
shard, and aggregates the results by text. Scores do not depend on which table stores a context.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.arrays import (
    chain_hashes,
    factorize,
    sizes_to_offsets,
    sizes_to_segment_ids,
    find_run_starts,
    mix64,
    factorize_sorted,
    fast_argsort,
    segment_sum,
)
from roadtoll.llm.batches import (
    ddl_to_arrow_schema,
    map_text_partitions,
    iter_rows,
    stage_and_clean_shuffles,
    text_bytes,
    iter_text_chunks,
)
from roadtoll.llm.bloom import BloomFilter
from roadtoll.llm.branches import Branches, extend_branch_states
from roadtoll.llm.contexts import (
    BLOCK_TOKENS,
    ROOT,
    TOKEN_BIT,
    ContextTree,
    TokenStream,
    count_tokens,
    find_frequent_contexts,
    iter_token_streams,
)
from roadtoll.llm.packing import pack, unpack
from roadtoll.llm.routing import (
    RequestHandler,
    Route,
    coalesce_batches,
    forward_messages,
    serve_requests,
    repartition_by_keys,
)
from roadtoll.llm.smoothing import DIVERGENCE_UNIT, Shard, Smoother, divergence_terms
from roadtoll.llm.texts import Texts
from roadtoll.workspace import checkpoint, recording_scratch, remove_scratch, stage

# Contexts that precede at least this fraction of all tokens belong to the trunk.
TRUNK_SHARE = 1e-5
# Minimum number of texts sampled to select the trunk contexts. Counts always come from the full
# corpus, including those of any frequent contexts that the sample misses.
TRUNK_SAMPLE_TEXTS = 10_000
TOKENS_PER_SHARD = 2_000_000
MIN_SHARDS = 64
# Branches are built from individual occurrences, which take more space than the trunk's counts.
BRANCH_SHARDS_PER_SHARD = 2
# Skew threshold: a shard above this multiple of the mean token load is replicated across tasks.
CROWDED_SHARD = 2
# Sample fraction used to detect skew. It only affects how work is distributed.
LOAD_SAMPLE = 0.01
MIN_SIGHTINGS = 100
# A large corpus is shuffled in several passes, each freeing its disk space before the next.
MIN_TOKENS_PER_PASS = 5_000_000
COUNTING_PASSES = 2
SCORING_PASSES = 3

# Fixed-point unit for summing log probabilities, so that totals do not depend on summation order.
LOG_UNIT = 2.0**-32

MESSAGE = "branch int, shard int, sender long, packed binary"


@dataclass(frozen=True)
class Layout:
    """Routing configuration for the trunk shards and the branch shards."""

    trunk: Route
    branches: Route

    @staticmethod
    def for_tokens(token_count: int) -> "Layout":
        num_shards = max(MIN_SHARDS, _num_tasks(token_count))
        return Layout(
            Route("shard", num_shards),
            Route("branch", num_shards * BRANCH_SHARDS_PER_SHARD),
        )

    def shards_of(
        self,
        tree: ContextTree,
        symbols: np.ndarray,
        states: np.ndarray,
        salts: np.ndarray,
    ) -> np.ndarray:
        """Return the trunk shard id of each token.

        All counts for a rare token are in one shard. A frequent token is also partitioned by the
        preceding token, which a context shares with all its ancestors except the root. In the root
        state any shard can serve a frequent token, so its salt is used instead.
        """
        subkeys = np.where(states == ROOT, salts, tree.latest.take(states)) * (
            symbols < TOKEN_BIT
        )
        return self.trunk.addresses(
            chain_hashes(symbols.view(np.uint64), subkeys.view(np.uint64))
        )

    def to_trunk(
        self, tree: ContextTree, salts: np.ndarray, *columns: np.ndarray
    ) -> list[dict]:
        """Pack entries into trunk messages. The first two columns must be symbol and state."""
        shard_ids = self.shards_of(tree, *columns[:2], salts)
        return self.trunk.parcels(shard_ids, columns, _pair_sort_key(*columns[:2]))


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted probabilistic suffix tree.

    ``retained`` is a mask of the trunk's states, and ``shards`` holds their packed next-symbol
    counts. ``branches`` holds all other states, and ``branch_filter`` is a Bloom filter of their
    keys.
    """

    smoother: Smoother
    retained: np.ndarray
    shards: DataFrame
    layout: Layout
    branches: DataFrame
    branch_filter: BloomFilter
    max_depth: int

    @property
    def token_count(self) -> int:
        return int(self.smoother.totals[ROOT])


def fit_suffix_tree(
    docs: DataFrame,
    text_col: str = "text",
    max_depth: int = 4,
    min_share: float = 0.0,
    min_count: int = 5,
    min_divergence: float = 3.0,
    discount: float = 0.9,
    strength: float = 20.0,
) -> SuffixTreeModel:
    """Fit a suffix tree on all texts, tokenized as ASCII-lowercased words plus an end token.

    A candidate context has up to ``max_depth`` tokens and precedes at least ``min_count`` tokens,
    and at least ``min_share`` of all tokens if that is set. It is retained, with its suffixes, if
    its Kullback-Leibler divergence from its parent, times its count, is at least
    ``min_divergence`` nats. Estimates are leave-one-out, so that noise in sparse counts is not
    mistaken for divergence.
    """
    if not (
        max_depth >= 1 and 0 <= min_share <= 1 and 0 <= discount <= 1 and strength > 0
    ):
        raise ValueError(
            "Depth and strength must be positive, and share and discount 0 to 1."
        )
    tree, token_count = _select_frequent_contexts(docs, text_col, max_depth, min_count)
    min_support = max(min_share and min_share * count_tokens(docs, text_col), min_count)
    layout = Layout.for_tokens(token_count)
    with recording_scratch() as candidate_scratch:
        shards, unpruned = _count_successors(
            docs, text_col, tree, max_depth, min_support, token_count
        )
    tokens_per_replica = CROWDED_SHARD * max(token_count, 1) / layout.trunk.size
    shards = shards.withColumn("lanes", F.ceil(F.col("tokens") / tokens_per_replica))

    def get_count_terms(shard: Shard) -> tuple[np.ndarray, ...]:
        symbols, contexts = shard.pairs()
        return contexts, shard.counts, (contexts != ROOT) | (symbols >= TOKEN_BIT)

    totals, successors = _sum_by_context(shards, len(tree), get_count_terms, 2)
    successors[ROOT] += np.count_nonzero(tree.depths == 1)
    smoother = Smoother(tree, totals, successors, discount, strength)
    is_candidate = (totals >= min_support) & (tree.depths > 0)

    def get_divergence_terms(shard: Shard) -> tuple[np.ndarray, ...]:
        symbols, contexts = shard.pairs()
        indices = np.flatnonzero(is_candidate[contexts])
        symbols = symbols[indices]
        contexts = contexts[indices]
        counts = shard.counts[indices]
        parent_probs = smoother.probabilities(
            shard, symbols, tree.parents[contexts], left_out=1
        )
        discounted, backoff = smoother.in_state(counts, contexts, left_out=1)
        return contexts, divergence_terms(
            counts, discounted + backoff * parent_probs, parent_probs
        )

    (divergences,) = (
        _sum_by_context(shards, len(tree), get_divergence_terms, 1) * DIVERGENCE_UNIT
    )
    retained = is_candidate & (divergences >= min_divergence)
    branches = stage_and_clean_shuffles(
        _prune(unpruned, smoother, shards, layout, min_divergence)
    )
    # Most candidates have now been pruned, so free their scratch space for scoring.
    shards = stage(shards)
    remove_scratch(docs.sparkSession, only=candidate_scratch)
    anchors = branches.select(F.explode("anchors").alias("anchor")).distinct().toArrow()
    retained[anchors["anchor"].to_numpy()] = True
    branch_filter = BloomFilter.of(
        branches.select(F.explode("keys").alias("key")), "key"
    )
    retained = tree.with_suffixes(retained)
    return SuffixTreeModel(
        smoother, retained, shards, layout, branches, branch_filter, max_depth
    )


def score_texts(
    docs: DataFrame,
    model: SuffixTreeModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text, and ``base_score`` is the same using only the
    root context. A null or empty text has just the end token. A model fitted on no text scores
    everything 0. Every input row, including duplicates, produces one output row. Other columns are
    ignored.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    # Texts are batched into numbered streams. Each stream's partial sums and its manifest of ids
    # (``roster``) are routed to the same reply address (``home``).
    message_ddl = f"{MESSAGE}, home int, roster int, ids array<{id_type}>"
    score_ddl = (
        f"id {id_type}, n_tokens long, n_known long, base_score double, score double"
    )
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    loads, token_count = _estimate_shard_loads(texts, model)
    layout = model.layout
    reply_route = Route("home", max(MIN_SHARDS, _num_tasks(token_count)))
    branch_handler = _make_branch_handler(model)
    trunk_handler = _make_trunk_handler(model.smoother, reply_route)

    def score_pass(pass_index: int, num_passes: int) -> DataFrame:
        pass_texts = texts.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(num_passes)) == pass_index
        )
        num_tasks = _num_tasks(max(token_count, model.token_count) / num_passes)
        requests = _build_scoring_requests(pass_texts, model, reply_route, message_ddl)
        requests = serve_requests(
            model.branches, loads, requests, layout.branches, branch_handler, num_tasks
        )
        replies = forward_messages(
            serve_requests(
                model.shards, loads, requests, layout.trunk, trunk_handler, num_tasks
            ),
            reply_route,
        )
        partitioned = repartition_by_keys(
            replies.withColumn("home", F.coalesce("home", "roster")), num_tasks, "home"
        )
        return partitioned.groupBy("home").applyInArrow(_aggregate_scores, score_ddl)

    return _union_passes(score_pass, SCORING_PASSES, token_count).withColumnRenamed(
        "id", id_col
    )


def _select_frequent_contexts(
    docs: DataFrame, text_col: str, max_depth: int, min_count: int
) -> tuple[ContextTree, int]:
    """Return the most frequent contexts in a sample and the estimated corpus token count."""
    fraction = min(max(TRUNK_SAMPLE_TEXTS / max(docs.count(), 1), LOAD_SAMPLE), 1.0)
    # Rebalance, because full streams emit far fewer contexts than many short ones.
    sample = docs.select(text_col).sample(fraction, seed=0).hint("rebalance")
    tree, sampled_tokens = find_frequent_contexts(
        sample, text_col, max_depth, TRUNK_SHARE, min_count
    )
    return tree, round(sampled_tokens / fraction)


def _num_tasks(token_count: float) -> int:
    return math.ceil(token_count / TOKENS_PER_SHARD)


def _union_passes(
    build_pass: Callable[[int, int], DataFrame], max_passes: int, token_count: int
) -> DataFrame:
    """Stage ``build_pass(pass_index, num_passes)`` for each pass and union the results."""
    num_passes = min(max(token_count // MIN_TOKENS_PER_PASS, 1), max_passes)
    pass_dfs = [
        stage_and_clean_shuffles(build_pass(pass_index, num_passes))
        for pass_index in range(num_passes)
    ]
    return reduce(DataFrame.unionByName, pass_dfs)


def _pair_sort_key(symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Return a key that approximately sorts by (symbol, state). Results do not depend on it."""
    return (np.minimum(symbols, 1 << 20) + (symbols >> 38)) << 17 | states & (
        1 << 17
    ) - 1


def _count_successors(
    docs: DataFrame,
    text_col: str,
    tree: ContextTree,
    depth: int,
    min_support: float,
    token_count: int,
) -> tuple[DataFrame, DataFrame]:
    """Return next-symbol counts for the trunk by shard, and for other candidates by branch."""
    result_ddl = "branch int, shard int, packed binary, tokens long"
    schema = ddl_to_arrow_schema(result_ddl)
    message_cols = ddl_to_arrow_schema(MESSAGE).names
    layout = Layout.for_tokens(token_count)

    def build_entries(
        block: TokenStream, in_pass: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return address, symbol and state columns for trunk and branches, plus branch steps."""

        def should_extend(step: int, keys: np.ndarray) -> np.ndarray | bool:
            return step > 0 or in_pass.take(layout.branches.addresses(keys))

        symbols, states = tree.locate(block, np.ones(len(tree), bool))
        shard_ids = layout.shards_of(tree, symbols, states, np.roll(symbols, 1))
        trunk_positions = np.flatnonzero(in_pass.take(shard_ids))
        (positions, added_symbols, keys), *steps = extend_branch_states(
            tree, block, symbols, states, depth, should_extend
        )
        older_symbols = (
            _fill_missing_with_root(positions, step_positions, step_symbols)
            for step_positions, step_symbols, _ in steps
        )
        trunk_columns = (
            column.take(trunk_positions) for column in (shard_ids, symbols, states)
        )
        return (
            *trunk_columns,
            layout.branches.addresses(keys),
            states[positions],
            symbols[positions],
            added_symbols,
            *older_symbols,
        )

    def build_messages(stream: TokenStream, in_pass: np.ndarray) -> list[dict]:
        shard_ids, symbols, states, branch_ids, *occurrences = stream.by_block(
            lambda block: build_entries(block, in_pass)
        )
        order = fast_argsort(_pair_sort_key(symbols, states))
        run_starts = find_run_starts(symbols.take(order), states.take(order))
        indices = order.take(run_starts)
        counts = np.diff(run_starts, append=len(order))
        rows = layout.trunk.parcels(
            shard_ids.take(indices),
            [symbols.take(indices), states.take(indices), counts],
        )
        return rows + layout.branches.parcels(branch_ids, occurrences, occurrences[0])

    def merge_partials(rows: pa.Table) -> pa.Table:
        (row,), partials = rows.slice(0, 1).to_pylist(), rows["packed"].to_pylist()
        if row["branch"] is None:
            merged, row["tokens"] = _merge_counts(tree, partials)
        else:
            merged = Branches.grown(
                tree, np.hstack([unpack(packed) for packed in partials]), min_support
            )
        return pa.Table.from_pylist([row | {"packed": merged.packed()}], schema)

    def count_pass(pass_index: int, num_passes: int) -> DataFrame:
        def emit_messages(chunks: Iterator[Texts]) -> Iterator[dict]:
            in_pass = np.arange(layout.branches.size) % num_passes == pass_index
            for stream in iter_token_streams(chunks):
                rows = build_messages(stream, in_pass)
                yield {name: [row.get(name) for row in rows] for name in message_cols}

        partial_counts = forward_messages(
            map_text_partitions(docs, text_col, emit_messages, MESSAGE),
            layout.trunk,
            layout.branches,
        )
        partitioned = repartition_by_keys(
            partial_counts, _num_tasks(token_count / num_passes), "branch", "shard"
        )
        return partitioned.groupBy("branch", "shard").applyInArrow(
            merge_partials, result_ddl
        )

    counts_df = _union_passes(count_pass, COUNTING_PASSES, token_count)
    return (
        counts_df.filter(F.isnotnull("shard")).select("shard", "tokens", "packed"),
        counts_df.filter(F.isnotnull("branch")).select("branch", "packed"),
    )


def _fill_missing_with_root(
    positions: np.ndarray, value_positions: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Align ``values`` at ``value_positions`` to sorted ``positions``, defaulting to ``ROOT``."""
    filled = np.full(positions.max(initial=0) + 1, ROOT, values.dtype)
    filled[value_positions] = values
    return filled.take(positions)


def _merge_counts(tree: ContextTree, partials: list[bytes]) -> tuple[Shard, int]:
    """Roll up longest-context counts to all ancestors, and return the shard and its token count."""
    symbols, contexts, counts = np.hstack([unpack(p) for p in partials])
    unique_symbols, symbol_codes = factorize_sorted(symbols)
    context_bits = len(tree).bit_length()
    token_count = int(counts.sum())
    levels = [_sum_by_key(symbol_codes << context_bits | contexts, counts)]
    del symbols, contexts, counts, symbol_codes
    while len(levels[-1][0]):
        keys, counts = levels[-1]
        contexts = keys & (1 << context_bits) - 1
        non_root = np.flatnonzero(contexts != ROOT)
        levels.append(
            ((keys - contexts + tree.parents[contexts])[non_root], counts[non_root])
        )
    keys, counts = _sum_by_key(*map(np.concatenate, zip(*levels, strict=True)))
    return (
        Shard(
            unique_symbols,
            keys >> context_bits << 32 | keys & (1 << context_bits) - 1,
            counts,
        ),
        token_count,
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = fast_argsort(keys)
    keys = keys.take(order)
    run_starts = find_run_starts(keys)
    return keys.take(run_starts), segment_sum(
        counts.take(order), np.append(run_starts, len(keys))
    )


def _sum_by_context(
    shards: DataFrame,
    context_count: int,
    get_terms: Callable[[Shard], tuple],
    width: int,
) -> np.ndarray:
    """Sum values by context over all shards.

    ``get_terms`` returns a shard's contexts followed by ``width`` value columns.
    """
    sum_cols = [f"sum_{i}" for i in range(width)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, context_count), np.int64)
        for packed in (value.as_py() for batch in batches for value in batch["packed"]):
            contexts, *columns = get_terms(Shard.unpacked(packed))
            for total, column in zip(sums, columns, strict=True):
                np.add.at(total, contexts, column.astype(np.int64))
        nonzero = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch([nonzero, *sums[:, nonzero]], ["context", *sum_cols])

    result_ddl = ", ".join(f"{name} long" for name in ("context", *sum_cols))
    aggregated = (
        shards.select("packed")
        .mapInArrow(sum_partition, result_ddl)
        .groupBy("context")
        .sum(*sum_cols)
        .toArrow()
    )
    sums = np.zeros((width, context_count), np.int64)
    sums[:, aggregated["context"].to_numpy()] = [
        column.to_numpy() for column in aggregated.columns[1:]
    ]
    return sums


def _prune(
    unpruned: DataFrame,
    smoother: Smoother,
    shards: DataFrame,
    layout: Layout,
    min_divergence: float,
) -> DataFrame:
    """Prune each branch shard, and return it with its contexts' ``keys`` and ``anchors``.

    Only pairs that occur more than once need a trunk probability lookup. Under leave-one-out, a
    singleton's probability is just a fraction of its parent's, so the parent's term cancels.
    """
    result_ddl = "branch int, packed binary, keys array<long>, anchors array<long>"
    message_schema = ddl_to_arrow_schema(MESSAGE)
    result_schema = ddl_to_arrow_schema(result_ddl)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            branches, sender = Branches.unpacked(row["packed"]), {
                "sender": row["branch"]
            }
            pair_indices = np.flatnonzero(branches.following.counts > 1)
            symbols, contexts = (
                column[pair_indices] for column in branches.following.pairs()
            )
            states = branches.anchors[contexts]
            reply_addresses = np.full(len(pair_indices), row["branch"])
            messages = layout.to_trunk(
                smoother.tree, contexts, symbols, states, pair_indices, reply_addresses
            )
            yield pa.RecordBatch.from_pylist(
                [sender | message for message in messages], message_schema
            )

    def handle_requests(
        packed: bytes | None, requests: Iterator[dict]
    ) -> Iterator[list[dict]]:
        shard = Shard.unpacked(packed)
        for symbols, states, pair_indices, reply_addresses in coalesce_batches(
            unpack(row["packed"]) for row in requests
        ):
            probs = smoother.probabilities(shard, symbols, states, left_out=1)
            yield layout.branches.parcels(
                reply_addresses, [pair_indices, probs.view(np.int64)], pair_indices
            )

    def prune_shard(branch_rows: pa.Table, replies: pa.Table) -> pa.Table:
        branches = Branches.unpacked(branch_rows["packed"][0].as_py())
        anchor_probs = np.ones(len(branches.following.counts))
        for packed in replies["packed"]:
            pair_indices, probs = unpack(packed.as_py())
            anchor_probs[pair_indices] = probs.view(np.float64)
        retained = branches.pruned(
            branches.divergences(smoother, anchor_probs) >= min_divergence
        )
        keys = retained.tree.keys[1:].view(np.int64)
        anchors = np.unique(retained.anchors[1:])
        return pa.table(
            [branch_rows["branch"], [retained.packed()], [keys], [anchors]],
            schema=result_schema,
        )

    requests = unpruned.mapInArrow(build_requests, MESSAGE)
    num_tasks = _num_tasks(smoother.totals[ROOT])
    replies = forward_messages(
        serve_requests(
            shards, shards, requests, layout.trunk, handle_requests, num_tasks
        ),
        layout.branches,
    )
    grouped_branches, grouped_replies = (
        repartition_by_keys(df, num_tasks, "branch").groupBy("branch")
        for df in (unpruned, replies)
    )
    return grouped_branches.cogroup(grouped_replies).applyInArrow(
        prune_shard, result_ddl
    )


def _make_token_locator(model: SuffixTreeModel) -> Callable[[TokenStream], tuple]:
    """Build a function that returns token symbols, trunk states, a branch mask and branch keys.

    The mask marks the tokens that may have a branch, and the keys cover only those tokens.
    """
    tree = model.smoother.tree
    retained = model.retained
    depth = model.max_depth
    may_contain = model.branch_filter.may_contain

    def locate(block: TokenStream) -> tuple:
        symbols, states = tree.locate(block, retained)
        (positions, _, first_keys), *steps = extend_branch_states(
            tree, block, symbols, states, depth, lambda _, keys: may_contain(keys)
        )
        is_branching = np.zeros(len(states), bool)
        is_branching[positions] = True
        later_keys = (
            _fill_missing_with_root(positions, step_positions, keys)
            for step_positions, _, keys in steps
        )
        return symbols, states, is_branching, first_keys, *later_keys

    return locate


def _estimate_shard_loads(
    texts: DataFrame, model: SuffixTreeModel
) -> tuple[DataFrame, int]:
    """Estimate the replicas (``lanes``) per ``branch`` and ``shard``, and the total token count.

    Training counts cannot predict this skew: a context that was rare in training may be frequent
    in the texts being scored.
    """
    locate = _make_token_locator(model)
    layout = model.layout
    tree = model.smoother.tree

    def count_requests(chunks: Iterator[Texts]) -> Iterator[dict]:
        for stream in iter_token_streams(chunks):
            symbols, states, _, *keys = stream.by_block(locate)
            shard_ids = layout.shards_of(tree, symbols, states, np.roll(symbols, 1))
            branch_ids = layout.branches.addresses(keys[0])
            for key_col, addresses in (("branch", branch_ids), ("shard", shard_ids)):
                unique_addresses, counts = np.unique(addresses, return_counts=True)
                null_keys = dict.fromkeys(("branch", "shard"), pa.nulls(len(counts)))
                yield null_keys | {key_col: unique_addresses, "seen": counts}

    sample = texts.sample(LOAD_SAMPLE, seed=0)
    partial_counts = map_text_partitions(
        sample, "text", count_requests, "branch int, shard int, seen long"
    )
    loads = checkpoint(
        partial_counts.groupBy("branch", "shard").agg(F.sum("seen").alias("seen"))
    )
    sampled_tokens = (
        loads.filter(F.isnotnull("shard")).agg(F.sum("seen")).first()[0] or 0
    )
    target_load = min(
        sampled_tokens / layout.trunk.size, TOKENS_PER_SHARD * LOAD_SAMPLE
    )
    tokens_per_replica = max(CROWDED_SHARD * target_load, MIN_SIGHTINGS)
    weight = F.when(F.isnull("branch"), 1).otherwise(BRANCH_SHARDS_PER_SHARD)
    num_replicas = F.ceil(F.col("seen") * weight / tokens_per_replica)
    return loads.withColumn("lanes", num_replicas), round(sampled_tokens / LOAD_SAMPLE)


def _build_scoring_requests(
    texts: DataFrame, model: SuffixTreeModel, reply_route: Route, message_ddl: str
) -> DataFrame:
    """Build requests with each token's branch keys (if any), symbol, state, text and stream id."""
    locate = _make_token_locator(model)
    layout = model.layout
    tree = model.smoother.tree
    schema = ddl_to_arrow_schema(message_ddl)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []

        def iter_chunks() -> Iterator[Texts]:
            for batch in batches:
                for rows, chunk in iter_text_chunks(batch["text"]):
                    ids.extend(batch["id"][rows].to_pylist())
                    yield chunk

        for stream_index, stream in enumerate(iter_token_streams(iter_chunks())):
            # Cantor pairing keeps stream ids small, which keeps the packed entries compact.
            stream_id = (
                math.comb(TaskContext.get().partitionId() + stream_index + 1, 2)
                + stream_index
            )
            symbols, states, is_branching, *keys = stream.by_block(locate)
            branch_positions = np.flatnonzero(is_branching)
            trunk_positions = np.flatnonzero(~is_branching)
            columns = (
                symbols,
                states,
                sizes_to_segment_ids(stream.counts).astype(np.int32),
            )
            entries = [
                *keys,
                *_select_request_columns(columns, branch_positions, stream_id),
            ]
            rows = layout.branches.parcels(
                layout.branches.addresses(keys[0]), entries, keys[0]
            )
            rows += layout.to_trunk(
                tree,
                symbols[trunk_positions - 1],
                *_select_request_columns(columns, trunk_positions, stream_id),
            )

            (reply_address,) = _get_reply_addresses(
                np.array([stream_id]), reply_route
            ).tolist()
            manifest = pack(np.arange(len(ids)), stream.counts)
            rows.append({"roster": reply_address, "packed": manifest, "ids": ids})
            yield pa.RecordBatch.from_pylist(
                [row | {"sender": stream_id} for row in rows], schema
            )
            ids.clear()

    # Sort deterministically so that a retried task produces the same streams.
    return texts.sortWithinPartitions("id", F.xxhash64("text")).mapInArrow(
        build_requests, message_ddl
    )


def _select_request_columns(
    columns: tuple, positions: np.ndarray, stream_id: int
) -> list[np.ndarray]:
    stream_ids = np.full(len(positions), stream_id, np.min_scalar_type(stream_id))
    return [*(column.take(positions) for column in columns), stream_ids]


def _get_reply_addresses(stream_ids: np.ndarray, reply_route: Route) -> np.ndarray:
    return reply_route.addresses(mix64(stream_ids.view(np.uint64)))


def _make_branch_handler(model: SuffixTreeModel) -> RequestHandler:
    """Build the branch shard handler, which forwards requests to the trunk.

    It appends to each token's entry the branch's contribution to the probability and the backoff
    weight for the trunk.
    """
    trunk_smoother = model.smoother
    layout = model.layout
    depth = model.max_depth

    def handle_requests(
        packed: bytes | None, requests: Iterator[dict]
    ) -> Iterator[list[dict]]:
        # A Bloom filter false positive can route a token to a shard with no branches.
        branches = Branches.unpacked(packed) if packed else Branches.none()
        smoother = branches.smoother(trunk_smoother)
        sender = {"sender": TaskContext.get().partitionId()}
        for batch in coalesce_batches(unpack(row["packed"]) for row in requests):
            contexts = branches.longest(batch[:depth].view(np.uint64))
            root_keys = branches.following.root_keys(batch[depth])
            branch_terms = smoother.above_root(branches.following, root_keys, contexts)
            columns = *batch[depth:], *(term.view(np.int64) for term in branch_terms)
            yield [
                sender | message
                for message in layout.to_trunk(trunk_smoother.tree, batch[0], *columns)
            ]

    return handle_requests


def _make_trunk_handler(smoother: Smoother, reply_route: Route) -> RequestHandler:
    """Build the trunk shard handler, which replies with partial sums for each text."""

    def sum_by_text(shard: Shard, batch: np.ndarray) -> np.ndarray:
        symbols, states, text_indices, stream_ids = batch[:4]
        root_keys = shard.root_keys(symbols)
        counts = smoother.token_counts(shard, symbols, root_keys)
        root_probs = smoother.add_one(counts)
        trunk_probs, root_weights = smoother.above_root(shard, root_keys, states)
        # For tokens that bypassed the branches, the trunk gets the full weight.
        branch_probs, trunk_weights = (
            batch[4:].view(np.float64) if len(batch) > 4 else (0, 1)
        )
        probs = (
            root_probs,
            branch_probs + trunk_weights * (trunk_probs + root_weights * root_probs),
        )
        terms = [counts > 0, *(np.rint(np.log10(prob) / -LOG_UNIT) for prob in probs)]
        group_ids = factorize(factorize(stream_ids) << 32 | text_indices)
        sums = np.zeros((2 + len(terms), group_ids.max() + 1), np.int64)
        sums[0][group_ids], sums[1][group_ids] = text_indices, stream_ids
        for total, column in zip(sums[2:], terms, strict=True):
            np.add.at(total, group_ids, column.astype(np.int64))
        return sums

    def handle_requests(
        packed: bytes | None, requests: Iterator[dict]
    ) -> Iterator[list[dict]]:
        shard = Shard.unpacked(packed)
        blocks = coalesce_batches(
            (unpack(row["packed"]) for row in requests), 2 * BLOCK_TOKENS
        )
        for sums in coalesce_batches(sum_by_text(shard, block) for block in blocks):
            yield reply_route.parcels(
                _get_reply_addresses(sums[1], reply_route), sums, sums[0]
            )

    return handle_requests


def _aggregate_scores(messages: pa.Table) -> pa.Table:
    """Combine partial sums into per-text scores for all streams that share a reply address."""
    manifests = messages.filter(messages["roster"].is_valid()).sort_by("sender")
    token_counts = [unpack(packed.as_py())[1] for packed in manifests["packed"]]
    sorted_stream_ids = manifests["sender"].to_numpy()
    offsets = sizes_to_offsets(list(map(len, token_counts)))
    sums = np.zeros((3, offsets[-1]), np.int64)
    replies = messages.filter(messages["roster"].is_null())["packed"]
    for text_indices, stream_ids, *columns in coalesce_batches(
        unpack(packed.as_py()) for packed in replies
    ):
        row_indices = (
            offsets[np.searchsorted(sorted_stream_ids, stream_ids)] + text_indices
        )
        for total, column in zip(sums, columns, strict=True):
            np.add.at(total, row_indices, column)
    return pa.table(
        {
            "id": manifests["ids"].combine_chunks().flatten(),
            "n_tokens": np.concatenate(token_counts),
            "n_known": sums[0],
            "base_score": -sums[1] * LOG_UNIT,
            "score": -sums[2] * LOG_UNIT,
        }
    )
