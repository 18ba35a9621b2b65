"""Multi-hop shuffle of per-token entries, packed into messages instead of one row per entry.

Packing is only efficient when a message holds many entries, but with tens of thousands of addresses
a sender has just a few entries for each. A sender therefore emits at most ``FAN_OUT`` messages at a
time, each to a range of addresses, and *relay* tasks merge a range's messages and repartition them
into narrower ranges. The cost per entry then grows logarithmically with the number of addresses.

A message is a row with an address in its route's key column, a ``sender`` and a ``packed`` payload.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.arrays import bounded_slices, find_run_starts, fast_argsort
from roadtoll.llm.batches import ddl_to_arrow_schema, iter_rows
from roadtoll.llm.packing import pack_parts, unpack
from roadtoll.operators.joins import join_lookup
from roadtoll.session import shuffle_partitions

FAN_OUT = 256
# Approximate number of entries a task processes per batch.
LOT_SIZE = 1 << 18
# Approximate number of entries packed at a time, small enough to stay in the CPU cache.
PACKED_TOGETHER = 1 << 15

# Takes an address's packed table (or None) and its requests, and yields lists of response messages.
RequestHandler = Callable[[bytes | None, Iterator[dict]], Iterator[list[dict]]]


@dataclass(frozen=True)
class Route:
    """The address space ``[0, size)``. Messages store their address in the ``key`` column."""

    key: str
    size: int

    @property
    def spans(self) -> list[int]:
        """The number of addresses a message covers at each hop. The last hop's span is 1."""
        num_hops = next(n for n in count(1) if FAN_OUT**n >= self.size)
        base = next(base for base in count(1) if base**num_hops >= self.size)
        return [base**remaining_hops for remaining_hops in reversed(range(num_hops))]

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.size) >> 32).astype(np.uint32)

    def parcels(
        self,
        addresses: np.ndarray,
        columns: Sequence[np.ndarray],
        order: np.ndarray | None = None,
        hop: int = 0,
    ) -> list[dict]:
        """Pack entries into messages. They compress best if ``order`` sorts the first column."""
        span, messages = self.spans[hop], []
        if span > 1:
            columns, addresses = [*columns, addresses % span], addresses // span
        indices, bounds = _partition_by_address(addresses)
        if order is not None:
            for start, end in pairwise(bounds.tolist()):
                indices[start:end] = indices[start:end].take(
                    fast_argsort(order.take(indices[start:end]))
                )
        for chunk in bounded_slices(np.diff(bounds), PACKED_TOGETHER, FAN_OUT):
            offsets = bounds[chunk.start : chunk.stop + 1]
            entries = (
                column.take(indices[offsets[0] : offsets[-1]]) for column in columns
            )
            packed = pack_parts((offsets - offsets[0]).tolist(), *entries)
            addressed_payloads = zip(
                addresses.take(indices[offsets[:-1]]).tolist(), packed, strict=True
            )
            messages += [
                {self.key: address, "packed": payload}
                for address, payload in addressed_payloads
            ]
        return messages


def forward_messages(messages: DataFrame, *routes: Route) -> DataFrame:
    """Forward the messages of ``routes`` through their remaining hops. Others pass through.

    A relay does not need a complete address range, so Spark can split a large one across tasks.
    """
    schema_ddl = messages.schema.toNullable().toDDL()
    keys = [route.key for route in routes]
    schema = ddl_to_arrow_schema(schema_ddl)

    def split_range(
        hop: int, route: Route, address: int, rows: Iterator[dict]
    ) -> Iterator[list[dict]]:
        sender = {"sender": TaskContext.get().partitionId()}
        for *columns, range_offsets in coalesce_batches(
            unpack(row["packed"]) for row in rows
        ):
            addresses, order = address * route.spans[hop - 1] + range_offsets, columns[
                0
            ].view(np.uint64)
            yield [
                sender | row for row in route.parcels(addresses, columns, order, hop)
            ]

    def make_forwarder(hop: int) -> Callable:
        def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def get_destination(row: dict) -> tuple:
                active_routes = (
                    r for r in routes if row[r.key] is not None and hop < len(r.spans)
                )
                return next(((route, row[route.key]) for route in active_routes), ())

            for destination, rows in groupby(iter_rows(batches), get_destination):
                chunks = (
                    split_range(hop, *destination, rows)
                    if destination
                    else ([row] for row in rows)
                )
                yield from (
                    pa.RecordBatch.from_pylist(chunk, schema) for chunk in chunks
                )

        return forward

    for hop in range(1, max(len(route.spans) for route in routes)):
        rebalanced = messages.hint("rebalance", *keys).sortWithinPartitions(*keys)
        messages = rebalanced.mapInArrow(make_forwarder(hop), schema_ddl)
    return messages


def serve_requests(
    tables: DataFrame,
    replica_counts: DataFrame,
    requests: DataFrame,
    route: Route,
    handler: RequestHandler,
    tasks: int,
) -> DataFrame:
    """Co-locate a route's requests with the packed table at their address and apply ``handler``.

    An address with a ``lanes`` value in ``replica_counts`` is salted: its table is replicated that
    many times, and each replica serves a subset of senders. Messages of other routes pass through.
    """
    key = route.key
    schema_ddl = requests.schema.toNullable().toDDL()
    schema = ddl_to_arrow_schema(schema_ddl)

    def serve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address, rows in groupby(iter_rows(batches), itemgetter(key)):
            table = None
            for is_table, group in groupby(rows, lambda row: row["sender"] is None):
                if is_table:
                    table = next(group)["packed"]
                    continue
                responses = (
                    ([row] for row in group)
                    if address is None
                    else handler(table, group)
                )
                yield from (
                    pa.RecordBatch.from_pylist(chunk, schema) for chunk in responses
                )

    integer_cols = [
        name for name, dtype in requests.dtypes if dtype in ("int", "bigint")
    ]
    num_replicas = F.coalesce("lanes", F.lit(1))
    salts = (
        F.when(F.isnull("sender"), F.sequence(F.lit(0), num_replicas - 1))
        .when(F.isnull(key), F.array(F.xxhash64(*integer_cols)))
        .otherwise(F.array(F.pmod(F.xxhash64("sender"), num_replicas)))
    )
    combined = tables.select(key, "packed").unionByName(
        forward_messages(requests, route), True
    )
    with_replica_counts = join_lookup(
        combined, replica_counts.filter(F.col("lanes") > 1).select(key, "lanes"), [key]
    )
    salted = repartition_by_keys(
        with_replica_counts.withColumn("lane", F.explode(salts)), tasks, key, "lane"
    )
    return salted.sortWithinPartitions(key, F.asc_nulls_first("sender")).mapInArrow(
        serve_partition, schema_ddl
    )


def repartition_by_keys(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, into ``tasks`` partitions if that exceeds the session default."""
    if tasks > shuffle_partitions(df.sparkSession):
        return df.repartition(tasks, *keys)
    return df.repartition(*keys)


def coalesce_batches(
    batches: Iterable[np.ndarray], size: int = LOT_SIZE
) -> Iterator[np.ndarray]:
    """Concatenate unpacked payloads of equal column count into batches of about ``size`` entries."""
    buffers = defaultdict(list)
    entry_counts = Counter()
    for batch in batches:
        num_columns = len(batch)
        buffers[num_columns].append(batch)
        entry_counts[num_columns] += batch.shape[1]
        if entry_counts[num_columns] >= size:
            del entry_counts[num_columns]
            yield np.hstack(buffers.pop(num_columns))
    yield from map(np.hstack, buffers.values())


def _partition_by_address(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and group offsets for at most ``FAN_OUT`` consecutive addresses."""
    min_address = addresses.min() if len(addresses) else 0
    relative_addresses = (addresses - min_address).astype(
        np.min_scalar_type(FAN_OUT - 1)
    )
    order = np.argsort(relative_addresses, kind="stable")
    return order, np.append(find_run_starts(relative_addresses.take(order)), len(order))
