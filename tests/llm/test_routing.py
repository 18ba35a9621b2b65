from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from roadtoll.llm import routing
from roadtoll.llm.packing import unpack
from roadtoll.llm.routing import Route, forward_messages, serve_requests
from roadtoll.operators.small_tables import create_literal_df

MESSAGE_SCHEMA = "desk int, sender long, packed binary"


def make_messages(spark, route: Route, addresses_by_sender: list[np.ndarray]):
    """Build messages for each sender, using each entry's destination address as its payload."""
    rows = [
        (message["desk"], sender, message["packed"])
        for sender, addresses in enumerate(addresses_by_sender)
        for message in route.parcels(addresses, [addresses], addresses)
    ]
    return create_literal_df(spark, [*rows, (None, 0, b"other")], MESSAGE_SCHEMA)


@pytest.mark.parametrize(
    ("size", "hops"), [(1, 1), (256, 1), (2000, 2), (70_000, 3), (10**7, 3)]
)
def test_sender_fan_out_is_bounded_regardless_of_address_count(size, hops):
    route = Route("desk", size)
    addresses = route.addresses(
        np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    )
    assert addresses.max() < size and len(route.spans) == hops
    assert len(route.parcels(addresses, [addresses])) <= routing.FAN_OUT


def test_forwarding_delivers_every_entry_to_its_destination(spark):
    route = Route("desk", 70_000)
    addresses_by_sender = np.random.default_rng(0).integers(0, 70_000, (5, 400))
    passthrough, *routed = (
        forward_messages(make_messages(spark, route, addresses_by_sender), route)
        .sort("desk")
        .collect()
    )
    assert passthrough == (None, 0, b"other")
    delivered = [(row.desk, entry) for row in routed for entry in unpack(row.packed)[0]]
    assert Counter(delivered) == Counter(
        (address, address) for address in addresses_by_sender.ravel()
    )


def test_hot_key_requests_are_spread_across_tasks(spark, as_if_large):
    def handle_requests(table, requests):
        partition_id = TaskContext.get().partitionId()
        yield [row | {"sender": partition_id, "packed": table} for row in requests]

    route = Route("desk", 10)
    shards = [(3, b"three", 16), (4, b"four", 1)]
    shards_df = create_literal_df(spark, shards, "desk int, packed binary, lanes long")
    requests_df = make_messages(spark, route, [np.array([3, 4, 5])] * 40)
    responses = serve_requests(
        shards_df, shards_df, requests_df, route, handle_requests, tasks=24
    ).collect()
    assert Counter(row[::2] for row in responses) == {
        (3, b"three"): 40,
        (4, b"four"): 40,
        (5, None): 40,
        (None, b"other"): 1,
    }
    tasks_per_shard = Counter(shard for shard, _ in {row[:2] for row in responses})
    assert tasks_per_shard[3] > 5 and tasks_per_shard[4] == 1
