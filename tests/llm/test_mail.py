"""Test that multi-hop routing matches direct delivery and messages per hop scale linearly."""

from collections import Counter

import numpy as np
import pyarrow.compute as pc

from slopewise.llm.jaccard import jaccard_groups
from slopewise.llm.mail import FAN_OUT_SETTING, Inbox, Network, messages_to_table
from slopewise.llm.pitman_yor import fit_pitman_yor, score_texts
from tests.llm.corpus import frame, prose
from tests.support import rows, settings


def run_message_exchange(network, messages):
    """Route messages through the network and return the final inboxes and each hop's messages."""
    hop_tables = []
    for hop in range(1, network.hops + 1):
        hop_tables.append(messages_to_table(messages))
        addresses = np.unique(hop_tables[-1]["address"])
        inboxes = [
            Inbox(network, hop_tables[-1].filter(pc.field("address") == addr))
            for addr in addresses
        ]
        messages = [
            row for inbox in inboxes if hop < network.hops for row in inbox.forward(hop)
        ]
    return inboxes, hop_tables


def all_to_all(network):
    destinations = np.arange(network.addresses).repeat(2)
    for sender in range(network.addresses):
        records = 1_000 * sender + np.arange(len(destinations))
        yield from network.send(destinations, sender, "asked", records)


def test_delivers_all_requests_and_returns_replies_in_order():
    for network in (
        Network(1, 1, 1),
        Network(21, 1, 21),
        Network(21, 2, 5),
        Network(21, 3, 3),
    ):
        shards, _ = run_message_exchange(network, all_to_all(network))
        replies = []
        for shard in shards:
            requests = shard.read("asked", np.int64)
            assert (requests % 1_000 // 2 == shard.address).all()
            replies += shard.answer("asked", "told", -requests)
        blocks, _ = run_message_exchange(network, replies)
        assert len(blocks) == network.addresses
        for block in blocks:
            sent = 1_000 * block.address + np.arange(2 * network.addresses)
            assert block.read("told", np.int64).tolist() == (-sent).tolist()


def test_messages_per_hop_scale_linearly_with_block_count(spark):
    with settings(spark, {FAN_OUT_SETTING: "4"}):
        networks = [
            Network.between(spark, num_addresses) for num_addresses in (16, 64, 256)
        ]
    for network in networks:
        for hop_table in run_message_exchange(network, all_to_all(network))[1]:
            assert hop_table.num_rows == 4 * network.addresses
            assert set(Counter(hop_table["address"].to_pylist()).values()) == {4}


def test_multi_hop_routing_preserves_links_and_scores(spark):
    docs_df = frame(
        spark, [(n, prose(n % 40, 30, "abc") + " end" * (n % 3)) for n in range(60)]
    )

    def compute_results(block_bytes):
        model = fit_pitman_yor(docs_df, burn_in=0, samples=1, block_bytes=block_bytes)
        scores_df = score_texts(docs_df, model, block_bytes // 2)
        return rows(jaccard_groups(docs_df, block_bytes=block_bytes // 8)), rows(
            scores_df
        )

    with settings(spark, {FAN_OUT_SETTING: "4"}):
        multi_hop_results = compute_results(2_000)
    assert multi_hop_results == compute_results(1_000_000)
