"""Test that wide-vector search tasks serialize and deserialize only a few megabytes at a time."""

import numpy as np

from slopewise.operators.neighbors import tiles
from slopewise.operators.neighbors.exact import BROADCAST_BYTES_SETTING, nearest
from slopewise.operators.neighbors.geometry import COSINE
from slopewise.retrieval.embedding import l2_normalize
from tests.support import rows, settings
from tests.test_wide_search import brute_force_search, table


def test_item_vectors_are_serialized_in_small_blocks(spark, monkeypatch):
    vectors = l2_normalize(
        np.random.default_rng(0).poisson(0.2, (10_000, 384)).astype(float)
    )
    packed_dfs, original_pack = {}, tiles._packed
    monkeypatch.setattr(
        tiles,
        "_packed",
        lambda df, key, *args: packed_dfs.setdefault(
            key, original_pack(df, key, *args)
        ),
    )

    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        neighbors = nearest(
            table(spark, "query", vectors[:10]),
            table(spark, "item", vectors),
            5,
            COSINE,
        )
        assert rows(neighbors) == brute_force_search(vectors[:10], vectors, 5, COSINE)

    blocks = [
        tiles._decompress_block(row.content) for row in packed_dfs["item"].collect()
    ]
    assert sum(block.num_rows for block in blocks) == len(vectors)
    assert max(block.nbytes for block in blocks) < 10 << 20
