"""Tests for blocks whose input is already sorted by key."""

import numpy as np
import pyarrow as pa

from slopewise.operators.batches import from_matrix
from slopewise.operators.neighbors.block import Block
from slopewise.operators.neighbors.geometry import EUCLIDEAN
from tests.support import brute_force_knn


def test_presorted_block_is_searched_without_copying_vectors():
    vectors = np.random.default_rng(0).normal(size=(50, 20))
    block = Block(
        pa.table({"item": range(50), "vector": from_matrix(vectors)}), EUCLIDEAN
    )

    actual = sorted(zip(*block.nearest(vectors[:5], np.full(5, 3)), strict=True))

    assert actual == brute_force_knn(
        dict(enumerate(vectors[:5])), dict(enumerate(vectors)), 3
    )
    assert np.shares_memory(block.vectors, vectors)
