"""Test peak task memory when searching a full block of low-dimensional vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa

from slopewise.operators.batches import from_matrix
from slopewise.operators.neighbors.block import Block
from slopewise.operators.neighbors.cells import block_bytes, compute_table_stats
from slopewise.operators.neighbors.geometry import EUCLIDEAN


def test_low_dimensional_search_stays_within_block_memory_budget(spark):
    items_df = spark.range(10).selectExpr(
        "'' AS pool", "id AS item", "array_repeat(0D, 6) AS vector"
    )
    points = np.random.default_rng(0).random(
        (compute_table_stats(items_df).block_rows, 6)
    )
    table = pa.table({"item": -np.arange(len(points)), "vector": from_matrix(points)})

    tracemalloc.start()
    hits = Block(table, EUCLIDEAN).nearest(points[:100], np.full(100, 3))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert len(hits.row) == 300 and peak_bytes < block_bytes(items_df)
