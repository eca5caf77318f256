"""Test that wide-vector search tasks deserialize only one batch of queries at a time."""

import numpy as np
import pyarrow as pa

from slopewise.operators.batches import from_matrix
from slopewise.operators.neighbors import tiles
from slopewise.operators.neighbors.exact import BROADCAST_BYTES_SETTING, nearest
from tests.support import brute_force_knn, rows, settings


def test_query_block_is_serialized_in_small_batches(spark, monkeypatch):
    points = np.random.default_rng(0).normal(size=(5_000, 16))
    columns = {"query": range(5_000), "vector": from_matrix(points)}
    queries_df = spark.createDataFrame(pa.table(columns))
    items_df = queries_df.filter("query < 20").toDF("item", "vector")
    checkpoints = []
    original_checkpoint = tiles.checkpoint
    monkeypatch.setattr(
        tiles,
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )

    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        actual = rows(nearest(queries_df, items_df, 2))

    assert actual == brute_force_knn(
        dict(enumerate(points)), dict(enumerate(points[:20])), 2
    )
    batch_sizes = [
        pa.ipc.open_stream(row.content).read_all().num_rows
        for row in checkpoints[0].collect()
    ]
    assert sum(batch_sizes) == 5_000 and max(batch_sizes) <= 2_048
