"""Tests for low-dimensional vectors that are small in bytes but too many to index in one process."""

import numpy as np
import pyarrow as pa
from pyspark.sql.classic.dataframe import DataFrame

from slopewise.operators.batches import from_matrix
from slopewise.operators.neighbors.exact import build_index
from slopewise.operators.neighbors.geometry import EUCLIDEAN
from tests.support import rows


def test_large_low_dimensional_search_is_exact_without_collecting_items(
    spark, monkeypatch
):
    points = np.random.default_rng(0).random((300_000, 3))
    table = pa.table({"item": np.arange(len(points)), "vector": from_matrix(points)})
    items_df = spark.createDataFrame(table).checkpoint()
    queries_df = spark.createDataFrame(table[:5]).selectExpr(
        "item AS query", "vector", "3 AS k"
    )
    collected = []
    original_to_arrow = DataFrame.toArrow

    def spy_to_arrow(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(DataFrame, "toArrow", spy_to_arrow)

    actual = rows(build_index(items_df).search(queries_df))

    expected = []
    for query in range(5):
        distances = EUCLIDEAN.distances(points[[query]], points)
        top_k = np.argsort(distances, kind="stable")[:3]
        expected += [
            (query, rank, item, distances[item]) for rank, item in enumerate(top_k, 1)
        ]
    assert actual == expected
    assert sum(arrow_table.num_rows for arrow_table in collected) < len(points) / 10
