"""Test that the cell search partition count scales with input size, not just core count."""

import numpy as np
import pyarrow as pa
import pytest

from slopewise.operators.neighbors.cells import Cells


@pytest.mark.parametrize(
    ("asked", "offered", "lazy"),
    [(900_000, 90, False), (90, 900_000, False), (90, 900_000, True)],
)
def test_partition_size_is_bounded_for_large_searches(spark, asked, offered, lazy):
    def count_rows(queries, block):
        row_count = [float(queries.num_rows + block.num_rows)]
        return np.zeros(1, int), pa.StructArray.from_arrays(
            [[0], row_count], ["item", "distance"]
        )

    common_columns = "'' AS pool", "int(id % 90) AS cell", "array(0D) AS vector"
    items_df = spark.range(offered).selectExpr("id AS item", *common_columns)
    probes_df = spark.range(asked).selectExpr("id AS query", "1 AS k", *common_columns)

    blocks_df = Cells(items_df, count_rows, 50_000, lazy).candidates(probes_df)

    by_partition = blocks_df.selectExpr(
        "spark_partition_id() AS task", "distance AS size"
    ).groupBy("task")
    partition_sizes = [size for _, size in by_partition.sum("size").collect()]
    assert sum(partition_sizes) == asked + offered and max(partition_sizes) < 150_000
