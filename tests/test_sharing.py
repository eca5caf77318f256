"""Tests for broadcast variables."""

import pyarrow as pa

from slopewise.session import share


def test_worker_reuses_single_copy_of_broadcast_table(spark):
    get_table = share(spark, pa.table({"item": pa.chunked_array([[1, 2], [3]])}))

    def get_values_and_buffer_count(_):
        arrays = [get_table().combine_chunks()["item"].chunk(0) for _ in range(2)]
        return arrays[0].to_pylist(), len(
            {array.buffers()[1].address for array in arrays}
        )

    assert spark.sparkContext.range(1, numSlices=1).map(
        get_values_and_buffer_count
    ).collect() == [([1, 2, 3], 1)]
