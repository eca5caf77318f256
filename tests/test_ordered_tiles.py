"""Tests that high-dimensional search sorts each block once, not in every task that reads it."""

from slopewise.operators.neighbors import tiles


def test_chunks_are_packed_in_key_order(spark):
    key_expr = "struct(string(id * 37 % 101) AS doc_id, int(-id) AS chunk_no) AS item"
    items_df = spark.range(300).selectExpr(key_expr, "array(double(id)) AS vector")

    blocks = [
        tiles._decompress_block(row.content)
        for row in tiles._packed(items_df, "item", 4).collect()
    ]

    keys = [
        [tuple(item.values()) for item in block["item"].to_pylist()] for block in blocks
    ]
    assert sum(map(len, keys)) == 300 and keys == list(map(sorted, keys))
