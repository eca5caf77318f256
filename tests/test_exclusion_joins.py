"""Tests for joining exclusions to items in a partitioned search."""

from slopewise.operators.neighbors.exact import BROADCAST_BYTES_SETTING, nearest
from tests.support import get_broadcast_columns, rows, settings


def test_exclusion_join_does_not_broadcast_items_above_threshold(spark):
    items_df = spark.range(50).selectExpr("id AS item", "array(double(id)) AS vector")
    queries_df = items_df.filter("item > 0").toDF("query", "vector")
    exclusions_df = queries_df.selectExpr("query", "query AS item")

    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        hits = nearest(queries_df, items_df, 1, exclusions=exclusions_df)

    assert "item" not in get_broadcast_columns(hits)
    assert rows(hits) == [(query, 1, query - 1, 1.0) for query in range(1, 50)]
