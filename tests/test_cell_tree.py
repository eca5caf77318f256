"""Test the cell tree index that SQL queries traverse when the slopes are too large to broadcast."""

import re

import numpy as np

from slopewise.operators.neighbors import statements
from slopewise.operators.neighbors.statements import FAN_OUT, CellTree
from slopewise.plans import by_taste, sql_calls
from slopewise.session import create_small_df
from tests.support import assert_same_rows, brute_force_knn, rows


def build_cell_tree(spark, pools):
    records = [
        (pool, key, v.tolist())
        for pool, items in pools.items()
        for key, v in items.items()
    ]
    items = create_small_df(
        spark, records, "pool string, item bigint, vector array<double>"
    )
    return CellTree(items, 3, "test_cells", ["all"])


def ask(spark, queries):
    schema = "query bigint, pool string, vector array<double>, k int"
    create_small_df(spark, queries, schema).createOrReplaceTempView("test_calls")
    return "SELECT * FROM test_calls"


def test_tree_search_matches_brute_force_knn(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(0, 0.5, (4_200, 3))
    points[:1_400], points[1_400:2_000] = 0.25, np.round(points[1_400:2_000] * 2) / 2
    pools = {
        "all": dict(zip(rng.permutation(4_200).tolist(), points)),
        "few": {7: points[-1]},
    }
    queries = dict(enumerate([points[0], points[1_500], *rng.normal(size=(40, 3))]))
    k = {query: [3, 50, 1, 0, 5_000, -1][query % 6] for query in queries}
    pool_by_query = {
        query: ["all", "all", "all", "few", "none"][query % 5] for query in queries
    }

    tree = build_cell_tree(spark, pools)
    queries_sql = ask(
        spark,
        [(key, pool_by_query[key], v.tolist(), k[key]) for key, v in queries.items()],
    )

    expected = []
    for pool, items in pools.items():
        expected += brute_force_knn(
            {q: v for q, v in queries.items() if pool_by_query[q] == pool}, items, k
        )
    assert tree.levels == 4
    assert_same_rows(spark.sql(tree.search(queries_sql)), expected)
    replica_counts_df = spark.table("test_cells_4").groupBy("pool").count()
    assert rows(replica_counts_df) == [
        ("all", spark.sparkContext.defaultParallelism),
        ("few", 1),
    ]


def test_search_sql_resolves_for_deep_tree(spark, monkeypatch):
    monkeypatch.setattr(statements, "FAN_OUT", 2)
    points = dict(enumerate(np.random.default_rng(2).random((600, 3))))
    tree = build_cell_tree(spark, {"all": points})
    result_df = spark.sql(tree.search(ask(spark, [(5, "all", points[5].tolist(), 3)])))
    assert tree.levels == 10
    assert_same_rows(result_df, brute_force_knn({5: points[5]}, points, 3))


def test_search_prunes_most_cells_despite_duplicate_vectors(spark, monkeypatch):
    points = np.random.default_rng(1).random((30_000, 3))
    points[::3] = 0.5
    tree = build_cell_tree(spark, {"all": dict(enumerate(points))})
    frontiers = {}
    expand_frontier = tree._opened
    monkeypatch.setattr(
        tree,
        "_opened",
        lambda sql, level: expand_frontier(frontiers.setdefault(level, sql), level),
    )
    tree.search(ask(spark, [(n, "all", points[n].tolist(), 3) for n in range(60)]))
    assert spark.sql(frontiers[1]).count() / 60 < 0.02 * len(points) / FAN_OUT


def test_batch_requests_are_never_partitioned_by_pool_alone(
    spark, data_dir, as_if_large, capsys
):
    expected_df = by_taste.recommend_requests(spark, data_dir)
    details_df = sql_calls.sql_request_details(spark, data_dir).select(
        expected_df.columns
    )
    details_df.explain()
    plan = capsys.readouterr().out
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert sum("salt" in key for key in shuffle_keys) >= 6
    assert not any(re.fullmatch(r"pool#\d+", key) for key in shuffle_keys)
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert_same_rows(details_df, expected_df)
