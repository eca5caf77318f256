"""Tests comparing exact nearest-neighbour search with a brute-force baseline."""

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from slopewise.operators.batches import from_matrix
from slopewise.operators.neighbors.block import Block
from slopewise.operators.neighbors.broadcast import BroadcastIndex
from slopewise.operators.neighbors.exact import (
    BROADCAST_BYTES_SETTING,
    build_index,
    nearest,
)
from slopewise.operators.neighbors.geometry import COSINE, EUCLIDEAN, KDTree
from slopewise.operators.neighbors.partitioned import PartitionedIndex
from tests.support import (
    assert_same_rows,
    brute_force_knn,
    rows,
    settings,
    round_to_six_decimals,
)


def make_skewed_points(seed, count, width):
    """Generate random points where a third are identical and another third lie on a coarse grid."""
    rng = np.random.default_rng(seed)
    points = rng.random((count, width))
    points[: count // 3] = 0.5
    points[count // 3 : 2 * count // 3] = (
        np.floor(points[count // 3 : 2 * count // 3] * 3) / 3
    )
    return dict(zip((rng.permutation(count) * 7).tolist(), points, strict=True))


def table(spark, key_col, points):
    values = [(point_id, vector.tolist()) for point_id, vector in points.items()]
    return spark.createDataFrame(values, f"{key_col} bigint, vector array<double>")


@hypothesis.settings(max_examples=60, deadline=None, database=None)
@hypothesis.given(
    seed=st.integers(0, 10_000),
    count=st.sampled_from([1, 2, 40, 12_500]),
    width=st.sampled_from([1, 3, 6, 40]),
    scale=st.sampled_from([1e-7, 1e-4, 1.0, 1e6]),
    shift=st.sampled_from([0.0, 1e5]),
    outlier=st.sampled_from([1.0, 1e25]),
    keep_ties=st.booleans(),
)
def test_block_search_matches_brute_force(
    seed, count, width, scale, shift, outlier, keep_ties
):
    rng = np.random.default_rng(seed)
    items = {
        key: v * scale + shift
        for key, v in make_skewed_points(seed, count, width).items()
    }
    items[0] = items[0] * outlier
    points = (
        np.array(list(make_skewed_points(seed + 1, 12, width).values())) * scale + shift
    )
    k = rng.choice([1, 3, 50, 2**31 - 1], len(points))
    skip = [
        (rng.integers(0, count + 2, size) * 7).tolist() for size in [0, 3, count] * 4
    ]
    vectors = from_matrix(np.array(list(items.values())))
    block = Block(pa.table({"item": list(items), "vector": vectors}), EUCLIDEAN)
    queries = pa.table(
        {"vector": from_matrix(points), "k": k.astype(np.int32), "skip": skip}
    )

    query_indices, hits = block.search(queries, keep_ties)

    actual = [
        (i, *hit.values())
        for i, hit in zip(query_indices, hits.to_pylist(), strict=True)
    ]
    excluded = [(i, item) for i, item_ids in enumerate(skip) for item in item_ids]
    assert sorted(actual) == sorted(
        brute_force_knn(
            dict(enumerate(points)), items, dict(enumerate(k)), excluded, keep_ties
        )
    )


def test_kd_tree_bounds_leaf_size_and_routes_points_to_containing_leaf():
    points = np.array(list(make_skewed_points(1, 900, 3).values()))
    tree = KDTree(points, 20)
    assert sorted(np.concatenate(tree.leaves)) == list(range(900))
    assert max(map(len, tree.leaves)) <= 20
    for point, leaf in zip(points, tree.leaf_of(points), strict=True):
        assert (points[tree.leaves[leaf]] == point).all(axis=1).any()


def test_distant_queries_on_partly_discrete_items_match_brute_force():
    rng = np.random.default_rng(0)
    discrete_coords = np.floor(rng.exponential(size=(20_000, 2))) / 8
    vectors = np.hstack([rng.lognormal(size=(20_000, 3)) / 50, discrete_coords])
    points = rng.random((40, 5)) / 2
    k = rng.choice([1, 3, 70], 40)
    block = Block(
        pa.table({"item": range(20_000), "vector": from_matrix(vectors)}), EUCLIDEAN
    )

    actual = sorted(zip(*block.nearest(points, k), strict=True))

    assert actual == brute_force_knn(
        *(dict(enumerate(values)) for values in (points, vectors, k))
    )


@pytest.mark.parametrize("width", [3, 20])
def test_search_handles_many_duplicate_vectors(spark, either_path, width):
    points = make_skewed_points(2, 300, width)
    queries_df = table(spark, "query", points)
    items_df = table(spark, "item", points)
    hits = nearest(queries_df, items_df, 4, exclude_self=True)
    assert_same_rows(
        hits, brute_force_knn(points, points, 4, [(key, key) for key in points])
    )


def test_ties_share_a_rank(spark, either_path):
    queries = make_skewed_points(3, 30, 2)
    items = make_skewed_points(4, 600, 2)
    hits = nearest(
        table(spark, "query", queries), table(spark, "item", items), 3, keep_ties=True
    )
    assert_same_rows(hits, brute_force_knn(queries, items, 3, keep_ties=True))


def test_exclusions_of_any_size_apply_before_top_k(spark, either_path):
    queries = make_skewed_points(5, 40, 3)
    items = make_skewed_points(6, 900, 3)
    excluded = {
        (query, item) for query, _, item, _ in brute_force_knn(queries, items, 25)
    }
    excluded |= {(0, item) for item in items} | {(7, item) for item in list(items)[:-2]}
    exclusions_df = spark.createDataFrame(sorted(excluded), "query bigint, item bigint")
    hits = nearest(
        table(spark, "query", queries),
        table(spark, "item", items),
        3,
        exclusions=exclusions_df,
    )
    assert_same_rows(hits, brute_force_knn(queries, items, 3, excluded))


def test_search_respects_per_query_pool_and_k(spark, either_path):
    queries = make_skewed_points(7, 60, 3)
    items = make_skewed_points(8, 900, 3)
    item_pool = (
        "CASE WHEN item < 14 THEN 'tiny' WHEN item > 70 THEN 'large' END AS pool"
    )
    query_pool = "array('tiny', 'large', 'unknown', NULL)[int(query % 4)] AS pool"
    index = build_index(table(spark, "item", items).selectExpr("*", item_pool))

    hits = index.search(
        table(spark, "query", queries).selectExpr(
            "*", query_pool, "int(query % 9 - 1) AS k"
        )
    )

    k = {query: query % 9 - 1 for query in queries}
    expected = []
    for pool_index, in_pool in enumerate(
        [lambda item: item < 14, lambda item: item > 70]
    ):
        pool_queries = {key: v for key, v in queries.items() if key % 4 == pool_index}
        expected += brute_force_knn(
            pool_queries, {key: v for key, v in items.items() if in_pool(key)}, k
        )
    assert_same_rows(hits, expected)


def test_cosine_ties_break_by_composite_key_in_code_point_order(spark, either_path):
    keys = [("é", 0), ("Z", 10), ("Z", 2), ("🎿", 0), ("～", 0), ("a", 1)]
    items_df = spark.createDataFrame(
        [(key, [0.6, 0.8]) for key in keys] + [(("A", 0), [-1.0, 0.0])],
        "item struct<doc: string, part: int>, vector array<double>",
    )
    queries_df = table(spark, "query", {1: np.sqrt([0.5, 0.5])})
    hits = rows(nearest(queries_df, items_df, 9, COSINE))
    assert [hit[2] for hit in hits] == [*sorted(keys), ("A", 0)]
    assert hits[0][3] == round_to_six_decimals(-1.4 * 0.5**0.5)


@pytest.mark.parametrize("keep_ties", [False, True])
def test_few_queries_scan_many_items_in_batches(spark, keep_ties):
    items = make_skewed_points(10, 900, 20)
    queries = dict(list(items.items())[::100])
    limits = {
        BROADCAST_BYTES_SETTING: "10000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, limits):
        input_dfs = table(spark, "query", queries), table(spark, "item", items)
        hits = rows(nearest(*input_dfs, 3, exclude_self=True, keep_ties=keep_ties))
    assert_same_rows(
        hits, brute_force_knn(queries, items, 3, [(q, q) for q in queries], keep_ties)
    )


def test_empty_queries_or_items_return_no_hits(spark, either_path):
    points = make_skewed_points(9, 200, 3)
    assert not rows(nearest(table(spark, "query", {}), table(spark, "item", points), 3))
    assert not rows(nearest(table(spark, "query", points), table(spark, "item", {}), 3))


def test_rejects_mismatched_vector_dimensions(spark):
    with pytest.raises(ValueError, match="differ in length"):
        build_index(table(spark, "item", {1: np.zeros(2), 2: np.zeros(3)}))


def test_small_item_set_uses_broadcast_index(spark):
    assert isinstance(
        build_index(table(spark, "item", make_skewed_points(1, 9, 2))), BroadcastIndex
    )


def test_partitioned_index_probes_few_cells_per_query(spark, as_if_large):
    points = dict(enumerate(np.random.default_rng(0).random((20_000, 3))))
    index = build_index(table(spark, "item", points))
    assert isinstance(index, PartitionedIndex)
    queries_df = table(spark, "query", points).selectExpr(
        "*", "'' pool", "3 k", "array(query) skip"
    )

    probes_df = index.probes(queries_df)

    assert probes_df.select("cell").distinct().count() > 100
    assert probes_df.count() < 4 * len(points)


def test_high_dimensional_search_skips_partitioned_index_for_large_inputs(
    spark, monkeypatch
):
    points = make_skewed_points(5, 90, 40)
    monkeypatch.delattr(PartitionedIndex, "__init__")
    with settings(spark, {BROADCAST_BYTES_SETTING: "12000"}):
        input_dfs = table(spark, "query", points), table(spark, "item", points)
        hits = nearest(*input_dfs, 3, exclude_self=True)
    assert_same_rows(
        hits, brute_force_knn(points, points, 3, [(key, key) for key in points])
    )
