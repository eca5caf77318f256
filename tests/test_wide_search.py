"""Tests for exact search on high-dimensional vectors: posting lists, running top-k, and tiling."""

import tracemalloc

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql.classic.dataframe import DataFrame

from slopewise.operators.batches import from_matrix
from slopewise.operators.neighbors import broadcast
from slopewise.operators.neighbors.cells import BLOCK_BYTES_SETTING
from slopewise.operators.neighbors.exact import BROADCAST_BYTES_SETTING, nearest
from slopewise.operators.neighbors.geometry import COSINE, EUCLIDEAN
from slopewise.operators.neighbors.running import PooledBlocks, TopKAccumulator
from slopewise.retrieval.embedding import l2_normalize
from tests.support import rows, settings


def make_word_vectors(seed, num_vectors, num_words, dim=200):
    """Generate signed count vectors of Zipf-distributed words, with many ties and some duplicates."""
    rng = np.random.default_rng(seed)
    word_ids = rng.zipf(1.1, (num_vectors, num_words))
    vectors = np.zeros((num_vectors, dim))
    np.add.at(
        vectors,
        (np.arange(num_vectors)[:, None], word_ids % dim),
        1 - 2 * (word_ids // dim % 2),
    )
    vectors[~vectors.any(axis=1), 0] = 1
    vectors[::40] = vectors[0]
    return vectors


def brute_force_search(queries, items, k, metric, keep_ties=False, exclude_self=False):
    neighbors = []
    for query_id, point in enumerate(queries):
        distances = metric.distances(point[None], items)
        order = np.argsort(distances, kind="stable")
        order = order[order != query_id] if exclude_self else order
        ranks = np.searchsorted(distances[order], distances[order])
        ranks = 1 + (ranks if keep_ties else np.arange(len(order)))
        neighbors += [
            (query_id, r, item_id, distances[item_id])
            for r, item_id in zip(ranks[ranks <= k], order)
        ]
    return neighbors


def table(spark, key_col, vectors):
    columns = {key_col: range(len(vectors)), "vector": from_matrix(vectors)}
    return spark.createDataFrame(pa.table(columns))


@hypothesis.settings(max_examples=40, deadline=None, database=None)
@hypothesis.given(
    seed=st.integers(0, 10_000),
    words=st.tuples(st.sampled_from([1, 3, 60]), st.sampled_from([1, 4, 30])),
    scale=st.sampled_from([None, 1e-5, 1.0, 1e7]),
    k=st.sampled_from([1, 4, 30]),
    keep_ties=st.booleans(),
)
def test_running_top_k_over_sparse_blocks_matches_brute_force(
    seed, words, scale, k, keep_ties
):
    queries = make_word_vectors(seed, 260, words[0])
    items = make_word_vectors(seed + 1, 900, words[1])
    if scale:
        queries[1], items[seed % 2_000 :][:1] = 0, 0
        metric = EUCLIDEAN
        queries = queries * scale
        items = items * scale
    else:
        metric = COSINE
        queries = l2_normalize(queries)
        items = l2_normalize(items)
    query_table = pa.table(
        {
            "query": range(260),
            "pool": [""] * 260,
            "vector": from_matrix(queries),
            "k": [k] * 260,
        }
    ).append_column("skip", pa.array([[]] * 260, pa.list_(pa.int64())))

    top_k = TopKAccumulator(query_table, keep_ties)
    for keys in np.random.default_rng(seed).permutation(900).reshape(3, 300):
        block = pa.table(
            {"pool": [""] * 300, "item": keys, "vector": from_matrix(items[keys])}
        )
        top_k.meet(query_table, PooledBlocks(block, metric))

    actual = [
        tuple(row.values()) for batch in top_k.batches() for row in batch.to_pylist()
    ]
    expected = brute_force_search(queries, items, k, metric, keep_ties)
    assert sorted(actual) == sorted(
        (query_id, item_id, d) for query_id, _, item_id, d in expected
    )


def test_search_peak_memory_is_bounded_relative_to_block_size():
    items, queries = np.random.default_rng(0).normal(size=(2, 6_000, 384))
    block = pa.table(
        {"pool": [""] * 6_000, "item": range(6_000), "vector": from_matrix(items)}
    )
    query_table = pa.table(
        {"pool": [""] * 6_000, "vector": from_matrix(queries), "k": [3] * 6_000}
    )
    query_table = query_table.append_column(
        "skip", pa.array([[]] * 6_000, pa.list_(pa.int64()))
    )

    tracemalloc.start()
    neighbors, _ = PooledBlocks(block, EUCLIDEAN).search(query_table, keep_ties=False)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert len(neighbors) == 3 * 6_000 and peak_bytes < 3.5 * items.nbytes


@pytest.fixture
def nothing_collected(spark, monkeypatch):
    monkeypatch.delattr(DataFrame, "toArrow")
    monkeypatch.delattr(broadcast, "share")
    with settings(
        spark, {BROADCAST_BYTES_SETTING: "0", BLOCK_BYTES_SETTING: "2000000"}
    ):
        yield


def test_fraction_of_pairs_scored_decreases_with_item_count(spark, nothing_collected):
    queries = l2_normalize(make_word_vectors(1, 400, 4))
    scored_fractions = []
    for num_items in (2_000, 16_000):
        items = l2_normalize(make_word_vectors(2, num_items, 20))
        pairs_scored = spark.sparkContext.accumulator(0)
        input_dfs = table(spark, "query", queries), table(spark, "item", items)
        actual = rows(nearest(*input_dfs, 3, COSINE, scored=pairs_scored))
        assert actual == brute_force_search(queries, items, 3, COSINE)
        scored_fractions.append(pairs_scored.value / len(queries) / num_items)
    assert 0 < scored_fractions[1] < 0.8 * scored_fractions[0] < 0.16


@pytest.mark.parametrize("keep_ties", [False, True])
def test_tiled_search_on_dense_vectors_matches_brute_force(
    spark, nothing_collected, keep_ties
):
    points = np.random.default_rng(0).integers(0, 3, (1_200, 16)) / 2
    points[:100] = 0.5
    with settings(spark, {BLOCK_BYTES_SETTING: "12000"}):
        input_dfs = table(spark, "query", points), table(spark, "item", points)
        actual = rows(nearest(*input_dfs, 3, exclude_self=True, keep_ties=keep_ties))
    assert actual == brute_force_search(
        points, points, 3, EUCLIDEAN, keep_ties, exclude_self=True
    )


def test_task_emits_k_candidates_per_query_regardless_of_batch_count(
    spark, monkeypatch
):
    points = np.random.default_rng(0).normal(size=(2_000, 20))
    monkeypatch.setattr(
        broadcast, "best_of_all_tasks", lambda candidates, *_: candidates
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        input_dfs = table(spark, "query", points[:10]), table(
            spark, "item", points
        ).repartition(2)
        assert broadcast.scan_items(*input_dfs, 3).count() == 10 * 3 * 2
