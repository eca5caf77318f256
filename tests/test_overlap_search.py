"""Tests for exact search over embeddings of short templated texts, using joins on shared terms."""

import numpy as np
import pytest

from slopewise.operators.neighbors import overlap
from slopewise.operators.neighbors.cells import BLOCK_BYTES_SETTING
from slopewise.operators.neighbors.exact import BROADCAST_BYTES_SETTING, nearest
from slopewise.operators.neighbors.geometry import EUCLIDEAN
from slopewise.retrieval.embedding import HashingEmbedder
from tests.support import rows, settings
from tests.test_wide_search import brute_force_search, table, make_word_vectors


def make_descriptions(count):
    """Generate synthetic descriptions with fixed keys and low-cardinality values."""
    values = np.random.default_rng(0).integers(0, [200, 30, 8, 3], (count, 4))
    return [
        f"length {a} drop {b} minutes {c} slope colour c{d}" for a, b, c, d in values
    ]


def test_finds_exact_neighbours_without_scoring_all_pairs(spark):
    points = HashingEmbedder().load()(make_descriptions(10_000))
    scored_pairs = spark.sparkContext.accumulator(0)

    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        input_dfs = table(spark, "query", points), table(spark, "item", points)
        actual = rows(nearest(*input_dfs, 3, exclude_self=True, scored=scored_pairs))

    assert len(actual) == 3 * len(points)
    assert actual[:300] == brute_force_search(
        points[:100], points, 3, EUCLIDEAN, exclude_self=True
    )
    assert 0 < scored_pairs.value < 0.12 * len(points) ** 2


@pytest.fixture
def small_joins(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_FEW_QUERIES", 10)
    with settings(spark, {BROADCAST_BYTES_SETTING: "0", BLOCK_BYTES_SETTING: "30000"}):
        yield


def test_matches_brute_force_with_hash_collisions_duplicates_and_edge_cases(
    spark, small_joins
):
    texts = make_descriptions(900)
    texts[:40] = [
        f"{text} with a long note on a steep and icy top part" for text in texts[40:80]
    ]
    texts[80:160] = [texts[160]] * 60 + ["", "length", "c1", "drop 7 7 7"] * 5
    points = HashingEmbedder(48).load()(texts)

    input_dfs = table(spark, "query", points), table(spark, "item", points)
    actual = rows(nearest(*input_dfs, 4, exclude_self=True))

    assert actual == brute_force_search(points, points, 4, EUCLIDEAN, exclude_self=True)


def test_search_respects_pools_for_scaled_count_vectors(spark, small_joins):
    queries = make_word_vectors(1, 300, 3) * 1e3
    items = make_word_vectors(2, 602, 3) * 1e3
    queries_df = table(spark, "query", queries).selectExpr(
        "*", "string(query DIV 290) AS pool"
    )
    items_df = table(spark, "item", items).selectExpr(
        "*", "string(item DIV 600) AS pool"
    )

    actual = rows(nearest(queries_df, items_df, 3))

    small_pool_hits = brute_force_search(queries[290:], items[600:], 3, EUCLIDEAN)
    assert actual == brute_force_search(queries[:290], items[:600], 3, EUCLIDEAN) + [
        (query + 290, rank, item + 600, distance)
        for query, rank, item, distance in small_pool_hits
    ]
