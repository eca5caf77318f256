"""Test centroid clustering against a pure-Python implementation of Lloyd's algorithm."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from slopewise.llm.centroids import cluster_embeddings
from slopewise.llm.simplex import Simplex
from slopewise.session import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, rows


def frame(spark, vectors):
    return create_small_df(spark, vectors, "vec_id long, embedding array<double>")


def reference_kmeans(vectors, num_clusters, dim, iterations=5):
    def init_sort_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest_centroid(vector):
        squared_distances = [
            sum((x - y) ** 2 for x, y in zip(vector, c)) for c in centroids
        ]
        return squared_distances.index(min(squared_distances)), min(squared_distances)

    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in vectors
        if len(vector or []) == dim
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    centroids = [
        vector for _, vector in sorted(quantized, key=init_sort_key)[:num_clusters]
    ]
    for _ in range(iterations):
        clusters = {}
        for _, vector in quantized:
            clusters.setdefault(find_nearest_centroid(vector)[0], []).append(vector)
        for cluster_id, members in clusters.items():
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in quantized
    ], centroids


def make_blobs(count, dim, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dim))
    return centres[rng.integers(12, size=count)] + rng.normal(0, 0.15, (count, dim))


@pytest.mark.parametrize("pivots", [1, 3, 32])
def test_matches_reference_kmeans_for_any_pivot_count(spark, pivots):
    vectors = list(enumerate(make_blobs(300, 5).tolist()))
    vectors += [(vec_id, [0.25] * 5) for vec_id in range(300, 450)] + [
        vectors[7],
        (7, [-1.0] * 5),
    ]
    vectors += [
        (None, [0.5] * 5),
        (500, None),
        (501, []),
        (502, [1.0] * 6),
        (503, [4e5] * 5),
    ]
    vectors += [
        (510, [bad, 0.0, 0.0, 0.0, 0.0])
        for bad in (None, math.nan, math.inf, -math.inf)
    ]
    input_df = with_conflicting_columns(frame(spark, vectors)).selectExpr(
        "*", "1 AS point", "2 AS cluster"
    )
    result = cluster_embeddings(input_df.repartition(5), 14, 5, pivots=pivots)

    members, centroids = reference_kmeans(vectors, 14, 5)
    assert_same_rows(result.members.drop("compared"), members)
    summary = result.summary.orderBy("cluster").collect()
    assert [row.centroid for row in summary] == centroids
    assert {row.inertia for row in summary} == {sum(row[2] for row in members)}
    for row in summary:
        distances = [
            distance for _, cluster, distance in members if cluster == row.cluster
        ]
        assert (row.size, row.cluster_inertia) == (len(distances), sum(distances))


def test_distance_bounds_prune_most_centroids(spark):
    result = cluster_embeddings(
        frame(spark, enumerate(make_blobs(2_000, 64).tolist())), 40, 64
    )
    assert result.members.selectExpr("avg(compared)").first()[0] < 8


def test_ties_use_lowest_cluster_id_and_empty_clusters_keep_centroids(spark):
    result = cluster_embeddings(
        frame(spark, [(vec_id, [0.5, -0.001]) for vec_id in range(3)]), 40, 2
    )
    assert rows(result.members.drop("compared")) == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
    digest = hashlib.sha256(b"128,-1").hexdigest()
    assert rows(result.summary) == [
        (n, [128, -1], digest, 0 if n else 3, 0, 0) for n in range(3)
    ]


def test_no_valid_vectors_returns_no_rows(spark):
    for vectors in ([], [(1, None), (2, [1.0])]):
        result = cluster_embeddings(frame(spark, vectors), 4, 2)
        assert rows(result.members) == rows(result.summary) == []


def test_rejects_vector_too_large_for_exact_arithmetic(spark):
    with pytest.raises(ValueError, match="too long"):
        cluster_embeddings(frame(spark, [(1, [1e30, 0.0])]), 1, 2)


def matrices(largest):
    return arrays(int, (14, 4), elements=st.integers(-largest, largest))


@settings(max_examples=300, deadline=None)
@given(st.sampled_from([2, 300, 10**8]).flatmap(matrices))
def test_exact_distances_are_within_bounds(vectors):
    simplex = Simplex.spanning(vectors[:7], 5)
    apexes = simplex.apexes(vectors)
    lower, upper = simplex.bounds(apexes, apexes)
    exact = np.square(vectors[:, None] - vectors).sum(axis=2)
    assert (lower <= exact).all() and (exact <= upper).all()
    assert (
        simplex.assign(vectors, apexes, vectors[5:9]).cluster == exact[:, 5:9].argmin(1)
    ).all()
