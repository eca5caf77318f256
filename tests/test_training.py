"""Tests comparing trained models with NumPy reference implementations."""

import json
import shutil
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from slopewise.models import kmeans
from slopewise.models.birch import fit_birch
from slopewise.models.centres import INLINE_BYTES_SETTING
from slopewise.models.clustering import cluster_sums
from slopewise.models.kmeans import fit_kmeans
from slopewise.models.linear import fit_least_squares
from slopewise.models.points import WeightedPoints
from slopewise.models.registry import (
    PISTE_CLUSTER,
    PISTE_TEXT_CLUSTER,
    SLOPE_CLUSTER,
    Model,
    ModelRegistry,
)
from slopewise.models.scoring import with_cluster
from slopewise.models.trainer import ALGORITHMS, ClusterTrainer
from slopewise.plans import pistes, scoring, training
from slopewise.retrieval.embedding import HashingEmbedder
from tests import tables
from tests.support import (
    assert_same_rows,
    grouped,
    nearest_centre,
    rows,
    settings,
    round_to_six_decimals,
    run_reference_sql,
)


def squared(left, right):
    return np.square(np.asarray(left)[:, None] - np.asarray(right)[None]).sum(axis=2)


def reference_kmeans_cost(points, k):
    """Return the lowest cost of ten converged k-means runs with k-means++ initialization."""
    rng, costs = np.random.default_rng(k), []
    for _ in range(10):
        centres = [rng.choice(points)]
        while len(centres) < k:
            sampling_weights = squared(points, centres).min(axis=1)
            centres.append(
                rng.choice(points, p=sampling_weights / sampling_weights.sum())
            )
        labels = None
        while not np.array_equal(
            labels, labels := squared(points, centres).argmin(axis=1)
        ):
            centres = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        costs.append(squared(points, centres).min(axis=1).sum())
    return min(costs)


def silhouette(points, labels):
    scores = []
    for sq_distances, label in zip(squared(points, points), labels, strict=True):
        num_other_members = np.count_nonzero(labels == label) - 1
        intra_dist = sq_distances[labels == label].sum() / max(num_other_members, 1)
        inter_dist = min(
            sq_distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if num_other_members
            else 0
        )
    return np.mean(scores)


def assert_scores_match_centres(row, points):
    sq_distances = squared(points, row.centres)
    assert row.centres == sorted(row.centres)
    assert row.slopes == len(points)
    assert row.cost == pytest.approx(sq_distances.min(axis=1).sum())
    assert row.silhouette == pytest.approx(
        silhouette(points, sq_distances.argmin(axis=1))
    )


def build_habit_design_matrix(values):
    matrix = np.array(values)
    return np.column_stack([np.ones(len(matrix)), matrix[:, :5]]), matrix[:, -1]


@pytest.fixture(scope="module")
def slopes(data_dir):
    return {
        row.pid: row.features for row in run_reference_sql(data_dir, "slope_features")
    }


@pytest.fixture(scope="module")
def points(slopes):
    return np.array(list(slopes.values()))


@pytest.fixture(scope="module")
def blobs(spark):
    """Four compact clusters: one of 20,000 duplicates, two of 20,000 points and one of 12 outliers."""
    noise = ", ".join(f"if(blob = 0, 0, randn({axis}) / 100)" for axis in range(5))
    return WeightedPoints(
        spark.range(0, 60_012, 1, 4)
        .selectExpr("if(id < 12, 40, id % 3) AS blob")
        .selectExpr(f"array(blob, {noise}) AS features")
    )


@pytest.mark.parametrize(
    ("job", "bound"),
    [
        (training.slope_kmeans_search, 1.1),
        (training.slope_minibatch_kmeans_search, 1.5),
    ],
)
def test_kmeans_search_cost_is_close_to_reference(
    spark, data_dir, points, outputs, job, bound
):
    result = job(spark, data_dir, outputs.path).collect()

    assert (
        [row.k for row in result]
        == [len(row.centres) for row in result]
        == list(range(2, 11))
    )
    for row in result:
        assert_scores_match_centres(row, points)
        assert row.cost <= bound * reference_kmeans_cost(points, row.k)
    (chosen,) = (row for row in result if row.chosen)
    assert chosen == max(result, key=lambda row: row.silhouette)
    assert (
        ModelRegistry(spark, outputs.path).newest(SLOPE_CLUSTER).vectors
        == chosen.centres
    )


def test_kmeans_search_skips_k_above_distinct_vector_count(spark, tmp_path):
    slope_records = [tables.slope(pid, length=100 + pid % 3) for pid in range(20)]
    input_dir = tables.write(
        tmp_path, catalog_documents=[tables.document(1, *slope_records)]
    )
    result = training.slope_kmeans_search(spark, input_dir).selectExpr(
        "k", "silhouette = 1", "chosen"
    )
    assert rows(result) == [(2, False, False), (3, True, True)]


def test_identical_vectors_yield_one_cluster_for_every_algorithm(spark, tmp_path):
    slope_records = [tables.slope(pid) for pid in range(5)]
    input_dir = tables.write(
        tmp_path, catalog_documents=[tables.document(1, *slope_records)]
    )
    result = training.slope_cluster_train_deploy(spark, input_dir)
    assert rows(result.select("algorithm", "clusters", "silhouette", "deployed")) == [
        (name, 1, None, name == "affinity_propagation") for name in ALGORITHMS
    ]


def test_kmeans_finds_small_outlier_cluster(blobs):
    (fit,) = fit_kmeans(blobs, [4])
    assert fit.centres[:, 0] == pytest.approx([0, 1, 2, 40])
    assert fit.weight.tolist() == [20_000, 20_000, 20_000, 12]


def test_cluster_sums_are_independent_of_partition_count(blobs):
    expected, actual = (
        cluster_sums(blobs.rows.repartition(n), [np.eye(6)])[0] for n in (2, 40)
    )
    assert actual.table == pytest.approx(expected.table)


def dense_affinity_propagation(points):
    """Run standard affinity propagation with median preference and return the cluster medoids."""
    similarity = -squared(points, points)
    indices = np.arange(len(points))
    np.fill_diagonal(similarity, np.median(similarity[np.triu_indices(len(points), 1)]))
    responsibility = availability = np.zeros_like(similarity)
    for _ in range(300):
        scores = availability + similarity
        second_best, best = np.partition(scores, -2, axis=1)[:, -2:].T
        best_alternative = np.where(
            scores == best[:, None], second_best[:, None], best[:, None]
        )
        responsibility = 0.9 * responsibility + 0.1 * (similarity - best_alternative)
        support = np.where(
            indices[:, None] == indices, responsibility, responsibility.clip(min=0)
        )
        other_support = support.sum(axis=0) - support
        new_availability = np.where(
            indices[:, None] == indices, other_support, other_support.clip(max=0)
        )
        availability = 0.9 * availability + 0.1 * new_availability
    labels = squared(points, points[np.diag(availability + responsibility) > 0]).argmin(
        axis=1
    )
    clusters = (points[labels == label] for label in np.unique(labels))
    return sorted(
        members[squared(members, members).sum(axis=0).argmin()].tolist()
        for members in clusters
    )


def test_minibatch_kmeans_iterates_until_convergence(spark, data_dir, points, outputs):
    search = training.slope_minibatch_kmeans_search
    with patch.object(kmeans, "cluster_sums", wraps=cluster_sums) as cluster_sums_spy:
        result = search(spark, data_dir, outputs.path, batch_rows=80)
    assert cluster_sums_spy.call_count > 5
    assert all(
        row.cost <= 1.5 * reference_kmeans_cost(points, row.k)
        for row in result.collect()
    )
    saved_model = ModelRegistry(spark, outputs.path).newest(SLOPE_CLUSTER)
    assert json.loads(saved_model.hyperparams)["batch_rows"] == 80


@pytest.mark.parametrize(("text", "width"), [("raw", 384), ("numeric", 8)])
def test_pooled_recommendations_from_text_embeddings(
    spark, data_dir, outputs, text, width
):
    kwargs = {"text": text, "embedder": HashingEmbedder(width)}
    result = pistes.recommend_pooled_by_text(
        spark, data_dir, outputs.path, **kwargs
    ).collect()

    complete_pistes = run_reference_sql(data_dir, "complete_pistes")
    assert rows(row[:2] for row in result) == rows(
        (row.id, row.visits) for row in complete_pistes
    )
    embeddings = dict(
        outputs.read("piste_embeddings").select("id", "embedding").collect()
    )
    vectors = np.array([embeddings[row.id] for row in result])
    visits, clusters = np.array([(row.visits, row.cluster) for row in result]).T
    distances = np.linalg.norm(
        vectors - np.average(vectors, axis=0, weights=visits), axis=1
    )
    assert [row.distance for row in result] == pytest.approx(distances, abs=1e-6)
    nearest = sorted(
        (row.distance, row.id, row.mean_rank) for row in result if not row.visits
    )
    assert [rank for *_, rank in nearest[:4]] == [1, 2, 3, None]

    centres = ModelRegistry(spark, outputs.path).load(PISTE_TEXT_CLUSTER).vectors
    assert (clusters == squared(vectors, centres).argmin(axis=1)).all()
    assert squared(vectors, centres).min(axis=1).sum() <= 1.1 * reference_kmeans_cost(
        vectors, 10
    )
    most_visited_cluster = np.bincount(clusters, visits).argmax()
    assert [(row.visits, row.cluster) for row in result if row.drawn] == [
        (0, most_visited_cluster)
    ] * 3


def test_piste_clusters(spark, data_dir, outputs):
    result = training.piste_kmeans(spark, data_dir, outputs.path).collect()

    centres = ModelRegistry(spark, outputs.path).load(PISTE_CLUSTER).vectors
    features = {
        row.id: row.features for row in run_reference_sql(data_dir, "complete_pistes")
    }
    assert len(centres) == 10 and centres == sorted(centres)
    assert sorted(row.id for row in result) == sorted(features)
    for row in result:
        assert row.centre == centres[row.cluster]
        assert row.cluster == nearest_centre(features[row.id], centres)
    reference_cost = reference_kmeans_cost(np.array(list(features.values())), 10)
    assert sum(row.distance**2 for row in result) <= 1.1 * reference_cost


def test_birch_subclusters_are_compact_and_not_split(
    spark, data_dir, slopes, points, outputs
):
    result = training.slope_birch(spark, data_dir, outputs.path).collect()

    assert sorted(row.pid for row in result) == sorted(slopes)
    subclusters = grouped(result, "subcluster")
    assert len(subclusters) <= len(slopes) / 4
    for subcluster_id, members in subclusters.items():
        assert subcluster_id == min(row.pid for row in members)
        assert len({row.cluster for row in members}) == 1
        assert np.var([slopes[row.pid] for row in members], axis=0).sum() <= 0.1**2
    centres = ModelRegistry(spark, outputs.path).newest(SLOPE_CLUSTER).vectors
    clusters = grouped(result, "cluster")
    assert centres == sorted(centres) and sorted(clusters) == list(range(6))
    for cluster, members in clusters.items():
        assert all(row.centre == centres[cluster] for row in members)
        assert centres[cluster] == pytest.approx(
            np.mean([slopes[r.pid] for r in members], axis=0)
        )
    cost = sum(
        np.square(np.subtract(slopes[row.pid], row.centre)).sum() for row in result
    )
    assert cost <= 1.3 * reference_kmeans_cost(points, 6)


def test_birch_subclusters_are_unchanged_by_replicating_rows(spark, points):
    def fit_subclusters(num_copies):
        records = enumerate(points.tolist() * num_copies)
        df = spark.createDataFrame(records, "pid bigint, features array<double>")
        members_df = fit_birch(df, "pid", 6, 0.1).members
        return rows(
            members_df.filter(f"pid < {len(points)}").select("pid", "subcluster")
        )

    assert fit_subclusters(1) == fit_subclusters(30)


def test_assigns_each_slope_to_nearest_exemplar(spark, data_dir, slopes, points):
    result = training.slope_affinity_propagation(spark, data_dir).collect()

    exemplars = sorted(slopes[pid] for pid in {row.exemplar_pid for row in result})
    assert len(result) == len(slopes) and 5 < len(exemplars) < 50
    for row in result:
        assert row.centre == slopes[row.exemplar_pid] == exemplars[row.cluster]
        assert row.cluster == nearest_centre(slopes[row.pid], exemplars)
    assert sum(row.distance**2 for row in result) <= 1.5 * reference_kmeans_cost(
        points, len(exemplars)
    )


def test_exemplars_above_inline_limit_are_stored_as_table(
    spark, data_dir, slopes, points, outputs
):
    with settings(spark, {INLINE_BYTES_SETTING: "0"}):
        report = training.slope_cluster_train_deploy(
            spark, data_dir, outputs.path
        ).collect()
        members = training.slope_affinity_propagation(
            spark, data_dir, outputs.path
        ).collect()
        shutil.copy(f"{data_dir}/catalog_documents.parquet", outputs.path)
        comparison_df = scoring.saved_model_comparison(spark, outputs.path)

    versions = ModelRegistry(spark, outputs.path).versions(SLOPE_CLUSTER)
    (model,) = (model for model in versions if not model.vectors)
    (row,) = (
        row
        for row in report
        if row.algorithm == model.algorithm == "affinity_propagation"
    )
    assert rows(model.centre_table) == list(enumerate(row.centres))
    sq_distances = squared(points, row.centres)
    assert (row.clusters, row.cost) == pytest.approx(
        (len(row.centres), sq_distances.min(1).sum())
    )
    assert row.silhouette == pytest.approx(
        silhouette(points, sq_distances.argmin(1)), abs=1e-5
    )
    assert all(m.cluster == nearest_centre(slopes[m.pid], row.centres) for m in members)
    assert_same_rows(
        comparison_df.select("algorithm", "cost"),
        [(r.algorithm, r.cost) for r in report],
    )


def test_training_resumes_and_deploys_only_when_complete(
    spark, data_dir, points, outputs
):
    registry = ModelRegistry(spark, outputs.path)
    original_train = ClusterTrainer.train
    attempts = []

    def fail_first_birch(trainer, algorithm):
        attempts.append(algorithm)
        if algorithm == "birch" and attempts.count("birch") == 1:
            raise RuntimeError("stopped")
        return original_train(trainer, algorithm)

    with patch.object(ClusterTrainer, "train", fail_first_birch):
        with pytest.raises(RuntimeError, match="stopped"):
            training.slope_cluster_train_deploy(spark, data_dir, outputs.path)
        assert registry.deployed_version(SLOPE_CLUSTER) is None
        result = training.slope_cluster_train_deploy(
            spark, data_dir, outputs.path
        ).collect()

    assert sorted(attempts) == sorted([*ALGORITHMS, "birch"])
    for row in result:
        assert_scores_match_centres(row, points)
    (deployed,) = (row for row in result if row.deployed)
    assert deployed == max(result, key=lambda row: row.silhouette)
    assert registry.load(SLOPE_CLUSTER).vectors == deployed.centres
    assert [model.model_id for model in registry.versions(SLOPE_CLUSTER)] == [
        1,
        2,
        3,
        4,
    ]
    for version in (4, 1):
        registry.deploy(SLOPE_CLUSTER, version)
        assert registry.load(SLOPE_CLUSTER).model_id == version


def test_missing_or_invalid_models_raise(spark, awkward_dir, outputs):
    with pytest.raises(LookupError, match="no deployed model"):
        ModelRegistry(spark, outputs.path).load(SLOPE_CLUSTER)
    with pytest.raises(LookupError, match="no version 3"):
        scoring.slope_clusters(spark, awkward_dir, version=3)
    with pytest.raises(ValueError, match="must have 6 numbers"):
        with_cluster(spark.range(1), Model("clustering", "kmeans", [[0.0] * 5]))


def test_pinned_version_overrides_deployed_version(spark, awkward_dir):
    result = scoring.slope_clusters(spark, awkward_dir, version=2)
    assert rows(result.select("model_id", "cluster").distinct()) == [(2, 0)]


def test_principal_components(spark, data_dir, slopes, points):
    centred = points - points.mean(axis=0)
    axes = [
        a * np.sign(a[np.abs(a).argmax()]) for a in np.linalg.svd(centred, False).Vh[:2]
    ]
    expected = zip(slopes, *(axes @ centred.T).tolist(), strict=True)
    assert_same_rows(training.slope_pca(spark, data_dir), expected)


def test_habit_model_and_recommendations_match_reference(spark, data_dir):
    complete_pistes = run_reference_sql(data_dir, "complete_pistes")
    design, labels = build_habit_design_matrix(
        list({(*row.features, row.visits > 0) for row in complete_pistes})
    )
    weights, (residual,), *_ = np.linalg.lstsq(design, labels)
    r2 = 1 - residual / (labels.var() * len(labels))
    terms = ["intercept", "data1", "data2", "data3", "data4", "data5"]
    expected = [(*term, len(labels), r2) for term in zip(terms, weights, strict=True)]
    assert_same_rows(training.habit_model_fit(spark, data_dir), expected)

    scores = {
        r.id: round_to_six_decimals(weights @ [1, *r.features[:5]])
        for r in complete_pistes
        if not r.visits
    }
    top_pistes = sorted(
        (-score, key) for key, score in scores.items() if 0.7 <= score <= 1.3
    )[:3]
    expected = [(rank, key, -score) for rank, (score, key) in enumerate(top_pistes, 1)]
    recommendations_df = pistes.recommend_habit(spark, data_dir)
    assert_same_rows(recommendations_df.select("rank", "id", "score"), expected)


def test_least_squares_handles_collinear_and_constant_features(spark):
    df = spark.range(50).selectExpr(
        "id / 1e9 a", "id * 2 b", "0.1D c", "3 + id / 10 AS label"
    )
    model = fit_least_squares(df, ["a", "b", "c"], "label")
    for *features, label in df.collect():
        assert np.dot(model.vectors[0], features) + model.offsets[0] == pytest.approx(
            label
        )
    assert '"r2": null' in fit_least_squares(df, ["a", "b"], "c").metrics


def test_training_sample_is_balanced_and_scores_match_reference(spark, data_dir):
    complete_pistes = run_reference_sql(data_dir, "complete_pistes")
    sample = rows(training.habit_training_sample(spark, data_dir))
    assert len(set(sample)) == len(sample)
    assert set(sample) <= {
        (*row.features[:5], int(row.visits > 0)) for row in complete_pistes
    }
    assert all(
        190 <= size <= 200 for size in map(Counter(r[-1] for r in sample).get, (0, 1))
    )

    weights = np.linalg.lstsq(*build_habit_design_matrix(sample))[0]
    expected = [
        (
            row.id,
            row.visits > 0,
            round_to_six_decimals(weights @ [1, *row.features[:5]]),
        )
        for row in complete_pistes
    ]
    assert_same_rows(
        pistes.balanced_habit_scores(spark, data_dir).drop("in_band"), expected
    )
