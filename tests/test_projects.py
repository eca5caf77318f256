"""Tests for named models trained on arbitrary DataFrames, validated against NumPy."""

import json

import numpy as np
import pytest

from slopewise.models.birch import Subclusters
from slopewise.models.points import project_for_grid
from slopewise.models.projects import Projects, training_rows
from slopewise.models.registry import PISTE_TEXT_CLUSTER, SLOPE_CLUSTER
from slopewise.plans import projects as jobs
from slopewise.retrieval.embedding import HashingEmbedder
from slopewise.session import create_small_df
from tests.support import assert_same_rows, grouped, rows, run_sql, run_reference_sql
from tests.test_training import reference_kmeans_cost, squared


@pytest.fixture
def projects(spark, outputs):
    return Projects(spark, outputs.path)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_regression_and_pca_match_numpy(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    query = "SELECT id, 1, altitude_from, altitude_to, length, duration FROM pistes"
    pistes = run_sql(input_dir, query)[1]
    complete_rows = np.array([row[1:] for row in pistes if None not in row], float)
    weights = np.linalg.lstsq(complete_rows[:, :-1], complete_rows[:, -1])[0]
    embeddings = {
        row.vec_id: row.vector
        for row in run_reference_sql(input_dir, "usable_embeddings")
    }
    centred = np.array(list(embeddings.values())) - np.mean(
        list(embeddings.values()), axis=0
    )
    components = np.array(
        [a * np.sign(a[np.abs(a).argmax()]) for a in np.linalg.svd(centred).Vh[:2]]
    )

    result = grouped(
        jobs.train_and_predict_by_name(spark, input_dir).collect(), "project_name"
    )

    durations = {
        key: None if None in row else [weights @ row] for key, *row, _ in pistes
    }
    projections = dict.fromkeys(
        key for key, in run_sql(input_dir, "SELECT vec_id FROM embeddings")[1]
    )
    projections |= dict(zip(embeddings, (centred @ components.T).tolist(), strict=True))
    expected = {
        "piste_duration": (durations, complete_rows),
        "vector_reduction": (projections, embeddings),
    }
    for name, (predictions, train_data) in expected.items():
        assert_same_rows(
            result[name],
            [(name, k, len(train_data), v) for k, v in predictions.items()],
        )


def test_supports_mixed_scalar_and_array_features_and_model_versioning(
    spark, outputs, projects
):
    feature_exprs = ", ".join(f"randn({dim})" for dim in range(40))
    df = spark.range(200).selectExpr(
        "1e9 + id % 7 AS `a b`", f"array({feature_exprs}) AS features"
    )
    labelled_df = df.selectExpr(
        "*", "2 * (`a b` - 1e9) - features[39] AS prediction"
    ).cache()
    projects.train("other", "decomposition", df.select("`a b`"), n_components=1)
    projects.train("worth", "regression", labelled_df, "prediction")
    projects.train("worth", "regression", df.selectExpr("`a b`", "5 AS y"), "y")

    reloaded = Projects(spark, outputs.path)
    predictions_df = reloaded.predict(
        "worth", labelled_df.selectExpr("*", "prediction AS truth"), version=2
    )
    assert predictions_df.columns == ["a b", "features", "truth", "prediction"]
    assert (
        predictions_df.selectExpr("max(abs(prediction[0] - truth))").first()[0] < 1e-5
    )
    assert rows(reloaded.predict("worth", df).select("prediction").distinct()) == [
        ([5.0],)
    ]
    assert reloaded.registry.deployed_version("other") == 1


def test_invalid_rows_predict_null_and_incompatible_inputs_raise(spark, projects):
    data = [(1, [0, 0]), (2, [0, 1]), (3, [9, 9]), (4, None), (5, [1]), (6, [None, 1])]
    df = create_small_df(spark, data, "id int, v array<int>")
    assert (
        training_rows(projects.train("kind", "clustering", df.drop("id"), n_clusters=2))
        == 3
    )
    assignments = rows(projects.predict("kind", df).select("id", "cluster", "distance"))
    assert assignments == [
        (1, 0, 0.5),
        (2, 0, 0.5),
        (3, 1, 0),
        *((n, None, None) for n in (4, 5, 6)),
    ]

    for incompatible_expr in (
        "array(1, 2, 3) AS v",
        "1 AS v",
        "array('a', 'b') AS v",
        "v AS other",
    ):
        with pytest.raises(ValueError, match="does not fit"):
            projects.predict("kind", df.selectExpr(incompatible_expr))
    for task, options in [
        ("sort", {}),
        ("regression", {}),
        ("clustering", {"algorithm": "pca"}),
    ]:
        with pytest.raises(ValueError):
            projects.train("kind", task, df, **options)


def test_empty_model_predicts_null_and_does_not_replace_deployed_model(spark, projects):
    df = spark.range(3).selectExpr("id", "2 * id AS y")
    projects.train("double", "regression", df.limit(0), "y")
    assert rows(projects.predict("double", df).select("prediction")) == [(None,)] * 3
    for train_df in (df, df.limit(0)):
        projects.train("double", "regression", train_df, "y")
    assert_same_rows(
        projects.predict("double", df), [(n, 2 * n, [2.0 * n]) for n in range(3)]
    )


def test_predict_by_name_supports_slope_cluster_model(spark, awkward_dir):
    features = [
        (row.pid, row.features)
        for row in run_reference_sql(awkward_dir, "slope_features")
    ]
    slopes_df = create_small_df(spark, features, "pid bigint, features array<double>")
    assignments_df = (
        Projects(spark, awkward_dir)
        .predict(SLOPE_CLUSTER, slopes_df)
        .select("pid", "cluster")
    )
    assert rows(assignments_df) == rows(
        (r.pid, r.cluster) for r in run_reference_sql(awkward_dir, "slope_clusters")
    )


def make_blobs(num_dims):
    rng = np.random.default_rng(num_dims)
    return np.repeat(np.arange(4), 60)[:, None] + rng.normal(
        0, 0.05 / num_dims**0.5, (240, num_dims)
    )


@pytest.mark.parametrize(
    "kind, width", [("birch", 1), ("birch", 50), ("mini_batch_kmeans", 9)]
)
def test_n_clusters_search_supports_any_dimensionality(spark, projects, kind, width):
    df = create_small_df(spark, zip(make_blobs(width).tolist()), "v array<double>")
    model = projects.train(
        "p", "clustering", df, algorithm=kind, n_clusters=range(2, 7)
    )
    assert np.mean(model.vectors, axis=1) == pytest.approx([0, 1, 2, 3], abs=0.03)
    assert json.loads(model.hyperparams)["parameters"] == {
        "n_clusters": [2, 3, 4, 5, 6]
    }


def test_high_dimensional_subclusters_respect_radius_threshold(spark):
    vectors = np.vstack(
        [make_blobs(50), np.random.default_rng(0).normal(9, 0.05, (60, 50))]
    )
    df = create_small_df(
        spark, enumerate(vectors.tolist()), "id int, features array<double>"
    )
    subclusters = Subclusters(df, "id", 0.1, 50, project_for_grid(spark, vectors))
    members = grouped(subclusters.members.collect(), "subcluster")
    assert sum(subcluster_id < 240 for subcluster_id in members) < 30 and all(
        n in members for n in range(240, 300)
    )
    for subcluster_id, size, mean in subclusters.means.collect():
        member_vectors = vectors[[row.id for row in members[subcluster_id]]]
        assert size == len(member_vectors) and mean == pytest.approx(
            member_vectors.mean(axis=0)
        )
        assert member_vectors.var(axis=0).sum() <= 0.1**2


def test_all_clustering_algorithms_fit_text_embeddings(
    spark, data_dir, outputs, projects
):
    result = jobs.relation_cluster_training(spark, data_dir, outputs.path).collect()

    ids = sorted(row.id for row in run_reference_sql(data_dir, "complete_pistes"))
    texts = dict(outputs.read("piste_embeddings").select("id", "text").collect())
    vectors = HashingEmbedder().load()([texts[key] for key in ids])
    reference_cost = reference_kmeans_cost(vectors, 10)
    assert (
        len(projects.registry.versions(PISTE_TEXT_CLUSTER))
        == 4
        == len(result) / len(ids)
    )
    for algorithm, members in grouped(
        sorted(result, key=lambda row: row.id), "algorithm"
    ).items():
        centres = [
            row.centre for row in sorted(members, key=lambda r: r.cluster) if row.centre
        ]
        labels, sq_distances = np.array([row.cluster for row in members]), squared(
            vectors, centres
        )
        assert [(row.id, row.training_rows) for row in members] == [
            (key, len(ids)) for key in ids
        ]
        assert sq_distances[range(len(ids)), labels] == pytest.approx(
            sq_distances.min(axis=1)
        )
        assert [r.distance for r in members] == pytest.approx(
            sq_distances.min(1) ** 0.5, abs=1e-6
        )
        if algorithm == "affinity_propagation":
            assert len(centres) <= len(ids) / 2 and not sq_distances.min(axis=0).any()
        else:
            assert len(centres) == 10
        clusters = (vectors[labels == label] for label in np.unique(labels))
        assert (
            sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
            <= 1.15 * reference_cost
        )
