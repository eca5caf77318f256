"""Tests for the nearest-neighbor and nearest-cluster SQL table functions."""

import re

import numpy as np
import pytest

from slopewise.models.clustering import Clustering
from slopewise.models.registry import Model, ModelRegistry
from slopewise.session import create_small_df
from slopewise.sql_api import register_clustering, register_search
from tests.support import brute_force_knn, rows

SCHEMA = "id int, features array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 1.0],
    [1.0, float("nan"), 1.0],
    [float("-inf"), 1.0, 1.0],
]


def table(spark, points, *extra_vectors):
    data = [(key, vector.tolist()) for key, vector in points.items()]
    return create_small_df(spark, [*data, *enumerate(extra_vectors, 10_000)], SCHEMA)


def test_lateral_search_matches_brute_force_on_unscaled_features(
    spark, either_path, capsys
):
    rng = np.random.default_rng(0)
    items, queries = (
        dict(enumerate(rng.normal(1_500, 400, (size, 3)))) for size in (240, 40)
    )
    items |= {key: items[0] for key in range(80)}
    queries |= {key: items[0] for key in range(12)}
    register_search("nearest_huts", table(spark, items, *INVALID_VECTORS), "id")
    table(spark, queries, *INVALID_VECTORS, [1.0, 2.0]).createOrReplaceTempView(
        "places"
    )

    neighbors_df = spark.sql("""SELECT place.id, hit.* FROM places place,
           LATERAL nearest_huts(place.features, nullif(place.id % 6 - 1, 4)) hit""")

    k_by_query = {key: 1 if key % 6 == 5 else key % 6 - 1 for key in queries}
    assert rows(neighbors_df) == brute_force_knn(queries, items, k_by_query)
    neighbors_df.explain()
    assert not re.search("Cartesian|NestedLoop", capsys.readouterr().out)


def test_register_clustering_supports_centres_stored_as_table(spark, outputs):
    centres_df = spark.range(50).selectExpr(
        "int(id) cluster", "array_repeat(double(id), 16) centre"
    )
    clustering = Clustering([], 50, 50, 0.0, None, centres_df).as_model(
        "affinity_propagation"
    )
    model = ModelRegistry(spark, outputs.path).publish("topics", clustering)
    register_clustering(spark, "nearest_topics", model)
    result_df = spark.sql(
        "SELECT * FROM nearest_topics(array_repeat(7.5D, 16), k => 2)"
    )
    assert result_df.columns == ["rank", "cluster", "distance"]
    assert rows(result_df) == [(1, 7, 2.0), (2, 8, 2.0)]


def test_search_on_empty_table_returns_no_rows(spark):
    register_search("nearest_nothing", table(spark, {}), "id")
    assert rows(spark.sql("SELECT * FROM nearest_nothing(array(1D))")) == []


def test_registration_rejects_unsupported_inputs(spark, as_if_large):
    high_dim_df = table(spark, {1: np.ones(7)})
    with pytest.raises(ValueError, match="too many to search"):
        register_search("refused", high_dim_df, "id")
    with pytest.raises(ValueError, match="must be an integer"):
        register_search(
            "refused", high_dim_df.selectExpr("string(id) AS id", "features"), "id"
        )
    with pytest.raises(ValueError, match="not clustering"):
        register_clustering(
            spark, "refused", Model("regression", "linear", [[1.0]], [0.0])
        )
