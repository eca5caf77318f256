"""Tests that the SQL API returns the same results as the DataFrame jobs."""

import re

import pytest
from pyspark.errors import PySparkException

from slopewise.models.clustering import Clustering
from slopewise.models.registry import Model, ModelRegistry
from slopewise.plans import by_cluster, by_taste, pistes, sql_calls
from slopewise.sql_api import SlopeSql, register_models, register_vector_functions
from tests.support import assert_same_rows, rows, run_reference_sql


@pytest.fixture(scope="module")
def sql(spark, awkward_dir, empty_dir):
    for input_dir in (empty_dir, awkward_dir):
        register_vector_functions(spark)
        slope_sql = SlopeSql(spark, input_dir)
        slope_sql.register_taste()
    slope_sql.register_clusters(ModelRegistry(spark, awkward_dir))
    return spark.sql


@pytest.mark.parametrize(
    ("view", "job"),
    [
        ("activity", "session_activity"),
        ("slopes", "slope_catalog"),
        ("regions", "region_catalog"),
    ],
)
def test_views_match_reference_sql(sql, awkward_dir, view, job):
    assert_same_rows(sql(f"SELECT * FROM {view}"), run_reference_sql(awkward_dir, job))


def test_vector_functions(sql):
    result_df = sql(
        """SELECT l2_distance(array(0, 0), array(3, 4)), l2_distance(array(1), array(1, 2)),
               vector_divide(array(2, 4), divisor => 2), l2_distance(embed('A b'), embed('b, a'))"""
    )
    assert rows(result_df) == [(5.0, None, [1.0, 2.0], 0.0)]


@pytest.mark.parametrize("count", [2, 7, 5_000])
def test_recommend_mean_for_single_persona_matches_dataframe_job(
    spark, sql, awkward_dir, count
):
    result_df = sql(
        f"SELECT * FROM recommend_mean('shared', false, num_recommendations => {count})"
    )
    kwargs = {
        "not_skied_only": False,
        "num_recommendations": count,
        "personas": ["shared"],
    }
    assert_same_rows(result_df, by_taste.recommend_mean(spark, awkward_dir, **kwargs))


def test_lateral_calls_use_equi_joins_and_null_guid_returns_no_rows(sql, capsys):
    for function_name in ("recommend_mean", "recommend_cluster"):
        result_df = sql(
            f"""SELECT n FROM VALUES ('shared', 1), ('shared', 2), (NULL, 3) calls(who, n),
                LATERAL {function_name}(who, false, num_recommendations => n)"""
        )
        assert rows(result_df) == [(1,), (2,), (2,)]
    sql(
        """SELECT * FROM VALUES ('shared', true, 9), ('other', false, 4) calls(who, flag, n),
           LATERAL recommend_mean(who, flag, flag, n)"""
    ).explain()
    assert not re.search("Cartesian|NestedLoop", capsys.readouterr().out)


def test_predict_uses_currently_deployed_model(spark, outputs):
    registry = ModelRegistry(spark, outputs.path)
    registry.publish("kind", Model("clustering", "kmeans", [[0.0, 0.0], [1.0, 1.0]]))
    register_models(spark, registry)
    query = "SELECT name, predict(name, array(1, 2)) FROM VALUES ('kind'), ('worth') t(name)"
    assert rows(spark.sql(query)) == [("kind", 1), ("worth", None)]

    registry.publish("kind", Model("clustering", "kmeans", [[1.0, 2.0], [1.0, 2.0]]))
    registry.publish("worth", Model("regression", "linear", [[3.0]], [0.5]))
    assert rows(spark.sql(query)) == [("kind", 0), ("worth", 3.5)]

    centres_df = spark.sql("SELECT 0 AS cluster, array(1D, 2D) AS centre")
    registry.publish(
        "kind", Clustering([], 1, 1, 0.0, None, centres_df).as_model("any")
    )
    with pytest.raises(PySparkException, match="too many centres"):
        rows(spark.sql(query))


def test_dominant_cluster_recommendations_match_dataframe_job(spark, sql, awkward_dir):
    result_df = sql(
        "SELECT * FROM recommend_cluster_for_all(usual_region => true, weighted => false)"
    )
    expected_df = by_cluster.recommend_dominant_cluster(spark, awkward_dir).select(
        result_df.columns
    )
    assert rows(result_df) == rows(expected_df) != []


def test_weighted_cluster_recommendations_include_coordinates(spark, awkward_dir):
    coordinates = {
        r.pid: (r.cluster, r.x, r.y)
        for r in run_reference_sql(awkward_dir, "slope_coordinates")
    }
    recommendations = by_cluster.recommend_weighted_cluster(
        spark, awkward_dir
    ).collect()
    expected = [
        (row.persona_guid, pid, *coordinates[pid])
        for row in recommendations
        for pid in row.pids
    ]
    assert_same_rows(
        sql_calls.sql_cluster_calls(spark, awkward_dir).drop("pick"), expected
    )


def test_pooled_recommenders_match_dataframe_jobs(spark, data_dir):
    jobs = {
        "mean": pistes.recommend_pooled_mean,
        "cluster": pistes.recommend_pooled_cluster,
        "habit": pistes.recommend_habit,
    }
    expected = [
        (name, *r[:2]) for name, job in jobs.items() for r in rows(job(spark, data_dir))
    ]
    result_df = sql_calls.sql_piste_calls(spark, data_dir)
    assert_same_rows(result_df.select("recommender", "rank", "id"), expected)
    assert spark.sql("SELECT * FROM recommend_pooled_mean(false, 40)").count() == 40
