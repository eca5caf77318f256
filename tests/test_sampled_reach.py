"""Tests for the sample-based distance bound applied before a SQL search traverses the cell tree."""

import numpy as np

from slopewise.operators.neighbors.exact import BROADCAST_BYTES_SETTING
from slopewise.session import create_small_df
from slopewise.sql_api import register_search
from tests.support import brute_force_knn, rows, settings


def test_sampled_distance_bound_does_not_prune_true_neighbors(spark, capsys):
    points = np.random.default_rng(0).integers(0, 9, (250, 3)) / 8
    points[:60] = points[0]
    items_df = create_small_df(
        spark, enumerate(points.tolist()), "id bigint, features array<double>"
    )
    items_df.createOrReplaceTempView("sampled_points")
    with settings(spark, {BROADCAST_BYTES_SETTING: "3000"}):
        register_search("near_points", items_df, "id")

    neighbors_df = spark.sql(
        """SELECT p.id, rank, hit.id, distance
           FROM sampled_points p JOIN LATERAL near_points(p.features, int(p.id % 90)) hit"""
    )

    neighbors_df.explain()
    assert "near_points_index_sample" in capsys.readouterr().out
    points_by_id = dict(enumerate(points))
    assert rows(neighbors_df) == brute_force_knn(
        points_by_id, points_by_id, {key: key % 90 for key in points_by_id}
    )
