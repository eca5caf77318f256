"""Test the accuracy of approximate jobs against exact results."""

import numpy as np
import pytest

from slopewise.cli import discover_jobs
from slopewise.plans import activity
from tests.support import (
    brute_force_knn,
    grouped,
    rows,
    settings,
    round_to_six_decimals,
    run_reference_sql,
)


@pytest.mark.parametrize(
    ("exact_job", "share", "stretch"),
    [
        ("recommend_mean", 0.9, None),
    ],
)
def test_approximate_knn_meets_accuracy_target(
    spark, data_dir, exact_job, share, stretch
):
    exact_distances = {
        row[:2]: row.distance for row in run_reference_sql(data_dir, exact_job)
    }

    actual = rows(discover_jobs()[f"approx_{exact_job}"](spark, data_dir))

    assert [row[:2] for row in actual] == sorted(exact_distances)
    assert len({(query, item) for query, _, item, _ in actual if query != item}) == len(
        actual
    )
    assert all(
        distance >= exact_distances[query, rank] for query, rank, _, distance in actual
    )
    within_tolerance = [
        distance
        <= (
            stretch * exact_distances[query, rank]
            if stretch
            else exact_distances[query, 3]
        )
        for query, rank, _, distance in actual
    ]
    assert np.mean(within_tolerance) >= share


def vectors(spark, points, key_column="item"):
    records = [(point_id, vector.tolist()) for point_id, vector in points.items()]
    return spark.createDataFrame(records, f"{key_column} bigint, vector array<double>")


def assert_recall(actual, queries, points, k):
    exact = brute_force_knn(queries, points, k)
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert all(
        d == round_to_six_decimals(np.linalg.norm(queries[q] - points[i]))
        for q, _, i, d in actual
    )
    kth_distances = {query: distance for query, _, _, distance in exact}
    assert sum(d <= kth_distances[query] for query, _, _, d in actual) >= 0.9 * len(
        actual
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_approx_persona_count_is_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    segments = [
        row
        for row in run_reference_sql(input_dir, "session_activity")
        if row.persona_guid is not None
    ]
    segments_by_scope = {
        ("area", area): group
        for area, group in grouped(segments, "ski_area_id").items()
    }
    segments_by_scope["all", None] = segments

    result = activity.approx_persona_count(spark, input_dir).collect()

    assert rows(row[:3] for row in result) == rows(
        (*k, len(v)) for k, v in segments_by_scope.items()
    )
    for row in result:
        exact_count = len(
            {segment.persona_guid for segment in segments_by_scope[row[:2]]}
        )
        assert row.personas == pytest.approx(exact_count, rel=0.03, abs=1)
