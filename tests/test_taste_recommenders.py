"""Tests for the taste-profile recommender: a hand-computed example, refresh, and approximation."""

import os
from datetime import datetime

import pytest

from slopewise.plans import activity, by_taste, catalog
from slopewise.sources.inputs import read_input
from tests import tables
from tests.support import assert_same_rows, grouped, rows, run_reference_sql, stop_at
from tests.tables import document, session, slope


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    slopes = [
        slope(1, "A", "easy", "blue", 100, 1000, 2),
        slope(2, "A", "medium", "red", 200, 2000, 4),
        slope(3, "B", "hard", "black", 500, 4000, 10),
        slope(4, "A", "easy", "blue", 150, 1000, 3),
        slope(5, "B", "medium", "red", 250, 2000, 5),
        slope(6, "A", "unrated", "green", 100, 400, 1),
        slope(7, "B", "easy", "blue", 900, 9000, None),
        slope(8, "A", "easy", "blue", 150, 1000, 3),
    ]
    visits = {"u1": [1, 1, 1, 2, 900], "u2": [3, 5, 2], "u3": [900], "u4": [1, 3]}
    return tables.write(
        tmp_path_factory.mktemp("worked"),
        catalog_documents=[document(1, *slopes)],
        ski_sessions=[session(guid, *ids) for guid, ids in visits.items()],
    )


def lists(recommendations):
    by_persona = grouped(recommendations.orderBy("rank").collect(), "persona_guid")
    return {guid: [row.pid for row in ranked] for guid, ranked in by_persona.items()}


def test_features_and_profile(spark, worked_dir):
    features = dict(
        catalog.slope_features(spark, worked_dir).select("pid", "features").collect()
    )
    assert 7 not in features
    assert features[3] == [1, 1, 1, 0.4, 0.3, 0]
    assert features[6] == [0.2, 0.1, 0.1, -0.4, -0.4, 0]
    profile = [0.25, 0.3125, 0.25, 0.166666667, 0.125, 0]
    assert rows(activity.taste_profiles(spark, worked_dir))[0] == ("u1", 4, profile)


def test_feature_scaling_handles_zero_and_negative_maximums(spark, tmp_path):
    slopes = [slope(1, height=0, duration=-2), slope(2, height=-5, duration=-4)]
    input_dir = tables.write(tmp_path, catalog_documents=[document(1, *slopes)])
    features = [row[-1][:3] for row in rows(catalog.slope_features(spark, input_dir))]
    assert features == [[0, 1, 1], [0, 1, 2]]


def test_excludes_slopes_visited_by_personas_outside_filter(spark, worked_dir):
    result = by_taste.recommend_mean(
        spark, worked_dir, personas=["u1", "u3", "unknown"]
    )
    assert rows(result) == [
        ("u1", 1, 4, 0.103162),
        ("u1", 2, 8, 0.103162),
        ("u1", 3, 6, 0.816635),
    ]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({}, {"u1": [1, 4, 8], "u2": [5, 2, 3], "u4": [5, 2, 4]}),
        ({"usual_region": True}, {"u1": [1, 4, 8], "u2": [5, 3], "u4": [2, 4, 8]}),
        ({"num_recommendations": 1}, {"u1": [1], "u2": [5], "u4": [5]}),
        ({"num_recommendations": 0}, {}),
    ],
)
def test_recommendations_can_include_skied_slopes(
    spark, worked_dir, arguments, expected
):
    result = by_taste.recommend_mean(
        spark, worked_dir, not_skied_only=False, **arguments
    )
    assert lists(result) == expected


def test_recommendations_can_exclude_only_own_history(spark, worked_dir):
    result = by_taste.recommend_mean_own_history(spark, worked_dir)
    assert lists(result) == {"u1": [4, 8, 5], "u2": [4, 8, 1], "u4": [5, 2, 4]}


def test_interrupted_refresh_does_not_double_count_batches(spark, awkward_dir, outputs):
    sessions_df = read_input(spark, awkward_dir, "ski_sessions")
    last_upload = sessions_df.selectExpr(
        "unix_micros(timestamp(max(uploaded_at)))"
    ).first()[0]
    with stop_at("current_recommendations", str(last_upload)):
        by_taste.recommendation_refresh(spark, awkward_dir, outputs.path)

    for _ in range(2):
        report = by_taste.recommendation_refresh(spark, awkward_dir, outputs.path)
        assert_same_rows(
            report, run_reference_sql(awkward_dir, "recommendation_refresh")
        )

    stored_df = outputs.read("current_recommendations")
    assert_same_rows(stored_df, run_reference_sql(awkward_dir, "recommend_mean"))


def test_refresh_deletes_recommendations_when_no_unskied_slopes_remain(
    spark, tmp_path, outputs
):
    input_dir = tables.write(
        tmp_path / "data",
        catalog_documents=[document(1, slope(1), slope(2))],
        ski_sessions=[session("idle", 1), session(None, 2, uploaded=tables.LATE)],
    )
    report = by_taste.recommendation_refresh(spark, input_dir, outputs.path)
    assert rows(report) == [("idle", 2, 1, None, "dropped")]
    assert not rows(outputs.read("current_recommendations"))


def test_refresh_processes_new_sessions_incrementally(spark, tmp_path, outputs):
    documents = [
        document(1, *(slope(pid, length=100 * pid**2) for pid in range(1, 12)))
    ]
    sessions = [session("a", 1, 2), session("b", 9, uploaded=None)]

    def append_and_refresh(*new_sessions, cutoff=by_taste.DEFAULT_CUTOFF):
        sessions.extend(new_sessions)
        input_dir = tables.write(
            tmp_path / "data", catalog_documents=documents, ski_sessions=sessions
        )
        report = rows(
            by_taste.recommendation_refresh(spark, input_dir, outputs.path, cutoff)
        )
        assert_same_rows(
            outputs.read("current_recommendations"),
            run_reference_sql(input_dir, "recommend_mean"),
        )
        return report, sorted(os.listdir(outputs.table("profile_totals").path))

    append_and_refresh(session("a", 3, uploaded=datetime(2026, 3, 2)))
    append_and_refresh(
        session("c", 8, 1, uploaded=datetime(2026, 3, 9)), cutoff="2026-03-05"
    )
    report, writes = append_and_refresh(
        session("b", 4, 4, uploaded=datetime(2026, 4, 1))
    )
    assert append_and_refresh() == (report, writes)
    assert [name.split("-")[1] for name in writes] == ["full", "part", "part", "part"]

    append_and_refresh(session("backdated", 5), session("a", 10, uploaded=None))
    documents.append(document(2, slope(12, length=90_000)))
    append_and_refresh()
