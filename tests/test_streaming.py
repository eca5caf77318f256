"""Tests that streaming results match batch results regardless of arrival order or failure point."""

import os
from collections import Counter
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from slopewise.streaming import documents, runner, skiing
from slopewise.streaming.runner import BROADCAST_THRESHOLD_KEY, Pace
from tests import tables
from tests.support import assert_same_rows, rows, settings, run_reference_sql, stop_at
from tests.tables import document, slope

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes each batch as a newer file and returns the source directory."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def add_files(table_name, *batches):
        for batch in batches:
            file_index = len(list(source_dir.iterdir()))
            tables.write_input_parquet(
                source_dir / f"{file_index}.parquet", table_name, batch
            )
            os.utime(source_dir / f"{file_index}.parquet", (1e9 + file_index,) * 2)
        return str(source_dir)

    return add_files


@pytest.fixture
def interrupted(spark, awkward_dir, deliver, outputs):
    """Stream an edge-case table in two batches, fail before the given write, then restart."""

    def run_with_restart(job, table_name, *failure_point):
        records = pq.read_table(f"{awkward_dir}/{table_name}.parquet").to_pylist()
        source_dir = deliver(table_name, records[::2], records[1::2])
        with stop_at(*failure_point):
            job(spark, source_dir, out_dir=outputs.path, pace=ONE_FILE_PER_BATCH)
        return job(spark, source_dir, out_dir=outputs.path, pace=ONE_FILE_PER_BATCH)

    return run_with_restart


def test_activity_matches_batch_after_restart(interrupted, awkward_dir, outputs):
    result_df = interrupted(
        skiing.stream_session_activity, "ski_sessions", "sessions_quarantine", "1"
    )
    assert_same_rows(result_df, run_reference_sql(awkward_dir, "session_activity"))
    assert [row[0] for row in rows(outputs.read("sessions_quarantine"))] == [
        "blank",
        "cut",
    ]


def test_taste_profiles_match_batch_after_restart(interrupted, awkward_dir):
    job = partial(skiing.stream_taste_profiles, data_dir=awkward_dir)
    clusters = dict(
        row[:2] for row in run_reference_sql(awkward_dir, "dominant_cluster")
    )
    expected = [
        (*row, clusters[row[0]])
        for row in run_reference_sql(awkward_dir, "taste_profiles")
    ]
    assert_same_rows(interrupted(job, "ski_sessions", "taste_profiles", "1"), expected)


def test_recommendations_match_batch_after_restart(interrupted, awkward_dir):
    job = partial(skiing.stream_recommend_requests, data_dir=awkward_dir)
    result_df = interrupted(job, "recommendation_requests", "request_answers", "1")
    assert_same_rows(result_df, run_reference_sql(awkward_dir, "recommend_requests"))


def test_slope_features_match_batch_after_restart(interrupted, awkward_dir, outputs):
    quarantine_table = "catalog_stream_quarantine"
    result_df = interrupted(
        documents.stream_slope_features, "catalog_documents", quarantine_table, "1"
    )
    assert_same_rows(result_df, run_reference_sql(awkward_dir, "valid_slopes"))
    assert [row[0] for row in rows(outputs.read(quarantine_table))] == [6, 7]


def test_features_are_rescaled_when_upsert_lowers_maximum(spark, deliver, outputs):
    def stream_scaled_lengths(*new_documents):
        source_dir = deliver("catalog_documents", *([doc] for doc in new_documents))
        features_df = documents.stream_slope_features(
            spark, source_dir, outputs.path, ONE_FILE_PER_BATCH
        )
        return rows(features_df.selectExpr("pid", "document_id", "features[1]"))

    initial_doc = document(5, slope(1, length=4000), slope(2, length=1000))
    late_doc = document(3, slope(1, length=9000), slope(3, length=2000))
    assert stream_scaled_lengths(initial_doc, late_doc) == [
        (1, 5, 1.0),
        (2, 5, 0.25),
        (3, 3, 0.5),
    ]
    assert stream_scaled_lengths(document(6, slope(1, length=500))) == [
        (1, 6, 0.25),
        (2, 5, 0.5),
        (3, 3, 1.0),
    ]


def test_upsert_skips_rescan_when_maxima_are_unaffected(spark, deliver, outputs):
    max_slope = slope(1, height=900, length=9000, duration=90)
    source_dir = deliver(
        "catalog_documents", [document(1, max_slope, slope(2))], [document(2, slope(2))]
    )
    with patch.object(documents, "maxima", wraps=documents.maxima) as maxima_spy:
        features_df = documents.stream_slope_features(
            spark, source_dir, outputs.path, ONE_FILE_PER_BATCH
        )
    assert rows(features_df.select("pid", "document_id")) == [(1, 1), (2, 2)]
    assert maxima_spy.call_count == 1


def test_daily_visits_with_salted_join_are_idempotent_on_replay(
    spark, awkward_dir, deliver, outputs
):
    def run_stream(batch):
        source_dir = deliver("piste_visits", batch)
        return skiing.stream_visits_by_difficulty(
            spark, source_dir, awkward_dir, outputs.path, ONE_FILE_PER_BATCH
        )

    visits = pq.read_table(f"{awkward_dir}/piste_visits.parquet").to_pylist()
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "0"}):
        with stop_at("daily_visits", after_writing=True):
            run_stream(visits[::2])
        result_df = run_stream(visits[1::2])

    expected = Counter(
        (visit["visited_at"].date(), piste.slope_cat)
        for piste in run_reference_sql(awkward_dir, "complete_pistes")
        for visit in visits
        if visit["visited_at"] and piste.rid is not None and visit["pid"] == piste.rid
    )
    assert_same_rows(result_df, [(*key, count) for key, count in expected.items()])


def test_key_is_salted_once_it_becomes_hot(spark, deliver, tmp_path, monkeypatch):
    catalog_documents = [document(1, *map(slope, range(60)))]
    input_dir = tables.write(tmp_path / "data", catalog_documents=catalog_documents)
    uniform_batch = [tables.session(f"skier {i}", i) for i in range(60)]
    skewed_batch = [tables.session(f"skier {i}", 7) for i in range(60)]
    detected, original_hot_keys = [], runner.hot_keys
    monkeypatch.setattr(
        runner,
        "hot_keys",
        lambda *args: detected.append(original_hot_keys(*args)) or detected[-1],
    )

    with settings(spark, {BROADCAST_THRESHOLD_KEY: "0"}):
        source_dir = deliver("ski_sessions", [], uniform_batch, skewed_batch)
        profiles_df = skiing.stream_taste_profiles(
            spark, source_dir, input_dir, pace=ONE_FILE_PER_BATCH
        )

    assert detected == [[], [], [(7, spark.sparkContext.defaultParallelism)]]
    assert rows(profiles_df.groupBy("visits").count()) == [(2, 60)]
