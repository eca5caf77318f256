"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import pytest

from slopewise.operators.history import History
from slopewise.operators.ranking import first_rows
from slopewise.plans import activity, catalog
from slopewise.plans.common import write_activity
from slopewise.session import checkpoint
from slopewise.sources.inputs import read_input
from slopewise.streaming.runner import BROADCAST_THRESHOLD_KEY, LookupTable
from tests import tables
from tests.support import rows, settings


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_document_name_filter_is_pushed_down(spark, data_dir, plan_of):
    assert "EqualTo(name,pistebasis)" in plan_of(
        catalog.slopes_by_type(spark, data_dir)
    )


def test_session_json_is_parsed_once_with_pruned_schema(spark, data_dir, plan_of):
    plan = plan_of(activity.distinct_visits(spark, data_dir))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "completionPercentage" not in plan


def test_visit_log_scan_is_pruned_to_one_column(spark, data_dir, plan_of):
    plan = plan_of(activity.visits_by_difficulty(spark, data_dir))
    assert "ReadSchema: struct<pid:bigint>" in plan


def test_first_rows_applies_window_group_limit_before_shuffle(spark, plan_of):
    versions_df = spark.range(0, 100, 1, 4).selectExpr("id % 3 AS key", "id")
    assert "row_number(), 1, Partial" in plan_of(
        first_rows(versions_df, ["key"], "id DESC")
    )


def test_hot_slope_key_triggers_skew_join(spark, as_if_large, plan_of):
    counts_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "string(id) AS persona_guid",
        "if(id % 3 = 0, 0, id % 500) AS pid",
        "1L AS visits",
    )
    history = History(
        checkpoint(spark.range(500).toDF("pid").distinct()), checkpoint(counts_df)
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, skew_conf):
        summary_df = history.visits().selectExpr("count(*)", "max(persona_guid)")
        assert summary_df.collect()[0][0] == 60_000
    assert "skew=true" in plan_of(summary_df)


def test_activity_and_quarantine_share_single_parse(spark, awkward_dir, outputs):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    sessions_df = read_input(spark, awkward_dir, "ski_sessions")
    write_activity(
        outputs,
        sessions_df.mapInArrow(count_rows, sessions_df.schema),
        ["persona_guid"],
    )
    assert rows_read.value == sessions_df.count()


def test_large_lookup_table_replicates_only_hot_keys(spark, monkeypatch):
    visits_df = spark.range(900).selectExpr("id", "if(id % 2 = 0, 7, id) AS pid")
    lookup_df = spark.range(900).toDF("pid")
    right_dfs = []
    original_join = type(lookup_df).join
    monkeypatch.setattr(
        type(lookup_df),
        "join",
        lambda left, right, on: right_dfs.append(right)
        or original_join(left, right, on),
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "0"}):
        assert LookupTable(lookup_df, "pid").join(visits_df).count() == 900
    assert rows(right_dfs[0].groupBy("pid").count().filter("count > 1")) == [(7, 2)]
