"""Tests for the SQL recommenders when there are too many slopes to index on every worker."""

from slopewise import sql_api
from slopewise.operators.neighbors import exact
from slopewise.plans.sql_calls import sql_recommender_calls
from tests.support import assert_same_rows, run_reference_sql


def test_bulk_calls_use_block_search_and_single_calls_skip_cell_tree(
    spark, tiny_dir, monkeypatch, capsys
):
    monkeypatch.setattr(exact, "_MOST_BROADCAST_ITEMS", 10)
    monkeypatch.delattr(sql_api, "CellTree")

    recommendations_df = sql_recommender_calls(spark, tiny_dir)

    recommendations_df.explain()
    assert "FlatMapCoGroupsInArrow" in capsys.readouterr().out
    expected = run_reference_sql(tiny_dir, "sql_recommender_calls")
    assert_same_rows(recommendations_df, expected)
    guid = expected[0].persona_guid
    single_persona_df = spark.sql(
        f"SELECT rank, pid, distance FROM recommend_mean('{guid}')"
    )
    assert_same_rows(
        single_persona_df,
        [row[3:] for row in expected if row[:3] == (guid, True, False)],
    )
