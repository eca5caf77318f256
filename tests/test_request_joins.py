"""Tests for request joins when Spark severely underestimates the catalogue size."""

import pytest

from slopewise.operators import serving
from slopewise.plans import by_taste
from slopewise.session import create_small_df
from slopewise.sources.inputs import SCHEMAS
from tests.support import get_broadcast_columns, rows


@pytest.fixture
def many_slopes(spark, outputs):
    features_expr = "array(double(id), 0D, 0D, 0D, 0D, 0D) AS features"
    slopes_df = spark.range(140_000).selectExpr(
        "id AS pid", "string(NULL) AS region_id", features_expr
    )
    requests = [
        (1, "skier", None, None, 2, None),
        (2, "walker", None, None, None, None),
    ]
    for name, df in {
        "slope_features": slopes_df,
        "activity": create_small_df(
            spark, [("skier", 7)], "persona_guid string, id bigint"
        ),
        "recommendation_requests": create_small_df(
            spark, requests, SCHEMAS["recommendation_requests"]
        ),
    }.items():
        outputs.table(name).replace(df)
    return outputs.path


@pytest.fixture
def sent(monkeypatch):
    """Capture the columns that are broadcast while the profiles are built."""
    columns = set()
    original_checkpoint = serving.checkpoint
    monkeypatch.setattr(
        serving,
        "checkpoint",
        lambda df: columns.update(get_broadcast_columns(df)) or original_checkpoint(df),
    )
    return columns


def test_recommend_requests_does_not_broadcast_large_catalogue(
    spark, many_slopes, sent
):
    recommendations_df = by_taste.recommend_requests(spark, many_slopes)

    assert rows(recommendations_df) == [
        (1, 1, "skier", 6, 1.0),
        (1, 2, "skier", 8, 1.0),
    ]
    assert not sent & {"features", "region_id"}


def test_unanswered_requests_does_not_broadcast_large_catalogue(
    spark, many_slopes, sent
):
    unanswered_df = by_taste.unanswered_requests(spark, many_slopes)

    assert rows(unanswered_df) == [(2, "walker", "no_visits")]
    assert not sent & {"features", "region_id"}
