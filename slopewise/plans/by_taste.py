"""Jobs that recommend the slopes nearest to each persona's profile (mean feature vector)."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.draws import DEFAULT_SEED
from slopewise.operators.features import SLOPE_ATTRIBUTES
from slopewise.operators.history import History, count_segments
from slopewise.operators.neighbors.approximate import IVFIndex
from slopewise.operators.neighbors.calibration import Accuracy
from slopewise.operators.recommenders import (
    DEFAULT_COUNT,
    RecommendationOptions,
    recommend_by_profile,
)
from slopewise.operators.refresh import RecommendationStore
from slopewise.operators.serving import TasteServer
from slopewise.plans.common import load_clustered_history, load_history, load_slopes
from slopewise.session import checkpoint, run_concurrently
from slopewise.sources.inputs import read_input
from slopewise.sources.outputs import OutputStore

DEFAULT_CUTOFF = "2026-03-01 00:00:00"


def recommend_mean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    not_skied_only: bool = True,
    usual_region: bool = False,
    num_recommendations: int = DEFAULT_COUNT,
    personas: Sequence[str] | None = None,
) -> DataFrame:
    """Recommend the slopes nearest to each persona's profile, by default those nobody has skied."""
    history = load_history(spark, data_dir).of(personas)
    recommendations = recommend_by_profile(
        history,
        RecommendationOptions(not_skied_only, usual_region, num_recommendations),
    )
    return (
        OutputStore(spark, out_dir)
        .table("taste_recommendations")
        .replace(recommendations)
    )


def recommend_mean_usual_region(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_recommendations: int = DEFAULT_COUNT,
    personas: Sequence[str] | None = None,
) -> DataFrame:
    """Recommend unskied slopes in each persona's usual region, with their attributes and cluster."""
    history = load_clustered_history(spark, data_dir).of(personas)
    recommendations = recommend_by_profile(
        history, RecommendationOptions(usual_region=True, count=num_recommendations)
    )
    enriched = recommendations.join(history.slopes, "pid").selectExpr(
        *recommendations.columns, "cluster", *SLOPE_ATTRIBUTES
    )
    return (
        OutputStore(spark, out_dir).table("regional_recommendations").replace(enriched)
    )


def recommend_mean_own_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_recommendations: int = DEFAULT_COUNT,
    personas: Sequence[str] | None = None,
) -> DataFrame:
    """Recommend the nearest slopes, excluding only those in the persona's own history."""
    history = load_history(spark, data_dir).of(personas)
    recommendations = recommend_by_profile(
        history, RecommendationOptions(count=num_recommendations), own_history=True
    )
    return (
        OutputStore(spark, out_dir)
        .table("own_history_recommendations")
        .replace(recommendations)
    )


def approx_recommend_mean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_recommendations: int = DEFAULT_COUNT,
    recall: float = 0.9,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Recommend unskied slopes by approximate search of a stored IVF index at a target ``recall``."""
    history = load_history(spark, data_dir)
    candidates = history.unvisited().selectExpr("pid AS item", "features AS vector")
    profiles = history.profiles().selectExpr(
        "persona_guid AS query", "profile AS vector"
    )
    index = IVFIndex(OutputStore(spark, out_dir), "unskied_slope_lists")
    candidates, profiles = run_concurrently(
        spark, lambda: checkpoint(candidates), lambda: checkpoint(profiles)
    )
    index.build(candidates, profiles, num_recommendations, Accuracy(recall), seed=seed)
    neighbors = index.search(profiles, num_recommendations)
    return neighbors.toDF("persona_guid", "rank", "pid", "distance")


def recommend_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve a table of requests, each with its own options, and record those with no results."""
    outputs = OutputStore(spark, out_dir)
    requests = read_input(spark, data_dir, "recommendation_requests")
    server = TasteServer.of(load_history(spark, data_dir), requests)
    responses, _ = run_concurrently(
        spark,
        lambda: outputs.table("request_answers").replace(server.answer(requests)),
        lambda: outputs.table("unanswered_requests").replace(
            server.unanswered(requests)
        ),
    )
    return responses


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests that get no recommendations, with the reason for each."""
    requests = read_input(spark, data_dir, "recommendation_requests")
    return TasteServer.of(load_history(spark, data_dir), requests).unanswered(requests)


def recommendation_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Update stored recommendations with new sessions and report the changes since ``cutoff``.

    Rerun with the same ``out_dir`` whenever sessions are appended. The refresh is incremental
    as long as ``cutoff`` was used before or is later than all sessions merged so far.
    """
    baseline_sessions, _ = _split_sessions(spark, data_dir, cutoff)
    store = RecommendationStore(
        OutputStore(spark, out_dir), load_slopes(spark, data_dir)
    )
    return store.refresh(baseline_sessions, read_input(spark, data_dir, "ski_sessions"))


def recommend_mean_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    num_recommendations: int = DEFAULT_COUNT,
) -> DataFrame:
    """Backtest recommendations as of ``cutoff`` against each persona's later first-time visits."""
    train_sessions, test_sessions = _split_sessions(spark, data_dir, cutoff)
    slopes, train_counts, test_counts = run_concurrently(
        spark,
        lambda: load_slopes(spark, data_dir),
        lambda: checkpoint(count_segments(train_sessions)),
        lambda: checkpoint(count_segments(test_sessions)),
    )
    join_keys = ["persona_guid", "pid"]
    test_visits = History(slopes, test_counts).visits()
    ground_truth = checkpoint(
        test_visits.select(*join_keys).join(train_counts, join_keys, "left_anti")
    )
    test_personas = ground_truth.select("persona_guid").distinct()
    train_history = History(
        slopes,
        checkpoint(train_counts.join(test_personas, "persona_guid", "left_semi")),
    )
    num_personas = train_history.visits().select("persona_guid").distinct().count()

    def compute_metrics(usual_region: bool) -> DataFrame:
        recommendations = recommend_by_profile(
            train_history,
            RecommendationOptions(True, usual_region, num_recommendations),
            own_history=True,
        )
        labeled = recommendations.join(
            ground_truth.selectExpr("*", "persona_guid AS hit"), join_keys, "left"
        )
        return labeled.selectExpr(
            f"{usual_region} AS usual_region",
            f"{num_personas}L AS personas",
            "count(*) AS recommendations",
            "count(hit) AS hits",
            "count(DISTINCT hit) AS personas_hit",
            f"try_divide(count(DISTINCT hit), {num_personas}) AS hit_rate",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, lambda: compute_metrics(False), lambda: compute_metrics(True)
        ),
    )


def _split_sessions(
    spark: SparkSession, data_dir: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split sessions into those whose upload time is null or before ``cutoff``, and the rest."""
    sessions = read_input(spark, data_dir, "ski_sessions")
    uploaded_at = F.col("uploaded_at")
    cutoff_ts = F.lit(cutoff).cast("timestamp_ntz")
    before_cutoff = sessions.filter(uploaded_at.isNull() | (uploaded_at < cutoff_ts))
    return before_cutoff, sessions.filter(uploaded_at >= cutoff_ts)
