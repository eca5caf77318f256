"""Streaming jobs for sessions, piste visits and recommendation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.vectors import round_elements, vector_of
from slopewise.operators.features import FEATURE_WIDTH, IS_COMPLETE_PISTE
from slopewise.operators.history import PROFILE_DECIMALS, count_segments
from slopewise.operators.serving import TasteServer, serving_profiles, serving_slopes
from slopewise.plans.common import load_clustered_slopes, load_history
from slopewise.session import cached, run_concurrently
from slopewise.sources import sessions
from slopewise.sources.inputs import read_input
from slopewise.sources.outputs import OutputStore
from slopewise.streaming.runner import (
    DEFAULT_TRIGGER,
    LookupTable,
    Pace,
    maintain_running_totals,
    read_input_stream,
    run,
)


def stream_session_activity(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append the typed segments of incoming sessions to the activity table, exactly once."""
    outputs = OutputStore(spark, out_dir)
    activity = outputs.table("activity")
    quarantine = outputs.table("sessions_quarantine")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(sessions.parse_sessions(batch_df)) as parsed_df:
            activity.append(sessions.explode_segments(parsed_df), tag)
            quarantine.append(sessions.find_malformed_sessions(parsed_df), tag)

    run(
        read_input_stream(spark, inbox, "ski_sessions", pace),
        outputs,
        "activity",
        pace,
        process_batch,
    )
    return activity.read().drop("unconverted")


def stream_taste_profiles(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Update each persona's taste profile and most visited cluster as sessions arrive.

    The state is one row of sums per persona and never expires, so late sessions are always counted.
    The slopes and their clusters are snapshotted when the stream first starts.
    """
    outputs = OutputStore(spark, out_dir)
    snapshot = outputs.table("profile_slopes")
    if not snapshot.exists():
        snapshot.replace(
            load_clustered_slopes(spark, data_dir).select("pid", "features", "cluster")
        )
    slopes = LookupTable(snapshot.read(), "pid")
    cluster_ids = range(
        snapshot.read().selectExpr("coalesce(max(cluster), 0) + 1").collect()[0][0]
    )
    weighted_features = {
        f"total_{dim}": f"features[{dim}] * visits" for dim in range(FEATURE_WIDTH)
    }
    cluster_visits = {
        f"visits_{cluster_id}": f"if(cluster = {cluster_id}, visits, 0)"
        for cluster_id in cluster_ids
    }

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        visits = slopes.join(
            count_segments(batch_df).filter("persona_guid IS NOT NULL")
        )
        sums = (
            F.expr(f"sum({expr}) AS {name}")
            for name, expr in (weighted_features | cluster_visits).items()
        )
        return visits.groupBy("persona_guid").agg(
            F.expr("sum(visits) AS visits"), *sums
        )

    mean_vector = vector_of(f"{total_col} / visits" for total_col in weighted_features)
    top_cluster = f"array_position({vector_of(cluster_visits)}, array_max({vector_of(cluster_visits)})) - 1"
    derived_exprs = (
        f"{round_elements(mean_vector, PROFILE_DECIMALS)} AS profile",
        f"int({top_cluster}) AS cluster",
    )
    stream = read_input_stream(spark, inbox, "ski_sessions", pace)
    keys = ["persona_guid"]
    profiles = maintain_running_totals(
        stream, outputs, "taste_profiles", keys, pace, aggregate_batch, *derived_exprs
    )
    return profiles.select("persona_guid", "visits", "profile", "cluster")


def stream_visits_by_difficulty(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Update daily visit counts per piste difficulty as visits arrive, including all late data."""
    outputs = OutputStore(spark, out_dir)
    snapshot = outputs.table("piste_difficulties")
    if not snapshot.exists():
        pistes = read_input(spark, data_dir, "pistes").filter(IS_COMPLETE_PISTE)
        snapshot.replace(pistes.groupBy(F.expr("rid AS pid"), "slope_cat").count())
    difficulties = LookupTable(snapshot.read(), "pid")
    keys = ["visit_date", "slope_cat"]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        visit_dates = batch_df.selectExpr(
            "pid", "date(visited_at) AS visit_date"
        ).dropna()
        daily_counts = visit_dates.groupBy("pid", "visit_date").agg(
            F.expr("count(*) AS descents")
        )
        return (
            difficulties.join(daily_counts)
            .groupBy(keys)
            .agg(F.expr("sum(descents * count) AS visits"))
        )

    visits = read_input_stream(spark, inbox, "piste_visits", pace)
    return maintain_running_totals(
        visits, outputs, "daily_visits", keys, pace, aggregate_batch
    )


def stream_recommend_requests(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Serve each incoming recommendation request exactly once, from stored profiles and slopes."""
    outputs = OutputStore(spark, out_dir)
    profiles = outputs.table("serving_profiles")
    slopes = outputs.table("serving_slopes")
    if not (profiles.exists() and slopes.exists()):
        history = load_history(spark, data_dir)
        run_concurrently(
            spark,
            lambda: profiles.replace(serving_profiles(history)),
            lambda: slopes.replace(serving_slopes(history)),
        )
    server = TasteServer(profiles.read(), slopes.read())
    responses = outputs.table("request_answers")

    def process_batch(requests: DataFrame, tag: str) -> None:
        responses.append(server.answer(requests), tag)

    run(
        read_input_stream(spark, inbox, "recommendation_requests", pace),
        outputs,
        "calls",
        pace,
        process_batch,
    )
    return responses.read()
