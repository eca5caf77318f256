"""End-to-end jobs from file ingestion to recommendations, with all tables stored in ``out_dir``.

Every input is optional. Subsequent runs ingest only new files or, given only ``out_dir``,
recompute recommendations from the existing tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.operators import pooled
from slopewise.operators.features import with_piste_features
from slopewise.operators.history import History, with_visit_counts
from slopewise.operators.recommenders import (
    DEFAULT_COUNT,
    RecommendationOptions,
    recommend_by_profile,
)
from slopewise.plans.catalog import slope_features
from slopewise.plans.common import write_activity
from slopewise.session import checkpoint, run_concurrently
from slopewise.sources.feeds import FEEDS
from slopewise.sources.inputs import read_input
from slopewise.sources.loading import load_documents, load_feed, init_feed_table
from slopewise.sources.outputs import OutputStore


def load_and_recommend(
    spark: SparkSession,
    out_dir: str,
    dump_folder: str | None = None,
    catalog_folder: str | None = None,
    data_dir: str | None = None,
    manifest: DataFrame | None = None,
    num_recommendations: int = DEFAULT_COUNT,
) -> DataFrame:
    """Ingest session dumps and catalog files, then recommend unskied slopes to every persona.

    The session table is initialized from ``data_dir``, and ``manifest`` identifies the catalog files
    as in ``catalog_json_load``. Each recommendation includes the persona's total ``visits`` and
    ``loaded_visits``, the number that came from dumps.
    """
    outputs = OutputStore(spark, out_dir)

    def ingest_sessions() -> None:
        if dump_folder or data_dir:
            sessions = _ingest_feed(outputs, "session_dump", dump_folder, data_dir)
            write_activity(outputs, sessions, carried=["persona_guid", "file_name"])

    def ingest_catalog() -> None:
        if catalog_folder:
            load_documents(outputs, catalog_folder, manifest)
            slope_features(spark, outputs.path, outputs.path)

    run_concurrently(spark, ingest_sessions, ingest_catalog)
    counts = (
        outputs.read("activity")
        .groupBy("persona_guid", F.expr("id AS pid"))
        .agg(F.expr("count(*) AS visits"), F.expr("count(file_name) AS loaded_visits"))
    )
    history = History(outputs.read("slope_features"), checkpoint(counts))
    sum_exprs = (F.sum(column).alias(column) for column in ("visits", "loaded_visits"))
    visit_totals = history.visits().groupBy("persona_guid").agg(*sum_exprs)
    recommendations = recommend_by_profile(
        history, RecommendationOptions(count=num_recommendations)
    ).join(visit_totals, "persona_guid")
    return outputs.table("delivery_recommendations").replace(recommendations)


def piste_load_and_recommend(
    spark: SparkSession,
    out_dir: str,
    piste_folder: str | None = None,
    visit_folder: str | None = None,
    data_dir: str | None = None,
    num_recommendations: int = DEFAULT_COUNT,
) -> DataFrame:
    """Append piste and visit files to the stored tables and rank by distance to the pooled profile.

    Both tables are initialized from ``data_dir``, and new pistes continue its id sequence. Features
    are fully recomputed because a new piste can change the maxima. Returns all pistes, with
    ``visits`` and ``distance`` for complete ones and a ``rank`` for the nearest unskied ones.
    """
    outputs = OutputStore(spark, out_dir)

    def ingest_pistes() -> None:
        if piste_folder or data_dir:
            pistes = _ingest_feed(outputs, "piste_csv", piste_folder, data_dir)
            outputs.table("piste_features").replace(with_piste_features(pistes))

    _, visits = run_concurrently(
        spark,
        ingest_pistes,
        lambda: _ingest_feed(outputs, "visit_csv", visit_folder, data_dir),
    )
    catalog = outputs.read("piste_features")
    vectors = catalog.filter("complete").select("id", "rid", "features")
    pistes_with_visits = checkpoint(with_visit_counts(vectors, visits))
    scored_pistes = pooled.with_distance(
        pistes_with_visits, pooled.pooled_profile(pistes_with_visits)
    )
    ranks = pooled.recommend_by_distance(
        scored_pistes, True, num_recommendations
    ).select("id", "rank")
    return (
        catalog.select("id", "file_name", "complete", "features")
        .join(scored_pistes.select("id", "visits", "distance"), "id", "left")
        .fillna({"visits": 0})
        .join(ranks, "id", "left")
    )


def _ingest_feed(
    outputs: OutputStore, feed_name: str, folder: str | None, data_dir: str | None
) -> DataFrame:
    feed = FEEDS[feed_name]
    if data_dir:
        init_feed_table(outputs, feed, read_input(outputs.spark, data_dir, feed.table))
    return load_feed(outputs, feed, folder) if folder else outputs.read(feed.table)
