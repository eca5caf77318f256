"""Per-persona slope recommenders. Each processes all personas in one job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.operators.history import History
from slopewise.operators.neighbors.exact import nearest
from slopewise.operators.sampling import SamplingPools, sample_cluster
from slopewise.session import checkpoint, run_concurrently

DEFAULT_COUNT = 3


@dataclass(frozen=True)
class RecommendationOptions:
    """Recommender filters and result count. There is no fallback if too few candidates remain.

    ``not_skied_only`` excludes slopes that anyone has skied, and ``usual_region`` restricts
    candidates to the persona's usual region.
    """

    not_skied_only: bool = True
    usual_region: bool = False
    count: int = DEFAULT_COUNT


def nearest_slopes(
    profiles: DataFrame,
    candidates: DataFrame,
    count: int,
    same_region: bool = False,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Return the candidates nearest to each ``profile`` as ``persona_guid, rank, pid, distance``."""
    pool_cols = ["region_id AS pool"] if same_region else []
    if exclusions is not None:
        exclusions = exclusions.selectExpr("persona_guid AS query", "pid AS item")
    hits = nearest(
        profiles.selectExpr("persona_guid AS query", "profile AS vector", *pool_cols),
        checkpoint(
            candidates.selectExpr("pid AS item", "features AS vector", *pool_cols)
        ),
        count,
        exclusions=exclusions,
    )
    return hits.toDF("persona_guid", "rank", "pid", "distance")


def recommend_by_profile(
    history: History, options: RecommendationOptions, own_history: bool = False
) -> DataFrame:
    """Recommend the slopes nearest to each persona's mean feature vector.

    With ``own_history``, only the persona's own visits make a slope count as skied.
    """
    profiles = history.profiles()
    if options.usual_region:
        profiles = history.with_usual_region(profiles)
    if options.not_skied_only and own_history:
        candidates = history.slopes
        exclusions = history.counts
    else:
        candidates = _filter_candidates(history, options)
        exclusions = None
    return nearest_slopes(
        profiles, candidates, options.count, options.usual_region, exclusions
    )


def recommend_by_dominant_cluster(
    history: History, options: RecommendationOptions, seed: int
) -> DataFrame:
    """Sample slopes from each persona's most visited cluster, one row per ``pick``.

    ``candidates`` is the number of slopes left after filtering. Personas with none are omitted.
    """
    _, samples = _sample_slopes(history, history.dominant_clusters(), options, seed)
    return samples.select(
        "persona_guid", "pick", "pid", "cluster", "region_id", "candidates"
    )


def recommend_by_sampled_cluster(
    history: History,
    options: RecommendationOptions,
    seed: int,
    proportional: bool = False,
) -> DataFrame:
    """Sample a ``cluster`` per persona, then sample its slopes into the ascending array ``pids``.

    If no slopes pass the filters, ``pids`` is empty; the cluster is not resampled.
    """
    clusters = sample_cluster(history.cluster_visits(), seed, proportional)
    assignments, samples = _sample_slopes(history, clusters, options, seed)
    pid_lists = samples.groupBy("persona_guid").agg(
        F.expr("sort_array(collect_list(pid)) AS pids")
    )
    return assignments.join(pid_lists, "persona_guid", "left").selectExpr(
        "persona_guid",
        "visits",
        "region_id",
        "cluster",
        "coalesce(pids, array()) AS pids",
    )


def _filter_candidates(history: History, options: RecommendationOptions) -> DataFrame:
    return history.unvisited() if options.not_skied_only else history.slopes


def _sample_slopes(
    history: History, clusters: DataFrame, options: RecommendationOptions, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return each persona's cluster and usual region, and the slopes sampled for that persona."""
    keys = ["cluster", "region_id"] if options.usual_region else ["cluster"]
    assignments, pools = run_concurrently(
        clusters.sparkSession,
        lambda: checkpoint(history.with_usual_region(clusters)),
        lambda: SamplingPools(_filter_candidates(history, options), "pid", keys),
    )
    return assignments, pools.draw(assignments, "persona_guid", options.count, seed)
