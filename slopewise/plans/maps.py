"""Scatter plot data for slopes: 2D coordinates, cluster assignments and visit activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.draws import DEFAULT_SEED
from slopewise.models.linear import fit_pca
from slopewise.models.registry import SLOPE_CLUSTER, SLOPE_REDUCTION, ModelRegistry
from slopewise.models.scoring import projection_exprs
from slopewise.models.trainer import ClusterTrainer
from slopewise.operators.history import History
from slopewise.operators.recommenders import (
    RecommendationOptions,
    recommend_by_sampled_cluster,
    recommend_by_profile,
)
from slopewise.plans.common import load_history, load_mapped_slopes, with_clusters
from slopewise.session import run_concurrently
from slopewise.sources.outputs import OutputStore


def cluster_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    persona: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means and PCA, project the slopes, and flag a persona's skied and recommended ones.

    ``persona`` defaults to the persona with the most visits.
    """
    outputs = OutputStore(spark, out_dir)
    registry = ModelRegistry(spark, outputs.path)
    history = load_history(spark, data_dir)
    trainer = ClusterTrainer(history.slopes, "pid", seed)
    cluster_model, pca_model, personas = run_concurrently(
        spark,
        lambda: registry.publish(SLOPE_CLUSTER, trainer.train("kmeans")),
        lambda: registry.publish(SLOPE_REDUCTION, fit_pca(history.slopes)),
        lambda: _most_active_persona(history) if persona is None else [persona],
    )
    persona_history = with_clusters(history, cluster_model).of(personas)
    recommendations = recommend_by_sampled_cluster(
        persona_history,
        RecommendationOptions(not_skied_only=False, usual_region=True),
        seed,
    )
    recommended_pids = recommendations.selectExpr("explode(pids) AS pid")
    slope_counts = _with_counts(
        persona_history.slopes, skied=persona_history.visits(), picked=recommended_pids
    )
    x, y = projection_exprs(pca_model)
    return outputs.table("persona_map").replace(
        slope_counts.selectExpr(
            "pid",
            f"{x} AS x",
            f"{y} AS y",
            "cluster",
            "skied > 0 AS is_skied",
            "picked > 0 AS is_recommended",
        )
    )


def cluster_map_all_personas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the deployed models to each slope and count personas who skied or were offered it."""
    history = load_history(spark, data_dir, lambda: load_mapped_slopes(spark, data_dir))
    slope_counts = _with_counts(
        history.slopes.select("pid", "x", "y", "cluster"),
        skied_by=history.visits(),
        recommended_to=recommend_by_profile(
            history, RecommendationOptions(usual_region=True)
        ),
    )
    return OutputStore(spark, out_dir).table("slope_map").replace(slope_counts)


def _most_active_persona(history: History) -> list[str]:
    """Return the GUID with the most visits (lowest on ties) in a list, empty if no visits exist."""
    totals = (
        history.visits().groupBy("persona_guid").agg(F.expr("sum(visits) AS visits"))
    )
    return [
        row.persona_guid
        for row in totals.orderBy(F.desc("visits"), "persona_guid").take(1)
    ]


def _with_counts(slopes: DataFrame, **named_dfs: DataFrame) -> DataFrame:
    """Add a column for each keyword argument, holding that DataFrame's row count per ``pid``."""
    for name, df in named_dfs.items():
        slopes = slopes.join(
            df.groupBy("pid").agg(F.expr(f"count(*) AS {name}")), "pid", "left"
        )
    return slopes.fillna(0, list(named_dfs))
