"""Jobs that recommend randomly sampled slopes based on each persona's cluster affinity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slopewise.functions.draws import DEFAULT_SEED
from slopewise.functions.vectors import matrix_literal
from slopewise.models.registry import SLOPE_CLUSTER, Model, ModelRegistry
from slopewise.models.scoring import with_cluster
from slopewise.models.trainer import ClusterTrainer
from slopewise.operators.features import SLOPE_ATTRIBUTES
from slopewise.operators.history import History
from slopewise.operators.ranking import number_rows
from slopewise.operators.recommenders import (
    DEFAULT_COUNT,
    RecommendationOptions,
    recommend_by_dominant_cluster,
    recommend_by_sampled_cluster,
)
from slopewise.operators.sampling import explain_cluster_sampling
from slopewise.plans.catalog import slope_features
from slopewise.plans.common import load_clustered_history, load_counts
from slopewise.session import checkpoint, run_concurrently
from slopewise.sources.outputs import OutputStore


def cluster_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each persona's visits per cluster and convert the counts to sampling weights."""
    return load_clustered_history(spark, data_dir, named=False).cluster_affinity()


def dominant_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each persona's most visited cluster, breaking ties by lowest cluster id."""
    return load_clustered_history(spark, data_dir, named=False).dominant_clusters()


def weighted_cluster_draw(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the intermediate steps of weighted cluster sampling for each persona."""
    return explain_cluster_sampling(cluster_affinity(spark, data_dir), seed)


def recommend_dominant_cluster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    not_skied_only: bool = True,
    usual_region: bool = True,
    num_recommendations: int = DEFAULT_COUNT,
    seed: int = DEFAULT_SEED,
    personas: Sequence[str] | None = None,
) -> DataFrame:
    """Recommend random slopes from each persona's most visited cluster."""
    history = load_clustered_history(spark, data_dir, named=False).of(personas)
    options = RecommendationOptions(not_skied_only, usual_region, num_recommendations)
    recommendations = recommend_by_dominant_cluster(history, options, seed)
    return (
        OutputStore(spark, out_dir)
        .table("dominant_cluster_recommendations")
        .replace(recommendations)
    )


def recommend_weighted_cluster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    not_skied_only: bool = False,
    usual_region: bool = True,
    num_recommendations: int = DEFAULT_COUNT,
    seed: int = DEFAULT_SEED,
    personas: Sequence[str] | None = None,
    proportional: bool = False,
) -> DataFrame:
    """Sample one cluster per persona, weighted by visit frequency, and recommend slopes from it."""
    history = load_clustered_history(spark, data_dir, named=False).of(personas)
    options = RecommendationOptions(not_skied_only, usual_region, num_recommendations)
    recommendations = recommend_by_sampled_cluster(history, options, seed, proportional)
    return (
        OutputStore(spark, out_dir)
        .table("weighted_cluster_recommendations")
        .replace(recommendations)
    )


def train_and_recommend_by_cluster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_recommendations: int = DEFAULT_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and deploy a clustering model, then recommend unskied slopes from a sampled cluster.

    A restarted job reuses the model saved for the same slopes instead of retraining.
    """
    outputs = OutputStore(spark, out_dir)
    registry = ModelRegistry(spark, outputs.path)

    def train_and_assign_clusters() -> tuple[Model, DataFrame]:
        slopes = slope_features(spark, data_dir, outputs.path)
        saved_model = ClusterTrainer(slopes, "pid", seed).saved(
            "kmeans", registry, SLOPE_CLUSTER
        )
        model = registry.publish(SLOPE_CLUSTER, saved_model)
        return model, checkpoint(with_cluster(slopes, model))

    (deployed_model, clustered_slopes), counts = run_concurrently(
        spark, train_and_assign_clusters, lambda: load_counts(spark, data_dir)
    )
    recommendations = recommend_by_sampled_cluster(
        History(clustered_slopes, counts),
        RecommendationOptions(count=num_recommendations),
        seed,
    )
    return outputs.table("trained_cluster_recommendations").replace(
        recommendations.selectExpr(
            "* EXCEPT (region_id)",
            f"{matrix_literal(deployed_model.vectors)} AS centres",
        )
    )


def suggested_vs_skied(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    personas: Sequence[str] | None = None,
) -> DataFrame:
    """Union each persona's cluster recommendations with its skied slopes for comparison."""
    history = load_clustered_history(spark, data_dir).of(personas)
    recommendations = recommend_by_dominant_cluster(
        history, RecommendationOptions(not_skied_only=False, usual_region=True), seed
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY persona_guid ORDER BY pid) AS row_no"
    )
    suggested = recommendations.selectExpr(
        "persona_guid", "'suggested' AS kind", row_number_expr, "pid"
    )
    visited = history.visits().select("persona_guid", "pid")
    skied = number_rows(visited, ["persona_guid"], ["pid"], "row_no").selectExpr(
        "persona_guid", "'skied' AS kind", "int(row_no) AS row_no", "pid"
    )
    enriched = suggested.union(skied).join(history.slopes, "pid")
    return enriched.selectExpr(*suggested.columns, "cluster", *SLOPE_ATTRIBUTES)
