"""Piste recommendations for the legacy catalogue, based on visits pooled across all users."""

from pyspark.sql import DataFrame, SparkSession

from slopewise.functions.draws import DEFAULT_SEED
from slopewise.functions.vectors import matrix_literal
from slopewise.models.piste_models import (
    PISTE_CLUSTER_COUNT,
    publish_habit_model,
    publish_piste_clusters,
)
from slopewise.models.registry import PISTE_TEXT_CLUSTER
from slopewise.models.scoring import with_cluster
from slopewise.operators import pooled
from slopewise.operators.features import IS_COMPLETE_PISTE, PISTE_ATTRIBUTES
from slopewise.operators.history import with_visit_counts
from slopewise.operators.recommenders import DEFAULT_COUNT
from slopewise.plans.common import embed_pistes, load_pistes, output_registry
from slopewise.retrieval.embedding import DEFAULT_EMBEDDER, Embedder
from slopewise.session import checkpoint
from slopewise.sources.inputs import read_input
from slopewise.sources.outputs import OutputStore


def recommend_pooled_mean(
    spark: SparkSession,
    data_dir: str,
    not_skied_only: bool = True,
    num_recommendations: int = DEFAULT_COUNT,
) -> DataFrame:
    """Recommend the unskied pistes nearest to the mean feature vector of all visits."""
    pistes = load_pistes(spark, data_dir, *PISTE_ATTRIBUTES)
    distances = pooled.with_distance(pistes, pooled.pooled_profile(pistes))
    nearest = pooled.recommend_by_distance(
        distances, not_skied_only, num_recommendations
    )
    return nearest.selectExpr("rank", "id", "distance", *PISTE_ATTRIBUTES)


def recommend_pooled_cluster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    not_skied_only: bool = True,
    num_recommendations: int = DEFAULT_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the pistes and recommend random unskied ones from the most visited cluster."""
    pistes = load_pistes(spark, data_dir, "name")
    registry = output_registry(spark, out_dir)
    model = publish_piste_clusters(pistes, registry, PISTE_CLUSTER_COUNT, seed)
    clustered = with_cluster(pistes, model)
    return pooled.recommend_by_cluster(
        clustered, not_skied_only, num_recommendations, seed
    ).selectExpr(
        "pick",
        "id",
        "name",
        "cluster",
        "cluster_visits",
        "total_visits",
        f"{matrix_literal(model.vectors)} AS centres",
    )


def recommend_pooled_by_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    not_skied_only: bool = True,
    num_recommendations: int = DEFAULT_COUNT,
    seed: int = DEFAULT_SEED,
    text: str = "raw",
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Recommend pistes using embeddings of their ``raw``, ``nested`` or ``numeric`` description.

    Returns every complete piste with its ``cluster`` and its ``distance`` to the mean embedding of
    all visits. ``mean_rank`` ranks the nearest candidates, and ``drawn`` flags those sampled from
    the most visited cluster. Any embedding dimension is supported.
    """
    output_path = OutputStore(spark, out_dir).path
    embedded = embed_pistes(spark, data_dir, output_path, text, embedder).filter(
        IS_COMPLETE_PISTE
    )
    vectors = embedded.selectExpr("id", "rid", "embedding AS features")
    pistes = checkpoint(
        with_visit_counts(vectors, read_input(spark, data_dir, "piste_visits"))
    )
    dim = next((len(row.features) for row in pistes.take(1)), 1)
    registry = output_registry(spark, output_path)
    model = publish_piste_clusters(
        pistes, registry, PISTE_CLUSTER_COUNT, seed, PISTE_TEXT_CLUSTER, dim
    )
    distances = pooled.with_distance(pistes, pooled.pooled_profile(pistes, dim))
    clustered = checkpoint(with_cluster(distances, model, width=dim).drop("features"))
    nearest = pooled.recommend_by_distance(
        clustered, not_skied_only, num_recommendations
    ).select("id", "rank")
    sampled = pooled.recommend_by_cluster(
        clustered, not_skied_only, num_recommendations, seed
    )
    joined = clustered.join(nearest, "id", "left").join(
        sampled.select("id", "pick"), "id", "left"
    )
    return joined.selectExpr(
        "id",
        "visits",
        "distance",
        "rank AS mean_rank",
        "cluster",
        "pick IS NOT NULL AS drawn",
    )


def recommend_habit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    not_skied_only: bool = True,
    num_recommendations: int = DEFAULT_COUNT,
) -> DataFrame:
    """Fit a model of which pistes get skied and recommend the highest-scoring unskied ones."""
    pistes = load_pistes(spark, data_dir, *PISTE_ATTRIBUTES)
    model = publish_habit_model(
        pooled.build_habit_training_set(pistes), output_registry(spark, out_dir)
    )
    recommendations = pooled.recommend_by_habit(
        pistes, model, not_skied_only, num_recommendations
    )
    return recommendations.selectExpr("rank", "id", "score", *PISTE_ATTRIBUTES)


def balanced_habit_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    per_class: int = pooled.HABIT_SAMPLE_PER_CLASS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the habit model on a class-balanced sample and score every complete piste.

    Balancing prevents the ratio of skied to unskied pistes from biasing all scores.
    """
    pistes = load_pistes(spark, data_dir)
    training_df = pooled.build_balanced_habit_training_set(pistes, per_class, seed)
    model = publish_habit_model(training_df, output_registry(spark, out_dir))
    scored = pooled.with_habit_score(pistes, model)
    return scored.selectExpr("id", "visits > 0 AS skied", "score", "in_band")
