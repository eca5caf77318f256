"""Jobs that apply and compare the saved models in ``data_dir``, without training or deploying."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from slopewise.functions.vectors import vector_of
from slopewise.models.centres import evaluate_table
from slopewise.models.clustering import evaluate
from slopewise.models.points import WeightedPoints
from slopewise.models.registry import PISTE_HABIT, SLOPE_CLUSTER, ModelRegistry
from slopewise.models.scoring import get_validated_centres, prediction, with_cluster
from slopewise.operators.features import FEATURE_WIDTH, complete_pistes
from slopewise.operators.pooled import (
    HABIT_FEATURES,
    build_habit_training_set,
    with_habit_score,
)
from slopewise.operators.ranking import top_rows
from slopewise.operators.summaries import count_slopes, measure_statistics
from slopewise.plans.common import (
    load_clustered_slopes,
    load_mapped_slopes,
    load_slopes,
    read_visited_pistes,
)
from slopewise.session import create_small_df, run_concurrently
from slopewise.sources.inputs import read_input


def slope_clusters(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Assign every valid slope to a cluster using the deployed model or a pinned ``version``."""
    slopes, model = run_concurrently(
        spark,
        lambda: load_slopes(spark, data_dir),
        lambda: ModelRegistry(spark, data_dir).load(SLOPE_CLUSTER, version),
    )
    clustered = with_cluster(slopes, model, distance="distance")
    return clustered.selectExpr(
        "pid", f"{model.model_id}L AS model_id", "cluster", "distance"
    )


def slope_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D coordinates for every valid slope using the deployed projection."""
    return load_mapped_slopes(spark, data_dir).select(
        "pid", "model_id", "x", "y", "cluster"
    )


def piste_habit_scores(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Score every complete piste with the habit model and flag scores within the accepted range."""
    pistes, model = run_concurrently(
        spark,
        lambda: complete_pistes(read_input(spark, data_dir, "pistes")),
        lambda: ModelRegistry(spark, data_dir).load(PISTE_HABIT, version),
    )
    scored = with_habit_score(pistes, model)
    return scored.selectExpr("id", f"{model.model_id}L AS model_id", "score", "in_band")


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise height difference and length for each slope cluster."""
    return measure_statistics(load_clustered_slopes(spark, data_dir), "cluster")


def cluster_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cluster's slopes by colour and difficulty."""
    slopes = load_clustered_slopes(spark, data_dir)
    return count_slopes(slopes, "cluster", "slope_type", "difficulty")


def component_extremes(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the slopes that rank highest on each projected axis, including ties."""
    detail_cols = ("name", "slope_type", "length", "height_difference", "duration")
    unpivoted = load_mapped_slopes(spark, data_dir).selectExpr(
        "stack(2, 'x', x, 'y', y) AS (axis, coordinate)", "pid", *detail_cols
    )
    top_slopes = top_rows(unpivoted, ["axis"], "coordinate DESC", top, keep_ties=True)
    return top_slopes.selectExpr("axis", "pid", "rank", "coordinate", *detail_cols)


def model_version_shift(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Cross-tabulate slope clusters under the deployed model and ``version`` (default: latest)."""
    registry = ModelRegistry(spark, data_dir)
    load_pinned = (
        registry.newest if version is None else partial(registry.load, version=version)
    )
    slopes, deployed_model, pinned_model = run_concurrently(
        spark,
        lambda: load_slopes(spark, data_dir),
        lambda: registry.load(SLOPE_CLUSTER),
        lambda: load_pinned(SLOPE_CLUSTER),
    )
    deployed_assignments = with_cluster(slopes, deployed_model, "deployed_cluster")
    paired_assignments = with_cluster(
        deployed_assignments, pinned_model, "pinned_cluster"
    )
    return count_slopes(
        paired_assignments, "deployed_cluster", "pinned_cluster"
    ).selectExpr(
        "* EXCEPT (slopes)",
        f"{deployed_model.model_id}L AS deployed_model_id",
        f"{pinned_model.model_id}L AS pinned_model_id",
        "slopes",
    )


def saved_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved slope clustering models on the current catalogue in two shared passes."""
    registry = ModelRegistry(spark, data_dir)
    slopes, models, deployed_id = run_concurrently(
        spark,
        lambda: load_slopes(spark, data_dir),
        lambda: registry.versions(SLOPE_CLUSTER),
        lambda: registry.deployed_version(SLOPE_CLUSTER),
    )
    points = slopes.selectExpr("features", "1 AS weight")
    table_backed_models = [model for model in models if model.centre_table is not None]
    inline_models = [model for model in models if model.centre_table is None]
    results = evaluate(
        points, [np.array(get_validated_centres(model)) for model in inline_models]
    )
    for model in table_backed_models:
        centres = model.centre_table.selectExpr("centre AS features")
        results.append(
            evaluate_table(WeightedPoints(slopes).rows, centres, FEATURE_WIDTH)
        )
    rows = (
        (m.model_id, m.algorithm, r.count, r.clusters_used, r.cost, r.silhouette)
        + (m.model_id == deployed_id,)
        for m, r in zip(inline_models + table_backed_models, results, strict=True)
    )
    return create_small_df(
        spark,
        rows,
        "model_id bigint, algorithm string, clusters int, clusters_used int, cost double,"
        " silhouette double, deployed boolean",
    )


def habit_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved habit models on the current pistes and visits in a single aggregation."""
    registry = ModelRegistry(spark, data_dir)
    pistes, models, deployed_id = run_concurrently(
        spark,
        lambda: read_visited_pistes(spark, data_dir),
        lambda: registry.versions(PISTE_HABIT),
        lambda: registry.deployed_version(PISTE_HABIT),
    )
    residuals = (
        f"{prediction(model, vector_of(HABIT_FEATURES))} - skied" for model in models
    )
    mse_expr = vector_of(f"avg(pow({residual}, 2))" for residual in residuals)
    metrics = build_habit_training_set(pistes).selectExpr(
        "count(*)", "var_pop(skied)", mse_expr
    )
    count, variance, mse_values = metrics.collect()[0]
    rows = (
        (
            m.model_id,
            count,
            mse,
            1 - mse / variance if variance else None,
            m.model_id == deployed_id,
        )
        for m, mse in zip(models, mse_values, strict=True)
    )
    return create_small_df(
        spark,
        rows,
        "model_id bigint, evaluated_rows bigint, mean_squared_error double, r2 double,"
        " deployed boolean",
    )
