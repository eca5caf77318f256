"""Model training jobs. Each job saves its model to the registry in ``out_dir``."""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.draws import DEFAULT_SEED
from slopewise.functions.vectors import matrix_literal
from slopewise.models.birch import fit_birch
from slopewise.models.centres import centre_rows
from slopewise.models.clustering import Clustering, best
from slopewise.models.kmeans import BATCH_ROWS
from slopewise.models.linear import fit_pca
from slopewise.models.piste_models import (
    PISTE_CLUSTER_COUNT,
    publish_habit_model,
    publish_piste_clusters,
)
from slopewise.models.registry import SLOPE_CLUSTER, SLOPE_REDUCTION, Model
from slopewise.models.scoring import projection_exprs, with_cluster
from slopewise.models.trainer import (
    ALGORITHMS,
    BIRCH_CLUSTERS,
    BIRCH_THRESHOLD,
    ClusterTrainer,
)
from slopewise.operators.features import complete_pistes
from slopewise.operators.pooled import (
    HABIT_FEATURES,
    HABIT_SAMPLE_PER_CLASS,
    build_balanced_habit_training_set,
    build_habit_training_set,
)
from slopewise.plans.common import load_slopes, output_registry, read_visited_pistes
from slopewise.session import create_small_df, run_concurrently
from slopewise.sources.inputs import read_input

_SCORES_SCHEMA = "centres array<array<double>>, cost double, silhouette double"


def piste_kmeans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clusters: int = PISTE_CLUSTER_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means on the complete pistes and assign each piste to a cluster."""
    pistes = complete_pistes(read_input(spark, data_dir, "pistes"))
    model = publish_piste_clusters(
        pistes, output_registry(spark, out_dir), clusters, seed
    )
    clustered = with_cluster(pistes, model, distance="distance")
    return clustered.selectExpr("id", "cluster", _centre_expr(model), "distance")


def slope_kmeans_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train k-means for k = 2 to 10 and save the model with the best silhouette score."""
    return _search(
        ClusterTrainer(load_slopes(spark, data_dir), "pid", seed), "kmeans", out_dir
    )


def slope_minibatch_kmeans_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Train mini-batch k-means for k = 2 to 10 and save the best model by silhouette score."""
    trainer = ClusterTrainer(load_slopes(spark, data_dir), "pid", seed, batch_rows)
    return _search(trainer, "mini_batch_kmeans", out_dir)


def slope_birch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clusters: int = BIRCH_CLUSTERS,
    threshold: float = BIRCH_THRESHOLD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit BIRCH on the slopes: build compact subclusters, then group them into clusters."""
    birch = fit_birch(load_slopes(spark, data_dir), "pid", clusters, threshold, seed)
    params = json.dumps(
        {"n_clusters": len(birch.centres), "threshold": threshold, "seed": seed}
    )
    model = Model("clustering", "birch", birch.centres.tolist(), hyperparams=params)
    output_registry(spark, out_dir).save(SLOPE_CLUSTER, model)
    return birch.members.selectExpr("pid", "subcluster", "cluster", _centre_expr(model))


def slope_affinity_propagation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    preference: float | None = None,
) -> DataFrame:
    """Cluster the slopes with affinity propagation, which infers the number of clusters.

    ``exemplar_pid`` is the lowest id among slopes whose features match the exemplar. ``preference``
    defaults to the negative median squared distance; lower values produce fewer clusters.
    """
    slopes = load_slopes(spark, data_dir)
    trainer = ClusterTrainer(slopes, "pid", seed, preference=preference)
    model = trainer.saved(
        "affinity_propagation", output_registry(spark, out_dir), SLOPE_CLUSTER
    )
    exemplars = (
        centre_rows(spark, model)
        .join(slopes, F.expr("centre = features"))
        .groupBy("cluster", "centre")
        .agg(F.expr("min(pid) AS exemplar_pid"))
        .hint("shuffle_hash")
    )
    members = with_cluster(slopes, model, distance="distance").join(
        exemplars, "cluster"
    )
    return members.select("pid", "cluster", "exemplar_pid", "centre", "distance")


def slope_cluster_train_deploy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    batch_rows: int = BATCH_ROWS,
    preference: float | None = None,
) -> DataFrame:
    """Train four slope clustering algorithms as versions of one project and deploy the best.

    Each version is saved as it finishes, so a restarted job trains only the missing versions.
    """
    registry = output_registry(spark, out_dir)
    trainer = ClusterTrainer(
        load_slopes(spark, data_dir), "pid", seed, batch_rows, preference
    )
    tasks = (
        partial(trainer.saved, algorithm, registry, SLOPE_CLUSTER)
        for algorithm in ALGORITHMS
    )
    models = run_concurrently(spark, *tasks)
    results = [Clustering.from_model(model) for model in models]
    best_model = models[results.index(best(results))]
    registry.publish(SLOPE_CLUSTER, best_model)
    rows = (
        (
            m.algorithm,
            r.points,
            r.count,
            r.centres,
            r.cost,
            r.silhouette,
            m is best_model,
        )
        for m, r in zip(models, results, strict=True)
    )
    schema = f"algorithm string, slopes bigint, clusters int, {_SCORES_SCHEMA}, deployed boolean"
    report = create_small_df(spark, rows, schema)
    for model in (model for model in models if model.centre_table is not None):
        centres = model.centre_table.selectExpr(
            "sort_array(collect_list(centre))"
        ).scalar()
        centres_override = F.when(F.col("algorithm") == model.algorithm, centres)
        report = report.withColumn(
            "centres", centres_override.otherwise(F.col("centres"))
        )
    return report


def slope_pca(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit PCA on the slope features and project every slope onto the first two components."""
    slopes = load_slopes(spark, data_dir)
    x, y = projection_exprs(
        output_registry(spark, out_dir).publish(SLOPE_REDUCTION, fit_pca(slopes))
    )
    return slopes.selectExpr("pid", f"{x} AS x", f"{y} AS y")


def habit_training_sample(
    spark: SparkSession,
    data_dir: str,
    per_class: int = HABIT_SAMPLE_PER_CLASS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a balanced training set of skied and unskied pistes with five features and a label."""
    return build_balanced_habit_training_set(
        read_visited_pistes(spark, data_dir), per_class, seed
    )


def habit_model_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a linear model that predicts whether a piste is skied and return its coefficients."""
    training_df = build_habit_training_set(read_visited_pistes(spark, data_dir))
    model = publish_habit_model(training_df, output_registry(spark, out_dir))
    rows = []
    if model:
        metrics = json.loads(model.metrics)
        coefficients = [*model.offsets, *model.vectors[0]]
        terms = zip(["intercept", *HABIT_FEATURES], coefficients, strict=True)
        rows = [(*term, metrics["training_rows"], metrics["r2"]) for term in terms]
    schema = "term string, coefficient double, training_rows bigint, r2 double"
    return create_small_df(spark, rows, schema)


def _search(trainer: ClusterTrainer, algorithm: str, out_dir: str | None) -> DataFrame:
    spark = trainer.points.rows.sparkSession
    results = trainer.search(algorithm)
    best_result = best(results) if results else None
    if best_result:
        model = best_result.as_model(algorithm, **trainer.settings(algorithm))
        output_registry(spark, out_dir).save(SLOPE_CLUSTER, model)
    rows = (
        (len(r.centres), r.points, r.centres, r.cost, r.silhouette, r is best_result)
        for r in results
    )
    return create_small_df(
        spark, rows, f"k int, slopes bigint, {_SCORES_SCHEMA}, chosen boolean"
    )


def _centre_expr(model: Model) -> str:
    return f"get({matrix_literal(model.vectors)}, cluster) AS centre"
