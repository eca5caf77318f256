"""Train named models on arbitrary DataFrames and run batch inference by model name."""

import json
from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.models.linear import fit_pca, fit_least_squares_from_vector
from slopewise.models.registry import Model, ModelRegistry
from slopewise.models.relations import Features
from slopewise.models.scoring import linear_outputs, with_cluster
from slopewise.models.trainer import ClusterTrainer
from slopewise.session import checkpoint


def _train_regression(rows: DataFrame, width: int, algorithm: str) -> Model:
    empty_model = Model("regression", algorithm, [], metrics='{"training_rows": 0}')
    return fit_least_squares_from_vector(rows, "features", width) or empty_model


def _train_decomposition(
    rows: DataFrame, width: int, algorithm: str, n_components: int = 2
) -> Model:
    if rows.isEmpty():
        return Model("decomposition", algorithm, [], metrics='{"training_rows": 0}')
    return fit_pca(rows, n_components, width)


def _train_clustering(
    rows: DataFrame,
    width: int,
    algorithm: str,
    n_clusters: int | Sequence[int] | None = None,
    **settings,
) -> Model:
    cluster_counts = [n_clusters] if isinstance(n_clusters, int) else n_clusters
    if cluster_counts is not None and min(cluster_counts, default=0) < 1:
        raise ValueError("n_clusters must be a positive count or a list of such")
    keyed_df = checkpoint(rows.selectExpr("features", "xxhash64(features) AS key"))
    return ClusterTrainer(
        keyed_df, "key", counts=cluster_counts, width=width, **settings
    ).train(algorithm)


# Maps each task to its training function and supported algorithms (the first is the default).
_TASKS: dict[str, tuple[Callable[..., Model], Sequence[str]]] = {
    "regression": (_train_regression, ["linear"]),
    "decomposition": (_train_decomposition, ["pca"]),
    "clustering": (
        _train_clustering,
        ["kmeans", "mini_batch_kmeans", "birch", "affinity_propagation"],
    ),
}


def training_rows(model: Model) -> int:
    """Return the training row count of a model produced by :meth:`Projects.train`."""
    return json.loads(model.metrics)[
        "points" if model.task == "clustering" else "training_rows"
    ]


class Projects:
    """Train and apply named models in a registry folder. Each model records its input columns."""

    def __init__(self, spark: SparkSession, registry_dir: str):
        self.registry = ModelRegistry(spark, registry_dir)

    def train(
        self,
        name: str,
        task: str,
        relation: DataFrame,
        label: str | None = None,
        algorithm: str | None = None,
        width: int | None = None,
        deploy: bool = True,
        **parameters,
    ) -> Model:
        """Train a model, save it as a new version and, by default, deploy it.

        All columns except ``label`` are features and must be numeric or numeric arrays. Rows are
        dropped if a value is null or non-finite, or an array's length differs from ``width``
        (default: the column's most common length). A model trained on no rows predicts null and
        never replaces a deployed model.

        ``regression`` requires a ``label``. ``decomposition`` accepts ``n_components``.
        ``clustering`` accepts ``n_clusters`` (a count or a list of candidate counts), ``seed``,
        ``batch_rows``, ``threshold`` and ``preference``.
        """
        if task not in _TASKS:
            raise ValueError(
                f"the task must be one of {', '.join(_TASKS)}, not {task!r}"
            )
        fit, algorithms = _TASKS[task]
        if algorithm not in (None, *algorithms):
            raise ValueError(
                f"a {task} is one of {', '.join(algorithms)}, not {algorithm!r}"
            )
        if (task == "regression") != (label is not None):
            raise ValueError(
                "a regression needs a label column, and no other task takes one"
            )
        feature_columns = [column for column in relation.columns if column != label]
        features = Features.of(relation, feature_columns, width)
        training_features = Features(
            features.columns | ({label: None} if label else {})
        )
        if label:
            Features({label: None}).require(relation)

        training_df = relation.selectExpr(
            f"{training_features.vector} AS features"
        ).filter("features IS NOT NULL")
        model = fit(
            training_df,
            training_features.width,
            algorithm or algorithms[0],
            **parameters,
        )
        training_config = {
            "features": features.columns,
            "label": label,
            "parameters": parameters,
        }
        hyperparams = json.dumps(
            json.loads(model.hyperparams) | training_config, default=list
        )
        saved_model = self.registry.save(name, replace(model, hyperparams=hyperparams))
        if deploy and not (
            saved_model.is_empty and self.registry.deployed_version(name)
        ):
            self.registry.deploy(name, saved_model.model_id)
        return saved_model

    def predict(
        self, name: str, relation: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Score ``relation`` with the deployed model or a specific ``version``.

        Clustering adds ``cluster`` and ``distance``; other tasks add a ``prediction`` array.
        Output columns overwrite existing columns of the same name and are null for rows with
        invalid features. Raises ``ValueError`` if the input is incompatible with the model.
        """
        model = self.registry.load(name, version)
        features = _get_model_features(model)
        if not model.is_empty:
            features.require(relation)
        vector_expr = (
            "cast(NULL AS array<double>)" if model.is_empty else features.vector
        )
        features_df = relation.selectExpr(
            "struct(*) AS row", f"{vector_expr} AS features"
        )
        if model.task == "clustering":
            valid_df = features_df.filter("features IS NOT NULL")
            clustered_df = with_cluster(
                valid_df, model, distance="distance", width=features.width
            )
            scored_df = clustered_df.unionByName(
                features_df.filter("features IS NULL"), allowMissingColumns=True
            )
        elif model.is_empty:
            scored_df = features_df.selectExpr("*", "features AS prediction")
        else:
            coefficients = np.array(model.vectors), np.array(model.offsets)
            scored_df = features_df.withColumn(
                "prediction", linear_outputs(features_df.sparkSession, *coefficients)
            )
        output_columns = scored_df.columns[2:]
        passthrough_columns = [
            column for column in relation.columns if column not in output_columns
        ]
        return scored_df.select(
            *(F.col("row")[column].alias(column) for column in passthrough_columns),
            *output_columns,
        )


def _get_model_features(model: Model) -> Features:
    """Return a model's input columns. Models from slope or piste jobs use a ``features`` array."""
    feature_columns = json.loads(model.hyperparams).get("features")
    if feature_columns:
        return Features(feature_columns)
    vectors = (
        model.vectors
        or model.centre_table
        and model.centre_table.select("centre").first()
    )
    return Features({"features": len(vectors[0]) if vectors else 1})
