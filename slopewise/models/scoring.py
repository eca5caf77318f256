"""Score rows on their ``features`` column. Small models are inlined as SQL literals."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.vectors import (
    MAX_UNROLLED_WIDTH,
    affine,
    squared_distance_to,
    vector_of,
)
from slopewise.models.centres import with_nearest_centre
from slopewise.models.clustering import nearest_centres
from slopewise.models.registry import Model
from slopewise.operators.batches import from_matrix, to_matrix
from slopewise.operators.features import FEATURE_WIDTH
from slopewise.session import share

# Regression excludes the last feature, which is an unused placeholder.
REGRESSION_WIDTH = FEATURE_WIDTH - 1

_MAX_INLINED_LITERALS = 256


def get_validated_centres(
    model: Model, width: int = FEATURE_WIDTH
) -> Sequence[Sequence[float]]:
    """Return a clustering model's centres after validating them against the feature ``width``."""
    _validate_model(model, "clustering", width)
    if model.centre_table is not None:
        raise ValueError(f"model {model.model_id} keeps its centres in a table")
    return model.vectors


def with_cluster(
    df: DataFrame,
    model: Model,
    output_column: str = "cluster",
    distance: str | None = None,
    width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Add the nearest centre's cluster id (lowest on ties) and, optionally, a distance column."""
    _validate_model(model, "clustering", width)
    cluster_expr = "coalesce(_measures.cluster, -1)"
    squared_distance_expr = "_measures.squared"
    if model.centre_table is not None:
        df = with_nearest_centre(df, model.centre_table)
    elif len(model.vectors) * width > _MAX_INLINED_LITERALS:
        centres = np.array(model.vectors)
        df = df.withColumn(
            "_measures", _nearest_centre_vectorized(df.sparkSession, centres)
        )
    else:
        df = df.withColumn("_measures", F.expr(_squared_distances(model.vectors)))
        cluster_expr = _argmin_expr("_measures")
        squared_distance_expr = "array_min(_measures)"
    output_exprs = [f"{cluster_expr} AS {output_column}"]
    if distance:
        output_exprs.append(f"round(sqrt({squared_distance_expr}), 6) AS {distance}")
    return df.selectExpr("* EXCEPT (_measures)", *output_exprs)


def _nearest_centre_vectorized(spark: SparkSession, centres: np.ndarray) -> Column:
    get_centres = share(spark, centres)

    @F.arrow_udf("cluster int, squared double")
    def assign_clusters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        centre_matrix = get_centres()
        for vectors in map(to_matrix, batches):
            cluster_ids = nearest_centres(vectors, centre_matrix)
            squared_distances = np.square(vectors - centre_matrix[cluster_ids]).sum(
                axis=1
            )
            yield pa.StructArray.from_arrays(
                [cluster_ids, squared_distances], ["cluster", "squared"]
            )

    return assign_clusters("features")


def projection_exprs(model: Model) -> list[str]:
    """Return SQL expressions that project ``features`` onto a decomposition's two components."""
    _validate_model(model, "decomposition", FEATURE_WIDTH, outputs=2)
    return [
        affine("features", *axis)
        for axis in zip(model.vectors, model.offsets, strict=True)
    ]


def prediction(model: Model | None, features_expr: str = "features") -> str:
    """Return SQL for a regression prediction; null if ``model`` is ``None`` (no training data)."""
    if model is None:
        return "double(NULL)"
    _validate_model(model, "regression", REGRESSION_WIDTH, outputs=1)
    return affine(features_expr, model.vectors[0], model.offsets[0])


def linear_outputs(
    spark: SparkSession, weights: np.ndarray, offsets: np.ndarray
) -> Column:
    """Compute ``weights @ features + offsets`` as an array column, propagating nulls."""
    if weights.shape[1] <= MAX_UNROLLED_WIDTH and weights.size <= _MAX_INLINED_LITERALS:
        outputs = vector_of(
            affine("features", *row) for row in zip(weights, offsets, strict=True)
        )
        return F.expr(f"if(features IS NULL, NULL, {outputs})")
    get_weights = share(spark, weights.T)

    @F.arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matrix = get_weights()
        for vectors in batches:
            valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
            products = to_matrix(vectors.drop_null()).reshape(-1, len(matrix)) @ matrix
            indices = pa.array(valid_mask.cumsum() - 1, mask=~valid_mask)
            yield from_matrix(products + offsets).take(indices)

    return project("features")


def _squared_distances(centres: Sequence[Sequence[float]]) -> str:
    distances_expr = vector_of(
        squared_distance_to("features", centre) for centre in centres
    )
    return f"cast({distances_expr} AS array<double>)"


def _argmin_expr(array_expr: str) -> str:
    """Return a non-nullable argmin, so Spark does not re-evaluate it for a join's null check."""
    return (
        f"coalesce(int(array_position({array_expr}, array_min({array_expr}))), 0) - 1"
    )


def _validate_model(
    model: Model, task: str, width: int, outputs: int | None = None
) -> None:
    name = f"model {model.model_id}"
    if model.task != task:
        raise ValueError(f"{name} is for {model.task}, not {task}")
    centre_row = (
        []
        if model.centre_table is None
        else model.centre_table.select("centre").first()
    )
    if any(len(vector) != width for vector in [*model.vectors, *centre_row]):
        raise ValueError(f"{name} does not fit: its vectors must have {width} numbers")
    if outputs and not len(model.vectors) == len(model.offsets) == outputs:
        raise ValueError(
            f"{name} does not fit: it must have {outputs} vectors and offsets"
        )
