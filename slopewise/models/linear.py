"""Least squares regression and PCA, both computed from the covariance matrix."""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slopewise.functions.vectors import vector_of
from slopewise.models.registry import Model
from slopewise.operators.batches import sum_batches, to_matrix
from slopewise.operators.features import FEATURE_WIDTH

# Up to this width, each covariance entry is computed by its own SQL aggregate.
_MAX_AGGREGATED_WIDTH = 8


class _Moments(NamedTuple):
    rows: int
    mean: np.ndarray
    covariance: np.ndarray


def fit_least_squares(
    rows: DataFrame, features: Sequence[str], label: str
) -> Model | None:
    """Fit ordinary least squares with an intercept, or return ``None`` for empty input.

    Collinear features get the minimum-norm solution. The metrics are ``training_rows`` and ``r2``.
    """
    return fit_least_squares_from_vector(
        rows, vector_of([*features, label]), len(features) + 1
    )


def fit_least_squares_from_vector(
    rows: DataFrame, vector: str, width: int
) -> Model | None:
    """Like :func:`fit_least_squares`, for a ``vector`` of the features followed by the label."""
    count, mean, covariance = _compute_moments(rows, vector, width)
    if not count:
        return None
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    label_variance = covariance[-1, -1]
    scale = np.sqrt(np.where(np.diag(cov_xx) > 0, np.diag(cov_xx), 1.0))
    correlation = cov_xx / np.outer(scale, scale)
    weights = np.linalg.lstsq(correlation, cov_xy / scale, rcond=1e-12)[0] / scale
    r2 = float(weights @ cov_xy / label_variance) if label_variance else None
    intercept = float(mean[-1] - weights @ mean[:-1])
    metrics = json.dumps({"training_rows": count, "r2": r2})
    return Model(
        "regression", "linear", [weights.tolist()], [intercept], metrics=metrics
    )


def fit_pca(items: DataFrame, components: int = 2, width: int = FEATURE_WIDTH) -> Model:
    """Compute the principal components of the mean-centred ``features``.

    Each component's largest-magnitude loading is made positive, so refits do not flip projections.
    """
    if not 0 < components <= width:
        raise ValueError(f"{width} features cannot give {components} components")
    count, mean, covariance = _compute_moments(items, "features", width)
    variances, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1][:components]
    axes = (
        axes
        * np.sign(axes[np.arange(components), np.abs(axes).argmax(axis=1)])[:, None]
    )
    return Model(
        "decomposition",
        "pca",
        axes.tolist(),
        (-axes @ mean).tolist(),
        json.dumps({"n_components": components}),
        json.dumps(
            {"training_rows": count, "variances": variances[::-1][:components].tolist()}
        ),
    )


def _compute_moments(rows: DataFrame, vector: str, width: int) -> _Moments:
    if width > _MAX_AGGREGATED_WIDTH:
        return _compute_wide_moments(
            rows.selectExpr(f"cast({vector} AS array<double>) AS vector"), width
        )
    values = [f"{vector}[{position}]" for position in range(width)]
    upper = np.triu_indices(len(values))
    count, mean, upper_covariances = rows.selectExpr(
        "count(*)",
        vector_of(f"coalesce(avg({value}), 0)" for value in values),
        vector_of(
            f"coalesce(covar_pop({values[i]}, {values[j]}), 0)"
            for i, j in zip(*upper, strict=True)
        ),
    ).collect()[0]
    covariance = np.zeros((len(values), len(values)))
    covariance[upper] = covariance.T[upper] = upper_covariances
    return _Moments(count, np.array(mean), covariance)


def _compute_wide_moments(vectors: DataFrame, width: int) -> _Moments:
    """Compute moments from batch Gram matrices, shifting by one row for numerical stability."""
    origin = np.array(next(iter(vectors.first() or []), np.zeros(width)))

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(len(batch)), to_matrix(batch["vector"]) - origin]
        )
        return augmented.T @ augmented

    sums = sum_batches(vectors, compute_gram_matrix, (width + 1, width + 1))
    moments = sums / max(sums[0, 0], 1)
    shift = moments[0, 1:]
    return _Moments(
        int(sums[0, 0]), origin + shift, moments[1:, 1:] - np.outer(shift, shift)
    )
