"""Training input for the clustering models: distinct feature vectors and their weights."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.draws import uniform
from slopewise.functions.vectors import number, squared_distance_to, squared_norm
from slopewise.models.scoring import linear_outputs
from slopewise.operators.batches import to_matrix
from slopewise.operators.features import FEATURE_WIDTH
from slopewise.operators.summaries import vector_sum
from slopewise.session import checkpoint

GRID_DIMENSIONS = 6


class WeightedPoints:
    """``rows`` of ``features, weight``, checkpointed because training scans them repeatedly.

    Duplicate vectors are aggregated into one weighted row, so they add no training cost.
    """

    def __init__(self, items: DataFrame, weight: str = "1", width: int = FEATURE_WIDTH):
        self.rows = checkpoint(
            items.groupBy("features").agg(F.expr(f"sum({weight}) AS weight"))
        )
        aggregates = (
            F.expr("count(*)"),
            F.expr("sum(weight)"),
            vector_sum("transform(features, x -> x * weight)", width),
            F.expr(f"sum({squared_norm('features', width)} * weight)"),
            F.expr("bit_xor(xxhash64(features, weight))"),
        )
        stats = self.rows.groupBy(F.lit("all")).agg(*aggregates).collect()
        self.distinct, self.weight, total, sum_squares, digest = (
            stats[0][1:] if stats else (0, 0, [0.0] * width, 0.0, None)
        )
        self.width, self._mean = width, np.divide(total, self.weight or 1)
        self._variance = sum_squares / (self.weight or 1) - np.square(self._mean).sum()
        self.fingerprint = f"{self.weight}/{self.distinct}/{digest}"

    def sample(self, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample a coreset of at most ``size`` vectors, weighted to represent all the points.

        Points far from the mean are more likely to be sampled, so small outlying groups are not
        missed (Bachem, Lucic and Krause, 2018). Priority sampling keeps the weights unbiased
        (Duffield, Lund and Thorup, 2007).
        """
        if not self.distinct:
            return np.empty((0, len(self._mean))), np.empty(0)
        variance = number(max(self._variance, 1e-12))
        importance = (
            f"weight * (1 + {squared_distance_to('features', self._mean)} / {variance})"
        )
        # Importance is at least 1, so roughly ``2 * size`` points or more pass this pre-filter.
        min_priority = self.distinct / (2 * size + 100)
        candidates = (
            self.rows.selectExpr("*", f"{importance} AS importance")
            .selectExpr(
                "*", f"importance / {uniform(seed, 'sample', 'features')} AS priority"
            )
            .filter(f"priority >= {number(min_priority)}")
            .orderBy(F.desc("priority"))
            .limit(size + 1)
            .toArrow()
        )
        threshold = (
            candidates["priority"][size].as_py() if candidates.num_rows > size else 0.0
        )
        sampled = candidates.slice(0, size)
        weight_scale = np.maximum(1.0, threshold / sampled["importance"].to_numpy())
        return (
            to_matrix(sampled["features"]),
            sampled["weight"].to_numpy() * weight_scale,
        )


def project_for_grid(spark: SparkSession, sample: np.ndarray) -> Column:
    """Project ``features`` to at most ``GRID_DIMENSIONS`` coordinates for grid binning.

    Low-dimensional vectors are unchanged. Others are projected onto the principal axes of
    ``sample``.
    """
    if sample.shape[1] <= GRID_DIMENSIONS:
        return F.col("features")
    mean = sample.mean(axis=0)
    padded = np.pad(sample - mean, [(0, GRID_DIMENSIONS), (0, 0)])
    axes = np.linalg.svd(padded, full_matrices=False).Vh[:GRID_DIMENSIONS]
    return linear_outputs(spark, axes, -axes @ mean)
