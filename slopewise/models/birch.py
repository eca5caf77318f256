"""BIRCH (Zhang, Ramakrishnan and Livny, 1996): summarise points, then cluster the summaries.

Each summary is an additive clustering feature: count, sum and sum of squares. The paper inserts
points into a tree sequentially; this implementation aggregates over a hierarchical grid, which runs
in parallel and is independent of row order. A subcluster is the largest cell whose radius is within
the threshold, regardless of point count. High-dimensional vectors are assigned to cells by a
low-dimensional projection, but summarised in all dimensions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.draws import DEFAULT_SEED
from slopewise.functions.vectors import divide, number, squared_norm, vector_of
from slopewise.models.clustering import ClusterSums
from slopewise.models.kmeans import fit_kmeans
from slopewise.models.points import GRID_DIMENSIONS, WeightedPoints
from slopewise.models.registry import Model
from slopewise.models.scoring import with_cluster
from slopewise.operators.features import FEATURE_WIDTH
from slopewise.operators.summaries import vector_sum
from slopewise.session import checkpoint

# Cell size doubles at each level until it reaches this multiple of the threshold.
_SPAN = 10


@dataclass(frozen=True)
class Birch:
    """Cluster means in ascending order, and items labelled with ``subcluster`` and ``cluster``."""

    centres: np.ndarray
    members: DataFrame


class Subclusters:
    """Groups of ``items`` with a root mean square radius of at most ``threshold``.

    ``members`` holds the items with their ``subcluster`` ID, the minimum ``key`` in the group.
    ``means`` holds each subcluster's ``size`` and mean ``features``.
    """

    def __init__(
        self, items: DataFrame, key: str, threshold: float, width: int, coords: Column
    ):
        self._width = width
        axes = range(min(width, GRID_DIMENSIONS))
        # A cube with this side length stays within the threshold even if all points are at corners.
        side = 2 * threshold / math.sqrt(len(axes))
        max_level = math.ceil(math.log2(_SPAN * threshold / side))
        min_level, hash_key, shift = 0, [], 0.0
        if width > len(axes):
            # Projection loses that guarantee, so add a level with one leaf per distinct vector.
            # Its origin is the data's centre, so shift the grid to avoid a cell boundary there.
            min_level, hash_key, shift = -1, ["xxhash64(features)"], 2**max_level / 3
        cell = [
            f"floor(_outline[{axis}] / {number(side)} + {number(shift)})"
            for axis in axes
        ]
        parent = vector_of(f"shiftright(_leaf[{axis}], level)" for axis in axes)

        binned = items.withColumn("_outline", coords)
        binned = binned.selectExpr(
            "* EXCEPT (_outline)", f"{vector_of(cell + hash_key)} AS _leaf"
        )
        stats = f"{key} AS lowest", "1L AS size", "features AS total"
        squares = f"{squared_norm('features', width)} AS squares"
        leaves = checkpoint(
            self._added(binned.selectExpr("_leaf", *stats, squares), "_leaf")
        )
        paths = leaves.selectExpr(
            "*", f"explode(sequence({min_level}, {max_level})) AS level"
        )
        paths = paths.selectExpr("*", f"if(level < 0, _leaf, {parent}) AS cell")

        cells = self._added(paths, "level", "cell")
        cells = cells.selectExpr(
            "* EXCEPT (total)", f"{divide('total', 'size')} AS features"
        )
        sq_radius = f"squares / size * (1 + 1e-12) - {squared_norm('features', width)}"
        valid_cells = checkpoint(
            cells.filter(
                f"level = {min_level} OR {sq_radius} <= {number(threshold**2)}"
            )
        )
        largest_cells = checkpoint(
            paths.select("_leaf", "level", "cell")
            .join(valid_cells, ["level", "cell"])
            .groupBy("_leaf")
            .agg(
                F.expr("max(level) AS level"), F.expr("max_by(lowest, level) AS lowest")
            )
        )
        selected = valid_cells.join(largest_cells, ["level", "lowest"], "left_semi")
        self.means = checkpoint(
            selected.selectExpr("lowest AS subcluster", "size", "features")
        )
        leaf_to_subcluster = largest_cells.selectExpr("_leaf", "lowest AS subcluster")
        self.members = binned.join(leaf_to_subcluster, "_leaf").drop("_leaf")

    def grouped(self, counts: Sequence[int], seed: int) -> list[ClusterSums]:
        """Fit weighted k-means for each cluster count, capped at the number of subclusters."""
        points = WeightedPoints(self.means, "size", self._width)
        capped_counts = {min(count, points.distinct) for count in counts}
        return fit_kmeans(points, sorted(capped_counts - {0}), seed)

    def _added(self, summaries: DataFrame, *keys: str) -> DataFrame:
        return summaries.groupBy(*keys).agg(
            F.expr("min(lowest) AS lowest"),
            F.expr("sum(size) AS size"),
            vector_sum("total", self._width).alias("total"),
            F.expr("sum(squares) AS squares"),
        )


def fit_birch(
    items: DataFrame,
    key: str,
    n_clusters: int,
    threshold: float,
    seed: int = DEFAULT_SEED,
) -> Birch:
    """Fit BIRCH on slope or piste ``features`` by grouping their subclusters into clusters."""
    subclusters = Subclusters(items, key, threshold, FEATURE_WIDTH, F.col("features"))
    fits = subclusters.grouped([n_clusters], seed)
    members = subclusters.members
    if not fits:
        return Birch(
            np.empty((0, FEATURE_WIDTH)), members.selectExpr("*", "0 AS cluster")
        )
    model = Model("clustering", "birch", fits[0].centres.tolist())
    means = fits[0].means
    order = np.lexsort(means.T[::-1])
    relabel_sql = f"{vector_of(map(str, np.argsort(order)))}[cluster] AS cluster"
    assigned = with_cluster(subclusters.means, model).selectExpr(
        "subcluster", relabel_sql
    )
    return Birch(means[order], members.join(assigned, "subcluster"))
