"""Train and publish the piste catalogue's clustering and habit regression models."""

import json

from pyspark.sql import DataFrame

from slopewise.models.kmeans import fit_kmeans
from slopewise.models.linear import fit_least_squares
from slopewise.models.points import WeightedPoints
from slopewise.models.registry import PISTE_CLUSTER, PISTE_HABIT, Model, ModelRegistry
from slopewise.operators.features import FEATURE_WIDTH
from slopewise.operators.pooled import HABIT_FEATURES

PISTE_CLUSTER_COUNT = 10


def publish_piste_clusters(
    pistes: DataFrame,
    registry: ModelRegistry,
    n_clusters: int,
    seed: int,
    name: str = PISTE_CLUSTER,
    width: int = FEATURE_WIDTH,
) -> Model:
    """Train, deploy and reload k-means, capping ``n_clusters`` at the distinct vector count."""
    points = WeightedPoints(pistes, width=width)
    count = min(n_clusters, points.distinct)
    centres = fit_kmeans(points, [count], seed)[0].centres.tolist() if count else []
    params = json.dumps({"n_clusters": count, "seed": seed})
    return registry.publish(name, Model("clustering", "kmeans", centres, (), params))


def publish_habit_model(
    training_set: DataFrame, registry: ModelRegistry
) -> Model | None:
    """Fit, deploy and reload the ``skied`` regression model, or return ``None`` for empty input."""
    model = fit_least_squares(training_set, HABIT_FEATURES, "skied")
    return model and registry.publish(PISTE_HABIT, model)
