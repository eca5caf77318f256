"""Train any of the four clustering algorithms on a table, reusing saved models where possible."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from slopewise.functions.draws import DEFAULT_SEED
from slopewise.models.affinity import fit_affinity_propagation
from slopewise.models.birch import Subclusters
from slopewise.models.centres import evaluate_table
from slopewise.models.clustering import Clustering, best, evaluate, sort_centres, score
from slopewise.models.kmeans import BATCH_ROWS, fit_kmeans, fit_minibatch_kmeans
from slopewise.models.points import WeightedPoints, project_for_grid
from slopewise.models.registry import Model, ModelRegistry
from slopewise.operators.features import FEATURE_WIDTH

ALGORITHMS = ("affinity_propagation", "birch", "kmeans", "mini_batch_kmeans")

# Default cluster counts to search for both k-means variants, and default BIRCH hyperparameters.
CANDIDATE_CLUSTER_COUNTS = range(2, 11)
BIRCH_CLUSTERS = 6
BIRCH_THRESHOLD = 0.1

_PROJECTION_SAMPLE_ROWS = 1_024


class ClusterTrainer:
    """Train clustering models on the ``features`` of materialised ``items``, identified by ``key``.

    ``counts`` lists the candidate cluster counts for algorithms that accept one; the best is
    selected by silhouette score. Feature vectors may have any ``width``.
    """

    def __init__(
        self,
        items: DataFrame,
        key: str,
        seed: int = DEFAULT_SEED,
        batch_rows: int = BATCH_ROWS,
        preference: float | None = None,
        threshold: float = BIRCH_THRESHOLD,
        counts: Sequence[int] | None = None,
        width: int = FEATURE_WIDTH,
    ):
        self.points = WeightedPoints(items, width=width)
        self._items = items
        self._key = key
        self._seed = seed
        self._counts = counts
        self._own_settings = {
            "affinity_propagation": {"preference": preference},
            "birch": {"threshold": threshold},
            "mini_batch_kmeans": {"batch_rows": batch_rows},
        }

    def settings(self, algorithm: str) -> dict:
        """Return the algorithm's hyperparameters, as saved with its models."""
        return self._own_settings.get(algorithm, {}) | {"seed": self._seed}

    def search(
        self, algorithm: str, counts: Sequence[int] = CANDIDATE_CLUSTER_COUNTS
    ) -> list[Clustering]:
        """Fit and score a k-means variant for each count, up to the number of distinct vectors."""
        points = self.points
        hyperparams = self.settings(algorithm)
        counts = [count for count in counts if 0 < count <= points.distinct]
        if algorithm == "kmeans":
            return score(points.rows, fit_kmeans(points, counts, **hyperparams))
        if algorithm == "mini_batch_kmeans":
            centre_sets = fit_minibatch_kmeans(
                self._items, self._key, points, counts, **hyperparams
            )
            return evaluate(points.rows, centre_sets)
        raise ValueError(f"{algorithm!r} is not a kind of k-means")

    def train(self, algorithm: str) -> Model:
        """Train the algorithm and return its best model, with hyperparameters and metrics."""
        points = self.points
        hyperparams = self.settings(algorithm)
        if not points.distinct:
            return Clustering([], 0, 0, 0.0, None).as_model(algorithm)
        if algorithm == "affinity_propagation":
            exemplars = fit_affinity_propagation(points, **hyperparams)
            candidates = [evaluate_table(points.rows, exemplars, points.width)]
        elif algorithm == "birch":
            candidates = evaluate(points.rows, self._birch_centres(**hyperparams))
        else:
            counts = {
                min(count, points.distinct)
                for count in self._counts or CANDIDATE_CLUSTER_COUNTS
            }
            candidates = self.search(algorithm, sorted(counts))
        return best(candidates).as_model(algorithm, **hyperparams)

    def saved(
        self, algorithm: str, registry: ModelRegistry, project_name: str
    ) -> Model:
        """Return the saved version matching this data and these settings, or train and save one."""
        training_key = f"{algorithm}/{self.settings(algorithm)}/{self._counts}/{self.points.fingerprint}"
        for model in registry.versions(project_name):
            if model.training_key == training_key:
                return model
        return registry.save(
            project_name, replace(self.train(algorithm), training_key=training_key)
        )

    def _birch_centres(self, threshold: float, seed: int) -> list:
        sample, _ = self.points.sample(_PROJECTION_SAMPLE_ROWS, seed)
        coordinates = project_for_grid(self._items.sparkSession, sample)
        subclusters = Subclusters(
            self._items, self._key, threshold, self.points.width, coordinates
        )
        fits = subclusters.grouped(self._counts or [BIRCH_CLUSTERS], seed)
        return [sort_centres(fit.means) for fit in fits]
