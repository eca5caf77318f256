"""k-means and mini-batch k-means for several cluster counts at once.

All counts are updated in the same passes, so searching nine values of k scans the data as often
as training one model. Centres are initialised from a bounded sample, so few full passes are needed.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from slopewise.functions.draws import DEFAULT_SEED, uniform
from slopewise.functions.vectors import number
from slopewise.models.clustering import (
    ClusterSums,
    cluster_sums,
    sort_centres,
    squared_distances,
)
from slopewise.models.points import WeightedPoints
from slopewise.session import checkpoint

BATCH_ROWS = 50_000

_BATCHES_PER_SCAN = 4
_SAMPLE_ROWS = 2_048
_RESTARTS = 6

ClusterSumsFn = Callable[[list[np.ndarray]], list[ClusterSums]]


def fit_kmeans(
    points: WeightedPoints,
    counts: Sequence[int],
    seed: int = DEFAULT_SEED,
    tolerance: float = 1e-3,
    max_passes: int = 100,
) -> list[ClusterSums]:
    """Run Lloyd's algorithm for each count until the relative cost decrease is below ``tolerance``.

    Counts must not exceed the number of distinct points. The result has no empty clusters.
    """
    if not counts:
        return []
    vectors, weights = points.sample(_SAMPLE_ROWS, seed)
    sums_fn = _make_sums_fn(vectors, weights)
    initial_sets = [
        _lowest_cost_centres(
            _run_lloyd(
                _init_kmeans_plus_plus(vectors, weights, k, seed),
                sums_fn,
                tolerance,
                50,
            )
        )
        for k in counts
    ]
    return _run_lloyd(
        initial_sets,
        lambda sets: cluster_sums(points.rows, sets),
        tolerance,
        max_passes,
    )


def fit_minibatch_kmeans(
    items: DataFrame,
    key: str,
    points: WeightedPoints,
    counts: Sequence[int],
    seed: int = DEFAULT_SEED,
    batch_rows: int = BATCH_ROWS,
    tolerance: float = 1e-3,
) -> list[np.ndarray]:
    """Fit centres as running means over successive random mini-batches (Sculley, 2010).

    Batches are sampled uniformly from ``items``, the rows that ``points`` was built from.
    Training stops once, for every count, the weighted squared centre shift is within ``tolerance``
    times the cost. Shifts shrink with every step, so convergence is guaranteed.
    """
    if not counts:
        return []
    vectors, weights = points.sample(_SAMPLE_ROWS, seed)
    sums_fn = _make_sums_fn(vectors, weights)
    centre_sets = [
        _lowest_cost_centres(sums_fn(_init_kmeans_plus_plus(vectors, weights, k, seed)))
        for k in counts
    ]
    weight_sums = [np.ones(k) for k in counts]

    # Floor the cost in the convergence check, since it is zero when every point is a centre.
    min_cost = 1e-12 * points.weight
    for batch in _sample_batches(items, key, batch_rows / points.weight, seed):
        converged = True
        for i, sums in enumerate(cluster_sums(batch, centre_sets)):
            weight_sums[i] = weight_sums[i] + sums.weight
            shifts = sums.displacement / weight_sums[i][:, None]
            centre_sets[i] = sums.centres + shifts
            squared_shift = sums.weight @ np.square(shifts).sum(axis=1)
            converged &= squared_shift <= tolerance * max(sums.cost, min_cost)
        if converged:
            return [sort_centres(centres) for centres in centre_sets]


def _sample_batches(
    items: DataFrame, key: str, fraction: float, seed: int
) -> Iterator[DataFrame]:
    """Yield random batches indefinitely, each sampling ``fraction`` of the rows (at most 25%)."""
    fraction_sql = number(min(fraction, 1 / _BATCHES_PER_SCAN))
    for scan in itertools.count():
        step_sql = (
            f"floor({uniform(seed, f'batches {scan}', key)} / {fraction_sql}) AS step"
        )
        sampled = items.selectExpr("features", "1 AS weight", step_sql)
        sampled = checkpoint(sampled.filter(f"step < {_BATCHES_PER_SCAN}"))
        yield from (
            sampled.filter(f"step = {step}") for step in range(_BATCHES_PER_SCAN)
        )


def _make_sums_fn(vectors: np.ndarray, weights: np.ndarray) -> ClusterSumsFn:
    return lambda centre_sets: [
        ClusterSums.of(vectors, weights, c) for c in centre_sets
    ]


def _lowest_cost_centres(fits: Sequence[ClusterSums]) -> np.ndarray:
    return min(fits, key=lambda fit: fit.cost).centres


def _run_lloyd(
    initial_sets: list[np.ndarray],
    sums_fn: ClusterSumsFn,
    tolerance: float,
    max_passes: int,
) -> list[ClusterSums]:
    """Run Lloyd iterations on each set until it converges or an update would empty a cluster."""
    fits = sums_fn([sort_centres(centres) for centres in initial_sets])
    active = list(range(len(fits)))
    for _ in range(max_passes - 1):
        active = [
            i for i in active if fits[i].scatter.sum() < (1 - tolerance) * fits[i].cost
        ]
        if not active:
            break
        updated = sums_fn([sort_centres(fits[i].means) for i in active])
        accepted = {
            i: fit for i, fit in zip(active, updated, strict=True) if fit.weight.all()
        }
        fits = [accepted.get(i, fit) for i, fit in enumerate(fits)]
        active = list(accepted)
    return fits


def _init_kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, count: int, seed: int
) -> list[np.ndarray]:
    """Generate independent greedy k-means++ initialisations (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng([abs(seed), count])
    initial_sets = []
    for _ in range(_RESTARTS):
        centre_indices = [rng.choice(len(vectors), p=weights / weights.sum())]
        min_dists = squared_distances(vectors, vectors[centre_indices])[0]
        while len(centre_indices) < count:
            costs = weights * min_dists
            candidates = rng.choice(len(vectors), 4, p=costs / costs.sum())
            candidate_dists = np.minimum(
                min_dists, squared_distances(vectors, vectors[candidates])
            )
            best_idx = (candidate_dists @ weights).argmin()
            centre_indices.append(candidates[best_idx])
            min_dists = candidate_dists[best_idx]
        initial_sets.append(vectors[centre_indices])
    return initial_sets
