"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through its table counts, so the customer
assignments are marginalised out. Conditioned on the rest of the restaurant, ``c`` customers of a
dish with parent probability ``p`` occupy ``t`` tables with probability proportional to

    S(c, t) * p ** t * product over i < t of (strength + discount * (other tables + i)),

where ``S`` is the generalised Stirling number (Teh, 2006; Buntine and Hutter, 2012). Counts are
drawn by inverse transform sampling, using one caller-supplied uniform variate per dish.

Tabulating ``S`` is quadratic in the number of customers. For large counts, the ratios of successive
probabilities use a saddle-point approximation of its generating function instead. For discounts
from 0.1 to 0.9, the approximate CDF stays within 0.08 of the exact one.
"""

from collections.abc import Callable

import numpy as np

STIRLING_TABLE_SIZE = 128

_GRID_POINTS = 128
_SADDLE_POINTS = 20_000
# Truncate the grid where the log-probability slope times the distance from the mode exceeds this.
_LOG_PROB_CUTOFF = 30


def sample_table_counts(
    uniforms: np.ndarray,
    customers: np.ndarray,
    other_tables: np.ndarray,
    parent_probs: np.ndarray,
    discount: float,
    strength: float,
) -> np.ndarray:
    """Sample a table count for each dish, between 1 and its number of ``customers``."""
    table_counts = np.ones(len(customers), np.int64)
    new_table_weights = strength + discount * other_tables
    log_stirling = _log_stirling(discount)
    sizes = customers.clip(max=STIRLING_TABLE_SIZE + 1).astype(np.uint8)
    dishes_by_size = np.split(
        np.argsort(sizes, kind="stable"), np.cumsum(np.bincount(sizes))
    )
    for size, dishes in enumerate(dishes_by_size[2 : STIRLING_TABLE_SIZE + 1], start=2):
        factors = (
            new_table_weights[dishes] + discount * np.arange(size)[:, None]
        ) * parent_probs[dishes]
        log_weights = (
            np.log(factors).cumsum(axis=0) + log_stirling[size, 1 : size + 1, None]
        )
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        table_counts[dishes] += (cumulative < uniforms[dishes] * cumulative[-1]).sum(
            axis=0
        )

    large = np.flatnonzero(customers > STIRLING_TABLE_SIZE)
    table_counts[large] = _sample_large_counts(
        uniforms[large],
        customers[large],
        new_table_weights[large],
        parent_probs[large],
        discount,
    )
    return table_counts


def _log_stirling(discount: float) -> np.ndarray:
    table = np.full((STIRLING_TABLE_SIZE + 1, STIRLING_TABLE_SIZE + 1), -np.inf)
    table[1, 1] = 0.0
    for n in range(1, STIRLING_TABLE_SIZE):
        counts = np.arange(1, n + 1)
        table[n + 1, counts] = table[n, counts] + np.log(n - discount * counts)
        table[n + 1, 1:] = np.logaddexp(table[n + 1, 1:], table[n, :-1])
    return table


def _sample_large_counts(
    uniforms: np.ndarray,
    customers: np.ndarray,
    new_table_weights: np.ndarray,
    parent_probs: np.ndarray,
    discount: float,
) -> np.ndarray:
    """Invert the CDF on a grid around the mode, assuming uniform density within each cell."""
    # The saddle point 1 - exp(-exponent) depends only on the ratio of tables to customers.
    exponent = np.geomspace(700, 1e-9, _SADDLE_POINTS)
    series = -np.expm1(-discount * exponent) / discount
    log_fraction = np.log(series / -np.expm1(-exponent)) + (discount - 1) * exponent

    def log_ratio(tables: np.ndarray) -> np.ndarray:
        """Approximate ``log(P(tables + 1) / P(tables))``."""
        stirling_ratio = (
            np.interp(np.log(tables / customers), log_fraction, series, right=1e-200)
            / tables
        )
        return np.log(
            stirling_ratio * (new_table_weights + discount * tables) * parent_probs
        )

    def binary_search(
        low: np.ndarray, high: np.ndarray, predicate: Callable
    ) -> np.ndarray:
        while (high - low > 1).any():
            middle = (low + high) // 2
            go_right = predicate(middle) | (middle == low)
            low = np.where(go_right, middle, low)
            high = np.where(go_right, high, middle)
        return low

    ones = np.ones_like(customers)
    mode = binary_search(ones, customers, lambda t: log_ratio(t) > 0)
    first = binary_search(
        ones, mode, lambda t: log_ratio(t) * (mode - t) > _LOG_PROB_CUTOFF
    )
    last = (
        binary_search(
            mode, customers, lambda t: log_ratio(t) * (mode - t) < _LOG_PROB_CUTOFF
        )
        + 1
    )
    stride = np.ceil((last - first + 1) / _GRID_POINTS)
    grid = (first - 1 + stride * np.arange(_GRID_POINTS)[:, None]).clip(min=1)
    log_weights = (stride * log_ratio(grid)).cumsum(axis=0)
    weights = np.exp(log_weights - log_weights.max(axis=0))
    cumulative = weights.cumsum(axis=0)
    dishes = np.arange(len(uniforms))
    cell = (cumulative < uniforms * cumulative[-1]).sum(axis=0)
    overshoot = (cumulative[cell, dishes] - uniforms * cumulative[-1]) / weights[
        cell, dishes
    ]
    return (first + stride * (cell + 1 - overshoot)).clip(1, customers)
