"""Affinity propagation message passing over an edge table.

Points send *responsibilities* to candidate exemplars and receive *availabilities*. Shuffling on
each of the hundreds of iterations would be too slow, so nearby points are partitioned into blocks
by ID and each edge is replicated to the blocks of both endpoints. Each task runs many local
iterations before cross-block messages are exchanged.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.session import repartition_across_cores, checkpoint

# Weight of a message's new value in each iteration (1 - damping).
_UPDATE_RATE = 0.1
_CONVERGENCE_ITERATIONS = 50
# Local iterations between shuffles. Starts small so that blocks do not converge in isolation.
_ITERATION_SCHEDULE = (5, 5, 5, 5, 10, 10, 25, 25, 25, 25, 25, 25)
_SINGLE_BLOCK_SCHEDULE = (500,)
_ROUNDS_PER_CHECKPOINT = 4
# A block has converged when at most this fraction of its points still change exemplar status.
_OSCILLATION_TOLERANCE = 0.005

_EDGE_SCHEMA = "source long, target long, loss double"
_STATE_COLUMNS = ("responsibility", "availability", "streak")


def select_exemplars(
    edges: DataFrame, block_size: int, has_cross_edges: bool
) -> DataFrame:
    """Run affinity propagation and return ``source, exemplar`` for points with zero-based IDs.

    ``edges`` has ``source, target, loss``, where ``loss`` is the cost of assigning a point to a
    candidate or, on a self-loop, of making it an exemplar. Blocks only need to exchange messages
    if ``has_cross_edges`` indicates that an edge connects them.
    """
    schema = ", ".join([_EDGE_SCHEMA, *(f"{name} double" for name in _STATE_COLUMNS)])
    block_sql = f"explode(array_distinct(array(source DIV {block_size:d}, target DIV {block_size:d})))"
    edges = edges.selectExpr("*", *(f"0D AS {name}" for name in _STATE_COLUMNS))

    def run_round(edges: DataFrame, n_iter: int) -> DataFrame:
        blocks = repartition_across_cores(
            edges.selectExpr("*", f"{block_sql} AS block"), "block"
        ).groupBy("block")
        return blocks.applyInArrow(
            lambda rows: _update_block_messages(block_size, n_iter, rows), schema
        )

    schedule = _ITERATION_SCHEDULE if has_cross_edges else _SINGLE_BLOCK_SCHEDULE
    for start in range(0, len(schedule), _ROUNDS_PER_CHECKPOINT):
        rounds = schedule[start : start + _ROUNDS_PER_CHECKPOINT]
        edges = checkpoint(reduce(run_round, rounds, edges))
    return _assign_exemplars(edges)


def _assign_exemplars(edges: DataFrame) -> DataFrame:
    """Assign each point to the nearest converged exemplar, if it or its top candidate is one.

    Among near-duplicate points, messages can oscillate between selecting none and all of them as
    exemplars. These points fall back to their most likely candidate.
    """
    candidates = edges.filter("source = target").selectExpr(
        "target",
        f"streak >= {_CONVERGENCE_ITERATIONS} AS elected",
        "responsibility + availability evidence",
    )
    cost = "if(source = target, 0, loss)"
    exemplar = f"""if(
        max_by(elected, (availability - loss, target)) OR bool_or(elected AND source = target),
        min_by(target, ({cost}, target)) FILTER (WHERE elected),
        max_by(target, (evidence - {cost}, target)) FILTER (WHERE NOT elected AND {cost} < 1))"""
    return (
        edges.join(candidates, "target")
        .groupBy("source")
        .agg(F.expr(f"{exemplar} AS exemplar"))
    )


def _update_block_messages(block_size: int, n_iter: int, rows: pa.Table) -> pa.Table:
    """Update the messages sent by this block's points. Other blocks' messages are emitted as zero.

    ``streak`` counts iterations since a point's exemplar status changed: positive for exemplars,
    negative otherwise.
    """
    sums = [(name, "sum") for name in _STATE_COLUMNS]
    edges = rows.group_by(["source", "target", "loss"], use_threads=False).aggregate(
        sums
    )
    edges = edges.sort_by([("source", "ascending"), ("target", "ascending")])
    source, target, loss, *state = (
        column.to_numpy().copy() for column in edges.columns
    )
    responsibility, availability, streak = state
    is_local_src, is_local_dst = (
        ids // block_size == rows["block"][0].as_py() for ids in (source, target)
    )
    # Remote endpoints are stale until the next shuffle, so damp cross-block updates more heavily.
    rate = np.where(
        is_local_src & is_local_dst, _UPDATE_RATE, min(_UPDATE_RATE, 0.8 / n_iter)
    )
    resp_rate = rate * is_local_src
    avail_rate = rate * is_local_dst
    self_loops = np.flatnonzero(source == target)
    _, starts, by_source = np.unique(source, return_index=True, return_inverse=True)
    by_target = np.unique(target, return_inverse=True)[1]

    for _ in range(n_iter):
        max_other = _max_excluding_self(availability - loss, starts, by_source)
        responsibility += resp_rate * (-loss - max_other - responsibility)

        support = np.maximum(responsibility, 0)
        support[self_loops] = responsibility[self_loops]
        other_support = np.bincount(by_target, support)[by_target] - support
        new_availability = np.minimum(other_support, 0)
        new_availability[self_loops] = other_support[self_loops]
        availability += avail_rate * (new_availability - availability)

        status = np.where(
            responsibility[self_loops] + availability[self_loops] > 0, 1, -1
        )
        streak[self_loops] = status * (np.maximum(status * streak[self_loops], 0) + 1)
        if (
            np.mean(np.abs(streak[self_loops]) < 2 * _CONVERGENCE_ITERATIONS)
            <= _OSCILLATION_TOLERANCE
            and status.max() > 0
        ):
            break
    columns = [
        source,
        target,
        loss,
        responsibility * is_local_src,
        availability * is_local_dst,
        streak,
    ]
    return pa.table(columns, ["source", "target", "loss", *_STATE_COLUMNS])


def _max_excluding_self(
    scores: np.ndarray, starts: np.ndarray, group: np.ndarray
) -> np.ndarray:
    """Return the leave-one-out group maximum; singletons get a sentinel below any negated loss."""
    max_other = np.maximum.reduceat(scores, starts)[group]
    max_indices = np.flatnonzero(scores == max_other)
    max_indices = max_indices[np.searchsorted(max_indices, starts)]
    scores[max_indices] = -np.inf
    max_other[max_indices] = np.nan_to_num(
        np.maximum.reduceat(scores, starts), neginf=-2
    )
    return max_other
