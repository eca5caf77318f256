"""Exact set similarity join under Jaccard distance, using recursive Voronoi partitioning.

A *region* is a group of sets to compare, either all pairs (``side`` 0) or side 1 against side 2. A
region too large for one task samples pivots from its members and assigns each member to the cell of
its nearest pivot. By the triangle inequality, a set can have a match in another cell only if that
cell's pivot is at most twice the join distance farther away than its own. Sets in this *window* are
replicated to a two-sided region for that pair of cells. Every matching pair therefore ends up in
exactly one subregion, and subregions are split recursively (Jacox and Samet, 2008).

Pivots cannot separate sets that are roughly equidistant, such as many edits of the same text. Sets
that are guaranteed to match are counted up front (see ``cores``). If a split still barely shrinks a
region, it is hash-partitioned into tiles instead, which is also exact. Its sets are replicated as
their small symmetric differences from a pivot, which preserves their pairwise differences.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.llm.cores import peel_cores
from slopewise.llm.frames import Scratch
from slopewise.operators.batches import to_contiguous_array

MAX_SETS_PER_REGION = 512

_NUM_PIVOTS = 4
_MIN_PROGRESS = 0.25
_MATRIX_CELLS = 1 << 22

# Large sets count as multiple sets when computing a region's load.
_WEIGHT_SQL = "greatest(n_shingles / 4096, 1)"
_MEMBER_COLUMNS = ("node", "copies", "n_shingles", "shingles", "met_in")


def join_regions(
    members: DataFrame, threshold: Fraction, region_sets: int, scratch: Scratch
) -> DataFrame:
    """Link sets in the same region whose Jaccard similarity is at least ``threshold``.

    ``members`` has one row per ``region`` and ``node``, with the node's ``shingles``, their count
    (``n_shingles``), the number of documents it represents (``copies``) and the earlier regions
    that also contain it (``met_in``). A pair is counted only in the first region containing both.

    Pairs are never emitted from a task. Instead, each node gets one row per core or final region in
    which it has links, with the smallest node in its local connected component (``root``) and the
    total copies of its neighbors (``links``).
    """
    region_exprs = (
        "string(region) AS region",
        "0 AS side",
        "double('inf') AS parent_load",
    )
    members = scratch.keep(members.selectExpr(*_MEMBER_COLUMNS, *region_exprs))
    core_links = []
    oversized = _find_oversized_regions(members, region_sets, scratch).select(
        "region", "n_sets"
    )
    if not oversized.isEmpty():
        peeled = peel_cores(members.join(oversized, "region"), threshold, scratch)
        small_regions = members.join(oversized, "region", "left_anti")
        members = small_regions.union(peeled.members.select(small_regions.columns))
        core_links = [peeled.links]

    leaf_dfs = _final_regions(members, float(1 - threshold), region_sets, scratch)
    leaf_members = reduce(
        DataFrame.union,
        (df.select("region", "side", *_MEMBER_COLUMNS) for df in leaf_dfs),
    )
    region_links = leaf_members.groupBy("region").applyInArrow(
        lambda region: _link_similar_sets(region, threshold),
        "node long, root long, links long",
    )
    return reduce(DataFrame.union, core_links, region_links)


def _find_oversized_regions(
    members: DataFrame, region_sets: int, scratch: Scratch
) -> DataFrame:
    """Return the regions that are too large for one task, along with their loads."""
    return scratch.keep(
        members.groupBy("region", "parent_load")
        .agg(
            F.expr(f"sum({_WEIGHT_SQL}) AS load"),
            F.expr(f"sum(if(side = 2, 0, {_WEIGHT_SQL})) AS left_load"),
            F.expr(f"sum(if(side = 1, 0, {_WEIGHT_SQL})) AS right_load"),
            F.expr("count(*) AS n_sets"),
        )
        .filter(f"load > {region_sets:d} AND n_sets > 2")
    )


def _final_regions(
    members: DataFrame, distance: float, region_sets: int, scratch: Scratch
) -> Iterator[DataFrame]:
    # If one side fits in a single tile, tiling copies the other side only once; no split is cheaper.
    side_fits_in_tile = F.expr(f"2 * least(left_load, right_load) <= {region_sets:d}")
    should_tile = side_fits_in_tile | F.expr(
        f"load > {1 - _MIN_PROGRESS} * parent_load"
    )
    while True:
        oversized = _find_oversized_regions(members, region_sets, scratch)
        yield members.join(oversized, "region", "left_anti")

        oversized = oversized.filter("left_load > 0 AND right_load > 0")
        num_to_tile, num_to_split = oversized.agg(
            F.count_if(should_tile), F.count_if(~should_tile)
        ).first()
        if not num_to_tile + num_to_split:
            return
        members = _with_pivots(members.drop("parent_load"), oversized, scratch)
        if num_to_tile:
            yield _replicate_to_subregions(
                _assign_hash_tiles(members.filter(should_tile), region_sets)
            )
        if not num_to_split:
            return
        members = scratch.keep(
            _replicate_to_subregions(
                _assign_voronoi_cells(members.filter(~should_tile), distance)
            )
        )


def _with_pivots(members: DataFrame, regions: DataFrame, scratch: Scratch) -> DataFrame:
    """Join ``members`` to ``regions`` and add a few sets sampled per region as ``pivots``."""
    pivot_exprs = (
        F.min_by("shingles", F.xxhash64("region", "node", F.lit(n)))
        for n in range(_NUM_PIVOTS)
    )
    by_region = members.join(regions, "region").groupBy(regions.columns)
    return members.join(
        scratch.keep(by_region.agg(F.array(*pivot_exprs).alias("pivots"))), "region"
    )


def _assign_voronoi_cells(members: DataFrame, distance: float) -> DataFrame:
    """Add each member's nearest Voronoi cell (``home``) and the cells in its window (``reach``)."""
    union_size_sql = "size(array_union(shingles, pivot))"
    sorted_cells_sql = f"""
        sort_array(transform(pivots, (pivot, cell) -> struct(
            2 - (n_shingles + size(pivot)) / {union_size_sql} AS away, xxhash64(region, node, cell), cell)))
    """
    window_sql = (
        f"filter(cells, other -> other.away <= cells[0].away + {2 * distance + 1e-9}D)"
    )
    with_cells = members.withColumn("cells", F.expr(sorted_cells_sql))
    return with_cells.selectExpr(
        "*", "cells[0].cell AS home", f"{window_sql}.cell AS reach"
    )


def _assign_hash_tiles(members: DataFrame, region_sets: int) -> DataFrame:
    """Add each member's hash bucket (``home``) and all buckets of the opposite side (``reach``)."""
    left_buckets, right_buckets = (
        f"int(ceil(2 * {side}_load / {region_sets:d}))" for side in ("left", "right")
    )
    return members.selectExpr(
        "* EXCEPT (shingles)",
        "array_except(shingles, pivots[0]) || array_except(pivots[0], shingles) AS shingles",
        f"int(pmod(xxhash64(region, node), if(side = 2, {right_buckets}, {left_buckets}))) AS home",
        f"sequence(0, if(side = 2, {left_buckets}, {right_buckets}) - 1) AS reach",
    )


def _replicate_to_subregions(members: DataFrame) -> DataFrame:
    """Replicate each member to the subregions pairing its ``home`` with each cell in ``reach``."""
    side_sql = "CASE WHEN side > 0 OR home = other THEN side WHEN home < other THEN 1 ELSE 2 END"
    cell_pair_sql = "if(side = 2, other || '-' || home, home || '-' || other)"
    return (
        members.withColumn("other", F.explode_outer("reach"))
        .withColumn("side", F.expr(side_sql))
        .selectExpr(
            *_MEMBER_COLUMNS,
            f"region || '/' || {cell_pair_sql} AS region",
            "side",
            "load AS parent_load",
        )
    )


def _link_similar_sets(region: pa.Table, threshold: Fraction) -> pa.Table:
    region = region.sort_by("node")
    side, nodes, copies, sizes = (
        region[name].to_numpy() for name in ("side", "node", "copies", "n_shingles")
    )
    left = np.flatnonzero(side != 2)
    right = np.flatnonzero(side != 1)
    stored_sizes = pc.list_value_length(region["shingles"]).to_numpy()
    sym_diff = (
        stored_sizes[left, None]
        + stored_sizes[right]
        - 2 * _intersection_sizes(region["shingles"], left, right)
    )
    intersection = (sizes[left, None] + sizes[right] - sym_diff) // 2
    is_match = threshold.denominator * intersection >= threshold.numerator * (
        intersection + sym_diff
    )
    is_match &= _intersection_sizes(region["met_in"], left, right) == 0
    rows, columns = np.nonzero(is_match if side[0] else np.triu(is_match, 1))
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])

    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    links = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    return pa.table({"node": nodes, "root": nodes[roots], "links": links}).filter(
        links > 0
    )


def _intersection_sizes(
    sets: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets at rows ``left`` and ``right``."""
    sets = to_contiguous_array(sets)
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    _, inverse, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    rows = rows[is_shared]
    columns = np.cumsum(counts > 1)[inverse[is_shared]] - 1

    overlaps = np.zeros((len(left), len(right)), np.int64)
    num_columns = np.count_nonzero(counts > 1)
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, num_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
