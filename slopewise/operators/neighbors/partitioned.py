"""Partitioned exact nearest-neighbour search for large query and item tables."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.draws import DEFAULT_SEED, uniform
from slopewise.operators.batches import groups, to_lists, to_matrix
from slopewise.operators.neighbors.block import Block
from slopewise.operators.neighbors.cells import Cells, TableStats
from slopewise.operators.neighbors.geometry import EUCLIDEAN, RESOLUTION, Metric, KDTree
from slopewise.operators.neighbors.index import Index
from slopewise.session import checkpoint, share

_MAX_SAMPLE_BYTES = 32 << 20
_SAMPLE_ROWS_PER_BLOCK = 2_000
_MIN_SAMPLE_ROWS_PER_CELL = 16

# Cell ID for a pool that is not partitioned.
_WHOLE_POOL = -1


class PartitionedIndex(Index):
    """An index that partitions any number of items into cells and shuffles queries to them.

    Low-dimensional vectors are partitioned by a k-d tree built from a bounded sample. The distance
    to a query's k-th nearest sampled item is an upper bound on its true k-th distance, so it only
    probes cells whose bounding box is within that radius: typically a few, regardless of the total.
    Bounding boxes cannot prune high-dimensional vectors, so each such pool is a single cell that is
    searched block by block.
    """

    def __init__(
        self, items: DataFrame, metric: Metric, stats: TableStats, lazy: bool = False
    ):
        super().__init__(items, metric, stats)
        samples, leaf_size = (
            ({}, 0) if self._wide else _sample_large_pools(items, stats)
        )
        trees = {
            pool: KDTree(to_matrix(s["vector"]), leaf_size)
            for pool, s in samples.items()
        }
        self._lazy, self._router = lazy, None
        if trees:
            items = checkpoint(_assign_cells(items, trees))
            _set_cell_bounds(trees, items, stats.width)
            self._router = share(items.sparkSession, _Router(samples, trees, metric))
        else:
            items = items.withColumn("cell", F.lit(_WHOLE_POOL))
        self._cells = Cells(
            items, partial(_search_block, metric), stats.block_rows, lazy
        )

    def _search(
        self, queries: DataFrame, exclusions: DataFrame | None, keep_ties: bool
    ) -> DataFrame:
        return self._cells.search(
            self.probes(queries, exclusions), exclusions, keep_ties
        )

    def probes(
        self, queries: DataFrame, exclusions: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per query and ``cell`` that may contain one of its neighbours."""
        shared_router = self._router
        if shared_router is None:
            return queries.withColumn("cell", F.lit(_WHOLE_POOL))

        @F.arrow_udf("array<int>")
        def find_candidate_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            router = shared_router()
            for batch in batches:
                yield router.cells(pa.Table.from_struct_array(batch))

        columns = queries.columns
        limit_expr = "bigint(k) + size(skip)"
        if exclusions is not None:
            queries = queries.join(exclusions.groupBy("query").count(), "query", "left")
            limit_expr += " + coalesce(count, 0)"
        cells = find_candidate_cells(
            F.expr(f"struct(pool, vector, {limit_expr} AS depth)")
        )
        routed = queries.select(*columns, cells.alias("cells"))
        routed = routed if self._lazy else checkpoint(routed)
        return routed.selectExpr(*columns, "explode_outer(cells) AS cell")


def _search_block(
    metric: Metric, queries: pa.Table, items: pa.Table, keep_ties: bool
) -> tuple[np.ndarray, pa.StructArray]:
    return Block(items, metric).search(queries, keep_ties)


class _Router:
    """Routes queries to candidate cells using each large pool's sample and k-d tree."""

    def __init__(
        self, samples: dict[str, pa.Table], trees: dict[str, KDTree], metric: Metric
    ):
        self._samples = {
            pool: Block(sample, EUCLIDEAN) for pool, sample in samples.items()
        }
        self._trees, self._metric = trees, metric

    def cells(self, queries: pa.Table) -> pa.ListArray:
        points = to_matrix(queries["vector"])
        limits = queries["depth"].to_numpy()
        pairs = []
        for pool, query_rows in groups(queries["pool"]):
            if pool not in self._trees:
                pairs.append((query_rows, np.full(len(query_rows), _WHOLE_POOL)))
                continue
            sq_radius = self._squared_radius(
                pool, points[query_rows], limits[query_rows]
            )
            in_range = self._trees[pool].within(points[query_rows], sq_radius)
            pairs += [(query_rows[rows], cells) for rows, cells in in_range]
        rows, cells = map(np.concatenate, zip(*pairs, strict=True))
        return to_lists(rows, pa.array(cells, pa.int32()), queries.num_rows)

    def _squared_radius(
        self, pool: str, points: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        sample = self._samples[pool]
        bounded = np.flatnonzero(limits <= len(sample.keys))
        hits = sample.nearest(points[bounded], limits[bounded])
        is_kth = hits.rank == limits[bounded][hits.row]
        radius = np.full(len(points), np.inf)
        radius[bounded[hits.row[is_kth]]] = hits.distance[is_kth] + RESOLUTION
        return self._metric.reach(np.square(radius) * (1 + 1e-12))


def _sample_large_pools(
    items: DataFrame, stats: TableStats
) -> tuple[dict[str, pa.Table], int]:
    """Return samples of the pools that need partitioning, and the sample row count per cell."""
    fraction = min(
        1, _MAX_SAMPLE_BYTES / stats.bytes, _SAMPLE_ROWS_PER_BLOCK / stats.block_rows
    )
    leaf_size = max(_MIN_SAMPLE_ROWS_PER_CELL, int(0.9 * fraction * stats.block_rows))
    sample_df = items.filter(
        f"{uniform(DEFAULT_SEED, 'cells', 'pool', 'item')} < {fraction!r}"
    )
    sample = (
        sample_df.limit(int(2 * fraction * stats.rows) + 1).toArrow().combine_chunks()
    )
    pools = groups(sample["pool"])
    return {
        pool: sample.take(rows) for pool, rows in pools if len(rows) > leaf_size
    }, leaf_size


def _assign_cells(items: DataFrame, pool_trees: dict[str, KDTree]) -> DataFrame:
    shared_trees = share(items.sparkSession, pool_trees)

    @F.arrow_udf("int")
    def find_cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = shared_trees()
        for batch in batches:
            points = to_matrix(batch.field("vector"))
            cells = np.full(len(batch), _WHOLE_POOL, dtype=np.int32)
            for pool, rows in groups(batch.field("pool")):
                if pool in trees:
                    cells[rows] = trees[pool].leaf_of(points[rows])
            yield pa.array(cells)

    return items.withColumn("cell", find_cell(F.expr("struct(pool, vector)")))


def _set_cell_bounds(trees: dict[str, KDTree], items: DataFrame, num_dims: int) -> None:
    """Update the trees with each cell's bounding box over the full data.

    Collecting the boxes is safe because there are fewer cells than sampled rows.
    """
    low, high = (
        F.array(*(F.expr(f"{agg_func}(vector[{axis}])") for axis in range(num_dims)))
        for agg_func in ("min", "max")
    )
    by_cell = items.filter(f"cell <> {_WHOLE_POOL}").groupBy("pool", "cell")
    boxes = by_cell.agg(low.alias("low"), high.alias("high")).toArrow()
    lows = to_matrix(boxes["low"])
    highs = to_matrix(boxes["high"])
    for pool, rows in groups(boxes["pool"]):
        trees[pool].enclose(boxes["cell"].to_numpy()[rows], lows[rows], highs[rows])
