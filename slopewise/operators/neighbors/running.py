"""Incremental top-k search for a task's queries over a stream of item blocks."""

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from slopewise.operators.batches import groups, to_contiguous_array
from slopewise.operators.neighbors.block import Block, argsort_by_key, rank_hits
from slopewise.operators.neighbors.cells import key_type
from slopewise.operators.neighbors.geometry import Metric
from slopewise.operators.ranking import top_rows


class PooledBlocks:
    """A task's items, grouped into one lazily built block per pool."""

    def __init__(
        self, items: pa.Table, metric: Metric, scored: Accumulator | None = None
    ):
        self._items = items.combine_chunks()
        self._metric = metric
        self._scored = scored
        self._members = dict(groups(items["pool"]))
        self._blocks: dict[str, Block] = {}

    def search(
        self, queries: pa.Table, keep_ties: bool
    ) -> tuple[np.ndarray, pa.StructArray]:
        """Run :meth:`Block.search` for each query against the items in its ``pool``."""
        fields = {
            "rank": pa.int32(),
            "item": self._items["item"].type,
            "distance": pa.float64(),
        }
        rows = [np.empty(0, dtype=np.int64)]
        hits = [pa.array([], pa.struct(fields))]
        for pool, query_rows in groups(queries["pool"]):
            if pool not in self._members:
                continue
            if pool not in self._blocks:
                self._blocks[pool] = Block(
                    _take_rows(self._items, self._members[pool]), self._metric
                )
            block = self._blocks[pool]
            scored_before = self._blocks[pool].scored
            pool_rows, pool_hits = block.search(
                _take_rows(queries, query_rows), keep_ties
            )
            rows.append(query_rows[pool_rows])
            hits.append(pool_hits)
            if self._scored is not None:
                self._scored.add(block.scored - scored_before)
        return np.concatenate(rows), pa.concat_arrays(hits)


def _take_rows(table: pa.Table, rows: np.ndarray) -> pa.Table:
    """Select ``rows``, which must be ascending. Avoids a copy when all rows are selected."""
    return table if len(rows) == table.num_rows else table.take(rows)


class TopKAccumulator:
    """Tracks the running top-k hits for a table of queries.

    Each query's current k-th distance is its search radius for the next block, which prunes most
    of the scan. A task emits ``k`` rows per query regardless of how many blocks it processes.
    """

    def __init__(self, queries: pa.Table, keep_ties: bool):
        self._keys = to_contiguous_array(queries["query"])
        self._k = queries["k"].to_numpy()
        self._keep_ties = keep_ties
        self._within = np.full(queries.num_rows, np.inf)
        self._hits: list[pa.Table] = []

    def meet(self, queries: pa.Table, items: PooledBlocks) -> None:
        """Search ``items`` and merge the hits into the running top-k.

        The caller retains ``queries`` between calls, possibly in a more compact form.
        """
        rows, hits = items.search(
            queries.append_column("within", [self._within]), self._keep_ties
        )
        if not len(rows):
            return
        new_hits = pa.Table.from_struct_array(hits).set_column(0, "row", [rows])
        merged = pa.concat_tables([*self._hits, new_hits])
        merged = merged.take(argsort_by_key(merged))
        rows = merged["row"].to_numpy()
        distance = merged["distance"].to_numpy()
        ranked = rank_hits(rows, np.arange(len(rows)), distance, self._keep_ties)
        limits = self._k[ranked.row]
        is_kth = (
            np.arange(1, len(rows) + 1) - np.searchsorted(ranked.row, ranked.row)
            == limits
        )
        self._within[ranked.row[is_kth]] = ranked.distance[is_kth]
        self._hits = [merged.take(ranked.position[ranked.rank <= limits])]

    def batches(self) -> list[pa.RecordBatch]:
        """Return the hits as record batches with columns ``query, item, distance``."""
        tables = (
            hits.set_column(0, "query", self._keys.take(hits["row"]))
            for hits in self._hits
        )
        return [batch for hits in tables for batch in hits.to_batches()]


def hit_schema(queries: DataFrame, items: DataFrame) -> str:
    """Return the DDL schema for the output of :meth:`TopKAccumulator.batches`."""
    return f"query {key_type(queries, 'query')}, item {key_type(items, 'item')}, distance double"


def best_of_all_tasks(candidates: DataFrame, k: int, keep_ties: bool) -> DataFrame:
    """Merge per-task candidates into the global top ``k`` for each query."""
    order_by = "distance" if keep_ties else "distance, item"
    top_k = top_rows(candidates, ["query"], order_by, k, keep_ties)
    return top_k.select("query", "rank", "item", "distance")
