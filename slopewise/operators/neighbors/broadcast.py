"""Exact nearest neighbour search that broadcasts a side whose measured size is small enough."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.operators.batches import to_lists
from slopewise.operators.neighbors.cells import TableStats, extend_skip_list, key_type
from slopewise.operators.neighbors.geometry import EUCLIDEAN, Metric
from slopewise.operators.neighbors.index import Index, as_items, as_queries
from slopewise.operators.neighbors.running import (
    PooledBlocks,
    TopKAccumulator,
    best_of_all_tasks,
    hit_schema,
)
from slopewise.session import repartition_across_cores, share


class BroadcastIndex(Index):
    """An index that broadcasts the items and searches them for each batch of queries."""

    def __init__(
        self,
        items: DataFrame,
        metric: Metric,
        stats: TableStats,
        scored: Accumulator | None = None,
    ):
        super().__init__(items, metric, stats)
        self._items = share(items.sparkSession, items.toArrow())
        self._keys = F.broadcast(items.select("item"))
        self._scored = scored

    def function(self, keep_ties: bool = False) -> Callable[[Column], Column]:
        """Return an Arrow UDF that maps ``struct(pool, vector, k, skip)`` to an array of hits."""
        broadcast_items = self._items
        metric = self._metric
        scored = self._scored

        @F.arrow_udf(
            f"array<struct<rank: int, item: {self._item_type}, distance: double>>"
        )
        def nearest_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pools = PooledBlocks(broadcast_items(), metric, scored)
            for batch in batches:
                rows, hits = pools.search(pa.Table.from_struct_array(batch), keep_ties)
                yield to_lists(rows, hits, len(batch))

        return nearest_items

    def _search(
        self, queries: DataFrame, exclusions: DataFrame | None, keep_ties: bool
    ) -> DataFrame:
        if exclusions is not None:
            matched_exclusions = exclusions.join(self._keys, "item", "left_semi")
            queries = extend_skip_list(queries, matched_exclusions, ["query"])
        if self._wide:
            queries = repartition_across_cores(queries, "query")
        hits = self.function(keep_ties)(F.expr("struct(pool, vector, k, skip)"))
        return queries.select("query", F.inline(hits))


def scan_items(
    input_queries: DataFrame,
    items: DataFrame,
    k: int,
    metric: Metric = EUCLIDEAN,
    exclude_self: bool = False,
    keep_ties: bool = False,
    scored: Accumulator | None = None,
) -> DataFrame:
    """Broadcast a small, bounded set of queries and scan the items without shuffling them."""
    item_type = key_type(items, "item")
    queries = as_queries(
        input_queries.withColumn("k", F.lit(k)), item_type, exclude_self
    )
    broadcast_queries = share(items.sparkSession, queries.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_table = broadcast_queries().combine_chunks()
        top_k = TopKAccumulator(query_table, keep_ties)
        for batch in batches:
            top_k.meet(query_table, PooledBlocks(pa.table(batch), metric, scored))
        yield from top_k.batches()

    candidates = as_items(items).mapInArrow(
        search_partition, hit_schema(queries, items)
    )
    return best_of_all_tasks(candidates, k, keep_ties)
