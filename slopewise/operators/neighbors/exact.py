"""Exact nearest neighbour search: broadcast if one side's measured size allows, else partitioned.

An optional string column ``pool`` on both sides restricts each query to items in the same pool; a
null pool matches nothing. Items are read more than once, so pass a stored or checkpointed table.

Partitioning cannot prune high-dimensional vectors, so two large inputs are compared in ``tiles``,
unless they are sparse enough to be joined on their shared non-zero dimensions (see ``overlap``).
"""

from pyspark import Accumulator
from pyspark.sql import DataFrame

from slopewise.operators.neighbors.broadcast import BroadcastIndex, scan_items
from slopewise.operators.neighbors.cells import (
    TableStats,
    key_type,
    compute_table_stats,
    drop_excess_duplicates,
)
from slopewise.operators.neighbors.geometry import (
    EUCLIDEAN,
    MAX_BOXED_WIDTH,
    Euclidean,
    Metric,
)
from slopewise.operators.neighbors.index import Index, as_items, as_queries
from slopewise.operators.neighbors.overlap import search_overlaps
from slopewise.operators.neighbors.partitioned import PartitionedIndex
from slopewise.operators.neighbors.tiles import search_tiles
from slopewise.session import checkpoint

BROADCAST_BYTES_SETTING = "spark.slopewise.neighbors.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
# Each worker builds its own tree over all broadcast items, which is far larger than low-dimensional vectors.
_MOST_BROADCAST_ITEMS = 1 << 18

_MAX_NARROW_SCAN_QUERIES = 5_000


def nearest(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    metric: Metric = EUCLIDEAN,
    exclusions: DataFrame | None = None,
    exclude_self: bool = False,
    keep_ties: bool = False,
    scored: Accumulator | None = None,
) -> DataFrame:
    """Return the ``k`` nearest items per query, ranked by distance (to six decimals), then key.

    ``exclusions`` lists ``query, item`` pairs to exclude, and ``exclude_self`` excludes the item
    with the query's own key; both apply before top-k selection. With ``keep_ties``, items at equal
    distance share a rank and are all kept. High-dimensional searches without exclusions add the
    number of pairs they evaluate to the ``scored`` accumulator.
    """
    items = as_items(items)
    item_stats = compute_table_stats(items)
    queries = queries.selectExpr("*", f"{k:d} AS k")
    if _can_broadcast_items(items, item_stats):
        return BroadcastIndex(items, metric, item_stats, scored).search(
            queries, exclusions, exclude_self, keep_ties
        )

    def search_brute_force(query_df: DataFrame, item_df: DataFrame) -> DataFrame:
        if can_broadcast(query_df, stats := _measure_queries(query_df)):
            return scan_items(
                query_df, item_df, k, metric, exclude_self, keep_ties, scored
            )
        return search_tiles(
            query_df,
            stats,
            item_df,
            compute_table_stats(item_df),
            k,
            metric,
            keep_ties,
            scored,
        )

    queries = checkpoint(queries)
    is_high_dim = item_stats.width > MAX_BOXED_WIDTH
    if exclusions is None:
        query_stats = _measure_queries(queries)
        if can_broadcast(queries, query_stats) and (
            is_high_dim or query_stats.rows <= _MAX_NARROW_SCAN_QUERIES
        ):
            return scan_items(
                queries, items, k, metric, exclude_self, keep_ties, scored
            )
        if not keep_ties:
            items = drop_excess_duplicates(items, k + exclude_self, item_stats)
        if is_high_dim:
            prepared_queries = as_queries(
                queries, key_type(items, "item"), exclude_self
            )
            if isinstance(metric, Euclidean) and not keep_ties and k > 0:
                hits = search_overlaps(
                    prepared_queries,
                    query_stats,
                    items,
                    item_stats,
                    k,
                    search_brute_force,
                    scored,
                )
                if hits is not None:
                    return hits
            return search_tiles(
                prepared_queries,
                query_stats,
                items,
                item_stats,
                k,
                metric,
                keep_ties,
                scored,
            )
    return PartitionedIndex(items, metric, item_stats).search(
        queries, exclusions, exclude_self, keep_ties
    )


def build_index(
    items: DataFrame, metric: Metric = EUCLIDEAN, lazy: bool = False
) -> Index:
    """Build a reusable search index over ``items``.

    With ``lazy``, searches are deferred until an action runs, but may recompute intermediate results.
    """
    items = as_items(items)
    stats = compute_table_stats(items)
    if _can_broadcast_items(items, stats):
        return BroadcastIndex(items, metric, stats)
    return PartitionedIndex(items, metric, stats, lazy)


def broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast threshold in bytes for either side of the search."""
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def can_broadcast(df: DataFrame, stats: TableStats) -> bool:
    """Return whether the size in ``stats`` is within the session's broadcast threshold."""
    return stats.bytes <= broadcast_limit(df)


def _measure_queries(queries: DataFrame) -> TableStats:
    return compute_table_stats(as_items(queries.withColumnRenamed("query", "item")))


def _can_broadcast_items(items: DataFrame, stats: TableStats) -> bool:
    return stats.rows <= _MOST_BROADCAST_ITEMS and can_broadcast(items, stats)
