"""Search over items grouped into cells, where each query specifies the cells to probe.

The items of a large cell are split into shards, and the queries of a hot cell into slices. Each
task processes one shard and one slice, bounding its memory and runtime despite skew on either side.
"""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.operators.ranking import top_rows
from slopewise.session import checkpoint, share, task_count

BLOCK_BYTES_SETTING = "spark.slopewise.neighbors.blockBytes"
_DEFAULT_BLOCK_BYTES = 32 << 20
# Even a low-dimensional row takes a few hundred bytes in a task's tree and candidate lists.
_MAX_BLOCK_ROWS = 1 << 16
_MAX_BROADCAST_CELL_BYTES = 32 << 20
_HOT_VECTOR_SAMPLE_ROWS = 200
# Spark sorts all blocks in a partition before passing the first one to the UDF.
_ROWS_PER_PARTITION = 1 << 17

_CELL_KEYS = ["pool", "cell"]
_TASK_KEYS = [*_CELL_KEYS, "shard", "slice"]


class TableStats(NamedTuple):
    """Size statistics for an item table, including the number of rows per task block."""

    rows: int
    bytes: int
    width: int
    block_rows: int

    @property
    def blocks(self) -> int:
        """The number of blocks needed to hold all rows."""
        return -(-self.rows // self.block_rows)


def compute_table_stats(items: DataFrame) -> TableStats:
    """Compute size statistics for ``pool, item, vector`` rows."""
    row_bytes = "8 * size(vector) + octet_length(pool) + octet_length(string(item))"
    num_rows, total_bytes, min_width, max_width = items.selectExpr(
        "count(*)",
        f"coalesce(sum({row_bytes}), 0)",
        "min(size(vector))",
        "max(size(vector))",
    ).collect()[0]
    if min_width != max_width:
        raise ValueError(f"vectors differ in length: from {min_width} to {max_width}")
    return TableStats(
        num_rows,
        total_bytes,
        max_width or 0,
        rows_per_block(items, total_bytes, num_rows),
    )


def rows_per_block(items: DataFrame, total_bytes: int, num_rows: int = 1) -> int:
    """Return the row limit per task, given that ``num_rows`` rows occupy ``total_bytes``."""
    return max(
        1, min(block_bytes(items) * num_rows // max(total_bytes, 1), _MAX_BLOCK_ROWS)
    )


def block_bytes(df: DataFrame) -> int:
    """Return the per-task size limit in bytes for each side of the search."""
    return int(df.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES)))


def key_type(df: DataFrame, column: str) -> str:
    """Return the SQL type of a key column."""
    return df.schema[column].dataType.simpleString()


def drop_excess_duplicates(
    items: DataFrame, max_copies: int, stats: TableStats
) -> DataFrame:
    """Keep only the ``max_copies`` lowest keys per vector if duplicates would skew a block.

    Later duplicates cannot outrank those rows, so results are unchanged. This avoids an all-pairs
    comparison within a large group of duplicates when the items are also the queries.
    """
    hash_exprs = ["xxhash64(pool, vector)", "xxhash64(1, pool, vector)"]
    skew_threshold = max(max_copies, stats.block_rows // 4)
    fraction = min(1.0, _HOT_VECTOR_SAMPLE_ROWS / max(skew_threshold, 1))
    sample_counts = (
        items.sample(fraction, seed=0).groupBy(*map(F.expr, hash_exprs)).count()
    )
    if sample_counts.where(f"count > {skew_threshold * fraction}").isEmpty():
        return items
    return checkpoint(top_rows(items, hash_exprs, "item", max_copies).drop("rank"))


class Cells:
    """Items grouped by ``pool`` and ``cell``, read once at construction and once per search.

    In each task, ``search_fn(queries, block)`` returns the query row indices and their hits.
    With ``lazy``, searches are deferred until an action runs, so the partition count is based on
    the items alone.
    """

    def __init__(
        self, items: DataFrame, search_fn: Callable, block_rows: int, lazy: bool = False
    ):
        self._items = items.select(*_CELL_KEYS, "item", "vector")
        self._search = share(items.sparkSession, search_fn)
        self._block_rows, self._lazy = block_rows, lazy
        self._shards = checkpoint(self._pieces(items, "shards", "offered"))
        agg_exprs = "sum(32 + octet_length(pool))", "sum(offered)"
        metadata_bytes, self._rows = self._shards.selectExpr(*agg_exprs).collect()[0]
        self._few_cells = (metadata_bytes or 0) <= _MAX_BROADCAST_CELL_BYTES

    def search(
        self,
        probes: DataFrame,
        exclusions: DataFrame | None = None,
        keep_ties: bool = False,
    ) -> DataFrame:
        """Return hits for ``query, vector, k, skip, pool, cell`` rows, which are read several times."""
        return _merge(
            self.candidates(probes, exclusions, keep_ties=keep_ties), keep_ties
        )

    def candidates(
        self,
        probes: DataFrame,
        exclusions: DataFrame | None = None,
        extra_schema: str | None = None,
        **options,
    ) -> DataFrame:
        """Return each block's top hits as ``query, k, item, distance``, before global ranking.

        ``options`` are passed to the search function. ``extra_schema`` is the DDL for any
        additional columns in its hits.
        """
        grid, num_partitions = self._grid(probes)
        if self._few_cells:
            grid = F.broadcast(grid)
        items = self._items.join(grid, _CELL_KEYS).selectExpr(
            "*", "pmod(xxhash64(item), shards) shard"
        )
        probes = probes.join(grid, _CELL_KEYS).selectExpr(
            "*",
            "pmod(xxhash64(query), slices) AS slice",
            "explode(sequence(0L, shards - 1)) shard",
        )
        if exclusions is not None:
            probes = _with_exclusions(probes, exclusions, items)
        items = items.selectExpr("*", "explode(sequence(0L, slices - 1)) AS slice")
        return self._search_blocks(probes, items, num_partitions, extra_schema, options)

    def _grid(self, probes: DataFrame) -> tuple[DataFrame, int]:
        """Return the ``slices`` and ``shards`` counts per probed cell, and the partition count."""
        grid = self._pieces(probes, "slices", "asked").join(self._shards, _CELL_KEYS)
        num_rows = self._rows
        if not self._lazy:
            grid = checkpoint(grid)
            num_rows = grid.selectExpr(
                "sum(asked * shards + offered * slices)"
            ).collect()[0][0]
        num_partitions = max(
            task_count(probes.sparkSession), -(-(num_rows or 0) // _ROWS_PER_PARTITION)
        )
        return grid.drop("asked", "offered"), num_partitions

    def _pieces(
        self, df: DataFrame, block_count_col: str, row_count_col: str
    ) -> DataFrame:
        block_count = F.expr(
            f"ceil(count(*) / {self._block_rows}) AS {block_count_col}"
        )
        return df.groupBy(*_CELL_KEYS).agg(
            block_count, F.expr(f"count(*) AS {row_count_col}")
        )

    def _search_blocks(
        self,
        probes: DataFrame,
        items: DataFrame,
        num_partitions: int,
        extra_schema: str | None,
        options: dict,
    ) -> DataFrame:
        broadcast_search = self._search
        query_fields = f"query {key_type(probes, 'query')}", "k int"
        hit_fields = f"item {key_type(items, 'item')}", "distance double", extra_schema
        schema = StructType.fromDDL(", ".join(filter(None, query_fields + hit_fields)))
        arrow_schema = to_arrow_schema(schema)

        def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
            if not queries.num_rows or not block.num_rows:
                return arrow_schema.empty_table()
            rows, hits = broadcast_search()(queries, block, **options)
            query_columns = queries.select(["query", "k"]).take(rows).columns
            return pa.table(
                [*query_columns, *map(hits.field, arrow_schema.names[2:])], arrow_schema
            )

        blocks = _group_by_task(probes, num_partitions).cogroup(
            _group_by_task(items, num_partitions)
        )
        return blocks.applyInArrow(search_block, schema)


def _group_by_task(df: DataFrame, num_partitions: int) -> GroupedData:
    """Partition each pool's blocks round-robin, as hashing a few expensive blocks would cause skew."""
    partition_expr = f"int(pmod(shard * slices + slice + cell + hash(pool), {num_partitions})) AS turn"
    assigned = df.selectExpr("* EXCEPT (shards, slices)", partition_expr)
    # Both sides derive from the same grid; re-alias the columns to avoid self-join ambiguity.
    return (
        assigned.toDF(*assigned.columns)
        .repartitionById(num_partitions, "turn")
        .groupBy("turn", *_TASK_KEYS)
    )


def _with_exclusions(
    probes: DataFrame, exclusions: DataFrame, items: DataFrame
) -> DataFrame:
    """Attach to each probe only its shard's exclusions, so no ``skip`` list exceeds the block size."""
    join_keys = ["query", *_CELL_KEYS, "shard"]
    # Force a sort-merge join: the item table is large, regardless of Spark's size estimates.
    shard_exclusions = exclusions.join(
        items.select("item", *_CELL_KEYS, "shard").hint("merge"), "item"
    )
    return extend_skip_list(probes, shard_exclusions, join_keys)


def extend_skip_list(
    queries: DataFrame, exclusions: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Append the excluded items that match on ``join_keys`` to each query's ``skip`` list."""
    excluded_items = exclusions.groupBy(*join_keys).agg(
        F.expr("collect_set(item) AS barred")
    )
    return queries.join(excluded_items, join_keys, "left").selectExpr(
        "* EXCEPT (skip, barred)", "concat(skip, coalesce(barred, array())) AS skip"
    )


def _merge(candidates: DataFrame, keep_ties: bool) -> DataFrame:
    """Merge all blocks' candidates into a top-k per query, deduplicating items across cells."""
    rank_expr = "rank()" if keep_ties else "row_number()"
    order_by = "distance" if keep_ties else "distance, item"
    # Deduplicate using the sort that ranking already requires, avoiding a separate hash table.
    dedup_window = "OVER (PARTITION BY query ORDER BY distance, item, k)"
    return (
        candidates.selectExpr(
            "*", f"row_number() {dedup_window} = rank() {dedup_window} AS is_first"
        )
        .where("is_first")
        .selectExpr(
            "*", f"{rank_expr} OVER (PARTITION BY query ORDER BY {order_by}) AS rank"
        )
        .where("rank <= k")
        .select("query", "rank", "item", "distance")
    )
