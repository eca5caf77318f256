"""Exact search over high-dimensional vectors when both sides are large and stay on the executors.

Both sides are hash-partitioned into blocks, and each block is compressed into a single row, so that
replicating it avoids the cost of per-vector rows and zeros. Query blocks are grouped into *slices*
that fit in a task's memory, and item blocks into *lanes*. A task loads one slice, streams one lane
block by block, and keeps a running top-k. Sparse queries compress well enough for a slice to hold
hundreds of thousands. A task has only one small item block and one small query batch decompressed
at a time.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from slopewise.operators.neighbors.cells import TableStats, block_bytes
from slopewise.operators.neighbors.geometry import Metric
from slopewise.operators.neighbors.running import (
    PooledBlocks,
    TopKAccumulator,
    best_of_all_tasks,
    hit_schema,
)
from slopewise.session import repartition_across_cores, checkpoint, task_count

# Longer lanes reduce query replication, but a failed task has more to recompute.
_BLOCKS_PER_LANE = 32
_PARTITIONS_PER_CORE = 32
_BYTES_PER_HIT = 32
_QUERIES_PER_BATCH = 2_048
# Compressing or searching a block needs about 4x its size in memory; larger blocks are no faster.
_MAX_DECOMPRESSED_BYTES = 8 << 20


def search_tiles(
    queries: DataFrame,
    query_stats: TableStats,
    items: DataFrame,
    item_stats: TableStats,
    k: int,
    metric: Metric,
    keep_ties: bool = False,
    scored: Accumulator | None = None,
) -> DataFrame:
    """Find each query's ``k`` nearest items, given rows from ``as_queries`` and ``as_items``."""
    num_tasks = task_count(items.sparkSession)
    num_query_blocks = _count_small_blocks(query_stats)
    num_item_blocks = _count_small_blocks(item_stats)
    query_blocks = checkpoint(
        _packed(queries, "query", num_query_blocks, _QUERIES_PER_BATCH)
    )
    state_bytes = query_blocks.selectExpr("coalesce(sum(length(content)), 0)").first()[
        0
    ]
    state_bytes += query_stats.rows * k * _BYTES_PER_HIT
    num_slices = min(
        num_query_blocks,
        math.ceil(max(state_bytes / block_bytes(items), num_tasks / num_item_blocks)),
    )
    num_lanes = min(
        num_item_blocks,
        math.ceil(max(item_stats.blocks / _BLOCKS_PER_LANE, num_tasks / num_slices)),
    )

    def replicate_blocks(
        blocks: DataFrame, side: str, num_groups: int, num_replicas: int, tile_expr: str
    ) -> DataFrame:
        coordinates = (
            f"block % {num_groups} AS own",
            f"explode(sequence(0L, {num_replicas - 1})) AS other",
        )
        replicated = blocks.selectExpr("content", *coordinates)
        return replicated.selectExpr(
            f"{tile_expr} AS tile", f"'{side}' AS side", "content"
        )

    def update_top_k(
        query_states: list[tuple[bytes, TopKAccumulator]], content: pa.Buffer
    ) -> None:
        item_index = PooledBlocks(_decompress_block(content), metric, scored)
        for compressed, top_k in query_states:
            top_k.meet(_decompress_block(compressed), item_index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for _, blocks in groupby(rows, itemgetter(0)):
            query_states = []
            for _, side, content in blocks:
                if side.as_py() == "queries":
                    compressed = content.as_py()
                    query_states.append(
                        (
                            compressed,
                            TopKAccumulator(_decompress_block(compressed), keep_ties),
                        )
                    )
                else:
                    update_top_k(query_states, content.as_buffer())
                    pa.default_memory_pool().release_unused()
            for _, top_k in query_states:
                yield from top_k.batches()

    item_blocks = _packed(items, "item", num_item_blocks)
    tiles = replicate_blocks(
        query_blocks, "queries", num_slices, num_lanes, f"own * {num_lanes} + other"
    ).union(
        replicate_blocks(
            item_blocks, "items", num_lanes, num_slices, f"other * {num_lanes} + own"
        )
    )
    num_partitions = min(num_slices * num_lanes, num_tasks * _PARTITIONS_PER_CORE)
    partitioned = tiles.repartitionById(
        num_partitions, (tiles["tile"] % num_partitions).cast("int")
    )
    queries_first = partitioned.sortWithinPartitions(
        ["tile", "side"], ascending=[True, False]
    )
    candidates = queries_first.mapInArrow(search_partition, hit_schema(queries, items))
    return best_of_all_tasks(candidates, k, keep_ties)


def _count_small_blocks(stats: TableStats) -> int:
    return max(stats.blocks, math.ceil(stats.bytes / _MAX_DECOMPRESSED_BYTES))


def _packed(
    rows: DataFrame, key: str, blocks: int, portion_rows: int | None = None
) -> DataFrame:
    """Hash-partition rows into compressed blocks, returned as ``block, content``.

    Each block is sorted by key and split into batches of at most ``portion_rows``, if given. Block
    assignment depends only on the key, so task retries are deterministic.
    """

    def compress_batches(block: pa.Table) -> pa.Table:
        table = block.drop_columns("block")
        num_rows = block.num_rows
        batch_size = math.ceil(
            num_rows / math.ceil(num_rows / (portion_rows or num_rows))
        )
        contents = [
            _compress_block(table.slice(start, batch_size))
            for start in range(0, num_rows, batch_size)
        ]
        return pa.table({"block": block["block"][: len(contents)], "content": contents})

    partitioned = repartition_across_cores(
        rows.selectExpr("*", f"pmod(xxhash64({key}), {blocks}) AS block"), "block"
    )
    ordered = partitioned.sortWithinPartitions("block", key)
    return ordered.groupBy("block").applyInArrow(
        compress_batches, "block bigint, content binary"
    )


def _compress_block(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _decompress_block(content: bytes | pa.Buffer) -> pa.Table:
    """Decompress a block on the task thread, as each Arrow thread would retain a block's memory."""
    return pa.ipc.open_stream(
        content, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
