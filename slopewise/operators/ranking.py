"""Ranking and row numbering that stay parallel on skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.session import checkpoint, task_count

_MAX_PUSHDOWN_LIMIT = 1_000
_REPEATS_PER_ROW = 100_000


def _window_spec(keys: Sequence[str], order_by: str) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {order_by}"


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    count: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``count`` rows per group by the SQL ``order_by``, with their ``rank``.

    Spark pushes a small rank limit below the shuffle, so each task sends at most ``count`` rows
    per group, regardless of group size. For larger limits, groups are salted and the limit is
    first applied to each salt bucket.
    """
    rank_func = "rank()" if keep_ties else "row_number()"

    def limit_per_group(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        ranked = candidates.selectExpr(
            "*", f"{rank_func} OVER ({_window_spec(group_keys, order_by)}) AS rank"
        )
        return ranked.filter(f"rank <= {count:d}")

    if count > _MAX_PUSHDOWN_LIMIT:
        salted = df.selectExpr(
            "*", f"pmod(hash(*), {task_count(df.sparkSession)}) AS _salt"
        )
        df = limit_per_group(salted, [*keys, "_salt"]).drop("_salt", "rank")
    return limit_per_group(df, keys)


def first_rows(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row of each group by the SQL ``order_by``."""
    return top_rows(df, keys, order_by, 1).drop("rank")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    weight: str = "1",
) -> DataFrame:
    """Number the rows of each group from 1, in ascending order of the ``order_by`` columns.

    With a ``weight``, the result is its running total. Unlike a plain window, this never moves a
    whole group into one task: rows are range-partitioned, numbered within each partition, and
    offset by the totals of the preceding partitions. Without ``keys``, it assigns a sequential id
    across the table. Keys must not be null.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    range_keys = [*keys, "_range"]
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.expr(f"sum({weight}) AS _total"))
        .selectExpr(
            *range_keys,
            f"sum(_total) OVER ({_window_spec(keys, '_range')}) - _total AS _offset",
        )
    )
    running_total = f"sum({weight}) OVER ({_window_spec(range_keys, ', '.join(order_by))} ROWS UNBOUNDED PRECEDING)"
    return partitioned.join(offsets, range_keys).selectExpr(
        "* EXCEPT (_range, _offset)", f"_offset + {running_total} AS {output_col}"
    )


def explode_range(df: DataFrame, first: str, last: str, output_col: str) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``, stored in ``output_col``.

    Long ranges are split into chunks and rebalanced, so no array or task holds an entire range.
    """
    ranges = df.selectExpr("*", f"{first} AS _first", f"{last} AS _last")
    chunk_starts = f"explode(sequence(_first, _last, {_REPEATS_PER_ROW})) AS _start"
    chunk_end = f"least(_start + {_REPEATS_PER_ROW - 1}, _last)"
    return (
        ranges.selectExpr("*", chunk_starts)
        .hint("rebalance")
        .selectExpr(
            "* EXCEPT (_first, _last, _start)",
            f"explode(sequence(_start, {chunk_end})) {output_col}",
        )
    )
