"""Generate SQL for exact Euclidean k-nearest-neighbor search over low-dimensional vectors.

The arguments of a SQL function are unknown when Python plans the search, so the queries cannot be
profiled or checkpointed. Small item tables are broadcast and searched by a UDF. Larger ones are
indexed as a tree of cells that each query traverses with equi-joins: at each level it keeps only
the cells that can still contain a neighbor, so its cost is logarithmic in the number of items. A
broadcast sample provides an initial upper bound on the k-th neighbor's distance, so most cells are
pruned as they are expanded and are never shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.draws import DEFAULT_SEED, uniform
from slopewise.functions.vectors import number, vector_of, z_order
from slopewise.operators.neighbors.broadcast import BroadcastIndex
from slopewise.operators.neighbors.cells import compute_table_stats
from slopewise.operators.neighbors.exact import (
    BROADCAST_BYTES_SETTING,
    broadcast_limit,
    can_broadcast,
)
from slopewise.operators.neighbors.geometry import EUCLIDEAN, RESOLUTION
from slopewise.operators.neighbors.index import as_items
from slopewise.operators.ranking import number_rows
from slopewise.session import checkpoint, task_count

FAN_OUT = 16
MAX_TREE_WIDTH = 6

_IS_FINITE = "size(vector) > 0 AND forall(vector, x -> abs(x) < double('inf'))"
_ANALYZER_ITERATIONS_SETTING = "spark.sql.analyzer.maxIterations"
_ITERATIONS_PER_LEVEL = 25
_QUERY_STRUCT = "struct(pool, vector, k, cast(array() AS array<bigint>) AS skip)"


def build_search_sql(items: DataFrame, name: str, queries_sql: str) -> str:
    """Build SQL that returns ``query, rank, item, distance`` for each query's nearest items.

    ``queries_sql`` selects ``query, vector, k``, and ``items`` has an integer ``item`` and a
    ``vector``. Null, empty and non-finite vectors are ignored on both sides, as are queries with a
    different dimension. Raises ``ValueError`` if the items are both too large to broadcast and too
    high-dimensional for a tree.
    """
    items = checkpoint(as_items(items.filter(_IS_FINITE)))
    stats = compute_table_stats(items)
    is_valid = f"size(vector) = {stats.width} AND {_IS_FINITE}"
    valid_queries = f"SELECT *, '' AS pool FROM ({queries_sql}) WHERE {is_valid}"
    if can_broadcast(items, stats):
        return build_broadcast_search_sql(
            BroadcastIndex(items, EUCLIDEAN, stats), name, valid_queries
        )
    if stats.width > MAX_TREE_WIDTH:
        raise ValueError(
            f"{stats.bytes} bytes of wide vectors are too many to search from SQL;"
            f" raise {BROADCAST_BYTES_SETTING} or search them as a DataFrame"
        )
    max_abs = items.selectExpr(
        "max(greatest(array_max(vector), -array_min(vector)))"
    ).first()[0]
    return CellTree(items, stats.width, name, [""], span=2.01 * max_abs or 1).search(
        valid_queries
    )


def build_broadcast_search_sql(
    index: BroadcastIndex, name: str, queries_sql: str
) -> str:
    """Build SQL that searches a broadcast index and returns ``query, rank, item, distance``.

    ``queries_sql`` selects ``query, pool, vector, k``. Registers a UDF called ``name``. Item keys
    must be integers.
    """
    index.spark.udf.register(name, index.function())
    valid_queries = f"({queries_sql}) WHERE k > 0 AND isnotnull(pool)"
    return f"SELECT query, inline({name}({_QUERY_STRUCT})) FROM {valid_queries}"


class CellTree:
    """Spatial index of ``pool, item, vector`` rows, with one view per level from ``<name>_1`` up.

    Each row is a cell with its ``children``: nearby items on level 1, and the bounding boxes and
    first members of nearby cells on higher levels. Vectors have up to six dimensions, with most
    values in a range of size ``span`` around 0.

    Most queries target the ``busy_pools``, which would skew the joins on their upper cells. Those
    cells are salted: each is replicated in proportion to its share of all tasks, and a query's
    hash selects one replica.
    """

    def __init__(
        self,
        items: DataFrame,
        width: int,
        name: str,
        busy_pools: Sequence[str],
        span: float = 2,
    ):
        self._name = name
        self._axes = range(width)
        self._tasks = task_count(items.sparkSession)
        self._is_busy = f"pool IN ({', '.join(map(repr, busy_pools))})"
        keyed = items.withColumn(
            "z", F.expr(_gray_rank(z_order("vector", span, [0.5] * width)))
        )
        numbered = number_rows(keyed, ["pool"], ["z", "vector", "item"], "place")
        pool_sizes = items.groupBy("pool").agg(F.expr("count(*) AS pool_size"))
        max_pool_size = pool_sizes.selectExpr("coalesce(max(pool_size), 1)").first()[0]
        self.levels = max(math.ceil(math.log2(max_pool_size) / math.log2(FAN_OUT)), 1)
        _raise_analyzer_limit(items.sparkSession, self.levels)
        self._first_reach = _sample_bound_sql(items, f"{name}_sample")

        nodes = numbered.join(pool_sizes, "pool").selectExpr(
            "pool",
            "pool_size",
            "struct(place - 1 AS cell, 1L AS size, vector AS low, vector AS high,"
            " item AS first, vector AS sample, 1L AS copies) AS child",
        )
        for level in range(1, self.levels + 1):
            cells = checkpoint(self._gathered(nodes))
            salt = "explode(sequence(0L, child.copies - 1)) AS salt"
            salted_cells = cells.selectExpr("pool", "child.cell", "children", salt)
            salted_cells.createOrReplaceTempView(f"{name}_{level}")
            nodes = cells.drop("children")

    def search(self, queries_sql: str) -> str:
        """Build SQL that searches the tree and returns ``query, rank, item, distance``.

        ``queries_sql`` selects ``query, pool, vector, k``.
        """
        roots = f"0L AS cell, if({self._is_busy}, {self._tasks}, 1) AS copies"
        valid_queries = f"({queries_sql}) WHERE k > 0 AND isnotnull(pool)"
        bound = f"{self._first_reach} reach"
        frontier = (
            f"SELECT query, pool, vector, k, {roots}, {bound} FROM {valid_queries}"
        )
        for level in range(self.levels, 1, -1):
            frontier = self._in_reach(self._opened(frontier, level))
        distance = self._length("child.low[{0}] - vector[{0}]")
        return f"""
            SELECT query, rank, item, distance
            FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY distance, item) AS rank
                  FROM (SELECT query, k, reach, child.first AS item, {distance} AS distance
                        FROM ({self._opened(frontier, 1)}))
                  WHERE (struct(distance, item) > reach) IS NOT TRUE)
            WHERE rank <= k"""

    def _gathered(self, nodes: DataFrame) -> DataFrame:
        """Group consecutive nodes as ``children`` of a parent cell, summarized in ``child``."""
        low, high = (
            vector_of(f"{agg_func}(child.{corner}[{axis}])" for axis in self._axes)
            for agg_func, corner in (("min", "low"), ("max", "high"))
        )
        sample = vector_of(
            f"min_by(child.sample[{axis}], child.first)" for axis in self._axes
        )
        summary = f"""struct(
            min(child.cell) DIV {FAN_OUT} AS cell, sum(child.size) AS size,
            {low} AS low, {high} AS high, min(child.first) AS first, {sample} AS sample,
            if({self._is_busy}, ceil({self._tasks} * sum(child.size) / pool_size), 1) AS copies)"""
        grouped = nodes.groupBy(
            "pool", "pool_size", F.expr(f"child.cell DIV {FAN_OUT} AS run")
        )
        return grouped.agg(
            F.expr(f"{summary} AS child"), F.expr("collect_list(child) AS children")
        )

    def _opened(self, frontier: str, level: int) -> str:
        return f"""
            SELECT query, pool, vector, k, reach, explode(children) AS child
            FROM (SELECT *, pmod(xxhash64(query), copies) AS salt FROM ({frontier}))
            JOIN {self._name}_{level} USING (pool, cell, salt)"""

    def _in_reach(self, children_sql: str) -> str:
        """Build SQL that prunes cells that cannot contain a nearest neighbor.

        Neighbors are ordered by distance and key. ``near`` is a lower bound on that pair for all
        members of a cell, and ``sample`` is an actual member, so the k-th sample is an upper bound
        on the k-th neighbor. Comparing keys too means only the first of many duplicates are
        expanded.
        """
        box_gap = (
            "greatest(child.low[{0}] - vector[{0}], vector[{0}] - child.high[{0}], 0)"
        )
        delta = "child.sample[{0}] - vector[{0}]"
        bound = (
            "least(reach, min(if(turn = k, sample, NULL)) OVER (PARTITION BY query))"
        )
        return f"""
            SELECT query, pool, vector, k, cell, copies, bound AS reach
            FROM (
                SELECT *, {bound} AS bound
                FROM (
                    SELECT *, row_number() OVER (PARTITION BY query ORDER BY sample) AS turn
                    FROM (
                        SELECT query, pool, vector, k, reach, child.cell, child.copies,
                            struct({self._length(box_gap)} AS distance, child.first AS item) AS near,
                            struct({self._length(delta)} AS distance, child.first AS item) AS sample
                        FROM ({children_sql}))
                    WHERE (near > reach) IS NOT TRUE))
            WHERE (near > bound) IS NOT TRUE"""

    def _length(self, component: str) -> str:
        """Build SQL for the L2 norm, to six decimals, of ``component`` over each axis ``{0}``."""
        sum_of_squares = " + ".join(
            f"pow({component.format(axis)}, 2)" for axis in self._axes
        )
        return f"floor(sqrt({sum_of_squares}) * 1e6 + 0.5) / 1e6"


def _sample_bound_sql(items: DataFrame, name: str) -> str:
    """Build SQL for a ``distance, item`` upper bound on a query's true k nearest neighbors.

    The bound is just beyond the k-th nearest sampled item, or null if there is none. Registers a
    UDF called ``name``.
    """
    items = as_items(items)
    fraction = number(
        broadcast_limit(items) / 2 / max(compute_table_stats(items).bytes, 1)
    )
    sample = items.filter(
        f"{uniform(DEFAULT_SEED, 'reach', 'pool', 'item')} < {fraction}"
    )
    stats = compute_table_stats(sample)
    if not stats.rows:
        return "NULL"
    items.sparkSession.udf.register(
        name, BroadcastIndex(sample, EUCLIDEAN, stats).function()
    )
    upper_bound = (
        f"struct(hit.distance + {number(2 * RESOLUTION)} AS distance, hit.item AS item)"
    )
    return f"get(transform({name}({_QUERY_STRUCT}), hit -> {upper_bound}), k - 1)"


def _raise_analyzer_limit(spark: SparkSession, levels: int) -> None:
    """Raise the analyzer iteration limit for deep trees; Spark resolves one subquery per pass."""
    if (
        int(spark.conf.get(_ANALYZER_ITERATIONS_SETTING))
        < _ITERATIONS_PER_LEVEL * levels
    ):
        spark.conf.set(_ANALYZER_ITERATIONS_SETTING, _ITERATIONS_PER_LEVEL * levels)


def _gray_rank(code: str) -> str:
    """Build SQL for the Gray code rank of ``code``.

    Consecutive codes in this order differ by one bit, which gives tighter bounding boxes.
    """
    return f"aggregate(array(1, 2, 4, 8, 16, 32), {code}, (bits, n) -> bits ^ shiftright(bits, n))"
