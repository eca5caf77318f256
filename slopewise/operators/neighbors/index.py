"""Base class and input schemas for exact nearest-neighbour indexes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from slopewise.operators.neighbors.cells import TableStats, key_type
from slopewise.operators.neighbors.geometry import MAX_BOXED_WIDTH, Metric


class Index(ABC):
    """Base class for exact nearest-neighbour indexes over item vectors."""

    def __init__(self, items: DataFrame, metric: Metric, stats: TableStats):
        self.spark = items.sparkSession
        self.extent = stats
        self._item_type = key_type(items, "item")
        self._metric = metric
        self._wide = stats.width > MAX_BOXED_WIDTH

    def search(
        self,
        queries: DataFrame,
        exclusions: DataFrame | None = None,
        exclude_self: bool = False,
        keep_ties: bool = False,
    ) -> DataFrame:
        """Return a lazy DataFrame of nearest neighbours, using each query's own ``k``."""
        prepared_queries = as_queries(queries, self._item_type, exclude_self)
        return self._search(prepared_queries, exclusions, keep_ties)

    @abstractmethod
    def _search(
        self, queries: DataFrame, exclusions: DataFrame | None, keep_ties: bool
    ) -> DataFrame:
        """Return the nearest neighbours of queries prepared by :func:`as_queries`."""


def as_items(items: DataFrame) -> DataFrame:
    """Project items to the ``pool, item, vector`` schema."""
    return _with_default_pool(items).select("pool", "item", "vector")


def as_queries(queries: DataFrame, item_type: str, exclude_self: bool) -> DataFrame:
    """Project queries with ``k > 0`` to the ``query, pool, vector, k, skip`` schema."""
    skip = (
        f"cast(array({'query' if exclude_self else ''}) AS array<{item_type}>) AS skip"
    )
    return (
        _with_default_pool(queries)
        .filter("k > 0")
        .selectExpr("query", "pool", "vector", "k", skip)
    )


def _with_default_pool(df: DataFrame) -> DataFrame:
    if "pool" in df.columns:
        return df.filter("pool IS NOT NULL")
    return df.selectExpr("*", "'' AS pool")
