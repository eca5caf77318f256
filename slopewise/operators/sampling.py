"""Seeded sampling that is deterministic regardless of input order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.draws import sample_distinct_positions, uniform
from slopewise.operators.ranking import number_rows, top_rows


def random_order_expr(key: str, seed: int) -> str:
    """Build SQL for the random sort key used by :func:`sample_rows_per_group`."""
    return uniform(seed, "row", key)


def sample_rows_per_group(
    df: DataFrame, group_keys: Sequence[str], key: str, count: int, seed: int
) -> DataFrame:
    """Sample ``count`` rows per group without replacement, numbered by ``pick``."""
    order_by = f"{random_order_expr(key, seed)}, {key}"
    return top_rows(df, group_keys, order_by, count).withColumnRenamed("rank", "pick")


class SamplingPools:
    """Candidate pools of any size that many requests can sample from independently.

    Members are numbered within their pool and each request samples positions, so the lookup is an
    equi-join with one row per sampled member rather than a cross join.
    """

    def __init__(self, members: DataFrame, member_col: str, keys: Sequence[str]):
        self._keys = list(keys)
        valid = members.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        self.members = number_rows(
            valid.select(*keys, member_col), keys, [member_col], "position"
        )
        self.sizes = self.members.groupBy(*keys).agg(F.expr("count(*) AS candidates"))

    def draw(
        self, requests: DataFrame, request_key: str, count: int, seed: int
    ) -> DataFrame:
        """Sample ``count`` members per request, adding ``pick`` and pool size ``candidates``."""
        positions = sample_distinct_positions(
            seed, request_key, f"{count:d}", "candidates"
        )
        return (
            requests.join(self.sizes, self._keys)
            .selectExpr("*", f"posexplode({positions}) AS (earlier_picks, position)")
            .join(self.members, [*self._keys, "position"])
            .selectExpr(
                "* EXCEPT (earlier_picks, position)", "earlier_picks + 1 AS pick"
            )
        )


def _cluster_random_expr(seed: int) -> str:
    return uniform(seed, "cluster", "persona_guid", "cluster")


def sample_cluster(
    cluster_visits: DataFrame, seed: int, proportional: bool = False
) -> DataFrame:
    """Return each persona's total ``visits`` and one sampled ``cluster``, weighted by visits.

    By default, the cluster with the largest product of visits and a uniform random number is
    selected, which oversamples the most visited one: counts 3, 6 and 1 give probabilities 13/54,
    40/54 and 1/54. With ``proportional`` they are 3/10, 6/10 and 1/10 (Efraimidis and Spirakis,
    2006).
    """
    random_expr = _cluster_random_expr(seed)
    priority = (
        f"ln({random_expr}) / visits" if proportional else f"visits * {random_expr}"
    )
    return cluster_visits.groupBy("persona_guid").agg(
        F.expr("sum(visits) AS visits"),
        F.expr(f"min(struct(-({priority}), cluster)).cluster AS cluster"),
    )


def explain_cluster_sampling(affinity: DataFrame, seed: int) -> DataFrame:
    """Return the steps of :func:`sample_cluster`: random order, draws and cumulative share.

    Each window holds one row per cluster for a persona, regardless of its visit count.
    """
    persona_window = "PARTITION BY persona_guid"
    random_window = f"{persona_window} ORDER BY {uniform(seed, 'order', 'persona_guid', 'cluster')}, cluster"
    draws = affinity.selectExpr(
        "*", f"{_cluster_random_expr(seed)} AS draw"
    ).selectExpr(
        "*",
        f"row_number() OVER ({random_window}) AS row_no",
        f"sum(weight * draw) OVER ({random_window} ROWS UNBOUNDED PRECEDING) AS running",
    )
    return draws.selectExpr(
        "persona_guid",
        "cluster",
        "weight",
        f"max(row_no) OVER ({persona_window}) AS total",
        "row_no",
        "draw",
        f"running / max(running) OVER ({persona_window}) AS cumulative",
        f"row_number() OVER ({persona_window} ORDER BY visits * draw DESC, cluster) = 1 AS chosen",
    )
