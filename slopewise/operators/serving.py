"""Serve profile-based recommendations for requests with per-request options."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from slopewise.operators.history import History
from slopewise.operators.neighbors.exact import build_index
from slopewise.operators.neighbors.index import Index
from slopewise.operators.recommenders import DEFAULT_COUNT
from slopewise.session import checkpoint, run_concurrently

_REQUEST_COLUMNS = [
    "persona_guid",
    "not_skied_only",
    "usual_region",
    "num_recommendations",
]


def serving_profiles(history: History) -> DataFrame:
    """Return the persona columns needed for serving: ``persona_guid, profile, region_id``."""
    return history.with_usual_region(
        history.profiles().select("persona_guid", "profile")
    )


def serving_slopes(history: History, extra_column: str = "features") -> DataFrame:
    """Return the slope columns needed for serving: ``pid, region_id, skied`` and ``extra_column``."""
    skied = history.skied_ids().selectExpr("pid", "true AS skied")
    return history.slopes.join(skied, "pid", "left").selectExpr(
        "pid", "region_id", "skied IS NOT NULL AS skied", extra_column
    )


def pool_name(not_skied_only: str, usual_region: str) -> str:
    """Build the SQL for a candidate pool key, which is null if a required ``region_id`` is null."""
    scope = f"if({not_skied_only}, 'new', 'all')"
    return f"concat({scope}, if({usual_region}, concat('/', region_id), ''))"


# Candidate pools for requests without a region filter.
GLOBAL_POOLS = ("new", "all")
REQUEST_POOL_EXPR = f"{pool_name('not_skied_only', 'usual_region')} AS pool"


def explode_pools(slopes: DataFrame) -> DataFrame:
    """Explode the output of :func:`serving_slopes` into one row per slope and eligible ``pool``.

    Encoding the filters as a key lets one join or search serve requests with different filters.
    """
    all_slope_pools = [pool_name("false", regional) for regional in ("false", "true")]
    unskied_pools = [
        f"if(skied, NULL, {pool_name('true', regional)})"
        for regional in ("false", "true")
    ]
    return slopes.selectExpr(
        "*", f"explode(array({', '.join(all_slope_pools + unskied_pools)})) AS pool"
    )


class TasteServer:
    """Serve recommendations from stored profiles and slopes, reusing one index across requests.

    With ``lazy``, results are only computed when they are read.
    """

    def __init__(self, profiles: DataFrame, slopes: DataFrame, lazy: bool = False):
        self.profiles = profiles
        self._lazy = lazy
        self.items = explode_pools(slopes).selectExpr(
            "pool", "pid AS item", "features AS vector"
        )

    @cached_property
    def index(self) -> Index:
        """The nearest-neighbor index over the slopes."""
        return build_index(self.items, lazy=self._lazy)

    @classmethod
    def of(
        cls, history: History, requests: DataFrame | None = None, lazy: bool = False
    ) -> "TasteServer":
        """Create a job-scoped server for all personas, or only those in ``requests`` if given."""
        scoped_history = history
        if requests is not None:
            request_personas = requests.select("persona_guid").distinct()
            counts = history.counts.join(request_personas, "persona_guid", "left_semi")
            scoped_history = replace(history, counts=counts)
        profiles, slopes = run_concurrently(
            history.slopes.sparkSession,
            lambda: checkpoint(serving_profiles(scoped_history)),
            lambda: checkpoint(serving_slopes(history)),
        )
        return cls(profiles, slopes, lazy)

    def answer_calls(self, distinct_requests: DataFrame) -> DataFrame:
        """Add ``rank, pid, distance`` to deduplicated requests already joined to their profiles."""
        queries = distinct_requests.selectExpr(
            f"struct({', '.join(_REQUEST_COLUMNS)}) AS query",
            "profile AS vector",
            "num_recommendations AS k",
            REQUEST_POOL_EXPR,
        )
        return self.index.search(queries).selectExpr(
            "query.*", "rank", "item AS pid", "distance"
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return ``request_id, rank, persona_guid, pid, distance``; duplicates share one search."""
        requests = _with_defaults(requests)
        distinct_requests = (
            requests.select(*_REQUEST_COLUMNS)
            .distinct()
            .join(self.profiles, "persona_guid")
        )
        responses = requests.join(
            self.answer_calls(distinct_requests), _REQUEST_COLUMNS
        )
        return responses.select("request_id", "rank", "persona_guid", "pid", "distance")

    def unanswered(self, requests: DataFrame) -> DataFrame:
        """Return ``request_id, persona_guid, reason`` for each request with no recommendations."""
        reason_expr = """CASE
            WHEN num_recommendations < 1 THEN 'count_below_one'
            WHEN persona_guid IS NULL THEN 'no_persona'
            WHEN profile IS NULL THEN 'no_visits'
            WHEN pool IS NULL THEN 'no_usual_region'
            WHEN count IS NULL THEN 'no_candidates'
        END"""
        return (
            _with_defaults(requests)
            .join(self.profiles, "persona_guid", "left")
            .selectExpr("*", REQUEST_POOL_EXPR)
            .join(self.items.groupBy("pool").count(), "pool", "left")
            .selectExpr("request_id", "persona_guid", f"{reason_expr} AS reason")
            .filter("reason IS NOT NULL")
        )


def _with_defaults(requests: DataFrame) -> DataFrame:
    return requests.selectExpr(
        "request_id",
        "persona_guid",
        "coalesce(not_skied_only, true) AS not_skied_only",
        "coalesce(usual_region, false) AS usual_region",
        f"coalesce(num_recommendations, {DEFAULT_COUNT}) AS num_recommendations",
    )
