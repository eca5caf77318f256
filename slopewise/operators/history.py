"""Derive each persona's preference profile, usual region and dominant cluster from visit history.

All results build on visit counts per persona and slope. These are pre-aggregated before the first
shuffle, so a hot key (a shared account or a popular slope) produces one row per persona-slope pair
rather than one per visit.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.vectors import divide, vector_of
from slopewise.operators.features import FEATURE_WIDTH
from slopewise.sources.sessions import activity

# Profiles are rounded to nine decimals for output; searches use the unrounded values.
PROFILE_DECIMALS = 9


def count_segments(sessions_df: DataFrame) -> DataFrame:
    """Count ``visits`` per ``persona_guid`` and ``pid`` in the sessions, including null GUIDs."""
    return count_activity_segments(activity(sessions_df, "id"))


def count_activity_segments(segments_df: DataFrame) -> DataFrame:
    """Compute the same counts as :func:`count_segments` from an activity table."""
    return segments_df.groupBy("persona_guid", F.expr("id AS pid")).agg(
        F.expr("count(*) AS visits")
    )


def with_visit_counts(pistes_df: DataFrame, piste_visits_df: DataFrame) -> DataFrame:
    """Add ``visits``, the number of logged descents matching each piste's ``rid`` (0 if none)."""
    counts_df = piste_visits_df.selectExpr("pid AS rid").groupBy("rid").count()
    return pistes_df.join(counts_df, "rid", "left").selectExpr(
        "* EXCEPT (count)", "coalesce(count, 0) AS visits"
    )


def sum_features(
    visits_df: DataFrame, keys: Sequence[str], width: int = FEATURE_WIDTH
) -> DataFrame:
    """Sum ``visits`` per group and compute ``total``, the visit-weighted sum of ``features``."""
    total_expr = vector_of(f"sum(features[{i}] * visits)" for i in range(width))
    return visits_df.groupBy(*keys).agg(
        F.expr("sum(visits) AS visits"), F.expr(f"{total_expr} AS total")
    )


def merge_totals(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates from :func:`sum_features` by ``keys``."""
    total_expr = vector_of(f"sum(total[{i}])" for i in range(FEATURE_WIDTH))
    return totals_df.groupBy(*keys).agg(
        F.expr("sum(visits) AS visits"), F.expr(f"{total_expr} AS total")
    )


def with_profile(totals_df: DataFrame) -> DataFrame:
    """Add ``profile``, the mean feature vector, to the output of :func:`sum_features`."""
    return totals_df.selectExpr("*", f"{divide('total', 'visits')} AS profile")


@dataclass(frozen=True)
class History:
    """Visit history built from valid ``slopes`` and the ``counts`` from :func:`count_segments`.

    ``personas`` filters per-persona results, but a visit by anyone still marks a slope as skied.
    ``many_slopes`` forces a sort-merge join to avoid broadcasting the slopes: Spark estimates
    their size from the compressed source JSON, which is a small fraction of their in-memory size.
    """

    slopes: DataFrame
    counts: DataFrame
    personas: Sequence[str] | None = None
    many_slopes: bool = False

    def of(self, personas: Sequence[str] | None) -> "History":
        """Return a copy that reports only on the given personas (``None`` for all)."""
        return replace(self, personas=personas)

    def visits(self) -> DataFrame:
        """Return one row per persona and valid slope visited, with ``visits`` and slope columns."""
        counts_df = self.counts.filter("persona_guid IS NOT NULL")
        if self.personas is not None:
            counts_df = counts_df.filter(
                F.col("persona_guid").isin(list(self.personas))
            )
        return counts_df.join(
            self.slopes.hint("merge") if self.many_slopes else self.slopes, "pid"
        )

    def skied_ids(self) -> DataFrame:
        """Return the distinct ids visited by anyone, including ids with no matching slope."""
        return self.counts.select("pid").distinct()

    def unvisited(self) -> DataFrame:
        """Return slopes with no visits. Visits with a null GUID also mark a slope as visited."""
        return self.slopes.join(self.skied_ids(), "pid", "left_anti")

    def profiles(self) -> DataFrame:
        """Return visit-weighted profiles as ``persona_guid, visits, total, profile``."""
        return with_profile(sum_features(self.visits(), ["persona_guid"]))

    def usual_regions(self) -> DataFrame:
        """Return the region where each persona skied the most distinct slopes (lowest id on ties)."""
        return (
            self.visits()
            .filter("region_id IS NOT NULL")
            .groupBy("persona_guid", "region_id")
            .count()
            .groupBy("persona_guid")
            .agg(
                F.expr("min(struct(-count, region_id)).region_id AS region_id"),
                F.expr("max(count) AS slopes"),
                F.expr("count(*) AS regions"),
            )
        )

    def with_usual_region(self, df: DataFrame) -> DataFrame:
        """Add each persona's usual ``region_id`` to ``df``, or null if it has none."""
        regions_df = self.usual_regions().select("persona_guid", "region_id")
        return df.join(regions_df, "persona_guid", "left")

    def cluster_visits(self) -> DataFrame:
        """Sum ``visits`` per persona and cluster. Requires a ``cluster`` column on the slopes."""
        by_cluster = self.visits().groupBy("persona_guid", "cluster")
        return by_cluster.agg(F.expr("sum(visits) AS visits"))

    def cluster_affinity(self) -> DataFrame:
        """Normalise :meth:`cluster_visits` per persona.

        ``weight`` divides visits by the number of clusters visited, and ``share`` by total visits.
        """
        return self.cluster_visits().selectExpr(
            "*",
            "visits / count(*) OVER (PARTITION BY persona_guid) AS weight",
            "visits / sum(visits) OVER (PARTITION BY persona_guid) AS share",
        )

    def dominant_clusters(self) -> DataFrame:
        """Return each persona's most visited cluster."""
        return dominant_cluster(self.cluster_visits(), ["persona_guid"])


def dominant_cluster(cluster_visits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's most visited ``cluster``, with ``cluster_visits`` and ``total_visits``.

    Ties are broken by the lowest cluster id.
    """
    return cluster_visits_df.groupBy(*keys).agg(
        F.expr("min(struct(-visits, cluster)).cluster AS cluster"),
        F.expr("max(visits) AS cluster_visits"),
        F.expr("sum(visits) AS total_visits"),
    )
