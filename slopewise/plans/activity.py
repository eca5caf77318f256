"""Jobs that build the activity table, visit histories and per-persona aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.vectors import round_elements
from slopewise.operators.features import (
    IS_COMPLETE_PISTE,
    IS_COMPLETE_SLOPE,
    SLOPE_ATTRIBUTES,
)
from slopewise.operators.history import (
    PROFILE_DECIMALS,
    History,
    count_segments,
    with_visit_counts,
)
from slopewise.operators.ranking import number_rows, explode_range
from slopewise.plans.common import (
    load_clustered_history,
    load_history,
    read_valid_slopes,
    write_activity,
)
from slopewise.session import checkpoint
from slopewise.sources import records, sessions
from slopewise.sources.catalog import parse_slope_listings, get_slope_listings
from slopewise.sources.inputs import read_input
from slopewise.sources.outputs import OutputStore

# 2^14 registers give a standard error of 0.8%, and low cardinalities are almost exact.
_SKETCH_PRECISION = 14


def session_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode all sessions into the activity table, with one typed row per slope or lift segment.

    Sessions with malformed JSON are quarantined, and type conversion failures are reported.
    """
    raw_sessions = read_input(spark, data_dir, "ski_sessions")
    return write_activity(
        OutputStore(spark, out_dir), raw_sessions, ["persona_guid"]
    ).drop("unconverted")


def unconverted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the session and catalog values that fail conversion to their column's type."""
    parsed_sessions = sessions.parse_sessions(
        read_input(spark, data_dir, "ski_sessions")
    )
    parsed_by_source = {
        "activity": sessions.explode_segments(parsed_sessions),
        "slopes": parse_slope_listings(
            read_input(spark, data_dir, "catalog_documents")
        ),
    }
    activity_failures, slope_failures = (
        records.count_conversion_failures(df).selectExpr(f"'{source}' AS source", "*")
        for source, df in parsed_by_source.items()
    )
    return activity_failures.union(slope_failures)


def persona_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of active personas. A null GUID counts as one persona."""
    guids = _read_activity(spark, data_dir, "id").select("persona_guid").distinct()
    return guids.selectExpr("count(*) AS personas")


def approx_persona_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active personas per ski area and, by merging the HLL sketches, overall."""
    sketch_expr = (
        f"hll_sketch_agg(xxhash64(persona_guid), {_SKETCH_PRECISION}) AS sketch"
    )
    return (
        _read_activity(spark, data_dir, "ski_area_id")
        .filter("persona_guid IS NOT NULL")
        .groupBy("ski_area_id")
        .agg(F.expr("count(*) AS segments"), F.expr(sketch_expr))
        .selectExpr("segments", "sketch", "stack(2, 'area', ski_area_id, 'all', NULL)")
        .union(spark.sql("SELECT 0L, binary(NULL), 'all', string(NULL)"))
        .toDF("segments", "sketch", "scope", "ski_area_id")
        .groupBy("scope", "ski_area_id")
        .agg(
            F.expr("sum(segments) AS segments"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS personas"),
        )
    )


def visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join segments of all types to the valid slopes on id."""
    segments = _read_activity(spark, data_dir, "id", "segment_type", "start_time")
    visits = segments.withColumnRenamed("id", "pid").join(
        _load_valid_slopes(spark, data_dir), "pid"
    )
    return visits.selectExpr(
        "persona_guid", "segment_type", "start_time", "pid", *SLOPE_ATTRIBUTES
    )


def ordered_history(
    spark: SparkSession, data_dir: str, personas: Sequence[str] | None = None
) -> DataFrame:
    """List each persona's visits with their cluster, numbered in order of slope color, then id."""
    slope_columns = ("pid", "cluster", "slope_type", "difficulty", "name")
    visits = load_clustered_history(spark, data_dir).of(personas).visits()
    visit_counts = visits.selectExpr("persona_guid", "visits", *slope_columns)
    running_totals = number_rows(
        visit_counts, ["persona_guid"], ["slope_type", "pid"], "last", "visits"
    )
    exploded_visits = explode_range(
        running_totals, "last - visits + 1", "last", "row_no"
    )
    return exploded_visits.selectExpr("persona_guid", "row_no", *slope_columns)


def distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct valid slopes that each persona has skied, with visit counts."""
    return (
        _load_history_without_features(spark, data_dir)
        .visits()
        .select("persona_guid", "pid", "visits")
    )


def taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each persona's taste profile: the mean feature vector of its visits."""
    profile_expr = f"{round_elements('profile', PROFILE_DECIMALS)} AS profile"
    return (
        load_history(spark, data_dir)
        .profiles()
        .selectExpr("persona_guid", "visits", profile_expr)
    )


def persona_usual_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the region in which each persona has skied the most distinct slopes."""
    return _load_history_without_features(spark, data_dir).usual_regions()


def unvisited_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid slopes with no visits, which are the default recommendation candidates."""
    return (
        _load_history_without_features(spark, data_dir)
        .unvisited()
        .selectExpr("pid", *SLOPE_ATTRIBUTES)
    )


def unmatched_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segments by catalog join outcome, showing how many are dropped and why."""
    slope_validity = (
        get_slope_listings(read_input(spark, data_dir, "catalog_documents"))
        .groupBy(F.expr("pid AS id"))
        .agg(F.expr(f"bool_or({IS_COMPLETE_SLOPE}) AS valid"))
    )
    outcome_expr = """CASE
        WHEN id IS NULL THEN 'no_id'
        WHEN valid THEN 'valid_slope'
        WHEN NOT valid THEN 'incomplete_slope'
        ELSE 'unknown_id'
    END"""
    return (
        _read_activity(spark, data_dir, "id", "segment_type")
        .groupBy("segment_type", "id")
        .count()
        .join(slope_validity, "id", "left")
        .groupBy("segment_type", F.expr(f"{outcome_expr} AS outcome"))
        .agg(F.expr("sum(count) AS segments"), F.expr("count(id) AS ids"))
    )


def visits_by_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits to complete pistes, and the pistes visited, for each difficulty."""
    pistes = read_input(spark, data_dir, "pistes").filter(IS_COMPLETE_PISTE)
    return (
        with_visit_counts(pistes, read_input(spark, data_dir, "piste_visits"))
        .filter("visits > 0")
        .groupBy("slope_cat")
        .agg(F.expr("sum(visits) AS visits"), F.expr("count(*) AS pistes"))
    )


def _read_activity(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return sessions.activity(read_input(spark, data_dir, "ski_sessions"), *columns)


def _load_valid_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the valid slopes, since Spark's skew join handling needs freshly shuffled inputs."""
    return checkpoint(read_valid_slopes(spark, data_dir))


def _load_history_without_features(spark: SparkSession, data_dir: str) -> History:
    """Load the visit history without features, for jobs that scan the sessions only once."""
    counts = count_segments(read_input(spark, data_dir, "ski_sessions"))
    return History(_load_valid_slopes(spark, data_dir), counts)
