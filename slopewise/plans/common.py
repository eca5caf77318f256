"""Derived tables shared by most jobs.

Each is checkpointed because it is much smaller than its source JSON or log and jobs read it
several times. Instead of the JSON, the input directory may contain the ``slope_features`` and
``activity`` tables written by the ``slope_features`` and ``session_activity`` jobs.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slopewise.models.registry import (
    SLOPE_CLUSTER,
    SLOPE_REDUCTION,
    Model,
    ModelRegistry,
)
from slopewise.models.scoring import projection_exprs, with_cluster
from slopewise.operators import piste_texts
from slopewise.operators.features import (
    SLOPE_ATTRIBUTES,
    complete_pistes,
    valid_slopes,
    with_slope_features,
)
from slopewise.operators.history import (
    History,
    count_activity_segments,
    count_segments,
    with_visit_counts,
)
from slopewise.retrieval.embedding import Embedder, embedding
from slopewise.session import repartition_across_cores, checkpoint, run_concurrently
from slopewise.sources.catalog import get_slope_listings
from slopewise.sources.inputs import has_input, read_input
from slopewise.sources.outputs import OutputStore
from slopewise.sources.records import count_conversion_failures
from slopewise.sources.sessions import (
    explode_segments,
    parse_sessions,
    find_malformed_sessions,
)

# About 30 MB as a broadcast join hash table.
_MAX_BROADCAST_SLOPES = 1 << 17


def read_valid_slopes(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = SLOPE_ATTRIBUTES
) -> DataFrame:
    """Lazily read the valid slopes without features, for jobs that scan them only once."""
    if not has_input(spark, data_dir, "catalog_documents"):
        return load_slopes(spark, data_dir).drop("features")
    documents = read_input(spark, data_dir, "catalog_documents")
    return valid_slopes(get_slope_listings(documents), attributes)


def load_slopes(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = SLOPE_ATTRIBUTES
) -> DataFrame:
    """Load the valid slopes with their ``features``."""
    if not has_input(spark, data_dir, "catalog_documents"):
        return OutputStore(spark, data_dir).read("slope_features")
    return with_slope_features(
        checkpoint(read_valid_slopes(spark, data_dir, attributes))
    )


def load_clustered_slopes(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = SLOPE_ATTRIBUTES
) -> DataFrame:
    """Load the valid slopes with ``features`` and the ``cluster`` assigned by the deployed model."""
    slopes, model = run_concurrently(
        spark,
        lambda: load_slopes(spark, data_dir, attributes),
        lambda: ModelRegistry(spark, data_dir).load(SLOPE_CLUSTER),
    )
    return with_cluster(slopes, model)


def load_mapped_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clustered slopes with ``x, y`` and ``model_id`` from the deployed projection."""
    slopes, model = run_concurrently(
        spark,
        lambda: load_clustered_slopes(spark, data_dir),
        lambda: ModelRegistry(spark, data_dir).load(SLOPE_REDUCTION),
    )
    x, y = projection_exprs(model)
    return slopes.selectExpr(
        "*",
        f"{model.model_id}L AS model_id",
        f"round({x}, 6) AS x",
        f"round({y}, 6) AS y",
    )


def write_activity(
    outputs: OutputStore, raw_sessions: DataFrame, carried: Sequence[str]
) -> DataFrame:
    """Parse the sessions once and write the activity, quarantine and conversion failure tables.

    The parsed data is several times larger than the input. Staging it in the shared directory lets
    Spark read it back in normal-sized splits, and the quarantine query skips the segments entirely.
    """
    parsed_sessions = (
        OutputStore(outputs.spark)
        .table("parsed_sessions")
        .replace(parse_sessions(raw_sessions))
    )
    activity = outputs.table("activity").replace(
        explode_segments(parsed_sessions, carried=carried)
    )
    outputs.table("sessions_quarantine").replace(
        find_malformed_sessions(parsed_sessions)
    )
    outputs.table("activity_unconverted").replace(count_conversion_failures(activity))
    return activity


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the segment counts per persona and id."""
    if not has_input(spark, data_dir, "ski_sessions"):
        return checkpoint(
            count_activity_segments(OutputStore(spark, data_dir).read("activity"))
        )
    return checkpoint(count_segments(read_input(spark, data_dir, "ski_sessions")))


def load_history(
    spark: SparkSession,
    data_dir: str,
    slope_loader: Callable[[], DataFrame] | None = None,
) -> History:
    """Count all personas' visits while ``slope_loader`` (default: :func:`load_slopes`) runs."""
    slope_loader = slope_loader or partial(load_slopes, spark, data_dir)

    def load_and_count_slopes() -> tuple[DataFrame, int]:
        slopes = slope_loader()
        return slopes, slopes.count()

    (slopes, num_slopes), counts = run_concurrently(
        spark, load_and_count_slopes, lambda: load_counts(spark, data_dir)
    )
    return History(slopes, counts, many_slopes=num_slopes > _MAX_BROADCAST_SLOPES)


def load_clustered_history(
    spark: SparkSession, data_dir: str, named: bool = True
) -> History:
    """Load all personas' visit history, with each slope's ``cluster`` from the deployed model."""
    attributes = [column for column in SLOPE_ATTRIBUTES if named or column != "name"]
    return load_history(
        spark, data_dir, lambda: load_clustered_slopes(spark, data_dir, attributes)
    )


def with_clusters(history: History, model: Model) -> History:
    """Return a copy of ``history`` with the slopes assigned to the clusters of ``model``."""
    return replace(history, slopes=checkpoint(with_cluster(history.slopes, model)))


def read_visited_pistes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily read the complete pistes with their ``features`` and ``visits``."""
    pistes = complete_pistes(read_input(spark, data_dir, "pistes"))
    return with_visit_counts(pistes, read_input(spark, data_dir, "piste_visits"))


def load_pistes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``id, features, visits`` and the given columns for the complete pistes."""
    pistes = read_visited_pistes(spark, data_dir)
    return checkpoint(pistes.selectExpr("id", "features", "visits", *columns))


def embed_pistes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    text_format: str,
    embedder: Embedder,
) -> DataFrame:
    """Write the full catalog with the ``embedding`` of each piste's text in ``text_format``."""
    pistes_with_text = piste_texts.FORMS[text_format](
        repartition_across_cores(read_input(spark, data_dir, "pistes"), "id")
    )
    embeddings = pistes_with_text.withColumn("embedding", embedding("text", embedder))
    return OutputStore(spark, out_dir).table("piste_embeddings").replace(embeddings)


def output_registry(spark: SparkSession, out_dir: str | None) -> ModelRegistry:
    """Return the registry where a job saves the models it trains."""
    return ModelRegistry(spark, OutputStore(spark, out_dir).path)
