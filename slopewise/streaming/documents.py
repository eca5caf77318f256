"""Streaming jobs for catalogue files and guide updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.operators.features import (
    SLOPE_ATTRIBUTES,
    SLOPE_MEASURES,
    maxima,
    valid_slopes,
    with_slope_features,
)
from slopewise.retrieval.chunking import DEFAULT_SPLITTER, Splitter
from slopewise.retrieval.collection import Collection
from slopewise.retrieval.embedding import DEFAULT_EMBEDDER, Embedder
from slopewise.retrieval.index import TextIndex
from slopewise.session import checkpoint, run_concurrently
from slopewise.sources.catalog import find_malformed_documents, get_slope_listings
from slopewise.sources.inputs import read_input
from slopewise.sources.outputs import KeyedTable, OutputStore
from slopewise.streaming.runner import DEFAULT_TRIGGER, Pace, read_input_stream, run


def stream_slope_features(
    spark: SparkSession,
    inbox: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Update the slope feature table as catalogue files arrive, in any order."""
    outputs = OutputStore(spark, out_dir)
    features = outputs.keyed_table("current_slope_features", "pid")
    quarantine = outputs.table("catalog_stream_quarantine")

    def process_batch(documents: DataFrame, tag: str) -> None:
        run_concurrently(
            spark,
            lambda: _upsert_slopes(
                features, valid_slopes(get_slope_listings(documents)), tag
            ),
            lambda: quarantine.append(find_malformed_documents(documents), tag),
        )

    run(
        read_input_stream(spark, inbox, "catalog_documents", pace),
        outputs,
        "catalog",
        pace,
        process_batch,
    )
    return features.read().selectExpr(
        "pid", "document_id", *SLOPE_ATTRIBUTES, "features"
    )


def stream_guide_index(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    splitter: Splitter = DEFAULT_SPLITTER,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Update the guide collection and its search index as upserts arrive, in any order."""
    outputs = OutputStore(spark, out_dir)
    collection = Collection(outputs)
    index = TextIndex(outputs, splitter, embedder)
    initial_docs = read_input(spark, data_dir, "guide_documents")
    run_concurrently(
        spark,
        lambda: collection.create(initial_docs),
        lambda: index.create(initial_docs),
    )

    def process_batch(updates: DataFrame, tag: str) -> None:
        index.refresh(collection.upsert(updates, tag))

    run(
        read_input_stream(spark, inbox, "guide_updates", pace),
        outputs,
        "guides",
        pace,
        process_batch,
    )
    chunks = index.read().join(
        collection.read().select("doc_id", "update_id"), "doc_id"
    )
    return chunks.select("doc_id", "chunk_no", "update_id", "chunk", "embedding")


def _upsert_slopes(table: KeyedTable, batch_df: DataFrame, tag: str) -> None:
    """Upsert listings that are new or supersede stored ones; rescale all only if a maximum changes.

    Rows store the maxima used to scale them, so only the buckets of the batch's slopes are read,
    unless a listing that reaches a maximum arrives or is replaced.
    """
    if table.has(tag):
        return
    batch_df = checkpoint(batch_df)
    stored_maxima = table.common_value("greatest")
    if stored_maxima is None:
        table.replace(
            _with_scaled_features(batch_df, maxima(batch_df, SLOPE_MEASURES)), tag
        )
        return
    existing = table.read().drop("features", "greatest")
    old_maxima = tuple(stored_maxima)
    version_expr = "struct(document_id, item_no)"
    reaches_max = " OR ".join(
        f"{name} >= {max_value}" for name, max_value in zip(SLOPE_MEASURES, old_maxima)
    )
    stored_versions = table.lookup(batch_df).selectExpr(
        "pid", f"{version_expr} AS held", f"{reaches_max} AS was_extreme"
    )
    updates = checkpoint(
        batch_df.join(stored_versions, "pid", "left").filter(
            f"held IS NULL OR {version_expr} > held"
        )
    )
    listings = updates.drop("held", "was_extreme")
    merged = existing.join(listings, "pid", "left_anti").unionByName(listings)
    maxima_may_change = not updates.filter(f"was_extreme OR {reaches_max}").isEmpty()
    new_maxima = maxima(merged, SLOPE_MEASURES) if maxima_may_change else old_maxima
    if old_maxima == new_maxima:
        table.upsert(_with_scaled_features(listings, new_maxima), tag)
    else:
        table.replace(_with_scaled_features(merged, new_maxima), tag)


def _with_scaled_features(slopes: DataFrame, max_values: tuple) -> DataFrame:
    maxima_col = F.lit(list(max_values)).cast("array<int>")
    return with_slope_features(slopes, max_values).withColumn("greatest", maxima_col)
