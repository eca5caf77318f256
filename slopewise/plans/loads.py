"""Jobs that ingest files into typed tables: exactly-once folder loads and single-file exports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from slopewise.functions import json_text
from slopewise.operators.features import valid_slopes, with_slope_features
from slopewise.session import checkpoint, run_concurrently
from slopewise.sources import records
from slopewise.sources.catalog import DEFAULT_LANGUAGE, region_fields, slope_fields
from slopewise.sources.exports import EXPORT_SPLIT_BYTES, read_elements
from slopewise.sources.feeds import FEEDS
from slopewise.sources.files import split_lines
from slopewise.sources.inputs import read_input
from slopewise.sources.loading import DOCUMENT_STORE, load_documents, load_feed
from slopewise.sources.outputs import OutputStore
from slopewise.sources.records import Field


def piste_csv_load(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load catalog files into the piste table, accepting or rejecting each file as a whole.

    ``id`` is assigned sequentially by file name and line, and later loads continue the sequence.
    """
    return load_feed(OutputStore(spark, out_dir), FEEDS["piste_csv"], folder)


def visit_csv_load(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load visit files with day-first timestamps into the visit table, quarantining bad lines."""
    return load_feed(OutputStore(spark, out_dir), FEEDS["visit_csv"], folder)


def session_dump_load(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Parse database dumps (one INSERT per line) into the session table without executing them."""
    return load_feed(OutputStore(spark, out_dir), FEEDS["session_dump"], folder)


def import_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every invalid line in the pending import files, with its location and reject reason."""
    files = read_input(spark, data_dir, "import_files")
    parsed_feeds = (
        feed.parse(split_lines(files.filter(f"feed = '{feed_name}'"))).selectExpr(
            "file_name", "line_no", "feed", "reason", "line"
        )
        for feed_name, feed in FEEDS.items()
    )
    rejects = reduce(DataFrame.union, parsed_feeds).filter("reason IS NOT NULL")
    return OutputStore(spark, out_dir).table("import_rejects").replace(rejects)


def catalog_json_load(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Load whole JSON files into the document store and report the status of all files received.

    ``manifest`` maps each ``file_name`` to a ``document_id`` and ``name``. Without it, ids are
    sequential and the document name is the file name up to the first dot.
    """
    outputs = OutputStore(spark, out_dir)
    load_documents(outputs, folder, manifest)
    stored = outputs.read(DOCUMENT_STORE)
    quarantined = outputs.read(f"{DOCUMENT_STORE}_quarantine")
    stored = stored.selectExpr(
        "*", f"{json_text.drop_earlier_key_values('content', 'items')} AS listing"
    )
    item_count_expr = (
        f"bigint(array_size({json_text.parse('listing', 'array<string>', 'items')}))"
    )
    report = stored.selectExpr(
        "document_id", "name", "true AS stored", f"{item_count_expr} item_count"
    )
    unresolved_rejects = quarantined.join(stored, "file_name", "left_anti").select(
        "document_id", "name"
    )
    return report.union(unresolved_rejects.distinct().selectExpr("*", "false", "NULL"))


def catalog_export_load(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    file_format: str = "json",
    language: str = DEFAULT_LANGUAGE,
    piece_bytes: int = EXPORT_SPLIT_BYTES,
) -> DataFrame:
    """Load a full slope catalog from one ``json`` or ``json_lines`` file of any size.

    Overwrites the ``slopes`` and ``slope_features`` tables, unless the file is malformed.
    Returns every listed slope with its ``item_no``, a ``valid`` flag and its ``features``.
    """
    outputs = OutputStore(spark, out_dir)
    listings = _read_export(
        spark, path, file_format, slope_fields(language), piece_bytes
    )
    slopes = outputs.table("slopes").replace(listings)
    deduplicated_slopes = checkpoint(
        valid_slopes(slopes.selectExpr("*", "0 AS document_id"))
    )
    slopes_with_features = with_slope_features(deduplicated_slopes.drop("document_id"))
    stored_features, _ = run_concurrently(
        spark,
        lambda: outputs.table("slope_features").replace(slopes_with_features),
        lambda: outputs.table("slopes_unconverted").replace(
            records.count_conversion_failures(slopes)
        ),
    )
    features = stored_features.select("item_no", "features").hint("merge")
    enriched = slopes.drop("unconverted").join(features, "item_no", "left")
    return enriched.selectExpr(
        "* EXCEPT (features)", "features IS NOT NULL AS valid", "features"
    )


def region_export_load(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    file_format: str = "json",
    language: str = DEFAULT_LANGUAGE,
    piece_bytes: int = EXPORT_SPLIT_BYTES,
) -> DataFrame:
    """Overwrite the region table from one ``json`` or ``json_lines`` file, unless it is malformed."""
    regions = _read_export(
        spark, path, file_format, region_fields(language), piece_bytes
    )
    return (
        OutputStore(spark, out_dir)
        .table("regions")
        .replace(regions.drop("unconverted"))
    )


def _read_export(
    spark: SparkSession,
    path: str,
    file_format: str,
    fields: Sequence[Field],
    piece_bytes: int,
) -> DataFrame:
    elements = read_elements(
        spark, path, file_format, records.build_json_schema(fields), piece_bytes
    )
    return records.extract_typed_columns(elements, "item", fields)
