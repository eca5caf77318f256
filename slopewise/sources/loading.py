"""Idempotent ingestion of landing files into tables. Each is loaded or quarantined exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slopewise.functions import json_text
from slopewise.operators.ranking import number_rows
from slopewise.session import cached, checkpoint
from slopewise.sources.feeds import Feed
from slopewise.sources.files import LandingDirectory
from slopewise.sources.outputs import OutputStore, Table

DOCUMENT_STORE = "catalog_documents"

_NO_DATA_QUARANTINE_EXPRS = (
    "file_name",
    "0L AS line_no",
    "'no_data' AS reason",
    "'' AS line",
)


def init_feed_table(outputs: OutputStore, feed: Feed, seed_df: DataFrame) -> None:
    """Seed the feed's table with rows that have no source file, unless it already exists."""
    table = outputs.table(feed.table)
    if not table.exists():
        surrogate_key_cols = [feed.serial] if feed.serial else []
        table.replace(
            seed_df.selectExpr(
                *surrogate_key_cols, "string(NULL) AS file_name", *feed.columns
            )
        )


def load_feed(outputs: OutputStore, feed: Feed, landing_path: str) -> DataFrame:
    """Append valid lines from new files to the feed's table and quarantine invalid lines.

    Both appends are idempotent, so a rerun completes whichever write failed. A file with no data
    is quarantined as line 0. A file that loaded no rows can be corrected and redelivered under
    the same name; a file that loaded any rows is never read again.
    """
    table = outputs.table(feed.table)
    quarantine = outputs.table(f"{feed.table}_quarantine")
    landing_dir = LandingDirectory(outputs.spark, landing_path)
    new_files_df = _filter_new_rows(landing_dir.files(), table)
    with cached(feed.parse(landing_dir.read_lines(new_files_df))) as lines_df:
        invalid_df = lines_df.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "reason", "line"
        )
        no_data_files_df = new_files_df.join(
            lines_df.select("file_name").distinct(), "file_name", "left_anti"
        )
        rejected_df = invalid_df.union(
            no_data_files_df.selectExpr(*_NO_DATA_QUARANTINE_EXPRS)
        )
        # Write the quarantine first: once a file is in the target table, reruns skip it.
        quarantine.append(_filter_new_rows(rejected_df, quarantine, invalid_df.columns))
        valid_df = lines_df.filter("reason IS NULL").selectExpr(
            "file_name", "line_no", *feed.columns
        )
        if feed.all_or_nothing:
            valid_df = valid_df.join(
                invalid_df.select("file_name").distinct(), "file_name", "left_anti"
            )
        if feed.serial:
            valid_df = _with_surrogate_key(
                valid_df, feed.serial, ["file_name", "line_no"], table
            )
        table.append(valid_df.drop("line_no"))
    return table.read()


def load_documents(
    outputs: OutputStore, landing_path: str, manifest_df: DataFrame | None = None
) -> None:
    """Append new JSON files to the document store as is, and quarantine malformed ones.

    ``manifest_df`` maps each ``file_name`` to a ``document_id`` and ``name``. Listed but missing
    files are also quarantined, and unlisted files are deferred until a manifest lists them. Without
    a manifest, IDs are sequential and the document name is the file name up to the first dot. A
    quarantined file can be corrected and redelivered under the same name, and keeps its ID.
    """
    store = outputs.table(DOCUMENT_STORE)
    quarantine = outputs.table(f"{DOCUMENT_STORE}_quarantine")
    landing_dir = LandingDirectory(outputs.spark, landing_path)
    files_df = landing_dir.read_whole(_filter_new_rows(landing_dir.files(), store))
    validated_df = checkpoint(
        files_df.selectExpr("*", f"{json_text.is_well_formed('content')} AS valid")
    )
    if manifest_df is None:
        names_df = validated_df.selectExpr(
            "file_name", "substring_index(file_name, '.', 1) AS name"
        )
        new_names_df = _filter_new_rows(names_df, quarantine)
        manifest_df = _with_surrogate_key(
            new_names_df, "document_id", ["file_name"], store, quarantine
        )
        if quarantine.exists():
            manifest_df = manifest_df.union(
                quarantine.read().select(manifest_df.columns).distinct()
            )
    else:
        unlisted_df = validated_df.join(manifest_df, "file_name", "left_anti").select(
            "file_name"
        )
        outputs.table(f"{DOCUMENT_STORE}_unlisted").replace(unlisted_df)

    manifest_df = _filter_new_rows(manifest_df, store)
    columns = ("document_id", "name", "content", "file_name")
    # Spark estimates size from the file listing and would otherwise broadcast all file contents.
    valid_df, invalid_df = (
        validated_df.filter(condition).hint("merge")
        for condition in ("valid", "NOT valid")
    )
    rejected_df = manifest_df.join(valid_df, "file_name", "left_anti").join(
        invalid_df, "file_name", "left"
    )
    rejected_df = rejected_df.selectExpr(
        *columns, "coalesce(sha2(content, 256), '') AS digest"
    )
    new_rejected_df = _filter_new_rows(rejected_df, quarantine, ["file_name", "digest"])
    store.append(manifest_df.join(valid_df, "file_name").select(*columns))
    quarantine.append(new_rejected_df.select(rejected_df.columns))


def _filter_new_rows(
    df: DataFrame, table: Table, keys: Sequence[str] = ("file_name",)
) -> DataFrame:
    if not table.exists():
        return df
    return df.join(table.read().select(*keys).distinct(), list(keys), "left_anti")


def _with_surrogate_key(
    df: DataFrame, key_col: str, order_by: list[str], *tables: Table
) -> DataFrame:
    """Prepend a sequential surrogate key that continues from the maximum across ``tables``."""
    existing_dfs = [table.read() for table in tables if table.exists()]
    max_key = max(
        (
            existing_df.selectExpr(f"max({key_col})").collect()[0][0] or 0
            for existing_df in existing_dfs
        ),
        default=0,
    )
    numbered_df = number_rows(df, [], order_by, key_col)
    return numbered_df.selectExpr(
        f"{key_col} + {max_key} AS {key_col}", f"* EXCEPT ({key_col})"
    )
