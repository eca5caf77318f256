"""Parallel reader for a single export file of any size, in splits of a few megabytes."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions import json_text
from slopewise.session import checkpoint
from slopewise.sources.files import read_line_range
from slopewise.sources.json_ranges import ByteRangeReader, compute_json_splits

EXPORT_SPLIT_BYTES = 4 << 20

_CONTENT_TEXT_EXPR = "make_valid_utf8(string(content))"


def read_elements(
    spark: SparkSession,
    path: str,
    file_format: str,
    struct_type: str,
    piece_bytes: int = EXPORT_SPLIT_BYTES,
) -> DataFrame:
    """Read an export as ``item_no`` (consecutive from 1) and ``item`` (no keys if not an object).

    A ``json`` file is one object with an array under ``items``, in any formatting. A ``json_lines``
    file has one element per non-blank line. Any malformed content rejects the whole file.
    """
    if file_format not in _FORMAT_READERS:
        raise ValueError(
            f"the format must be one of {', '.join(_FORMAT_READERS)}, not {file_format!r}"
        )
    parsed_df = _FORMAT_READERS[file_format](
        ByteRangeReader(spark, path), struct_type, piece_bytes
    )
    explode_exprs = (
        "elements IS NULL AS malformed",
        "posexplode_outer(elements) AS (position, item)",
    )
    elements_df = checkpoint(parsed_df.selectExpr("start", *explode_exprs))
    split_counts_df = checkpoint(
        elements_df.groupBy("start", "malformed").agg(F.expr("count(position) AS size"))
    )
    malformed_start = (
        split_counts_df.filter("malformed").selectExpr("min(start)").first()[0]
    )
    if malformed_start is not None:
        raise ValueError(
            f"{path} is malformed in the range that begins at byte {malformed_start}"
        )
    offsets_df = split_counts_df.selectExpr(
        "start", "sum(size) OVER (ORDER BY start) - size AS offset"
    )
    # Spark estimates the elements' size from the split count and would otherwise broadcast them.
    joined_df = elements_df.filter("position IS NOT NULL").join(
        F.broadcast(offsets_df), "start"
    )
    return joined_df.selectExpr("offset + position + 1 AS item_no", "item")


def _read_json_array_elements(
    file: ByteRangeReader, struct_type: str, piece_bytes: int
) -> DataFrame:
    """Return ``start, elements`` per split (null if malformed). Non-item JSON is only validated."""

    def read_split(source: pa.NativeFile, split: dict) -> tuple:
        return (source.read_at(split["end"] - split["start"], split["start"]),)

    splits_df = file.read(
        compute_json_splits(file, "items", piece_bytes), read_split, "content binary"
    )
    parsed_expr = f"""CASE
        WHEN listed THEN {json_text.parse_object_array("text", struct_type)}
        WHEN {json_text.is_well_formed("text")} THEN array()
    END"""
    unpadded_expr = (
        "slice(parsed, `leading` + 1, size(parsed) - `leading` - `trailing`)"
    )
    return (
        splits_df.selectExpr(
            "*", f"concat(opening, {_CONTENT_TEXT_EXPR}, closing) AS text"
        )
        .selectExpr("*", f"{parsed_expr} AS parsed")
        .selectExpr("start", f"{unpadded_expr} AS elements")
    )


def _read_json_lines_elements(
    file: ByteRangeReader, struct_type: str, piece_bytes: int
) -> DataFrame:
    def read_split(source: pa.NativeFile, split: dict) -> tuple:
        return (read_line_range(source, split["start"], split["end"]),)

    lines_expr = (
        rf"filter(split({_CONTENT_TEXT_EXPR}, '\n'), line -> line RLIKE r'[^ \t\r]')"
    )
    bracketed_expr = f"transform({lines_expr}, line -> concat('[', line, ']'))"
    parsed_expr = f"transform({bracketed_expr}, line -> {json_text.parse_object_array('line', struct_type)})"
    validated_expr = (
        f"transform({parsed_expr}, found -> if(size(found) = 1, found, NULL))"
    )
    splits_df = file.read(file.pieces(piece_bytes), read_split, "content binary")
    return splits_df.selectExpr("start", f"flatten({validated_expr}) AS elements")


_FORMAT_READERS = {
    "json": _read_json_array_elements,
    "json_lines": _read_json_lines_elements,
}
