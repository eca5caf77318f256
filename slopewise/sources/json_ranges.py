"""Split one large JSON object into byte ranges that can be parsed independently.

Interpreting a byte requires the parser state: whether it is inside a string, and the nesting depth.
The first pass computes each split's state deltas, for a start both inside and outside a string, and
a prefix sum over them gives each split its actual initial state (Ge et al., 2019). The second pass
finds the split points. Nothing is parsed or validated here: each range gets a prefix and suffix
that complete it, and all ranges are well-formed if and only if the file is.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.session import repartition_across_cores, checkpoint, create_small_df
from slopewise.sources import folders

_SCAN_CHUNK_BYTES = 256
_IS_STRUCTURAL_CHAR = bytes(byte in b'"[]{},' for byte in range(256))
_DEPTH_DELTAS = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])
_QUOTE, _COMMA = b'",'

_STATE_DELTA_SCHEMA = "quotes long, from_outside long, from_inside long"
_BOUNDARY_SCHEMA = (
    "comma long, opener string, last_opener string, first_closer long,"
    " value long, value_opener string, value_closer long"
)
_SPLIT_POINT_SCHEMA = (
    "start long, closing string, opening string, listed boolean, filled int"
)


class ByteRangeReader:
    """Reads byte ranges of a single file in parallel through PyArrow."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._uri = folders.to_arrow_uri(spark, path)
        self.size = folders.size_in_bytes(spark, path)

    def pieces(self, split_bytes: int) -> DataFrame:
        """Return ``start, end`` for consecutive ranges of at most ``split_bytes`` bytes."""
        starts_df = self.spark.range(0, self.size, split_bytes)
        return starts_df.selectExpr(
            "id AS start", f"least(id + {split_bytes:d}, {self.size}) AS end"
        )

    def read(
        self, ranges_df: DataFrame, read_fn: Callable[..., tuple], fields_ddl: str
    ) -> DataFrame:
        """Call ``read_fn(file, row)`` per range and add its result as ``fields_ddl`` columns."""
        schema = StructType([*ranges_df.schema, *StructType.fromDDL(fields_ddl)])
        uri = self._uri
        column_names = schema.names
        arrow_schema = to_arrow_schema(schema)

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, path = FileSystem.from_uri(uri)
            with file_system.open_input_file(path) as file:
                for row in (row for batch in batches for row in batch.to_pylist()):
                    record = dict(
                        zip(
                            column_names,
                            [*row.values(), *read_fn(file, row)],
                            strict=True,
                        )
                    )
                    yield pa.RecordBatch.from_pylist([record], arrow_schema)

        return repartition_across_cores(ranges_df, "start").mapInArrow(
            read_ranges, schema
        )


def compute_json_splits(file: ByteRangeReader, key: str, split_bytes: int) -> DataFrame:
    """Compute ``start, end`` byte ranges covering a JSON object with an array under ``key``.

    Wrapped in its ``opening`` and ``closing``, each range is one JSON value. Ranges flagged
    ``listed`` become arrays of consecutive elements, of which the first ``leading`` and the last
    ``trailing`` are padding. For a duplicate key, the last occurrence wins regardless of escaping.
    """
    state_window = "OVER (ORDER BY start)"
    delta_expr = "if(in_string, from_inside, from_outside)"
    states_df = (
        file.read(file.pieces(split_bytes), _compute_state_deltas, _STATE_DELTA_SCHEMA)
        .selectExpr("*", f"(sum(quotes) {state_window} - quotes) % 2 = 1 AS in_string")
        .selectExpr(
            "start",
            "end",
            "in_string",
            f"sum({delta_expr}) {state_window} - {delta_expr} AS depth",
        )
    )
    boundaries_df = checkpoint(
        file.read(
            states_df,
            partial(_find_value_boundaries, _compile_key_pattern(key)),
            _BOUNDARY_SCHEMA,
        )
    )
    array_start, array_end = _find_array_bounds(boundaries_df)
    if array_end is None:
        raise ValueError(
            f"{file.path} is no JSON object with a complete array under {key!r}"
        )

    fixed_split_points = [
        (0, "", "", False, 0),
        (array_start, "]}", "[", True, 0),
        (array_end, "]", '{"":[', False, 0),
        (file.size, "", "", False, 0),
    ]
    split_points_df = create_small_df(
        file.spark, fixed_split_points, _SPLIT_POINT_SCHEMA
    ).union(_get_comma_split_points(boundaries_df, array_start, array_end))
    split_window = "OVER (ORDER BY start, filled, listed DESC)"
    ranges_df = split_points_df.selectExpr(
        *("start", "opening", "listed", "filled AS leading"),
        f"lead(start) {split_window} AS end",
        f"lead(closing) {split_window} AS closing",
        f"lead(filled) {split_window} AS trailing",
    )
    return ranges_df.where("end IS NOT NULL")


def _find_array_bounds(boundaries_df: DataFrame) -> tuple[int | None, int | None]:
    """Return the start and end offsets of the array contents under the last matching key."""
    last_match = (
        boundaries_df.where("value IS NOT NULL")
        .orderBy("value", ascending=False)
        .first()
    )
    if not last_match or last_match.value_opener != "[":
        return None, None
    next_close_df = boundaries_df.where(
        f"first_closer > {last_match.value}"
    ).selectExpr("min(first_closer)")
    return last_match.value + 1, last_match.value_closer or next_close_df.first()[0]


def _get_comma_split_points(
    boundaries_df: DataFrame, array_start: int, array_end: int
) -> DataFrame:
    """Return split points at commas, padded on both sides so an extra comma is still an error."""
    previous_bracket_expr = "lag(last_opener) IGNORE NULLS OVER (ORDER BY start)"
    commas_df = boundaries_df.selectExpr(
        "comma",
        f"comma BETWEEN {array_start} AND {array_end} AS listed",
        f"coalesce(opener, {previous_bracket_expr}) = '[' AS in_array",
    )
    return commas_df.where("comma IS NOT NULL").selectExpr(
        "comma",
        """CASE WHEN listed THEN ',{}]' WHEN in_array THEN ',0]}' ELSE ',"":0}}' END""",
        """CASE WHEN listed THEN '[{}' WHEN in_array THEN '{"":[0' ELSE '{"":{"":0' END""",
        "listed",
        "int(listed)",
    )


def _compile_key_pattern(key: str) -> re.Pattern:
    """Compile a regex for a quoted key of ASCII letters, any of which may be Unicode-escaped."""
    letter_patterns = (rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in key)
    return re.compile(f'"{"".join(letter_patterns)}"'.encode())


def _find_structural_chars(
    file: pa.NativeFile, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and byte values of a range's brackets, commas and unescaped quotes."""
    data = file.read_at(end - start, start)
    if _count_preceding_backslashes(file, start) % 2:
        data = b"_" + data[1:]
    data = data.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    indices = np.flatnonzero(np.frombuffer(data.translate(_IS_STRUCTURAL_CHAR), bool))
    return start + indices, np.frombuffer(data, np.uint8)[indices]


def _compute_state_deltas(file: pa.NativeFile, piece: dict) -> tuple:
    _, chars = _find_structural_chars(file, piece["start"], piece["end"])
    is_quote = chars == _QUOTE
    depth_deltas = _DEPTH_DELTAS[chars]
    quote_parity = np.logical_xor.accumulate(is_quote)
    return (
        is_quote.sum(),
        depth_deltas[~quote_parity].sum(),
        depth_deltas[quote_parity].sum(),
    )


def _find_value_boundaries(key: re.Pattern, file: pa.NativeFile, piece: dict) -> tuple:
    """Find where the root object's values open and close in a split, and their first comma."""
    offsets, chars = _find_structural_chars(file, piece["start"], piece["end"])
    in_string = np.logical_xor.accumulate(chars == _QUOTE) ^ piece["in_string"]
    depth_deltas = _DEPTH_DELTAS[chars] * ~in_string
    depths = piece["depth"] + np.cumsum(depth_deltas)
    is_open_bracket = (depth_deltas > 0) & (depths == 2)
    close_offsets = offsets[(depth_deltas < 0) & (depths == 1)]

    def find_open_bracket_before(offset: int) -> str | None:
        return (
            chars[is_open_bracket & (offsets < offset)][-1:].tobytes().decode() or None
        )

    comma_offset = _first_or_none(
        offsets[(chars == _COMMA) & ~in_string & (depths == 2)]
    )
    boundaries = (
        comma_offset,
        comma_offset and find_open_bracket_before(comma_offset),
        find_open_bracket_before(piece["end"]),
        _first_or_none(close_offsets),
    )
    for string_offset in offsets[(chars == _QUOTE) & in_string & (depths == 1)][
        ::-1
    ].tolist():
        if key_match := key.match(file.read_at(_SCAN_CHUNK_BYTES, string_offset)):
            colon_offset, char = _find_next_non_whitespace(
                file, string_offset + key_match.end()
            )
            if char == ":":
                value_offset, char = _find_next_non_whitespace(file, colon_offset + 1)
                return (
                    *boundaries,
                    value_offset,
                    char,
                    _first_or_none(close_offsets[close_offsets > value_offset]),
                )
    return *boundaries, None, None, None


def _first_or_none(offsets: np.ndarray) -> int | None:
    return int(offsets[0]) if len(offsets) else None


def _count_preceding_backslashes(file: pa.NativeFile, offset: int) -> int:
    start, stripped = offset, b""
    while start and not stripped:
        start, end = max(start - _SCAN_CHUNK_BYTES, 0), start
        stripped = file.read_at(end - start, start).rstrip(b"\\")
    return offset - start - len(stripped)


def _find_next_non_whitespace(file: pa.NativeFile, offset: int) -> tuple[int, str]:
    """Return the offset and character of the first non-whitespace byte at or after ``offset``."""
    while chunk := file.read_at(_SCAN_CHUNK_BYTES, offset):
        offset += len(chunk)
        if stripped := chunk.lstrip(b" \t\r\n"):
            return offset - len(stripped), chr(stripped[0])
    return offset, ""
