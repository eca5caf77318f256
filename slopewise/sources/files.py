"""Readers for text files in a landing directory or in a table with one row per file.

Spark's built-in readers skip empty files and names starting with ``_`` or ``.``, and alter the
start and end of the text. Ingestion must account for every file and line, so tasks read the listed
files byte for byte through PyArrow file systems instead.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from slopewise.session import repartition_across_cores, checkpoint, create_small_df
from slopewise.sources import folders

SPLIT_BYTES = 16 << 20

_LOOK_AHEAD_BYTES = 1 << 16


class LandingDirectory:
    """A directory of incoming files. Files in subdirectories are named by their relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._uri = folders.to_arrow_uri(spark, path)

    def files(self) -> DataFrame:
        """List ``file_name, size`` for every file, including hidden files."""
        file_system, root = FileSystem.from_uri(self._uri)
        entries = file_system.get_file_info(FileSelector(root, recursive=True))
        rows = (
            (entry.path[len(root) + 1 :], entry.size)
            for entry in entries
            if entry.is_file
        )
        return create_small_df(self._spark, rows, "file_name string, size bigint")

    def read_whole(self, files_df: DataFrame) -> DataFrame:
        """Read ``file_name, content`` for the given subset of :meth:`files`."""
        splits_df = files_df.selectExpr("file_name", "0L AS start", "size AS end")
        return self._read(splits_df).select("file_name", "content")

    def read_lines(
        self, files_df: DataFrame, split_bytes: int = SPLIT_BYTES
    ) -> DataFrame:
        """Read ``file_name, line_no, line`` for the given subset of :meth:`files`.

        Lines are split as in :func:`split_lines`. Large files are read in parallel: lines are
        numbered within each split, then offset by the line count of the preceding splits.
        """
        starts_expr = (
            f"explode(sequence(0L, greatest(size - 1, 0), {split_bytes:d})) AS start"
        )
        splits_df = files_df.selectExpr("file_name", starts_expr).selectExpr(
            "*", f"start + {split_bytes} end"
        )
        offset_expr = (
            "sum(line_feeds) OVER (PARTITION BY file_name ORDER BY start) - line_feeds"
        )
        contents_df = checkpoint(self._read(splits_df))
        offsets_df = contents_df.selectExpr(
            "file_name", "start", f"{offset_expr} AS offset"
        )
        lines_df = split_lines(contents_df.join(offsets_df, ["file_name", "start"]))
        return lines_df.filter("line_no <= line_feeds OR line <> ''").selectExpr(
            "file_name", "offset + line_no AS line_no", "line"
        )

    def _read(self, splits_df: DataFrame) -> DataFrame:
        """Read each split's ``content``: the lines starting in the byte range ``[start, end)``."""
        uri = self._uri

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)
            for split in (split for batch in batches for split in batch.to_pylist()):
                with file_system.open_input_file(
                    f"{root}/{split['file_name']}"
                ) as file:
                    content = read_line_range(file, split["start"], split["end"])
                content_fields = {
                    "content": content,
                    "line_feeds": content.count(b"\n"),
                }
                yield pa.RecordBatch.from_pylist([split | content_fields])

        schema = "file_name string, start bigint, end bigint, content binary, line_feeds bigint"
        contents_df = repartition_across_cores(
            splits_df, "file_name", "start"
        ).mapInArrow(read_splits, schema)
        return contents_df.selectExpr(
            "* EXCEPT (content)", "make_valid_utf8(string(content)) AS content"
        )


def read_line_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the complete lines that start in the byte range ``[start, end)``."""
    start = _find_next_line_start(file, start)
    end = _find_next_line_start(file, end)
    return file.read_at(end - start, start)


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    size = file.size()
    while 0 < offset < size:
        chunk = file.read_at(min(_LOOK_AHEAD_BYTES, size - offset), offset - 1)
        if b"\n" in chunk:
            return offset + chunk.index(b"\n")
        offset += len(chunk)
    return min(offset, size)


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``content`` into ``line_no, line`` rows, split on LF or CRLF and numbered from 1."""
    lines_df = files_df.selectExpr(
        "*", r"posexplode(split(content, '\r?\n')) AS (position, line)"
    )
    return lines_df.selectExpr(
        "* EXCEPT (content, position)", "position + 1L AS line_no"
    )
