"""Versioned Parquet tables for job output.

Every write goes to a new numbered subdirectory and is committed once Spark adds its ``_SUCCESS``
marker. A job that fails midway therefore leaves the previous version readable, a table can be
overwritten from its own rows, and nothing is ever deleted. A write may carry a tag, such as a
streaming batch ID; repeating a committed tag is a no-op, which makes restarts idempotent.
"""

import re
import uuid
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from slopewise.session import shared_folder
from slopewise.sources import folders
from slopewise.sources.buckets import (
    BUCKET,
    bucket_bytes,
    bucketed_writer,
    in_buckets_of,
    prepartitioned_writer,
)

_COMMIT_NAME_PATTERN = re.compile(r"(\d{8})-(full|part)(\d*)(?:-([\w.-]+))?")


class _Commit(NamedTuple):
    path: str
    number: int
    full: bool
    buckets: int
    tag: str | None


class _VersionedTable:
    """A table made up of its latest full snapshot and the incremental commits after it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema = None
        self._finished: set[str] = set()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(map(self._is_finished, self._writes()))

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(
            commit.tag == tag and self._is_finished(commit) for commit in self._writes()
        )

    def tags(self) -> list[str]:
        """Return the tags of the committed writes, oldest first."""
        return [
            commit.tag
            for commit in self._writes()
            if commit.tag and self._is_finished(commit)
        ]

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the latest version, or the version created by the commit tagged ``as_of``."""
        return self._scan(self._current(as_of))

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self._write(df, "full", tag)
        return self.read()

    def common_value(self, column: str) -> object:
        """Read the value of a constant ``column`` from any row; ``None`` if there are no rows."""
        if not self.exists():
            return None
        row = self._scan(self._current()).select(column).dropna().first()
        return row and row[0]

    def _writes(self) -> list[_Commit]:
        matches = filter(
            None,
            map(
                _COMMIT_NAME_PATTERN.fullmatch, folders.children(self.spark, self.path)
            ),
        )
        return [
            _Commit(
                f"{self.path}/{name}",
                int(version),
                kind == "full",
                int(num_buckets or 0),
                tag,
            )
            for name, version, kind, num_buckets, tag in (
                match.group(*range(5)) for match in matches
            )
        ]

    def _is_finished(self, commit: _Commit) -> bool:
        marker = f"{commit.path}/_SUCCESS"
        if marker not in self._finished and folders.exists(self.spark, marker):
            self._finished.add(marker)
        return marker in self._finished

    def _current(self, as_of: str | None = None) -> list[_Commit]:
        commits: list[_Commit] = []
        for commit in filter(self._is_finished, reversed(self._writes())):
            if commits or as_of in (None, commit.tag):
                commits.insert(0, commit)
                if commit.full:
                    break
        if not commits:
            tag_suffix = f" tagged {as_of}" if as_of else ""
            raise FileNotFoundError(f"{self.path} has no finished write{tag_suffix}")
        return commits

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        """Read the rows of ``commits``. Only the first commit may be bucketed."""
        if not commits[0].buckets:
            return self._files(commits)
        df = self._files(commits[:1]).drop(BUCKET)
        return df.unionByName(self._files(commits[1:])) if commits[1:] else df

    def _files(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*(commit.path for commit in commits))
        self._schema = self._schema or df.drop(BUCKET).schema
        return df

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None,
        writer: DataFrameWriter | None = None,
    ) -> None:
        if tag and self.has(tag):
            return
        version = 1 + max((commit.number for commit in self._writes()), default=0)
        name = f"{version:08d}-{kind}" + (f"-{tag}" if tag else "")
        if not _COMMIT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a tag may hold only letters, digits, '.', '_' and '-': {tag!r}"
            )
        writer = writer or df.write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.path}/{name}")
        self._schema = df.schema


class Table(_VersionedTable):
    """A table that supports full overwrites and appends."""

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df`` atomically."""
        self._write(df, "part", tag)


class KeyedTable(_VersionedTable):
    """A merge-on-read table in which each key has the rows of the latest commit containing it.

    Keys must not be null. An upsert writes only its own rows, and after ``MAX_PARTS`` incremental
    commits the table is compacted into a new snapshot. A large table is bucketed by its first key,
    with a bucket count proportional to its size, so that a lookup reads only a few buckets.
    """

    MAX_PARTS = 24

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        self._write(self._live(df), "full", tag)
        self._compact_if_due()
        return self.read()

    def replace_dealt(self, df: DataFrame, num_buckets: int) -> None:
        """Overwrite the table in one write with non-empty output of ``repartition_by_bucket``."""
        df = self._live(df)
        self._write(
            df,
            f"full{num_buckets}",
            None,
            prepartitioned_writer(df, self.keys[0], num_buckets),
        )

    def upsert(
        self, df: DataFrame, tag: str | None = None, clearing: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``df``, and delete keys found only in ``clearing``."""
        changes = self._live(df)
        if clearing is not None:
            tombstones = clearing.selectExpr(*self.keys, "true AS _deleted")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes, "part", tag)
        self._compact_if_due()

    def read(self, as_of: str | None = None) -> DataFrame:
        base, *deltas = self._current(as_of)
        return self._merged(self._scan([base]), deltas)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose first key is in ``keys_df``, which may be evaluated repeatedly."""
        (base, *deltas), key = self._current(), self.keys[0]
        df = self._files([base])
        if base.buckets:
            df = in_buckets_of(df, keys_df, key, base.buckets).drop(BUCKET)
        return self._merged(df, deltas).join(
            keys_df.select(key).distinct(), key, "left_semi"
        )

    def _compact_if_due(self) -> None:
        """Compact the table if it has too many commits or too much unbucketed data."""
        commits = self._current()
        target_bytes = bucket_bytes(self.spark)
        get_size = partial(folders.size_in_bytes, self.spark)
        unbucketed_bytes = sum(
            get_size(commit.path) for commit in commits if not commit.buckets
        )
        if len(commits) <= self.MAX_PARTS and unbucketed_bytes <= target_bytes * max(
            2, commits[0].buckets / 4
        ):
            return
        df = self._live(self.read())
        num_buckets = sum(get_size(c.path) for c in commits) // target_bytes
        if num_buckets < 2 or df.isEmpty():
            self._write(df, "full", None)
        else:
            self._write(
                df,
                f"full{num_buckets}",
                None,
                bucketed_writer(df, self.keys[0], num_buckets),
            )

    def _merged(self, df: DataFrame, deltas: Sequence[_Commit]) -> DataFrame:
        if deltas:
            unchanged = df.join(self._scan(deltas), self.keys, "left_anti")
            columns = [f"`{name}`" for name in self._schema.names]
            df = unchanged.unionByName(self._last_rows(deltas)).selectExpr(*columns)
        return df.filter("NOT _deleted").drop("_deleted")

    def _live(self, df: DataFrame) -> DataFrame:
        """Add ``_deleted = false``, with the keys as metadata for readers given only a table name."""
        return df.select(
            "*", F.lit(False).alias("_deleted", metadata={"keys": self.keys})
        )

    def _last_rows(self, commits: Sequence[_Commit]) -> DataFrame:
        df = self._scan(commits)
        if len(commits) == 1:
            return df
        df = df.selectExpr("*", "split_part(_metadata.file_path, '/', -2) AS _write")
        latest_commits = df.groupBy(*self.keys).agg(F.expr("max(_write) AS _write"))
        return df.join(latest_commits, [*self.keys, "_write"], "left_semi").drop(
            "_write"
        )


class OutputStore:
    """The directory that holds one job's tables, models and streaming checkpoints.

    Pass the same ``out_dir`` again to rerun or resume a job. Without one, the job gets a new
    directory inside the shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.path = str(out_dir or f"{shared_folder(spark)}/outputs/{uuid.uuid4().hex}")

    def table(self, name: str) -> Table:
        """Return the named table."""
        return Table(self.spark, f"{self.path}/{name}")

    def keyed_table(self, name: str, *keys: str) -> KeyedTable:
        """Return the named table, using ``keys`` as its upsert keys."""
        return KeyedTable(self.spark, f"{self.path}/{name}", keys)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of the named table, whether keyed or not."""
        df = self.table(name).read()
        if "_deleted" not in df.columns:
            return df
        return self.keyed_table(name, *df.schema["_deleted"].metadata["keys"]).read()
