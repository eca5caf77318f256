"""Write web pages to a sorted, sharded WARC archive and read them back.

Output is byte-for-byte deterministic, regardless of input partitioning or task retries. Records are
sorted by URL and id, and range-partitioned on boundary keys sampled by hash. Each task writes a
file under a unique temporary name, then renames it to a name containing its checksum. The manifest
is written last and readers rely on it alone, so they never see a partial archive.

Payloads are deduplicated: the page with the lowest id is stored and the others become revisit
records. The original is selected using digests only, so payloads are shuffled just once.

A null ``html`` is written as an empty payload. Null ids and URLs are read back as null, and control
characters in URLs are read back percent-encoded. A duplicate row becomes a revisit of the first. A
record over the file size limit gets its own file, and empty input produces an empty manifest. Extra
columns are ignored.
"""

import gzip
import hashlib
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.draws import DEFAULT_SEED, uniform
from slopewise.llm.frames import Scratch, arrow_schema, pieces
from slopewise.llm.warc_records import (
    Capture,
    build_warcinfo_member,
    build_page_member,
    read_pages,
)
from slopewise.session import share, task_count
from slopewise.sources.folders import to_arrow_uri
from slopewise.sources.outputs import Table

MAX_SHARDS = 1 << 14

_SAMPLES_PER_SHARD = 16
_BOUNDARY_BYTES = 512
_HEADER_BYTES = 512
_BATCH_BYTES = 8 << 20

_MANIFEST_SCHEMA = "file string, shard int, n_records long, n_bytes long, sha256 string"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long,"
    " payload_digest string, refers_to long, file string"
)

# Binary sort key that orders rows by (url, page_id, digest). Only duplicate rows share a key.
_SORT_KEY_SQL = """
    binary(concat(
        coalesce(url, ''), chr(0),
        coalesce(lpad(hex(page_id ^ shiftleft(1L, 63)), 16, '0'), 'none'), digest, url IS NULL))
"""


class _ShardWriter(NamedTuple):
    uri: str
    file_bytes: int
    min_revisit_bytes: int
    date: str

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Write sorted rows and yield a manifest entry for each file."""
        rows = (
            row
            for batch in batches
            for chunk in pieces(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            prefixed_members = self._roll(shard, self._members(shard_rows))
            for file_prefix, members in groupby(prefixed_members, itemgetter(0)):
                yield self._commit(file_prefix, map(itemgetter(1), members)) | {
                    "shard": shard
                }

    def _members(self, rows: Iterable[dict]) -> Iterator[bytes]:
        """Serialise each page as a gzip member.

        Within a key, the row referencing the original (if any) must precede the page rows.
        """
        for key, key_rows in groupby(rows, itemgetter("key")):
            original, occurrence = None, 0
            for row in key_rows:
                if row["original"]:
                    original = Capture(**row["original"])
                    continue
                unique_key = key + b" %d" % occurrence if occurrence else key
                page = Capture(unique_key, row["page_id"], row["url"])
                yield build_page_member(page, row["payload"], self.date, original)
                occurrence += 1
                if original is None and len(row["payload"]) >= self.min_revisit_bytes:
                    original = page

    def _roll(
        self, shard: int, members: Iterable[bytes]
    ) -> Iterator[tuple[str, bytes]]:
        """Yield ``(file_prefix, member)``, rolling over to a new file when a member does not fit."""
        file_index, size = 0, math.inf
        for member in members:
            if size + len(member) > self.file_bytes:
                file_prefix = f"part-{shard:05d}-{file_index:05d}"
                file_index = file_index + 1
                warcinfo = build_warcinfo_member(file_prefix, self.date)
                size = len(warcinfo)
                yield file_prefix, warcinfo
            size += len(member)
            yield file_prefix, member

    def _commit(self, file_prefix: str, members: Iterable[bytes]) -> dict:
        fs, folder = FileSystem.from_uri(self.uri)
        fs.create_dir(folder)
        temp_path = f"{folder}/.{file_prefix}.{uuid.uuid4().hex}.open"
        checksum, count = hashlib.sha256(), 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for member in members:
                stream.write(member)
                checksum.update(member)
                count += 1
            size = stream.tell()
        sha256 = checksum.hexdigest()
        name = f"{file_prefix}-{sha256[:16]}.warc.gz"
        if fs.get_file_info(f"{folder}/{name}").type == FileType.NotFound:
            fs.move(temp_path, f"{folder}/{name}")
        else:
            fs.delete_file(temp_path)
        return {"file": name, "n_records": count - 1, "n_bytes": size, "sha256": sha256}


def _manifest_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/manifest")


def _compute_shard_boundaries(index: DataFrame, shard_bytes: int) -> list[bytes]:
    """Compute boundary keys for evenly sized shards from a bounded, size-weighted sample."""
    weight = f"size + {_HEADER_BYTES}"
    total_bytes = index.agg(F.expr(f"sum({weight})")).first()[0] or 1
    n_shards = min(math.ceil(total_bytes / shard_bytes), MAX_SHARDS)
    sample_prob = f"({weight}) * {_SAMPLES_PER_SHARD * n_shards / total_bytes!r}D"
    sample = index.filter(f"{uniform(DEFAULT_SEED, 'shard', 'key')} < {sample_prob}")
    keys = sorted(
        sample.selectExpr(f"substr(key, 1, {_BOUNDARY_BYTES})").toArrow()[0].to_pylist()
    )
    return sorted(
        {keys[len(keys) * shard // n_shards] for shard in range(1, n_shards) if keys}
    )


def _assign_shard(spark: SparkSession, boundaries: list[bytes]) -> Column:
    load_boundaries = share(spark, boundaries)

    def find_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        boundary_keys = load_boundaries()
        for keys in batches:
            yield pa.array(
                [bisect_right(boundary_keys, key) for key in keys.to_pylist()],
                pa.int32(),
            )

    return F.arrow_udf(find_shards, "int")("key")


def _find_revisits(
    index: DataFrame, min_revisit_bytes: int, scratch: Scratch
) -> DataFrame:
    """Map the ``key`` of each page with a duplicate payload to its ``original`` page."""
    eligible = index.filter(f"size >= {min_revisit_bytes:d}")
    original_expr = "min_by(struct(key, page_id, url), struct(page_id IS NULL, page_id, key)) AS original"
    originals = eligible.groupBy("digest").agg(
        F.expr(original_expr), F.expr("count(*) AS copies")
    )
    duplicates = eligible.join(scratch.keep(originals.filter("copies > 1")), "digest")
    return duplicates.filter("key <> original.key").select("key", "original")


def write_warc(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 1 << 30,
    shard_bytes: int = 16 << 20,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``folder`` and return the manifest.

    Each shard holds about ``shard_bytes`` of records, or more once ``MAX_SHARDS`` is reached, and
    rolls over to a new file at ``file_bytes`` compressed. Payloads under ``min_revisit_bytes`` are
    never deduplicated. Every record is stamped with the capture ``date``. ``folder`` must be
    accessible to all executors through PyArrow. A failed run can be retried in the same folder, but
    a completed archive is never overwritten.
    """
    spark = pages.sparkSession
    manifest = _manifest_table(spark, folder)
    if manifest.exists():
        raise FileExistsError(f"{folder} holds a finished archive")
    writer = _ShardWriter(
        to_arrow_uri(spark, folder), file_bytes, min_revisit_bytes, date
    )
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(list(writer.write(batches)), schema)

    records = (
        pages.selectExpr(
            "bigint(page_id) page_id", "url", "binary(coalesce(html, '')) payload"
        )
        .withColumn("digest", F.sha1("payload"))
        .withColumn("key", F.expr(_SORT_KEY_SQL))
    )
    with Scratch(spark) as scratch:
        index = scratch.keep(
            records.selectExpr("* EXCEPT (payload)", "length(payload) AS size")
        )
        boundaries = _compute_shard_boundaries(index, shard_bytes)
        revisits = _find_revisits(index, min_revisit_bytes, scratch)
        return manifest.replace(
            records.drop("digest")
            .unionByName(revisits, allowMissingColumns=True)
            .withColumn("shard", _assign_shard(spark, boundaries))
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions("key", F.isnull("original"))
            .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive in ``folder``, streaming each file and verifying all digests.

    Returns ``page_id``, ``url``, ``record_type``, ``payload`` (responses only), ``payload_bytes``
    and ``payload_digest`` (of the full payload, even for revisits), ``refers_to`` (the id of a
    revisit's original page), and ``file``.
    """
    uri = to_arrow_uri(spark, folder)
    schema = arrow_schema(_RECORD_SCHEMA)

    def read_file(name: str, expected_count: int) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        rows, size, count = [], 0, 0
        with fs.open_input_stream(f"{path}/{name}", None, 1 << 20) as compressed:
            for count, page in enumerate(
                read_pages(gzip.GzipFile(fileobj=compressed)), start=1
            ):
                rows.append(page | {"file": name})
                size += _HEADER_BYTES + len(page["payload"] or b"")
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if count != expected_count:
            raise ValueError(
                f"{name} has {count} records, but the manifest lists {expected_count}"
            )
        yield pa.RecordBatch.from_pylist(rows, schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(entry["file"], entry["n_records"])

    files = _manifest_table(spark, folder).read().select("file", "n_records")
    return files.repartition(task_count(spark)).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )
