"""Shared utilities for corpus operators: document keys, batch UDFs and intermediate storage."""

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.session import checkpoint, share, shared_folder
from slopewise.sources import folders

# Identifies and orders documents, even when ids are null or duplicated. Only rows with the
# same id and the same text share a key.
DOCUMENT_KEY = (
    "struct(doc_id IS NULL AS unnumbered, doc_id, xxhash64(text) AS text_hash)"
)

# NumPy is fastest on arrays that fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# Enabled while materializing intermediate results: split skewed join keys even at the cost of an
# extra shuffle, and delete shuffle files when the query ends rather than on garbage collection.
_CHECKPOINT_SETTINGS = (
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
)
_settings_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()
_own_settings: dict[SparkSession, dict[str, str]] = {}


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def pieces(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive row slices of about ``chunk_bytes`` each, never splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(1)
    boundaries = np.flatnonzero(np.diff(np.cumsum(lengths) // chunk_bytes)) + 1
    return map(slice, [0, *boundaries.tolist()], [*boundaries.tolist(), len(texts)])


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], dict], fields: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from ``batch_fn``, which maps texts to arrays named as in ``fields``.

    ``batch_fn`` is broadcast together with any model it holds, which must be of bounded size.
    """
    load_fn = share(spark, batch_fn)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fn = load_fn()
        for texts in batches:
            results = [pa.record_batch(fn(texts[chunk])) for chunk in pieces(texts)]
            yield pa.concat_arrays([result.to_struct_array() for result in results])

    return F.arrow_udf(apply, f"struct<{fields}>")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    return docs.selectExpr(f"{DOCUMENT_KEY} AS key", "struct(*) AS row")


def checkpoint_and_clean(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files to free disk space."""
    with _checkpoint_settings(df.sparkSession):
        return checkpoint(df.select("*"))


class Scratch:
    """Temporary Parquet tables in a new shared directory, deleted when the ``with`` block exits.

    Like checkpoints, they survive executor loss; unlike checkpoints, they support column pruning.
    Any DataFrame used after the block must be checkpointed first.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove(self._folder)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

        Materialize an aggregate before joining it back on its grouping key. Otherwise Spark runs
        the final aggregation in the join stage and cannot split a skewed key across tasks.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with _checkpoint_settings(self._spark):
            df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def discard(self, table: DataFrame) -> None:
        """Delete a table returned by ``keep``. It must not be read afterwards."""
        self._remove(self._paths.pop(table))

    def _remove(self, path: str) -> None:
        file_system, hadoop_path = folders.resolve_hadoop_path(self._spark, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def _checkpoint_settings(spark: SparkSession) -> Iterator[None]:
    """Enable the checkpoint settings for a session until its last concurrent writer exits."""
    with _settings_lock:
        if not _active_writers[spark]:
            _own_settings[spark] = {
                name: spark.conf.get(name) for name in _CHECKPOINT_SETTINGS
            }
            for name in _CHECKPOINT_SETTINGS:
                spark.conf.set(name, "true")
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                for name, value in _own_settings.pop(spark).items():
                    spark.conf.set(name, value)
