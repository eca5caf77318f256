"""SparkSession setup, plus helpers for checkpointing, caching, broadcasting and parallelism."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a SparkSession with the recommended settings. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("slopewise").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="slopewise-"))
    return sc.getCheckpointDir()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for reuse across writes and unpersist on exit. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model metrics, via Arrow so reads need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def share(spark: SparkSession, value: object) -> Callable:
    """Broadcast a value of bounded size and return a getter for tasks to call.

    Unlike a plain broadcast variable, the value may contain instances of this package's classes.
    Arrow tables are immutable, so all tasks on a worker reuse one contiguous copy.
    """
    if isinstance(value, pa.Table):
        table_broadcast = spark.sparkContext.broadcast(value.combine_chunks())
        return lambda: table_broadcast.value
    pickled_broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(pickled_broadcast.value)


def task_count(spark: SparkSession) -> int:
    """Return a task count that uses every core, with headroom for a cluster to scale up."""
    num_cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return num_cores
    return max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_across_cores(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores ahead of a CPU-bound stage.

    Adaptive query execution sizes partitions by bytes and would give such a stage too few tasks.
    """
    return frame.repartition(task_count(frame.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
