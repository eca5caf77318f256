"""Hash bucketing of tables by key, so that lookups can use partition pruning."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from slopewise.session import task_count

BUCKET_BYTES_SETTING = "spark.slopewise.tables.bucketBytes"
_DEFAULT_BUCKET_BYTES = 64 << 20
_MAX_PUSHDOWN_KEYS = 256

BUCKET = "_bucket"


def bucket_bytes(spark: SparkSession) -> int:
    """Return the target size of one bucket in bytes."""
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES)))


def bucketed_writer(df: DataFrame, key: str, count: int) -> DataFrameWriter:
    """Return a writer for ``count`` key-sorted buckets. Skewed buckets are split across tasks."""
    rebalanced_df = df.selectExpr("*", _bucket_expr(key, count)).hint(
        "rebalance", BUCKET
    )
    return rebalanced_df.sortWithinPartitions(BUCKET, key).write.partitionBy(BUCKET)


def repartition_by_bucket(
    df: DataFrame, key: str, count: int, salt_expr: str
) -> DataFrame:
    """Repartition across all cores, keeping each bucket's keys in as few tasks as possible.

    The integer expression ``salt_expr`` offsets the partition ID to spread one key over more tasks.
    """
    num_partitions = count * -(-task_count(df.sparkSession) // count)
    partition_id_expr = f"int(pmod(pmod(xxhash64({key}), {num_partitions}) + {salt_expr}, {num_partitions}))"
    return df.repartitionById(num_partitions, F.expr(partition_id_expr))


def prepartitioned_writer(df: DataFrame, key: str, count: int) -> DataFrameWriter:
    """Like :func:`bucketed_writer`, but without a shuffle, after :func:`repartition_by_bucket`."""
    bucketed_df = df.selectExpr("*", _bucket_expr(key, count))
    return bucketed_df.sortWithinPartitions(BUCKET, key).write.partitionBy(BUCKET)


def in_buckets_of(
    table: DataFrame, wanted: DataFrame, key: str, count: int
) -> DataFrame:
    """Prune ``table`` to the buckets that can contain the keys in ``wanted``.

    A small key set is also pushed down to the scan, which skips most pages of the sorted files.
    """
    keys_df = wanted.select(F.col(key).cast(table.schema[key].dataType)).dropna()
    bucketed_keys_df = keys_df.selectExpr(key, _bucket_expr(key, count))
    lookup_rows = bucketed_keys_df.distinct().take(_MAX_PUSHDOWN_KEYS + 1)
    if len(lookup_rows) <= _MAX_PUSHDOWN_KEYS:
        table = table.filter(F.col(key).isin([row[key] for row in lookup_rows]))
    else:
        lookup_rows = bucketed_keys_df.select(BUCKET).distinct().collect()
    return table.filter(
        f"{BUCKET} IN ({', '.join(str(row[BUCKET]) for row in lookup_rows) or 'NULL'})"
    )


def _bucket_expr(key: str, count: int) -> str:
    return f"int(pmod(xxhash64({key}), {count:d})) AS {BUCKET}"
