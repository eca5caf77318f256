"""Read a directory as a stream and process its micro-batches with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.session import checkpoint, task_count
from slopewise.sources.inputs import SCHEMAS
from slopewise.sources.outputs import OutputStore

BROADCAST_THRESHOLD_KEY = "spark.slopewise.streaming.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch, and the trigger interval (``None``: stop when caught up)."""

    files_per_batch: int = 1_000
    interval: str | None = None


DEFAULT_TRIGGER = Pace()


def read_input_stream(
    spark: SparkSession, inbox: str, table: str, pace: Pace
) -> DataFrame:
    """Read an input table's files as a stream, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", pace.files_per_batch).parquet(inbox)


def run(
    stream: DataFrame,
    outputs: OutputStore,
    name: str,
    pace: Pace,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``process_batch(df, tag)`` for each micro-batch until the stream ends.

    After an interruption Spark replays the last batch under the same tag, so writes that use the
    tag are idempotent.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(
            lambda rows, batch_id: process_batch(rows, f"{name}-{batch_id}")
        )
        .option("checkpointLocation", f"{outputs.path}/progress/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_running_totals(
    stream: DataFrame,
    outputs: OutputStore,
    name: str,
    keys: Sequence[str],
    pace: Pace,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    *derived_exprs: str,
) -> DataFrame:
    """Add each batch's totals to a table of running totals, and return the table.

    ``aggregate_batch`` returns a row of ``keys`` and sums for each group in a batch. Only those
    groups are looked up and upserted, along with ``derived_exprs``. Totals never expire.
    """
    table = outputs.keyed_table(name, *keys)

    def upsert_totals(batch_df: DataFrame, tag: str) -> None:
        if table.has(tag):
            return
        totals = aggregate_batch(batch_df)
        if table.exists():
            totals = checkpoint(totals)
            existing = table.lookup(totals).join(totals, list(keys), "left_semi")
            sums = (
                F.sum(column).alias(column)
                for column in totals.columns
                if column not in keys
            )
            totals = (
                totals.union(existing.select(totals.columns)).groupBy(*keys).agg(*sums)
            )
        table.upsert(totals.selectExpr("*", *derived_exprs), tag)

    run(stream, outputs, name, pace, upsert_totals)
    return table.read()


class LookupTable:
    """A static table that is inner-joined to every micro-batch on an integer ``key``.

    It is broadcast if it fits the size threshold. Otherwise each batch is checked for skew, and hot
    keys are salted in proportion to their row counts. Only lookup rows for hot keys are replicated.
    """

    def __init__(self, table: DataFrame, key: str):
        size_bytes = (
            table.selectExpr("sum(octet_length(string(struct(*))))").collect()[0][0]
            or 0
        )
        threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES)
            )
        )
        self._table = table
        self._key = key
        self._is_small = size_bytes <= threshold

    def join(self, batch_df: DataFrame) -> DataFrame:
        """Inner-join a micro-batch to the lookup table."""
        if self._is_small:
            return batch_df.join(F.broadcast(self._table), self._key)
        batch_df = checkpoint(batch_df)
        salt_entries = ", ".join(
            f"{value}L, {num_tasks}"
            for value, num_tasks in hot_keys(batch_df, self._key)
        )
        num_salts = (
            f"coalesce(try_element_at(map({salt_entries}), {self._key}), 1)"
            if salt_entries
            else "1"
        )
        salted = batch_df.selectExpr(
            "*", f"int(pmod(xxhash64(*), {num_salts})) AS _salt"
        )
        replicated = self._table.selectExpr(
            "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
        )
        return salted.join(replicated, [self._key, "_salt"]).drop("_salt")


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return the keys with more rows than the per-task average, and how many tasks each needs."""
    rows_per_task = max(rows.count(), 1) / task_count(rows.sparkSession)
    counts = rows.select(key).dropna().groupBy(key).count()
    return (
        counts.selectExpr(key, f"int(ceil(count / {rows_per_task!r})) AS n")
        .filter("n > 1")
        .collect()
    )
