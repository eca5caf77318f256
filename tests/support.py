"""Helpers for building inputs and comparing results."""

import math
from collections import namedtuple
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from slopewise.plans.sql import expected_sql
from slopewise.sources import outputs


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, float):
        return 1, round(value, 7)
    return (0, 0) if value is None else (1, value)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, list) and value and not isinstance(value[0], float):
        return list(map(_normalize_value, value))
    return value


def rows(result):
    """Return the rows of a DataFrame or iterable as sorted plain tuples, nulls first."""
    collected = result.collect() if hasattr(result, "collect") else result
    return sorted(map(_normalize_value, collected), key=_sort_key)


def _is_close(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert rows are equal as multisets, tolerating floating-point error from summation order."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{str(actual_row)[:600]} instead of {str(expected_row)[:600]}"


def run_sql(data_dir, statement):
    """Run SQL in DuckDB over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def run_reference_sql(data_dir, name):
    """Run the reference SQL for a job or job part and return the rows as named tuples."""
    columns, result = run_sql(data_dir, expected_sql(name))
    return list(map(namedtuple("Stated", columns)._make, result))


def grouped(values, key):
    """Group rows into a dict of lists by the value of the field ``key``."""
    groups = {}
    for value in values:
        groups.setdefault(getattr(value, key), []).append(value)
    return groups


def round_to_six_decimals(value):
    return math.copysign(math.floor(abs(value) * 1e6 + 0.5), value) / 1e6


def brute_force_knn(queries, items, k, excluded_pairs=(), keep_ties=False):
    """Return exact k-NN ``(query, rank, item, distance)`` rows for two ``{key: vector}`` dicts."""
    excluded_pairs = set(excluded_pairs)
    hits = []
    for query, query_vector in queries.items():
        distances = np.sqrt(
            np.square(np.array(list(items.values())) - query_vector).sum(axis=1)
        )
        ranked = sorted(
            (round_to_six_decimals(distance), item)
            for item, distance in zip(items, distances, strict=True)
            if (query, item) not in excluded_pairs
        )
        limit = k[query] if isinstance(k, dict) else k
        rank = 0
        for index, (distance, item) in enumerate(ranked):
            if not (keep_ties and index and distance == ranked[index - 1][0]):
                rank = index + 1
            if rank > limit:
                break
            hits.append((query, rank, item, distance))
    return hits


@contextmanager
def stop_at(table_name, tag="", after_writing=False):
    """Inject and expect a failure at the write to ``table_name`` whose path ends with ``tag``."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path):
        should_fail = Path(path).parent.name == table_name and path.endswith(tag)
        if after_writing or not should_fail:
            original_write(writer, path)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with patch.object(DataFrameWriter, "parquet", write_or_fail):
        with pytest.raises(
            (RuntimeError, StreamingQueryException), match="stopped on purpose"
        ):
            yield


@contextmanager
def bucket_reads():
    """Record the scanned and total partition counts for each bucket lookup in the block."""
    reads, prune = [], outputs.in_buckets_of

    def prune_and_record(table_df, lookup_keys, key, num_buckets):
        pruned_df = prune(table_df, lookup_keys, key, num_buckets)
        scan = pruned_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        num_scanned = (
            scan.selectedPartitions().partitionCount()
            if "parquet" in scan.nodeName()
            else 0
        )
        reads.append((num_scanned, num_buckets))
        return pruned_df

    with patch.object(outputs, "in_buckets_of", prune_and_record):
        yield reads


def get_broadcast_columns(df):
    """Return the columns of all join sides that Spark plans to broadcast on size estimates alone."""
    columns = set()
    stack = [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "BroadcastHashJoin":
            build_side = (
                node.left()
                if node.buildSide().toString() == "BuildLeft"
                else node.right()
            )
            columns.update(build_side.schema().fieldNames())
        stack += map(node.children().apply, range(node.children().size()))
    return columns


def nearest_centre(vector, centroids):
    return int(np.square(np.array(centroids) - vector).sum(axis=1).argmin())
