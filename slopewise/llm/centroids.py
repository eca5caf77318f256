"""K-means clustering of embeddings, using exact integer arithmetic for reproducible results.

Vectors are quantized and materialized once, along with their apex projections over a few pivots
(see ``simplex``). Each iteration scans that table: distance bounds from the apexes prune centroids,
the remaining ones are compared exactly, and each task emits partial sums per cluster. Vectors are
never shuffled, so clusters and groups of duplicates can be arbitrarily large.

Vectors that are null, have the wrong width, or contain a null or non-finite component are dropped.
Duplicate rows are each counted and get the same result. Null ids are kept, but are chosen last as
initial centroids. Ties go to the lowest centroid index, and an empty cluster keeps its centroid.
The number of centroids is capped at the number of vectors, and empty input produces no rows. Other
columns are ignored. A vector whose norm could overflow a 64-bit distance raises an error.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.vectors import is_finite
from slopewise.llm.frames import Scratch, checkpoint_and_clean
from slopewise.llm.simplex import Assignment, Simplex, squared_norms
from slopewise.operators.batches import from_matrix, to_matrix, to_contiguous_array
from slopewise.session import share, create_small_df

# Keeps the squared distance below 2^63, even between vectors pointing in opposite directions.
_MAX_SQUARED_NORM = 2e18
_MAX_CENTROID_ELEMENTS = 1 << 23
_BOUNDS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class Clusters:
    """The result of ``cluster_embeddings``.

    ``members`` has ``vec_id, cluster``, the squared ``distance`` to the centroid, and the number of
    centroids ``compared`` after pruning. ``summary`` has one row per ``cluster``, with its
    ``centroid``, ``centroid_sha256`` and ``size``, and the sum of squared distances for the cluster
    (``cluster_inertia``) and overall (``inertia``). Sums that overflow 64 bits are null.
    """

    members: DataFrame
    summary: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    clusters: int,
    width: int,
    max_iterations: int = 5,
    scale: int = 256,
    seed: int = 2,
    pivots: int = 32,
) -> Clusters:
    """Run Lloyd's algorithm on ``vec_id, embedding`` rows, quantized as floor(scale * x).

    The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``. Each of up
    to ``max_iterations`` updates sets them to the floored cluster means, and a final pass reassigns
    the vectors. More ``pivots`` give tighter bounds and a larger scratch table, but the same result.
    """
    if min(clusters, width, pivots) < 1 or clusters * width > _MAX_CENTROID_ELEMENTS:
        raise ValueError(
            "clusters, width and pivots must be positive, and centroids under 64 MiB"
        )
    spark = embeddings.sparkSession
    valid_df = embeddings.filter(is_finite("embedding", width)).select(
        "vec_id", "embedding"
    )
    hash_order = F.expr(f"sha2('{seed:d}:' || vec_id, 256)").asc_nulls_last()
    initial_rows = valid_df.orderBy(hash_order, "embedding").limit(clusters).toArrow()
    centroids = _quantize(initial_rows["embedding"], scale).reshape(-1, width)
    simplex = Simplex.spanning(
        centroids if len(centroids) else np.zeros((1, width), int), pivots
    )
    with Scratch(spark) as scratch:
        points = scratch.keep(_project_embeddings(valid_df, simplex, scale))
        for _ in range(max_iterations):
            centroids, previous_centroids = (
                _update_centroids(points, simplex, centroids),
                centroids,
            )
            if np.array_equal(centroids, previous_centroids):
                break
        members = checkpoint_and_clean(_members(points, simplex, centroids))
    return Clusters(members, _summarize_clusters(members, centroids))


def _quantize(embeddings: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    quantized = np.floor(scale * to_matrix(embeddings))
    if (squared_norms(quantized) > _MAX_SQUARED_NORM).any():
        raise ValueError(
            f"a vector is too long for exact distances at a scale of {scale}"
        )
    return quantized.astype(np.int64)


def _project_embeddings(valid_df: DataFrame, simplex: Simplex, scale: int) -> DataFrame:
    @F.arrow_udf("vector array<int>, apex array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        vectors = _quantize(embeddings, scale)
        columns = map(from_matrix, [vectors.astype(np.int32), simplex.apexes(vectors)])
        return pa.StructArray.from_arrays(list(columns), ["vector", "apex"])

    return valid_df.select("vec_id", project("embedding").alias("point"))


def _assign_in_chunks(
    points: pa.StructArray, simplex: Simplex, centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, Assignment]]:
    """Assign points to centroids in chunks small enough for the bounds to fit in the CPU cache."""
    vectors = points.field("vector").flatten().to_numpy().reshape(len(points), -1)
    apexes = to_matrix(points.field("apex"))
    chunk_size = 1 + _BOUNDS_PER_CHUNK // len(centroids)
    for start in range(0, len(points), chunk_size):
        chunk = vectors[start : start + chunk_size].astype(np.int64)
        yield chunk, simplex.assign(
            chunk, apexes[start : start + chunk_size], centroids
        )


def _update_centroids(
    points: DataFrame, simplex: Simplex, centroids: np.ndarray
) -> np.ndarray:
    """Return the centroids after one iteration. Column 0 of the sums holds the vector count."""
    get_model = share(points.sparkSession, (simplex, centroids))
    shape = (len(centroids), centroids.shape[1] + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        model = get_model()
        for batch in batches:
            for vectors, assignment in _assign_in_chunks(
                to_contiguous_array(batch["point"]), *model
            ):
                order = np.argsort(assignment.cluster)
                ids, starts, sizes = np.unique(
                    assignment.cluster[order], True, return_counts=True
                )
                sums[ids] += np.column_stack(
                    [sizes, np.add.reduceat(vectors[order], starts)]
                )
        slots = np.flatnonzero(sums)
        yield pa.record_batch({"slot": slots, "value": sums.ravel()[slots]})

    partial_sums = points.select("point").mapInArrow(
        sum_partition, "slot long, value long"
    )
    totals = partial_sums.groupBy("slot").agg(F.expr("sum(value) AS value")).toArrow()
    sums = np.zeros(shape, np.int64)
    sums.ravel()[totals["slot"].to_numpy()] = totals["value"].to_numpy()
    return np.where(
        sums[:, :1] > 0, sums[:, 1:] // np.maximum(sums[:, :1], 1), centroids
    )


def _members(points: DataFrame, simplex: Simplex, centroids: np.ndarray) -> DataFrame:
    get_model = share(points.sparkSession, (simplex, centroids))

    @F.arrow_udf("cluster int, distance long, compared int")
    def nearest_centroid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = get_model()
        for batch in batches:
            assignments = (
                assignment for _, assignment in _assign_in_chunks(batch, *model)
            )
            columns = [
                np.concatenate(column) for column in zip(*assignments, strict=True)
            ]
            yield pa.StructArray.from_arrays(columns, list(Assignment._fields))

    assigned = points.select("vec_id", nearest_centroid("point").alias("found"))
    return assigned.select("vec_id", "found.*")


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    sums = members.groupBy("cluster").agg(
        F.count("*"), F.sum(F.expr("distance::decimal(38)"))
    )
    cluster_stats = {
        cluster: (size, int(inertia)) for cluster, size, inertia in sums.collect()
    }
    total_inertia = sum(inertia for _, inertia in cluster_stats.values())

    def build_row(cluster: int, centroid: list[int]) -> tuple:
        size, inertia = cluster_stats.get(cluster, (0, 0))
        digest = hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        inertias = (
            value if value < 2**63 else None for value in (inertia, total_inertia)
        )
        return cluster, centroid, digest, size, *inertias

    schema = (
        "cluster int, centroid array<long>, centroid_sha256 string, size long,"
        " cluster_inertia long, inertia long"
    )
    rows = (
        build_row(*indexed_centroid)
        for indexed_centroid in enumerate(centroids.tolist())
    )
    return create_small_df(members.sparkSession, rows, schema)
