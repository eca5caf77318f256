"""Exact Euclidean search over sparse vectors, using joins on shared ``terms``.

Queries are joined to items in rounds of decreasing overlap, starting at the typical number of terms
per vector. A query is resolved once its k-th distance is below the lower bound for items with fewer
shared terms. It therefore only joins a large group if the smaller ones held too few items, and it
terminates earlier on larger datasets. Unresolved queries fall back to a search over all items.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.operators.batches import from_matrix, to_matrix, to_contiguous_array
from slopewise.operators.neighbors.block import argsort_by_key, rank_hits
from slopewise.operators.neighbors.cells import Cells, TableStats, rows_per_block
from slopewise.operators.neighbors.geometry import EUCLIDEAN
from slopewise.operators.neighbors.running import best_of_all_tasks
from slopewise.operators.neighbors.terms import (
    Layout,
    floors,
    rounding_error,
    weight_patterns,
    squares,
    unshared_lower_bound,
)
from slopewise.session import checkpoint, share, task_count

_SAMPLE_ROWS = 512
_MIN_HEAD_DENSITY = 0.9
_MAX_HEAD_AXES = 32
# A vector is shuffled once per term combination: up to 70 copies for eight terms.
_MAX_TYPICAL_TERMS = 8
_SPARE_SLOTS = 3
_MAX_WEIGHT_PATTERNS = 1 << 15
# Up to this many queries, searching all items costs no more than another join.
_FEW_QUERIES = 1_000
_MAX_BROADCAST_KEYS = 1 << 19
_PAIRS_PER_STEP = 1 << 14


def search_overlaps(
    queries: DataFrame,
    query_stats: TableStats,
    items: DataFrame,
    item_stats: TableStats,
    k: int,
    fallback: Callable[[DataFrame, DataFrame], DataFrame],
    scored: Accumulator | None = None,
) -> DataFrame | None:
    """Return each query's nearest neighbours, or ``None`` if overlap search is unsuitable.

    Inputs come from ``as_queries`` and ``as_items``. ``fallback`` is an exact search for arbitrary
    vectors. It handles unresolved queries and items with too many terms to join on.
    """
    layout = (
        _infer_layout(items, item_stats) if query_stats.rows > _FEW_QUERIES else None
    )
    if layout is None:
        return None
    encoded_items = checkpoint(_encode_vectors(items, layout))
    sparse_items = encoded_items.filter("record IS NOT NULL")
    item_patterns = _collect_distinct_patterns(sparse_items, layout)
    if not 0 < len(item_patterns) <= _MAX_WEIGHT_PATTERNS:
        return None
    encoded_queries = checkpoint(_encode_vectors(queries, layout))
    if _has_duplicate_keys(encoded_queries, "query") or _has_duplicate_keys(
        encoded_items, "pool", "item"
    ):
        return None

    pending = checkpoint(
        _init_search_state(
            encoded_queries.filter("record IS NOT NULL"), layout, item_patterns
        )
    )
    results, count = [], query_stats.rows
    for shared in range(layout.usual, 0, -1):
        candidates = _find_overlap_candidates(
            pending, count, sparse_items, item_stats.rows, layout, shared, scored
        )
        merged = checkpoint(_merge_candidates(pending, candidates))
        is_resolved = F.expr(f"within < floors[{shared - 1}]")
        ranked = merged.filter(is_resolved).selectExpr(
            "query", "posexplode(hits) AS (place, hit)"
        )
        results.append(
            ranked.selectExpr("query", "place + 1 AS rank", "hit.item", "hit.distance")
        )
        pending = merged.filter(~is_resolved)
        if (count := pending.count()) <= _FEW_QUERIES:
            break

    unresolved = pending.select("query").union(
        encoded_queries.filter("record IS NULL").select("query")
    )
    if count := unresolved.count():
        results.append(
            fallback(_filter_by_keys(queries, unresolved, "query", count), items)
        )
    hits = reduce(DataFrame.unionByName, results)
    oversized = encoded_items.filter("record IS NULL")
    if count := oversized.count():
        hits = hits.unionByName(
            fallback(queries, _filter_by_keys(items, oversized, "item", count))
        )
        return best_of_all_tasks(hits.drop("rank").distinct(), k, keep_ties=False)
    return hits


def _infer_layout(items: DataFrame, stats: TableStats) -> Layout | None:
    """Infer a layout from a sample, if it is sparse. The layout does not affect search results."""
    elements = items.limit(_SAMPLE_ROWS).selectExpr(
        "posexplode(vector) AS (axis, value)"
    )
    densities = dict(
        elements.groupBy("axis").agg(F.expr("avg(int(value <> 0))")).collect()
    )
    head_axes = sorted(
        axis for axis, density in densities.items() if density >= _MIN_HEAD_DENSITY
    )
    typical_terms = round(
        sum(density for density in densities.values() if density < _MIN_HEAD_DENSITY)
    )
    if len(head_axes) > _MAX_HEAD_AXES or not 0 < typical_terms <= _MAX_TYPICAL_TERMS:
        return None
    return Layout(stats.width, head_axes, typical_terms, typical_terms + _SPARE_SLOTS)


def _encode_vectors(df: DataFrame, layout: Layout) -> DataFrame:
    @F.arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        return layout.encode(to_matrix(vectors))

    return df.withColumn("record", encode("vector")).drop("vector")


def _has_duplicate_keys(df: DataFrame, *keys: str) -> bool:
    """Check for duplicate keys, whose rows would be conflated when hits are merged by key."""
    return not df.groupBy(*keys).count().filter("count > 1").isEmpty()


def _collect_distinct_patterns(items: DataFrame, layout: Layout) -> np.ndarray:
    """Collect up to ``_MAX_WEIGHT_PATTERNS + 1`` distinct weight patterns.

    Word-count vectors have few distinct patterns, regardless of corpus size.
    """

    def extract_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            patterns = set(map(bytes, weight_patterns(layout.decode(batch["record"]))))
            yield pa.record_batch({"shape": pa.array(patterns, pa.binary())})

    patterns = (
        items.select("record").mapInArrow(extract_patterns, "shape binary").distinct()
    )
    return np.array(
        [
            np.frombuffer(row.shape)
            for row in patterns.limit(_MAX_WEIGHT_PATTERNS + 1).collect()
        ]
    )


def _init_search_state(
    queries: DataFrame, layout: Layout, item_patterns: np.ndarray
) -> DataFrame:
    """Add distance lower bounds (``floors``), empty ``hits`` and an infinite ``within`` radius."""
    shared_patterns = share(queries.sparkSession, item_patterns)

    @F.arrow_udf("array<double>")
    def compute_lower_bounds(records: pa.Array) -> pa.Array:
        return from_matrix(
            floors(layout.decode(records), shared_patterns(), layout.usual)
        )

    initial_state = F.array().alias("hits"), F.lit(math.inf).alias("within")
    return queries.select(
        "*", compute_lower_bounds("record").alias("floors"), *initial_state
    )


def _merge_candidates(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge candidates into each query's top-k ``hits``, removing duplicates."""
    new_hits = candidates.groupBy(F.expr("query AS answered")).agg(
        F.expr("collect_list(struct(distance, item)) AS new")
    )
    top_k_expr = "slice(sort_array(array_union(hits, coalesce(new, array()))), 1, k)"
    return (
        queries.join(new_hits.hint("merge"), F.expr("query = answered"), "left")
        .withColumn("hits", F.expr(top_k_expr))
        .withColumn("within", F.expr("coalesce(get(hits, k - 1).distance, within)"))
        .select(*queries.columns)
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame, key: str, count: int) -> DataFrame:
    """Semi-join ``df`` to ``keys``, broadcasting them if their ``count`` is small enough."""
    lookup = keys.selectExpr(f"{key} AS named")
    lookup = lookup.hint("broadcast" if count <= _MAX_BROADCAST_KEYS else "merge")
    return checkpoint(df.join(lookup, F.expr(f"{key} <=> named"), "left_semi"))


def _find_overlap_candidates(
    queries: DataFrame,
    num_queries: int,
    items: DataFrame,
    num_items: int,
    layout: Layout,
    shared: int,
    scored: Accumulator | None,
) -> DataFrame:
    """Return a superset of each query's hits among items with exactly ``shared`` common terms."""
    fanout = math.comb(layout.usual, shared)
    block_rows = rows_per_block(items, layout.record.itemsize)
    num_cells = max(
        task_count(items.sparkSession), 2 * num_items * fanout // block_rows
    )

    @F.arrow_udf("array<bigint>")
    def compute_signatures(records: pa.Array) -> pa.Array:
        return layout.signatures(layout.decode(records), shared)

    # Mark the UDF nondeterministic, or Spark would evaluate it again to filter out empty arrays.
    signature = F.explode(compute_signatures.asNondeterministic()("record"))
    queries, items = (df.withColumn("signature", signature) for df in (queries, items))
    if num_queries * fanout <= _MAX_BROADCAST_KEYS:
        query_signatures = checkpoint(queries.select("signature"))
        if query_signatures.count() <= _MAX_BROADCAST_KEYS:
            items = items.join(F.broadcast(query_signatures), "signature", "left_semi")
    cell_keys = "pool", f"int(pmod(signature, {num_cells})) AS cell"
    cell_items = items.selectExpr(
        *cell_keys, "item", "struct(signature, record) AS vector"
    )
    probes = queries.selectExpr(
        *cell_keys, "query", "k", "skip", "within", "signature", "record"
    )
    search = partial(_search_block, layout, shared, scored)
    return Cells(cell_items, search, block_rows).candidates(probes)


def _search_block(
    layout: Layout,
    shared: int,
    scored: Accumulator | None,
    queries: pa.Table,
    items: pa.Table,
) -> tuple[np.ndarray, pa.StructArray]:
    """Return each query's top hits among items that match its signature and may be in range."""
    key_order = argsort_by_key(items).to_numpy()
    skip = to_contiguous_array(queries["skip"])
    signatures, records = to_contiguous_array(items["vector"]).take(key_order).flatten()
    item_vecs = layout.decode(records)
    query_vecs = layout.decode(queries["record"])
    limits = queries["k"].to_numpy().astype(np.int64) + skip.value_lengths().to_numpy()
    sq_radius = EUCLIDEAN.reach(np.square(queries["within"].to_numpy()) * (1 + 1e-12))
    order, starts, sizes = _find_candidate_ranges(
        signatures.to_numpy(),
        unshared_lower_bound(item_vecs, shared),
        queries["signature"].to_numpy(),
        sq_radius - unshared_lower_bound(query_vecs, shared),
    )
    if scored is not None:
        scored.add(int(sizes.sum()))

    item_vecs, results = item_vecs[order], []
    for rows, positions, sq_dist, error in _iter_squared_distances(
        layout, query_vecs, item_vecs, starts, sizes
    ):
        in_range = np.flatnonzero(sq_dist - error <= sq_radius[rows])
        pairs = rows[in_range], positions[in_range]
        distance = layout.distances(
            query_vecs, item_vecs, pairs, sq_dist[in_range], error[in_range]
        )
        hits = rank_hits(pairs[0], order[pairs[1]], distance, ties=False)
        in_top_k = hits.rank <= limits[hits.row]
        results.append(
            (hits.row[in_top_k], hits.position[in_top_k], hits.distance[in_top_k])
        )
    rows, positions, distance = map(np.concatenate, zip(*results, strict=True))
    keys = to_contiguous_array(items["item"]).take(key_order[positions])
    allowed = ~_is_skipped(skip, rows, keys)
    hits = pa.StructArray.from_arrays([keys, distance], ["item", "distance"])
    return rows[allowed], hits.filter(allowed)


def _find_candidate_ranges(
    signatures: np.ndarray,
    bounds: np.ndarray,
    query_signatures: np.ndarray,
    max_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an item sort order and the start and size of each query's candidate range in it.

    Candidates match the query's signature and have a lower bound of at most its ``max_bounds``.
    """
    unique_signatures, signature_ids = np.unique(signatures, return_inverse=True)
    unique_bounds, bound_ids = np.unique(bounds, return_inverse=True)
    sort_keys = signature_ids * len(unique_bounds) + bound_ids
    order = np.argsort(sort_keys, kind="stable")
    group = np.searchsorted(unique_signatures, query_signatures)
    has_match = unique_signatures.take(group, mode="clip") == query_signatures
    cutoffs = np.searchsorted(unique_bounds, max_bounds, side="right") * has_match
    starts = np.searchsorted(sort_keys[order], group * len(unique_bounds))
    return (
        order,
        starts,
        np.searchsorted(sort_keys[order], group * len(unique_bounds) + cutoffs)
        - starts,
    )


def _iter_squared_distances(
    layout: Layout,
    query_vecs: np.ndarray,
    item_vecs: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (query row, item position, squared distance, error bound) for the ranges."""
    num_slots = np.count_nonzero(item_vecs["values"].any(axis=0))
    heads, values, axes = (
        np.ascontiguousarray(field)
        for field in (
            item_vecs["head"],
            item_vecs["values"][:, :num_slots],
            item_vecs["axes"][:, :num_slots],
        )
    )
    query_sq_norms = squares(query_vecs)
    item_sq_norms = squares(item_vecs)
    batch_ids = np.cumsum(sizes + 1 + layout.width // 32) // _PAIRS_PER_STEP
    for batch in np.split(
        np.arange(len(sizes)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        lengths = sizes[batch]
        points = layout.dense(query_vecs[batch])
        rows = batch.repeat(lengths)
        offsets = np.repeat(starts[batch] - np.cumsum(lengths) + lengths, lengths)
        positions = offsets + np.arange(len(rows))
        query_values = points.take(
            axes.take(positions, 0) + ((rows - batch[0]) * layout.width)[:, None]
        )
        dot_product = np.einsum("ij,ij->i", query_values, values.take(positions, 0))
        query_values = points[:, layout.head].repeat(lengths, axis=0)
        dot_product += np.einsum("ij,ij->i", query_values, heads.take(positions, 0))
        sq_norm_sum = query_sq_norms[rows] + item_sq_norms[positions]
        yield rows, positions, sq_norm_sum - 2 * dot_product, rounding_error(
            sq_norm_sum
        )


def _is_skipped(skip: pa.ListArray, rows: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Return a mask of the ``keys`` that appear in their query row's ``skip`` list."""
    if not len(skip.flatten()):
        return np.zeros(len(rows), dtype=bool)
    skip_rows = np.repeat(np.arange(len(skip)), skip.value_lengths().to_numpy())
    skip_indices = pc.index_in(skip.flatten(), keys).fill_null(-1).to_numpy()
    pair_ids = rows * len(keys) + pc.index_in(keys, keys).to_numpy()
    return np.isin(
        pair_ids, (skip_rows * len(keys) + skip_indices)[skip_indices >= 0], kind="sort"
    )
