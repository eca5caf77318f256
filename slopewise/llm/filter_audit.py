"""Audit filter interactions: what each filter removes in every order, and what only it rejects.

The corpus is scanned once. Each document is reduced to a bitmask of the filters it fails. Masks are
counted per group (the ``part`` column) before the shuffle, so a group of any size shrinks to a few
rows. From these a task builds the group's decision diagram (see ``diagrams``), enumerates all
filter orders by swapping adjacent levels, and reads the step metrics from the all-pass path.

Null ``text`` and ``part`` values are treated as empty strings. A condition that evaluates to null
counts as a pass. Texts are never truncated. Duplicate rows are counted individually; rows tied for
a text's lowest id are all originals, and null ids sort last. A document counts once per label, even
with duplicate label rows. Empty input produces no rows. Extra columns may have any name.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.llm.diagrams import Counts, DecisionDiagram, iter_adjacent_swaps
from slopewise.llm.frames import Scratch, arrow_schema, checkpoint_and_clean

MAX_FILTERS = 7

# Sentinel used instead of a SQL condition: rejects a text that also occurs under a lower id.
IS_DUPLICATE = "is a copy"

# Standard rejection conditions: too short, repetitive, too much uppercase, symbols, duplicate.
STANDARD_FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": IS_DUPLICATE,
}

_WORDS_SQL = r"array_remove(split(text, r'[\x20\x09-\x0D]+'), '')"
_METRICS = ("kept", "removed", "redundant", "unique_fails")


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, str] = STANDARD_FILTERS,
    group_col: Column | str = "source",
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` (concatenated names) and 1-based ``step``.

    ``filters`` maps names to SQL conditions on ``text`` and ``words``, or to ``IS_DUPLICATE``.
    Each row counts the group's documents that are ``kept`` after the step, are ``removed`` by it,
    fail its filter but were already removed (``redundant``), or fail only it (``unique_fails``).
    ``labels`` has ``doc_id`` and boolean columns; each adds ``<name>_lost``, the number of removed
    documents with that label. ``shapley`` sums the removals by the step's ``filter`` in all orders.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"all orders can be listed for 1 to {MAX_FILTERS} filters")
    label_cols = [name for name in labels.columns if name != "doc_id"] if labels else []
    counts = F.array(
        F.count("*"), *(F.count_if(F.get("marks", i)) for i in range(len(label_cols)))
    )
    with Scratch(docs.sparkSession) as scratch:
        masks = _failure_masks(docs, filters, group_col, scratch)
        if label_cols:
            label_flags = F.array(
                *(F.bool_or(labels[name]) for name in label_cols)
            ).alias("marks")
            doc_labels = labels.groupBy("doc_id").agg(label_flags)
            masks = masks.join(doc_labels.hint("merge"), "doc_id", "left")
        mask_counts = checkpoint_and_clean(
            masks.groupBy("part", "mask").agg(counts.alias("counts"))
        )
    group_counts = mask_counts.groupBy("part").agg(
        F.expr("collect_list(struct(mask, counts)) AS tallies")
    )
    return _compute_step_metrics(group_counts, list(filters), label_cols)


def _failure_masks(
    docs: DataFrame,
    filters: Mapping[str, str],
    group_col: Column | str,
    scratch: Scratch,
) -> DataFrame:
    """Return each document's ``doc_id``, ``part`` and bitmask of failed filters (``mask``)."""
    conditions = {1 << i: condition for i, condition in enumerate(filters.values())}
    duplicate_bits = sum(
        bit for bit, condition in conditions.items() if condition == IS_DUPLICATE
    )
    terms = (
        f"if({condition}, {bit}, 0)"
        for bit, condition in conditions.items()
        if not bit & duplicate_bits
    )
    masks = (
        docs.select("doc_id", group_col, F.expr("coalesce(text, '')"))
        .toDF("doc_id", "part", "text")
        .selectExpr("*", f"{_WORDS_SQL} AS words")
        .selectExpr(
            "doc_id",
            "coalesce(string(part), '') AS part",
            f"{' + '.join(terms) or 0} AS mask",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    if not duplicate_bits:
        return masks
    masks = scratch.keep(masks).selectExpr(
        "*", "struct(doc_id IS NULL, doc_id) AS place"
    )
    originals = masks.groupBy("digest").agg(
        F.expr("min(place) AS place"), F.lit(0).alias("copy")
    )
    # Including ``place`` in the join key avoids skew when a text has many duplicates.
    joined = masks.join(
        scratch.keep(originals).hint("merge"), ["digest", "place"], "left"
    )
    return joined.selectExpr(
        "doc_id", "part", f"mask + coalesce(copy, {duplicate_bits}) AS mask"
    )


def _compute_step_metrics(
    group_counts: DataFrame, filter_names: Sequence[str], label_cols: Sequence[str]
) -> DataFrame:
    metric_cols = [*_METRICS, *(f"{label}_lost" for label in label_cols), "shapley"]
    metrics_ddl = ", ".join(f"`{name}` long" for name in metric_cols)
    schema = f"part string, filter_order string, step int, {metrics_ddl}, filter string"
    batch_schema = arrow_schema(schema)

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            mask_counts = {
                entry["mask"]: tuple(entry["counts"]) for entry in row["tallies"]
            }
            orders, metrics = _evaluate_permutations(len(filter_names), mask_counts)
            ordered_names = np.array(filter_names)[orders]
            order_keys = np.repeat(
                list(map("".join, ordered_names.tolist())), len(filter_names)
            )
            steps = np.tile(np.arange(1, len(filter_names) + 1), len(orders))
            keys = [[row["part"]] * orders.size, order_keys, steps]
            yield pa.record_batch(
                [*keys, *map(np.ravel, metrics), ordered_names.ravel()],
                schema=batch_schema,
            )

    return group_counts.mapInArrow(compute_metrics, schema)


def _evaluate_permutations(
    n_filters: int, mask_counts: Mapping[int, Counts]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a matrix of all filter orders and, for each step metric, one of the same shape."""
    diagram = DecisionDiagram(n_filters, mask_counts)
    snapshots = [(diagram.order.copy(), list(diagram.all_pass_path()))]
    for level in iter_adjacent_swaps(n_filters):
        diagram.swap(level)
        snapshots.append((diagram.order.copy(), list(diagram.all_pass_path())))
    orders, paths = map(np.array, zip(*snapshots, strict=True))
    kept, (removed, *lost) = paths[:, :, 0, 0], np.moveaxis(paths[:, :, 1], -1, 0)

    # Run first, a filter removes all documents that fail it; run last, those that fail only it.
    total_fails, unique_fails, shapley = np.zeros((3, n_filters), np.int64)
    total_fails[orders[:, 0]], unique_fails[orders[:, -1]] = (
        removed[:, 0],
        removed[:, -1],
    )
    np.add.at(shapley, orders, removed)
    return orders, [
        kept,
        removed,
        total_fails[orders] - removed,
        unique_fails[orders],
        *lost,
        shapley[orders],
    ]
