"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

Uses the metric-space join in ``regions``. The whole corpus cannot be the initial region: unrelated
texts are all at distance 1 from any pivot, so each would fall in every window. Initial regions are
therefore seeded by prefix filtering: with shingles sorted by ascending frequency, two similar sets
must share a shingle in their prefixes. Each prefix shingle's pivot is the lowest node whose prefix
contains it, and a set is assigned to the region of each of its prefix shingles' pivots. Identical
sets are collapsed into one node, and similarity edges are resolved into connected components.

Texts are tokenized on ASCII whitespace with A to Z lowercased, and shingles are compared by 64-bit
hash. A text shorter than the shingle width yields one shingle. A null or blank text has no shingles
and matches nothing. Texts are never truncated. Duplicate rows are treated like any other
duplicates. A group's id is null only if all of its members have null ids.
Empty input produces no rows.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.llm.components import connected_components
from slopewise.llm.frames import (
    DOCUMENT_KEY,
    Scratch,
    with_document_key,
    pieces,
    checkpoint_and_clean,
)
from slopewise.llm.mail import (
    BLOCK_BYTES,
    Inbox,
    Message,
    Network,
    block_count,
    partition_documents,
    fingerprints,
    shard_of,
)
from slopewise.llm.regions import MAX_SETS_PER_REGION, join_regions
from slopewise.llm.words import Words, lengths_to_offsets, mix64, concat_ranges

_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])

# Shingles are counted by fingerprint. Collisions inflate frequencies but never drop a match.
_FINGERPRINT_BITS = 32


class _ShingleFilter(NamedTuple):
    """Prefix filter: counts shingles across blocks and shards to find each document's rarest."""

    width: int
    threshold: Fraction
    network: Network

    def tally(self, block: Inbox) -> Iterator[Message]:
        _, shingles = self._sets(block.documents()["text"])
        keys, counts = np.unique(self._keys(shingles), return_counts=True)
        partial_counts = np.rec.fromarrays([keys, counts], _COUNT_DTYPE)
        shards = shard_of(keys, self.network.addresses)
        return self.network.send(shards, block.address, "tallies", partial_counts)

    def rate(self, shard: Inbox) -> Iterator[Message]:
        """Reply with each shingle's log-scaled total count. Only a count of one maps to 0."""
        partial_counts = shard.read("tallies", _COUNT_DTYPE)
        _, inverse = np.unique(partial_counts["key"], return_inverse=True)
        ranks = np.ceil(
            4 * np.log2(np.bincount(inverse, partial_counts["count"]))
        ).astype(np.uint8)
        return shard.answer("tallies", "ranks", ranks[inverse])

    def describe(self, block: Inbox) -> pa.Table:
        """Return each document's shingle set, left empty if no prefix shingle occurs elsewhere."""
        docs = block.documents()
        sizes, shingles = self._sets(docs["text"])
        _, inverse = np.unique(self._keys(shingles), return_inverse=True)
        ranks = block.read("ranks", np.uint8)[inverse]
        doc_indices = np.repeat(np.arange(len(sizes)), sizes)
        n_singletons = np.bincount(doc_indices[ranks == 0], minlength=len(sizes))
        max_distance = 1 - self.threshold
        prefix_lengths = np.minimum(
            sizes * max_distance.numerator // max_distance.denominator + 1, sizes
        )
        n_rare = (prefix_lengths - n_singletons).clip(min=0)

        candidate_mask = (n_rare > 0)[doc_indices]
        shingles = shingles[candidate_mask]
        ranks = ranks[candidate_mask]
        doc_indices = doc_indices[candidate_mask]
        offsets = lengths_to_offsets(np.where(n_rare > 0, sizes, 0))
        frequency_order = np.argsort(doc_indices * 256 + ranks, kind="stable")
        rare = shingles[
            frequency_order[concat_ranges(offsets[:-1] + n_singletons, n_rare)]
        ]
        digests = np.zeros((2, len(sizes)), np.uint64)
        np.add.at(digests[0], doc_indices, shingles)
        np.add.at(digests[1], doc_indices, mix64(shingles))
        return pa.table(
            {
                "key": docs["key"],
                "n_shingles": sizes,
                "digest": pa.array([pair.tobytes() for pair in digests.T], pa.binary()),
                "rare": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_rare), rare.view(np.int64)
                ),
                "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
                "alone": n_rare == 0,
            }
        )

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        return fingerprints(shingles, self.network.addresses, _FINGERPRINT_BITS)

    def _sets(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the size of each text's shingle set and the concatenation of the sorted sets."""
        sizes, shingle_sets = [], []
        for chunk in pieces(texts):
            words = Words(texts[chunk], lower=True)
            shingle_starts, shingles = words.shingles(self.width)
            offsets = np.searchsorted(shingle_starts, words.first)
            for start, end in pairwise(offsets.tolist()):
                shingles[start:end].sort()
            distinct_mask = np.ones(len(shingles) + 1, bool)
            distinct_mask[1:-1] = shingles[1:] != shingles[:-1]
            distinct_mask[offsets] = True
            sizes.append(words.per_text(shingle_starts[distinct_mask[:-1]]))
            shingle_sets.append(shingles[distinct_mask[:-1]])
        return np.concatenate(sizes), np.concatenate(shingle_sets)


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text")


def _original_texts(docs: DataFrame, uncut: DataFrame) -> DataFrame:
    """Pair each key in ``docs`` with the ``uncut`` texts of that id that could be its source."""
    signature_exprs = (
        "octet_length(text) AS size",
        "xxhash64(substring_index(text, '\\n', 1)) AS opening",
    )
    line_hashes = "transform(split(text, '\\n'), line -> xxhash64(line))"
    signatures = docs.selectExpr(
        f"{DOCUMENT_KEY} AS key", "doc_id", *signature_exprs
    ).distinct()
    return (
        uncut.select("doc_id", "text")
        .join(signatures.hint("shuffle_hash"), "doc_id")
        .filter(
            f"octet_length(text) >= size AND array_contains({line_hashes}, opening)"
        )
        .select("key", "text")
    )


def _find_rarest_shingles(
    texts: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    network = Network.between(texts.sparkSession, block_count(texts, block_bytes))
    prefix_filter = _ShingleFilter(width, threshold, network)
    blocks = partition_documents(texts, network.addresses)
    schema = (
        f"key {dict(texts.dtypes)['key']}, n_shingles long, digest binary,"
        " rare array<long>, shingles array<long>, alone boolean"
    )
    ranks = network.exchange(
        network.exchange(blocks, prefix_filter.tally), prefix_filter.rate
    )
    return network.conclude(blocks, ranks, prefix_filter.describe, schema)


def _assign_initial_regions(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    postings = nodes.selectExpr("node", "explode(rare) AS shingle")
    shingle_pivots = postings.groupBy("shingle").agg(
        F.expr("min(node) AS pivot"), F.expr("count(*) AS n")
    )
    node_pivots = (
        postings.join(scratch.keep(shingle_pivots.filter("n > 1")), "shingle")
        .groupBy("node")
        .agg(F.expr("sort_array(collect_set(pivot)) AS pivots"))
    )
    return (
        nodes.join(node_pivots, "node")
        .selectExpr("*", "posexplode(pivots) AS (earlier, region)")
        .withColumn("met_in", F.expr("slice(pivots, 1, earlier)"))
    )


def _compute_groups(
    texts: DataFrame, width: int, similarity: float, region_sets: int, block_bytes: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and group's lowest key (``first``)."""
    threshold = Fraction(similarity).limit_denominator()
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and width at least 1"
        )
    with Scratch(texts.sparkSession) as scratch:
        shingle_sets = scratch.keep(
            _find_rarest_shingles(texts, width, threshold, block_bytes)
        )
        set_aggs = (
            F.first(name).alias(name) for name in ("n_shingles", "rare", "shingles")
        )
        nodes = scratch.keep(
            shingle_sets.filter("NOT alone")
            .groupBy("digest")
            .agg(F.expr("count(*) AS copies"), F.expr("min(key) AS key"), *set_aggs)
            .withColumn("node", F.monotonically_increasing_id())
        )
        region_members = _assign_initial_regions(nodes, scratch)
        matches = scratch.keep(
            join_regions(region_members, threshold, region_sets, scratch)
        )
        roots = connected_components(
            matches.filter("root < node").select("node", "root"), scratch
        )
        components = scratch.keep(
            nodes.join(roots, "node", "left")
            .join(
                matches.groupBy("node").agg(F.expr("sum(links) AS links")),
                "node",
                "left",
            )
            .selectExpr(
                *("digest", "key", "coalesce(root, node) AS root"),
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
        )
        min_keys = scratch.keep(
            components.groupBy("root").agg(F.expr("min(key) AS first"))
        )
        grouped = shingle_sets.filter("NOT alone").join(
            components.drop("key").join(min_keys, "root"), "digest"
        )
        singletons = shingle_sets.filter("alone").selectExpr(
            "key", "n_shingles", "0L AS n_links", "key AS first"
        )
        return checkpoint_and_clean(
            singletons.union(grouped.select(singletons.columns))
        )


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    region_sets: int = MAX_SETS_PER_REGION,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents whose ``width``-word shingles meet the Jaccard ``similarity`` threshold.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the document's connected
    component) and ``n_links`` (the number of other rows it matches directly). ``region_sets`` and
    ``block_bytes`` bound task memory and do not affect the result.
    """
    return _compute_groups(
        _keyed_texts(docs), width, similarity, region_sets, block_bytes
    ).selectExpr("key.doc_id", "n_shingles", "first.doc_id AS component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    region_sets: int = MAX_SETS_PER_REGION,
    block_bytes: int = BLOCK_BYTES,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the lowest id in each group, deduplicating rows with the same id and text.

    Removing shared lines can hide similarity. If the original ``uncut`` table is given, documents
    are grouped by both their current and original text, and must rank first in both groups.
    """

    def find_duplicates(texts: DataFrame) -> DataFrame:
        return _compute_groups(
            texts, width, similarity, region_sets, block_bytes
        ).filter("key <> first")

    duplicates = find_duplicates(_keyed_texts(docs))
    if uncut is not None:
        # In a single join, every text would resemble its other version and pass the prefix filter.
        with Scratch(docs.sparkSession) as scratch:
            duplicates = duplicates.union(
                find_duplicates(scratch.keep(_original_texts(docs, uncut)))
            )
    return (
        with_document_key(docs)
        .dropDuplicates(["key"])
        .join(duplicates, "key", "left_anti")
        .select("row.*")
    )
