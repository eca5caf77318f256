"""Approximate nearest neighbour search using a persisted IVF index with product quantisation (PQ).

Each item is assigned to the inverted lists of its nearest pivots, and the table is keyed by list.
A search reads PQ codes only from the lists closest to its queries and uses them to select
candidates. It then reads full vectors only from lists containing a candidate, for exact reranking.

The number of lists to probe and candidates to rerank depends on the data, so neither is
configurable. At build time, an exact search on a sample of representative queries determines the
minimum values that meet the target accuracy. These are stored with the index, so later queries
need no exact scan and their results do not depend on other queries in the batch.

The number of lists grows with the item count and is unbounded. A small list directory is
broadcast. For a larger one, the list centroids become the items of an upper-level index, which may
have an upper level of its own, so no single process holds all centroids.

A second table, keyed by item, records list assignments. Updates use it to read and recount only
the lists that gain or lose items.
"""

import math
from dataclasses import astuple
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from slopewise.functions.draws import DEFAULT_SEED, uniform
from slopewise.operators.batches import to_matrix
from slopewise.operators.neighbors.broadcast import scan_items
from slopewise.operators.neighbors.calibration import (
    TRIAL_QUERIES,
    Accuracy,
    Trial,
    draw,
)
from slopewise.operators.neighbors.cells import (
    TableStats,
    block_bytes,
    compute_table_stats,
)
from slopewise.operators.neighbors.codes import Codebook, training_rows
from slopewise.operators.neighbors.directory import (
    ENTRY,
    LISTS_PER_ITEM,
    BroadcastDirectory,
    Directory,
    Filing,
)
from slopewise.operators.neighbors.geometry import EUCLIDEAN, Metric
from slopewise.operators.neighbors.index import as_items
from slopewise.operators.neighbors.packing import packed
from slopewise.operators.neighbors.reranking import reranked
from slopewise.operators.neighbors.shelves import shortlists
from slopewise.operators.ranking import top_rows
from slopewise.operators.summaries import vector_means
from slopewise.session import checkpoint, create_small_df, run_concurrently
from slopewise.sources.outputs import OutputStore, Table

BROADCAST_LISTS_SETTING = "spark.slopewise.neighbors.broadcastLists"
_DEFAULT_BROADCAST_LISTS = 4_096
_MIN_BROADCAST_LISTS = 8

# Lists missed by the upper level are mostly the farthest probes, which contain the fewest hits.
_ROUTING_ACCURACY = Accuracy(0.95)
# An item can be assigned to any nearby pivot, since queries are routed by the resulting centroids.
_ASSIGNMENT_ACCURACY = Accuracy(0.8, stretch=1.1)
_MIN_CANDIDATES_PER_HIT = 4

_SETTINGS_SCHEMA = "words binary, width int, unit boolean, k int, share double, stretch double, shortlist int"


class IVFIndex:
    """An IVF index, persisted for later jobs as ``list, item, code, vector`` rows and a directory.

    ``owner`` is a SQL expression over ``item`` that groups items updated together, e.g. by document.
    """

    def __init__(self, outputs: OutputStore, name: str, owner: str = "item"):
        self._spark = outputs.spark
        self._owner = f"{owner} AS owner"
        self._members = outputs.keyed_table(name, "list", "item")
        self._places = outputs.keyed_table(f"{name}_places", "owner", "item", "list")
        self._entries = outputs.table(f"{name}_directory")
        self._settings = outputs.table(f"{name}_settings")
        self._upper_level = partial(IVFIndex, outputs, f"{name}_upper")

    def exists(self) -> bool:
        """Return whether a non-empty index has been built."""
        return self._entries.common_value("wanted") is not None

    def reaches(self, k: int, accuracy: Accuracy) -> bool:
        """Return whether the index exists and was built for ``k`` hits at ``accuracy`` or better."""
        if not self.exists():
            return False
        settings = self._settings.read().drop("words").first()
        return (settings.k, settings.stretch) == (
            k,
            accuracy.stretch,
        ) and settings.share >= accuracy.share

    def build(
        self,
        items: DataFrame,
        queries: DataFrame,
        k: int,
        accuracy: Accuracy,
        metric: Metric = EUCLIDEAN,
        exclude_self: bool = False,
        seed: int = DEFAULT_SEED,
    ) -> None:
        """Index materialised ``item, vector`` rows, calibrated to meet ``accuracy`` on ``queries``."""
        stats, sample_queries = run_concurrently(
            self._spark,
            lambda: compute_table_stats(as_items(items)),
            lambda: checkpoint(
                draw(queries, "query", TRIAL_QUERIES, seed, queries.count())
            ),
        )
        self.retire()
        if not stats.rows:
            empty_members = items.selectExpr(
                "0 AS list", "item", "x'' AS code", "vector"
            )
            self._places.replace(self._places_of(self._members.replace(empty_members)))
            return
        training_sample = draw(
            items, "item", training_rows(stats.width), seed, stats.rows
        )
        trial, codebook = run_concurrently(
            self._spark,
            lambda: Trial(
                sample_queries, items, max(k, 1), accuracy, metric, exclude_self
            ),
            lambda: Codebook.learn(
                to_matrix(training_sample.toArrow()["vector"]), seed
            ),
        )
        limit = int(
            self._spark.conf.get(BROADCAST_LISTS_SETTING, str(_DEFAULT_BROADCAST_LISTS))
        )
        few_lists = math.isqrt(stats.rows) <= max(limit, _MIN_BROADCAST_LISTS)
        assigned_items, entries = self._directory(few_lists).build(
            items, stats, trial, seed
        )
        members = self._members.replace(_build_list_entries(assigned_items, codebook))

        codes = members.select("item", "code").distinct()
        reconstructed = codes.select(
            "item", codebook.decoded(self._spark, "code").alias("vector")
        )
        required_depth, _ = run_concurrently(
            self._spark,
            lambda: trial.depth_needed(
                trial.hits, reconstructed, accuracy.share_in_shortlists
            ),
            lambda: self._places.replace(self._places_of(members)),
        )
        num_candidates = max(required_depth or 0, _MIN_CANDIDATES_PER_HIT * trial.k)
        codebook_fields = codebook.words.tobytes(), codebook.width, codebook.unit
        settings = (*codebook_fields, trial.k, *astuple(accuracy), num_candidates)
        self._settings.replace(
            create_small_df(self._spark, [settings], _SETTINGS_SCHEMA)
        )
        self._entries.replace(entries)

    def retire(self) -> None:
        """Clear the directory to invalidate the index until it is rebuilt."""
        if self.exists():
            self._entries.replace(create_small_df(self._spark, [], ENTRY))

    def items_of(self, owners: DataFrame) -> DataFrame:
        """Return the indexed item keys for each ``owner``, with one row per list assignment."""
        return self._places.lookup(owners).select("item")

    def update(self, items: DataFrame, deleted_keys: DataFrame) -> None:
        """Upsert ``items`` into the stored lists and delete any other items in ``deleted_keys``.

        An assignment is recorded before its row is written and removed after its row is deleted.
        If an update is interrupted, the next update of that item therefore finds all its rows,
        even if its vector has changed.
        """
        directory = self._stored_directory()
        codebook = Codebook.from_bytes(*self._settings.read().first()[:3])
        new_members = checkpoint(_build_list_entries(directory.file(items), codebook))
        changed_keys = (
            deleted_keys.select("item")
            .union(new_members.select("item"))
            .selectExpr(self._owner, "item")
        )
        old_assignments = checkpoint(
            self._places.lookup(changed_keys).join(changed_keys, "item", "left_semi")
        )

        self._places.upsert(self._places_of(new_members))
        self._members.upsert(new_members, clearing=old_assignments)
        directory.recount(
            self._counts(
                old_assignments.select("list").union(new_members.select("list"))
            )
        )
        self._places.upsert(self._places_of(new_members), clearing=old_assignments)

    def remove(self, keys: DataFrame) -> None:
        """Delete the items with the given keys."""
        self.update(self._members.read().limit(0), keys)

    def search(
        self,
        queries: DataFrame,
        k: int,
        metric: Metric = EUCLIDEAN,
        exclude_self: bool = False,
    ) -> DataFrame:
        """Return ``k`` distinct approximate nearest neighbours per query, with exact distances."""
        max_list_size = (
            self._entries.exists()
            and self._entries.read().agg(F.max("size")).first()[0]
        )
        if k < 1 or not max_list_size and self._members.read().isEmpty():
            return scan_items(
                queries.limit(0), self._members.read().limit(0), k, metric
            )

        settings = self._settings.read().first()
        block_rows = max(block_bytes(queries) // (8 * settings.width), 1)
        routed = self._stored_directory().route(queries, k + exclude_self)
        routed = checkpoint(routed.withColumn("vector", packed("vector")))
        candidates = self._shortlists(
            routed, settings, k + exclude_self, max_list_size, block_rows
        )
        candidates = checkpoint(
            candidates.filter("query <> item" if exclude_self else "true")
        )

        # Force a sort-merge join: sparse vectors are so small on disk that Spark would broadcast them all.
        assignments = (
            candidates.groupBy("item").agg(F.expr("min(list) AS list")).hint("merge")
        )
        members = self._members.lookup(candidates).withColumn(
            "vector", packed("vector")
        )
        items = checkpoint(
            members.join(assignments, ["list", "item"]).select("item", "vector")
        )
        return reranked(
            routed,
            items,
            candidates.drop("list"),
            k,
            metric,
            settings.width,
            block_rows,
        )

    def _places_of(self, members: DataFrame) -> DataFrame:
        return members.selectExpr(self._owner, "item", "list")

    def _counts(self, lists: DataFrame) -> DataFrame:
        """Return the current size of each given list as ``list, count``, including empty lists."""
        members = self._members.lookup(lists).selectExpr("list", "1 AS items")
        counts = members.union(lists.selectExpr("list", "0 AS items"))
        return counts.groupBy("list").agg(F.expr("sum(items) AS count"))

    def _shortlists(
        self,
        routed: DataFrame,
        settings: Row,
        k: int,
        max_list_size: float,
        block_rows: int,
    ) -> DataFrame:
        """Return ``query, item, list`` for the nearest PQ codes, with one containing list per item."""
        num_candidates = math.ceil(settings.shortlist * max(k / settings.k, 1))
        probes = routed.selectExpr("explode(lists) AS list")
        codes = self._members.lookup(probes).select("list", "item", "code")
        if max_list_size > max(block_rows, num_candidates):
            # Among items with duplicate codes, only those with the lowest keys can be candidates.
            codes = top_rows(codes, ["list", "code"], "item", num_candidates)
        codebook = Codebook.from_bytes(*settings[:3])
        return shortlists(
            routed, checkpoint(codes), codebook, num_candidates, block_rows
        )

    def _stored_directory(self) -> Directory:
        has_pivots = self._entries.common_value("pivot") is not None
        if not has_pivots and not self.exists():
            raise LookupError(
                f"{self._members.path} is out of date and must be built again"
            )
        return self._directory(few_lists=has_pivots)

    def _directory(self, few_lists: bool) -> Directory:
        if few_lists:
            return BroadcastDirectory(self._entries)
        return _IndexedDirectory(self._entries, self._upper_level())


def _build_list_entries(assigned_items: DataFrame, codebook: Codebook) -> DataFrame:
    encoded = assigned_items.withColumn(
        "code", codebook.encoded(assigned_items.sparkSession, "vector")
    )
    return encoded.selectExpr("explode_outer(lists) AS list", "item", "code", "vector")


class _IndexedDirectory(Directory):
    """A directory of ``n ** (2/3)`` lists for ``n`` items, with centroids in ``upper_index``.

    List sizes at both levels grow with the cube root of ``n``. Directory entries store no vectors.
    """

    def __init__(self, entries: Table, upper_index: IVFIndex):
        super().__init__(entries)
        self._upper = upper_index

    def build(
        self, items: DataFrame, stats: TableStats, trial: Trial, seed: int
    ) -> Filing:
        sample = items.filter(
            f"{uniform(seed, 'pivot', 'item')} * cbrt({stats.rows}L) < 1"
        )
        # The list ID is the hash of its pivot, so duplicate vectors create only one list.
        pivots = sample.groupBy(F.expr("hash(vector) AS item")).agg(
            F.expr("min(vector) AS vector")
        )
        queries = items.selectExpr("xxhash64(item) AS query", "vector")
        self._upper.build(
            checkpoint(pivots), queries, LISTS_PER_ITEM, _ASSIGNMENT_ACCURACY, seed=seed
        )
        assigned_items = checkpoint(self.file(items))

        members = assigned_items.selectExpr("explode(lists) AS item", "vector")
        lists = checkpoint(
            vector_means(members, "item", "vector", stats.width).drop("total")
        )
        centroids = lists.selectExpr("item", "mean AS vector")
        ground_truth_lists = trial.truth(assigned_items).withColumn(
            "item", F.explode("lists")
        )
        num_probes = (
            trial.depth_needed(
                ground_truth_lists, centroids, trial.accuracy.share_in_lists
            )
            or centroids.count()
        )
        self._upper.build(
            centroids, trial.queries, num_probes, _ROUTING_ACCURACY, seed=seed
        )
        entries = lists.selectExpr(
            "item AS list", "double(vectors) AS size", f"{num_probes} AS wanted"
        )
        empty_entries = create_small_df(self._spark, [], ENTRY)
        return Filing(
            assigned_items, empty_entries.unionByName(entries, allowMissingColumns=True)
        )

    def file(self, items: DataFrame) -> DataFrame:
        queries = items.selectExpr("item AS query", "vector")
        nearest_lists = self._upper.search(queries, LISTS_PER_ITEM)
        return _with_probe_lists(queries, nearest_lists).withColumnRenamed(
            "query", "item"
        )

    def route(self, queries: DataFrame, min_items: int) -> DataFrame:
        num_probes = self._entries.common_value("wanted")
        min_rows = min_items * LISTS_PER_ITEM
        queries = checkpoint(queries.select("query", "vector"))
        nearest_lists = self._upper.search(queries, max(num_probes, min_rows))
        if min_rows > num_probes:
            preceding_rows = (
                "sum(size) OVER (PARTITION BY query ORDER BY rank) - size AS earlier"
            )
            with_sizes = nearest_lists.join(
                self._entries.read().selectExpr("list AS item", "size"), "item"
            )
            nearest_lists = with_sizes.selectExpr("*", preceding_rows).filter(
                f"rank <= {num_probes} OR earlier < {min_rows}"
            )
        return _with_probe_lists(queries, nearest_lists)

    def recount(self, counts: DataFrame) -> None:
        """Update list sizes and drop empty lists so that no queries are routed to them."""
        entries = checkpoint(self._recounted(counts))
        empty_lists = entries.filter("size = 0").selectExpr("list AS item")
        if not empty_lists.isEmpty() and self._upper.exists():
            self._upper.remove(empty_lists)
        self._entries.replace(entries.filter("size > 0"))


def _with_probe_lists(queries: DataFrame, nearest_lists: DataFrame) -> DataFrame:
    return queries.join(
        nearest_lists.groupBy("query").agg(F.expr("collect_list(item) lists")), "query"
    )
