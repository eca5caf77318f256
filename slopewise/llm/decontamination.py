"""Find and remove benchmark passages in training texts.

The hashes of the benchmark's word windows (n-grams) are broadcast, every window of every text is
looked up in them, and each hit is verified by exact comparison. The corpus is never shuffled. A
benchmark too large for one broadcast is split into chunks, each scanned in a separate pass.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
non-empty item shorter than a window is treated as a single window. Null and empty texts have no
words, in both the corpus and the benchmark. Duplicate items count once; an item with a null id
still matches but is omitted from ``item_ids``. Texts are never truncated, and duplicate documents
are scanned independently. An empty corpus produces no rows, and an empty benchmark no hits.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.llm.frames import with_document_key, checkpoint_and_clean, make_text_udf
from slopewise.llm.words import ALPHANUMERIC, Words, coverage_mask, concat_ranges
from slopewise.operators.batches import to_lists, to_contiguous_array

WINDOW_WORDS = 10
BENCHMARK_CHUNK_BYTES = 8 << 20

_SPAN_TYPE = "struct<first_word long, end_word long, start long, end long>"
_PREFILTER_BITS = 22

# Merges spans from the first pass with those from later passes, which may overlap or be adjacent.
_MERGED_SPANS_SQL = """
    aggregate(sort_array(spans || found.spans), slice(spans, 1, 0), (merged, span) ->
        CASE WHEN try_element_at(merged, -1).end_word >= span.first_word
        THEN slice(merged, 1, size(merged) - 1) || transform(slice(merged, -1, 1), open -> struct(
            open.first_word, greatest(open.end_word, span.end_word) AS end_word,
            open.start, greatest(open.end, span.end) AS end))
        ELSE array_append(merged, span) END)
"""

_TEXT_BETWEEN_SPANS_SQL = """
    if(size(spans) = 0, row.text, array_join(
        zip_with(array(0L) || spans.end, spans.start || array(bigint(length(row.text))),
                 (start, end) -> substring(row.text, int(start) + 1, int(end - start))), ''))
"""


class WindowIndex:
    """Inverted index from distinct word windows, keyed by hash, to the items that contain them."""

    def __init__(self, items: pa.Table, width: int):
        words = Words(items["text"], ALPHANUMERIC, lower=True)
        starts, hashes = words.shingles(width)
        rows = words.rows[starts]
        widths = words.counts[rows].clip(max=width)
        windows = (
            pa.table(
                {"hash": hashes, "spelling": words.spell(starts, widths), "row": rows}
            )
            .group_by(["hash", "spelling"])
            .aggregate([("row", "distinct")])
            .sort_by("hash")
        )
        self.item_ids = to_contiguous_array(items["item_id"])
        self.widths = np.unique(widths).tolist() or [width]
        self.hashes = windows["hash"].to_numpy()
        self.spellings = to_contiguous_array(windows["spelling"])
        self.holders = to_contiguous_array(windows["row_distinct"])
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[self.hashes >> 64 - _PREFILTER_BITS] = True

    def scan(self, texts: pa.Array) -> dict:
        """Return each text's word count, maximal spans of matched words, and matched item ids."""
        words = Words(texts, ALPHANUMERIC, lower=True)
        hits = map(partial(self._hits, words, words.hashes()), self.widths)
        starts, ends, windows = map(np.concatenate, zip(*hits, strict=True))
        return {
            "n_words": words.counts,
            "spans": _find_hit_spans(
                words, coverage_mask(len(words.rows), starts, ends)
            ),
            "item_ids": self._items(words.rows[starts], windows, len(words)),
        }

    def _hits(
        self, words: Words, word_hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, ...]:
        starts, hashes = words.windows(word_hashes, width)
        is_candidate = self.sieve[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
        starts = starts[is_candidate]
        hashes = hashes[is_candidate]
        lower_bounds = np.searchsorted(self.hashes, hashes)
        match_counts = np.searchsorted(self.hashes, hashes, "right") - lower_bounds
        starts = np.repeat(starts, match_counts)
        windows = concat_ranges(lower_bounds, match_counts)
        ngrams = words.spell(starts, np.full(len(starts), width))
        is_match = pc.equal(ngrams, self.spellings.take(windows)).to_numpy(
            zero_copy_only=False
        )
        return starts[is_match], starts[is_match] + width, windows[is_match]

    def _items(
        self, rows: np.ndarray, windows: np.ndarray, n_rows: int
    ) -> pa.ListArray:
        rows, windows = np.unique([rows, windows], axis=1)
        postings = self.holders.take(windows)
        rows = np.repeat(rows, postings.value_lengths().to_numpy())
        rows, items = np.unique([rows, postings.flatten().to_numpy()], axis=1)
        return to_lists(rows, self.item_ids.take(items), n_rows)


def _find_hit_spans(words: Words, is_hit: np.ndarray) -> pa.ListArray:
    continues = np.zeros(len(is_hit) + 1, bool)
    continues[1:-1] = is_hit[1:] & is_hit[:-1]
    continues[words.first] = False
    first = np.flatnonzero(is_hit & ~continues[:-1])
    last = np.flatnonzero(is_hit & ~continues[1:])
    rows = words.rows[first]
    spans = {
        "first_word": first - words.first[rows],
        "end_word": last + 1 - words.first[rows],
        "start": words.character_offsets(rows, words.starts[first]),
        "end": words.character_offsets(rows, words.ends[last]),
    }
    return to_lists(rows, pa.record_batch(spans).to_struct_array(), len(words))


def _scan(
    docs: DataFrame, benchmark: DataFrame, width: int, instalment_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with ``n_words``, ``spans`` and ``item_ids``."""
    items = benchmark.select("item_id", "text").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_chunks = math.ceil(total_bytes / instalment_bytes)
    schema = f"n_words long, spans array<{_SPAN_TYPE}>, item_ids array<{dict(items.dtypes)['item_id']}>"

    def match_chunk(chunk_index: int) -> Column:
        chunk = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_chunks) == chunk_index
        )
        scan_udf = make_text_udf(
            docs.sparkSession, WindowIndex(chunk.toArrow(), width).scan, schema
        )
        return scan_udf("row.text").alias("found")

    keyed_docs = with_document_key(docs)
    scanned = keyed_docs.select("*", match_chunk(0)).select("key", "row", "found.*")
    if n_chunks == 1:
        return scanned
    # Checkpoint each pass so an executor holds one chunk at a time. Only keys and hits are stored.
    hits = (
        checkpoint_and_clean(
            keyed_docs.select("key", match_chunk(i))
            .filter("size(found.spans) > 0")
            .distinct()
        )
        for i in range(1, n_chunks)
    )
    agg_exprs = (
        f"flatten(collect_list(found.{name})) AS {name}"
        for name in ("spans", "item_ids")
    )
    by_document = reduce(DataFrame.union, hits).groupBy("key")
    additional_hits = by_document.agg(F.struct(*map(F.expr, agg_exprs)).alias("found"))
    return scanned.join(additional_hits, "key", "left").selectExpr(
        "row",
        "n_words",
        f"coalesce({_MERGED_SPANS_SQL}, spans) AS spans",
        "coalesce(item_ids || found.item_ids, item_ids) AS item_ids",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    instalment_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Report each document's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching window), the sorted
    ``item_ids``, and ``spans``: the runs of matched words, as half-open word and character ranges.
    Each broadcast covers about ``instalment_bytes`` of benchmark text.
    """
    return _scan(
        docs.select("doc_id", "text"), benchmark, width, instalment_bytes
    ).selectExpr(
        "row.doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word) AS n_hit",
        "sort_array(array_distinct(array_compact(item_ids))) AS item_ids",
        "spans",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    width: int = WINDOW_WORDS,
    instalment_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Remove either whole contaminated ``"documents"`` or just the matched ``"spans"``."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    scanned = _scan(docs, benchmark, width, instalment_bytes)
    if remove == "documents":
        return scanned.filter("size(spans) = 0").select("row.*")
    cleaned = F.col("row").withField("text", F.expr(_TEXT_BETWEEN_SPANS_SQL))
    return scanned.select(cleaned.alias("row")).select("row.*")
