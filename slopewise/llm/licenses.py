"""Detect licences by the digest of their normalized text.

The SHA-256 digest of the normalized text (see ``wording``) is the join key against the known
licences. Because licences and notices are often embedded in longer texts, matching covers the whole
document, each full line, and each sequence of full paragraphs. Only spans with the same prefix and
length as a known licence variant can match, so only those are hashed. Matching is exact: changing
one word makes it a different licence.

Null or empty texts, and texts with only punctuation and copyright statements, never match on either
side of the join. Texts are never truncated. Duplicate rows get the same result, and a variant
listed under several ids reports all of them. Empty input produces no rows.
"""

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.frames import DOCUMENT_KEY, checkpoint_and_clean, make_text_udf
from slopewise.llm.known_licenses import iter_license_texts
from slopewise.llm.wording import NormalizedTexts
from slopewise.llm.words import concat_ranges, run_starts
from slopewise.operators.batches import to_lists
from slopewise.session import create_small_df

MAX_LICENSE_VARIANTS = 1_000_000

_PREFIX_BYTES = 8
_UNITS_SCHEMA = (
    "units array<struct<digest binary, scope string, first_line int, last_line int,"
    " opening long, length long>>"
)


def _build_units(
    normalized: NormalizedTexts, first: np.ndarray, last: np.ndarray, texts: int
) -> dict:
    """Hash the line spans from ``first`` to ``last`` and label each with its widest scope."""
    starts = normalized.starts[first]
    ends = normalized.ends[last]
    is_text_start = run_starts(normalized.rows)
    digests = [
        hashlib.sha256(normalized.data[span]).digest()
        for span in map(slice, starts, ends)
    ]
    is_document = is_text_start[first] & np.roll(is_text_start, -1)[last]
    is_paragraph = normalized.opens[first] & normalized.closes[last]
    units = {
        "digest": pa.array(digests, pa.binary()),
        "scope": np.select(
            [is_document, is_paragraph], ["document", "paragraph"], "line"
        ),
        "first_line": normalized.numbers[first],
        "last_line": normalized.numbers[last],
        "opening": normalized.openings(_PREFIX_BYTES)[first].view(np.int64),
        "length": ends - starts,
    }
    return {
        "units": to_lists(
            normalized.rows[first], pa.record_batch(units).to_struct_array(), texts
        )
    }


def _whole_text_units(texts: pa.Array) -> dict:
    normalized = NormalizedTexts(texts)
    is_text_start = run_starts(normalized.rows)
    first = np.flatnonzero(is_text_start)
    last = np.flatnonzero(np.roll(is_text_start, -1))
    return _build_units(normalized, first, last, len(texts))


def _find_candidate_units(
    size: int, openings: np.ndarray, lengths: np.ndarray, texts: pa.Array
) -> dict:
    """Find lines and paragraph spans matching a prefix in sorted ``openings`` and its length."""
    normalized = NormalizedTexts(texts)
    prefixes = normalized.openings(size)
    low = np.searchsorted(openings, prefixes)
    high = np.searchsorted(openings, prefixes, "right")
    first = np.repeat(np.arange(len(low)), high - low)
    ends = normalized.starts[first] + lengths[concat_ranges(low, high - low)]
    last = np.searchsorted(normalized.ends, ends).clip(max=len(low) - 1)
    is_complete = (first == last) | normalized.opens[first] & normalized.closes[last]
    is_candidate = (
        is_complete
        & (normalized.ends[last] == ends)
        & (normalized.rows[first] == normalized.rows[last])
    )
    return _build_units(normalized, first[is_candidate], last[is_candidate], len(texts))


def _make_candidate_finder(license_units: DataFrame) -> Callable[[pa.Array], dict]:
    prefix_table = (
        license_units.select("opening", "length")
        .limit(MAX_LICENSE_VARIANTS + 1)
        .toArrow()
    )
    if prefix_table.num_rows > MAX_LICENSE_VARIANTS:
        raise ValueError(
            f"a catalogue may have at most {MAX_LICENSE_VARIANTS} wordings"
        )
    prefixes, lengths = (
        column.to_numpy().view(np.uint64) for column in prefix_table.columns
    )
    prefix_bytes = int(lengths.min(initial=_PREFIX_BYTES))
    prefixes, lengths = np.unique(
        [prefixes & np.uint64((1 << 8 * prefix_bytes) - 1), lengths], axis=1
    )
    return partial(
        _find_candidate_units, prefix_bytes, prefixes.copy(), lengths.astype(np.int64)
    )


def _with_units(
    df: DataFrame, key_col: str, find_units: Callable[[pa.Array], dict]
) -> DataFrame:
    units = make_text_udf(df.sparkSession, find_units, _UNITS_SCHEMA)(
        F.make_valid_utf8("text")
    )["units"]
    return df.select(key_col, F.inline_outer(units))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue as a DataFrame of ``license_id`` and ``text``."""
    return create_small_df(
        spark, iter_license_texts(), "license_id string, text string"
    )


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Return each document's ``doc_id``, sorted ``license_ids`` and supporting ``matches``.

    Each match has a zero-based ``first_line`` and ``last_line``, a ``license_id``, and a ``scope``:
    document, paragraph (one or more) or line. Pass ``licenses`` to override the built-in catalogue,
    for example with a full licence list. It is broadcast, and is rejected if it exceeds
    ``MAX_LICENSE_VARIANTS``. Only keys and matches are shuffled.
    """
    licenses = known_licenses(docs.sparkSession) if licenses is None else licenses
    license_units = checkpoint_and_clean(
        _with_units(licenses, "license_id", _whole_text_units)
        .dropna()
        .dropDuplicates(["digest", "license_id"])
    )
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text")
    match_sql = "struct(first_line, last_line, license_id, scope)"
    matches = (
        _with_units(texts, "key", _make_candidate_finder(license_units))
        .join(F.broadcast(license_units.select("digest", "license_id")), "digest")
        .groupBy("key")
        .agg(F.expr(f"sort_array(collect_set({match_sql})) AS matches"))
    )
    return (
        texts.select("key")
        .join(matches, "key", "left")
        .withColumn("matches", F.expr("coalesce(matches, array())"))
        .selectExpr(
            "key.doc_id",
            "sort_array(array_distinct(matches.license_id)) AS license_ids",
            "matches",
        )
    )
