"""Deduplicate lines across a corpus, matching earlier lines exactly or within edit distance 1.

Two lines are within one insertion, deletion or substitution if and only if deleting at most one
character from each, at the same position, yields the same *variant*. Variants are hashed and used
as join keys. All lines with the same key are within one edit of each other, so each is compared
only with the earliest. That comparison uses the actual text.

A line has one variant per character, and almost none of them match another line. Keys are therefore
refined in stages: a *signature* (the ``frame`` column) hashes the whole line except for a masked
span that contains the deletion. The span shrinks from half the line, to the square root of that, to
a single position. Only signatures shared by at least two lines are refined further, which never
drops a variant that could join. Everything runs as built-in SQL.

Lines are split on line feeds and ordered by document id, then position. A duplicate is removed even
if the earlier line is also removed. Blank lines are always kept, and null or empty texts are
unchanged. Lines are never truncated. Rows with the same id and text count as one document and get
the same result; other rows sharing an id are ordered by text hash. Empty input produces no rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.llm.frames import (
    DOCUMENT_KEY,
    Scratch,
    with_document_key,
    checkpoint_and_clean,
)

# How many of the ``size + 1`` deletion positions a signature masks at each refinement stage.
_HALF = "int(size / 2) + 1"
_ROOT = "int(sqrt(size)) + 1"
_ONE = "1"

# The four half-line signatures, as name -> (characters deleted, masked half). The two without a
# deletion together cover the whole line and serve as its 128-bit digest.
_HALVES = {"tail": (0, 0), "head": (0, 1), "cut_tail": (1, 0), "cut_head": (1, 1)}
_DIGEST_COLUMNS = ["tail", "head"]

_NEAR_COUNT_SQL = (
    "size(collect_set(place.number) FILTER (WHERE place = first)) AS n_near"
)
_KEPT_TEXT_SQL = """
    if(removed IS NULL, row.text, array_join(
        transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n]), '\\n'))
"""


def _signature(parent_hash: str, text: str, size: str, start: str, stop: str) -> str:
    return f"xxhash64({parent_hash}, {size}, {start}, left({text}, {start}), substr({text}, {stop} + 1))"


def _half_signature(num_deleted: int, masked_half: int) -> str:
    """Express ``_refine_signatures`` of a whole line as one expression to avoid shuffling text."""
    size = f"(chars - {num_deleted})"
    width = f"({_HALF.replace('size', size)})"
    start, stop = (
        (width, "chars") if masked_half else ("0", f"{width} - 1 + {num_deleted}")
    )
    return _signature("0L", "line", size, start, stop)


def _refine_signatures(signatures: DataFrame, width: str) -> DataFrame:
    """Split each signature's masked span (``stretch``, from offset ``at``) into shorter spans."""
    refined_columns = {
        "frame": _signature("frame", "stretch", "size", "start", "stop"),
        "stretch": "substr(stretch, start + 1, stop - start)",
        "at": "at + start",
    }
    return (
        signatures.withColumn("size", F.expr("length(stretch) - cut"))
        .withColumn("start", F.expr(f"explode_outer(sequence(0, size, {width}))"))
        .withColumn("stop", F.expr(f"least(start + {width} - 1, size) + cut"))
        .withColumns({name: F.expr(sql) for name, sql in refined_columns.items()})
        .select(signatures.columns)
    )


def _filter_shared_signatures(signatures: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep rows whose signature is shared by several lines, at least one with a deletion."""
    signature_stats = signatures.groupBy("frame").agg(
        F.expr("count(*) > 1 AND max(cut) = 1 AS shared")
    )
    shared = scratch.keep(signature_stats.filter("shared"))
    return signatures.join(shared.hint("shuffle_hash"), "frame", "left_semi")


def _find_candidates(
    texts: DataFrame, distinct_lines: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the position, text and shared signatures of distinct lines with a half in common."""
    stack_args = ", ".join(
        f"{num_deleted}, {name}" for name, (num_deleted, _) in _HALVES.items()
    )
    halves = distinct_lines.selectExpr(
        "place", f"stack({len(_HALVES)}, {stack_args}) AS (cut, frame)"
    )
    candidates_by_doc = scratch.keep(
        _filter_shared_signatures(halves, scratch)
        .groupBy("place")
        .agg(F.expr("collect_list(frame) AS frames"))
        .groupBy(F.expr("place.key AS key"))
        .agg(F.expr("collect_list(struct(place, frames)) AS wanted"))
    )
    return scratch.keep(
        texts.join(candidates_by_doc.hint("shuffle_hash"), "key")
        .selectExpr("wanted", "split(text, '\\n') AS lines")
        .selectExpr("lines", "inline(wanted)")
        .selectExpr("place", "frames", "lines[place.number] AS line")
        .dropDuplicates(["place"])
    )


def _find_near_duplicates(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the positions of lines that are one edit away from an earlier line."""
    initial_columns = (
        "0L AS frame",
        "line AS stretch",
        "0 AS at",
        "explode(array(0, 1)) AS cut",
    )
    whole_lines = candidates.selectExpr("place", "frames", *initial_columns)
    halves = (
        _refine_signatures(whole_lines, _HALF)
        .filter("array_contains(frames, frame)")
        .drop("frames")
    )
    deletions = _refine_signatures(
        _filter_shared_signatures(_refine_signatures(halves, _ROOT), scratch), _ONE
    )
    variants = scratch.keep(deletions.selectExpr("frame AS variant", "place", "at"))
    earliest = scratch.keep(
        variants.groupBy("variant").agg(F.expr("min(place) AS earlier"))
    )
    pairs = (
        variants.join(earliest, "variant")
        .filter("earlier < place")
        .groupBy("place", "earlier")
        .agg(F.expr("min(at) AS at"))
    )
    # Strip the common prefix and suffix first, since Levenshtein is quadratic in line length.
    suffix_length = "greatest(length(line), length(other)) - at - 1"
    trimmed_exprs = (
        f"substr({column}, at + 1, length({column}) - at - after)"
        for column in ("line", "other")
    )
    return (
        pairs.join(candidates, "place")
        .join(candidates.selectExpr("place AS earlier", "line AS other"), "earlier")
        .withColumn("after", F.expr(suffix_length))
        .filter(
            "left(line, at) = left(other, at) AND right(line, after) = right(other, after)"
        )
        .filter(f"levenshtein({', '.join(trimmed_exprs)}) <= 1")
        .selectExpr("place", "true AS near")
        .distinct()
    )


def _find_repeated_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the line numbers to remove and the near-duplicate count per affected ``key``."""
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text")
    signature_exprs = (
        f"{_half_signature(*spec)} AS {name}" for name, spec in _HALVES.items()
    )
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.keep(
            texts.selectExpr("key", "posexplode(split(text, '\\n')) AS (number, line)")
            .filter("line RLIKE r'\\S'")
            .selectExpr("struct(key, number) AS place", "line", "length(line) AS chars")
            .selectExpr("place", "chars", *signature_exprs)
        )
        distinct_lines = scratch.keep(
            lines.groupBy(*_HALVES, "chars").agg(
                F.expr("min(place) place"), F.expr("count(*) n")
            )
        )
        eligible_lines = distinct_lines.filter(
            f"chars >= {min_chars:d} AND {max_edits:d} > 0"
        )
        near_duplicates = _find_near_duplicates(
            _find_candidates(texts, eligible_lines, scratch), scratch
        )
        duplicate_groups = (
            distinct_lines.join(near_duplicates.hint("shuffle_hash"), "place", "left")
            .filter("n > 1 OR near")
            .selectExpr(*_DIGEST_COLUMNS, "place AS first", "near")
        )
        return checkpoint_and_clean(
            lines.join(duplicate_groups.hint("shuffle_hash"), _DIGEST_COLUMNS)
            .filter("near OR place > first")
            .groupBy(F.expr("place.key AS key"))
            .agg(F.expr("collect_set(place.number) removed"), F.expr(_NEAR_COUNT_SQL))
        )


def _rewrite_documents(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    repeated_lines = _find_repeated_lines(docs, max_edits, min_chars).hint(
        "shuffle_hash"
    )
    return (
        with_document_key(docs)
        .join(repeated_lines, "key", "left")
        .withColumn(
            "lines", F.expr("if(removed IS NULL, NULL, split(row.text, '\\n'))")
        )
        .withColumn("text", F.expr(_KEPT_TEXT_SQL))
    )


def report_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Return each document's ``doc_id``, removed lines and deduplicated ``text``.

    ``removed`` holds zero-based line numbers. Of those, ``n_exact`` are exact duplicates of an
    earlier line and ``n_near`` are near duplicates within ``max_edits`` (0 or 1). Lines shorter
    than ``min_chars`` only match exactly; by default, lines of any length can be near duplicates.
    """
    return (
        _rewrite_documents(docs.select("doc_id", "text"), max_edits, min_chars)
        .withColumn("removed", F.expr("sort_array(coalesce(removed, array()))"))
        .withColumn("n_near", F.expr("bigint(coalesce(n_near, 0))"))
        .selectExpr(
            "row.doc_id",
            "size(removed) - n_near AS n_exact",
            "n_near",
            "removed",
            "text",
        )
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1, least_words: int = 1
) -> DataFrame:
    """Remove duplicate lines and drop modified documents with fewer than ``least_words`` words."""
    has_enough_words = (
        f"size(split(' ' || text, r'\\s\\S', {least_words + 1:d})) > {least_words:d}"
    )
    return (
        _rewrite_documents(docs, max_edits, min_chars)
        .filter(f"removed IS NULL OR {has_enough_words}")
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )
