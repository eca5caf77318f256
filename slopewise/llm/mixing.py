"""Mix corpus sources according to target weights, capping the number of epochs per source.

Targets are computed by capped water-filling. Each source contributes all of its documents once per
full epoch. The fractional epoch is filled with documents in seeded random order while they fit,
plus the one document that best fills the remaining gap. A source therefore misses its target by at
most half a document, and usually by far less.

Document size is the word count, where a word is a run of characters other than ASCII whitespace;
null text has size 0. A null source is treated like any other source. Sources with no weight or no
words contribute nothing. Rows with the same id and text are sampled together as one document and
get the same number of copies. Texts are never truncated, and empty input produces an empty mix.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.draws import DEFAULT_SEED
from slopewise.llm.frames import Scratch, checkpoint_and_clean, make_text_udf
from slopewise.llm.words import Words
from slopewise.operators.ranking import number_rows

MAX_EPOCHS = 3

# Wrapping the source in a struct makes the join key null-safe and sorts nulls last.
_SOURCE_KEY_SQL = "struct(source IS NULL AS unnamed, source) AS source_key"

# Hash prefix lengths used to progressively narrow down each source's sampling cutoff.
_DRAW_BITS = (12, 24, 64)

_MAX_BROADCAST_BYTES = 32 << 20


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order, nulls last."""
    sources = number_rows(
        docs.selectExpr(_SOURCE_KEY_SQL).distinct(), [], ["source_key"], "number"
    )
    weight_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source_key.source", F.get(F.lit(list(cycle)), weight_index).alias("weight")
    )


def allocate_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column computed from ``source_size`` and ``weight``.

    Targets are proportional to weight and sum to ``share`` of the total size. Any target above
    ``max_epochs`` times its source size is capped and the excess is redistributed, until no target
    exceeds its cap. If every source is capped, the mix is smaller than requested.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    water_level, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * water_level > cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * water_level, cap))
        water_level = (share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, plan: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find each source's ``cut``: the draw at which the cumulative size exceeds ``remainder``.

    Each pass buckets documents by the leading bits of their draws, sums their sizes and keeps only
    the bucket where the running total exceeds the remainder, so no task has to sort a whole source.
    ``filler`` is the draw at or after the cutoff, if any, that brings the sampled word count
    closest to the remainder.
    """
    draws = scratch.keep(
        doc_sizes.groupBy("source_key", "draw").agg(F.expr("sum(size) AS size"))
    )
    cutoff_buckets = plan.filter("remainder > 0").selectExpr(
        "source_key", "remainder", "0L AS bucket"
    )
    bucket_sql = "0L"
    for bits in _DRAW_BITS:
        candidates = draws.withColumn("bucket", F.expr(bucket_sql)).join(
            cutoff_buckets, ["source_key", "bucket"]
        )
        bucket_sql = f"shiftright(draw, {64 - bits})"
        preceding_words_sql = (
            "sum(words) OVER (PARTITION BY source_key ORDER BY bucket) - words"
        )
        cutoff_buckets = scratch.keep(
            candidates.groupBy(
                "source_key", "remainder", F.expr(f"{bucket_sql} AS bucket")
            )
            .agg(F.expr("sum(size) AS words"))
            .withColumn("remainder", F.expr(f"remainder - ({preceding_words_sql})"))
            .filter("remainder >= 0 AND remainder < words")
        )
    best_fit_sql = (
        "min(struct(abs(remainder - size), draw)) FILTER (WHERE size < 2 * remainder)"
    )
    return (
        draws.join(cutoff_buckets, "source_key")
        .filter("draw >= bucket")
        .groupBy("source_key", F.expr("bucket AS cut"))
        .agg(F.expr(f"({best_fit_sql}).draw AS filler"))
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    estimated_bytes = (
        df.agg(F.expr("sum(100 + octet_length(string(source_key)))")).first()[0] or 0
    )
    return F.broadcast(df) if estimated_bytes <= _MAX_BROADCAST_BYTES else df


def _with_random_draw(docs: DataFrame, seed: int) -> DataFrame:
    draw_sql = f"xxhash64({seed:d}L, doc_id, text) AS draw"
    return docs.selectExpr("struct(*) AS row", _SOURCE_KEY_SQL, draw_sql)


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count_udf = make_text_udf(
        docs.sparkSession, lambda texts: {"n": Words(texts).counts}, "n long"
    )
    size = word_count_udf("row.text")["n"].alias("size")
    return checkpoint_and_clean(
        _with_random_draw(docs, seed).select("row.doc_id", "source_key", "draw", size)
    )


def _build_source_plan(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    source_weights = weights.selectExpr(
        _SOURCE_KEY_SQL, "greatest(double(weight), 0D) AS weight"
    )
    sources = (
        doc_sizes.unionByName(source_weights, allowMissingColumns=True)
        .groupBy("source_key")
        .agg(
            F.expr("sum(size) AS source_size"),
            F.expr("coalesce(max(weight), 0D) AS weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    with Scratch(doc_sizes.sparkSession) as scratch:
        plan = allocate_targets(scratch.keep(sources), share, max_epochs).selectExpr(
            "* EXCEPT (weight)",
            "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
            "target - epochs * source_size AS remainder",
        )
        plan = checkpoint_and_clean(
            plan.join(
                _find_sampling_cutoffs(doc_sizes, plan, scratch), "source_key", "left"
            )
        )
    return _broadcast_if_small(plan)


def _with_copies(docs_with_draw: DataFrame, plan: DataFrame) -> DataFrame:
    copies = F.expr("epochs + if(draw < cut OR draw = filler, 1, 0)")
    return docs_with_draw.join(plan, "source_key").withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``share`` times the corpus word count.

    ``weights`` has ``source`` and ``weight`` columns; duplicate sources use their maximum weight.
    Returns ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (sampled
    words, including repeats), ``copies`` and ``source``.
    """
    doc_sizes = _compute_document_sizes(docs, seed)
    return _with_copies(
        doc_sizes, _build_source_plan(doc_sizes, weights, share, max_epochs)
    ).selectExpr(
        *("doc_id", "size", "source_size", "target"),
        *("copies * size AS taken", "copies", "source_key.source"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row of ``docs`` once per copy.

    Copies are numbered from 0 in ``epoch``, which replaces any existing column of that name.
    """
    plan = _build_source_plan(
        _compute_document_sizes(docs, seed), weights, share, max_epochs
    )
    return (
        _with_copies(_with_random_draw(docs.drop("epoch"), seed), plan)
        .filter("copies > 0")
        .selectExpr("row.*", "explode(sequence(0, int(copies) - 1)) AS epoch")
    )
