"""Jobs that each apply one corpus operator to the tables at ``<data_dir>/<name>.parquet``.

Models are trained on all documents except a holdout fold selected by the CRC-32 of the id. Those
rows are flagged ``held_out``, so the output also shows how a model performs on unseen texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm import (
    centroids,
    decontamination,
    filter_audit,
    jaccard,
    language,
    licenses,
    lines,
    main_text,
    mixing,
    pitman_yor,
    quality,
    toxicity,
    warc,
)
from slopewise.sources import folders
from slopewise.sources.outputs import OutputStore

SOURCE_WEIGHTS = (5, 2, 1)

# Tables in this size range benefit from all cores, but would be scanned by a single task.
_REPARTITION_BYTES_RANGE = range(4 << 20, 16 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table. Large tables are never repartitioned here."""
    path = f"{data_dir}/{name}.parquet"
    table = spark.read.parquet(path)
    if folders.size_in_bytes(spark, path) in _REPARTITION_BYTES_RANGE:
        return table.repartition(spark.sparkContext.defaultParallelism)
    return table


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag the documents in the given fold. Documents with a null id are never held out."""
    return F.expr(f"crc32(string(doc_id)) % {n_folds:d} <=> {fold:d}").alias("held_out")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard.jaccard_groups(
        read_table(spark, data_dir, "documents"), width=3, similarity=0.9
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all ``pages`` to the WARC archive ``<out_dir>/pages`` and list its records."""
    archive_dir = f"{OutputStore(spark, out_dir).path}/pages"
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Pitman-Yor language model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    scores = pitman_yor.score_texts(
        docs, pitman_yor.fit_pitman_yor(docs.filter(~held_out))
    )
    return scores.select("doc_id", held_out, *scores.columns[1:])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known license texts and notices in each document; ``licenses`` is null if none."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "nullif(array_join(license_ids, ','), '') AS licenses",
        "bigint(size(matches)) AS n_matches",
        "array_contains(matches.scope, 'document') <=> true AS is_license_text",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return lines.report_repeated_lines(read_table(spark, data_dir, "documents")).drop(
        "removed"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the ``labels``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_held_out(5, 0)
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.filter(~held_out))
    )
    prediction_exprs = (
        "int(score >= 0.5) AS predicted",
        "bigint(size(passages)) AS n_passages",
    )
    return scores.select("doc_id", held_out, "score", *map(F.expr, prediction_exprs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the ``lang`` labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the standard rules.

    ``base_failed`` flags texts that are too short or too repetitive, regardless of other rules.
    """
    docs = read_table(spark, data_dir, "documents")
    failed_rule = quality.plan_cascade(docs).rejected_by(spark).alias("rule")
    return docs.select(
        "doc_id", quality.text_metrics(spark).alias("measures"), failed_rule
    ).selectExpr(
        "doc_id",
        "measures.*",
        f"n_words < {quality.MIN_WORDS}"
        f" OR 100 * n_repeat_words > {quality.MAX_REPEATED_PERCENT} * n_words AS base_failed",
        "rule IS NULL AS kept",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sample counts for a corpus-sized mix, cycling source weights 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid 64-dimensional embedding to one of 40 clusters and report their inertia."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    clustering = centroids.cluster_embeddings(embeddings, clusters=40, width=64)
    return clustering.members.join(F.broadcast(clustering.summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the standard filters' removals per source and filter order, in total and by label."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    labels = labels.selectExpr("doc_id", "quality = 1 AS good", "toxic = 1 AS toxic")
    return filter_audit.audit_filters(docs, labels=labels).drop("filter")
