"""Turn raw documents into a training mix: filter, deduplicate, decontaminate and mix.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read
back by the next stage, so losing an executor recomputes at most one stage. All stages return the
columns of ``documents``; the last one upsamples rows and numbers the copies in ``epoch``. Every
stage processes texts of any length without truncation, returns empty output for empty input, and
passes extra columns through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.decontamination import decontaminate
from slopewise.llm.jaccard import drop_near_duplicates
from slopewise.llm.jobs import SOURCE_WEIGHTS, read_table
from slopewise.llm.lines import drop_repeated_lines
from slopewise.llm.mixing import cyclic_weights, mix_sources
from slopewise.llm.quality import MIN_WORDS, drop_low_quality
from slopewise.sources.outputs import OutputStore


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any standard quality rule, including null and empty ones.

    Duplicate rows get the same result.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line.

    A document is dropped if this takes it below the quality rules' minimum word count. Null and
    blank texts are unchanged, and rows with the same id and text get the same result. ``n_chars``,
    if present, is updated to the length of the remaining text.
    """
    deduped = drop_repeated_lines(docs, least_words=MIN_WORDS)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8).

    A document that had lines removed is also compared using its original text in ``documents``,
    since the removed lines are exactly the content it shared. Null and blank texts are never
    clustered. Rows with the same id and text are deduplicated.
    """
    original_docs = read_table(spark, sf_dir, "documents")
    return drop_near_duplicates(docs, width=5, similarity=0.8, uncut=original_docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a ``benchmark`` item, or a whole item.

    Null and empty texts never match and are kept. Duplicate rows get the same result.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's total word count, with source weights cycling through 5, 2 and 1.

    A null source sorts last, and a null text counts as zero words. Each document is sampled at most
    three times, and duplicate rows equally often. Any existing ``epoch`` column is overwritten.
    """
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage writes a table named after it to ``out_dir``, which defaults to a new shared
    directory. Empty input produces an empty mix.
    """
    outputs = OutputStore(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.table(name).replace(stage(spark, docs, sf_dir))
    return docs
