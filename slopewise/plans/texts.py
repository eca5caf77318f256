"""Text chunking and embedding jobs. Each embedding job takes its model as an argument."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.vectors import element_columns
from slopewise.operators import piste_texts
from slopewise.plans.common import embed_pistes
from slopewise.retrieval.chunking import DEFAULT_SPLITTER, Splitter, split_documents
from slopewise.retrieval.embedding import (
    DEFAULT_EMBEDDER,
    Embedder,
    embedding_with_word_count,
    embedding,
)
from slopewise.retrieval.sentence_model import OnnxSentenceModel
from slopewise.session import repartition_across_cores
from slopewise.sources.inputs import read_input
from slopewise.sources.outputs import OutputStore


def document_chunks(
    spark: SparkSession, data_dir: str, splitter: Splitter = DEFAULT_SPLITTER
) -> DataFrame:
    """Split long documents into overlapping chunks, preferring the coarsest separator."""
    return split_documents(read_input(spark, data_dir, "documents"), splitter)


def embed_texts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Write an embedding and a word count for every document."""
    documents = read_input(spark, data_dir, "documents")
    embedded = documents.withColumn(
        "counted", embedding_with_word_count("text", embedder)
    )
    vectors = embedded.select("doc_id", "counted.*")
    return OutputStore(spark, out_dir).table("document_embeddings").replace(vectors)


def piste_text_embedding_nested(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Embed each piste as nested JSON of its scaled measures and raw labels."""
    return embed_pistes(spark, data_dir, out_dir, "nested", embedder).selectExpr(
        "id",
        "text",
        *element_columns("features", piste_texts.MEASURE_KEYS),
        *(f"{column} AS {key}" for key, column in piste_texts.LABELS.items()),
        "embedding",
    )


def piste_text_embedding_raw(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Embed each piste as flat JSON of its unscaled values."""
    embedded = embed_pistes(spark, data_dir, out_dir, "raw", embedder)
    return embedded.select("id", "text", "embedding")


def piste_text_embedding_numeric(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Embed each piste as flat JSON of six scaled numeric features."""
    embedded = embed_pistes(spark, data_dir, out_dir, "numeric", embedder)
    return embedded.select("id", "text", "numbers", "embedding")


def neural_text_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Embed guide chunks and piste descriptions into one table with a pretrained sentence model.

    ``model_dir`` contains the model files; see :class:`OnnxSentenceModel`. No model ships with this
    package, so the job falls back to feature hashing if ``model_dir`` is not set. The ``model``
    column records which embedder was used.
    """
    embedder = OnnxSentenceModel(model_dir) if model_dir else DEFAULT_EMBEDDER
    chunks = split_documents(
        read_input(spark, data_dir, "guide_documents"), DEFAULT_SPLITTER
    )
    pistes = piste_texts.raw(read_input(spark, data_dir, "pistes"))
    texts = chunks.selectExpr(
        "'guide' AS source", "doc_id AS source_id", "chunk_no", "chunk AS text"
    ).union(pistes.selectExpr("'piste'", "string(id)", "0", "text"))
    embedded = repartition_across_cores(texts, "source_id", "chunk_no").withColumns(
        {
            "model": F.lit(embedder.name),
            "embedding": embedding("text", embedder, unit_length=True),
        }
    )
    return OutputStore(spark, out_dir).table("text_embeddings").replace(embedded)
