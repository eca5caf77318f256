"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lowercased and each run of non-letter characters is collapsed to one space. The
model is a matrix of log-probabilities with a row per hash bucket and a column per language, so its
size does not depend on the corpus.

Rows with a null language are excluded from training, and duplicate rows are counted individually.
A text that is null or has no letters is predicted as ``und`` with score 0, as is every text if the
training set was empty. Texts are never truncated. Ties between languages are broken by name.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slopewise.llm.frames import pieces, make_text_udf
from slopewise.llm.words import lengths_to_offsets
from slopewise.operators.batches import groups
from slopewise.session import share

UNDETERMINED = "und"

_MAX_MODEL_CELLS = 1 << 26
_CELLS_PER_CHUNK = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    def __init__(self, longest: int, bits: int):
        self.longest, self.bits = longest, bits
        self._is_letter = np.strings.isalpha(
            np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        )

    def buckets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield CSR bucket indices and row offsets for each n-gram length, one row per text."""
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        padded = [f" {text.decode(errors='replace').lower()} " for text in raw]
        codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
        is_letter = self._is_letter[codepoints]
        retained = is_letter | np.roll(is_letter, 1)
        retained[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
        retained = np.flatnonzero(retained)
        codepoints = np.where(is_letter, codepoints, _SPACE)[retained]
        offsets = np.searchsorted(retained, offsets)

        lengths = np.diff(offsets)
        hashes = np.zeros_like(codepoints)
        in_bounds = np.ones(len(codepoints), bool)
        for shift in range(self.longest):
            hashes = (
                (hashes ^ hashes >> 15) + np.roll(codepoints, -shift)
            ) * _HASH_MULTIPLIER
            yield hashes[in_bounds] >> 32 - self.bits, lengths_to_offsets(
                (lengths - shift).clip(min=0)
            )
            in_bounds[offsets[1:][lengths > shift] - shift - 1] = False


class LanguageModel(NamedTuple):
    """Naive Bayes classifier with a log prior and per-bucket log-probabilities per language."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> dict:
        """Return the most likely language of each text and its posterior probability."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = np.tile(self.log_priors, (len(texts), 1))
            has_letters = np.zeros(len(texts), bool)
            for buckets, offsets in self.hasher.buckets(texts):
                log_joint += _sparse_product(buckets, offsets, self.log_probabilities)
                has_letters |= np.diff(offsets) > 0
            log_joint = log_joint[has_letters]
            predictions[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return {"lang_pred": pa.array(predictions, pa.string()), "score": scores}


def _sparse_product(
    col_indices: np.ndarray, offsets: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply a CSR matrix of ones by ``dense``, in chunks to bound memory for any row length."""
    product = np.zeros((len(offsets) - 1, dense.shape[1]))
    chunk_size = max(_CELLS_PER_CHUNK // dense.shape[1], 1)
    for start in range(0, len(col_indices), chunk_size):
        gathered = dense.take(col_indices[start : start + chunk_size], axis=0)
        chunk_offsets = (offsets - start).clip(0, len(gathered))
        rows = np.flatnonzero(np.diff(chunk_offsets))
        product[rows] += np.add.reduceat(
            gathered, chunk_offsets[rows], dtype=np.float64
        )
    return product


def fit_languages(
    labelled_docs: DataFrame, longest: int = 4, bits: int = 18, smoothing: float = 0.1
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Each task emits one count per language and bucket. Raises ``ValueError`` before counting n-grams
    if the model would exceed 2 ** 26 cells, which is 256 languages at 18 ``bits``.
    """
    hasher = NgramHasher(longest, bits)
    n_buckets = 1 << bits
    train_df = labelled_docs.filter("lang IS NOT NULL").select("lang", "text")
    max_languages = _MAX_MODEL_CELLS // n_buckets
    doc_counts = dict(
        sorted(train_df.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages: use fewer bits, or check the lang column"
        )
    language_index = {language: i for i, language in enumerate(doc_counts)}
    load_hasher = share(train_df.sparkSession, hasher)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_ngrams = load_hasher().buckets
        totals = np.zeros((len(language_index), n_buckets), np.int64)
        for batch in batches:
            for language, row_indices in groups(batch["lang"]):
                texts = batch["text"].take(row_indices)
                for chunk in pieces(texts):
                    bucket_ids = np.concatenate(
                        [buckets for buckets, _ in hash_ngrams(texts[chunk])]
                    )
                    totals[language_index[language]] += np.bincount(
                        bucket_ids, minlength=n_buckets
                    )
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_cells, "n": totals.ravel()[nonzero_cells]}
        )

    cell_counts = (
        train_df.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.full((len(language_index), n_buckets), smoothing, np.float64)
    counts.ravel()[cell_counts[0].to_numpy()] += cell_counts[1].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).T
    class_counts = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        hasher,
        list(doc_counts),
        np.log(class_counts / class_counts.sum()),
        np.ascontiguousarray(log_probabilities, np.float32),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior ``score``, without a shuffle."""
    predict_udf = make_text_udf(
        docs.sparkSession, model.predict, "lang_pred string, score double"
    )
    return docs.select("doc_id", predict_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )
