"""Detect toxic passages and use them to estimate the probability that a text is toxic.

A word's score is the log-odds that a text containing it is toxic, minus the baseline log-odds and a
per-word penalty. Word estimates are smoothed towards their stem's with a Dirichlet prior, and stem
estimates towards the corpus baseline. Passages are the maximal-scoring segments, so a short insult
is still detected in a long text.

An extreme-value distribution fitted to clean texts gives each passage an E-value: the number of
such passages expected by chance in a text of that length. A text's evidence is based on the sum of
``-log(E)`` over passages with ``E < 1``, and logistic regression maps it to a probability. Both
models are fitted to leave-one-out scores of the labelled texts.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A null or
empty text has no passages and gets the lowest score. Texts are never truncated, and duplicate rows
are scored independently. Among nested segments with equal scores, the shortest is reported.
Training ignores null ids and labels, deduplicates texts, and resolves conflicting labels as toxic.
Without labels nothing is flagged as toxic, and empty input produces empty output.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.llm.frames import (
    DOCUMENT_KEY,
    Scratch,
    pieces,
    checkpoint_and_clean,
    make_text_udf,
)
from slopewise.llm.segments import Gumbel, maximal_segments
from slopewise.llm.words import ALPHANUMERIC, Words, combine_hashes
from slopewise.operators.batches import to_lists, to_contiguous_array
from slopewise.session import share

_STEM_BYTES = 5
_MIN_DOC_FREQUENCY = 2
_COUNT_CHUNK_BYTES = 4 << 20
_PASSAGE_TYPE = "struct<start long, end long, score double, p_value double>"


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys of each word's stem and of the full word."""
    return ~words.hashes(_STEM_BYTES), words.hashes()


def _logit(prob: np.ndarray | float) -> np.ndarray:
    return np.log(prob / (1 - prob))


class _Tally(NamedTuple):
    """Document frequencies of sorted term ``keys`` in all labelled ``texts`` and in ``toxic`` ones.

    The last key is a sentinel that sorts after all others.
    """

    keys: np.ndarray
    texts: np.ndarray
    toxic: np.ndarray

    @classmethod
    def of(cls, terms: pa.StructArray) -> "_Tally":
        keys, doc_counts, toxic_counts = (
            column.to_numpy() for column in terms.flatten()
        )
        order = np.argsort(keys.view(np.uint64))
        counts = (
            np.append(column[order], np.int32(0))
            for column in (doc_counts, toxic_counts)
        )
        return cls(np.append(keys[order], -1).view(np.uint64), *counts)

    def look_up(self, terms: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self.keys, terms)
        return np.stack([self.texts[idx], self.toxic[idx]]) * (self.keys[idx] == terms)


class Lexicon(NamedTuple):
    """Counts (``tallies``) of terms found in at least two labelled texts, with scoring parameters.

    ``toxic_share`` is the baseline toxic rate, ``prior`` the weight of the Dirichlet priors, and
    ``toll`` the per-word penalty.
    """

    tallies: tuple[_Tally, ...]
    toxic_share: float
    prior: float
    toll: float

    def extended(self, terms: pa.StructArray) -> "Lexicon":
        """Return the lexicon with these ``key, texts, toxic`` rows added. Duplicates are allowed."""
        return (
            self._replace(tallies=(*self.tallies, _Tally.of(terms)))
            if len(terms)
            else self
        )

    def segments(
        self, words: Words, labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the maximal segments, using leave-one-out counts if ``labels`` are given."""
        stem_keys, word_keys = _terms(words)
        word_labels = (
            np.zeros(len(stem_keys), np.int64) if labels is None else labels[words.rows]
        )
        # Score each distinct (word, label) pair once, using a representative occurrence.
        _, inverse = np.unique(
            word_keys + word_labels.astype(np.uint64), return_inverse=True
        )
        unique_idx = np.zeros(inverse.max(initial=-1) + 1, np.int64)
        unique_idx[inverse] = np.arange(len(inverse))

        prob = self.toxic_share
        for terms in (stem_keys[unique_idx], word_keys[unique_idx]):
            doc_counts, toxic_counts = sum(
                counts.look_up(terms) for counts in self.tallies
            )
            doc_counts = doc_counts - (labels is not None)
            toxic_counts = toxic_counts - word_labels[unique_idx]
            in_vocab = doc_counts >= _MIN_DOC_FREQUENCY
            prob = (toxic_counts * in_vocab + self.prior * prob) / (
                doc_counts * in_vocab + self.prior
            )
        scores = _logit(prob) - _logit(self.toxic_share) - self.toll
        return maximal_segments(scores[inverse], words.first)


class ToxicityModel(NamedTuple):
    """A lexicon, the null distribution of passage scores, and logistic regression coefficients.

    Any terms that exceed the lexicon's broadcast limit are kept in the ``rare_terms`` DataFrame.
    """

    lexicon: Lexicon
    rare_terms: DataFrame | None
    chance: Gumbel
    intercept: float
    slope: float


def _compute_evidence(
    null_model: Gumbel, words: Words, starts: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    rows = words.rows[starts]
    neg_log_evalues = null_model.surprise(scores, words.counts[rows]).clip(min=0)
    return np.log1p(np.bincount(rows, neg_log_evalues, len(words)))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"], _COUNT_CHUNK_BYTES):
            words = Words(batch["text"][chunk], ALPHANUMERIC, lower=True)
            word_labels = batch["toxic"][chunk].to_numpy()[words.rows]
            for terms in _terms(words):
                _, unique_idx = np.unique(
                    combine_hashes(words.rows, terms), return_index=True
                )
                keys, inverse = np.unique(terms[unique_idx], return_inverse=True)
                toxic_counts = np.bincount(
                    inverse[word_labels[unique_idx] > 0], minlength=len(keys)
                )
                counts = {
                    "key": keys.view(np.int64),
                    "texts": np.bincount(inverse),
                    "toxic": toxic_counts,
                }
                yield pa.record_batch(counts)


def _fit_lexicon(
    examples: DataFrame,
    broadcast_terms: int,
    prior_weight: float,
    word_penalty: float,
    scratch: Scratch,
) -> tuple[Lexicon, DataFrame | None]:
    terms = scratch.keep(
        examples.mapInArrow(_count_terms, "key long, texts long, toxic long")
        .groupBy("key")
        .agg(F.expr("int(sum(texts)) AS texts"), F.expr("int(sum(toxic)) AS toxic"))
        .filter(f"texts >= {_MIN_DOC_FREQUENCY}")
    )
    histogram = terms.groupBy("texts").agg(F.count("*"), F.sum("toxic")).collect()
    doc_counts, n_terms, toxic_counts = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
    )
    rare_threshold = int(
        doc_counts[np.cumsum(n_terms) > broadcast_terms].max(initial=0)
    )
    common_terms = (
        terms.filter(f"texts > {rare_threshold}")
        .selectExpr("struct(*) AS term")
        .toArrow()
    )
    base_rate = (toxic_counts.sum() + 1) / (doc_counts @ n_terms + 2)
    lexicon = Lexicon(
        (_Tally.of(to_contiguous_array(common_terms["term"])),),
        base_rate,
        prior_weight,
        word_penalty,
    )
    return lexicon, (
        checkpoint_and_clean(terms.filter(f"texts <= {rare_threshold}"))
        if rare_threshold
        else None
    )


def _with_rare_terms(
    docs: DataFrame, lexicon: Lexicon, rare_terms: DataFrame | None
) -> DataFrame:
    """Add a ``rare`` column with each text's rare terms. Common terms are excluded from the join."""
    if rare_terms is None:
        return docs.selectExpr("*", "cast(NULL AS array<int>) AS rare")

    def extract_rare_keys(texts: pa.Array) -> dict:
        words = Words(texts, ALPHANUMERIC, lower=True)
        rows = np.tile(words.rows, 2)
        terms = np.concatenate(_terms(words))
        missing = np.flatnonzero(lexicon.tallies[0].look_up(terms)[0] == 0)
        missing = missing[
            np.unique(combine_hashes(rows[missing], terms[missing]), return_index=True)[
                1
            ]
        ]
        return {
            "keys": to_lists(
                rows[missing], pa.array(terms[missing].view(np.int64)), len(words)
            )
        }

    keyed_docs = docs.withColumn("document", F.expr(DOCUMENT_KEY))
    keys = make_text_udf(docs.sparkSession, extract_rare_keys, "keys array<long>")(
        "text"
    )["keys"]
    matched_terms = (
        keyed_docs.select("document", F.explode_outer(keys).alias("key"))
        .join(rare_terms, "key")
        .groupBy("document")
        .agg(F.expr("collect_set(struct(key, texts, toxic)) AS rare"))
    )
    return keyed_docs.join(matched_terms, "document", "left").drop("document")


def _read(
    texts: DataFrame, lexicon: Lexicon, score_fn: Callable[..., dict], schema: str
) -> DataFrame:
    """Apply ``score_fn(lexicon, words, rows)`` to small batches of ``_with_rare_terms`` output."""
    load_lexicon = share(texts.sparkSession, lexicon)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_lexicon = load_lexicon()
        for rows in (
            batch[chunk] for batch in batches for chunk in pieces(batch["text"])
        ):
            words = Words(rows["text"], ALPHANUMERIC, lower=True)
            yield pa.record_batch(
                score_fn(base_lexicon.extended(rows["rare"].flatten()), words, rows)
            )

    return texts.mapInArrow(score_partition, schema)


def _score_leave_one_out(
    examples: DataFrame, lexicon: Lexicon, null_model: Gumbel
) -> list[np.ndarray]:
    """Return each example's label, length, and leave-one-out best score and evidence."""

    def score_batch(lexicon: Lexicon, words: Words, batch: pa.RecordBatch) -> dict:
        starts, _, scores = lexicon.segments(words, batch["toxic"].to_numpy())
        best = np.zeros(len(words))
        np.maximum.at(best, words.rows[starts], scores)
        evidence = _compute_evidence(null_model, words, starts, scores)
        return {
            "toxic": batch["toxic"],
            "length": words.counts,
            "best": best,
            "evidence": evidence,
        }

    schema = "toxic long, length long, best double, evidence double"
    return [
        column.to_numpy()
        for column in _read(examples, lexicon, score_batch, schema).toArrow()
    ]


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the logistic regression intercept and slope with Newton's method.

    Weak L2 regularisation shrinks the fit towards a non-toxic intercept and a zero slope.
    """
    features = np.column_stack([np.ones(len(evidence)), evidence])
    reg_param = 0.05
    weights = prior_mean = np.array([-1.0, 0.0])
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (labels - probs) - reg_param * (weights - prior_mean)
        hessian = (features.T * probs * (1 - probs)) @ features + reg_param * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(1.0, np.abs(step).max())
    return round(float(weights[0]), 8), round(float(weights[1]), 8)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 200_000,
    broadcast_terms: int = 1_000_000,
    prior_weight: float = 10.0,
    word_penalty: float = 1.0,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    ``max_labels`` caps the training sample, which is selected by id hash, and so bounds everything
    broadcast or collected here. Up to ``broadcast_terms`` of the most frequent terms are broadcast
    and the rest are joined, which does not affect the result. ``prior_weight`` is the weight of the
    Dirichlet priors in pseudo-documents, and ``word_penalty`` is the score a word must exceed to
    extend a passage.
    """
    sample = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(bigint(boolean(toxic))) AS toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    with Scratch(docs.sparkSession) as scratch:
        agg_exprs = F.expr("min(doc_id) AS doc_id"), F.expr("max(toxic) AS toxic")
        examples = scratch.keep(labelled.groupBy("text").agg(*agg_exprs))
        lexicon, rare_terms = _fit_lexicon(
            examples, broadcast_terms, prior_weight, word_penalty, scratch
        )
        examples = _with_rare_terms(examples, lexicon, rare_terms)
        toxic, lengths, best, _ = _score_leave_one_out(examples, lexicon, Gumbel())
        null_model = Gumbel.fit(lengths[toxic == 0], best[toxic == 0])
        toxic, _, _, evidence = _score_leave_one_out(examples, lexicon, null_model)
    return ToxicityModel(
        lexicon, rare_terms, null_model, *_fit_logistic(evidence, toxic)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Return each document's ``doc_id``, toxicity probability (``score``) and toxic ``passages``.

    Each passage has a half-open character range, a score, and a ``p_value``: the probability that a
    clean text of the same length has a passage scoring at least as high. Only passages with
    ``p_value <= significance`` are returned. No shuffle is needed unless the model has rare terms
    to join.
    """
    base_lexicon, rare_terms, null_model, intercept, slope = model

    def score_batch(lexicon: Lexicon, words: Words, batch: pa.RecordBatch) -> dict:
        starts, ends, scores = lexicon.segments(words)
        evidence = _compute_evidence(null_model, words, starts, scores)
        rows = words.rows[starts]
        p_values = -np.expm1(-np.exp(-null_model.surprise(scores, words.counts[rows])))
        significant = p_values <= significance
        passages = {
            "start": words.character_offsets(
                rows[significant], words.starts[starts[significant]]
            ),
            "end": words.character_offsets(
                rows[significant], words.ends[ends[significant] - 1]
            ),
            "score": scores[significant],
            "p_value": p_values[significant],
        }
        passage_structs = pa.record_batch(passages).to_struct_array()
        return {
            "doc_id": batch["doc_id"],
            "score": _sigmoid(intercept + slope * evidence),
            "passages": to_lists(rows[significant], passage_structs, len(words)),
        }

    texts = _with_rare_terms(docs.select("doc_id", "text"), base_lexicon, rare_terms)
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, score double, passages array<{_PASSAGE_TYPE}>"
    return _read(texts, base_lexicon, score_batch, schema)
