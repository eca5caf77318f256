"""Text quality rules, run as a cascade that short-circuits at the first rule to reject a text.

Each rule is first profiled on a sample. Rules are then ordered greedily by rejections per second,
measured on the texts that pass the earlier rules. The order affects the cost and which rule is
reported, but never which texts are kept.

Words are runs of characters other than ASCII whitespace. Null text is treated as empty, so it has
too few words. Texts are never truncated, and duplicate rows are evaluated independently.
"""

import string
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.draws import DEFAULT_SEED
from slopewise.llm.frames import make_text_udf
from slopewise.llm.words import (
    CHARACTER_STARTS,
    NON_BLANK,
    Texts,
    Words,
    byte_class,
    combine_hashes,
    coverage_mask,
)
from slopewise.operators.batches import from_matrix, to_matrix

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = byte_class(b"#*$%&|<>")
_CAPITALS = byte_class(string.ascii_uppercase.encode())
_DIGITS_AND_PUNCTUATION = byte_class((string.digits + string.punctuation).encode())
_WORD_CHARACTERS = bytes(map(min, NON_BLANK, CHARACTER_STARTS))
_NON_NEWLINE = byte_class(bytes(range(256)).replace(b"\n", b""))


class Rule(NamedTuple):
    """A named predicate that maps an Arrow array of texts to a NumPy mask of rejected rows."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a trigram repeated within that text."""
    starts, trigram_hashes = words.windows(words.hashes(), 3)
    _, inverse, counts = np.unique(
        combine_hashes(words.rows[starts], trigram_hashes),
        return_inverse=True,
        return_counts=True,
    )
    repeated_starts = starts[counts[inverse] > 1]
    return words.per_text(
        coverage_mask(len(words.rows), repeated_starts, repeated_starts + 3)
    )


def _line_counts(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text and how many of them duplicate an earlier line."""
    lines = Words(texts, _NON_NEWLINE)
    word_offsets = np.searchsorted(words.starts, [lines.starts, lines.ends])
    non_blank_lines = np.flatnonzero(word_offsets[1] > word_offsets[0])
    _, first_indices = np.unique(
        combine_hashes(lines.rows, lines.hashes())[non_blank_lines], return_index=True
    )
    return lines.per_text(non_blank_lines), lines.per_text(
        np.delete(non_blank_lines, first_indices)
    )


def too_few_words(texts: pa.Array) -> np.ndarray:
    """Flag texts with fewer than 50 words."""
    return Words(texts).counts < MIN_WORDS


def repeated_phrases(texts: pa.Array) -> np.ndarray:
    """Flag texts where repeated trigrams cover more than half of the words."""
    words = Words(texts)
    return 100 * _count_repeated_words(words) > MAX_REPEATED_PERCENT * words.counts


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Flag texts where more than half of the non-blank lines duplicate an earlier line."""
    num_lines, num_duplicates = _line_counts(texts, Words(texts))
    return 2 * num_duplicates > num_lines


def many_symbols(texts: pa.Array) -> np.ndarray:
    """Flag texts with more than one of ``#*$%&|<>`` per four words, as in menus and markup."""
    words = Words(texts)
    return 4 * words.count(_SYMBOLS) > words.counts


def shouting(texts: pa.Array) -> np.ndarray:
    """Flag texts where more than 40% of the characters are ASCII uppercase letters."""
    return 5 * Texts(texts).count(_CAPITALS) > 2 * pc.utf8_length(
        texts
    ).to_numpy().astype(np.int64)


def few_letters(texts: pa.Array) -> np.ndarray:
    """Flag texts where more than half of the word characters are ASCII digits or punctuation."""
    content = Texts(texts)
    return 2 * content.count(_DIGITS_AND_PUNCTUATION) > content.count(_WORD_CHARACTERS)


def odd_word_length(texts: pa.Array) -> np.ndarray:
    """Flag texts whose mean word length is below 2 or above 20 characters."""
    words = Words(texts)
    char_counts = words.count(_WORD_CHARACTERS)
    return (char_counts < 2 * words.counts) | (char_counts > 20 * words.counts)


STANDARD_RULES = tuple(
    Rule(predicate.__name__, predicate)
    for predicate in (
        too_few_words,
        repeated_phrases,
        repeated_lines,
        many_symbols,
        shouting,
        few_letters,
        odd_word_length,
    )
)


class Cascade(NamedTuple):
    """Quality rules in evaluation order."""

    rules: Sequence[Rule]

    def rejected_by(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the name of the first rule that rejects the text, or null if it passes all."""
        return make_text_udf(spark, self._judge, "rule string")(text)["rule"]

    def _judge(self, texts: pa.Array) -> dict:
        rule_names = np.full(len(texts), None, object)
        remaining_rows = np.arange(len(texts))
        texts = texts.fill_null("")
        for rule in self.rules:
            if not len(remaining_rows):
                break
            rejected = rule.rejects(texts)
            rule_names[remaining_rows[rejected]] = rule.name
            remaining_rows = remaining_rows[~rejected]
            texts = texts.filter(~rejected)
        return {"rule": pa.array(rule_names, pa.string())}


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, sample_rows: int = 2_000
) -> Cascade:
    """Order ``rules`` by profiling each of them on about ``sample_rows`` documents.

    Profiling runs on the executors; only rejection masks and timings are collected to the driver.
    If the sample is empty, the original order is preserved.
    """

    def profile_rules(texts: pa.Array) -> dict:
        texts = texts.fill_null("")
        rejection_masks = []
        seconds = []
        for rule in rules:
            start_time = time.thread_time()
            rejection_masks.append(rule.rejects(texts))
            seconds.append((time.thread_time() - start_time) / len(texts))
        return {
            "rejected": from_matrix(np.column_stack(rejection_masks)),
            "seconds": from_matrix(np.tile(seconds, (len(texts), 1))),
        }

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), DEFAULT_SEED
    )
    schema = "rejected array<boolean>, seconds array<double>"
    profile_col = make_text_udf(docs.sparkSession, profile_rules, schema)("text")
    profile = sample.select(profile_col.alias("tried")).select("tried.*").toArrow()
    if not profile.num_rows:
        return Cascade(tuple(rules))
    order = order_rules_by_efficiency(
        to_matrix(profile["rejected"]) > 0, to_matrix(profile["seconds"]).sum(0)
    )
    return Cascade(tuple(rules[index] for index in order))


def order_rules_by_efficiency(rejected: np.ndarray, costs: np.ndarray) -> list[int]:
    """Greedily order rule indices by rejections per unit cost on rows that pass earlier rules.

    ``rejected`` has a row per sampled text and a column per rule. Ties go to the cheaper rule.
    """
    remaining_rules = np.argsort(costs, kind="stable").tolist()
    order = []
    while remaining_rules:
        efficiency = rejected.sum(axis=0) / np.maximum(costs, 1e-12)
        order.append(remaining_rules.pop(int(np.argmax(efficiency[remaining_rules]))))
        rejected = rejected[~rejected[:, order[-1]]]
    return order


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return the rows of ``docs`` that pass every rule."""
    return docs.filter(
        F.isnull(plan_cascade(docs, rules).rejected_by(docs.sparkSession))
    )


def text_metrics(spark: SparkSession, text: Column | str = "text") -> Column:
    """Return a struct of counts used by the standard rules, for tuning and auditing."""

    def compute_metrics(texts: pa.Array) -> dict:
        words = Words(texts)
        return {
            "n_words": words.counts,
            "word_chars": words.count(_WORD_CHARACTERS),
            "n_symbols": words.count(_SYMBOLS),
            "n_dup_lines": _line_counts(texts, words)[1],
            "n_repeat_words": _count_repeated_words(words),
        }

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return make_text_udf(spark, compute_metrics, schema)(text)
