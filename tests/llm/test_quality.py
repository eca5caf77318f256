"""Test the text quality rules and their evaluation order in the filter cascade."""

import time
from collections import Counter

import numpy as np
import pyarrow.compute as pc

from slopewise.llm import quality
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows

# Synthetic low-quality texts, keyed by the single rule that each one violates.
LOW_QUALITY_TEXTS = {
    "too_few_words": prose(1, 49),
    "repeated_phrases": f"{prose(2, 30)} {prose(2, 30)}",
    "repeated_lines": "\n".join([prose(3, 80), *["again"] * 4]),
    "many_symbols": prose(4, 60).replace(" ", " | "),
    "shouting": prose(5, 60).upper(),
    "few_letters": prose(6, 60, "0123456789.a"),
    "odd_word_length": " ".join(word * 5 for word in prose(7, 60).split()),
}


def measures(text):
    tokens = words(text, lower=False)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(
            {
                start + n
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for n in range(3)
            }
        ),
    )


def test_text_metrics_match_python_reference(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        "a a a a",
        "a b c A b c",
        "a b c",
        "a b c",
        "x\n \nx\n \nx\r\n",
    ]
    docs = [*enumerate(texts), *make_edge_case_rows()]
    metrics_df = frame(spark, docs).select("doc_id", quality.text_metrics(spark))
    assert_same_rows(metrics_df, [(doc[0], measures(doc[1])) for doc in docs])


def test_each_rule_rejects_its_violation_regardless_of_order(spark):
    docs_df = frame(spark, list(enumerate([*LOW_QUALITY_TEXTS.values(), prose(8, 50)])))
    for rules in (quality.STANDARD_RULES, quality.STANDARD_RULES[::-1]):
        result_df = docs_df.select("doc_id", quality.Cascade(rules).rejected_by(spark))
        assert rows(result_df) == list(enumerate([*LOW_QUALITY_TEXTS, None]))


def test_rules_are_ranked_by_marginal_rejections_per_cost():
    rejected = np.array([[1, 1, 0, 0], [1, 1, 0, 0], [1, 0, 0, 0], [0, 0, 1, 0]], bool)
    assert quality.order_rules_by_efficiency(
        rejected, np.array([1.0, 1.0, 2.0, 0.1])
    ) == [0, 2, 3, 1]


def test_expensive_rule_runs_last_and_skips_rejected_rows(spark):
    def is_spam(texts):
        return pc.starts_with(texts, "spam").to_numpy(zero_copy_only=False)

    def is_spam_slow(texts):
        deadline = time.thread_time() + 0.5
        while time.thread_time() < deadline:
            pass
        return is_spam(texts)

    def raise_on_spam(texts):
        if is_spam(texts).any():
            raise ValueError("a rejected text went on")
        return is_spam(texts)

    docs_df = frame(spark, [(n, "spam" if n % 3 else "fine") for n in range(30)])
    rules = [quality.Rule("slow", is_spam_slow), quality.Rule("fast", is_spam)]
    cascade = quality.plan_cascade(docs_df, rules)
    assert [rule.name for rule in cascade.rules] == ["fast", "slow"]
    strict_cascade = quality.Cascade(
        [cascade.rules[0], quality.Rule("strict", raise_on_spam)]
    )
    assert docs_df.filter(strict_cascade.rejected_by(spark).isNull()).count() == 10


def test_drop_low_quality_preserves_columns_and_duplicates(spark):
    docs_df = with_conflicting_columns(frame(spark, make_edge_case_rows()))
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df) == [
        row for row in rows(docs_df) if len(words(row[1])) >= 50
    ]
    assert quality.drop_low_quality(frame(spark, [])).collect() == []
