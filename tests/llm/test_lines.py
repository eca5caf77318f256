"""Test line deduplication against a brute-force pairwise comparison."""

import random
from itertools import product
from os.path import commonprefix

import pytest

from slopewise.llm.lines import drop_repeated_lines, report_repeated_lines
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows


def within_one_edit(a, b):
    i = len(commonprefix([a, b]))
    return a[i + 1 :] in (b[i + 1 :], b[i:]) or a[i:] == b[i + 1 :]


def brute_force_line_dedup(docs, max_edits, min_chars):
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        exact, near, kept_lines = [], [], []
        for line_number, line in enumerate(text.split("\n")):
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_chars
            )
            if not words(line):
                kept_lines.append(line)
                continue
            if line in seen:
                exact.append(line_number)
            elif max_edits and any(
                within_one_edit(line, other) for other in candidates
            ):
                near.append(line_number)
            else:
                kept_lines.append(line)
            seen.add(line)
        result.append(
            (doc_id, len(exact), len(near), sorted(exact + near), "\n".join(kept_lines))
        )
    return result


def make_edited_lines():
    """Build documents from line pairs covering every edit type and position, plus short lines."""
    rng, lines = random.Random(2), []
    for length, (num_deleted, inserted) in product(
        (3, 4, 5, 16, 17), [(1, ""), (1, "雪"), (0, "é"), (2, "XY")]
    ):
        for i in range(length + 1):
            line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz🎿", k=length))
            lines += [line, line[:i] + inserted + line[i + num_deleted :]]
    lines += ["".join(rng.choices("01 ", k=rng.randint(0, 7))) for _ in range(200)]
    rng.shuffle(lines)
    return [(1000 - i, "\n".join(lines[i : i + 7])) for i in range(0, len(lines), 7)]


@pytest.mark.parametrize("max_edits, min_chars", [(1, 1), (1, 2), (1, 5), (0, 2)])
def test_removes_only_exact_and_near_duplicates_of_earlier_lines(
    spark, max_edits, min_chars
):
    docs = make_edited_lines()
    result_df = report_repeated_lines(frame(spark, docs), max_edits, min_chars)
    assert_same_rows(result_df, brute_force_line_dedup(docs, max_edits, min_chars))


def test_preserves_edge_case_rows_and_deduplicates_very_long_lines(spark):
    long_line = prose("long", 120_000)
    new_line = prose("fresh", 9)
    later_docs = [
        (950, f"{long_line[:500_000]}!{long_line[500_001:]}\n\n{new_line}"),
        (951, "x" * 70_001 + "\n "),
        (None, f"{new_line}\nlast"),
    ]
    docs_df = with_conflicting_columns(frame(spark, make_edge_case_rows() + later_docs))
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [*make_edge_case_rows(), (950, f"\n{new_line}"), (None, "last")]
    assert rows(deduped_df) == rows(with_conflicting_columns(frame(spark, expected)))


def test_empty_input_and_invalid_max_edits(spark):
    assert report_repeated_lines(frame(spark, [])).collect() == []
    with pytest.raises(ValueError):
        report_repeated_lines(frame(spark, []), max_edits=2)


def test_deduplicates_short_lines_by_default_and_drops_documents_left_too_short(spark):
    texts = ["Share!\nfirst", "Share.\n one  two", "Share?\nthree-or-four", "untouched"]
    deduped_df = drop_repeated_lines(
        frame(spark, list(enumerate(texts))), least_words=2
    )
    assert rows(deduped_df.select("doc_id", "text")) == [
        (0, texts[0]),
        (1, " one  two"),
        (3, texts[3]),
    ]
