"""Small synthetic corpora for tests."""

import random
import re
import string

from slopewise.session import create_small_df

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "lines",
    "removed",
    "spans",
    "found",
    "size",
    "draw",
    "score",
    "a.b",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, num_words, alphabet="abcdefghijklmnop"):
    """Generate a string of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def words(text, lower=True):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


def frame(spark, rows):
    """Create a documents DataFrame from tuples; omitted ``lang`` and ``source`` default to null."""
    return create_small_df(spark, [(*row, None, None)[:4] for row in rows], SCHEMA)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows():
    """Return rows with nulls in every column, blank and very long texts, and duplicate IDs and rows."""
    duplicate_row = (905, prose("repeated", 60), "en", "a")
    return [
        (900, None, "en", "a"),
        (901, "", None, "a"),
        (902, " \t\n\r\x0b\x0c", "en", None),
        (None, prose("no id", 70), "en", "b"),
        (None, None, None, None),
        (903, "Ünï CODE ß 雪 🎿 é \x00 \x1c\x85 ÉÀ", "en", "b"),
        (904, prose("long", 120_000), "en", "b"),
        duplicate_row,
        duplicate_row,
        (905, prose("same id", 55), "en", None),
        (906, "x" * 70_000, "en", "a"),
    ]
