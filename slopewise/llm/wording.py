"""Normalize batches of texts following the SPDX licence matching guidelines.

Normalization lowercases the text, strips punctuation, whitespace, list markers and copyright
notices, and maps spelling variants to one form. It is vectorised over all lines with Arrow kernels.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slopewise.llm.words import ALPHANUMERIC, Texts, lengths_to_offsets, run_starts

# Maps spelling variants that are equivalent in licence text to their canonical form.
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_COPYRIGHT_OWNER_PATTERN = r"(?i)(copyright\W+)owner"
# Wrapped licence text can start a line with these phrases, but they are not copyright notices.
_NON_NOTICE_PATTERN = r"(?i)(copyright)\s+(holder|notice|licen[cs]e|laws?\b|interest)"
_NOTICE_START_PATTERN = (
    r"^[^\pL\pN©]*(?:(?i:copyright\s*(?:[©<\[{]|\(c\)|:?\s*\d{4}|by\b|the\b)|©|\(c\)\s*\d{4})"
    r"|Copyright:?\s+\p{Lu})"
)
# A notice ends at the line end, or at a full stop before a capital unless it follows an initial.
_NOTICE_PATTERN = (
    _NOTICE_START_PATTERN + r"(?:(?:.*?(?:[\pL\pN]{3}|[>)\]}]))?\.\s+(\p{Lu})|.*)"
)
_LIST_MARKER_PATTERN = r"^[^\pL\pN]*(?:\d{1,2}|[a-h]|i{1,3}|iv)[.)]\s+(\D)"
_COMMENT_PREFIX_PATTERN = r"^\s*(?:[#*;%]|//|/\*|--)"


class NormalizedTexts:
    """Normalized texts concatenated into one byte string, ``data``, with non-empty lines indexed.

    Line ``i`` is ``data[starts[i]:ends[i]]`` and comes from line ``numbers[i]`` of text
    ``rows[i]``. ``opens`` and ``closes`` flag the first and last line of each paragraph. Paragraphs
    break at lines without words and at comment block boundaries.
    """

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(
            _apply_replacements(
                texts.fill_null(""), {_COPYRIGHT_OWNER_PATTERN: r"\1holder"}
            ),
            "\n",
        )
        lines = pc.utf8_normalize(lines_by_text.flatten(), "NFKC")
        words = Texts(_normalize_words(lines))
        self.data = np.frombuffer(words.data, np.uint8)[
            words.marks(ALPHANUMERIC)
        ].tobytes()
        lengths = words.count(ALPHANUMERIC)
        non_empty = np.flatnonzero(lengths)
        offsets = lengths_to_offsets(lengths)
        self.starts = offsets[non_empty]
        self.ends = offsets[non_empty + 1]
        self.rows = lines_by_text.value_parent_indices().to_numpy()[non_empty]
        self.numbers = (non_empty - lines_by_text.offsets.to_numpy()[self.rows]).astype(
            np.int32
        )

        is_comment = pc.match_substring_regex(lines, _COMMENT_PREFIX_PATTERN).to_numpy(
            False
        )[non_empty]
        after_gap = np.diff(non_empty, prepend=-2) > 1
        self.opens = run_starts(self.rows) | after_gap | run_starts(is_comment)
        self.closes = np.roll(self.opens, -1)

    def openings(self, prefix_bytes: int) -> np.ndarray:
        """Pack the ``prefix_bytes`` bytes (at most eight) at each line start into an integer."""
        windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        return windows[self.starts] & np.uint64((1 << 8 * prefix_bytes) - 1)


def _normalize_words(lines: pa.Array) -> pa.Array:
    lines = _apply_replacements(
        lines,
        {_NON_NOTICE_PATTERN: r"\1\2", _NOTICE_PATTERN: r"\1"},
        _NOTICE_START_PATTERN,
    )
    lines = _apply_replacements(pc.utf8_lower(lines), {_LIST_MARKER_PATTERN: r"\1"})
    spellings = {
        rf"\b{variant}\b": canonical for variant, canonical in _SPELLINGS.items()
    }
    return _apply_replacements(
        lines, {r"[^\x00-\x7f\pL\pN]": " ", "&": " and ", **spellings}
    )


def _apply_replacements(
    texts: pa.Array, rules: dict[str, str], prefilter: str | None = None
) -> pa.Array:
    """Apply regex replacements in order, only to texts matching ``prefilter`` (default: any rule)."""
    mask = pc.match_substring_regex(texts, prefilter or "|".join(rules))
    if not mask.true_count:
        return texts
    rewritten = texts.filter(mask)
    for pattern, replacement in rules.items():
        rewritten = pc.replace_substring_regex(rewritten, pattern, replacement)
    return pc.replace_with_mask(texts, mask, rewritten)
