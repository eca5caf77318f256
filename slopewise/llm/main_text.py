"""Extract the main text of web pages using the line-block distribution (Chen, 2010).

The markup is stripped into lines (see ``markup``), and their text lengths are summed over a sliding
window. The main text appears as a *text block*: the sums rise above a threshold (``surge``), then
drop to zero where a whole window is blank or contains only menus. The highest-scoring block is the
article. Blocks in containers of the same kind extend it, and all text from the first block to the
last is kept. Each block starts where the sums begin to rise, so short opening lines are not lost.

Extraction is a single scan with no shuffle and is linear in page size. Null, empty and
boilerplate-only pages produce an empty string. Pages are never truncated, and malformed markup is
parsed on a best-effort basis. Ties go to the first block. Duplicate rows get the same text, empty
input produces no rows, and other columns pass through regardless of their names.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from slopewise.llm.frames import make_text_udf
from slopewise.llm.markup import HEADING_TAGS, Element, Line, strip_markup

WINDOW_LINES = 3
MIN_PEAK_CHARS = 80

_MENU_LINK_DENSITY = 0.6
_MENU_LINKS = 3
_HEADLINE_FACTOR = 20
_TAGLINE_FACTOR = 4
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |readers' |user )?(comments?|responses|replies)\W*\d*\W*"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)


class _TextBlock(NamedTuple):
    """Lines ``[start, stop)``, their maximum window sum (``peak``) and total length (``mass``)."""

    start: int
    stop: int
    peak: int
    mass: int


def extract_main_text(
    pages: DataFrame, window: int = WINDOW_LINES, surge: int = MIN_PEAK_CHARS
) -> DataFrame:
    """Replace the ``html`` column with the extracted ``text``, overwriting any existing ``text``.

    Lines are joined by a single line feed, and whitespace within a line is collapsed to one space.
    A text block must reach ``surge`` characters within ``window`` lines, unless it contains the
    headline or no block reaches that threshold.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    extract = partial(_extract_batch, window=window, surge=surge)
    extracted = make_text_udf(pages.sparkSession, extract, "text string")("html")
    return pages.withColumn("text", extracted["text"]).drop("html")


def _extract_batch(pages: pa.Array, window: int, surge: int) -> dict:
    raw_pages = pages.cast(pa.large_binary()).fill_null(b"").to_pylist()
    texts = (
        extract_page_text(page.decode("utf-8-sig", "replace"), window, surge)
        for page in raw_pages
    )
    return {"text": pa.array(texts, pa.string())}


def extract_page_text(
    page: str, window: int = WINDOW_LINES, surge: int = MIN_PEAK_CHARS
) -> str:
    """Extract the main text from a single HTML page."""
    lines = _drop_comment_section(_restrict_to_main_content(strip_markup(page)))
    lengths = _content_lengths(lines)
    blocks = list(_find_text_blocks(lines, lengths, window))
    if not blocks:
        return ""
    start, stop = _find_article_bounds(
        lines, lengths, blocks, min(surge, max(block.peak for block in blocks))
    )
    return "\n".join(
        lines[index].text for index in range(start, stop) if lengths[index]
    )


def _restrict_to_main_content(lines: list[Line]) -> list[Line]:
    """Keep only lines marked as main or article content, provided they are more than a teaser."""
    for tag in ("main", "article"):
        content_lines = [line for line in lines if getattr(line.element, tag)]
        excludes_headline = _has_headline(lines) and not _has_headline(content_lines)
        if _count_non_link_chars(content_lines) and not excludes_headline:
            lines = content_lines
    return lines


def _drop_comment_section(lines: list[Line]) -> list[Line]:
    for index, line in enumerate(lines[2:], 2):
        if line.element.name in HEADING_TAGS and _COMMENTS_HEADING.fullmatch(line.text):
            return lines[:index]
    return lines


def _content_lengths(lines: list[Line]) -> list[int]:
    """Return each line's non-link text length (at least 1), or 0 for menu lines."""
    lengths = []
    for is_link_heavy, run in groupby(lines, _is_mostly_links):
        run = list(run)
        is_menu = is_link_heavy and (len(run) > 1 or run[0].links >= _MENU_LINKS)
        lengths += [
            0 if is_menu else max(len(line.text) - line.link_chars, 1) for line in run
        ]
    return lengths


def _find_text_blocks(
    lines: list[Line], lengths: list[int], window: int
) -> Iterator[_TextBlock]:
    """Yield the blocks between zero-sum windows. Each region change inserts a blank window."""
    line_indices, padded_lengths, region = [], [], None
    for index, line in enumerate(lines):
        gap = 0 if line.element.region is region else window
        line_indices += [None] * gap + [index]
        padded_lengths += [0] * gap + [lengths[index]]
        region = line.element.region
    prefix_sums = list(accumulate(padded_lengths + [0] * window, initial=0))
    window_sums = [
        prefix_sums[pos + window] - prefix_sums[pos]
        for pos in range(len(padded_lengths))
    ]
    for has_text, run in groupby(
        range(len(window_sums)), lambda pos: window_sums[pos] > 0
    ):
        if has_text:
            text_positions = [pos for pos in run if padded_lengths[pos]]
            first = text_positions[0]
            last = text_positions[-1]
            total_length = prefix_sums[last + 1] - prefix_sums[first]
            yield _TextBlock(
                line_indices[first],
                line_indices[last] + 1,
                max(window_sums[first : last + 1]),
                total_length,
            )


def _find_article_bounds(
    lines: list[Line], lengths: list[int], blocks: list[_TextBlock], surge: int
) -> tuple[int, int]:
    """Return the line range spanning the highest-scoring block and blocks in similar containers."""

    def contains_headline(block: _TextBlock) -> bool:
        return _has_headline(lines[block.start : block.stop - 1])

    def score_block(block: _TextBlock) -> int:
        """Score by length, with a headline boost that is lower for a possible site tagline."""
        if not contains_headline(block):
            return block.mass if block.peak >= surge else 0
        return block.mass * (
            _HEADLINE_FACTOR if block.mass > 2 * surge else _TAGLINE_FACTOR
        )

    def get_region(block: _TextBlock) -> Element:
        return lines[block.start].element.region

    def find_similar_blocks(reference: _TextBlock) -> list[_TextBlock]:
        region = get_region(reference)
        if region.name == "body" or region.article:
            return [
                block
                for block in blocks
                if block is reference or get_region(block) is region.article
            ]
        same_kind = (block for block in blocks if get_region(block).kind == region.kind)
        return [
            block
            for block in same_kind
            if block.peak >= surge or get_region(block) is region
        ]

    article_blocks = find_similar_blocks(max(blocks, key=score_block))
    first = article_blocks[0]
    last = article_blocks[-1]
    # Treat a headline with at most one paragraph as the intro to a single larger adjacent block.
    num_paragraphs = sum(
        length >= surge for length in lengths[first.start + 1 : last.stop]
    )
    if (
        num_paragraphs <= 1
        and contains_headline(first)
        and not get_region(first).article
    ):
        for body in (
            block
            for block in blocks
            if block.start == last.stop and block.mass > last.mass
        ):
            if (
                get_region(body).parent is get_region(last).parent
                and len(find_similar_blocks(body)) == 1
            ):
                return first.start, body.stop
    return _find_preceding_headline(lines, lengths, first, surge), last.stop


def _find_preceding_headline(
    lines: list[Line], lengths: list[int], block: _TextBlock, surge: int
) -> int:
    """Return the block's start, extended to its headline if no menu or long line intervenes."""
    if not _has_headline(lines[block.start : block.stop]):
        for index in reversed(range(block.start)):
            if lines[index + 1].after_menu and not lines[index].element.main:
                break
            if lines[index].element.name == "h1":
                return index
            if not 0 < lengths[index] <= WINDOW_LINES * surge:
                break
    return block.start


def _is_mostly_links(line: Line) -> bool:
    return (
        line.link_chars > _MENU_LINK_DENSITY * len(line.text)
        and line.element.name != "h1"
    )


def _has_headline(lines: list[Line]) -> bool:
    return any(line.element.name == "h1" for line in lines)


def _count_non_link_chars(lines: list[Line]) -> int:
    return sum(len(line.text) - line.link_chars for line in lines)
