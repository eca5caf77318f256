"""Strip HTML markup, producing one line per block of text and blank lines between regions.

Most pages are minified, so line breaks come from tags rather than source newlines. Paragraphs,
lists and tables in the same container are contiguous, and each container boundary between two
blocks adds a gap. Boilerplate, identified by tag, role, class or id, is removed along with scripts.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>])"
    rf"(?:{_ATTRIBUTES}(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names with these prefixes describe the page or its topic rather than the element.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Tag categories: void (no content), heading, container (bounds a region), block (starts a new
# line) and boilerplate (contains no article text).
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = set("article body center div form main td".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer"
        " header hgroup hr li menu nav ol p pre section summary table th tr ul".split()
    )
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas datalist dialog footer form header label menu nav object select svg"
    " template video".split()
)

# ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle adslot advert advertisement advertising adverts aside banner breadcrumb"
    " breadcrumbs comment commentlist comments consent cookie cookies copyright crumbs disclaimer"
    " discussion disqus foot footer gdpr header legal login masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo rail recommended related replies"
    " reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar"
    " topnav trending widget".split()
)
# A header with one of these keywords in its class or id belongs to the article.
_ARTICLE_WORDS = set("article entry post story".split())

_FORM_LINE_THRESHOLD = 5

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False, slots=True)
class Element:
    """A block-level or boilerplate element. Elements of the same ``kind`` share a CSS class path.

    ``region`` is the nearest container with multiple lines. ``article`` and ``main`` are the
    enclosing elements that the page marks as article and main content.
    """

    name: str
    parent: "Element | None" = field(default=None, repr=False)
    kind: int = 0
    furniture: bool = False
    article: "Element | None" = field(default=None, repr=False)
    main: "Element | None" = field(default=None, repr=False)
    region: "Element | None" = field(default=None, repr=False)
    lines: int = 0
    prose: int = 0
    holds_headline: bool = False


@dataclass(slots=True)
class Line:
    """The text of one block, with its link count and number of link characters.

    ``after_menu`` is true if multiple boilerplate links separate it from the previous line.
    """

    text: str
    element: Element
    links: int
    link_chars: int
    after_menu: bool = False


def strip_markup(page: str) -> list[Line]:
    """Return a page's non-boilerplate lines in order, with HTML entities decoded."""
    parser = _LineParser()
    for text, closing_slash, tag, attributes in _tokenize(page):
        if text:
            parser.add_text(text)
        if closing_slash:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.end_line()
    _propagate_regions(parser.elements)
    content_lines, skipped_links = [], 0
    for line in parser.lines:
        if line.element.furniture:
            skipped_links += line.links
        else:
            line.after_menu, skipped_links = skipped_links > 1, 0
            content_lines.append(line)
    return content_lines


def _tokenize(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Pair each text segment with the next tag. The tag name is empty for non-element markup."""
    parts = _MARKUP.split(page) + [None] * 4
    tags = [tag.lower() if tag else "" for tag in parts[3::5]]
    return zip(parts[::5], parts[2::5], tags, parts[4::5], strict=True)


class _LineParser:
    """Tracks open elements with browser-style error recovery and collects text into lines."""

    def __init__(self):
        self.elements, self.lines = [Element("body")], []
        self._open = [("", self.elements[0])]
        self._open_names = Counter()
        self._pieces = []
        self._links = 0
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        element = self._open[-1][1]
        if element.name in _BLOCK_TAGS:
            self._pieces.append(html.unescape(text))
            if self._open_names["a"]:
                self._link_chars += len(" ".join(self._pieces[-1].split()))

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1][1]
            while element.name not in _BLOCK_TAGS:
                element = element.parent
            self.lines.append(Line(text, element, self._links, self._link_chars))
            element.lines += 1
            element.prose += (
                0 if element.name in HEADING_TAGS else len(text) - self._link_chars
            )
        self._pieces, self._links, self._link_chars = [], 0, 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            while (
                current_tag := self._open[-1][1].name
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(current_tag)
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        if tag == "a":
            self.close("a")
            if "href" not in attributes.lower():
                return
            self._links += 1
        self._open.append((tag, self._element(tag, attributes)))
        self._open_names[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while self._open_names[tag] and closed_tag != tag:
            if self._open[-1][0] in _BLOCK_TAGS:
                self.end_line()
            closed_tag, _ = self._open.pop()
            self._open_names[closed_tag] -= 1

    def _element(self, tag: str, attributes: str) -> Element:
        """Create an element, or return the parent for inline markup that is not boilerplate."""
        parent = self._open[-1][1]
        parsed_attrs = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes)
        }
        may_be_boilerplate = (
            parsed_attrs or tag in _BOILERPLATE_TAGS or tag == "article"
        ) and not self._open_names["pre"]
        is_boilerplate = bool(may_be_boilerplate) and _is_boilerplate(
            tag, parsed_attrs, parent
        )
        if tag not in _BLOCK_TAGS and not is_boilerplate:
            return parent
        id_prefix = parsed_attrs.get("id", "").rstrip("0123456789")
        path_hash = hash((parent.kind, tag, parsed_attrs.get("class"), id_prefix))
        element = Element(
            tag, parent, path_hash, is_boilerplate, parent.article, parent.main
        )
        if tag == "article" or parsed_attrs.get("itemprop") == "articleBody":
            element.article = parent.article or element
        if tag == "main" or parsed_attrs.get("role") == "main":
            element.main = element
        element.holds_headline = tag == "h1" or element.main is element
        self.elements.append(element)
        return element


def _is_boilerplate(tag: str, parsed_attrs: dict[str, str], parent: Element) -> bool:
    if tag in ("html", "body", "main"):
        return False
    is_reply = tag == "article" and parent.article and parent.article.name == "article"
    if (
        is_reply
        or "hidden" in parsed_attrs
        or _HIDING_STYLE.search(parsed_attrs.get("style", ""))
    ):
        return True
    class_and_id = f"{parsed_attrs.get('class', '')} {'' if tag in HEADING_TAGS else parsed_attrs.get('id', '')}"
    words = set(
        map(str.lower, _NAME_PART.findall(_MODIFIER_CLASS.sub("", class_and_id)))
    )
    indicators = (
        words & _BOILERPLATE_WORDS
        | {tag} & _BOILERPLATE_TAGS
        | {parsed_attrs.get("role")} & _BOILERPLATE_ROLES
    )
    if parent.article or parent.main or words & _ARTICLE_WORDS:
        indicators.discard("header")
    return bool(indicators)


def _propagate_regions(elements: list[Element]) -> None:
    """Propagate the boilerplate flag (``furniture``) and ``region`` to each element's descendants.

    An element containing the headline and most of the body text is treated as a page wrapper rather
    than boilerplate, regardless of its class or id. So is a form that wraps the entire page.
    """
    root = elements[0]
    for element in reversed(elements[1:]):
        element.parent.lines += element.lines
        element.parent.prose += element.prose
        element.parent.holds_headline |= element.holds_headline
    root.region = root
    for element in elements[1:]:
        is_wrapper = element.holds_headline and 2 * element.prose > root.prose
        is_wrapper |= (
            element.name == "form"
            and element.lines == root.lines > _FORM_LINE_THRESHOLD
        )
        is_boilerplate = element.furniture and (
            element.name == "header" or not is_wrapper
        )
        element.furniture = is_boilerplate or element.parent.furniture
        starts_region = element.name in _CONTAINER_TAGS and element.lines > 1
        element.region = element.article or (
            element if starts_region else element.parent.region
        )
