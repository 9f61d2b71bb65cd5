"""Extract the text lines of an HTML page, each with its enclosing block element. Tolerates malformed markup."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# Tag names, grouped by their effect on text extraction.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FOREIGN_TAGS = frozenset(("math", "svg"))
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Optional end tags: start tag -> (open elements it implicitly closes, ancestors that limit the scope).
IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("td", "th", "tr"), ("table",)),
}
# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply search share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
# Generic words in a class, id or role that describe layout rather than content.
LAYOUT_WORDS = frozenset(
    """actions area article articles author bar block body bottom box button buttons card container content count entry
    form header icons inline item items left link links list main meta page panel post posts reader right section signup
    site slot stories text thread title tools top unit user wrap wrapper""".split()
)
# Words in a class that indicate an article container.
ARTICLE_WORDS = frozenset("article content entry post story".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    r"class|hidden|id\b|itemprop|role|style", re.IGNORECASE
)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Captures no words from generated names, or from modifiers like has-sidebar and tag-social that describe the page.
_NAME_WORDS = re.compile(
    r"(?:category|has|no|tag|with)[-_]\S*|([a-z]+)[0-9]{0,2}(?![a-z0-9])|[a-z0-9]+"
)
# Truncates numeric references: eight digits already exceed the Unicode range, and int() rejects several thousand.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element, numbered in document order. Its descendants are numbered up to and including ``last``."""

    name: str
    parent: Element | None
    number: int
    last: int = 2**62
    classes: str = ""
    # Hash of the tag names and classes of the block elements on the path from the root.
    slot: int = 0
    block: Element | None = None
    # The outermost enclosing article element, falling back to the main element.
    article: Element | None = None
    # The innermost enclosing article container, identified by its tag or attributes.
    story: Element | None = None
    # The outermost enclosing block, inside an article container, whose class mixes boilerplate and other words.
    doubtful: Element | None = None
    in_link: bool = False
    furniture: bool = False
    # A form, or named like boilerplate. Not conclusive, because some sites wrap the whole page in such elements.
    suspect: bool = False
    chars: int = 0
    has_headline: bool = False
    has_article: bool = False


@dataclass
class Line:
    """The text between two block boundaries or line breaks."""

    text: str
    block: Element
    link_share: float


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(kind, name, content)`` tokens, where kind is text, start, end, or raw (for raw text elements)."""
    pos = foreign_depth = 0
    while tag := _MARKUP.search(html, pos):
        if tag.start() > pos:
            yield "text", "", html[pos : tag.start()]
        pos = tag.end()
        slash, name, attributes = tag.groups("")
        name = name.lower()
        self_closing = attributes.endswith("/")
        if name in FOREIGN_TAGS and not self_closing:
            foreign_depth = max(0, foreign_depth - 1) if slash else foreign_depth + 1
        # Raw text elements such as title can only self-close inside SVG and MathML.
        if name in RAW_TEXT_TAGS and not slash and not (foreign_depth and self_closing):
            end_tag = _RAW_TEXT_ENDS[name].search(html, pos)
            yield "raw", name, html[pos : end_tag.start()]
            pos = end_tag.end()
        elif name:
            yield "end" if slash else "start", name, attributes
    yield "text", "", html[pos:]


def _decode_entities(content: str) -> str:
    return unescape(
        _LONG_REFERENCE.sub(r"&#\1", content) if "&#" in content else content
    )


def _match_boilerplate_names(names: str) -> Iterator[bool]:
    """For each name with a boilerplate word, yield whether it is unambiguous (ad-slot is, share-price is not)."""
    for name in names.split():
        if not BOILERPLATE_WORDS.isdisjoint(words := _NAME_WORDS.findall(name)):
            yield all(
                word in BOILERPLATE_WORDS or word in LAYOUT_WORDS
                for word in words
                if word
            )


def _read_attributes(element: Element, source: str) -> None:
    attributes = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE.findall(
            _CAMEL_CASE_BOUNDARY.sub("-", source).lower()
        )
    }
    element.classes, role = attributes.get("class", ""), attributes.get("role", "")
    # Ignore heading ids: they are link anchors generated from the heading text.
    element_id = "" if element.name in HEADING_TAGS else attributes.get("id", "")
    is_heading_or_inline = (
        element.name in HEADING_TAGS or element.name not in BLOCK_TAGS
    )
    if role in ("article", "main") or attributes.get("itemprop") == "article-body":
        element.name = role if role == "main" else "article"
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        element.furniture = True
    if element.name in ("html", "body", "main"):
        return
    if element.name == "article" or not ARTICLE_WORDS.isdisjoint(
        _NAME_WORDS.findall(element.classes)
    ):
        element.story = element
    if matches := list(
        _match_boilerplate_names(f"{element.classes} {element_id} {role}")
    ):
        element.suspect |= any(matches) or not (element.story or is_heading_or_inline)
        if (
            not is_heading_or_inline
            and element.parent.story
            and list(_match_boilerplate_names(element.classes))
        ):
            element.doubtful = element


class _LineParser:
    """Build lines from a stream of HTML tokens, tracking the stack of open elements and buffering the current line."""

    def __init__(self) -> None:
        root = Element("", None, 0)
        root.block = root
        self.elements, self.lines = [root], []
        self._open = [("", root)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def _depth(self, names: tuple[str, ...]) -> int:
        return max(
            [0, *[self._depths[name][-1] for name in names if self._depths[name]]]
        )

    def _is_page_level(self) -> bool:
        """Return whether a header at the current position belongs to the page rather than an article."""
        parent = self._open[-1][1]
        return not parent.article and ARTICLE_WORDS.isdisjoint(
            _NAME_WORDS.findall(parent.classes)
        )

    def end_line(self) -> None:
        if not self._pieces:
            return
        if words := "".join(self._pieces).split():
            block = self._open[-1][1].block
            text = " ".join(words)
            block.chars += len(text)
            self.lines.append(
                Line(text, block, self._link_chars / (len(text) - len(words) + 1))
            )
        self._pieces, self._link_chars = [], 0

    def text(self, content: str) -> None:
        element = self._open[-1][1]
        if element.furniture and not element.block.furniture:
            return
        decoded = _decode_entities(content)
        self._pieces.append(decoded)
        if element.in_link:
            self._link_chars += sum(map(len, decoded.split()))

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1][0] in BLOCK_TAGS:
                self.end_line()
            name, element = self._open.pop()
            self._depths[name].pop()
            element.last = len(self.elements) - 1

    def end(self, name: str) -> None:
        if name in BLOCK_TAGS or name == "br":
            self.end_line()
        if depths := self._depths[name]:
            element = self._open[depths[-1]][1]
            # A misnested formatting end tag, such as </em>, doesn't close blocks opened inside that element.
            if (
                name in BLOCK_TAGS
                or name == "a"
                or element.furniture
                or element.block is self._open[-1][1].block
            ):
                self._close(depths[-1])

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self.end("p")
        elif name == "br":
            self.end_line()
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(name, ((), ()))
        while (
            tags_to_close
            and (depth := self._depth(tags_to_close))
            and depth > self._depth(scope_tags)
        ):
            self._close(depth)
        if name in VOID_TAGS or (
            attributes.endswith("/") and name not in BLOCK_TAGS and name != "a"
        ):
            return

        parent = self._open[-1][1]
        element = Element(
            name,
            parent,
            len(self.elements),
            story=parent.story,
            in_link=parent.in_link or name == "a",
        )
        element.furniture = (
            parent.furniture
            or name in BOILERPLATE_TAGS
            or (name == "header" and self._is_page_level())
        )
        element.suspect = name == "form"
        if attributes and _RELEVANT_ATTRIBUTE.search(attributes):
            _read_attributes(element, attributes)
        element.block = element if name in BLOCK_TAGS else parent.block
        # Exempt <pre> content, because syntax highlighters emit spans with the class "comment".
        element.furniture |= (
            element.suspect and name not in BLOCK_TAGS and not self._depths["pre"]
        )
        element.slot = (
            zlib.crc32(f"{name}.{element.classes}".encode(), parent.slot)
            if name in BLOCK_TAGS
            else parent.slot
        )
        is_outermost = not parent.article or parent.article.name == "main"
        element.article = (
            element
            if is_outermost and element.name in ("article", "main")
            else parent.article
        )
        if element.name in ("article", "main"):
            element.story = element
        self._depths[name].append(len(self._open))
        self._open.append((name, element))
        self.elements.append(element)


def _classify_suspect_elements(elements: list[Element]) -> None:
    """Mark suspect elements as boilerplate unless they wrap the main article, or the headline and most of the text.

    Similarly, an element that contains most of its article container's text is no longer marked ``doubtful``.
    """
    for element in reversed(elements[1:]):
        element.has_headline |= element.name == "h1"
        element.has_article |= element.name == "main" or (
            element.name == "article" and element.has_headline
        )
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline
        element.parent.has_article |= element.has_article
    for element in elements[1:]:
        wraps_page = element.has_article or (
            element.has_headline and 2 * element.chars > elements[0].chars
        )
        element.furniture |= element.parent.furniture or (
            element.suspect and not wraps_page
        )
        if element.parent.doubtful or (
            element.doubtful and 2 * element.chars > element.parent.story.chars
        ):
            element.doubtful = element.parent.doubtful


def read_lines(html: str) -> tuple[str, list[Line]]:
    """Return a page's title and lines with entities decoded and whitespace collapsed, skipping scripts and styles."""
    parser, title = _LineParser(), ""
    for kind, name, content in _tokenize(html):
        if kind == "text":
            parser.text(content)
        elif kind == "start":
            parser.start(name, content)
        elif kind == "end":
            parser.end(name)
        elif name == "title":
            title = title or " ".join(_decode_entities(content).split())
    parser.end_line()
    _classify_suspect_elements(parser.elements)
    return title, parser.lines
