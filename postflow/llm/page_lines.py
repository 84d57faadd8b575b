"""Parse HTML into lines of text, one per block, each labelled with its zone and container.

Malformed markup is handled roughly as browsers handle it. Parsing takes linear time.
"""

import html
import re
from collections import defaultdict
from typing import NamedTuple

# Zones inferred from markup, ranked from definite boilerplate (FURNITURE) to article content.
FURNITURE, FORM, UNMARKED, MAIN, ARTICLE = range(5)

# HTML tags grouped by their role in a page.
CONTAINER_TAGS = frozenset("article body center div form main section".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup hr legend li ol p pre summary table td th tr ul".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAG_PATTERN = "iframe|noscript|script|style|textarea|title"

# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
# Names with these words describe a state or topic (e.g. "has-sidebar") and are ignored.
QUALIFIER_WORDS = frozenset("category has is no tag with without".split())
# A name consisting only of these words indicates main content.
CONTENT_WORDS = frozenset("article body content entry main post story".split())

_BLOCK_TAGS = CONTAINER_TAGS | BOILERPLATE_TAGS | TEXT_BLOCK_TAGS
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | ({RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*(?:=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    text: str
    zone: int
    container: int
    is_link: bool


class _Element(NamedTuple):
    tag: str
    zone: int
    container: int
    hidden: bool


def page_lines(source: str) -> list[Line]:
    """Return visible text blocks in document order, with entities decoded and whitespace collapsed.

    ``container`` is the id of the nearest enclosing container element. ``is_link`` is true if all
    of the line's text is inside links.
    """
    parser, position = _LineParser(), 0
    for match in _MARKUP.finditer(source):
        if match.start() > position:
            parser.add_text(source[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    if position < len(source):
        parser.add_text(source[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self._stack = [_Element("", UNMARKED, 0, False)]
        self._open: dict[str, int] = defaultdict(int)
        self._containers = 0
        self._parts: list[str] = []
        self._place, self._is_link = self._stack[0], True

    def add_text(self, text: str) -> None:
        if self._stack[-1].hidden:
            return
        if "&" in text:
            # Truncate numeric references, since Python rejects integers with thousands of digits.
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        if self._is_link and not self._open["a"] and text.strip():
            self._is_link = False
        self._parts.append(text)
        self._place = self._stack[-1]

    def end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._place
                self.lines.append(
                    Line(text, element.zone, element.container, self._is_link)
                )
            self._parts, self._is_link = [], True

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_line()
            if self._open["p"] and tag != "br":
                self.close("p")
            if self._stack[-1].tag == tag and tag in ("li", "dd", "dt", "td", "th"):
                self.close(tag)
        if tag in VOID_TAGS or (tag in NON_TEXT_TAGS and attributes.endswith("/")):
            return
        _, zone, container, parent_hidden = self._stack[-1]
        implied_tag, hidden = (
            _parse_attributes(attributes) if attributes else (None, False)
        )
        if tag in ("html", "body"):
            hidden = False
        elif is_block:
            zone = _resolve_zone(zone, tag, implied_tag)
        elif implied_tag == "aside" and not self._open["pre"]:
            hidden = True
        if tag in CONTAINER_TAGS or tag in BOILERPLATE_TAGS:
            container = self._containers = self._containers + 1
        self._stack.append(
            _Element(
                tag, zone, container, parent_hidden or hidden or tag in NON_TEXT_TAGS
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close an element and its unclosed descendants. An unmatched end tag closes nothing."""
        if tag in _BLOCK_TAGS:
            self.end_line()
        elif self._stack[-1].tag in _BLOCK_TAGS and tag not in NON_TEXT_TAGS:
            return
        closed_tag = None if self._open[tag] else tag
        while closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1


def _resolve_zone(parent_zone: int, tag: str, implied_tag: str | None) -> int:
    """Return an element's zone given its parent's zone.

    Only a ``main`` tag overrides an enclosing boilerplate zone. Any content marker overrides a form
    zone, because a form may wrap the whole page.
    """
    if tag == "main":
        return max(parent_zone, MAIN)
    if parent_zone == FURNITURE or implied_tag == "aside":
        return FURNITURE
    if "header" in (tag, implied_tag):
        return parent_zone if parent_zone >= MAIN else FURNITURE
    if tag in BOILERPLATE_TAGS:
        return FURNITURE
    if tag == "form":
        return FORM
    if tag == "article":
        return ARTICLE
    return (
        max(parent_zone, MAIN)
        if implied_tag == "main" and tag in CONTAINER_TAGS
        else parent_zone
    )


def _parse_attributes(source: str) -> tuple[str | None, bool]:
    """Return the tag implied by an element's class, id or role, if any, and whether it is hidden."""
    word_sets, hidden = [], False
    for key, value in _ATTRIBUTE.findall(source.lower()):
        if key in ("class", "id", "role"):
            word_sets += (set(re.findall("[a-z]+", part)) for part in value.split())
        elif key == "hidden" or (key == "style" and _HIDDEN_STYLE.search(value)):
            hidden = True
    implied_tag = None
    for words in filter(QUALIFIER_WORDS.isdisjoint, word_sets):
        if words & BOILERPLATE_WORDS:
            return "aside", hidden
        if "header" in words and words.isdisjoint(CONTENT_WORDS - {"main"}):
            implied_tag = "header"
        elif words and words <= CONTENT_WORDS:
            implied_tag = implied_tag or "main"
    return implied_tag, hidden
