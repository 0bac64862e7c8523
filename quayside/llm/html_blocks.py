"""Parse HTML into text blocks, each classified by its enclosing markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

PLAIN, ARTICLE, FURNITURE = range(3)

# Elements that don't start a new block.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements without content, and elements implicitly closed by the next start tag of the same type.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup promo "
    "related share sidebar sponsor sponsored".split()
)
# Prefixes of modifier classes, such as has-sidebar, that describe a page or post rather than name a part of it.
MODIFIER_NAMES = frozenset("category has no tag with".split())

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PARTS = re.compile("[-_]+")
# Python rejects integers with thousands of digits. Eight digits already exceed the maximum Unicode code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block. `tag` is its enclosing element, and `is_links` is true if it contains only link text."""

    text: str
    tag: str
    zone: int
    is_links: bool


class Element(NamedTuple):
    tag: str
    zone: int


def extract_blocks(html: str) -> list[Block]:
    """Return non-empty text blocks in document order, with character references decoded and whitespace collapsed.

    Comments, scripts, styles and the title are skipped. Unclosed elements and duplicate end tags are tolerated.
    """
    parser, text_start = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > text_start:
            parser.add_text(html[text_start : match.start()])
        text_start = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[text_start:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [Element("", PLAIN)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._is_links = True

    def add_text(self, text: str) -> None:
        self._parts.append(
            unescape(_LONG_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)
        )
        self._is_links &= self._n_open["a"] > 0 or not any(
            map(str.isalnum, self._parts[-1])
        )

    def open(self, tag: str, attributes: str) -> None:
        if tag in IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag:
            self.close(tag)
        elif tag not in INLINE_TAGS and self._n_open["p"]:
            self.close("p")
        zone = _resolve_zone(tag, attributes, self._stack[-1].zone)
        is_empty = (
            tag in VOID_TAGS or tag not in INLINE_TAGS and attributes.endswith("/")
        )
        if tag == "br":
            self._parts.append(" ")
        elif tag not in INLINE_TAGS or zone != self._stack[-1].zone and not is_empty:
            self.end_block()
        if not is_empty:
            self._stack.append(Element(tag, zone))
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            if self._stack[-1].zone != self._stack[-2].zone:
                self.end_block()
            self._n_open[self._stack.pop().tag] -= 1

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(Block(text, *self._stack[-1], self._is_links))
        self._parts, self._is_links = [], True


def _resolve_zone(tag: str, attributes: str, parent_zone: int) -> int:
    """Return the zone an element's markup declares, or inherit `parent_zone`. An article's header stays part of it."""
    if tag in ("html", "body"):
        return parent_zone
    boilerplate_hints = {tag} & BOILERPLATE_TAGS
    is_main = tag == "main"
    is_article = tag == "article"
    for attribute, *value_groups in _ATTRIBUTE.findall(attributes.lower()):
        value = "".join(value_groups)
        is_main |= attribute == "role" and value == "main"
        is_article |= attribute == "itemprop" and value == "articlebody"
        if (
            attribute == "hidden"
            or attribute == "style"
            and "display:none" in value.replace(" ", "")
        ):
            return FURNITURE
        if attribute in ("class", "id", "role"):
            for parts in map(_NAME_PARTS.split, value.split()):
                boilerplate_hints |= (
                    set()
                    if parts[0] in MODIFIER_NAMES
                    else BOILERPLATE_NAMES.intersection(parts)
                )
    if is_main:
        return ARTICLE
    if parent_zone == FURNITURE or boilerplate_hints - (
        {"header"} if parent_zone == ARTICLE else set()
    ):
        return FURNITURE
    return ARTICLE if is_article else parent_zone
