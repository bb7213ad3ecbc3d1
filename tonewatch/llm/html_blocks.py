"""Split an HTML page into text blocks and remove boilerplate based on its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements: their content is not parsed as markup and is never main content.
RAW_TAGS = ("iframe", "noscript", "script", "style", "textarea", "title")
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
# Elements implicitly closed by a following start tag of the same name.
SIBLING_TAGS = frozenset("a dd dt li p td th tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Words in a class, id or role that mark menus, notices, adverts and reader comments.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Class name prefixes that indicate an element's state or topic rather than its role.
QUALIFIERS = frozenset("category has is no tag with without".split())
ARTICLE_NAMES = frozenset(
    "article article-body article-content articlebody entry-content post-body post-content".split()
)

MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"([^\s=/]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|(\S*+)))?"
)
RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"(?<=&#)0*([0-9]{8})[0-9]*")

# Bit flags that text inherits from its enclosing elements. FURNITURE marks boilerplate.
FURNITURE, HEADER, HEADING, LINK, MAIN, ARTICLE = (1 << bit for bit in range(6))


class Block(NamedTuple):
    """A text block, its preceding block-level tags, and whether it is marked as main content."""

    markup: str
    text: str
    marked: bool


class Page(NamedTuple):
    """Candidate content blocks in document order, and the language declared in the markup."""

    blocks: list[Block]
    declared_language: str | None


def parse_page(source: str) -> Page:
    """Parse a full page in linear time, even if its HTML is malformed.

    Character references are decoded, and whitespace within a block is collapsed. Blocks inside
    `article` elements, or `main` as a fallback, are marked as main content. Any other block that
    is mostly link text is dropped as navigation.
    """
    parser, pos = _BlockParser(), 0
    while match := MARKUP_PATTERN.search(source, pos):
        if match.start() > pos:
            parser.text(source[pos : match.start()])
        closing, tag, attributes = match.groups()
        pos, tag = match.end(), (tag or "").lower()
        if closing:
            parser.close(tag)
        elif tag in RAW_END_TAG_PATTERNS:
            pos = (
                pos
                if attributes.endswith("/")
                else RAW_END_TAG_PATTERNS[tag].search(source, pos).end()
            )
        elif tag:
            parser.open(tag, attributes)
    parser.text(source[pos:])
    return parser.page()


class _BlockParser:
    """Tracks open elements and buffers text until a block-level tag ends the block."""

    def __init__(self):
        self._open = [("", 0)]
        self._open_counts = Counter()
        self._markup = []
        self._parts = []
        self._linked = 0
        self._flags = 0
        self._blocks, self._language = [], None

    def open(self, tag: str, raw_attrs: str) -> None:
        current_tag = self._open[-1][0]
        if current_tag == tag and tag in SIBLING_TAGS:
            self.close(tag)
        elif self._open_counts["p"] and tag in BLOCK_TAGS and tag != "br":
            self.close("p")
        # Reset flags at <main>: a form or wrapper flagged as boilerplate may enclose the whole page.
        flags = 0 if tag == "main" else self._open[-1][1]
        attributes = (
            {} if flags & FURNITURE or not raw_attrs else _parse_attributes(raw_attrs)
        )
        if tag == "html" or attributes.get("http-equiv") == "content-language":
            declared = (
                attributes.get(name) for name in ("lang", "xml:lang", "content")
            )
            self._language = self._language or next(filter(None, declared), None)
        if tag in BLOCK_TAGS:
            self._end_block(f"<{tag}.{'.'.join(attributes.get('class', '').split())}>")
        if tag not in VOID_TAGS and not (
            raw_attrs.endswith("/") and tag in BOILERPLATE_TAGS
        ):
            self._open.append((tag, flags | _get_element_flags(tag, attributes)))
            self._open_counts[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block(f"</{tag}>")
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1

    def text(self, source: str) -> None:
        flags = self._open[-1][1]
        is_headline = flags & HEADING and flags & (MAIN | ARTICLE)
        if flags & FURNITURE or (flags & HEADER and not is_headline):
            return
        # Truncate numeric character references: Python rejects integers with thousands of digits,
        # and eight digits are already outside the Unicode range.
        text = (
            html.unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"\1", source))
            if "&" in source
            else source
        )
        self._parts.append(text)
        if text and not text.isspace():
            self._flags |= flags
            self._linked += len(text.strip()) if flags & LINK else 0

    def page(self) -> Page:
        self._end_block("")
        present_flags = [
            flag for flag in (ARTICLE, MAIN) if any(b[2] & flag for b in self._blocks)
        ]
        content_flag = present_flags[0] if present_flags else 0
        blocks = [
            Block(markup, text, bool(flags & content_flag))
            for markup, text, flags, link_chars in self._blocks
            if flags & content_flag or 2 * link_chars <= len(text)
        ]
        return Page(blocks, self._language)

    def _end_block(self, tag: str) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._blocks.append(
                    (" ".join(self._markup), text, self._flags, self._linked)
                )
                self._markup = []
            self._parts, self._linked, self._flags = [], 0, 0
        if not self._open[-1][1] & FURNITURE:
            self._markup.append(tag)


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name: "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }


def _get_element_flags(tag: str, attributes: dict[str, str]) -> int:
    if tag in BOILERPLATE_TAGS:
        return FURNITURE
    flags = HEADING if tag in HEADINGS else 0
    flags |= {"a": LINK, "article": ARTICLE, "header": HEADER, "main": MAIN}.get(tag, 0)
    if not attributes or tag in ("html", "body", "main"):
        return flags
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
        return FURNITURE
    names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    for name in names.split():
        words = re.findall("[a-z]+", name)
        if words and words[0] not in QUALIFIERS:
            flags |= 0 if BOILERPLATE_KEYWORDS.isdisjoint(words) else FURNITURE
            flags |= HEADER if "header" in words else 0
        flags |= ARTICLE if name in ARTICLE_NAMES else 0
    return flags | (MAIN if attributes.get("role") == "main" else 0)
