"""Parse HTML into block elements and text blocks, each identified by a token that encodes its DOM path."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

from xxhash import xxh3_64_intdigest

# HTML elements that start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Elements whose content is not rendered as body text, and void elements, which have no content.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond responses".split()
)
BOILERPLATE_WORDS = (
    ADVERT_WORDS
    | COMMENT_WORDS
    | frozenset(
        """alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog footer
    header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup recommended
    related search share sharing side sidebar signup social subscribe toolbar topbar widget""".split()
    )
)

# The open elements that each start tag implicitly closes. Any block tag also closes a paragraph or heading.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY["tr"] = {"td", "th", "tr"}
_CLOSED_BY_ANY = frozenset("p h1 h2 h3 h4 h5 h6".split())

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning block indices `first` to `end` (exclusive). `token` is a hash of its DOM path."""

    tag: str
    token: int
    parent: Element | None = None
    marked: bool = False
    first: int = 0
    end: int = 0
    leaf: bool = True
    chars: int = 0
    link_chars: int = 0

    def lineage(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True, eq=False)
class Block:
    """A run of text between block tags. `token` hashes its path and full text, `lead` its path and first word."""

    element: Element
    text: str
    link_chars: int
    token: int
    lead: int


def parse_pages(markups: Iterable[str | None]) -> Iterator[Page]:
    """Parse pages lazily. Most tags repeat across pages, so tag descriptions are cached."""
    describe_tag = lru_cache(maxsize=4096)(_described)
    return (Page(markup, describe_tag) for markup in markups)


class Page:
    """The `elements` and `blocks` parsed from possibly malformed HTML. `parts` lists both in page order."""

    def __init__(
        self, markup: str | None, describe_tag: Callable[[str, str], tuple[str, bool]]
    ) -> None:
        root = Element("html", 0)
        self.elements = [root]
        self.blocks = []
        self.parts = [root]
        self._current = root
        self._open = Counter()
        self._described = describe_tag
        self._texts = []
        self._link_chars = 0
        self._in_link = False
        self._unseen = None
        self._unseen_depth = 0
        self._line_is_empty = True

        leading_text, *rest = _MARKUP.split(
            (markup or "").removeprefix("\N{BYTE ORDER MARK}")
        )
        self._add_text(leading_text)
        for closing, tag, attributes, text in zip(
            rest[1::5], rest[2::5], rest[3::5], rest[4::5]
        ):
            if tag and closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text and not self._unseen:
                self._add_text(text)
        self._end_block()
        for element in self._current.lineage():
            element.end = len(self.blocks)

    def _add_text(self, text: str) -> None:
        text = (
            html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
            if "&" in text
            else text
        )
        self._texts.append(text)
        self._line_is_empty = self._line_is_empty and text.isspace()
        self._link_chars += len(text.strip()) if self._in_link else 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if self._unseen:
            self._unseen_depth += tag == self._unseen
        elif tag in BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag in _CLOSED_BY_ANY
                or self._current.tag in _CLOSED_BY.get(tag, ())
            ):
                self._close()
            selector, is_boilerplate = self._described(tag, attributes)
            parent = self._current
            self._current = Element(
                tag,
                _hash_token(parent.token, f"<{selector}"),
                parent,
                is_boilerplate,
                len(self.blocks),
            )
            parent.leaf = False
            self._open[tag] += 1
            self.elements.append(self._current)
            self.parts.append(self._current)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "hr" or (tag == "br" and self._line_is_empty):
            self._end_block()
        elif tag == "br":
            self._texts.append(" ")
            self._line_is_empty = True
        elif (
            tag not in VOID_TAGS
            and not attributes.endswith("/")
            and self._described(tag, attributes)[1]
        ):
            self._unseen, self._unseen_depth = tag, 1

    def _end_tag(self, tag: str) -> None:
        if self._unseen:
            self._unseen_depth -= tag == self._unseen
            if self._unseen_depth and (
                self._unseen in NON_TEXT_TAGS or not self._open[tag]
            ):
                return
            self._unseen = None
        if tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self._end_block()
            while self._open[tag] and self._close() != tag:
                pass

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        closed.end = len(self.blocks)
        self._open[closed.tag] -= 1
        return closed.tag

    def _end_block(self) -> None:
        if self._texts and (words := "".join(self._texts).split()):
            element, text = self._current, " ".join(words)
            tokens = _hash_token(element.token, f"={text}"), _hash_token(
                element.token, f"^{words[0]}"
            )
            block = Block(element, text, min(self._link_chars, len(text)), *tokens)
            element.chars += len(text)
            element.link_chars += block.link_chars
            self.blocks.append(block)
            self.parts.append(block)
        self._texts, self._link_chars = [], 0


def _hash_token(parent_token: int, name: str) -> int:
    return xxh3_64_intdigest(name.encode(), parent_token) >> 1


def _described(tag: str, attributes: str) -> tuple[str, bool]:
    """Return a selector-like name for an element, and whether its markup flags it as non-article content."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    words = {word.lower() for word in _NAME_WORD.findall(identifiers)}
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attrs.get("style", ""))
    )
    if tag in ("html", "body", "main"):
        return tag, False
    if tag == "article":
        return tag, bool(hidden or words & COMMENT_WORDS)
    if tag not in BLOCK_TAGS:
        return tag, bool(hidden or tag in NON_TEXT_TAGS or words & ADVERT_WORDS)
    # Ignore additional classes and numeric ids, which tend to differ from page to page.
    label = re.sub(r"[-_]\d{2,}|\d{5,}", "", "".join(identifiers.split()[:1]))
    return f"{tag}.{label}", bool(
        hidden or tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS
    )
