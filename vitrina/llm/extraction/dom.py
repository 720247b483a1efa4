"""Parse HTML into a tree of blocks annotated with text statistics and semantic markup flags."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile
from typing import NamedTuple

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements grouped by their role in text layout.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_IMPLICIT_TAGS = frozenset({"html", "head", "body"})
# Maps a start tag to the open elements it implicitly closes, unless a list or table is in between.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements, ARIA roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising anuncio anzeige publicidad publicite sponsor
    sponsored werbung""".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert alertdialog banner breadcrumb breadcrumbs comentario comentarios comment commentaire
    commentaires commentlist comments complementary consent contentinfo cookie cookies copyright
    dialog disqus footer gdpr header kommentar kommentare masthead menu menubar modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply search share sharing
    sidebar sidenav signup social subscribe toolbar topnav widget""".split()
)
# Tokens that only describe position or presentation, as in "ad-slot" or "related-posts".
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box buttons col column container content entry
    form global inline inner item items js left links list main outer page panel post posts primary
    reader right secondary section site slot stories text thread top unit user wrap
    wrapper""".split()
)
# Tokens after one of these in a class name, as in "has-sidebar", don't identify the element itself.
_QUALIFIERS = frozenset("category has no tag with without".split())
# Tokens that distinguish an article header, such as "entry-header", from the site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Matches a tag with its attributes, a comment or a declaration. Unclosed markup extends to the end
# of the page, as in a browser, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_END_OF_RAW_TEXT = {
    tag: re.compile(rf"</{tag}|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Truncate to eight digits: that is already outside Unicode, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_SENTENCE_ENDS = tuple(".!?。")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Node:
    """A block element, or a run of text between blocks. Counts include all descendants."""

    tag: str
    parent: Node | None = None
    style_class: str = ""
    text: str = ""
    is_article: bool = False
    in_article: bool = False
    in_main: bool = False
    is_surrounding: bool = False
    is_suspect: bool = False
    holds_main: bool = False
    holds_title: bool = False
    holds_sentence: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    children: list[Node] = field(default_factory=list)

    def walk(self) -> list[Node]:
        """Return this node and its descendants in document order."""
        nodes, stack = [], [self]
        while stack:
            nodes.append(node := stack.pop())
            stack += reversed(node.children)
        return nodes

    def remove(self, to_remove: Iterable[Node]) -> None:
        """Remove the given nodes from this tree and recompute the counts."""
        if to_remove := set(to_remove):
            for node in self.walk():
                node.children = [
                    child for child in node.children if child not in to_remove
                ]
            _aggregate_counts(self)


def parse_html(html: str) -> Node:
    """Parse ``html`` and return its body. Tolerates unclosed or stray tags and any nesting depth."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup[2] or "").lower()
        if markup[1]:
            builder.end(tag)
        elif tag in _IGNORED_TAGS and markup[3].endswith("/"):
            continue
        elif tag in _END_OF_RAW_TEXT:
            position = _END_OF_RAW_TEXT[tag].search(html, position).start()
        elif tag:
            attribute_matches = _ATTRIBUTE.findall(markup[3])
            builder.start(
                tag,
                {name.lower(): "".join(value) for name, *value in attribute_matches},
            )
    builder.add_text(html[position:])
    builder.end_text()
    body = builder.open[0].block
    _aggregate_counts(body)
    return body


def _aggregate_counts(body: Node) -> None:
    for node in reversed(body.walk()):
        if node.tag == TEXT:
            continue
        node.chars = node.link_chars = node.tags = node.links = 0
        node.holds_title, node.holds_sentence = node.tag == "h1", False
        for child in node.children:
            node.chars += child.chars
            node.link_chars += child.link_chars
            node.tags += child.tags + (child.tag != TEXT)
            node.links += child.links
            node.holds_main |= child.holds_main
            node.holds_title |= child.holds_title
            node.holds_sentence |= child.holds_sentence
        node.holds_main |= node.is_article and node.holds_title


class _OpenElement(NamedTuple):
    """An element not yet closed. ``block`` is its own node or the nearest enclosing block."""

    tag: str
    block: Node
    is_unread: bool


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [_OpenElement("body", Node("body"), is_unread=False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = self._tags = self._links = 0
        self._after_break = self._ends_sentence = False

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _IMPLICIT_TAGS:
            return
        if tag in _VOID_TAGS:
            self._void(tag)
            return
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
        elif tag == "a":
            self._close_inline("a")
        _, block, skipped = self.open[-1]
        skipped = (
            skipped
            or tag in _IGNORED_TAGS
            or (bool(attributes) and _is_skipped(tag, attributes))
        )
        if tag in _BLOCK_TAGS:
            block = _create_block(tag, attributes, block)
            block.parent.children.append(block)
        else:
            self._tags += 1
            self._links += tag == "a"
        self._depths[tag].append(len(self.open))
        self.open.append(_OpenElement(tag, block, skipped))

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS:
            self._close(tag)
        else:
            self._close_inline(tag)

    def add_text(self, data: str) -> None:
        if data and not self.open[-1].is_unread:
            data = unescape(
                _DECIMAL_REFERENCE.sub(r"&#\1", data) if "&#" in data else data
            )
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._depths["a"] else 0
            if stripped := data.rstrip():
                self._after_break = False
                self._ends_sentence = (
                    stripped.endswith(_SENTENCE_ENDS) and not self._depths["a"]
                )

    def end_text(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if text := " ".join("".join(self._pieces).split()):
            block = self.open[-1].block
            node = Node(
                TEXT,
                block,
                text=text,
                chars=len(text),
                tags=self._tags,
                links=self._links,
            )
            node.link_chars = min(self._link_chars, len(text))
            node.holds_sentence = self._ends_sentence
            block.children.append(node)
        self._pieces.clear()
        self._link_chars = self._tags = self._links = 0

    def _void(self, tag: str) -> None:
        """Handle a void tag: one ``<br>`` is whitespace; two in a row or ``<hr>`` split the text."""
        self._tags += 1
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_text()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _close_implied(self, tag: str) -> None:
        self.end_text()
        if not self.open[-1].is_unread or tag == "p":
            self._close("p")
        while self.open[-1].block.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self.open[-1].block.tag)

    def _close_inline(self, tag: str) -> None:
        """Close an inline element, unless doing so would also close a block."""
        if (
            self._depths[tag]
            and self.open[self._depths[tag][-1]].block is self.open[-1].block
        ):
            self._close(tag)

    def _close(self, tag: str) -> None:
        depth = self._depths[tag][-1] if self._depths[tag] else len(self.open)
        while len(self.open) > depth:
            if self.open[-1].tag in _BLOCK_TAGS:
                self.end_text()
            self._depths[self.open.pop().tag].pop()


def _create_block(tag: str, attributes: dict[str, str], parent: Node) -> Node:
    role = attributes.get("role", "")
    node = Node(tag, parent, attributes.get("class", ""))
    node.holds_main = "main" in (tag, role)
    node.is_article = (
        "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
    )
    node.in_article = parent.in_article or parent.is_article
    node.in_main = parent.in_main or node.holds_main
    names = _tokenize_names(tag, attributes) if attributes else []
    # An article's own header contains its title, so it is not boilerplate.
    in_content = (
        node.in_article
        or node.in_main
        or any(tokens & _ARTICLE_WORDS for tokens in names)
    )
    exempt = {"header"} if in_content else set()
    flagged_names = [
        tokens for tokens in names if (tokens - exempt) & _BOILERPLATE_WORDS
    ]
    is_named_boilerplate = any(
        tokens - _BOILERPLATE_WORDS <= _LAYOUT_WORDS for tokens in flagged_names
    )
    node.is_surrounding = is_named_boilerplate or (
        tag in _BOILERPLATE_TAGS and tag not in exempt
    )
    node.is_suspect = bool(flagged_names)
    return node


def _tokenize_names(tag: str, attributes: dict[str, str]) -> list[set[str]]:
    """Tokenize each class, role and id. Heading ids are skipped as they only repeat the text."""
    keys = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
    names = " ".join(attributes.get(key, "") for key in keys).split()
    tokenized = (map(str.lower, _NAME_WORD.findall(name)) for name in names)
    return [
        set(takewhile(lambda token: token not in _QUALIFIERS, tokens))
        for tokens in tokenized
    ]


def _is_skipped(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden or is an inline ad."""
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    return tag not in _BLOCK_TAGS and any(
        tokens & _ADVERT_WORDS for tokens in _tokenize_names(tag, attributes)
    )
