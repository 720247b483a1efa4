"""Detect boilerplate that should be removed regardless of its text density."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

from vitrina.llm.extraction.dom import HEADINGS, TEXT, Node

# Minimum fraction of a block's text for a part to be treated as the whole block.
_MIN_DOMINANT_SHARE = 0.8
_MAX_BYLINE_CHARS = 60
_POST_TAGS = frozenset("article blockquote div li section".split())
_MAX_NOTICE_CHARS = 400
# Patterns for the start of a cookie notice (in four languages) and of a copyright line.
_COOKIE_NOTICE = re.compile(
    r"(we|this (web)?site|our (web)?site|wir|diese webs[ei]+te|nous|ce site|este sitio( web)?)? ?"
    r"(uses?|verwende[nt]|utilisons|utilise|utilizamos|usamos|utiliza) (des )?cookies\b",
    re.IGNORECASE,
)
_COPYRIGHT_NOTICE = re.compile("(copyright )?©", re.IGNORECASE)


def find_declared_boilerplate(body: Node) -> Iterator[Node]:
    """Yield blocks marked up as menus, ads or other boilerplate, unless they wrap the whole page."""
    for node in body.walk():
        if node.is_surrounding and (
            node.tag == "header" or not _wraps_page(node, body)
        ):
            yield node


def find_notices(body: Node) -> Iterator[Node]:
    """Yield short cookie notices, and copyright lines that are outside the article text."""
    for node in body.walk():
        if node.tag == TEXT and node.chars <= _MAX_NOTICE_CHARS:
            is_standalone = node.parent.tag == "div" and not node.parent.in_article
            if _COOKIE_NOTICE.match(node.text) or (
                is_standalone and _COPYRIGHT_NOTICE.match(node.text)
            ):
                yield node


def find_comment_threads(body: Node) -> Iterator[Node]:
    """Yield user comments that have no identifying class or id, based on page structure.

    Comments must follow a heading and its paragraphs. Inside an article they are nested articles,
    per the HTML standard. Elsewhere they are sibling blocks with the same tag and class, each
    starting with a byline, in a dedicated container.
    """
    after_heading = after_prose = False
    for node in body.walk():
        if after_prose and (_is_nested_article(node) or _is_thread(node)):
            yield node
        after_heading |= node.tag in HEADINGS
        after_prose |= (
            after_heading and node.tag == "p" and node.chars > _MAX_BYLINE_CHARS
        )


def _wraps_page(node: Node, body: Node) -> bool:
    if node.holds_main:
        return True
    if (
        node.tag == "form"
        and node.chars >= _MIN_DOMINANT_SHARE * body.chars
        and node.links > 1
    ):
        return node.holds_title or not body.holds_title
    return (node.holds_title or node.is_article) and 2 * node.chars > body.chars


def _is_nested_article(node: Node) -> bool:
    return node.tag == "article" and node.in_article and not node.holds_title


def _is_thread(node: Node) -> bool:
    if node.holds_title or node.is_article:
        return False
    posts = list(
        filter(_is_nested_article if node.in_article else _has_byline, node.children)
    )
    n_similar = max(
        Counter((post.tag, post.style_class) for post in posts).values(), default=0
    )
    return (
        n_similar > 1
        and sum(post.chars for post in posts) >= _MIN_DOMINANT_SHARE * node.chars
    )


def _has_byline(node: Node) -> bool:
    """Return whether a block starts with a short non-heading line with a link or other markup."""
    if node.tag not in _POST_TAGS or len(node.children) < 2:
        return False
    first_child = node.children[0]
    first_line = first_child.children[0] if first_child.children else first_child
    is_heading = first_child.tag in HEADINGS or first_line.tag in HEADINGS
    return (
        not is_heading
        and 0 < first_child.chars <= _MAX_BYLINE_CHARS
        and first_child.tags > 0
    )
