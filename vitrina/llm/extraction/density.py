"""Select a page's main content by text density.

A node's composite density is its characters per tag, weighted up when it has few links and down
when it has many. The main content is the subtree with the highest sum of child densities. The
lowest density on the path from there to the body is the threshold that other nodes must meet
(Sun, Song and Liao, "DOM based content extraction via text density", 2011).

Elements explicitly marked up as boilerplate are removed first. Weaker signals only adjust scores:
the page title boosts an article, and a name such as "related-work" penalizes a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.extraction.dom import HEADINGS, TEXT, Node, parse_html
from vitrina.llm.extraction.surroundings import (
    find_comment_threads,
    find_declared_boilerplate,
    find_notices,
)
from vitrina.llm.tasks import map_texts

# Other prose also counts as content if its density sum is at least this fraction of the best one.
_COMPETING_CANDIDATE_RATIO = 0.5
# A block is treated as a menu if it has several links that exceed this fraction of its text.
_MENU_LINK_SHARE = 0.7
# Multipliers for a titled article's density sum and for densities under a boilerplate-like name.
_TITLE_WEIGHT, _SUSPECT_WEIGHT = 8, 0.1
_LISTS_AND_TABLES = frozenset("blockquote dl li ol table tbody tr ul".split())
_PARAGRAPHS = HEADINGS | {"p", "pre"}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main text of each page's ``html``, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are joined in document order with a blank line.

    The whole page is parsed regardless of length or depth. Null or empty HTML, or a page with no
    content, yields an empty string. Ties in density sum go to the first subtree. Duplicate rows get
    the same text, empty input gives empty output, and an existing ``text`` column is overwritten.
    """
    text = map_texts(
        F.col("html"), lambda batch: list(map(main_text, batch.to_pylist())), "string"
    )
    return pages.withColumn("text", text)


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    body = parse_html(html)
    body.remove([*find_declared_boilerplate(body), *find_notices(body)])
    body.remove(find_comment_threads(body))
    return "\n\n".join(_Page(body).content_blocks())


class _Page:
    """A page's node densities, main content subtree and density threshold for other nodes."""

    def __init__(self, body: Node):
        nodes = body.walk()
        self._body = body
        weights = {None: 1.0}
        for node in nodes:
            weights[node] = (
                _SUSPECT_WEIGHT if _has_boilerplate_name(node) else weights[node.parent]
            )
        self._density = {
            node: weights[node] * composite_density(node, body) for node in nodes
        }
        self._sums = {
            node: sum(self._density[child] for child in node.children)
            for node in nodes
            if node is body or (node.children and node.tag not in _PARAGRAPHS)
        }
        self.densest = max(
            self._sums, key=lambda node: self._sums[node] * _title_weight(node)
        )
        path = _path_to_body(self.densest)
        self._threshold = min(self._density[node] for node in path)
        self._content = _find_article_root(path)
        self._on_path = {*path, *_path_to_body(self._content)}
        self._titles = (
            set() if self._content.is_article else set(self._titles_beside_content())
        )

    def content_blocks(self) -> Iterator[str]:
        """Traverse the nodes that meet the density threshold and yield the content text."""
        stack = [(self._body, False)]
        while stack:
            node, selected = stack.pop()
            selected = selected or node in self._titles
            should_descend = (
                node in self._on_path or self._density[node] >= self._threshold > 0
            )
            if (_is_menu(node) or _has_boilerplate_name(node)) and not should_descend:
                continue
            selected = (
                selected or node is self._content or self._continues_content(node)
            )
            if selected and node.tag == TEXT:
                yield node.text
            if selected or should_descend:
                stack += [(child, selected) for child in reversed(node.children)]

    def _titles_beside_content(self) -> Iterator[Node]:
        """Yield sibling headings that precede the main content or one of its continuations."""
        content = self._content
        siblings = content.parent.children if content.parent else []
        is_untitled = not any(child.tag in HEADINGS for child in content.children[:1])
        for node in takewhile(lambda sibling: sibling is not content, siblings):
            wraps_title = (
                node.holds_title and not node.links and not content.holds_title
            )
            if node.tag in HEADINGS or (wraps_title and is_untitled):
                yield node
        for node, next_sibling in pairwise(siblings):
            if node.tag in HEADINGS and self._continues_content(next_sibling):
                yield node

    def _continues_content(self, node: Node) -> bool:
        """Return whether ``node`` continues main content that is not enclosed in an article."""
        content = self._content
        if content.is_article or node in self._on_path:
            return False
        is_sibling = node.parent is content.parent
        is_competing = (
            self._sums.get(node, 0)
            >= _COMPETING_CANDIDATE_RATIO * self._sums[self.densest]
        )
        is_eligible = (is_sibling and _are_similar(node, content)) or (
            is_competing and _is_prose(node)
        )
        return is_eligible and self._density[node] >= self._threshold


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled by a log factor that favors non-link text and tags."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    page_link_share = max(body.link_chars, 1) / body.chars
    base = math.log(
        node.chars * (node.link_chars / non_link_chars + page_link_share) + math.e
    )
    inverse_link_density = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.links, 1)
    )
    return node.chars / n_tags * math.log(inverse_link_density) / math.log1p(base)


def _path_to_body(node: Node) -> list[Node]:
    path = [node]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    return path


def _title_weight(node: Node) -> float:
    """Return a multiplier that boosts articles containing both the page title and body text."""
    is_titled_article = (
        node.is_article and node.holds_title and 2 * node.link_chars < node.chars
    )
    has_text = any(child.chars and child.tag != "h1" for child in node.children)
    return _TITLE_WEIGHT if is_titled_article and has_text else 1


def _has_boilerplate_name(node: Node) -> bool:
    """Return whether ``node`` should be penalized for a boilerplate-like class, role or id.

    Prose sections are exempt because they are named after their headings.
    """
    if not node.is_suspect or node.holds_main or node.holds_title:
        return False
    is_section = node.tag == "section" or any(
        child.tag in HEADINGS for child in node.children[:1]
    )
    return not (
        is_section
        and _is_mostly_direct_paragraphs(node)
        and 2 * node.link_chars < node.chars
    )


def _find_article_root(path: list[Node]) -> Node:
    """Return the article that encloses or makes up most of the densest subtree, else that subtree.

    Prose under the page title counts as an article. A list or table is expanded to its container
    to include the surrounding text.
    """
    if enclosing_articles := [node for node in path if node.is_article]:
        return enclosing_articles[-1]
    for node in path[0].walk():
        is_article_like = node.is_article or (node.holds_title and _is_prose(node))
        if (
            is_article_like
            and 2 * node.chars >= path[0].chars
            and not _has_similar_sibling(node)
        ):
            return node
    return next(node for node in path if node.tag not in _LISTS_AND_TABLES)


def _are_similar(left: Node, right: Node) -> bool:
    same_tag_and_class = (left.tag, left.style_class) == (right.tag, right.style_class)
    return same_tag_and_class and (left.tag == "section" or bool(left.style_class))


def _has_similar_sibling(node: Node) -> bool:
    siblings = node.parent.children if node.parent and not node.is_article else []
    return any(
        sibling is not node and _are_similar(sibling, node) for sibling in siblings
    )


def _is_prose(node: Node) -> bool:
    return len(_get_direct_paragraphs(node)) > 1 and _is_mostly_direct_paragraphs(node)


def _is_mostly_direct_paragraphs(node: Node) -> bool:
    """Return whether most of the text is in direct child paragraphs, unlike in a comment list."""
    return (
        2 * sum(paragraph.chars for paragraph in _get_direct_paragraphs(node))
        > node.chars
    )


def _get_direct_paragraphs(node: Node) -> list[Node]:
    return [
        child
        for child in node.children
        if child.tag == TEXT or child.tag in _PARAGRAPHS
    ]


def _is_menu(node: Node) -> bool:
    is_link_heavy = node.links > 1 and node.link_chars > _MENU_LINK_SHARE * node.chars
    return is_link_heavy and not node.holds_sentence
