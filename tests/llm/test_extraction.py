"""Main text is separated from boilerplate, with or without semantic markup. Pages are synthetic."""

import math
import random
import re
import time

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    get_executed_plan,
    random_words,
    with_conflicting_columns,
)
from vitrina.llm.extraction import density
from vitrina.llm.extraction.density import (
    composite_density,
    extract_main_text,
    main_text,
)
from vitrina.llm.extraction.dom import parse_html

LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
COMMENT = f'<div><a href="/u">reader</a><p>{"I read this twice. " * 5}</p></div>'
LONG_COMMENT = "<div><p><b>reader</b> on Monday</p><p>ASIDE</p><p>ASIDE</p></div>"
LAYOUTS = {
    "semantic": f"""<head><title>T</title><style>p{{}}</style><script>x="</p>"</script></head>
        <header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><div class="cookie-bar">ASIDE</div>
        <main><article>STORY<footer>ASIDE</footer></article>
        <section id="comments"><article><p>ASIDE ASIDE ASIDE</p></article></section></main>
        <aside><p>ASIDE</p></aside><form><p>ASIDE</p><button>Send</button></form>""",
    "named blocks": f"""<div class="page has-sidebar"><div id="topMenu"><ul>{LINKS}</ul></div>
        <div class="entry">STORY<div class="ad_slot">Buy now</div></div>
        <div role="complementary">Also read</div></div><p hidden>ASIDE</p>""",
    "bare blocks": f"""<div><div><ul>{LINKS}</ul></div><div>Buy two and get one free</div>
        <div><div>STORY<ul>{LINKS}</ul></div><div><h3>More</h3><ul>{LINKS}</ul></div></div>
        <div>All rights reserved. <a href="/">Terms</a></div></div>""",
    "unnamed comments": f"""<div class="a"><ul>{LINKS}</ul></div><div class="b"><div class="c">STORY
        </div><div class="d">{COMMENT * 4}</div></div><div class="e">We use small files.</div>""",
    "table in a form": f"""<form><table><tr><td><ul>{LINKS}</ul><td>STORY
        <tr><td>Printed on recycled electrons</table></form>""",
    "comments longer than the article": f"""<div><ul>{LINKS}</ul></div><div><div>STORY</div>
        <div><h3>Nine opinions</h3>{LONG_COMMENT * 9}</div></div>""",
    "comments as nested articles": """<article>STORY<section><h3>Opinions</h3>
        <article><p>ASIDE</p></article><article><p>ASIDE</p></article></section></article>""",
    "long unnamed notice": "<div><p>ASIDE ASIDE<p>ASIDE ASIDE ASIDE</div><article>STORY</article>",
    "title in the header of main": "<main><header><h1>TITLE</h1></header>PROSE</main>",
    "title apart from the text": f"""<div class="site-header"><h1>Site</h1></div><div class="post">
        <div class="entry-header"><h1>TITLE</h1></div><div class="entry-content">PROSE</div>
        <h3>Read on</h3><ul>{LINKS}</ul></div>""",
    "classes that describe the page": f"""<div class="layout-with-sidebar no-ads"><nav>{LINKS}</nav>
        <div class="post tag-social"><h2 id="search-and-rescue">TITLE</h2>PROSE</div>
        <div class="sidebar"><p>ASIDE</p></div></div>""",
    "whole page in a form": f"""<form><nav>{LINKS}</nav><div><h2>TITLE</h2>PROSE</div>
        <footer>ASIDE</footer></form>""",
    "unnamed notice inside": "<article>STORY<div>We use cookies. <a>Accept</a></div></article>",
    "names that only hint": """<div>STORY<div class="acme-promo-x">Buy two now</div></div>
        <div class="acme-sidebar"><p>ASIDE</p><p>ASIDE</p></div>""",
    "names in other languages": """<div>STORY<div class="werbung">ASIDE</div>
        <span class="advert">Buy now</span><div id="comentarios"><p>ASIDE</p></div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    for seed in range(40):
        rng = random.Random(seed)
        lengths = [3, 60, 1, *rng.choices([2, 40], k=seed % 6)]
        title, *paragraphs = (" ".join(random_words(rng, length)) for length in lengths)
        page = (
            LAYOUTS[layout]
            .replace("STORY", "<h1>TITLE</h1>PROSE")
            .replace("TITLE", title)
        )
        page = page.replace(
            "PROSE", "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        )
        page = page.replace("ASIDE", " ".join(random_words(rng, 50)))
        assert main_text(page) == "\n\n".join([title, *paragraphs]), seed


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\t b&nbsp;&amp;&#233;&#x1F600; &lt;p&gt;</p>", ["a b &é😀 <p>"]),
        (
            "<p>in<b>line</b> <a href=x>link</a>.<br>same<br> <br>next",
            ["inline link. same", "next"],
        ),
        (
            "<article><h1>T</h1><p><b>open<br><p>second</article><footer>f",
            ["T", "open", "second"],
        ),
        (
            "<article><header><h1>T</h1></header>loose<p>p</p>tail</article>",
            ["T", "loose", "p", "tail"],
        ),
        (
            "<div><h2>T</h2><ul><li>first of the items<li>second</ul></div>",
            ["T", "first of the items", "second"],
        ),
        (
            "<article><p><a href=x>only a link</a></p><!-- no --></i></div></article>",
            ["only a link"],
        ),
        (
            "<p>shown<span style='display: none'>not</span><noscript>nor</noscript>",
            ["shown"],
        ),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", ["A\N{REPLACEMENT CHARACTER}"]),
        ("plain < text", ["plain < text"]),
        (f"<nav>{LINKS}</nav><script>never closed", []),
    ],
)
def test_splits_blocks_and_normalizes_whitespace(html, blocks):
    assert main_text(html) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>title</h1><p>lead</p><div>ENTRIES</div></article>",
        "<div><h1>title</h1><p>lead</p>ENTRIES</div>",
        "<div><h1>title</h1><h2>lead</h2><div>ENTRIES</div></div>",
    ],
)
def test_repeated_content_blocks_are_not_classified_as_comments(layout):
    answer = " ".join(["a long answer"] * 20)
    page = layout.replace("ENTRIES", f"<div><b>question</b><p>{answer}</p></div>" * 5)
    assert main_text(page).split("\n\n") == ["title", "lead", *["question", answer] * 5]


@pytest.mark.parametrize("tag", ["section", "div"])
@pytest.mark.parametrize("name", ["related-work", "binary-search", "social-history"])
def test_keeps_prose_with_links_or_boilerplate_like_ids(tag, name):
    lead = "plain words " * 40 + "end."
    citation = "See <a>the first report</a> and <a>the second one</a>."
    page = f"""<article><h1>Title</h1><p>{lead}</p><p>{citation}</p>
        <{tag} id="{name}"><h2>Heading</h2><p>A short section.</p></{tag}></article>"""
    blocks = [
        "Title",
        lead,
        re.sub("<.*?>", "", citation),
        "Heading",
        "A short section.",
    ]
    assert main_text(page).split("\n\n") == blocks


def test_density_finds_sample_articles_without_semantic_tags(folder_of, monkeypatch):
    pages = pq.read_table(f"{folder_of('sf0.1')}/pages.parquet")["html"].to_pylist()
    expected = list(map(main_text, pages))
    div_pages = [
        re.sub("<(/?)(article|nav|footer)>", r"<\1div>", page) for page in pages
    ]
    assert list(map(main_text, div_pages)) == expected
    monkeypatch.setattr(density, "composite_density", lambda node, body: 1.0)
    assert (
        sum(main_text(page) != text for page, text in zip(div_pages, expected))
        > len(pages) / 50
    )


def test_densest_subtree_matches_recursive_reference():
    def random_tree(rng, depth):
        """Build a random tree of lists whose leaves are (plain, linked) character counts."""
        if depth == 0 or rng.random() < 0.2:
            return [(rng.randint(1, 300), rng.choice([0, rng.randint(1, 90)]))]
        return [random_tree(rng, depth - 1) for _ in range(rng.randint(1, 4))]

    def to_html(tree):
        if isinstance(tree, tuple):
            return "x" * tree[0] + (f"<a>{'y' * tree[1]}</a>" if tree[1] else "")
        return f"<div>{''.join(map(to_html, tree))}</div>"

    def reference_density(tree, page):
        inner = to_html(tree).removeprefix("<div>")
        plain_chars, link_chars, links = (
            inner.count(marker) for marker in ("x", "y", "<a>")
        )
        chars = plain_chars + link_chars
        tags = max(inner.count("<div>") + links, 1)
        link_ratio = max(page.count("y"), 1) / (page.count("x") + page.count("y"))
        base = 1 + math.log(
            chars / plain_chars * link_chars + link_ratio * chars + math.e
        )
        return (
            chars
            / tags
            * math.log(chars / max(link_chars, 1) * tags / max(links, 1), base)
        )

    def subtrees(tree):
        return [
            tree,
            *(s for child in tree if isinstance(child, list) for s in subtrees(child)),
        ]

    for seed in range(200):
        page = to_html(tree := random_tree(random.Random(seed), 4))
        best = max(
            subtrees(tree),
            key=lambda node: sum(reference_density(c, page) for c in node),
        )
        actual = density._Page(parse_html(page)).densest
        assert "".join(node.text for node in actual.walk()) == re.sub(
            "<.*?>", "", to_html(best)
        )


def test_form_only_page_returns_empty_text():
    assert (
        main_text("<form><h2>Sign in</h2><p>Name <input></p><p>Code <input></p></form>")
        == ""
    )


def test_density_threshold_keeps_both_parts_of_split_article():
    first = "many plain words " * 30
    second = "further plain words " * 9
    page = f"""<div><ul>{LINKS}</ul></div><div class="text"><p>{first}</p><p>{first}</p></div>
        <div class="text"><a href="/">Next</a></div><div class="text"><p>{second}</p></div>"""
    assert main_text(page).split("\n\n") == [
        first.strip(),
        first.strip(),
        second.strip(),
    ]


def test_links_lower_the_density_of_equally_long_text():
    body = parse_html(
        "<p>ten letters here</p><p>ten <a>letters</a> here</p><p><a>ten letters here</a>"
    )
    plain, mixed, linked = (composite_density(node, body) for node in body.children)
    assert plain > mixed > linked == 0


def test_parses_malformed_and_deeply_nested_html_in_linear_time():
    rng = random.Random(0)
    start_time = time.process_time()
    # Deliberately malformed markup.
    fragments = "< > </ <p <li> </li> <td> <a> </a> <b> <![ <!-- & &# <svg> </div> <div> <br/> x ='"
    for _ in range(3_000):
        assert isinstance(main_text("".join(rng.choices(fragments.split(), k=20))), str)
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<b><p>" + "<i>" * 20_000 + "</b>" * 20_000 + "deep") == "deep"
    assert time.process_time() - start_time < 15


def test_handles_null_empty_duplicate_and_long_pages(spark):
    paragraphs = [f"paragraph {n}" for n in range(30_000)]
    long_page = "<article><p>" + "<p>".join(paragraphs)
    rows = [(1, None), (2, ""), (None, "<p>twice"), (None, "<p>twice"), (3, long_page)]
    pages = create_partitioned_df(
        spark, rows, "page_id long, html string", partitions=1
    )
    extracted = extract_main_text(with_conflicting_columns(pages, "text"))
    rows = extracted.collect()
    assert [row.text for row in rows] == [
        "",
        "",
        "twice",
        "twice",
        "\n\n".join(paragraphs),
    ]
    assert_conflicting_columns_preserved(rows)
    assert "Exchange" not in get_executed_plan(extracted)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_selects_first_article_on_tie():
    assert (
        main_text("<article><p>first one</p></article><article><p>other one</p>")
        == "first one"
    )
