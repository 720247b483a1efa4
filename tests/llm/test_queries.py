"""Test queries on the sample tables against equivalent SQL and the pages' article markup."""

import html
import re

import pytest

from tests.support.tables import assert_same_rows, records, run_sql
from vitrina.llm import queries


@pytest.mark.parametrize(
    "name",
    ["url_verdicts", "benchmark_overlap", "similar_documents", "similar_embeddings"],
)
def test_query_matches_equivalent_sql(spark, folder_of, name):
    folder = folder_of("sf0.01")
    expected = run_sql(queries.get_equivalent_sql(name), folder)
    assert_same_rows(records(getattr(queries, name)(spark, folder)), expected)


def test_page_texts_query_matches_article_blocks(spark, folder_of):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = queries.read_table(spark, folder_of("sf0.1"), "pages").collect()
    expected = [
        (page.page_id, page.url, text := extract_article(page.html), len(text))
        for page in pages
    ]
    assert sorted(queries.page_texts(spark, folder_of("sf0.1")).collect()) == sorted(
        expected
    )
