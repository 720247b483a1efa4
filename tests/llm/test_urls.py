"""Tests that the Bloom cascade is exact on its universe and URL rules match a brute-force loop."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    create_partitioned_df,
    get_executed_plan,
    with_conflicting_columns,
)
from vitrina.llm.bloom import build_cascade
from vitrina.llm.queries import URL_RULES
from vitrina.llm.urls import apply_url_rules, create_rule_table

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_later_cascade_levels_remove_false_positives(spark):
    universe = spark.range(100_000).selectExpr("id", "string(id) AS key")
    cascade = build_cascade(universe.filter("id % 20 = 0"), universe)
    membership_df = universe.select(
        "id", cascade.contains(F.col("key")).alias("listed")
    )
    assert membership_df.filter("listed <> (id % 20 = 0)").isEmpty()
    assert universe.filter(cascade.levels[0].passes(F.col("key"))).count() > 5_000
    assert len(cascade.levels) >= 3 and cascade.n_bytes < 2 * 5_000


@pytest.mark.parametrize("rules_per_pass", [1_000, 150])
def test_url_rules_match_brute_force_reference(spark, rules_per_pass):
    rng = random.Random(0)

    def random_host(min_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "cc", "d", "e"], k=rng.randint(min_labels, 4))
        )

    def random_path():
        return "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(2), random_path())
        for _ in range(300)
    ]
    urls = [(random_host(1), random_path()) for _ in range(2_000)]

    def get_expected_match(url_host, url_path):
        matches = [
            (len(host + path), len(host), verdict, host + path)
            for verdict, host, path in rules
            if f".{url_host}".endswith(f".{host}") and url_path.startswith(path)
        ]
        return max(matches)[2:] if matches else ("block", None)

    pages = create_partitioned_df(
        spark,
        enumerate(f"x://{host.upper()}{path}?/x" for host, path in urls),
        PAGES_SCHEMA,
    )
    result_df = apply_url_rules(
        pages,
        create_partitioned_df(spark, rules, RULES_SCHEMA),
        default="block",
        rules_per_pass=rules_per_pass,
    )
    actual = {row.page_id: (row.verdict, row.rule) for row in result_df.collect()}
    assert actual == {
        page_id: get_expected_match(*url) for page_id, url in enumerate(urls)
    }
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)
    assert_no_python_udfs(result_df)


def test_handles_edge_case_urls_and_invalid_rules(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("http://x.net", "x.net", "", None, "allow"),
        ("http://x.NET/?a", "x.net", "/", "net/", "block"),
        ("http://x.NET/?a", "x.net", "/", "net/", "block"),
        ("http://xnet/", "xnet", "/", None, "allow"),
        ("http://x.net:80/", "x.net:80", "/", None, "allow"),
        (
            "http://É.Example.net/en/#://org/fr/",
            "É.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        (
            "://org/fr/\n" + "x" * 10**6,
            "org",
            "/fr/\n" + "x" * 10**6,
            "org/fr/",
            "allow",
        ),
    ]
    invalid_rules = [
        (None, "xnet", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("block", "x", "net"),
    ]
    pages = create_partitioned_df(
        spark, [(None, case[0]) for case in cases], PAGES_SCHEMA, partitions=1
    )
    pages = with_conflicting_columns(pages, "Host", "rule", "fit")
    rows = apply_url_rules(
        pages, create_rule_table(spark, [*URL_RULES, *invalid_rules])
    ).collect()
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ] == cases
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_rules_and_empty_pages(spark):
    pages = create_partitioned_df(spark, [(1, "http://a.net/")], PAGES_SCHEMA)
    assert apply_url_rules(
        pages, create_partitioned_df(spark, [], RULES_SCHEMA)
    ).first()[-2:] == (None, "allow")
    assert (
        apply_url_rules(
            create_partitioned_df(spark, [], PAGES_SCHEMA),
            create_rule_table(spark, URL_RULES),
        ).collect()
        == []
    )
