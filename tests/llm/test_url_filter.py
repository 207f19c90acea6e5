import random
import re

import pytest
from pyspark.sql.functions import array

from deskroute.errors import MemoryLimitExceeded
from deskroute.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade, build_cascades
from deskroute.llm.queries import URL_RULES
from deskroute.llm.url_filter import apply_url_rules
from tests.llm.corpus import table, with_clashing_columns
from tests.support import get_formatted_plan, session_settings

RULE_SCHEMA = "host string, path string, verdict string"
PAGE_SCHEMA = "page_id long, url string"

# Synthetic URLs used as test data.
URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://",
        "http://example.org",
        "http://org/",
    ),
    *(
        "HTTP://Blog.EXAMPLE.org/es/x",
        "http://example.org/ES/",
        "http://notexample.org/es/",
    ),
    *("http://example.org?u=http://a.com/de/", "a://x.com#/de/", "x://y.com/de/\nmore"),
    *(
        "http://example.org:80/es/",
        "http://me@example.org/es/",
        "http://example.org./es/",
    ),
    *(
        "http://.org/",
        "http://a..example.org/en/12",
        "http://É.com/fr/",
        "http://a.com/fr",
    ),
    "http://" + "a." * 5000 + "com/de/" + "x" * 100_000,
]


def brute_force_match_url(page_id: int, url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if (host == rule_host or host.endswith(f".{rule_host}"))
        and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


def test_classifies_edge_case_urls_without_join_or_shuffle(spark):
    pages = [*enumerate(URLS), (7, URLS[7])]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("or", "g/", "block")]
    invalid_rules += [("org", "/es/", "?")]
    rules = table(spark, [*URL_RULES, *URL_RULES, *invalid_rules], RULE_SCHEMA)
    result_df = apply_url_rules(
        with_clashing_columns(table(spark, pages, PAGE_SCHEMA)), rules
    )
    assert "Join" not in get_formatted_plan(
        result_df
    ) and "Exchange" not in get_formatted_plan(result_df)
    assert [tuple(row) for row in result_df.collect()] == [
        brute_force_match_url(*p, URL_RULES) for p in pages
    ]


@pytest.mark.parametrize(
    "most_bytes", [MAX_CASCADE_BYTES.default, 80], ids=["one_cascade", "several"]
)
def test_overlapping_rules_match_brute_force(spark, most_bytes):
    rng = random.Random(0)

    def generate_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "bb", "c", "test"], k=rng.randint(1, max_labels))
        )

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/x", "/yy"], k=rng.randrange(3)))

    rules = [
        (generate_host(3), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    pages = [
        (page_id, f"http://{generate_host(4)}{generate_path()}{generate_path()}")
        for page_id in range(2000)
    ]
    with session_settings(spark, {MAX_CASCADE_BYTES.setting: most_bytes}):
        result_df = apply_url_rules(
            table(spark, pages, PAGE_SCHEMA), table(spark, rules, RULE_SCHEMA)
        )
    assert "Join" not in get_formatted_plan(
        result_df
    ) and "Exchange" not in get_formatted_plan(result_df)
    assert sorted(map(tuple, result_df.collect())) == [
        brute_force_match_url(*p, rules) for p in pages
    ]


def test_empty_pages_or_rules_block_nothing(spark):
    assert (
        apply_url_rules(
            table(spark, [], PAGE_SCHEMA), table(spark, URL_RULES, RULE_SCHEMA)
        ).collect()
        == []
    )
    result_df = apply_url_rules(
        table(spark, [(1, "http://a.test/")], PAGE_SCHEMA),
        table(spark, [], RULE_SCHEMA),
    )
    assert result_df.collect() == [(1, "a.test", "/", None, "allow")]


def test_cascade_levels_eliminate_false_positives(spark):
    universe = spark.range(40_000).selectExpr("id", "concat('key', id) AS key")
    cascade = build_cascade(universe.filter("id % 8 = 0"), universe, shrink=4)
    assert len(cascade.filters) >= 4 and cascade.nbytes < 2 * 5000
    membership_df = universe.withColumn(
        "listed", cascade.contains_each(array("key"))[0]
    )
    assert membership_df.filter("listed <> (id % 8 = 0)").count() == 0


def test_large_key_set_is_partitioned_into_cascades_within_size_limit(spark):
    universe = spark.range(8000).selectExpr("id", "concat('key', id) AS key")
    with session_settings(spark, {MAX_CASCADE_BYTES.setting: 1000}):
        cascades = list(build_cascades(universe.filter("id % 8 = 0"), universe))
    assert len(cascades) > 1 and max(cascade.nbytes for cascade in cascades) <= 1000
    match_count = sum(
        cascade.contains_each(array("key"))[0].cast("int") for cascade in cascades
    )
    assert (
        universe.withColumn("answers", match_count)
        .filter("answers <> int(id % 8 = 0)")
        .count()
        == 0
    )


def test_build_cascade_raises_when_size_limit_is_exceeded(spark):
    keys = spark.range(5000).selectExpr("string(id) AS key")
    with session_settings(spark, {MAX_CASCADE_BYTES.setting: 100}), pytest.raises(
        MemoryLimitExceeded
    ):
        build_cascade(keys, keys)
