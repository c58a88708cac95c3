"""Tests for URL allow/block rules. All URLs are synthetic."""

import random

from pyspark.sql.functions import concat, lit, spark_partition_id

from repeatbuyer.llm import queries
from repeatbuyer.llm.url_rules import RULE_SCHEMA, apply_url_rules
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_ordered_by_id, read_rows, run_duckdb_query

URLS_SCHEMA = "id bigint, url string"

EXPECTED_BY_URL = {
    "ftp://WWW.Example.com/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://\xc9.net:80/es/": ("\xc9.net:80", "/es/", None, "allow"),
    "x://net/fr/\n/?to=http://com/": ("net", "/fr/\n/", "net/fr/", "block"),
    "file:///es/": ("", "/es/", None, "allow"),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_verdicts_for_edge_case_urls(spark, data_with):
    data_dir = data_with(
        pages=[(i, url, None) for i, url in enumerate(EXPECTED_BY_URL)]
    )
    verdicts = collect_ordered_by_id(
        queries.url_verdicts(spark, data_dir), "host", "path", "rule", "verdict"
    )
    assert verdicts == list(EXPECTED_BY_URL.values())


def test_url_verdicts_matches_reference_sql(spark, small_data, data_with):
    urls = [*EXPECTED_BY_URL, "http://" + "a." * 50_000 + "net/es/" + "b" * 100_000]
    data_dir = data_with(
        pages=read_rows(small_data, "pages") + [(None, u, "") for u in urls] * 2
    )
    expected = run_duckdb_query(data_dir, queries.URL_VERDICTS_SQL)
    assert_same_rows(queries.url_verdicts(spark, data_dir), expected)


def test_rule_selection_matches_brute_force(spark, configure):
    configure({"spark.sql.shuffle.partitions": "23"})
    rng = random.Random(5)

    def generate_host_path():
        labels = ["a", "b", "ab", "a-b", "\xe9", "\U0001f600"]
        host = ".".join(rng.choices(labels, k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path()) for _ in range(400)
    ]
    host_paths = [generate_host_path() for _ in range(2_000)] + [("a.b", "/xy")] * 1_000

    def get_expected_verdict(host, path):
        matching_rules = [
            (
                len(domain + path_prefix),
                len(domain),
                action == "block",
                domain + path_prefix,
                action,
            )
            for action, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return max(matching_rules, default=(None, "block"))[-2:]

    invalid_rules = [("block", None, "/"), (None, "a", "/xyxyxy"), ("maybe", "b", "/")]
    urls_df = make_df(
        spark,
        list(enumerate(f"http://{host}{path}" for host, path in host_paths)),
        URLS_SCHEMA,
    )
    result_df = apply_url_rules(
        urls_df, make_df(spark, rules * 2 + invalid_rules, RULE_SCHEMA), default="block"
    )
    assert collect_ordered_by_id(result_df, "rule", "verdict") == [
        get_expected_verdict(*host_path) for host_path in host_paths
    ]


def test_skewed_host_is_spread_across_partitions_with_its_rules(spark, configure):
    configure({"spark.sql.shuffle.partitions": "10"})
    urls_df = spark.range(20_000).withColumn(
        "url", concat(lit("http://hot.org/"), "id")
    )
    result_df = apply_url_rules(
        urls_df, make_df(spark, [("block", "ORG", None)], RULE_SCHEMA)
    )
    partition_counts = (
        result_df.groupBy(spark_partition_id(), "verdict").count().collect()
    )
    assert {row.verdict for row in partition_counts} == {"block"}
    assert max(row["count"] for row in partition_counts) < 4_000


def test_uses_default_verdict_when_rules_are_empty(spark):
    result_df = apply_url_rules(
        make_df(spark, [(1, "http://a/")], URLS_SCHEMA), make_df(spark, [], RULE_SCHEMA)
    )
    assert collect_ordered_by_id(result_df, "rule", "verdict") == [(None, "allow")]
