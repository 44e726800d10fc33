import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from depotwatch.llm import url_rules
from depotwatch.llm.queries import URL_RULES
from depotwatch.llm.url_rules import RULE_SCHEMA, apply_url_rules
from depotwatch.operators.skew import GROUP_ROWS_SETTING
from tests.llm.support import collect_sorted


def judge(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(
        list(enumerate(urls)), "page_id BIGINT, url STRING"
    )
    return apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), **options
    )


def session_with_range_settings(spark, num_partitions, rules_per_host=1000):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set(GROUP_ROWS_SETTING, rules_per_host)
    return session


@pytest.mark.parametrize("rules_per_host", [0, 1000])
def test_parses_urls_and_applies_rules(spark, rules_per_host):
    cases = {
        "https://WWW.Example.NET/en/1?x=/de/#top": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?next=/en/": ("example.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "a://É.org/fr/b://example.com/de/\n": (
            "É.org",
            "/fr/b://example.com/de/\n",
            "org/fr/",
            "allow",
        ),
        f"http://{'a.' * 50_000}net/": ("a." * 50_000 + "net", "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_sorted(
        judge(
            session_with_range_settings(spark, 2, rules_per_host),
            list(cases),
            URL_RULES,
        ),
        "page_id",
    )
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in rows
    } == cases


def test_host_normalization_prevents_rule_bypass(spark):
    hosts = [
        "example.com:8080",
        "someone@example.com",
        "a@b@Example.com.:80",
        "example.com.",
        "example.com@b.org",
    ]
    rows = collect_sorted(
        judge(
            spark, [f"http://{host}/de/" for host in hosts], URL_RULES, bare_hosts=True
        ),
        "page_id",
    )
    assert [(row["host"], row["verdict"]) for row in rows] == [
        ("example.com", "block")
    ] * 4 + [("b.org", "allow")]


@pytest.mark.parametrize("rules_per_host", [0, 5, 1000])
def test_sweep_matches_brute_force(spark, rules_per_host):
    rng = random.Random(4)

    def generate_host_and_path():
        host = ".".join(
            rng.choices(
                ["a", "b", "a-b", "ab", "é", "😀", "\uffee"], k=rng.randint(1, 3)
            )
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [generate_host_and_path() for _ in range(1500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        expected.append(max(matching_rules, default=(None, "block"))[-2:])
    urls = [f"http://{host}{path}" for host, path in url_parts]
    result_df = judge(
        session_with_range_settings(spark, 13, rules_per_host),
        urls,
        rules,
        default="block",
    )
    assert [
        (row["rule"], row["verdict"]) for row in collect_sorted(result_df, "page_id")
    ] == expected


@pytest.mark.parametrize("rules_per_host", [0, 1000])
def test_handles_conflicting_invalid_and_empty_rules(spark, rules_per_host):
    spark = session_with_range_settings(spark, 2, rules_per_host)
    rules = [("A.org", None, "allow"), ("a.org", "", "block"), ("a.org", "", "allow")]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("b.org", "/", None),
        ("b#/.org", "", "block"),
    ]
    rows = collect_sorted(
        judge(spark, ["http://a.org", "http://b.org/", None], rules), "page_id"
    )
    assert [(row["rule"], row["verdict"]) for row in rows] == [
        ("a.org", "block"),
        (None, "allow"),
        (None, "allow"),
    ]
    assert [row.verdict for row in judge(spark, ["http://a.org"], []).collect()] == [
        "allow"
    ]


@pytest.mark.parametrize("label_length", [3, 300])
def test_skewed_host_is_split_across_partitions_with_rules_replicated(
    spark, label_length
):
    result_df = judge(
        session_with_range_settings(spark, 8),
        [f"http://{'w' * label_length}.example.net/en/"] * 4000,
        URL_RULES,
    )
    rows = result_df.select("rule", F.spark_partition_id().alias("task")).collect()
    assert [row.rule for row in rows] == ["example.net/en/"] * 4000
    assert max(Counter(row.task for row in rows).values()) < 1200


def test_large_rule_set_for_one_host_is_split_across_partitions(spark, monkeypatch):
    original_sweep = url_rules._sweep

    def bounded_sweep(batches):
        batches = list(batches)
        if sum(len(batch["rule"].drop_null()) for batch in batches) > 1500:
            raise MemoryError
        return original_sweep(batches)

    monkeypatch.setattr(url_rules, "_sweep", bounded_sweep)
    rules = [
        ("example.com", f"/user/{user_id}/", "block") for user_id in range(0, 8000, 2)
    ]
    rules += [("com", "/user/", "allow"), ("www.example.com", "/user/0/", "allow")]
    urls = [f"http://www.example.com/user/{user_id}/page" for user_id in range(8000)]
    expected = [
        "com/user/" if user_id % 2 else f"example.com/user/{user_id}/"
        for user_id in range(1, 8000)
    ]
    rows = collect_sorted(
        judge(session_with_range_settings(spark, 8), urls, rules), "page_id"
    )
    assert [row["rule"] for row in rows] == ["www.example.com/user/0/", *expected]
