"""Tests that the Bloom filter cascade is exact over its key universe and URL verdicts match brute-force evaluation."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import create_df, with_colliding_columns
from tests.support.compare import to_multiset
from tieout.llm.bloom_cascade import build_cascade
from tieout.llm.url_filter import apply_url_rules

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"


def brute_force_verdict(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for verdict, host_suffix, path_prefix in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).select(
        "id", col("id").cast("string").alias("key")
    )
    is_member = col("id") % 20 == 0
    cascade = build_cascade(universe_df.filter(is_member), universe_df)
    assert len(cascade.levels) > 2
    assert (
        universe_df.filter(cascade.levels[0].may_hold(col("key")) != is_member).count()
        > 0
    )
    assert universe_df.filter(cascade.holds(col("key")) != is_member).count() == 0
    assert sum(8 * len(level.words) for level in cascade.levels) < 2.5 * 3000
    with pytest.raises(ValueError, match="max_bytes"):
        build_cascade(universe_df.filter(is_member), universe_df, max_bytes=1000)


def test_verdicts_match_brute_force_without_a_join(spark):
    rng = random.Random(1)

    def random_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(
                ["a", "b", "ab", "net", "org", "é"], k=rng.randint(1, max_labels)
            )
        )

    def random_path(max_segments: int) -> str:
        return "".join(
            rng.choices(["/", "/en", "/e", "/EN/"], k=rng.randint(0, max_segments))
        )

    rules = [
        (rng.choice(["allow", "block"]), random_host(3), random_path(2))
        for _ in range(60)
    ]
    rules += [("allow", "tie.example", "/"), ("block", "tie.example", "/")]
    urls = [
        f"https://{random_host(4)}{random_path(3)}{rng.choice(['', '?q=/en', '#/en'])}"
        for _ in range(1500)
    ]
    urls += [
        None,
        "",
        "net/en",
        "://",
        "x://A.NET:80/",
        "HTTP://É.A.Net/EN/",
        "a?b=http://a.org/e",
        "x://tie.example/",
    ]
    urls += ["http://" + "a." * 20_000 + "net" + "/en" * 20_000, "http://a.net\n/en"]
    pages = [*enumerate(urls), (None, urls[0]), (1, urls[1])]

    ignored_rules = [("block", None, "/"), (None, "net", "/"), ("block", "", "")]
    actual_df = apply_url_rules(
        with_colliding_columns(create_df(spark, pages, PAGES)),
        create_df(spark, rules + ignored_rules, RULES),
    )
    assert to_multiset(actual_df) == to_multiset(
        [(page_id, *brute_force_verdict(url, rules)) for page_id, url in pages]
    )
    assert not re.search(
        "Join|Exchange|Python|Arrow",
        actual_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    page_df = create_df(spark, [(1, "http://a.net")], PAGES)
    host_rule_df = create_df(spark, [("block", "NET", None)], RULES)
    assert apply_url_rules(page_df, host_rule_df).collect() == [
        (1, "a.net", "", "net", "block")
    ]
    assert apply_url_rules(page_df.limit(0), host_rule_df).collect() == []
    assert apply_url_rules(
        page_df, host_rule_df.limit(0), default="block"
    ).collect() == [(1, "a.net", "", None, "block")]
    with pytest.raises(ValueError, match="2 rules"):
        apply_url_rules(
            page_df,
            create_df(spark, [("maybe", "net", "/"), ("block", "net", "en")], RULES),
        )
