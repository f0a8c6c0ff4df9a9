"""Tests for URL rule matching against brute force, and for mined rules on held-out URLs."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from settlebook.llm import urls
from settlebook.llm.url_filter import MinedRule, MiningConfig, RuleIndex, UrlFilter
from settlebook.llm.urls import ALLOW, BLOCK
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    with_conflicting_columns,
)

# All URLs in this file are synthetic test data.
URL_RULES = [
    ("org", "/", ALLOW),
    ("Example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("a.example.org", "/e", ALLOW),
    ("test", None, ALLOW),
    ("test", "", BLOCK),
    (None, "/", BLOCK),
    ("", "", BLOCK),
    ("net", "/", None),
]
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("https://example.org/en/125", "example.org", "/en/125", "example.org/en/1", BLOCK),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("https://a.example.org/es/", "a.example.org", "/es/", "a.example.org/e", ALLOW),
    ("https://example.org?to=/es/", "example.org", "", None, None),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("x\n://\u00c9.test#/a://b", "\u00c9.test", "", "test", BLOCK),
    ("http://example.net/a\nb://c", "example.net", "/a\nb://c", None, None),
    ("file:///es/", "", "/es/", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
    (
        f"http://{'a.' * 50_000}org/{'b/' * 50_000}",
        f"{'a.' * 50_000}org",
        f"/{'b/' * 50_000}",
    )
    + ("org/", ALLOW),
]


def make_pages_df(spark, page_urls):
    return spark.createDataFrame([(url,) for url in page_urls], "url string")


def make_examples_df(spark, rows):
    return spark.createDataFrame(rows, "url string, verdict string")


def labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate URLs labelled BLOCK for one site or for 'free' with 'poker', with 2% label noise."""
    rng, rows = Random(seed), []
    for _ in range(count):
        site = rng.choice(["news", "news", "news", "shop", "wiki", "club", "pills"])
        words = rng.sample(["free", "poker", "books", "rules", "maps"], 2)
        is_blocked = (site == "pills" or {*words} == {"free", "poker"}) != (
            rng.random() < 0.02
        )
        url = f"https://{site}.example/{words[0]}-{words[1]}/{rng.randrange(10**6)}"
        rows.append((url, BLOCK if is_blocked else ALLOW))
    return rows


@pytest.fixture(scope="module")
def mined(spark) -> UrlFilter:
    return UrlFilter.mine(
        with_conflicting_columns(make_examples_df(spark, labelled_urls(1, 3000)))
    )


@pytest.mark.parametrize("inline_rules", [0, 64])
def test_inline_and_join_matching_select_longest_rule(spark, inline_rules):
    pages_df = make_pages_df(spark, (case[0] for case in CASES))
    result_df = urls.with_matching_rule(
        pages_df, urls.create_rules_df(spark, URL_RULES), inline_rules
    )
    assert collect_row_counts(result_df) == Counter(CASES)


def test_many_rules_for_one_host_do_not_cause_join_explosion(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rules_df = spark.range(0, 100_000, 2).selectExpr(
        "'big.example' AS host", "'/' || id || '/' AS path", "'block' AS verdict"
    )
    pages_df = spark.range(100_000).selectExpr(
        "id", "'http://m.big.example/' || id || '/x' AS url"
    )
    counts_df = (
        urls.with_matching_rule(pages_df, rules_df)
        .groupBy(F.col("id") % 2, "verdict")
        .count()
    )
    assert collect_row_counts(counts_df) == {
        (0, BLOCK, 50_000): 1,
        (1, None, 50_000): 1,
    }


def test_tokens_are_prefixed_with_url_component(spark):
    pages_df = make_pages_df(spark, ["http://Go-go.example/Go/2024x?go=7#end", None])
    assert [row[0] for row in pages_df.select(urls.tokenize_url("url")).collect()] == [
        ["site:go-go.example", "host:go", "host:example", "path:go", "path:0", "path:x"]
        + ["query:go", "query:0"],
        [],
    ]


TOKENS = st.lists(st.sampled_from("abcdef"), unique=True)


@given(st.lists(TOKENS.filter(len).map(tuple)), st.lists(TOKENS))
def test_rule_index_matches_brute_force(rules, tokenized_urls):
    matches = RuleIndex(rules).matches(
        pa.array([[], *tokenized_urls], pa.list_(pa.string()))[1:]
    )
    assert sorted(zip(*matches)) == [
        (url_idx, rule_idx)
        for url_idx, url_tokens in enumerate(tokenized_urls)
        for rule_idx, rule_tokens in enumerate(rules)
        if {*rule_tokens} <= {*url_tokens}
    ]


def test_mined_rules_match_brute_force_itemset_counts(spark, mined):
    totals, blocked = Counter(), Counter()
    labelled_df = make_examples_df(spark, labelled_urls(1, 3000)).select(
        urls.tokenize_url("url"), "verdict"
    )
    for tokens, verdict in labelled_df.collect():
        itemsets = [
            frozenset(items)
            for size in (1, 2, 3)
            for items in combinations(tokens, size)
        ]
        totals.update(itemsets)
        blocked.update(itemsets if verdict == BLOCK else [])
    candidates = {
        items: n / totals[items]
        for items, n in blocked.items()
        if n >= max(10, 0.9 * totals[items])
    }
    expected = {
        (items, blocked[items], totals[items])
        for items, confidence in candidates.items()
        if not any(
            subset < items and candidates[subset] >= confidence for subset in candidates
        )
    }
    assert {(frozenset(rule.tokens), *rule[1:]) for rule in mined.rules} == expected


def test_mined_rules_classify_held_out_urls_when_no_explicit_rule_matches(spark, mined):
    holdout_df = make_examples_df(spark, labelled_urls(2, 2000)).toDF("url", "label")
    result_df = mined.judge(
        holdout_df, urls.create_rules_df(spark, [("pills.example", "/maps", ALLOW)])
    )
    rows = result_df.collect()
    is_correct = [row.verdict == row.label for row in rows if row.rule is None]
    assert sum(is_correct) / len(is_correct) > 0.96
    assert {(row.verdict, row.confidence >= 0.9) for row in rows if row.rule} == {
        (ALLOW, True)
    }
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()

    paths = ["poker/free", "poker", "free"]
    other_host_df = mined.match(
        make_pages_df(spark, (f"http://other.test/{path}" for path in paths))
    )
    assert [row.mined_rule for row in other_host_df.collect()] == [
        "path:free path:poker",
        None,
        None,
    ]


def test_duplicated_long_url_does_not_yield_a_rule_per_token_subset(spark):
    long_url = "http://spam.test/" + "/".join(
        a + b for a, b in combinations("abcdefghijklmno", 2)
    )
    examples_df = spark.range(210_000).select(
        F.when(F.col("id") % 3 == 0, long_url)
        .otherwise("http://good.test/")
        .alias("url"),
        F.when(F.col("id") % 3 == 0, BLOCK).otherwise(ALLOW).alias("verdict"),
    )
    rules = UrlFilter.mine(examples_df, MiningConfig(url_tokens=8)).rules
    assert len(rules) == 8 and {
        (len(tokens), *counts) for tokens, *counts in rules
    } == {(1, 70_000, 70_000)}


@pytest.mark.parametrize(
    "rows", [[], [(None, BLOCK), ("http://a.test/", None), ("", ALLOW)] * 20]
)
def test_mines_no_rules_without_valid_examples(spark, rows):
    url_filter = UrlFilter.mine(make_examples_df(spark, rows))
    result_df = url_filter.judge(
        make_examples_df(spark, rows), urls.create_rules_df(spark, [])
    )
    assert url_filter.rules == () and [row.verdict for row in result_df.collect()] == [
        ALLOW
    ] * len(rows)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    url_filter = UrlFilter((MinedRule(("host:net",), 10, 10),))
    pages_df = with_conflicting_columns(
        make_pages_df(spark, (case[0] for case in CASES))
    )
    pages_df = pages_df.selectExpr(
        "*", "1 AS Host", "2 AS verdict", "3 AS confidence", "4 AS listed"
    )
    result_df = url_filter.judge(pages_df, urls.create_rules_df(spark, URL_RULES))
    output_columns = ["host", "path", "rule", "verdict", "mined_rule", "confidence"]
    assert result_df.columns == ["url", *CONFLICTING_COLUMNS, "listed", *output_columns]
    expected = [
        case[4] or (BLOCK if case[1] == "example.net" else ALLOW) for case in CASES
    ]
    assert [row.verdict for row in result_df.collect()] == expected


def test_save_and_load_round_trip(spark, mined, tmp_path):
    mined.save(spark, str(tmp_path))
    assert UrlFilter.load(spark, str(tmp_path)) == mined
