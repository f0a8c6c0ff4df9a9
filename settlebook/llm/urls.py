"""URL parsing, tokenization, and matching against manual allow/block rules for hosts and paths."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.operators.keyed import look_up
from settlebook.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
_MATCHED_RULE_TYPE = "struct<rule: string, verdict: string>"


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host from the first ``://`` to ``/``, ``?`` or ``#``, else ''."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Return the path up to ``?`` or ``#``, or '' if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return a URL's distinct tokens: the site, plus each run of letters in host, path and query.

    Tokens are prefixed with their component, as in ``path:casino``. Digit runs are normalized to 0,
    since a number's value is rarely more informative than its presence.
    """

    def tokenize(component: str, group: int) -> Column:
        text = F.regexp_replace(F.lower(_extract_url_part(url, group)), "[0-9]+", "0")
        matches = F.regexp_extract_all(text, F.lit(r"\p{L}+|0"), 0)
        return F.transform(
            matches, lambda token: F.concat(F.lit(f"{component}:"), token)
        )

    site = F.array(F.concat(F.lit("site:"), extract_host(url)))
    tokens = F.concat(
        site, tokenize("host", 1), tokenize("path", 2), tokenize("query", 3)
    )
    return F.array_distinct(F.array_remove(tokens, "site:"))


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (host, path, verdict) tuples."""
    rule_type = pa.struct(dict.fromkeys(["host", "path", "verdict"], pa.string()))
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(rules, rule_type)))


def with_matching_rule(
    pages: DataFrame, rules: DataFrame, max_inline_rules: int = 64
) -> DataFrame:
    """Add the host and path of ``url``, plus the best matching ``rule`` and ``verdict``, if any.

    A rule is a (host, path, verdict) row. It matches URLs on its host or any subdomain by path
    prefix, and is named by host and path, e.g. ``example.org/es/``. The longest name takes
    precedence, then the longer host, then 'block'. A rule's null path is treated as empty, and
    rules without a host or verdict are ignored. The four added columns replace existing ones of the
    same name; all other columns are preserved.

    Up to ``max_inline_rules`` rules are inlined as one expression. Any longer list uses a join.
    """
    host = F.translate("host", ascii_uppercase, ascii_lowercase)
    path = F.coalesce("path", F.lit(""))
    rule = (
        F.struct(F.concat(host, path), "verdict")
        .cast(_MATCHED_RULE_TYPE)
        .alias("listed")
    )
    priority = F.array(F.length(host) + F.length(path), F.length(host)).alias("sizes")
    valid_df = rules.where((F.col("host") != "") & F.col("verdict").isNotNull())
    valid_df = valid_df.select(host, path, F.struct(priority, rule)).toDF(
        "host", "path", "choice"
    )

    columns = F.struct("*"), extract_host("url"), extract_path("url")
    parsed_df = pages.select(*columns).toDF("row", "host", "path")
    if len(rule_rows := valid_df.take(max_inline_rules + 1)) <= max_inline_rules:
        result_df = parsed_df.withColumn("listed", _first_matching_rule(rule_rows))
    else:
        result_df = look_up(
            parsed_df, _match_rules_by_join(parsed_df, valid_df), ["host", "path"]
        )
    new_cols = ["host", "path", "listed.rule", "listed.verdict"]
    passthrough = [
        name
        for name in pages.columns
        if name.lower() not in result_df.select(new_cols).columns
    ]
    return result_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough), *new_cols
    )


def _first_matching_rule(rules: list) -> Column:
    case_expr = F.when(F.lit(False), F.lit(None).cast(_MATCHED_RULE_TYPE))
    for host, path, choice in sorted(rules, key=lambda rule: rule.choice, reverse=True):
        host_matches = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        rule_struct = F.struct(*map(F.lit, choice.listed)).cast(_MATCHED_RULE_TYPE)
        case_expr = case_expr.when(
            host_matches & F.col("path").startswith(path), rule_struct
        )
    return case_expr


def _match_rules_by_join(parsed_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority rule, as ``listed``, for each host and path with a match.

    Each URL expands to (domain, prefix) join keys: its host and parent domains, each paired with
    the path truncated to every prefix length in that domain's rules. The cost per URL therefore
    depends on the number of distinct lengths, even for a site with a million rules.
    """
    max_depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0]
    domains = F.expr(
        f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
    )
    rules = rules.toDF("domain", "prefix", "choice")
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    url_domains = parsed_df.select(
        "host", "path", F.explode(F.array_distinct(domains)).alias("domain")
    )
    candidates = (
        look_up(url_domains, prefix_lengths, ["domain"], "inner")
        .select("host", "path", "domain", F.explode("lengths").alias("length"))
        .where(F.col("length") <= F.length("path"))
        .withColumn("prefix", F.left("path", "length"))
    )
    deduped_rules = rules.groupBy("domain", "prefix").agg(
        F.max("choice").alias("choice")
    )
    best_matches = (
        look_up(candidates, deduped_rules, ["domain", "prefix"], "inner")
        .groupBy("host", "path")
        .agg(F.max("choice")["listed"].alias("listed"))
    )
    return materialize(best_matches, "listed-urls")
