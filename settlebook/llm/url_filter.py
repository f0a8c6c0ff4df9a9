"""URL filtering with association rules: token itemsets that predict blocked pages.

FP-growth mines frequent itemsets from the URLs labelled as blocked. Each itemset is then counted
over all labelled URLs and kept if it meets the support and confidence thresholds and no proper
subset has equal or higher confidence (Liu, Hsu and Ma, "Integrating classification and association
rule mining", 1998). Matching uses an inverted index, so a URL is only checked against rules that
share a token with it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.llm.common.arrays import lengths_to_offsets, expand_ranges
from settlebook.llm.common.tasks import slice_batches, with_computed
from settlebook.llm.urls import ALLOW, BLOCK, tokenize_url, with_matching_rule
from settlebook.operators.keyed import look_up
from settlebook.sources.folders import Folder
from settlebook.sources.scratch import materialize
from settlebook.tasks import Batches, map_batches

_RULES_FILE = "url_rules.json"


class MinedRule(NamedTuple):
    """An itemset matched by ``examples`` labelled URLs, ``blocked`` of them labelled 'block'."""

    tokens: tuple[str, ...]
    blocked: int
    examples: int

    @property
    def confidence(self) -> float:
        return self.blocked / self.examples


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and limits for rule mining.

    Attributes:
        min_support: Minimum fraction of blocked URLs that a rule must match.
        min_blocked: Minimum number of blocked matches, to avoid spurious rules on small samples.
        min_confidence: Minimum fraction of a rule's labelled matches that must be blocked.
        rule_tokens: Maximum tokens per rule.
        url_tokens: Maximum tokens per URL passed to FP-growth, chosen by highest block rate.
            Without this limit, duplicates of one long URL would make every subset of its tokens
            frequent. With it, there are at most 2**url_tokens / min_support itemsets for any
            input. Counting and matching still use all tokens.
    """

    min_support: float = 0.002
    min_blocked: int = 10
    min_confidence: float = 0.9
    rule_tokens: int = 3
    url_tokens: int = 10

    def __post_init__(self) -> None:
        if not 0 < self.min_support <= 1 or min(self.rule_tokens, self.url_tokens) < 1:
            raise ValueError(
                "min_support must be a positive share, and a rule needs a token"
            )


class RuleIndex:
    """An inverted index of token itemsets, each keyed by its first (rarest) token."""

    def __init__(self, rules: Sequence[tuple[str, ...]]):
        tokens = sorted({token for rule in rules for token in rule})
        token_ids = {token: i for i, token in enumerate(tokens)}
        width = max(map(len, rules), default=1)
        padded = [
            [token_ids[token] for token in (rule * width)[:width]] for rule in rules
        ]
        self._tokens = pa.array(tokens, pa.string())
        self._rules = np.array(padded, np.int64).reshape(-1, width)
        self._postings = np.argsort(self._rules[:, 0], kind="stable")
        self._starts = lengths_to_offsets(
            np.bincount(self._rules[:, 0], minlength=len(tokens))
        )

    def __len__(self) -> int:
        return len(self._rules)

    def matches(self, urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the URL and rule indices of all matches. Each URL is a list of distinct tokens."""
        token_ids = pc.index_in(urls.flatten(), self._tokens).fill_null(-1).to_numpy()
        url_idx = np.repeat(np.arange(len(urls)), urls.value_lengths().to_numpy())[
            token_ids >= 0
        ]
        token_ids = token_ids[token_ids >= 0]
        keys = np.sort(url_idx * len(self._tokens) + token_ids)
        hit, posting = expand_ranges(
            self._starts[token_ids], np.diff(self._starts)[token_ids]
        )
        url_idx = url_idx[hit]
        rule_idx = self._postings[posting]
        for next_tokens in self._rules.T[1:]:
            probe_keys = url_idx * len(self._tokens) + next_tokens[rule_idx]
            is_match = (
                keys.take(np.searchsorted(keys, probe_keys), mode="clip") == probe_keys
            )
            url_idx = url_idx[is_match]
            rule_idx = rule_idx[is_match]
        return url_idx, rule_idx


@dataclass(frozen=True)
class UrlFilter:
    """A URL filter backed by mined rules, sorted by descending confidence."""

    rules: tuple[MinedRule, ...]

    @classmethod
    def mine(
        cls, examples: DataFrame, config: MiningConfig = MiningConfig()
    ) -> UrlFilter:
        """Mine rules from all (url, verdict) rows, with 'block' as the positive class.

        Rows with a null verdict are skipped, duplicates are counted separately, and other columns
        are ignored. If no URLs are blocked, the filter has no rules.
        """
        labelled = examples.where(F.col("verdict").isNotNull())
        baskets = labelled.groupBy(tokenize_url("url").alias("tokens")).agg(
            F.count_if(F.col("verdict") == BLOCK).alias("blocked"),
            F.count("*").alias("examples"),
        )
        baskets = materialize(
            baskets.withColumn("basket", F.monotonically_increasing_id()), "urls"
        )
        n_blocked = baskets.agg(F.sum("blocked")).first()[0] or 0
        min_count = max(
            math.ceil(config.min_support * n_blocked), config.min_blocked, 1
        )
        rules = _count_rule_matches(
            _find_frequent_itemsets(baskets, min_count, config), baskets
        )
        return cls(_prune_rules(rules, config.min_confidence))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules to a directory as a human-readable JSON list."""
        Folder(spark, path).write_note(
            _RULES_FILE, [rule._asdict() for rule in self.rules]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UrlFilter:
        """Load saved rules from a directory."""
        if (saved := Folder(spark, path).read_note(_RULES_FILE)) is None:
            raise FileNotFoundError(f"no URL rules have been saved to {path}")
        return cls(
            tuple(
                MinedRule(**rule | {"tokens": tuple(rule["tokens"])}) for rule in saved
            )
        )

    def match(self, pages: DataFrame) -> DataFrame:
        """Add each url's first matching ``mined_rule`` and its ``confidence``, or nulls if none."""
        index = RuleIndex([rule.tokens for rule in self.rules])
        names = pa.array(
            [" ".join(sorted(rule.tokens)) for rule in self.rules], pa.string()
        )
        confidences = pa.array([rule.confidence for rule in self.rules], pa.float64())
        rules_bc = pages.sparkSession.sparkContext.broadcast(
            (index, names, confidences)
        )

        def find_first_matches(urls: pa.Array) -> list[pa.Array]:
            index, *columns = rules_bc.value
            first = np.full(len(urls), len(index))
            np.minimum.at(first, *index.matches(urls))
            return [
                column.take(pa.array(first, mask=first == len(index)))
                for column in columns
            ]

        match_schema = "mined_rule string, confidence double"
        return with_computed(
            pages, [tokenize_url("url")], match_schema, find_first_matches
        )

    def judge(self, pages: DataFrame, manual_rules: DataFrame) -> DataFrame:
        """Classify each row's url, adding a ``verdict`` and the columns that explain it.

        A match in ``manual_rules`` takes precedence (see ``with_matching_rule``). Otherwise a URL
        is blocked if it matches a mined rule, and allowed if not. A URL that is null or lacks
        ``://`` has no tokens and is allowed. URLs are never truncated, duplicate rows get the same
        verdict, and empty input stays empty. Added columns replace existing ones of the same name.
        """
        mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
        matched_df = self.match(with_matching_rule(pages, manual_rules))
        return matched_df.withColumn("verdict", F.coalesce("verdict", mined_verdict))


def _find_frequent_itemsets(
    baskets: DataFrame, min_count: int, config: MiningConfig
) -> list[tuple[str, ...]]:
    """Return itemsets found in at least ``min_count`` blocked URLs, each rarest token first."""
    tokens = baskets.select(
        "basket", "blocked", "examples", F.explode("tokens").alias("token")
    )
    frequent_tokens = (
        tokens.groupBy("token")
        .agg(F.sum("blocked").alias("unwanted"), F.sum("examples").alias("uses"))
        .where(F.col("unwanted") >= min_count)
        .selectExpr(
            "token", "-unwanted / uses AS order", "lpad(uses, 20, '0') || token AS item"
        )
    )
    top_k = F.slice(
        F.sort_array(F.collect_list(F.struct("order", "item"))), 1, config.url_tokens
    )
    weighted_df = (
        look_up(tokens.where("blocked > 0"), frequent_tokens, ["token"], "inner")
        .groupBy("basket", "blocked")
        .agg(top_k["item"].alias("items"))
    )
    transactions = materialize(
        _repeated(weighted_df, "blocked").select("items"), "transactions"
    )
    if not (n_transactions := transactions.count()):
        return []
    model = FPGrowth(minSupport=(min_count - 0.5) / n_transactions).fit(transactions)
    itemsets = model.freqItemsets.where(F.size("items") <= config.rule_tokens)
    decoded_df = itemsets.selectExpr(
        "transform(sort_array(items), item -> substring(item, 21))"
    )
    return sorted(tuple(tokens) for (tokens,) in decoded_df.collect())


def _repeated(df: DataFrame, count_col: str, chunk_size: int = 1 << 16) -> DataFrame:
    """Replicate rows, as FP-growth does not support weights. Large counts span multiple tasks."""
    chunks = df.withColumn(
        "made", F.explode(F.expr(f"sequence(0L, {count_col} - 1, {chunk_size})"))
    )
    copies = F.explode(F.expr(f"sequence(1, least({count_col} - made, {chunk_size}))"))
    return chunks.repartition(df.sparkSession.sparkContext.defaultParallelism).select(
        "*", copies
    )


def _count_rule_matches(
    candidates: Sequence[tuple[str, ...]], baskets: DataFrame
) -> list[MinedRule]:
    """Count the labelled URLs that match each candidate itemset."""
    index_bc = baskets.sparkSession.sparkContext.broadcast(RuleIndex(candidates))

    def count_matches(batches: Batches) -> Batches:
        totals = {
            name: np.zeros(len(index_bc.value), np.int64)
            for name in ("blocked", "examples")
        }
        for batch in slice_batches(batches):
            url_idx, rule_idx = index_bc.value.matches(batch["tokens"])
            for name, total in totals.items():
                np.add.at(total, rule_idx, batch[name].to_numpy()[url_idx])
        matched = np.flatnonzero(totals["examples"])
        yield pa.record_batch(
            {"rule": matched} | {name: total[matched] for name, total in totals.items()}
        )

    partial_counts = map_batches(
        baskets, count_matches, "rule long, blocked long, examples long"
    )
    sums = partial_counts.groupBy("rule").sum("blocked", "examples").collect()
    return [
        MinedRule(candidates[rule], blocked, examples)
        for rule, blocked, examples in sums
    ]


def _prune_rules(
    rules: Sequence[MinedRule], min_confidence: float
) -> tuple[MinedRule, ...]:
    """Drop low-confidence and redundant rules, and sort the rest by descending confidence."""
    confident = [rule for rule in rules if rule.confidence >= min_confidence]
    confidences = {frozenset(rule.tokens): rule.confidence for rule in confident}

    def is_redundant(rule: MinedRule) -> bool:
        sizes = range(1, len(rule.tokens))
        subsets = (
            frozenset(items)
            for size in sizes
            for items in combinations(rule.tokens, size)
        )
        return any(confidences.get(subset, -1) >= rule.confidence for subset in subsets)

    retained = (rule for rule in confident if not is_redundant(rule))
    return tuple(
        sorted(
            retained, key=lambda rule: (-rule.confidence, -rule.blocked, rule.tokens)
        )
    )
