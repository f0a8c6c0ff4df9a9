"""Match unreferenced lump-sum payments to the unpaid orders they settle.

This is a subset-sum search, and it is exact for any amount and any number of orders. Spark
aggregates a payment's candidate orders into distinct amounts. Each search covers a bucket of one
customer's payments for one day against one country's debts, which spreads high-volume accounts
across many tasks.

Each payment gets a limited search budget per task. Unresolved payments are split into subproblems
by branching on their largest debts. Later rounds distribute these across all tasks and split them
again if needed. A payment's subproblems are pruned as soon as two solutions have been found, and
never earlier.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from settlebook.analytics.subset_sums import (
    MULTIPLE_SOLUTIONS,
    MAX_TABLE_RUNS,
    Subproblem,
    split_subproblem,
    count_subsets,
    find_unique_subset,
)
from settlebook.functions.dates import posted_day
from settlebook.functions.money import cents, from_cents
from settlebook.functions.names import customer_code, is_unreferenced
from settlebook.operators.keyed import look_up, union_tables
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.session import get_shuffle_partitions
from settlebook.sources.scratch import ScratchSpace, materialize
from settlebook.tasks import Batches, map_batches
from settlebook.terms import BATCH_ORDER, PAYMENT

log = logging.getLogger(__name__)

_CUSTOMER_DAY_KEYS = ["customer_code", "booked_date"]
_TARGET_KEYS = [*_CUSTOMER_DAY_KEYS, "paid"]
_DEBTOR_KEYS = [*_CUSTOMER_DAY_KEYS, "country"]

# A row holds solutions for a paid amount, or an unresolved subproblem over the first ``free`` debts.
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "customer_code": pa.string(),
        "booked_date": pa.date32(),
        "country": pa.string(),
        "paid": pa.int64(),
        "rest": pa.int64(),
        "ways": pa.int32(),
        "parts": pa.list_(pa.int64()),
        "free": pa.int32(),
        "off_centre": pa.float64(),
    }
)

_AMOUNTS_PER_SEARCH = 64
_SUBPROBLEMS_PER_SPLIT = 16


@dataclass(frozen=True)
class SearchBudget:
    """A task's memory and time limits for one subproblem. Neither affects the results."""

    table_runs: int = MAX_TABLE_RUNS
    steps: int = 1 << 23


def unpaid_orders(reconciliation: DataFrame, lines: DataFrame) -> DataFrame:
    """Return sales with an outstanding balance and no booked payment, with their first posting date."""
    unpaid = materialize(
        reconciliation.where("principal > 0 AND delta > 0 AND sale = 0").select(
            *BATCH_ORDER, "customer_code", "delta"
        )
    )
    posting_dates = lines.select(*BATCH_ORDER, "posted_date")
    return (
        look_up(posting_dates, unpaid, BATCH_ORDER, "inner")
        .groupBy(*unpaid.columns)
        .agg(F.min(posted_day()).alias("posted"))
    )


def plan_searches(payments: DataFrame, owed: DataFrame) -> DataFrame:
    """Return one row per search: customer, day, country, ``debts`` and a bucket of ``paid`` amounts."""
    amounts = payments.select(*_TARGET_KEYS).distinct()
    bucket_counts = amounts.groupBy(*_CUSTOMER_DAY_KEYS).agg(
        F.ceil(F.count("*") / _AMOUNTS_PER_SEARCH).alias("shares")
    )
    target_buckets = (
        look_up(amounts, bucket_counts, _CUSTOMER_DAY_KEYS)
        .groupBy(
            *_CUSTOMER_DAY_KEYS, F.pmod(F.xxhash64("paid"), "shares").alias("share")
        )
        .agg(F.collect_list("paid").alias("paid"))
    )
    num_partitions = get_shuffle_partitions(payments.sparkSession)
    return target_buckets.join(_debts(owed), _CUSTOMER_DAY_KEYS).repartition(
        num_partitions, *_DEBTOR_KEYS, "share"
    )


def _debts(owed: DataFrame) -> DataFrame:
    """Collect sorted (amount, order count) pairs per customer, day and country.

    The array length is bounded by the day's largest payment in cents, regardless of order volume.
    """
    order_counts = owed.groupBy(*_DEBTOR_KEYS, "cents").agg(
        F.sum("copies").alias("copies")
    )
    debts = F.sort_array(F.collect_list(F.array("cents", "copies")))
    return order_counts.groupBy(*_DEBTOR_KEYS).agg(debts.alias("debts"))


def _search(
    debts: list, subproblems: list[dict], effort: SearchBudget
) -> Iterator[dict]:
    """Yield each subproblem's solutions, or its child subproblems if it exceeds the budget."""
    counts = count_subsets(
        debts,
        [problem["rest"] for problem in subproblems],
        effort.table_runs,
        effort.steps,
    )
    for problem, count in zip(subproblems, counts):
        if count is None:
            num_free, children = split_subproblem(
                debts,
                Subproblem(*map(problem.get, Subproblem._fields)),
                _SUBPROBLEMS_PER_SPLIT,
            )
            midpoint = (
                sum(amount * num_orders for amount, num_orders in debts[:num_free]) / 2
            )
            for child in children:
                yield problem | child._asdict() | {
                    "free": num_free,
                    "off_centre": abs(child.rest - midpoint),
                }
        elif count * problem["ways"] == 1:
            yield problem | {
                "parts": sorted(
                    problem["parts"] + find_unique_subset(debts, problem["rest"])
                )
            }
        elif count:
            yield problem | {"ways": MULTIPLE_SOLUTIONS}


def _run_searches(batches: Batches, effort: SearchBudget) -> Batches:
    for batch in batches:
        debtors = batch.select(_DEBTOR_KEYS).to_pylist()
        output_rows = []
        for debtor, debts, subproblems in zip(debtors, batch["debts"], batch["asked"]):
            results = _search(
                list(map(tuple, debts.as_py())), subproblems.as_py(), effort
            )
            output_rows += (debtor | result for result in results)
        yield pa.RecordBatch.from_pylist(output_rows, _SEARCH_RESULT_SCHEMA)


def search_rounds(
    payments: DataFrame,
    owed: DataFrame,
    effort: SearchBudget,
    store: Callable[[DataFrame, str], DataFrame] = materialize,
) -> Iterator[DataFrame]:
    """Yield the cumulative results after each round, until no unresolved subproblems remain."""
    num_partitions = get_shuffle_partitions(payments.sparkSession)
    search_fn = partial(_run_searches, effort=effort)

    def run_round(
        searches: DataFrame, debts_expr: str, subproblems_expr: str
    ) -> DataFrame:
        inputs = searches.selectExpr(
            *_DEBTOR_KEYS, f"{debts_expr} AS debts", f"{subproblems_expr} AS asked"
        )
        return map_batches(inputs, search_fn, from_arrow_schema(_SEARCH_RESULT_SCHEMA))

    root_expr = "struct(cents AS paid, cents AS rest, 1 AS ways, CAST(array() AS array<long>) AS parts)"
    results = run_round(
        plan_searches(payments, owed), "debts", f"transform(paid, cents -> {root_expr})"
    )
    # Run the smallest subproblems first to keep the backlog short; on ties, prefer the most promising.
    priority_window = Window.partitionBy(*_TARGET_KEYS).orderBy(
        "free", "off_centre", "country", *Subproblem._fields
    )
    debts = None
    while True:
        yield (results := store(results, "lumps"))
        solutions = results.where("free IS NULL")
        unresolved = results.where("free IS NOT NULL")
        if not (num_unresolved := unresolved.count()):
            return
        log.info("%d cases of lump payments are open", num_unresolved)
        debts = debts or store(
            _debts(owed.join(unresolved, _DEBTOR_KEYS, "left_semi")), "debts"
        )
        ambiguous = (
            solutions.groupBy(*_TARGET_KEYS)
            .agg(F.sum("ways").alias("sets"))
            .where("sets > 1")
        )
        pending = unresolved.join(ambiguous, _TARGET_KEYS, "left_anti")
        ranked = pending.withColumn(
            "is_due", F.row_number().over(priority_window) <= 4 * num_partitions
        )
        scheduled = (
            ranked.where("is_due")
            .join(debts, _DEBTOR_KEYS)
            .repartition(num_partitions, *_TARGET_KEYS, "rest")
        )
        round_results = run_round(
            scheduled, "slice(debts, 1, free)", "array(struct(paid, rest, ways, parts))"
        )
        results = union_tables(
            solutions, ranked.where("NOT is_due").drop("is_due"), round_results
        )


def _find_subset_matches(
    payments: DataFrame,
    unpaid: DataFrame,
    before: int,
    after: int,
    effort: SearchBudget,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return one row per paid amount with a matching subset; ``parts`` is set only if it is unique."""
    daily_max_payments = payments.groupBy(*_CUSTOMER_DAY_KEYS).agg(
        F.max("paid").alias("most")
    )
    date_range = F.sequence(F.date_sub("posted", after), F.date_add("posted", before))
    debts = (
        look_up(
            unpaid,
            payments.select("customer_code").distinct(),
            ["customer_code"],
            "left_semi",
        )
        .groupBy("customer_code", "country", "posted", "cents")
        .agg(F.count("*").alias("copies"))
        .withColumn("booked_date", F.explode(date_range))
    )
    owed = look_up(debts, daily_max_payments, _CUSTOMER_DAY_KEYS, "inner").where(
        F.col("cents") <= F.col("most")
    )
    rounds = search_rounds(payments, owed, effort, scratch.materialize)
    results = next(rounds)
    for next_results in rounds:
        scratch.free(results)
        results = next_results
    return results.groupBy(*_TARGET_KEYS).agg(
        F.min("country").alias("country"),
        F.when(F.sum("ways") == 1, F.min("parts")).alias("parts"),
    )


def _expand_order_matches(
    payment_matches: DataFrame, unpaid: DataFrame, before: int, after: int
) -> DataFrame:
    """Return one row per lump sum and order; ``rivals`` counts the payments sharing that match."""
    date_range = F.sequence(
        F.date_sub("booked_date", before), F.date_add("booked_date", after)
    )
    subset_amounts = (
        payment_matches.where(F.size("parts") > 0)
        .groupBy(*_TARGET_KEYS, "country", "parts")
        .agg(F.count("*").alias("rivals"))
        .select(*_TARGET_KEYS, "country", "rivals", F.explode("parts").alias("cents"))
        .withColumn("posted", F.explode(date_range))
    )
    return look_up(
        unpaid, subset_amounts, ["customer_code", "country", "posted", "cents"], "inner"
    )


def match_lump_payments(
    unpaid: DataFrame,
    bookings: DataFrame,
    days_before: int = 14,
    days_after: int = 2,
    rules: Rules = DEFAULT_RULES,
    effort: SearchBudget = SearchBudget(),
) -> DataFrame:
    """Match unreferenced payments to subsets of orders that sum to the exact payment amount.

    The orders must belong to the payer, share one country, and be posted between ``days_before``
    days before and ``days_after`` days after the booking. Every unreferenced payment gets a status.
    'matched' (two or more orders) and 'single_order' produce one row per order. The other statuses
    produce a single row without an order:

    * 'ambiguous': multiple subsets match, which is common for high-volume accounts;
    * 'contested': another payment matches some of the same orders;
    * 'no_match': no subset matches;
    * 'no_customer', 'undated' or 'no_amount': the payment has no name, date or positive amount.
    """
    invalid_reason = (
        F.when(F.col("customer_code").isNull(), "no_customer")
        .when(F.col("booked_date").isNull(), "undated")
        .when(F.coalesce("paid", F.lit(0)) <= 0, "no_amount")
    )
    payments = materialize(
        bookings.where((F.col("doc_type") == PAYMENT) & is_unreferenced(rules))
        .select(
            "row_seq", customer_code().alias("customer_code"), "booked_date", "amount"
        )
        .withColumn("paid", cents("amount"))
    )
    unpaid = materialize(unpaid.withColumn("cents", cents("delta")).drop("delta"))
    with ScratchSpace() as scratch:
        valid_payments = payments.where(invalid_reason.isNull())
        subset_matches = _find_subset_matches(
            valid_payments, unpaid, days_before, days_after, effort, scratch
        )
        payment_matches = materialize(look_up(payments, subset_matches, _TARGET_KEYS))
    order_matches = materialize(
        _expand_order_matches(payment_matches, unpaid, days_before, days_after)
    )

    payments_per_order = order_matches.groupBy(*BATCH_ORDER).agg(
        F.sum("rivals").alias("demand")
    )
    match_stats = (
        order_matches.join(payments_per_order, list(BATCH_ORDER))
        .groupBy(*_TARGET_KEYS)
        .agg(F.count("*").alias("order_count"), F.max("demand").alias("demand"))
    )
    status = (
        invalid_reason.when(F.col("country").isNull(), "no_match")
        .when(F.col("parts").isNull(), "ambiguous")
        .when(F.col("demand") > 1, "contested")
        .when(F.col("order_count") == 1, "single_order")
        .otherwise("matched")
    )
    classified = look_up(payment_matches, match_stats, _TARGET_KEYS).select(
        *payments.columns, status.alias("status"), "order_count"
    )
    has_orders = F.col("status").isin("matched", "single_order")
    result = union_tables(
        classified.where(has_orders).join(order_matches, _TARGET_KEYS),
        classified.where(~has_orders),
    )
    owed = from_cents(F.col("cents")).alias("owed")
    return result.select(
        "row_seq",
        *_CUSTOMER_DAY_KEYS,
        "amount",
        "status",
        "order_count",
        *BATCH_ORDER,
        owed,
    )
