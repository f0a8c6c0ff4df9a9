"""Validate that journals balance and tie out to the statement, and post corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import MONEY, total
from settlebook.operators.fees import drop_total_rows
from settlebook.operators.journals import (
    CLEARING,
    CORRECTION,
    JOURNAL_KEY,
    build_clearing_lines,
    to_journal_lines,
)
from settlebook.operators.keyed import union_tables
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.terms import BATCH, FEE_JOURNAL, IS_REVENUE, PAYMENT_JOURNAL


class UnbalancedJournalError(RuntimeError):
    """Raised when a journal's debits do not equal its credits."""


def compute_journal_balances(lines: DataFrame) -> DataFrame:
    """Return the line count, debit and credit totals, and balanced flag per batch and journal."""
    return (
        lines.groupBy(*JOURNAL_KEY)
        .agg(
            F.count("*").alias("line_count"),
            total("debit"),
            total("credit"),
        )
        .withColumn("balanced", F.col("debit") == F.col("credit"))
    )


def require_balanced(lines: DataFrame) -> None:
    """Raise ``UnbalancedJournalError`` unless every journal of every batch balances."""
    unbalanced = compute_journal_balances(lines).where(~F.col("balanced")).first()
    if unbalanced:
        raise UnbalancedJournalError(
            f"{unbalanced.journal} of {unbalanced.batch_label} ({unbalanced.country}) has debits of "
            f"{unbalanced.debit} and credits of {unbalanced.credit}"
        )


def compute_control_targets(fee_summary: DataFrame) -> DataFrame:
    """Compute expected clearing amounts: prices and promotions for JE1, the rest for JE2."""
    return (
        drop_total_rows(fee_summary)
        .groupBy(*BATCH)
        .agg(
            total("amount", "je1_target", where=IS_REVENUE),
            total("amount", "je2_target", where=f"NOT {IS_REVENUE}"),
            total("amount", "statement_total"),
        )
    )


def compute_clearing_amounts(lines: DataFrame) -> DataFrame:
    """Compute actual clearing amounts per journal, excluding fees posted to the same account."""
    return (
        lines.where(F.col("line_kind") == CLEARING)
        .groupBy(*BATCH)
        .agg(
            total(
                "debit - credit", "je1_amount", where=f"journal = '{PAYMENT_JOURNAL}'"
            ),
            total("debit - credit", "je2_amount", where=f"journal = '{FEE_JOURNAL}'"),
            total("debit - credit", "cleared"),
        )
    )


def compute_sum_checks(
    lines: DataFrame, fee_summary: DataFrame, batches: DataFrame
) -> DataFrame:
    """Return one row per batch with the amount, target and difference per journal and in total."""

    def difference(amount_col: str, target_col: str) -> Column:
        return F.expr(f"CAST({amount_col} - {target_col} AS {MONEY})")

    return (
        batches.select(*BATCH, "currency")
        .join(compute_clearing_amounts(lines), list(BATCH), "left")
        .join(compute_control_targets(fee_summary), list(BATCH), "left")
        .fillna(0)
        .withColumns(
            {
                "je1_difference": difference("je1_amount", "je1_target"),
                "je2_difference": difference("je2_amount", "je2_target"),
                "difference": difference("cleared", "statement_total"),
            }
        )
    )


def unpivot_checks_by_journal(checks: DataFrame) -> DataFrame:
    """Unpivot ``compute_sum_checks`` output to three rows per batch: 'JE1', 'JE2' and 'total'."""
    return checks.selectExpr(
        *BATCH,
        "currency",
        f"""stack(3,
            '{PAYMENT_JOURNAL}', je1_amount, je1_target, je1_difference,
            '{FEE_JOURNAL}', je2_amount, je2_target, je2_difference,
            'total', cleared, statement_total, difference
        ) AS (journal, amount, target, difference)""",
    ).select(*JOURNAL_KEY, "currency", "amount", "target", "difference")


def build_correction_lines(
    checks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Post each batch's total difference as a levy: to JE1 if JE1 misses its target, else JE2."""
    return to_journal_lines(
        checks.where(F.col("difference") != 0),
        F.col("difference"),
        journal=F.when(F.col("je1_difference") != 0, PAYMENT_JOURNAL).otherwise(
            FEE_JOURNAL
        ),
        line_kind=CORRECTION,
        account_id=rules.accounts.levies,
        memo="Recon Sum-Check Levy",
    )


def apply_corrections(
    lines: DataFrame, checks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Append the correction lines to the journals and recompute the clearing lines."""
    is_clearing = F.col("line_kind") == CLEARING
    postings = lines.where(~is_clearing).unionByName(
        build_correction_lines(checks, rules)
    )
    return postings.unionByName(
        build_clearing_lines(postings, lines.where(is_clearing), rules)
    )


def get_posted_corrections(lines: DataFrame) -> DataFrame:
    """Return corrected_journal, levy_debit and levy_credit for each corrected batch."""
    return lines.where(F.col("line_kind") == CORRECTION).select(
        *BATCH,
        F.col("journal").alias("corrected_journal"),
        F.col("debit").alias("levy_debit"),
        F.col("credit").alias("levy_credit"),
    )


def table_counts(**tables: DataFrame) -> DataFrame:
    """Return the row count of each table, using its keyword as table_name."""
    return union_tables(
        *(
            df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for name, df in tables.items()
        )
    )
