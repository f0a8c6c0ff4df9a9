"""Classify red variances and identify the returns (RMAs) that would clear them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.operators.keyed import look_up
from settlebook.operators.reconcile import RECONCILIATION_COLUMNS
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.terms import BATCH, BATCH_ORDER, CREDIT_MEMO, RED

# Reason labels match the report wording that staff are familiar with.
MISSING_PAYMENT = "Missing Payment"
BASE_PRICE = "Base Price Delta"
PARTIAL_REFUND = "Refund less than total amount"
MISSING_REFUND = "Missing Refund"
EARLIER_PURCHASE = "Purchase in previous period's {marketplace} Statement"
UNKNOWN = "Unknown Error: Check Delta"
PENDING_RECEIPT = "RMA Missing Refund / Pending Receipt"
MISSING_RMA = "Missing RMA"

ORDER_AMOUNT_COLUMNS = ("grand_total", "sale", "credit", "delta")


def _is_likely_return() -> Column:
    return (F.abs("delta") == F.abs("grand_total") * 2) | (F.col("grand_total") == 0)


def red_orders(reconciliation: DataFrame) -> DataFrame:
    """Keep orders whose variance exceeds the tolerance."""
    return reconciliation.where(F.col("tier") == RED)


def with_reason(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add reason: the most likely cause of a red order's variance, or null for other orders."""
    grand_total, sale, credit, delta = map(F.col, ORDER_AMOUNT_COLUMNS)
    principal = F.col("principal")
    is_net_refund = grand_total < 0
    is_unbooked = (
        ~is_net_refund & (delta == grand_total) & ((sale == 0) | (credit == 0))
    )
    is_unrefunded = (
        _is_likely_return() | (principal == 0) | (is_net_refund & (credit == 0))
    )
    is_earlier_purchase = (
        is_net_refund & (principal == grand_total) & (sale == F.abs(credit))
    )
    reason = (
        F.when(is_unbooked, MISSING_PAYMENT)
        .when(F.abs(delta) < F.abs(grand_total), BASE_PRICE)
        .when((credit != 0) & (sale > F.abs(credit)), PARTIAL_REFUND)
        .when(is_unrefunded, MISSING_REFUND)
        .when(
            is_earlier_purchase, EARLIER_PURCHASE.format(marketplace=rules.marketplace)
        )
        .otherwise(UNKNOWN)
    )
    return orders.withColumn("reason", F.when(F.col("tier") == RED, reason))


def _filter_missing_refunds(exceptions: DataFrame) -> DataFrame:
    return exceptions.where(F.col("reason") == MISSING_REFUND)


def return_lines(
    exceptions: DataFrame, erp_orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select ERP product lines for orders missing a refund in any batch, without fan-out."""
    product_lines = erp_orders.where(
        F.col("item").startswith(rules.product_item_prefix)
        & F.col("doc_id").isNotNull()
    ).select("row_seq", "order_id", "doc_id", "doc_type", "item")
    return look_up(
        product_lines, _filter_missing_refunds(exceptions), ["order_id"], "left_semi"
    )


def return_candidates(exceptions: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one row per batch and order that is missing a refund and has ``return_lines``.

    doc_id is the order's lowest document id. pending_receipt is true if the return has already
    been raised on a credit memo.
    """
    orders = lines.groupBy("order_id").agg(
        F.min("doc_id").alias("doc_id"),
        F.bool_or(F.col("doc_type").eqNullSafe(CREDIT_MEMO)).alias("pending_receipt"),
    )
    return (
        _filter_missing_refunds(exceptions)
        .select(*BATCH_ORDER, *ORDER_AMOUNT_COLUMNS)
        .join(orders, "order_id")
    )


def find_pending_receipts(candidates: DataFrame) -> DataFrame:
    """Select orders whose return has been raised but not received."""
    return candidates.where("pending_receipt").select(*BATCH_ORDER)


def return_worklist(candidates: DataFrame) -> DataFrame:
    """Select orders whose return has not been raised yet."""
    return candidates.where("NOT pending_receipt").select(
        *BATCH_ORDER, "doc_id", *ORDER_AMOUNT_COLUMNS
    )


def _join_candidate_batches(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fan out rows to each batch where their order is missing a refund, adding pending_receipt."""
    return look_up(
        df, candidates.select(*BATCH_ORDER, "pending_receipt"), ["order_id"], "inner"
    )


def _summarize_documents(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute line_count and a pending-return flag per batch and document."""
    line_counts = lines.groupBy("order_id", "doc_id").count()
    return (
        _join_candidate_batches(line_counts, candidates)
        .groupBy(*BATCH, "doc_id")
        .agg(
            F.sum("count").alias("line_count"),
            F.bool_or("pending_receipt").alias("pending"),
        )
    )


def describe_return_lines(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """List each batch's product lines with pending_receipt and their document's line_count."""
    line_counts = _summarize_documents(candidates, lines).drop("pending")
    return look_up(
        _join_candidate_batches(lines, candidates), line_counts, [*BATCH, "doc_id"]
    )


def return_upload(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Select documents eligible for bulk return: one product line and no pending return."""
    # Drop documents that have only pending orders before the join fans them out per batch.
    worklist_lines = look_up(
        lines, return_worklist(candidates), ["order_id"], "left_semi"
    )
    eligible = look_up(
        lines, worklist_lines.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    return (
        _summarize_documents(candidates, eligible)
        .where("line_count = 1 AND NOT pending")
        .select(*BATCH, "doc_id", F.lit("T").alias("fba_refund"))
    )


def exception_report(exceptions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build the report of red orders with their amounts and display label, report_reason.

    In batches with missing refunds, orders with a pending return are flagged. All other batches
    use a reduced set of labels.
    """
    reason = F.col("reason")
    missing_counts = (
        _filter_missing_refunds(exceptions)
        .groupBy(*BATCH)
        .agg(F.count("*").alias("missing_refunds"))
    )
    pending = candidates.select(*BATCH_ORDER, "pending_receipt")
    report_reason = (
        F.when(F.col("pending_receipt"), PENDING_RECEIPT)
        .when(F.col("missing_refunds") > 0, reason)
        .when(_is_likely_return(), MISSING_RMA)
        .when(reason.isin(MISSING_PAYMENT, BASE_PRICE), reason)
        .otherwise(UNKNOWN)
    )
    return look_up(
        exceptions.join(pending, list(BATCH_ORDER), "left"), missing_counts, BATCH
    ).select(*RECONCILIATION_COLUMNS, "reason", report_reason.alias("report_reason"))
