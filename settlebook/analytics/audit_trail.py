"""Audit trail of a close: trace each statement amount to its posting or the reason it has none.

A line's description determines its posting type. Postings of each type are computed from
aggregates using the journal's own line builders, and each line is joined only to postings of its
type. This avoids a window partitioned by brand or fee, where one key may hold most of a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import MONEY, total
from settlebook.operators import journals, skus
from settlebook.operators.fees import FEE_KEY
from settlebook.operators.journals import POSTING_REF
from settlebook.operators.keyed import look_up, union_tables
from settlebook.operators.reconcile import is_component
from settlebook.operators.statement import filter_valid_amounts
from settlebook.plans.close import Close
from settlebook.session import run_concurrently
from settlebook.sources.scratch import materialize
from settlebook.terms import (
    BATCH,
    BATCH_ORDER,
    COMMISSION,
    INVENTORY_CLAIMS,
    ITEM_FEES,
    PAYMENT_JOURNAL,
)

_TRAIL_COLUMNS = (
    "row_seq",
    *BATCH,
    "amount",
    "journal",
    "route",
    POSTING_REF,
    "tier",
    "account_id",
)


def trace_postings(close: Close) -> DataFrame:
    """Return one row per line with a valid amount, along with its journal and ``route``.

    Lines in JE1 have the route 'order' and their order's tier. For lines in JE2, the route is the
    journal line's kind, and its account_id and ``posted`` (credit minus debit) are included. Lines
    aggregated into the same order or journal line share their minimum row_seq as posting_ref. Lines
    in neither journal have the route 'no_customer', 'unlisted_brand', 'incomplete' or 'unmapped'.

    If an order component is also mapped to a fee account, its lines are posted to both journals.
    They are reported under their order, so the lines reported for that fee do not sum to its total.
    """
    lines = filter_valid_amounts(close.lines)
    description = F.col("amount_description")
    is_item_fee = description.isin(*ITEM_FEES)
    is_claim = description.isin(*INVENTORY_CLAIMS)
    is_general = ~F.coalesce(is_item_fee | is_claim, F.lit(False))
    trails = run_concurrently(
        close.inputs.spark,
        [
            lambda: _trace_brand_postings(lines.where(is_item_fee), close),
            lambda: _trace_claim_postings(lines.where(is_claim), close),
            lambda: _trace_order_and_account_postings(lines.where(is_general), close),
        ],
    )
    return union_tables(*(trail.select(*_TRAIL_COLUMNS, "posted") for trail in trails))


def _posting_ref() -> Column:
    return F.min("row_seq").alias(POSTING_REF)


def _postings(journal_lines: DataFrame, *keys: str) -> DataFrame:
    posted = (F.col("credit") - F.col("debit")).cast(MONEY).alias("posted")
    route = F.col("line_kind").alias("route")
    tier = F.lit(None).cast("string").alias("tier")
    return journal_lines.select(*keys, "journal", route, tier, "account_id", posted)


def _trace_brand_postings(lines: DataFrame, close: Close) -> DataFrame:
    route = F.when(F.col("amount_description") == COMMISSION, "commission").otherwise(
        "fulfillment"
    )
    # Wrap the join key in a struct to make the join null-safe on SKU.
    keyed = lines.withColumn("fee", F.struct(*BATCH, "sku", route.alias("route")))
    by_sku = keyed.groupBy("fee").agg(_posting_ref()).select("*", "fee.*")
    with_brand = skus.fill_product_defaults(
        skus.attach_product(by_sku, close.inputs["products"])
    )
    posting_keys = [*BATCH, "brand", "route"]
    with_brand = materialize(
        with_brand.select("fee", *posting_keys, POSTING_REF), "fees"
    )

    journal_lines = journals.build_brand_fee_lines(
        close.brand_fees, close.inputs["brand_accounts"], close.rules
    )
    posting_refs = with_brand.groupBy(*posting_keys).agg(
        F.min(POSTING_REF).alias(POSTING_REF)
    )
    postings = posting_refs.join(
        _postings(journal_lines, *BATCH, "brand"), posting_keys
    )
    by_fee = look_up(
        with_brand.drop(POSTING_REF), postings, posting_keys, "inner"
    ).drop(*BATCH, "brand")
    return look_up(keyed, materialize(by_fee, "fees"), ["fee"]).fillna(
        {"route": "unlisted_brand"}
    )


def _trace_claim_postings(lines: DataFrame, close: Close) -> DataFrame:
    ref_column = {POSTING_REF: F.col("row_seq")}
    journal_lines = journals.build_clawback_lines(
        close.clawbacks.withColumns(ref_column), close.rules
    )
    return lines.withColumns(ref_column).join(
        _postings(journal_lines, POSTING_REF), POSTING_REF
    )


def _trace_order_and_account_postings(lines: DataFrame, close: Close) -> DataFrame:
    is_order_component = F.coalesce(is_component(close.rules), F.lit(False))
    fee_keys = [*BATCH, *FEE_KEY]
    tiers = close.reconciliation.select(*BATCH_ORDER, F.col("tier").alias("order_tier"))
    orders = (
        lines.where(is_order_component)
        .groupBy(*BATCH_ORDER)
        .agg(F.min("row_seq").alias("order_ref"))
    )
    component_lines = look_up(
        lines.where(is_order_component),
        orders.join(tiers, list(BATCH_ORDER)),
        BATCH_ORDER,
    )

    fee_totals = (
        lines.dropna(subset=fee_keys)
        .groupBy(*fee_keys)
        .agg(_posting_ref(), total("amount"))
    )
    fee_totals = materialize(fee_totals.withColumn("is_total", F.lit(False)), "fees")
    journal_lines = journals.build_corporate_fee_lines(
        fee_totals, close.inputs["fee_accounts"]
    )
    fee_postings = fee_totals.select(*fee_keys, POSTING_REF).join(
        _postings(journal_lines, POSTING_REF), POSTING_REF
    )

    in_order = F.col("order_ref").isNotNull()
    has_null_key = F.concat(*FEE_KEY).isNull()
    reason = (
        F.when(is_order_component, "no_customer")
        .when(has_null_key, "incomplete")
        .otherwise("unmapped")
    )
    all_lines = union_tables(component_lines, lines.where(~is_order_component))
    return look_up(all_lines, materialize(fee_postings, "fees"), fee_keys).withColumns(
        {
            "journal": F.when(in_order, PAYMENT_JOURNAL).otherwise(F.col("journal")),
            "route": F.when(in_order, "order").otherwise(F.coalesce("route", reason)),
            POSTING_REF: F.coalesce("order_ref", POSTING_REF),
            "tier": F.col("order_tier"),
            "account_id": F.when(~in_order, F.col("account_id")),
            "posted": F.when(~in_order, F.col("posted")),
        }
    )
