"""Build the two double-entry journals: JE1 for payments and JE2 for fees.

Each builder expresses a posting as one signed amount, positive for a debit, which
``to_journal_lines`` converts to a journal line. Both journals share the same schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import MONEY, total
from settlebook.operators.fees import map_fee_accounts, drop_total_rows
from settlebook.operators.keyed import union_tables
from settlebook.operators.statement import attach_region
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.terms import (
    BATCH,
    CLAWBACK,
    COMMISSION,
    CORPORATE,
    EXACT,
    FEE_JOURNAL,
    FULFILLMENT,
    INVENTORY_CLAIMS,
    ITEM_FEES,
    PAYMENT_JOURNAL,
    RED,
)

CLEARING = "clearing"
CORRECTION = "correction"
JOURNAL_KEY = (*BATCH, "journal")
POSTING_REF = "posting_ref"

_DIMENSION_DEFAULTS = {
    "order_id": None,
    "customer_id": None,
    "product": CORPORATE,
    "brand": CORPORATE,
    "technology": CORPORATE,
}
_LINE_STRING_COLUMNS = (
    "journal",
    "line_kind",
    "account_id",
    "memo",
    *_DIMENSION_DEFAULTS,
)


def to_journal_lines(
    df: DataFrame, net_debit: Column, **fields: Column | str
) -> DataFrame:
    """Convert each row to a journal line.

    ``fields`` supplies journal, line_kind, account_id and memo, plus any overrides of the dimension
    defaults. Strings are treated as literals, not column names. The ``POSTING_REF`` column is
    preserved if present.
    """
    field_exprs = {
        name: F.lit(value) for name, value in {**_DIMENSION_DEFAULTS, **fields}.items()
    }
    return df.withColumns({**field_exprs, "net_debit": net_debit}).selectExpr(
        *BATCH,
        *(f"string({name}) AS {name}" for name in _LINE_STRING_COLUMNS),
        f"CAST(greatest(net_debit, 0) AS {MONEY}) AS debit",
        f"CAST(greatest(-net_debit, 0) AS {MONEY}) AS credit",
        *({POSTING_REF} & {*df.columns}),
    )


def _append_batch_label(prefix: Column | str) -> Column:
    return F.concat(F.lit(prefix), F.lit(" - "), "batch_label")


def _payment_memo(rules: Rules) -> Column:
    return _append_batch_label(f"Record {rules.marketplace} Payment")


def build_order_lines(
    reconciliation: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a credit line for each order's payments and a debit line for its refunds.

    An order whose sale, credit and delta are all zero gets both lines as zeros for the audit trail.
    """
    sale, credit = F.col("sale"), F.col("credit")
    is_sale = F.col("leg") == "sale"
    net_debit = F.when(is_sale, -F.abs(sale)).otherwise(F.abs(credit))
    is_all_zero = (sale == 0) & (credit == 0) & (F.col("delta") == 0)
    separator = F.when(F.col("tier") == RED, " - ").otherwise(" ")
    legs = reconciliation.withColumn("leg", F.explode(F.lit(["sale", "refund"])))
    return to_journal_lines(
        legs.where((net_debit != 0) | is_all_zero),
        net_debit,
        journal=PAYMENT_JOURNAL,
        line_kind=F.col("leg"),
        account_id=F.when(is_sale, rules.accounts.receipts).otherwise(
            rules.accounts.refunds
        ),
        memo=F.concat(_payment_memo(rules), separator, "order_id"),
        order_id=F.col("order_id"),
        customer_id=F.col("customer_id"),
    )


def build_levy_lines(
    reconciliation: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one write-off line per batch and variance tier (white or red)."""
    variances = (
        reconciliation.where(F.col("tier") != EXACT)
        .groupBy(*BATCH, "tier")
        .agg(total("delta"))
    )
    posts_to_revenue = F.col("country").isin(*rules.revenue_levy_countries)
    return to_journal_lines(
        variances,
        -F.col("delta"),
        journal=PAYMENT_JOURNAL,
        line_kind=F.concat("tier", F.lit("_levy")),
        account_id=F.when(posts_to_revenue, rules.accounts.revenue).otherwise(
            rules.accounts.levies
        ),
        memo=F.when(F.col("tier") == RED, "Red Delta Levy").otherwise(
            "White Delta Levy"
        ),
    )


def build_sales_tax_lines(
    reconciliation: DataFrame, batches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one debit line for booked sales tax per withholding-country batch, even if zero."""
    tax_totals = (
        union_tables(
            reconciliation.select(*BATCH, "tax_adjust"), batches.select(*BATCH)
        )
        .where(F.col("country").isin(*rules.withholding_countries))
        .groupBy(*BATCH)
        .agg(total("tax_adjust"))
    )
    return to_journal_lines(
        tax_totals,
        F.abs("tax_adjust"),
        journal=PAYMENT_JOURNAL,
        line_kind="sales_tax",
        account_id=rules.accounts.sales_tax,
        memo=_payment_memo(rules),
    )


def build_brand_fee_lines(
    brand_fees: DataFrame, brand_accounts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build commission and freight debit lines for each brand that has an account."""
    fees = (
        drop_total_rows(brand_fees)
        .join(brand_accounts, "brand")
        .unpivot(
            [*BATCH, "brand", "account_id"],
            ["commission", "fulfillment"],
            "fee",
            "amount",
        )
    )
    is_commission = F.col("fee") == "commission"
    return to_journal_lines(
        fees,
        F.abs("amount"),
        journal=FEE_JOURNAL,
        line_kind=F.col("fee"),
        account_id=F.when(is_commission, F.col("account_id")).otherwise(
            rules.accounts.freight
        ),
        memo=_append_batch_label(
            F.when(is_commission, COMMISSION).otherwise(FULFILLMENT)
        ),
        brand=F.col("brand"),
    )


def build_clawback_lines(
    clawbacks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a revenue debit for each clawback and a revenue credit for each reimbursement."""
    description = F.col("amount_description")
    return to_journal_lines(
        clawbacks,
        F.when(description == CLAWBACK, F.abs("amount")).otherwise(-F.abs("amount")),
        journal=FEE_JOURNAL,
        line_kind=F.when(description == CLAWBACK, "clawback").otherwise(
            "reimbursement"
        ),
        account_id=rules.accounts.revenue,
        memo=F.concat_ws(" - ", _append_batch_label(description), "order_id"),
        order_id=F.col("order_id"),
        customer_id=F.col("customer_id"),
        product=F.col("product"),
        brand=F.col("brand"),
        technology=F.col("product_type"),
    )


def build_corporate_fee_lines(
    fee_summary: DataFrame, fee_accounts: DataFrame
) -> DataFrame:
    """Build one line per mapped fee summary row that is not posted by brand or product."""
    description = F.col("amount_description")
    fees = drop_total_rows(fee_summary).where(
        ~description.isin(*ITEM_FEES, *INVENTORY_CLAIMS)
    )
    return to_journal_lines(
        map_fee_accounts(fees, fee_accounts),
        -F.col("amount"),
        journal=FEE_JOURNAL,
        line_kind="corporate",
        account_id=F.col("account_id"),
        memo=_append_batch_label(description),
    )


def build_clearing_lines(
    lines: DataFrame, journals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each journal's balancing line. Those in ``journals`` get one even if they are empty."""
    postings = lines.select(
        *JOURNAL_KEY, (F.col("credit") - F.col("debit")).alias("excess_credit")
    )
    imbalances = (
        union_tables(postings, journals.select(*JOURNAL_KEY))
        .groupBy(*JOURNAL_KEY)
        .agg(total("excess_credit"))
    )
    is_fee_journal = F.col("journal") == FEE_JOURNAL
    return to_journal_lines(
        imbalances,
        F.col("excess_credit"),
        journal=F.col("journal"),
        line_kind=CLEARING,
        account_id=rules.accounts.clearing,
        memo=F.when(is_fee_journal, _append_batch_label("Bank Deposit")).otherwise(
            _payment_memo(rules)
        ),
    )


def _balance_journal(
    lines: DataFrame, batches: DataFrame, journal: str, rules: Rules
) -> DataFrame:
    journals = batches.withColumn("journal", F.lit(journal))
    return lines.unionByName(build_clearing_lines(lines, journals, rules))


def payment_journal(
    reconciliation: DataFrame, batches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build JE1 for every batch. Both inputs are read repeatedly and should be materialized."""
    lines = union_tables(
        build_order_lines(reconciliation, rules),
        build_levy_lines(reconciliation, rules),
        build_sales_tax_lines(reconciliation, batches, rules),
    )
    return _balance_journal(lines, batches, PAYMENT_JOURNAL, rules)


def fee_journal(
    fee_summary: DataFrame,
    brand_fees: DataFrame,
    clawbacks: DataFrame,
    batches: DataFrame,
    fee_accounts: DataFrame,
    brand_accounts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build JE2 for every batch. The three summaries are read twice and should be materialized."""
    lines = union_tables(
        build_brand_fee_lines(brand_fees, brand_accounts, rules),
        build_clawback_lines(clawbacks, rules),
        build_corporate_fee_lines(fee_summary, fee_accounts),
    )
    return _balance_journal(lines, batches, FEE_JOURNAL, rules)


def with_erp_import_columns(
    lines: DataFrame,
    ledger_accounts: DataFrame,
    market_regions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add the ERP import columns: external id, account name, department, channel and region."""
    suffix = F.when(F.col("journal") == FEE_JOURNAL, f"\\{FEE_JOURNAL}").otherwise("")
    joined = lines.join(
        ledger_accounts.select("account_id", "account_name"), "account_id", "left"
    )
    return attach_region(joined, market_regions).withColumns(
        {
            "external_id": F.concat("batch_label", suffix),
            "department": F.lit(rules.department),
            "channel": F.lit(rules.channel),
        }
    )
