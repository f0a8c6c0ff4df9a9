"""Cross-period analytics jobs for variances, balances, products and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.analytics import (
    activity,
    bookings,
    ledger,
    products,
    sales_tax,
    shared_fees,
    variances,
)
from settlebook.jobs.context import open_close
from settlebook.operators import fees, statement
from settlebook.sources.inputs import Inputs


def lifetime_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order across periods to separate timing differences from true variances."""
    close = open_close(spark, data_dir)
    return variances.lifetime_reconciliation(close.reconciliation, close.rules)


def open_variance_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an aging report of the variances not cleared in a later period."""
    close = open_close(spark, data_dir)
    lifetime_df = variances.lifetime_reconciliation(close.reconciliation, close.rules)
    return variances.variance_aging(lifetime_df, close.statement)


def tolerance_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the review workload and unreviewed write-offs under alternative tolerances."""
    return variances.tolerance_sensitivity(open_close(spark, data_dir).reconciliation)


def approx_delta_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate variance percentiles per country for comparison with the tolerance."""
    return variances.delta_quantiles(open_close(spark, data_dir).reconciliation)


def reconciliation_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly exact-match rate and write-offs per country."""
    return variances.scorecard(open_close(spark, data_dir).reconciliation)


def top_variance_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each country's top 20 customer accounts by variance to prioritize cleanup."""
    return variances.top_customers(open_close(spark, data_dir).exceptions)


def booking_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the booking lag of sales and refunds to help choose the close date."""
    close = open_close(spark, data_dir)
    return bookings.booking_delays(close.statement, close.bookings, rules=close.rules)


def sales_tax_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net sales and the seller's sales tax liability per country.

    Lines from files loaded twice are deduplicated to avoid declaring the same tax twice.
    """
    deduplicated_df = statement.deduplicate_lines(
        Inputs(spark, data_dir)["statement_lines"]
    )
    return sales_tax.tax_return(statement.parse_statement_lines(deduplicated_df))


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both journals into monthly movements and a running balance per account."""
    close = open_close(spark, data_dir).keep_journal_sources()
    return ledger.trial_balance(close.journals, close.inputs["ledger_accounts"])


def regional_fee_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fees by account and currency for every region and subregion."""
    close = open_close(spark, data_dir)
    lookup_tables = (close.inputs["fee_accounts"], close.inputs["market_regions"])
    return ledger.regional_fee_rollup(close.statement, close.payouts, *lookup_tables)


def allocate_shared_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's marketplace cost: direct fees plus its share of fees without a SKU."""
    close = open_close(spark, data_dir)
    lookup_tables = (close.inputs["products"], close.inputs["fee_accounts"])
    return shared_fees.brand_costs(close.statement, *lookup_tables, close.rules)


def sku_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how enabling SKU cleaning would reallocate fees between brands."""
    close = open_close(spark, data_dir).keep("normalized_skus")
    item_fees_df = fees.sum_item_fees_by_sku(close.statement)
    return products.cleaning_impact(
        item_fees_df, close.sku_map, close.inputs["products"]
    )


def sku_net_proceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cleaned SKUs within each country by proceeds net of refunds and fees."""
    close = open_close(spark, data_dir, clean_skus=True).keep_sku_map()
    return products.net_proceeds(close.lines, close.inputs["products"])


def approx_frequent_unknown_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent raw SKUs with no catalogue match so they can be fixed first."""
    close = open_close(spark, data_dir)
    return products.frequent_unknown_skus(close.statement, close.inputs["products"])


def refund_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative refunds by monthly sales cohort as a basis for return accruals."""
    return activity.refund_cohorts(open_close(spark, data_dir).statement)


def approx_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, customer and SKU counts per country and period, with subtotals."""
    close = open_close(spark, data_dir)
    return activity.distinct_counts(close.statement, close.order_customers)
