"""Running totals of incoming statement lines, ahead of the close.

Each micro-batch commits one table version, writing the affected monthly partitions once. Readers
therefore never see a partial micro-batch, and can query the totals as of any micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from settlebook.functions.dates import (
    month_index_from_date,
    month_index_from_label,
    period_name,
    posted_day,
)
from settlebook.functions.money import MONEY, total
from settlebook.functions.names import period_folder
from settlebook.operators import fees, skus
from settlebook.operators.keyed import union_tables
from settlebook.operators.statement import filter_valid_amounts, parse_statement_lines
from settlebook.sources.folders import Folder
from settlebook.sources.tables import save
from settlebook.sources.versioned import Combine, VersionedTable
from settlebook.streaming.common import (
    AVAILABLE_NOW,
    Trigger,
    start_parquet_sink,
    needs_commit,
    start_foreach_batch,
)
from settlebook.terms import BATCH, CORPORATE, IS_REVENUE, MULTI_BRAND

ACCRUAL_KEY = (*BATCH, "account_id", "brand")
DAY_KEY = ("country", "posted_day")
UNDATED = "quarantine/undated_amounts"


def accruals_table(folder: Folder) -> VersionedTable:
    """Return the table of fee totals maintained by ``start_fee_accruals``."""
    return VersionedTable(folder / "fee_accruals", "period", period_folder)


def proceeds_table(folder: Folder) -> VersionedTable:
    """Return the table of daily totals maintained by ``start_daily_proceeds``."""
    return VersionedTable(
        folder / "daily_proceeds",
        "month",
        lambda: period_name(month_index_from_date("posted_day")),
    )


def _merge_micro_batch(
    table: VersionedTable, changes_df: DataFrame, merge_fn: Combine, micro_batch_id: int
) -> None:
    # Materialize replayed micro-batches too: Spark only saves query state as rows are consumed.
    materialized_df = save(changes_df, table.folder / "_changes")
    if needs_commit(table.commits, micro_batch_id):
        table.merge(materialized_df, merge_fn, delivery=micro_batch_id)


def _sum_accruals(*accruals: DataFrame) -> DataFrame:
    line_count = F.sum("line_count").alias("line_count")
    return (
        union_tables(*accruals).groupBy(*ACCRUAL_KEY).agg(line_count, total("amount"))
    )


def _upsert_days(stored: DataFrame, days: DataFrame) -> DataFrame:
    return days.unionByName(stored.join(days, list(DAY_KEY), "left_anti"))


def fee_accruals(
    lines_df: DataFrame, fee_accounts_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Sum the mapped fees by batch, account and brand. Fees without a SKU are corporate."""
    brand = F.when(F.col("sku").isNull(), CORPORATE).otherwise(
        F.coalesce("brand", F.lit(MULTI_BRAND))
    )
    sku_totals_df = (
        fees.map_fee_accounts(lines_df, fee_accounts_df)
        .groupBy(*BATCH, "account_id", "sku")
        .agg(F.count("amount").alias("line_count"), total("amount"))
        .where(F.col("line_count") > 0)
    )
    return _sum_accruals(
        skus.attach_product(sku_totals_df, products_df).withColumn("brand", brand)
    )


def start_fee_accruals(
    statement_df: DataFrame,
    fee_accounts_df: DataFrame,
    products_df: DataFrame,
    folder: Folder,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Keep ``accruals_table`` up to date from a stream of raw statement lines.

    Each micro-batch is aggregated by SKU before the product catalogue join, then added to the table.
    """
    table = accruals_table(folder)

    def merge_accruals(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        _merge_micro_batch(
            table,
            fee_accruals(
                parse_statement_lines(micro_batch_df), fee_accounts_df, products_df
            ),
            _sum_accruals,
            micro_batch_id,
        )

    return [
        start_foreach_batch(
            statement_df, folder, "fee_accruals", trigger, merge_accruals
        )
    ]


def daily_proceeds(lines_df: DataFrame) -> DataFrame:
    """Sum revenue and charges by country and posted day, and count the lines settled late."""
    return (
        filter_valid_amounts(lines_df)
        .withColumn("posted_day", posted_day())
        .where(F.col("posted_day").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("line_count"),
            total("amount", "revenue", where=IS_REVENUE),
            total("amount", "charges", where=f"NOT {IS_REVENUE}"),
            total("amount", "net"),
            F.count_if(
                month_index_from_label() > month_index_from_date("posted_day")
            ).alias("late_lines"),
        )
    )


def start_daily_proceeds(
    statement_df: DataFrame, folder: Folder, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Keep ``proceeds_table`` up to date, and quarantine amounts that have no posted day."""
    lines_df = parse_statement_lines(statement_df)
    table = proceeds_table(folder)

    def upsert_daily_totals(updates_df: DataFrame, micro_batch_id: int) -> None:
        _merge_micro_batch(table, updates_df, _upsert_days, micro_batch_id)

    return [
        start_foreach_batch(
            daily_proceeds(lines_df),
            folder,
            "daily_proceeds",
            trigger,
            upsert_daily_totals,
        ),
        start_parquet_sink(
            filter_valid_amounts(lines_df.where(posted_day().isNull())),
            folder,
            UNDATED,
            trigger,
        ),
    ]


def find_revised_days(folder: Folder, since: int) -> DataFrame:
    """Return the days in version ``since`` of ``proceeds_table`` that later received more lines.

    Each row has ``added_lines``, plus ``reported_net``, the current ``net`` and their ``difference``.
    """
    previous_df, current_df = proceeds_table(folder).differing(since)
    reported_df = previous_df.selectExpr(
        *DAY_KEY, "line_count AS reported_lines", "net AS reported_net"
    )
    revised_df = current_df.join(reported_df, list(DAY_KEY)).where(
        "line_count > reported_lines"
    )
    return revised_df.selectExpr(
        *DAY_KEY,
        "line_count - reported_lines AS added_lines",
        "reported_net",
        "net",
        f"CAST(net - reported_net AS {MONEY}) AS difference",
    )
