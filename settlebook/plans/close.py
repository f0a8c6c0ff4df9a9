"""Every table of a close, and how each derives from the others."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial, wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.operators import (
    amounts,
    controls,
    customers,
    fees,
    journals,
    reconcile,
    skus,
    statement,
    triage,
)
from settlebook.operators.keyed import union_tables
from settlebook.session import run_concurrently
from settlebook.sources.inputs import Inputs
from settlebook.sources.scratch import materialize
from settlebook.terms import BATCH, BATCH_ORDER, FEE_JOURNAL, PAYMENT_JOURNAL

# Takes the name of a table and a function that builds it, and returns a stored copy.
TableStore = Callable[[str, Callable[[], DataFrame]], DataFrame]


@dataclass(frozen=True)
class CloseOptions:
    """The choices for one close.

    Attributes:
        batches: The (batch_label, country) pairs to close; None closes all.
        clean_skus: Replace seller SKUs by catalogue SKUs first.
        correct: Post what the journals differ from the statement as a levy.
        retry_red: Match red orders again, against both payments and refunds.
        match_loose_refunds: Match refunds without an order id by their customer.
    """

    batches: tuple[tuple[str, str], ...] | None = None
    clean_skus: bool = False
    correct: bool = False
    retry_red: bool = False
    match_loose_refunds: bool = False


DEFAULT_OPTIONS = CloseOptions()


def _in_scratch(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    return materialize(build(), name)


def _table(build: Callable[[Close], DataFrame]) -> property:
    """A property that gives the stored copy of a table if there is one, and else its plan."""

    @wraps(build)
    def get(close: Close) -> DataFrame:
        return close.kept.get(build.__name__) or build(close)

    return property(get)


class Close:
    """The tables of a close of many batches at once, as lazy DataFrames.

    Asking for a table runs nothing. ``keep`` stores tables that several others read, and the
    tables asked for afterwards build on those copies::

        close = Close(inputs).keep("reconciliation", "payouts")
        close.payment_journal.show()
    """

    def __init__(
        self,
        inputs: Inputs,
        options: CloseOptions = DEFAULT_OPTIONS,
        store: TableStore = _in_scratch,
    ):
        self.inputs = inputs
        self.options = options
        self.rules = inputs.rules
        self.kept: dict[str, DataFrame] = {}
        self._store = store

    def keep(self, *names: str) -> Close:
        """Compute and store tables that do not depend on each other, side by side."""
        wanted = [name for name in names if name not in self.kept]
        saves = (
            partial(self._store, name, partial(getattr, self, name)) for name in wanted
        )
        self.kept.update(
            zip(wanted, run_concurrently(self.inputs.spark, saves), strict=True)
        )
        return self

    def keep_journal_sources(self) -> Close:
        """Store what the two journals and their checks are made from."""

        def orders() -> None:
            self.keep("order_customers").keep("reconciliation", "clawbacks")

        run_concurrently(
            self.inputs.spark, [orders, self.keep_fees, partial(self.keep, "payouts")]
        )
        return self

    def keep_fees(self) -> Close:
        """Store the fee summary and the item fees, in one pass over the lines."""
        return self.keep("summed_lines").keep("fee_summary", "item_fees")

    def keep_sku_map(self) -> Close:
        """Store the cleaned form of each SKU, stripping each only once."""
        return self.keep("normalized_skus").keep("sku_map")

    @cached_property
    def statement(self) -> DataFrame:
        """The typed lines of the batches to close."""
        raw = self.inputs["statement_lines"]
        if self.options.batches is not None:
            raw = statement.select_batches(raw, self.options.batches)
        return statement.parse_statement_lines(raw)

    @cached_property
    def bookings(self) -> DataFrame:
        """The typed ERP payments and refunds."""
        return amounts.parse_payment_amounts(self.inputs["erp_payments"])

    @cached_property
    def erp_lines(self) -> DataFrame:
        """The typed lines of ERP documents."""
        return amounts.parse_ledger_amounts(self.inputs["erp_orders"])

    @_table
    def payouts(self) -> DataFrame:
        """One row per batch, with its payout and currency."""
        return statement.payout_totals(self.statement)

    @_table
    def order_customers(self) -> DataFrame:
        """The customer of each ERP order."""
        tables = (
            self.inputs[name] for name in ("erp_orders", "tax_agencies", "customer_ids")
        )
        return customers.order_customers(*tables)

    @_table
    def normalized_skus(self) -> DataFrame:
        """Each SKU on the statement without its prefixes and suffixes."""
        return skus.normalize_skus(self.statement, self.rules)

    @_table
    def sku_map(self) -> DataFrame:
        """The cleaned form of each SKU on the statement."""
        return skus.resolve_normalized(
            self.normalized_skus, self.inputs["products"], self.rules
        )

    @_table
    def lines(self) -> DataFrame:
        """The statement as it is closed: with cleaned SKUs if that was asked for."""
        if "enriched" in self.kept:
            return self.enriched
        if self.options.clean_skus:
            return skus.clean_skus(self.statement, self.sku_map)
        return self.statement.withColumns(
            {"raw_sku": F.col("sku"), "resolved": F.lit(False)}
        )

    def _lines_with_customer(self) -> DataFrame:
        if "enriched" in self.kept:
            return self.enriched
        return customers.attach_customer(self.lines, self.order_customers)

    def _lines_with_customer_and_product(self) -> DataFrame:
        if "enriched" in self.kept:
            return self.enriched
        return skus.attach_product(self._lines_with_customer(), self.inputs["products"])

    @_table
    def enriched(self) -> DataFrame:
        """The lines with customer, product and region. Once kept, it replaces the statement."""
        lines = self._lines_with_customer_and_product()
        return statement.attach_region(lines, self.inputs["market_regions"])

    @_table
    def unmatched_principals(self) -> DataFrame:
        """The principal lines without a customer id."""
        return customers.unmatched_principals(self._lines_with_customer())

    @_table
    def order_components(self) -> DataFrame:
        """The summed price components of each order in each batch."""
        if "enriched" in self.kept:
            known = self.enriched.where(F.col("customer_id").isNotNull())
            return reconcile.sum_components(
                known, self.rules, carried=customers.CUSTOMER_COLUMNS
            )
        summed = reconcile.sum_components(self.lines, self.rules)
        return reconcile.with_known_customer(summed, self.order_customers)

    @_table
    def booked_tax(self) -> DataFrame:
        """The sales tax that the ERP holds for each order."""
        return reconcile.sum_booked_tax(self.erp_lines, self.rules)

    @_table
    def first_match(self) -> DataFrame:
        """Each order against the bookings that name it, before any optional second pass."""
        booked = reconcile.sum_bookings(self.bookings)
        return reconcile.reconcile(
            self.order_components, booked, self.booked_tax, self.rules
        )

    @_table
    def reconciliation(self) -> DataFrame:
        """Each order against the books."""
        matched = self.first_match
        if self.options.retry_red:
            matched = reconcile.retry_red_matches(matched, self.rules)
        if not self.options.match_loose_refunds:
            return matched
        rivals = None if self.options.batches is None else self.refund_claimants
        return reconcile.match_refunds_by_customer(
            matched, self.bookings, self.rules, rivals
        )

    @_table
    def refund_claimants(self) -> DataFrame:
        """The orders that lack a refund in any batch of the statement, chosen or not."""
        options = replace(
            self.options, batches=None, clean_skus=False, match_loose_refunds=False
        )
        whole = Close(self.inputs, options)
        whole.kept["order_customers"] = self.order_customers
        return whole.reconciliation.where(reconcile.is_missing_refund())

    @_table
    def exceptions(self) -> DataFrame:
        """The red orders with their reason."""
        return triage.with_reason(triage.red_orders(self.reconciliation), self.rules)

    @_table
    def return_lines(self) -> DataFrame:
        """The ERP product lines of the orders that lack a refund."""
        return triage.return_lines(
            self.exceptions, self.inputs["erp_orders"], self.rules
        )

    @_table
    def return_candidates(self) -> DataFrame:
        """The orders for which a return could be raised, or is pending."""
        return triage.return_candidates(self.exceptions, self.return_lines)

    @_table
    def return_worklist(self) -> DataFrame:
        """The returns to raise by hand."""
        return triage.return_worklist(self.return_candidates)

    @_table
    def return_upload(self) -> DataFrame:
        """The returns that can be raised in bulk."""
        return triage.return_upload(self.return_candidates, self.return_lines)

    @_table
    def exception_report(self) -> DataFrame:
        """The red orders as they are reported."""
        return triage.exception_report(self.exceptions, self.return_candidates)

    @_table
    def summed_lines(self) -> DataFrame:
        """The lines in a few sums. Once kept, both fee tables are made from these."""
        return fees.summed_lines(self.lines)

    @_table
    def fee_summary(self) -> DataFrame:
        """The statement summed by kind of amount."""
        return fees.fee_summary(self.kept.get("summed_lines") or self.lines)

    @_table
    def item_fees(self) -> DataFrame:
        """Commission and fulfilment fees per batch and SKU, with the SKU's product."""
        if "enriched" in self.kept:
            return fees.sum_item_fees_by_sku(
                self.enriched, [*skus.PRODUCT_DEFAULTS, "in_catalogue"]
            )
        summed = "summed_lines" in self.kept
        by_sku = fees.sum_item_fees_by_sku(
            self.summed_lines if summed else self.lines, summed=summed
        )
        return skus.attach_product(by_sku, self.inputs["products"])

    @_table
    def brand_fees(self) -> DataFrame:
        """Commission and fulfilment fees per batch and brand."""
        return fees.summarize_fees_by_brand(self.item_fees)

    @_table
    def clawbacks(self) -> DataFrame:
        """The inventory clawbacks and reimbursements."""
        return fees.clawback_breakdown(self._lines_with_customer_and_product())

    @_table
    def payment_journal(self) -> DataFrame:
        """JE1, uncorrected."""
        return journals.payment_journal(self.reconciliation, self.payouts, self.rules)

    @_table
    def fee_journal(self) -> DataFrame:
        """JE2, uncorrected."""
        return journals.fee_journal(
            self.fee_summary,
            self.brand_fees,
            self.clawbacks,
            self.payouts,
            self.inputs["fee_accounts"],
            self.inputs["brand_accounts"],
            self.rules,
        )

    @_table
    def draft_journals(self) -> DataFrame:
        """Both journals, uncorrected."""
        return self.payment_journal.unionByName(self.fee_journal)

    @_table
    def draft_checks(self) -> DataFrame:
        """The uncorrected journals against the statement."""
        return controls.compute_sum_checks(
            self.draft_journals, self.fee_summary, self.payouts
        )

    @_table
    def journals(self) -> DataFrame:
        """Both journals as they are exported."""
        if not self.options.correct:
            return self.draft_journals
        return controls.apply_corrections(
            self.draft_journals, self.draft_checks, self.rules
        )

    @_table
    def checks(self) -> DataFrame:
        """The exported journals against the statement."""
        if not self.options.correct:
            return self.draft_checks
        return controls.compute_sum_checks(
            self.journals, self.fee_summary, self.payouts
        )

    @_table
    def stamped_journals(self) -> DataFrame:
        """The exported journals with all columns of the ERP import."""
        settings = (self.inputs["ledger_accounts"], self.inputs["market_regions"])
        return journals.with_erp_import_columns(self.journals, *settings, self.rules)

    @_table
    def erp_counts(self) -> DataFrame:
        """The row counts of the tables that all batches share, for the audit trail."""
        inputs = (
            "products",
            "erp_orders",
            "erp_payments",
            "customer_ids",
            "fee_accounts",
        )
        tables = {name: self.inputs[name] for name in inputs}
        return controls.table_counts(**tables, order_customers=self.order_customers)

    def _counted_stages(self) -> dict[str, DataFrame]:
        return {
            "enrich_statement": self.enriched,
            "clawback_breakdown": self.clawbacks,
            "payment_journal": self.payment_journal,
        }

    @_table
    def batch_counts(self) -> DataFrame:
        """Each batch's row counts in the statement and the main stages, for the audit trail."""
        sizes = self.payouts.select(*BATCH, F.col("line_count").alias("statement"))
        counts = sizes.join(
            _count_rows_per_batch(**self._counted_stages()), list(BATCH), "left"
        )
        return counts.fillna(0).unpivot(list(BATCH), None, "table_name", "row_count")

    @_table
    def table_counts(self) -> DataFrame:
        """The row counts of the inputs and main stages, over all batches together."""
        counted = self.erp_counts.union(controls.table_counts(**self._counted_stages()))
        line_count = F.coalesce(F.sum("line_count"), F.lit(0))
        return counted.union(self.payouts.agg(F.lit("statement"), line_count))

    @_table
    def summary(self) -> DataFrame:
        """One row per batch with its payout, its sum checks and the sizes of its outputs."""
        lines, journal = self.journals, F.col("journal")
        sizes = _count_rows_per_batch(
            resolved_lines=self.lines.where("resolved"),
            missing_sku_count=fees.find_missing_skus(self.item_fees),
            order_count=self.reconciliation,
            red_orders=triage.red_orders(self.reconciliation),
            rma_orders=self.return_worklist,
            je1_lines=lines.where(journal == PAYMENT_JOURNAL),
            je2_lines=lines.where(journal == FEE_JOURNAL),
        )
        before = self.draft_checks.select(
            *BATCH, F.col("difference").alias("difference_before")
        )
        batch = list(BATCH)
        return (
            statement.attach_region(
                self.payouts.drop("currency"), self.inputs["market_regions"]
            )
            .join(self.checks, batch)
            .join(before, batch)
            .join(controls.get_posted_corrections(lines), batch, "left")
            .join(sizes, batch, "left")
            .fillna(0)
        )


def build_close_journals(inputs: Inputs) -> DataFrame:
    """Both journals of all batches, for a caller that needs no other table of the close.

    Unlike ``Close.keep_journal_sources``, this stores only what the journals read: the outcome of
    each order without its components, and the item fees by brand instead of by SKU.
    """

    def store(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        rows = build()
        if name == "reconciliation":
            rows = rows.select(*BATCH_ORDER, "customer_id", *reconcile.OUTCOME_COLUMNS)
        return materialize(rows, name)

    close = Close(inputs, store=store)
    sources = [
        lambda: close.keep("order_customers").keep("reconciliation", "clawbacks"),
        lambda: close.keep("summed_lines").keep("fee_summary", "brand_fees"),
        lambda: close.keep("payouts"),
    ]
    run_concurrently(inputs.spark, sources)
    return close.journals


def _count_rows_per_batch(**tables: DataFrame) -> DataFrame:
    """One row per batch, with each table's number of rows in a column named by its keyword."""
    counts = (
        table.groupBy(*BATCH).agg(F.count("*").alias(name))
        for name, table in tables.items()
    )
    return (
        union_tables(*counts)
        .groupBy(*BATCH)
        .agg(*(F.sum(name).alias(name) for name in tables))
    )
