"""Test the close's business rules on small synthetic batches against hand-calculated results."""

import json
from decimal import Decimal

import pytest

from settlebook import Close, CloseOptions, Inputs, Rules
from tests.support.golden import GERMANY, UNITED_STATES
from tests.support.tables import (
    make_booking,
    make_customer_tables,
    make_statement_line,
    values,
)


def test_withheld_sales_tax_is_matched_with_booked_tax(spark, golden_dir):
    close = Close(Inputs(spark, golden_dir), CloseOptions(batches=(UNITED_STATES,)))
    close.keep("reconciliation")
    assert values(
        close.reconciliation, "order_id", "tax_adjust", "mf_tax", "delta"
    ) == [
        ("US1", "7.00", "1.00", "0.00"),
        ("US2", "-3.50", "-0.50", "0.00"),
        ("US3", "0.00", "0.00", "0.00"),
    ]
    assert values(close.payment_journal, "line_kind", "debit", "credit") == [
        ("clearing", "72.00", "0.00"),
        ("refund", "53.50", "0.00"),
        ("sale", "0.00", "107.00"),
        ("sale", "0.00", "22.00"),
        ("sales_tax", "3.50", "0.00"),
    ]


def test_tolerance_bounds_are_inclusive(inputs_of):
    deltas = {"A": "20.00", "B": "-20.00", "C": "20.01", "D": "-20.01"}
    lines = [
        make_statement_line(order_id, "Principal", amount)
        for order_id, amount in deltas.items()
    ]
    close = Close(inputs_of(statement_lines=lines, **make_customer_tables(*deltas)))
    tiers = dict(values(close.reconciliation, "order_id", "tier"))
    assert tiers == {"A": "white", "B": "white", "C": "red", "D": "red"}


def test_net_refund_credits_clearing_and_zero_amount_order_posts_zeros(inputs_of):
    inputs = inputs_of(
        statement_lines=[
            make_statement_line("A", "Principal", "-40.00"),
            make_statement_line("B", "Principal", "0"),
        ],
        erp_payments=[make_booking("A", "-40.00")],
        **make_customer_tables("A", "B"),
    )
    journal = Close(inputs).keep("reconciliation").payment_journal
    assert values(journal, "line_kind", "order_id", "debit", "credit") == [
        ("clearing", None, "0.00", "40.00"),
        ("refund", "A", "40.00", "0.00"),
        ("refund", "B", "0.00", "0.00"),
        ("sale", "B", "0.00", "0.00"),
    ]


@pytest.mark.parametrize(
    ("retry_red", "expected"),
    [
        (False, ("50.00", "Unknown Error: Check Delta")),
        (True, ("-50.00", "Purchase in previous period's Marketplace Statement")),
    ],
)
def test_retrying_red_orders_includes_payments_and_refunds(
    inputs_of, retry_red, expected
):
    inputs = inputs_of(
        statement_lines=[make_statement_line("A", "Principal", "-50.00")],
        erp_payments=[make_booking("A", "100.00"), make_booking("A", "-100.00")],
        **make_customer_tables("A"),
    )
    close = Close(inputs, CloseOptions(retry_red=retry_red))
    assert values(close.exceptions, "delta", "reason") == [expected]


@pytest.mark.parametrize(
    ("orders", "switched_on", "delta"),
    [("A", False, "-30.00"), ("A", True, "0.00"), ("AB", True, "-30.00")],
)
def test_unreferenced_refund_requires_unique_matching_order(
    inputs_of, orders, switched_on, delta
):
    unreferenced_refund = make_booking(None, "-30.00", customer_name="C1 Buyer")
    inputs = inputs_of(
        statement_lines=[
            make_statement_line(o, "Principal", amount)
            for o in orders
            for amount in ("30", "-30")
        ],
        erp_payments=[
            unreferenced_refund,
            *(make_booking(order_id, "30.00") for order_id in orders),
        ],
        **make_customer_tables(*orders),
    )
    close = Close(inputs, CloseOptions(match_loose_refunds=switched_on))
    assert values(close.reconciliation, "delta") == [(delta,)] * len(orders)


def test_per_batch_close_matches_combined_close_with_all_options_enabled(inputs_of):
    orders = (("A", "DE"), ("B", "US"))
    lines = [
        make_statement_line(o, "Principal", a, country)
        for o, country in orders
        for a in ("30", "-30")
    ]
    bookings = [
        make_booking("A", "30"),
        make_booking("B", "30"),
        make_booking(None, "-30", customer_name="C1 Buyer"),
    ]
    inputs = inputs_of(
        statement_lines=lines, erp_payments=bookings, **make_customer_tables("A", "B")
    )

    def reconcile_batches(*batches: tuple[str, str]) -> list[tuple]:
        close = Close(inputs, CloseOptions(batches or None, True, True, True, True))
        reconciled = close.keep("enriched").reconciliation
        return values(reconciled, "order_id", "refund_status", "credit", "delta")

    expected = [
        ("A", "ambiguous", "0.00", "-30.00"),
        ("B", "ambiguous", "0.00", "-30.00"),
    ]
    assert (
        reconcile_batches(GERMANY) + reconcile_batches(UNITED_STATES)
        == reconcile_batches()
        == expected
    )


def test_report_uses_short_labels_for_batch_without_missing_refunds(inputs_of):
    inputs = inputs_of(
        statement_lines=[make_statement_line("A", "Principal", "0")],
        erp_payments=[make_booking("A", "100.00"), make_booking("A", "-40.00")],
        **make_customer_tables("A"),
    )
    report = Close(inputs).keep("reconciliation").exception_report
    expected = [("Refund less than total amount", "Missing RMA")]
    assert values(report, "reason", "report_reason") == expected


def test_order_customer_uses_last_distinct_name_and_first_id(inputs_of):
    names = ["A x", "B y", "A x", "Tax Office"]
    inputs = inputs_of(
        erp_orders=[{"order_id": "1", "customer_name": name} for name in names],
        tax_agencies=[{"customer_name": "Tax Office"}],
        customer_ids=[
            {"customer_code": "B", "customer_id": customer_id} for customer_id in "78"
        ],
    )
    assert values(Close(inputs).order_customers) == [("1", "B y", "B", "7")]


def test_skus_resolve_to_longest_catalogue_substring_match(inputs_of):
    expected = {
        "EU.XAB123Y-FBA": ("AB123", True),
        "EU.AB123": ("AB123", False),
        "B000000001X": ("AB123", True),
        "AB123-N01": ("AB123-N01", False),
        "XEF789": ("XEF789", False),
        "AAB": ("AAB", False),
        "x" * 5000 + "AB123": ("AB123", True),
        None: (None, False),
    }
    asins = {
        "AB1": "B000000002",
        "AB123": "B000000001",
        "EF789": "",
        "A+B": "B000000003",
    }
    inputs = inputs_of(
        statement_lines=[
            make_statement_line("A", "Principal", "1", sku=sku) for sku in expected
        ],
        products=[{"sku": sku, "asin": asin} for sku, asin in asins.items()],
    )
    cleaned = Close(inputs, CloseOptions(clean_skus=True)).lines.collect()
    assert {row.raw_sku: (row.sku, row.resolved) for row in cleaned} == expected


def test_invalid_rules_are_rejected():
    with pytest.raises(ValueError, match="tolerance"):
        Rules(tolerance=Decimal(-1))
    with pytest.raises(TypeError, match="tolerence"):
        Rules.from_dict({"tolerence": 5})
