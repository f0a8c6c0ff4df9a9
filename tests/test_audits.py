"""Test audit and analysis jobs on small synthetic inputs against hand-calculated results."""

from datetime import date, timedelta

import pytest

from settlebook.jobs.catalog import JOBS
from settlebook.sources.tables import PartitionedTable
from settlebook.terms import BATCH_ORDER
from tests.support.brute_force import group, total
from tests.support.golden import golden_tables
from tests.support.tables import (
    assert_same_rows,
    make_booking,
    make_customer_tables,
    make_statement_line,
    sql_rows,
    values,
)


@pytest.fixture
def run(spark, inputs_of):
    """Return a function that runs a job on the given statement lines and other tables."""
    return lambda job_name, lines, **tables: JOBS[job_name](
        spark, inputs_of(statement_lines=lines, **tables).data_dir
    )


def make_refund_line(order_id: str, description: str, amount: str, **fields) -> dict:
    return make_statement_line(
        order_id, description, amount, transaction_type="Refund", **fields
    )


def test_duplicate_refund_file_does_not_create_claims(run):
    lines = [make_statement_line(order_id, "Principal", "40") for order_id in "AB"]
    refunds = [
        make_refund_line(order_id, "Principal", "-40", line_no=n)
        for n, order_id in enumerate("ABB")
    ]
    lines += refunds + [row | {"file_name": "1 (2).txt"} for row in refunds]
    claims = run("refund_exceptions", [row | {"sku": "S"} for row in lines])
    assert values(claims, "order_id", "refunded", "excess_refund") == [
        ("B", "80.00", "40.00")
    ]


def test_bridge_itemizes_amounts_missing_from_journals(run):
    tables = golden_tables()
    tables["brand_accounts"] = [
        row for row in tables["brand_accounts"] if row["brand"] != "Birch"
    ]
    bridge = run("sum_check_bridge", tables.pop("statement_lines"), **tables)
    de_bridge = bridge.where("country = 'DE'").drop("batch_label", "country")
    assert values(de_bridge) == [("9.00", "-25.00", "30.00", "4.00", "0.00")]


def test_aging_bucket_bounds_are_inclusive(run):
    ages = [0, 30, 31, 60, 61, 90, 91, 180, 181]
    posted_dates = {
        f"O{age}": str(date(2024, 4, 30) - timedelta(age)) for age in ages
    } | {"none": "soon"}
    lines = [
        make_statement_line(order_id, "Principal", "21", posted_date=day)
        for order_id, day in posted_dates.items()
    ]
    lines += [
        make_statement_line("O30", "Principal", "-50"),
        make_statement_line("O181", "Principal", "-1"),
    ]
    aging = run("open_variance_aging", lines, **make_customer_tables(*posted_dates))
    assert values(aging.drop("country")) == [
        ("0-30", 2, "21.00", "-29.00"),
        ("31-60", 2, "42.00", "0.00"),
        ("61-90", 2, "42.00", "0.00"),
        ("91-180", 2, "42.00", "0.00"),
        ("undated", 1, "21.00", "0.00"),
    ]


def test_flags_commission_over_100_basis_points_above_lower_median(run):
    fees_by_sku = {
        "six": ["15", "15", "15", "15.50", "16", "16.01"],
        "four": ["1", "1", "1", "90"],
    }
    lines = [
        make_statement_line(f"{sku}{n}", description, amount, sku=sku)
        for sku, fees in fees_by_sku.items()
        for n, fee in enumerate(fees)
        for description, amount in (("Principal", "100"), ("Commission", f"-{fee}"))
    ]
    overcharges = run("commission_rate_audit", lines)
    assert values(overcharges) == [
        ("DE", "six5", "six", "100.00", "16.01", 1601, 1500, "1.01")
    ]


def test_clawback_matches_latest_reimbursement_as_of_its_posted_date(run):
    reimbursements = [
        ("REVERSAL_REIMBURSEMENT", *row) for row in [("10", 5), ("12", 5), ("99", 9)]
    ]
    clawbacks = [
        ("COMPENSATED_CLAWBACK", *row) for row in [("-12", 5), ("-12.01", 8), ("-1", 4)]
    ]
    lines = [
        make_statement_line("A", d, a, sku="S", posted_date=f"2024-04-0{day}")
        for d, a, day in reimbursements + clawbacks
    ]
    pairs = run("pair_clawbacks", lines)
    assert values(
        pairs, "row_seq", "reimbursement_row_seq", "days_between", "status"
    ) == [
        (4, 2, 0, "covered"),
        (5, 2, 3, "excessive"),
        (6, None, None, "unpaired"),
    ]


def test_cohorts_use_calendar_months_and_ignore_refunds_before_sale(run):
    lines = [
        make_statement_line(order_id, "Principal", "1", posted_date="2023-12-31")
        for order_id in "ABCD"
    ]
    refund_dates = {"A": "2024-01-01", "B": "2023-12-30", "C": "2024-03-01"}
    lines += [
        make_refund_line(order_id, "Principal", "-1", posted_date=day)
        for order_id, day in refund_dates.items()
    ]
    cohorts = run("refund_cohorts", lines)
    assert values(cohorts, "months_after", "refund_rate") == list(
        enumerate([0, 0.25, 0.25, 0.5])
    )


def test_line_is_sampled_when_running_total_reaches_sampling_point(run):
    amounts = ["2499.99", "-0.01", "0", "4999.99", "10000.01"]
    sample = run(
        "audit_sample",
        [make_statement_line("A", "Principal", amount) for amount in amounts],
    )
    sampled_rows = values(sample, "row_seq", "running_total", "hits")
    assert sampled_rows == [(2, "2500.00", 1), (5, "17500.00", 3)]


def test_detects_duplicate_bookings_within_three_days(run):
    amounts_by_day = {1: "1,000", 4: "1000.00", 8: "1000", 9: "1000.01"}
    bookings = [
        make_booking("A", a, booked_date=date(2024, 4, day))
        for day, a in amounts_by_day.items()
    ]
    duplicates = run("duplicate_bookings", [], erp_payments=bookings + bookings[2:3])
    assert values(duplicates, "row_seq", "previous_row_seq", "days_apart") == [
        (2, 1, 3),
        (5, 3, 0),
    ]


def test_period_cutoff_sums_lines_posted_in_other_months(run):
    posted_dates = [
        "2024-03-31",
        "01.04.2024",
        "2024-04-30",
        "01.05.2024",
        "31.04.2024",
    ]
    lines = [
        make_statement_line("A", "Principal", "5", posted_date=day)
        for day in posted_dates
    ]
    lines.append(
        make_statement_line(
            "A", "Commission", "-1", posted_date=posted_dates[0], amount_type="ItemFees"
        )
    )
    assert values(run("period_cutoff", lines).drop("batch_label", "country")) == [
        ("2024-03", 1, 2, "5.00", "-1.00"),
        ("2024-05", -1, 1, "5.00", "0.00"),
    ]


def test_recovers_reference_only_when_memo_contains_one_order_id(run):
    memos = [" 11-2 ", "paid: 11-2, thanks", "11-2", "11-2 and 11-3", "111-2", "11-2-0"]
    lines = [
        make_statement_line(order_id, "Principal", "1") for order_id in ("11-2", "11-3")
    ]
    recovered = run(
        "recover_booking_references",
        lines,
        erp_payments=[make_booking(m, "1") for m in memos],
    )
    assert values(recovered, "row_seq", "order_id") == [(1, "11-2"), (2, "11-2")]


def test_three_way_match_identifies_outlier_source(run):
    order_totals = {
        "A": (9, 9, 9),
        "B": (29, 9, 9),
        "C": (9, 29.01, 9),
        "D": (9, 9, 0),
        "E": (1, 2, 3),
    }
    lines = [
        make_statement_line(order_id, "Principal", str(row[0]))
        for order_id, row in order_totals.items()
    ]
    lines += [
        make_statement_line("A", "MarketplaceFacilitatorTax-Principal", "-1"),
        make_statement_line("F", "Commission", "-1"),
    ]
    sale = {"doc_type": "Cash Sale"}
    documents = [
        sale | {"order_id": order_id, "amount": str(row[1])}
        for order_id, row in order_totals.items()
    ]
    bookings = [
        make_booking(order_id, str(row[2])) for order_id, row in order_totals.items()
    ]
    bookings += [make_booking("F", "-5"), make_booking("elsewhere", "5")]
    mismatches = run(
        "three_way_order_match", lines, erp_orders=documents, erp_payments=bookings
    )
    assert values(mismatches, "order_id", "side", "outlier", "spread", "tier") == [
        ("B", "sale", "statement", "20.00", "white"),
        ("C", "sale", "documents", "20.01", "red"),
        ("D", "sale", "bookings", "9.00", "white"),
        ("E", "sale", "all", "2.00", "white"),
        ("F", "refund", "bookings", "5.00", "white"),
    ]


def test_shared_fees_are_allocated_to_the_cent_with_ties_to_first_brand(run):
    sales = {"A": "10", "B": "10", "C": "10", "D": "-99"}
    lines = [
        make_statement_line("O", "Principal", amount, sku=f"x.{sku}-FBA")
        for sku, amount in sales.items()
    ]
    lines += [
        make_statement_line(None, "Storage Fee", "-1.01"),
        make_statement_line(None, "Storage Fee", "-2", sku="D"),
    ]
    lines += [
        make_statement_line(None, "Storage Fee", "-3", "US"),
        make_statement_line(None, "Reserve Held", "-500"),
    ]
    accounts_by_fee = {"Storage Fee": "350", "Reserve Held": "1611"}
    costs = run(
        "allocate_shared_fees",
        lines,
        products=[{"sku": sku, "brand": sku.lower()} for sku in sales],
        fee_accounts=[
            {"amount_description": fee, "account_id": a}
            for fee, a in accounts_by_fee.items()
        ],
    )
    assert values(costs, "country", "brand", "direct", "allocated") == [
        ("DE", "a", "0.00", "-0.34"),
        ("DE", "b", "0.00", "-0.34"),
        ("DE", "c", "0.00", "-0.33"),
        ("DE", "d", "-2.00", "0.00"),
        ("US", "Corporate", "0.00", "-3.00"),
    ]


def test_tax_return_deduplicates_and_groups_by_posting_month_and_collector(run):
    lines = [
        make_statement_line("A", "Principal", "100", posted_date="31.03.2024"),
        make_statement_line("A", "Principal", "-10", amount_type="Promotion"),
        make_statement_line("A", "Tax", "17,10", posted_date="01.04.2024"),
        make_statement_line("A", "Commission", "-15", amount_type="ItemFees"),
        make_statement_line("B", "Principal", "50"),
        make_statement_line("B", "Tax", "9.50"),
        make_statement_line("B", "ShippingTax", "1"),
        make_statement_line(
            "B", "WithheldVAT-Principal", "-9.50", amount_type="ItemWithheldTax"
        ),
        make_statement_line("C", "Principal", "20"),
        make_statement_line("D", "Principal", "unreadable"),
        make_refund_line("A", "Principal", "-90"),
        make_refund_line("A", "Tax", "-17.10"),
    ]
    lines += [row | {"file_name": "1 (2).txt"} for row in lines]
    assert values(run("sales_tax_return", lines).drop("country")) == [
        ("2024-03", "Order", "seller", 1, "90.00", "17.10", "0.00", "17.10"),
        ("2024-04", "Order", "marketplace", 1, "50.00", "10.50", "9.50", "1.00"),
        ("2024-04", "Order", "nobody", 1, "20.00", "0.00", "0.00", "0.00"),
        ("2024-04", "Refund", "seller", 1, "-90.00", "-17.10", "0.00", "-17.10"),
    ]


def test_booking_delay_uses_earliest_booking_of_same_type(run):
    delays = dict(zip("ABCDEFGHIJ", [-1, 0, 1, 1, 2, 3, 4, 10, 11, 40]))
    lines = [
        make_statement_line(order_id, "Principal", "9", posted_date="2024-04-20")
        for order_id in [*delays, "K"]
    ]
    lines += [
        make_statement_line("L", "Principal", "9"),
        make_refund_line("A", "Principal", "-9", posted_date="2024-04-21"),
    ]
    payments = [
        make_booking(order_id, "9", booked_date=date(2024, 4, 20) + timedelta(days))
        for order_id, days in [*delays.items(), ("A", 50), ("L", 60)]
    ]
    assert values(
        run("booking_delays", lines, erp_payments=payments).drop("country")
    ) == [
        ("Order", 11, 10, 2, 2, 11, 40),
        ("Refund", 1, 0, 0, None, None, None),
    ]


def test_traced_lines_sum_to_posting_amount(spark, sample_dir):
    order_ids = {
        row["row_seq"]: row["order_id"] for row in sql_rows(sample_dir, "lines")
    }
    reconciled = group(sql_rows(sample_dir, "reconcile_orders"), *BATCH_ORDER)
    audit_trail = (
        JOBS["trace_statement_postings"](spark, sample_dir)
        .dropna(subset="journal")
        .collect()
    )
    for (posting_ref,), lines in group(audit_trail, "posting_ref").items():
        first, amount = min(lines), total(lines, "amount")
        assert first.row_seq == posting_ref
        if first.route == "order":
            (order,) = reconciled[
                first.batch_label, first.country, order_ids[posting_ref]
            ]
            assert amount == order["grand_total"]
        else:
            assert abs(amount) == abs(first.posted)


def test_payment_stays_in_transit_until_order_period(spark, inputs_of, folder):
    def make_payment(memo: str | None, amount: str, month: int | None) -> dict:
        return make_booking(
            memo, amount, account_id="241", booked_date=month and date(2024, month, 9)
        )

    payments = [
        make_payment("A", "50", 2),
        make_payment("B", "7", 3),
        make_payment(None, "5", 3),
        make_payment(None, "-5", 3),
    ]
    lines = [
        make_statement_line("A", "Principal", "50"),
        make_statement_line("B", "Principal", "7", period="03.2024"),
    ]
    inputs = inputs_of(
        statement_lines=lines,
        erp_payments=[*payments, make_payment("C", "1", None)],
        **make_customer_tables("A", "B"),
    )
    balances = JOBS["reconcile_transit_accounts"](spark, inputs.data_dir, folder.path)
    assert values(balances.drop("account_id")) == [
        ("DE", "2024-02", "50.00", "0.00", "50.00", "50.00", 1),
        ("DE", "2024-03", "7.00", "7.00", "50.00", "50.00", 1),
        ("DE", "2024-04", "0.00", "50.00", "0.00", "0.00", 0),
        (None, "2024-03", "0.00", "0.00", "0.00", "10.00", 2),
    ]
    open_items = [
        row for row in sql_rows(inputs.data_dir, "transit_items") if row["balance"]
    ]
    assert_same_rows(
        PartitionedTable(folder / "transit_open_items", "month_end").read(), open_items
    )
    undated = spark.read.parquet((folder / "quarantine/undated_transit_movements").path)
    assert values(undated, "reference", "booked") == [("C", "1.00")]
