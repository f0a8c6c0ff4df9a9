"""Tests for booking allocation, lump payment matching, SKU suggestions and account linking."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from settlebook.analytics import lump_payments
from settlebook.analytics.allocation import allocate_bookings, allocation_rounds
from settlebook.analytics.lump_payments import (
    SearchBudget,
    match_lump_payments,
    plan_searches,
)
from settlebook.analytics.mutual_pairs import OUTSIDE, Lot, pair_lots
from settlebook.analytics.subset_sums import (
    MULTIPLE_SOLUTIONS,
    MAX_TABLE_RUNS,
    Subproblem,
    split_subproblem,
    count_subsets,
    find_unique_subset,
)
from settlebook.analytics.typos import generate_candidates, suggest_skus
from settlebook.jobs import matching
from settlebook.operators.keyed import union_tables
from tests.support import brute_force
from tests.support.tables import assert_same_rows, read_tables, sql_rows, values

ORDERS_SCHEMA = (
    "batch_label string, country string, order_id string, customer_code string, "
    "delta decimal(18,2), posted date"
)
BOOKINGS_SCHEMA = (
    "row_seq bigint, customer_name string, booked_date date, amount decimal(18,2), memo string, "
    "doc_type string"
)
DAY = date(2024, 4, 10)


def order(
    order_id: str, delta, code="C1", country="DE", period="04.2024", posted=DAY
) -> dict:
    batch = {
        "batch_label": f"M {period}{country}",
        "country": country,
        "posted": posted,
    }
    return {
        "order_id": order_id,
        "customer_code": code,
        "delta": Decimal(delta),
        **batch,
    }


def payment(row_seq: int, amount, code="C1", day=DAY) -> dict:
    payer = {
        "customer_name": f"{code} Buyer",
        "customer_code": code,
        "doc_type": "Payment",
    }
    return {"row_seq": row_seq, "amount": Decimal(amount), "booked_date": day, **payer}


def test_allocation_job_matches_greedy_reference(spark, data_dir):
    codes = {
        row["order_id"]: row["customer_code"]
        for row in sql_rows(data_dir, "order_customers")
    }
    exceptions = [
        r | {"customer_code": codes[r["order_id"]]}
        for r in sql_rows(data_dir, "exception_report")
    ]
    unreferenced = [
        row
        for row in sql_rows(data_dir, "bookings")
        if row["unreferenced"] and row["amount"] is not None
        if row["doc_type"] in ("Payment", "Customer Refund")
    ]
    expected = brute_force.allocate(exceptions, unreferenced)
    assert expected
    assert_same_rows(matching.allocate_unreferenced_bookings(spark, data_dir), expected)


@pytest.mark.parametrize(("customers", "batch_rows"), [(60, 6), (60, 10_000), (1, 20)])
def test_allocation_is_independent_of_batching(spark, configure, customers, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rng = Random(5)
    codes = [f"C{number}" for number in range(customers)]
    amounts = [
        "310.00",
        "315.00",
        "320.00",
        "325.00",
        "330.00",
        "350.00",
        "350.01",
        "-25",
        "-5",
    ]
    periods = ["12.2023", "01.2024", "02.2024"]
    days = [date(2024, 1, 9), date(2024, 2, 1), None]
    orders = [
        order(f"O{n}", *map(rng.choice, (amounts, codes, ["DE", "US"], periods)))
        for n in range(900)
    ]
    bookings = [
        payment(n, *map(rng.choice, (amounts, codes, days))) for n in range(1000)
    ]
    dfs = spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(
        bookings, BOOKINGS_SCHEMA
    )
    assert_same_rows(allocate_bookings(*dfs), brute_force.allocate(orders, bookings))


def test_many_tied_amounts_for_one_customer_are_allocated_in_order(spark):
    orders = spark.createDataFrame(
        [order(f"O{n:05}", 49 + n % 2 * 2) for n in range(9000)], ORDERS_SCHEMA
    )
    bookings = spark.createDataFrame(
        [payment(n, 50) for n in range(8000)], BOOKINGS_SCHEMA
    )
    allocated = allocate_bookings(orders, bookings)
    assert values(allocated, "row_seq", "order_id") == [
        (n, f"O{n:05}") for n in range(8000)
    ]


@pytest.mark.parametrize("seed", range(60))
def test_pairing_within_amount_range_agrees_with_global_greedy_matching(seed):
    rng, tolerance, expected = Random(seed), seed % 7, {}
    lots = sorted(
        Lot(n >= 40, rng.randrange(3), rng.randrange(seed + 5), n, 1)
        for n in range(40 + seed)
    )
    for _, booking_item, order_item in sorted(
        (abs(b.cents - o.cents), b.item, o.item)
        for b, o in combinations(lots, 2)
        if o.is_order > b.is_order and 0 <= b.month - o.month <= 1
        if abs(b.cents - o.cents) <= tolerance
    ):
        if booking_item not in expected and order_item not in expected:
            expected |= {booking_item: order_item, order_item: booking_item}

    for low, high in [(0, 99), (2, seed // 2 + 3)]:
        inside = {lot for lot in lots if low <= lot.cents <= high}
        outside = {lot._replace(item=OUTSIDE) for lot in set(lots) - inside}
        actual = {
            item: partner
            for item, partner, _ in pair_lots(sorted(inside | outside), tolerance)
        }
        pending = {item for item, partner in actual.items() if partner is None}
        actual |= {partner: item for item, partner in actual.items()}
        resolved = {lot.item for lot in inside} - pending
        assert all(actual.get(item) == expected.get(item) for item in resolved)
        assert outside or not pending


def test_dense_guest_account_is_split_into_tiles_and_converges_in_few_rounds(spark):
    rng = Random(6)

    def random_amount() -> Decimal:
        return Decimal(rng.randrange(3000, 5000)) / 100

    periods = ["03.2024", "04.2024"]
    days = [DAY, DAY + timedelta(30)]
    orders = [
        order(f"O{n}", random_amount(), period=rng.choice(periods)) for n in range(700)
    ]
    bookings = [payment(n, random_amount(), day=rng.choice(days)) for n in range(700)]
    dfs = spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(
        bookings, BOOKINGS_SCHEMA
    )
    rounds = list(allocation_rounds(*dfs, tile_items=160))
    pairs = union_tables(*(result.pairs for result in rounds))
    assert_same_rows(pairs, brute_force.allocate(orders, bookings))

    tile_sizes = Counter(values(rounds[0].lots.where("item >= 0"), "tile"))
    assert len(tile_sizes) == 9 and max(tile_sizes.values()) <= 170
    assert len(rounds) <= 4 and {result.tile_items for result in rounds} == {160}
    assert rounds[1].open_items < rounds[0].open_items / 2


def test_orders_with_identical_price_are_aggregated_into_few_lots(spark):
    guest = "'G' AS customer_code"
    price = "CAST(49.99 AS decimal(18,2))"
    batch = "'M 04.2024DE' AS batch_label", "'DE' AS country"
    orders = spark.range(10**5, 2 * 10**5).selectExpr(
        *batch, "string(id) AS order_id", guest, f"{price} AS delta"
    )
    template = spark.createDataFrame([payment(0, 50, "G")], BOOKINGS_SCHEMA)
    bookings = template.withColumn(
        "row_seq", F.explode(F.expr("sequence(100000L, 219999)"))
    )
    (single_round,) = allocation_rounds(orders, bookings)
    assert single_round.lots.count() < 20
    in_order_counts = single_round.pairs.groupBy(
        F.expr("string(row_seq) = order_id")
    ).count()
    assert values(in_order_counts) == [(True, 10**5)]


def run_lump_matching(
    spark, orders: list[dict], payments: list[dict], **options
) -> list[tuple]:
    dfs = spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(
        payments, BOOKINGS_SCHEMA
    )
    return values(match_lump_payments(*dfs, **options), "row_seq", "status", "order_id")


def test_lump_payment_match_requires_unique_subset_of_orders(spark):
    debts = {
        "C1": [30, 30, 45, 7],
        "C2": [10, 20, 25, 5],
        "C3": [11, 12],
        "C4": [40],
        "C5": [1, 1, 5],
    }
    orders = [
        order(f"{c}-{n}", d, c) for c, owed in debts.items() for n, d in enumerate(owed)
    ]
    orders += [
        order("abroad", 2, "C4", "US"),
        order("old", 3, "C4", posted=DAY - timedelta(15)),
    ]
    paid = [
        ("C1", 105),
        ("C2", 30),
        ("C3", 23),
        ("C3", 23),
        ("C4", 40),
        ("C4", 42),
        ("C4", 43),
    ]
    paid += [("C5", 6), ("C1", 10**6)]
    payments = [payment(n, amount, code) for n, (code, amount) in enumerate(paid)]
    payments += [payment(9, 52, day=None), payment(10, 52) | {"customer_name": None}]
    payments += [payment(11, 0), payment(12, 0) | {"amount": None}]
    assert run_lump_matching(spark, orders, payments) == [
        *((0, "matched", f"C1-{n}") for n in range(3)),
        (1, "ambiguous", None),
        (2, "contested", None),
        (3, "contested", None),
        (4, "single_order", "C4-0"),
        (5, "no_match", None),
        (6, "no_match", None),
        (7, "ambiguous", None),
        (8, "no_match", None),
        (9, "undated", None),
        (10, "no_customer", None),
        (11, "no_amount", None),
        (12, "no_amount", None),
    ]


def test_lump_matching_handles_very_large_amounts(spark):
    orders = [order("A", 60_000), order("B", 60_000)]
    orders += [
        order(name, d, "C2") for name, d in zip("CDE", ["7000000000.01", 9 * 10**15, 5])
    ]
    payments = [payment(1, 120_000), payment(2, "9000007000000000.01", "C2")]
    expected = [
        (row_seq, "matched", name) for row_seq, name in zip([1, 1, 2, 2], "ABCD")
    ]
    assert run_lump_matching(spark, orders, payments) == expected


def test_skewed_booking_date_is_split_across_partitions(spark):
    keys = ("'guest' AS customer_code", "date'2024-04-10' AS booked_date")
    payments = spark.range(1000).selectExpr(*keys, "id + 9000 AS paid")
    debts = spark.range(5000).selectExpr(
        *keys, "'DE' AS country", "id + 999 AS cents", "1 AS copies"
    )
    sizes = (
        plan_searches(payments, debts)
        .select(F.spark_partition_id(), F.size("paid"))
        .collect()
    )
    assert (
        len({partition for partition, _ in sizes}) > 4
        and max(size for _, size in sizes) < 100
    )


def test_high_volume_account_is_searched_exhaustively(spark):
    orders = [order(f"O{n}", 50 + n % 300) for n in range(20_000)]
    orders += [order("A", "0.10"), order("B", "0.25")]
    assert run_lump_matching(
        spark, orders, [payment(1, "0.35"), payment(2, 900), payment(3, "900.01")]
    ) == [
        (1, "matched", "A"),
        (1, "matched", "B"),
        (2, "ambiguous", None),
        (3, "no_match", None),
    ]


@pytest.mark.parametrize("seed", range(30))
def test_subset_search_matches_brute_force(seed):
    rng = Random(seed)
    owed = sorted(
        rng.choices(rng.sample(range(1, 40), rng.choice([1, 2, 5, 39])), k=11)
    )
    debts = list(Counter(owed).items())
    targets = rng.sample(range(1, 300), rng.choice([1, 90]))
    subsets = [subset for size in range(1, 12) for subset in combinations(owed, size)]
    counts = Counter(map(sum, subsets))
    for table_runs in (0, 5, MAX_TABLE_RUNS):
        assert count_subsets(debts, targets, table_runs) == [
            min(counts[t], MULTIPLE_SOLUTIONS) for t in targets
        ]
    for subset in (subset for subset in subsets if counts[sum(subset)] == 1):
        assert find_unique_subset(debts, sum(subset)) == sorted(set(subset))


def test_subset_search_is_exhaustive_when_debts_exceed_table_capacity():
    owed = Random(1).sample(range(10**15), 28)
    debts = [(cents, 1) for cents in owed]
    target = sum(owed[::2])
    assert count_subsets(debts, [target, target + 1]) == [1, 0]
    assert find_unique_subset(debts, target) == sorted(owed[::2])


@pytest.mark.parametrize(
    "step, ending, unreachable",
    [(100, 99, 40_000_000), (1000, 995, 40_000_001), (700, 3, 35_000_500)],
)
def test_prices_with_same_remainder_are_solved_within_step_budget(
    step, ending, unreachable
):
    owed = [
        price + ending
        for price in Random(1).sample(range(140_000, 2_000_000, step), 100)
    ]
    min_sum = sum(sorted(owed)[:38])
    targets = [unreachable, sum(owed[:38]), min_sum, min_sum - step]
    assert count_subsets([(cents, 1) for cents in owed], targets, steps=10**6) == [
        0,
        MULTIPLE_SOLUTIONS,
        1,
        0,
    ]


@pytest.mark.parametrize("seed", range(30))
def test_splitting_into_subproblems_preserves_solution_count(seed):
    rng = Random(seed)
    debts = sorted(Counter(rng.choices(range(1, 60), k=9)).items())
    for target in rng.sample(range(1, 300), 20):
        num_free, subproblems = split_subproblem(debts, Subproblem(target, 1, []), 4)
        total = sum(
            sub.ways * count_subsets(debts[:num_free], [sub.rest])[0]
            for sub in subproblems
        )
        assert [min(total, MULTIPLE_SOLUTIONS)] == count_subsets(debts, [target])


def test_search_exceeding_task_budget_is_distributed(spark, monkeypatch):
    pending_counts = []
    search_rounds = lump_payments.search_rounds

    def spy_search_rounds(*args):
        for outcomes in search_rounds(*args):
            pending_counts.append(outcomes.where("free IS NOT NULL").count())
            yield outcomes

    monkeypatch.setattr(lump_payments, "search_rounds", spy_search_rounds)
    owed = Random(2).sample(range(10**9), 16)
    owed.append(owed[0] + owed[2])
    orders = [order(f"O{n:02}", amount) for n, amount in enumerate(owed)]
    paid = [sum(owed[1::2]), sum(owed[1::2]) + 1, sum(owed[:8])]
    actual = run_lump_matching(
        spark, orders, list(map(payment, range(3), paid)), effort=SearchBudget(8, 100)
    )
    matched = [(0, "matched", f"O{n:02}") for n in range(1, 16, 2)]
    assert actual == [*matched, (1, "no_match", None), (2, "ambiguous", None)]
    assert pending_counts[0] >= 32 and pending_counts[-1] == 0


def test_matched_lump_payments_balance_and_do_not_reuse_orders(spark, sample_dir):
    rows = matching.match_lump_payments(spark, sample_dir).collect()
    unreferenced = (
        row for row in sql_rows(sample_dir, "bookings") if row["unreferenced"]
    )
    assert {r.row_seq for r in rows} == {
        r["row_seq"] for r in unreferenced if r["doc_type"] == "Payment"
    }
    rows = [row for row in rows if row.status == "matched"]
    assert len({(row.batch_label, row.order_id) for row in rows}) == len(rows) > 0
    for matches in brute_force.group(rows, "row_seq").values():
        assert brute_force.total(matches, "owed") == matches[0].amount
        assert len(matches) == matches[0].order_count > 1


def assert_closest(suggestions, observed: set[str], catalogue: set[str]) -> None:
    def compute_distances(sku: str):
        return (
            brute_force.edit_distance(sku, c)
            for c in catalogue
            if abs(len(c) - len(sku)) <= 2
        )

    min_distances = {
        sku: min(compute_distances(sku), default=3) for sku in observed - catalogue
    }
    rows = suggestions.collect()
    assert sorted((r.sku, r.distance) for r in rows) == sorted(
        item for item in min_distances.items() if item[1] <= 2
    )
    for row in rows:
        assert row.suggested_sku in catalogue
        assert brute_force.edit_distance(row.sku, row.suggested_sku) == row.distance


def test_statement_skus_within_max_edit_distance_get_closest_suggestion(
    spark, data_dir
):
    observed = {row["sku"] for row in sql_rows(data_dir, "clean_statement_skus")} - {
        None
    }
    catalogue = {row["sku"] for row in read_tables(data_dir)["products"]} - {None}
    assert_closest(
        matching.suggest_catalogue_skus(spark, data_dir), observed, catalogue
    )


def test_suggestions_are_closest_for_dense_catalogue_and_long_skus(spark):
    rng = Random(3)
    lengths = [*[1, 3, 6, 6, 7, 7] * 15, *range(38, 44), 90]
    catalogue = {"".join(rng.choices("ABCé", k=length)) for length in lengths}
    observed = {""}
    for sku in sorted(catalogue) * 6:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(sku))
            sku = (
                sku[:pos]
                + rng.choice(["", "a", "É", "😀"])
                + sku[pos + rng.randint(0, 1) :]
            )
        observed.add(sku)
    dfs = (
        spark.createDataFrame([(s,) for s in skus], "sku string")
        for skus in (observed, catalogue)
    )
    assert_closest(suggest_skus(*dfs), observed, catalogue)


def test_candidate_count_scales_linearly_for_long_skus_with_common_prefix(spark):
    def count_candidates(num_skus: int) -> int:
        catalogue = spark.range(num_skus).selectExpr(
            "repeat('AB-', 11) || left(md5(string(id)), 12) sku"
        )
        return generate_candidates(
            catalogue.selectExpr("left(sku, 44) || '?' AS sku"), catalogue
        ).count()

    assert 2 * count_candidates(200) == pytest.approx(count_candidates(400), rel=0.05)


def test_chain_and_star_graphs_each_form_one_account_group(spark, inputs_of):
    chain = [
        {"customer_code": f"A{n:04}", "customer_id": str(n // 2)} for n in range(600)
    ]
    star = [{"customer_code": f"B{n:04}", "customer_id": "guest"} for n in range(3000)]
    bridges = [
        {"order_id": str((n + 1) // 2), "customer_name": f"A{n:04} x"}
        for n in range(600)
    ]
    inputs = inputs_of(customer_ids=chain + star, erp_orders=bridges)
    groups = matching.link_customer_accounts(spark, inputs.data_dir)
    assert values(groups.groupBy("group_code", "group_size").count()) == [
        ("A0000", 600, 600),
        ("B0000", 3000, 3000),
    ]
