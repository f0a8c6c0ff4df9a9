"""Test approximate aggregates against exact results, and models against held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random
from statistics import mean

import pytest

from settlebook import Close, Inputs
from settlebook.jobs import insights, learning
from settlebook.models.fees import suggest_accounts
from settlebook.models.settlements import SHARE_CONDITIONS, flag_outliers
from tests.support.brute_force import group
from tests.support.tables import (
    make_statement_line,
    read_tables,
    sql_rows,
    values,
    write_tables,
)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    customer_ids = {
        row["order_id"]: row["customer_id"]
        for row in sql_rows(data_dir, "order_customers")
    }
    lines = [
        row | {"customer_id": customer_ids.get(row["order_id"])}
        for row in sql_rows(data_dir, "lines")
    ]
    grains = {
        "country_period": ["country", "period"],
        "country": ["country"],
        "period": ["period"],
    }
    estimates = insights.approx_order_counts(spark, data_dir).collect()
    for grain, keys in (grains | {"all": []}).items():
        exact = group((row for row in lines if row["period"]), *keys)
        estimated = group((row for row in estimates if row.grain == grain), *keys)
        assert estimated.keys() == exact.keys()
        for key, (estimate,) in estimated.items():
            assert estimate.line_count == len(exact[key])
            for column in ("order_id", "customer_id", "sku"):
                exact_count = len({row[column] for row in exact[key]} - {None})
                approx_count = estimate[f"{column.removesuffix('_id')}_count"]
                assert approx_count == pytest.approx(exact_count, rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    variances = group(
        (row for row in sql_rows(data_dir, "reconcile_orders") if row["delta"]),
        "country",
    )
    rows = insights.approx_delta_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(variances)
    for row in rows:
        abs_deltas = sorted(abs(order["delta"]) for order in variances[row.country,])
        assert row.variance_count == len(abs_deltas) and row.abs_delta in abs_deltas
        assert 100 * bisect_right(abs_deltas, row.abs_delta) >= (
            row.percentile - 1
        ) * len(abs_deltas)
        assert 100 * bisect_left(abs_deltas, row.abs_delta) <= (
            row.percentile + 1
        ) * len(abs_deltas)


def test_brand_model_beats_majority_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    brands = {row["sku"]: row["brand"] for row in sql_rows(sample_dir, "catalogue")}
    rows = learning.predict_missing_brands(spark, sample_dir).collect()
    held_out = {row.sku: row.predicted_brand for row in rows if row.held_out}
    assert {row.sku for row in rows if not row.held_out} == {
        s for s in brands if brands[s] is None
    }
    assert all(0 <= row.confidence <= 1 for row in rows)
    baseline_correct = max(Counter(brands[sku] for sku in held_out).values())
    model_correct = sum(brands[sku] == brand for sku, brand in held_out.items())
    assert len(held_out) >= 50 and model_correct >= baseline_correct + 0.25 * len(
        held_out
    )

    products = read_tables(sample_dir)["products"]
    relabeled = [
        row | {"brand": "Other"} if row["sku"] in held_out else row for row in products
    ]
    rerun = learning.predict_missing_brands(
        spark, write_tables(tmp_path, {"products": relabeled})
    )
    assert sorted(rerun.collect()) == sorted(rows)


@pytest.mark.parametrize("brand", [None, "Alder"])
def test_brand_model_falls_back_with_insufficient_training_data(
    spark, inputs_of, brand
):
    inputs = inputs_of(products=[{"sku": "A", "brand": brand}, {"sku": ""}])
    predicted = learning.predict_missing_brands(spark, inputs.data_dir).where(
        "sku = ''"
    )
    assert values(predicted) == [("", False, brand, 0.0)]


def test_refund_model_ranks_held_out_orders_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = (
        learning.predict_order_refunds(spark, sample_dir)
        .orderBy("country", "order_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    neg_scores = sorted(row.refund_probability for row in held_out if not row.refunded)
    pos_scores = [row.refund_probability for row in held_out if row.refunded]
    auc = mean(
        (bisect_left(neg_scores, p) + bisect_right(neg_scores, p)) / 2 / len(neg_scores)
        for p in pos_scores
    )
    assert auc >= 0.65
    assert mean(neg_scores + pos_scores) == pytest.approx(
        len(pos_scores) / len(held_out), abs=0.05
    )

    tables = read_tables(sample_dir)
    held_out_ids = {row.order_id for row in held_out}
    tables["statement_lines"] = [
        row
        for row in tables["statement_lines"]
        if not (row["transaction_type"] == "Refund" and row["order_id"] in held_out_ids)
    ]
    rerun = learning.predict_order_refunds(spark, write_tables(tmp_path, tables))
    scores = [
        row.refund_probability for row in rerun.orderBy("country", "order_id").collect()
    ]
    assert scores == pytest.approx([row.refund_probability for row in rows], abs=1e-9)


def test_every_sold_order_has_refund_probability(spark, awkward_dir):
    sold_orders = {
        (row["country"], row["order_id"])
        for row in sql_rows(awkward_dir, "lines")
        if (row["transaction_type"], row["amount_description"])
        == ("Order", "Principal")
        if row["order_id"] is not None
    }
    scored = learning.predict_order_refunds(spark, awkward_dir)
    assert values(
        scored.where("refund_probability BETWEEN 0 AND 1"), "country", "order_id"
    ) == sorted(sold_orders)


def test_suggests_correct_accounts_for_held_out_fees(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    held_out = inputs["fee_accounts"].where(
        "amount_description IN ('Aged Stock Shelf Fee', 'Sponsored Banner Charge', 'DEPOT_LOST', "
        "'Inbound Parcel Freight', 'Bagging Prep', 'Reserve Held', 'WithheldVAT-Shipping')"
    )
    mapped_fees = inputs["fee_accounts"].subtract(held_out)
    suggestions = suggest_accounts(
        Close(inputs).statement, mapped_fees, inputs["ledger_accounts"]
    )
    predicted = dict(values(suggestions, "amount_description", "account_id"))
    assert (
        sum(
            predicted[description] == account
            for description, account in values(held_out)
        )
        >= 6
    )
    assert not predicted.keys() & {"Principal", "principal", "Commission"}


def test_flags_only_settlements_with_injected_anomalies(spark, inputs_of):
    rng, lines = Random(2), []
    for settlement_id in range(30):
        refund_count = 25 if settlement_id == 3 else rng.randint(2, 5)
        charge = -4000 if settlement_id == 7 else -60
        rows = [
            make_statement_line("A", "Principal", str(rng.randint(20, 80)))
            for _ in range(40)
        ]
        rows += [
            make_statement_line("A", "Commission", "-7", amount_type="ItemFees")
        ] * 40
        rows += [
            make_statement_line("A", "Principal", "-50", transaction_type="Refund")
        ] * refund_count
        rows += [
            make_statement_line(None, "Shelf Fee", str(charge), amount_type="Other")
        ]
        lines += [row | {"settlement_id": str(settlement_id)} for row in rows]
    lines.append(
        make_statement_line(None, None, None, "SE", settlement_id="no amounts")
    )
    flags = learning.flag_unusual_settlements(
        spark, inputs_of(statement_lines=lines).data_dir
    )
    weights = flags.where("country = 'DE'").select("own_weight").distinct()
    assert flags.count() == 31 and values(weights) == [(30 / 32,)]
    assert values(flags.where("unusual"), "settlement_id", "measure") == [
        ("3", "refund_share"),
        ("7", "other_share"),
    ]


def test_outlier_score_changes_gradually_with_country_sample_size(spark):
    sample_sizes = {"large": 200} | {f"C{size:02}": size for size in range(2, 13)}
    rows = [
        (country, str(n)) for country, size in sample_sizes.items() for n in range(size)
    ]
    share_exprs = (
        f"if(country = 'large', 0.2D, 0.3D) AS {name}" for name in SHARE_CONDITIONS
    )
    features = spark.createDataFrame(
        rows, "country string, settlement_id string"
    ).selectExpr("*", "'M' AS batch_label", "100 AS line_count", *share_exprs)
    scores = [
        score
        for _, score in sorted(set(values(flag_outliers(features), "country", "score")))
    ][:-1]
    diffs = [previous - current for previous, current in zip(scores, scores[1:])]
    assert len(diffs) == 10 and 0 < min(diffs) and max(diffs) < 0.2 * scores[0]
