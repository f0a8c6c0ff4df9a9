"""Test parsing of amounts, dates, paths and SKUs. The malformed strings are synthetic test data."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from settlebook.functions import dates, money, names
from settlebook.operators.amounts import parse_statement_amounts
from settlebook.operators.skus import normalize_skus
from tests.support import brute_force
from tests.support.tables import values

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(values(df.select("text", column_fn(F.col("text")))))


def random_texts(tokens: list[str]):
    def generate_texts(rng) -> set[str]:
        return {"".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(3000)}

    return st.randoms(use_true_random=True).map(generate_texts)


@pytest.mark.parametrize(
    ("notation", "expected"),
    [
        (
            money.statement_amount,
            {
                " -12,50 ": "-12.50",
                "12.50": "12.50",
                "1.234,56": None,
                "5.": "5.00",
                ",5": "0.50",
            },
        ),
        (
            money.statement_amount,
            {
                "1.005": "1.01",
                "-1.005": "-1.01",
                "1e3": None,
                "NaN": None,
                "": None,
                None: None,
            },
        ),
        (
            money.statement_amount,
            {
                "9" * 16 + ".99": "9" * 16 + ".99",
                "9" * 16 + ".995": None,
                "0" * 50 + "1": "1.00",
            },
        ),
        (
            money.payment_amount,
            {"1,234.50": "1234.50", "(5.00)": None, ", 5": None, "\t5\n": "5.00"},
        ),
        (
            money.ledger_amount,
            {
                "$1,234.50": "1234.50",
                "(€12.00)": "-12.00",
                "Can$5.00": "5.00",
                "(-5.00)": "-5.00",
            },
        ),
        (
            money.ledger_amount,
            {
                "Â£7.25": "7.25",
                "-â\x82¬3.00": "-3.00",
                "â\x82¬3.00": "3.00",
                "n/a": None,
            },
        ),
    ],
)
def test_amount_parsing_examples(spark, notation, expected):
    assert evaluate(spark, notation, expected) == expected


@pytest.mark.parametrize(
    "notation", ["statement_amount", "payment_amount", "ledger_amount"]
)
@few_large_examples
@given(texts=random_texts([*"01559", *".,-+() \t\n$eÂ\xa0٣", "123", "Can", "â\x82¬"]))
def test_amount_parsing_matches_python_reference(spark, notation, texts):
    amounts = {text: getattr(brute_force, notation)(text) for text in texts}
    expected = {
        text: None if amount is None else str(amount + 0)
        for text, amount in amounts.items()
    }
    assert evaluate(spark, getattr(money, notation), texts) == expected


def test_amount_parsing_preserves_invalid_text_and_is_idempotent(spark):
    raw = spark.createDataFrame(
        [("1,50", None), ("n/a", " ")], "amount string, total_amount string"
    )
    expected = [("1.50", None, None, None), (None, None, "n/a", " ")]
    assert values(parse_statement_amounts(raw)) == expected
    assert values(parse_statement_amounts(parse_statement_amounts(raw))) == expected


def test_totals_are_exact_up_to_max_amount(spark):
    amounts = spark.createDataFrame(
        [("9999999999999999.98",), ("0.01",), (None,)], "text string"
    )
    parsed = amounts.withColumn("amount", money.statement_amount(F.col("text")))
    sums = parsed.agg(
        money.total("amount"), money.total("amount", "negative", where="amount < 0")
    )
    assert values(sums) == [("9999999999999999.99", "0.00")]


def test_posted_day_parses_only_valid_dates_in_supported_formats(spark):
    invalid_dates = [
        "2023-02-29",
        "31.04.2024",
        "2024-1-5",
        "2024-01-05\n",
        "0000-01-01",
        "2024",
        None,
    ]
    expected = {"2024-02-29": date(2024, 2, 29), "01.03.2024": date(2024, 3, 1)}
    expected |= dict.fromkeys(invalid_dates)
    assert evaluate(spark, dates.posted_day, expected) == expected


def test_period_is_first_valid_month_in_label(spark):
    expected = {
        "M 12.2023DE": "2023-12",
        "13.2024 01.2025 02.2026": "2025-01",
        "M 4.2024": None,
    }
    periods = evaluate(
        spark,
        lambda label: dates.period_name(dates.month_index_from_label(label)),
        expected,
    )
    assert periods == expected


def test_customer_code_is_text_before_first_space(spark):
    expected = {"C1 Ada Lee": "C1", "C1": "C1", " C1": "", "": "", None: None}
    assert evaluate(spark, names.customer_code, expected) == expected


def test_batch_is_parsed_from_folder_path(spark):
    expected = {
        "f/Marketplace 04 - 2024/DE/Data/1.txt": ["Marketplace 04.2024DE", "DE"],
        "f/Marketplace 04 - 2024/DE/1.txt": [None, None],
        "f/DE/Data/Marketplace 1.txt": [None, None],
    }
    batches = evaluate(
        spark, lambda path: F.array(*names.batch_of_path(path).values()), expected
    )
    assert batches == expected


def normalized(spark, skus) -> dict[str, tuple[str, int]]:
    df = spark.createDataFrame([(sku,) for sku in skus], "sku string")
    return {sku: (value, steps) for sku, value, steps in normalize_skus(df).collect()}


def test_sku_normalization_examples(spark):
    expected = {
        "EU.AB123-X-Y": ("AB123", 2),
        "EU.AB123": ("AB123", 1),
        "PJ10-01-FBA": ("PJ10-01", 1),
        "EU.PJ10-01": ("PJ10", 1),
        "A-": ("A", 1),
        "A" + "-x" * 5000: ("A", 5000),
        **{sku: (sku, 0) for sku in ("PJ10-01", "PJ10-N01", "A.", "-A", "")},
    }
    assert normalized(spark, [*expected, None]) == expected


@few_large_examples
@given(skus=random_texts([*"--..AB \n😀", "-01", "N01", "-06", "01"]))
def test_sku_normalization_matches_python_reference_and_is_idempotent(spark, skus):
    first_pass = normalized(spark, skus)
    assert first_pass == {sku: brute_force.normalize_sku(sku) for sku in skus}
    second_pass = normalized(spark, {value for value, _ in first_pass.values()})
    assert {steps for _, steps in second_pass.values()} == {0}
