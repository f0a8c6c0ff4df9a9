"""Exact parsing and aggregation of monetary amounts in the three input formats."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Each pattern allows only a sign, ASCII digits and separators. A plain cast would also accept
# scientific notation and non-ASCII digits.
_STATEMENT_NUMBER = r"\A\s*+([+-]?[0-9]*+[.,]?[0-9]*+)\s*+\z"
_PAYMENT_NUMBER = r"\A\s*+(,*+[+-]?[0-9,]*+\.?[0-9,]*+)\s*+\z"
_LEDGER_NUMBER = r"\A\s*+([+-]?[0-9]*+\.?[0-9]*+)\)*+\s*+\z"

# Characters to strip from ledger amounts: thousands separators, currency symbols, and the
# mojibake from UTF-8 currency symbols decoded as ISO-8859-15.
_LEDGER_NOISE = r"[,€$£Â¬]|Can|â\x82"


def statement_amount(text: Column) -> Column:
    """Parse a statement amount with a comma or dot decimal separator; return null if invalid."""
    number = F.regexp_extract(text, _STATEMENT_NUMBER, 1)
    return F.replace(number, F.lit(","), F.lit(".")).try_cast(MONEY)


def payment_amount(text: Column) -> Column:
    """Parse a booked amount with comma thousands separators; return null if invalid."""
    return F.replace(F.regexp_extract(text, _PAYMENT_NUMBER, 1), F.lit(",")).try_cast(
        MONEY
    )


def ledger_amount(text: Column) -> Column:
    """Parse an accounting-style amount such as ``($1,200.50)``; return null if invalid."""
    cleaned = F.regexp_replace(text, _LEDGER_NOISE, "")
    minus = F.lit("-")
    signed = F.replace(F.replace(cleaned, F.lit("("), minus), F.lit("--"), minus)
    return F.regexp_extract(signed, _LEDGER_NUMBER, 1).try_cast(MONEY)


def cents(amount: str) -> Column:
    """Convert an amount column to integer cents."""
    return F.expr(f"bigint({amount} * 100)")


def from_cents(count: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (count * Decimal("0.01")).cast(MONEY)


def total(amount: str, name: str | None = None, where: str = "true") -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are none.

    Both are SQL expressions. The result is aliased to ``name``, which defaults to ``amount``. The
    sum uses integer cents because a decimal sum needs a wide aggregation buffer that is slower to
    update and four times the size in a shuffle.
    """
    sum_sql = f"coalesce(sum(CASE WHEN {where} THEN bigint(({amount}) * 100) END), 0)"
    return F.expr(f"CAST({sum_sql} * 0.01 AS {MONEY}) AS `{name or amount}`")
