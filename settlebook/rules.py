"""Business rules for the close that are configured as values rather than lookup tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import Any


@dataclass(frozen=True)
class Accounts:
    """Internal ids of the fixed ledger accounts used by the journals."""

    receipts: str = "241"
    refunds: str = "117"
    revenue: str = "54"
    levies: str = "599"
    sales_tax: str = "474"
    freight: str = "512"
    clearing: str = "742"


@dataclass(frozen=True)
class Rules:
    """Company-specific business rules.

    Attributes:
        marketplace: The marketplace name used in folders, labels and memos.
        tolerance: The maximum order variance that is written off without review.
        withholding_countries: Countries where the marketplace withholds sales tax from the payout.
        revenue_levy_countries: Countries where variances are written off against revenue.
        protected_endings: SKU suffixes that are part of the code and are not stripped.
        final_ending: SKUs with this suffix are never replaced by a catalogue SKU.
        tax_item: The ERP item on which sales tax is booked.
        product_item_prefix: The prefix that identifies ERP items as goods.
        department: The department on every journal line.
        non_cost_accounts: The accounts for mapped fees that are transfers rather than costs.
        accounts: The fixed ledger accounts.
    """

    marketplace: str = "Marketplace"
    tolerance: Decimal = Decimal("20.00")
    withholding_countries: tuple[str, ...] = ("US",)
    revenue_levy_countries: tuple[str, ...] = ("US", "CA")
    protected_endings: tuple[str, ...] = ("N01", "-01", "-02", "-03", "-04", "-05")
    final_ending: str = "N01"
    tax_item: str = "AVATAX"
    product_item_prefix: str = "PRD"
    department: str = "12"
    non_cost_accounts: tuple[str, ...] = ("742", "1390", "1611")
    accounts: Accounts = Accounts()

    def __post_init__(self) -> None:
        if self.tolerance < 0:
            raise ValueError(
                f"the tolerance must not be negative, but is {self.tolerance}"
            )

    @property
    def placeholder_memo(self) -> str:
        """The memo used for bookings that do not reference an order."""
        return self.marketplace

    @property
    def channel(self) -> str:
        """The sales channel on every journal line."""
        return f"B2C : Mainstream {self.marketplace}"

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Rules:
        """Build rules from parsed JSON, using defaults for omitted settings."""
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        if "tolerance" in values:
            values["tolerance"] = Decimal(str(values["tolerance"]))
        if "accounts" in values:
            values["accounts"] = Accounts(
                **{k: str(v) for k, v in values["accounts"].items()}
            )
        return cls(**values)


DEFAULT_RULES = Rules()
