"""Golden dataset of two small synthetic batches with hand-calculated period close results."""

from tests.support.tables import Tables, make_booking, make_statement_line

GERMANY = ("Marketplace 04.2024DE", "DE")
UNITED_STATES = ("Marketplace 04.2024US", "US")

_GERMAN_LINES = """
O1,Order,ItemPrice,Principal,100.00,AB123
O1,Order,ItemPrice,Shipping,5.00,AB123
O1,Order,Promotion,Shipping,-5.00,AB123
O2,Order,ItemPrice,Principal,50.00,ZZ999
O3,Order,ItemPrice,Principal,80.00,AB123
O4,Order,ItemPrice,Principal,70.00,AB123
O5,Refund,ItemPrice,Principal,-40.00,AB123
O6,Order,ItemPrice,Principal,30.00,AB123
O6,Refund,ItemPrice,Principal,-30.00,AB123
O7,Order,ItemPrice,Principal,200.00,CD456
O8,Order,ItemPrice,Principal,25.00,AB123
O9,Refund,ItemPrice,Principal,-60.00,AB123
O10,Refund,ItemPrice,Principal,-35.00,AB123
O1,Order,ItemFees,Commission,-15.00,AB123
O1,Order,ItemFees,FBAPerUnitFulfillmentFee,-3.00,AB123
O2,Order,ItemFees,Commission,-7.50,ZZ999
O7,Order,ItemFees,Commission,-30.00,CD456
O1,Other,Inventory,COMPENSATED_CLAWBACK,-12.00,AB123
O2,Other,Inventory,REVERSAL_REIMBURSEMENT,20.00,ZZ999
,Other,Service,Storage Fee,-10.00,
,Other,Service,Mystery Fee,-4.00,
"""

# Principal, tax and withheld tax of each order.
_US_ORDERS = {
    "US1": ("100.00", "8.00", "-8.00"),
    "US2": ("-50.00", "-4.00", "4.00"),
    "US3": ("20.00", "2.00", "0"),
}
_US_TAX_LINES = [
    ("US1", "Sales Order", "$7.00"),
    ("US2", "Sales Order", "$3.50"),
    ("US2", "Credit Memo", "($3.50)"),
    ("US3", "Sales Order", "$2.00"),
]
_BOOKINGS = {
    "O1": ["60.00", "40.00"],
    "O2": ["48.50"],
    "O3": ["60.00"],
    "O5": ["40.00"],
    "O6": ["30.00", "-30.00"],
    "O7": ["150.00"],
    "US1": ["107.00"],
    "US2": ["53.50", "-53.50"],
    "US3": ["22.00"],
}


def _statement() -> list[dict]:
    null_types = {"transaction_type": None, "amount_type": None}
    lines = [
        make_statement_line(
            None, None, None, total_amount="328,50", currency="EUR", **null_types
        )
    ]
    for line in _GERMAN_LINES.strip().splitlines():
        order_id, transaction_type, amount_type, description, amount, sku = (
            f or None for f in line.split(",")
        )
        types = {"transaction_type": transaction_type, "amount_type": amount_type}
        lines.append(
            make_statement_line(order_id, description, amount, sku=sku, **types)
        )
    descriptions = ("Principal", "Tax", "MarketplaceFacilitatorTax-Principal")
    for order_id, amounts in _US_ORDERS.items():
        lines += [
            make_statement_line(order_id, d, a, "US")
            for d, a in zip(descriptions, amounts, strict=True)
        ]
    return lines


def _erp_orders() -> list[dict]:
    def make_product_line(customer_no: int, order_id: str, **overrides) -> dict:
        order_fields = {"order_id": order_id, "customer_name": f"C{customer_no} Buyer"}
        return (
            {"doc_id": 100 + customer_no, "doc_type": "Sales Order", "item": "PRD1"}
            | order_fields
            | overrides
        )

    tax_fields = {"customer_name": "Tax Office", "item": "AVATAX"}
    return [
        *(make_product_line(n, f"O{n}") for n in range(1, 11) if n != 8),
        make_product_line(10, "O10", item="PRD2"),
        make_product_line(9, "O9", doc_id=209, doc_type="Credit Memo"),
        *(make_product_line(n, order_id) for n, order_id in enumerate(_US_ORDERS, 11)),
        *(
            {"order_id": o, "doc_type": doc_type, "amount": a, **tax_fields}
            for o, doc_type, a in _US_TAX_LINES
        ),
    ]


def golden_tables() -> Tables:
    brand_accounts = {"Alder": "525", "Birch": "526", "Multi-Brand": "525"}
    fee_accounts = {
        "Commission": "525",
        "FBAPerUnitFulfillmentFee": "512",
        "COMPENSATED_CLAWBACK": "54",
        "REVERSAL_REIMBURSEMENT": "54",
        "Storage Fee": "350",
    }
    return {
        "statement_lines": _statement(),
        "erp_orders": _erp_orders(),
        "erp_payments": [
            make_booking(memo, a)
            for memo, amounts in _BOOKINGS.items()
            for a in amounts
        ],
        "customer_ids": [
            {"customer_code": f"C{n}", "customer_id": f"{900 + n}"} for n in range(14)
        ],
        "products": [
            {
                "sku": "AB123",
                "brand": "Alder",
                "product": "Lamp",
                "product_type": "Lighting",
            },
            {"sku": "CD456", "brand": "Birch"},
        ],
        "tax_agencies": [{"customer_name": "Tax Office"}],
        "brand_accounts": [
            {"brand": name, "account_id": a} for name, a in brand_accounts.items()
        ],
        "fee_accounts": [
            {"amount_description": name, "account_id": a}
            for name, a in fee_accounts.items()
        ],
        "ledger_accounts": [
            {"account_id": "241", "account_name": "Receipts, In Transit"}
        ],
        "market_regions": [{"country": "DE", "region_path": "Europe : Germany"}],
    }
