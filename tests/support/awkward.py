"""Random input tables covering ties, duplicates, nulls and malformed strings.

All data is synthetic, and the mojibake is intentional. Values are drawn from small pools so that
key collisions and offsetting amounts occur far more often than in real data.
"""

import csv
import io
from datetime import date, datetime, timezone
from random import Random

from settlebook.sources import erp_exports
from settlebook.terms import COMPONENTS, INVENTORY_CLAIMS, ITEM_FEES, STATEMENT_FIELDS
from tests.support.tables import Tables, make_customer_tables, make_statement_line

BATCHES = [
    ("Marketplace 12.2023US", "US"),
    ("Marketplace 01.2024US", "US"),
    ("Marketplace 01.2024 b US", "US"),
    ("Marketplace 03.2024US", "US"),
    ("Marketplace 01.2024US", "CA"),
    ("Marketplace 13.2024 02.2024DE", "DE"),
    ('no period, "é" /=%20*', "DE"),
    ("", ""),
]
ORDERS = [
    *(f"O{n}" for n in range(45)),
    "O1 ",
    "o1",
    "",
    'a,"b"\r\nc\\',
    "Marketplace",
    None,
]
SKUS = [
    *["AB123"] * 12,
    *(
        "AB1",
        "ab123",
        "EU.XAB123Y-FBA",
        "B0001X",
        "AB123-N01",
        "CD456",
        "CD465",
        "PJ10-01-FBA",
    ),
    *(
        "EU.PJ10-01",
        "XEF789",
        "A.",
        "-A",
        "A+B",
        "😀1",
        "x😀1y",
        "line\nbreak-2",
        "",
        None,
    ),
]
AMOUNTS = [
    *(
        "30.00",
        "-30,00",
        "60",
        "-60.00",
        "20.00",
        "20.01",
        "-0.01",
        "0",
        "4.50",
        "-4.50",
    )
    * 4,
    *(
        " 5. ",
        "\t.5",
        "+1.005",
        "-1.005",
        "2500.00",
        "12,000",
        "7600.10",
        "1.234,56",
        "1e3",
    ),
    *("(30.00)", "--30", "$60.00", "(â\x82¬4.50)", "٣", "NaN", "", " ", "1" * 17, None),
]
NAMES = [
    *("C1 Ada", "C2 Bo", "C3 Taxidermy", "C4", "C5 Cy, Ltd") * 4,
    *(
        "C1  Ada",
        " C2",
        "c1 Ada",
        "C6 Syntax",
        "C9 Unknown",
        "Tax Office",
        "Tax Desk",
        "",
        None,
    ),
]
DESCRIPTIONS = [
    *["Principal"] * 12,
    *[
        *COMPONENTS.values(),
        *ITEM_FEES * 4,
        *INVENTORY_CLAIMS * 2,
        COMPONENTS["facilitator_tax"],
    ],
    *(
        "Reserve Held",
        "Reserve Released",
        "Withheld VAT",
        "Shelf Fee",
        "shelf fee ",
        "",
        None,
    ),
]
DAYS = [
    *(
        "2023-12-31",
        "31.12.2023",
        "2024-01-01",
        "30.01.2024",
        "2024-02-29",
        "2024-04-30",
    ),
    *(
        "2023-02-29",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
        "soon",
        None,
    ),
]
BOOKED_DATES = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 4),
    date(2024, 2, 1),
    None,
]

VALUE_POOLS = {
    "settlement_id": ["S1", "S1", "S2", "S3", "s1", "", "settlement-id", None],
    "total_amount": [None] * 200 + AMOUNTS,
    "currency": ["EUR", "USD", "", None],
    "transaction_type": ["Order"] * 8 + ["Refund"] * 3 + ["other", "", None],
    "amount_type": ["ItemPrice"] * 8 + ["Promotion", "ItemFees", "ItemFees", "", None],
    "amount_description": DESCRIPTIONS,
    "posted_date": DAYS,
    "order_id": ORDERS,
    "memo": ORDERS + [None, "Marketplace"] * 8 + ["Order #O7, thanks", "O2 and O3"] * 2,
    "sku": SKUS,
    "amount": AMOUNTS,
    "customer_name": NAMES,
    "booked_date": BOOKED_DATES,
    "item": ["PRD1", "PRD2", "prd3", "AVATAX", "AVATAX", "SHIP", None],
    "account_id": ["241", None],
    "customer_code": ["C1", "C2", "C3", "C4", "C5", "C6", "C7", "C8", "c1", "", None],
    "customer_id": [*"123456789", "10", "", None],
    "product_name": ["Lamp, red", 'Pan 12"', "Œuvre\r\nŠal €", None],
    "asin": ["B0001", "B0002", "A+B", "", None],
    "product": ["Lamp", " Pan ", "#1", "", None],
    "brand": ["Alder", "Alder", "Birch", "ALDER", "Multi-Brand", "", None],
    "product_type": ["Lighting", "Corporate", "", None],
}
DOCUMENT_TYPES = ["Sales Order"] * 4 + ["Credit Memo", "Invoice", None]
BOOKING_TYPES = ["Payment"] * 5 + ["Customer Refund"] * 4 + ["payment", None]
CONFIG_TABLES = {
    "tax_agencies": [{"customer_name": "Tax Office"}] * 2,
    "brand_accounts": [
        {"brand": b, "account_id": "525"} for b in ("Alder", "Multi-Brand", "")
    ],
    "fee_accounts": [
        {"amount_description": "Commission", "account_id": "525"},
        {"amount_description": "Shelf Fee", "account_id": "361"},
        {"amount_description": "Withheld VAT", "account_id": "742"},
        {"amount_description": "Reserve Held", "account_id": "1611"},
        {"amount_description": "Goodwill", "account_id": "54"},
    ],
    "ledger_accounts": [
        {"account_id": a, "account_name": f'"{a}", net '} for a in ("54", "742")
    ],
    "market_regions": [
        {"country": "US", "region_path": "Americas : North : US"},
        {"country": "CA", "region_path": "Americas"},
    ],
}


def _random_rows(rng: Random, count: int, columns: str, **choices: list) -> list[dict]:
    pools = {name: VALUE_POOLS[name] for name in columns.split()} | choices
    return [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]


def _add_duplicates_and_row_seq(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows and assign every row a sparse row_seq independent of row order."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    numbers = rng.sample(range(-(2**19), 2**19), len(rows))
    return [{**row, "row_seq": n**3} for row, n in zip(rows, numbers, strict=True)]


def _random_statement(rng: Random) -> list[dict]:
    source_pools = {
        "file_name": ["1.txt", "2.txt"],
        "line_no": [1, 2],
        "batch": BATCHES,
    }
    lines = _random_rows(rng, 1100, " ".join(STATEMENT_FIELDS), **source_pools)
    lines += [{**row, "file_name": "3.txt"} for row in rng.choices(lines[:60], k=50)]
    lines += [
        {**row, "file_name": "4.txt"} for row in lines if row["file_name"] == "3.txt"
    ]
    for row in lines:
        row["batch_label"], row["country"] = row["batch"]
    for i in range(40):
        item = {
            "country": rng.choice(["NL", "SE"]),
            "sku": rng.choice(["AB123", "AB123", "AB1"]),
        }
        price = rng.choice(["10.00", "16", "80"])
        fee = rng.choice(["-0.01", "-1.50", "-1.61"])
        lines.append(make_statement_line(f"I{i}", "Principal", price, **item))
        commission = "-2" if item["country"] == "SE" else fee
        lines.append(make_statement_line(f"I{i}", "Commission", commission, **item))
        if i % 5 == 0:
            lines.append(
                make_statement_line(
                    f"I{i}", "Principal", "-12", transaction_type="Refund", **item
                )
            )
    null_amount_line = make_statement_line(None, None, None, "US", "06.2024")
    repeated_header_line = make_statement_line(
        "order-id", "Principal", "1", "FR", settlement_id="settlement-id"
    )
    return [*lines, null_amount_line, repeated_header_line]


def _random_records(
    rng: Random, header: dict[str, str], pools: dict[str, list]
) -> list[list[str]]:
    """Generate a shuffled header and records, some with too few or too many fields."""
    first_column, *other_columns = header
    columns = [
        first_column,
        *rng.sample(other_columns, len(other_columns) - (rng.random() < 0.2)),
    ]
    records = [[header[name] for name in columns] + ["Note"]]
    for _ in range(rng.choice([0, 8, 25, 25])):
        fields = [rng.choice(pools[name]) or "" for name in columns] + ["", "too many"]
        records.append(fields[: len(columns) + rng.choice([1] * 8 + [-1, 2])])
    return records


def _file(rng: Random, path: str, lines: list[str]) -> dict:
    newline = rng.choice(["\n", "\r\n"])
    text = newline.join(newline * (rng.random() < 0.1) + line for line in lines)
    return {
        "path": path,
        "modified_at": datetime(2024, 5, rng.randint(1, 2), tzinfo=timezone.utc),
        "content": (text + rng.choice(["", newline])).encode("iso-8859-15", "replace"),
    }


def _random_statement_files(rng: Random) -> list[dict]:
    header = {name: name.replace("_", "-") for name in STATEMENT_FIELDS}
    pools = {
        name: [v for v in VALUE_POOLS[name] if not {"\t", "\n"} & set(v or "")]
        for name in header
    }
    folders = [
        "f/Marketplace 01 - 2024/US/Data",
        "f/Old Marketplace 02 - 2024/Marketplace x/DE/Data",
        "f/My Marketplace 1+1%/Data",
        "f/Marketplace 01 - 2024/US",
        "f/elsewhere/Data",
    ]
    files = [_file(rng, f"{folders[0]}/empty.txt", [])]
    for i in range(15):
        settlement_ids = ["S1", f"N{i % 4}", f"N{i}", "settlement-id", None]
        records = _random_records(
            rng, header, pools | {"settlement_id": settlement_ids}
        )
        path = f"{folders[i % 5]}/{i}.txt{'.bak' * (i == 5)}"
        files.append(_file(rng, path, ["\t".join(record) for record in records]))
    return files


def _csv_line(rng: Random, record: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        record
    )
    return buffer.getvalue().removesuffix("\r\n")


def _random_erp_files(rng: Random) -> list[dict]:
    doc_ids = [*map(str, range(50, 70)), "007", " 8", "-9", "9" * 19, None]
    titles = [
        ["Title"],
        ["", "", ""],
        ["two\nlines"],
        [""],
        ["Name", "Memo"],
        list("abcdefghij"),
    ]
    files = [
        _file(rng, name, ["ID", "x"])
        for name in ("f/orders_/a.csv", "f/orders_1.csv.bak")
    ]
    for export in erp_exports.EXPORTS:
        doc_types = BOOKING_TYPES if export.title_records else DOCUMENT_TYPES
        header = {
            name: str(source_column) for name, source_column in export.columns.items()
        }
        pools = VALUE_POOLS | {
            "doc_id": doc_ids,
            "doc_type": doc_types,
            "sku": [*SKUS[11:], "NEW1"],
        }
        for i in range(4):
            records = titles[: export.title_records] + _random_records(
                rng, header, pools
            )
            lines = [_csv_line(rng, record) for record in records]
            files.append(_file(rng, f"f/ERP/{export.name}_{i}.csv", lines))
    return files


def _guest_account(rng: Random) -> Tables:
    """Build tables for a customer with one unsettled order and no order references on payments."""
    order_ids = [f"G{i}" for i in range(12)]
    prices = ["45.00", "50.00", "55.00", "95.00"]
    payment_pools = {"customer_name": ["G1 Guest"], "doc_type": ["Payment"]}
    return make_customer_tables(*order_ids, "unsettled", code="G1") | {
        "statement_lines": [
            make_statement_line(
                order_id, "Principal", rng.choice(prices), "US", "01.2024"
            )
            for order_id in order_ids
        ],
        "erp_payments": _random_rows(
            rng, 12, "booked_date", amount=prices, **payment_pools
        ),
    }


def edge_case_tables(seed: int) -> Tables:
    rng = Random(seed)
    doc_pools = {"doc_id": [*range(60), None], "doc_type": DOCUMENT_TYPES}
    booking_columns = "booked_date customer_name memo amount account_id"
    product_columns = "product_name asin product brand product_type"
    catalogue_skus = ["AB123", "AB1", "CD456", "PJ10-01", "EF789", "😀1", "", None]
    data_tables = {
        "statement_lines": _random_statement(rng),
        "erp_orders": _random_rows(
            rng, 170, "order_id customer_name item amount", **doc_pools
        ),
        "erp_payments": _random_rows(rng, 140, booking_columns, doc_type=BOOKING_TYPES),
        "customer_ids": _random_rows(rng, 22, "customer_code customer_id"),
        "products": _random_rows(rng, 18, product_columns, sku=catalogue_skus),
    }
    for name, rows in _guest_account(rng).items():
        data_tables[name] += rows
    files = {
        "statement_files": _random_statement_files(rng),
        "erp_files": _random_erp_files(rng),
    }
    return (
        {
            name: _add_duplicates_and_row_seq(rng, rows)
            for name, rows in data_tables.items()
        }
        | files
        | CONFIG_TABLES
    )
