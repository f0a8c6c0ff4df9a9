"""Row-by-row Python reference implementations of jobs that are hard to express in SQL."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Decimal

from settlebook.sources import erp_exports
from settlebook.terms import STATEMENT_FIELDS
from tests.support.tables import Tables

_WHITESPACE = " \t\n\v\f\r"


def _amount(text: str) -> Decimal | None:
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return None
    if Decimal(text).copy_abs() >= Decimal("9999999999999999.995"):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def statement_amount(text: str | None) -> Decimal | None:
    return _amount((text or "").strip(_WHITESPACE).replace(",", "."))


def payment_amount(text: str | None) -> Decimal | None:
    return _amount((text or "").strip(_WHITESPACE).replace(",", ""))


def ledger_amount(text: str | None) -> Decimal | None:
    cleaned = re.sub("[,€$£Â¬]|Can|â\x82", "", text or "").strip(_WHITESPACE)
    return _amount(cleaned.replace("(", "-").rstrip(")").replace("--", "-"))


def normalize_sku(sku: str) -> tuple[str, int]:
    steps = 0
    while "." in sku or ("-" in sku and not re.search(r"(N01|-0[1-5])\Z", sku)):
        parts = sku.split(".")
        next_sku = next(
            (p.rpartition("-")[0] for p in parts if "-" in p[1:]), parts[-1]
        )
        if next_sku in ("", sku):
            break
        sku, steps = next_sku, steps + 1
    return sku, steps


def edit_distance(left: str, right: str) -> int:
    left, right = (text.encode().upper().decode() for text in (left, right))
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def group(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def total(rows: Iterable[dict], column: str) -> Decimal:
    return sum((row[column] or 0 for row in rows), Decimal(0))


def _version(row: dict) -> tuple:
    return row["modified_at"], row["path"]


def _records_to_dicts(
    file: dict, records: list[list[str]], column_map: dict
) -> list[dict]:
    rows = []
    for record_no, record in enumerate(records[1:], 1):
        fields = dict(zip(records[0], record, strict=False)) | {1: record[0]}
        selected = {
            name: fields.get(source_column) or None
            for name, source_column in column_map.items()
        }
        rows.append(
            file
            | selected
            | {"record_no": record_no, "overlong": len(record) > len(records[0])}
        )
    return rows


def statement_records(tables: Tables) -> list[dict]:
    rows = []
    for file in sorted(tables["statement_files"], key=lambda file: file["path"]):
        if file["path"].endswith(".txt"):
            lines = re.split(r"\r?\n", file["content"].decode("iso-8859-15"))
            header = {name: name.replace("_", "-") for name in STATEMENT_FIELDS}
            rows += _records_to_dicts(
                file, [line.split("\t") for line in lines if line], header
            )
    return rows


def export_records(tables: Tables, export: erp_exports.ExportSpec) -> list[dict]:
    rows = []
    for file in sorted(tables["erp_files"], key=lambda file: file["path"]):
        if re.fullmatch(rf"{export.name}_.*\.csv", file["path"].split("/")[-1]):
            reader = csv.reader(
                io.StringIO(file["content"].decode("iso-8859-15"), newline="")
            )
            records = [record for record in reader if record][export.title_records :]
            rows += _records_to_dicts(file, records, export.columns)
    return rows


def _valid_export_records(tables: Tables, export: erp_exports.ExportSpec) -> list[dict]:
    records = export_records(tables, export)
    return [
        r
        for r in records
        if not r["overlong"] and all(r[name] for name in export.required)
    ]


def _typed_line(row: dict) -> dict:
    return row | {
        name: statement_amount(row[name]) for name in ("amount", "total_amount")
    }


def consolidate_statements(tables: Tables) -> list[dict]:
    rows = []
    for row in statement_records(tables):
        *folders, parent_folder, _ = row["path"].split("/")
        _, marker, suffix = "/".join(folders).partition("Marketplace ")
        is_batch_path = parent_folder == "Data" and marker
        batch = {
            "batch_label": (
                (marker + suffix).replace("/", "").replace(" - ", ".")
                if is_batch_path
                else None
            ),
            "country": folders[-1] if is_batch_path else None,
        }
        if not row["overlong"] and row["settlement_id"] != "settlement-id":
            rows.append(_typed_line(row) | batch | {"line_no": row["record_no"]})
    return rows


def _with_parsed_amount(row: dict, parse_amount) -> dict:
    amount = parse_amount(row["amount"])
    return row | {
        "amount": amount,
        "amount_rejected": bool(row["amount"]) and amount is None,
    }


def load_erp_orders(tables: Tables) -> list[dict]:
    def parse_doc_id(text: str | None) -> int | None:
        return int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None

    return [
        _with_parsed_amount(row, ledger_amount)
        | {"doc_id": parse_doc_id(row["doc_id"])}
        for row in _valid_export_records(tables, erp_exports.ORDERS)
    ]


def load_erp_payments(tables: Tables) -> list[dict]:
    return [
        _with_parsed_amount(row, payment_amount)
        | {"memo": row["memo"] or "Marketplace"}
        | {"customer_code": row["customer_name"] and row["customer_name"].split(" ")[0]}
        for row in _valid_export_records(tables, erp_exports.PAYMENTS)
    ]


def _refresh(
    existing: list[dict], incoming: list[dict], key: str, tracked_columns: list[str]
) -> list[dict]:
    old = {row[key]: row for row in sorted(existing, key=lambda row: -row["row_seq"])}
    new = {
        row[key]: row
        for row in sorted(incoming, key=lambda r: (_version(r), -r["record_no"]))
    }
    rows = []
    for key_value in (old | new).keys() - {None}:
        row, previous = new.get(key_value) or old[key_value], old.get(key_value, {})
        changed = any(row[column] != previous.get(column) for column in tracked_columns)
        action = "inserted" if not previous else "updated" if changed else "unchanged"
        previous_values = {
            "previous_brand": previous.get("brand"),
            "previous_id": previous.get("customer_id"),
        }
        rows.append(row | previous_values | {"action": action})
    return rows


def refresh_product_catalogue(tables: Tables) -> list[dict]:
    tracked_columns = ["asin", "product", "brand", "product_type"]
    return _refresh(
        tables["products"],
        _valid_export_records(tables, erp_exports.PRODUCTS),
        "sku",
        tracked_columns,
    )


def refresh_customer_ids(tables: Tables) -> list[dict]:
    incoming = _valid_export_records(tables, erp_exports.CUSTOMERS)
    return _refresh(tables["customer_ids"], incoming, "customer_code", ["customer_id"])


def _merge(existing: list[dict], incoming: list[dict], key: str) -> list[dict]:
    """Upsert each key's latest version and return the lines in order, with their merge action."""
    versions = {
        k: set(map(_version, rows)) for (k,), rows in group(incoming, key).items()
    }
    versions.pop(None, None)
    existing_keys = {row[key] for row in existing}
    kept_metadata = {"action": "kept", "source_path": None, "export_count": 0}
    lines = [
        r | kept_metadata
        for r in sorted(existing, key=lambda r: r["row_seq"])
        if r[key] not in versions
    ]
    for row in incoming:
        if row[key] in versions and _version(row) == max(versions[row[key]]):
            source = {
                "source_path": row["path"],
                "export_count": len(versions[row[key]]),
            }
            lines.append(
                row
                | source
                | {"action": "replaced" if row[key] in existing_keys else "inserted"}
            )
    return lines


def control_totals(lines: list[dict], *keys: str) -> list[dict]:
    return [
        rows[0]
        | {"line_count": len(rows), "amount": total(rows, "amount")}
        | {"payout": sum(row.get("total_amount") or 0 for row in rows)}
        for rows in group(lines, *keys).values()
    ]


def _merged_statement(tables: Tables) -> list[dict]:
    existing = [
        row
        for row in tables["statement_lines"]
        if row["settlement_id"] != "settlement-id"
    ]
    incoming = [row for row in consolidate_statements(tables) if row["batch_label"]]
    return _merge(list(map(_typed_line, existing)), incoming, "settlement_id")


def merge_statement_deliveries(tables: Tables) -> list[dict]:
    return control_totals(
        _merged_statement(tables), "batch_label", "country", "settlement_id"
    )


def statement_revisions(tables: Tables) -> list[dict]:
    keys = ("batch_label", "country", "settlement_id", "order_id", "amount_description")
    merged = [row for row in _merged_statement(tables) if row["action"] == "replaced"]
    replaced_ids = {row["settlement_id"] for row in merged}
    existing = (
        row for row in tables["statement_lines"] if row["settlement_id"] in replaced_ids
    )
    old = group(map(_typed_line, existing), *keys)
    new = group(merged, *keys)
    rows = []
    for key in old | new:
        before, after = (
            (len(s.get(key, [])), total(s.get(key, []), "amount")) for s in (old, new)
        )
        columns = (*keys, "old_lines", "old_amount", "new_lines", "new_amount")
        rows += [dict(zip(columns, key + before + after))] * (before != after)
    return rows


def _merged_orders(tables: Tables) -> list[dict]:
    existing = [_with_parsed_amount(row, ledger_amount) for row in tables["erp_orders"]]
    return _merge(existing, load_erp_orders(tables), "doc_id")


def merge_erp_order_exports(tables: Tables) -> list[dict]:
    return control_totals(
        [r for r in _merged_orders(tables) if r["doc_id"] is not None], "doc_id"
    )


def _to_input_rows(rows: list[dict]) -> list[dict]:
    """Convert loaded rows to the input schema, with string amounts and a sequential row_seq."""
    return [
        {name: str(v) if isinstance(v, Decimal) else v for name, v in row.items()}
        | {"row_seq": n}
        for n, row in enumerate(rows)
    ]


def with_late_payments(tables: Tables) -> Tables:
    return tables | {
        "erp_payments": _to_input_rows(
            tables["erp_payments"] + load_erp_payments(tables)
        )
    }


def with_deliveries_loaded(tables: Tables) -> Tables:
    loaded = {
        "statement_lines": [
            row for row in consolidate_statements(tables) if row["batch_label"]
        ],
        "erp_orders": _merged_orders(tables),
        "products": refresh_product_catalogue(tables),
        "customer_ids": refresh_customer_ids(tables),
    }
    return with_late_payments(tables) | {
        name: _to_input_rows(rows) for name, rows in loaded.items()
    }


def with_deliveries_merged(tables: Tables) -> Tables:
    statement_lines = _to_input_rows(_merged_statement(tables))
    return with_deliveries_loaded(tables) | {"statement_lines": statement_lines}


def allocate(orders: list[dict], bookings: list[dict]) -> list[dict]:
    """Enumerate eligible order-booking pairs and match greedily by smallest absolute residual."""
    candidates = []
    for order in orders:
        period = re.search(r"(0[1-9]|1[0-2])\.([0-9]{4})", order["batch_label"])
        key = (order["batch_label"], order["country"], order["order_id"])
        for booking in bookings:
            booked_date = booking["booked_date"]
            residual = order["delta"] - booking["amount"]
            if (
                period
                and booked_date
                and booking["customer_code"] == order["customer_code"]
            ):
                lag_months = (
                    (booked_date.year - int(period[2])) * 12
                    + booked_date.month
                    - int(period[1])
                )
                if lag_months in (0, 1) and abs(residual) <= 20:
                    row = order | booking | {"residual": residual}
                    candidates.append((abs(residual), booking["row_seq"], key, row))
    matched_keys, allocations = set(), []
    for _, row_seq, key, row in sorted(candidates):
        if not matched_keys & {row_seq, key}:
            matched_keys |= {row_seq, key}
            allocations.append(row)
    return allocations
