"""Builders for small test lakes. All names, contact details and malformed strings are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.model.lake_tables import INGESTION_DATE_COLUMNS, LAKE_TABLES, LakeTable

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,3)": pa.decimal128(18, 3),
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "plain",
    "Plain",
    "  outer spaces ",
    "a, b",
    '"',
    '""',
    'say "so", twice',
    "ends in \\",
    '\\"',
    "\\N",
    "null",
    "#comment",
    "tab\there",
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "\n",
    "007",
    "no\N{NO-BREAK SPACE}break",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{CYRILLIC CAPITAL LETTER ZHE}\N{KATAKANA LETTER MO}\N{PACKAGE}",
]

EDGE_CASE_JSON = [
    '{"CountryOfManufacture": "Norland", "Tags": ["gift", "Gift", " gift ", "", null, "a|b"]}',
    '{"CountryOfManufacture": "say \\"so\\" \\\\", "Tags": []}',
    '{"CountryOfManufacture": null, "Tags": [null]}',
    '{"Tags": ["bulk", 7, {"x": "y"}, ["z"], true], "Size": 1.5, "Code": "7", "Live": false}',
    '{"Tags": "[\\"not a list\\"]", "": {}}',
    '{"countryofmanufacture": "lower", "tags": ["lower"]}',
    '{"Inner": {"Tags": ["nested"], "x": 1, "x": 2}, "Size": 1, "Size": "L"}',
    ' {\n "Tags": ["BULK"] } ',
    '{"CountryOfManufacture": "Norland", "Tags": ["cut',
    '{"CountryOfManufacture": "Norland"} and more',
    '{"CountryOfManufacture":"X"},{}] junk',
    '{"CountryOfManufacture":"X"},{"end":1}]',
    "{'CountryOfManufacture': 'single'}",
    '[{"Tags": ["in a list"]}]',
    "{}",
    "null",
    "7",
    "",
    "see catalogue",
]

# Dates on and around the batch cutoffs of the default schedules.
EDGE_CASE_DAYS = [
    date.fromisoformat(day)
    for day in (
        "2023-01-01 2023-03-12 2023-06-29 2023-06-30 2023-07-01 2023-07-04 2023-10-01 2023-10-02 2023-12-28 "
        "2023-12-30 2023-12-31 2024-01-01 2024-01-03 2024-02-29 2024-03-10 2024-04-01 2024-06-30"
    ).split()
]


def landed(day: date | str, **values: object) -> dict:
    """Build a lake row ingested on ``day``. ``last_edited_when`` defaults to noon that day, other columns to null."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    ingestion_values = dict(zip(INGESTION_DATE_COLUMNS, (day.year, day.month, day.day)))
    return {
        "last_edited_when": datetime(day.year, day.month, day.day, 12),
        **values,
        **ingestion_values,
    }


def write_table(table: LakeTable, rows: list[dict], path: Path) -> None:
    """Atomically write rows to a single Parquet file. Dates and decimals may be given as strings."""
    columns = {
        name: _to_arrow_column([row.get(name) for row in rows], dtype)
        for name, dtype in table.stored_columns.items()
    }
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(pa.table(columns), temp_path)
    temp_path.rename(path)


def write_lake(lake_dir: Path, **tables: list[dict]) -> str:
    """Write all twelve lake tables. Omitted tables are empty."""
    for name, table in LAKE_TABLES.items():
        write_table(table, tables.get(name, []), lake_dir / f"{name}.parquet")
    return str(lake_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables with many nulls, duplicates, ties, late rows, orphaned keys and negative or large IDs."""
    rng = random.Random(seed)

    def make_ids(count: int) -> list[int]:
        return [*range(-2, count - 3), 2**40]

    def one_of(*values: object):
        return lambda: None if rng.random() < 0.1 else rng.choice(values)

    def foreign_key(count: int):
        return one_of(*make_ids(count), 0, 0, 999)

    text = one_of(*EDGE_CASE_TEXTS)
    code = foreign_key(3)
    day = one_of(*EDGE_CASE_DAYS)
    price = one_of("0", "0.05", "1.25", "2.50", "9.99", "12345678.91")
    rate = one_of("0", "7", "10", "19.125")
    amount = one_of("-3.10", "0", "0.13", "2.50", "100")
    flag = one_of(0, 1, 2)
    phone = one_of(
        "000 0000",
        "n/a",
        "",
        *(f"+9 ({n})" for n in range(25)),
        *(f"9-{n}" for n in range(25)),
    )
    website = one_of(
        "",
        " ",
        *(f"s{n}.example" for n in range(30)),
        *(f" S{n}.EXAMPLE" for n in range(30)),
    )

    def generate_rows(
        id_column: str, count: int, max_versions: int, **generators
    ) -> list[dict]:
        rows = []
        for index, id_value in enumerate(make_ids(count)):
            values = {name: generate() for name, generate in generators.items()}
            batch_days = sorted(
                rng.sample(EDGE_CASE_DAYS, rng.randint(1, max_versions))
            )
            if max_versions == 1 and rng.random() < 0.8:
                batch_days = [EDGE_CASE_DAYS[index * len(EDGE_CASE_DAYS) // count]]
            for batch_day in batch_days:
                values = {
                    name: generators[name]() if rng.random() < 0.25 else old
                    for name, old in values.items()
                }
                edited_at = datetime(
                    batch_day.year,
                    batch_day.month,
                    batch_day.day,
                    rng.choice([0, 2, 23]),
                    59,
                    59,
                    999999,
                )
                edited_at -= timedelta(days=rng.choice([0, 0, 0, 1, 2, 7, 40]))
                row = landed(
                    batch_day,
                    **{id_column: id_value},
                    **values,
                    last_edited_when=edited_at,
                )
                rows += [row] * rng.choice([1, 1, 1, 2, 5])
        rng.shuffle(rows)
        return rows

    lines = {
        "invoice_id": foreign_key(150),
        "stock_item_id": one_of(*make_ids(30), *[0, 1, 2] * 10, 999),
        "package_type_id": code,
        "quantity": one_of(-3, 0, 1, 1, 2, 3, 7, 2_000_000),
        "unit_price": price,
        "tax_rate": rate,
        **dict.fromkeys(["tax_amount", "line_profit", "extended_price"], amount),
    }
    invoices = {
        "customer_id": one_of(*make_ids(40), *[0, 1] * 8, 999),
        "delivery_method_id": foreign_key(4),
        "salesperson_person_id": foreign_key(10),
        "invoice_date": one_of(*EDGE_CASE_DAYS, date(2022, 12, 31), date(2024, 7, 2)),
        "comments": text,
    }
    customers = {
        **dict.fromkeys(["customer_name", "fax_number"], text),
        **dict.fromkeys(["customer_category_id", "buying_group_id"], code),
        "bill_to_customer_id": foreign_key(40),
        "account_opened_date": day,
        "phone_number": phone,
        "website_url": website,
        "delivery_city_id": foreign_key(8),
    }
    items = {
        **dict.fromkeys(
            ["stock_item_name", "brand", "item_size", "barcode", "tags"], text
        ),
        **dict.fromkeys(["color_id", "unit_package_id"], code),
        **dict.fromkeys(["unit_price", "recommended_retail_price"], price),
        **dict.fromkeys(["tax_rate", "typical_weight_per_unit"], rate),
        "supplier_id": foreign_key(6),
        "quantity_per_outer": flag,
        "custom_fields": one_of(*EDGE_CASE_JSON),
    }
    people = {
        **dict.fromkeys(
            [
                "full_name",
                "preferred_name",
                "search_name",
                "fax_number",
                "email_address",
            ],
            text,
        ),
        **dict.fromkeys(["is_system_user", "is_employee", "is_salesperson"], flag),
        "phone_number": phone,
    }
    deals = {
        "buying_group_id": code,
        "deal_description": text,
        "start_date": one_of(*EDGE_CASE_DAYS[:12:2]),
        "end_date": one_of(*EDGE_CASE_DAYS, date(9999, 12, 31)),
        "discount_amount": price,
        "discount_percentage": rate,
    }
    return {
        "invoice_lines": generate_rows("invoice_line_id", 900, 1, **lines),
        "invoices": generate_rows("invoice_id", 140, 1, **invoices),
        "customers": generate_rows("customer_id", 40, 8, **customers),
        "stock_items": generate_rows("stock_item_id", 60, 8, **items),
        "people": generate_rows("person_id", 10, 8, **people),
        "suppliers": generate_rows("supplier_id", 6, 8, supplier_name=text),
        "special_deals": generate_rows("special_deal_id", 20, 4, **deals),
        "cities": generate_rows(
            "city_id", 8, 3, city_name=text, state_province_id=foreign_key(6)
        ),
        "state_provinces": generate_rows(
            "state_province_id",
            6,
            3,
            state_province_name=text,
            country_id=foreign_key(4),
        ),
        "countries": generate_rows("country_id", 4, 3, country_name=text),
        "delivery_methods": generate_rows(
            "delivery_method_id", 4, 3, delivery_method_name=text
        ),
        "code_lists": [
            {**row, "list_name": name}
            for name in ("buying_group", "customer_category", "color", "package_type")
            for row in generate_rows("code_id", rng.randint(3, 4), 3, code_name=text)
        ],
    }


def _to_arrow_column(values: list, dtype: str) -> pa.Array:
    if dtype == "date" or dtype.startswith("decimal"):
        strings = pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )
        return strings.cast(ARROW_TYPES[dtype])
    return pa.array(values, ARROW_TYPES[dtype])
