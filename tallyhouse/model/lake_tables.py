"""Schemas of the source tables ingested into the data lake."""

from collections.abc import Mapping
from dataclasses import dataclass

INGESTION_DATE_COLUMNS = ("ingestion_year", "ingestion_month", "ingestion_day")


@dataclass(frozen=True)
class LakeTable:
    """A source table. Each key has at most one distinct row per batch, though retried writes may create duplicates.

    Rows of an ``immutable`` table are ingested in one batch and never updated. ``scope`` lists the additional
    columns of the composite key when the first column is not unique on its own.
    """

    name: str
    columns: Mapping[str, str]
    immutable: bool = False
    scope: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def keys(self) -> list[str]:
        return [self.id_column, *self.scope]

    @property
    def attributes(self) -> list[str]:
        """All columns except the keys and the ``last_edited_when`` timestamp."""
        return [
            name
            for name in self.columns
            if name not in (*self.keys, "last_edited_when")
        ]

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **dict.fromkeys(INGESTION_DATE_COLUMNS, "int")}


INVOICE_LINES = LakeTable(
    "invoice_lines",
    {
        "invoice_line_id": "bigint",
        "invoice_id": "bigint",
        "stock_item_id": "bigint",
        "package_type_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(18,2)",
        "tax_rate": "decimal(18,3)",
        "tax_amount": "decimal(18,2)",
        "line_profit": "decimal(18,2)",
        "extended_price": "decimal(18,2)",
        "last_edited_when": "timestamp_ntz",
    },
    immutable=True,
)

INVOICES = LakeTable(
    "invoices",
    {
        "invoice_id": "bigint",
        "customer_id": "bigint",
        "delivery_method_id": "bigint",
        "salesperson_person_id": "bigint",
        "invoice_date": "date",
        "comments": "string",
        "last_edited_when": "timestamp_ntz",
    },
    immutable=True,
)

CUSTOMERS = LakeTable(
    "customers",
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "bill_to_customer_id": "bigint",
        "customer_category_id": "bigint",
        "buying_group_id": "bigint",
        "account_opened_date": "date",
        "phone_number": "string",
        "fax_number": "string",
        "website_url": "string",
        "delivery_city_id": "bigint",
        "last_edited_when": "timestamp_ntz",
    },
)

STOCK_ITEMS = LakeTable(
    "stock_items",
    {
        "stock_item_id": "bigint",
        "stock_item_name": "string",
        "supplier_id": "bigint",
        "color_id": "bigint",
        "unit_package_id": "bigint",
        "brand": "string",
        "item_size": "string",
        "barcode": "string",
        "tax_rate": "decimal(18,3)",
        "unit_price": "decimal(18,2)",
        "recommended_retail_price": "decimal(18,2)",
        "typical_weight_per_unit": "decimal(18,3)",
        "tags": "string",
        "quantity_per_outer": "int",
        "custom_fields": "string",
        "last_edited_when": "timestamp_ntz",
    },
)

PEOPLE = LakeTable(
    "people",
    {
        "person_id": "bigint",
        "full_name": "string",
        "preferred_name": "string",
        "search_name": "string",
        "is_system_user": "int",
        "is_employee": "int",
        "is_salesperson": "int",
        "phone_number": "string",
        "fax_number": "string",
        "email_address": "string",
        "last_edited_when": "timestamp_ntz",
    },
)

SUPPLIERS = LakeTable(
    "suppliers",
    {
        "supplier_id": "bigint",
        "supplier_name": "string",
        "last_edited_when": "timestamp_ntz",
    },
)

SPECIAL_DEALS = LakeTable(
    "special_deals",
    {
        "special_deal_id": "bigint",
        "buying_group_id": "bigint",
        "deal_description": "string",
        "start_date": "date",
        "end_date": "date",
        "discount_amount": "decimal(18,2)",
        "discount_percentage": "decimal(18,3)",
        "last_edited_when": "timestamp_ntz",
    },
)

CITIES = LakeTable(
    "cities",
    {"city_id": "bigint", "city_name": "string", "state_province_id": "bigint"},
)

STATE_PROVINCES = LakeTable(
    "state_provinces",
    {
        "state_province_id": "bigint",
        "state_province_name": "string",
        "country_id": "bigint",
    },
)

COUNTRIES = LakeTable("countries", {"country_id": "bigint", "country_name": "string"})

DELIVERY_METHODS = LakeTable(
    "delivery_methods",
    {"delivery_method_id": "bigint", "delivery_method_name": "string"},
)

CODE_LISTS = LakeTable(
    "code_lists",
    {"code_id": "bigint", "list_name": "string", "code_name": "string"},
    scope=("list_name",),
)

LAKE_TABLES = {
    table.name: table
    for table in (
        INVOICE_LINES,
        INVOICES,
        CUSTOMERS,
        STOCK_ITEMS,
        PEOPLE,
        SUPPLIERS,
        SPECIAL_DEALS,
        CITIES,
        STATE_PROVINCES,
        COUNTRIES,
        DELIVERY_METHODS,
        CODE_LISTS,
    )
}
