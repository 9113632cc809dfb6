"""The sales star schema: a date dimension, five upserted dimensions and the sales fact table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

EXECUTION_DATE_COLUMNS = ("execution_year", "execution_month", "execution_day")


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse table, overwritten on each write unless it is ``append_only``.

    A table with ``newest_by`` may store multiple versions per key; reads return only the latest.
    ``required`` columns should be non-null. This is measured by the data quality reports, not enforced on load.
    ``shape`` optionally transforms appended rows, which must have the key and partition columns, into stored rows.
    """

    name: str
    comment: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    append_only: bool = False
    newest_by: str | None = None
    shape: Callable[[DataFrame], DataFrame] | None = None


def _define_dimension(
    name: str, comment: str, columns: dict[str, str], required: tuple[str, ...]
) -> WarehouseTable:
    """Define a dimension keyed by its first column and partitioned by the execution date of each row's last write."""
    key = next(iter(columns))
    stored_columns = {**columns, **dict.fromkeys(EXECUTION_DATE_COLUMNS, "int")}
    return WarehouseTable(
        name, comment, stored_columns, (key,), EXECUTION_DATE_COLUMNS, (key, *required)
    )


_CALENDAR_COLUMNS = {
    "date_key": "int",
    "date": "date",
    "year": "int",
    "month": "int",
    "day": "int",
    "quarter": "int",
    "day_of_week": "int",
    "day_of_year": "int",
    "week_of_year": "int",
}

DIM_DATE = WarehouseTable(
    "dim_date",
    "One row per calendar day",
    _CALENDAR_COLUMNS,
    keys=("date_key",),
    required=tuple(_CALENDAR_COLUMNS),
)

DIM_CUSTOMER = _define_dimension(
    "dim_customer",
    "Customers with their category, buying group and delivery address",
    {
        "customer_key": "bigint",
        "customer_name": "string",
        "customer_category_name": "string",
        "buying_group_name": "string",
        "open_date_key": "int",
        "phone_number": "string",
        "fax_number": "string",
        "website_url": "string",
        "delivery_city": "string",
        "delivery_state_province": "string",
        "delivery_country": "string",
    },
    required=(
        "customer_name",
        "open_date_key",
        "delivery_city",
        "delivery_state_province",
        "delivery_country",
    ),
)

DIM_DELIVERY_METHOD = _define_dimension(
    "dim_delivery_method",
    "Ways in which an order is delivered",
    {"delivery_method_key": "bigint", "delivery_method_name": "string"},
    required=("delivery_method_name",),
)

DIM_SALES_PERSON = _define_dimension(
    "dim_sales_person",
    "Everyone an invoice may name, whether sales staff or not",
    {
        "sales_person_key": "bigint",
        "full_name": "string",
        "preferred_name": "string",
        "search_name": "string",
        "is_system_user": "boolean",
        "is_employee": "boolean",
        "is_sales_person": "boolean",
        "phone_number": "string",
        "fax_number": "string",
        "email_address": "string",
    },
    required=("full_name",),
)

DIM_PROMOTION = _define_dimension(
    "dim_promotion",
    "Special deals with their period and discount",
    {
        "promotion_key": "bigint",
        "promotion_description": "string",
        "start_date": "date",
        "end_date": "date",
        "discount_amount": "decimal(18,2)",
        "discount_percentage": "decimal(18,3)",
    },
    required=("promotion_description", "start_date", "end_date"),
)

DIM_PRODUCT = _define_dimension(
    "dim_product",
    "Stock items with their supplier, colour, package, prices and tags",
    {
        "product_key": "bigint",
        "product_name": "string",
        "supplier_name": "string",
        "color_name": "string",
        "package_type_name": "string",
        "brand": "string",
        "item_size": "string",
        "barcode": "string",
        "tax_rate": "decimal(18,3)",
        "unit_price": "decimal(18,2)",
        "recommended_retail_price": "decimal(18,2)",
        "typical_weight_per_unit": "decimal(18,3)",
        "tags": "array<string>",
        "manufacturer": "string",
    },
    required=(
        "product_name",
        "supplier_name",
        "package_type_name",
        "tax_rate",
        "unit_price",
        "recommended_retail_price",
        "typical_weight_per_unit",
    ),
)

SALES_COLUMNS = {
    "invoice_key": "bigint",
    "customer_key": "bigint",
    "product_key": "bigint",
    "delivery_method_key": "bigint",
    "sales_person_key": "bigint",
    "promotion_key": "bigint",
    "date_key": "int",
    "quantity": "int",
    "net_unit_price": "decimal(18,2)",
    "regular_unit_price": "decimal(18,2)",
    "discount_unit_price": "decimal(38,2)",
    "unit_cost": "double",
    "unit_profit": "double",
    "gross_revenue": "decimal(18,2)",
    "net_revenue": "decimal(38,2)",
    "cost_amount": "decimal(38,2)",
    "gross_profit": "decimal(38,2)",
    "net_profit": "decimal(38,2)",
}

# invoice_line_id lets a restarted load identify rows that are already written. load_date is the first batch
# date on which both the line and its invoice were in the lake.
LINEAGE_COLUMNS = {"invoice_line_id": "bigint", "load_date": "date"}

FACT_SALES = WarehouseTable(
    "fact_sales",
    "One row per invoice line, with its revenue, cost and profit",
    {**SALES_COLUMNS, **LINEAGE_COLUMNS},
    keys=("invoice_line_id",),
    partition_by=("date_key",),
    required=tuple(name for name in SALES_COLUMNS if name != "promotion_key"),
    append_only=True,
)

DIMENSIONS = (
    DIM_CUSTOMER,
    DIM_DELIVERY_METHOD,
    DIM_SALES_PERSON,
    DIM_PROMOTION,
    DIM_PRODUCT,
)
STAR_TABLES = (DIM_DATE, *DIMENSIONS, FACT_SALES)
