"""Builders for the date dimension and the five upserted dimensions.

Each builder takes the lake scoped to a run. It returns the entities that landed in the run's batches,
enriched with the latest lookup data available at that point.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_parts, date_key, date_partition_columns
from tallyhouse.functions.json_fields import json_string, json_strings, json_values
from tallyhouse.model.lake_tables import (
    CITIES,
    CODE_LISTS,
    COUNTRIES,
    CUSTOMERS,
    DELIVERY_METHODS,
    PEOPLE,
    SPECIAL_DEALS,
    STATE_PROVINCES,
    STOCK_ITEMS,
    SUPPLIERS,
)
from tallyhouse.model.star import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_DELIVERY_METHOD,
    DIM_PRODUCT,
    DIM_PROMOTION,
    DIM_SALES_PERSON,
    EXECUTION_DATE_COLUMNS,
    WarehouseTable,
)
from tallyhouse.operators.joins import flatten_hierarchy, lookup
from tallyhouse.operators.schema import cast_columns, project
from tallyhouse.operators.series import date_spine
from tallyhouse.sources.lake import Lake

# The first day of the date dimension, well before any date in the business data.
CALENDAR_START = date(1750, 1, 1)

PERSON_FLAGS = ("is_system_user", "is_employee", "is_salesperson")


def build_date_dimension(
    spark: SparkSession, end_date: date, start_date: date = CALENDAR_START
) -> DataFrame:
    """Build the date dimension from ``start_date`` to ``end_date`` inclusive."""
    dates_df = date_spine(spark, start_date, end_date)
    return project(
        dates_df.withColumns({"date_key": date_key("date"), **calendar_parts("date")}),
        DIM_DATE.columns,
    )


def get_delivery_addresses(lake: Lake) -> DataFrame:
    """Return the city, state and country per ``delivery_city_id``, omitting cities with no matching state or country."""
    locations_df = flatten_hierarchy(
        lake.latest(CITIES),
        (lake.latest(STATE_PROVINCES), "state_province_id"),
        (lake.latest(COUNTRIES), "country_id"),
    )
    return locations_df.select(
        F.col("city_id").alias("delivery_city_id"),
        F.col("city_name").alias("delivery_city"),
        F.col("state_province_name").alias("delivery_state_province"),
        F.col("country_name").alias("delivery_country"),
    )


def with_address(df: DataFrame, lake: Lake) -> DataFrame:
    """Add the city, state and country names for ``delivery_city_id``, all null if no address matches."""
    return lookup(df, get_delivery_addresses(lake), "delivery_city_id")


def with_code_names(df: DataFrame, lake: Lake, **id_cols: str) -> DataFrame:
    """For each ``list_name=id_col`` given, add ``<list_name>_name`` from that code list."""
    codes_df = lake.latest(CODE_LISTS)
    for list_name, id_col in id_cols.items():
        names_df = codes_df.filter(F.col("list_name") == list_name).select(
            "code_id", "code_name"
        )
        df = lookup(df, names_df.toDF(id_col, f"{list_name}_name"), id_col)
    return df


def with_json_attributes(items_df: DataFrame) -> DataFrame:
    """Extract ``manufacturer`` and the ``tags`` array from ``custom_fields``; missing fields become null.

    The source's ``tags`` column is overwritten because it is a copy that goes stale.
    """
    parsed_df = items_df.withColumn(
        "_json", json_values("custom_fields", "CountryOfManufacture", "Tags")
    )
    attributes = {
        "manufacturer": json_string(F.col("_json.CountryOfManufacture")),
        "tags": json_strings(F.col("_json.Tags")),
    }
    return parsed_df.withColumns(attributes).drop("_json")


def with_product_lookups(items_df: DataFrame, lake: Lake) -> DataFrame:
    """Add the names of each item's supplier, colour and unit package."""
    with_supplier_df = lookup(
        items_df, lake.latest(SUPPLIERS, "supplier_name"), "supplier_id"
    )
    return with_code_names(
        with_supplier_df, lake, color="color_id", package_type="unit_package_id"
    )


def _build_customers(lake: Lake) -> DataFrame:
    lookup_lake = lake.so_far()
    customers_df = with_address(lake.latest(CUSTOMERS), lookup_lake)
    enriched_df = with_code_names(
        customers_df,
        lookup_lake,
        customer_category="customer_category_id",
        buying_group="buying_group_id",
    )
    return enriched_df.withColumns(
        {
            "customer_key": F.col("customer_id"),
            "open_date_key": date_key("account_opened_date"),
        }
    )


def _build_delivery_method_dim(lake: Lake) -> DataFrame:
    return (
        lake.so_far()
        .latest(DELIVERY_METHODS)
        .withColumnRenamed("delivery_method_id", "delivery_method_key")
    )


def _build_sales_person_dim(lake: Lake) -> DataFrame:
    people_df = cast_columns(
        lake.latest(PEOPLE), dict.fromkeys(PERSON_FLAGS, "boolean")
    )
    return people_df.withColumnsRenamed(
        {"person_id": "sales_person_key", "is_salesperson": "is_sales_person"}
    )


def _build_promotion_dim(lake: Lake) -> DataFrame:
    renames = {
        "special_deal_id": "promotion_key",
        "deal_description": "promotion_description",
    }
    return lake.latest(SPECIAL_DEALS).withColumnsRenamed(renames)


def _build_product_dim(lake: Lake) -> DataFrame:
    items_df = with_product_lookups(
        with_json_attributes(lake.latest(STOCK_ITEMS)), lake.so_far()
    )
    return items_df.withColumnsRenamed(
        {"stock_item_id": "product_key", "stock_item_name": "product_name"}
    )


_BUILDERS: dict[str, Callable[[Lake], DataFrame]] = {
    DIM_CUSTOMER.name: _build_customers,
    DIM_DELIVERY_METHOD.name: _build_delivery_method_dim,
    DIM_SALES_PERSON.name: _build_sales_person_dim,
    DIM_PROMOTION.name: _build_promotion_dim,
    DIM_PRODUCT.name: _build_product_dim,
}

# The source lake table that defines each dimension's grain.
SOURCES = {
    DIM_CUSTOMER.name: CUSTOMERS,
    DIM_DELIVERY_METHOD.name: DELIVERY_METHODS,
    DIM_SALES_PERSON.name: PEOPLE,
    DIM_PROMOTION.name: SPECIAL_DEALS,
    DIM_PRODUCT.name: STOCK_ITEMS,
}


def build_dimension_rows(
    lake: Lake, table: WarehouseTable, execution_date: date
) -> DataFrame:
    """Build the rows to upsert into a dimension from the batches in scope, tagged with the execution date.

    Delivery methods are the exception: every run reloads all that have landed so far.
    """
    return project(
        _BUILDERS[table.name](lake).withColumns(
            date_partition_columns(EXECUTION_DATE_COLUMNS, execution_date)
        ),
        table.columns,
    )
