"""Tables derived from the sales lines for use outside the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.money import MONEY, line_revenue
from tallyhouse.model.lake_tables import (
    CUSTOMERS,
    DELIVERY_METHODS,
    INVOICE_LINES,
    INVOICES,
    PEOPLE,
    SPECIAL_DEALS,
    STOCK_ITEMS,
    SUPPLIERS,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.dimensions import with_address, with_code_names
from tallyhouse.plans.promotions import join_all_group_deals
from tallyhouse.plans.sales_fact import (
    get_completed_lines,
    select_invoice_headers,
    with_header,
)
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse

_INVOICE_SUMS = {
    "line_count": "bigint",
    "product_count": "bigint",
    "units": "bigint",
    "net_revenue": MONEY,
    "tax_amount": MONEY,
    "gross_revenue": MONEY,
    "shipped_weight": "decimal(38,3)",
}


def invoice_totals(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one row per invoice with its line counts, amounts and shipped weight; zeros if it has no lines."""
    lake = Lake(spark, lake_dir)
    lines_df = lookup(
        lake.latest(INVOICE_LINES),
        lake.latest(STOCK_ITEMS, "typical_weight_per_unit"),
        "stock_item_id",
    )
    sums_df = lines_df.groupBy("invoice_id").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_revenue()).alias("net_revenue"),
        F.sum("tax_amount").alias("tax_amount"),
        F.sum("extended_price").alias("gross_revenue"),
        F.sum(F.col("quantity") * F.col("typical_weight_per_unit")).alias(
            "shipped_weight"
        ),
    )
    # Count distinct products separately; doing it in the same aggregation would add a shuffle for all the sums.
    lines_by_invoice = lake.raw(INVOICE_LINES).groupBy("invoice_id")
    totals_df = (
        lake.latest(INVOICES)
        .join(sums_df, "invoice_id", "left")
        .join(
            lines_by_invoice.agg(
                F.count_distinct("stock_item_id").alias("product_count")
            ),
            "invoice_id",
            "left",
        )
        .select(
            F.col("invoice_id").alias("invoice_key"),
            F.col("customer_id").alias("customer_key"),
            F.col("delivery_method_id").alias("delivery_method_key"),
            date_key("invoice_date").alias("date_key"),
            *(
                F.zeroifnull(name).cast(dtype).alias(name)
                for name, dtype in _INVOICE_SUMS.items()
            ),
        )
    )
    return Warehouse(spark, warehouse_dir).publish(
        "fact_invoices", "One row per invoice, with its totals", totals_df
    )


def wide_sales_export(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish denormalized invoice lines with names in place of keys, for dashboard tools that do not join."""
    lake = Lake(spark, lake_dir)
    customers_df = with_address(
        lake.latest(
            CUSTOMERS, "customer_name", "customer_category_id", "delivery_city_id"
        ),
        lake,
    )
    customers_df = with_code_names(
        customers_df, lake, customer_category="customer_category_id"
    )
    items_df = lake.latest(STOCK_ITEMS, "stock_item_name", "supplier_id")
    products_df = lookup(
        items_df, lake.latest(SUPPLIERS, "supplier_name"), "supplier_id"
    )

    def enrich_invoices(invoices_df: DataFrame) -> DataFrame:
        enriched_df = lookup(
            invoices_df,
            lake.latest(PEOPLE, "full_name"),
            {"salesperson_person_id": "person_id"},
        )
        return lookup(
            lookup(enriched_df, customers_df, "customer_id"),
            lake.latest(DELIVERY_METHODS),
            "delivery_method_id",
        )

    wide_df = lookup(
        get_completed_lines(lake, enrich_invoices), products_df, "stock_item_id"
    ).select(
        "invoice_line_id",
        "invoice_date",
        "customer_name",
        "customer_category_name",
        "delivery_country",
        F.col("full_name").alias("sales_person_name"),
        "delivery_method_name",
        F.col("stock_item_name").alias("product_name"),
        "supplier_name",
        "quantity",
        F.col("extended_price").alias("gross_revenue"),
        line_revenue().alias("net_revenue"),
    )
    return Warehouse(spark, warehouse_dir).publish(
        "wide_sales", "Sales lines with readable names", wide_df
    )


def promotion_join_by_group(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Join each line to every deal for its customer's buying group, ignoring dates. Unmatched lines appear once."""
    lake = Lake(spark, lake_dir)
    headers_df = lookup(
        select_invoice_headers(lake.versions(INVOICES)),
        lake.latest(CUSTOMERS, "buying_group_id"),
        "customer_id",
    )
    lines_df = with_header(lake.raw(INVOICE_LINES), headers_df, "left")
    return join_all_group_deals(lines_df, lake.latest(SPECIAL_DEALS)).select(
        "invoice_line_id",
        "promotion_key",
        "buying_group_id",
        "in_period",
        F.col("extended_price").alias("gross_revenue"),
    )
