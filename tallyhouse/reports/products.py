"""Product reports: top sellers, ABC classification, revenue by tag, supplier margin and price-volume analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    MONEY,
    divide_to_cents,
    is_sale,
    sum_money,
    safe_ratio,
    total,
)
from tallyhouse.functions.text import normal_text
from tallyhouse.model.lake_tables import INVOICE_LINES, STOCK_ITEMS, SUPPLIERS
from tallyhouse.operators.ranking import with_running_totals, top_n_per_group
from tallyhouse.operators.sizing import deal
from tallyhouse.plans.dimensions import with_json_attributes
from tallyhouse.reports.sales import (
    get_dated_lines,
    is_purchase,
    aggregate_sales_by_item,
    get_raw_dated_invoices,
    sales,
    sum_columns,
    with_customer_address,
)
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse

Period = tuple[date, date]


def top_products(spark: SparkSession, lake_dir: str, limit: int = 10) -> DataFrame:
    """Return the top products by revenue for each delivery country and quarter, breaking ties by lowest id."""
    lake = Lake(spark, lake_dir)
    group_keys = ["delivery_country", "year", "quarter"]
    totals = (
        sales(lake, lambda invoices: with_customer_address(invoices, lake))
        .dropna(subset="stock_item_id")
        .withColumns(
            {"year": F.year("invoice_date"), "quarter": F.quarter("invoice_date")}
        )
        .transform(
            deal, [*group_keys, "stock_item_id"], lake.raw(INVOICE_LINES).count()
        )
        .groupBy(*group_keys, "stock_item_id")
        .agg(F.sum("quantity").alias("units"), *sum_columns("net_revenue"))
    )
    top_sellers = top_n_per_group(
        totals,
        group_keys,
        [F.desc("net_revenue"), "stock_item_id"],
        limit,
        "revenue_rank",
    )
    return top_sellers.join(
        lake.latest(STOCK_ITEMS, "stock_item_name"), "stock_item_id", "left"
    ).select(
        *group_keys,
        "revenue_rank",
        F.col("stock_item_id").alias("product_key"),
        F.col("stock_item_name").alias("product_name"),
        "units",
        "net_revenue",
    )


def product_abc_classes(
    spark: SparkSession, lake_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    products_with_revenue = aggregate_sales_by_item(Lake(spark, lake_dir)).filter(
        F.isnotnull("stock_item_id") & (F.col("net_revenue") > 0)
    )
    measures = {"revenue": F.col("net_revenue"), "products": F.lit(1)}
    ranked = with_running_totals(
        products_with_revenue, [], [F.desc("net_revenue"), "stock_item_id"], measures
    )
    preceding_revenue = F.col("revenue_before")
    total_revenue = F.col("revenue_total")
    abc_class = (
        F.when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        F.col("stock_item_id").alias("product_key"),
        "net_revenue",
        (F.col("products_before") + 1).alias("revenue_rank"),
        safe_ratio(preceding_revenue + F.col("net_revenue"), total_revenue).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def build_product_tag_bridge(lake: Lake) -> DataFrame:
    """Build the bridge table from items to their distinct trimmed, lowercased tags, with each item's ``tag_count``."""
    items = with_json_attributes(lake.latest(STOCK_ITEMS, "custom_fields"))
    tagged_items = items.withColumn(
        "tags", F.array_distinct(F.array_compact(F.transform("tags", normal_text)))
    )
    return tagged_items.select(
        F.col("stock_item_id").alias("product_key"),
        F.explode("tags").alias("tag"),
        F.size("tags").alias("tag_count"),
    )


def product_tag_revenue(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the product-to-tag bridge table and report revenue per tag, with untagged sales under a null tag.

    ``net_revenue`` counts a sale in full under each of its tags. ``allocated_revenue`` splits it evenly across
    them, so it sums to total revenue.
    """
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    bridge = warehouse.publish(
        "bridge_product_tag", "The tags of each product", build_product_tag_bridge(lake)
    )
    bridge_row_count = bridge.count()
    return (
        deal(aggregate_sales_by_item(lake), ["stock_item_id"], bridge_row_count)
        .join(
            deal(bridge, ["product_key"], bridge_row_count),
            F.col("stock_item_id") == F.col("product_key"),
            "left",
        )
        .groupBy("tag")
        .agg(
            F.count("stock_item_id").alias("product_count"),
            *sum_columns("net_revenue"),
            F.sum(
                F.col("net_revenue").cast("double") / F.coalesce("tag_count", F.lit(1))
            ).alias("allocated_revenue"),
        )
    )


def supplier_margin(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute revenue, cost, margin and loss-making lines by supplier and year, excluding sales with null profit."""
    lake = Lake(spark, lake_dir)
    revenue = F.col("net_revenue")
    profit = F.col("net_profit")
    item_totals = (
        get_dated_lines(lake, is_sale() & F.isnotnull("line_profit"))
        .groupBy("stock_item_id", F.year("invoice_date").alias("year"))
        .agg(
            *sum_columns("net_revenue"),
            sum_money("line_profit").alias("net_profit"),
            F.count_if((F.col("quantity") > 0) & (F.col("line_profit") < 0)).alias(
                "loss_lines"
            ),
        )
    )
    supplier_totals = (
        item_totals.join(
            lake.latest(STOCK_ITEMS, "supplier_id"), "stock_item_id", "left"
        )
        .groupBy("supplier_id", "year")
        .agg(
            F.count("stock_item_id").alias("product_count"),
            *sum_columns("net_revenue", "net_profit", "loss_lines"),
        )
    )
    return supplier_totals.join(
        lake.latest(SUPPLIERS, "supplier_name"), "supplier_id", "left"
    ).select(
        "supplier_id",
        "year",
        "supplier_name",
        "product_count",
        revenue,
        (revenue - profit).cast(MONEY).alias("cost_amount"),
        profit,
        safe_ratio(profit, revenue).alias("margin"),
        "loss_lines",
    )


def price_volume_bridge(
    spark: SparkSession,
    lake_dir: str,
    old: Period = (date(2023, 1, 1), date(2023, 6, 30)),
    new: Period = (date(2024, 1, 1), date(2024, 6, 30)),
) -> DataFrame:
    """Decompose each product's revenue change between two periods into volume, price and assortment effects.

    The volume effect is the change in units at the old average price, and the price effect is the remainder.
    For a product sold in only one of the periods, the entire change is attributed to assortment.
    """
    lake = Lake(spark, lake_dir)
    in_old_period = F.col("invoice_date").between(*old)
    in_new_period = F.col("invoice_date").between(*new)
    product_totals = (
        get_dated_lines(
            lake,
            is_purchase() & F.isnotnull("unit_price"),
            get_raw_dated_invoices(lake, in_old_period | in_new_period),
        )
        .groupBy(F.col("stock_item_id").alias("product_key"))
        .agg(
            total(F.when(in_old_period, F.col("quantity"))).alias("old_units"),
            total(F.when(in_new_period, F.col("quantity"))).alias("new_units"),
            sum_money(F.when(in_old_period, F.col("net_revenue"))).alias("old_revenue"),
            sum_money(F.when(in_new_period, F.col("net_revenue"))).alias("new_revenue"),
        )
    )
    sold_in_both_periods = (F.col("old_units") > 0) & (F.col("new_units") > 0)
    revenue_change = F.col("new_revenue") - F.col("old_revenue")
    volume_effect = divide_to_cents(
        (F.col("new_units") - F.col("old_units")) * F.col("old_revenue"),
        F.col("old_units"),
    )
    effects = {
        "volume_effect": F.when(sold_in_both_periods, volume_effect),
        "price_effect": F.when(sold_in_both_periods, revenue_change - volume_effect),
        "assortment_effect": F.when(~sold_in_both_periods, revenue_change),
    }
    return product_totals.withColumns(
        {name: F.zeroifnull(effect).cast(MONEY) for name, effect in effects.items()}
    )
