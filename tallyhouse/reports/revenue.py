"""Revenue reports by geography, customer segment and time period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_number, month_number_to_date
from tallyhouse.functions.money import MONEY, safe_ratio
from tallyhouse.model.lake_tables import DELIVERY_METHODS
from tallyhouse.model.star import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_DELIVERY_METHOD,
    FACT_SALES,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.series import fill_periods
from tallyhouse.plans.dimensions import with_code_names
from tallyhouse.reports.sales import (
    aggregate_sales_by_invoice,
    sum_columns,
    with_customer,
    with_customer_address,
)
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse


def revenue_by_country_year(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Aggregate net revenue and profit by delivery country and year. Sales with an unknown country form one group."""
    lake = Lake(spark, lake_dir)
    customer_year_totals = (
        aggregate_sales_by_invoice(lake)
        .groupBy("customer_id", F.year("invoice_date").alias("year"))
        .agg(
            F.count("*").alias("invoice_count"),
            *sum_columns("line_count", "net_revenue", "net_profit"),
        )
    )
    return (
        with_customer_address(customer_year_totals, lake)
        .groupBy("delivery_country", "year")
        .agg(*sum_columns("invoice_count", "line_count", "net_revenue", "net_profit"))
    )


def geography_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Roll up buying customers, invoices and revenue by city, state, country and grand total, for drill-down.

    Each customer has one address, so customer counts at the lowest grain are additive at every level.
    """
    lake = Lake(spark, lake_dir)
    geo_columns = ["delivery_country", "delivery_state_province", "delivery_city"]
    customer_totals = (
        aggregate_sales_by_invoice(lake)
        .groupBy("customer_id")
        .agg(F.count("*").alias("invoice_count"), *sum_columns("net_revenue"))
    )
    geo_level = F.lit(["city", "state", "country", "total"])[
        F.bit_count(F.grouping_id())
    ].alias("geo_level")
    return (
        with_customer_address(customer_totals, lake)
        .rollup(*geo_columns)
        .agg(
            geo_level,
            F.count("customer_id").alias("customer_count"),
            *sum_columns("invoice_count", "net_revenue"),
        )
        .select(
            "geo_level", *geo_columns, "customer_count", "invoice_count", "net_revenue"
        )
    )


def sales_cube(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Aggregate sales over all eight grouping sets of customer category, buying group and delivery method.

    ``rolled_up`` is the grouping id: a bitmask in which 4, 2 and 1 mark the respective dimension as rolled up.
    """
    lake = Lake(spark, lake_dir)
    dimension_columns = [
        "customer_category_name",
        "buying_group_name",
        "delivery_method_name",
    ]
    measures = ["invoice_count", "units", "net_revenue", "net_profit"]
    totals = (
        with_customer(
            aggregate_sales_by_invoice(lake),
            lake,
            "customer_category_id",
            "buying_group_id",
        )
        .withColumn("invoice_count", F.lit(1))
        .groupBy("customer_category_id", "buying_group_id", "delivery_method_id")
        .agg(*sum_columns(*measures))
    )
    totals_with_names = with_code_names(
        totals,
        lake,
        customer_category="customer_category_id",
        buying_group="buying_group_id",
    )
    return (
        lookup(totals_with_names, lake.latest(DELIVERY_METHODS), "delivery_method_id")
        .cube(*dimension_columns)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_columns(*measures))
        .select("rolled_up", *dimension_columns, *measures)
    )


def monthly_growth(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute monthly and YTD revenue per customer category, with month-over-month and year-over-year ratios."""
    lake = Lake(spark, lake_dir)
    revenue = F.col("net_revenue")
    totals = (
        with_customer(aggregate_sales_by_invoice(lake), lake, "customer_category_id")
        .groupBy("customer_category_id", month_number("invoice_date").alias("month"))
        .agg(*sum_columns("net_revenue"))
    )
    monthly_revenue = fill_periods(totals, ["customer_category_id"], "month")
    monthly_revenue = monthly_revenue.withColumn(
        "month_start", month_number_to_date(F.col("month"))
    )
    category_window = Window.partitionBy("customer_category_id").orderBy("month")
    ytd_window = Window.partitionBy(
        "customer_category_id", F.year("month_start")
    ).orderBy("month")
    return monthly_revenue.select(
        "customer_category_id",
        "month_start",
        revenue,
        F.sum(revenue).over(ytd_window).alias("year_to_date"),
        safe_ratio(revenue, F.lag(revenue, 1).over(category_window)).alias(
            "month_ratio"
        ),
        safe_ratio(revenue, F.lag(revenue, 12).over(category_window)).alias(
            "year_ratio"
        ),
    )


def daily_revenue_trend(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute daily revenue per delivery method, with rolling 7-day and 28-day sums and a running total."""
    totals = (
        aggregate_sales_by_invoice(Lake(spark, lake_dir))
        .groupBy("delivery_method_id", F.unix_date("invoice_date").alias("day"))
        .agg(F.count("*").alias("invoice_count"), *sum_columns("net_revenue"))
    )
    method_window = Window.partitionBy("delivery_method_id").orderBy("day")
    frame_starts = {
        "revenue_7_days": -6,
        "revenue_28_days": -27,
        "running_revenue": Window.unboundedPreceding,
    }
    return fill_periods(totals, ["delivery_method_id"], "day").select(
        "delivery_method_id",
        F.date_from_unix_date("day").alias("sales_date"),
        "invoice_count",
        "net_revenue",
        *(
            F.sum("net_revenue").over(method_window.rowsBetween(start, 0)).alias(name)
            for name, start in frame_starts.items()
        ),
    )


def aggregate_quarterly_sales(warehouse: Warehouse) -> DataFrame:
    """Aggregate the sales fact by quarter, customer category and delivery method. Unmatched keys form null groups."""
    dimension_attributes = (
        (DIM_DATE, ("year", "quarter")),
        (DIM_CUSTOMER, ("customer_category_name",)),
        (DIM_DELIVERY_METHOD, ("delivery_method_name",)),
    )
    sales = warehouse.read(FACT_SALES)
    for dimension, columns in dimension_attributes:
        sales = lookup(
            sales,
            warehouse.read(dimension).select(*dimension.keys, *columns),
            dimension.keys,
        )
    group_keys = [name for _, columns in dimension_attributes for name in columns]
    aggregations = [
        F.sum(name).cast(MONEY).alias(name)
        for name in ("gross_revenue", "net_revenue", "net_profit")
    ]
    return sales.groupBy(*group_keys).agg(
        F.count("*").alias("line_count"), *aggregations
    )
