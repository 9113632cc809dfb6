"""Incrementally maintained tables that handle late-arriving facts and dimensions."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key, month_start
from tallyhouse.functions.money import MONEY, is_sale, line_revenue, sum_money, total
from tallyhouse.model.lake_tables import CUSTOMERS, INVOICE_LINES, INVOICES
from tallyhouse.model.star import LINEAGE_COLUMNS, WarehouseTable
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.merge import add_to_totals
from tallyhouse.operators.schema import create_empty_df, project
from tallyhouse.plans.increments import advance
from tallyhouse.plans.sales_fact import KEY_SOURCES, get_completed_lines
from tallyhouse.plans.schedules import MID_YEAR, NEW_YEAR, YEAR_END
from tallyhouse.session import materialize, scratch_scope
from tallyhouse.sources.folders import is_in_partitions, collect_partitions
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse

PLACEHOLDER_NAME = "Unknown"

MONTHLY_SUMMARY = WarehouseTable(
    "monthly_product_sales",
    "Sales by month of invoice and stock item",
    {
        "month_start": "date",
        "stock_item_id": "bigint",
        "line_count": "bigint",
        "units": "bigint",
        "net_revenue": MONEY,
        "net_profit": MONEY,
    },
    partition_by=("month_start",),
)

INVOICED_CUSTOMERS = WarehouseTable(
    "dim_customer_inferred",
    "Customers, with a placeholder for each id that only invoices have named so far",
    {
        "customer_key": "bigint",
        "customer_name": "string",
        "is_placeholder": "boolean",
        "early_invoices": "bigint",
        "inferred_on": "date",
        "landed_on": "date",
    },
    keys=("customer_key",),
)

DATED_REVENUE = WarehouseTable(
    "fact_dated_revenue",
    "The revenue of each line that has a dated invoice",
    {
        "invoice_key": "bigint",
        "date_key": "int",
        "net_revenue": MONEY,
        **LINEAGE_COLUMNS,
    },
    keys=("invoice_line_id",),
    partition_by=("date_key",),
    append_only=True,
)


def update_monthly_summary(lake: Lake, warehouse: Warehouse) -> None:
    """Add sales completed by new batches to the totals for their invoice month, no matter how late they arrive.

    Only the affected month partitions are read and rewritten.
    """
    advance(
        lake,
        warehouse,
        MONTHLY_SUMMARY,
        [INVOICE_LINES, INVOICES],
        partial(_merge_monthly_sales, warehouse),
    )


def update_invoiced_customers(lake: Lake, warehouse: Warehouse) -> None:
    """Insert placeholders for unknown customers on new invoices, and resolve those whose record has since arrived."""

    def merge_increment(batches: Lake, progress: object) -> None:
        warehouse.replace(
            INVOICED_CUSTOMERS,
            _merge_inferred_customers(warehouse.read(INVOICED_CUSTOMERS), batches),
            progress,
        )

    advance(lake, warehouse, INVOICED_CUSTOMERS, [INVOICES, CUSTOMERS], merge_increment)


def append_dated_revenue(lake: Lake, warehouse: Warehouse) -> None:
    """Append the dated lines completed by the visible batches. Only date partitions with new lines get a new file."""
    lines_df = get_completed_lines(lake).dropna(subset="invoice_date")
    revenue_df = lines_df.withColumns(
        {"date_key": date_key("invoice_date"), "net_revenue": line_revenue()}
    )
    with scratch_scope(lake.spark):
        warehouse.append_new(
            DATED_REVENUE,
            materialize(project(revenue_df, DATED_REVENUE.columns, KEY_SOURCES)),
        )


def monthly_summary_upkeep(
    spark: SparkSession,
    lake_dir: str,
    increments: Sequence[date | None] = (MID_YEAR, YEAR_END, None),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build the monthly item summary in increments ending on the given batch dates; ``None`` loads all the rest."""
    warehouse = Warehouse(spark, warehouse_dir)
    for last_batch in increments:
        update_monthly_summary(Lake(spark, lake_dir).until(last_batch), warehouse)
    return warehouse.read(MONTHLY_SUMMARY)


def inferred_customers(
    spark: SparkSession,
    lake_dir: str,
    increments: Sequence[date | None] = (YEAR_END, None),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build a customer dimension with inferred members, counting the invoices that arrived before each customer."""
    warehouse = Warehouse(spark, warehouse_dir)
    for last_batch in increments:
        update_invoiced_customers(Lake(spark, lake_dir).until(last_batch), warehouse)
    return warehouse.read(INVOICED_CUSTOMERS)


def late_sales_restatement(
    spark: SparkSession,
    lake_dir: str,
    closed_before: date = NEW_YEAR,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load revenue up to the period close, append all later batches, and report the restated days."""
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    append_dated_revenue(lake.before(closed_before), warehouse)
    append_dated_revenue(lake.between(closed_before, None), warehouse)
    return restated_days(warehouse.read(DATED_REVENUE), closed_before)


def restated_days(fact_df: DataFrame, closed_before: date) -> DataFrame:
    """Return before and after totals for each day in the closed period that received late-arriving lines.

    An invoice counts as reopened if it had at least one line at the close and received another afterwards.
    """
    is_late = F.col("load_date") >= closed_before
    closed_df = fact_df.filter(F.col("date_key") < date_key(F.lit(closed_before)))
    # Collects at most one value per calendar day; filtering on these literals enables partition pruning.
    restated_date_keys = [
        row.date_key
        for row in closed_df.filter(is_late).select("date_key").distinct().collect()
    ]
    invoices_df = (
        closed_df.filter(F.col("date_key").isin(restated_date_keys))
        .groupBy("date_key", "invoice_key")
        .agg(
            F.count_if(~is_late).alias("lines_before"),
            F.count("*").alias("lines_after"),
            F.sum(F.when(~is_late, F.col("net_revenue"))).alias("revenue_before"),
            F.sum("net_revenue").alias("revenue_after"),
        )
    )
    is_reopened = (F.col("lines_before") > 0) & (
        F.col("lines_after") > F.col("lines_before")
    )
    return invoices_df.groupBy("date_key").agg(
        F.sum("lines_before").alias("lines_before"),
        F.sum("lines_after").alias("lines_after"),
        sum_money("revenue_before").alias("revenue_before"),
        sum_money("revenue_after").alias("revenue_after"),
        F.count_if(is_reopened).alias("reopened_invoices"),
    )


def _merge_monthly_sales(warehouse: Warehouse, batches: Lake, progress: object) -> None:
    sales_df = get_completed_lines(batches).filter(
        is_sale() & F.isnotnull("invoice_date")
    )
    measures_df = sales_df.select(
        month_start("invoice_date").alias("month_start"),
        "stock_item_id",
        F.lit(1).alias("line_count"),
        F.col("quantity").alias("units"),
        line_revenue().alias("net_revenue"),
        F.zeroifnull("line_profit").alias("net_profit"),
    )
    keys = ["month_start", "stock_item_id"]
    partition_columns = MONTHLY_SUMMARY.partition_by
    increment_df = materialize(
        add_to_totals(
            create_empty_df(batches.spark, MONTHLY_SUMMARY.columns), measures_df, keys
        )
    )
    months = collect_partitions(increment_df, partition_columns)
    existing_df = warehouse.read(MONTHLY_SUMMARY).filter(
        is_in_partitions(partition_columns, months)
    )
    warehouse.replace(
        MONTHLY_SUMMARY,
        add_to_totals(existing_df, increment_df, keys),
        progress,
        partitions=months,
    )


def _merge_inferred_customers(existing_df: DataFrame, batches: Lake) -> DataFrame:
    customer_key = F.col("customer_id").alias("customer_key")
    incoming_df = (
        batches.raw(CUSTOMERS)
        .groupBy(customer_key)
        .agg(
            F.max_by("customer_name", "batch_day").alias("customer_name"),
            F.min("batch_day").alias("landed_on"),
        )
    )
    customers_df = union_all(
        [
            existing_df.withColumn("freshness", F.lit(1)),
            incoming_df.withColumn("freshness", F.lit(2)),
        ]
    )
    first_ingested_df = customers_df.groupBy("customer_key").agg(
        F.min("landed_on").alias("landed_on")
    )

    invoice_counts_df = (
        batches.versions(INVOICES, where=F.isnotnull("customer_id"))
        .groupBy(customer_key, F.col("batch_day").alias("inferred_on"))
        .agg(F.count("*").alias("early_invoices"))
    )
    is_customer_ingested = F.col("landed_on") <= F.col("inferred_on")
    early_invoices_df = lookup(
        invoice_counts_df,
        first_ingested_df,
        "customer_key",
        "left_anti",
        where=is_customer_ingested,
    )
    placeholders_df = early_invoices_df.withColumns(
        {"customer_name": F.lit(PLACEHOLDER_NAME), "freshness": F.lit(0)}
    )

    return (
        union_all([customers_df, placeholders_df])
        .groupBy("customer_key")
        .agg(
            F.max_by("customer_name", "freshness").alias("customer_name"),
            F.min("landed_on").isNull().alias("is_placeholder"),
            total("early_invoices").alias("early_invoices"),
            F.min("inferred_on").alias("inferred_on"),
            F.min("landed_on").alias("landed_on"),
        )
    )
