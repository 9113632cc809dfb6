"""Customer reports: RFM scores, cohort retention and reorder intervals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_number, month_number_to_date
from tallyhouse.model.lake_tables import INVOICE_LINES
from tallyhouse.operators.ranking import with_quantile_scores
from tallyhouse.operators.series import fill_periods
from tallyhouse.plans.schedules import REPORT_DATE
from tallyhouse.reports.sales import (
    aggregate_sales_by_customer,
    get_dated_invoices,
    aggregate_sales_by_invoice,
    get_invoiced_items,
    is_purchase,
    sum_columns,
)
from tallyhouse.sources.lake import Lake


def customer_rfm(
    spark: SparkSession, lake_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score each customer with sales from 1 to 5 on recency, frequency and monetary value, using exact quintiles."""
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("invoice_count"),
        "monetary_score": F.col("net_revenue"),
    }
    return with_quantile_scores(
        aggregate_sales_by_customer(Lake(spark, lake_dir), as_of), measures, levels=5
    )


def cohort_retention(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute monthly retention, reactivations and revenue for customer cohorts defined by month of first sale.

    A customer counts as reactivated when they buy again after at least one month without sales.
    """
    month, cohort = F.col("month"), F.col("cohort")
    monthly_activity = (
        aggregate_sales_by_invoice(Lake(spark, lake_dir))
        .dropna(subset="customer_id")
        .groupBy("customer_id", month_number("invoice_date").alias("month"))
        .agg(*sum_columns("net_revenue"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    totals = (
        monthly_activity.withColumns(
            {
                "cohort": F.min(month).over(customer_window),
                "gap": month - F.lag(month).over(customer_window),
            }
        )
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(F.col("gap") > 1).alias("reactivated_customers"),
            *sum_columns("net_revenue"),
        )
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return fill_periods(totals, ["cohort"], "month", first=cohort).select(
        month_number_to_date(cohort).alias("cohort_month"),
        (month - cohort).alias("month_offset"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        "reactivated_customers",
        "net_revenue",
        (F.col("active_customers") / cohort_size).alias("retention"),
    )


def get_purchases(lake: Lake) -> DataFrame:
    """Return the ``customer_key``, ``product_key`` and ``invoice_date`` of each item ordered on each invoice."""
    purchase_lines = lake.raw(INVOICE_LINES).filter(is_purchase())
    return get_invoiced_items(
        purchase_lines, get_dated_invoices(lake, F.isnotnull("customer_id"))
    ).select(
        F.col("customer_id").alias("customer_key"),
        F.col("stock_item_id").alias("product_key"),
        "invoice_date",
    )


def reorder_intervals(
    spark: SparkSession,
    lake_dir: str,
    as_of: date = REPORT_DATE,
    min_purchase_days: int = 3,
) -> DataFrame:
    """Compute reorder intervals per customer and product. A reorder is overdue once the longest one is exceeded."""
    group_keys = ["customer_key", "product_key"]
    previous_purchase_date = F.lag("invoice_date").over(
        Window.partitionBy(*group_keys).orderBy("invoice_date")
    )
    purchase_dates = (
        get_purchases(Lake(spark, lake_dir))
        .distinct()
        .withColumn("gap", F.datediff("invoice_date", previous_purchase_date))
        .withColumn("purchase_days", F.count("*").over(Window.partitionBy(*group_keys)))
    )
    return (
        purchase_dates.filter(F.col("purchase_days") >= min_purchase_days)
        .groupBy(*group_keys, "purchase_days")
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
        .withColumn(
            "is_overdue",
            F.datediff(F.lit(as_of), "last_purchase") > F.col("max_gap_days"),
        )
    )
