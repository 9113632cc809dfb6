"""Salesperson reports: revenue ranking and discount leakage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_money
from tallyhouse.model.lake_tables import PEOPLE
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import rank_descending
from tallyhouse.reports.sales import (
    aggregate_sales_by_invoice,
    get_lines_with_list_price,
    sum_columns,
)
from tallyhouse.sources.lake import Lake


def sales_person_ranking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rank the salespeople on invoices by revenue per quarter, and include their rank in the previous quarter."""
    lake = Lake(spark, lake_dir)
    measures = ["invoice_count", "customer_count", "net_revenue", "net_profit"]
    totals = (
        aggregate_sales_by_invoice(lake)
        .dropna(subset="salesperson_person_id")
        .groupBy(
            F.year("invoice_date").alias("year"),
            F.quarter("invoice_date").alias("quarter"),
            F.col("salesperson_person_id").alias("sales_person_key"),
        )
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            *sum_columns("net_revenue", "net_profit"),
        )
    )
    quarter_index = F.col("year") * 4 + F.col("quarter")
    previous_quarter_window = (
        Window.partitionBy("sales_person_key")
        .orderBy(quarter_index)
        .rangeBetween(-1, -1)
    )
    ranked = rank_descending(totals, ["year", "quarter"], "net_revenue", "revenue_rank")
    ranked = ranked.withColumn(
        "previous_rank", F.max("revenue_rank").over(previous_quarter_window)
    )
    return lookup(
        ranked, lake.latest(PEOPLE, "full_name"), {"sales_person_key": "person_id"}
    ).select(
        "year",
        "quarter",
        "sales_person_key",
        "full_name",
        *measures,
        "revenue_rank",
        "previous_rank",
    )


def discount_leakage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Sum each salesperson's discounts off list price, split by whether a promotion covered the sale."""
    is_discounted = F.col("unit_price") < F.col("list_price")
    has_promotion = F.isnotnull("promotion_key")
    discount = F.col("quantity") * (F.col("list_price") - F.col("unit_price"))
    return (
        get_lines_with_list_price(Lake(spark, lake_dir))
        .groupBy(F.col("salesperson_person_id").alias("sales_person_key"))
        .agg(
            F.count("*").alias("line_count"),
            sum_money(F.col("quantity") * F.col("list_price")).alias("list_revenue"),
            sum_money(F.when(is_discounted & has_promotion, discount)).alias(
                "covered_discount"
            ),
            sum_money(F.when(is_discounted & ~has_promotion, discount)).alias(
                "uncovered_discount"
            ),
            F.count_if(is_discounted & ~has_promotion).alias("uncovered_lines"),
        )
    )
