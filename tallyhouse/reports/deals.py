"""Special deal reports: promotion lift and overlapping deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_money, safe_ratio, total
from tallyhouse.model.lake_tables import SPECIAL_DEALS
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.promotions import (
    DEAL_TERMS,
    is_in_deal_period,
    filter_valid_deals,
)
from tallyhouse.reports.sales import (
    aggregate_sales_by_invoice,
    sum_columns,
    with_customer,
)
from tallyhouse.sources.lake import Lake


def aggregate_sales_by_group_and_day(lake: Lake) -> DataFrame:
    """Aggregate sales by buying group and day, so that each deal joins to at most one row per day."""
    return (
        with_customer(aggregate_sales_by_invoice(lake), lake, "buying_group_id")
        .dropna(subset="buying_group_id")
        .groupBy("buying_group_id", "invoice_date")
        .agg(*sum_columns("line_count", "units", "net_revenue"))
    )


def promotion_lift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compare the buying group's sales during each deal with the immediately preceding period of equal length."""
    lake = Lake(spark, lake_dir)
    deals = filter_valid_deals(lake.latest(SPECIAL_DEALS, *DEAL_TERMS))
    deals = deals.withColumn("deal_days", F.datediff("end_date", "start_date") + 1)
    day_offset = F.datediff("invoice_date", "start_date")
    deal_days = F.col("deal_days")
    return (
        lookup(
            deals,
            aggregate_sales_by_group_and_day(lake),
            "buying_group_id",
            where=(day_offset >= -deal_days) & (day_offset < deal_days),
        )
        .groupBy(
            F.col("special_deal_id").alias("promotion_key"),
            "buying_group_id",
            "deal_days",
        )
        .agg(
            total(F.when(day_offset >= 0, F.col("units"))).alias("units"),
            sum_money(F.when(day_offset >= 0, F.col("net_revenue"))).alias(
                "net_revenue"
            ),
            total(F.when(day_offset < 0, F.col("units"))).alias("baseline_units"),
            sum_money(F.when(day_offset < 0, F.col("net_revenue"))).alias(
                "baseline_revenue"
            ),
        )
        .withColumn(
            "revenue_ratio", safe_ratio(F.col("net_revenue"), F.col("baseline_revenue"))
        )
    )


def find_deal_overlaps(deals: DataFrame) -> DataFrame:
    """Find overlapping deal pairs within a buying group, with the overlap period and the deal that takes precedence.

    Two deals overlap if and only if one starts during the other. Each deal is joined to the distinct start dates
    within its period, then to the deals starting on those dates, so non-overlapping deals are never paired.
    """
    deals = filter_valid_deals(deals).select("special_deal_id", *DEAL_TERMS)
    later_deals = deals.toDF(
        "winning_deal", "buying_group_id", "overlap_start", "winner_end"
    )
    start_dates = later_deals.select("buying_group_id", "overlap_start").distinct()
    active_deals = lookup(
        deals,
        start_dates,
        "buying_group_id",
        "inner",
        where=is_in_deal_period("overlap_start"),
    )
    has_lower_precedence = (F.col("start_date") < F.col("overlap_start")) | (
        F.col("special_deal_id") < F.col("winning_deal")
    )
    return lookup(
        active_deals,
        later_deals,
        ["buying_group_id", "overlap_start"],
        "inner",
        where=has_lower_precedence,
    ).select(
        F.least("special_deal_id", "winning_deal").alias("deal_a"),
        F.greatest("special_deal_id", "winning_deal").alias("deal_b"),
        "buying_group_id",
        "overlap_start",
        F.least("end_date", "winner_end").alias("overlap_end"),
        "winning_deal",
    )


def overlapping_deals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report overlapping deals within each buying group and the sales whose promotion attribution is ambiguous."""
    lake = Lake(spark, lake_dir)
    overlaps = find_deal_overlaps(lake.latest(SPECIAL_DEALS))
    is_ambiguous = F.col("invoice_date").between(
        F.col("overlap_start"), F.col("overlap_end")
    )
    return (
        lookup(
            overlaps,
            aggregate_sales_by_group_and_day(lake),
            "buying_group_id",
            where=is_ambiguous,
        )
        .groupBy(*overlaps.columns)
        .agg(
            total("line_count").alias("line_count"),
            sum_money("net_revenue").alias("net_revenue"),
        )
    )
