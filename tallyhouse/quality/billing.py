"""Checks that customers were charged and refunded the correct amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_money, percentage_in_cents
from tallyhouse.model.lake_tables import SPECIAL_DEALS
from tallyhouse.operators.joins import lookup_as_of
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.operators.sizing import can_broadcast
from tallyhouse.operators.versions import build_validity_periods
from tallyhouse.plans.promotions import with_promotion_as_known
from tallyhouse.plans.sales_fact import build_buying_group_periods
from tallyhouse.reports.sales import (
    get_dated_invoices,
    get_dated_lines,
    get_lines_with_list_price,
)
from tallyhouse.session import materialize
from tallyhouse.sources.lake import Lake


def deal_price_compliance(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return overcharged and undercharged line counts and amounts for each deal with attributed sales.

    The sales fact records a line's deal but never applies its discount. The deal price is the list price less the
    discount amount or, if that is null, the discount percentage, floored at zero. Buying groups, deals and list prices
    use the versions ingested by the invoice date, so a later change never causes an earlier sale to be flagged.
    """
    lake = Lake(spark, lake_dir)
    list_price = F.col("list_price")
    deals = lake.versions(SPECIAL_DEALS)
    with_group = lookup_as_of(
        get_dated_invoices(lake),
        build_buying_group_periods(lake),
        "customer_id",
        "invoice_date",
    )
    lines = get_lines_with_list_price(
        lake, with_promotion_as_known(with_group, deals, "invoice_date")
    )
    discount_cols = ["discount_amount", "discount_percentage"]
    deal_terms = materialize(
        build_validity_periods(deals, SPECIAL_DEALS.keys, "batch_day", discount_cols)
    )
    # Broadcast when possible: shuffling the lines on a few deal ids would produce skewed partitions.
    if can_broadcast(spark, deal_terms.count(), len(deal_terms.columns)):
        deal_terms = F.broadcast(deal_terms)
    deal_price = F.coalesce(
        list_price - F.col("discount_amount"),
        percentage_in_cents(list_price, 100 - F.col("discount_percentage")),
        list_price,
    )
    excess = F.col("quantity") * (
        F.col("unit_price") - F.greatest(deal_price, F.lit(0))
    )
    return (
        lookup_as_of(
            lines,
            deal_terms,
            {"promotion_key": "special_deal_id"},
            "invoice_date",
            "inner",
        )
        .withColumn("excess", excess)
        .groupBy("promotion_key")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("excess") > 0).alias("overcharged_lines"),
            sum_money(F.greatest("excess", F.lit(0))).alias("overcharge"),
            F.count_if(F.col("excess") < 0).alias("undercharged_lines"),
            sum_money(-F.least("excess", F.lit(0))).alias("undercharge"),
        )
    )


def credit_note_matching(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Match each credit line to the customer's latest purchase of the item on or before the credit date.

    ``credited_units`` is the running total of credits against the same purchase day, ordered by date and line id.
    ``finding`` is the first applicable of ``no_purchase``, ``more_than_bought`` (based on that total), ``above_price``
    (compared with the highest price paid that day) and ``matched``.
    """
    lake = Lake(spark, lake_dir)
    join_keys = ["customer_id", "stock_item_id"]
    invoices = get_dated_invoices(lake, F.isnotnull("customer_id"))
    has_item_and_price = F.isnotnull("stock_item_id") & F.isnotnull("unit_price")
    credit_lines = materialize(
        get_dated_lines(
            lake, has_item_and_price & (F.col("quantity") < 0), invoices
        ).selectExpr(
            "invoice_line_id",
            *join_keys,
            "invoice_date",
            "-bigint(quantity) AS units",
            "unit_price"
        )
    )
    daily_purchases = (
        get_dated_lines(lake, has_item_and_price & (F.col("quantity") > 0), invoices)
        .groupBy(*join_keys, F.col("invoice_date").alias("purchase_date"))
        .agg(
            F.sum("quantity").alias("purchase_units"),
            F.max("unit_price").alias("purchase_price"),
        )
        .join(credit_lines.select(*join_keys).distinct(), join_keys, "left_semi")
    )
    periods = build_validity_periods(
        daily_purchases,
        join_keys,
        "purchase_date",
        daily_purchases.columns[len(join_keys) :],
    )
    finding = (
        F.when(F.isnull("purchase_date"), "no_purchase")
        .when(F.col("credited_units") > F.col("purchase_units"), "more_than_bought")
        .when(F.col("unit_price") > F.col("purchase_price"), "above_price")
        .otherwise("matched")
    )
    matched = materialize(
        lookup_as_of(credit_lines, periods, join_keys, "invoice_date")
    )
    order_by = ["invoice_date", "invoice_line_id"]
    units = F.col("units")
    with_totals = with_running_totals(
        matched, [*join_keys, "purchase_date"], order_by, {"units": units}
    )
    credited_units = (F.col("units_before") + units).alias("credited_units")
    return with_totals.select(*matched.columns, credited_units).withColumn(
        "finding", finding
    )
