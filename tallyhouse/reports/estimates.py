"""Approximate distinct counts and quantiles, using sketches whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import MONEY
from tallyhouse.model.lake_tables import INVOICE_LINES
from tallyhouse.operators.joins import lookup
from tallyhouse.reports.sales import get_dated_invoices, get_invoiced_items
from tallyhouse.session import materialize
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse

# 2**14 HyperLogLog (HLL) registers give a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_sketches(lake: Lake) -> DataFrame:
    """Build mergeable HLL sketches of ``customers`` and ``products`` on dated lines, by delivery method and month."""
    return (
        get_invoiced_items(lake.raw(INVOICE_LINES), get_dated_invoices(lake))
        .groupBy("delivery_method_id", month_start("invoice_date").alias("month_start"))
        .agg(
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
            F.hll_sketch_agg("stock_item_id", SKETCH_BITS).alias("products"),
        )
    )


def approx_distinct_buyers(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write :func:`buyer_sketches` and estimate distinct counts from them by method and month, by month and overall."""
    sketches = Warehouse(spark, warehouse_dir).publish(
        "buyer_sketches",
        "Sketches of customers and products by delivery method and month",
        buyer_sketches(Lake(spark, lake_dir)),
    )
    grain = F.lit(["method_month", "month", "total"])[F.bit_count(F.grouping_id())]
    return (
        sketches.rollup("month_start", "delivery_method_id")
        .agg(
            grain.alias("grain"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customer_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias(
                "product_estimate"
            ),
        )
        .select(
            "grain",
            "delivery_method_id",
            "month_start",
            "customer_estimate",
            "product_estimate",
        )
    )


def approx_invoice_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the exact count, min and max and the approximate quantiles of each month's tax-inclusive invoice totals.

    The sketch stores doubles, which lose cent precision beyond 15 digits, so each estimate is snapped to the nearest
    actual invoice total in that month.
    """
    lake = Lake(spark, lake_dir)
    invoice_totals = materialize(
        lake.versions(INVOICE_LINES, F.isnotnull("extended_price"))
        .groupBy("invoice_id")
        .agg(F.sum("extended_price").cast(MONEY).alias("value"))
        .join(get_dated_invoices(lake), "invoice_id")
        .select(month_start("invoice_date").alias("month_start"), "value")
    )
    quantile_estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    ).alias("estimates")

    def find_nearest_value(estimate: Column) -> Column:
        return F.min_by("value", F.struct(F.abs(F.col("value") - estimate), "value"))

    return (
        lookup(
            invoice_totals,
            materialize(invoice_totals.groupBy("month_start").agg(quantile_estimates)),
            "month_start",
        )
        .groupBy("month_start")
        .agg(
            F.count("*").alias("invoice_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(
                find_nearest_value(F.col("estimates")[i]).alias(name)
                for i, name in enumerate(QUANTILES)
            ),
        )
    )
