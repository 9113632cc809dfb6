"""Deterministic stratified sampling of invoices with all their lines, for audits and small test warehouses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import MONEY
from tallyhouse.model.lake_tables import INVOICE_LINES, INVOICES, LakeTable
from tallyhouse.operators.joins import lookup, build_range_filter
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.session import materialize
from tallyhouse.sources.lake import Lake, drop_repeats
from tallyhouse.sources.warehouse import Warehouse


def sample_invoices_by_month(lake: Lake, one_in: int, seed: int) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each month's n invoices with equal probability.

    Takes the first invoices ordered by a seeded hash of the id, so partitioning and row order do not affect the sample.
    """
    invoices = lake.latest(INVOICES).select(
        "invoice_id", month_start("invoice_date").alias("month_start")
    )
    ranked = with_running_totals(
        _with_sampling_hash(invoices, seed),
        ["month_start"],
        ["draw", "invoice_id"],
        {"invoices": F.lit(1)},
    )
    sampled = ranked.filter(F.col("invoices_before") * one_in < F.col("invoices_total"))
    return sampled.select(
        "invoice_id", "month_start", F.col("invoices_total").alias("month_invoices")
    )


def sample_invoices(
    spark: SparkSession,
    lake_dir: str,
    one_in: int = 20,
    seed: int = 1,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write a sample of each month's invoices with all their lines, and return the invoices with their totals."""
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sampled = materialize(sample_invoices_by_month(lake, one_in, seed))
    # The hash needs only a row's invoice id, so filtering on the sampled hash range drops most rows before any shuffle.
    hash_range_filter = build_range_filter(_with_sampling_hash(sampled, seed), "draw")

    def publish_sample(table: LakeTable) -> DataFrame:
        candidates = drop_repeats(
            _with_sampling_hash(lake.raw(table), seed).filter(hash_range_filter), table
        )
        sampled_rows = lookup(candidates, sampled, "invoice_id", "left_semi").select(
            *table.stored_columns
        )
        return warehouse.publish(
            f"sample_{table.name}",
            f"The {table.name} of one invoice in {one_in}",
            sampled_rows,
        )

    invoices = publish_sample(INVOICES)
    lines = publish_sample(INVOICE_LINES)
    invoice_totals = lines.groupBy("invoice_id").agg(
        F.count("*").alias("lines"), F.sum("extended_price").alias("amount")
    )
    return (
        sampled.join(invoices, "invoice_id")
        .join(invoice_totals, "invoice_id", "left")
        .select(
            *sampled.columns,
            "customer_id",
            F.zeroifnull("lines").alias("line_count"),
            F.zeroifnull("amount").cast(MONEY).alias("gross_revenue"),
        )
    )


def _with_sampling_hash(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumn("draw", F.xxhash64(F.lit(seed), "invoice_id"))
