"""Audit reports for ingestion and refresh runs, built from the stored tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key, date_from_partition_columns
from tallyhouse.functions.money import MONEY, sum_money
from tallyhouse.model.lake_tables import INVOICE_LINES, LakeTable
from tallyhouse.model.star import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSIONS,
    EXECUTION_DATE_COLUMNS,
    FACT_SALES,
)
from tallyhouse.operators.joins import lookup, adaptive_lookup, union_all
from tallyhouse.operators.schema import create_empty_df, create_labels_df
from tallyhouse.plans.ingestion import Feed, get_quarantine_table
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse


def build_ingestion_report(
    lake: Lake, feeds: Sequence[Feed], ingestion_dates: Sequence[date]
) -> DataFrame:
    """Return the row count and id (first column) range for each feed and ingestion date."""
    report_dates = F.lit(list(ingestion_dates))
    ingested_dfs = [
        create_empty_df(
            lake.spark,
            {"table_name": "string", "ingestion_date": "date", "id": "bigint"},
        )
    ]
    for table in filter(
        None,
        run_concurrently(
            lake.spark, [partial(lake.describe, feed.table) for feed in feeds]
        ),
    ):
        ids_df = lake.raw(table).select(
            F.lit(table.name), "batch_day", F.col(table.id_column).try_cast("bigint")
        )
        ingested_dfs.append(ids_df.toDF(*ingested_dfs[0].columns))
    batch_stats_df = (
        union_all(ingested_dfs)
        .filter(F.array_contains(report_dates, F.col("ingestion_date")))
        .groupBy("table_name", "ingestion_date")
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
    feed_labels = [(feed.table, feed.loading_type) for feed in feeds]
    runs_df = create_labels_df(
        lake.spark, ["table_name", "loading_type"], feed_labels
    ).withColumn("ingestion_date", F.explode(report_dates))
    return runs_df.join(
        batch_stats_df, ["table_name", "ingestion_date"], "left"
    ).fillna(0, "row_count")


def compute_line_control_totals(lake: Lake) -> DataFrame:
    """Compute control totals for each non-empty batch of invoice lines, for reconciliation with the source."""
    return (
        lake.raw(INVOICE_LINES)
        .groupBy(F.col("batch_day").alias("ingestion_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("invoice_line_id").alias("distinct_ids"),
            F.min("invoice_line_id").alias("min_id"),
            F.max("invoice_line_id").alias("max_id"),
            sum_money("extended_price").alias("extended_total"),
        )
    )


def with_recovered_flag(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``is_recovered`` to a feed's raw rows, flagging those that would have been missed without its lookback."""
    record_date = F.to_date(feed.key_column)
    prior_batches_window = (
        Window.partitionBy("feed")
        .orderBy("batch_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    batches_df = materialize(
        raw_df.groupBy("batch_day").agg(
            F.lit(feed.table).alias("feed"), F.max(record_date).alias("latest")
        )
    )
    watermarks_df = batches_df.select(
        "batch_day", F.max("latest").over(prior_batches_window).alias("mark")
    )
    is_recovered = F.coalesce(record_date <= F.col("mark"), F.lit(False))
    return (
        lookup(raw_df, watermarks_df, "batch_day")
        .withColumn("is_recovered", is_recovered)
        .drop("mark")
    )


def get_records_with_load_status(lake: Lake, table: LakeTable) -> DataFrame:
    """Return all records with a ``status``: ``loaded`` or the error. Quarantined rows keep only keys and batch date."""
    loaded_df = lake.raw(table).withColumn("status", F.lit("loaded"))
    quarantined_df = lake.raw(get_quarantine_table(table)).select(
        *table.keys, "batch_day", F.col("fault").alias("status")
    )
    return union_all([loaded_df, quarantined_df])


def summarise_partitions(warehouse: Warehouse) -> DataFrame:
    """Return each partition's row count, key range and, for the fact table, revenue. Undated sales are partition 0."""
    fact_df = warehouse.read(FACT_SALES).select(
        F.lit(FACT_SALES.name).alias("table_name"),
        F.zeroifnull("date_key").alias("partition_key"),
        F.col("invoice_key").alias("key"),
        "net_revenue",
    )
    dimension_dfs = [
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"),
            date_key(date_from_partition_columns(EXECUTION_DATE_COLUMNS)).alias(
                "partition_key"
            ),
            F.col(table.keys[0]).alias("key"),
        )
        for table in DIMENSIONS
    ]
    return (
        union_all([fact_df, *dimension_dfs])
        .groupBy("table_name", "partition_key")
        .agg(
            F.count("*").alias("row_count"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )


def compute_invoice_list_revenue(warehouse: Warehouse) -> DataFrame:
    """Compute each invoice's net revenue and its revenue at the list prices known when its lines were loaded."""
    invoices_df = (
        warehouse.read(FACT_SALES)
        .groupBy("invoice_key", "customer_key")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("net_revenue").alias("net_revenue"),
            F.sum(F.col("quantity") * F.col("regular_unit_price"))
            .cast(MONEY)
            .alias("list_revenue"),
        )
    )
    return lookup(
        invoices_df, _read_customers_with_write_date(warehouse), "customer_key"
    ).drop("customer_key")


def summarise_stored_invoices(warehouse: Warehouse, execution_date: date) -> DataFrame:
    """Summarise each invoice with its customer's last write date and the count of lines whose product the run wrote."""
    write_date = date_from_partition_columns(EXECUTION_DATE_COLUMNS)
    products_df = (
        warehouse.read(DIM_PRODUCT)
        .filter(write_date == execution_date)
        .select("product_key")
    )
    refreshed_products_df = products_df.withColumn("is_refreshed", F.lit(True))
    invoices_df = (
        adaptive_lookup(
            warehouse.read(FACT_SALES),
            refreshed_products_df,
            "product_key",
            spread_by="invoice_line_id",
        )
        .groupBy("invoice_key", "customer_key")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("net_revenue").alias("net_revenue"),
            F.count_if("is_refreshed").alias("refreshed_product_lines"),
        )
    )
    return lookup(
        invoices_df, _read_customers_with_write_date(warehouse), "customer_key"
    ).select(
        "invoice_key",
        "line_count",
        "net_revenue",
        "customer_name",
        "customer_stamp",
        "refreshed_product_lines",
    )


def _read_customers_with_write_date(warehouse: Warehouse) -> DataFrame:
    write_date = date_from_partition_columns(EXECUTION_DATE_COLUMNS).alias(
        "customer_stamp"
    )
    return warehouse.read(DIM_CUSTOMER).select(
        "customer_key", "customer_name", write_date
    )
