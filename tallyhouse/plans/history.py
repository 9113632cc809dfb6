"""Change history and point-in-time views of master data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY
from tallyhouse.model.lake_tables import (
    CUSTOMERS,
    PEOPLE,
    STOCK_ITEMS,
    SUPPLIERS,
    LakeTable,
)
from tallyhouse.model.star import WarehouseTable
from tallyhouse.operators.joins import lookup_as_of, union_all
from tallyhouse.operators.merge import classify_changes, merge_scd2
from tallyhouse.operators.versions import (
    build_change_log,
    latest_per_key,
    diff_snapshots,
    build_validity_periods,
)
from tallyhouse.plans.increments import advance
from tallyhouse.plans.sales_fact import get_completed_lines, with_item_as_of
from tallyhouse.plans.schedules import (
    FIRST_FULL_LOAD,
    NEW_YEAR,
    SECOND_FULL_LOAD,
    YEAR_END,
)
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse

TRACKED_COLUMNS = (
    "customer_name",
    "customer_category_id",
    "buying_group_id",
    "delivery_city_id",
)

CUSTOMER_HISTORY = WarehouseTable(
    "dim_customer_history",
    "One row per customer and period in which its name, category, group and city stayed the same",
    {
        "customer_key": "bigint",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
        **{name: CUSTOMERS.columns[name] for name in TRACKED_COLUMNS},
    },
)


def update_customer_history(lake: Lake, warehouse: Warehouse) -> None:
    """Merge unprocessed customer batches into the SCD Type 2 history, up to the last batch in scope."""

    def merge_batches(batches: Lake, checkpoint: object) -> None:
        versions_df = batches.versions(CUSTOMERS).withColumnRenamed(
            "customer_id", "customer_key"
        )
        history_df = warehouse.read(CUSTOMER_HISTORY)
        merged_df = merge_scd2(
            history_df, versions_df, ["customer_key"], "batch_day", TRACKED_COLUMNS
        )
        warehouse.replace(CUSTOMER_HISTORY, merged_df, checkpoint)

    advance(lake, warehouse, CUSTOMER_HISTORY, [CUSTOMERS], merge_batches)


def customer_history(
    spark: SparkSession,
    lake_dir: str,
    increments: Sequence[date | None] = (YEAR_END, None),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the SCD Type 2 customer dimension in increments ending on the given days. ``valid_to`` is exclusive."""
    warehouse = Warehouse(spark, warehouse_dir)
    for last_batch in increments:
        update_customer_history(Lake(spark, lake_dir).until(last_batch), warehouse)
    return warehouse.read(CUSTOMER_HISTORY)


def customer_upsert_preview(
    spark: SparkSession, lake_dir: str, since: date = NEW_YEAR
) -> DataFrame:
    """Preview an upsert of the batches from ``since`` onward, returning each customer's change and resulting row."""
    lake = Lake(spark, lake_dir)
    current_df = lake.before(since).latest(CUSTOMERS, *CUSTOMERS.attributes)
    incoming_df = lake.between(since, None).latest(CUSTOMERS, *CUSTOMERS.attributes)
    return classify_changes(current_df, incoming_df, CUSTOMERS.keys)


def customer_change_log(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return an audit trail of every customer attribute change between batches, with the old and new values."""
    return build_change_log(
        Lake(spark, lake_dir).versions(CUSTOMERS),
        CUSTOMERS.keys,
        "batch_day",
        CUSTOMERS.attributes,
    )


def lake_snapshot_as_of(
    spark: SparkSession, lake_dir: str, day: date = date(2024, 2, 29)
) -> DataFrame:
    """Return the lake's stock items as of ``day``, with the number of batches each had appeared in by then."""
    output_cols = (
        "stock_item_name",
        "supplier_id",
        "barcode",
        "unit_price",
        "custom_fields",
    )
    versions_df = Lake(spark, lake_dir).until(day).versions(STOCK_ITEMS)
    return versions_df.groupBy("stock_item_id").agg(
        F.max("batch_day").alias("batch_day"),
        F.count("*").alias("batch_count"),
        *(F.max_by(name, "batch_day").alias(name) for name in output_cols),
    )


def full_load_diff(
    spark: SparkSession,
    lake_dir: str,
    old_batch: date = FIRST_FULL_LOAD,
    new_batch: date = SECOND_FULL_LOAD,
) -> DataFrame:
    """Return the IDs added, changed or deleted between two full loads. Upserts alone cannot detect deletions."""
    lake = Lake(spark, lake_dir)

    def diff_table(table: LakeTable) -> DataFrame:
        old_df = lake.batch(old_batch).latest(table)
        new_df = lake.batch(new_batch).latest(table)
        return diff_snapshots(old_df, new_df, table.keys, table.attributes).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.id_column).alias("entity_id"),
            "change_type",
            "changed_columns",
        )

    return union_all(
        [diff_table(table) for table in (CUSTOMERS, STOCK_ITEMS, PEOPLE, SUPPLIERS)]
    )


def build_source_validity_periods(
    lake: Lake, table: LakeTable, *tracked_cols: str
) -> DataFrame:
    """Build a table's validity periods from source edit dates, regardless of when the rows landed.

    The last edit of each day is used, and ties on edit time are broken by the latest batch.
    """
    edits_df = lake.raw(table).select(
        *table.keys,
        F.to_date("last_edited_when").alias("edit_day"),
        F.struct("last_edited_when", "batch_day").alias("precedence"),
        *tracked_cols,
    )
    daily_df = latest_per_key(edits_df, [*table.keys, "edit_day"], "precedence")
    return build_validity_periods(daily_df, table.keys, "edit_day", tracked_cols)


def fact_point_in_time(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Join each dated invoice line to its customer and item attributes as of the invoice date."""
    lake = Lake(spark, lake_dir)
    customers_df = build_source_validity_periods(
        lake, CUSTOMERS, "buying_group_id", "delivery_city_id"
    )
    items_df = build_source_validity_periods(
        lake, STOCK_ITEMS, "supplier_id", "unit_price"
    )

    def with_customer_as_of(invoices_df: DataFrame) -> DataFrame:
        return lookup_as_of(
            invoices_df.dropna(subset="invoice_date"),
            customers_df,
            "customer_id",
            "invoice_date",
        )

    lines_df = get_completed_lines(lake, with_customer_as_of)
    enriched_df = with_item_as_of(
        lines_df, lake, items_df.withColumnRenamed("unit_price", "list_price")
    )
    return enriched_df.select(
        "invoice_line_id",
        "invoice_date",
        "buying_group_id",
        "delivery_city_id",
        "supplier_id",
        F.col("list_price").alias("regular_unit_price"),
        (F.col("list_price") - F.col("unit_price"))
        .cast(MONEY)
        .alias("discount_unit_price"),
    )
