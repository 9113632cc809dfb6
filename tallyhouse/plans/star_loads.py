"""Entry points for loading star schema tables from a lake in one call.

Each function replays a schedule of runs into the warehouse at ``warehouse_dir``, or into a new scratch
warehouse, and returns the stored result.
"""

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.star import (
    DIM_CUSTOMER,
    DIM_DELIVERY_METHOD,
    DIM_PRODUCT,
    DIM_PROMOTION,
    DIM_SALES_PERSON,
    FACT_SALES,
    SALES_COLUMNS,
    STAR_TABLES,
    WarehouseTable,
)
from tallyhouse.plans.refresh import (
    REFRESHED_TABLES,
    backfill_sales,
    build_tables,
    refresh_warehouse,
)
from tallyhouse.plans.run_reports import summarise_partitions
from tallyhouse.plans.schedules import CATCH_UP_RUNS, SINGLE_RUN, YEAR_END_RUNS, Run
from tallyhouse.session import run_concurrently, make_scratch_path
from tallyhouse.sources.delimited import TextTables
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse


def load_table(
    spark: SparkSession,
    lake_dir: str,
    table: WarehouseTable,
    runs: Sequence[Run],
    warehouse_dir: str | None,
) -> DataFrame:
    """Refresh a star schema table once per run and read it back."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run in runs:
        refresh_warehouse(Lake(spark, lake_dir), warehouse, run, [table])
    return warehouse.read(table)


def dim_customer(
    spark: SparkSession,
    lake_dir: str,
    runs: Sequence[Run] = YEAR_END_RUNS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load customers with their category, buying group, delivery address and the date of their latest refresh."""
    return load_table(spark, lake_dir, DIM_CUSTOMER, runs, warehouse_dir)


def dim_delivery_method(
    spark: SparkSession,
    lake_dir: str,
    runs: Sequence[Run] = YEAR_END_RUNS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load every delivery method ever ingested, including those missing from the latest full load."""
    return load_table(spark, lake_dir, DIM_DELIVERY_METHOD, runs, warehouse_dir)


def dim_sales_person(
    spark: SparkSession,
    lake_dir: str,
    runs: Sequence[Run] = YEAR_END_RUNS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load all people with their contact details and flags, since invoices also reference non-sales staff."""
    return load_table(spark, lake_dir, DIM_SALES_PERSON, runs, warehouse_dir)


def dim_promotion(
    spark: SparkSession,
    lake_dir: str,
    runs: Sequence[Run] = YEAR_END_RUNS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load all special deals, including those without a buying group or with missing or reversed dates."""
    return load_table(spark, lake_dir, DIM_PROMOTION, runs, warehouse_dir)


def dim_product(
    spark: SparkSession,
    lake_dir: str,
    runs: Sequence[Run] = YEAR_END_RUNS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load items with their supplier, colour, package and JSON attributes. Tags are returned joined by ``|``."""
    return load_table(spark, lake_dir, DIM_PRODUCT, runs, warehouse_dir).withColumn(
        "tags", F.array_join("tags", "|")
    )


def fact_sales(
    spark: SparkSession,
    lake_dir: str,
    runs: Sequence[Run] = YEAR_END_RUNS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the keys and measures of invoiced lines. Each is appended by the first run with both line and invoice."""
    return load_table(spark, lake_dir, FACT_SALES, runs, warehouse_dir).select(
        *SALES_COLUMNS
    )


def warehouse_refresh(
    spark: SparkSession,
    lake_dir: str,
    runs: Sequence[Run] = CATCH_UP_RUNS,
    warehouse_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh all six tables, register them in a catalog database and summarise their partitions."""
    warehouse = Warehouse(spark, warehouse_dir, database or _generate_database_name())
    for run in runs:
        refresh_warehouse(Lake(spark, lake_dir), warehouse, run, REFRESHED_TABLES)
    return summarise_partitions(warehouse)


def warehouse_backfill(
    spark: SparkSession,
    lake_dir: str,
    first_batch: date | None = None,
    last_batch: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill the sales fact as if refreshed daily, and return the columns that depend on the load date."""
    warehouse = Warehouse(spark, warehouse_dir)
    backfill_sales(Lake(spark, lake_dir), warehouse, first_batch, last_batch)
    return warehouse.read(FACT_SALES).select(
        "invoice_line_id",
        "load_date",
        "date_key",
        "promotion_key",
        "regular_unit_price",
        "discount_unit_price",
        "net_revenue",
    )


def export_text_tables(
    lake: Lake,
    run: Run,
    tables: Sequence[WarehouseTable] = STAR_TABLES,
    export_dir: str | None = None,
    database: str | None = None,
) -> TextTables:
    """Build star schema tables in one run and export them as comma-delimited tables with types and comments."""
    spark = lake.spark
    text_tables = TextTables(
        spark,
        export_dir or make_scratch_path(spark, "text"),
        database or _generate_database_name(),
    )
    run_concurrently(
        spark,
        [
            partial(text_tables.fill, *args)
            for args in zip(tables, build_tables(lake, tables, run))
        ],
    )
    return text_tables


def delimited_tables(
    spark: SparkSession,
    lake_dir: str,
    run: Run = SINGLE_RUN,
    export_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Export all seven tables as text and read back the product columns that are hardest to round-trip."""
    text_tables = export_text_tables(
        Lake(spark, lake_dir), run, STAR_TABLES, export_dir, database
    )
    return text_tables.read(DIM_PRODUCT).select(
        "product_key",
        "product_name",
        "supplier_name",
        "brand",
        "item_size",
        "barcode",
        "tax_rate",
        "unit_price",
    )


def _generate_database_name() -> str:
    return f"sales_{uuid.uuid4().hex[:12]}"
