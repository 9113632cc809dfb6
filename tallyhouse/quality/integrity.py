"""Data quality checks for referential integrity, not-null constraints and invoice line amounts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY, line_revenue, percentage_in_cents, total
from tallyhouse.model.lake_tables import CODE_LISTS, INVOICE_LINES, LAKE_TABLES
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.profiling import count_nulls
from tallyhouse.plans.refresh import REFRESHED_TABLES, build_tables
from tallyhouse.plans.schedules import SINGLE_RUN, Run
from tallyhouse.sources.lake import Lake


class ForeignKey(NamedTuple):
    """A column that references the ids of ``parent``, either a lake table or a list in ``code_lists``."""

    table_name: str
    column_name: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("invoice_lines", "invoice_id", "invoices"),
    ForeignKey("invoice_lines", "stock_item_id", "stock_items"),
    ForeignKey("invoice_lines", "package_type_id", "package_type"),
    ForeignKey("invoices", "customer_id", "customers"),
    ForeignKey("invoices", "delivery_method_id", "delivery_methods"),
    ForeignKey("invoices", "salesperson_person_id", "people"),
    ForeignKey("customers", "customer_category_id", "customer_category"),
    ForeignKey("customers", "buying_group_id", "buying_group"),
    ForeignKey("customers", "delivery_city_id", "cities"),
    ForeignKey("stock_items", "supplier_id", "suppliers"),
    ForeignKey("stock_items", "color_id", "color"),
    ForeignKey("stock_items", "unit_package_id", "package_type"),
    ForeignKey("special_deals", "buying_group_id", "buying_group"),
    ForeignKey("cities", "state_province_id", "state_provinces"),
    ForeignKey("state_provinces", "country_id", "countries"),
)


def orphan_references(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For each foreign key, count the latest rows where it is null or orphaned (missing from every parent batch).

    Key values are aggregated before the join, so a hot key contributes only one row to it.
    """
    lake = Lake(spark, lake_dir)
    child_tables = dict.fromkeys(key.table_name for key in FOREIGN_KEYS)
    key_counts = (
        union_all([_get_foreign_key_values(lake, name) for name in child_tables])
        .groupBy("key_number", "id")
        .count()
    )
    joined = key_counts.join(
        _get_parent_ids(lake).withColumn("is_known", F.lit(True)),
        ["key_number", "id"],
        "left",
    )
    is_orphan = F.isnotnull("id") & F.isnull("is_known")
    table_name, column_name, _ = (
        F.lit(list(labels))[F.col("key_number")] for labels in zip(*FOREIGN_KEYS)
    )
    return (
        union_all([joined, spark.range(0, len(FOREIGN_KEYS), 1, 1).toDF("key_number")])
        .groupBy("key_number")
        .agg(
            table_name.alias("table_name"),
            column_name.alias("column_name"),
            total("count").alias("row_count"),
            total(F.when(F.isnull("id"), F.col("count"))).alias("null_rows"),
            total(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
        .drop("key_number")
    )


def not_null_violations(
    spark: SparkSession, lake_dir: str, run: Run = SINGLE_RUN
) -> DataFrame:
    """Count the nulls in each required star schema column, over the rows built by ``run``."""
    built_tables = zip(
        REFRESHED_TABLES, build_tables(Lake(spark, lake_dir), REFRESHED_TABLES, run)
    )
    return union_all(
        [
            count_nulls(df, table.required).select(
                F.lit(table.name).alias("table_name"), "*"
            )
            for table, df in built_tables
        ]
    )


def line_amount_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find lines whose stored tax or total is off by at least a cent, given their quantity, price and tax rate."""
    expected_tax = percentage_in_cents(line_revenue(), F.col("tax_rate"))
    differences = (
        Lake(spark, lake_dir)
        .raw(INVOICE_LINES)
        .select(
            "invoice_line_id",
            "invoice_id",
            expected_tax.alias("expected_tax"),
            (F.col("tax_amount") - expected_tax).cast(MONEY).alias("tax_difference"),
            (F.col("extended_price") - line_revenue() - F.col("tax_amount"))
            .cast(MONEY)
            .alias("total_difference"),
        )
    )
    # Deduplicate after filtering so that only the mismatched rows are shuffled.
    return differences.filter("tax_difference != 0 OR total_difference != 0").distinct()


def _get_foreign_key_values(lake: Lake, table_name: str) -> DataFrame:
    """Unpivot the foreign key columns of a table's latest rows into ``(key_number, id)`` rows."""
    key_structs = [
        F.struct(
            F.lit(key_number).alias("key_number"), F.col(key.column_name).alias("id")
        )
        for key_number, key in enumerate(FOREIGN_KEYS)
        if key.table_name == table_name
    ]
    return lake.latest(LAKE_TABLES[table_name]).select(F.inline(F.array(*key_structs)))


def _get_parent_ids(lake: Lake) -> DataFrame:
    """Return the valid parent ids for each foreign key as distinct ``(key_number, id)`` rows."""

    def read_ids(parent: str) -> DataFrame:
        if table := LAKE_TABLES.get(parent):
            return lake.raw(table).select(table.id_column)
        return (
            lake.raw(CODE_LISTS).filter(F.col("list_name") == parent).select("code_id")
        )

    parent_id_dfs = [
        read_ids(key.parent).select(F.lit(key_number), "*")
        for key_number, key in enumerate(FOREIGN_KEYS)
    ]
    return union_all([df.toDF("key_number", "id") for df in parent_id_dfs]).distinct()
