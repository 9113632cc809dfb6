"""Data profiling for lake tables: nulls, cardinality, hot keys and undeclared JSON attributes."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_fields import json_members, json_type
from tallyhouse.model.lake_tables import (
    CUSTOMERS,
    INVOICE_LINES,
    INVOICES,
    STOCK_ITEMS,
    LakeTable,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.profiling import profile_columns
from tallyhouse.sources.lake import Lake

LARGE_TABLES = (INVOICE_LINES, INVOICES, CUSTOMERS, STOCK_ITEMS)

JOIN_KEYS = (
    (INVOICE_LINES, ("stock_item_id",)),
    (INVOICES, ("customer_id", "salesperson_person_id")),
    (CUSTOMERS, ("delivery_city_id",)),
)


def column_profile(
    spark: SparkSession, lake_dir: str, tables: Sequence[LakeTable] = LARGE_TABLES
) -> DataFrame:
    """Profile nulls, exact cardinality, skew and string length for every source column, over all raw rows."""
    lake = Lake(spark, lake_dir)
    return union_all(
        [
            profile_columns(lake.raw(table).select(*table.columns)).select(
                F.lit(table.name).alias("table_name"), "*"
            )
            for table in tables
        ]
    )


def custom_fields_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Profile the top-level keys and value types in the items' JSON attributes, even those the star schema omits.

    Items with no keys are counted under a null key as ``absent``, ``empty`` or ``malformed``.
    """
    items = Lake(spark, lake_dir).latest(STOCK_ITEMS, "custom_fields")
    members = items.withColumn("members", json_members("custom_fields")).select(
        "*", F.posexplode_outer("members").alias("position", "member")
    )
    value_type = (
        F.when(F.isnull("custom_fields"), "absent")
        .when(F.isnull("members"), "malformed")
        .when(F.isnull("member"), "empty")
        .otherwise(json_type(F.col("member.value")))
    )
    deduplicated_members = members.groupBy(
        "stock_item_id", F.col("member.key").alias("json_key")
    ).agg(F.max_by(value_type, F.zeroifnull("position")).alias("value_type"))
    return deduplicated_members.groupBy("json_key", "value_type").agg(
        F.count("*").alias("item_count"), F.min("stock_item_id").alias("first_item_id")
    )


def approx_hot_keys(
    spark: SparkSession, lake_dir: str, share: float = 0.01
) -> DataFrame:
    """Detect hot join keys in a single pass, without shuffling the keys.

    The result includes every value found in at least ``share`` of the non-null rows and none found in less than
    half that share. The frequent-items sketch guarantees this for any row order: its error, as a fraction of the
    rows, is below ``3.5 / max_items_tracked``, which is less than a tenth of ``share``.
    """
    lake = Lake(spark, lake_dir)
    max_hot_keys = math.ceil(2 / share)
    max_items_tracked = math.ceil(40 / share)
    sketches = []
    for table, columns in JOIN_KEYS:
        summaries = [
            F.struct(
                F.lit(table.name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.expr(
                    f"approx_top_k({name}, {max_hot_keys + 1}, {max_items_tracked})"
                ).alias("frequent"),
                F.count(name).alias("non_null_rows"),
            )
            for name in columns
        ]
        sketches.append(
            lake.raw(table)
            .agg(F.array(*summaries).alias("columns"))
            .select(F.inline("columns"))
        )
    key_counts = union_all(sketches).select(
        "table_name",
        "column_name",
        F.inline("frequent").alias("key_value", "estimated_rows"),
        "non_null_rows",
    )
    return key_counts.filter(
        F.isnotnull("key_value")
        & (F.col("estimated_rows") >= 0.75 * share * F.col("non_null_rows"))
    )
