"""Test the physical plan properties that determine whether a job scales on a cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.model.lake_tables import CUSTOMERS, INVOICE_LINES, INVOICES
from tallyhouse.operators.joins import lookup, salted_lookup
from tallyhouse.plans.history import fact_point_in_time
from tallyhouse.plans.lake_upkeep import copy_table
from tallyhouse.plans.sales_fact import get_completed_lines, build_fact_rows
from tallyhouse.plans.steps import validated_fact_rows
from tallyhouse.quality.integrity import orphan_references
from tallyhouse.quality.profiles import column_profile, custom_fields_profile
from tallyhouse.reports import baskets, customers, deals, products, revenue, staff
from tallyhouse.sources.folders import ParquetFolder
from tallyhouse.sources.lake import Lake
from tests.comparing import collect_sorted_rows
from tests.lakes import landed
from tests.plans import get_physical_plan

# Simulate cluster-scale data: no table is small enough to broadcast, and partitions exceed the skew thresholds.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.mark.parametrize(
    "job",
    [
        validated_fact_rows,
        fact_point_in_time,
        orphan_references,
        column_profile,
        custom_fields_profile,
        revenue.revenue_by_country_year,
        revenue.daily_revenue_trend,
        products.top_products,
        products.product_abc_classes,
        staff.sales_person_ranking,
        deals.overlapping_deals,
        customers.customer_rfm,
        baskets.basket_rules,
    ],
)
def test_no_forced_broadcast_cross_join_python_udf_or_global_window(
    spark, awkward_dir, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(job(spark, awkward_dir)).partition("===== Subqueries")[0]
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_reports_use_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = get_physical_plan(revenue.revenue_by_country_year(spark, awkward_dir))
    assert "Not(EqualTo(quantity,0))" in plan and "IsNotNull(invoice_date)" in plan
    assert not re.search("comments|customer_name|tax_rate", plan)


def test_batch_read_uses_partition_pruning(spark, awkward_dir, empty_lake):
    copy_table(Lake(spark, awkward_dir), empty_lake, CUSTOMERS)
    plan = get_physical_plan(empty_lake.batch(date(2023, 10, 2)).latest(CUSTOMERS))
    assert re.search(r"PartitionFilters: .*ingestion_day", plan)


def test_incremental_load_pushes_down_invoice_id_ranges_to_history_scans(
    spark, small_dir
):
    plan = get_physical_plan(
        get_completed_lines(Lake(spark, small_dir).between(date(2024, 6, 1), None))
    )
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(invoice_id", plan)) == 2
    )


@pytest.mark.parametrize(
    "table", [INVOICE_LINES, INVOICES, CUSTOMERS], ids=lambda table: table.name
)
def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, awkward_dir, table
):
    plan = get_physical_plan(Lake(spark, awkward_dir).latest(table))
    assert "partial_" in plan and "Window" not in plan


def test_top_products_applies_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(products.top_products(spark, awkward_dir)),
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure):
    configure(LARGE_TABLE_SETTINGS)
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS k", "xxhash64(id) AS v"
    )
    lookup_df = (
        spark.range(2000)
        .groupBy((F.col("id") % 1000).alias("k"))
        .agg(F.max("id").alias("latest"))
    )
    aggregated_df = (
        lookup(skewed_df, lookup_df, "k").groupBy("k").agg(F.max("v"), F.max("latest"))
    )
    aggregated_df.collect()
    assert "Join(skew=true)" in get_physical_plan(aggregated_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salting_distributes_hot_and_null_keys_without_aqe(spark, configure, how):
    configure({**LARGE_TABLE_SETTINGS, "spark.sql.adaptive.enabled": "false"})
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN id END AS k"
    skewed_df = spark.range(0, 80_000, 1, 8).selectExpr("id", key_expr)
    lookup_df = spark.range(40_000).selectExpr("nullif(id, 0) AS k", "-id AS v")
    joined_df = salted_lookup(
        skewed_df, lookup_df, "k", how, source=skewed_df, spread_by="id"
    )

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lookup(skewed_df, lookup_df, "k", how)
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)


def test_salting_distributes_hundreds_of_hot_keys(spark, configure):
    configure({**LARGE_TABLE_SETTINGS, "spark.sql.adaptive.enabled": "false"})
    df = spark.range(0, 200 * 20_000, 1, 8).selectExpr("id", "id % 200 AS k")
    joined_df = salted_lookup(
        df, spark.range(200).toDF("k"), "k", "inner", spread_by="id"
    )
    row_counts = [
        count
        for *_, count in joined_df.groupBy("k", F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(row_counts) == 200 * 20_000
        and max(row_counts) < 15_000
        and len(row_counts) > 200 * 6
    )


def test_lines_and_invoices_are_each_shuffled_once_for_their_join(
    spark, awkward_dir, configure
):
    configure(LARGE_TABLE_SETTINGS)
    lake = Lake(spark, awkward_dir)
    assert [
        get_physical_plan(df).count(") Exchange\n")
        for df in (get_completed_lines(lake), build_fact_rows(lake))
    ] == [2, 11]


def test_fact_joins_handle_skewed_invoice_customer_and_item_keys(make_lake, configure):
    def make_skewed_key(index, offset):
        return 0 if (index + offset) % 3 == 0 else index * 7919

    day, row_ids = "2024-01-01", range(30_000)
    lake = make_lake(
        invoice_lines=[
            landed(
                day,
                invoice_line_id=n,
                invoice_id=make_skewed_key(n, 0),
                stock_item_id=make_skewed_key(n, 1),
            )
            for n in row_ids
        ],
        invoices=[
            landed(
                day,
                invoice_id=n * 7919,
                customer_id=make_skewed_key(n, 2),
                invoice_date=day,
            )
            for n in row_ids
        ],
        customers=[
            landed(day, customer_id=n * 7919, buying_group_id=n) for n in range(500)
        ],
        stock_items=[landed(day, stock_item_id=n * 7919) for n in range(500)],
        special_deals=[
            landed(
                day, special_deal_id=1, buying_group_id=0, start_date=day, end_date=day
            )
        ],
    )
    configure(LARGE_TABLE_SETTINGS)
    fact_df = build_fact_rows(lake)
    assert len(fact_df.collect()) == len(row_ids)
    final_plan = get_physical_plan(fact_df).partition("== Initial Plan ==")[0]
    salted_joins = set(re.findall(r"Left keys.*, (_salt)#", get_physical_plan(fact_df)))
    assert (
        final_plan.count("SortMergeJoin"),
        final_plan.count("Join(skew=true)"),
        len(salted_joins),
    ) == (4, 3, 1)


def test_skewed_partition_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure(
        {
            **LARGE_TABLE_SETTINGS,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS v", "IF(id % 3 = 0, 0, id % 50) AS day"
    )
    ParquetFolder(spark, str(tmp_path), ["day"]).append(skewed_df)
    assert len(list(tmp_path.glob("day=0/*.parquet"))) >= 4
