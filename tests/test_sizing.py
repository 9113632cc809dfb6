"""Check that jobs on large inputs use more partitions and shuffle less data without changing their results."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_partition_columns
from tallyhouse.learning import anomalies, demand, recommendations
from tallyhouse.model.lake_tables import INVOICE_LINES, INVOICES
from tallyhouse.model.star import EXECUTION_DATE_COLUMNS, FACT_SALES, WarehouseTable
from tallyhouse.operators import cooccurrence, joins, sizing
from tallyhouse.plans import history, refresh, sales_fact, star_loads, steps
from tallyhouse.quality import billing, loads
from tallyhouse.reports import products, staff
from tallyhouse.sources.folders import ParquetFolder
from tallyhouse.sources.lake import Lake
from tallyhouse.streaming.inbox import read_inbox
from tallyhouse.streaming.invoices import start_sales_fact
from tallyhouse.streaming.loads import start_lake_ingest
from tests.comparing import assert_matches_sql, assert_same_table, collect_sorted_rows
from tests.lakes import landed, write_lake
from tests.plans import get_physical_plan


@pytest.fixture(scope="module")
def lake_dir(tmp_path_factory):
    """Write a lake of 3000 invoice lines spanning a year boundary, with some duplicated and some missing a header."""
    days = ["2023-03-01", "2024-03-01"]

    def make_line(n):
        amounts = {
            "quantity": 1 + n % 7,
            "unit_price": f"{n % 9}.50",
            "line_profit": "1.25",
            "extended_price": "9.00",
        }
        return landed(
            days[n % 2],
            invoice_line_id=n,
            invoice_id=n // 3,
            stock_item_id=n * n % 47,
            **amounts,
        )

    def make_invoice(n):
        return landed(
            days[n % 2], invoice_id=n, customer_id=n % 101, invoice_date=days[n % 2]
        )

    return write_lake(
        tmp_path_factory.mktemp("lake"),
        invoice_lines=[make_line(n) for n in [*range(3000), *range(0, 3000, 50)]],
        invoices=[make_invoice(n) for n in range(990)],
        customers=[
            landed(days[0], customer_id=n, buying_group_id=n % 2) for n in range(99)
        ],
        stock_items=[
            landed(day, stock_item_id=n, unit_price=f"{n}.{day[2:4]}")
            for n in range(40)
            for day in days
        ],
        special_deals=[
            landed(
                days[0],
                special_deal_id=1,
                buying_group_id=0,
                start_date=days[0],
                end_date=days[1],
            )
        ],
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    """Treat a few thousand rows as a large input and prevent automatic size-based broadcast joins."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 400)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def has_extra_shuffle_partitions(plans, *keys):
    """Return whether any shuffle on these keys uses more than the session default of four partitions."""
    pattern = (
        r"hashpartitioning\(" + "".join(rf"{key}#\w+, " for key in keys) + r"(\d+)\)"
    )
    return any(int(count) > 4 for count in re.findall(pattern, "".join(plans)))


def get_shuffled_columns(plans):
    """Return the set of input column names for each shuffle."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def assert_lines_shuffled_once_into_sized_partitions(spark, job, lake_dir, write_plans):
    plans = [get_physical_plan(job(spark, lake_dir)), *write_plans]
    assert has_extra_shuffle_partitions(plans, "invoice_id")
    assert (
        sum(
            bool({"invoice_line_id", "quantity"} & columns)
            for columns in get_shuffled_columns(plans)
        )
        == 1
    )
    assert_matches_sql(spark, job, lake_dir)


@pytest.mark.parametrize("most_broadcast", [0, 10_000])
@pytest.mark.parametrize(("keys", "how"), [(["k"], "inner"), (["k", "j"], "left")])
def test_adaptive_lookup_matches_plain_lookup(
    spark, monkeypatch, most_broadcast, keys, how
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 3000)
    monkeypatch.setattr(sizing, "MOST_BROADCAST_VALUES", most_broadcast)
    df = spark.range(24_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k", "1L AS j"
    )
    lookup_df = (
        spark.range(900)
        .selectExpr("nullif(id div 2, 0) AS k", "1L AS j", "id AS v")
        .select(*keys, "v")
    )
    condition = F.expr("(id + v) % 5 > 0")
    joined_df = joins.adaptive_lookup(
        df, lookup_df, keys, how, spread_by="id", where=condition
    )
    assert has_extra_shuffle_partitions(
        get_physical_plan(joined_df), *keys, "_salt"
    ) == (most_broadcast == 0)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        joins.lookup(df, lookup_df, keys, how, where=condition)
    )


def test_recommendations_scale_partitions_with_purchase_count(
    spark, written, monkeypatch
):
    orders = spark.range(2000).selectExpr(
        "id % 101 AS customer_key", "id % 47 AS product_key", "1 + id % 3 AS days"
    )
    recommendations_df = recommendations.recommend(orders, list_length=3, iterations=1)
    assert has_extra_shuffle_partitions(written, "customer_key", "group")
    assert has_extra_shuffle_partitions(
        get_physical_plan(recommendations_df), "customer_key", "product_key"
    )
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10**6)
    assert collect_sorted_rows(recommendations_df) == collect_sorted_rows(
        recommendations.recommend(orders, list_length=3, iterations=1)
    )


def test_source_deduplication_does_not_shuffle_unique_rows(spark, lake_dir):
    lake = Lake(spark, lake_dir)
    lines = lake.latest(INVOICE_LINES)
    assert {"invoice_line_id", "count"} in get_shuffled_columns(
        get_physical_plan(lines)
    )
    assert collect_sorted_rows(lines) == collect_sorted_rows(
        lake.raw(INVOICE_LINES).distinct(), *INVOICE_LINES.columns
    )


def stream_lake_table(lake, table, inbox_dir):
    lake.raw(table).drop("batch_day").write.parquet(str(inbox_dir / table.name))
    return read_inbox(lake.spark, table, str(inbox_dir / table.name))


def test_streaming_fact_writes_measures_once_without_shuffling_them(
    spark, lake_dir, warehouse, tmp_path, written
):
    lake = Lake(spark, lake_dir)
    streams = [
        stream_lake_table(lake, table, tmp_path) for table in (INVOICE_LINES, INVOICES)
    ]
    start_sales_fact(
        *streams, lake, warehouse, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert sum("gross_profit" in plan for plan in written) == 1
    assert not any(
        "gross_profit" in columns for columns in get_shuffled_columns(written)
    )
    assert collect_sorted_rows(warehouse.read(FACT_SALES)) == collect_sorted_rows(
        sales_fact.build_fact_rows(lake)
    )


def test_restarted_append_joins_full_rows_only_in_partially_written_partitions(
    spark, tmp_path
):
    df = spark.range(2000).selectExpr("id", "nullif(id % 4, 0) AS part")
    target = ParquetFolder(spark, str(tmp_path / "table"), ["part"], dict(df.dtypes))
    existing_df = df.filter("part = 1 OR (part IS NULL OR part = 2) AND id < 700")
    target.append(existing_df)
    new_df = target.unseen(df, ["id"])
    assert not any("part=1" in file for file in new_df.inputFiles())
    assert collect_sorted_rows(new_df) == collect_sorted_rows(df.exceptAll(existing_df))
    for _ in ("restart", "replay"):
        target.append_new(df, ["id"])
        assert collect_sorted_rows(target.read()) == collect_sorted_rows(df)


def test_top_products_aggregation_scales_partitions_with_line_count(spark, lake_dir):
    plan = get_physical_plan(products.top_products(spark, lake_dir))
    assert has_extra_shuffle_partitions(
        plan, "delivery_country", "year", "quarter", "stock_item_id"
    )
    assert_matches_sql(spark, products.top_products, lake_dir)


def test_page_rank_iterations_do_not_shuffle_baskets(spark, written):
    basket_items = spark.range(600).selectExpr(
        "id div 3 AS basket", "id % 50 AS item", "3L AS size"
    )
    scores = cooccurrence.page_rank(basket_items, iterations=2, damping=0.85)
    plan_tree = written[-1].partition("\n\n")[0]
    assert re.search(
        r"Window .*\n(.*Project .*\n)?.*ShuffledHashJoin .*\n(.*Filter .*\n)?.*InMemoryTableScan",
        plan_tree,
    )
    assert collect_sorted_rows(scores) == [
        (item, 24, pytest.approx(1 / 50)) for item in range(50)
    ]


def test_revenue_maturity_scales_partitions_with_line_count(spark, lake_dir, written):
    assert_lines_shuffled_once_into_sized_partitions(
        spark, loads.revenue_maturity, lake_dir, written
    )


def test_price_volume_bridge_scales_partitions_with_line_count(
    spark, lake_dir, written
):
    assert_lines_shuffled_once_into_sized_partitions(
        spark, products.price_volume_bridge, lake_dir, written
    )


def test_star_join_scales_partitions_with_line_count(spark, lake_dir, written):
    assert_lines_shuffled_once_into_sized_partitions(
        spark, steps.joined_lines, lake_dir, written
    )


def test_append_derives_columns_after_shuffle_and_compresses_with_zstd(
    spark, tmp_path, written
):
    target = ParquetFolder(
        spark,
        str(tmp_path),
        ["part"],
        {"id": "bigint", "twice": "bigint", "part": "bigint"},
    )
    target.append(
        spark.range(9).selectExpr("id", "id % 2 AS part"),
        lambda df: df.withColumn("twice", df.id * 2),
    )
    assert get_shuffled_columns(written) == [{"id", "part"}]
    assert {file.suffixes[-2] for file in tmp_path.glob("*/*.parquet")} == {".zstd"}
    assert collect_sorted_rows(target.read()) == [(n, 2 * n, n % 2) for n in range(9)]


def test_weekly_demand_aggregation_scales_partitions_with_line_count(
    spark, lake_dir, written, monkeypatch
):
    forecast = demand.demand_forecast(spark, lake_dir).toArrow()
    assert has_extra_shuffle_partitions(written, "product_key", "week")
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10**6)
    assert_same_table(forecast, demand.demand_forecast(spark, lake_dir).toArrow())


def test_abc_classes_scale_partitions_with_line_count(spark, lake_dir, written):
    assert_lines_shuffled_once_into_sized_partitions(
        spark, products.product_abc_classes, lake_dir, written
    )


def test_tag_revenue_scales_partitions_with_line_count(spark, lake_dir, written):
    assert_lines_shuffled_once_into_sized_partitions(
        spark, products.product_tag_revenue, lake_dir, written
    )


def test_point_in_time_join_scales_partitions_with_line_count(spark, lake_dir, written):
    assert_lines_shuffled_once_into_sized_partitions(
        spark, history.fact_point_in_time, lake_dir, written
    )


def test_deal_compliance_scales_partitions_with_line_count(spark, lake_dir, written):
    assert_lines_shuffled_once_into_sized_partitions(
        spark, billing.deal_price_compliance, lake_dir, written
    )


def test_streaming_ingest_detects_duplicates_using_only_ids(
    spark, lake_dir, empty_lake, tmp_path, written
):
    lake = Lake(spark, lake_dir)
    lines = stream_lake_table(lake, INVOICE_LINES, tmp_path)
    start_lake_ingest(
        lines, empty_lake, INVOICE_LINES, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert {"invoice_line_id", "count"} in get_shuffled_columns(written)
    assert collect_sorted_rows(empty_lake.raw(INVOICE_LINES)) == collect_sorted_rows(
        lake.raw(INVOICE_LINES).distinct()
    )


def test_batch_ingest_does_not_buffer_all_rows(spark, lake_dir, written):
    assert_matches_sql(spark, steps.lines_as_one_batch, lake_dir)
    assert {"invoice_line_id", "count"} in get_shuffled_columns(written)
    assert "".join(written).count(" AS ingestion_day#") == 1


def test_purchase_history_aggregation_scales_partitions_with_line_count(
    spark, written, monkeypatch
):
    key_exprs = (
        "id div 3 AS invoice_id",
        "nullif(id div 30, 0) AS customer_id",
        "id % 7 AS stock_item_id",
    )
    lines = spark.range(3000).selectExpr(
        *key_exprs, "1 + id % 5 AS quantity", "id % 4 AS unit_price", "3 AS list_price"
    )
    signals = anomalies.with_line_signals(lines).toArrow()
    assert has_extra_shuffle_partitions(written, "customer_id", "stock_item_id")
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10**6)
    assert_same_table(signals, anomalies.with_line_signals(lines).toArrow())


def test_discount_leakage_scales_partitions_with_line_count(spark, lake_dir, written):
    assert_lines_shuffled_once_into_sized_partitions(
        spark, staff.discount_leakage, lake_dir, written
    )


def test_fact_load_does_not_shuffle_measures(spark, lake_dir, written):
    assert_matches_sql(spark, star_loads.fact_sales, lake_dir)
    assert not any(
        "gross_profit" in columns for columns in get_shuffled_columns(written)
    )


def assert_invoices_shuffled_only_for_join(spark, job, lake_dir, write_plans):
    """Assert that invoices are shuffled once, for the join, with no hash aggregation of invoices or their lines."""
    plans = [get_physical_plan(job(spark, lake_dir)), *write_plans]
    assert (
        sum(
            "invoice_id" in columns and "invoice_line_id" not in columns
            for columns in get_shuffled_columns(plans)
        )
        == 1
    )
    assert not re.search(
        r"hashpartitioning\(invoice_id#\w+, 4\)|\nKeys \[\d+\]: \[invoice_id#",
        "".join(plans),
    )


@pytest.mark.parametrize("rows_per_task", [5000, 10**6])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_deduplicates_both_sides(spark, monkeypatch, rows_per_task, how):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", rows_per_task)
    df = spark.range(18_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(900).selectExpr("nullif(id, 0) AS k", "-id AS v")
    joined_df = joins.salted_lookup(
        df.union(df), lookup_df.union(lookup_df), "k", how, spread_by="id", once=True
    )
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        joins.lookup(df, lookup_df, "k", how)
    )


def test_revenue_maturity_shuffles_invoices_only_for_join(spark, lake_dir, written):
    assert_invoices_shuffled_only_for_join(
        spark, loads.revenue_maturity, lake_dir, written
    )


def test_price_volume_bridge_shuffles_invoices_only_for_join(spark, lake_dir, written):
    assert_invoices_shuffled_only_for_join(
        spark, products.price_volume_bridge, lake_dir, written
    )


def test_abc_classes_shuffle_invoices_only_for_join(spark, lake_dir, written):
    assert_invoices_shuffled_only_for_join(
        spark, products.product_abc_classes, lake_dir, written
    )


def test_tag_revenue_bridge_join_scales_partitions_with_tag_count(spark, make_lake):
    day, item_ids = "2024-03-01", range(1000)
    lake = make_lake(
        invoice_lines=[
            landed(
                day,
                invoice_line_id=n,
                invoice_id=n,
                stock_item_id=n,
                quantity=1,
                unit_price="3.00",
            )
            for n in range(2000)
        ],
        invoices=[
            landed(day, invoice_id=n % 2000, invoice_date=day) for n in range(2100)
        ],
        stock_items=[
            landed(day, stock_item_id=n, custom_fields='{"Tags": ["a", "b"]}')
            for n in item_ids
        ],
    )
    revenue = products.product_tag_revenue(spark, lake.root)
    assert has_extra_shuffle_partitions(get_physical_plan(revenue), "product_key")
    assert set(collect_sorted_rows(revenue)) == {
        ("a", 1000, 3000, 1500),
        ("b", 1000, 3000, 1500),
        (None, 1000, 3000, 3000),
    }


def test_discount_leakage_shuffles_invoices_only_for_join(
    spark, lake_dir, written, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    assert_invoices_shuffled_only_for_join(
        spark, staff.discount_leakage, lake_dir, written
    )


def test_fact_joins_large_price_table_before_invoice_headers(
    spark, lake_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "MOST_BROADCAST_VALUES", 0)
    plan = get_physical_plan(sales_fact.build_fact_rows(Lake(spark, lake_dir)))
    assert not any(
        {"invoice_line_id", "customer_id"} <= columns
        for columns in get_shuffled_columns(plan)
    )
    assert_matches_sql(spark, star_loads.fact_sales, lake_dir)


@pytest.mark.parametrize(("most_broadcast", "wide_shuffles"), [(10_000, 2), (0, 4)])
def test_upsert_shuffles_existing_rows_only_when_keys_exceed_broadcast_limit(
    spark, warehouse, written, monkeypatch, most_broadcast, wide_shuffles
):
    def make_batch(start_id, day):
        df = spark.range(start_id, start_id + 100).selectExpr(
            "abs(id) AS key", f"id * {day} AS value"
        )
        return df.withColumns(
            date_partition_columns(EXECUTION_DATE_COLUMNS, date(2024, 1, day))
        )

    monkeypatch.setattr(sizing, "MOST_BROADCAST_VALUES", most_broadcast)
    existing_df = make_batch(0, day=1)
    updates_df = make_batch(50, day=2)
    table = WarehouseTable(
        "things",
        "Things",
        dict(existing_df.dtypes),
        keys=("key",),
        partition_by=EXECUTION_DATE_COLUMNS,
    )
    for batch_df in (existing_df, updates_df):
        refresh.upsert_into(warehouse, table, batch_df)
    assert (
        sum(
            bool({"value", "first"} & columns)
            for columns in get_shuffled_columns(written)
        )
        == wide_shuffles
    )
    assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(
        existing_df.filter("key < 50").union(updates_df)
    )
