from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tallyhouse.model.star import (
    DIM_CUSTOMER,
    DIM_DELIVERY_METHOD,
    DIM_PRODUCT,
    DIM_PROMOTION,
    DIM_SALES_PERSON,
    FACT_SALES,
)
from tallyhouse.operators.schema import SchemaMismatch
from tallyhouse.plans import refresh
from tallyhouse.plans.ingestion import ingest_tables
from tallyhouse.plans.refresh import (
    REFRESHED_TABLES,
    backfill_sales,
    refresh_warehouse,
    run_daily_load,
)
from tallyhouse.plans.sales_fact import LINES_WITHOUT_INVOICE, build_fact_rows, invoiced
from tallyhouse.plans.schedules import YEAR_END_RUNS, Run
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse
from tests.comparing import (
    get_input_files,
    sort_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.lakes import EDGE_CASE_DAYS, landed

DAY_1, DAY_2 = date(2024, 3, 1), date(2024, 3, 2)


def collect_warehouse_tables(warehouse):
    tables = (*REFRESHED_TABLES, LINES_WITHOUT_INVOICE)
    return {table.name: sort_rows(warehouse.read(table).collect()) for table in tables}


def make_daily_run(day):
    return Run(day, day, day)


def test_updated_row_moves_to_new_partition_without_stale_data(make_lake, warehouse):
    lake = make_lake(
        customers=[
            landed(DAY_1, customer_id=1, customer_name="Old", phone_number="1"),
            landed(DAY_2, customer_id=1, customer_name="New"),
            landed(DAY_2, customer_id=2, customer_name="Other"),
        ]
    )
    for day in (DAY_1, DAY_2):
        refresh_warehouse(lake, warehouse, make_daily_run(day), [DIM_CUSTOMER])
    stored = collect_sorted_rows(
        warehouse.read(DIM_CUSTOMER),
        "customer_key",
        "customer_name",
        "phone_number",
        "execution_day",
    )
    assert stored == [(1, "New", None, 2), (2, "Other", None, 2)]
    assert {
        file.parent.name for file in get_input_files(warehouse.read(DIM_CUSTOMER))
    } == {"execution_day=2"}


def test_incremental_load_does_not_rewrite_unaffected_partitions(
    spark, make_lake, tmp_path
):
    days = [date(2024, 3, day) for day in range(1, 5)]
    lake = make_lake(
        customers=[landed(day, customer_id=key) for day, key in zip(days, (1, 2, 2))]
    )
    warehouse = Warehouse(spark, str(tmp_path), "in_place")
    files = []
    for day in days:
        refresh_warehouse(lake, warehouse, make_daily_run(day), [DIM_CUSTOMER])
        files.append(get_input_files(warehouse.read(DIM_CUSTOMER)))
    initial, after_insert, after_update, after_noop = files
    assert initial == after_insert & after_update and after_noop == after_update
    assert collect_sorted_rows(
        spark.table("in_place.dim_customer"), "customer_key", "execution_day"
    ) == [(1, 1), (2, 3)]


@pytest.mark.parametrize(
    "second_run",
    [make_daily_run(DAY_2), Run(DAY_2, first_batch=DAY_2)],
    ids=["closed", "open"],
)
def test_replaying_older_run_does_not_overwrite_newer_data(
    make_lake, warehouse, second_run
):
    lake = make_lake(
        people=[
            landed(DAY_1, person_id=1, full_name="Old"),
            landed(DAY_2, person_id=1, full_name="New"),
        ],
        delivery_methods=[landed(DAY_1, delivery_method_id=1)],
        invoice_lines=[landed(DAY_1, invoice_line_id=n, invoice_id=n) for n in (1, 2)],
        invoices=[landed(DAY_2, invoice_id=1)],
    )
    tables = [DIM_SALES_PERSON, DIM_DELIVERY_METHOD, FACT_SALES]
    for run in (make_daily_run(DAY_1), second_run, make_daily_run(DAY_1)):
        refresh_warehouse(lake, warehouse, run, tables)
    assert collect_sorted_rows(
        warehouse.read(DIM_SALES_PERSON), "full_name", "execution_day"
    ) == [("New", 2)]
    assert collect_sorted_rows(
        warehouse.read(DIM_DELIVERY_METHOD), "execution_day"
    ) == [(2,)]
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "invoice_line_id") == [(1,)]
    assert collect_sorted_rows(
        warehouse.read(LINES_WITHOUT_INVOICE), "invoice_line_id"
    ) == [(2,)]


def test_line_is_pending_until_invoice_arrives_and_is_never_restated(
    make_lake, warehouse
):
    line_fields = {"stock_item_id": 1, "quantity": 1, "unit_price": "1"}
    lake = make_lake(
        invoices=[
            landed(DAY_1, invoice_id=1, invoice_date=DAY_1),
            landed(DAY_2, invoice_id=2, invoice_date=DAY_1),
        ],
        invoice_lines=[
            landed(DAY_1, invoice_line_id=10, invoice_id=1, **line_fields),
            landed(DAY_1, invoice_line_id=20, invoice_id=2, **line_fields),
            landed(DAY_1, invoice_line_id=30, invoice_id=3, **line_fields),
            landed(DAY_2, invoice_line_id=11, invoice_id=1, **line_fields),
        ],
        stock_items=[
            landed(DAY_1, stock_item_id=1, unit_price="5"),
            landed(DAY_2, stock_item_id=1, unit_price="6"),
        ],
    )
    refresh_warehouse(lake, warehouse, make_daily_run(DAY_1), [FACT_SALES])
    assert collect_sorted_rows(
        warehouse.read(LINES_WITHOUT_INVOICE), "invoice_line_id"
    ) == [(20,), (30,)]

    for run in (make_daily_run(DAY_2), Run(DAY_2)):
        refresh_warehouse(lake, warehouse, run, [FACT_SALES])
        stored = collect_sorted_rows(
            warehouse.read(FACT_SALES),
            "invoice_line_id",
            "regular_unit_price",
            "load_date",
        )
        assert stored == [
            (10, Decimal(5), DAY_1),
            (11, Decimal(6), DAY_2),
            (20, Decimal(6), DAY_2),
        ]
        assert collect_sorted_rows(
            warehouse.read(LINES_WITHOUT_INVOICE), "invoice_line_id"
        ) == [(30,)]


def test_same_day_rerun_loads_pending_line_once_invoice_arrives(make_lake, warehouse):
    lines = [landed(DAY_1, invoice_line_id=1, invoice_id=1)]
    for invoices, expected_counts in (
        ([], [0, 1]),
        ([landed(DAY_1, invoice_id=1)], [1, 0]),
    ):
        refresh_warehouse(
            make_lake(invoice_lines=lines, invoices=invoices),
            warehouse,
            make_daily_run(DAY_1),
            [FACT_SALES],
        )
        assert [
            warehouse.read(table).count()
            for table in (FACT_SALES, LINES_WITHOUT_INVOICE)
        ] == expected_counts


def test_overlapping_deals_resolve_by_latest_start_then_highest_id(make_lake):
    periods = {9: (2, 8), 1: (4, 6), 2: (4, 5), 3: (7, 3)}
    lake = make_lake(
        special_deals=[
            landed(
                DAY_1,
                special_deal_id=n,
                buying_group_id=1,
                start_date=date(2024, 1, start),
                end_date=date(2024, 1, end),
            )
            for n, (start, end) in periods.items()
        ],
        customers=[landed(DAY_1, customer_id=1, buying_group_id=1)],
        invoices=[
            landed(DAY_1, invoice_id=n, customer_id=1, invoice_date=date(2024, 1, n))
            for n in range(1, 10)
        ],
        invoice_lines=[
            landed(DAY_1, invoice_line_id=n, invoice_id=n) for n in range(1, 10)
        ],
    )
    promotion_keys = [
        key
        for _, key in collect_sorted_rows(
            build_fact_rows(lake), "date_key", "promotion_key"
        )
    ]
    assert promotion_keys == [None, 9, 9, 2, 2, 1, 9, 9, None]


def test_schema_mismatch_in_any_table_prevents_all_writes(
    spark, awkward_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(
        refresh, "invoiced", lambda lines: invoiced(lines).drop("quantity")
    )
    with pytest.raises(SchemaMismatch, match="fact_sales"):
        refresh_warehouse(Lake(spark, awkward_dir), warehouse, Run(DAY_1))
    assert not Path(warehouse.root).exists()


def test_restarted_refresh_matches_uninterrupted_refresh(
    spark, awkward_dir, warehouse, tmp_path
):
    class FailingWarehouse(Warehouse):
        """Inject failures: two dimensions are written but never published, and only half the fact rows are appended."""

        def replace(self, table, *args, **kwargs):
            def fail(_written):
                raise InterruptedError

            super().replace(
                table,
                *args,
                **kwargs,
                check=fail if table in (DIM_PRODUCT, DIM_PROMOTION) else None
            )

        def append_new(self, table, rows):
            super().append_new(table, rows.filter(F.hash("invoice_line_id") > 0))
            raise InterruptedError

    lake = Lake(spark, awkward_dir)
    baseline = Warehouse(spark, str(tmp_path / "undisturbed"), "undisturbed")
    first_run, second_run = YEAR_END_RUNS
    for run in YEAR_END_RUNS:
        refresh_warehouse(lake, baseline, run)
    assert {table.name for table in spark.catalog.listTables("undisturbed")} == set(
        collect_warehouse_tables(baseline)
    )

    refresh_warehouse(lake, warehouse, first_run)
    products_before = collect_warehouse_tables(warehouse)[DIM_PRODUCT.name]
    with pytest.raises(InterruptedError):
        refresh_warehouse(lake, FailingWarehouse(spark, warehouse.root), second_run)
    assert collect_warehouse_tables(warehouse)[DIM_PRODUCT.name] == products_before
    for _ in ("restart", "replay"):
        refresh_warehouse(lake, warehouse, second_run)
        assert collect_warehouse_tables(warehouse) == collect_warehouse_tables(baseline)


def test_backfill_matches_daily_runs_without_duplicates(spark, awkward_dir, warehouse):
    lake = Lake(spark, awkward_dir)
    daily_results = run_concurrently(
        spark,
        [
            lambda day=day: build_fact_rows(lake.batch(day)).collect()
            for day in EDGE_CASE_DAYS
        ],
    )
    for batch_range in (
        (None, date(2023, 6, 30)),
        (date(2023, 7, 1), None),
        (None, None),
    ):
        backfill_sales(lake, warehouse, *batch_range)
    assert sort_rows(warehouse.read(FACT_SALES).collect()) == sort_rows(
        [row for rows in daily_results for row in rows]
    )
    query = "SELECT invoice_line_id FROM latest_invoice_lines ANTI JOIN invoices USING (invoice_id)"
    pending_lines = fetch_sql_rows(query, awkward_dir)
    assert collect_sorted_rows(
        warehouse.read(LINES_WITHOUT_INVOICE), "invoice_line_id"
    ) == sorted(pending_lines)
