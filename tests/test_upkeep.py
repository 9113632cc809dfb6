"""Tests that table maintenance jobs are idempotent and give the same result when run incrementally."""

from datetime import date
from importlib.resources import files
from pathlib import Path

import pytest

from tallyhouse.crosscheck import get_job_sql
from tallyhouse.model.lake_tables import COUNTRIES, INVOICE_LINES, INVOICES, STOCK_ITEMS
from tallyhouse.operators.profiling import count_nulls
from tallyhouse.plans import lake_upkeep
from tallyhouse.plans.history import customer_history
from tallyhouse.plans.lake_upkeep import (
    compact_table,
    copy_table,
    expire_versions,
    lake_compaction,
)
from tallyhouse.plans.late_arrivals import (
    DATED_REVENUE,
    MONTHLY_SUMMARY,
    append_dated_revenue,
    inferred_customers,
    monthly_summary_upkeep,
    update_monthly_summary,
)
from tallyhouse.plans.schedules import NEW_YEAR, YEAR_END
from tallyhouse.quality import gates
from tallyhouse.quality.gates import CHECKED_SALES, SALES_QUARANTINE, load_checked_sales
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import RowCountMismatch
from tests.comparing import (
    assert_same_table,
    get_input_files,
    collect_sorted_rows,
    run_sql,
    fetch_sql_rows,
)
from tests.lakes import landed


def list_data_files(folder):
    return set(Path(folder.path).rglob("*.parquet"))


@pytest.mark.parametrize(
    "job", [customer_history, inferred_customers, monthly_summary_upkeep]
)
def test_incremental_load_matches_sql_with_arbitrary_cutoffs_and_replays(
    spark, awkward_dir, job
):
    cutoff_dates = (
        date(2022, 1, 1),
        date(2023, 6, 29),
        date(2024, 1, 2),
        date(2023, 7, 1),
        None,
        None,
    )
    assert_same_table(
        job(spark, awkward_dir, cutoff_dates).toArrow(),
        run_sql(get_job_sql(job), awkward_dir),
    )


def test_late_arriving_lines_append_only_to_affected_partitions(
    spark, awkward_dir, warehouse
):
    lake = Lake(spark, awkward_dir)
    folder = warehouse.appended(DATED_REVENUE)
    append_dated_revenue(lake.before(date(2024, 6, 30)), warehouse)
    files_before = list_data_files(folder)
    append_dated_revenue(lake.batch(date(2024, 6, 30)), warehouse)
    files_after = list_data_files(folder)

    affected_date_keys = collect_sorted_rows(
        warehouse.read(DATED_REVENUE).filter("load_date = '2024-06-30'"), "date_key"
    )
    assert files_before < files_after
    assert {file.parent.name for file in files_after - files_before} == {
        f"date_key={key}" for (key,) in affected_date_keys
    }
    append_dated_revenue(lake, warehouse)
    assert list_data_files(folder) == files_after


@pytest.mark.parametrize("lake", ["small_dir", "awkward_dir"])
def test_compaction_report_matches_sql(spark, request, lake):
    lake_dir = request.getfixturevalue(lake)
    reference_sql = (
        files("tallyhouse.plans") / "sql" / "compacted_months.sql"
    ).read_text()
    report_df = lake_compaction(spark, lake_dir)
    assert collect_sorted_rows(report_df) == [
        (*month_row, 1) for month_row in sorted(fetch_sql_rows(reference_sql, lake_dir))
    ]


def test_compaction_preserves_distinct_rows_or_aborts(
    spark, awkward_dir, empty_lake, monkeypatch
):
    copy_table(Lake(spark, awkward_dir), empty_lake, INVOICE_LINES)
    uncompacted_df = empty_lake.raw(INVOICE_LINES)
    with monkeypatch.context() as patch, pytest.raises(RowCountMismatch):
        patch.setattr(
            lake_upkeep,
            "drop_repeats",
            lambda df, _table: df.distinct().filter("invoice_line_id != 0"),
        )
        compact_table(empty_lake, INVOICE_LINES)
    assert get_input_files(empty_lake.raw(INVOICE_LINES)) == get_input_files(
        uncompacted_df
    )

    for _ in range(2):
        compact_table(empty_lake, INVOICE_LINES)
        assert collect_sorted_rows(
            empty_lake.raw(INVOICE_LINES)
        ) == collect_sorted_rows(uncompacted_df.distinct())


def test_write_batch_invalidates_only_its_compacted_month(spark, empty_lake):
    def write_countries(day, *country_ids):
        countries_df = spark.createDataFrame(
            [(n, None) for n in country_ids], "country_id bigint, country_name string"
        )
        empty_lake.write_batch(COUNTRIES, countries_df, day)

    for day in (date(2024, 1, 1), date(2024, 1, 2), date(2024, 2, 3), date(2024, 2, 4)):
        write_countries(day, day.day, day.day)
    compact_table(empty_lake, COUNTRIES)
    january_file, _february_file = sorted(get_input_files(empty_lake.raw(COUNTRIES)))

    write_countries(date(2024, 2, 4), 9)
    assert collect_sorted_rows(empty_lake.raw(COUNTRIES), "country_id") == [
        (1,),
        (2,),
        (3,),
        (3,),
        (9,),
    ]
    assert collect_sorted_rows(compact_table(empty_lake, COUNTRIES)) == [(2024, 2, 3)]
    assert len(get_input_files(empty_lake.raw(COUNTRIES)) - {january_file}) == 1
    assert collect_sorted_rows(
        empty_lake.batch(date(2024, 2, 3)).raw(COUNTRIES), "country_id"
    ) == [(3,)]


def make_two_batch_sales_lake(make_lake, second_invoice=True):
    """Build a lake with a January sale of 1.00 ingested on March 1 and a February sale of 10.00 on March 2."""
    line_defaults = {"stock_item_id": 1, "quantity": 1}
    return make_lake(
        invoice_lines=[
            landed(
                "2024-03-01",
                invoice_line_id=1,
                invoice_id=1,
                unit_price="1",
                **line_defaults,
            ),
            landed(
                "2024-03-02",
                invoice_line_id=2,
                invoice_id=2,
                unit_price="10",
                **line_defaults,
            ),
        ],
        invoices=[
            landed("2024-03-01", invoice_id=1, invoice_date="2024-01-31"),
            *[landed("2024-03-02", invoice_id=2, invoice_date="2024-02-29")]
            * second_invoice,
        ],
    )


def test_monthly_summary_defers_partial_batch_then_updates_only_affected_month(
    make_lake, empty_lake, warehouse
):
    source_lake = make_two_batch_sales_lake(make_lake)
    revenue_per_run = []
    files_per_run = []
    for day in (date(2024, 3, 1), date(2024, 3, 2)):
        for table in (INVOICE_LINES, INVOICES):
            empty_lake.write_batch(table, source_lake.batch(day).latest(table), day)
            if day.day == 2:
                update_monthly_summary(empty_lake, warehouse)
                revenue_per_run.append(
                    collect_sorted_rows(warehouse.read(MONTHLY_SUMMARY), "net_revenue")
                )
                files_per_run.append(get_input_files(warehouse.read(MONTHLY_SUMMARY)))
    assert revenue_per_run == [[(1,)], [(1,), (10,)]]
    assert files_per_run[0] < files_per_run[1]


def test_monthly_summary_raises_when_processed_batch_gains_rows(make_lake, warehouse):
    update_monthly_summary(
        make_two_batch_sales_lake(make_lake, second_invoice=False), warehouse
    )
    with pytest.raises(RowCountMismatch, match="2024-03-02 gained rows"):
        update_monthly_summary(make_two_batch_sales_lake(make_lake), warehouse)


def test_expire_versions_preserves_later_snapshots_and_is_idempotent(
    spark, awkward_dir, empty_lake
):
    source_lake = Lake(spark, awkward_dir)
    copy_table(source_lake, empty_lake, STOCK_ITEMS)
    expired_count = expire_versions(empty_lake, STOCK_ITEMS, NEW_YEAR)

    assert (
        expired_count
        == source_lake.raw(STOCK_ITEMS).count() - empty_lake.raw(STOCK_ITEMS).count()
        > 0
    )
    for day in (YEAR_END, NEW_YEAR, date(2024, 3, 10), None):
        assert collect_sorted_rows(
            empty_lake.until(day).latest(STOCK_ITEMS)
        ) == collect_sorted_rows(source_lake.until(day).latest(STOCK_ITEMS))
    remaining_files = list_data_files(empty_lake.folder(STOCK_ITEMS))
    assert expire_versions(empty_lake, STOCK_ITEMS, NEW_YEAR) == 0
    assert list_data_files(empty_lake.folder(STOCK_ITEMS)) == remaining_files


def test_every_line_is_loaded_with_required_columns_or_quarantined(
    spark, awkward_dir, warehouse
):
    lake = Lake(spark, awkward_dir)
    assert all(load_checked_sales(lake, warehouse))
    line_ids_per_table = [
        collect_sorted_rows(warehouse.read(table), "invoice_line_id")
        for table in (CHECKED_SALES, SALES_QUARANTINE)
    ]
    assert sorted(line_ids_per_table[0] + line_ids_per_table[1]) == collect_sorted_rows(
        lake.latest(INVOICE_LINES), "invoice_line_id"
    )
    assert (
        count_nulls(warehouse.read(CHECKED_SALES), CHECKED_SALES.required)
        .filter("null_count > 0")
        .isEmpty()
    )


def test_checked_sales_are_not_published_on_row_count_mismatch(
    make_lake, warehouse, monkeypatch
):
    original_with_header = gates.with_header
    monkeypatch.setattr(
        gates,
        "with_header",
        lambda *args: original_with_header(*args).filter("invoice_line_id != 2"),
    )
    with pytest.raises(RowCountMismatch):
        load_checked_sales(make_two_batch_sales_lake(make_lake), warehouse)
    assert not Path(warehouse.root).exists()
