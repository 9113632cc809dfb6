import inspect
import shutil
from dataclasses import replace
from datetime import date

import pytest

from tallyhouse import cli
from tallyhouse.model.lake_tables import COUNTRIES, STOCK_ITEMS
from tallyhouse.model.star import DIM_CUSTOMER
from tallyhouse.plans.lake_upkeep import copy_table
from tallyhouse.sources.lake import Lake
from tests.comparing import collect_sorted_rows, fetch_sql_rows
from tests.lakes import landed


@pytest.fixture
def run(spark):
    def run_command(command_line):
        args = cli.parse_arguments(command_line.split())
        args.run(spark, args)

    return run_command


def test_refresh_star_defaults_to_todays_batch(run, make_lake, warehouse):
    lake = make_lake(
        customers=[
            landed("2024-03-01", customer_id=1),
            landed(date.today(), customer_id=2),
        ]
    )
    run(f"refresh-star --lake {lake.root} --warehouse {warehouse.root}")
    assert collect_sorted_rows(warehouse.read(DIM_CUSTOMER), "customer_key") == [(2,)]


@pytest.mark.parametrize(
    "command, table",
    [
        ("refresh-star --since 2023-01-01 --ingestion-date 2023-06-30", "dim_product"),
        ("backfill --ingestion-date 2023-06-30", "fact_sales"),
        ("advance --ingestion-date 2023-06-30", "monthly_product_sales"),
        ("export-text --execution-date 1800-01-01", "dim_date"),
    ],
)
def test_command_populates_catalog_table(
    spark, run, awkward_dir, tmp_path, command, table
):
    run(f"{command} --lake {awkward_dir} --warehouse {tmp_path} --database for_{table}")
    assert not spark.table(f"for_{table}.{table}").isEmpty()


def test_publish_report_applies_settings_and_names_table_after_report(
    spark, run, awkward_dir, tmp_path
):
    location_args = f"--lake {awkward_dir} --warehouse {tmp_path} --database reports"
    run(f"publish-report {location_args} --report top_products --set limit=2")
    assert collect_sorted_rows(
        spark.table("reports.top_products").select("revenue_rank").distinct()
    ) == [(1,), (2,)]


def test_ingests_csv_and_expires_versions_after_compaction(
    spark, run, awkward_dir, empty_lake, tmp_path
):
    (tmp_path / "countries.csv").write_text("country_id,country_name\n1,Norland\n")
    run(
        f"ingest-csv --lake {empty_lake.root} --table countries --files {tmp_path}/*.csv --ingestion-date 2024-01-01"
    )
    assert collect_sorted_rows(empty_lake.latest(COUNTRIES)) == [(1, "Norland")]

    copy_table(Lake(spark, awkward_dir), empty_lake, STOCK_ITEMS)
    run(f"compact --lake {empty_lake.root} --table stock_items")
    assert all(
        "stock_items_by_month" in file
        for file in empty_lake.raw(STOCK_ITEMS).inputFiles()
    )
    run(f"expire --lake {empty_lake.root} --table stock_items --cut-off 2030-01-01")
    assert (
        empty_lake.raw(STOCK_ITEMS).count()
        == Lake(spark, awkward_dir).latest(STOCK_ITEMS).count()
    )


@pytest.mark.parametrize(
    "job, output",
    [
        ("invoices", "lake/invoices.parquet"),
        ("customers", "star/dim_customer_live"),
        ("sales", "star/fact_sales"),
        ("hourly", "star/hourly_revenue"),
        ("prices", "star/price_changes"),
        ("alerts", "star/missing_header_alerts"),
    ],
)
def test_streaming_job_processes_input_files(
    spark, run, awkward_dir, tmp_path, job, output
):
    for name in ("invoice_lines", "invoices", "customers", "stock_items"):
        (tmp_path / name).mkdir()
        shutil.copy(f"{awkward_dir}/{name}.parquet", tmp_path / name)
    lake_dir = tmp_path / "lake" if job == "invoices" else awkward_dir
    run(
        f"stream --job {job} --inbox {tmp_path} --checkpoint {tmp_path}/at --lake {lake_dir} --warehouse {tmp_path}/star"
    )
    assert not spark.read.parquet(
        str(tmp_path / output), recursiveFileLookup=True
    ).isEmpty()


def test_build_mart_writes_to_given_warehouse(spark, run, awkward_dir, tmp_path):
    run(
        f"build-mart --lake {awkward_dir} --warehouse {tmp_path} --mart sample_invoices --set one_in=1"
    )
    [(invoice_count,)] = fetch_sql_rows(
        "SELECT count(*) FROM latest_invoices", awkward_dir
    )
    assert spark.read.parquet(f"{tmp_path}/sample_invoices/*").count() == invoice_count


def test_only_marts_accept_warehouse_dir():
    assert all(
        "warehouse_dir" in inspect.signature(job).parameters
        for job in cli.MARTS.values()
    )
    assert not any(
        "warehouse_dir" in inspect.signature(job).parameters
        for job in cli.REPORTS.values()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "--ingestion-date 2024-01-01 --loading-type weekly",
        "--ingestion-date 1.1.2024",
        "--loading-type all",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.parse_arguments(
            f"ingest --lake lake --table-name Orders {arguments}".split()
        )
