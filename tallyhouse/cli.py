"""Ingest source tables into a lake, refresh the sales star schema from it, and publish reports.

The source connection is configured by the environment variables JDBC_URL, JDBC_USER, JDBC_PASSWORD and JDBC_DRIVER,
which keeps the password off the command line.
"""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tallyhouse.learning import anomalies, churn, demand, recommendations, segments
from tallyhouse.model.lake_tables import (
    CUSTOMERS,
    INVOICE_LINES,
    INVOICES,
    LAKE_TABLES,
    STOCK_ITEMS,
)
from tallyhouse.model.star import STAR_TABLES
from tallyhouse.plans import (
    exports,
    history,
    ingestion,
    lake_upkeep,
    late_arrivals,
    refresh,
    star_loads,
)
from tallyhouse.plans.schedules import Run
from tallyhouse.quality import (
    accounts,
    billing,
    gates,
    integrity,
    loads,
    profiles,
    sampling,
)
from tallyhouse.reports import (
    baskets,
    customers,
    deals,
    estimates,
    products,
    revenue,
    staff,
)
from tallyhouse.session import build_session, scratch_scope
from tallyhouse.sources.database import Database, OrderDatabase
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.hourly import start_hourly_revenue
from tallyhouse.streaming.inbox import read_inbox
from tallyhouse.streaming.invoices import start_header_alerts, start_sales_fact
from tallyhouse.streaming.loads import start_customer_upsert, start_lake_ingest
from tallyhouse.streaming.prices import start_price_changes

# Jobs whose result is published as one table under the job's name.
REPORTS = {
    job.__name__: job
    for job in (
        accounts.bill_to_hierarchy,
        accounts.duplicate_customer_groups,
        accounts.similar_customer_names,
        anomalies.unusual_invoices,
        baskets.basket_rules,
        baskets.product_copurchase_rank,
        billing.credit_note_matching,
        billing.deal_price_compliance,
        churn.customer_churn,
        customers.cohort_retention,
        customers.customer_rfm,
        customers.reorder_intervals,
        deals.overlapping_deals,
        deals.promotion_lift,
        demand.demand_forecast,
        demand.price_elasticity,
        estimates.approx_invoice_quantiles,
        exports.promotion_join_by_group,
        history.customer_change_log,
        history.customer_upsert_preview,
        history.fact_point_in_time,
        history.full_load_diff,
        history.lake_snapshot_as_of,
        integrity.line_amount_audit,
        integrity.not_null_violations,
        integrity.orphan_references,
        loads.duplicate_key_report,
        loads.increment_missed_rows,
        loads.lake_batch_ledger,
        loads.lookback_coverage,
        loads.revenue_maturity,
        loads.revenue_reconciliation,
        products.price_volume_bridge,
        products.product_abc_classes,
        products.supplier_margin,
        products.top_products,
        profiles.approx_hot_keys,
        profiles.column_profile,
        profiles.custom_fields_profile,
        recommendations.product_recommendations,
        revenue.daily_revenue_trend,
        revenue.geography_rollup,
        revenue.monthly_growth,
        revenue.revenue_by_country_year,
        revenue.sales_cube,
        segments.customer_segments,
        staff.discount_leakage,
        staff.sales_person_ranking,
    )
}

# Jobs that write their own tables to the warehouse.
MARTS = {
    job.__name__: job
    for job in (
        estimates.approx_distinct_buyers,
        exports.invoice_totals,
        exports.wide_sales_export,
        gates.fact_quarantine,
        products.product_tag_revenue,
        sampling.sample_invoices,
    )
}

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--database": {"help": "catalog database in which to register the tables"},
    "--ingestion-date": {
        **_DATE_ARG_KWARGS,
        "required": True,
        "help": "day of the lake batch",
    },
    "[--ingestion-date]": {
        **_DATE_ARG_KWARGS,
        "help": "day of the lake batch (default: today)",
    },
    "--since": {
        **_DATE_ARG_KWARGS,
        "help": "also read the batches from this day up to the ingestion date",
    },
    "--execution-date": {
        **_DATE_ARG_KWARGS,
        "help": "date of the run (default: today)",
    },
    "--cut-off": {
        **_DATE_ARG_KWARGS,
        "required": True,
        "help": "first day whose versions are all kept",
    },
    "--schema-name": {"help": "schema of the source table"},
    "--table-name": {
        "required": True,
        "help": "source table, spelled as in the database",
    },
    "--for-star": {
        "action": "store_true",
        "help": "name table and columns as the lake does, and land them so",
    },
    "--table": {
        "required": True,
        "choices": LAKE_TABLES,
        "metavar": "TABLE",
        "help": "one of %(choices)s",
    },
    "--loading-type": {
        "choices": ingestion.LOADING_TYPES,
        "default": "all",
        "help": "default: all",
    },
    "--key-column": {"help": "column whose high-water mark bounds the increment"},
    "--lookback-days": {
        "type": int,
        "default": 0,
        "help": "days to read again, to catch late rows (default: 0)",
    },
    "--id-column": {
        "help": "column that tells which rows of the look-back have landed already"
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "parallel reads per table (default: 8)",
    },
    "--files": {"required": True, "help": "file, folder or pattern of the delivery"},
    "--crlf": {"action": "store_true", "help": "records end in CR LF"},
    "--job": {
        "required": True,
        "choices": (
            "lines",
            "invoices",
            "customers",
            "sales",
            "hourly",
            "prices",
            "alerts",
        ),
    },
    "--inbox": {
        "required": True,
        "help": "folder with one subfolder of deliveries per lake table",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which this job, and no other, keeps its position",
    },
    "--every": {
        "help": "keep running and poll this often, such as '1 minute' (default: stop when done)"
    },
    "--report": {
        "required": True,
        "choices": REPORTS,
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "--mart": {
        "required": True,
        "choices": MARTS,
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a date or number the job takes",
    },
}

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return decorator


@_register_command(
    "--lake",
    "--ingestion-date",
    "--schema-name",
    "--table-name",
    "--for-star",
    "--loading-type",
    "--key-column",
    "--lookback-days",
    "--id-column",
    "--connections",
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest one database table, in full or incrementally from the lake's high-water mark."""
    feed = ingestion.Feed(
        args.table_name,
        args.loading_type,
        args.key_column,
        args.lookback_days,
        args.id_column,
    )
    database = _create_database(spark, args, args.schema_name)
    source = OrderDatabase(database) if args.for_star else database
    ingestion.ingest_table(source, Lake(spark, args.lake), feed, args.ingestion_date)


@_register_command("--lake", "--ingestion-date", "--lookback-days", "--connections")
def ingest_all(spark: SparkSession, args: Namespace) -> None:
    """Ingest all order database tables required by the star schema."""
    source = OrderDatabase(_create_database(spark, args))
    feeds = ingestion.get_sales_feeds(args.lookback_days)
    ingestion.ingest_tables(source, Lake(spark, args.lake), feeds, args.ingestion_date)


@_register_command("--lake", "--ingestion-date", "--table", "--files", "--crlf")
def ingest_csv(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV files and quarantine invalid records."""
    line_sep = "\r\n" if args.crlf else "\n"
    ingestion.ingest_csv(
        args.files,
        Lake(spark, args.lake),
        LAKE_TABLES[args.table],
        args.ingestion_date,
        line_sep,
    )


@_register_command("--warehouse", "--database", "--execution-date")
def init_calendar(spark: SparkSession, args: Namespace) -> None:
    """Write the date dimension up to the execution date."""
    refresh.initialise_calendar(
        _create_warehouse(spark, args), _get_execution_date(args)
    )


@_register_command(
    "--lake",
    "--warehouse",
    "--database",
    "[--ingestion-date]",
    "--since",
    "--execution-date",
)
def refresh_star(spark: SparkSession, args: Namespace) -> None:
    """Upsert the five dimensions and append to the sales fact table."""
    refresh.refresh_warehouse(
        Lake(spark, args.lake), _create_warehouse(spark, args), _create_run(args)
    )


@_register_command(
    "--lake",
    "--warehouse",
    "--database",
    "--ingestion-date",
    "--execution-date",
    "--lookback-days",
    "--connections",
)
def daily_load(spark: SparkSession, args: Namespace) -> None:
    """Run ingest-all, init-calendar and refresh-star."""
    source = OrderDatabase(_create_database(spark, args))
    lake = Lake(spark, args.lake)
    run_dates = args.ingestion_date, _get_execution_date(args)
    refresh.run_daily_load(
        source, lake, _create_warehouse(spark, args), *run_dates, args.lookback_days
    )


@_register_command("--lake", "--warehouse", "--database", "--ingestion-date", "--since")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the sales fact table as if it had been refreshed daily, by default from the first batch."""
    refresh.backfill_sales(
        Lake(spark, args.lake),
        _create_warehouse(spark, args),
        args.since,
        args.ingestion_date,
    )


@_register_command("--lake", "--warehouse", "--database", "--ingestion-date")
def advance(spark: SparkSession, args: Namespace) -> None:
    """Update the customer history, placeholder customers and monthly summary through the given batch."""
    lake = Lake(spark, args.lake).until(args.ingestion_date)
    warehouse = _create_warehouse(spark, args)
    history.update_customer_history(lake, warehouse)
    late_arrivals.update_invoiced_customers(lake, warehouse)
    late_arrivals.update_monthly_summary(lake, warehouse)


@_register_command("--lake", "--warehouse", "--database", "--execution-date")
def export_text(spark: SparkSession, args: Namespace) -> None:
    """Export the seven star schema tables as comma-delimited text to the warehouse's 'text' directory."""
    run = Run(_get_execution_date(args))
    star_loads.export_text_tables(
        Lake(spark, args.lake),
        run,
        STAR_TABLES,
        f"{args.warehouse}/text",
        args.database,
    )


@_register_command("--lake", "--table")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact and deduplicate the changed months of a lake table. All jobs then read the compacted files."""
    lake_upkeep.compact_table(Lake(spark, args.lake), LAKE_TABLES[args.table])


@_register_command("--lake", "--table", "--cut-off")
def expire(spark: SparkSession, args: Namespace) -> None:
    """Delete a lake table's row versions that were superseded before the cut-off. This cannot be undone."""
    lake_upkeep.expire_versions(
        Lake(spark, args.lake), LAKE_TABLES[args.table], args.cut_off
    )


@_register_command("--lake", "--warehouse", "--database", "--report", "--set")
def publish_report(spark: SparkSession, args: Namespace) -> None:
    """Publish a report, quality check or model result as a table named after the job."""
    job = REPORTS[args.report]
    report = job(spark, args.lake, **_parse_settings(args))
    _create_warehouse(spark, args).publish(
        args.report, job.__doc__.splitlines()[0], report
    )


@_register_command("--lake", "--warehouse", "--mart", "--set")
def build_mart(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a data mart's tables in the warehouse."""
    MARTS[args.mart](
        spark, args.lake, warehouse_dir=args.warehouse, **_parse_settings(args)
    )


@_register_command(
    "--job", "--inbox", "--checkpoint", "--every", "--lake", "--warehouse", "--database"
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files delivered to the inbox."""
    lake = Lake(spark, args.lake)
    warehouse = _create_warehouse(spark, args)
    start_query, source_tables, targets = {
        "lines": (start_lake_ingest, [INVOICE_LINES], [lake, INVOICE_LINES]),
        "invoices": (start_lake_ingest, [INVOICES], [lake, INVOICES]),
        "customers": (start_customer_upsert, [CUSTOMERS], [lake, warehouse]),
        "sales": (start_sales_fact, [INVOICE_LINES, INVOICES], [lake, warehouse]),
        "hourly": (start_hourly_revenue, [INVOICE_LINES], [warehouse]),
        "prices": (start_price_changes, [STOCK_ITEMS], [warehouse]),
        "alerts": (start_header_alerts, [INVOICE_LINES, INVOICES], [warehouse]),
    }[args.job]
    streams = [
        read_inbox(spark, table, f"{args.inbox}/{table.name}")
        for table in source_tables
    ]
    start_query(*streams, *targets, args.checkpoint, args.every).awaitTermination()


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--hive", action="store_true", help="keep the catalog in the Hive metastore"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option.strip("[]"), **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark_conf = {"spark.sql.catalogImplementation": "hive"} if args.hive else {}
    with build_session(
        f"tallyhouse {args.run.__name__}", spark_conf
    ) as spark, scratch_scope(spark):
        args.run(spark, args)


def _create_database(
    spark: SparkSession, args: Namespace, schema: str | None = None
) -> Database:
    url, user, password, driver = (
        os.environ.get(f"JDBC_{suffix}")
        for suffix in ("URL", "USER", "PASSWORD", "DRIVER")
    )
    if not url:
        raise SystemExit("Set JDBC_URL to the source database.")
    return Database(spark, url, user, password, driver, schema, args.connections)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _get_execution_date(args: Namespace) -> date:
    return args.execution_date or date.today()


def _create_run(args: Namespace) -> Run:
    last_batch_date = args.ingestion_date or date.today()
    return Run(
        _get_execution_date(args), args.since or last_batch_date, last_batch_date
    )


def _parse_settings(args: Namespace) -> dict[str, int | float | date]:
    pairs = (setting.partition("=") for setting in args.set)
    return {name: _parse_number_or_date(value) for name, _, value in pairs}


def _parse_number_or_date(text: str) -> int | float | date:
    for convert in (int, float, date.fromisoformat):
        try:
            return convert(text)
        except ValueError:
            continue
    raise SystemExit(f"{text!r} is neither a number nor a date.")
