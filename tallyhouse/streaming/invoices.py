"""Join the invoice line and header streams, regardless of arrival order.

Headers are persisted on arrival. Lines are buffered only until their header arrives, so the pending table holds
just the backlog, whereas a stream-stream join without a watermark would retain every line indefinitely.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import MONEY, sum_money
from tallyhouse.model.lake_tables import INVOICE_LINES, INVOICES
from tallyhouse.model.star import WarehouseTable
from tallyhouse.operators.joins import lookup, union_all, build_range_filter
from tallyhouse.operators.schema import create_empty_df
from tallyhouse.plans.sales_fact import (
    FACT_FROM_INPUTS,
    HEADER_COLUMNS,
    SalesLookups,
    select_fact_inputs,
    select_invoice_headers,
    join_on_invoice,
    with_header,
)
from tallyhouse.session import materialize
from tallyhouse.sources.lake import Lake, drop_repeats
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.inbox import start_paired_stream_query

GRACE_DAYS = 3

FACT_HEADERS = WarehouseTable(
    "fact_sales_headers",
    "The invoice headers streamed so far",
    {
        **{name: INVOICES.columns[name] for name in HEADER_COLUMNS},
        "header_day": "date",
        "header_month": "date",
    },
    keys=("invoice_id",),
    partition_by=("header_month",),
    append_only=True,
)

FACT_PENDING_LINES = WarehouseTable(
    "fact_sales_waiting",
    "Streamed lines that wait for their header",
    {**INVOICE_LINES.columns, "batch_day": "date"},
)

ALERT_HEADERS = replace(
    FACT_HEADERS,
    name="missing_header_alerts_headers",
    columns={"invoice_id": "bigint", "header_day": "date", "header_month": "date"},
)

ALERT_PENDING_LINES = WarehouseTable(
    "missing_header_alerts_waiting",
    "Streamed lines whose header may still land in time",
    {
        "invoice_line_id": "bigint",
        "invoice_id": "bigint",
        "extended_price": "decimal(18,2)",
        "batch_day": "date",
    },
)

HEADER_ALERTS = WarehouseTable(
    "missing_header_alerts",
    "Invoices whose header had not landed when their lines' grace period ended",
    {
        "invoice_id": "bigint",
        "first_line_day": "date",
        "waiting_lines": "bigint",
        "waiting_amount": MONEY,
    },
    keys=("invoice_id",),
    append_only=True,
)


def start_sales_fact(
    lines: DataFrame,
    invoices: DataFrame,
    lookups: Lake,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each line to the sales fact table exactly once, as soon as its invoice header is available.

    Each micro-batch reloads the deals, and the customers and items it references, from ``lookups``.
    """
    handler = partial(_append_sales, lookups=lookups, warehouse=warehouse)
    return start_paired_stream_query(
        _prepare_lines(lines, FACT_PENDING_LINES),
        _prepare_headers(invoices, FACT_HEADERS),
        handler,
        checkpoint,
        every,
    )


def start_header_alerts(
    lines: DataFrame,
    invoices: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Emit one alert per invoice whose header has not arrived within three days of its first line.

    Time is measured by the latest batch day seen, not the wall clock, so both streams must advance together in
    batch-day order. A deadline expires only once a later day is seen, since more data for that day may still arrive.
    """
    streams = _prepare_lines(lines, ALERT_PENDING_LINES), _prepare_headers(
        invoices, ALERT_HEADERS
    )
    return start_paired_stream_query(
        *streams,
        partial(_detect_missing_headers, warehouse=warehouse),
        checkpoint,
        every
    )


def flush_header_alerts(warehouse: Warehouse) -> None:
    """Emit alerts for all pending lines. Call at the end of the input, when no more headers can arrive."""
    empty_headers = create_empty_df(warehouse.spark, ALERT_HEADERS.columns)
    _raise_alerts(
        warehouse, warehouse.read(ALERT_PENDING_LINES), empty_headers, today=None
    )


def _prepare_lines(lines: DataFrame, table: WarehouseTable) -> DataFrame:
    """Select the table's columns, dropping lines with a null ``invoice_id`` since they can never match a header."""
    return lines.dropna(subset="invoice_id").select(*table.columns)


def _prepare_headers(invoices: DataFrame, table: WarehouseTable) -> DataFrame:
    return (
        select_invoice_headers(invoices)
        .withColumn("header_month", month_start("header_day"))
        .select(*table.columns)
    )


def _append_sales(
    lines: DataFrame, invoices: DataFrame, lookups: Lake, warehouse: Warehouse
) -> None:
    """Append matched lines to the fact table. Pending lines are overwritten last, so a replay still finds them."""
    invoice_headers = _store_headers(warehouse, FACT_HEADERS, invoices, lines)
    pending_lines = warehouse.read(FACT_PENDING_LINES).unionByName(lines)
    lookup_keys = union_all(
        [pending_lines.select("stock_item_id"), invoice_headers.select("customer_id")]
    )
    sales_lookups = SalesLookups.read(lookups, named_by=lookup_keys)
    priced_lines = sales_lookups.price(
        with_header(
            pending_lines,
            sales_lookups.promote(invoice_headers, invoice_headers),
            "left",
        ),
        pending_lines,
    )
    # Materialize columns that the fact table does not use only for lines that remain pending.
    unused_columns = (
        FACT_PENDING_LINES.columns.keys() - select_fact_inputs(priced_lines).columns
    )
    joined_lines = materialize(
        priced_lines.withColumns(
            {
                name: F.when(F.isnull("header_day"), F.col(name))
                for name in unused_columns
            }
        )
    )
    warehouse.append_new(FACT_FROM_INPUTS, select_fact_inputs(joined_lines))
    warehouse.replace(
        FACT_PENDING_LINES,
        joined_lines.filter(F.isnull("header_day")).select(*FACT_PENDING_LINES.columns),
    )


def _detect_missing_headers(
    lines: DataFrame, invoices: DataFrame, warehouse: Warehouse
) -> None:
    today = (
        lines.select("batch_day")
        .union(invoices.select("header_day"))
        .agg(F.max("batch_day"))
        .first()[0]
    )
    if today:
        invoice_headers = _store_headers(warehouse, ALERT_HEADERS, invoices, lines)
        _raise_alerts(
            warehouse,
            warehouse.read(ALERT_PENDING_LINES).unionByName(lines),
            invoice_headers,
            today,
        )


def _raise_alerts(
    warehouse: Warehouse,
    lines: DataFrame,
    invoice_headers: DataFrame,
    today: date | None,
) -> None:
    deadline = F.date_add("first_line_day", GRACE_DAYS)
    first_line_days = lines.groupBy("invoice_id").agg(
        F.min("batch_day").alias("first_line_day")
    )
    unmatched_invoices = lookup(
        first_line_days,
        invoice_headers,
        "invoice_id",
        "left_anti",
        where=F.col("header_day") <= deadline,
    )
    pending_lines = materialize(join_on_invoice(lines, unmatched_invoices))

    has_expired = deadline < today if today else F.lit(True)
    alerts = (
        pending_lines.filter(has_expired & (F.col("batch_day") <= deadline))
        .groupBy("invoice_id", "first_line_day")
        .agg(
            F.count("*").alias("waiting_lines"),
            sum_money("extended_price").alias("waiting_amount"),
        )
    )
    # Lines arriving after an alert start a new grace period; appending only new invoice IDs avoids a duplicate alert.
    warehouse.append_new(HEADER_ALERTS, alerts)
    warehouse.replace(
        ALERT_PENDING_LINES,
        pending_lines.filter(~has_expired).select(*ALERT_PENDING_LINES.columns),
    )


def _store_headers(
    warehouse: Warehouse, table: WarehouseTable, invoices: DataFrame, lines: DataFrame
) -> DataFrame:
    """Append the new headers and return all stored headers in the micro-batch's ``invoice_id`` range."""
    warehouse.append_new(table, materialize(drop_repeats(invoices, INVOICES)))
    invoice_ids = lines.select("invoice_id").union(invoices.select("invoice_id"))
    return warehouse.read(table).filter(build_range_filter(invoice_ids, "invoice_id"))
