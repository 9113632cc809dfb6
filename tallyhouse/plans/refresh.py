"""Refresh the star schema from the lake.

All writes are idempotent, so an interrupted run can be recovered by rerunning it. Each dimension stores its last
processed batch date as a watermark and skips older runs, so replaying a completed run is a no-op. To catch up on a
missed run, refresh from its first batch through the latest batch.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model.lake_tables import INVOICE_LINES, INVOICES
from tallyhouse.model.star import (
    DIM_DATE,
    DIMENSIONS,
    EXECUTION_DATE_COLUMNS,
    FACT_SALES,
    WarehouseTable,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import require_unique, upsert
from tallyhouse.operators.schema import validate_schema
from tallyhouse.operators.sizing import can_broadcast
from tallyhouse.plans.dimensions import (
    CALENDAR_START,
    SOURCES,
    build_date_dimension,
    build_dimension_rows,
)
from tallyhouse.plans.ingestion import ingest_tables, get_sales_feeds
from tallyhouse.plans.sales_fact import (
    FACT_FROM_INPUTS,
    LINES_WITHOUT_INVOICE,
    build_backfill_lines,
    select_fact_inputs,
    build_fact_rows,
    invoiced,
    build_incremental_lines,
    get_unmatched_lines,
)
from tallyhouse.plans.schedules import Run
from tallyhouse.session import materialize, run_concurrently, scratch_scope
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.folders import is_in_partitions, collect_partitions
from tallyhouse.sources.lake import ONE_DAY, Lake
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REFRESHED_TABLES = (*DIMENSIONS, FACT_SALES)

DAILY_LOADS = WarehouseTable(
    "daily_loads",
    "The daily loads that ran to their end",
    {"ingestion_date": "date", "execution_date": "date"},
    keys=("ingestion_date",),
)


def build_table(lake: Lake, table: WarehouseTable, run: Run) -> DataFrame:
    """Build a run's rows for one warehouse table and validate them against its declared schema."""
    if table is FACT_SALES:
        rows = build_fact_rows(run.view(lake))
    elif table is DIM_DATE:
        rows = build_date_dimension(lake.spark, run.execution_date)
    else:
        rows = build_dimension_rows(run.view(lake), table, run.execution_date)
    return validate_schema(rows, table.columns, table.name)


def build_tables(
    lake: Lake, tables: Sequence[WarehouseTable], run: Run
) -> list[DataFrame]:
    """Run :func:`build_table` for several tables concurrently and return the results in input order."""
    lake = lake.pinned()
    return run_concurrently(
        lake.spark, [partial(build_table, lake, table, run) for table in tables]
    )


def refresh_warehouse(
    lake: Lake,
    warehouse: Warehouse,
    run: Run,
    tables: Sequence[WarehouseTable] = REFRESHED_TABLES,
) -> None:
    """Upsert the dimensions and append to the fact table concurrently.

    Nothing is written unless all tables pass schema validation. The ``lines_without_invoice`` table is updated
    together with the fact table.
    """
    lake = lake.pinned()
    view = run.view(lake)

    def prepare_writer(table: WarehouseTable) -> Callable[[date | None], None]:
        if table is FACT_SALES:
            return _prepare_sales_writer(view, warehouse, build_incremental_lines(view))
        return partial(upsert_into, warehouse, table, build_table(lake, table, run))

    with scratch_scope(lake.spark):
        prepare_tasks = [partial(prepare_writer, table) for table in tables]
        watermarks, *writers = run_concurrently(
            lake.spark,
            [partial(_get_last_batch_days, view, warehouse, tables), *prepare_tasks],
        )
        run_concurrently(lake.spark, map(partial, writers, watermarks))
    log.info(
        "Refreshed %s for %s",
        ", ".join(table.name for table in tables),
        run.execution_date,
    )


def upsert_into(
    warehouse: Warehouse,
    table: WarehouseTable,
    rows: DataFrame,
    through: date | None = None,
) -> None:
    """Upsert rows into a warehouse table, which may be missing or empty. Only affected partitions are rewritten.

    ``through`` is the last batch date the rows cover. The upsert is skipped if the table's watermark is later.
    """
    progress = through and through.isoformat()
    # A run's rows share one execution date, so tables partitioned by it need no shuffle before the write.
    needs_rebalance = table.partition_by != EXECUTION_DATE_COLUMNS
    if watermark := _get_watermark_if_after(warehouse, table, through):
        log.warning(
            "%s is current through %s, so the batches up to %s were skipped",
            table.name,
            watermark,
            through,
        )
    elif not warehouse.folders(table):
        warehouse.replace(
            table, require_unique(rows, table.keys), progress, balance=needs_rebalance
        )
    # Materializing makes the increment's size known, so a small one can be broadcast to avoid shuffling the table.
    elif (incoming_df := materialize(rows)).isEmpty():
        warehouse.register(table)
    else:
        existing_df = warehouse.read(table)
        affected_partitions = None
        keys_df = incoming_df.select(*table.keys)
        should_broadcast = can_broadcast(
            warehouse.spark, incoming_df.count(), len(table.keys)
        )
        if table.partition_by:
            matched_df = existing_df.join(
                F.broadcast(keys_df) if should_broadcast else keys_df,
                list(table.keys),
                "left_semi",
            )
            affected_partitions = collect_partitions(
                matched_df.unionByName(incoming_df), table.partition_by
            )
            existing_df = existing_df.filter(
                is_in_partitions(table.partition_by, affected_partitions)
            )
        merged_df = upsert(
            existing_df, incoming_df, table.keys, broadcast_keys=should_broadcast
        )
        warehouse.replace(
            table,
            merged_df,
            progress,
            partitions=affected_partitions,
            balance=needs_rebalance or not should_broadcast,
        )


def initialise_calendar(
    warehouse: Warehouse, last: date, first: date = CALENDAR_START
) -> None:
    """Overwrite the date dimension with the dates from ``first`` to ``last``."""
    warehouse.replace(DIM_DATE, build_date_dimension(warehouse.spark, last, first))


def backfill_sales(
    lake: Lake,
    warehouse: Warehouse,
    first_batch: date | None = None,
    last_batch: date | None = None,
) -> None:
    """Backfill the sales fact table as if it had been refreshed once per batch date. Existing lines are unchanged."""
    view = lake.between(first_batch, last_batch).pinned()
    with scratch_scope(lake.spark):
        _prepare_sales_writer(view, warehouse, build_backfill_lines(view))(
            *_get_last_batch_days(view, warehouse, [FACT_SALES])
        )


def run_daily_load(
    source: Source,
    lake: Lake,
    warehouse: Warehouse,
    ingestion_date: date,
    execution_date: date,
    lookback_days: int = 0,
) -> None:
    """Run the daily pipeline: ingest all tables, extend the date dimension and refresh the star schema.

    With ``lookback_days``, rows that reach the source up to that many days late are also ingested. The refresh starts
    after the last completed daily load, so it also picks up batches from loads that failed after ingestion. The load
    is skipped if one for a later date has already completed.
    """
    completed_dates = [
        day for (day,) in warehouse.read(DAILY_LOADS).select("ingestion_date").collect()
    ]
    if max(completed_dates, default=ingestion_date) > ingestion_date:
        log.warning(
            "The load of %s was skipped, as that of %s has finished",
            ingestion_date,
            max(completed_dates),
        )
        return
    ingest_tables(source, lake, get_sales_feeds(lookback_days), ingestion_date)
    initialise_calendar(warehouse, execution_date)

    previous_date = max(
        (day for day in completed_dates if day < ingestion_date), default=None
    )
    refresh_warehouse(
        lake,
        warehouse,
        Run(execution_date, previous_date and previous_date + ONE_DAY, ingestion_date),
    )
    load_record_df = (
        lake.spark.range(1)
        .select(F.lit(ingestion_date), F.lit(execution_date))
        .toDF(*DAILY_LOADS.columns)
    )
    warehouse.replace(
        DAILY_LOADS,
        upsert(warehouse.read(DAILY_LOADS), load_record_df, DAILY_LOADS.keys),
    )


def _prepare_sales_writer(
    lake: Lake, warehouse: Warehouse, lines: DataFrame
) -> Callable[[date | None], None]:
    """Validate the fact schema and return a function that writes fact rows and unmatched lines from a single join."""
    validate_schema(invoiced(lines), FACT_SALES.columns, FACT_SALES.name)

    def write_sales(through: date | None) -> None:
        materialized_df = materialize(lines)
        append_facts = partial(
            warehouse.append_new, FACT_FROM_INPUTS, select_fact_inputs(materialized_df)
        )
        run_concurrently(
            lake.spark,
            [append_facts, partial(update_unmatched_lines, materialized_df, through)],
        )

    def update_unmatched_lines(
        materialized_df: DataFrame, through: date | None
    ) -> None:
        unmatched_df = get_unmatched_lines(
            warehouse.read(LINES_WITHOUT_INVOICE), materialized_df
        )
        if watermark := _get_watermark_if_after(
            warehouse, LINES_WITHOUT_INVOICE, through
        ):
            later_invoices_df = (
                lake.between(through, watermark).raw(INVOICES).select("invoice_id")
            )
            unmatched_df = lookup(
                unmatched_df, later_invoices_df, "invoice_id", "left_anti"
            )
            through = watermark
        warehouse.replace(
            LINES_WITHOUT_INVOICE, unmatched_df, through and through.isoformat()
        )
        log.info(
            "%d lines still have no invoice",
            warehouse.read(LINES_WITHOUT_INVOICE).count(),
        )

    return write_sales


def _get_last_batch_days(
    view: Lake, warehouse: Warehouse, tables: Sequence[WarehouseTable]
) -> list[date | None]:
    """Return the view's end date per table or, if open-ended, the later of the last batch and the table's watermark."""
    if view.last or not tables:
        return [view.last] * len(tables)
    sources = [SOURCES[table.name] for table in tables if table in DIMENSIONS]
    last_batch = view.last_batch_day(
        *sources, *([INVOICE_LINES, INVOICES] if len(sources) < len(tables) else [])
    )
    tracked_tables = (
        LINES_WITHOUT_INVOICE if table is FACT_SALES else table for table in tables
    )
    return [
        _get_watermark_if_after(warehouse, table, last_batch or date.min) or last_batch
        for table in tracked_tables
    ]


def _get_watermark_if_after(
    warehouse: Warehouse, table: WarehouseTable, day: date | None
) -> date | None:
    """Return the table's watermark (last processed batch date) if it is after ``day``, otherwise ``None``."""
    watermark = date.fromisoformat(warehouse.progress(table) or date.min.isoformat())
    return watermark if day and watermark > day else None
