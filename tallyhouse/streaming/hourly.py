"""Streaming hourly totals of invoice lines by entry time, updated when late data arrives."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import MONEY
from tallyhouse.model.lake_tables import INVOICE_LINES
from tallyhouse.model.star import WarehouseTable
from tallyhouse.operators.merge import add_to_totals
from tallyhouse.operators.schema import cast_columns
from tallyhouse.sources.lake import drop_repeats
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.inbox import start_foreach_batch_query

HOURLY_REVENUE = WarehouseTable(
    "hourly_revenue",
    "Invoice lines by the clock hour in which they were entered",
    {
        "window_start": "timestamp_ntz",
        "line_count": "bigint",
        "units": "bigint",
        "gross_revenue": MONEY,
        "late_lines": "bigint",
    },
)

COUNTED_LINES = WarehouseTable(
    "hourly_revenue_lines",
    "The lines that hourly_revenue has counted",
    {"invoice_line_id": "bigint", "ingestion_year": "int", "ingestion_month": "int"},
    keys=("invoice_line_id",),
    partition_by=("ingestion_year", "ingestion_month"),
    append_only=True,
)

LATEST_LINES = WarehouseTable(
    "hourly_revenue_latest_lines",
    "What the latest micro-batch adds to hourly_revenue",
    {**COUNTED_LINES.columns, **HOURLY_REVENUE.columns},
)


def start_hourly_revenue(
    lines: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_revenue``. Each line is counted once, even if the checkpoint is lost and input is replayed."""
    amounts = lines.select(
        *COUNTED_LINES.columns,
        F.window("last_edited_when", "1 hour")["start"].alias("window_start"),
        F.lit(1).alias("line_count"),
        F.zeroifnull("quantity").alias("units"),
        F.zeroifnull("extended_price").alias("gross_revenue"),
        (F.col("batch_day") > F.col("last_edited_when").cast("date"))
        .cast("int")
        .alias("late_lines"),
    )
    return start_foreach_batch_query(
        amounts, partial(_update_hourly_revenue, warehouse=warehouse), checkpoint, every
    )


def _update_hourly_revenue(
    amounts: DataFrame, batch_id: int, warehouse: Warehouse
) -> None:
    """Add a micro-batch's previously uncounted lines to the totals of their hourly windows.

    The totals are committed first, along with the query and batch IDs. A replay therefore skips that update and only
    records the lines as counted. A query with a new checkpoint has a different ID, and first finishes recording the
    lines counted by the previous query.
    """
    query_id = amounts.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    offset = {"stream": query_id, "batch": batch_id}
    committed_offset = warehouse.progress(HOURLY_REVENUE)
    if (
        committed_offset
        and committed_offset["stream"] != query_id
        and warehouse.progress(LATEST_LINES) == committed_offset
    ):
        warehouse.append_new(
            COUNTED_LINES, warehouse.read(LATEST_LINES).select(*COUNTED_LINES.columns)
        )

    counted_folder = warehouse.appended(COUNTED_LINES)
    new_lines = counted_folder.unseen(
        drop_repeats(amounts, INVOICE_LINES), COUNTED_LINES.keys
    )
    warehouse.replace(
        LATEST_LINES, cast_columns(new_lines, LATEST_LINES.columns), offset
    )
    staged_lines = warehouse.read(LATEST_LINES)
    if committed_offset != offset:
        totals = add_to_totals(
            warehouse.read(HOURLY_REVENUE),
            staged_lines.select(*HOURLY_REVENUE.columns),
            ["window_start"],
        )
        warehouse.replace(HOURLY_REVENUE, totals, offset)
    counted_folder.append(staged_lines.select(*COUNTED_LINES.columns))
