"""Tests for streaming jobs with duplicate and late-arriving data, restarts and replayed micro-batches."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.model.lake_tables import CUSTOMERS, INVOICE_LINES, INVOICES, STOCK_ITEMS
from tallyhouse.model.star import FACT_SALES
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.hourly import (
    HOURLY_REVENUE,
    LATEST_LINES,
    start_hourly_revenue,
)
from tallyhouse.streaming.inbox import read_inbox
from tallyhouse.streaming.invoices import (
    FACT_PENDING_LINES,
    HEADER_ALERTS,
    flush_header_alerts,
    start_header_alerts,
    start_sales_fact,
)
from tallyhouse.streaming.loads import (
    LIVE_CUSTOMERS,
    start_customer_upsert,
    start_lake_ingest,
)
from tallyhouse.streaming.prices import PRICE_CHANGES, start_price_changes
from tests.comparing import collect_sorted_rows
from tests.lakes import landed, write_table


class Inboxes:
    """Per-table input directories and the checkpoint location of the streaming job that reads them."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self.checkpoint = str(root / "checkpoint")

    def deliver(self, table, rows):
        """Write the rows, if any, to a new inbox file and return the table's streaming DataFrame."""
        inbox_dir = self.root / table.name
        inbox_dir.mkdir(exist_ok=True)
        if rows:
            write_table(
                table, rows, inbox_dir / f"{len(list(inbox_dir.iterdir()))}.parquet"
            )
        return read_inbox(self.spark, table, str(inbox_dir), files_per_batch=1)


class SimulatedPostPublishFailure(Warehouse):
    """Warehouse that simulates a failure after a table is published but before the micro-batch commits."""

    def register(self, table):
        if table is not LATEST_LINES:
            raise InterruptedError


@pytest.fixture
def inboxes(spark, tmp_path):
    return Inboxes(spark, tmp_path)


def jan(day):
    return date(2024, 1, day)


def make_line(day, line_id, invoice_id=None, **overrides):
    return landed(
        jan(day),
        invoice_line_id=line_id,
        invoice_id=invoice_id,
        **{"extended_price": "1", **overrides},
    )


def make_invoice(day, invoice_id):
    return landed(jan(day), invoice_id=invoice_id, invoice_date=jan(day))


def test_lake_ingest_deduplicates_within_and_across_batches(inboxes, empty_lake):
    for batch in (
        [make_line(5, 1), make_line(5, 1)],
        [make_line(6, 3), make_line(1, 2)],
        [make_line(5, 1), make_line(5, 4)],
    ):
        lines_stream = inboxes.deliver(INVOICE_LINES, batch)
        start_lake_ingest(
            lines_stream, empty_lake, INVOICE_LINES, inboxes.checkpoint
        ).awaitTermination()
    stored_rows = collect_sorted_rows(
        empty_lake.raw(INVOICE_LINES), "invoice_line_id", "batch_day"
    )
    assert stored_rows == [(1, jan(5)), (2, jan(1)), (3, jan(6)), (4, jan(5))]


def test_running_query_picks_up_new_files(inboxes, empty_lake):
    lines_stream = inboxes.deliver(INVOICE_LINES, [make_line(1, 1)])
    query = start_lake_ingest(
        lines_stream,
        empty_lake,
        INVOICE_LINES,
        inboxes.checkpoint,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        inboxes.deliver(INVOICE_LINES, [make_line(1, 1), make_line(2, 2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(empty_lake.raw(INVOICE_LINES), "invoice_line_id") == [
        (1,),
        (2,),
    ]


def test_customer_upsert_ignores_stale_rows_and_applies_newer_nulls(
    inboxes, make_lake, warehouse
):
    def make_customer(day, customer_id, name):
        return landed(jan(day), customer_id=customer_id, customer_name=name)

    lookup_lake = make_lake()
    first_batch = [make_customer(5, 1, "Current"), make_customer(5, 2, "Named")]
    second_batch = [make_customer(4, 1, "Old"), make_customer(6, 2, None)]
    for batch in (first_batch, second_batch):
        customers_stream = inboxes.deliver(CUSTOMERS, batch)
        start_customer_upsert(
            customers_stream, lookup_lake, warehouse, inboxes.checkpoint
        ).awaitTermination()
    stored_rows = collect_sorted_rows(
        warehouse.read(LIVE_CUSTOMERS), "customer_key", "customer_name", "batch_day"
    )
    assert stored_rows == [(1, "Current", jan(5)), (2, None, jan(6))]


def test_price_changes_continue_across_restarts_and_replays(spark, inboxes, warehouse):
    failing_warehouse = SimulatedPostPublishFailure(spark, warehouse.root)
    for prices_by_day in (
        {3: "2", 1: "1", 2: "1"},
        {3: "2", 4: None, 9: "9999999999999999.99", 7: "1"},
    ):
        versions = [
            landed(jan(day), stock_item_id=2**40, unit_price=price)
            for day, price in prices_by_day.items()
        ]
        items_stream = inboxes.deliver(STOCK_ITEMS, versions * 3)
        with pytest.raises(StreamingQueryException):
            start_price_changes(
                items_stream, failing_warehouse, inboxes.checkpoint
            ).awaitTermination()
        start_price_changes(
            items_stream, warehouse, inboxes.checkpoint
        ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(PRICE_CHANGES)) == [
        (2**40, jan(3), 1, 2, 2, 1),
        (2**40, jan(7), 2, 1, 4, 2),
        (2**40, jan(9), 1, Decimal("9999999999999999.99"), 2, 3),
    ]


def test_hourly_revenue_counts_each_line_once_on_batch_replay(
    spark, inboxes, warehouse
):
    # The session time zone skips this hour when daylight saving time (DST) begins.
    dst_gap_timestamp = datetime(2023, 3, 12, 2, 59, 59, 999999)
    late_line = make_line(2, 2, quantity=5, last_edited_when=dst_gap_timestamp)
    lines_stream = inboxes.deliver(
        INVOICE_LINES, [make_line(1, 1, extended_price=None), late_line, late_line]
    )
    with pytest.raises(StreamingQueryException):
        start_hourly_revenue(
            lines_stream,
            SimulatedPostPublishFailure(spark, warehouse.root),
            inboxes.checkpoint,
        ).awaitTermination()

    lines_stream = inboxes.deliver(
        INVOICE_LINES,
        [late_line, make_line(9, 3, quantity=-1, last_edited_when=dst_gap_timestamp)],
    )
    start_hourly_revenue(lines_stream, warehouse, inboxes.checkpoint).awaitTermination()
    assert collect_sorted_rows(warehouse.read(HOURLY_REVENUE)) == [
        (datetime(2023, 3, 12, 2), 2, 4, 2, 2),
        (datetime(2024, 1, 1, 12), 1, 0, 0, 0),
    ]


def test_hourly_revenue_recovers_from_failure_and_checkpoint_loss(
    spark, inboxes, warehouse
):
    lines_stream = inboxes.deliver(INVOICE_LINES, [make_line(1, 1)])
    with pytest.raises(StreamingQueryException):
        start_hourly_revenue(
            lines_stream,
            SimulatedPostPublishFailure(spark, warehouse.root),
            inboxes.checkpoint,
        ).awaitTermination()

    inboxes.deliver(INVOICE_LINES, [make_line(1, 2)])
    single_batch_stream = read_inbox(
        spark, INVOICE_LINES, str(inboxes.root / INVOICE_LINES.name)
    )
    start_hourly_revenue(
        single_batch_stream, warehouse, f"{inboxes.checkpoint}-new"
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(HOURLY_REVENUE), "line_count") == [(2,)]


def test_sales_fact_joins_lines_and_invoices_in_any_arrival_order(
    spark, inboxes, make_lake, warehouse
):
    lookup_lake = make_lake()

    def run_sales_fact(lines, invoices, target_warehouse=warehouse):
        streams = inboxes.deliver(INVOICE_LINES, lines), inboxes.deliver(
            INVOICES, invoices
        )
        start_sales_fact(
            *streams, lookup_lake, target_warehouse, inboxes.checkpoint
        ).awaitTermination()

    run_sales_fact(
        [
            make_line(1, 10, 1),
            make_line(1, 20, 2),
            make_line(1, 90, 9),
            make_line(1, 99),
        ],
        [make_invoice(1, 1), make_invoice(1, 3)],
    )
    with pytest.raises(StreamingQueryException):
        run_sales_fact(
            [],
            [make_invoice(20, 2), make_invoice(1, 1)],
            SimulatedPostPublishFailure(spark, warehouse.root),
        )
    run_sales_fact([make_line(1, 10, 1), make_line(1, 20, 2), make_line(25, 30, 3)], [])

    stored_rows = collect_sorted_rows(
        warehouse.read(FACT_SALES), "invoice_line_id", "date_key", "load_date"
    )
    assert stored_rows == [
        (10, 20240101, jan(1)),
        (20, 20240120, jan(20)),
        (30, 20240101, jan(25)),
    ]
    assert collect_sorted_rows(
        warehouse.read(FACT_PENDING_LINES), "invoice_line_id"
    ) == [(90,)]


def test_header_alert_is_emitted_once_and_only_after_grace_period(inboxes, warehouse):
    def run_and_collect_alerts(lines, invoices):
        streams = inboxes.deliver(INVOICE_LINES, lines), inboxes.deliver(
            INVOICES, invoices
        )
        start_header_alerts(*streams, warehouse, inboxes.checkpoint).awaitTermination()
        return collect_sorted_rows(warehouse.read(HEADER_ALERTS))

    on_time_id = 1
    late_id = 2
    missing_id = 3
    early_id = 4
    pending_id = 5
    first_lines = [
        make_line(1, 10, on_time_id),
        make_line(1, 20, late_id),
        make_line(1, 30, missing_id),
        make_line(1, 30, missing_id),
        make_line(1, 99),
    ]
    assert (
        run_and_collect_alerts(
            [*first_lines, make_line(4, 21, late_id)],
            [make_invoice(1, early_id), make_invoice(4, 77)],
        )
        == []
    )

    expected_alerts = [(late_id, jan(1), 3, 3), (missing_id, jan(1), 1, 1)]
    later_lines = [make_line(4, 22, late_id), make_line(5, 23, late_id)]
    assert (
        run_and_collect_alerts(
            later_lines, [make_invoice(4, on_time_id), make_invoice(5, late_id)]
        )
        == expected_alerts
    )
    assert (
        run_and_collect_alerts(
            [
                make_line(9, 31, missing_id),
                make_line(9, 40, early_id),
                make_line(9, 50, pending_id),
            ],
            [],
        )
        == expected_alerts
    )

    flush_header_alerts(warehouse)
    assert collect_sorted_rows(warehouse.read(HEADER_ALERTS)) == [
        *expected_alerts,
        (pending_id, jan(9), 1, 1),
    ]
