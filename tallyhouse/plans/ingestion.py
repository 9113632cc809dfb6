"""Ingest source tables into the lake, as full loads or incrementally from a high-water mark.

Runs are stateless. Each derives its high-water mark from earlier batches and overwrites only the batch for its own
ingestion date, so any run can be restarted or replayed, even after later runs.
"""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_partition_on_or_after
from tallyhouse.model.lake_tables import INGESTION_DATE_COLUMNS, LAKE_TABLES, LakeTable
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.delimited import read_records
from tallyhouse.sources.extracts import AboveId, AfterDay, Increment, Source
from tallyhouse.sources.lake import Lake

log = logging.getLogger(__name__)

LOADING_TYPES = ("all", "by_id", "by_date")
_RECENT_WINDOW = timedelta(days=7)


@dataclass(frozen=True)
class Feed:
    """Ingestion configuration for one source table.

    ``all`` performs a full load. ``by_id`` loads rows whose ``key_column`` exceeds the maximum in the lake, and
    ``by_date`` loads rows dated after the latest calendar day in the lake; both miss late-arriving rows. With
    ``lookback_days``, ``by_date`` re-reads that many days and keeps rows whose ``id_column`` and ``key_column``
    combination is not yet in the lake, which captures late-arriving inserts and updates.
    """

    table: str
    loading_type: str = "all"
    key_column: str | None = None
    lookback_days: int = 0
    id_column: str | None = None

    def __post_init__(self) -> None:
        if not self.table or "/" in self.table:
            raise ValueError(f"{self.table!r} is not a table name.")
        if self.loading_type not in LOADING_TYPES:
            raise ValueError(
                f"{self.table}: unknown loading type {self.loading_type!r}; use one of {LOADING_TYPES}."
            )
        if self.loading_type != "all" and not self.key_column:
            raise ValueError(
                f"{self.table}: loading {self.loading_type} needs a key column."
            )
        if self.lookback_days < 0:
            raise ValueError(f"{self.table}: the look-back must not be negative.")
        if self.lookback_days and not (
            self.loading_type == "by_date" and self.id_column
        ):
            raise ValueError(
                f"{self.table}: a look-back needs loading by_date and an id column."
            )


SALES_FEEDS = (
    Feed("invoice_lines", "by_id", "invoice_line_id"),
    Feed("invoices", "by_id", "invoice_id"),
    Feed("customers", "by_date", "last_edited_when"),
    Feed("stock_items", "by_date", "last_edited_when"),
    Feed("people", "by_date", "last_edited_when"),
    Feed("suppliers", "by_date", "last_edited_when"),
    Feed("special_deals", "by_date", "last_edited_when"),
    Feed("cities"),
    Feed("state_provinces"),
    Feed("countries"),
    Feed("delivery_methods"),
    Feed("code_lists"),
)


def get_sales_feeds(lookback_days: int = 0) -> Sequence[Feed]:
    """Return ``SALES_FEEDS``, switching all incremental feeds to load by edit time if a lookback is given."""
    if not lookback_days:
        return SALES_FEEDS
    return [
        (
            Feed(
                feed.table,
                "by_date",
                "last_edited_when",
                lookback_days,
                LAKE_TABLES[feed.table].id_column,
            )
            if feed.key_column
            else feed
        )
        for feed in SALES_FEEDS
    ]


def high_water_id(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the maximum value of ``column``, or null if there is none."""
    return df.agg(F.max(column).alias("high_water_id"))


def high_water_date(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the latest date in ``column``, or null if there is none."""
    return df.agg(F.max(F.to_date(column)).alias("high_water_date"))


def get_incremental_rows(
    source: Source, feed: Feed, existing_df: DataFrame, ingestion_date: date
) -> DataFrame:
    """Extract a feed's new source rows, relative to the batches in ``existing_df`` before ``ingestion_date``."""
    history_df = existing_df.filter(
        ~is_partition_on_or_after(INGESTION_DATE_COLUMNS, ingestion_date)
    )
    # The high-water mark is almost always in a recent batch. Filtering for values above the recent mark lets
    # Parquet statistics skip the rest of the history.
    recent_increment = _get_next_increment(
        history_df.filter(
            is_partition_on_or_after(
                INGESTION_DATE_COLUMNS, ingestion_date - _RECENT_WINDOW
            )
        ),
        feed,
    )
    increment = (
        _get_next_increment(
            (
                history_df.filter(recent_increment.condition())
                if recent_increment
                else history_df
            ),
            feed,
        )
        or recent_increment
    )

    source_df = source.extract(feed.table, increment)
    if increment is None or not feed.lookback_days:
        return source_df
    version_keys = [feed.id_column, feed.key_column]
    return lookup(
        source_df,
        history_df.filter(increment.condition()).select(version_keys),
        version_keys,
        "left_anti",
    )


def ingest_table(source: Source, lake: Lake, feed: Feed, ingestion_date: date) -> None:
    """Ingest one table as the batch for ``ingestion_date``.

    Falls back to a full load, regardless of loading type, if the lake has no earlier rows. Raises
    ``SchemaMismatch`` if the source columns differ from those already in the lake.
    """
    ingest_tables(source, lake, [feed], ingestion_date)


def ingest_tables(
    source: Source, lake: Lake, feeds: Sequence[Feed], ingestion_date: date
) -> None:
    """Ingest several tables concurrently. All feeds are validated before anything is written."""
    _require_date(ingestion_date)
    if duplicate_tables := [
        name
        for name, count in Counter(feed.table for feed in feeds).items()
        if count > 1
    ]:
        raise ValueError(
            f"Tables listed more than once: {', '.join(duplicate_tables)}."
        )
    for feed in feeds:
        _require_columns(source, feed)
    run_concurrently(
        lake.spark,
        [partial(_ingest_batch, source, lake, feed, ingestion_date) for feed in feeds],
    )


def get_quarantine_table(table: LakeTable) -> LakeTable:
    """Return the quarantine table for ``table``, which holds malformed records with their error and raw text."""
    return LakeTable(
        f"{table.name}_quarantine",
        {**table.columns, "record": "string", "fault": "string"},
    )


def ingest_csv(
    path: str,
    lake: Lake,
    table: LakeTable,
    ingestion_date: date,
    line_separator: str = "\n",
) -> None:
    """Ingest valid CSV records as the batch for ``ingestion_date`` and quarantine the malformed ones."""
    _require_date(ingestion_date)
    # Parse all columns once up front: with column pruning, Spark would miss bad values in columns not read later.
    records_df = materialize(
        read_records(lake.spark, path, table.columns, line_separator)
    )
    is_valid = F.isnull("fault")
    lake.write_batch(
        get_quarantine_table(table), records_df.filter(~is_valid), ingestion_date
    )
    lake.write_batch(
        table, records_df.filter(is_valid).select(*table.columns), ingestion_date
    )


def _ingest_batch(source: Source, lake: Lake, feed: Feed, ingestion_date: date) -> None:
    table = lake.describe(feed.table)
    if table is None or feed.loading_type == "all":
        batch_df = source.extract(feed.table)
    else:
        batch_df = get_incremental_rows(source, feed, lake.raw(table), ingestion_date)
    lake.write_batch(
        table or LakeTable(feed.table, dict(batch_df.dtypes)), batch_df, ingestion_date
    )
    log.info("Landed batch %s of %s", ingestion_date, feed.table)


def _get_next_increment(history_df: DataFrame, feed: Feed) -> Increment | None:
    if feed.loading_type == "by_id":
        watermark = high_water_id(history_df, feed.key_column).first()[0]
        return None if watermark is None else AboveId(feed.key_column, watermark)
    watermark = high_water_date(history_df, feed.key_column).first()[0]
    return (
        None
        if watermark is None
        else AfterDay(feed.key_column, watermark - timedelta(days=feed.lookback_days))
    )


def _require_date(ingestion_date: date) -> None:
    if not isinstance(ingestion_date, date):
        raise ValueError("An ingestion date is required.")


def _require_columns(source: Source, feed: Feed) -> None:
    source_columns = {name.lower() for name in source.columns(feed.table)}
    if missing := [
        name
        for name in (feed.key_column, feed.id_column)
        if name and name.lower() not in source_columns
    ]:
        raise ValueError(f"{feed.table} has no column {missing[0]}.")
    if source_columns & set(INGESTION_DATE_COLUMNS):
        raise ValueError(f"{feed.table} already has a column of the ingestion stamp.")
