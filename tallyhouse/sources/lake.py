"""The data lake: one Parquet table per source table, partitioned by ingestion date."""

from collections.abc import Collection
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    date_partition_columns,
    date_from_partition_columns,
    is_partition_on_or_after,
)
from tallyhouse.model.lake_tables import INGESTION_DATE_COLUMNS, LakeTable
from tallyhouse.model.star import WarehouseTable
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.schema import create_empty_df, project, validate_schema
from tallyhouse.operators.versions import deduplicate_wide_rows, latest_per_key
from tallyhouse.sources.folders import ParquetFolder, Partition, collect_partitions
from tallyhouse.sources.warehouse import Warehouse

ONE_DAY = timedelta(days=1)
MONTH_COLUMNS = INGESTION_DATE_COLUMNS[:2]


@dataclass(frozen=True)
class Lake:
    """A view of the tables at ``<root>/<name>.parquet``, limited to the batches from ``first`` to ``last``.

    Both bounds are inclusive and optional. Every read adds ``batch_day``, the row's ingestion date.

    A compacted month is read from its compacted files. After a write to one of its batches, reads fall back
    to the month's daily files until it is compacted again.
    """

    spark: SparkSession
    root: str
    first: date | None = None
    last: date | None = None
    _listed: dict[str, DataFrame] | None = field(
        default=None, repr=False, compare=False
    )

    def pinned(self) -> Self:
        """Return a view that caches each table's file listing and shares the cache with derived views.

        A job that reads a table several times then sees a consistent set of files and avoids repeated listings.
        """
        return self if self._listed is not None else replace(self, _listed={})

    def between(self, first: date | None, last: date | None) -> Self:
        """Return a view of the same lake with a different batch date range."""
        if first and last and first > last:
            raise ValueError(f"The first batch day {first} is after the last, {last}.")
        return replace(self, first=first, last=last)

    def batch(self, day: date) -> Self:
        """Return a view of only the rows ingested on ``day``."""
        return self.between(day, day)

    def until(self, day: date | None) -> Self:
        """Return a view of the lake as of the end of ``day``."""
        return self.between(None, day)

    def before(self, day: date) -> Self:
        """Return a view of the lake as of the start of ``day``."""
        return self.until(day - ONE_DAY)

    def so_far(self) -> Self:
        """Return this view extended to include all earlier batches."""
        return self.until(self.last)

    def folder(self, table: LakeTable) -> ParquetFolder:
        return ParquetFolder(
            self.spark,
            self._path(table.name),
            INGESTION_DATE_COLUMNS,
            table.stored_columns,
        )

    def archive(self) -> Warehouse:
        """Return the warehouse that stores the compacted tables (see :func:`get_compacted_table`)."""
        return Warehouse(self.spark, f"{self.root}/compacted")

    def compacted_months(self, table: LakeTable) -> set[Partition]:
        return {
            month
            for folder in self.archive().folders(get_compacted_table(table))
            for month in folder.partitions()
        }

    def landed_through(self, table: LakeTable) -> date | None:
        """Return the latest batch date, counting empty batches, or None for a completed copy with no batch folders."""
        return max(
            (date(*map(int, day)) for day in self.folder(table).partitions()),
            default=None,
        )

    def describe(self, name: str) -> LakeTable | None:
        """Infer a table definition from its files, or return None if no batch has been committed."""
        folder = ParquetFolder(self.spark, self._path(name))
        if all(entry.startswith(("_", ".")) for entry in folder.names()):
            return None
        return LakeTable(name, dict(folder.read().drop(*INGESTION_DATE_COLUMNS).dtypes))

    def raw(self, table: LakeTable) -> DataFrame:
        """Read all rows in the batch range, including duplicates and older versions. Fail if the table is missing."""
        df = self._all_batches(table)
        if self.first:
            df = df.filter(is_partition_on_or_after(INGESTION_DATE_COLUMNS, self.first))
        if self.last:
            df = df.filter(
                ~is_partition_on_or_after(INGESTION_DATE_COLUMNS, self.last + ONE_DAY)
            )
        return df

    def versions(self, table: LakeTable, where: Column | None = None) -> DataFrame:
        """Return one row per key and batch. ``where`` is pushed down to the scan."""
        df = self.raw(table) if where is None else self.raw(table).filter(where)
        return drop_repeats(df, table)

    def latest(
        self, table: LakeTable, *columns: str, named_by: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key in the batch range, with the key and ``columns``, or all source columns.

        If ``named_by`` is given, the table is first semi-joined to its keys, so other rows are not shuffled.
        """
        output_columns = [*table.keys, *columns] if columns else list(table.columns)
        df = self.raw(table)
        if named_by is not None:
            df = df.join(
                named_by.select(*table.keys).distinct(), table.keys, "left_semi"
            )
        if table.immutable:
            is_full_read = not columns and named_by is None
            return project(
                (
                    deduplicate_wide_rows(df, table.keys)
                    if is_full_read
                    else drop_repeats(df, table)
                ),
                output_columns,
            )
        df = project(df, dict.fromkeys([*output_columns, "batch_day"]))
        return project(latest_per_key(df, table.keys, "batch_day"), output_columns)

    def last_batch_day(self, *tables: LakeTable) -> date | None:
        """Return the latest date in the batch range on which any of the tables received rows."""
        batch_days = union_all(
            [self.raw(table).select("batch_day") for table in tables]
        )
        return batch_days.agg(F.max("batch_day")).first()[0]

    def write_batch(self, table: LakeTable, df: DataFrame, day: date) -> None:
        """Write ``df`` as the batch for ``day``, overwriting only that day's partition."""
        # observe() also blocks pushdown of the date literals into a union, so the writer sees constants and skips sorting.
        observed_df = validate_schema(df, table.columns, table.name).observe(
            "landed", F.count("*").alias("rows")
        )
        batch_df = observed_df.withColumns(
            date_partition_columns(INGESTION_DATE_COLUMNS, day)
        )
        batch_folder = self._batch_folder(table, day)
        files_before = set(batch_folder.names())
        self.reopen(table, [month_of(day)])
        self.folder(table).overwrite_partitions(batch_df, balance=False)
        # Every write generates new file names, so unchanged names mean the input was empty.
        if set(batch_folder.names()) == files_before:
            self.write_empty_batch(table, day)

    def write_empty_batch(self, table: LakeTable, day: date) -> None:
        """Overwrite a day's batch with an empty one, which a dynamic partition overwrite cannot do."""
        self.reopen(table, [month_of(day)])
        self._batch_folder(table, day).overwrite(
            create_empty_df(self.spark, table.columns)
        )

    def write_batches(self, table: LakeTable, df: DataFrame) -> None:
        """Overwrite the batches for the ingestion dates present in ``df``."""
        self._reopen_for(table, df)
        self.folder(table).overwrite_partitions(project(df, table.stored_columns))

    def append_new(self, table: LakeTable, df: DataFrame) -> None:
        """Append rows with new keys to the batches given by their ingestion date columns."""
        self._reopen_for(table, df)
        self.folder(table).append_new(project(df, table.stored_columns), table.keys)

    def reopen(self, table: LakeTable, months: Collection[Partition]) -> None:
        """Invalidate the compacted data for ``months`` so reads use the daily files. Called before every write."""
        if self.compacted_months(table).intersection(months):
            self.archive().replace(
                get_compacted_table(table),
                create_empty_df(self.spark, table.stored_columns),
                partitions=months,
            )

    def _reopen_for(self, table: LakeTable, df: DataFrame) -> None:
        if self.compacted_months(table):
            self.reopen(table, collect_partitions(df, MONTH_COLUMNS))

    def _stored(self, table: LakeTable) -> DataFrame:
        daily_folder = self.folder(table)
        monthly_folders = self.archive().folders(get_compacted_table(table))
        if months := {
            month for folder in monthly_folders for month in folder.partitions()
        }:
            uncompacted = replace(
                daily_folder,
                only=[
                    day for day in daily_folder.partitions() if day[:2] not in months
                ],
            )
            return union_all(
                [folder.read() for folder in (uncompacted, *monthly_folders)]
            )
        return daily_folder.read()

    def _all_batches(self, table: LakeTable) -> DataFrame:
        listing_cache = {} if self._listed is None else self._listed
        if table.name not in listing_cache:
            # If two threads list a table concurrently, setdefault ensures both use the first result.
            listing_cache.setdefault(table.name, with_batch_day(self._stored(table)))
        return listing_cache[table.name]

    def _batch_folder(self, table: LakeTable, day: date) -> ParquetFolder:
        segments = (
            f"{name}={value}"
            for name, value in zip(
                INGESTION_DATE_COLUMNS, (day.year, day.month, day.day)
            )
        )
        return ParquetFolder(self.spark, "/".join([self._path(table.name), *segments]))

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"


def get_compacted_table(table: LakeTable) -> WarehouseTable:
    """Return the month-partitioned definition of a lake table. ``ingestion_day`` is kept for reading single batches."""
    comment = f"The distinct rows of {table.name}, by month of ingestion"
    return WarehouseTable(
        f"{table.name}_by_month",
        comment,
        table.stored_columns,
        partition_by=MONTH_COLUMNS,
    )


def month_of(day: date) -> Partition:
    return str(day.year), str(day.month)


def with_batch_day(df: DataFrame) -> DataFrame:
    """Add ``batch_day``, the date built from the ingestion year, month and day columns."""
    return df.withColumn(
        "batch_day", date_from_partition_columns(INGESTION_DATE_COLUMNS)
    )


def drop_repeats(df: DataFrame, table: LakeTable) -> DataFrame:
    """Drop duplicate rows caused by retried writes. Duplicates are combined map-side, before the shuffle."""
    return df.dropDuplicates(
        table.keys if table.immutable else [*table.keys, "batch_day"]
    )
