"""Lake maintenance: compact daily batches and expire superseded versions."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_money
from tallyhouse.model.lake_tables import INVOICE_LINES, STOCK_ITEMS, LakeTable
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.schedules import NEW_YEAR
from tallyhouse.session import (
    materialize,
    run_concurrently,
    make_scratch_path,
    scratch_scope,
)
from tallyhouse.sources.folders import is_in_partitions, collect_partitions
from tallyhouse.sources.lake import (
    MONTH_COLUMNS,
    Lake,
    get_compacted_table,
    drop_repeats,
    month_of,
    with_batch_day,
)
from tallyhouse.sources.warehouse import RowCountMismatch

log = logging.getLogger(__name__)


def copy_table(source: Lake, target: Lake, table: LakeTable) -> None:
    """Copy the batches visible in ``source`` to another lake unchanged, including duplicates."""
    target.write_batches(table, source.raw(table))


def compact_table(lake: Lake, table: LakeTable) -> DataFrame:
    """Compact daily batches into deduplicated monthly partitions, skipping months that are already compacted.

    The new files are published only if each month's row count matches the deduplicated count of its batches. Daily
    files are retained so that batches can still be replayed. Returns ``rows_before`` for each rewritten month.
    """
    target = get_compacted_table(table)
    compacted_months = lake.compacted_months(table)
    batches_df = (
        lake.until(None)
        .raw(table)
        .filter(~is_in_partitions(MONTH_COLUMNS, compacted_months))
    )
    key_counts_df = batches_df.groupBy(
        *MONTH_COLUMNS, "ingestion_day", *table.keys
    ).count()
    expected_df = materialize(
        key_counts_df.groupBy(*MONTH_COLUMNS).agg(
            F.sum("count").alias("rows_before"), F.count("*").alias("count")
        )
    )

    def validate_row_counts(written_df: DataFrame) -> None:
        expected_counts = set(expected_df.drop("rows_before").collect())
        if mismatches := expected_counts ^ set(
            written_df.groupBy(*MONTH_COLUMNS).count().collect()
        ):
            raise RowCountMismatch(
                f"{target.name} was not published; these months differ: {sorted(mismatches)}"
            )

    if months := collect_partitions(expected_df, MONTH_COLUMNS):
        lake.archive().replace(
            target,
            drop_repeats(batches_df, table).drop("batch_day"),
            check=validate_row_counts,
            partitions=months,
        )
    return expected_df.drop("count")


def expire_versions(lake: Lake, table: LakeTable, cut_off: date) -> int:
    """Deduplicate batches and, among rows ingested before ``cut_off``, retain only the latest version of each key.

    Snapshots from the day before the cutoff onward are unchanged, even partway through a run, because each batch is
    overwritten independently. Batches with nothing to remove are not rewritten. Returns the number of rows dropped.
    """
    existing_df = with_batch_day(lake.folder(table).read())
    batch_day = F.col("batch_day")
    # For each key, all days before the cutoff form one group and every other day forms its own.
    retention_groups = existing_df.groupBy(
        *table.keys, F.when(batch_day >= cut_off, batch_day).alias("era")
    )
    with scratch_scope(lake.spark):
        retained_keys_df = materialize(
            retention_groups.agg(F.max(batch_day).alias("batch_day")).drop("era")
        )
        counts_before, counts_after = (
            dict(df.groupBy(batch_day).count().collect())
            for df in (existing_df, retained_keys_df)
        )
        affected_df = existing_df.filter(
            batch_day.isin(
                [
                    day
                    for day, count in counts_after.items()
                    if count < counts_before[day]
                ]
            )
        )
        retained_df = lookup(
            drop_repeats(affected_df, table),
            retained_keys_df,
            retained_keys_df.columns,
            "left_semi",
        )
        lake.write_batches(table, materialize(retained_df))
    expired_days = counts_before.keys() - counts_after.keys()
    lake.reopen(table, set(map(month_of, expired_days)))
    run_concurrently(
        lake.spark,
        [partial(lake.write_empty_batch, table, day) for day in expired_days],
    )

    dropped_count = sum(counts_before.values()) - sum(counts_after.values())
    log.info(
        "Dropped %d rows of %s; %d batches are now empty",
        dropped_count,
        table.name,
        len(expired_days),
    )
    return dropped_count


def lake_compaction(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compact a working copy of the invoice lines and return monthly row, file and amount totals for reconciliation."""
    lake = _create_working_copy(Lake(spark, lake_dir), INVOICE_LINES)
    before_df = compact_table(lake, INVOICE_LINES)
    after_df = (
        lake.archive()
        .read(get_compacted_table(INVOICE_LINES))
        .withColumn("file", F.input_file_name())
        .groupBy(*MONTH_COLUMNS, "ingestion_day", "file")
        .agg(F.count("*").alias("rows"), F.sum("extended_price").alias("amount"))
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.sum("rows").alias("rows_after"),
            F.count_distinct("ingestion_day").alias("batch_days"),
            sum_money("amount").alias("extended_total"),
            F.count_distinct("file").alias("files_after"),
        )
    )
    return before_df.join(after_df, list(MONTH_COLUMNS))


def lake_retention(
    spark: SparkSession, lake_dir: str, cut_off: date = NEW_YEAR
) -> DataFrame:
    """Expire old stock item versions in a working copy and return the remaining rows. The source lake is unchanged."""
    lake = _create_working_copy(Lake(spark, lake_dir), STOCK_ITEMS)
    expire_versions(lake, STOCK_ITEMS, cut_off)
    return lake.raw(STOCK_ITEMS).select(
        "stock_item_id", "batch_day", "stock_item_name", "supplier_id", "unit_price"
    )


def _create_working_copy(source: Lake, table: LakeTable) -> Lake:
    target = Lake(source.spark, make_scratch_path(source.spark, "lake"))
    copy_table(source, target, table)
    return target
