"""Data quality checks on the daily loads: completeness, late-arriving data and duplicates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import line_revenue, sum_money, total
from tallyhouse.model.lake_tables import INVOICE_LINES, INVOICES, LAKE_TABLES, LakeTable
from tallyhouse.operators.joins import lookup, salted_lookup, union_all
from tallyhouse.plans.sales_fact import get_completed_lines, select_invoice_headers
from tallyhouse.session import materialize
from tallyhouse.sources.lake import Lake


def lake_batch_ledger(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summarize invoice and line ingestion per day, from the first batch to the last, including days with no batch.

    Reports each day's row count, the number of rows ingested after their last edit date, and the high-water marks.
    """
    delay_days = F.datediff("batch_day", "edit_day")
    batches = (
        _get_ingested_records(Lake(spark, lake_dir))
        .distinct()
        .groupBy("table_name", "batch_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay_days > 0).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
            F.max("row_id").alias("row_id"),
            F.max("edit_day").alias("edit_day"),
        )
    )
    batch_window = Window.partitionBy("table_name").orderBy("batch_day")
    batches_with_watermarks = batches.withColumns(
        {
            "high_water_id": F.max("row_id").over(batch_window),
            "high_water_date": F.max("edit_day").over(batch_window),
            "idle_days": F.zeroifnull(
                F.datediff(F.lead("batch_day").over(batch_window), "batch_day") - 1
            ),
        }
    )
    has_batch = F.col("offset") == 0
    return batches_with_watermarks.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "idle_days"))
    ).select(
        "table_name",
        F.date_add("batch_day", "offset").alias("batch_day"),
        F.when(has_batch, F.col("row_count")).otherwise(0).alias("row_count"),
        F.when(has_batch, F.col("late_rows")).otherwise(0).alias("late_rows"),
        F.when(has_batch, F.col("max_delay_days")).alias("max_delay_days"),
        "high_water_id",
        "high_water_date",
    )


def increment_missed_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find late invoices and lines that a daily incremental load with a strict id or date watermark would miss."""
    flagged_records = _get_ingested_records_with_watermarks(
        Lake(spark, lake_dir)
    ).select(
        "table_name",
        "row_id",
        "batch_day",
        (F.col("row_id") <= F.col("id_mark")).alias("missed_by_id"),
        (F.col("edit_day") <= F.col("date_mark")).alias("missed_by_date"),
    )
    return flagged_records.filter("missed_by_id OR missed_by_date").distinct()


def lookback_coverage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Measure the lookback window needed to load invoices and lines daily using a date watermark.

    For each window length required by a late-arriving row, count the rows first recovered at that length and the
    rows still missed.
    """
    required_lookback = F.datediff("date_mark", "edit_day") + 1
    longer_lookbacks_window = (
        Window.partitionBy("table_name")
        .orderBy("lookback_days")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    return (
        _get_ingested_records_with_watermarks(Lake(spark, lake_dir))
        .filter(required_lookback > 0)
        .groupBy("table_name", required_lookback.alias("lookback_days"))
        .agg(F.count_distinct("row_id").alias("recovered_rows"))
        .withColumn(
            "missed_rows",
            F.zeroifnull(F.sum("recovered_rows").over(longer_lookbacks_window)),
        )
    )


def revenue_maturity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Aggregate each month's dated lines by days from month end to load, to show when the month can be closed.

    Day 0 covers everything loaded by month end. ``loaded_share`` is the cumulative share of the month's lines.
    """
    delay_days = F.greatest(
        F.datediff("load_date", F.last_day("invoice_date")), F.lit(0)
    )
    month_window = Window.partitionBy("month_start")
    line_count_sum = F.sum("line_count")
    return (
        get_completed_lines(Lake(spark, lake_dir))
        .dropna(subset="invoice_date")
        .groupBy(
            month_start("invoice_date").alias("month_start"),
            delay_days.alias("days_after_close"),
        )
        .agg(
            F.count("*").alias("line_count"),
            sum_money(line_revenue()).alias("net_revenue"),
        )
        .withColumn(
            "loaded_share",
            line_count_sum.over(month_window.orderBy("days_after_close"))
            / line_count_sum.over(month_window),
        )
    )


def revenue_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Reconcile each ingestion month's raw invoice lines with dated sales.

    Each line is either ``reported`` or excluded as ``repeat`` (a duplicate), ``no_invoice`` or ``undated``.
    A month's outcomes sum to its raw row count and amount.
    """
    lake = Lake(spark, lake_dir)
    month_columns = ["ingestion_year", "ingestion_month"]
    raw_lines = lake.raw(INVOICE_LINES)
    line_counts = raw_lines.groupBy(
        "invoice_line_id", "invoice_id", "extended_price", *month_columns
    ).count()
    invoices = select_invoice_headers(lake.versions(INVOICES))
    joined = salted_lookup(
        line_counts,
        invoices,
        "invoice_id",
        "left",
        spread_by="invoice_line_id",
        source=raw_lines,
    )
    outcome = (
        F.when(F.isnull("header_day"), "no_invoice")
        .when(F.isnull("invoice_date"), "undated")
        .otherwise("reported")
    )
    first_occurrence = F.struct(
        outcome.alias("outcome"), F.lit(1).cast("bigint").alias("rows")
    )
    duplicates = F.struct(
        F.lit("repeat").alias("outcome"), (F.col("count") - 1).alias("rows")
    )
    return (
        joined.select(
            *month_columns,
            "extended_price",
            F.inline(F.array(first_occurrence, duplicates)),
        )
        .filter(F.col("rows") > 0)
        .groupBy(*month_columns, "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            total(F.when(F.isnull("extended_price"), F.col("rows"))).alias(
                "null_amounts"
            ),
            sum_money(F.col("extended_price") * F.col("rows")).alias("gross_revenue"),
        )
    )


def duplicate_key_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count each lake table's duplicate and superseded rows, which would fan out a join or merge on its id."""
    lake = Lake(spark, lake_dir)

    def summarize_duplicates(table: LakeTable) -> DataFrame:
        # Rows with the same id in the same batch are exact duplicates, so batch_day is enough to count versions.
        version_count = F.lit(1) if table.immutable else F.count_distinct("batch_day")
        key_counts = (
            lake.raw(table)
            .groupBy(*table.keys)
            .agg(F.count("*").alias("copies"), version_count.alias("versions"))
        )
        return key_counts.selectExpr(
            f"'{table.name}' AS table_name",
            "zeroifnull(sum(copies)) AS row_count",
            "count(*) AS id_count",
            "zeroifnull(sum(copies - versions)) AS repeated_rows",
            "zeroifnull(sum(versions - 1)) AS superseded_rows",
            "count_if(copies > 1) AS multi_row_ids",
            "zeroifnull(max(copies)) AS max_rows_per_id",
        )

    return union_all([summarize_duplicates(table) for table in LAKE_TABLES.values()])


def _get_ingested_records(lake: Lake) -> DataFrame:
    """Return the id, last edit date and batch date of every raw invoice and invoice line."""
    return union_all(
        [
            lake.raw(table).select(
                F.lit(table.name).alias("table_name"),
                F.col(table.id_column).alias("row_id"),
                F.col("last_edited_when").cast("date").alias("edit_day"),
                "batch_day",
            )
            for table in (INVOICES, INVOICE_LINES)
        ]
    )


def _get_ingested_records_with_watermarks(lake: Lake) -> DataFrame:
    """Return :func:`_get_ingested_records` with the id and date watermarks from the table's prior batches."""
    records = _get_ingested_records(lake)
    prior_batches_window = (
        Window.partitionBy("table_name")
        .orderBy("batch_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = (
        records.groupBy("table_name", "batch_day")
        .agg(F.max("row_id").alias("id_mark"), F.max("edit_day").alias("date_mark"))
        .withColumns(
            {
                name: F.max(name).over(prior_batches_window)
                for name in ("id_mark", "date_mark")
            }
        )
    )
    return lookup(
        records, materialize(watermarks), ["table_name", "batch_day"], "inner"
    )
