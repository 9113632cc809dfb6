"""Individual ingestion and refresh steps, each run in isolation over full lake tables.

Use these to inspect intermediate results when debugging a value in the star schema. Steps that write data use
a new scratch directory and return the rows read back from it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_parts, date_key, date_partition_columns
from tallyhouse.functions.money import sales_measures
from tallyhouse.model.lake_tables import (
    CUSTOMERS,
    INGESTION_DATE_COLUMNS,
    INVOICE_LINES,
    INVOICES,
    PEOPLE,
    STOCK_ITEMS,
)
from tallyhouse.model.star import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_SALES_PERSON,
    EXECUTION_DATE_COLUMNS,
    FACT_SALES,
    WarehouseTable,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import classify_changes, upsert
from tallyhouse.operators.schema import cast_columns, conform_to_schema, project
from tallyhouse.operators.series import date_spine
from tallyhouse.plans.dimensions import (
    PERSON_FLAGS,
    with_address,
    with_json_attributes,
    with_product_lookups,
)
from tallyhouse.plans.ingestion import (
    Feed,
    high_water_date,
    high_water_id,
    get_incremental_rows,
)
from tallyhouse.plans.late_arrivals import DATED_REVENUE, append_dated_revenue
from tallyhouse.plans.refresh import build_table, initialise_calendar, upsert_into
from tallyhouse.plans.sales_fact import (
    KEY_SOURCES,
    SalesLookups,
    select_invoice_headers,
    list_prices,
    with_header,
)
from tallyhouse.plans.schedules import (
    NEW_YEAR,
    REPORT_DATE,
    SECOND_FULL_LOAD,
    SINGLE_RUN,
    YEAR_END_RUNS,
)
from tallyhouse.plans.star_loads import export_text_tables
from tallyhouse.session import make_scratch_path
from tallyhouse.sources.extracts import FrameSource
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse


def customer_batches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return all customer rows in the lake, including duplicates and older versions."""
    return Lake(spark, lake_dir).raw(CUSTOMERS)


def customer_batch(
    spark: SparkSession, lake_dir: str, day: date = SECOND_FULL_LOAD
) -> DataFrame:
    """Return the customer rows of one batch, by default a full load. All other partitions are pruned."""
    return Lake(spark, lake_dir).batch(day).raw(CUSTOMERS)


def line_id_mark(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the id high-water mark for the next incremental load of invoice lines."""
    return high_water_id(Lake(spark, lake_dir).raw(INVOICE_LINES), "invoice_line_id")


def invoice_date_mark(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the date high-water mark for the next incremental load of invoices."""
    return high_water_date(Lake(spark, lake_dir).raw(INVOICES), "last_edited_when")


def lines_past_id_mark(
    spark: SparkSession, lake_dir: str, day: date = NEW_YEAR
) -> DataFrame:
    """Return the lines an incremental load by id would extract, given the batches before ``day``."""
    lake = Lake(spark, lake_dir)
    feed = Feed(INVOICE_LINES.name, "by_id", "invoice_line_id")
    return get_incremental_rows(
        FrameSource(lambda _: lake.latest(INVOICE_LINES)),
        feed,
        lake.raw(INVOICE_LINES),
        day,
    )


def invoices_past_date_mark(
    spark: SparkSession, lake_dir: str, day: date = NEW_YEAR
) -> DataFrame:
    """Return the invoices an incremental load by date would extract, given the batches before ``day``."""
    lake = Lake(spark, lake_dir)
    feed = Feed(INVOICES.name, "by_date", "last_edited_when")
    return get_incremental_rows(
        FrameSource(lambda _: lake.latest(INVOICES)), feed, lake.raw(INVOICES), day
    )


def people_with_ingestion_stamp(
    spark: SparkSession, lake_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Return all people with the ingestion date columns for a full load on ``day``."""
    return (
        Lake(spark, lake_dir)
        .latest(PEOPLE)
        .withColumns(date_partition_columns(INGESTION_DATE_COLUMNS, day))
    )


def lines_as_one_batch(
    spark: SparkSession, lake_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Write all deduplicated lines to a new lake as the batch for ``day`` and read them back."""
    target = Lake(spark, make_scratch_path(spark, "lake"))
    target.write_batch(INVOICE_LINES, Lake(spark, lake_dir).latest(INVOICE_LINES), day)
    return target.raw(INVOICE_LINES).drop("batch_day")


def staged_invoices(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return deduplicated invoices with only the columns the sales fact needs."""
    return select_invoice_headers(Lake(spark, lake_dir).versions(INVOICES))


def invoice_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each invoice's ids, renamed to their star schema key columns."""
    keys = {
        name: "bigint"
        for name, source in KEY_SOURCES.items()
        if source in INVOICES.columns
    }
    return project(Lake(spark, lake_dir).latest(INVOICES), keys, KEY_SOURCES)


def customers_with_execution_stamp(
    spark: SparkSession, lake_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Return all customers with the execution date columns for a refresh on ``day``."""
    return (
        Lake(spark, lake_dir)
        .latest(CUSTOMERS, "customer_name")
        .withColumns(date_partition_columns(EXECUTION_DATE_COLUMNS, day))
    )


def people_flags(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cast each person's numeric flags to booleans."""
    return cast_columns(
        Lake(spark, lake_dir).latest(PEOPLE, *PERSON_FLAGS),
        dict.fromkeys(PERSON_FLAGS, "boolean"),
    )


def conformed_people(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Conform people to the sales person dimension schema, excluding the execution date columns."""
    columns = {
        name: dtype
        for name, dtype in DIM_SALES_PERSON.columns.items()
        if name not in EXECUTION_DATE_COLUMNS
    }
    source_columns = {
        "sales_person_key": "person_id",
        "is_sales_person": "is_salesperson",
    }
    return conform_to_schema(
        Lake(spark, lake_dir).latest(PEOPLE), columns, source_columns
    )


def validated_fact_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Build the fact rows for one run over all batches and validate their schema."""
    return build_table(Lake(spark, lake_dir), FACT_SALES, SINGLE_RUN)


def customer_addresses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each customer's city id and its three location names, which are all null if any lookup has no match."""
    lake = Lake(spark, lake_dir)
    return with_address(lake.latest(CUSTOMERS, "delivery_city_id"), lake)


def item_lookups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each item's supplier, colour and package ids with the corresponding names."""
    lake = Lake(spark, lake_dir)
    return with_product_lookups(
        lake.latest(STOCK_ITEMS, "supplier_id", "color_id", "unit_package_id"), lake
    )


def item_json_attributes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each item's raw JSON with the parsed manufacturer and ``|``-delimited tags."""
    items = with_json_attributes(
        Lake(spark, lake_dir).latest(STOCK_ITEMS, "custom_fields")
    )
    return items.withColumn("tags", F.array_join("tags", "|"))


def invoice_promotions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each invoice with its customer's buying group and the deal that takes priority on the invoice date."""
    lake = Lake(spark, lake_dir)
    return SalesLookups.read(lake).promote(
        lake.latest(INVOICES, "customer_id", "invoice_date")
    )


def joined_lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Join every line to its header and lookups, keeping lines whose invoice, customer or item is missing."""
    lake = Lake(spark, lake_dir)
    lookups = SalesLookups.read(lake)
    lines = lake.raw(INVOICE_LINES).select(
        "invoice_line_id", "invoice_id", "stock_item_id", "batch_day"
    )
    joined = with_header(
        lines, lookups.promote(select_invoice_headers(lake.versions(INVOICES))), "left"
    )
    return lookups.price(joined, lines).drop("load_date")


def line_measures(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the ten measures for every line, whether or not its invoice has arrived."""
    lake = Lake(spark, lake_dir)
    measures = sales_measures(F.col("list_price"))
    lines = lookup(lake.latest(INVOICE_LINES), list_prices(lake), "stock_item_id")
    return lines.withColumns(measures).select("invoice_line_id", "quantity", *measures)


def invoice_date_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each invoice's ``date_key``, the fact table partition key for its lines."""
    return (
        Lake(spark, lake_dir)
        .latest(INVOICES, "invoice_date")
        .withColumn("date_key", date_key("invoice_date"))
    )


def invoice_calendar_parts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the calendar attributes of each invoice's date."""
    return (
        Lake(spark, lake_dir)
        .latest(INVOICES, "invoice_date")
        .withColumns(calendar_parts("invoice_date"))
    )


def invoices_per_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count invoices for every day from the first invoice date to the last, filling gaps with zero."""
    counts = _count_invoices_per_day(Lake(spark, lake_dir))
    start_date, end_date = counts.agg(F.min("date"), F.max("date")).first()
    days = (
        date_spine(spark, start_date, end_date) if start_date else counts.select("date")
    )
    return days.join(counts, "date", "left").fillna(0, "invoice_count")


def calendar_coverage(
    spark: SparkSession, lake_dir: str, end_date: date = REPORT_DATE
) -> DataFrame:
    """Load the date dimension through ``end_date`` and return it with each day's invoice count."""
    warehouse = Warehouse(spark)
    initialise_calendar(warehouse, end_date)
    return lookup(
        warehouse.read(DIM_DATE), _count_invoices_per_day(Lake(spark, lake_dir)), "date"
    ).fillna(0, "invoice_count")


def merged_people(
    spark: SparkSession, lake_dir: str, since: date = NEW_YEAR
) -> DataFrame:
    """Classify people as inserted, updated or unchanged by an upsert of the batches from ``since`` onwards."""
    lake = Lake(spark, lake_dir)
    return classify_changes(
        lake.before(since).latest(PEOPLE),
        lake.between(since, None).latest(PEOPLE),
        PEOPLE.keys,
    )


def upserted_items(
    spark: SparkSession, lake_dir: str, since: date = NEW_YEAR
) -> DataFrame:
    """Upsert the items from batches on or after ``since`` into those from earlier batches."""
    lake = Lake(spark, lake_dir)
    current = lake.before(since).latest(STOCK_ITEMS)
    incoming = lake.between(since, None).latest(STOCK_ITEMS)
    return upsert(current, incoming, STOCK_ITEMS.keys)


def first_customer_upsert(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the customer dimension after an initial upsert into an empty warehouse."""
    warehouse = Warehouse(spark)
    upsert_into(
        warehouse,
        DIM_CUSTOMER,
        build_table(Lake(spark, lake_dir), DIM_CUSTOMER, SINGLE_RUN),
    )
    return warehouse.read(DIM_CUSTOMER)


def people_read_during_rewrite(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return a year-end snapshot of the sales person dimension, which is isolated from the next run's upsert."""
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark)
    year_end_run, next_run = YEAR_END_RUNS
    upsert_into(
        warehouse, DIM_SALES_PERSON, build_table(lake, DIM_SALES_PERSON, year_end_run)
    )
    snapshot = warehouse.read(DIM_SALES_PERSON)
    upsert_into(
        warehouse, DIM_SALES_PERSON, build_table(lake, DIM_SALES_PERSON, next_run)
    )
    return snapshot


def rebuilt_people(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Overwrite the year-end sales person dimension with a full rebuild, leaving no stale partitions."""
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark)
    for run in (YEAR_END_RUNS[0], SINGLE_RUN):
        warehouse.replace(DIM_SALES_PERSON, build_table(lake, DIM_SALES_PERSON, run))
    return warehouse.read(DIM_SALES_PERSON)


def appended_revenue(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Incrementally append the revenue of all lines with an invoice date to a table partitioned by date key."""
    warehouse = Warehouse(spark)
    for run in YEAR_END_RUNS:
        append_dated_revenue(run.view(Lake(spark, lake_dir)), warehouse)
    return warehouse.read(DATED_REVENUE)


def text_table(
    spark: SparkSession, lake_dir: str, table: WarehouseTable = DIM_CUSTOMER
) -> DataFrame:
    """Export one star schema table as comma-delimited text and read it back."""
    return export_text_tables(Lake(spark, lake_dir), SINGLE_RUN, [table]).read(table)


def _count_invoices_per_day(lake: Lake) -> DataFrame:
    invoices = lake.versions(INVOICES, F.isnotnull("invoice_date"))
    return invoices.groupBy(F.col("invoice_date").alias("date")).agg(
        F.count("*").alias("invoice_count")
    )
