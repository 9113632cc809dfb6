"""Build the rows of the sales fact table.

An invoice line and its invoice may arrive in either order, many batches apart. The line is added to the fact on its
load date, the first batch day on which both are in the lake, and is never restated.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.money import sales_measures
from tallyhouse.model.lake_tables import (
    CUSTOMERS,
    INVOICE_LINES,
    INVOICES,
    SPECIAL_DEALS,
    STOCK_ITEMS,
    LakeTable,
)
from tallyhouse.model.star import FACT_SALES, WarehouseTable
from tallyhouse.operators.joins import (
    lookup,
    lookup_as_of,
    salted_lookup,
    adaptive_lookup,
    is_valid_on,
    build_range_filter,
)
from tallyhouse.operators.schema import Columns, project
from tallyhouse.operators.sizing import deal, is_large_row_count, can_broadcast
from tallyhouse.operators.versions import build_validity_periods
from tallyhouse.plans.promotions import (
    resolve_promotion_periods,
    with_promotion,
    with_promotion_as_known,
)
from tallyhouse.sources.lake import Lake, drop_repeats

HEADER_COLUMNS = (
    "invoice_id",
    "customer_id",
    "delivery_method_id",
    "salesperson_person_id",
    "invoice_date",
)

# Maps each fact key to its source id column. The id is copied even if it has no matching dimension row.
KEY_SOURCES = {
    "invoice_key": "invoice_id",
    "customer_key": "customer_id",
    "product_key": "stock_item_id",
    "delivery_method_key": "delivery_method_id",
    "sales_person_key": "salesperson_person_id",
}

_RUN_COLUMNS = (
    *HEADER_COLUMNS,
    *(
        "invoice_line_id",
        "stock_item_id",
        "quantity",
        "unit_price",
        "line_profit",
        "extended_price",
    ),
    *("promotion_key", "list_price", "batch_day", "header_day", "load_date"),
)

LINES_WITHOUT_INVOICE = WarehouseTable(
    "lines_without_invoice",
    "Lines that are not in the sales fact because their invoice has not landed",
    {
        "invoice_line_id": "bigint",
        "invoice_id": "bigint",
        "extended_price": "decimal(18,2)",
        "batch_day": "date",
    },
)


@dataclass(frozen=True)
class SalesLookups:
    """Lookup tables for the sales fact, built from the latest record for each id."""

    buying_groups: DataFrame
    promotion_periods: DataFrame
    list_prices: DataFrame

    @classmethod
    def read(cls, lake: Lake, named_by: DataFrame | None = None) -> Self:
        """Read the lookup tables, optionally limited to the customers and items referenced in ``named_by``."""
        groups = lake.latest(CUSTOMERS, "buying_group_id", named_by=named_by)
        return cls(
            groups,
            resolve_promotion_periods(lake.latest(SPECIAL_DEALS)),
            list_prices(lake, named_by),
        )

    def promote(
        self, invoices: DataFrame, source: DataFrame | None = None
    ) -> DataFrame:
        """Add each invoice's ``promotion_key``. ``source`` is a cheaper scan of the invoices, used to size the join."""
        if source is None:
            with_group = lookup(invoices, self.buying_groups, "customer_id")
        else:
            with_group = adaptive_lookup(
                invoices,
                self.buying_groups,
                "customer_id",
                spread_by="invoice_id",
                source=source,
            )
        return with_promotion(with_group, self.promotion_periods)

    def price(self, lines: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Add each line's ``list_price``. ``source`` is an upstream DataFrame that is cheaper to scan."""
        return adaptive_lookup(
            lines,
            self.list_prices,
            "stock_item_id",
            spread_by="invoice_line_id",
            source=source,
        )


def list_prices(lake: Lake, named_by: DataFrame | None = None) -> DataFrame:
    """Return the latest ``list_price`` for each item."""
    return lake.latest(STOCK_ITEMS, "unit_price", named_by=named_by).withColumnRenamed(
        "unit_price", "list_price"
    )


def build_list_price_periods(lake: Lake) -> DataFrame:
    """Build validity periods for each item's ``list_price``, based on batch day."""
    prices = lake.versions(STOCK_ITEMS).withColumnRenamed("unit_price", "list_price")
    return build_validity_periods(prices, STOCK_ITEMS.keys, "batch_day", ["list_price"])


def with_item_as_of(
    lines: DataFrame, lake: Lake, periods: DataFrame, how: str = "left"
) -> DataFrame:
    """Join lines from the lake to the item attributes valid on the invoice date, like ``lookup_as_of``."""
    raw_lines = lake.raw(INVOICE_LINES)
    is_valid = is_valid_on("invoice_date")
    joined = adaptive_lookup(
        lines,
        periods,
        "stock_item_id",
        how,
        spread_by="invoice_line_id",
        source=raw_lines,
        where=is_valid,
    )
    return joined.drop("valid_from", "valid_to")


def build_buying_group_periods(lake: Lake) -> DataFrame:
    """Build validity periods for each customer's ``buying_group_id``, based on batch day."""
    return build_validity_periods(
        lake.versions(CUSTOMERS), CUSTOMERS.keys, "batch_day", ["buying_group_id"]
    )


def select_invoice_headers(invoices: DataFrame) -> DataFrame:
    """Select the invoice header columns, with the invoice's batch day as ``header_day``."""
    return invoices.select(*HEADER_COLUMNS, F.col("batch_day").alias("header_day"))


def join_on_invoice(
    raw_lines: DataFrame,
    invoices: DataFrame,
    how: str = "inner",
    identity: str = "invoice_line_id",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join lines to their invoices in a single shuffle, using salting to handle skew.

    Invoices are deduplicated, and each invoice's lines are deduplicated on ``identity``. ``source`` is a DataFrame
    upstream of the lines that is cheaper to scan.
    """
    return salted_lookup(
        raw_lines,
        invoices,
        "invoice_id",
        how,
        spread_by=identity,
        source=source,
        once=True,
    )


def with_header(
    raw_lines: DataFrame,
    invoice_headers: DataFrame,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate lines and add the :func:`select_invoice_headers` columns and ``load_date``."""
    joined = join_on_invoice(raw_lines, invoice_headers, how, source=source)
    return joined.withColumn("load_date", F.greatest("batch_day", "header_day"))


def get_completed_lines(
    lake: Lake,
    enrich_headers: Callable[[DataFrame], DataFrame] | None = None,
    how: str = "inner",
    enrich_lines: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the deduplicated lines whose load date is in the lake's batch range, joined to their headers.

    Both callbacks add columns before the join: ``enrich_headers`` to the headers, which have fewer rows, and
    ``enrich_lines`` to the raw lines, which are still narrow. A left join also returns lines in the range that have
    no invoice yet, with a null ``header_day``.
    """
    lake = lake.pinned()
    invoices = select_invoice_headers(
        _read_new_and_related_rows(lake, INVOICES, by=INVOICE_LINES)
    )
    if enrich_headers:
        invoices = enrich_headers(
            drop_repeats(deal(invoices, INVOICES.keys, invoices.count()), INVOICES)
        )
    raw_lines = _read_new_and_related_rows(lake, INVOICE_LINES, by=INVOICES)
    lines = with_header(
        enrich_lines(raw_lines) if enrich_lines else raw_lines, invoices, how, raw_lines
    )
    return lines.filter(F.col("load_date") >= lake.first) if lake.first else lines


def to_fact_rows(lines: DataFrame, columns: Columns = FACT_SALES.columns) -> DataFrame:
    """Convert lines to fact rows. Requires the header columns, ``promotion_key`` and ``list_price``."""
    return _project_with_measures(
        lines.withColumn("date_key", date_key("invoice_date")), columns
    )


def _project_with_measures(
    lines: DataFrame, columns: Columns = FACT_SALES.columns
) -> DataFrame:
    return project(
        lines.withColumns(sales_measures(F.col("list_price"))), columns, KEY_SOURCES
    )


# Sales fact definition for appending the output of :func:`select_fact_inputs`. Measures are computed at write time.
FACT_FROM_INPUTS = replace(FACT_SALES, shape=_project_with_measures)


def select_fact_inputs(lines: DataFrame) -> DataFrame:
    """Select the keys and source amounts of the :func:`invoiced` lines, which are much smaller than full fact rows."""
    invoiced_lines = lines.filter(F.isnotnull("header_day")).withColumn(
        "date_key", date_key("invoice_date")
    )
    return invoiced_lines.select(*_RUN_COLUMNS, "date_key").drop(
        "invoice_date", "batch_day", "header_day"
    )


def build_incremental_lines(lake: Lake) -> DataFrame:
    """Build the completed and unmatched lines for the lake's batch range, using lookups as of the end of the range."""
    lookups = SalesLookups.read(lake.so_far())
    add_promotion = partial(lookups.promote, source=lake.raw(INVOICES))
    raw_lines = lake.raw(INVOICE_LINES)
    items = lake.so_far().raw(STOCK_ITEMS)
    # If the price join shuffles the lines, run it before the header join. Broadcast prices are joined afterwards.
    if is_large_row_count(raw_lines.count()) and not can_broadcast(
        lake.spark, items.count(), len(lookups.list_prices.columns)
    ):
        lines = get_completed_lines(lake, add_promotion, "left", lookups.price)
    else:
        lines = lookups.price(
            get_completed_lines(lake, add_promotion, "left"), raw_lines
        )
    return lines.select(*_RUN_COLUMNS)


def build_backfill_lines(lake: Lake) -> DataFrame:
    """Compute the equivalent of running :func:`build_incremental_lines` for each batch day, in a single pass.

    Customers, items and deals are looked up as of each line's own load date.
    """
    history = lake.so_far()
    with_group = lookup_as_of(
        get_completed_lines(lake, how="left"),
        build_buying_group_periods(history),
        "customer_id",
        "load_date",
    )
    with_promotion_key = with_promotion_as_known(
        with_group, history.versions(SPECIAL_DEALS), "load_date"
    )
    return lookup_as_of(
        with_promotion_key,
        build_list_price_periods(history),
        "stock_item_id",
        "load_date",
    ).select(*_RUN_COLUMNS)


def invoiced(lines: DataFrame) -> DataFrame:
    """Return fact rows for the lines from :func:`build_incremental_lines` that have an invoice."""
    return to_fact_rows(lines.filter(F.isnotnull("header_day")))


def build_fact_rows(lake: Lake) -> DataFrame:
    """Build the fact rows for one run over the lake's batch range."""
    return invoiced(build_incremental_lines(lake))


def get_unmatched_lines(pending: DataFrame, lines: DataFrame) -> DataFrame:
    """Return lines with no invoice, given earlier ``pending`` lines and the :func:`build_incremental_lines` output."""
    # Filter to the few pending lines first so that both joins can be broadcast.
    carried_over = pending.join(
        lines.join(pending, "invoice_line_id", "left_semi"),
        "invoice_line_id",
        "left_anti",
    )
    return carried_over.unionByName(
        lines.filter(F.isnull("header_day")).select(*LINES_WITHOUT_INVOICE.columns)
    )


def _read_new_and_related_rows(
    lake: Lake, table: LakeTable, by: LakeTable
) -> DataFrame:
    """Read raw rows in the batch range, plus earlier rows that may share an invoice id with new rows of ``by``."""
    if not lake.first:
        return lake.raw(table)
    earlier_rows = lake.before(lake.first).raw(table)
    return lake.raw(table).unionByName(
        earlier_rows.filter(build_range_filter(lake.raw(by), "invoice_id"))
    )
