"""Sales datasets at line, invoice, customer and item grain.

A sale is an invoice line with a price, a non-zero quantity and a dated invoice. Net revenue is quantity times
price, so credit notes reduce it. Duplicate rows are counted once, and customers, items and other master data
use their latest record.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_sale, line_revenue, sum_money
from tallyhouse.model.lake_tables import CUSTOMERS, INVOICE_LINES, INVOICES
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.dimensions import with_address
from tallyhouse.plans.sales_fact import (
    HEADER_COLUMNS,
    SalesLookups,
    join_on_invoice,
    build_list_price_periods,
    with_item_as_of,
)
from tallyhouse.sources.lake import Lake, drop_repeats


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the same name, for rolling up partial aggregates."""
    return [F.sum(name).alias(name) for name in names]


def is_purchase() -> Column:
    """Return a predicate for lines with a stock item and a positive quantity, regardless of price."""
    return F.isnotnull("stock_item_id") & (F.col("quantity") > 0)


def get_raw_dated_invoices(lake: Lake, where: Column | None = None) -> DataFrame:
    """Like :func:`get_dated_invoices`, but keep duplicates, which the join to lines drops without an extra shuffle."""
    is_dated = F.isnotnull("invoice_date")
    return (
        lake.raw(INVOICES)
        .filter(is_dated if where is None else is_dated & where)
        .select(*HEADER_COLUMNS)
    )


def get_dated_invoices(lake: Lake, where: Column | None = None) -> DataFrame:
    """Return the deduplicated headers of invoices that have a date and match ``where``."""
    return drop_repeats(get_raw_dated_invoices(lake, where), INVOICES)


def get_dated_lines(
    lake: Lake, where: Column, invoices: DataFrame | None = None
) -> DataFrame:
    """Return the lines matching ``where``, joined to their dated invoice and with ``net_revenue`` added."""
    invoices = get_raw_dated_invoices(lake) if invoices is None else invoices
    return join_on_invoice(lake.raw(INVOICE_LINES).filter(where), invoices).withColumn(
        "net_revenue", line_revenue()
    )


def get_invoiced_items(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the distinct ``invoice_id`` and ``stock_item_id`` pairs in raw lines, joined to their invoice."""
    return join_on_invoice(
        lines.select("invoice_id", "stock_item_id"), invoices, identity="stock_item_id"
    )


def sales(
    lake: Lake, enrich: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return one row per sale. ``enrich`` adds columns to the raw invoices before their lines are joined."""
    return get_dated_lines(
        lake, is_sale(), enrich(get_raw_dated_invoices(lake)) if enrich else None
    )


def aggregate_sales_by_invoice(lake: Lake) -> DataFrame:
    """Aggregate sales per invoice: header columns, ``line_count``, ``units``, ``net_revenue`` and ``net_profit``.

    Lines are aggregated first, so the join is one-to-one and large invoices cannot skew it.
    """
    totals = (
        lake.versions(INVOICE_LINES, is_sale())
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(line_revenue()).alias("net_revenue"),
            sum_money("line_profit").alias("net_profit"),
        )
    )
    return totals.join(get_dated_invoices(lake), "invoice_id")


def aggregate_sales_by_customer(lake: Lake, as_of: date) -> DataFrame:
    """Aggregate sales per ``customer_key``: ``recency_days`` relative to ``as_of``, invoice count and revenue."""
    return (
        aggregate_sales_by_invoice(lake)
        .dropna(subset="customer_id")
        .groupBy(F.col("customer_id").alias("customer_key"))
        .agg(
            F.datediff(F.lit(as_of), F.max("invoice_date")).alias("recency_days"),
            F.count("*").alias("invoice_count"),
            *sum_columns("net_revenue"),
        )
    )


def aggregate_sales_by_item(lake: Lake) -> DataFrame:
    """Sum ``net_revenue`` per ``stock_item_id``. Sales with a null item form a single group."""
    return sales(lake).groupBy("stock_item_id").agg(*sum_columns("net_revenue"))


def with_customer(df: DataFrame, lake: Lake, *columns: str) -> DataFrame:
    """Add the given customer columns to each row. They are null if the customer is unknown."""
    return lookup(df, lake.latest(CUSTOMERS, *columns), "customer_id")


def with_customer_address(df: DataFrame, lake: Lake) -> DataFrame:
    """Add the customer's delivery city, state and country. All are null if any lookup has no match."""
    return lookup(
        df,
        with_address(lake.latest(CUSTOMERS, "delivery_city_id"), lake),
        "customer_id",
    )


def get_lines_with_list_price(
    lake: Lake, invoices_with_promotions: DataFrame | None = None
) -> DataFrame:
    """Return sales with a positive quantity, with their ``promotion_key`` and ``list_price``.

    The list price is the latest one ingested as of the invoice date; lines without one are dropped. Promotions come
    from ``invoices_with_promotions``, which by default is built from the latest customer and deal records.
    """
    if invoices_with_promotions is None:
        invoices = get_raw_dated_invoices(lake)
        invoices_with_promotions = SalesLookups.read(lake).promote(
            invoices, source=invoices
        )
    lines = get_dated_lines(
        lake,
        F.isnotnull("unit_price") & (F.col("quantity") > 0),
        invoices_with_promotions,
    )
    prices = build_list_price_periods(lake).dropna(subset="list_price")
    return with_item_as_of(lines, lake, prices, "inner")
