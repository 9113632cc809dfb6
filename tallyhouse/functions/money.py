"""Exact monetary arithmetic and sales line measures."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
CENT = Decimal("0.01")


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Return :func:`total` cast to the ``MONEY`` type."""
    return total(amount).cast(MONEY)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if the denominator is not positive, as the ratio is then meaningless."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def divide_to_cents(amount: Column, divisor: Column) -> Column:
    """Divide an amount by a positive integer, rounding to the nearest cent with ties away from zero.

    Plain decimal division rounds to six places first, which can cause a double-rounding error just below half a cent.
    """
    denominator = divisor.cast("decimal(20,0)") * 2
    numerator = F.abs(amount) * 200 + divisor
    cents = ((numerator - numerator % denominator) / denominator).cast("decimal(34,0)")
    return (F.when(amount < 0, -cents).otherwise(cents) * CENT).cast(MONEY)


def percentage_in_cents(amount: Column, percent: Column) -> Column:
    """Return a percentage of an amount, rounded to the nearest cent with ties away from zero."""
    return (F.round(amount * percent) * CENT).cast(MONEY)


def is_sale() -> Column:
    """Match invoice lines with a price and a non-zero quantity, including credit notes (negative amounts)."""
    return F.isnotnull("unit_price") & (F.col("quantity") != 0)


def line_revenue() -> Column:
    """Return the pre-tax revenue of an invoice line."""
    return (F.col("quantity") * F.col("unit_price")).cast(MONEY)


def sales_measures(list_price: Column) -> dict[str, Column]:
    """Return the ten measures of an invoice line, given its item's list price.

    Amounts stay decimal; only unit cost and unit profit are doubles. A zero-quantity line has no unit cost,
    so its cost and profit measures are null.
    """
    quantity = F.col("quantity")
    unit_price = F.col("unit_price")
    gross_revenue = F.col("extended_price")
    profit = F.when(quantity != 0, F.col("line_profit"))
    net_revenue = line_revenue()
    cost = (net_revenue - profit).cast(MONEY)
    unit_profit = F.try_divide(profit.cast("double"), quantity)
    return {
        "net_unit_price": unit_price,
        "regular_unit_price": list_price,
        "discount_unit_price": (list_price - unit_price).cast(MONEY),
        "unit_cost": unit_price - unit_profit,
        "unit_profit": unit_profit,
        "gross_revenue": gross_revenue,
        "net_revenue": net_revenue,
        "cost_amount": cost,
        "gross_profit": (gross_revenue - cost).cast(MONEY),
        "net_profit": (net_revenue - cost).cast(MONEY),
    }
