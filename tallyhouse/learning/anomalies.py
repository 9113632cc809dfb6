"""Detect invoices that deviate from a customer's usual ordering pattern.

Each line gets three signals: how rarely the customer orders the product, how the quantity compares with the
product's average, and how the price compares with the list price on the invoice date. Invoices get leave-one-out
z-scores against the customer's other invoices, so an outlier cannot mask itself. For customers with few other
lines, the baseline is dominated by a global prior computed from all customers.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_money, total
from tallyhouse.model.lake_tables import CUSTOMERS, STOCK_ITEMS
from tallyhouse.operators.joins import lookup, adaptive_lookup
from tallyhouse.operators.sizing import deal
from tallyhouse.plans.history import build_source_validity_periods
from tallyhouse.plans.sales_fact import with_item_as_of
from tallyhouse.reports.sales import get_dated_invoices, get_dated_lines, is_purchase
from tallyhouse.session import materialize
from tallyhouse.sources.lake import Lake

# Weight of the global prior, as an equivalent number of the customer's own lines.
PRIOR_LINES = 20

# Standard deviation floor per signal, so that small variations do not flag very consistent customers.
MIN_SPREAD = {"product": 0.5, "quantity": 0.25, "price": 0.05}

# Lines within an order are correlated, so each additional unfamiliar product adds less evidence.
LINE_CORRELATION = 0.1

_MAX_SCORED_SIGNALS = ("quantity", "price")
_INVOICE_COLUMNS = ("invoice_id", "customer_id", "invoice_date")
_MOMENTS = ("count", "sum", "squares")


def with_line_signals(lines: DataFrame) -> DataFrame:
    """Add ``product_signal``, ``quantity_signal`` and ``price_signal`` to lines with a ``list_price`` column."""
    lines = materialize(lines)
    line_count = lines.count()
    join_keys = ["customer_id", "stock_item_id"]
    item_stats = lines.groupBy("stock_item_id").agg(
        (F.count("*") / max(line_count, 1)).alias("item_share"),
        F.avg(F.ln("quantity")).alias("usual_log_quantity"),
    )
    other_orders = F.count_distinct("invoice_id") - 1
    order_counts = (
        deal(lines, join_keys, line_count)
        .groupBy(*join_keys)
        .agg(other_orders.alias("other_orders"))
    )
    price = F.col("unit_price").cast("double")
    list_price = F.col("list_price").cast("double")
    enriched_lines = adaptive_lookup(
        lines, item_stats, "stock_item_id", spread_by="invoice_id"
    )
    return adaptive_lookup(
        enriched_lines, order_counts, join_keys, spread_by="invoice_id", source=lines
    ).withColumns(
        {
            "product_signal": -F.ln(
                F.col("other_orders") + PRIOR_LINES * F.col("item_share")
            ),
            "quantity_signal": F.ln("quantity") - F.col("usual_log_quantity"),
            "price_signal": F.try_divide(
                price - list_price, F.greatest(F.abs(price), F.abs(list_price))
            ),
        }
    )


def score_invoices(lines: DataFrame) -> DataFrame:
    """Aggregate :func:`with_line_signals` output to one row per invoice, with a ``<signal>_score`` per signal.

    The quantity and price scores are the largest absolute z-score among the invoice's lines. The product score
    measures how much less familiar than usual its products are on average.
    """
    agg_exprs = [column for name in MIN_SPREAD for column in _signal_aggregates(name)]
    invoices = materialize(
        lines.groupBy(*_INVOICE_COLUMNS).agg(
            F.count("*").alias("line_count"),
            sum_money("net_revenue").alias("net_revenue"),
            *agg_exprs,
        )
    )
    moment_cols = [f"{name}_{moment}" for name in MIN_SPREAD for moment in _MOMENTS]
    customer_stats = invoices.groupBy("customer_id").agg(
        *(F.sum(name).alias(f"customer_{name}") for name in moment_cols)
    )
    global_stats = invoices.agg(
        *(total(name).alias(name) for name in moment_cols)
    ).first()

    def compute_baseline(name: str) -> tuple[Column, Column]:
        prior_weight = PRIOR_LINES / max(global_stats[f"{name}_count"], 1)
        count, signal_sum, sum_squares = (
            F.col(f"customer_{name}_{moment}")
            - F.col(f"{name}_{moment}")
            + prior_weight * global_stats[f"{name}_{moment}"]
            for moment in _MOMENTS
        )
        mean = F.try_divide(signal_sum, count)
        return mean, F.sqrt(
            F.greatest(
                F.try_divide(sum_squares, count) - mean * mean,
                F.lit(MIN_SPREAD[name] ** 2),
            )
        )

    def max_abs_z_score(name: str) -> Column:
        mean, stddev = compute_baseline(name)
        return (
            F.greatest(F.col(f"{name}_max") - mean, mean - F.col(f"{name}_min"))
            / stddev
        )

    mean, stddev = compute_baseline("product")
    sqrt_effective_n = F.sqrt(
        F.col("line_count") / (1 + (F.col("line_count") - 1) * LINE_CORRELATION)
    )
    scores = {
        "product": (F.col("product_sum") / F.col("line_count") - mean)
        / stddev
        * sqrt_effective_n,
        "quantity": max_abs_z_score("quantity"),
        "price": max_abs_z_score("price"),
    }
    return lookup(invoices, customer_stats, "customer_id").select(
        *_INVOICE_COLUMNS,
        "line_count",
        "net_revenue",
        *(
            F.round(F.greatest(score, F.lit(0.0)), 2).alias(f"{name}_score")
            for name, score in scores.items()
        ),
    )


def with_tail_probabilities(scores: DataFrame) -> DataFrame:
    """Add the tail probabilities ``quantity_chance`` and ``price_chance``.

    Each is the probability that an invoice with the same line count scores at least as high; longer invoices are more
    likely to contain an outlier. Per-line rates are estimated from the invoice maxima as a reverse hazard: the number
    of invoices whose maximum is a given score, divided by the total lines of invoices at or below it. Scores are
    binned in steps of two percent, so only a few hundred rows are collected to the driver.
    """
    scores = materialize(scores)
    for name in _MAX_SCORED_SIGNALS:
        score_bin = F.floor(50 * F.log1p(f"{name}_score"))
        histogram = sorted(
            scores.groupBy(score_bin).agg(F.count("*"), F.sum("line_count")).collect()
        )
        bins, invoice_counts, line_counts = np.array(histogram, int).reshape(-1, 3).T
        hazard_rates = np.bincount(
            bins, invoice_counts / np.cumsum(line_counts), minlength=1
        )
        cumulative_hazard = F.lit(
            np.cumsum(hazard_rates[::-1], dtype=float)[::-1].tolist()
        )[score_bin.cast("int")]
        scores = scores.withColumn(
            f"{name}_chance", -F.expm1(-cumulative_hazard * F.col("line_count"))
        )
    return scores


def unusual_invoices(
    spark: SparkSession, lake_dir: str, threshold: float = 4.5, chance: float = 0.02
) -> DataFrame:
    """Flag invoices with an anomaly score of at least ``threshold``, listing the triggering signals in ``reasons``.

    Quantity and price outliers count only if their tail probability is at most ``chance``, so invoice size alone
    does not trigger a flag. Only purchase lines are scored, so credit notes are not flagged.
    """
    lake = Lake(spark, lake_dir)
    purchases = get_dated_lines(
        lake, is_purchase(), get_dated_invoices(lake, F.isnotnull("customer_id"))
    )
    prices = build_source_validity_periods(
        lake, STOCK_ITEMS, "unit_price"
    ).withColumnRenamed("unit_price", "list_price")
    lines = with_item_as_of(purchases, lake, prices).select(
        *_INVOICE_COLUMNS,
        "stock_item_id",
        "quantity",
        "unit_price",
        "list_price",
        "net_revenue",
    )
    flag_conditions = {name: F.col(f"{name}_score") >= threshold for name in MIN_SPREAD}
    for name in _MAX_SCORED_SIGNALS:
        flag_conditions[name] &= F.col(f"{name}_chance") <= chance
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in flag_conditions.items())
    )
    flagged = (
        with_tail_probabilities(score_invoices(with_line_signals(lines)))
        .withColumn("reasons", reasons)
        .filter("reasons != ''")
    )
    flagged_with_names = lookup(
        flagged, lake.latest(CUSTOMERS, "customer_name"), "customer_id"
    )
    return flagged_with_names.withColumnsRenamed(
        {"invoice_id": "invoice_key", "customer_id": "customer_key"}
    )


def _signal_aggregates(name: str) -> list[Column]:
    signal = F.col(f"{name}_signal")
    return [
        F.count(signal).alias(f"{name}_count"),
        total(signal).alias(f"{name}_sum"),
        total(signal * signal).alias(f"{name}_squares"),
        F.min(signal).alias(f"{name}_min"),
        F.max(signal).alias(f"{name}_max"),
    ]
