"""Weekly demand forecasting and price elasticity.

Most items have demand too intermittent to fit a per-item trend or seasonality. An item's forecast is therefore
its exponentially weighted weekly mean, multiplied by a market-wide seasonal factor.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.model.lake_tables import INVOICE_LINES
from tallyhouse.operators.sizing import deal
from tallyhouse.reports.sales import get_dated_lines, is_purchase
from tallyhouse.session import materialize
from tallyhouse.sources.lake import Lake

HALF_LIVES = (2, 4, 8, 16, 32)
WEEKS_PER_YEAR = 52


def compute_seasonal_factor(
    market_units: Mapping[int, int], origin: int, weeks: int, half_life: int
) -> float:
    """Return the ratio of market demand in the same weeks a year earlier to the weighted mean preceding them.

    The factor is 1 if there is not enough history. Because it is estimated from a single year, it is shrunk towards 1
    by the share of the difference that week-to-week noise could explain.
    """
    year_ago = origin - WEEKS_PER_YEAR
    baseline_weeks = np.arange(min(market_units, default=0) + 1, year_ago)
    baseline_units = np.array([market_units.get(week, 0) for week in baseline_weeks])
    weights = 0.5 ** ((year_ago - baseline_weeks) / half_life)
    if len(baseline_weeks) < weeks or not baseline_units.any():
        return 1.0
    season_units = np.array(
        [market_units.get(year_ago + offset, 0) for offset in range(weeks)]
    )
    weights = weights / weights.sum()
    baseline = weights @ baseline_units
    delta = season_units.mean() - baseline
    noise_var = (
        weights @ (baseline_units - baseline) ** 2 * (1 / weeks + weights @ weights)
        + season_units.var() / weeks
    )
    return (
        float(1 + delta / baseline * delta**2 / (delta**2 + noise_var))
        if delta
        else 1.0
    )


def forecast_weekly_demand(weekly_demand: DataFrame, weeks: int) -> DataFrame:
    """Forecast weeks 0 to ``weeks - 1`` for each product with historical demand (``week < 0``).

    ``weekly_demand`` holds the ``units`` per ``product_key`` and ``week``. The half-life is chosen to minimize
    absolute error in a backtest on the last ``weeks`` weeks of history.
    """
    weekly_demand = materialize(weekly_demand)
    history = weekly_demand.filter("week < 0")
    market_units = dict(history.groupBy("week").sum("units").collect())

    def forecast(origin: int, half_life: int) -> Column:
        return _weighted_mean(origin, half_life) * compute_seasonal_factor(
            market_units, origin, weeks, half_life
        )

    backtests = history.groupBy("product_key").agg(
        _weekly_units_from(-weeks, weeks).alias("actual"),
        *(
            forecast(-weeks, half_life).alias(f"trial_{half_life}")
            for half_life in HALF_LIVES
        ),
    )
    errors = (
        backtests.withColumn("actual", F.explode("actual"))
        .agg(
            *(
                total(F.abs(F.col("actual") - F.col(f"trial_{half_life}")))
                for half_life in HALF_LIVES
            )
        )
        .first()
    )
    _, best_half_life = min(zip(errors, HALF_LIVES))

    forecasts = weekly_demand.groupBy("product_key").agg(
        _weekly_units_from(0, weeks).alias("actual"),
        forecast(0, best_half_life).alias("forecast_units"),
    )
    return forecasts.dropna(subset="forecast_units").select(
        "product_key",
        F.posexplode("actual").alias("week", "actual_units"),
        "forecast_units",
    )


def demand_forecast(
    spark: SparkSession,
    lake_dir: str,
    first_week: date = date(2024, 6, 3),
    weeks: int = 4,
) -> DataFrame:
    """Forecast weekly units per product starting at ``first_week``, alongside the actual units ordered."""
    lake = Lake(spark, lake_dir)
    week = F.floor(F.datediff("invoice_date", F.lit(first_week)) / 7)
    weekly_demand = (
        get_dated_lines(lake, is_purchase())
        .select(
            F.col("stock_item_id").alias("product_key"), week.alias("week"), "quantity"
        )
        .transform(deal, ["product_key", "week"], lake.raw(INVOICE_LINES).count())
        .groupBy("product_key", "week")
        .agg(F.sum("quantity").alias("units"))
    )
    week_start = F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start")
    return forecast_weekly_demand(weekly_demand, weeks).select(
        "product_key", week_start, "actual_units", "forecast_units"
    )


def price_elasticity(
    spark: SparkSession, lake_dir: str, min_lines: int = 30
) -> DataFrame:
    """Regress log quantity on log price by least squares, for each product with enough lines and variation."""
    lines = Lake(spark, lake_dir).versions(
        INVOICE_LINES, is_purchase() & (F.col("unit_price") > 0)
    )
    log_price = F.ln("unit_price")
    log_quantity = F.ln("quantity")
    regressions = lines.groupBy(F.col("stock_item_id").alias("product_key")).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("unit_price").alias("price_count"),
        F.regr_slope(log_quantity, log_price).alias("elasticity"),
        F.regr_intercept(log_quantity, log_price).alias("intercept"),
        F.regr_r2(log_quantity, log_price).alias("r_squared"),
        (F.min("quantity") < F.max("quantity")).alias("quantity_varies"),
    )
    has_enough_data = (
        (F.col("line_count") >= min_lines)
        & (F.col("price_count") > 1)
        & F.col("quantity_varies")
    )
    return regressions.filter(has_enough_data).drop("quantity_varies")


def _weighted_mean(origin: int, half_life: int) -> Column:
    """Return a product's exponentially weighted mean units from its first week up to ``origin`` (exclusive).

    The result is null if there is no demand before ``origin``. Weeks without demand have no row, so the sum of the
    weights is computed as a geometric series.
    """
    decay = 0.5 ** (1 / half_life)
    age_weeks = F.when(F.col("week") < origin, origin - 1 - F.col("week"))
    return (
        F.sum(F.col("units") * F.pow(decay, age_weeks))
        * (1 - decay)
        / (1 - F.pow(decay, F.max(age_weeks) + 1))
    )


def _weekly_units_from(origin: int, weeks: int) -> Column:
    return F.array(
        *(
            total(F.when(F.col("week") == origin + offset, F.col("units")))
            for offset in range(weeks)
        )
    )
