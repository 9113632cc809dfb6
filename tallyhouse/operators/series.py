"""Gap-free series of days, months or other numbered periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.merge import add_to_totals
from tallyhouse.session import materialize


def date_spine(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Return one row per day from ``first`` to ``last`` inclusive, in a ``date`` column."""
    offsets_df = spark.range((last - first).days + 1)
    return offsets_df.select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")
    )


def fill_periods(
    df: DataFrame, group_by: Sequence[str], period_col: str, first: Column | None = None
) -> DataFrame:
    """Fill each group's missing periods with zero-valued rows.

    ``period_col`` is an integer column and the remaining columns are sums. All series end at the latest period across
    groups. They start at ``first``, an expression over the grouping columns, or by default at the earliest period.
    """
    df = materialize(df)
    earliest, latest = (
        F.lit(bound).cast("int")
        for bound in df.agg(F.min(period_col), F.max(period_col)).first()
    )
    periods = F.explode(F.sequence(earliest if first is None else first, latest)).alias(
        period_col
    )
    zeros = [
        F.lit(0).alias(name)
        for name in df.columns
        if name not in (*group_by, period_col)
    ]
    padding_df = df.select(*group_by).distinct().select(*group_by, periods, *zeros)
    return add_to_totals(df, padding_df, [*group_by, period_col])
