"""Match sales to the applicable promotional deal.

A deal applies to one buying group from its start date to its end date, inclusive. Overlaps are resolved by latest
start date, then highest id. Deals are resolved into non-overlapping periods before they are joined to sales, so
the join does not fan out and the sales need no re-aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup, lookup_as_of
from tallyhouse.operators.versions import build_validity_periods
from tallyhouse.session import materialize

DEAL_TERMS = ("buying_group_id", "start_date", "end_date")


def filter_valid_deals(deals_df: DataFrame) -> DataFrame:
    """Return deals that have a buying group and both dates, with the start on or before the end."""
    return deals_df.filter(
        F.isnotnull("buying_group_id") & (F.col("start_date") <= F.col("end_date"))
    )


def is_in_deal_period(date_column: str) -> Column:
    """Return whether ``date_column`` falls within the deal period, with SQL ``BETWEEN`` semantics for null dates."""
    return F.col(date_column).between(F.col("start_date"), F.col("end_date"))


def resolve_promotion_periods(
    deals_df: DataFrame, group_keys: Sequence[str] = ("buying_group_id",)
) -> DataFrame:
    """Split deals that share ``group_keys`` into non-overlapping periods with one ``promotion_key`` each."""
    deals_df = filter_valid_deals(deals_df).select(
        *group_keys, "special_deal_id", "start_date", "end_date"
    )
    # The applicable deal can change only on the day a deal starts or the day after one ends.
    boundaries_df = deals_df.select(
        *group_keys,
        F.explode(F.array("start_date", F.date_add("end_date", 1))).alias("day")
    )
    applicable_df = (
        lookup(
            boundaries_df.distinct(),
            deals_df,
            group_keys,
            where=is_in_deal_period("day"),
        )
        .groupBy(*group_keys, "day")
        .agg(
            F.max(F.struct("start_date", "special_deal_id"))["special_deal_id"].alias(
                "promotion_key"
            )
        )
    )
    return materialize(
        build_validity_periods(
            applicable_df, group_keys, "day", ["promotion_key"]
        ).dropna(subset="promotion_key")
    )


def with_promotion(sales_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Add ``promotion_key`` by buying group and invoice date, using periods from :func:`resolve_promotion_periods`."""
    return lookup_as_of(sales_df, periods_df, "buying_group_id", "invoice_date")


def with_promotion_as_known(
    sales_df: DataFrame, deal_versions_df: DataFrame, as_of_column: str
) -> DataFrame:
    """Like :func:`with_promotion`, but use the deal versions ingested as of each row's ``as_of_column`` date.

    A buying group's deals change infrequently. Each change date starts a new snapshot (``edition``) of the group's
    deals, and promotion periods are resolved once per snapshot.
    """
    history_df = build_validity_periods(
        deal_versions_df, ["special_deal_id"], "batch_day", DEAL_TERMS
    )
    changes_df = history_df.select(
        "buying_group_id", F.explode(F.array("valid_from", "valid_to")).alias("edition")
    )
    snapshots_df = changes_df.dropna().distinct()
    snapshot_deals_df = lookup_as_of(
        snapshots_df, history_df, "buying_group_id", "edition", "inner"
    )
    snapshot_periods_df = materialize(
        build_validity_periods(
            snapshots_df, ["buying_group_id"], "edition", ["edition"]
        )
    )

    group_keys = ["buying_group_id", "edition"]
    snapshot_sales_df = lookup_as_of(
        sales_df, snapshot_periods_df, "buying_group_id", as_of_column
    )
    return lookup_as_of(
        snapshot_sales_df,
        resolve_promotion_periods(snapshot_deals_df, group_keys),
        group_keys,
        "invoice_date",
    ).drop("edition")


def join_all_group_deals(sales_df: DataFrame, deals_df: DataFrame) -> DataFrame:
    """Join each sale to every deal of its buying group, flagging deals that cover the invoice date as ``in_period``.

    The join fans out and duplicates amounts, so the result must not be summed across deals.
    """
    promotions_df = deals_df.select(
        F.col("special_deal_id").alias("promotion_key"), *DEAL_TERMS
    )
    in_period = F.coalesce(is_in_deal_period("invoice_date"), F.lit(False))
    return (
        lookup(sales_df, promotions_df, "buying_group_id")
        .withColumn("in_period", in_period)
        .drop("start_date", "end_date")
    )
