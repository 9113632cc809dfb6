"""Price change events from a stream of stock item versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model.star import WarehouseTable
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.versions import latest_per_key
from tallyhouse.session import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.inbox import start_foreach_batch_query

PRICE_CHANGES = WarehouseTable(
    "price_changes",
    "One event per stock item and batch day on which its list price changed",
    {
        "stock_item_id": "bigint",
        "batch_day": "date",
        "old_price": "decimal(18,2)",
        "new_price": "decimal(18,2)",
        "days_at_old_price": "int",
        "change_number": "int",
    },
    keys=("batch_day", "stock_item_id"),
    append_only=True,
)

CURRENT_PRICES = WarehouseTable(
    "price_changes_current",
    "Each item's latest list price, the day it was first seen and the number of changes that led to it",
    {
        "stock_item_id": "bigint",
        "batch_day": "date",
        "new_price": "decimal(18,2)",
        "change_number": "int",
    },
    keys=("stock_item_id",),
    newest_by="batch_day",
)


def start_price_changes(
    items: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each list price change to ``price_changes`` exactly once. Micro-batches must arrive in batch-day order.

    Rows with a null price are ignored, and an item's initial price does not emit an event.
    """
    prices = items.select(
        "stock_item_id", "batch_day", F.col("unit_price").alias("new_price")
    ).dropna()
    return start_foreach_batch_query(
        prices,
        lambda batch_df, _batch_id: _record_price_changes(batch_df, warehouse),
        checkpoint,
        every,
    )


def _record_price_changes(batch_df: DataFrame, warehouse: Warehouse) -> None:
    """Update each item's price history from one micro-batch.

    Current prices are updated last: a replay before that update detects the same events again, and a replay
    after it detects none.
    """
    batch_df = materialize(batch_df.distinct())
    price_history = (
        union_all([warehouse.read_keys(CURRENT_PRICES, batch_df), batch_df])
        .groupBy(*batch_df.columns)
        .agg(F.max("change_number").alias("counted"))
    )

    item_window = Window.partitionBy("stock_item_id")
    ordered_window = item_window.orderBy("batch_day")
    batch_day = F.col("batch_day")
    resume_day = F.coalesce(
        F.max(F.when(F.isnotnull("counted"), batch_day)).over(item_window), batch_day
    )
    prior_change_count = F.zeroifnull(F.first("counted").over(ordered_window))
    prices = materialize(
        price_history.withColumn("resumes_on", resume_day)
        .filter(batch_day >= F.col("resumes_on"))
        .withColumn("old_price", F.lag("new_price").over(ordered_window))
        .filter(~F.col("new_price").eqNullSafe(F.col("old_price")))
        .withColumn(
            "days_at_old_price",
            F.datediff(batch_day, F.lag(batch_day).over(ordered_window)),
        )
        .withColumn(
            "change_number",
            prior_change_count + F.row_number().over(ordered_window) - 1,
        )
        .select(*PRICE_CHANGES.columns)
    )
    warehouse.append_new(PRICE_CHANGES, prices.dropna(subset="old_price"))
    latest_prices = latest_per_key(
        prices.select(*CURRENT_PRICES.columns), CURRENT_PRICES.keys, "batch_day"
    )
    warehouse.add_versions(CURRENT_PRICES, latest_prices)
