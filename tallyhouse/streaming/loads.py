"""Streaming ingestion into the lake and streaming upserts into the customer dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import date_key
from tallyhouse.model.lake_tables import CUSTOMERS, LakeTable
from tallyhouse.model.star import DIM_CUSTOMER, WarehouseTable
from tallyhouse.operators.schema import project
from tallyhouse.operators.versions import deduplicate_wide_rows, latest_per_key
from tallyhouse.plans.dimensions import with_address
from tallyhouse.session import materialize
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.inbox import start_foreach_batch_query

_LIVE_COLUMNS = (
    "customer_key",
    "customer_name",
    "open_date_key",
    "phone_number",
    "fax_number",
    "delivery_city",
    "delivery_state_province",
    "delivery_country",
)

LIVE_CUSTOMERS = WarehouseTable(
    "dim_customer_live",
    "Each customer's contacts and delivery address, from the latest batch streamed so far",
    {
        **{name: DIM_CUSTOMER.columns[name] for name in _LIVE_COLUMNS},
        "batch_day": "date",
    },
    keys=("customer_key",),
    newest_by="batch_day",
)


def start_lake_ingest(
    rows: DataFrame,
    lake: Lake,
    table: LakeTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream to an immutable lake table, deduplicating by key no matter how late duplicates arrive.

    Duplicates share an ingestion date, so each micro-batch is checked only against the partitions for its own dates.
    """
    if not table.immutable:
        raise ValueError(
            f"The ids of {table.name} can land again, so they cannot be stored just once."
        )

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lake.append_new(table, materialize(deduplicate_wide_rows(batch_df, table.keys)))

    return start_foreach_batch_query(rows, ingest_batch, checkpoint, every)


def start_customer_upsert(
    customers: DataFrame,
    lookups: Lake,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert customers into ``dim_customer_live``. Rows older than the stored version are ignored."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        enriched_df = with_address(
            latest_per_key(batch_df, CUSTOMERS.keys, "batch_day"), lookups
        )
        updates_df = enriched_df.withColumn(
            "open_date_key", date_key("account_opened_date")
        )
        warehouse.add_versions(
            LIVE_CUSTOMERS,
            project(
                updates_df, LIVE_CUSTOMERS.columns, {"customer_key": "customer_id"}
            ),
        )

    return start_foreach_batch_query(customers, upsert_batch, checkpoint, every)
