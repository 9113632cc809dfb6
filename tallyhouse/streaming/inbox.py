"""Helpers for reading file streams and starting ``foreachBatch`` queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model.lake_tables import LakeTable
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.schema import to_ddl
from tallyhouse.session import scratch_scope
from tallyhouse.sources.lake import with_batch_day


def read_inbox(
    spark: SparkSession,
    table: LakeTable,
    input_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using a lake table's schema, and add ``batch_day``."""
    reader = spark.readStream.schema(to_ddl(table.stored_columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_batch_day(reader.parquet(input_dir))


def start_foreach_batch_query(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its ID.

    The query runs at ``trigger_interval``, e.g. ``"1 minute"``. If unset, it processes all available input and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def start_paired_stream_query(
    lines: DataFrame,
    invoices: DataFrame,
    handler: Callable[[DataFrame, DataFrame], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Process two streams with a shared checkpoint, calling ``handler`` with the new rows from each."""
    combined_df = union_all(
        [
            lines.withColumn("is_line", F.lit(True)),
            invoices.withColumn("is_line", F.lit(False)),
        ]
    )

    def split_batch(batch_df: DataFrame, _batch_id: int) -> None:
        handler(
            batch_df.filter("is_line").select(*lines.columns),
            batch_df.filter("NOT is_line").select(*invoices.columns),
        )

    return start_foreach_batch_query(
        combined_df, split_batch, checkpoint, trigger_interval
    )
