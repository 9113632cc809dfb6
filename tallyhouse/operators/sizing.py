"""Partition sizing and broadcast decisions based on row counts.

Spark sizes tasks by compressed bytes and starts a shuffle with the session's partition count. Narrow rows take
ten times their compressed size in a sort or hash table, so stages that hold every line are sized by row count instead.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000
MOST_BROADCAST_VALUES = 4_000_000


def is_large_row_count(row_count: int) -> bool:
    """Return whether the row count justifies an extra small job to avoid a shuffle."""
    return row_count > ROWS_PER_TASK


def get_default_partition_count(spark: SparkSession) -> int:
    """Return the minimum number of partitions that a large shuffle gets by default."""
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_required_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count needed to stay within ``ROWS_PER_TASK``, or None if the session default suffices."""
    num_partitions = ceil(row_count / ROWS_PER_TASK)
    return (
        num_partitions if num_partitions > get_default_partition_count(spark) else None
    )


def deal(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by ``keys`` if the estimated ``row_count`` requires it. Grouping by ``keys`` reuses this shuffle.

    Rows are shuffled before partial aggregation, so this suits aggregations with nearly as many groups as rows.
    """
    num_partitions = get_required_partition_count(rows.sparkSession, row_count)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def can_broadcast(spark: SparkSession, row_count: int, width: int) -> bool:
    """Return whether broadcasts are enabled and ``row_count`` rows of ``width`` numeric columns fit in an executor."""
    is_enabled = not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    )
    return is_enabled and row_count * width <= MOST_BROADCAST_VALUES
