"""Merge operations for incoming rows: upserts, SCD Type 2 history and incremental aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.schema import project, quoted
from tallyhouse.operators.versions import latest_per_key, build_validity_periods


def classify_changes(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upsert action and resulting row for each key. Keys must be unique on each side.

    ``action`` is ``INSERT`` for keys only in ``incoming``, ``UNCHANGE`` for keys only in ``current``, and
    ``UPDATE`` for keys in both, even if the values are equal. Null keys never match.
    """
    value_columns = [name for name in current.columns if name not in keys]
    current_row = F.col("_current")
    incoming_row = F.col("_incoming")
    joined = current.select(*keys, F.struct(*value_columns).alias("_current")).join(
        incoming.select(*keys, F.struct(*value_columns).alias("_incoming")),
        list(keys),
        "full",
    )
    action = (
        F.when(current_row.isNull(), "INSERT")
        .when(incoming_row.isNull(), "UNCHANGE")
        .otherwise("UPDATE")
    )
    merged_row = F.coalesce(incoming_row, current_row)
    return joined.select(
        *keys,
        action.alias("action"),
        *(merged_row[name].alias(name) for name in value_columns),
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows unchanged, with a lazy assertion that fails the job on duplicate keys."""
    first_values = [
        F.expr(f"first({quoted(name)}) AS {quoted(name)}")
        for name in df.columns
        if name not in keys
    ]
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"), *first_values)
    error_message = F.concat(
        F.lit("Several incoming rows have the key "), F.to_json(F.struct(*keys))
    )
    return project(
        key_counts.filter(F.assert_true(F.col("_rows") == 1, error_message).isNull()),
        df.columns,
    )


def upsert(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    *,
    broadcast_keys: bool = False,
) -> DataFrame:
    """Insert or fully replace the row for each incoming key, including null values, and keep all other rows.

    Duplicate incoming keys fail the job; use :func:`upsert_latest` to deduplicate them instead. With
    ``broadcast_keys``, the incoming keys are broadcast to avoid shuffling ``current``.
    """
    incoming_keys = incoming.select(*keys)
    unchanged = current.join(
        F.broadcast(incoming_keys) if broadcast_keys else incoming_keys,
        list(keys),
        "left_anti",
    )
    return project(
        unchanged.unionByName(require_unique(incoming, keys)), current.columns
    )


def upsert_latest(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Like :func:`upsert`, but keep the latest row per key from either side, regardless of arrival order."""
    incoming_keys = incoming.select(*keys).distinct()
    candidates = current.join(incoming_keys, list(keys), "left_semi").unionByName(
        incoming
    )
    unchanged = current.join(incoming_keys, list(keys), "left_anti")
    return project(
        unchanged.unionByName(latest_per_key(candidates, keys, version_column)),
        current.columns,
    )


def merge_scd2(
    history: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    date_column: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Merge later versions, at most one per key and ``date_column`` value, into an SCD Type 2 history.

    A change in a tracked column closes the current row and opens a new one. Closed rows pass through without a
    shuffle. Versions dated on or before the start of a key's current row are ignored, so the merge is idempotent.
    """
    current = history.filter("is_current").select(
        *keys, "valid_from", *tracked_columns, F.lit(True).alias("_stored")
    )
    incoming = versions.select(
        *keys,
        F.col(date_column).alias("valid_from"),
        *tracked_columns,
        F.lit(False).alias("_stored"),
    )
    current_valid_from = F.max(F.when(F.col("_stored"), F.col("valid_from"))).over(
        Window.partitionBy(*keys)
    )
    timeline = (
        current.unionByName(incoming)
        .withColumn("_opened", current_valid_from)
        .filter(
            F.col("_stored")
            | F.isnull("_opened")
            | (F.col("valid_from") > F.col("_opened"))
        )
    )
    periods = build_validity_periods(timeline, keys, "valid_from", tracked_columns)
    return history.filter(~F.col("is_current")).unionByName(
        periods.withColumn("is_current", F.isnull("valid_to"))
    )


def add_to_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``increments`` to the existing totals by key. Null keys are grouped like any other value."""
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in totals.dtypes
        if name not in keys
    ]
    return (
        totals.unionByName(increments).groupBy(*keys).agg(*sums).select(*totals.columns)
    )
