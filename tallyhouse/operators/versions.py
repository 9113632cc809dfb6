"""Operators for versioned tables: deduplication, validity periods and change detection.

The window functions here expect at most one row per key and day. Their partition size is then bounded by the
number of days, regardless of how many duplicates were delivered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.schema import project, quoted
from tallyhouse.operators.sizing import can_broadcast

_BITMAP_WORDS = 2**20


def deduplicate_wide_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like ``dropDuplicates``, shuffling only possible duplicates. For wide rows that are cheap to reread.

    Keys are counted separately, and each duplicate key sets a bit in a broadcast bitmap of bounded size. A row
    whose bit is unset is unique. Hash collisions cause extra shuffling but do not change the result.
    """
    if not can_broadcast(df.sparkSession, _BITMAP_WORDS, width=2):
        return df.dropDuplicates(list(keys))
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))})"
    word_index = F.expr(f"pmod(shiftright({hash_expr}, 6), {_BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, CAST({hash_expr} & 63 AS INT))")
    duplicate_keys_df = (
        df.groupBy(*keys).agg(F.count("*").alias("_copies")).filter("_copies > 1")
    )
    bitmap_df = duplicate_keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    is_unique = F.zeroifnull("_bits").bitwiseAND(bit_mask) == 0
    unique_df, candidates_df = (
        joined_df.filter(cond).drop(*bitmap_df.columns)
        for cond in (is_unique, ~is_unique)
    )
    return unique_df.unionByName(candidates_df.dropDuplicates(list(keys)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the greatest ``order_col`` for each key. Nulls are not filled from older rows.

    Uses an aggregation, so duplicates are combined before the shuffle and unused columns are pruned.
    """
    value_cols = (quoted(name) for name in df.columns if name not in keys)
    latest_exprs = [
        F.expr(f"max_by({name}, {quoted(order_col)}) AS {name}") for name in value_cols
    ]
    return project(df.groupBy(*keys).agg(*latest_exprs), df.columns)


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse dated versions into contiguous validity periods in which the tracked values are unchanged.

    The result has the keys, ``valid_from``, the exclusive ``valid_to`` (null for the last period) and the
    tracked columns. Comparisons are null-safe.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    values = F.struct(*tracked_cols)
    changes_df = df.withColumn(
        "_opens", ~values.eqNullSafe(F.lag(values).over(window))
    ).filter("_opens")
    return changes_df.select(
        *keys,
        F.col(date_col).alias("valid_from"),
        F.lead(date_col).over(window).alias("valid_to"),
        *tracked_cols,
    )


def build_change_log(
    df: DataFrame, keys: Sequence[str], date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, day and changed tracked column, with the previous and new values as strings."""
    values = F.array(*(F.col(name).cast("string") for name in tracked_cols))
    lagged_df = df.select(
        *keys,
        date_col,
        F.lit(list(tracked_cols)).alias("column_name"),
        F.lag(values)
        .over(Window.partitionBy(*keys).orderBy(date_col))
        .alias("old_value"),
        values.alias("new_value"),
    )
    exploded_df = lagged_df.select(
        *keys, date_col, F.inline(F.arrays_zip("column_name", "old_value", "new_value"))
    )
    return exploded_df.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the keys that were ``added``, ``deleted`` or ``changed`` between two snapshots with unique keys.

    ``changed_columns`` lists the differing columns of a changed key in ascending order.
    """
    before, after = F.col("_before"), F.col("_after")
    joined_df = old_df.select(*keys, F.struct(*compare_cols).alias("_before")).join(
        new_df.select(*keys, F.struct(*compare_cols).alias("_after")),
        list(keys),
        "full",
    )
    changed_cols = [
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in sorted(compare_cols)
    ]
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "deleted")
        .otherwise("changed")
    )
    return joined_df.filter(~before.eqNullSafe(after)).select(
        *keys,
        change_type.alias("change_type"),
        F.when(change_type == "changed", F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )
