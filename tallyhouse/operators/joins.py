"""Many-to-one lookup joins that handle heavily skewed join keys."""

import heapq
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.operators.schema import quoted
from tallyhouse.operators.sizing import (
    is_large_row_count,
    can_broadcast,
    get_required_partition_count,
)
from tallyhouse.session import materialize

JoinKeys = str | Sequence[str] | Mapping[str, str]

# Salting pays off for keys with at least 10,000 rows. Such a key is expected 100 times in the sample; the
# threshold is half that so sampling variance does not hide it.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 50
# Enough salts per task to distribute a hot key evenly across all tasks.
_SALTS_PER_TASK = 16
_MAX_BROADCAST_KEYS = 1_000_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    where: Column | None = None,
    found: str | None = None,
) -> DataFrame:
    """Enrich ``df`` with the columns of matching rows in ``lookup_df``. Null keys never match.

    ``on`` names the join keys, or maps their names in ``df`` to those in ``lookup_df``; the result keeps the keys
    from ``df``. ``where`` is an additional join condition, and ``found`` names a boolean column that flags matches.

    No join hints are used: Spark broadcasts ``lookup_df`` if it is small enough and shuffles both sides otherwise.
    Adaptive query execution (AQE) splits skewed partitions only if both exchanges are exclusive to the join,
    which is not the case when it shares its partitioning with an upstream or downstream aggregate. Joining on
    derived copies of the keys prevents that reuse.
    """
    key_map = _normalize_join_keys(on)
    aliases = {f"_row_key_{i}": f"_parent_key_{i}" for i in range(len(key_map))}
    for (left, right), (left_alias, right_alias) in zip(
        key_map.items(), aliases.items()
    ):
        df = df.withColumn(left_alias, _opaque_column(left))
        lookup_df = lookup_df.withColumn(right_alias, _opaque_column(right))
    key_condition = F.expr(
        " AND ".join(f"{left} = {right}" for left, right in aliases.items())
    )
    joined = df.join(
        lookup_df.drop(*key_map.values()),
        key_condition if where is None else key_condition & where,
        how,
    )
    if found:
        joined = joined.withColumn(found, F.isnotnull("_parent_key_0"))
    return joined.drop(*aliases, *aliases.values())


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str,
    *,
    spread_by: str,
    source: DataFrame | None = None,
    where: Column | None = None,
    once: bool = False,
) -> DataFrame:
    """Join like :func:`lookup`, salting hot keys, for lookup tables that are too large to broadcast.

    Each hot key, including null, gets salts in proportion to its row count. Its rows are distributed by a hash of
    ``spread_by``, and only lookup rows for hot keys are replicated. Unlike AQE, this uses row counts rather than
    compressed bytes and works at any size. Keys are sampled from ``df``, or from ``source``, an upstream DataFrame that
    is cheaper to scan. The sample affects only the distribution of work and the partition count, never the result.

    With ``once``, ``df`` is deduplicated on the join keys and ``spread_by``, and ``lookup_df`` on the join keys.
    Deduplication reuses the join's shuffle and sort.
    """
    keys = list(_normalize_join_keys(on))
    join_key = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
    row_count, hot_keys = _estimate_key_skew(df if source is None else source, join_key)
    if hot_keys is not None:
        keys, num_salts = [*keys, "_salt"], F.coalesce("_salts", F.lit(1))
        df, lookup_df = (
            side.join(hot_keys, join_key.eqNullSafe(F.col("_hot_key")), "left")
            for side in (df, lookup_df)
        )
        df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), num_salts)).drop(
            *hot_keys.columns
        )
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).drop(*hot_keys.columns)
    if num_partitions := get_required_partition_count(df.sparkSession, row_count):
        df, lookup_df = (
            side.repartition(num_partitions, *keys) for side in (df, lookup_df)
        )
    if once:
        df, lookup_df = (
            side if num_partitions else side.repartition(*keys)
            for side in (df, lookup_df)
        )
        df, lookup_df = _deduplicate_by_sort(
            df, [*keys, spread_by]
        ), _deduplicate_by_sort(lookup_df, keys)
    aliases = {name: f"_parent_key_{i}" for i, name in enumerate(keys)}
    key_conditions = [F.col(left) == F.col(right) for left, right in aliases.items()]
    joined = df.join(
        lookup_df.withColumnsRenamed(aliases),
        key_conditions if where is None else [*key_conditions, where],
        how,
    )
    return joined.drop("_salt", *aliases.values())


def adaptive_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    source: DataFrame | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Look up a few numeric columns, choosing a join strategy that keeps task size bounded as ``df`` grows.

    Counts ``df``, or ``source``, a cheaper DataFrame with the same keys. Small inputs use a plain :func:`lookup`.
    Otherwise ``lookup_df`` is materialized and counted too: it is broadcast up to a fixed limit and joined with
    :func:`salted_lookup` above it.
    """
    if not is_large_row_count((df if source is None else source).count()):
        return lookup(df, lookup_df, on, how, where=where)
    materialized = materialize(lookup_df)
    if can_broadcast(df.sparkSession, materialized.count(), len(materialized.columns)):
        return lookup(df, F.broadcast(materialized), on, how, where=where)
    return salted_lookup(
        df, materialized, on, how, spread_by=spread_by, source=source, where=where
    )


def is_valid_on(date_column: str) -> Column:
    """Return a predicate for ``valid_from <= date_column < valid_to``, where a null ``valid_to`` is open-ended."""
    return (F.col("valid_from") <= F.col(date_column)) & (
        F.isnull("valid_to") | (F.col(date_column) < F.col("valid_to"))
    )


def lookup_as_of(
    df: DataFrame, periods: DataFrame, on: JoinKeys, date_column: str, how: str = "left"
) -> DataFrame:
    """Join each row to the version of its key that was valid on ``date_column`` (a point-in-time join).

    ``periods`` has non-overlapping ``[valid_from, valid_to)`` intervals per key, with a null ``valid_to`` for an
    open-ended interval. A key has at most one interval per calendar day, which bounds the work per row.
    """
    return lookup(df, periods, on, how, where=is_valid_on(date_column)).drop(
        "valid_from", "valid_to"
    )


def flatten_hierarchy(
    leaves: DataFrame, *levels: tuple[DataFrame, JoinKeys]
) -> DataFrame:
    """Join each leaf to all its ancestors, nearest first. Leaves with a missing ancestor are dropped."""
    return reduce(lambda df, level: lookup(df, *level, "inner"), levels, leaves)


def build_range_filter(df: DataFrame, column: str, most_ranges: int = 8) -> Column:
    """Build a predicate of at most ``most_ranges`` ranges that cover all non-null values of ``column`` in ``df``.

    Applying it to the other side of a join never drops a match. For values that increase over time, such as ids,
    Parquet statistics then let the scan skip nearly all historical data. Integer ranges are split at the widest
    gaps, so that a single old id does not force a scan of everything after it.
    """
    is_integer = isinstance(df.select(column).schema[0].dataType, IntegralType)
    numeric_value = F.col(column).cast("double")
    # Log-scale buckets group values within about 1% of each other, giving fewer than 9,000 buckets.
    bucket = F.floor(F.asinh(numeric_value) * 100) if is_integer else F.lit("all")
    bucket_bounds = (
        df.filter(F.isnotnull(column))
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    ranges = sorted((min_value, max_value) for _, min_value, max_value in bucket_bounds)
    if not ranges:
        return F.lit(False)
    widest_gaps = heapq.nlargest(
        most_ranges - 1,
        range(1, len(ranges)),
        key=lambda i: ranges[i][0] - ranges[i - 1][1],
    )
    segments = pairwise([0, *sorted(widest_gaps), len(ranges)])
    return reduce(
        or_,
        (
            F.col(column).between(ranges[start][0], ranges[end - 1][1])
            for start, end in segments
        ),
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _estimate_key_skew(df: DataFrame, key: Column) -> tuple[int, DataFrame | None]:
    """Return the estimated row count and a DataFrame of each ``_hot_key`` with its salt count, ``_salts``.

    The DataFrame has a broadcast hint if it is small enough, and is ``None`` if there are no hot keys.
    """
    spark = df.sparkSession
    key_counts = (
        df.select(key.alias("_hot_key"))
        .sample(fraction=_SAMPLE_FRACTION, seed=0)
        .groupBy("_hot_key")
        .count()
    )
    sample_size, max_key_count = key_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    row_count = round(sample_size / _SAMPLE_FRACTION)
    if max_key_count < _MIN_SAMPLED_ROWS:
        return row_count, None
    num_partitions = get_required_partition_count(spark, row_count) or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    frequent_keys = key_counts.filter(F.col("count") >= _MIN_SAMPLED_ROWS)
    hot_keys = materialize(
        frequent_keys.select(
            "_hot_key",
            F.least("count", F.lit(_SALTS_PER_TASK * num_partitions)).alias("_salts"),
        )
    )
    return row_count, (
        F.broadcast(hot_keys) if hot_keys.count() <= _MAX_BROADCAST_KEYS else hot_keys
    )


def _deduplicate_by_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys`` by sorting, so sort-merge join tasks avoid the hash tables of ``dropDuplicates``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(keys[-1]))
    return df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def _normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def _opaque_column(name: str) -> Column:
    """Wrap a column in an identity expression that the query planner does not trace back to the column."""
    return F.expr(f"greatest({quoted(name)}, {quoted(name)})")
