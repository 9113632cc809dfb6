"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only native Spark expressions.

The shard depends only on the key and the shard count, so no hash ring or lookup table is needed. Growing from ``n``
to ``n + 1`` shards moves ``1 / (n + 1)`` of the keys, all of them to the new shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1
# A key averages about ln(num_shards) <= 22 jumps. Exceeding this limit (probability below 1e-50) raises an error.
_MAX_JUMPS = 128
_SLICES_PER_TASK = 8


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a consecutive zero-based index within the shard.

    Slots are ordered by a hash of ``key`` and ``tie_break``, giving each shard a deterministic pseudorandom order.
    Rows that tie on all of these columns get adjacent slots; pass ``tie_break`` when keys are not unique. Null keys
    are treated like any other key, and empty input produces empty output.

    To avoid numbering a whole shard in one task, each shard is split into slices by the leading bits of that hash,
    and each slice is offset by the row count of the preceding slices. The counts come from a separate scan of only
    the named columns, so ``df`` must be deterministic. The full rows are shuffled once.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = shard_for_key(key, num_shards)
    sort_key = F.xxhash64(F.lit("slot"), key, *tie_break)
    slice_bits = max((num_partitions * _SLICES_PER_TASK // num_shards).bit_length(), 1)
    sharded = df.select(
        F.struct("*"), shard, F.shiftright(sort_key, 64 - slice_bits), sort_key
    )
    sharded = sharded.toDF("row", "shard", "slice", "order")

    preceding_slices = (
        Window.partitionBy("shard")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_slot = F.zeroifnull(F.sum("count").over(preceding_slices)).alias("first_slot")
    offsets = (
        sharded.groupBy("shard", "slice").count().select("shard", "slice", first_slot)
    )

    slice_window = Window.partitionBy("shard", "slice").orderBy(
        "order", *(F.col("row")[c] for c in (key, *tie_break))
    )
    numbered = sharded.withColumn("number", F.row_number().over(slice_window)).join(
        offsets, ["shard", "slice"]
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("first_slot") + F.col("number") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, folder: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet table, partitioned by shard, files sorted by slot."""
    assign_shards(df, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(folder)


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard, from 0 to ``num_shards - 1``, for a key of any type."""
    return jump_hash(F.xxhash64(key), num_shards)


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Compute the jump consistent hash of a 64-bit seed: jump by random factors and return the last shard in range."""
    if not 0 < num_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    def next_state(high: Column, low: Column, shard: Column) -> Column:
        return F.struct(*_next_random(high, low), shard.alias("shard"))

    def next_shard(state: Column) -> Column:
        return F.floor(
            (state["shard"] + 1) * (float(2**31) / (F.shiftright(state["high"], 1) + 1))
        )

    def jump(state: Column, _: Column) -> Column:
        return F.when(
            next_shard(state) < num_shards,
            next_state(state["high"], state["low"], next_shard(state)),
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        return F.when(
            next_shard(state) >= num_shards, state["shard"].cast("int")
        ).otherwise(F.raise_error("Too many jumps."))

    initial_state = next_state(
        F.shiftrightunsigned(seed, 32),
        seed.bitwiseAND(_LOW_32_MASK),
        F.lit(0).cast("long"),
    )
    jumps = F.array_repeat(F.lit(0), min(num_shards - 1, _MAX_JUMPS))
    return F.aggregate(jumps, initial_state, jump, finalize)


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * _MULTIPLIER + 1`` modulo ``2 ** 64`` on the state's 32-bit halves.

    ANSI mode raises on overflow. Treating the multiplier's low half as signed keeps every product within a long.
    """
    multiplier_high = (_MULTIPLIER + 2**31) >> 32
    multiplier_low = _MULTIPLIER - (multiplier_high << 32)
    next_low = low * multiplier_low + 1
    next_high = (
        high * multiplier_low + low * multiplier_high + F.shiftright(next_low, 32)
    )
    return next_high.bitwiseAND(_LOW_32_MASK).alias("high"), next_low.bitwiseAND(
        _LOW_32_MASK
    ).alias("low")
