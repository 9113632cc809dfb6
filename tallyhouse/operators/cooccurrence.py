"""Item co-occurrence analysis over baskets.

All functions take distinct ``(basket, item)`` rows, scan them multiple times, and return exact results for any
basket size. The item-to-item graph is quadratic in basket size, so its edges are enumerated only when they are
the output, and even then an item's largest baskets are skipped.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup, adaptive_lookup
from tallyhouse.operators.ranking import with_running_totals, top_n_per_group
from tallyhouse.operators.sizing import get_default_partition_count
from tallyhouse.session import materialize, temporary_setting

_TILE_SIDE = 64
_ITEMS_PER_SLICE = 1024
_MEMBERS_PER_BLOCK = 5_000_000
_JOINS_SHUFFLE_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def generate_tiled_pairs(
    basket_items: DataFrame, tile_side: int = _TILE_SIDE
) -> DataFrame:
    """Generate all pairs ``item_a < item_b`` in each ``basket``, for results that need explicit pairs.

    A basket's items are hashed into blocks of about ``tile_side`` items, and each pair of blocks forms one group
    (a tile). A task holds at most two blocks at a time, so large baskets are distributed across the cluster.
    """
    basket_sizes = basket_items.groupBy("basket").count().filter("count > 1")
    sized = lookup(basket_items, basket_sizes, "basket", "inner").withColumn(
        "blocks", F.ceil(F.col("count") / tile_side)
    )
    own_block = F.col("own")
    other_block = F.col("other")
    tiles = (
        sized.withColumn("own", F.pmod(F.xxhash64("item"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy(
            "basket",
            F.least(own_block, other_block).alias("row"),
            F.greatest(own_block, other_block).alias("column"),
        )
        .agg(
            F.collect_list(F.when(own_block <= other_block, F.col("item"))).alias(
                "row_items"
            ),
            F.collect_list(F.when(own_block >= other_block, F.col("item"))).alias(
                "column_items"
            ),
        )
    )
    pairs = tiles.withColumn("x", F.explode("row_items")).withColumn(
        "y", F.explode("column_items")
    )
    return pairs.filter(
        (F.col("row") != F.col("column")) | (F.col("x") < F.col("y"))
    ).select(
        "basket",
        F.least("x", "y").alias("item_a"),
        F.greatest("x", "y").alias("item_b"),
    )


def find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets.

    ``pair_baskets`` is the pair's support count; ``baskets_a`` and ``baskets_b`` are the support counts of its items.

    Items below the minimum support are pruned. With baskets ordered by size, a frequent pair's smallest shared basket
    cannot be among either item's ``min_support - 1`` largest. Each item therefore defers up to that many large baskets
    during candidate generation, and they are added to the candidates' counts afterwards. A large basket thus has
    linear cost, unless its items also appear in enough baskets that are even larger.
    """
    sized = lookup(
        basket_items,
        basket_items.groupBy("basket").agg(F.count("*").alias("size")),
        "basket",
    )
    sort_key = F.struct("size", "basket")
    deferred = materialize(
        top_n_per_group(
            sized.filter(_is_large_basket()),
            ["item"],
            [sort_key.desc()],
            min_support - 1,
            "n",
        )
    )
    deferred_by_item = deferred.groupBy("item").agg(
        F.min(sort_key).alias("cut"), F.collect_list("basket").alias("aside")
    )
    item_counts = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )
    frequent_items = materialize(item_counts.join(deferred_by_item, "item", "left"))

    eligible = lookup(
        basket_items.join(deferred, ["basket", "item"], "left_anti"),
        frequent_items,
        "item",
        "left_semi",
    )
    pairs = generate_tiled_pairs(eligible).groupBy("item_a", "item_b").count()
    for side in "ab":
        item_stats = frequent_items.toDF(
            *(f"{name}_{side}" for name in frequent_items.columns)
        )
        pairs = lookup(pairs, item_stats, f"item_{side}", "inner")

    # Any shared basket not yet counted was deferred by the item with the lower cutoff.
    a_has_lower_cutoff = F.isnull("cut_b") | (F.col("cut_a") <= F.col("cut_b"))
    candidates = pairs.withColumns(
        {
            "uncounted": F.coalesce(
                F.when(a_has_lower_cutoff, F.col("aside_a")).otherwise(
                    F.col("aside_b")
                ),
                F.array(),
            ),
            "item": F.when(a_has_lower_cutoff, F.col("item_b")).otherwise(
                F.col("item_a")
            ),
        }
    ).filter(F.col("count") + F.array_size("uncounted") >= min_support)
    probes = candidates.withColumn("basket", F.explode_outer("uncounted"))
    return (
        lookup(
            probes,
            sized.filter(_is_large_basket()),
            ["basket", "item"],
            found="is_shared",
        )
        .groupBy("item_a", "item_b", "count", "baskets_a", "baskets_b")
        .agg((F.col("count") + F.count_if("is_shared")).alias("pair_baskets"))
        .filter(F.col("pair_baskets") >= min_support)
        .select("item_a", "item_b", "pair_baskets", "baskets_a", "baskets_b")
    )


def filter_multi_item_baskets(basket_items: DataFrame) -> DataFrame:
    """Keep rows from baskets with at least two items and add the basket's ``size``."""
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    return lookup(basket_items, basket_sizes.filter("size > 1"), "basket", "inner")


def neighbour_counts(sized: DataFrame) -> DataFrame:
    """Count the distinct co-occurring items for each ``item`` in the output of :func:`filter_multi_item_baskets`.

    Baskets are unioned as 64-bit masks over a dense item index. Items in the same set of large baskets form an
    equivalence class, so those baskets are unioned once per class. Each item then adds the neighbours found only
    in its small baskets.
    """
    # Two independent 64-bit XOR checksums fingerprint a set of baskets without collecting it.
    signature = (
        F.bit_xor(F.when(_is_large_basket(), F.xxhash64(F.lit(seed), "basket"))).alias(
            seed
        )
        for seed in "ab"
    )
    classes = materialize(
        sized.groupBy("item").agg(F.struct(*signature).alias("class"))
    )
    indexed = with_running_totals(classes, [], ["class", "item"], {"items": F.lit(1)})
    # From here on, identify each class by its minimum item, which is much cheaper to shuffle than the checksums.
    labelled = lookup(
        indexed, classes.groupBy("class").agg(F.min("item").alias("delegate")), "class"
    )
    item_index = materialize(
        labelled.selectExpr("item", "delegate AS class", "items_before AS number")
    )
    basket_items = adaptive_lookup(sized, item_index, "item", spread_by="basket")

    num_slices = F.ceil(F.col("size") / _ITEMS_PER_SLICE)
    word_index = F.shiftright("number", 6)
    masks = materialize(
        basket_items.withColumns(
            {"word": word_index, "slice": F.pmod(F.xxhash64(word_index), num_slices)}
        )
        .groupBy("basket", "word", "slice")
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(number & 63 AS INT))")).alias("mask"))
    )

    def union_masks(df: DataFrame, *group_keys: str) -> DataFrame:
        sliced = df.withColumn("slice", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        words = lookup(sliced, masks, ["basket", "slice"], "inner")
        return words.groupBy(*group_keys, "word").agg(F.bit_or("mask").alias("mask"))

    representatives = basket_items.filter(
        _is_large_basket() & (F.col("item") == F.col("class"))
    )
    class_masks = materialize(
        union_masks(representatives, "class").withColumnRenamed("mask", "reached")
    )
    item_masks = union_masks(basket_items.filter(~_is_large_basket()), "item", "class")
    extra_bits = F.bit_count(
        F.col("mask").bitwiseAND(F.bitwise_not(F.zeroifnull("reached")))
    )
    extra_counts = (
        lookup(item_masks, class_masks, ["class", "word"])
        .groupBy("item")
        .agg(F.sum(extra_bits).alias("beyond"))
    )
    class_counts = class_masks.groupBy("class").agg(
        F.sum(F.bit_count("reached")).alias("within")
    )
    degree = F.zeroifnull("within") + F.zeroifnull("beyond") - 1
    return lookup(
        item_index.join(extra_counts, "item", "left"), class_counts, "class"
    ).select("item", degree.alias("neighbour_count"))


def page_rank(
    sized: DataFrame,
    iterations: int,
    damping: float,
    small_size: int = _ITEMS_PER_SLICE,
) -> DataFrame:
    """Compute item PageRank from the output of :func:`filter_multi_item_baskets`, weighted by co-occurrence count.

    Returns ``item``, ``total_weight`` (the sum of its edge weights) and ``score``; the scores sum to 1.

    Outflows are summed per basket, and each item receives its baskets' totals minus its own contribution, which is
    linear in the input rows. Baskets of up to ``small_size`` items are co-located and summed within their partition.
    Larger baskets stay distributed and are summed by a grouped aggregation.

    Small baskets are partitioned into blocks once and never reshuffled. Each iteration shuffles an item's outflow to
    the blocks containing it and gets one partial sum per block, however many of the block's baskets contain the item.
    """
    spark = sized.sparkSession
    is_small = F.col("size") <= small_size
    large_baskets = materialize(sized.filter(~is_small).select("basket", "item"))
    has_large_baskets = not large_baskets.isEmpty()
    small_baskets, num_blocks = _partition_into_blocks(
        sized.filter(is_small).select("basket", "item")
    )
    small_baskets.persist()
    try:
        item_blocks = (
            small_baskets.select("item", "block")
            .distinct()
            .groupBy("item")
            .agg(F.collect_list("block").alias("blocks"))
        )
        weights = sized.groupBy("item").agg(
            F.sum(F.col("size") - 1).alias("total_weight")
        )
        items = materialize(
            weights.join(item_blocks, "item", "left").withColumn(
                "blocks", F.sort_array("blocks")
            )
        )
        uniform_score = 1 / max(items.count(), 1)
        score = (
            (1 - damping) * uniform_score
            + damping * F.sum(F.col("pooled") - F.col("outflow"))
        ).alias("score")
        total_outflow = F.sum("outflow")

        scores = items.select("item", F.lit(uniform_score).alias("score"))
        for _ in range(iterations):
            outflows = items.join(scores, "item").selectExpr(
                "item", "score / total_weight AS outflow", "blocks"
            )
            block_outflows = outflows.select(
                "item", "outflow", F.explode("blocks").alias("block")
            ).repartition(num_blocks, "block")
            # A shuffle hash join preserves the existing sort order by basket.
            small_flows = small_baskets.join(
                block_outflows.hint("shuffle_hash"), ["block", "item"]
            )
            flows = small_flows.withColumn(
                "pooled", total_outflow.over(Window.partitionBy("block", "basket"))
            ).drop("block")
            if has_large_baskets:
                large_flows = lookup(large_baskets, outflows.drop("blocks"), "item")
                basket_totals = large_flows.groupBy("basket").agg(
                    total_outflow.alias("pooled")
                )
                flows = flows.unionByName(lookup(large_flows, basket_totals, "basket"))
            with temporary_setting(spark, _JOINS_SHUFFLE_BY_ALL_KEYS, "false"):
                scores = materialize(flows.groupBy("item").agg(score))
        return items.join(scores, "item").drop("blocks")
    finally:
        small_baskets.unpersist()


def _partition_into_blocks(basket_items: DataFrame) -> tuple[DataFrame, int]:
    """Assign each basket to a ``block``, with one block per partition, sorted by basket.

    Returns the repartitioned DataFrame and the number of blocks.
    """
    num_blocks = max(
        get_default_partition_count(basket_items.sparkSession),
        ceil(basket_items.count() / _MEMBERS_PER_BLOCK),
    )
    block_index = F.pmod(F.hash("basket"), F.lit(num_blocks))
    # Use each block's minimum basket as its id. Unlike the block indices, these ids all hash to different partitions.
    min_basket_ids = dict(
        basket_items.groupBy(block_index).agg(F.min("basket")).collect()
    )
    block_ids = F.array(
        *(
            F.lit(min_basket_ids.get(i)).cast(basket_items.schema["basket"].dataType)
            for i in range(num_blocks)
        )
    )
    partitioned = basket_items.withColumn("block", block_ids[block_index]).repartition(
        num_blocks, "block"
    )
    return partitioned.sortWithinPartitions("block", "basket"), num_blocks


def _is_large_basket() -> Column:
    """Return a predicate for baskets whose pairs span more than one tile."""
    return F.col("size") > _TILE_SIDE
