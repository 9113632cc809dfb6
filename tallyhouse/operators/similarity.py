"""String similarity self-join on edit distance, without an all-pairs comparison.

Split the shorter of two strings into ``k + 1`` segments. If the strings are within ``k`` edits, at least one segment
appears unchanged in the other at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011).
Only strings that share a segment bucket therefore need to be compared.

A frequent segment, such as the legal suffix of a company name, would produce an oversized bucket. Removing the
unchanged segment from two similar strings preserves their distance, so oversized buckets are split recursively
on the remainders until they are small enough or the remainders are too short to split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cooccurrence import generate_tiled_pairs
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.session import materialize


def find_similar_pairs(
    df: DataFrame, max_edits: int, comparisons_per_entry: int = 32
) -> DataFrame:
    """Find pairs of rows in the same ``block`` whose ``text`` differs by at most ``max_edits`` code point edits.

    ``df`` must have a unique ``id``, a ``block`` and a ``text``, all non-null. The result has ``id_a < id_b``,
    ``block`` and ``edit_distance``. A bucket that needs more than ``comparisons_per_entry`` comparisons per
    entry is split; this only affects performance.
    """
    df = materialize(df.select("id", "block", "text"))
    texts_df = materialize(
        df.groupBy("block", "text").agg(F.min("id").alias("spelling"))
    )
    id_map_df = materialize(
        lookup(df, texts_df, ["block", "text"], "inner").select("spelling", "id")
    )

    candidates_df = _generate_candidate_pairs(
        texts_df, max_edits, comparisons_per_entry
    )
    candidates_df = lookup(
        candidates_df,
        texts_df.toDF("block", "text_a", "spelling_a"),
        "spelling_a",
        "inner",
    )
    candidates_df = lookup(
        candidates_df,
        texts_df.drop("block").toDF("text_b", "spelling_b"),
        "spelling_b",
        "inner",
    )
    fuzzy_df = candidates_df.withColumn(
        "edit_distance", F.levenshtein("text_a", "text_b", max_edits)
    )
    fuzzy_df = fuzzy_df.filter(F.col("edit_distance") > 0)
    for side in "ab":
        fuzzy_df = lookup(
            fuzzy_df,
            id_map_df.toDF(f"spelling_{side}", f"item_{side}"),
            f"spelling_{side}",
            "inner",
        )

    exact_df = lookup(
        generate_tiled_pairs(id_map_df.toDF("basket", "item")),
        texts_df,
        {"basket": "spelling"},
        "inner",
    )
    return union_all([fuzzy_df, exact_df.withColumn("edit_distance", F.lit(0))]).select(
        F.least("item_a", "item_b").alias("id_a"),
        F.greatest("item_a", "item_b").alias("id_b"),
        "block",
        "edit_distance",
    )


def _generate_candidate_pairs(
    texts_df: DataFrame, max_edits: int, comparisons_per_entry: int
) -> DataFrame:
    """Generate candidate pairs of distinct strings, including every pair in a block within ``max_edits``.

    Each string gets one entry as the shorter side of a pair, and one as the longer side for every possible
    length difference (``surplus``).
    """
    sides = [(False, 0), *((True, length_diff) for length_diff in range(max_edits + 1))]
    side_array = F.array(
        *(
            F.struct(F.lit(is_longer).alias("is_longer"), F.lit(n).alias("surplus"))
            for is_longer, n in sides
        )
    )
    shorter_length = F.length("rest") - F.col("surplus")
    entries_df = (
        texts_df.select(
            "spelling", "block", F.col("text").alias("rest"), F.inline(side_array)
        )
        .filter(shorter_length >= 0)
        .withColumn("bucket", F.xxhash64("block", shorter_length))
    )

    shorter_count = F.count_if(~F.col("is_longer")).cast("double")
    longer_count = F.count_if("is_longer")
    can_split = F.min(shorter_length) > max_edits
    is_oversized = can_split & (
        shorter_count * longer_count
        > comparisons_per_entry * (shorter_count + longer_count)
    )

    candidate_dfs = []
    while True:
        entries_df = materialize(_bucket_by_segment(entries_df, max_edits))
        oversized_df = materialize(
            entries_df.groupBy("bucket")
            .agg(is_oversized.alias("is_crowded"))
            .filter("is_crowded")
        )
        candidate_dfs.append(
            _compare(lookup(entries_df, oversized_df, "bucket", "left_anti"), max_edits)
        )
        if oversized_df.isEmpty():
            return union_all(candidate_dfs).distinct()
        entries_df = _strip_common_affixes(
            lookup(entries_df, oversized_df, "bucket", "left_semi")
        )


def _bucket_by_segment(entries_df: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to a bucket for every segment it may share, removing that segment from its text.

    At least one unchanged segment, with zero-based index ``part``, has at most ``part`` edits before it and the
    remaining edits after it, which bounds its shift in the longer string.
    """
    index = F.col("part")
    length_diff = F.col("surplus")
    remainder = F.col("rest")
    start = F.col("start")
    edits_after = max_edits - index
    shifts = F.sequence(
        F.greatest(-index, length_diff - edits_after),
        F.least(index, length_diff + edits_after),
    )
    begin, end = (
        F.floor((F.length(remainder) - length_diff) * n / (max_edits + 1)).cast("int")
        for n in (index, index + 1)
    )
    segments_df = (
        entries_df.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn(
            "shift",
            F.explode(F.when(F.col("is_longer"), shifts).otherwise(F.array(F.lit(0)))),
        )
        .withColumns({"start": begin + F.col("shift"), "width": end - begin})
        .filter((start >= 0) & (start + F.col("width") <= F.length(remainder)))
    )
    return segments_df.select(
        "spelling",
        "is_longer",
        "surplus",
        F.xxhash64("bucket", index, F.substr(remainder, start + 1, "width")).alias(
            "bucket"
        ),
        F.concat(
            F.left(remainder, start), F.substr(remainder, start + F.col("width") + 1)
        ).alias("rest"),
    )


def _strip_common_affixes(entries_df: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all strings in a bucket, which preserves edit distances.

    The common prefix of all strings equals the common prefix of the first and last in sort order.
    """

    def common_prefix_length(text: Column) -> Column:
        char_matches = F.zip_with(
            F.split(F.min(text), ""),
            F.split(F.max(text), ""),
            lambda a, b: a.eqNullSafe(b),
        )
        return (
            F.array_position(F.array_append(char_matches, False), False).cast("int") - 1
        )

    remainder = F.col("rest")
    prefix_len = F.col("head")
    suffix_len = F.col("tail")
    affixes_df = entries_df.groupBy("bucket").agg(
        common_prefix_length(remainder).alias("head"),
        common_prefix_length(F.reverse(remainder)).alias("tail"),
        F.min(F.length(remainder) - F.col("surplus")).alias("room"),
    )
    affixes_df = affixes_df.withColumn("head", F.least(prefix_len, "room")).withColumn(
        "tail", F.least(suffix_len, F.col("room") - prefix_len)
    )
    stripped = F.substr(
        remainder, prefix_len + 1, F.length(remainder) - prefix_len - suffix_len
    )
    return (
        lookup(entries_df, affixes_df, "bucket", "inner")
        .withColumn("rest", stripped)
        .select(*entries_df.columns)
    )


def _compare(entries_df: DataFrame, max_edits: int) -> DataFrame:
    shorter_df = (
        entries_df.filter("NOT is_longer")
        .select("bucket", "spelling", "rest")
        .toDF("bucket", "other", "other_rest")
    )
    is_canonical_order = (F.col("surplus") > 0) | (F.col("other") < F.col("spelling"))
    is_match = is_canonical_order & (
        F.levenshtein("rest", "other_rest", max_edits) >= 0
    )
    matches_df = lookup(
        entries_df.filter("is_longer"), shorter_df, "bucket", "inner", where=is_match
    )
    return matches_df.select(
        F.col("other").alias("spelling_a"), F.col("spelling").alias("spelling_b")
    )
