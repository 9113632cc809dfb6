"""Ranks and running totals over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialize


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a large group is never sent in full to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each named measure, add its sum over the group's preceding rows and over the whole group.

    The new columns are ``<name>_before`` and ``<name>_total``. ``order_by`` must not produce ties.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned evenly, and each
    partition is summed separately and offset by the preceding partitions. Range boundaries are sampled, so the
    partitioned data is materialized: a retried task must see the same partitions.
    """
    range_df = df.repartitionByRange(*group_by, *order_by)
    group_key = F.struct(F.lit(True).alias("_any"), *group_by)
    partitioned_df = materialize(
        range_df.withColumns({"_group": group_key, "_slice": F.spark_partition_id()})
    )

    group_window = Window.partitionBy("_group")
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    preceding_rows = partition_window.rowsBetween(Window.unboundedPreceding, -1)

    sums_df = partitioned_df.groupBy("_group", "_slice").agg(
        *(F.sum(col).alias(name) for name, col in measures.items())
    )
    offsets_df = sums_df.select(
        "_group",
        "_slice",
        *(
            F.zeroifnull(F.sum(name).over(preceding_partitions)).alias(f"{name}_before")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    running_totals = {
        f"{name}_before": F.col(f"{name}_before")
        + F.zeroifnull(F.sum(col).over(preceding_rows))
        for name, col in measures.items()
    }
    return (
        lookup(partitioned_df, offsets_df, ["_group", "_slice"], "inner")
        .withColumns(running_totals)
        .drop("_group", "_slice")
    )


def rank_descending(
    df: DataFrame, group_by: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add a rank: 1 plus the number of rows in the group with a greater value. Keys and values must not be null.

    Ties are aggregated before sorting, so a very frequent value does not cause skew.
    """
    df = materialize(df)
    counts_df = df.groupBy(*group_by, value_col).count()
    cumulative_df = with_running_totals(
        counts_df, group_by, [F.desc(value_col)], {"rows": F.col("count")}
    )
    ranks_df = cumulative_df.select(
        *group_by, value_col, (F.col("rows_before") + 1).alias(rank_col)
    )
    return lookup(df, ranks_df, [*group_by, value_col], "inner")


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add an exact quantile score from 1 to ``levels`` for each named measure; ties get the same score.

    Among n rows, a row whose value exceeds that of w others scores ``1 + floor(levels * w / n)``. Only the minimum
    value for each score is collected, and rows are scored against these thresholds without a join.
    """
    df = materialize(df)
    values_df = df.select(*(col.alias(name) for name, col in measures.items()))
    counts_df = (
        values_df.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    thresholds = (
        with_running_totals(counts_df, ["measure"], ["value"], {"rows": F.col("count")})
        .groupBy(
            "measure",
            F.expr(f"1 + {levels} * rows_before div rows_total").alias("score"),
        )
        .agg(F.min("value").alias("least"))
        .collect()
    )
    scores = dict.fromkeys(measures, F.lit(1))
    for name, score, min_value in sorted(thresholds):
        scores[name] = F.when(measures[name] >= min_value, score).otherwise(
            scores[name]
        )
    return df.withColumns(scores)
