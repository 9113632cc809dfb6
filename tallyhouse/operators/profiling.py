"""Column profiling functions, each computing exact statistics in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.schema import create_labels_df


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name`` with the table's ``row_count`` and the column's ``null_count``."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        *(F.count_if(F.isnull(name)).alias(name) for name in columns)
    )
    return counts.unpivot(
        "row_count", list(columns), "column_name", "null_count"
    ).select("column_name", "row_count", "null_count")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, distinct count, top value frequency and string length statistics.

    Each column has its own grouping set, so values keep their native type and are pre-aggregated before the shuffle.
    """
    columns = df.columns
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    column_name = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in columns))
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        column_name.alias("_column"), F.count("*").alias("_rows")
    )
    value_stats = value_counts.select(
        F.col("_column").alias("column_name"),
        F.col("_rows").alias("rows"),
        F.array_contains(F.array(*(F.isnotnull(name) for name in columns)), True).alias(
            "has_value"
        ),
        F.coalesce(
            *(F.length(name) for name in string_columns), F.lit(None).cast("int")
        ).alias("length"),
    )
    has_value = F.col("has_value")
    count = F.col("rows")
    column_labels = create_labels_df(
        df.sparkSession, ["column_name"], [[name] for name in columns]
    )
    profile = (
        union_all([value_stats, column_labels])
        .groupBy("column_name")
        .agg(
            total(count).alias("row_count"),
            total(F.when(~has_value, count)).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.zeroifnull(F.max(F.when(has_value, count))).alias("top_count"),
            total(F.when(F.col("length") == 0, count)).alias("empty_count"),
            F.max("length").alias("max_length"),
        )
    )
    return profile.withColumn(
        "empty_count",
        F.when(F.col("column_name").isin(string_columns), F.col("empty_count")),
    )
