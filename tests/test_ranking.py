"""Test that the distributed ranking operators match standard window functions over each full group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import (
    with_quantile_scores,
    rank_descending,
    with_running_totals,
)
from tallyhouse.operators.series import fill_periods
from tests.comparing import collect_sorted_rows


@pytest.fixture
def rows(spark, configure):
    """Force many shuffle partitions and return skewed rows: half are in one group and a third share one value."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    return spark.range(600).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, nullif(id % 7, 3)) AS g",
        "IF(id % 3 = 0, 5, hash(id) % 40) AS v",
    )


@pytest.mark.parametrize("group_by", [[], ["g"]])
def test_running_totals(rows, group_by):
    window = Window.partitionBy(*group_by)
    sum_before = F.sum("v").over(window.orderBy(F.desc("v"), "id")) - F.col("v")
    actual_df = with_running_totals(
        rows, group_by, [F.desc("v"), "id"], {"sum": F.col("v")}
    )
    assert collect_sorted_rows(
        actual_df, "id", "sum_before", "sum_total"
    ) == collect_sorted_rows(rows.select("id", sum_before, F.sum("v").over(window)))


def test_ties_share_a_rank(rows):
    rows = rows.dropna()
    expected_df = rows.select(
        "id", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v")))
    )
    assert collect_sorted_rows(
        rank_descending(rows, ["g"], "v", "rank"), "id", "rank"
    ) == collect_sorted_rows(expected_df)


def test_quantile_scores_count_strictly_lower_values(rows):
    scored_rows = with_quantile_scores(
        rows, {"up": F.col("v"), "down": -F.col("v")}, levels=5
    ).collect()
    for row in scored_rows:
        assert row.up == 1 + 5 * sum(other.v < row.v for other in scored_rows) // len(
            scored_rows
        )
        assert row.down == 1 + 5 * sum(other.v > row.v for other in scored_rows) // len(
            scored_rows
        )


def test_fill_periods_zero_fills_series_over_common_range(spark):
    totals_df = spark.createDataFrame(
        [(None, 1, 5), (2, 3, 7)], "g int, period int, n bigint"
    )
    assert collect_sorted_rows(fill_periods(totals_df, ["g"], "period")) == [
        (None, 1, 5),
        (None, 2, 0),
        (None, 3, 0),
        (2, 1, 0),
        (2, 2, 0),
        (2, 3, 7),
    ]
