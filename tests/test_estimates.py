"""Test the error bounds of approximate aggregates and the size, bias and determinism of stratified sampling."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tallyhouse.model.lake_tables import INVOICE_LINES
from tallyhouse.quality.profiles import JOIN_KEYS, approx_hot_keys
from tallyhouse.quality.sampling import sample_invoices_by_month, sample_invoices
from tallyhouse.reports.estimates import (
    QUANTILES,
    approx_distinct_buyers,
    approx_invoice_quantiles,
)
from tallyhouse.sources.lake import Lake
from tests.comparing import collect_sorted_rows, fetch_sql_rows

MONTH_SQL = "date_trunc('month', invoice_date)::DATE"


@pytest.fixture(params=["large_dir", "awkward_dir"])
def lake_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent_at_every_grain(spark, lake_dir):
    query = f"""
        SELECT ['method_month', 'month', NULL, 'total'][grouping(m, delivery_method_id) + 1], delivery_method_id, m,
               count(DISTINCT customer_id), count(DISTINCT stock_item_id)
        FROM (SELECT *, {MONTH_SQL} AS m FROM invoiced_lines WHERE invoice_date IS NOT NULL)
        GROUP BY ROLLUP (m, delivery_method_id)"""
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2)
        for row in fetch_sql_rows(query, lake_dir)
    }
    assert {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_distinct_buyers(spark, lake_dir))
    } == expected


def test_quantiles_are_invoice_totals_within_rank_tolerance(spark, lake_dir):
    query = f"""
        SELECT m, list(total ORDER BY total)
        FROM (SELECT invoice_id, {MONTH_SQL} AS m, sum(extended_price) AS total FROM invoiced_lines GROUP BY ALL)
        WHERE m IS NOT NULL AND total IS NOT NULL GROUP BY m"""
    totals_by_month = dict(fetch_sql_rows(query, lake_dir))
    actual = approx_invoice_quantiles(spark, lake_dir).collect()
    assert sorted(row.month_start for row in actual) == sorted(totals_by_month)
    for row in actual:
        values = totals_by_month[row.month_start]
        assert (row.invoice_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.002 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_detects_all_hot_keys_with_counts_within_tolerance(spark, lake_dir):
    actual = approx_hot_keys(spark, lake_dir).collect()
    for table, columns in JOIN_KEYS:
        for column in columns:
            query = f"SELECT {column}, count(*) FROM {table.name} WHERE {column} IS NOT NULL GROUP BY ALL"
            exact_counts = dict(fetch_sql_rows(query, lake_dir))
            row_count = sum(exact_counts.values())
            hot_keys = [row for row in actual if row[:2] == (table.name, column)]
            assert {row.key_value for row in hot_keys} >= {
                key for key, count in exact_counts.items() if count >= 0.01 * row_count
            }
            for row in hot_keys:
                assert row.non_null_rows == row_count
                assert (
                    exact_counts[row.key_value]
                    >= 0.005 * row_count
                    >= abs(row.estimated_rows - exact_counts[row.key_value])
                )


def test_samples_five_percent_of_invoices_per_month_with_all_their_lines(
    spark, lake_dir, tmp_path
):
    query = f"""
        SELECT invoice_id, {MONTH_SQL} AS m, count(*) OVER (PARTITION BY m), customer_id,
               count(invoice_line_id), coalesce(sum(extended_price), 0)
        FROM latest_invoices LEFT JOIN latest_invoice_lines USING (invoice_id) GROUP BY invoice_id, m, customer_id"""
    invoices = fetch_sql_rows(query, lake_dir)
    sample = collect_sorted_rows(
        sample_invoices(spark, lake_dir, warehouse_dir=str(tmp_path))
    )

    assert set(sample) <= set(invoices)
    assert Counter(row[1] for row in sample) == {
        month: math.ceil(count / 20) for _, month, count, *_ in invoices
    }
    lines_df = Lake(spark, lake_dir).latest(INVOICE_LINES)
    expected_df = lines_df.filter(lines_df.invoice_id.isin([row[0] for row in sample]))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/sample_invoice_lines/*"), *lines_df.columns
    ) == collect_sorted_rows(expected_df)


def test_sampling_is_unbiased_and_deterministic_for_a_seed(spark, large_dir, configure):
    lake = Lake(spark, large_dir)
    sampled_ids = collect_sorted_rows(
        sample_invoices_by_month(lake, 20, seed=1), "invoice_id"
    )
    query = f"""
        SELECT invoice_id FROM latest_invoices QUALIFY ntile(2) OVER (PARTITION BY {MONTH_SQL} ORDER BY invoice_id) = 1"""
    assert (
        0.46
        < len(set(sampled_ids) & set(fetch_sql_rows(query, large_dir)))
        / len(sampled_ids)
        < 0.54
    )

    configure(
        {"spark.sql.shuffle.partitions": "11", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        collect_sorted_rows(sample_invoices_by_month(lake, 20, seed=1), "invoice_id")
        == sampled_ids
    )
    assert (
        collect_sorted_rows(sample_invoices_by_month(lake, 20, seed=2), "invoice_id")
        != sampled_ids
    )
