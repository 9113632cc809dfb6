"""Test model accuracy on held-out data and check for temporal data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from tallyhouse.crosscheck import get_job_sql
from tallyhouse.learning.anomalies import unusual_invoices
from tallyhouse.learning.churn import customer_churn
from tallyhouse.learning.demand import (
    demand_forecast,
    forecast_weekly_demand,
    compute_seasonal_factor,
)
from tallyhouse.learning.recommendations import product_recommendations, recommend
from tallyhouse.learning.segments import RFM_COLUMNS, customer_segments, with_segment
from tallyhouse.reports.customers import customer_rfm
from tests.comparing import as_tuples, collect_sorted_rows, run_sql, fetch_sql_rows
from tests.lakes import generate_edge_case_tables, landed


def test_segments_are_compact_and_numbered_by_spend(spark, medium_dir):
    segments_df = customer_segments(spark, medium_dir)
    expected_rfm = as_tuples(run_sql(get_job_sql(customer_rfm), medium_dir))
    assert collect_sorted_rows(segments_df.drop("segment")) == sorted(
        row[:4] for row in expected_rfm
    )

    segments_pdf = segments_df.toPandas()
    features = np.log1p(
        segments_pdf[list(RFM_COLUMNS)].astype(float).clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments_pdf.segment == label].mean(axis=0) for label in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)


def test_identical_customers_share_segment_with_fewer_distinct_points_than_clusters(
    spark,
):
    customers_df = (
        spark.range(6)
        .selectExpr("id", "-3", "1", "id % 2 * 50")
        .toDF("id", *RFM_COLUMNS)
    )
    assert collect_sorted_rows(
        with_segment(customers_df, 5, seed=1), "id", "segment"
    ) == [(n, 1 - n % 2) for n in range(6)]


@pytest.mark.parametrize("lake", ["medium_dir", "large_dir"])
def test_churn_model_meets_auc_threshold_on_held_out_quarter(spark, request, lake):
    lake_dir = request.getfixturevalue(lake)
    query = """
        SELECT customer_id, count(*) FILTER (invoice_date < '2024-04-01') AS history,
               DATE '2024-04-01' - max(invoice_date) FILTER (invoice_date < '2024-04-01'),
               count(*) FILTER (invoice_date BETWEEN '2024-04-01' AND '2024-06-30') = 0
        FROM latest_invoices WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING history > 0"""
    predictions = collect_sorted_rows(customer_churn(spark, lake_dir))
    assert [row[:4] for row in predictions] == sorted(fetch_sql_rows(query, lake_dir))

    churned_scores, retained_scores = (
        np.array([row[4] for row in predictions if row[3] is label])
        for label in (True, False)
    )
    assert (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2 >= 0.75


def test_churn_probability_defaults_to_half_without_training_data(spark, make_lake):
    lake = make_lake(
        invoices=[
            landed("2024-03-01", invoice_id=1, customer_id=7, invoice_date="2024-03-31")
        ]
    )
    assert collect_sorted_rows(customer_churn(spark, lake.root)) == [
        (7, 1, 1, True, 0.5)
    ]


def test_forecast_outperforms_naive_last_week_baseline(spark, large_dir):
    query = """
        SELECT stock_item_id, date_trunc('week', invoice_date)::DATE, sum(quantity)::BIGINT FROM invoiced_lines
        WHERE stock_item_id IS NOT NULL AND quantity > 0 AND invoice_date IS NOT NULL GROUP BY ALL"""
    demand = Counter(
        {(item, week): units for item, week, units in fetch_sql_rows(query, large_dir)}
    )
    weeks = [date(2024, 6, 3) + timedelta(weeks=n) for n in range(4)]
    items = sorted({item for item, week in demand if week < weeks[0]})
    forecasts = collect_sorted_rows(demand_forecast(spark, large_dir))
    assert [row[:3] for row in forecasts] == [
        (item, week, demand[item, week]) for item in items for week in weeks
    ]

    absolute_error = sum(abs(forecast - actual) for _, _, actual, forecast in forecasts)
    assert absolute_error < sum(
        abs(demand[item, date(2024, 5, 27)] - actual)
        for item, _, actual, _ in forecasts
    )
    assert (
        0.6
        <= sum(row[3] for row in forecasts) / sum(row[2] for row in forecasts)
        <= 1.5
    )
    assert min(row[3] for row in forecasts) >= 0


def test_constant_demand_is_forecast_exactly_regardless_of_history_length(spark):
    weekly_demand = [(1, week, 10) for week in range(-30, 2)] + [
        (2, -2, 4),
        (2, -1, 4),
        (3, 0, 9),
    ]
    forecasts = collect_sorted_rows(
        forecast_weekly_demand(
            spark.createDataFrame(
                weekly_demand, "product_key int, week int, units bigint"
            ),
            weeks=2,
        )
    )
    assert forecasts == [
        pytest.approx(row)
        for row in [(1, 0, 10, 10), (1, 1, 10, 10), (2, 0, 0, 4), (2, 1, 0, 4)]
    ]


def test_seasonal_factor_uses_same_weeks_of_previous_year():
    weekly_totals = {week: 150 if -52 <= week < -48 else 100 for week in range(-80, 0)}
    assert compute_seasonal_factor(
        weekly_totals, 0, weeks=4, half_life=4
    ) == pytest.approx(1.5)
    assert (
        compute_seasonal_factor(
            {week: 100 for week in range(-50, 0)}, 0, weeks=4, half_life=4
        )
        == 1
    )


def test_seasonal_peak_is_forecast_but_damped_for_noisy_demand(spark):
    weekly_demand = [
        (1, week, 30 if -52 <= week < -48 else 10) for week in range(-80, 0)
    ]
    forecast_df = forecast_weekly_demand(
        spark.createDataFrame(weekly_demand, "product_key int, week int, units bigint"),
        weeks=4,
    )
    assert [row.forecast_units for row in forecast_df.collect()] == pytest.approx(
        [30] * 4
    )
    noisy_totals = {
        week: 30 if -52 <= week < -48 else 80 * (week % 8 == 0)
        for week in range(-85, 0)
    }
    assert 1 < compute_seasonal_factor(noisy_totals, 0, weeks=4, half_life=32) < 2.5


@pytest.mark.parametrize("lake", ["medium_dir", "large_dir"])
def test_recommendations_outperform_popularity_baseline_on_held_out_purchases(
    spark, request, lake
):
    lake_dir = request.getfixturevalue(lake)
    query = """
        SELECT DISTINCT customer_id, stock_item_id, invoice_date >= '2024-04-01' AS is_later FROM invoiced_lines
        WHERE quantity > 0 AND customer_id IS NOT NULL AND stock_item_id IS NOT NULL AND is_later IS NOT NULL"""
    train_purchases = defaultdict(set)
    held_out_purchases = set()
    for customer, item, is_held_out in fetch_sql_rows(query, lake_dir):
        if is_held_out:
            held_out_purchases.add((customer, item))
        else:
            train_purchases[customer].add(item)
    buyer_counts = Counter(item for items in train_purchases.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    recommendations = defaultdict(list)
    for customer, position, item, score in collect_sorted_rows(
        product_recommendations(spark, lake_dir)
    ):
        recommendations[customer].append((-score, item))
        assert position == len(recommendations[customer])
    hits = baseline_hits = 0
    for customer, purchased_items in train_purchases.items():
        recommended_items = {item for _, item in recommendations[customer]}
        assert recommendations[customer] == sorted(recommendations[customer])
        assert (
            len(recommended_items)
            == len(recommendations[customer])
            == min(10, len(buyer_counts) - len(purchased_items))
        )
        assert all(
            item in buyer_counts and item not in purchased_items
            for item in recommended_items
        )
        hits += sum(
            (customer, item) in held_out_purchases for item in recommended_items
        )
        baseline = islice(
            (item for item in best_sellers if item not in purchased_items), 10
        )
        baseline_hits += sum(
            (customer, item) in held_out_purchases for item in baseline
        )
    assert hits >= 1.5 * baseline_hits


def test_least_ordered_product_influences_recommendations(spark):
    """All customers share the same top five products. Customers 100 and 101 differ only in a sixth, ordered once."""
    common_orders = [
        (customer, item, 3) for customer in range(102) for item in range(5)
    ]
    category_orders = [
        (customer, 10 + 10 * (customer % 2) + item, 1)
        for customer in range(100)
        for item in range(4)
    ]
    orders = [*common_orders, *category_orders, (100, 10, 1), (101, 20, 1)]
    recommendations_df = recommend(
        spark.createDataFrame(orders, "customer_key int, product_key int, days int"),
        list_length=3,
    )
    actual = collect_sorted_rows(
        recommendations_df.where("customer_key >= 100"), "customer_key", "product_key"
    )
    assert actual == [(100, 11), (100, 12), (100, 13), (101, 21), (101, 22), (101, 23)]


def test_short_recommendation_lists_are_padded_with_best_sellers(spark):
    heavy_buyer_orders = [(1, item, 1) for item in range(100)]
    orders_df = spark.createDataFrame(
        [*heavy_buyer_orders, (2, 500, 1), (3, 7, 1)],
        "customer_key int, product_key int, days int",
    )
    actual = collect_sorted_rows(
        recommend(orders_df, list_length=3),
        "customer_key",
        "list_position",
        "product_key",
    )
    assert actual == [
        (1, 1, 500),
        (2, 1, 7),
        (2, 2, 0),
        (2, 3, 1),
        (3, 1, 0),
        (3, 2, 1),
        (3, 3, 2),
    ]


@pytest.mark.parametrize(
    "job, cut_off, outcome",
    [
        (customer_churn, date(2024, 4, 1), ["churned"]),
        (demand_forecast, date(2024, 6, 3), ["actual_units"]),
        (product_recommendations, date(2024, 4, 1), []),
    ],
)
def test_invoices_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_dir, make_lake, job, cut_off, outcome
):
    tables = generate_edge_case_tables(seed=1)
    tables["invoices"] = [
        row
        for row in tables["invoices"]
        if row["invoice_date"] and row["invoice_date"] < cut_off
    ]
    lake_dirs = awkward_dir, make_lake(**tables).root
    full_results, truncated_results = (
        collect_sorted_rows(job(spark, lake_dir).drop(*outcome))
        for lake_dir in lake_dirs
    )
    assert (
        full_results
        == [(*row[:-1], pytest.approx(row[-1])) for row in truncated_results]
        != []
    )


def test_flags_injected_anomalies_but_not_usual_customer_behaviour(spark, make_lake):
    """Each customer buys from one of two categories. Customer 0 always orders in bulk and customer 1 at half price."""
    rng, day = random.Random(2), "2024-01-01"
    invoices, lines = [], []

    def add_invoice(customer, other_category=False, quantity_multiplier=1, price=10):
        invoices.append(
            landed(
                day, invoice_id=len(invoices), customer_id=customer, invoice_date=day
            )
        )
        first_item = 10 * ((customer + other_category) % 2)
        for item in rng.sample(range(first_item, first_item + 10), 4):
            line_fields = {
                "stock_item_id": item,
                "quantity": rng.randint(4, 9) * quantity_multiplier,
                "unit_price": price,
            }
            lines.append(
                landed(
                    day,
                    invoice_line_id=len(lines),
                    invoice_id=len(invoices) - 1,
                    **line_fields
                )
            )
        return len(invoices) - 1

    for customer in range(40):
        for _ in range(30):
            add_invoice(
                customer,
                quantity_multiplier=50 if customer == 0 else 1,
                price=5 if customer == 1 else 10,
            )
    anomalies = [
        (add_invoice(2, quantity_multiplier=50), "quantity"),
        (add_invoice(3, price=5), "price"),
        (add_invoice(4, other_category=True), "product"),
    ]
    items = [landed(day, stock_item_id=item, unit_price=10) for item in range(20)]
    lake = make_lake(invoices=invoices, invoice_lines=lines * 2, stock_items=items)
    assert (
        collect_sorted_rows(
            unusual_invoices(spark, lake.root), "invoice_key", "reasons"
        )
        == anomalies
    )


def test_false_positive_rate_is_low_for_large_and_small_invoices(spark, make_lake):
    """All line quantities are sampled from the same heavy-tailed distribution."""
    rng = random.Random(4)
    day = "2024-01-01"
    line_counts = [300] * 100 + [3] * 2000
    invoice_ids = [
        invoice_id
        for invoice_id, line_count in enumerate(line_counts)
        for _ in range(line_count)
    ]
    random_lines = (
        {
            "stock_item_id": rng.randrange(50),
            "quantity": int(5 * rng.paretovariate(1.5)),
        }
        for _ in invoice_ids
    )
    lake = make_lake(
        invoices=[
            landed(day, invoice_id=n, customer_id=n % 20, invoice_date=day)
            for n in range(len(line_counts))
        ],
        invoice_lines=[
            landed(day, invoice_line_id=n, invoice_id=invoice_ids[n], **line)
            for n, line in enumerate(random_lines)
        ],
    )
    flagged_by_size = Counter(
        row.line_count for row in unusual_invoices(spark, lake.root).collect()
    )
    assert 0 < flagged_by_size[3] / 2000 < 0.05 and flagged_by_size[300] / 100 <= 0.05


def test_anomaly_rate_is_low_enough_for_manual_review(spark, medium_dir):
    [(invoice_count,)] = fetch_sql_rows(
        "SELECT count(*) FROM latest_invoices", medium_dir
    )
    assert 0 < unusual_invoices(spark, medium_dir).count() < 0.05 * invoice_count
