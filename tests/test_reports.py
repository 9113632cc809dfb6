"""Test reports and audits on a small synthetic sales dataset against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans.refresh import initialise_calendar, refresh_warehouse
from tallyhouse.plans.run_reports import (
    compute_invoice_list_revenue,
    compute_line_control_totals,
    summarise_stored_invoices,
)
from tallyhouse.plans.schedules import Run
from tallyhouse.quality.billing import credit_note_matching, deal_price_compliance
from tallyhouse.reports.customers import cohort_retention
from tallyhouse.reports.deals import promotion_lift
from tallyhouse.reports.estimates import approx_invoice_quantiles
from tallyhouse.reports.revenue import (
    monthly_growth,
    aggregate_quarterly_sales,
    sales_cube,
)
from tallyhouse.reports.staff import discount_leakage
from tallyhouse.sources.lake import Lake
from tests.comparing import collect_sorted_rows
from tests.lakes import landed, write_lake

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


def sales(*rows: tuple) -> dict[str, list[dict]]:
    """Build a single-line invoice for item 1 per (day, customer, quantity, price) tuple, duplicating every row."""
    invoices, lines = [], []
    for n, (day, customer_id, units, price) in enumerate(rows, 1):
        header = {
            "customer_id": customer_id,
            "invoice_date": day,
            "delivery_method_id": 1,
            "salesperson_person_id": 7,
        }
        amounts = {
            "quantity": units,
            "unit_price": price,
            "extended_price": units * price,
            "line_profit": units,
        }
        invoices += [landed(day, invoice_id=n, **header)] * 2
        lines += [
            landed(day, invoice_line_id=n, invoice_id=n, stock_item_id=1, **amounts)
        ] * 2
    return {"invoices": invoices, "invoice_lines": lines}


def make_deal(
    batch_day: date | str, start: date, end: date | str, discount: int
) -> dict:
    return landed(
        batch_day,
        special_deal_id=1,
        buying_group_id=1,
        start_date=start,
        end_date=end,
        discount_amount=discount,
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write a lake with two customers and return its path.

    Ada's buying group has a deal in March; Bo has no buying group. The list price rises from 10 to 12 in March.
    """
    return write_lake(
        tmp_path_factory.mktemp("shop"),
        **sales(
            ("2024-01-31", 1, 2, 10),
            ("2024-01-15", 2, 1, 9),
            ("2024-02-10", 2, -1, 9),
            ("2024-03-31", 1, 5, 8),
            ("2024-03-05", 2, 0, 8),
        ),
        customers=[
            landed(
                JANUARY,
                customer_id=1,
                customer_name="Ada",
                customer_category_id=1,
                buying_group_id=1,
            ),
            landed(MARCH, customer_id=2, customer_name="Bo", customer_category_id=1),
        ],
        stock_items=[
            landed(JANUARY, stock_item_id=1, unit_price=10),
            landed(MARCH, stock_item_id=1, unit_price=12),
        ],
        special_deals=[make_deal(JANUARY, MARCH, "2024-03-31", 3)],
        delivery_methods=[
            landed(JANUARY, delivery_method_id=1, delivery_method_name="Van")
        ],
        code_lists=[
            landed(JANUARY, list_name="customer_category", code_id=1, code_name="Shop"),
            landed(JANUARY, list_name="buying_group", code_id=1, code_name="Guild"),
        ],
    )


def test_sales_cube_includes_all_grouping_sets(spark, shop):
    ada_totals = (2, 7, 60, 7)
    bo_totals = (2, 0, 0, 0)
    combined_totals = (4, 7, 60, 7)
    assert collect_sorted_rows(sales_cube(spark, shop)) == [
        (0, "Shop", None, "Van", *bo_totals),
        (0, "Shop", "Guild", "Van", *ada_totals),
        (1, "Shop", None, None, *bo_totals),
        (1, "Shop", "Guild", None, *ada_totals),
        (2, "Shop", None, "Van", *combined_totals),
        (3, "Shop", None, None, *combined_totals),
        (4, None, None, "Van", *bo_totals),
        (4, None, "Guild", "Van", *ada_totals),
        (5, None, None, None, *bo_totals),
        (5, None, "Guild", None, *ada_totals),
        (6, None, None, "Van", *combined_totals),
        (7, None, None, None, *combined_totals),
    ]


def test_cohort_retention_counts_credit_notes_as_activity_and_tracks_reactivations(
    spark, shop
):
    expected = [
        (JANUARY, 0, 2, 2, 0, 29, 1.0),
        (JANUARY, 1, 2, 1, 0, -9, 0.5),
        (JANUARY, 2, 2, 1, 1, 40, 0.5),
    ]
    assert collect_sorted_rows(cohort_retention(spark, shop)) == expected


def test_promotion_lift_uses_preceding_period_of_equal_length_as_baseline(spark, shop):
    assert collect_sorted_rows(promotion_lift(spark, shop)) == [
        (1, 1, 31, 5, 40, 2, 20, 2.0)
    ]


def test_discount_leakage_uses_point_in_time_list_price(spark, shop):
    assert collect_sorted_rows(discount_leakage(spark, shop)) == [
        (7, 3, 2 * 10 + 10 + 5 * 12, 5 * (12 - 8), 10 - 9, 1)
    ]


def test_growth_ratio_is_null_after_month_with_negative_revenue(spark, shop):
    expected = [
        (1, JANUARY, 29, 29, None, None),
        (1, FEBRUARY, -9, 20, -9 / 29, None),
        (1, MARCH, 40, 60, None, None),
    ]
    assert collect_sorted_rows(monthly_growth(spark, shop)) == expected


def test_control_totals_include_duplicate_rows(spark, shop):
    totals = compute_line_control_totals(
        Lake(spark, shop).between(FEBRUARY, date(2024, 3, 30))
    )
    assert collect_sorted_rows(totals) == [
        (date(2024, 2, 10), 2, 1, 3, 3, -18),
        (date(2024, 3, 5), 2, 1, 5, 5, 0),
    ]


def test_reports_on_stored_star_schema(spark, shop, warehouse):
    for run in (
        Run(FEBRUARY, last_batch=FEBRUARY),
        Run(APRIL, first_batch=date(2024, 2, 2)),
    ):
        refresh_warehouse(Lake(spark, shop), warehouse, run)
    initialise_calendar(warehouse, last=date(2024, 3, 30), first=JANUARY)

    assert collect_sorted_rows(summarise_stored_invoices(warehouse, APRIL)) == [
        (1, 1, 20, "Ada", FEBRUARY, 1),
        (2, 1, 9, "Bo", APRIL, 1),
        (3, 1, -9, "Bo", APRIL, 1),
        (4, 1, 40, "Ada", FEBRUARY, 1),
        (5, 1, 0, "Bo", APRIL, 1),
    ]
    list_revenue = collect_sorted_rows(
        compute_invoice_list_revenue(warehouse), "invoice_key", "list_revenue"
    )
    assert list_revenue == [(1, 20), (2, 10), (3, -12), (4, 60), (5, 0)]
    unmatched_date_row = (None, None, "Shop", "Van", 1, 40, 40, 5)
    assert collect_sorted_rows(aggregate_quarterly_sales(warehouse)) == [
        unmatched_date_row,
        (2024, 1, "Shop", "Van", 4, 20, 20, 2),
    ]


def test_deal_compliance_does_not_apply_group_or_deal_changes_retroactively(
    spark, make_lake
):
    lake = make_lake(
        **sales(
            ("2024-01-15", 1, 5, 10), ("2024-06-15", 1, 5, 8), ("2024-08-15", 1, 5, 8)
        ),
        customers=[
            landed(JANUARY, customer_id=1),
            landed("2024-06-01", customer_id=1, buying_group_id=1),
        ],
        stock_items=[landed(JANUARY, stock_item_id=1, unit_price=10)],
        special_deals=[
            make_deal(JANUARY, JANUARY, "2024-12-31", 2),
            make_deal("2024-08-01", JANUARY, "2024-12-31", 3),
        ],
    )
    assert collect_sorted_rows(deal_price_compliance(spark, lake.root)) == [
        (1, 2, 1, 5, 0, 0)
    ]


def test_credit_note_matching_flags_refunds_exceeding_purchased_quantity(
    spark, make_lake
):
    quantities = [-1, 5, -5, -5, 2, -2]
    lake = make_lake(
        **sales(
            *(
                (date(2024, 1, day), 1, quantity, 10)
                for day, quantity in enumerate(quantities, 1)
            )
        )
    )
    findings = collect_sorted_rows(
        credit_note_matching(spark, lake.root),
        "invoice_line_id",
        "credited_units",
        "finding",
    )
    assert findings == [
        (1, 1, "no_purchase"),
        (3, 5, "matched"),
        (4, 10, "more_than_bought"),
        (6, 2, "matched"),
    ]


def test_invoice_quantiles_preserve_decimal_precision(spark, make_lake):
    value = Decimal("1234567890123456.78")
    lake = make_lake(**sales((JANUARY, 1, 1, value)))
    assert collect_sorted_rows(approx_invoice_quantiles(spark, lake.root)) == [
        (JANUARY, 1, *[value] * 5)
    ]
