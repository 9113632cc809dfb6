from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, json_fields, money, text
from tallyhouse.plans.dimensions import build_date_dimension, with_json_attributes

LINE_SCHEMA = "quantity int, unit_price decimal(18,2), line_profit decimal(18,2), extended_price decimal(18,2)"


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def compute_measures(spark, quantity):
    line_df = spark.createDataFrame(
        [(quantity, Decimal(13), Decimal(85), Decimal("149.5"))], LINE_SCHEMA
    )
    return (
        line_df.withColumns(money.sales_measures(F.lit(Decimal(15))))
        .drop(*line_df.columns)
        .first()
        .asDict()
    )


def test_computes_sales_measures_for_invoice_line(spark):
    assert compute_measures(spark, quantity=10) == {
        "net_unit_price": 13,
        "regular_unit_price": 15,
        "discount_unit_price": 2,
        "unit_cost": 4.5,
        "unit_profit": 8.5,
        "gross_revenue": 149.5,
        "net_revenue": 130,
        "cost_amount": 45,
        "gross_profit": 104.5,
        "net_profit": 85,
    }


def test_zero_quantity_yields_null_cost_and_profit(spark):
    measures = compute_measures(spark, quantity=0)
    assert measures["net_revenue"] == 0
    null_measures = {name for name, value in measures.items() if value is None}
    assert null_measures == {
        "unit_cost",
        "unit_profit",
        "cost_amount",
        "gross_profit",
        "net_profit",
    }


def test_divide_to_cents_rounds_correctly_at_half_cent_boundary(spark):
    cases = {
        ("0.05", 2): "0.03",
        ("-0.05", 2): "-0.03",
        ("49999999.99", 10**10): "0.00",
        ("1.00", 3): "0.33",
    }
    rows = [(Decimal(amount), divisor) for amount, divisor in cases]
    actual = evaluate(
        spark,
        money.divide_to_cents(F.col("a"), F.col("d")),
        "a decimal(38,2), d bigint",
        rows,
    )
    assert actual == [Decimal(expected) for expected in cases.values()]


def test_percentage_in_cents_rounds_half_away_from_zero(spark):
    rows = [
        (Decimal("1.25"), Decimal(10)),
        (Decimal("-1.25"), Decimal(10)),
        (Decimal("0.01"), Decimal("49.999")),
    ]
    actual = evaluate(
        spark,
        money.percentage_in_cents(F.col("a"), F.col("p")),
        "a decimal(38,2), p decimal(18,3)",
        rows,
    )
    assert actual == [Decimal("0.13"), Decimal("-0.13"), 0]


def test_date_dimension_has_one_key_per_day_and_correct_date_parts(spark):
    assert (
        build_date_dimension(spark, date(2024, 1, 31))
        .select("date_key")
        .distinct()
        .count()
        == 100_107
    )
    leap_day = date(2024, 2, 29)
    assert build_date_dimension(spark, leap_day, leap_day).collect() == [
        (20240229, leap_day, 2024, 2, 29, 1, 5, 60, 9)
    ]


def test_month_number_round_trips_to_month_start(spark):
    days = [(date(2023, 12, 31),), (date(2024, 1, 1),), (None,)]
    actual = evaluate(
        spark, dates.month_number_to_date(dates.month_number("d")), "d date", days
    )
    assert actual == [date(2023, 12, 1), date(2024, 1, 1), None]


@pytest.mark.parametrize(
    "first", [date(2023, 1, 1), date(2023, 6, 15), date(2023, 12, 31)]
)
def test_partition_filter_matches_date_comparison(spark, first):
    days = [date(2022, 6, 1) + timedelta(days=n) for n in range(800)]
    partition_values = [(day.year, day.month, day.day) for day in days]
    actual = evaluate(
        spark,
        dates.is_partition_on_or_after(["y", "m", "d"], first),
        "y int, m int, d int",
        partition_values,
    )
    assert actual == [day >= first for day in days]


def test_extracts_json_attributes_only_from_well_formed_objects(spark):
    # The malformed JSON strings are synthetic test data.
    cases = {
        '{"CountryOfManufacture": "Nor\\"land\\\\", "Tags": ["a", null, "", 7]}': (
            'Nor"land\\',
            ["a", ""],
        ),
        '{"Tags": []}': (None, []),
        '{"Tags": ["first"], "Tags": ["last"]}': (None, ["last"]),
        '{"Tags": "[\\"text\\"]", "tags": ["lower"], "x": {"Tags": ["nested"]}}': (
            None,
            None,
        ),
        '{"Note": "'
        + "\\n" * 100_000
        + '", "CountryOfManufacture": "Far"}': ("Far", None),
        '{"CountryOfManufacture": "Norland", "Tags": ["cut': (None, None),
        '{"CountryOfManufacture": "Norland"} trailing': (None, None),
        '{"CountryOfManufacture": "Norland"},{}': (None, None),
        "{}": (None, None),
        "": (None, None),
        None: (None, None),
    }
    items_df = spark.createDataFrame(
        [(custom_fields,) for custom_fields in cases], "custom_fields string"
    )
    assert with_json_attributes(items_df).select(
        "manufacturer", "tags"
    ).collect() == list(cases.values())


def test_json_type_distinguishes_quoted_from_unquoted_values(spark):
    document = '{"a": "7", "b": -7e3, "c": "true", "d": false, "e": [], "f": {"x": 1, "x": 2}, "g": null, "h": "["}'
    types = F.transform(
        json_fields.json_members("t"),
        lambda member: json_fields.json_type(member["value"]),
    )
    assert evaluate(spark, types, "t string", [(document,)]) == [
        ["string", "number", "string", "boolean", "array", "object", "null", "string"]
    ]


def test_normalizes_names_and_phone_numbers(spark):
    # The names and phone numbers are synthetic test data.
    names = [(" Ab\N{NO-BREAK SPACE} \tC\r\n",), (" \n",), (None,)]
    assert evaluate(spark, text.normalize_name("t"), "t string", names) == [
        "ab c",
        None,
        None,
    ]
    phone_numbers = [
        ("+0 (12) 3",),
        ("000 0000",),
        ("n/a",),
        ("\N{ARABIC-INDIC DIGIT ONE}",),
    ]
    assert evaluate(spark, text.normalize_phone("t"), "t string", phone_numbers) == [
        "0123",
        None,
        None,
        None,
    ]
