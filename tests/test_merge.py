from datetime import date
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tallyhouse.operators.joins import (
    flatten_hierarchy,
    lookup,
    lookup_as_of,
    build_range_filter,
)
from tallyhouse.operators.merge import (
    add_to_totals,
    classify_changes,
    merge_scd2,
    upsert,
    upsert_latest,
)
from tallyhouse.operators.schema import create_empty_df
from tallyhouse.operators.versions import latest_per_key, build_validity_periods
from tests.comparing import collect_sorted_rows

HISTORY_SCHEMA = {
    "k": "bigint",
    "valid_from": "bigint",
    "valid_to": "bigint",
    "is_current": "boolean",
    "v": "bigint",
}

values = st.one_of(st.none(), st.integers(0, 2))
table_strategy = st.dictionaries(st.integers(-2, 4), values)
timeline_strategy = st.dictionaries(
    st.tuples(st.integers(0, 2), st.integers(1, 8)), values, min_size=6
)
fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def make_df(spark, column_names, rows):
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(column_names.split())
    }
    return spark.createDataFrame(pa.table(columns))


def test_changes_are_classified_and_upsert_replaces_entire_row(spark):
    current_df = make_df(spark, "k v", [(1, 10), (2, 20), (4, 40), (None, 50)])
    incoming_df = make_df(spark, "k v", [(2, None), (3, 30), (4, 40)])
    assert collect_sorted_rows(classify_changes(current_df, incoming_df, ["k"])) == [
        (None, "UNCHANGE", 50),
        (1, "UNCHANGE", 10),
        (2, "UPDATE", None),
        (3, "INSERT", 30),
        (4, "UPDATE", 40),
    ]
    assert collect_sorted_rows(upsert(current_df, incoming_df, ["k"])) == [
        (None, 50),
        (1, 10),
        (2, None),
        (3, 30),
        (4, 40),
    ]


@fast_hypothesis_settings
@given(current=table_strategy, incoming=table_strategy)
def test_upsert_matches_dict_update_and_is_idempotent(spark, current, incoming):
    incoming_df = make_df(spark, "k v", list(incoming.items()))
    upserted_df = upsert(
        make_df(spark, "k v", list(current.items())), incoming_df, ["k"]
    )
    assert (
        collect_sorted_rows(upserted_df)
        == collect_sorted_rows(upsert(upserted_df, incoming_df, ["k"]))
        == sorted((current | incoming).items())
    )


@pytest.mark.parametrize("current", [[], [(1, 0)]])
def test_upsert_raises_on_duplicate_incoming_keys(spark, current):
    with pytest.raises(SparkRuntimeException, match="Several incoming rows"):
        upsert(
            make_df(spark, "k v", current),
            make_df(spark, "k v", [(1, 1), (1, 2)]),
            ["k"],
        ).collect()


def test_upsert_latest_keeps_latest_row_from_either_input(spark):
    current_df = make_df(spark, "k day v", [(1, 5, 10), (2, 5, 20), (3, 5, 30)])
    incoming_df = make_df(
        spark,
        "k day v",
        [(1, 4, 11), (2, 6, 21), (2, 7, None), (2, 7, None), (4, 1, 40)],
    )
    assert collect_sorted_rows(
        upsert_latest(current_df, incoming_df, ["k"], "day")
    ) == [(1, 5, 10), (2, 7, None), (3, 5, 30), (4, 1, 40)]


def test_latest_per_key_does_not_forward_fill_nulls(spark):
    df = make_df(
        spark, "k day a b", [(1, 1, 10, 10), (1, 2, None, 20), (1, 2, None, 20)]
    )
    assert collect_sorted_rows(latest_per_key(df, ["k"], "day")) == [(1, 2, None, 20)]


@fast_hypothesis_settings
@given(timeline=timeline_strategy, split=st.integers(0, 8))
def test_scd2_merge_is_idempotent_and_independent_of_batch_boundaries(
    spark, timeline, split
):
    versions = sorted((key, day, value) for (key, day), value in timeline.items())
    changes = [
        next(run)
        for _, run in groupby(versions, key=lambda version: (version[0], version[2]))
    ]
    expected = []
    for (key, day, value), next_change in zip(changes, [*changes[1:], None]):
        valid_to = next_change[1] if next_change and next_change[0] == key else None
        expected.append((key, day, valid_to, valid_to is None, value))

    history_df = create_empty_df(spark, HISTORY_SCHEMA)
    versions_df = make_df(spark, "k day v", versions)
    for batch_filter in (f"day <= {split}", f"day > {split}", f"day > {split}"):
        merged_df = merge_scd2(
            history_df, versions_df.filter(batch_filter), ["k"], "day", ["v"]
        )
        history_df = spark.createDataFrame(merged_df.toArrow())
    assert collect_sorted_rows(history_df) == expected


def test_add_to_totals_matches_null_keys(spark):
    totals_df = make_df(spark, "k n", [(None, 1), (1, 2)])
    amounts_df = make_df(spark, "k n", [(None, 5), (2, 1), (2, 1)])
    assert collect_sorted_rows(add_to_totals(totals_df, amounts_df, ["k"])) == [
        (None, 6),
        (1, 2),
        (2, 2),
    ]


def test_lookup_keeps_left_join_key_and_does_not_match_nulls(spark):
    df = make_df(spark, "parent", [(1,), (2,), (None,)])
    lookup_df = make_df(spark, "id v", [(1, None), (None, 7)])
    joined_df = lookup(df, lookup_df, {"parent": "id"}, found="known")
    assert joined_df.columns == ["parent", "v", "known"]
    assert collect_sorted_rows(joined_df) == [
        (None, None, False),
        (1, None, True),
        (2, None, False),
    ]


def test_range_filter_covers_all_keys_and_excludes_largest_gaps(spark):
    keys = [-(2**63), -5, 0, 3, 700, 9000, 9001, 9050, 2**63 - 1]
    keys_df = make_df(spark, "id", [(key,) for key in (*keys, None)])
    assert collect_sorted_rows(
        keys_df.filter(build_range_filter(keys_df, "id", most_ranges=2))
    ) == [(key,) for key in keys]
    assert (
        spark.range(10_000)
        .filter(build_range_filter(keys_df, "id", most_ranges=5))
        .count()
        == 4 + 1 + 51
    )
    assert keys_df.filter(build_range_filter(keys_df.limit(0), "id")).isEmpty()

    string_keys_df = keys_df.selectExpr("string(id) AS id")
    assert string_keys_df.filter(
        build_range_filter(string_keys_df, "id")
    ).count() == len(keys)


def test_flatten_hierarchy_drops_leaves_with_missing_ancestors(spark):
    cities_df = make_df(spark, "city state", [(1, 10), (2, 20), (3, 99), (4, None)])
    states_df = make_df(spark, "state country", [(10, 100), (20, None)])
    countries_df = make_df(spark, "country", [(100,)])
    assert collect_sorted_rows(
        flatten_hierarchy(cities_df, (states_df, "state"), (countries_df, "country"))
    ) == [(1, 10, 100)]


def test_as_of_lookup_returns_value_in_effect_on_each_date(spark):
    prices = [
        (1, date(2024, 1, day), price)
        for day, price in {2: 10, 3: 10, 4: None, 5: 10}.items()
    ]
    periods_df = build_validity_periods(
        spark.createDataFrame(prices, "k int, d date, price int"), ["k"], "d", ["price"]
    )
    days_df = spark.createDataFrame(
        [(1, date(2024, 1, n)) for n in range(1, 7)] + [(1, None)], "k int, day date"
    )
    assert periods_df.count() == 3
    assert [
        row[2]
        for row in collect_sorted_rows(lookup_as_of(days_df, periods_df, "k", "day"))
    ] == [None, None, 10, 10, None, 10, 10]
