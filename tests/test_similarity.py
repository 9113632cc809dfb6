"""Check that the edit-distance join matches a brute-force pairwise comparison. All names are synthetic."""

import random
import re
from itertools import combinations

import pytest

from tallyhouse.operators.similarity import find_similar_pairs
from tallyhouse.quality.accounts import similar_customer_names
from tests.comparing import collect_sorted_rows, fetch_sql_rows


def within(a, b, max_edits):
    """Return whether the Levenshtein distance between two strings is at most `max_edits`."""
    prefix_length = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    if not (a and b and max_edits):
        return max(len(a), len(b)) <= max_edits
    return any(
        within(x, y, max_edits - 1) for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def brute_force_similar_pairs(rows, max_edits):
    return [
        (id_a, id_b, block_a, next(n for n in range(max_edits + 1) if within(a, b, n)))
        for (id_a, block_a, a), (id_b, block_b, b) in combinations(sorted(rows), 2)
        if block_a == block_b and within(a, b, max_edits)
    ]


def generate_misspelled_texts():
    rng = random.Random(5)
    alphabet = "ab \N{LATIN SMALL LETTER SHARP S}\N{PACKAGE}"
    originals = [
        "a",
        "ab",
        "abab",
        "aaaaaaaa",
        "north mill trading",
        "south mill trading",
        "ab" * 60,
    ]
    originals += [
        "".join(rng.choices(alphabet, k=length)) for length in (3, 5, 7, 11, 500)
    ]
    for original in originals:
        for _ in range(14):
            text = original
            for _ in range(rng.randint(0, 3)):
                position = rng.randint(0, len(text))
                text = (
                    text[:position]
                    + rng.choice([*alphabet, ""])
                    + text[position + rng.randint(0, 1) :]
                )
            yield text


@pytest.mark.parametrize(
    "max_edits, comparisons_per_entry", [(2, 1000), (2, 2), (1, 3), (3, 1000)]
)
def test_finds_all_similar_pairs_regardless_of_bucket_splits(
    spark, max_edits, comparisons_per_entry
):
    rows = [
        (n - 50, int(n % 5 == 0), text)
        for n, text in enumerate(generate_misspelled_texts())
    ]
    df = spark.createDataFrame(rows, "id bigint, block bigint, text string")
    assert collect_sorted_rows(
        find_similar_pairs(df, max_edits, comparisons_per_entry)
    ) == brute_force_similar_pairs(rows, max_edits)


def test_large_block_with_common_suffix_avoids_all_pairs_comparison(spark):
    """A brute-force comparison of these five billion pairs would time out."""
    names = spark.range(100_000).selectExpr(
        "id", "1L AS block", "left(md5(string(id)), 16) || ' trading ltd' AS text"
    )
    typos = names.filter("id < 3").selectExpr("id - 10", "block", "'x' || text || 'x'")
    assert collect_sorted_rows(find_similar_pairs(names.union(typos), 2)) == [
        (-10, 0, 1, 2),
        (-9, 1, 1, 2),
        (-8, 2, 1, 2),
    ]


@pytest.mark.parametrize("lake", ["medium_dir", "awkward_dir"])
def test_similar_customer_names(spark, request, lake):
    lake_dir = request.getfixturevalue(lake)
    customers = fetch_sql_rows(
        "SELECT customer_id, delivery_city_id, customer_name FROM latest_customers",
        lake_dir,
    )
    whitespace = re.compile(r"[ \xa0\t\r\n]+")
    normalised = [
        (key, city, whitespace.sub(" ", name or "").strip(" ").lower())
        for key, city, name in customers
    ]
    expected = brute_force_similar_pairs(
        [row for row in normalised if row[1] is not None and row[2]], 2
    )
    assert expected
    assert collect_sorted_rows(similar_customer_names(spark, lake_dir)) == expected
