"""Test graph and basket operators against brute-force results on long chains, hubs, cycles and oversized baskets."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tallyhouse.operators.cooccurrence import (
    find_frequent_pairs,
    neighbour_counts,
    page_rank,
    generate_tiled_pairs,
    filter_multi_item_baskets,
)
from tallyhouse.operators.graph import connected_components, resolve_roots
from tallyhouse.reports.baskets import product_copurchase_rank
from tests.comparing import collect_sorted_rows, fetch_sql_rows


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return spark.createDataFrame(rows, "basket bigint, item bigint")


def generate_baskets(items, sizes):
    rng = random.Random(7)
    return [rng.sample(items, size) for size in sizes]


def test_resolve_roots_handles_deep_chain_hub_and_cycles(spark):
    chain = {n: n - 1 if n else None for n in range(130)}
    hub = dict.fromkeys(range(200, 300), 3)
    cycles = {-1: -2, -2: -1, -3: -4, -4: -5, -5: -3, -6: -5, -7: -6}
    edges_df = spark.createDataFrame(
        list({**chain, **hub, **cycles, 2**40: None}.items()),
        "node bigint, parent bigint",
    )

    expected = (
        [(n, 0, n) for n in chain]
        + [(n, 0, 4) for n in hub]
        + [(n, None, None) for n in cycles]
    )
    assert collect_sorted_rows(resolve_roots(edges_df)) == sorted(
        [*expected, (2**40, 2**40, 0)]
    )


def test_connected_components_handles_shuffled_path_star_and_random_graph(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(900, 950)), (7, 7)]
    edges += [tuple(rng.sample(range(-200, -1), 2)) for _ in range(110)]

    min_labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        (a, b) for a, b in edges if min_labels[a] != min_labels[b]
    ]:
        for a, b in unconverged_edges:
            min_labels[a] = min_labels[b] = min(min_labels[a], min_labels[b])
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(min_labels.items())


def test_tiling_generates_each_pair_exactly_once(spark):
    baskets = generate_baskets(range(-20, 40), [1, 2, 4, 5, 9, 60])
    expected = [
        (n, *pair)
        for n, items in enumerate(baskets)
        for pair in combinations(sorted(items), 2)
    ]
    assert (
        collect_sorted_rows(
            generate_tiled_pairs(make_basket_items_df(spark, baskets), tile_side=4)
        )
        == expected
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pair_counts_include_oversized_baskets(spark, min_baskets):
    baskets = generate_baskets(range(-10, 140), [150, 120, 100, 70, *[1, 3, 8] * 20])
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for items in baskets for item in items)
    expected = sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )
    assert (
        collect_sorted_rows(
            find_frequent_pairs(make_basket_items_df(spark, baskets), min_baskets)
        )
        == expected
    )


def test_oversized_basket_is_not_exploded_into_pairs(spark):
    """Enumerating the basket's 45 billion pairs would take too long for the test to finish."""
    oversized_basket_df = spark.range(300_000).selectExpr(
        "99L AS basket", "id * 1000 AS item"
    )
    basket_items_df = make_basket_items_df(
        spark, [[0, 1000], [0, 1000, 2000, 5]]
    ).union(oversized_basket_df)
    assert collect_sorted_rows(find_frequent_pairs(basket_items_df, 3)) == [
        (0, 1000, 3, 3, 3)
    ]
    counts_df = (
        neighbour_counts(filter_multi_item_baskets(basket_items_df))
        .groupBy("neighbour_count")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(3, 1), (299_999, 299_997), (300_000, 3)]


def test_large_baskets_without_shared_pairs_are_not_exploded(spark):
    """Each item is in one 30,000-item basket and two single-item baskets, giving billions of potential pairs."""
    items_df = spark.range(150_000).selectExpr("id", "xxhash64(id) AS item")
    basket_items_df = items_df.selectExpr(
        "explode(array(id % 5, 10 + id, -1 - id)) AS basket", "item"
    )
    assert find_frequent_pairs(basket_items_df, 3).isEmpty()


def test_basket_union_is_computed_once_for_items_in_same_large_baskets(spark):
    basket_items_df = spark.range(100_000).selectExpr(
        "explode(array(1L, 2L, 3L)) AS basket", "xxhash64(id) AS item"
    )
    assert collect_sorted_rows(
        neighbour_counts(filter_multi_item_baskets(basket_items_df))
        .groupBy("neighbour_count")
        .count()
    ) == [(99_999, 100_000)]


def test_neighbours_are_counted_once_across_large_baskets(spark):
    items = [*range(-1500, 1500), 2**40, 2**63 - 1, -(2**63)]
    baskets = [
        *generate_baskets(items, [2500, 2200, 1100, 1, *[2, 6] * 50]),
        [5000],
        items[-3:],
    ]
    neighbours = defaultdict(set)
    for basket in baskets:
        for item in basket:
            neighbours[item].update(basket)
    expected = sorted(
        (item, len(adjacent) - 1)
        for item, adjacent in neighbours.items()
        if len(adjacent) > 1
    )
    assert (
        collect_sorted_rows(
            neighbour_counts(
                filter_multi_item_baskets(make_basket_items_df(spark, baskets))
            )
        )
        == expected
    )


def reference_pagerank(baskets, iterations):
    """Compute each item's neighbour count, total edge weight and PageRank from an explicit adjacency map."""
    weights = defaultdict(Counter)
    for basket in baskets:
        for item, neighbour in permutations(basket, 2):
            weights[item][neighbour] += 1
    totals = {item: edges.total() for item, edges in weights.items()}
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(iterations):
        scores = {
            item: 0.15 / len(weights)
            + 0.85
            * sum(
                scores[neighbour] * weight / totals[neighbour]
                for neighbour, weight in edges.items()
            )
            for item, edges in weights.items()
        }
    return [
        (item, len(weights[item]), totals[item], pytest.approx(scores[item], rel=1e-10))
        for item in sorted(weights)
    ]


def test_page_rank_matches_reference_for_small_and_large_baskets(spark):
    baskets = generate_baskets(range(-10, 60), [70, 30, 6, 5, 1, *[2, 3] * 20])
    ranks_df = page_rank(
        filter_multi_item_baskets(make_basket_items_df(spark, baskets)),
        iterations=3,
        damping=0.85,
        small_size=5,
    )
    assert collect_sorted_rows(ranks_df) == [
        (item, weight, score)
        for item, _, weight, score in reference_pagerank(baskets, 3)
    ]


@pytest.mark.parametrize("lake", ["small_dir", "awkward_dir"])
def test_copurchase_rank_matches_reference_pagerank(spark, request, lake):
    lake_dir = request.getfixturevalue(lake)
    query = """SELECT list(DISTINCT stock_item_id) FROM invoice_lines
                   WHERE quantity > 0 AND invoice_id IS NOT NULL AND stock_item_id IS NOT NULL GROUP BY invoice_id"""
    baskets = [basket for (basket,) in fetch_sql_rows(query, lake_dir)]
    assert collect_sorted_rows(
        product_copurchase_rank(spark, lake_dir)
    ) == reference_pagerank(baskets, 20)
