import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.reports import near_copy_groups
from tallyhouse.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    find_spanning_edges,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    generate_text,
)

NEAR_DUPLICATES = [
    (100 + n, f"{generate_text(n % 3, 400)} {generate_text(n, 2)}") for n in range(60)
]


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(vertices, edges) -> dict[int, frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def brute_force_clusters(values, radius: int) -> dict[int, frozenset]:
    return find_connected_components(
        values,
        (pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius),
    )


def generate_clustered_hashes(num_clusters: int, num_samples: int) -> list[int]:
    rng = random.Random(5)
    centers = [rng.getrandbits(64) for _ in range(num_clusters)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randint(0, 5)))
        for _ in range(num_samples)
    )
    return list(
        {rng.choice(centers) ^ mask << rng.randint(0, 1) for mask in flip_masks}
    )


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        ("A b\tc\n\nD É a B c", ["a b c", "b c d", "c d É", "d É a", "É a b", "a b c"]),
        (" Two\u00a0in  words ", ["two\u00a0in words"]),
        (" \n", []),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, text, shingles):
    hashes = (
        spark.range(1)
        .select(F.array(*(F.xxhash64(F.lit(shingle)) for shingle in shingles)))
        .first()[0]
    )
    expected = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    assert fingerprint(text.encode(), 3) % 2**64 == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_hamming_pairs_match_brute_force_within_each_group(radius):
    values = (generate_clustered_hashes(2, 150) * 2)[:200]
    group_ends = np.repeat([1, 64, 66, 200], [1, 63, 2, 134])
    expected = {
        (i, j)
        for i in range(200)
        for j in range(i + 1, group_ends[i])
        if hamming_distance(values[i], values[j]) <= radius
    }
    assert (
        set(zip(*find_hamming_pairs(np.array(values, np.uint64), group_ends, radius)))
        == expected
    )


@pytest.mark.parametrize("largest_group", [40, 4096])
def test_splitting_oversized_band_groups_preserves_connected_components(
    spark, configure, largest_group
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    values = [value - 2**63 for value in generate_clustered_hashes(2, 900)]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    assert find_connected_components(
        values, find_spanning_edges(fingerprints_df, 2, largest_group).collect()
    ) == brute_force_clusters(values, 2)


def test_component_id_is_min_doc_id_with_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    fingerprints = [
        (doc_id, fingerprint((text or "").encode(), 3)) for doc_id, text in rows
    ]
    clusters = brute_force_clusters({value for _, value in fingerprints}, 2)
    expected = [
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in clusters[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    docs_df = documents(spark, rows)
    assert Counter(
        collect_sorted_rows(
            group_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
        )
    ) == Counter(expected)

    deduped_df = drop_near_duplicates(docs_df)
    representatives = {
        clusters[value]: (component_id,) for _, value, component_id in expected
    }
    assert Counter(collect_sorted_rows(deduped_df, "doc_id")) == Counter(
        representatives.values()
    )
    assert max(map(len, clusters.values())) > 5
    assert_columns_untouched(deduped_df, docs_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, medium_dir):
    rows = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by([("doc_id", "descending")])
        .to_pylist()
    )
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"].encode(), 3) % 2**64 for row in rows
    }
    min_doc_ids = {value: doc_id for doc_id, value in fingerprints.items()}
    clusters = brute_force_clusters(min_doc_ids, 2)
    expected = [
        (doc_id, f"{value:016x}", min(map(min_doc_ids.get, clusters[value])))
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_rows(near_copy_groups(spark, medium_dir)) == sorted(expected)
