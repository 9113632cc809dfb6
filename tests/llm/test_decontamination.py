import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tallyhouse.llm.decontamination import (
    ContainmentIndex,
    drop_contaminated,
    find_benchmark_items,
)
from tallyhouse.llm.reports import benchmark_leaks
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    assert_report_matches_sql,
    documents,
    generate_text,
)

SHORT = generate_text(901, 14)
LONG = generate_text(902, 300)
BENCHMARK_ITEMS = [
    (1, SHORT),
    (1, SHORT),
    (2, LONG),
    (None, generate_text(903, 20)),
    (3, None),
    (4, ""),
    (5, "one id"),
]
CONTAMINATED_ROWS = [
    (20, f"{generate_text(1, 30_000)} {SHORT} {generate_text(2, 30_000)}"),
    (21, "“" + SHORT.upper().replace(" ", ",\n— ") + "”"),
    (
        22,
        " ".join(
            [*LONG.split()[150:], generate_text(3, 500), *LONG.split()[:150], SHORT]
        ),
    ),
    (23, " ".join(SHORT.split()[:12])),
    (24, generate_text(903, 20)),
]
CLEAN_ROWS = [
    *EDGE_CASE_ROWS,
    (30, " ".join(SHORT.split()[:11])),
    (31, " ".join(SHORT.split()[11:])),
]


def shingles(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_containment_search_matches_brute_force(threshold):
    rng = random.Random(1)
    items = [generate_text(n, 5 + n) for n in range(100)]
    perturbed_items = (
        [word if rng.random() > 0.04 else "x" for word in item.split()]
        for item in items * 4
    )
    texts = [
        f"{generate_text(-n, 40)} {' '.join(words)}"
        for n, words in enumerate(perturbed_items, 1000)
    ]
    item_shingles = list(map(shingles, items))
    containment_scores = (
        [len(item & doc) / len(item) for item in item_shingles]
        for doc in map(shingles, texts)
    )
    expected = [
        [(item, score) for item, score in enumerate(row) if score >= threshold]
        for row in containment_scores
    ]
    index = ContainmentIndex(list(range(100)), pa.array(items), 5, threshold)
    assert list(map(sorted, index.search(pa.array(texts)))) == expected
    assert 0 < sum(map(bool, expected)) < len(texts)


@pytest.mark.parametrize("block_bytes", [300, 1 << 20], ids=["blocks", "whole"])
def test_detects_benchmark_items_in_long_reformatted_and_reordered_texts(
    spark, block_bytes
):
    docs_df = documents(spark, CONTAMINATED_ROWS + CLEAN_ROWS)
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS)
    results = find_benchmark_items(
        docs_df, benchmark_df, block_bytes=block_bytes
    ).collect()
    assert len(results) == len(CONTAMINATED_ROWS + CLEAN_ROWS)
    assert {
        row.doc_id: list(map(tuple, row.matches)) for row in results if row.matches
    } == {
        20: [(1, 1.0)],
        21: [(1, 1.0)],
        22: [(1, 1.0), (2, 292 / 296)],
        23: [(1, 0.8)],
        24: [(None, 1.0)],
    }
    clean_df = drop_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    assert Counter(collect_sorted_rows(clean_df, "doc_id", "text")) == Counter(
        CLEAN_ROWS
    )
    assert_columns_untouched(clean_df, docs_df)


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, CONTAMINATED_ROWS), benchmark(spark, [])
    ).count() == len(CONTAMINATED_ROWS)
    assert find_benchmark_items(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()


def test_report_matches_reference_sql(spark, medium_dir):
    assert_report_matches_sql(spark, benchmark_leaks, medium_dir)
