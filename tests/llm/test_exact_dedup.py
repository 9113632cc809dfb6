import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import filter_documents, read_table, text_hash
from tallyhouse.llm.exact_dedup import (
    Directory,
    HashIndex,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tallyhouse.llm.reports import exact_copy_groups
from tallyhouse.session import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    assert_report_matches_sql,
    documents,
    generate_text,
)
from tests.plans import get_physical_plan

DUPLICATE_ROWS = [
    (10, "a b c"),
    (11, "a  b\nc"),
    (12, "ab \t c"),
    (13, "a\u00a0b c"),
    (14, "A b c"),
    (None, "a   bc"),
]
HOT_KEY_ROWS = [(1000 + n, "the same" + " " * (n % 7) + "text") for n in range(600)]
ROWS = [
    *EDGE_CASE_ROWS,
    *DUPLICATE_ROWS,
    *HOT_KEY_ROWS,
    *((100 + n, generate_text(n % 250, 8)) for n in range(400)),
]


def brute_force_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return Counter(
        (
            member[2],
            min(members)[2],
            len(members),
            position == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for position, member in enumerate(sorted(members))
    )


@pytest.mark.parametrize(
    "hasher",
    [xxh64_intdigest, lambda content: len(content) % 3 << 62],
    ids=["good", "colliding"],
)
def test_groups_match_brute_force_regardless_of_hash_collisions(
    spark, tmp_path, hasher
):
    index = HashIndex.build(
        documents(spark, ROWS), str(tmp_path), bucket_bytes=60_000, hasher=hasher
    )
    assert Counter(
        collect_sorted_rows(index.groups().drop("text_hash"))
    ) == brute_force_dedup(ROWS)
    assert collect_sorted_rows(index.copies_of("abc"), "doc_id", "keep_id") == [
        (None, 11),
        (10, 11),
        (11, 11),
        (12, 11),
    ]
    assert index.copies_of("not in the index").isEmpty()


def test_hot_key_rows_are_distributed_across_pages(spark, tmp_path):
    HashIndex.build(documents(spark, HOT_KEY_ROWS), str(tmp_path), bucket_bytes=30_000)
    pages_df = spark.read.parquet(f"{tmp_path}/pages")
    assert max(collect_sorted_rows(pages_df.groupBy("page").count(), "count")) < (100,)
    assert (
        pages_df.filter("content IS NOT NULL").count()
        == pages_df.select("page").distinct().count()
    )


def test_directory_doubles_only_on_bucket_overflow():
    directory = Directory.grow(np.array([1, 1, 1, 1, 6, 3, 2, 25]), capacity=10)
    assert directory.local_depth.tolist() == [1, 1, 1, 1, 2, 2, 3, 3]
    assert directory.buckets().to_pydict() == {
        "prefix": [0b0, 0b10, 0b110, 0b111],
        "local_depth": [1, 2, 3, 3],
        "first_page": [0, 1, 2, 3],
        "pages": [1, 1, 1, 3],
    }
    assert Directory.grow(np.ones(8, int), capacity=10).depth == 0


def test_dedup_keeps_one_complete_row_per_group(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS + DUPLICATE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    dropped_rows = [
        (1, None),
        (2, ""),
        (None, None),
        (10, "a b c"),
        (12, "ab \t c"),
        (None, "a   bc"),
    ]
    assert Counter(collect_sorted_rows(deduped_df, "doc_id", "text")) == Counter(
        set(EDGE_CASE_ROWS + DUPLICATE_ROWS) - set(dropped_rows)
    )
    assert_columns_untouched(deduped_df, docs_df)


def test_filter_documents_shuffles_each_join_side_once(spark, configure, small_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = read_table(spark, small_dir, "documents")
    assert (
        get_physical_plan(
            filter_documents(
                docs_df, materialize(docs_df.select("doc_id", text_hash()))
            )
        ).count(") Exchange\n")
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, medium_dir):
    assert_report_matches_sql(spark, exact_copy_groups, medium_dir)
