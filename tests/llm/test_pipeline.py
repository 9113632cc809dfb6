"""Pipeline tests on synthetic corpora seeded with toxic text, duplicates and benchmark items."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.session import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_ROWS = [(100 + n, generate_text(n, 1500)) for n in range(10, 20)]
BAD_ROWS_BY_STAGE = {
    "toxicity": (200, f"{generate_text(200, 40)} you stupid 1d10t"),
    "exact_dedup": (201, CLEAN_ROWS[0][1].replace(" ", "", 5)),
    "simhash_near_dedup": (202, f"{CLEAN_ROWS[1][1].capitalize()} again"),
    "decontamination": (
        203,
        f"{generate_text(203, 500)} {BENCHMARK_ITEM} {generate_text(204, 500)}",
    ),
}


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows: list[tuple]) -> str:
        tables = {
            "documents": documents(spark, rows),
            "benchmark": spark.createDataFrame(
                [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
            ),
            "labels": spark.createDataFrame(
                [(110, 0), (111, None), (None, 1)], "doc_id long, toxic int"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_its_target_row(spark, corpus, byte_vocabulary):
    corpus_dir = corpus([*EDGE_CASE_ROWS, *CLEAN_ROWS, *BAD_ROWS_BY_STAGE.values()])
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    remaining_rows = {*CLEAN_ROWS, *BAD_ROWS_BY_STAGE.values()}
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        remaining_rows.remove(BAD_ROWS_BY_STAGE[name])
        assert collect_sorted_rows(
            docs_df.filter("doc_id BETWEEN 100 AND 300"), "doc_id", "text"
        ) == sorted(remaining_rows)
        assert docs_df.dtypes == expected_dtypes

    tokenizer = Tokenizer.from_file(byte_vocabulary)
    tokenized_rows = tokenize(spark, docs_df, corpus_dir).collect()
    expected_rows = {*EDGE_CASE_ROWS, *CLEAN_ROWS} - {(1, None), (2, ""), (None, None)}
    assert len(tokenized_rows) == len(expected_rows)
    assert {
        (row.doc_id, tokenizer.decode(row.token_ids)) for row in tokenized_rows
    } == expected_rows
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in tokenized_rows
    )


def test_empty_input_returns_no_rows(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).isEmpty()


def test_retains_most_sample_documents_without_duplicates(spark, small_dir):
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    retained_texts = [
        texts_by_id[doc_id]
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, small_dir), "doc_id"
        )
    ]
    assert (
        0.7 * len(texts_by_id)
        < len(set(retained_texts))
        == len(retained_texts)
        < len(set(texts_by_id))
    )
