import shutil
import struct
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import token_files
from tallyhouse.llm.reports import token_file_contents
from tallyhouse.llm.token_files import SequenceFile, read_documents, write_token_files
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

TOKENIZER_EDGE_CASES = [
    (20, "It's ΟΔΟΣ \u0301a<|endoftext|>b \"quoted\"\x1c\x85 'S 12.5\u2028"),
    (21, "\u00a0 \u3000"),
]


def pack_token_ids(tokenizer: Tokenizer, text: str | None, end_id: int) -> bytes:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(("by_word", "end_id"), [(True, 1), (False, 70_000)])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, configure, tmp_path, word_vocabulary, by_word, end_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = EDGE_CASE_ROWS + TOKENIZER_EDGE_CASES
    output_dir = f"{tmp_path}/token files"
    write_token_files(
        documents(spark, rows),
        word_vocabulary,
        output_dir,
        end_id,
        sequence_length=7,
        by_word=by_word,
    )
    stored_rows = read_documents(spark, output_dir).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(word_vocabulary)
    expected = Counter(
        (doc_id, pack_token_ids(tokenizer, text, end_id)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == expected
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )


def test_documents_ending_on_batch_boundary_round_trip_with_cache_eviction(
    spark, configure, monkeypatch, tmp_path, word_vocabulary
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(token_files, "_WORD_CACHE_BYTES", 500)
    rows = [(n, generate_text(n, 5) if n > 600 else "") for n in range(900)]
    write_token_files(
        documents(spark, rows),
        word_vocabulary,
        str(tmp_path),
        1,
        sequence_length=1,
        by_word=True,
    )
    tokenizer = Tokenizer.from_file(word_vocabulary)
    expected = [(doc_id, pack_token_ids(tokenizer, text, 1)) for doc_id, text in rows]
    assert (
        collect_sorted_rows(read_documents(spark, str(tmp_path)), "doc_id", "ids")
        == expected
    )


def test_sequences_are_zero_copy_views_of_memory_mapped_file(
    spark, tmp_path, word_vocabulary
):
    text = generate_text(1, 3000)
    write_token_files(
        documents(spark, [(1, text)]),
        word_vocabulary,
        str(tmp_path),
        1,
        sequence_length=11,
    )
    ids = [
        *Tokenizer.from_file(word_vocabulary)
        .encode(text, add_special_tokens=False)
        .ids,
        1,
    ]
    (path,) = tmp_path.glob("*.arrows")
    allocated_before = pa.total_allocated_bytes()
    sequences = SequenceFile(str(path))
    middle_sequence = sequences[300][0].to_numpy(zero_copy_only=True)
    assert pa.total_allocated_bytes() <= allocated_before
    assert (
        middle_sequence.tolist() == ids[3300:3311] and middle_sequence.dtype == "uint16"
    )
    assert {len(values) for values, _ in sequences} == {11}
    assert [
        token_id
        for values, mask in sequences
        for token_id in values.filter(mask).to_pylist()
    ] == ids


def test_ignores_orphan_file_from_failed_task_attempt(spark, tmp_path, word_vocabulary):
    write_token_files(
        documents(spark, TOKENIZER_EDGE_CASES), word_vocabulary, str(tmp_path), 1
    )
    shutil.copy(next(tmp_path.glob("*.arrows")), tmp_path / "tokens-000000-lost.arrows")
    assert read_documents(spark, str(tmp_path)).count() == len(TOKENIZER_EDGE_CASES)


def test_empty_input_writes_no_token_files(spark, tmp_path, word_vocabulary):
    write_token_files(documents(spark, []), word_vocabulary, str(tmp_path), 1)
    assert read_documents(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.arrows")
    )


def test_by_word_rejects_whitespace_preserving_tokenizer(
    spark, tmp_path, byte_vocabulary
):
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(
            documents(spark, []), byte_vocabulary, str(tmp_path), 1, by_word=True
        )


def test_report_matches_full_text_encoding(spark, medium_dir, word_vocabulary):
    tokenizer = Tokenizer.from_file(word_vocabulary)
    expected = []
    offset = 0
    for row in (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        packed = pack_token_ids(tokenizer, row["text"], 1)
        expected.append((row["doc_id"], offset, len(packed) // 4, zlib.crc32(packed)))
        offset += len(packed) // 4
    assert collect_sorted_rows(token_file_contents(spark, medium_dir)) == expected
