import hashlib
import struct
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import (
    ByteBpe,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from tallyhouse.llm.reports import bpe_round_trip
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.plans import get_physical_plan

FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "'t",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\x1c",
    "aaa",
    "é",
    "1",
    "!",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def codec(byte_vocabulary):
    return ByteBpe.from_file(byte_vocabulary)


@pytest.fixture(scope="module")
def library(byte_vocabulary):
    return Tokenizer.from_file(byte_vocabulary)


@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_matches_reference_tokenizer_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_256), max_size=10))
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_repeated_symbols_merge_left_to_right(codec, library):
    texts = [
        unit * count for unit in ("a", "=", "0", "\n", "ab") for count in range(1, 70)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip(spark, byte_vocabulary, library, rows):
    decoded_df = decode_documents(
        encode_documents(documents(spark, rows), byte_vocabulary), byte_vocabulary
    )
    actual = Counter(
        (row.doc_id, tuple(row.token_ids), row.decoded_text)
        for row in decoded_df.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(library.encode(text or "").ids), text or "")
        for doc_id, text in rows
    )


def test_fused_encode_decode_matches_separate_steps_in_one_arrow_eval(
    spark, byte_vocabulary
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    fused_df = encode_and_decode(docs_df, byte_vocabulary)
    assert get_physical_plan(fused_df).count(") ArrowEvalPython") == 1
    assert (
        fused_df.collect()
        == decode_documents(
            encode_documents(docs_df, byte_vocabulary), byte_vocabulary
        ).collect()
    )


def test_null_token_ids_decode_to_empty_string(spark, byte_vocabulary):
    encoded_df = spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS token_ids")
    assert decode_documents(encoded_df, byte_vocabulary).first().decoded_text == ""


def test_rejects_non_byte_level_vocabulary(word_vocabulary):
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteBpe.from_file(word_vocabulary)


def test_report_digests_match_reference_tokenizer(spark, medium_dir, library):
    expected = []
    for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(bpe_round_trip(spark, medium_dir)) == sorted(expected)
