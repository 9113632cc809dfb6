"""Read and write token ids as Arrow stream files of fixed-length sequences.

Documents are encoded in ascending ``doc_id`` order, terminated with an EOS token and packed contiguously. Each file
covers a range of document ids and has one row per sequence, with these columns:

- ``input_ids``, a fixed-size list of the narrowest unsigned integer type that fits the vocabulary;
- ``attention_mask``, a fixed-size list of bits, unset only for the padding at the end of the file;
- ``documents``, the ``doc_id`` and ``position`` of each document that starts in the sequence.

Files are uncompressed, so a trainer can memory-map them for zero-copy access to any sequence. The ``manifest`` table
lists them in order. It is written last and includes only files from successful tasks, so orphaned files from a lost
executor are never read.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.corpus import text_hash, text_or_empty
from tallyhouse.llm.workers import (
    to_arrow_schema,
    to_list_array,
    rows_to_batches,
    iter_chunks,
    flatten_values,
    lengths_to_offsets,
    once_per_worker,
)
from tallyhouse.session import resolve_hadoop_path

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256

_CHUNK_BYTES = 12 << 20
_WORD_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's  a\tprobe:\n12 Ωmegas, don't SKIP it!"
_FILE_COLUMNS = "number int, name string, sequences long, tokens long"
_DOCUMENT_COLUMNS = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    by_word: bool = False,
) -> None:
    """Tokenize documents into a new folder, one file per partition. Executors must have ``pyarrow.fs`` access to it.

    A null or empty text is encoded as just the EOS token. Null ids sort first, rows with the same id are ordered by
    text hash, and duplicate rows are preserved. Empty input produces an empty manifest.

    Use ``by_word`` with tokenizers that discard whitespace and encode each word independently. Each worker then
    caches the token ids per word, which produces the same ids several times faster.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    text_encoder = _TextEncoder(tokenizer_json)
    probe = pa.array([_PROBE_TEXT])
    if by_word and _WordEncoder(tokenizer_json).encode(probe) != text_encoder.encode(
        probe
    ):
        raise ValueError(
            "This tokenizer keeps white space, so it cannot encode word by word."
        )
    get_encoder = once_per_worker(
        lambda: (_WordEncoder if by_word else _TextEncoder)(tokenizer_json)
    )
    layout = _SequenceLayout(
        np.uint16 if max(text_encoder.greatest_id(), eos_id) < 2**16 else np.uint32,
        sequence_length,
        eos_id,
    )
    uri = _qualify_path(spark, folder)

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in iter_chunks(batch, _CHUNK_BYTES)
        )
        packed = layout.pack(
            (chunk["doc_id"].to_pylist(), get_encoder().encode(chunk["text"]))
            for chunk in chunks
        )
        if (first_batch := next(packed, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        num_sequences = 0
        num_tokens = 0
        file_name = f"tokens-{partition_id:06}-{uuid.uuid4().hex}.arrows"
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as sink, pa.ipc.new_stream(
            sink, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], packed):
                writer.write_batch(batch)
                num_sequences, num_tokens = (
                    num_sequences + len(batch),
                    num_tokens + batch["attention_mask"].flatten().true_count,
                )
        yield pa.record_batch(
            [[partition_id], [file_name], [num_sequences], [num_tokens]], file_schema
        )

    file_schema = to_arrow_schema(_FILE_COLUMNS)
    sort_keys = ["doc_id", "text_hash"]
    rows = docs.select("doc_id", text_hash(), text_or_empty().alias("text"))
    ordered = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest = ordered.mapInArrow(write_file, _FILE_COLUMNS).toArrow().sort_by("number")
    for unit in ("sequences", "tokens"):
        manifest = manifest.append_column(
            f"{unit}_before",
            pa.array(lengths_to_offsets(manifest[unit].to_numpy())[:-1]),
        )
    spark.createDataFrame(manifest).coalesce(1).write.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents from a folder of token files, streaming each file in one task.

    ``start`` is the document's global token offset, and ``n_tokens`` is its token count, including the EOS token.
    ``ids`` holds the token ids as little-endian uint32.
    """
    uri = _qualify_path(spark, folder)
    schema = to_arrow_schema(_DOCUMENT_COLUMNS)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with _open_input_file(f"{uri}/{entry['name']}") as source:
                yield from rows_to_batches(
                    _reassemble_documents(
                        pa.ipc.open_stream(source), entry["tokens_before"]
                    ),
                    schema,
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartitionById(max(manifest.count(), 1), "number").mapInArrow(
        read_files, _DOCUMENT_COLUMNS
    )


class SequenceFile(Sequence):
    """Random-access reader for one token file. Item ``n`` is the token ids and attention mask of sequence ``n``.

    A local file is memory-mapped, and items are zero-copy views of it. A remote file is fetched once.
    """

    def __init__(self, uri: str):
        with _open_input_file(uri) as source:
            self._batches = list(pa.ipc.open_stream(source))

    def __len__(self) -> int:
        return (len(self._batches) - 1) * len(self._batches[0]) + len(self._batches[-1])

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        batch, row = divmod(range(len(self))[index], len(self._batches[0]))
        return (
            self._batches[batch]["input_ids"][row].values,
            self._batches[batch]["attention_mask"][row].values,
        )


@dataclass(frozen=True)
class _SequenceLayout:
    id_type: type
    sequence_length: int
    end_id: int

    def pack(
        self, encoded: Iterable[tuple[list, pa.ListArray]]
    ) -> Iterator[pa.RecordBatch]:
        """Pack a stream of documents into batches, all full except possibly the last. Documents may span batches."""
        batch_size = self.sequence_length * SEQUENCES_PER_BATCH
        tokens = np.empty(0, self.id_type)
        doc_ids = []
        starts = np.empty(0, np.int64)
        for chunk_doc_ids, token_lists in encoded:
            values, offsets = flatten_values(token_lists)
            doc_ids += chunk_doc_ids
            starts = np.append(
                starts, len(tokens) + offsets[:-1] + np.arange(len(token_lists))
            )
            tokens = np.append(
                tokens, np.insert(values.astype(self.id_type), offsets[1:], self.end_id)
            )
            while len(tokens) >= batch_size:
                num_started = np.searchsorted(starts, batch_size)
                yield self._batch(
                    tokens[:batch_size], doc_ids[:num_started], starts[:num_started]
                )
                tokens = tokens[batch_size:]
                doc_ids = doc_ids[num_started:]
                starts = starts[num_started:] - batch_size
        if len(tokens):
            yield self._batch(tokens, doc_ids, starts)

    def _batch(
        self, tokens: np.ndarray, doc_ids: list, starts: np.ndarray
    ) -> pa.RecordBatch:
        length = self.sequence_length
        padded = np.pad(tokens, (0, -len(tokens) % length))
        doc_starts = [
            pa.array(doc_ids, pa.int64()),
            pa.array(starts % length, pa.int32()),
        ]
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    np.arange(len(padded)) < len(tokens), length
                ),
                "documents": to_list_array(
                    pa.StructArray.from_arrays(doc_starts, ["doc_id", "position"]),
                    np.searchsorted(starts, np.arange(0, len(padded) + 1, length)),
                ),
            }
        )


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[dict]:
    """Reassemble documents from a file's packed sequences, dropping the padding."""

    def iter_document_parts() -> Iterator[tuple[int | None, list[np.ndarray]]]:
        doc_id, parts = None, []
        for batch in batches:
            sequences = batch["input_ids"]
            doc_starts = batch["documents"].flatten()
            tokens = (
                sequences.flatten()
                .filter(batch["attention_mask"].flatten())
                .to_numpy()
                .astype("<u4")
            )
            row_indices = batch["documents"].value_parent_indices().to_numpy()
            continuation, *first_parts = np.split(
                tokens,
                row_indices * sequences.type.list_size
                + doc_starts.field("position").to_numpy(),
            )
            parts += [continuation] if len(continuation) else []
            for next_id, first_part in zip(
                doc_starts.field("doc_id").to_pylist(), first_parts
            ):
                if parts:
                    yield doc_id, parts
                doc_id, parts = next_id, [first_part]
        yield doc_id, parts

    for doc_id, parts in iter_document_parts():
        num_tokens = sum(map(len, parts))
        yield {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": num_tokens,
            "ids": b"".join(parts),
        }
        start += num_tokens


class _TextEncoder:
    """Encodes whole texts with the ``tokenizers`` library, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def greatest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))


class _WordEncoder(_TextEncoder):
    """Encodes word by word with a cache. A full cache evicts its newer half, since frequent words are cached early."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.dictionary)
        # Every lookup hashes and copies the cache, and Arrow's memory pool would otherwise retain that memory.
        pa.default_memory_pool().release_unused()
        ids, offsets = flatten_values(ids_by_word.take(dict_encoded.indices))
        return to_list_array(ids, offsets[words.offsets.to_numpy()])

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        cache_indices = (
            pc.index_in(unique_words, self._words).fill_null(-1).to_numpy().copy()
        )
        is_new = cache_indices < 0
        new_words = unique_words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        new_ids = map(
            self._encode_words, batched(new_words.to_pylist(), _WORDS_PER_CALL)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return to_list_array(
            np.array(encoded.ids, np.int32),
            np.searchsorted(encoded.word_ids, np.arange(len(words) + 1)),
        )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified URI, so executors resolve it the same way Spark does."""
    fs, path = resolve_hadoop_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_stream(path)
    )
