"""Byte-level BPE encoding and decoding using an index of pair occurrences.

Each task processes its partition in blocks of a few megabytes and encodes each distinct pre-token (piece) in a block
once. The pieces are stored in a single linked list of symbols, and an index maps the rank of every mergeable pair to
its positions. Merges are applied in ascending rank order, each at all its positions at once, and any new pairs formed
with neighbouring symbols are added to the index. Token ids match the ``tokenizers`` library for the same file.
"""

import heapq
import json
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.workers import (
    CharacterClasses,
    to_list_array,
    code_points,
    flatten_bytes,
    flatten_values,
    lengths_to_offsets,
    once_per_worker,
    map_chunks,
)

BLOCK_BYTES = 6 << 20

# A piece is a contraction, or a run of characters in one of these classes (or in none) with an optional leading space.
_CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}")
_SPACE = 0
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Bytes that map to themselves in vocabulary files. The rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each ``text`` in full as ``token_ids``, replacing any existing column of that name.

    Null or empty text yields no ids. Special token strings are encoded as those tokens. Rows are processed
    independently with no shuffle, so null ids, duplicate rows and empty tables pass through.
    """
    get_codec = _broadcast_codec(tokenizer_path)
    ids = map_chunks(
        text_or_empty(),
        lambda texts: get_codec().encode(texts),
        "array<int>",
        BLOCK_BYTES,
    )
    return docs.withColumn("token_ids", ids)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_text``, replacing any existing column of that name.

    Special tokens are included in the output. A null list decodes to an empty string, invalid UTF-8 becomes U+FFFD,
    and an out-of-vocabulary id raises an error.
    """
    get_codec = _broadcast_codec(tokenizer_path)
    ids = F.coalesce("token_ids", F.array())
    return encoded.withColumn(
        "decoded_text",
        map_chunks(ids, lambda id_lists: get_codec().decode(id_lists), "string"),
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine :func:`encode_documents` and :func:`decode_documents` in one Python worker per task instead of two."""
    get_codec = _broadcast_codec(tokenizer_path)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], ["ids", "text"]
        )

    result = map_chunks(
        text_or_empty(), round_trip, "ids array<int>, text string", BLOCK_BYTES
    )
    return docs.withColumns(
        {"token_ids": result["ids"], "decoded_text": result["text"]}
    )


def _broadcast_codec(tokenizer_path: str) -> Callable[[], "ByteBpe"]:
    codec = ByteBpe.from_file(tokenizer_path)
    return once_per_worker(lambda: codec)


class ByteBpe:
    """Byte-level BPE codec for one vocabulary. Input Arrow arrays must not contain nulls."""

    def __init__(self, config: dict):
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True)
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in config["added_tokens"]
            )
        ):
            raise ValueError(
                "Only plain byte-level BPE is supported: no normaliser, affixes, dropout or stripping."
            )

        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): b for n, b in enumerate(non_printable)
        }
        vocab = model["vocab"]
        self.specials: dict[str, int] = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab.keys() - self.specials.keys()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.specials.items()
        }
        self.size = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size)]
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        ).reshape(-1, 3)
        keys = self._pair_key(self.merges[:, 0], self.merges[:, 1])
        self._ranks = np.append(np.argsort(keys, kind="stable"), -1).astype(np.int32)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._classes = CharacterClasses(_classify_character)

    @classmethod
    def from_file(cls, tokenizer_path: str) -> "ByteBpe":
        """Read a vocabulary in the JSON format of the ``tokenizers`` library."""
        return cls(json.loads(Path(tokenizer_path).read_text("utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = np.append(self._piece_starts(texts, data), len(data)).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.binary(), len(piece_offsets) - 1, buffers
        ).dictionary_encode()
        ids, id_offsets = flatten_values(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return to_list_array(
            ids, id_offsets[np.searchsorted(piece_offsets, text_offsets)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = flatten_values(id_lists)
        texts = pc.binary_join(to_list_array(self._spellings.take(ids), offsets), b"")
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def ranks_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or -1 if the pair has no merge rule."""
        keys = self._pair_key(left_ids, right_ids)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)

    def _pair_key(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) * (self.size + 1) + right_ids

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(pieces)
        symbols = self._byte_ids[data]
        for token, token_id in self.specials.items():
            if (piece_idx := pieces.index(token.encode()).as_py()) >= 0:
                symbols[offsets[piece_idx] : offsets[piece_idx + 1]] = self.size
                symbols[offsets[piece_idx]] = token_id
        symbols = _PairIndex(self, symbols, offsets).merge_all()
        token_positions = np.flatnonzero(symbols != self.size)
        return to_list_array(
            symbols[token_positions], np.searchsorted(token_positions, offsets)
        )

    def _piece_starts(self, texts: pa.Array, data: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each piece. Pieces never cross a text or special token boundary."""
        joined = data.tobytes().decode()
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        special_spans = []
        if special_tokens := [token for token in self.specials if token in joined]:
            pattern = re.compile(
                "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            )
            special_spans = [
                match.span()
                for bounds in pairwise(text_offsets)
                for match in pattern.finditer(joined, *bounds)
            ]

        char_codes = code_points(joined)
        is_boundary = np.zeros(len(char_codes) + 1, bool)
        is_boundary[np.append(text_offsets, np.array(special_spans, int))] = True
        is_start = _find_piece_starts(
            char_codes, self._classes(char_codes), is_boundary
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        is_first_byte = (data & 0xC0) != 0x80
        is_first_byte[is_first_byte.copy()] = is_start
        return np.flatnonzero(is_first_byte)


def _classify_character(character: str) -> int:
    """Classify a character with the ``tokenizers`` regex engine, to match the library on recent Unicode letters."""
    matches = (
        not normalizers.Replace(Regex(pattern), "").normalize_str(character)
        for pattern in _CLASS_PATTERNS
    )
    return [*matches, True].index(True)


def _find_piece_starts(
    char_codes: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Flag the characters that start a piece. ``is_boundary`` marks forced starts and the end of the last text."""
    class_changes = classes[1:] != classes[:-1]
    is_start = is_boundary.copy()
    is_start[1:-1] |= class_changes & (char_codes[:-1] != ord(" "))
    # Split off the last whitespace character before a word: a space prefixes the word, any other is its own piece.
    is_start[:-2] |= class_changes & (classes[:-1] == _SPACE) & ~is_boundary[1:-1]
    apostrophes = np.flatnonzero(is_start[:-1] & (char_codes == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[char_codes[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start[:-1]


class _PairIndex:
    """Linked list of the symbols of many pieces, with the positions of mergeable pairs indexed by rank.

    A single sentinel position, which holds no symbol, is the neighbour at both ends of every piece.
    """

    def __init__(self, codec: ByteBpe, symbols: np.ndarray, offsets: np.ndarray):
        sentinel = len(symbols)
        self._codec = codec
        self._symbols = np.append(symbols, np.int32(codec.size))
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self._after = positions + 1
        self._before = positions - 1
        self._after[offsets - 1] = self._before[offsets] = sentinel
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._add_pairs_at(positions)

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols. Positions removed by a merge are set to the vocabulary size."""
        symbols = self._symbols
        next_pos = self._after
        prev_pos = self._before
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            left, right, merged = self._codec.merges[rank]
            positions = np.concatenate(self._positions.pop(rank))
            # Skip stale entries whose symbols were consumed by earlier merges.
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._without_overlaps(np.unique(positions))
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = merged, self._codec.size
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            self._add_pairs_at(np.concatenate([prev_pos[positions], positions]))
        return symbols[:-1]

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _add_pairs_at(self, positions: np.ndarray) -> None:
        ranks = self._codec.ranks_of(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        rank_offsets = [
            0,
            *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(),
            len(ranks),
        ]
        for start, end in pairwise(rank_offsets):
            if (rank := int(ranks[start])) < 0:
                continue
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])
