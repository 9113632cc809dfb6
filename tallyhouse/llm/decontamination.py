"""Benchmark decontamination using size-partitioned MinHash containment search.

A document contains an item if at least a ``threshold`` fraction of the item's distinct word shingles occur anywhere
in it. Their Jaccard similarity can still be tiny, so only items are sketched, not documents. A sketch holds the item's
smallest shingle hashes, each of which occurs in a document with probability equal to the containment.

Items are partitioned by size. A partition's sketch length exceeds the number of missing shingles allowed for its
largest item, so a contained item always reaches its minimum hit count and there are no false negatives. Candidates
are verified against the actual words. Documents are scanned without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.workers import (
    expand_ranges,
    lengths_to_offsets,
    once_per_worker,
    map_chunks,
)
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_BYTES = 32 << 20

# Extra hashes per sketch, so that a single common phrase does not produce a candidate.
_EXTRA_HASHES = 2
_PREFILTER_BITS = 24
_ITEM_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pN\pM]"
_MATCHES_SCHEMA = "array<struct<item_id: long, containment: double>>"


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``matches``, the ``item_id`` and ``containment`` of every item in it.

    ``items`` has ``item_id`` and ``text`` columns. Words are runs of letters and digits, compared in lower case. Items
    and documents that are null or shorter than a shingle never match. Items are deduplicated, while duplicate
    documents and null ids are preserved. If there are no items, no document has matches.

    At most ``block_bytes`` of items, plus one item, are indexed and broadcast at a time. A larger benchmark
    takes one pass over the documents per block and gives the same result.
    """
    result = docs.select(
        "doc_id", "text", F.array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for block_idx, matches in enumerate(
        _iter_match_columns(items, shingle_words, threshold, block_bytes)
    ):
        result = (materialize(result) if block_idx else result).withColumn(
            "matches", F.concat("matches", matches)
        )
    return result.select("doc_id", F.sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which :func:`find_benchmark_items` finds no match, keeping all columns."""
    for block_idx, matches in enumerate(
        _iter_match_columns(items, shingle_words, threshold, block_bytes)
    ):
        docs = (materialize(docs) if block_idx else docs).filter(
            F.array_size(matches) == 0
        )
    return docs


def _iter_match_columns(
    items: DataFrame, shingle_words: int, threshold: float, block_bytes: int
) -> Iterator[Column]:
    """Yield one column per block of items, listing the items contained in each row's text."""
    if not 0 < threshold <= 1:
        raise ValueError(
            "The threshold is a share of an item's shingles, above 0 and at most 1."
        )
    for block in _split_into_blocks(items, block_bytes):
        table = block.toArrow()
        yield _build_match_column(
            ContainmentIndex(
                table["item_id"].to_pylist(), table["text"], shingle_words, threshold
            )
        )


def _split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them, in size order, into blocks of about ``block_bytes``."""
    distinct_items = items.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    size = F.octet_length(text_or_empty()) + _ITEM_BYTES
    if (items.agg(F.sum(size)).first()[0] or 0) <= block_bytes:
        return [distinct_items]
    with_totals = with_running_totals(
        distinct_items, [], [size, "item_id", F.sha2("text", 256)], {"bytes": size}
    )
    with_block = materialize(
        with_totals.selectExpr(
            "item_id", "text", f"bytes_before div {block_bytes} AS block"
        )
    )
    return [
        with_block.filter(F.col("block") == block)
        for block in with_block.agg(F.collect_set("block")).first()[0]
    ]


def _build_match_column(index: "ContainmentIndex") -> Column:
    get_index = once_per_worker(lambda: index)
    return map_chunks(
        text_or_empty(), lambda texts: get_index().search(texts), _MATCHES_SCHEMA
    )


@dataclass(frozen=True)
class _SizePartition:
    """Sketches of similarly sized items, stored as sorted hashes with a parallel array of item indices."""

    hashes: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, sketches: dict[int, np.ndarray]) -> "_SizePartition":
        hashes = np.concatenate(list(sketches.values()))
        item_indices = np.repeat(
            list(sketches), [len(sketch) for sketch in sketches.values()]
        )
        order = np.argsort(hashes)
        return cls(hashes[order], item_indices[order])

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and hit counts of items whose sketches contain any of a document's distinct hashes."""
        starts, ends = (
            np.searchsorted(self.hashes, hashes, side) for side in ("left", "right")
        )
        return np.unique(
            self.items[expand_ranges(starts, ends - starts)[1]], return_counts=True
        )


class ContainmentIndex:
    """MinHash sketches for one block of items. Item sizes within a partition differ by at most a factor of two."""

    def __init__(
        self,
        item_ids: list[int | None],
        texts: pa.Array,
        shingle_words: int,
        threshold: float,
    ):
        self._item_ids = item_ids
        self._texts = _normalize_texts(texts)
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._quorums = np.zeros(len(item_ids), int)
        sketches: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for item_idx, text in enumerate(self._texts):
            words = text.split()
            if shingle_count := len(self._shingles(words)):
                max_shingles = 1 << (shingle_count - 1).bit_length()
                sketch = np.unique(self._hashes([words]))[
                    : self._may_lack(max_shingles) + 1 + _EXTRA_HASHES
                ]
                sketches[max_shingles][item_idx] = sketch.copy()
                self._quorums[item_idx] = len(sketch) - self._may_lack(shingle_count)
        self._partitions = [
            _SizePartition.of(partition) for partition in sketches.values()
        ]
        # Prefilter on the leading bits to discard most document hashes before searching any partition.
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        for partition in self._partitions:
            self._sieve[partition.hashes >> (64 - _PREFILTER_BITS)] = True

    def search(self, texts: pa.Array) -> list[list[tuple[int | None, float]]]:
        """Return the id and exact containment of the items contained in each text."""
        documents = [text.split() for text in _normalize_texts(texts)]
        hashes = self._hashes(documents)
        candidate_positions = np.flatnonzero(
            self._sieve[hashes >> (64 - _PREFILTER_BITS)]
        )
        doc_offsets = np.searchsorted(
            candidate_positions, lengths_to_offsets(list(map(len, documents)))
        )
        return [
            (
                list(self._verified(words, hashes[candidate_positions[start:end]]))
                if start < end
                else []
            )
            for words, start, end in zip(documents, doc_offsets, doc_offsets[1:])
        ]

    def _verified(
        self, words: list[bytes], hashes: np.ndarray
    ) -> Iterator[tuple[int | None, float]]:
        hashes, doc_shingles = np.unique(hashes), None
        for partition in self._partitions:
            item_indices, hit_counts = partition.hits(hashes)
            for item_idx in item_indices[hit_counts >= self._quorums[item_indices]]:
                doc_shingles = doc_shingles or self._shingles(words)
                item_shingles = self._shingles(self._texts[item_idx].split())
                if (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                ) >= self._threshold:
                    yield self._item_ids[item_idx], containment

    def _may_lack(self, shingle_count: int) -> int:
        """Return how many shingles a contained item may be missing. The epsilon keeps rounding from losing matches."""
        return math.floor(shingle_count * (1 - self._threshold) + 1e-6)

    def _shingles(self, words: list[bytes]) -> set[tuple[bytes, ...]]:
        return set(zip(*(words[start:] for start in range(self._shingle_words))))

    def _hashes(self, documents: list[list[bytes]]) -> np.ndarray:
        """Hash the shingle starting at each word. Shingles that cross a document boundary can only add candidates."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(documents)), np.uint64
        )
        hashes = np.zeros(max(len(word_hashes) - self._shingle_words + 1, 0), np.uint64)
        for start in range(self._shingle_words):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[start : start + len(hashes)]
            )
        return hashes


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and replace everything except letters, combining marks and digits with spaces."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    return [
        text.translate(_ASCII_SEPARATORS)
        for text in lowered.cast(pa.large_binary()).to_pylist()
    ]
