"""Exact deduplication using an extendible hash index on shared storage.

Two texts are duplicates if their bytes match after removing ASCII whitespace. The hash of those bytes, the *key*, is
only used to locate candidates:

1. An initial scan measures the data size per key prefix. The directory doubles until every bucket fits its capacity.
2. Each bucket, a range of keys, is assigned to one task. The task resolves hash collisions by chaining and byte
   comparison, then writes the bucket's file.
3. Doubling cannot split duplicates of a single text. A bucket that remains over capacity is salted across overflow
   pages, one task per page, and only one representative of each text per page goes through a second comparison.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import filter_documents, text_hash, text_or_empty
from tallyhouse.llm.workers import (
    to_arrow_schema,
    rows_to_batches,
    lengths_to_offsets,
    once_per_worker,
    map_each_value,
    batches_to_rows,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialize, make_scratch_path, scratch_scope

Hasher = Callable[[bytes], int]

BUCKET_BYTES = 64 << 20
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_KEY_BITS = 63
# Cap the directory at 2 ** 22 slots regardless of corpus size; beyond that, buckets use overflow pages.
_MAX_DEPTH = 22
# Estimated per-row overhead in a task, excluding the text.
_ROW_BYTES = 512

_PAGE_COLUMNS = (
    "key long, link int, overflow boolean, doc_id long, text_hash long, length int, "
    "keep_id long, group_size long, kept boolean, text_sha256 string, content binary, page int"
)
_RESULT_COLUMNS = [
    "doc_id",
    "keep_id",
    "group_size",
    "kept",
    "text_sha256",
    "text_hash",
]


def group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per row of ``docs`` with its duplicate group. See :meth:`HashIndex.groups`."""
    return HashIndex.build(
        docs, make_scratch_path(docs.sparkSession, "hash-index")
    ).groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, preserving all columns."""
    return filter_documents(docs, group_exact_duplicates(docs).filter("kept"))


@dataclass(frozen=True)
class Directory:
    """Maps a slot (the first ``depth`` bits of a key) to a bucket.

    The arrays are indexed by slot. Adjacent slots share a bucket when its local depth is less than ``depth``.
    """

    depth: int
    local_depth: np.ndarray
    first_page: np.ndarray
    pages: np.ndarray

    @classmethod
    def grow(cls, prefix_sizes: np.ndarray, capacity: int) -> "Directory":
        """Build a directory by splitting oversized buckets. ``prefix_sizes`` holds the bytes per max-depth prefix."""
        max_depth = len(prefix_sizes).bit_length() - 1
        offsets = lengths_to_offsets(prefix_sizes)
        depth, local_depth = 0, np.zeros(1, np.int32)
        while True:
            prefix = np.arange(1 << depth) >> (depth - local_depth)
            suffix_bits = max_depth - local_depth
            bucket_sizes = (
                offsets[(prefix + 1) << suffix_bits] - offsets[prefix << suffix_bits]
            )
            over_capacity = bucket_sizes > capacity
            if depth == max_depth or not over_capacity.any():
                break
            depth = depth + 1
            local_depth = np.repeat(local_depth + over_capacity, 2)
        pages = np.maximum(1, -(-bucket_sizes // capacity)).astype(np.int32)
        is_bucket_start = np.diff(prefix << suffix_bits, prepend=-1) > 0
        return cls(
            depth,
            local_depth,
            np.cumsum(pages * is_bucket_start, dtype=np.int32) - pages,
            pages,
        )

    @property
    def page_count(self) -> int:
        return int(self.first_page[-1] + self.pages[-1])

    def pages_of(self, key: int) -> range:
        slot = key >> (_KEY_BITS - self.depth)
        return range(self.first_page[slot], self.first_page[slot] + self.pages[slot])

    def buckets(self) -> pa.Table:
        """Return one row per bucket with its key ``prefix`` of ``local_depth`` bits and its page range."""
        first_page, slot = np.unique(self.first_page, return_index=True)
        depths = self.local_depth[slot]
        columns = [slot >> (self.depth - depths), depths, first_page, self.pages[slot]]
        return pa.table(columns, ["prefix", "local_depth", "first_page", "pages"])


@dataclass(frozen=True)
class HashIndex:
    """A hash index in a folder shared by all executors: a ``directory`` table and one file per page in ``pages``."""

    spark: SparkSession
    folder: str
    hasher: Hasher = xxh64_intdigest

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        hasher: Hasher = xxh64_intdigest,
    ) -> "HashIndex":
        """Index all documents in a new folder. Results are independent of the bucket size and the 64-bit ``hasher``."""
        spark = docs.sparkSession
        text = text_or_empty().cast("binary")
        directory = _plan_directory(docs, bucket_bytes, hasher)
        get_directory = once_per_worker(lambda: directory)

        def assign_page(row: dict) -> tuple[int, bytes, int, bool]:
            key, content = _get_key_and_content(row["text"], hasher)
            pages = get_directory().pages_of(key)
            return key, content, pages[row["salt"] % len(pages)], len(pages) > 1

        salted_text = F.struct(text.alias("text"), F.xxhash64("doc_id").alias("salt"))
        assigned = docs.select(
            F.col("doc_id").cast("long"),
            text_hash(),
            F.length(text_or_empty()).alias("length"),
            F.lit(1).alias("group_size"),
            map_each_value(
                salted_text,
                assign_page,
                "key long, content binary, page int, overflow boolean",
            ).alias("place"),
        )
        partitioned = (
            assigned.select("*", "place.*")
            .drop("place")
            .repartitionById(directory.page_count, "page")
        )
        _resolve_duplicates_by_key(partitioned).write.partitionBy("page").parquet(
            f"{folder}/pages"
        )
        spark.createDataFrame(directory.buckets()).coalesce(1).write.parquet(
            f"{folder}/directory"
        )
        return cls(spark, folder, hasher)

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash``.

        Each duplicate group keeps the row with the most code points, breaking ties by smallest id (nulls last).
        Identical rows are counted individually, and exactly one row per group is ``kept``. Null, empty and blank
        texts form one group. The digest is computed with whitespace removed. Empty input produces no rows.
        """
        return _merge_overflow(self._pages())

    def copies_of(self, text: str) -> DataFrame:
        """Return the rows of :meth:`groups` matching the key and digest of ``text``, reading only its bucket's files."""
        key, content = _get_key_and_content(text.encode(), self.hasher)
        buckets = self.spark.read.parquet(f"{self.folder}/directory")
        bucket = buckets.filter(
            f"prefix = shiftright({key}L, {_KEY_BITS} - local_depth)"
        ).first()
        in_bucket = F.col("page").between(
            bucket.first_page, bucket.first_page + bucket.pages - 1
        )
        key_matches = _merge_overflow(
            self._pages().filter(in_bucket & (F.col("key") == key))
        )
        return key_matches.filter(
            F.col("text_sha256") == hashlib.sha256(content).hexdigest()
        )

    def _pages(self) -> DataFrame:
        return self.spark.read.schema(_PAGE_COLUMNS).parquet(f"{self.folder}/pages")


def _get_key_and_content(text: bytes, hasher: Hasher) -> tuple[int, bytes]:
    content = text.translate(None, _WHITE_SPACE)
    return hasher(content) >> (64 - _KEY_BITS), content


def _plan_directory(docs: DataFrame, bucket_bytes: int, hasher: Hasher) -> Directory:
    """Size the directory from the bytes per key prefix. A small corpus gets smaller buckets to keep all cores busy."""

    def get_prefix_and_size(text: bytes) -> tuple[int, int]:
        key, content = _get_key_and_content(text, hasher)
        return key >> (_KEY_BITS - _MAX_DEPTH), len(content) + _ROW_BYTES

    spark = docs.sparkSession
    size_sum = F.sum("load").alias("load")
    row_sizes = docs.select(
        map_each_value(
            text_or_empty().cast("binary"), get_prefix_and_size, "prefix int, load long"
        ).alias("row")
    )
    with scratch_scope(spark):
        full_histogram = materialize(
            row_sizes.select("row.*").groupBy("prefix").agg(size_sum)
        )
        total_bytes = full_histogram.agg(size_sum).first().load or 0
        capacity = max(
            min(
                bucket_bytes,
                total_bytes // int(spark.conf.get("spark.sql.shuffle.partitions")),
            ),
            _ROW_BYTES,
        )
        depth = min((total_bytes // capacity).bit_length() + 3, _MAX_DEPTH)
        histogram = (
            full_histogram.groupBy(F.shiftright("prefix", _MAX_DEPTH - depth))
            .agg(size_sum)
            .toArrow()
        )
    prefix_sizes = np.zeros(1 << depth, np.int64)
    prefix_sizes[histogram[0].to_numpy()] = histogram[1].to_numpy()
    return Directory.grow(prefix_sizes, capacity)


def _resolve_duplicates_by_key(partitioned: DataFrame) -> DataFrame:
    """Group duplicates within each partition. Sorting by key keeps only one hash chain in memory at a time."""
    schema = to_arrow_schema(_PAGE_COLUMNS)

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_key = groupby(batches_to_rows(batches), itemgetter("key"))
        return rows_to_batches(
            (row for _, key_rows in by_key for row in _resolve_chain(key_rows)), schema
        )

    return partitioned.sortWithinPartitions("key").mapInArrow(
        resolve_partition, _PAGE_COLUMNS
    )


def _resolve_chain(key_rows: Iterable[dict]) -> Iterator[dict]:
    """Group the rows of one hash key by content and select the row to keep in each group.

    Identical rows all land on the same page, so they are counted rather than buffered. The representative of an
    overflow page's group retains its ``link`` (its position in the chain), which is needed to join back to that page.
    """
    chain: list[bytes] = []
    members: list[Counter] = []
    for row in key_rows:
        content = row.pop("content")
        if content not in chain:
            chain.append(content)
            members.append(Counter())
        members[chain.index(content)][tuple(row.items())] += 1
    for chain_index, (content, row_counts) in enumerate(zip(chain, members)):
        representative = min(row_counts, key=lambda row: _dedup_sort_key(dict(row)))
        group_fields = {
            "keep_id": dict(representative)["doc_id"],
            "group_size": sum(
                dict(row)["group_size"] * count for row, count in row_counts.items()
            ),
            "text_sha256": hashlib.sha256(content).hexdigest(),
        }
        kept_row = {
            "link": chain_index,
            **dict(representative),
            **group_fields,
            "kept": True,
        }
        yield {**kept_row, "content": content} if kept_row["overflow"] else kept_row
        row_counts[representative] -= 1
        yield from (
            {"link": chain_index, **dict(row), **group_fields, "kept": False}
            for row in row_counts.elements()
        )


def _dedup_sort_key(row: dict) -> tuple:
    return -row["length"], row["doc_id"] is None, row["doc_id"], row["text_hash"]


def _merge_overflow(pages: DataFrame) -> DataFrame:
    """Deduplicate representatives across overflow pages and join the results back to the rows they represent."""
    overflow = pages.filter("overflow")
    join_keys = ["page", "key", "link"]
    merged = _resolve_duplicates_by_key(
        overflow.filter("kept").withColumn("overflow", F.lit(False)).repartition("key")
    )
    group_results = merged.select(
        *join_keys, "keep_id", "group_size", F.col("kept").alias("page_wins")
    )
    resolved = lookup(
        overflow.drop("keep_id", "group_size"), group_results, join_keys, "inner"
    )
    resolved = resolved.withColumn("kept", F.col("kept") & F.col("page_wins"))
    return (
        pages.filter("NOT overflow")
        .select(_RESULT_COLUMNS)
        .union(resolved.select(_RESULT_COLUMNS))
    )
