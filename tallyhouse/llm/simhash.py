"""Near-duplicate detection using SimHash fingerprints and bit-sliced comparison.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Two fingerprints within Hamming distance
``radius`` match on at least one of ``radius + 1`` bands, so only those that share a band are compared. Oversized
groups are split recursively in the same way on their remaining bits, which bounds the group size without missing any
pair. Within a group, word-level operations compare one fingerprint with 64 others at once, and each task emits only a
spanning forest of the matching pairs.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import filter_documents, text_hash, text_or_empty
from tallyhouse.llm.workers import expand_ranges, map_each_value
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.session import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MAX_GROUP_SIZE = 4096

_SEED = 42
_LANES = 64
_ALL_LANES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    max_group_size: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    ``leads`` marks the component's canonical row, and ``text_hash`` distinguishes rows with the same id. Texts without
    words have fingerprint zero and are matched normally. Duplicate rows are preserved. Rows with a null id are also
    matched, but are canonical only if the component has no non-null id. Empty input produces empty output.
    ``max_group_size`` controls how the work is split and does not affect the result.
    """
    fingerprint_col = map_each_value(
        text_or_empty().cast("binary"),
        lambda text: fingerprint(text, shingle_words),
        "long",
    )
    rows = materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            text_hash(),
            fingerprint_col.alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), radius, max_group_size)
    )
    connected = materialize(
        lookup(distinct, components, {"fingerprint": "node"}, "inner")
    )
    canonical = lookup(
        connected,
        connected.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    canonical = distinct.join(
        canonical.select("fingerprint", "leader"), "fingerprint", "left"
    )
    canonical_key = F.coalesce("leader", "first")
    return lookup(rows, canonical, "fingerprint").select(
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (sort_key == canonical_key).alias("leads"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one canonical row, with all its columns, for each component from :func:`group_near_duplicates`."""
    return filter_documents(
        docs, group_near_duplicates(docs, shingle_words, radius).filter("leads")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle counts as one.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_group_size: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Return edges that span the graph of distinct ``fingerprint`` values within Hamming distance ``radius``.

    A group with ``n`` unshared bits has at most ``2 ** n`` members, so splitting terminates after a few levels: at
    most five with the default settings, and one if no group is oversized.
    """
    if radius < 0 or max_group_size < 2**radius:
        raise ValueError(
            "The radius must not be negative, and a group must hold 2 ** radius fingerprints."
        )
    group_keys = ["mask", "shared_bits"]
    bounded_groups = []
    members, masks = fingerprints.withColumn("mask", F.lit(0).cast("long")), [0]
    while masks:
        refined_masks = (
            F.array(*map(F.lit, _refine_masks(mask, radius))) for mask in masks
        )
        refined_masks = F.map_from_arrays(
            F.lit(masks).cast("array<long>"), F.array(*refined_masks)
        )
        members = members.withColumn("mask", F.explode(refined_masks[F.col("mask")]))
        members = members.withColumn(
            "shared_bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = materialize(
            members.groupBy(group_keys)
            .count()
            .filter(F.col("count") > max_group_size)
            .drop("count")
        )
        masks = oversized.agg(F.collect_set("mask")).first()[0]
        bounded_groups.append(
            lookup(members, oversized, group_keys, "left_anti") if masks else members
        )
        members = lookup(members, oversized, group_keys, "left_semi")

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, group_ends in _rebatch_by_group(batches):
            roots = _find_component_roots(
                len(values),
                *find_hamming_pairs(values.view(np.uint64), group_ends, radius),
            )
            is_child = roots != np.arange(len(values))
            yield pa.record_batch(
                [values[roots[is_child]], values[is_child]], ["root", "member"]
            )

    grouped = (
        union_all(bounded_groups)
        .select(*group_keys, "fingerprint")
        .repartition(*group_keys)
    )
    return grouped.sortWithinPartitions(*group_keys, "fingerprint").mapInArrow(
        emit_edges, "root long, member long"
    )


def find_hamming_pairs(
    values: np.ndarray, group_ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j < group_ends[i]`` whose values differ in at most ``radius`` bits.

    Values are bit-sliced: bit ``p`` of a block of 64 values is stored as one word of plane ``p``. The 64 distance
    counters between a query and a block use the same layout, one word per counter bit. The counters are biased to
    overflow as soon as the distance exceeds the radius, and a carry-save adder accumulates two planes at a time. A
    block is pruned once all its lanes have overflowed.
    """
    padded = np.append(values, np.zeros(-len(values) % _LANES, np.uint64))
    planes = [
        np.packbits(padded >> bit & 1, bitorder="little").view("<u8")
        for bit in range(64)
    ]

    starts = np.arange(1, len(values) + 1)
    block_counts = np.where(
        starts < group_ends, (group_ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    queries, blocks = expand_ranges(starts // _LANES, block_counts)
    rejected = ~_lane_masks_from(starts[queries], blocks) | _lane_masks_from(
        group_ends[queries], blocks
    )

    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_LANES * (bias >> i & 1)) for i in range(width)
    ]
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ (values[queries] >> plane & 1) * _ALL_LANES
            for plane in (bit, bit + 1)
        )
        partial_sum = counter_bits[0] ^ diff_a
        counter_bits[0], carry = (
            partial_sum ^ diff_b,
            counter_bits[0] & diff_a | partial_sum & diff_b,
        )
        for i in range(1, width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        rejected |= carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            is_active = rejected != _ALL_LANES
            queries, blocks, rejected, *counter_bits = (
                array[is_active] for array in (queries, blocks, rejected, *counter_bits)
            )

    match_indices, lanes = np.divmod(
        np.flatnonzero(np.unpackbits((~rejected).view(np.uint8), bitorder="little")),
        _LANES,
    )
    return queries[match_indices], blocks[match_indices] * _LANES + lanes


def _lane_masks_from(positions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return a bitmask for each block that selects the lanes at or after the corresponding position."""
    return _ALL_LANES << np.clip(positions - blocks * _LANES, 0, _LANES).astype(
        np.uint64
    )


def _refine_masks(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` with each of ``radius + 1`` interleaved bands of its unset bits, returning signed longs."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask | sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches to group boundaries, yielding fingerprints and the end offset of each one's group."""
    rows = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [rows, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        ends = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        if len(ends):
            yield rows[: ends[-1], 2].copy(), np.repeat(ends, np.diff(ends, prepend=0))
            rows = rows[ends[-1] :]
    yield rows[:, 2].copy(), np.full(len(rows), len(rows))


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find over the ``(src, dst)`` edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
