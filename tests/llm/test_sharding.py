import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.reports import shard_placement
from tallyhouse.llm.sharding import (
    assign_shards,
    jump_hash,
    shard_for_key,
    write_shards,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(0)
    seeds = [
        0,
        1,
        -1,
        2**32 - 1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    keys_df = spark.createDataFrame([(seed,) for seed in seeds], "seed long")
    expected = sorted((seed, reference_jump_hash(seed, shards)) for seed in seeds)
    assert (
        collect_sorted_rows(
            keys_df.withColumn("shard", jump_hash(F.col("seed"), shards))
        )
        == expected
    )


def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(spark):
    assignments = (
        spark.range(41_000)
        .select(
            shard_for_key("id", 40).alias("old"), shard_for_key("id", 41).alias("new")
        )
        .collect()
    )
    assert {new for old, new in assignments if old != new} == {40}
    assert all(
        880 < count < 1120 for count in Counter(new for _, new in assignments).values()
    )


def test_slots_are_independent_of_partitioning(spark, configure):
    docs_df = spark.range(3000).toDF("doc_id")
    expected = collect_sorted_rows(assign_shards(docs_df, 3))
    configure({"spark.sql.shuffle.partitions": "23"})
    assert collect_sorted_rows(assign_shards(docs_df.repartition(5), 3)) == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_assigns_unique_slots_to_edge_case_rows(spark, rows):
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df, 2, tie_break=["text"])
    assert sharded_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(sharded_df, "doc_id", "text")) == Counter(rows)
    assert_contiguous_slots(sharded_df)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(spark.range(500).toDF("doc_id"), f"{tmp_path}/shards", 3)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_contiguous_slots(spark.read.parquet(f"{tmp_path}/shards"))


def test_report_computes_sizes_and_checksums_without_python_udfs(
    spark, medium_dir, capsys
):
    report_df = shard_placement(spark, medium_dir)
    rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    texts_by_id = {row["doc_id"]: row["text"].encode() for row in rows}
    expected = sorted(
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in texts_by_id.items()
    )
    assert (
        collect_sorted_rows(report_df, "doc_id", "size", "text_crc32", "law")
        == expected
    )
    assert report_df.filter("grown_shard NOT IN (shard, 40)").isEmpty()
    assert_contiguous_slots(report_df)
    report_df.explain()
    assert "Python" not in capsys.readouterr().out
