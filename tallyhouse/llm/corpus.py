"""Shared helpers for document text, keys and labels."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import top_n_per_group

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Only the driver needs access."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows that have the same or a null ``doc_id`` but different text."""
    return F.xxhash64("text").alias("text_hash")


def filter_documents(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return rows of ``docs`` that match ``keys_to_keep`` on ``doc_id`` (null-safe) and :func:`text_hash`.

    Rows are deduplicated on that key, keeping the first when ordered by the JSON form of the other columns. The join
    and the deduplication share one shuffle.
    """
    join_keys = ["has_id", "id", "text_hash"]
    id_cols = F.isnotnull("doc_id"), F.zeroifnull(F.col("doc_id").cast("long"))
    keyed_docs = docs.select(*id_cols, text_hash(), F.struct("*")).toDF(
        *join_keys, "row"
    )
    deduplicated = top_n_per_group(
        keyed_docs, join_keys, [F.to_json(F.col("row").dropFields("text"))], 1, "copy"
    )
    # A semi join would be pushed below the window, which would then shuffle the texts again.
    return deduplicated.join(
        keys_to_keep.select(*id_cols, "text_hash").toDF(*join_keys).distinct(),
        join_keys,
    ).select("row.*")


def is_held_out() -> Column:
    """Return whether a row is in the holdout set, the 25% of ids excluded from training. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus labels, excluding the holdout set."""
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return the ``text`` and 0/1 ``label`` of documents for up to ``max_ids`` ids, sampled by hash.

    Null ids and labels are skipped, and conflicting labels for an id resolve to 1. The limit bounds the
    broadcast size, so the corpus is scanned but not shuffled.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.isnotnull(label_col))
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(F.col(label_col).cast("int")).alias("label")
    )
    sampled = labels_by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_ids)
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled), "doc_id")
        .drop("doc_id")
    )
