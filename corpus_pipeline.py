"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes the session, the previous stage's output and the corpus directory. Its result is materialized as
Parquet in the shared scratch directory, so no stage is recomputed, even if executors are lost.

All stages except the last only filter rows and preserve the schema. Null text is treated as empty, so null, empty
and blank texts deduplicate to one row, as do duplicate rows. Null ids get no special handling, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, decontamination, exact_dedup, simhash, toxicity
from tallyhouse.llm.corpus import (
    BYTE_VOCABULARY,
    read_table,
    get_tokenizer_path,
    read_training_labels,
    text_or_empty,
)
from tallyhouse.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the corpus's training labels."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_lexicon(docs, read_training_labels(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the longest."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark, shingle_words=5, threshold=0.8
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``; ``round_trips`` flags whether they decode to the original text."""
    decoded = bpe.encode_and_decode(docs, get_tokenizer_path(BYTE_VOCABULARY))
    check_cols = {
        "n_tokens": F.array_size("token_ids").cast("long"),
        "round_trips": F.col("decoded_text") == text_or_empty(),
    }
    return decoded.withColumns(check_cols).drop("text", "decoded_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
