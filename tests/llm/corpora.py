"""Builders and assertions for small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.crosscheck import get_job_sql
from tests.comparing import assert_same_table

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "key page content length kept row identity copy text_hash fingerprint mask leads matches score label size "
    "shard slot slice order spans token_ids decoded_text part turns"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ba", "de", "fi", "go", "hu", "ka", "me", "no", "pé", "ru", "sa", "tü"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Covers null, empty, blank and very long texts, a duplicate row, an ID with two texts, and boundary IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, generate_text(4, 60_000)),
    (5, "the same row twice over"),
    (5, "the same row twice over"),
    (6, "one id"),
    (6, "with two texts"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "Ünïcode\u00a0\u2003漢字 😀 e\u0301 \x00 ß İ"),
    (2**63 - 1, "x" * 50_000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding columns that collide with internal ones or need quoting."""
    ids, texts = zip(*rows) if rows else ((), ())
    docs = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return docs.select(
        "*",
        F.lit(None).cast("int").alias("a.b"),
        *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES),
    )


def assert_columns_untouched(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert all(
        row[name] == name
        for row in result_df.collect()
        for name in COLLIDING_COLUMN_NAMES
    )


def assert_report_matches_sql(spark: SparkSession, report, corpus_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{corpus_dir}/{name}.parquet')"
            )
        expected = pa.table(connection.sql(get_job_sql(report)))
    assert_same_table(report(spark, corpus_dir).toArrow(), expected)


def compute_held_out_recall(
    spark: SparkSession, scores: DataFrame, corpus_dir: str, label_column: str
) -> tuple[float, float]:
    """Return the recall for class 0 and class 1 on the held-out documents."""
    labeled_df = scores.filter("held_out").join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    recall_by_label = dict(
        labeled_df.groupBy(label_column)
        .agg(F.avg((F.col("predicted") == F.col(label_column)).cast("int")))
        .collect()
    )
    return recall_by_label[0], recall_by_label[1]
