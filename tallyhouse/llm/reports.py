"""Per-document reports that run each operator on a corpus directory, for auditing and comparison.

Large outputs are reported as digests, so two runs can be compared without transferring texts or tokens.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    chat,
    decontamination,
    exact_dedup,
    pii,
    quality,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from tallyhouse.llm.corpus import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    is_held_out,
    read_table,
    get_tokenizer_path,
    read_training_labels,
    text_or_empty,
)
from tallyhouse.llm.pii_labelers import BASE_KINDS
from tallyhouse.llm.workers import (
    to_arrow_schema,
    rows_to_batches,
    flatten_values,
    map_chunks,
    batches_to_rows,
)
from tallyhouse.session import materialize, make_scratch_path

_RECORD_HEADER_BYTES = 16
_CONVERSATION_COLUMNS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.group_exact_duplicates(
        read_table(spark, sf_dir, "documents")
    ).drop("text_hash")


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 2.
    """
    groups = simhash.group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum containment."""
    docs = read_table(spark, sf_dir, "documents")
    items = read_table(spark, sf_dir, "benchmark")
    return decontamination.find_benchmark_items(docs, items).select(
        "doc_id",
        (F.array_size("matches") > 0).alias("contaminated"),
        F.array_size("matches").cast("long").alias("n_items"),
        F.zeroifnull(F.array_max("matches.containment")).alias("containment"),
        F.array_join("matches.item_id", ",").alias("items"),
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    return bpe.encode_and_decode(
        read_table(spark, sf_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        map_chunks(F.col("token_ids"), _hash_token_ids, "string").alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def shard_placement(
    spark: SparkSession, sf_dir: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's record size, checksum, shard and slot, and its shard after adding one more shard.

    The ``law`` column records that shard assignment depends only on the row's key.
    """
    content = text_or_empty().cast("binary")
    size = F.length(content).cast("long") + _RECORD_HEADER_BYTES
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        size.alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(
        materialize(records), num_shards, tie_break=["text_crc32", "size"]
    )
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", num_shards + 1)
    )


def quality_scores(
    spark: SparkSession, sf_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality with a rule ensemble fitted on the training labels only."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.fit_rule_ensemble(docs, read_training_labels(spark, sf_dir))
    return _select_predictions(quality.score_quality(docs, model), threshold)


def toxicity_scores(
    spark: SparkSession, sf_dir: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training labels only."""
    docs = read_table(spark, sf_dir, "documents")
    lexicon = toxicity.fit_lexicon(docs, read_training_labels(spark, sf_dir))
    return _select_predictions(toxicity.score_toxicity(docs, lexicon), threshold)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base PII span counts and digest, and all spans as comma-separated ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = read_table(spark, sf_dir, "documents")
    return pii.detect_pii(docs, pii.fit_span_classifiers(docs)).select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_file_contents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, eos_id: int = 1
) -> DataFrame:
    """Write the corpus as token files in shared scratch space, then read them back and summarize each document."""
    docs = read_table(spark, sf_dir, "documents")
    folder = make_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs,
        get_tokenizer_path(WORD_VOCABULARY, tokenizer_dir),
        folder,
        eos_id,
        by_word=True,
    )
    stored = token_files.read_documents(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def conversation_digests(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format conversations and summarize the text decoded from each one's token ids and loss mask.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the text selected by the loss mask. Hashing is sequential, so the parts of a split
    conversation are shuffled to one partition and hashed in order; all other conversations need no extra shuffle.
    """
    tokenizer_path = get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    schema = to_arrow_schema(_CONVERSATION_COLUMNS)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            starmap(
                _compute_conversation_digest,
                groupby(batches_to_rows(batches), itemgetter("conv_id")),
            ),
            schema,
        )

    parts = chat.decode_conversations(
        chat.format_conversations(turns, tokenizer_path), tokenizer_path
    )
    single_part = parts.filter("is_whole")
    multi_part = (
        parts.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.mapInArrow(compute_digests, _CONVERSATION_COLUMNS).union(
        multi_part.mapInArrow(compute_digests, _CONVERSATION_COLUMNS)
    )


def _compute_conversation_digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter()
    for part in parts:
        loss_text = "".join(part["trained_texts"])
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(loss_text.encode())
        totals.update(
            n_turns=len(part["turns"]),
            loss_chars=len(loss_text),
            formatted_chars=len(part["rendered"]),
        )
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _hash_token_ids(lists: pa.ListArray) -> list[str]:
    """Return the SHA-256 of each list of token ids, encoded as little-endian uint32."""
    ids, offsets = flatten_values(lists)
    packed = ids.astype("<u4")
    return [
        hashlib.sha256(packed[start:end]).hexdigest()
        for start, end in pairwise(offsets)
    ]
