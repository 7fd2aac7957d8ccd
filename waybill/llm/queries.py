"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables.

The input tables are ``documents`` (doc_id, text), ``benchmark`` (item_id, text), ``conversations``
(text) and ``pages`` (page_id, url, html), and are always read in full. Any files the jobs write go
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.bpe import (
    BpeTokenizer,
    resolve_tokenizer_path,
    with_decoded_text,
    with_token_ids,
)
from waybill.llm.cross_entropy import cross_entropy_difference
from waybill.llm.decontamination import detect_contamination
from waybill.llm.license_texts import BASE_PHRASES
from waybill.llm.licenses import with_licenses
from waybill.llm.packing import RankEncoder, pack_documents, write_sequences
from waybill.llm.pii import PII_TYPES, with_personal_data
from waybill.llm.repetition import with_quality_metrics
from waybill.llm.sharding import shard_for_key, with_shard
from waybill.llm.simhash import find_near_duplicate_groups
from waybill.llm.warc import WebArchive
from waybill.queries.dataset import RUN_TIME, table_path
from waybill.sources.folders import new_scratch_path

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", F.col("text").cast("string")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def jump_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after scaling to 41.

    A null text is treated as empty, so its checksum is 0.
    """
    text = F.coalesce("text", F.lit(""))
    sized_df = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(F.col("doc_id"), SHARDS + 1)
    return with_shard(sized_df, SHARDS).withColumn("grown_shard", shard_after_resize)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    metrics_df = with_quality_metrics(_read_documents(spark, data_dir)).drop("text")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ratio_cols = [name for name in metrics_df.columns if name.endswith("_share")]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return metrics_df.select(
        "doc_id", *count_cols, "base_failed", "kept", *ratio_cols, failed_rules
    )


def benchmark_tiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, and report the best match."""
    contamination_df = detect_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.withColumn("n_tiles", F.size("tiles")).drop(
        "text_hash", "tiles"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, write them, and return a summary of each."""
    encoder = RankEncoder(resolve_tokenizer_path(BYTE_VOCABULARY))
    sequences_df = pack_documents(_read_documents(spark, data_dir), encoder)
    return write_sequences(sequences_df, new_scratch_path(spark)).select(
        "sequence_id",
        "n_tokens",
        "doc_ids",
        "doc_offsets",
        "cu_seqlens",
        F.sha2("input_ids", 256).alias("input_ids_sha256"),
        F.crc32("position_ids").alias("position_ids_crc32"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of the token ids and the decoded text."""
    tokenizer = BpeTokenizer(resolve_tokenizer_path(WORD_VOCABULARY))
    encoded_df = with_token_ids(
        _read_documents(spark, data_dir), tokenizer, packed=True
    )
    return with_decoded_text(encoded_df, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus per-type counts and a hash of its base spans."""

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[f] for f in fields))
        )
        return F.array_join(entries, ",")

    def count_base_spans(pii_type: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == pii_type)).cast(
            "long"
        )

    base_spans = F.filter("personal_data", lambda span: span["is_base"])
    return with_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_base_spans(pii_type).alias(f"n_{pii_type}") for pii_type in PII_TYPES),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("personal_data")).alias("spans"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the conversations and the full corpus."""
    target_df = read_table(spark, data_dir, "conversations")
    return cross_entropy_difference(_read_documents(spark, data_dir), target_df)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and where the three base phrases occur."""
    base_mentions = F.filter(
        "mentions", lambda mention: mention["phrase"].isin(*BASE_PHRASES)
    )
    licenses_df = with_licenses(_read_documents(spark, data_dir)).withColumn(
        "base", base_mentions
    )
    return licenses_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, look up each URL in the index, and summarise the records read back."""
    pages_df = read_table(spark, data_dir, "pages")
    archive = WebArchive(spark, new_scratch_path(spark))
    archive.write(pages_df, RUN_TIME)
    return archive.read(archive.captures_of(pages_df)).select(
        "page_id",
        F.octet_length("html").cast("long").alias("payload_bytes"),
        F.sha2("html", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
