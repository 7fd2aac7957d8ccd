"""Prepare a training corpus: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input data directory.
The quality filter runs first because it is cheap. PII masking runs after deduplication and
decontamination so that placeholders cannot cause false matches between different texts.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.errors import DefinitionError
from waybill.llm.bpe import BpeTokenizer, resolve_tokenizer_path, with_token_ids
from waybill.llm.decontamination import drop_contaminated
from waybill.llm.pii import mask_personal_data
from waybill.llm.queries import WORD_VOCABULARY, read_table
from waybill.llm.repetition import drop_low_quality
from waybill.llm.simhash import drop_near_duplicates
from waybill.sources.folders import exists, new_scratch_path, save


def filter_by_quality(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short, too repetitive or contain too many symbols."""
    return drop_low_quality(docs_df)


def remove_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (SimHash Hamming distance <= 4)."""
    return drop_near_duplicates(docs_df)


def remove_benchmark_leaks(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return drop_contaminated(docs_df, read_table(spark, data_dir, "benchmark"))


def mask_identifiers(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists."""
    masked_df = mask_personal_data(docs_df)
    if "n_chars" not in docs_df.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs_df.schema["n_chars"].dataType)
    )


def encode_texts(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    return with_token_ids(
        docs_df, BpeTokenizer(resolve_tokenizer_path(WORD_VOCABULARY))
    ).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii_masking", mask_identifiers),
    ("bpe_encoding", encode_texts),
]


def run(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to shared storage.

    If ``output_path`` is given, the final result is written there. The path must not already exist.

    The first stage drops null and empty texts, and the second drops duplicate rows. Other columns
    pass through unchanged, including nulls. Empty input produces an empty result.
    """
    if output_path and exists(spark, output_path):
        raise DefinitionError(f"{output_path} exists already")
    docs_df = read_table(spark, data_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        path = (
            output_path
            if output_path and stage is STAGES[-1][1]
            else f"{scratch_dir}/{name}"
        )
        docs_df = save(stage(spark, docs_df, data_dir), path)
    return docs_df


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    args = parser.parse_args(argv)
    run(SparkSession.builder.getOrCreate(), args.tables, args.output)


if __name__ == "__main__":
    main()
