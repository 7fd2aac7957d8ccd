"""Score documents by their similarity to a target corpus relative to their own corpus.

The score is the cross-entropy difference from Moore and Lewis, "Intelligent Selection of Language
Model Training Data" (2010). Both bigram models share a vocabulary built from the target and are
smoothed with absolute discounting. Each keeps every bigram in its own corpus::

    P(w | v) = (max(c(v, w) - 1, 0) + followers(v) * P(w)) / c(v)

``followers(v)`` is the number of distinct words seen after ``v``. ``P(w)`` is the add-one unigram
model, which is also the fallback for unseen contexts. Background scoring is leave-one-out: a
document's own counts are subtracted first. A background model trained on the document would make it
look dissimilar to the target regardless of its content.

Counts are exact and cover both corpora in full, processed in blocks of documents. Each block
pre-aggregates its bigrams and hash-partitions them into buckets, so even the most frequent bigram
is shuffled only once per block. Each bucket sums the counts and returns only the totals to each
block, in that block's bigram order. Totals for the most frequent words and the bigrams among them
are broadcast instead, up to a configurable limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from waybill.errors import DefinitionError
from waybill.llm.batches import (
    lengths_to_offsets,
    column,
    map_batches,
    to_valid_utf8,
    get_column_type,
)
from waybill.llm.varints import pack, unpack
from waybill.llm.vocabulary import BOUNDARY, Vocabulary
from waybill.llm.words import mix64
from waybill.sources.folders import ScratchDir, pin

MODELS = ("target", "background")
TOKENS_PER_BUCKET = 2**21

# A bigram is packed into an int64: first word id in the high 32 bits, second in the low 32 bits.
_LOW_32_MASK = 2**32 - 1
_WORD_STAT_COLUMNS = (*MODELS, *(f"{model}_followers" for model in MODELS))
_TOTALS_COLUMNS = tuple(f"{model}_totals" for model in MODELS)
# Each row holds the aggregates for one block, one broadcast bigram, or one word.
_AGGREGATES_SCHEMA = pa.schema(
    dict.fromkeys(("block", "bucket", "pair", "word", *_WORD_STAT_COLUMNS), pa.int64())
    | dict.fromkeys(_TOTALS_COLUMNS, pa.binary())
)


@dataclass(frozen=True)
class ModelSettings:
    """Vocabulary threshold and broadcast limits for the bigram models.

    Words that occur fewer than ``min_count`` times in the target are treated as unknown. The two
    broadcast limits affect only performance, not results.
    """

    min_count: int = 2
    broadcast_words: int = 2**20
    broadcast_pairs: int = 2**20

    def __post_init__(self) -> None:
        if self.min_count < 1 or min(self.broadcast_words, self.broadcast_pairs) < 0:
            raise DefinitionError(
                "the least count must be 1 or more, and no bound negative"
            )


@dataclass(frozen=True)
class _BigramPartitioner:
    """Assigns bigrams to hash buckets and decides whether their totals are broadcast or shuffled."""

    buckets: int
    top_words: int

    def bucket_of(self, bigrams: np.ndarray) -> np.ndarray:
        buckets = mix64(bigrams.view(np.uint64)) % np.uint64(self.buckets)
        return buckets.astype(np.min_scalar_type(self.buckets))

    def is_broadcast(self, bigrams: np.ndarray) -> np.ndarray:
        return np.maximum(*_halves(bigrams)) < self.top_words


@dataclass(frozen=True)
class _BroadcastCounts:
    """Model counts broadcast to every task, keyed by model or statistic name."""

    symbols: int
    tokens: dict[str, int]
    words: dict[str, np.ndarray]
    pairs: dict[str, np.ndarray]


@dataclass
class _BigramCounts:
    """One model's counts for scoring each distinct bigram of each document."""

    pair: np.ndarray
    before: np.ndarray
    followers: np.ndarray
    word: np.ndarray
    tokens: np.ndarray

    def leave_out(
        self,
        doc_indices: np.ndarray,
        context_ids: np.ndarray,
        word_ids: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Subtract each document's own contribution, given its per-bigram ``counts``."""
        doc_word_keys, inverse = np.unique(
            doc_indices << 32 | context_ids, return_inverse=True
        )
        doc_word_counts = np.bincount(inverse, counts).astype(np.int64)
        self.pair -= counts
        self.before -= doc_word_counts[inverse]
        self.followers -= np.bincount(inverse, self.pair == 0).astype(np.int64)[inverse]
        self.word -= doc_word_counts[
            np.searchsorted(doc_word_keys, doc_indices << 32 | word_ids)
        ]
        self.tokens -= np.bincount(doc_indices, counts).astype(np.int64)[doc_indices]

    def bits(self, vocab_size: int) -> np.ndarray:
        backoff = np.maximum(self.followers, 1) * (
            (self.word + 1) / (self.tokens + vocab_size)
        )
        return -np.log2(
            (np.maximum(self.pair - 1, 0) + backoff) / np.maximum(self.before, 1)
        )


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    settings: ModelSettings = ModelSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score each row of ``docs`` against ``target``, using ``docs`` as the background corpus.

    Returns ``doc_id``, ``n_tokens``, ``target_loss`` and ``background_loss`` (in bits per token),
    and their difference, ``score``. A lower score means greater similarity to ``target``.

    Tokens are lowercased, whitespace-separated words plus an end-of-text token. Null or empty text
    has only the end-of-text token. Duplicate rows are all counted and get the same score, which
    increases with the number of copies. Ids may be null. If ``target`` is empty, every word is
    unknown.
    """
    spark = docs.sparkSession
    background = docs.select(
        column(doc_id).alias("doc_id"), to_valid_utf8(text).alias("text")
    )
    target = target.select(F.lit(0).alias("doc_id"), to_valid_utf8(text).alias("text"))
    with ScratchDir(spark) as scratch:
        vocabulary = Vocabulary(
            target, settings.min_count, settings.broadcast_words, scratch
        )
        corpora = dict(zip(MODELS, map(vocabulary.blocks, (target, background))))
        token_sum = F.zeroifnull(F.sum("n_tokens"))
        token_counts = {
            model: blocks.agg(token_sum).first()[0] for model, blocks in corpora.items()
        }
        partitioner = _BigramPartitioner(
            sum(token_counts.values()) // TOKENS_PER_BUCKET
            + 2 * spark.sparkContext.defaultParallelism,
            min(vocabulary.size, math.isqrt(settings.broadcast_pairs)),
        )
        aggregates = scratch.pin(_count_bigrams(corpora, partitioner))
        agg_exprs = (F.sum(name).alias(name) for name in _WORD_STAT_COLUMNS)
        word_stats = scratch.pin(
            aggregates.dropna(subset="word").groupBy("word").agg(*agg_exprs)
        )
        broadcast_counts = _BroadcastCounts(
            vocabulary.size,
            token_counts,
            _collect_frequent_word_stats(word_stats, vocabulary.first_rare),
            _collect_frequent_bigrams(aggregates, partitioner.top_words),
        )
        blocks = _with_rare_word_stats(
            corpora["background"], word_stats, vocabulary.first_rare
        )
        losses = _compute_losses(
            blocks,
            aggregates,
            partitioner,
            broadcast_counts,
            get_column_type(background, "doc_id"),
        )
        return pin(
            losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))
        )


def _count_bigrams(
    corpora: dict[str, DataFrame], partitioner: _BigramPartitioner
) -> DataFrame:
    """Aggregate bigram counts by bucket into ``_AGGREGATES_SCHEMA`` rows.

    Target blocks get a null block id because they don't need per-block totals.
    """
    target_blocks = corpora["target"].select(F.lit(None).alias("block"), "tokens")
    blocks = corpora["background"].select("block", "tokens").union(target_blocks)
    schema = "block long, bucket long, before binary, word binary, times binary"
    partial_counts = map_batches(
        blocks, partial(_partition_bigrams, partitioner), schema
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        lambda bucket: _aggregate_bucket(partitioner, bucket),
        from_arrow_schema(_AGGREGATES_SCHEMA),
    )


def _partition_bigrams(
    partitioner: _BigramPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, object]]:
    """Yield each block's sorted distinct bigrams and their counts, one row per bucket."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        bigrams, counts = np.unique(_encode_bigrams(block), return_counts=True)
        bucket_ids = partitioner.bucket_of(bigrams)
        order = np.argsort(bucket_ids, stable=True)
        buckets, sizes = np.unique(bucket_ids, return_counts=True)
        offsets, (context_ids, word_ids) = lengths_to_offsets(sizes), _halves(
            bigrams[order]
        )
        yield {
            "block": pa.repeat(block["block"][0], len(buckets)),
            "bucket": buckets.astype(np.int64),
            "before": pack(context_ids, offsets, ascending=True),
            "word": pack(word_ids, offsets),
            "times": pack(counts[order], offsets),
        }


def _aggregate_bucket(partitioner: _BigramPartitioner, bucket: pa.Table) -> pa.Table:
    """Compute a bucket's per-block totals, broadcast bigram totals and partial word statistics."""
    counts, offsets = unpack(bucket["times"])
    bigrams = (
        unpack(bucket["before"], ascending=True)[0] << 32 | unpack(bucket["word"])[0]
    )
    bigrams, bigram_indices = np.unique(bigrams, return_inverse=True)
    in_target = np.repeat(bucket["block"].is_null().to_numpy(), np.diff(offsets))
    totals = {
        model: np.bincount(bigram_indices, counts * in_corpus).astype(np.int64)
        for model, in_corpus in zip(MODELS, (in_target, ~in_target))
    }
    is_broadcast = partitioner.is_broadcast(bigrams)
    needs_totals = ~in_target & ~is_broadcast[bigram_indices]
    bigram_indices, offsets = (
        bigram_indices[needs_totals],
        lengths_to_offsets(needs_totals)[offsets],
    )
    context_starts = np.flatnonzero(np.diff(bigrams >> 32, prepend=-1))

    block_totals = {"block": bucket["block"], "bucket": bucket["bucket"]}
    broadcast_totals = {"pair": bigrams[is_broadcast]}
    word_stats = {"word": bigrams[context_starts] >> 32}
    for model, model_totals in totals.items():
        block_totals[f"{model}_totals"] = pack(model_totals[bigram_indices], offsets)
        broadcast_totals[model] = model_totals[is_broadcast]
        # Every token has a successor, so summing the bigrams a word starts gives its unigram count.
        word_stats[model] = np.add.reduceat(model_totals, context_starts)
        word_stats[f"{model}_followers"] = np.add.reduceat(
            np.minimum(model_totals, 1), context_starts
        )
    tables = [
        pa.table(block_totals).drop_null(),
        pa.table(broadcast_totals),
        pa.table(word_stats),
    ]
    return pa.concat_tables(
        [_AGGREGATES_SCHEMA.empty_table(), *tables], promote_options="default"
    )


def _collect_frequent_word_stats(
    word_stats: DataFrame, first_rare_id: int
) -> dict[str, np.ndarray]:
    frequent_words = word_stats.where(F.col("word") < first_rare_id).toArrow()
    stats = {name: np.zeros(first_rare_id, np.int64) for name in _WORD_STAT_COLUMNS}
    for name, values in stats.items():
        values[frequent_words["word"].to_numpy()] = frequent_words[name].to_numpy()
    return stats


def _collect_frequent_bigrams(
    aggregates: DataFrame, n_top_words: int
) -> dict[str, np.ndarray]:
    frequent_bigrams = (
        aggregates.select("pair", *MODELS).dropna(subset="pair").toArrow()
    )
    totals = {model: np.zeros((n_top_words, n_top_words), np.int64) for model in MODELS}
    for model, model_totals in totals.items():
        model_totals[_halves(frequent_bigrams["pair"].to_numpy())] = frequent_bigrams[
            model
        ].to_numpy()
    return totals


def _with_rare_word_stats(
    blocks: DataFrame, word_stats: DataFrame, first_rare_id: int
) -> DataFrame:
    """Replace each block's ``rare`` word ids with their statistics, sorted by id (null if none)."""
    rare_stats = (
        blocks.select("block", F.explode("rare").alias("word"))
        .join(word_stats.where(F.col("word") >= first_rare_id), "word")
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("word", *_WORD_STAT_COLUMNS))).alias(
                "rare"
            )
        )
    )
    return blocks.drop("rare").join(rare_stats, "block", "left")


def _compute_losses(
    blocks: DataFrame,
    aggregates: DataFrame,
    partitioner: _BigramPartitioner,
    broadcast_counts: _BroadcastCounts,
    id_type: str,
) -> DataFrame:
    """Compute each document's ``n_tokens`` and its loss in bits per token under each model."""
    counts_bc = blocks.sparkSession.sparkContext.broadcast(broadcast_counts)
    block_totals = aggregates.select("block", "bucket", *_TOTALS_COLUMNS).dropna(
        subset="block"
    )
    return (
        blocks.groupBy("block")
        .cogroup(block_totals.groupBy("block"))
        .applyInArrow(
            lambda block, totals: _score_block(
                partitioner, counts_bc.value, block, totals.sort_by("bucket")
            ),
            f"doc_id {id_type}, n_tokens long, target_loss double, background_loss double",
        )
    )


def _score_block(
    partitioner: _BigramPartitioner,
    broadcast_counts: _BroadcastCounts,
    block: pa.Table,
    block_totals: pa.Table,
) -> pa.Table:
    rare_stats = block["rare"].combine_chunks().flatten()

    def lookup_word_stat(name: str, ids: np.ndarray) -> np.ndarray:
        values = broadcast_counts.words[name].take(ids, mode="clip")
        is_rare = ids >= len(broadcast_counts.words[name])
        rare_indices = np.searchsorted(
            rare_stats.field("word").to_numpy(), ids[is_rare]
        )
        values[is_rare] = rare_stats.field(name).to_numpy()[rare_indices]
        return values

    bigrams, doc_indices, bigram_indices, counts = _count_bigrams_by_text(block)
    context_ids, word_ids = _halves(bigrams[bigram_indices])
    n_tokens = np.bincount(doc_indices, counts).astype(np.int64)
    scores = {
        "doc_id": block["doc_ids"].combine_chunks().flatten(),
        "n_tokens": n_tokens,
    }
    for model, totals in _lookup_bigram_totals(
        partitioner, broadcast_counts, bigrams, block_totals
    ).items():
        model_counts = _BigramCounts(
            pair=totals[bigram_indices],
            before=lookup_word_stat(model, context_ids),
            followers=lookup_word_stat(f"{model}_followers", context_ids),
            word=lookup_word_stat(model, word_ids),
            tokens=np.full(len(bigram_indices), broadcast_counts.tokens[model]),
        )
        if model == "background":
            model_counts.leave_out(doc_indices, context_ids, word_ids, counts)
        bits = model_counts.bits(broadcast_counts.symbols)
        scores[f"{model}_loss"] = np.bincount(doc_indices, counts * bits) / n_tokens
    return pa.table(scores)


def _lookup_bigram_totals(
    partitioner: _BigramPartitioner,
    broadcast_counts: _BroadcastCounts,
    bigrams: np.ndarray,
    block_totals: pa.Table,
) -> dict[str, np.ndarray]:
    """Return each corpus's total counts for a block's distinct bigrams."""
    is_broadcast = partitioner.is_broadcast(bigrams)
    lookup_indices = np.flatnonzero(~is_broadcast)
    lookup_indices = lookup_indices[
        np.argsort(partitioner.bucket_of(bigrams[lookup_indices]), stable=True)
    ]
    totals = {model: np.empty(len(bigrams), np.int64) for model in MODELS}
    for model, model_totals in totals.items():
        model_totals[is_broadcast] = broadcast_counts.pairs[model][
            _halves(bigrams[is_broadcast])
        ]
        model_totals[lookup_indices] = unpack(block_totals[f"{model}_totals"])[0]
    return totals


def _count_bigrams_by_text(block: pa.Table) -> tuple[np.ndarray, ...]:
    """Count a block's bigrams per document.

    Returns the block's distinct bigrams, followed by the document index, bigram index and count
    of each distinct (document, bigram) pair.
    """
    bigrams = _encode_bigrams(block)
    doc_indices = np.cumsum(bigrams >> 32 == BOUNDARY) - 1
    bigrams, bigram_indices = np.unique(bigrams, return_inverse=True)
    doc_bigram_keys, counts = np.unique(
        doc_indices << 32 | bigram_indices, return_counts=True
    )
    return bigrams, *_halves(doc_bigram_keys), counts


def _encode_bigrams(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Pack each pair of consecutive token ids into a single int64."""
    tokens, _ = unpack(block["tokens"])
    return tokens[:-1] << 32 | tokens[1:]


def _halves(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> 32, packed & _LOW_32_MASK
