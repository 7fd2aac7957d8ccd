"""Encode texts as token IDs using a vocabulary of any size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_batches,
    iter_slices,
    get_column_type,
    with_arrow_columns,
)
from waybill.llm.bloom import BloomFilter
from waybill.llm.varints import pack, unpack
from waybill.llm.words import NOT_SPACE, TokenizedTexts, split
from waybill.operators.ordering import with_prefix_sum
from waybill.sources.folders import ScratchDir, temporary_pins

BOUNDARY, UNKNOWN, FIRST_WORD = range(3)
BYTES_PER_BLOCK = 2**22
FILTER_BITS_PER_WORD = 16


class Vocabulary:
    """Token IDs for words that occur at least ``min_count`` times, in descending frequency order.

    The top ``broadcast_words`` words are broadcast and looked up locally. The remaining (rare)
    words are prefiltered with a Bloom filter and resolved by a join, once per block they occur in.

    Attributes:
        size: Number of token IDs, including the boundary and unknown tokens.
        first_rare: Lowest token ID that is not broadcast.
    """

    def __init__(
        self,
        texts: DataFrame,
        min_count: int,
        broadcast_words: int,
        scratch: ScratchDir,
    ) -> None:
        spark = texts.sparkSession
        broadcast = texts.sparkSession.sparkContext.broadcast
        partial_counts_df = map_batches(
            texts.select("text"), _count_words, "word string, times long"
        )
        word_counts_df = partial_counts_df.groupBy("word").agg(
            F.sum("times").alias("times")
        )
        filtered_df = word_counts_df.filter(F.col("times") >= min_count)
        with temporary_pins(spark):
            ranked_df = with_prefix_sum(
                filtered_df, [F.desc("times"), "word"], F.lit(1), "rank"
            )
            vocab_df = scratch.pin(
                ranked_df.select("word", (F.col("rank") + FIRST_WORD).alias("number"))
            )
        self.size = vocab_df.count() + FIRST_WORD
        self.first_rare = min(self.size, broadcast_words + FIRST_WORD)
        is_rare = F.col("number") >= self.first_rare
        frequent_words = vocab_df.filter(~is_rare).toArrow().sort_by("number")
        self._frequent = broadcast(frequent_words["word"].combine_chunks())
        self._rare = vocab_df.filter(is_rare)
        self._filter = None
        self._scratch = scratch
        if self.first_rare < self.size:
            keys_df = with_arrow_columns(
                self._rare, F.col("word"), _hash_words, "key long"
            )
            # Pin the keys first, or each task starts a second Python worker that retains its memory.
            self._filter = broadcast(
                BloomFilter(scratch.pin(keys_df.select("key")), FILTER_BITS_PER_WORD)
            )

    def blocks(self, texts: DataFrame) -> DataFrame:
        """Encode and pin (``doc_id``, ``text``) rows as one row per ``block`` of consecutive texts.

        Each row holds ``doc_ids``, varint-packed ``tokens`` with a boundary token before, between
        and after the texts, ``n_tokens`` (excluding the leading boundary), and the block's distinct
        ``rare`` token IDs.
        """
        base_schema = f"doc_ids array<{get_column_type(texts, 'doc_id')}>, n_tokens long, tokens binary"
        encode = partial(_encode_blocks, self._frequent, self._filter)
        blocks_df = map_batches(texts, encode, f"{base_schema}, pending array<string>")
        blocks_df = blocks_df.withColumn("block", F.monotonically_increasing_id())
        if not self._filter:
            empty_array = F.array().cast("array<long>")
            return self._scratch.pin(
                blocks_df.drop("pending").withColumn("rare", empty_array)
            )
        with ScratchDir(texts.sparkSession) as scratch:
            blocks_df = scratch.pin(blocks_df)
            matches_df = (
                blocks_df.select(
                    "block", F.posexplode("pending").alias("place", "word")
                )
                .join(self._rare, "word")
                .groupBy("block")
                .agg(F.collect_list(F.struct("place", "number")).alias("found"))
            )
            joined_df = blocks_df.drop("pending").join(matches_df, "block", "left")
            resolve = partial(_resolve_pending_words, self.first_rare)
            return self._scratch.pin(
                map_batches(
                    joined_df, resolve, f"{base_schema}, block long, rare array<long>"
                )
            )


def _split_words(texts: pa.Array) -> TokenizedTexts:
    return split(pc.utf8_lower(texts), NOT_SPACE)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], BYTES_PER_BLOCK):
            word_counts = _split_words(batch["text"][row_slice]).values.value_counts()
            yield {
                "word": word_counts.field("values"),
                "times": word_counts.field("counts"),
            }


def _hash_words(words: pa.Array) -> dict[str, np.ndarray]:
    return {"key": split(words, NOT_SPACE).hashes().view(np.int64)}


def _encode_blocks(
    frequent_words: Broadcast, rare: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, object]]:
    """Encode blocks, giving rare-word candidates placeholder IDs by their index in ``pending``."""
    first_rare_id = len(frequent_words.value) + FIRST_WORD
    for batch in batches:
        for row_slice in iter_slices(batch["text"], BYTES_PER_BLOCK):
            words = _split_words(batch["text"][row_slice])
            doc_ids = batch["doc_id"][row_slice]
            token_ids = (
                words.places_in(frequent_words.value, UNKNOWN - FIRST_WORD) + FIRST_WORD
            )
            pending = words.values[:0]
            if rare:
                unknown_indices = np.flatnonzero(token_ids == UNKNOWN)
                unknown_words = words.values.take(unknown_indices).dictionary_encode()
                is_candidate = rare.value.may_hold(
                    _hash_words(unknown_words.dictionary)["key"]
                )
                pending = unknown_words.dictionary.filter(is_candidate)
                placeholder_ids = np.where(
                    is_candidate, first_rare_id + np.cumsum(is_candidate) - 1, UNKNOWN
                )
                token_ids[unknown_indices] = placeholder_ids[
                    unknown_words.indices.to_numpy()
                ]
            tokens = np.insert(token_ids, words.bounds, BOUNDARY)
            yield {
                "doc_ids": to_list_array(lengths_to_offsets([len(doc_ids)]), doc_ids),
                "n_tokens": [len(tokens) - 1],
                "tokens": pack(tokens, lengths_to_offsets([len(tokens)])),
                "pending": to_list_array(lengths_to_offsets([len(pending)]), pending),
            }
            pa.default_memory_pool().release_unused()


def _resolve_pending_words(
    first_rare_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, object]]:
    """Replace each block's placeholders with the IDs in ``found``, or ``UNKNOWN`` if unmatched."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        tokens, offsets = unpack(block["tokens"])
        positions, rare_ids = (
            field.to_numpy() for field in block["found"].flatten().flatten()
        )
        is_pending = tokens >= first_rare_id
        resolved_ids = np.full(is_pending.sum(), UNKNOWN)
        resolved_ids[positions] = rare_ids
        tokens[is_pending] = resolved_ids[tokens[is_pending] - first_rare_id]
        yield {name: block[name] for name in ("block", "doc_ids", "n_tokens")} | {
            "tokens": pack(tokens, offsets),
            "rare": to_list_array(lengths_to_offsets([len(rare_ids)]), rare_ids),
        }
