"""Pack documents into fixed-length training sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the sequence length, and no tokens are dropped (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024). Each task packs its own partition, one
bounded-size pool at a time, so tokens are never shuffled.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.errors import DefinitionError
from waybill.llm.batches import (
    SLICE_SIZE,
    lengths_to_offsets,
    column,
    to_list_array,
    map_batches,
    iter_slices,
    to_valid_utf8,
    get_column_type,
)
from waybill.llm.bpe import BYTE_LEVEL_PATTERN

END_OF_TEXT = "<|endoftext|>"
SEQUENCES_PER_BATCH = 256


class Encoder(Protocol):
    """Tokenizer interface for packing, implemented by ``RankEncoder`` and ``bpe.BpeTokenizer``."""

    size: int
    special_ids: dict[str, int]

    def encode(self, texts: pa.Array) -> pa.ListArray: ...


class RankEncoder:
    """Byte-level tokenizer loaded from a ``tiktoken`` rank file, with an end token appended.

    A literal end token in the input is encoded as ordinary text, so a document cannot inject a
    document boundary.
    """

    def __init__(self, path: str | Path, pattern: str = BYTE_LEVEL_PATTERN) -> None:
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(ranks.values()) + 2
        self.special_ids = {END_OF_TEXT: self.size - 1}
        # tiktoken's regex engine overflows on a million consecutive spaces, so cap the match length.
        pattern = pattern.replace(r"\s+(?!\S)", r"\s{1,65536}(?!\S)")
        self._encoding = tiktoken.Encoding(
            Path(path).stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self._encoding.encode_to_numpy(t, disallowed_special=())
            for t in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: sequence length, end-of-document token (also used as padding) and pool size.

    Larger pools reduce padding but use more memory, about ten bytes per token.
    """

    length: int = 2048
    end_token: str = END_OF_TEXT
    pool_tokens: int = 2**22

    def __post_init__(self) -> None:
        if self.length < 1 or self.pool_tokens < 1:
            raise DefinitionError("sequences and pools must hold at least one token")


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    config: PackingConfig = PackingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per training sequence.

    - ``sequence_id``: unique but not consecutive. ``n_tokens``: token count excluding padding.
    - ``input_ids``, ``position_ids``: ``length`` integers each, serialized with the
      ``select_uint_dtype`` type for the vocabulary size and the sequence length respectively.
      Positions restart at 0 for each segment.
    - ``cu_seqlens``: the start offset of each segment, followed by the end offset of the last.
    - ``doc_ids``, ``doc_offsets``: each segment's source document and its token offset within
      that document.

    The end token is appended to every document, so a null or empty text yields only that token.
    Duplicate rows and rows with a null id are packed normally. Equal-length segments keep their
    input order.
    """
    if config.end_token not in encoder.special_ids:
        raise DefinitionError(
            f"the vocabulary has no special token {config.end_token!r}"
        )
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def pack_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, object]]:
        next_id = TaskContext.get().partitionId() << 32
        for doc_ids, tokens in _iter_token_pools(
            batches, encoder_bc.value, config.pool_tokens
        ):
            for sequences in _pack_pool(doc_ids, tokens, encoder_bc.value, config):
                first_id = next_id
                next_id = next_id + len(sequences["n_tokens"])
                yield {"sequence_id": np.arange(first_id, next_id), **sequences}

    schema = (
        "sequence_id long, n_tokens int, input_ids binary, position_ids binary, "
        f"cu_seqlens array<int>, doc_ids array<{get_column_type(docs, id_col)}>, doc_offsets array<long>"
    )
    input_df = docs.select(
        column(id_col).alias("doc_id"), to_valid_utf8(text_col).alias("text")
    )
    return map_batches(input_df, pack_partition, schema)


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write sequences as Parquet to a new directory and return a DataFrame that reads them back."""
    sequences.write.option("compression", "zstd").parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def unpack_segments(sequences: DataFrame, encoder: Encoder) -> DataFrame:
    """Explode sequences into one row per segment: ``doc_id``, ``doc_offset``, binary ``input_ids``."""
    bytes_per_token = select_uint_dtype(encoder.size).itemsize
    segments_df = sequences.select(
        "*", F.posexplode("doc_ids").alias("segment", "doc_id")
    )
    start, end = (
        F.col("cu_seqlens")[F.col("segment") + step] * bytes_per_token
        for step in (0, 1)
    )
    return segments_df.select(
        "doc_id",
        F.col("doc_offsets")[F.col("segment")].alias("doc_offset"),
        F.substring("input_ids", start + 1, end - start).alias("input_ids"),
    )


def select_uint_dtype(num_values: int) -> np.dtype:
    """Return little-endian uint16 if it fits all integers below ``num_values``, otherwise uint32."""
    return np.dtype("<u2" if num_values <= 2**16 else "<u4")


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin, placing items largest first in the fullest bin they fit."""
    bins = np.empty(len(sizes), np.int64)
    open_bins = _BinCapacityTree(capacity)
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        if (best_fit := open_bins.take_tightest(size)) is None:
            best_fit = (num_bins, capacity)
            num_bins = num_bins + 1
        bins[item_idx] = best_fit[0]
        open_bins.add(best_fit[0], best_fit[1] - size)
    return bins


class _BinCapacityTree:
    """Segment tree that indexes open bins by remaining capacity, with O(log capacity) lookups.

    Leaf r stores r if any bin has that remaining capacity, otherwise 0. Each internal node stores
    the maximum of its subtree.
    """

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        if remaining:
            self._bins[remaining].append(bin_id)
            self._set_leaf(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fitting bin and return its id and remaining capacity, or None if none fits."""
        if self._tree[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._tree[2 * node] >= size else 2 * node + 1
        remaining = node - self._first_leaf
        if len(self._bins[remaining]) == 1:
            self._set_leaf(remaining, 0)
        return self._bins[remaining].pop(), remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._first_leaf + remaining
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, pool_tokens: int
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Tokenize a partition, yielding document ids and tokens in pools of about ``pool_tokens``."""
    doc_ids, tokens, token_count = [], [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], min(SLICE_SIZE, pool_tokens)):
            doc_ids.append(
                batch["doc_id"].take(np.arange(row_slice.start, row_slice.stop))
            )
            tokens.append(encoder.encode(batch["text"][row_slice]))
            token_count += len(tokens[-1].values) + len(tokens[-1])
            if token_count >= pool_tokens:
                yield pa.concat_arrays(doc_ids), pa.concat_arrays(tokens)
                doc_ids, tokens, token_count = [], [], 0
    if doc_ids:
        yield pa.concat_arrays(doc_ids), pa.concat_arrays(tokens)


def _pack_pool(
    doc_ids: pa.Array, tokens: pa.ListArray, encoder: Encoder, config: PackingConfig
) -> Iterator[dict[str, object]]:
    seq_len = config.length
    token_ids = tokens.values.to_numpy()
    doc_bounds = tokens.offsets.to_numpy()
    doc_idx, offsets, sizes = _split_into_segments(np.diff(doc_bounds) + 1, seq_len)
    bins = best_fit_decreasing(sizes, seq_len)
    segment_order = np.lexsort((-sizes, bins))
    bin_bounds = lengths_to_offsets(np.bincount(bins))
    end_token_id = encoder.special_ids[config.end_token]
    position_range = np.arange(seq_len)

    for first_bin in range(0, len(bin_bounds) - 1, SEQUENCES_PER_BATCH):
        bounds = bin_bounds[first_bin : first_bin + SEQUENCES_PER_BATCH + 1]
        # Prefilling with the end token supplies both the padding and each document's terminator.
        input_ids = np.full(
            (len(bounds) - 1, seq_len), end_token_id, select_uint_dtype(encoder.size)
        )
        position_ids = np.zeros_like(input_ids, select_uint_dtype(seq_len))
        cu_seqlens = []
        for row, segments in enumerate(np.split(segment_order, bounds)[1:-1]):
            cu_seqlens.append(lengths_to_offsets(sizes[segments]).astype(np.int32))
            for segment, start in zip(segments, cu_seqlens[-1]):
                doc_tokens = token_ids[
                    doc_bounds[doc_idx[segment]] : doc_bounds[doc_idx[segment] + 1]
                ]
                segment_tokens = doc_tokens[
                    offsets[segment] : offsets[segment] + sizes[segment]
                ]
                input_ids[row, start : start + len(segment_tokens)] = segment_tokens
                position_ids[row, start : start + sizes[segment]] = position_range[
                    : sizes[segment]
                ]
        batch_segments = segment_order[bounds[0] : bounds[-1]]
        yield {
            "n_tokens": [int(ends[-1]) for ends in cu_seqlens],
            "input_ids": [row.tobytes() for row in input_ids],
            "position_ids": [row.tobytes() for row in position_ids],
            "cu_seqlens": cu_seqlens,
            "doc_ids": to_list_array(
                bounds - bounds[0], doc_ids.take(doc_idx[batch_segments])
            ),
            "doc_offsets": to_list_array(bounds - bounds[0], offsets[batch_segments]),
        }


def _split_into_segments(
    doc_sizes: np.ndarray, seq_len: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split documents every ``seq_len`` tokens; return each segment's document, offset and size."""
    segment_counts = -(-doc_sizes // seq_len)
    doc_idx = np.repeat(np.arange(len(doc_sizes)), segment_counts)
    offsets = (
        np.arange(len(doc_idx)) - lengths_to_offsets(segment_counts)[doc_idx]
    ) * seq_len
    return doc_idx, offsets, np.minimum(doc_sizes[doc_idx] - offsets, seq_len)
