"""A size-bounded Bloom filter over 64-bit keys, used to drop non-matching rows before a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import with_arrow_columns
from waybill.llm.words import mix64

MAX_CELLS = 2**21


class BloomFilter:
    """Blocked Bloom filter of at most 16 MB, where each key sets four bits in one 64-bit cell.

    Exceeding its capacity increases the false positive rate but never causes false negatives.
    """

    def __init__(self, keys_df: DataFrame, bits_per_key: int) -> None:
        """Build the filter from a single-column DataFrame, which is scanned twice."""
        num_cells = min(MAX_CELLS, keys_df.count() * bits_per_key // 64 + 1)

        def hash_keys(values: pa.Array) -> dict[str, np.ndarray]:
            cell_indices, bitmasks = _compute_probes(values.to_numpy(), num_cells)
            return {"cell": cell_indices.astype(np.int32), "bits": bitmasks}

        probes_df = with_arrow_columns(
            keys_df.toDF("key"), F.col("key"), hash_keys, "cell int, bits long"
        )
        cell_masks = (
            probes_df.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        self._cells = np.zeros(num_cells, np.int64)
        self._cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cell_indices, bitmasks = _compute_probes(keys, len(self._cells))
        return self._cells[cell_indices] & bitmasks == bitmasks


def _compute_probes(keys: np.ndarray, num_cells: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys.view(np.uint64))
    bitmasks = np.zeros(len(keys), np.uint64)
    for shift in (0, 6, 12, 18):
        bitmasks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) * np.uint64(num_cells) >> 32).view(np.int64), bitmasks.view(
        np.int64
    )
