"""Hamming-distance similarity search over 64-bit fingerprints using the pigeonring principle.

The bits are arranged as a ring of m segments. If two fingerprints differ in at most d bits, some
segment starts a chain whose first l segments differ in at most l * d / m bits, for every l (Qin and
Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). With m = d + 1
these thresholds are 0, 1, 2 and so on.

The thresholds drive both bucketing and filtering. A chain of l segments matches exactly on l + 1 of
its half segments, which gives a much longer bucket key than a single segment. Within a bucket, a
candidate pair must then meet the threshold for every chain prefix before the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import DefinitionError
from waybill.llm.batches import lengths_to_offsets, map_batches
from waybill.llm.components import find_connected_components, union_sets
from waybill.operators.joins import join_lookup
from waybill.sources.folders import ScratchDir

FINGERPRINT_BITS = 64
NEIGHBOUR_WINDOW = 32
PAIRS_PER_BATCH = 2**22

_BUCKET_KEYS = ["pattern", "bits"]
_CELL_KEYS = [*_BUCKET_KEYS, "cell"]


@dataclass(frozen=True)
class PigeonringConfig:
    """Settings for matching fingerprints within ``max_distance`` bits. Other fields only affect cost.

    Bucket keys are derived from chains of ``key_chain`` segments. At a distance of 4, chains of 2,
    3 and 4 segments give 10, 25 and 70 keys per fingerprint, of about 19, 26 and 32 bits. Buckets
    with more than ``part_size`` fingerprints are split across tasks.
    """

    max_distance: int = 4
    key_chain: int = 3
    part_size: int = 16_384

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_distance < FINGERPRINT_BITS // 2
            or min(self.key_chain, self.part_size) < 1
        ):
            raise DefinitionError(
                "the distance must be 0 to 31, and chains and parts at least 1"
            )

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def chain_masks(self, start: int) -> list[int]:
        """Return bitmasks for the chains of 1, 2, ... segments from ``start``, up to the full ring."""
        return list(accumulate(self._halves(start)))[1::2]

    def key_patterns(self) -> list[tuple[int, int]]:
        """Return the (start segment, bitmask) pairs that define the bucket keys.

        Two fingerprints with a chain that meets its thresholds agree on at least one mask.
        """
        patterns = []
        for start in range(self.segments):
            halves = self._halves(start)
            masks = {halves[0] | halves[1]}
            for length in range(2, min(self.key_chain, self.segments) + 1):
                # The chain has ``length`` half segments outside the mask but fewer differing bits,
                # so at least one of them matches exactly.
                masks = {
                    m | half
                    for m in masks
                    for half in halves[: 2 * length]
                    if not m & half
                }
            patterns += [(start, mask) for mask in sorted(masks)]
        return patterns

    def _halves(self, start: int) -> list[int]:
        bounds = [
            FINGERPRINT_BITS * half // (2 * self.segments)
            for half in range(2 * self.segments + 1)
        ]
        halves = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
        return halves[2 * start :] + halves[: 2 * start]


def find_spanning_edges(
    fingerprints_df: DataFrame, ring: PigeonringConfig, scratch: ScratchDir
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that span each near-duplicate component.

    The edges have exactly the same connected components as the full set of matching pairs. Each
    task reduces its matches to one edge per fingerprint, so the output is linear rather than
    quadratic in the component size.

    Skewed buckets are first salted into partitions that are processed independently. The salt
    varies by key pattern, so this pass connects nearly all of each component. Only the outliers,
    fingerprints still outside the bucket's largest component, are then compared across partitions.
    """
    bucketed_df = _with_buckets(fingerprints_df.select("fingerprint"), ring)
    sizes_df = bucketed_df.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / ring.part_size).alias("parts")
    )
    skewed_keys_df = scratch.pin(sizes_df.filter("parts > 1"))
    sized_df = join_lookup(
        bucketed_df, skewed_keys_df, _BUCKET_KEYS, "left", store=None
    )
    salted_df = sized_df.withColumn(
        "cell", _hash_partition_id(F.coalesce("parts", F.lit(1)))
    )
    edges_df = _find_edges_in_cells(salted_df, "fingerprint", ring)
    if skewed_keys_df.isEmpty():
        return edges_df

    roots_df = find_connected_components(edges_df, scratch).toDF("fingerprint", "root")
    components_df = fingerprints_df.join(roots_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )
    skewed_df = join_lookup(
        _with_buckets(components_df, ring),
        skewed_keys_df,
        _BUCKET_KEYS,
        "left_semi",
        store=None,
    )
    cells_df = _split_skewed_buckets(scratch.pin(skewed_df), ring.part_size, scratch)
    return _find_edges_in_cells(cells_df, "root", ring).union(roots_df)


def _with_buckets(fingerprints_df: DataFrame, ring: PigeonringConfig) -> DataFrame:
    masks = np.array([mask for _, mask in ring.key_patterns()], np.uint64).view(
        np.int64
    )
    keys = F.array(*(F.col("fingerprint").bitwiseAND(int(mask)) for mask in masks))
    return fingerprints_df.select("*", F.posexplode(keys).alias(*_BUCKET_KEYS))


def _hash_partition_id(num_parts: Column) -> Column:
    return F.pmod(F.xxhash64("fingerprint", "pattern"), num_parts)


def _split_skewed_buckets(
    skewed_df: DataFrame, part_size: int, scratch: ScratchDir
) -> DataFrame:
    """Replicate rows into cells that pair each outlier partition with every partition of its bucket.

    Outlier partitions are also paired with themselves. Partitions of the largest component are
    never paired with each other, so a bucket without outliers produces no cells.
    """
    component_sizes_df = skewed_df.groupBy(*_BUCKET_KEYS, "root").count()
    bucket_stats_df = component_sizes_df.groupBy(*_BUCKET_KEYS).agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.ceil(F.max("count") / part_size).alias("group_parts"),
        F.ceil((F.sum("count") - F.max("count")) / part_size).alias("stray_parts"),
    )
    joined_df = join_lookup(
        skewed_df,
        bucket_stats_df.filter("stray_parts > 0"),
        _BUCKET_KEYS,
        "inner",
        scratch.pin,
    )
    is_outlier = F.col("root") != F.col("largest")
    outlier_parts = F.col("stray_parts")
    total_parts = outlier_parts + F.col("group_parts")
    part_id = F.when(is_outlier, _hash_partition_id(outlier_parts)).otherwise(
        outlier_parts + _hash_partition_id(F.col("group_parts"))
    )
    paired_part_ids = F.sequence(
        F.lit(0), F.when(is_outlier, total_parts).otherwise(outlier_parts) - 1
    )
    cell_id = F.least(part_id, "met") * total_parts + F.greatest(part_id, "met")
    return joined_df.withColumn("met", F.explode(paired_part_ids)).withColumn(
        "cell", cell_id
    )


def _find_edges_in_cells(
    cells_df: DataFrame, group: str, ring: PigeonringConfig
) -> DataFrame:
    """Find edges within each cell, treating rows with the same ``group`` value as connected."""
    sorted_df = cells_df.repartition(*_CELL_KEYS).sortWithinPartitions(
        *_CELL_KEYS, group, "fingerprint"
    )
    input_df = sorted_df.select("fingerprint", F.col(group).alias("group"), *_CELL_KEYS)
    return map_batches(
        input_df, partial(_iter_cell_edges, ring), "one long, other long"
    )


def _iter_cell_edges(
    ring: PigeonringConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, np.ndarray]]:
    chain_masks = np.array(
        [ring.chain_masks(start) for start, _ in ring.key_patterns()], np.uint64
    )
    for (fingerprints, groups, patterns, *_), cell_ids in _iter_complete_cells(batches):
        values = fingerprints.view(np.uint64)
        is_group_start = np.ones(len(values), bool)
        is_group_start[1:] = (cell_ids[1:] != cell_ids[:-1]) | (
            groups[1:] != groups[:-1]
        )
        roots = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
        for left, right in _iter_neighbouring_pairs(cell_ids):
            matches = _filter_by_chain_thresholds(
                ring, values[left] ^ values[right], chain_masks, patterns[left]
            )
            union_sets(roots, left[matches], right[matches])
        bounds = lengths_to_offsets(np.bincount(cell_ids))
        for cell_id in np.flatnonzero(np.diff(bounds) > NEIGHBOUR_WINDOW + 1):
            start, end = bounds[cell_id : cell_id + 2]
            local_roots = roots[start:end] - start
            _link_large_cell(
                ring, values[start:end], chain_masks[patterns[start]], local_roots
            )
            roots[start:end] = local_roots + start
        has_edge = is_group_start & (roots != np.arange(len(values)))
        yield {"one": fingerprints[has_edge], "other": fingerprints[roots[has_edge]]}


def _filter_by_chain_thresholds(
    ring: PigeonringConfig,
    diff_bits: np.ndarray,
    chain_masks: np.ndarray,
    patterns: np.ndarray,
) -> np.ndarray:
    """Return the indices of the XORed pairs that meet the threshold for every chain prefix.

    The first segment is skipped because it is part of the bucket key. The last prefix covers the
    whole ring, so it is the full Hamming distance check.
    """
    candidates = np.arange(len(diff_bits))
    for length in range(2, ring.segments + 1):
        chain_bits = (
            diff_bits[candidates] & chain_masks[patterns[candidates], length - 1]
        )
        candidates = candidates[np.bitwise_count(chain_bits) <= ring.budget(length)]
    return candidates


def _link_large_cell(
    ring: PigeonringConfig,
    values: np.ndarray,
    chain_masks: np.ndarray,
    roots: np.ndarray,
) -> None:
    """Union the remaining matches in a large cell, updating ``roots`` in place.

    A large cell is mostly one component, whose members need no further comparison with each other.
    Only fingerprints outside the largest component are compared with the rest, in batches.
    """
    length = min(ring.key_chain + 1, ring.segments)
    pending = np.arange(len(values))
    while len(pending):
        outliers = np.flatnonzero(
            roots[pending] != np.bincount(roots[pending]).argmax()
        )
        if not len(outliers):
            return
        batch_idx = outliers[
            :: 1 + len(outliers) // max(1, PAIRS_PER_BATCH // len(pending))
        ]
        chain_bits = values[pending] & chain_masks[length - 1]
        is_candidate = np.bitwise_count(
            chain_bits[batch_idx, None] ^ chain_bits
        ) <= ring.budget(length)
        left, right = np.divmod(np.flatnonzero(is_candidate), len(pending))
        left = pending[batch_idx[left]]
        right = pending[right]
        matches = _filter_by_chain_thresholds(
            ring, values[left] ^ values[right], chain_masks[None], np.zeros_like(left)
        )
        union_sets(roots, left[matches], right[matches])
        pending = np.delete(pending, batch_idx)


def _iter_complete_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows so that no cell spans two batches, yielding (columns, cell ids)."""
    carryover = np.empty((2 + len(_CELL_KEYS), 0), np.int64)
    for batch in batches:
        columns = np.hstack(
            [carryover, np.vstack([values.to_numpy() for values in batch.columns])]
        )
        cell_ids = np.cumsum(
            np.append(False, (columns[2:, 1:] != columns[2:, :-1]).any(axis=0))
        )
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        yield columns[:, :last_cell_start], cell_ids[:last_cell_start]
        carryover = columns[:, last_cell_start:]
    yield carryover, np.zeros(carryover.shape[1], np.int64)


def _iter_neighbouring_pairs(
    cell_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs in the same cell that are 1 to ``NEIGHBOUR_WINDOW`` rows apart.

    This covers every pair in a cell of typical size.
    """
    cell_ends = np.searchsorted(cell_ids, cell_ids, side="right")
    left = np.arange(len(cell_ids))
    for offset in range(1, NEIGHBOUR_WINDOW + 1):
        if not len(left := left[left + offset < cell_ends[left]]):
            return
        yield left, left + offset
