"""Find and remove near-duplicate documents using SimHash (Charikar, 2002).

Texts are scanned once to compute fingerprints. The search then runs on distinct fingerprints only,
so a group of exact duplicates counts as one row regardless of its size.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from waybill.errors import DefinitionError
from waybill.llm.batches import column, to_valid_utf8, with_arrow_columns
from waybill.llm.components import find_connected_components
from waybill.llm.pigeonring import (
    FINGERPRINT_BITS,
    PigeonringConfig,
    find_spanning_edges,
)
from waybill.operators.joins import join_lookup
from waybill.sources.folders import ScratchDir, pin

HASH_SEED = 42

# The largest batch that cannot overflow a 16-bit counter.
_HASHES_PER_BATCH = 2**16 - 1


def with_fingerprint(
    docs: DataFrame, shingle_size: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a long holding the bits that are set in over half of the shingle hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A shingle is
    ``shingle_size`` words joined by spaces, or all the words of a shorter text. Shingles are hashed
    with XXH64 (seed 42), and every occurrence counts. Null texts and texts with no words get 0.
    """
    if shingle_size < 1:
        raise DefinitionError("a shingle needs at least one word")
    compute_fingerprints = partial(_compute_fingerprint_batch, shingle_size)
    return with_arrow_columns(
        docs, to_valid_utf8(text_col), compute_fingerprints, "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 4,
    config: PigeonringConfig = PigeonringConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within the configured Hamming distance are connected, and ``component_id`` is the
    minimum ID in the row's connected component. Null and empty texts match like any other text.
    Duplicate rows and rows with null IDs are included; a component with only null IDs gets null.
    """
    texts_df = docs.select(
        column(id_col).alias("doc_id"), column(text_col).alias("text")
    )
    fingerprints_df = pin(with_fingerprint(texts_df, shingle_size).drop("text"))
    with ScratchDir(docs.sparkSession) as scratch:
        components_df = pin(
            _find_duplicate_components(fingerprints_df, config, scratch)
        )
    return join_lookup(
        fingerprints_df, components_df, ["fingerprint"], "left", store=None
    ).withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    config: PigeonringConfig = PigeonringConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum ID in each group from ``find_near_duplicate_groups``.

    Rows are first deduplicated by ID, keeping the one whose text sorts first. Rows with null IDs
    cannot be identified, so they are always kept and never cause another row to be dropped.
    """
    df = docs.select(
        column(id_col).alias("doc_id"),
        to_valid_utf8(text_col).alias("text"),
        F.struct("*").alias("row"),
    )
    keyed_df = df.filter("doc_id IS NOT NULL")
    if not keyed_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        keyed_df = keyed_df.groupBy("doc_id").agg(
            F.min("text").alias("text"), F.min_by("row", "text").alias("row")
        )
    groups_df = find_near_duplicate_groups(keyed_df, shingle_size, config)
    duplicate_ids_df = pin(groups_df.filter("doc_id <> component_id").select("doc_id"))
    deduplicated_df = keyed_df.join(duplicate_ids_df, "doc_id", "left_anti")
    return deduplicated_df.unionByName(df.filter("doc_id IS NULL")).select("row.*")


def _find_duplicate_components(
    df: DataFrame, config: PigeonringConfig, scratch: ScratchDir
) -> DataFrame:
    """Return the ``component_id`` of each fingerprint whose component has more than one row."""
    distinct_df = scratch.pin(
        df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least"), F.count("*").alias("rows")
        )
    )
    # Each fingerprint expands to many keys, so file size underestimates the parallelism needed.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = distinct_df.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    roots_df = find_connected_components(
        find_spanning_edges(repartitioned_df, config, scratch), scratch
    )
    members_df = roots_df.toDF("fingerprint", "root").union(
        roots_df.select("root", "root").distinct()
    )
    components_df = scratch.pin(
        distinct_df.join(members_df, "fingerprint", "left")
        .filter("root IS NOT NULL OR rows > 1")
        .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    )
    component_ids_df = components_df.groupBy("root").agg(
        F.min("least").alias("component_id")
    )
    labeled_df = join_lookup(
        components_df, component_ids_df, ["root"], "inner", scratch.pin
    )
    return labeled_df.select("fingerprint", "component_id")


def _compute_fingerprint_batch(
    shingle_size: int, texts: pa.Array
) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    fingerprints = np.array(
        [_compute_fingerprint(text, shingle_size) for text in encoded], np.uint64
    )
    return {"fingerprint": fingerprints.view(np.int64)}


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")
