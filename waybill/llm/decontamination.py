"""Detect documents that contain a large part of a benchmark item, even if it is reordered.

1. Add the items' seeds (hashed n-grams of ``min_match`` words) to a Bloom filter of bounded size.
2. Reduce each document to an excerpt: the words in n-grams that pass the filter. Tiles cannot
   occur anywhere else. Only excerpts are shuffled, and identical excerpts are deduplicated.
3. Join excerpts to items on their seeds.
4. Run greedy string tiling on pairs whose seeds could cover enough of the item, and score them by
   tile coverage.

The benchmark can be any size. Neither the filter nor candidate pruning causes false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import DefinitionError
from waybill.llm.batches import column, to_list_array, to_valid_utf8, with_arrow_columns
from waybill.llm.bloom import BloomFilter
from waybill.llm.tiling import find_greedy_tiles
from waybill.llm.words import (
    HASH_BASE,
    TokenizedTexts,
    window_coverage_mask,
    tokenize_words,
)
from waybill.operators.joins import join_lookup
from waybill.sources.folders import ScratchDir, pin

FILTER_BITS_PER_SEED = 256
ITEMS_PER_BUNDLE = 4_096

# Sentinel that marks omitted words in an excerpt.
_GAP = 0
_TILINGS_SCHEMA = (
    "tilings array<array<struct<item_start: int, doc_start: int, length: int>>>"
)


@dataclass(frozen=True)
class OverlapThresholds:
    """An item matches if tiles of at least ``min_match`` words cover ``min_coverage`` of it."""

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise DefinitionError(
                "tiles need a word or more, and coverage must be within (0, 1]"
            )

    def words_needed(self, item_word_count: Column) -> Column:
        fraction = F.lit(Decimal(str(self.min_coverage)))
        return F.greatest(
            F.ceil(item_word_count * fraction).cast("int"), F.lit(self.min_match)
        )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Check each row of ``docs`` against a benchmark with ``item_id`` and ``text`` columns.

    Returns one row per input row, with ``doc_id``, ``text_hash``, ``contaminated`` and ``n_items``
    (the number of matched items). ``item_id``, ``coverage`` and ``tiles`` (word offsets in the item
    and document) describe the match with the highest coverage, with ties going to the lowest ID.
    For clean rows they are null, 0 and an empty array.

    Matching ignores case and punctuation. Null and empty texts are clean, and items shorter than
    one tile never match. Items are deduplicated by text, keeping the lowest ID. Results depend only
    on the document text, so document IDs may be null or duplicated.
    """
    spark = docs.sparkSession
    input_df = docs.select(
        column(id_col).alias("doc_id"), to_valid_utf8(text_col).alias("text")
    )
    with ScratchDir(spark) as scratch:
        items = scratch.pin(_prepare_benchmark_items(benchmark, thresholds))
        (min_required_words,) = items.agg(F.min("needed")).first()
        seed_filter = BloomFilter(
            items.select(F.explode("seeds")), FILTER_BITS_PER_SEED
        )
        broadcast_filter = spark.sparkContext.broadcast(seed_filter)
        extracted_df = with_arrow_columns(
            input_df.withColumn("text_hash", F.xxhash64("text")),
            F.col("text"),
            partial(
                _extract_excerpts,
                thresholds.min_match,
                min_required_words or 1,
                broadcast_filter,
            ),
            "words array<long>, seeds array<long>, places array<int>",
        )
        digest = F.unhex(F.sha2(F.col("words").cast("string"), 256))
        keyed_df = pin(extracted_df.drop("text").withColumn("excerpt", digest))
        excerpts = (
            keyed_df.filter("size(words) > 0")
            .select("excerpt", "words", "seeds")
            .distinct()
        )
        summary_df = pin(
            _summarize_matches(scratch.pin(excerpts), items, thresholds, scratch)
        )

    scored_df = join_lookup(
        keyed_df.filter("size(words) > 0"), summary_df, ["excerpt"], "left", store=None
    )
    tiles = F.transform(
        "tiles",
        lambda tile: tile.withField("doc_start", F.col("places")[tile["doc_start"]]),
    )
    return scored_df.unionByName(
        keyed_df.filter("size(words) = 0"), allowMissingColumns=True
    ).select(
        "doc_id",
        "text_hash",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce(tiles, F.array()).alias("tiles"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``detect_contamination``, preserving the input columns."""
    contaminated_df = detect_contamination(
        docs, benchmark, thresholds, id_col, text_col
    ).filter("contaminated")
    contaminated_keys = pin(
        contaminated_df.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
    )
    join_key = F.struct(
        column(id_col).alias("doc_id"),
        F.xxhash64(to_valid_utf8(text_col)).alias("text_hash"),
    )
    keyed_df = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    return keyed_df.join(contaminated_keys, "key", "left_anti").select("row.*")


def _prepare_benchmark_items(
    benchmark: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Deduplicate items and compute their word hashes, seeds and required coverage in words."""
    deduplicated_df = benchmark.groupBy(to_valid_utf8("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    hash_texts = partial(_hash_full_texts, thresholds.min_match)
    hashed_df = with_arrow_columns(
        deduplicated_df,
        F.col("text"),
        hash_texts,
        "words array<long>, seeds array<long>",
    )
    return hashed_df.filter("size(seeds) > 0").select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        "words",
        "seeds",
        thresholds.words_needed(F.size("words")).alias("needed"),
    )


def _select_join_seeds(
    items: DataFrame, min_match: int, scratch: ScratchDir
) -> DataFrame:
    """Select each item's join seeds and the number of words they must cover (``owed``).

    A shared question template would join every document containing it to every item using it. To
    avoid this fan-out, each item drops its most frequent seeds, provided they cannot reach the
    coverage threshold on their own. The remaining seeds must cover the shortfall.
    """
    seeds = items.select("item", "needed", F.posexplode("seeds").alias("start", "seed"))
    seed_counts = seeds.groupBy("seed").agg(F.count_distinct("item").alias("sharing"))
    seeds_with_counts = join_lookup(
        seeds, seed_counts.filter("sharing > 1"), ["seed"], "left", scratch.pin
    )
    entry = F.struct("start", "seed", F.coalesce("sharing", F.lit(1)).alias("sharing"))
    seeds_by_item = seeds_with_counts.groupBy("item", "needed").agg(
        F.sort_array(F.collect_list(entry)).alias("all")
    )

    def get_max_seed_frequency(position: Column) -> Column:
        frequencies = (
            F.get("all", position - offset)["sharing"] for offset in range(min_match)
        )
        return F.array_max(F.array(*frequencies))

    positions = F.sequence(F.lit(0), F.size("all") + min_match - 2)
    pruned_word_count = F.size(
        F.filter("levels", lambda frequency: frequency > F.col("limit"))
    )
    return (
        seeds_by_item.withColumn(
            "levels",
            F.sort_array(F.transform(positions, get_max_seed_frequency), asc=False),
        )
        .withColumn("limit", F.col("levels")[F.col("needed") - 1])
        .withColumn("owed", F.col("needed") - pruned_word_count)
        .select("item", "owed", "limit", F.inline("all"))
        .filter(F.col("sharing") <= F.col("limit"))
        .select("seed", "item", "owed")
    )


def _summarize_matches(
    excerpts: DataFrame,
    items: DataFrame,
    thresholds: OverlapThresholds,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the matched item count and the best match, with its tiles, per matching excerpt."""
    excerpt_seeds = excerpts.select(
        "excerpt", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    join_seeds = _select_join_seeds(items, thresholds.min_match, scratch)
    seed_matches = join_lookup(
        excerpt_seeds, join_seeds, ["seed"], "inner", scratch.pin
    )
    candidates = seed_matches.groupBy("excerpt", "item", "owed").count()
    candidates = candidates.filter(
        F.col("count") * thresholds.min_match >= F.col("owed")
    )
    tiled_df = _with_tiles(
        scratch.pin(candidates.select("excerpt", "item")), excerpts, items, thresholds
    )

    covered_words = F.aggregate(
        "tiles", F.lit(0), lambda acc, tile: acc + tile["length"]
    )
    coverage = covered_words / F.size("pattern")
    matched_df = tiled_df.filter(covered_words >= F.col("needed")).withColumn(
        "coverage", coverage
    )
    sort_key = F.struct(
        -F.col("coverage"), F.col("item_id").isNull(), "item_id", "tiles"
    )
    best_match = F.min_by(F.struct("item_id", "coverage", "tiles"), sort_key).alias(
        "best"
    )
    summary_df = matched_df.groupBy("excerpt").agg(
        F.count("*").alias("n_items"), best_match
    )
    return summary_df.select("excerpt", "n_items", "best.*")


def _with_tiles(
    candidates: DataFrame,
    excerpts: DataFrame,
    items: DataFrame,
    thresholds: OverlapThresholds,
) -> DataFrame:
    """Tile candidates in bounded bundles, since a copy of the whole benchmark joins every item."""
    item_struct = F.struct("item_id", "needed", F.col("words").alias("pattern"))
    bundles = (
        join_lookup(candidates, items.drop("seeds"), ["item"], "inner", store=None)
        .groupBy("excerpt", F.expr(f"item div {ITEMS_PER_BUNDLE}").alias("bundle"))
        .agg(F.collect_list(item_struct).alias("items"))
        .join(excerpts.drop("seeds"), "excerpt")
    )
    sequences = F.array_prepend("items.pattern", F.col("words"))
    tiled_df = with_arrow_columns(
        bundles,
        sequences,
        partial(_tile_bundles, thresholds.min_match),
        _TILINGS_SCHEMA,
    )
    items_with_tiles = F.zip_with(
        "items", "tilings", lambda item, tiles: item.withField("tiles", tiles)
    )
    return tiled_df.select("excerpt", F.inline(items_with_tiles))


def _hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    digests = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for offset in range(length):
        digests = (
            digests + hashes.view(np.uint64)[offset : offset + len(digests)]
        ) * HASH_BASE
    return digests


def _compute_seeds(
    words: TokenizedTexts, hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each ``length``-word n-gram within a single text."""
    digests = _hash_windows(hashes, length)
    text_indices = words.owners
    starts = np.flatnonzero(text_indices[: len(digests)] == text_indices[length - 1 :])
    return starts, digests[starts]


def _hash_full_texts(length: int, texts: pa.Array) -> dict[str, pa.Array]:
    words = tokenize_words(texts)
    hashes = words.hashes()
    starts, seeds = _compute_seeds(words, hashes, length)
    return {
        "words": to_list_array(words.bounds, hashes.view(np.int64)),
        "seeds": to_list_array(
            np.searchsorted(starts, words.bounds), seeds.view(np.int64)
        ),
    }


def _extract_excerpts(
    length: int, min_required_words: int, known: Broadcast, texts: pa.Array
) -> dict[str, pa.Array]:
    """Extract each text's excerpt: word hashes, word positions and seeds passing the Bloom filter.

    An excerpt is empty if it has too few words to match even the shortest item.
    """
    words = tokenize_words(texts)
    hashes = words.hashes()
    text_indices = words.owners
    starts, seeds = _compute_seeds(words, hashes, length)
    seed_mask = known.value.may_hold(seeds)
    has_enough_words = (
        words.total(window_coverage_mask(starts[seed_mask], length, len(hashes)))
        >= min_required_words
    )
    seed_mask &= has_enough_words[text_indices[starts]]
    starts = starts[seed_mask]
    seeds = seeds[seed_mask]

    covered = window_coverage_mask(starts, length, len(hashes))
    gaps = (
        np.append(False, covered[:-1] & (text_indices[:-1] == text_indices[1:]))[
            : len(covered)
        ]
        & ~covered
    )
    word_indices = np.flatnonzero(covered | gaps)
    bounds = np.searchsorted(word_indices, words.bounds)
    return {
        "words": to_list_array(
            bounds,
            np.where(gaps[word_indices], _GAP, hashes[word_indices].view(np.int64)),
        ),
        "seeds": to_list_array(
            np.searchsorted(starts, words.bounds), seeds.view(np.int64)
        ),
        "places": to_list_array(
            bounds,
            (word_indices - words.bounds[text_indices[word_indices]]).astype(np.int32),
        ),
    }


def _tile_bundles(min_match: int, bundles: pa.Array) -> dict[str, list]:
    """Tile each item against its bundle's excerpt. A bundle is an excerpt followed by items."""
    tilings = []
    for bundle in bundles:
        excerpt, *patterns = (words.values.to_numpy() for words in bundle.values)
        seeds = _hash_windows(excerpt, min_match)
        starts = np.argsort(seeds)
        tile_pattern = partial(
            _tile_shared_runs, excerpt, seeds[starts], starts, min_match
        )
        tilings.append(list(map(tile_pattern, patterns)))
    return {"tilings": tilings}


def _tile_shared_runs(
    excerpt: np.ndarray,
    seeds: np.ndarray,
    starts: np.ndarray,
    min_match: int,
    pattern: np.ndarray,
) -> list[tuple[int, int, int]]:
    """Tile shared runs, given the excerpt's sorted ``seeds`` and their offsets (``starts``)."""
    pattern_seeds = np.unique(_hash_windows(pattern, min_match))
    match_slices = map(
        slice,
        np.searchsorted(seeds, pattern_seeds),
        np.searchsorted(seeds, pattern_seeds, side="right"),
    )
    match_starts = np.concatenate([starts[match_slice] for match_slice in match_slices])
    positions = np.unique(match_starts[:, None] + np.arange(min_match))
    breaks = np.flatnonzero(np.diff(positions) > 1) + 1
    runs, positions = (
        np.insert(excerpt[positions], breaks, _GAP),
        np.insert(positions, breaks, -1).tolist(),
    )
    tiles = find_greedy_tiles(pattern.tolist(), runs.tolist(), min_match)
    return [
        (item_start, positions[start], length) for item_start, start, length in tiles
    ]
