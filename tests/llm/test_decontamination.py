import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from waybill.llm import bloom, decontamination
from waybill.llm.decontamination import (
    OverlapThresholds,
    detect_contamination,
    drop_contaminated,
)
from waybill.llm.tiling import find_greedy_tiles
from waybill.session import scoped_settings
from waybill.sources.folders import ScratchDir

TOKENS = st.lists(st.integers(-1, 1), max_size=30)


def reference_greedy_tiles(pattern, text, min_match):
    pattern = [*pattern, "marked here"]
    text = [*text, "marked there"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for p in range(len(pattern)):
            for t in range(len(text)):
                length = 0
                while pattern[p + length] == text[t + length]:
                    length += 1
                if length > longest_match[2]:
                    longest_match = p, t, length
        p, t, length = longest_match
        if length < min_match:
            return tiles
        pattern[p : p + length] = ["marked here"] * length
        text[t : t + length] = ["marked there"] * length
        tiles.append(longest_match)


def create_benchmark_df(spark, texts, ids=None):
    return create_documents_df(spark, texts, ids, "item_id")


@settings(deadline=None, database=None, max_examples=400)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiling_matches_reference(pattern, text, min_match):
    assert find_greedy_tiles(pattern, text, min_match) == reference_greedy_tiles(
        pattern, text, min_match
    )


@pytest.mark.parametrize("filter_cells, broadcast_limit", [(2**22, "10m"), (1, "-1")])
def test_detection_matches_brute_force_tiling(
    spark, monkeypatch, filter_cells, broadcast_limit
):
    monkeypatch.setattr(bloom, "MAX_CELLS", filter_cells)
    rng = random.Random(5)
    phrases = [generate_text(seed, rng.randrange(1, 7)) for seed in range(25)]

    def sample_texts(num_texts, phrase_limit):
        sizes = (rng.randrange(1, phrase_limit) for _ in range(num_texts))
        return [" ".join(rng.choices(phrases, k=size)) for size in sizes]

    items = sorted(set(sample_texts(25, 7)))
    texts = sample_texts(80, 8)
    input_dfs = create_documents_df(spark, texts), create_benchmark_df(spark, items)
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        rows_by_id = collect_by_id(
            detect_contamination(*input_dfs, OverlapThresholds(3, 0.6))
        )
    assert 10 < sum(row.contaminated for row in rows_by_id.values()) < 75
    for doc_id, text in enumerate(texts):
        matches = []
        for item_id, item in enumerate(map(str.split, items)):
            tiles = reference_greedy_tiles(item, text.split(), 3)
            num_covered = sum(length for *_, length in tiles)
            if num_covered >= math.ceil(len(item) * 6 / 10):
                matches.append((-num_covered / len(item), item_id, tiles))
        row = rows_by_id[doc_id]
        assert (row.contaminated, row.n_items) == (bool(matches), len(matches))
        assert (-row.coverage, row.item_id, row.tiles) == min(
            matches, default=(0, None, [])
        )


def test_detects_reordered_and_reformatted_passages(spark):
    a, b, c, d = (generate_text(seed, 8) for seed in range(4))
    texts = [
        f"{generate_text(9, 80_000)} {d}! {generate_text(10, 80_000)} “{b.upper()}” — {a}",
        f"{a} {b}",
        f"{a} {b.rsplit(maxsplit=1)[0]}",
        f"{a} {a} {a} {a}",
        *EDGE_CASE_TEXTS,
    ]
    item = f"{a}. {b}, {c}? {d}"
    benchmark_df = create_benchmark_df(
        spark, [item, item, None, "", "Two Words"], [8, 4, 1, 2, None]
    )
    rows_by_id = collect_by_id(
        detect_contamination(create_documents_df(spark, texts), benchmark_df)
    )
    matches = {
        doc_id: (row.item_id, row.coverage)
        for doc_id, row in rows_by_id.items()
        if row.contaminated
    }
    assert matches == {0: (4, 0.75), 1: (4, 0.5)} and len(rows_by_id) == len(texts)
    assert rows_by_id[0].tiles == [(0, 160_016, 8), (8, 160_008, 8), (24, 80_000, 8)]


def test_full_copy_of_large_benchmark_matches_every_item(spark):
    items = [generate_text(seed, 20) for seed in range(10_000)]
    result_df = detect_contamination(
        create_documents_df(spark, ["\n".join(items)]),
        create_benchmark_df(spark, items),
    )
    assert collect_sorted_rows(result_df, "n_items", "item_id", "coverage") == [
        (10_000, 0, 1.0)
    ]


def test_shared_template_is_excluded_from_join_keys(spark):
    benchmark_df = create_benchmark_df(
        spark,
        [f"{generate_text(0, 6)} {generate_text(seed, 10)}" for seed in range(1, 30)],
    )
    with ScratchDir(spark) as scratch:
        hashed_df = scratch.pin(
            decontamination._prepare_benchmark_items(benchmark_df, OverlapThresholds())
        )
        seeds_df = decontamination._select_join_seeds(hashed_df, 4, scratch)
        assert collect_sorted_rows(
            seeds_df.groupBy("seed", "owed").count().drop("seed").distinct()
        ) == [(2, 1)]


def test_drop_contaminated_evaluates_rows_independently_of_id(spark):
    leaked_text = generate_text(1, 20)
    clean_text = generate_text(2, 20)
    docs_df = create_documents_df(
        spark,
        [leaked_text, clean_text, leaked_text, clean_text, clean_text, None],
        [1, 1, None, None, 1, 2],
    )
    docs_df = with_conflicting_columns(docs_df, "key", "words", "contaminated")
    clean_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(
            create_benchmark_df(spark, [leaked_text], [None]), "seeds", "item"
        ),
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, clean_text),
        (1, clean_text),
        (1, clean_text),
        (2, None),
    ]


def test_handles_empty_input(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, EDGE_CASE_TEXTS), create_benchmark_df(spark, [])
        ).count()
        == 9
    )
    assert (
        detect_contamination(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [generate_text(1, 9)]),
        ).count()
        == 0
    )
