import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, collect_sorted_values
from tests.test_lost_executors import simulate_shuffle_file_loss
from waybill.llm import pigeonring
from waybill.llm.batches import map_batches
from waybill.llm.components import find_connected_components
from waybill.llm.pigeonring import PigeonringConfig, find_spanning_edges
from waybill.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from waybill.session import scoped_settings
from waybill.sources.folders import ScratchDir


def fingerprint_plainly(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def generate_near_duplicates(seed, num_copies):
    rng = random.Random(seed)
    words = generate_text(seed, 400).split()
    for i in range(num_copies):
        words[rng.randrange(len(words))] = f"change{i}"
        yield " ".join(words)


def test_every_four_bit_difference_matches_a_key_within_chain_budgets():
    ring = PigeonringConfig()
    bit_positions = np.array(list(combinations(range(64), 4)), np.uint64)
    differences = np.bitwise_or.reduce(np.uint64(1) << bit_positions, axis=1)
    matched = np.zeros(len(differences), bool)
    for start, key_mask in ring.key_patterns():
        viable = differences & np.uint64(key_mask) == 0
        for length, chain_mask in enumerate(ring.chain_masks(start), 1):
            viable &= np.bitwise_count(
                differences & np.uint64(chain_mask)
            ) <= ring.budget(length)
        matched |= viable
    assert matched.all() and len(ring.key_patterns()) == 25


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(part_size=7),
        PigeonringConfig(part_size=1),
        PigeonringConfig(0),
        PigeonringConfig(6, 2),
        PigeonringConfig(2, 9),
    ],
)
def test_spanning_edges_yield_same_components_as_brute_force(spark, ring):
    rng = random.Random(3)
    fingerprints = {0, -1, 2**63 - 1, -(2**63)}
    for cluster_size in (250, 30, 8, 5, 3, 2, 2, 2):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randrange(1, 8))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    with scoped_settings(spark, small_batch_settings), ScratchDir(spark) as scratch:
        edges = collect_sorted_rows(find_spanning_edges(fingerprints_df, ring, scratch))
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= ring.max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)


def test_skips_comparisons_between_parts_of_same_component(spark, monkeypatch):
    # All 1,024 ten-bit values form one component. The outlier shares buckets with it but no edges.
    outlier = 0b11111 << 58
    ring = PigeonringConfig(part_size=16)
    input_row_counts = []
    fingerprints_df = (
        spark.range(1_024).union(spark.range(outlier, outlier + 1)).toDF("fingerprint")
    )

    def map_batches_spy(df, *args):
        input_row_counts.append(df.count())
        return map_batches(df, *args)

    monkeypatch.setattr(pigeonring, "map_batches", map_batches_spy)
    with ScratchDir(spark) as scratch:
        actual = collect_sorted_rows(
            find_connected_components(
                find_spanning_edges(fingerprints_df, ring, scratch), scratch
            )
        )
    assert actual == [(value, 0) for value in range(1, 1_024)]
    assert sum(input_row_counts) <= 2 * 1_025 * len(ring.key_patterns())


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(400, 500)),
        (7, 7),
        (700, 700),
    ]
    edges += [(2_000, leaf) for leaf in range(1_000, 1_200)]
    with ScratchDir(spark) as scratch:
        actual = collect_sorted_rows(
            find_connected_components(
                spark.createDataFrame(edges, "a long, b long"), scratch
            )
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_near_duplicate_groups_match_brute_force(spark, broadcast_limit):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(1, 40),
        *generate_near_duplicates(2, 5),
        *[generate_text(3, 50)] * 40,
    ]
    texts += [
        generate_text(4, 70_000),
        *(generate_text(seed, 30) for seed in range(10, 30)),
    ]
    random.Random(1).shuffle(texts)
    fingerprints = dict(enumerate(map(fingerprint_plainly, texts)))
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)

    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "fingerprint", "component_id"
    )
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        groups_df = find_near_duplicate_groups(docs_df)
        actual = collect_by_id(groups_df)
        simulate_shuffle_file_loss(spark)
        assert collect_by_id(groups_df) == actual
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == reference_connected_components(fingerprints, similar_pairs)


def test_drop_near_duplicates_handles_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 40) for seed in range(3))
    docs_df = create_documents_df(
        spark, [a, a, a, b, b, c, c, None, ""], [5, 3, None, 7, 7, None, None, 9, 8]
    )
    docs_df = with_conflicting_columns(docs_df, "fingerprint", "count")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_values(deduplicated_df, "doc_id") == [
        None,
        None,
        None,
        3,
        7,
        8,
    ]
    component_ids = collect_sorted_values(
        find_near_duplicate_groups(docs_df), "component_id"
    )
    assert component_ids == [None, None, 3, 3, 3, 7, 7, 8, 8]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
