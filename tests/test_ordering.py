"""Tests for row numbering and ranking across partitions, using plain Python as the reference."""

import math
import random
from itertools import pairwise

import pytest

from tests.support import collect_sorted_rows
from waybill.operators.ordering import (
    exact_percentiles,
    sort_with_rank,
    with_row_number,
)
from waybill.reports.history import find_delivery_gaps
from waybill.session import scoped_settings
from waybill.sources.literals import create_local_dataframe


@pytest.fixture(autouse=True)
def small_ranges_stay_apart(spark):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.mark.parametrize("restart", [False, True])
def test_rows_are_numbered_without_gaps(spark, chance, restart):
    group_sizes = {"": 1, "B": 40, "a": 900, "é": 300}
    positions_by_group = {
        group: sorted(chance.sample(range(-9_000, 200_000), n))
        for group, n in group_sizes.items()
    }
    expected = []
    for group, positions in positions_by_group.items():
        start = 0 if restart else len(expected)
        expected += [
            (row_number, group, position)
            for row_number, position in enumerate(positions, start)
        ]
    shuffled_rows = chance.sample([row[1:] for row in expected], len(expected))
    df = create_local_dataframe(spark, shuffled_rows, "file string, line bigint")
    assert collect_sorted_rows(
        with_row_number(df, "file", "line", "number", restart)
    ) == sorted(expected)


def test_rows_are_sorted_and_ties_share_rank(spark, chance):
    values = [None, *[1] * 10, *range(20)]
    pairs = [(chance.choice(values), chance.choice(values)) for _ in range(1_000)]
    get_sort_index = [None, *range(20)].index
    sorted_pairs = sorted(
        pairs, key=lambda pair: (get_sort_index(pair[0]), -get_sort_index(pair[1]))
    )
    df = create_local_dataframe(spark, pairs, "up int, down int")
    actual = sort_with_rank(df, {"up": True, "down": False}, "rank").collect()
    assert list(map(tuple, actual)) == [
        (sorted_pairs.index(pair) + 1, *pair) for pair in sorted_pairs
    ]


def test_percentiles_are_exact(spark, chance):
    groups = {
        size: sorted(chance.choices(range(-50, 50), k=size)) for size in (1, 20, 777)
    }
    percentiles = {"p50": 50, "p95": 95, "p100": 100}
    df = create_local_dataframe(
        spark, [(n, v) for n in groups for v in groups[n]], "size int, value int"
    )
    assert collect_sorted_rows(
        exact_percentiles(df, ["size"], "value", percentiles)
    ) == [
        (
            size,
            size,
            *[values[math.ceil(size * p / 100) - 1] for p in percentiles.values()],
        )
        for size, values in groups.items()
    ]


def test_gaps_are_detected_across_partition_boundaries(spark, chance):
    wf_ids = sorted({*chance.choices(range(-100, 400), k=600), 2**62, 2**63 - 1})
    gaps_df = find_delivery_gaps(
        [create_local_dataframe(spark, [(wf_id,) for wf_id in wf_ids], "wf_id bigint")]
        * 2
    )
    assert collect_sorted_rows(gaps_df) == [
        (a + 1, b - 1, b - a - 1) for a, b in pairwise(wf_ids) if b > a + 1
    ]
