"""Tests for the invariants of queries that have more than one valid result."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, run_duckdb
from waybill.queries import envelopes, staff
from waybill.queries.dataset_sql import ALL_ENVELOPES
from waybill.queries.staff_sql import FLAT_STAFF
from waybill.reports.deliveries import estimate_stream_profile

NAME, COUNTRY, GENDER, DEPARTMENT = 1, 3, 5, 7


@pytest.fixture(params=["small_tables", "awkward_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def people(data_dir):
    return run_duckdb(data_dir, f"SELECT * FROM {FLAT_STAFF}")[1]


@pytest.fixture
def streams(data_dir):
    rows_by_stream = {}
    for wf_id, name, key, payload in run_duckdb(
        data_dir, f"SELECT * FROM {ALL_ENVELOPES}"
    )[1]:
        rows_by_stream.setdefault(name, []).append((wf_id, key, payload))
    return rows_by_stream


def test_deduplication_keeps_one_input_row_per_gender(spark, data_dir, people):
    actual = collect_sorted_rows(staff.staff_one_per_gender(spark, data_dir))
    assert set(actual) <= set(people)
    assert Counter(row[GENDER] for row in actual) == Counter(
        {row[GENDER] for row in people}
    )


def test_sample_is_deterministic_and_keeps_about_half_of_each_group(
    spark, data_dir, people
):
    sample = collect_sorted_rows(staff.staff_sample(spark, data_dir))
    assert sample == collect_sorted_rows(staff.staff_sample(spark, data_dir))
    assert not Counter(sample) - Counter(people)
    for get_group_key in (
        lambda row: "all",
        lambda row: row[GENDER],
        lambda row: row[DEPARTMENT],
    ):
        sample_counts = Counter(map(get_group_key, sample))
        for group, size in Counter(map(get_group_key, people)).items():
            assert abs(sample_counts[group] - size / 2) <= 3 * math.sqrt(size)


def test_full_pivot_has_cell_for_every_country_and_name(spark, data_dir, people):
    names = sorted({row[NAME] for row in people} - {None})
    counts = Counter((row[COUNTRY], row[NAME]) for row in people)
    expected = {
        (country, *[counts[country, name] for name in names]) for country, _ in counts
    }
    pivot_df = staff.staff_name_pivot_all(spark, data_dir)
    assert Counter(collect_sorted_rows(pivot_df)) == Counter(expected)
    assert all(map(str.startswith, pivot_df.columns, ["country", *names]))


def test_distinct_counts_are_estimated_within_five_percent(spark, data_dir, streams):
    actual = collect_sorted_rows(envelopes.stream_profile_approx(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (name, len(rows)) for name, rows in streams.items()
    )
    for name, _, *estimates in actual:
        for estimate, values in zip(estimates, zip(*streams[name]), strict=True):
            assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_estimates_stay_accurate_beyond_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "id % 50000 AS wf_id", "'s' AS wf_name", "'' AS wf_key", "string(id) AS wf_data"
    )
    estimates_df = estimate_stream_profile(df).select(
        F.array("delivery_est", "key_est", "payload_est")
    )
    assert estimates_df.first()[0] == pytest.approx([50_000, 1, 400_000], rel=0.05)


def test_duplicate_rows_do_not_change_estimates(spark):
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id AS wf_id",
        "'s' AS wf_name",
        "string(id % 3000) AS wf_key",
        "string(id) AS wf_data",
    )
    expected_df = estimate_stream_profile(df)
    result_df = estimate_stream_profile(df.union(df).repartition(5))
    assert collect_sorted_rows(expected_df.drop("row_cnt")) == collect_sorted_rows(
        result_df.drop("row_cnt")
    )


def test_length_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, streams
):
    actual = collect_sorted_rows(envelopes.payload_length_quantiles(spark, data_dir))
    assert [row[0] for row in actual] == sorted(streams)
    for name, count, min_length, *quantiles, max_length in actual:
        lengths = sorted(len(payload.encode()) for _, _, payload in streams[name])
        assert (count, min_length, max_length) == (
            len(lengths),
            lengths[0],
            lengths[-1],
        )
        for probability, length in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(lengths, length) + 1
            max_rank = bisect_right(lengths, length)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
