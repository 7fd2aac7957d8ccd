from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import get_executed_plan, collect_sorted_values
from waybill.functions.text import timestamp_ntz_literal
from waybill.queries.dataset import DAILY_STREAM, KEYED_STREAM, LATEST_STREAM, RUN_TIME
from waybill.sources.literals import create_local_dataframe

EARLIER = datetime(2024, 1, 1)
EXISTING_ROWS = [
    (EARLIER, 1, "a", "mon", 1),
    (EARLIER, 2, "b", "tue", 2),
    (EARLIER, 3, "c", "", 5),
]
BATCH_ROWS = [
    (RUN_TIME, 1, "x", "tue", 1),
    (RUN_TIME, 1, "x", "tue", 1),
    (RUN_TIME, 3, "y", "wed", 4),
]


@pytest.mark.parametrize(
    ("definition", "expected"),
    [
        ({"mode": "append"}, "abcxy"),
        ({"mode": "full_replace"}, "xy"),
        ({"mode": "replace_partitions"}, "acxy"),
        ({"mode": "replace_keys"}, "acxy"),
        ({"mode": "replace_keys", "key": "value"}, "abcxy"),
        ({"mode": "replace_keys", "buckets": 1}, "acxy"),
        ({"mode": "replace_keys", "key": "wf_id"}, "bcxy"),
        ({"mode": "replace_keys", "key": "id", "buckets": 64}, "bxy"),
        ({"mode": "upsert_latest", "key": "id"}, "bcx"),
        ({"mode": "upsert_latest", "key": "id", "buckets": 4}, "bcx"),
        ({"mode": "upsert_latest", "key": "id", "max_unmerged": 5}, "bcx"),
    ],
    ids=str,
)
def test_load_applies_mode_and_is_idempotent(spark, exchange, definition, expected):
    target = exchange.target(replace(KEYED_STREAM, **definition))
    target.load(create_local_dataframe(spark, EXISTING_ROWS, KEYED_STREAM.schema))
    for is_retry in (False, True):
        partitions = target.load(
            create_local_dataframe(spark, BATCH_ROWS, KEYED_STREAM.schema), is_retry
        )
        assert collect_sorted_values(target.read(), "value") == list(expected)
    assert collect_sorted_values(
        target.loaded_at(RUN_TIME, partitions), "value"
    ) == list(expected.lstrip("abc"))


def test_new_keys_are_added_without_rewriting_existing_files(spark, exchange):
    target = exchange.target(replace(KEYED_STREAM, buckets=1))
    target.load(create_local_dataframe(spark, EXISTING_ROWS, KEYED_STREAM.schema))
    files_before = set(target.read().inputFiles())
    target.load(create_local_dataframe(spark, BATCH_ROWS[-1:], KEYED_STREAM.schema))
    assert files_before < set(target.read().inputFiles())
    assert collect_sorted_values(target.read(), "value") == list("abcy")


def create_numbered_df(spark, ids, insert_time=EARLIER):
    rows = [(insert_time, n, str(insert_time), f"day{n}", n) for n in ids]
    return create_local_dataframe(spark, rows, KEYED_STREAM.schema)


@pytest.mark.parametrize(
    "spec",
    [
        KEYED_STREAM,
        replace(KEYED_STREAM, key="id", keys_per_bucket=4),
        replace(LATEST_STREAM, keys_per_bucket=4),
    ],
    ids=["replace dates", "replace ids", "upsert"],
)
def test_updating_one_key_among_new_keys_rewrites_only_its_partition(
    spark, exchange, spec
):
    target = exchange.target(spec)
    target.load(create_numbered_df(spark, range(20)))
    key_df = target.read_key("day5" if spec is KEYED_STREAM else 5)
    key_files = set(key_df.inputFiles())
    files_before = set(target.read().inputFiles())
    assert len(key_files) == 1 and "PartitionFilters: []" not in get_executed_plan(
        key_df
    )

    batch_ids = [5, *range(20, 50)]
    loaded_df = target.loaded_at(
        RUN_TIME, target.load(create_numbered_df(spark, batch_ids, RUN_TIME))
    )
    assert files_before - set(target.read().inputFiles()) == key_files
    assert collect_sorted_values(
        loaded_df, "id"
    ) == batch_ids and not files_before & set(loaded_df.inputFiles())
    assert collect_sorted_values(target.read(), "id") == list(range(50))


@pytest.mark.parametrize(
    "mode", ["append", "full_replace", "replace_keys", "upsert_latest"]
)
def test_each_file_is_sorted_by_id(spark, exchange, mode):
    target = exchange.target(replace(KEYED_STREAM, mode=mode, key="id"))
    for start in (0, 1):
        df = create_numbered_df(spark, [n * 37 % 200 for n in range(start, 200, 2)])
        target.load(df.withColumn("insert_time", timestamp_ntz_literal(RUN_TIME)))
    for file in target.read().inputFiles():
        ids = pq.ParquetFile(file.removeprefix("file:")).read()["id"].to_pylist()
        assert ids == sorted(ids)


def test_lookup_reads_only_overlapping_or_unindexed_files(spark, exchange):
    def load(*keys_and_days):
        rows = [
            (RUN_TIME, EARLIER + timedelta(day), day, key, 1)
            for key, day in keys_and_days
        ]
        target.load(create_local_dataframe(spark, rows, DAILY_STREAM.schema))

    def get_values_and_file_count():
        result_df = target.look_up(EARLIER + timedelta(2), EARLIER + timedelta(3))
        return collect_sorted_values(result_df, "value"), len(result_df.inputFiles())

    target = exchange.target(DAILY_STREAM)
    assert get_values_and_file_count() == ([], 0)
    load(("a", 0), ("a", 1), ("b c", 1), ("b c", 2), ("c", 3), ("d", 4))
    target.index_ids()
    assert get_values_and_file_count() == ([2, 3], 2)
    load(("a", 2), ("c", 9))
    assert get_values_and_file_count() == ([2, 2], 3)
    target.index_ids()
    assert get_values_and_file_count() == ([2, 2], 2)
