from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import make_control_row, collect_sorted_rows
from tests.test_streaming import NOON, run_twice
from waybill.model import CONTROL_STREAM
from waybill.operators.packets import to_packet_events
from waybill.queries.dataset import SCHEMAS, read_table
from waybill.sources.literals import create_local_dataframe
from waybill.streaming.expiry import PacketTimeoutMonitor
from waybill.streaming.runner import StreamConfig

SCHEMA = SCHEMAS["envelope_arrivals"]
HEARTBEAT = (0, CONTROL_STREAM, "", "")


def reference_expiry_report(arrivals_df, timeout):
    """Compute the expected expiry report from the full input, assuming all deadlines have passed."""
    events_by_packet, report = defaultdict(list), []
    rows = to_packet_events(arrivals_df, ["arrival_time"]).collect()
    for *packet_key, expected, arrived, arrival_time in rows:
        events_by_packet[tuple(packet_key)].append((arrival_time, expected, arrived))
    for packet_key, events in events_by_packet.items():
        while events:
            first_seen = min(event[0] for event in events)
            deadline = first_seen + timeout
            _, announced, arrived = zip(
                *(event for event in events if event[0] <= deadline)
            )
            expected = max((cnt for cnt in announced if cnt is not None), default=None)
            if expected is None or sum(arrived) < expected:
                state = "unannounced" if expected is None else "waiting"
                report.append(
                    (*packet_key, expected, sum(arrived), state, first_seen, deadline)
                )
            events = [event for event in events if event[0] > deadline]
    return report


def test_expired_packets_are_reported_once_and_evicted_from_state(
    spark, warehouse, tmp_path
):
    monitor = PacketTimeoutMonitor(warehouse, patience=timedelta(minutes=60))
    inbox = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "progress")
    wf_id = 2**62 + 1

    def process_batch(*rows_by_minute):
        arrivals = [
            (*row, NOON + timedelta(minutes=minute)) for minute, row in rows_by_minute
        ]
        create_local_dataframe(spark, arrivals, SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(inbox)
        run_twice(
            monitor.start,
            spark.readStream.schema(SCHEMA).parquet(inbox),
            checkpoint_dir,
        )

    def make_data_row(key):
        return wf_id, "a", key, ""

    keys = ("in time", "too late", "short")
    control_rows = [make_control_row(wf_id, "a", key, 2) for key in keys]
    process_batch(
        *(
            (0, row)
            for row in [*control_rows, *map(make_data_row, [*keys, "unannounced"])]
        )
    )
    assert (
        monitor.report().isEmpty()
    ), "the clock stands still while the sender is silent"
    process_batch(
        (60, make_data_row("in time")), (61, make_data_row("too late")), (62, HEARTBEAT)
    )
    deadline = NOON + timedelta(minutes=60)
    assert collect_sorted_rows(monitor.report().drop("wf_name", "first_seen")) == [
        (wf_id, "short", 2, 1, "waiting", deadline),
        (wf_id, "too late", 2, 1, "waiting", deadline),
        (wf_id, "unannounced", None, 1, "unannounced", deadline),
    ]
    assert collect_sorted_rows(
        spark.read.format("statestore").load(checkpoint_dir), "key.wf_key"
    ) == [("too late",)]


@pytest.mark.parametrize(
    "cuts", [[], ["2024-06-03"], ["2024-06-01 09:30:00", "2024-06-06"]]
)
def test_report_is_independent_of_batch_boundaries(
    spark, warehouse, small_tables, tmp_path, cuts
):
    timeout = timedelta(minutes=90)
    inbox = str(tmp_path / "inbox")
    heartbeat_df = create_local_dataframe(
        spark, [(*HEARTBEAT, NOON + timedelta(days=60))], SCHEMA
    )
    arrivals_df = read_table(spark, small_tables, "envelope_arrivals").union(
        heartbeat_df
    )
    batch_id_col = sum(
        ((F.col("arrival_time") >= cutoff).cast("int") for cutoff in cuts), F.lit(0)
    )
    monitor = PacketTimeoutMonitor(warehouse, timeout)
    config = StreamConfig(str(tmp_path / "progress"))
    for batch_id in range(len(cuts) + 1):
        arrivals_df.filter(batch_id_col == batch_id).write.mode("append").parquet(inbox)
        monitor.start(
            spark.readStream.schema(SCHEMA).parquet(inbox), config
        ).awaitTermination()
    expected = reference_expiry_report(arrivals_df, timeout)
    assert (
        sorted(collect_sorted_rows(monitor.report()), key=repr)
        == sorted(expected, key=repr)
        != []
    )


def test_large_packet_is_counted_across_tasks(spark, warehouse, tmp_path):
    # The last row arrives a day later to advance event time.
    offset_expr = "IF(id = 90000, 86400, id % 3)"
    spark.range(0, 90_001, 1, 8).selectExpr(
        "1L AS wf_id",
        *(f"'' AS {name}" for name in ("wf_name", "wf_key", "wf_data")),
        f"timestampadd(SECOND, {offset_expr}, TIMESTAMP_NTZ '{NOON}') AS arrival_time",
    ).write.parquet(inbox := str(tmp_path / "inbox"))
    monitor = PacketTimeoutMonitor(warehouse, timedelta(seconds=1))
    config = StreamConfig(f"{tmp_path}/run")
    monitor.start(
        spark.readStream.schema(SCHEMA).parquet(inbox), config
    ).awaitTermination()
    assert collect_sorted_rows(monitor.report(), "first_seen", "arrived_cnt") == [
        (NOON, 60_000),
        (NOON + timedelta(seconds=2), 30_000),
    ]


def test_packets_share_state_entries_but_keep_separate_deadlines(
    spark, warehouse, tmp_path
):
    arrivals_df = spark.range(3_000).selectExpr(
        f"IF(id % 1000 = 7, NULL, {2**62} + id % 1000) AS wf_id",
        "IF(id < 2500, 'a', 'b') AS wf_name",
        "IF(id % 1000 = 9, NULL, '2024-05-01') AS wf_key",
        "'' AS wf_data",
        f"timestampadd(MINUTE, id % 130, TIMESTAMP_NTZ '{NOON}') AS arrival_time",
    )
    heartbeat_df = create_local_dataframe(
        spark, [(*HEARTBEAT, NOON + timedelta(days=1))], SCHEMA
    )
    timeout = timedelta(minutes=60)
    inbox = str(tmp_path / "inbox")
    state_counts = []
    monitor = PacketTimeoutMonitor(warehouse, timeout)
    config = StreamConfig(
        f"{tmp_path}/run", settings={"spark.sql.shuffle.partitions": 2}
    )
    for batch_df in (arrivals_df, heartbeat_df):
        batch_df.coalesce(2).write.mode("append").parquet(inbox)
        monitor.start(
            spark.readStream.schema(SCHEMA).parquet(inbox), config
        ).awaitTermination()
        state_counts.append(
            spark.read.format("statestore").load(config.progress).count()
        )
    assert 1 < state_counts[0] <= 65 and state_counts[1] == 0
    expected = reference_expiry_report(arrivals_df, timeout)
    assert sorted(collect_sorted_rows(monitor.report()), key=repr) == sorted(
        expected, key=repr
    )
