"""Report packets that are still incomplete after a timeout."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from functools import partial
from itertools import chain

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from waybill.errors import DefinitionError
from waybill.functions.text import EPOCH, timestamp_ntz_literal
from waybill.model import PACKET_COLUMNS
from waybill.operators.packets import to_packet_events
from waybill.operators.reshape import union_by_name
from waybill.shipping import ship_library
from waybill.sources.tables import Warehouse
from waybill.streaming.outputs import ChangeFeed
from waybill.streaming.runner import StreamConfig

_COUNTS_SCHEMA = "wf_id bigint, wf_name string, wf_key string, expected_cnt bigint, arrived_cnt bigint"
_REPORT_SCHEMA = (
    f"{_COUNTS_SCHEMA}, state string, first_seen timestamp_ntz, deadline timestamp_ntz"
)
_COUNT_AGGREGATIONS = {"expected_cnt": "max", "arrived_cnt": "sum"}
_PER_SECOND_COLUMNS = ["second", *_COUNT_AGGREGATIONS]
_STATE_COLUMNS = ["wf_id", "wf_name", *_PER_SECOND_COLUMNS]
_OVERDUE_COLUMN_TYPES = dict.fromkeys(PACKET_COLUMNS, "string") | dict.fromkeys(
    _PER_SECOND_COLUMNS, "bigint"
)
# Sentinel for a null count, since nulls would make pandas cast the column to float.
_UNKNOWN_EXPECTED_COUNT = -(2**63)


class PacketTimeoutMonitor:
    """Reports packets still incomplete ``patience`` after their first row and evicts their state.

    Data and control rows count only if their ``arrival_time``, in whole seconds, is at or before
    the deadline. Later rows open a new timeout window for the packet. The report is therefore
    independent of micro-batch boundaries, as long as event-time disorder stays below
    ``watermark_delay``. A row that lags the latest one by that much or more is dropped as late.

    Timeouts follow Spark's watermark on ``arrival_time``. Any envelope can advance it, but it
    stalls when there is no input. If all senders may go idle, send an empty control row
    periodically as a heartbeat.

    Spark calls Python once per state entry, which costs far more than checking a packet. Pending
    packets for each ``wf_key`` (a business date) are therefore hashed into ``num_buckets`` entries,
    identified by the ``lane`` column. Each update rewrites the whole entry, so use more buckets if
    one key has millions of pending packets. The bucket count must not change for the lifetime of
    the checkpoint.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        patience: timedelta,
        watermark_delay: timedelta = timedelta(minutes=1),
        num_buckets: int = 64,
    ) -> None:
        self._patience, self._disorder = (
            int(t.total_seconds()) for t in (patience, watermark_delay)
        )
        if min(self._patience, self._disorder) < 1:
            raise DefinitionError("patience and disorder must be a second or more")
        if num_buckets < 1:
            raise DefinitionError("there must be one lane or more")
        self._lanes = num_buckets
        self.expired = ChangeFeed(warehouse, "packets_expired", _REPORT_SCHEMA)

    def start(self, envelopes: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start monitoring ``envelopes``, which must have an ``arrival_time`` column."""
        ship_library(envelopes.sparkSession)
        epoch_seconds = F.timestamp_diff(
            "SECOND", timestamp_ntz_literal(EPOCH), F.col("arrival_time")
        )
        timestamped_df = envelopes.withColumn("second", epoch_seconds)
        # Each envelope also emits a timestamp-only event with no packet key to advance the watermark.
        events_df = union_by_name(
            [
                to_packet_events(timestamped_df, ["second"]),
                timestamped_df.select("second"),
            ]
        ).withColumns(
            {
                "expected_cnt": F.coalesce(
                    "expected_cnt", F.lit(_UNKNOWN_EXPECTED_COUNT)
                ),
                "arrived_cnt": F.zeroifnull("arrived_cnt"),
            }
        )
        bucket = F.pmod(F.xxhash64("wf_id", "wf_name"), F.lit(self._lanes))
        overdue_df = (
            events_df.mapInArrow(_pre_aggregate_counts, events_df.schema)
            .withColumn("lane", F.when(F.col("wf_name").isNotNull(), bucket))
            # Cast to string so large IDs don't lose precision in pandas when the column has nulls.
            .withColumn("wf_id", F.col("wf_id").cast("string"))
            .withColumn("time", F.timestamp_seconds("second"))
            .withWatermark("time", f"{self._disorder} seconds")
            .groupBy("wf_key", "lane")
            .applyInPandasWithState(
                partial(_update_timeout_state, self._patience),
                ", ".join(map(" ".join, _OVERDUE_COLUMN_TYPES.items())),
                "moments string",
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        expected_count = F.nullif("expected_cnt", F.lit(_UNKNOWN_EXPECTED_COUNT))
        report_df = overdue_df.withColumns(
            {
                "wf_id": F.col("wf_id").cast("bigint"),
                "expected_cnt": expected_count,
                "state": F.when(expected_count.isNull(), "unannounced").otherwise(
                    "waiting"
                ),
                "first_seen": _epoch_seconds_to_timestamp(F.col("second")),
                "deadline": _epoch_seconds_to_timestamp(
                    F.col("second") + self._patience
                ),
            }
        )
        return config.start(
            report_df, lambda batch: self.expired.publish(batch.rows, batch)
        )

    def report(self) -> DataFrame:
        """Return the packets that have timed out so far, with their counts as of ``deadline``."""
        return self.expired.table.read().drop("batch_no")


def _epoch_seconds_to_timestamp(epoch_seconds: Column) -> Column:
    return F.timestamp_add("SECOND", epoch_seconds, timestamp_ntz_literal(EPOCH))


def _pre_aggregate_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate counts by packet and second before the shuffle to avoid skew from large packets.

    Spark doesn't allow a built-in aggregation before a stateful function.
    """
    for batch in batches:
        # Only the latest timestamp-only event affects the watermark.
        epoch_seconds = pc.if_else(
            batch["wf_name"].is_null(), pc.max(batch["second"]), batch["second"]
        )
        events = (
            pa.table(batch)
            .drop_columns("second")
            .append_column("second", epoch_seconds)
        )
        counts = events.group_by(
            [*PACKET_COLUMNS, "second"], use_threads=False
        ).aggregate([*_COUNT_AGGREGATIONS.items()])
        yield from counts.rename_columns(
            [*PACKET_COLUMNS, *_PER_SECOND_COLUMNS]
        ).select(batch.schema.names).to_batches()


def _update_timeout_state(
    patience: int, group: tuple, input_pdfs: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a bucket's per-second counts and emit incomplete packets whose deadline has passed."""
    wf_key, bucket = group
    if pd.isna(bucket):
        return
    state_rows = json.loads(state.get[0]) if state.exists else []
    pdfs = () if state.hasTimedOut else input_pdfs
    new_rows = (
        row
        for pdf in pdfs
        for row in zip(*(pdf[name].tolist() for name in _STATE_COLUMNS))
    )
    watermark_ms, overdue_rows, pending_rows = state.getCurrentWatermarkMs(), [], []
    for (wf_id, wf_name), counts_by_second in _aggregate_by_packet(
        chain(state_rows, new_rows)
    ).items():
        seconds = sorted(counts_by_second, reverse=True)
        while seconds and (seconds[-1] + patience) * 1000 < watermark_ms:
            window_start = seconds[-1]
            expected = _UNKNOWN_EXPECTED_COUNT
            arrived = 0
            while seconds and seconds[-1] <= window_start + patience:
                next_expected, next_arrived = counts_by_second[seconds.pop()]
                expected = max(expected, next_expected)
                arrived = arrived + next_arrived
            if expected == _UNKNOWN_EXPECTED_COUNT or arrived < expected:
                overdue_rows.append(
                    (wf_id, wf_name, wf_key, window_start, expected, arrived)
                )
        pending_rows += [
            (wf_id, wf_name, second, *counts_by_second[second]) for second in seconds
        ]
    if pending_rows:
        earliest_second = min(second for _, _, second, _, _ in pending_rows)
        state.update((json.dumps(pending_rows, separators=(",", ":")),))
        state.setTimeoutTimestamp((earliest_second + patience) * 1000)
    else:
        state.remove()
    if overdue_rows:
        yield pd.DataFrame(overdue_rows, columns=[*_OVERDUE_COLUMN_TYPES])


def _aggregate_by_packet(
    rows: Iterable[Sequence],
) -> dict[tuple, dict[int, tuple[int, int]]]:
    """Return the maximum expected count and total arrived count for each packet and second."""
    packets = defaultdict(dict)
    for wf_id, wf_name, second, expected, arrived in rows:
        counts_by_second = packets[wf_id, wf_name]
        if previous_counts := counts_by_second.get(second):
            expected = max(expected, previous_counts[0])
            arrived = arrived + previous_counts[1]
        counts_by_second[second] = expected, arrived
    return packets
