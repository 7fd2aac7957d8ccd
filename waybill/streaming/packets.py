"""Track packet progress as data and control rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waybill.model import PACKET_COLUMNS
from waybill.operators.packets import aggregate_packet_progress, to_packet_events
from waybill.sources.tables import Warehouse
from waybill.streaming.outputs import ChangeFeed
from waybill.streaming.runner import StreamConfig

_PROGRESS_SCHEMA = (
    "wf_id bigint, wf_name string, wf_key string, expected_cnt bigint, arrived_cnt bigint, "
    "state string"
)


class PacketTracker:
    """Publishes each packet's counts and state whenever they change. Late data is never dropped.

    Counts use a streaming aggregation, so each task shuffles one row per packet. State grows with
    the number of packets; see ``expiry`` for a job that can run indefinitely.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.changes = ChangeFeed(warehouse, "packet_changes", _PROGRESS_SCHEMA)

    def start(self, envelopes: DataFrame, config: StreamConfig) -> StreamingQuery:
        progress_df = aggregate_packet_progress(to_packet_events(envelopes))
        return config.start(
            progress_df, lambda batch: self.changes.publish(batch.rows, batch)
        )

    def packets(self) -> DataFrame:
        """Return each packet's counts and state as of the latest batch."""
        return self.changes.current(PACKET_COLUMNS)
