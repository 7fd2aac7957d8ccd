"""The control log table, which tracks what senders announced and what imports loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.text import timestamp_ntz_literal
from waybill.model import LOG_SCHEMA, LOG_TABLE, PACKET_COLUMNS
from waybill.operators.log_entries import is_loaded, is_sent, get_latest_entries
from waybill.sources.layouts import partition_by_range
from waybill.sources.tables import Table, Warehouse

NUM_PARTITIONS = 1_024
DELIVERIES_PER_RANGE = 131_072

_AUDIT_KEY_COLUMNS = ["insert_time", *PACKET_COLUMNS]


class ControlLog:
    """The control log, range-partitioned by delivery ID so that runs don't rewrite its history."""

    def __init__(self, warehouse: Warehouse) -> None:
        partitioning = partition_by_range("wf_id", NUM_PARTITIONS, DELIVERIES_PER_RANGE)
        self.table = Table(warehouse, LOG_TABLE, LOG_SCHEMA, [partitioning])

    def read(self) -> DataFrame:
        return self.table.read()

    def received_at(self, run_time: datetime, control_df: DataFrame) -> DataFrame:
        """Return the entries for a run's control rows that have not been superseded."""
        run_filter = is_sent() & (
            F.col("insert_time") == timestamp_ntz_literal(run_time)
        )
        return self.table.read_near(control_df).filter(run_filter)

    def merge(self, entries: DataFrame) -> None:
        """Upsert entries, keeping only the latest version of each."""
        self.table.rewrite(
            get_latest_entries(self.table.read_near(entries).unionByName(entries))
        )

    def record(self, audit_df: DataFrame, again: bool = False) -> None:
        """Append audit rows. With ``again``, skip rows written by an interrupted attempt."""
        if again:
            existing_df = self.table.read_near(audit_df).filter(is_loaded())
            audit_df = audit_df.join(
                existing_df.select(*_AUDIT_KEY_COLUMNS).distinct(),
                _AUDIT_KEY_COLUMNS,
                "left_anti",
            )
        self.table.append(audit_df)
