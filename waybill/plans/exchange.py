"""Access to the persistent state of an exchange."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.errors import DefinitionError
from waybill.model import ENVELOPE_SCHEMA, QUARANTINE_TABLE, SOURCE_TABLE, StreamSpec
from waybill.plans.control_log import ControlLog
from waybill.plans.targets import TargetTable
from waybill.sources.csv_files import list_file_sizes, read_csv_files
from waybill.sources.envelope_store import EnvelopeStore
from waybill.sources.layouts import partition_by_value, folder_of
from waybill.sources.literals import create_local_dataframe
from waybill.sources.tables import Table, Warehouse


class Exchange:
    """The source, control log, quarantine and target tables in one database and directory.

    Each table is created on first use. The object itself is stateless, so a new process that
    opens the same directory resumes where the previous one stopped.
    """

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        self.spark = spark
        self.warehouse = Warehouse(spark, database, location)

    @cached_property
    def source(self) -> EnvelopeStore:
        return EnvelopeStore(self.warehouse)

    @cached_property
    def log(self) -> ControlLog:
        return ControlLog(self.warehouse)

    @cached_property
    def quarantine(self) -> Table:
        """The table of quarantined envelopes, with their rejection reason and source batch."""
        schema = f"{ENVELOPE_SCHEMA}, reason string, batch string"
        return Table(
            self.warehouse,
            QUARANTINE_TABLE,
            schema,
            [partition_by_value("batch", few=True)],
        )

    def target(self, spec: StreamSpec, adopt: str | None = None) -> TargetTable:
        """Open a stream's target table. If empty, it can adopt the Parquet table at ``adopt``."""
        return TargetTable(self.warehouse, spec, adopt)

    def target_rows(self, spec: StreamSpec) -> DataFrame:
        """Read a stream's target. If missing, return an empty DataFrame without creating it."""
        if Table.exists(self.warehouse, spec.target):
            return self.target(spec).read()
        return create_local_dataframe(self.spark, [], spec.schema)

    def set_aside(self, envelopes: DataFrame, batch_id: str) -> DataFrame:
        """Overwrite a batch's quarantine partition with ``envelopes``, even if empty.

        ``envelopes`` must have a ``reason`` column.
        """
        partition = folder_of(batch_id)
        self.quarantine.overwrite_folder(
            partition, envelopes.withColumn("batch", F.lit(batch_id))
        )
        return self.quarantine.read([partition]).drop("batch")

    def land_files(self, path: str, drop_name: str, **csv_options: str) -> None:
        """Ingest the envelope CSV files at ``path`` not yet ingested under ``drop_name``.

        Raises ``DefinitionError`` if a file's size has changed since it was ingested.
        """
        state_store = self.warehouse.notes(SOURCE_TABLE, "files")
        state_key = folder_of(drop_name)
        # A part's files are recorded before ingestion, so the last part may have failed.
        parts = state_store.latest(state_key, [])
        if parts and not self.source.has_landed(f"{drop_name}.{len(parts)}"):
            parts.pop()
        ingested_sizes = {file: size for part in parts for file, size in part.items()}
        current_sizes = list_file_sizes(self.spark, path)
        if changed_files := [
            file
            for file, size in current_sizes.items()
            if ingested_sizes.get(file, size) != size
        ]:
            raise DefinitionError(
                f"{changed_files[0]} has changed since it landed as part of {drop_name}"
            )
        if new_files := {
            file: size
            for file, size in current_sizes.items()
            if file not in ingested_sizes
        }:
            state_store.update(state_key, [*parts, new_files])
            df = read_csv_files(
                self.spark, list(new_files), ENVELOPE_SCHEMA, **csv_options
            )
            self.source.land(df, f"{drop_name}.{len(parts) + 1}")
