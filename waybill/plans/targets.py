"""A stream's typed target table and its five batch load modes."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.functions.text import timestamp_ntz_literal
from waybill.model import FieldType, LoadMode, StreamSpec
from waybill.operators.joins import join_lookup
from waybill.sources.file_ranges import FileRangeIndex
from waybill.sources.folders import pin, temporary_pins
from waybill.sources.layouts import (
    PartitionSpec,
    partition_by_day,
    partition_by_hash,
    partition_by_range,
    partition_by_value,
)
from waybill.sources.literals import create_local_dataframe
from waybill.sources.tables import Folders, LatestTable, Table, Warehouse

RANGE_BUCKETS = 1_024
HASH_BUCKETS = 64


def _is_partitioned_by_key(spec: StreamSpec) -> bool:
    is_date_partitioned = spec.key == ("wf_key",) and not spec.buckets
    return is_date_partitioned or spec.mode is LoadMode.REPLACE_PARTITIONS


def _layouts(spec: StreamSpec) -> list[PartitionSpec]:
    """Choose partitioning that co-locates adjacent keys, which usually arrive in the same batch."""
    if spec.mode is LoadMode.FULL_REPLACE:
        return []
    if spec.mode is LoadMode.APPEND:
        return [partition_by_day("insert_time", few=True)]
    leading_key = spec.key[0]
    if _is_partitioned_by_key(spec):
        return [partition_by_value(leading_key)]
    if leading_key == "wf_id" or spec.fields.get(leading_key) is FieldType.INTEGER:
        return [
            partition_by_range(
                leading_key, spec.buckets or RANGE_BUCKETS, spec.keys_per_bucket
            )
        ]
    if spec.fields.get(leading_key) is FieldType.TIME and not spec.buckets:
        return [partition_by_day(leading_key)]
    return [partition_by_hash(spec.key, spec.buckets or HASH_BUCKETS)]


class TargetTable:
    """A stream's target table, created from its spec if missing. Data files are sorted by ID.

    ``adopt`` is the path of a Parquet table loaded by another system, used to bootstrap an empty
    target. ``versions`` is the view of the latest record per key in upsert mode, and None in the
    other modes.
    """

    def __init__(
        self, warehouse: Warehouse, spec: StreamSpec, adopt: str | None = None
    ) -> None:
        self.spec = spec
        self.table = Table(
            warehouse, spec.target, spec.schema, _layouts(spec), [spec.id_field]
        )
        self.versions = None
        if spec.mode is LoadMode.UPSERT_LATEST:
            self.versions = LatestTable(self.table, spec.key, spec.version_order)
        self._warehouse = warehouse
        self._current = self.versions or self.table
        if adopt:
            self._current.adopt(adopt)

    def read(self) -> DataFrame:
        """Return the current rows (one per key in upsert mode)."""
        return self._current.read()

    def read_key(self, *key_values: object) -> DataFrame:
        """Return the current rows for one key, scanning only that key's partition."""
        self.spec.require_mode(
            LoadMode.REPLACE_PARTITIONS, LoadMode.REPLACE_KEYS, LoadMode.UPSERT_LATEST
        )
        key_schema = StructType([self.table.schema[name] for name in self.spec.key])
        key_df = create_local_dataframe(self.table.spark, [key_values], key_schema)
        rows = self._current.read(self.table.folders_of(key_df))
        for name, value in zip(self.spec.key, key_values, strict=True):
            rows = rows.filter(F.col(name) == _literal(value))
        return rows

    def loaded_at(self, run_time: datetime, partitions: Folders = None) -> DataFrame:
        """Read the current rows loaded by a run from the ``partitions`` returned by ``load``."""
        return self._current.read(partitions).filter(
            F.col("insert_time") == timestamp_ntz_literal(run_time)
        )

    def index_ids(self) -> None:
        """Index each file's ID range for ``look_up``. An adopted table is materialized first."""
        if self.versions and self.table.is_adopted:
            self.versions.merge()
        self.table.settle()
        self._id_ranges.refresh()

    def look_up(self, first_id: object, last_id: object = None) -> DataFrame:
        """Return the current rows matching a single ID or an inclusive ID range.

        Uses the index built by ``index_ids`` to skip files outside the range.
        """
        bounds = [
            _literal(first_id),
            _literal(first_id if last_id is None else last_id),
        ]
        has_mutable_ids = self.versions and self.spec.id_field not in self.spec.key
        if not self.table.is_settled or (has_mutable_ids and self.versions.unmerged):
            return self.read().filter(F.col(self.spec.id_field).between(*bounds))
        rows = self._id_ranges.between(*bounds)
        return self.versions.current(rows) if self.versions else rows

    def load(
        self, rows: DataFrame, again: bool = False, packets: DataFrame | None = None
    ) -> Folders:
        """Load a batch of typed rows in the stream's load mode and return the affected partitions.

        Identical rows within the batch are deduplicated. Loads are idempotent, but retrying an
        append requires ``again``, which signals that an interrupted attempt may have written some
        of the rows.

        ``packets``, if given, must list exactly the ``insert_time``, ``wf_key`` and ``wf_id`` values
        in the batch. Keys and partitions are then derived from it, unless the key is in the payload.
        """
        payload_key_cols = set(self.spec.key) & set(self.spec.fields)
        with temporary_pins(self.table.spark):
            if payload_key_cols and not self.table.is_adopted:
                # Materialize the batch to avoid reparsing the payloads each time the keys are read.
                rows = pin(rows)
            keys = None if payload_key_cols else packets
            partitions = self._folders_touched(rows if keys is None else keys, again)
            match self.spec.mode:
                case LoadMode.UPSERT_LATEST:
                    self.versions.upsert(rows, self.spec.max_unmerged)
                case LoadMode.APPEND if again:
                    existing_rows = (
                        self.table.read(partitions).select(*rows.columns).distinct()
                    )
                    self.table.append(
                        rows.distinct().join(existing_rows, rows.columns, "left_anti")
                    )
                case LoadMode.APPEND:
                    self.table.append(rows.distinct())
                case _:
                    self.replace(rows.distinct(), keys)
        return partitions

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Write ``rows`` without deduplicating them. Requires one of the replace modes.

        ``keys`` is a smaller DataFrame with exactly their keys, which avoids an extra scan.
        """
        self.spec.require_mode(
            LoadMode.FULL_REPLACE, LoadMode.REPLACE_PARTITIONS, LoadMode.REPLACE_KEYS
        )
        if self.spec.mode is LoadMode.REPLACE_KEYS and not _is_partitioned_by_key(
            self.spec
        ):
            self._replace_keys(rows, rows if keys is None else keys)
        else:
            self.table.overwrite(rows, keys)

    @cached_property
    def _id_ranges(self) -> FileRangeIndex:
        index_name = f"{self.spec.target}_id_ranges"
        return FileRangeIndex(
            self._warehouse, index_name, self.table, self.spec.id_field
        )

    def _folders_touched(self, rows: DataFrame, again: bool) -> Folders:
        """Return the partitions affected by a load.

        A load that migrates adopted rows affects all partitions, even when it is resumed.
        """
        if self.table.is_adopted:
            self.table.notes.put("carried_over", True)
        elif not again:
            self.table.notes.clear("carried_over")
        return (
            None
            if self.table.notes.get("carried_over")
            else self.table.folders_of(rows)
        )

    def _replace_keys(self, rows: DataFrame, keys: DataFrame) -> None:
        """Rewrite partitions that already contain a key from the batch, and append to the rest."""
        key_cols = list(self.spec.key)
        keys = pin(keys.select(*key_cols).distinct())
        existing_keys = self.table.read_near(keys).select(*key_cols).distinct()
        matched_partitions = self.table.folders_of(
            existing_keys.join(keys, key_cols, "left_semi")
        )
        in_matched_partition = self.table.falls_into(matched_partitions)
        if matched_partitions != []:
            unchanged_rows = join_lookup(
                self.table.read(matched_partitions),
                keys,
                key_cols,
                "left_anti",
                store=None,
            )
            self.table.rewrite(
                unchanged_rows.unionByName(rows.filter(in_matched_partition))
            )
        if matched_partitions is not None:
            self.table.append(rows.filter(~in_matched_partition))


def _literal(value: object) -> Column:
    return timestamp_ntz_literal(value) if isinstance(value, datetime) else F.lit(value)
