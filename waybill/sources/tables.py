"""Parquet tables in a catalog database.

They are ordinary external tables that any Spark SQL user can query. Each table supports only one
writer process at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.errors import DefinitionError
from waybill.functions.text import quote_identifier
from waybill.model import validate_identifier
from waybill.operators.joins import join_lookup
from waybill.operators.latest import keep_latest
from waybill.operators.reshape import union_by_name
from waybill.sources.folders import (
    JsonStateStore,
    ScratchDir,
    qualify_path,
    list_names,
    make_folder,
    new_scratch_path,
    save,
)
from waybill.sources.layouts import PartitionSpec, partition_and_sort

MAX_LISTED_PARTITIONS = 10_000

# Values of a table's first partition column. None means the whole table.
type Folders = list[str] | None


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A catalog database and the storage location of its tables, created if missing."""

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        self.spark = spark
        self.database = validate_identifier(database, "database")
        self.location = qualify_path(spark, location)
        tables_location = _quote_sql_string(self.path("tables"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {tables_location}"
        )

    def path(self, *parts: str) -> str:
        return "/".join((self.location, *parts))

    def notes(self, *namespace: str) -> JsonStateStore:
        return JsonStateStore(self.spark, self.path("notes", *namespace))

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.database}`.`{validate_identifier(name, 'table')}`"

    def drop_table(self, name: str) -> None:
        """Drop a table from the catalog if it exists. The data files of a ``Table`` are kept."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")


class Table:
    """A warehouse table, created if missing. Writes match columns by name.

    Each file is sorted by ``order``. A failed write leaves the existing rows intact: Spark swaps
    partitions only after the new ones are written, and an unpartitioned table alternates between
    two directories. If the table is missing from the catalog but its location has data, such as
    after a restart without a metastore, it is registered with that data.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        partition_specs: Sequence[PartitionSpec] = (),
        order: Sequence[str] = (),
    ) -> None:
        self.spark = warehouse.spark
        self.name = warehouse.qualified(name)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.notes = warehouse.notes(name)
        self._warehouse, self._own_name = warehouse, name
        self._types = {
            quote_identifier(f.name): f.dataType.simpleString() for f in self.schema
        }
        self._layouts = list(partition_specs)
        self._order = order
        self._folders = {spec.column: spec.folder for spec in partition_specs}
        declared_columns = [
            [field.name, field.dataType.simpleString()] for field in self.schema
        ]
        declared_columns += [[column, "string"] for column in self._folders]
        is_registered = warehouse.has_table(name)
        if is_registered and self.notes.get("columns") is None:
            raise DefinitionError(
                f"{self.name} exists, but wasn't created at {self.location}"
            )
        if (
            stored_columns := self.notes.once("columns", lambda: declared_columns)
        ) != declared_columns:
            raise DefinitionError(
                f"{self.name} has the columns {stored_columns}, not {declared_columns}"
            )
        if not is_registered:
            self._register()

    @staticmethod
    def exists(warehouse: Warehouse, name: str) -> bool:
        """Return whether the table has been created at the warehouse location."""
        return (
            warehouse.notes(validate_identifier(name, "table")).get("columns")
            is not None
        )

    @classmethod
    def replace(cls, warehouse: Warehouse, name: str, rows: DataFrame) -> Table:
        """Create or replace the table with ``rows``, overwriting any previous schema.

        Raises if the table was not created by this method, such as a stream's target table.
        """
        state_store = warehouse.notes(validate_identifier(name, "table"))
        if (
            warehouse.has_table(name) or state_store.get("columns")
        ) and not state_store.get("replaceable"):
            raise DefinitionError(f"{warehouse.qualified(name)} belongs to another job")
        state_store.once("replaceable", lambda: True)
        _write_and_swap_location(warehouse, name, rows)
        state_store.clear("columns")
        return cls(warehouse, name, rows.schema)

    @property
    def location(self) -> str:
        slot_suffix = [] if self._layouts else [str(self.notes.latest("turn", 0))]
        return self._warehouse.path("tables", self._own_name, *slot_suffix)

    def adopt(self, path: str) -> None:
        """Initialize an empty table from the existing Parquet data at ``path``.

        The source is never modified. It is read in place until the first write, which copies its
        rows into the table in the same pass.
        """
        if self._has_files():
            raise DefinitionError(
                f"{self.name} has been written to and can't adopt {path}"
            )
        self.notes.put("adopted", qualify_path(self.spark, path))

    @property
    def is_adopted(self) -> bool:
        """Whether the data is still read from the path passed to ``adopt``."""
        return self.notes.get("adopted") is not None

    @property
    def is_settled(self) -> bool:
        """Whether all current data is stored at the table's own location; see ``settle``."""
        return not self.is_adopted and self.notes.get("staged") is None

    def read(self, partitions: Folders = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if partitions is None:
            return self.read_folders({})
        return self.read_folders({self._layouts[0].column: partitions})

    def read_folders(self, partitions: Mapping[str, Sequence[str]]) -> DataFrame:
        """Read the partitions given as a mapping of partition column to values."""
        return self.read_where(
            *(F.col(column).isin(*values) for column, values in partitions.items())
        )

    def read_where(self, *conditions: Column) -> DataFrame:
        """Read the rows that match all conditions, which may reference partition columns."""
        df = self._stored()
        for condition in conditions:
            df = df.filter(condition)
        return df.drop(*self._folders)

    def folders_of(self, rows: DataFrame) -> Folders:
        """Return the partitions that writing ``rows`` would affect.

        Returns None (the whole table) if the table is unpartitioned or still adopted, or if there
        are too many partitions to list.
        """
        if not self._layouts or self.is_adopted:
            return None
        partitions = (
            rows.select(self._layouts[0].folder)
            .distinct()
            .take(MAX_LISTED_PARTITIONS + 1)
        )
        return (
            sorted(row[0] for row in partitions)
            if len(partitions) <= MAX_LISTED_PARTITIONS
            else None
        )

    def falls_into(self, partitions: Folders) -> Column:
        """Return a predicate that matches rows, stored or not, belonging to these partitions."""
        return (
            F.lit(True)
            if partitions is None
            else self._layouts[0].folder.isin(*partitions)
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read whole partitions, including at least those that ``rows`` would be written to."""
        return self.read(self.folders_of(rows))

    def append(self, rows: DataFrame) -> None:
        if self.is_adopted:
            self._publish(self.read().union(self._typed(rows)))
        else:
            self.settle()
            self._insert(self._arranged(rows), overwrite=False)

    def overwrite(self, rows: DataFrame, keys_df: DataFrame | None = None) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if it is unpartitioned.

        ``keys_df`` is a smaller DataFrame used to identify them. It must cover exactly the same
        partitions as ``rows``.
        """
        if self._layouts and self.is_adopted:
            rows = self._with_other_folders(self._typed(rows), self._stored(), keys_df)
        elif self._layouts:
            self.settle()
        self._publish(rows)

    def overwrite_folder(self, partition: str, rows: DataFrame) -> None:
        """Overwrite a partition with ``rows``, even if empty. The partition is truncated first."""
        self.settle()
        (column,) = self._folders
        target = f"{self.name} PARTITION ({column} = {_quote_sql_string(partition)})"
        rows.sparkSession.sql(
            f"INSERT OVERWRITE {target} TABLE {{rows}}", rows=self._typed(rows)
        )
        self._refresh_after(rows)

    def rewrite(self, rows: DataFrame) -> None:
        """Like ``overwrite``, for rows derived from this table through ``read`` or ``read_near``.

        Partitions are staged first, since there is no other copy of them while Spark swaps them.
        """
        if self.is_adopted or not self._layouts:
            self._publish(rows)
            return
        self.settle()
        with ScratchDir(self.spark, self._warehouse.path("staging")) as scratch:
            save(self._typed(rows), path := scratch.new_path())
            self.rewrite_from(path)

    def rewrite_from(self, path: str) -> None:
        """Like ``rewrite``, for rows that are already staged as Parquet at ``path``.

        If the process crashes midway, reads use the staged data and the next write publishes it.
        """
        if not self.is_adopted:
            self.notes.put("staged", path)
        self._publish(self.spark.read.schema(self.schema).parquet(path))

    def settle(self) -> None:
        """Publish adopted or staged rows to the table's location, making them visible to SQL."""
        if path := self.notes.get("adopted") or self.notes.get("staged"):
            self._publish(self.spark.read.schema(self.schema).parquet(path))

    def folders(self) -> DataFrame:
        """Return one row of partition values for each partition registered in the catalog."""
        partition_values = F.str_to_map(F.col("partition"), F.lit("/"), F.lit("="))
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name}")
        return partitions_df.select(
            *[partition_values[column].alias(column) for column in self._folders]
        )

    def detach(self, condition: Column) -> None:
        """Drop the partitions that match ``condition`` from the catalog, keeping their files."""

        def format_partition_clause(values: Sequence[str]) -> str:
            pairs = zip(self._folders, map(_quote_sql_string, values), strict=True)
            return f"PARTITION ({', '.join(map(' = '.join, pairs))})"

        while batch := self.folders().filter(condition).take(MAX_LISTED_PARTITIONS):
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP {', '.join(map(format_partition_clause, batch))}"
            )

    def _has_files(self) -> bool:
        return any(
            name[0] not in "._" for name in list_names(self.spark, self.location)
        )

    def _register(self) -> None:
        make_folder(self.spark, location := self.location)
        types = self._types | dict.fromkeys(self._folders, "string")
        partitioning = ""
        if self._layouts:
            partitioning = (
                "OPTIONS (partitionOverwriteMode 'dynamic') "
                f"PARTITIONED BY ({', '.join(self._folders)})"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(map(' '.join, types.items()))}) "
            f"USING parquet {partitioning} LOCATION {_quote_sql_string(location)}"
        )
        if self._layouts and self._has_files():
            self.spark.catalog.recoverPartitions(self.name)

    def _stored(self) -> DataFrame:
        """Return the current rows with their partition columns, without modifying the table."""
        adopted_path = self.notes.get("adopted")
        if not (path := adopted_path or self.notes.get("staged")):
            return self.spark.table(self.name)
        df = self.spark.read.schema(self.schema).parquet(path)
        if self._layouts and not adopted_path:
            df = self._with_other_folders(df, self.spark.table(self.name))
        return df.withColumns(self._folders)

    def _with_other_folders(
        self, rows: DataFrame, existing_df: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Union ``rows`` with the existing rows of all unaffected partitions."""
        keys_df = rows if keys_df is None else keys_df
        affected_partitions_df = (
            keys_df.withColumns(self._folders).select(*self._folders).distinct()
        )
        unaffected_df = join_lookup(
            existing_df, affected_partitions_df, list(self._folders), "left_anti"
        )
        return rows.unionByName(unaffected_df.drop(*self._folders))

    def _typed(self, rows: DataFrame) -> DataFrame:
        casts = [
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self._types.items()
        ]
        return rows.selectExpr(*casts)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        # Adopted data is written to all partitions, even if a normal write touches only a few.
        partition_specs = [
            replace(spec, few=spec.few and not self.is_adopted)
            for spec in self._layouts
        ]
        return partition_and_sort(self._typed(rows), partition_specs, self._order)

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        rows.write.insertInto(self.name, overwrite)
        self._refresh_after(rows)

    def _refresh_after(self, written_df: DataFrame) -> None:
        if written_df.sparkSession is not self.spark:
            # A micro-batch writes through its own session, which has a separate file listing cache.
            self.spark.catalog.refreshTable(self.name)

    def _publish(self, rows: DataFrame) -> None:
        if self._layouts:
            self._insert(self._arranged(rows), overwrite=True)
        else:
            _write_and_swap_location(
                self._warehouse, self._own_name, self._arranged(rows)
            )
            self._register()
        self.notes.clear("adopted")
        self.notes.clear("staged")


def _write_and_swap_location(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    """Write to the table's inactive directory, then make it the location to register."""
    state_store = warehouse.notes(name)
    inactive_slot = 1 - state_store.latest("turn", 0)
    rows.write.mode("overwrite").parquet(
        warehouse.path("tables", name, str(inactive_slot))
    )
    warehouse.drop_table(name)
    state_store.update("turn", inactive_slot)


class LatestTable:
    """A table whose reads return the latest version of each key.

    Partitioning must depend only on key columns, so that all versions of a key share a partition.
    """

    def __init__(
        self, table: Table, key: Sequence[str], version_order: Sequence[str]
    ) -> None:
        self.table = table
        self._key = key
        self._version_order = version_order

    @property
    def unmerged(self) -> int:
        """The number of batches added since the table was last fully deduplicated."""
        return self.table.notes.get("unmerged") or 0

    def adopt(self, path: str) -> None:
        """Like ``Table.adopt``, for data that may contain multiple versions of a key."""
        self.table.notes.put("unmerged", self.unmerged + 1)
        self.table.adopt(path)

    def read(self, partitions: Folders = None) -> DataFrame:
        return self.current(self.table.read(partitions))

    def current(self, existing_df: DataFrame) -> DataFrame:
        """Return the latest row per key. ``existing_df`` must include all versions of its keys."""
        return self._latest(existing_df) if self.unmerged else existing_df

    def upsert(self, rows: DataFrame, max_unmerged: int = 0) -> None:
        """Upsert ``rows``, making the new versions immediately visible to readers.

        Up to ``max_unmerged`` consecutive batches are only appended, at a cost independent of table
        size. The next upsert merges them and keeps only the latest versions. If the table is fully
        merged, only the affected partitions are rewritten and only the batch's keys deduplicated.
        """
        unmerged_count = self.unmerged
        if unmerged_count < max_unmerged:
            self.table.notes.put("unmerged", unmerged_count + 1)
            self.table.append(self._latest(rows))
        elif unmerged_count:
            self.merge(rows)
        else:
            with ScratchDir(rows.sparkSession) as scratch:
                keys_df = scratch.pin(rows.select(*self._key).distinct())
                existing_df = self.table.read_near(keys_df)
                matched_df, unmatched_df = (
                    join_lookup(existing_df, keys_df, self._key, how, store=None)
                    for how in ("left_semi", "left_anti")
                )
                self.table.rewrite(
                    unmatched_df.unionByName(self._latest(matched_df.unionByName(rows)))
                )

    def merge(self, *incoming_dfs: DataFrame) -> None:
        """Rewrite the table with the latest row per key across stored rows and ``incoming_dfs``."""
        self.table.rewrite(
            self._latest(union_by_name([self.table.read(), *incoming_dfs]))
        )
        self.table.notes.clear("unmerged")

    def compact(self) -> DataFrame:
        """Like ``merge``, but return the deduplicated rows with their ``dropped_cnt``."""
        latest_df = keep_latest(
            self.table.read(), self._key, self._version_order, "dropped_cnt"
        )
        staged_df = save(latest_df, path := new_scratch_path(self.table.spark))
        self.table.rewrite_from(path)
        self.table.notes.clear("unmerged")
        return staged_df.withColumn("dropped_cnt", F.col("dropped_cnt") - 1)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return keep_latest(rows, self._key, self._version_order)
