"""The import source: ingested envelopes that are waiting to be loaded."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.model import ENVELOPE_SCHEMA, SOURCE_TABLE
from waybill.operators.reshape import union_by_name
from waybill.sources.folders import qualify_path
from waybill.sources.layouts import partition_by_value, folder_of
from waybill.sources.literals import create_local_dataframe
from waybill.sources.tables import Table, Warehouse

# The last assigned drop number, the number and name of the last committed drop, the numbers of
# uncommitted drops, and the number and path of each attached drop.
_INITIAL_DROP_STATE = {"begun": 0, "last": 0, "name": None, "void": [], "attached": []}


def _format_drop_partition(number: int) -> str:
    """Zero-pad a drop number so that string partition values sort numerically."""
    return f"{number:012d}"


class EnvelopeStore:
    """A table of envelopes partitioned by stream, then by *drop* (ingestion batch).

    Drops are numbered in arrival order. An import reads up to the last drop committed when it
    starts, so later rows wait for the next run. The store tracks only a high-water mark of released
    drops per stream, so read cost doesn't grow with the number of past drops.

    Released rows are removed from the store, but their files are left to the storage retention
    policy, so raw data remains available for as long as its owner needs it.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._notes = warehouse.notes(SOURCE_TABLE)
        self._earlier_names = warehouse.notes(SOURCE_TABLE, "landed")

    @cached_property
    def table(self) -> Table:
        """The table that stores landed drops."""
        was_registered = self._warehouse.has_table(SOURCE_TABLE)
        partition_specs = [
            partition_by_value("wf_name", few=True),
            partition_by_value("drop_no", few=True),
        ]
        table = Table(
            self._warehouse,
            SOURCE_TABLE,
            f"{ENVELOPE_SCHEMA}, drop_no string",
            partition_specs,
        )
        if not was_registered and self._released():
            # Partition recovery during registration would make released rows visible again.
            table.detach(self._is_released())
        return table

    def land(self, envelopes: DataFrame, drop: str) -> None:
        """Write envelopes as a batch named ``drop``. Does nothing if that name has already landed.

        Null strings are stored as empty strings, since most CSV writers don't distinguish the two.
        A null delivery ID (``wf_id``) raises an error.
        """
        if self.has_landed(drop):
            return
        state = self._drops()
        number = state["begun"] + 1
        self._notes.update(
            "drops", state | {"begun": number, "void": [*state["void"], number]}
        )
        wf_id = F.coalesce(
            "wf_id", F.raise_error(f"an envelope of {drop} has no wf_id")
        )
        metadata_columns = {
            "wf_id": wf_id,
            "drop_no": F.lit(_format_drop_partition(number)),
        }
        self.table.overwrite(envelopes.fillna("").withColumns(metadata_columns))
        self._complete(state, drop)

    def attach(self, path: str, drop: str) -> None:
        """Register the Parquet envelopes at ``path`` as a read-only drop that is read in place."""
        if not self.has_landed(drop):
            state = self._drops()
            entry = [state["begun"] + 1, qualify_path(self._warehouse.spark, path)]
            self._complete(state | {"attached": [*state["attached"], entry]}, drop)

    def has_landed(self, drop: str) -> bool:
        return self._drops()["name"] == drop or bool(
            self._earlier_names.get(folder_of(drop))
        )

    def last_drop(self) -> int:
        """Return the number of the last committed drop, or 0 if there is none."""
        return self._drops()["last"]

    def read(
        self, stream: str | None = None, up_to: int | None = None, after: int = 0
    ) -> DataFrame:
        """Read pending envelopes, optionally filtered by stream and drop range."""
        spark = self._warehouse.spark
        state = self._drops()
        high_water_marks = self._released()
        up_to = state["last"] if up_to is None else up_to
        dfs = []
        for number, path in state["attached"]:
            if after < number <= up_to:
                released_streams = [
                    name for name, mark in high_water_marks.items() if number <= mark
                ]
                df = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
                df = df.filter(~F.col("wf_name").isin(*released_streams))
                dfs.append(
                    df if stream is None else df.filter(F.col("wf_name") == stream)
                )
        if state["last"] > len(state["attached"]):
            drop_partition = F.col("by_drop_no")
            landed_df = self.table.read_where(
                drop_partition.between(
                    _format_drop_partition(after + 1), _format_drop_partition(up_to)
                ),
                ~drop_partition.isin(*map(_format_drop_partition, state["void"])),
                ~self._is_released(),
                (
                    F.lit(True)
                    if stream is None
                    else F.col("by_wf_name") == folder_of(stream)
                ),
            )
            dfs.append(landed_df.drop("drop_no"))
        return union_by_name(
            dfs or [create_local_dataframe(spark, [], ENVELOPE_SCHEMA)]
        )

    def release(self, streams: list[str], up_to: int) -> None:
        """Remove the rows of ``streams`` from the store, through drop ``up_to`` inclusive."""
        high_water_marks = self._released()
        updated_marks = {
            stream: max(up_to, high_water_marks.get(stream, 0)) for stream in streams
        }
        self._notes.update("released", high_water_marks | updated_marks)
        if Table.exists(self._warehouse, SOURCE_TABLE):
            self.table.detach(self._is_released())

    def _drops(self) -> dict:
        return self._notes.latest("drops", _INITIAL_DROP_STATE)

    def _complete(self, state: dict, name: str) -> None:
        """Commit the next drop, making it visible and recording its name in a single write."""
        if state["name"] is not None:
            self._earlier_names.put(folder_of(state["name"]), True)
        number = state["begun"] + 1
        self._notes.update(
            "drops", state | {"begun": number, "last": number, "name": name}
        )

    def _released(self) -> dict[str, int]:
        return self._notes.latest("released", {})

    def _is_released(self) -> Column:
        condition = F.lit(False)
        for stream, high_water_mark in self._released().items():
            in_released_range = F.col("by_drop_no") <= _format_drop_partition(
                high_water_mark
            )
            condition |= (F.col("by_wf_name") == folder_of(stream)) & in_released_range
        return condition
