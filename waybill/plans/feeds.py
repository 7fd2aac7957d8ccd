"""Load unvalidated feeds into tables while enforcing SQL-style constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from waybill.functions.json_text import to_json_string_map
from waybill.quality.constraints import (
    OK,
    validate_reload,
    to_storage_schema,
    validate_types,
)
from waybill.session import run_concurrently
from waybill.sources.folders import ScratchDir
from waybill.sources.tables import Table, Warehouse


def _open_rejects_table(warehouse: Warehouse, name: str) -> Table:
    return Table(warehouse, f"{name}_refused", "verdict string, offered string")


def _get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return rejected rows as JSON, since they may not match the table's schema."""
    row_json = to_json_string_map(
        {name: F.col(name) for name in validated_df.columns if name != "verdict"}
    )
    return validated_df.filter(F.col("verdict") != OK).select(
        "verdict", row_json.alias("offered")
    )


def _get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("verdict") == OK).drop("verdict")


class TypedTable:
    """A table of typed, non-null columns, created if missing. ``refused`` stores rejected rows."""

    def __init__(
        self, warehouse: Warehouse, name: str, columns: Mapping[str, str]
    ) -> None:
        self._columns = columns
        self.table = Table(warehouse, name, to_storage_schema(columns))
        self.refused = _open_rejects_table(warehouse, name)

    def append(self, df: DataFrame) -> int:
        """Append valid rows, matching columns by name, and return the number inserted."""
        validated_df = validate_types(df, self._columns)
        observation = Observation()
        accepted_df = _get_accepted_rows(validated_df).observe(
            observation, F.count(F.lit(1)).alias("rows")
        )
        run_concurrently(
            df.sparkSession,
            [
                lambda: self.table.append(accepted_df),
                lambda: self.refused.append(_get_rejected_rows(validated_df)),
            ],
        )
        return observation.get.get("rows", 0)


class KeyedTable:
    """A table with an integer primary key and no nulls, created if missing."""

    def __init__(self, warehouse: Warehouse, name: str, schema: str, key: str) -> None:
        self._key = key
        self.table = Table(warehouse, name, schema)
        self.refused = _open_rejects_table(warehouse, name)

    def reload(self, feed_df: DataFrame) -> None:
        """Replace all rows up to the feed's highest accepted key with the accepted rows.

        ``refused`` is overwritten with the rows that contain nulls or conflict on the primary key.
        Reloading the same feed is idempotent.
        """
        with ScratchDir(feed_df.sparkSession) as scratch:
            validated_df = scratch.pin(validate_reload(feed_df, self._key))
            self.refused.overwrite(_get_rejected_rows(validated_df))
            max_key = _get_accepted_rows(validated_df).agg(F.max(self._key)).first()[0]
            if max_key is not None:
                retained_df = self.table.read().filter(F.col(self._key) > max_key)
                self.table.rewrite(
                    retained_df.unionByName(_get_accepted_rows(validated_df).distinct())
                )
