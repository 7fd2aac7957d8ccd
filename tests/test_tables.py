import os
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.sample_tables import EDGE_CASE_KEYS
from tests.support import get_executed_plan, collect_sorted_rows, collect_sorted_values
from waybill import DefinitionError
from waybill.queries.dataset import generate_database_name
from waybill.session import scoped_settings
from waybill.sources import layouts
from waybill.sources.folders import (
    JsonStateStore,
    ScratchDir,
    exists,
    save,
    get_shared_root,
)
from waybill.sources.layouts import partition_by_hash, partition_by_value, folder_of
from waybill.sources.literals import create_local_dataframe
from waybill.sources.tables import LatestTable, Table, Warehouse

SCHEMA = "key string, number bigint"


def pairs(spark, *rows):
    return create_local_dataframe(spark, rows, SCHEMA)


def create_partitioned_table(warehouse):
    return Table(warehouse, "numbers", SCHEMA, [partition_by_value("key")])


def reopen_warehouse(warehouse):
    """Open the same location under a new database, simulating a restart without a metastore."""
    return Warehouse(warehouse.spark, generate_database_name(), warehouse.location)


def test_partition_values_round_trip(spark, warehouse):
    df = pairs(
        spark,
        *[(key, n) for n, key in enumerate([None, "..", "~null", *EDGE_CASE_KEYS])],
    )
    create_partitioned_table(warehouse).append(df.select("number", "key"))
    table = create_partitioned_table(reopen_warehouse(warehouse))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    assert collect_sorted_values(table.folders(), "by_key") == sorted(
        map(folder_of, collect_sorted_values(df, "key"))
    )


def test_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    table = create_partitioned_table(warehouse)
    table.append(pairs(spark, ("a", 1), ("b", 2)))
    files = table.read_folders({"by_key": ["a"]}).inputFiles()
    table.overwrite(pairs(spark, ("b", 3), ("c", 4)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3), ("c", 4)]
    assert table.read_near(pairs(spark, ("a", 0))).inputFiles() == files


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    table = create_partitioned_table(warehouse)
    key_expr = "IF(id % 100 < 30, string(id % 100), 'hot') AS key"
    df = spark.range(0, 100_000, 1, 8).selectExpr(key_expr, "xxhash64(id) AS number")
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        table.append(df)
    assert len(table.read_folders({"by_key": ["hot"]}).inputFiles()) >= 4
    assert len(table.read().inputFiles()) < 31 * 8 / 2


def test_low_cardinality_partitioning_avoids_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key")
    assert "Exchange" not in get_executed_plan(
        layouts.partition_and_sort(df, [partition_by_value("key", few=True)])
    )


def test_failed_write_preserves_existing_rows(spark, warehouse):
    failing_df = pairs(spark, ("a", 2), ("a", None)).repartition(2)
    failing_df = failing_df.withColumn(
        "number", F.coalesce("number", F.raise_error("on purpose"))
    )
    writers = {
        "numbers": create_partitioned_table(warehouse).overwrite,
        "flat": Table(warehouse, "flat", SCHEMA).overwrite,
        "report": lambda df: Table.replace(warehouse, "report", df),
    }
    for name, write in writers.items():
        write(pairs(spark, ("a", 1)))
        with pytest.raises(Exception, match="on purpose"):
            write(failing_df)
        assert collect_sorted_values(
            spark.table(warehouse.qualified(name)), "number"
        ) == [1]


def test_unpartitioned_table_can_be_rewritten_from_itself(spark, warehouse):
    for number in range(3):
        table = Table(reopen_warehouse(warehouse), "numbers", SCHEMA)
        table.rewrite(table.read().union(pairs(spark, ("a", number))))
    assert collect_sorted_values(spark.table(table.name), "number") == [0, 1, 2]


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        (lambda table, new_df: table.settle(), [1, 2]),
        (lambda table, new_df: table.append(new_df), [1, 2, 3]),
        (lambda table, new_df: table.overwrite(new_df), [1, 3]),
        (
            lambda table, new_df: table.rewrite(table.read_near(new_df).union(new_df)),
            [1, 2, 3],
        ),
    ],
    ids=["settle", "append", "overwrite", "rewrite"],
)
def test_first_write_materializes_adopted_rows(
    spark, warehouse, tmp_path, change, expected
):
    source_df = save(pairs(spark, ("a", 1), ("b", 2)), str(tmp_path))
    table = create_partitioned_table(warehouse)
    table.adopt(str(tmp_path))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(source_df)
    change(table, pairs(spark, ("b", 3)))
    assert collect_sorted_values(table.read(), "number") == expected
    assert collect_sorted_values(spark.table(table.name), "number") == expected
    assert collect_sorted_values(source_df, "number") == [1, 2]
    with pytest.raises(DefinitionError):
        table.adopt(str(tmp_path))


@pytest.mark.parametrize("partitioned", [False, True])
def test_interrupted_rewrite_loses_no_data(spark, warehouse, monkeypatch, partitioned):
    partitioning = [partition_by_value("key")] if partitioned else []
    table = Table(warehouse, "numbers", SCHEMA, partitioning)
    table.append(pairs(spark, ("a", 1), ("b", 2), ("c", 3)))

    def add_row(*row):
        table.rewrite(table.read_near(pairs(spark, row)).union(pairs(spark, row)))

    def fail_after_partial_write(df, overwrite):
        df.filter("number = 4").write.insertInto(table.name, overwrite)
        raise InterruptedError

    monkeypatch.setattr(table, "_insert", fail_after_partial_write)
    monkeypatch.setattr(table, "_register", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        add_row("a", 4)

    table = Table(reopen_warehouse(warehouse), "numbers", SCHEMA, partitioning)
    assert collect_sorted_values(table.read(), "number") == [1, 2, 3, 4]
    if partitioned:
        assert 1 not in collect_sorted_values(
            spark.table(table.name), "number"
        ), "reading must not write"
    add_row("b", 5)
    assert collect_sorted_values(spark.table(table.name), "number") == [1, 2, 3, 4, 5]


def test_replace_allows_schema_change_but_rejects_tables_of_other_jobs(
    spark, warehouse
):
    Table.replace(warehouse, "report", spark.range(1))
    assert collect_sorted_rows(
        Table.replace(warehouse, "report", pairs(spark, ("a", 1))).read()
    ) == [("a", 1)]
    create_partitioned_table(warehouse)
    with pytest.raises(DefinitionError):
        Table.replace(reopen_warehouse(warehouse), "numbers", spark.range(1))


def test_relative_location_resolves_against_working_directory(spark, tmp_path):
    warehouse = Warehouse(
        spark, generate_database_name(), os.path.relpath(tmp_path / "it's here")
    )
    create_partitioned_table(warehouse).append(pairs(spark, ("a", 1)))
    assert (tmp_path / "it's here/tables/numbers/by_key=a").is_dir()


def test_rejects_database_location_mismatch(spark, warehouse, tmp_path):
    create_partitioned_table(warehouse)
    with pytest.raises(DefinitionError):
        create_partitioned_table(Warehouse(spark, warehouse.database, str(tmp_path)))


def test_rejects_schema_or_partitioning_mismatch(spark, warehouse):
    create_partitioned_table(warehouse).append(pairs(spark, ("a", 1)))
    for catalog in (warehouse, reopen_warehouse(warehouse)):
        with pytest.raises(DefinitionError):
            Table(
                catalog,
                "numbers",
                "key string, amount bigint",
                [partition_by_value("key")],
            )
        with pytest.raises(DefinitionError):
            Table(catalog, "numbers", SCHEMA, [partition_by_hash(["key"], 4)])


def test_drop_table_keeps_data_files(spark, warehouse):
    create_partitioned_table(warehouse).append(pairs(spark, ("a", 1)))
    warehouse.drop_table("numbers")
    warehouse.drop_table("numbers")
    assert not warehouse.has_table("numbers")
    assert collect_sorted_rows(create_partitioned_table(warehouse).read()) == [("a", 1)]


def test_upsert_appends_versions_until_compaction_threshold(spark, warehouse):
    table = Table(warehouse, "numbers", SCHEMA, [partition_by_hash(["key"], 4)])
    latest_table = LatestTable(table, ["key"], ["number"])
    snapshots = []
    for number in (2, 3, 1):
        latest_table.upsert(pairs(spark, ("a", number)), max_unmerged=2)
        snapshots.append(
            (
                collect_sorted_values(table.read(), "number"),
                collect_sorted_values(latest_table.read(), "number"),
            )
        )
    assert snapshots == [([2], [2]), ([2, 3], [3]), ([3], [3])]


def test_compact_keeps_only_latest_versions(spark, warehouse):
    table = Table(warehouse, "numbers", SCHEMA)
    table.append(pairs(spark, ("a", 1), ("a", 2), ("a", 2), ("b", 1)))
    latest_table = LatestTable(table, ["key"], ["number"])
    assert collect_sorted_rows(latest_table.compact()) == [("a", 2, 2), ("b", 1, 0)]
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 1)]


def test_truncated_state_file_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "step.json").write_text('{"result": ')
    state_store = JsonStateStore(spark, str(tmp_path))
    assert state_store.once("step", lambda: "first") == "first"
    assert state_store.once("step", lambda: "second") == "first"


def test_scratch_dir_uses_shared_storage_and_is_deleted_on_success(spark):
    with ScratchDir(spark) as scratch:
        path = scratch.new_path()
        save(spark.range(1), path)
        assert path.startswith(get_shared_root(spark)) and exists(spark, path)
    assert not exists(spark, path)


def test_rejects_cluster_without_checkpoint_dir():
    cluster_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(DefinitionError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_spark)
