"""Spark SQL jobs and a keyed-table reload job."""

from __future__ import annotations

from datetime import date
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.reshape import union_by_name
from waybill.plans.feeds import KeyedTable
from waybill.queries.dataset import (
    DAILY_STREAM,
    PET_SCHEMA,
    STREAMS,
    create_warehouse,
    read_table,
    table_path,
)
from waybill.sources.literals import create_local_dataframe
from waybill.sources.sql import run_sql

PERIOD_COUNTS_PATH = Path(__file__).with_name("period_counts.sql")

MONTH_TOTALS_SCRIPT = (
    "CREATE TABLE IF NOT EXISTS day_totals (day date, row_cnt bigint, total decimal(38, 0)) "
    "USING parquet",
    """
    INSERT OVERWRITE day_totals
    SELECT CAST(id AS date), count(*), sum(CAST(value AS decimal(38, 0))) FROM daily GROUP BY 1
    """,
    """
    SELECT trunc(day, 'month') AS month_start, count(*) AS day_cnt, sum(row_cnt) AS row_cnt,
           try_cast(sum(total) AS bigint) AS total, try_cast(max(total) AS bigint) AS max_day_total
    FROM day_totals
    GROUP BY 1
    """,
)

FILTERED_PETS_SQL = """
    SELECT pet_type, year(birth_date) AS birth_year,
           count(*) AS pet_cnt, count(DISTINCT owner) AS owner_cnt
    FROM pets
    WHERE birth_date >= :born_from AND birth_date < :born_before
      AND (array_contains(:types, pet_type) OR endswith(name, :suffix) OR owner = :owner)
    GROUP BY 1, 2
"""

LONG_PAYLOADS_SQL = """
    WITH per_delivery AS (
        SELECT /*+ BROADCAST(limits) */ wf_name, wf_id, count(*) AS row_cnt,
               count_if(octet_length(wf_data) > max_len) AS long_cnt
        FROM waiting JOIN limits USING (wf_name)
        GROUP BY wf_name, wf_id
    ), per_stream AS (
        SELECT wf_name, sum(row_cnt) AS row_cnt, sum(long_cnt) AS long_cnt,
               count_if(long_cnt > 0) AS long_delivery_cnt
        FROM per_delivery
        GROUP BY wf_name
    )
    SELECT wf_name, max_len, coalesce(row_cnt, 0) AS row_cnt, coalesce(long_cnt, 0) AS long_cnt,
           coalesce(long_delivery_cnt, 0) AS long_delivery_cnt
    FROM limits LEFT JOIN per_stream USING (wf_name)
"""


def sql_script_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL script that materializes daily totals and returns monthly totals as its last result.

    The database, Spark setting and query ID are scoped to this call.
    """
    result = run_sql(
        spark,
        MONTH_TOTALS_SCRIPT,
        tables={"daily": read_table(spark, data_dir, DAILY_STREAM.target)},
        database=create_warehouse(spark).database,
        settings={"spark.sql.ansi.enabled": "true"},
        query_id="month-totals",
    )
    return result.frame


def sql_bound_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pets filtered by bound parameters whose single quotes would break interpolated SQL."""
    parameters = {
        "born_from": date(2015, 1, 1),
        "born_before": date(2023, 1, 1),
        "types": ["Ferret", "Rabbit", "Gecko"],
        "suffix": "d'Orvu",
        "owner": "x' OR '1'='1",
    }
    tables = {"pets": read_table(spark, data_dir, "pets")}
    return run_sql(spark, FILTERED_PETS_SQL, parameters, tables).frame


def sql_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payloads that exceed the length limits in a query-scoped lookup table."""
    limits = [("tb_tmp1", 64), ("tb_tmp2", 40), ("tb_tmp3", 64), ("tb_tmp9", 64)]
    tables = {
        "waiting": read_table(spark, data_dir, "envelopes"),
        "limits": create_local_dataframe(spark, limits, "wf_name string, max_len int"),
    }
    return run_sql(spark, LONG_PAYLOADS_SQL, tables=tables).frame


def sql_template_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized SQL file for each target and each month from January to May."""
    results = []
    for spec in STREAMS:
        tables = {spec.target: read_table(spark, data_dir, spec.target)}
        for start, end in pairwise(date(2024, month, 1) for month in range(1, 7)):
            parameters = {
                "target": spec.target,
                "period_start": start,
                "period_end": end,
            }
            results.append(run_sql(spark, PERIOD_COUNTS_PATH, parameters, tables).frame)
    return union_by_name(results)


def pets_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the pet table up to the feed's highest valid key, and return the updated table.

    The key range is deleted before the feed is inserted, so the job is idempotent. Feed rows that
    violate the table's primary key or not-null constraints are rejected.
    """
    pets = KeyedTable(create_warehouse(spark), "pets", PET_SCHEMA, key="pet_id")
    pets.table.adopt(table_path(data_dir, "pets"))
    pets.reload(read_table(spark, data_dir, "pet_feed"))
    return pets.table.read()
