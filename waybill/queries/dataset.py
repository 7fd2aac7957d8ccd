"""Table schemas, stream specs and setup helpers for the built-in queries."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.model import ENVELOPE_SCHEMA, LOG_SCHEMA, FieldType, LoadMode, StreamSpec
from waybill.plans.exchange import Exchange
from waybill.sources.folders import new_scratch_path, get_path_size_bytes
from waybill.sources.tables import Warehouse
from waybill.streaming.runner import LARGE_STATE_CONFIG, StreamConfig

RUN_TIME = datetime(2024, 6, 1, 12)
BYTES_PER_STATE_PARTITION = 2**30

ID_TEXT_FIELDS = {"id": FieldType.INTEGER, "value": FieldType.TEXT}
TIME_NUMBER_FIELDS = {"id": FieldType.TIME, "value": FieldType.INTEGER}

LATEST_STREAM = StreamSpec(
    "tb_tmp1", "target_latest", ID_TEXT_FIELDS, LoadMode.UPSERT_LATEST, key="id"
)
DAILY_STREAM = StreamSpec(
    "tb_tmp2", "target_daily", TIME_NUMBER_FIELDS, LoadMode.REPLACE_PARTITIONS
)
KEYED_STREAM = StreamSpec(
    "tb_tmp3", "target_keyed", ID_TEXT_FIELDS, LoadMode.REPLACE_KEYS
)
STREAMS = (LATEST_STREAM, DAILY_STREAM, KEYED_STREAM)
STREAM_NAMES = tuple(spec.name for spec in STREAMS)

PET_SCHEMA = (
    "pet_id bigint, name string, pet_type string, birth_date date, owner string"
)
STAFF_SCHEMA = (
    "id bigint, first_name string, second_name string, team string, salary int, "
    "gender_and_age map<string,string>, dep_id bigint"
)
SCHEMAS = {
    "envelopes": ENVELOPE_SCHEMA,
    "envelopes_held": ENVELOPE_SCHEMA,
    "envelope_arrivals": f"{ENVELOPE_SCHEMA}, arrival_time timestamp_ntz",
    "control_log": LOG_SCHEMA,
    **{spec.target: spec.schema for spec in STREAMS},
    "staff": STAFF_SCHEMA,
    "staff_intake": STAFF_SCHEMA,
    "depts": "id bigint, dep_name string",
    "measure_lines": "file_name string, line_no bigint, line string",
    "pets": PET_SCHEMA,
    "pet_feed": PET_SCHEMA,
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double, props string",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_all_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the pending batch and the envelopes held back by earlier imports."""
    pending_df = read_table(spark, data_dir, "envelopes")
    return pending_df.unionByName(read_table(spark, data_dir, "envelopes_held"))


def generate_database_name() -> str:
    return f"waybill_{uuid.uuid4().hex}"


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty, isolated database in shared storage."""
    return Warehouse(spark, generate_database_name(), new_scratch_path(spark))


def create_exchange(spark: SparkSession) -> Exchange:
    """Create an empty, isolated exchange in shared storage."""
    return Exchange(spark, generate_database_name(), new_scratch_path(spark))


def create_stream_run(
    spark: SparkSession, data_dir: str, table_name: str
) -> StreamConfig:
    """Create a stream config with a fresh checkpoint and state partitions scaled to the table size."""
    partitions_by_size = (
        get_path_size_bytes(spark, table_path(data_dir, table_name))
        // BYTES_PER_STATE_PARTITION
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, partitions_by_size)
    settings = {**LARGE_STATE_CONFIG, "spark.sql.shuffle.partitions": num_partitions}
    return StreamConfig(new_scratch_path(spark), settings=settings, run_time=RUN_TIME)


def create_seeded_exchange(
    spark: SparkSession,
    data_dir: str,
    target_specs: Sequence[StreamSpec] = (),
    log: bool = False,
    waiting: bool = True,
) -> Exchange:
    """Create an exchange seeded from the pending batch, targets and control log in ``data_dir``."""
    exchange = create_exchange(spark)
    if waiting:
        exchange.source.attach(table_path(data_dir, "envelopes"), "waiting")
    for spec in target_specs:
        exchange.target(spec, adopt=table_path(data_dir, spec.target))
    if log:
        exchange.log.table.adopt(table_path(data_dir, "control_log"))
    return exchange
