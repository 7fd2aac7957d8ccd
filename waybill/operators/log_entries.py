"""Control log entries: received control rows and audit rows for loaded packets."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import coalesce_zero
from waybill.functions.json_text import may_contain
from waybill.functions.text import timestamp_ntz_literal
from waybill.model import LOG_LOADED, LOG_SENT, MANIFEST_FIELDS, PACKET_COLUMNS
from waybill.operators.latest import keep_latest
from waybill.operators.packets import (
    get_announcements,
    is_control,
    parse_manifest_entries,
)
from waybill.operators.payloads import (
    get_parsed_field,
    values_or_defaults,
    with_parsed_fields,
)

ENTRY_KEY_COLUMNS = [*PACKET_COLUMNS, "type", "packet_key"]
VERSION_ORDER = ["insert_time", "cnt", "sum_len", "wf_data"]


class ControlCheck(NamedTuple):
    """The number of entries logged for the latest delivery, and whether a self-row matches it."""

    wf_id: int | None
    row_cnt: int
    is_ok: bool


def is_sent() -> Column:
    return F.col("type") == LOG_SENT


def is_loaded() -> Column:
    return F.col("type") == LOG_LOADED


def build_received_entries(envelopes: DataFrame, run_time: datetime) -> DataFrame:
    """Build one log entry per control row in ``envelopes``, including unparseable ones."""
    field_names = ["wf_name", "cnt", "sum_len"]
    return with_parsed_fields(
        envelopes.filter(is_control()), MANIFEST_FIELDS, field_names
    ).select(
        timestamp_ntz_literal(run_time).alias("insert_time"),
        F.lit(LOG_SENT).alias("type"),
        *values_or_defaults(MANIFEST_FIELDS, field_names),
        "wf_data",
        "wf_key",
        "wf_id",
    )


def with_packet_key(log: DataFrame) -> DataFrame:
    """Add ``packet_key``: the payload's ``wf_key``, or an empty string if absent, as in audits."""
    payload = F.col("wf_data")
    keyed = log.withColumn("_keyed", F.when(may_contain(payload, "wf_key"), payload))
    parsed = with_parsed_fields(keyed, MANIFEST_FIELDS, ["wf_key"], column="_keyed")
    return parsed.select(
        *log.columns,
        F.coalesce(get_parsed_field("wf_key"), F.lit("")).alias("packet_key"),
    )


def get_latest_entries(log: DataFrame) -> DataFrame:
    """Deduplicate the log, keeping the latest version of each entry."""
    return keep_latest(with_packet_key(log), ENTRY_KEY_COLUMNS, VERSION_ORDER).drop(
        "packet_key"
    )


def get_packet_entries(log: DataFrame) -> DataFrame:
    """Return the log entries for data packets, with ``wf_key`` set to the packet key.

    ``sent_key`` holds the send time for received control rows and is null for audit rows.
    """
    data_entries = log.filter(~is_control())
    sent = with_packet_key(data_entries.filter(is_sent()))
    sent = sent.withColumnRenamed("wf_key", "sent_key").withColumnRenamed(
        "packet_key", "wf_key"
    )
    return sent.unionByName(data_entries.filter(is_loaded()), allowMissingColumns=True)


def get_logged_packets(log: DataFrame) -> DataFrame:
    """Return each logged packet's latest ``sent_cnt`` and ``loaded_cnt``, null where missing."""
    version = F.struct("insert_time", "cnt")
    return (
        get_packet_entries(log)
        .groupBy(*PACKET_COLUMNS)
        .agg(
            F.max(F.when(is_sent(), version))["cnt"].alias("sent_cnt"),
            F.max(F.when(is_loaded(), version))["cnt"].alias("loaded_cnt"),
        )
    )


def get_logged_announcements(log: DataFrame) -> DataFrame:
    """Return the packets announced in the log, one row per distinct ``cnt``.

    When an import leaves a packet in the source, its control rows exist only in the log.
    """
    return (
        get_packet_entries(log.filter(is_sent()))
        .select(*PACKET_COLUMNS, "cnt")
        .distinct()
    )


def resolve_announcements(envelopes: DataFrame, log: DataFrame) -> DataFrame:
    """Return each packet's announced count from ``envelopes``, or else its latest logged count."""
    logged = get_logged_packets(log.filter(is_sent())).select(
        *PACKET_COLUMNS, "sent_cnt"
    )
    joined = get_announcements(envelopes).join(logged, PACKET_COLUMNS, "full")
    return joined.select(*PACKET_COLUMNS, F.coalesce("cnt", "sent_cnt").alias("cnt"))


def control_check(envelopes: DataFrame, log_stats: DataFrame) -> ControlCheck:
    """Check the logged entry count against the self-row of the latest delivery with control rows.

    ``log_stats`` is the result of ``measure_loaded`` for the run's log entries. The check passes if
    there are no control rows.
    """
    latest = (
        envelopes.filter(is_control()).select("wf_id").orderBy(F.desc("wf_id")).first()
    )
    if latest is None:
        return ControlCheck(None, 0, True)
    is_latest = F.col("wf_id") == latest.wf_id
    (logged_count,) = (
        log_stats.filter(is_latest).agg(coalesce_zero(F.sum("cnt"))).first()
    )
    entries = parse_manifest_entries(envelopes.filter(is_latest))
    (match_count,) = entries.agg(
        F.count_if(is_control() & (F.col("cnt") == logged_count))
    ).first()
    return ControlCheck(latest.wf_id, logged_count, match_count > 0)
