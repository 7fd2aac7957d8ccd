"""Test the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from tests.support import get_executed_plan
from waybill.operators.packets import get_packet_sizes
from waybill.queries import checks, databases, envelopes, measures, staff, targets
from waybill.queries.dataset import read_table
from waybill.session import scoped_settings


@pytest.fixture(autouse=True)
def tables_count_as_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1_000,
    }
    with scoped_settings(spark, settings):
        yield


def get_operators_after_scans(df):
    """Return the operator names on the path from each input table scan to the plan root."""
    stack, paths = [], []
    for indent, name, details in re.findall(
        r"^([ :+-]*)(\w+)(.*)", get_executed_plan(df), re.MULTILINE
    ):
        stack = [node for node in stack if node[0] < len(indent)] + [
            (len(indent), name)
        ]
        if name == "FileScan" and ".parquet]" in details:
            paths.append([name for _, name in reversed(stack)])
    assert paths
    return paths


@pytest.mark.parametrize(
    "query",
    [
        envelopes.delivery_manifest_check,
        envelopes.packet_input_check,
        envelopes.packet_reconcile,
        envelopes.packet_log_check,
        envelopes.packet_repeat_report,
        envelopes.delivery_completeness,
        envelopes.late_packet_report,
        envelopes.readiness_check,
        envelopes.payload_schema_drift,
        targets.latest_as_of,
        targets.replace_impact_report,
        targets.upsert_change_report,
        targets.log_vs_target_check,
        checks.check_threshold,
        checks.check_interval_history,
        databases.sql_template_run,
        measures.csv_type_inference,
        staff.staff_one_per_gender,
        staff.staff_one_per_id,
        staff.staff_union,
    ],
    ids=lambda query: query.__name__,
)
def test_only_aggregates_are_shuffled_and_only_top_rows_broadcast(
    spark, small_tables, query
):
    for operators in get_operators_after_scans(query(spark, small_tables)):
        assert not [
            op for op in operators if re.search("Cartesian|NestedLoop|Python", op)
        ]
        if "BroadcastExchange" in operators:
            assert (
                "TakeOrderedAndProject"
                in operators[: operators.index("BroadcastExchange")]
            )
        if "Exchange" in operators:
            assert {"HashAggregate", "SortAggregate"} & set(
                operators[: operators.index("Exchange")]
            )


def test_packet_counts_prune_payload_column(spark, small_tables):
    plan = get_executed_plan(
        get_packet_sizes(read_table(spark, small_tables, "envelopes"))
    )
    assert "ReadSchema: struct<wf_id:bigint,wf_name:string,wf_key:string>" in plan


def test_stream_filter_is_pushed_down_and_payloads_are_parsed_once(spark, small_tables):
    plan = get_executed_plan(targets.upsert_change_report(spark, small_tables))
    assert "EqualTo(wf_name,tb_tmp1)" in plan
    assert plan.count("from_json") <= 2
