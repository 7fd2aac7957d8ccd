"""Compare each deterministic query with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from waybill.queries import (
    checks,
    checks_sql,
    databases,
    databases_sql,
    envelopes,
    envelopes_sql,
    imports,
    imports_sql,
    measures,
    measures_sql,
    runs_sql,
    staff,
    staff_sql,
    streams,
    streams_sql,
    targets,
    targets_sql,
)

CASES = [
    (imports.exchange_import, runs_sql.IMPORT_SUMMARY),
    (imports.exchange_import_restart, runs_sql.ROW_COUNTS_AFTER_IMPORT),
    (imports.exchange_import_next_run, runs_sql.ROW_COUNTS_AFTER_TWO_NIGHTS),
    (imports.exchange_run_record, runs_sql.RECORDS_OF_TWO_RUNS),
    (imports.exchange_round_trip, runs_sql.ROUND_TRIP_BY_KEY),
    (imports.exchange_import_quarantine, imports_sql.PACKET_OUTCOMES),
    (imports.exchange_export, imports_sql.EXPORTED_ENVELOPES),
    (imports.control_log_load, imports_sql.MERGED_LOG),
    (imports.load_upsert_latest, imports_sql.TARGET_UPSERTED),
    (imports.load_replace_partitions, imports_sql.TARGET_WITH_PARTITIONS_REPLACED),
    (imports.load_replace_keys, imports_sql.TARGET_WITH_KEYS_REPLACED),
    (imports.load_replace_deliveries, imports_sql.TARGET_WITH_DELIVERIES_REPLACED),
    (imports.load_full_replace, imports_sql.TARGET_FULLY_REPLACED),
    (imports.load_append, imports_sql.TARGET_APPENDED),
    (imports.load_new_stream, imports_sql.NEW_TARGET),
    (imports.load_output_check, imports_sql.OUTPUT_CHECK),
    (imports.load_audit, imports_sql.AUDITS),
    (imports.payload_quarantine, imports_sql.UNREADABLE_ROWS),
    (imports.backlog_replay, imports_sql.TARGET_REPLAYED),
    (imports.checked_publish, imports_sql.PUBLISHED_KEYS),
    (envelopes.delivery_manifest_check, envelopes_sql.MANIFEST_CHECK),
    (envelopes.packet_input_check, envelopes_sql.INPUT_CHECK),
    (envelopes.delivery_manifest_json, envelopes_sql.MANIFEST_CHECK_AS_JSON),
    (envelopes.packet_input_check_logged, envelopes_sql.INPUT_CHECK_WITH_LOG),
    (envelopes.import_gate, envelopes_sql.GATES),
    (envelopes.stream_profile, envelopes_sql.STREAM_PROFILE),
    (envelopes.delivery_completeness, envelopes_sql.DELIVERY_COMPLETENESS),
    (envelopes.packet_reconcile, envelopes_sql.RECONCILED_PACKETS),
    (envelopes.packet_log_check, envelopes_sql.PACKETS_AGAINST_LOG),
    (envelopes.late_packet_report, envelopes_sql.LATE_PACKETS),
    (envelopes.readiness_check, envelopes_sql.READINESS),
    (envelopes.packet_repeat_report, envelopes_sql.SHRINKING_PACKETS),
    (envelopes.payload_field_quality, envelopes_sql.FIELD_QUALITY),
    (envelopes.payload_schema_drift, envelopes_sql.SCHEMA_DRIFT),
    (targets.load_summary, targets_sql.TARGET_SUMMARIES),
    (targets.latest_compaction, targets_sql.COMPACTED_TARGET),
    (targets.target_id_lookup, targets_sql.ROWS_LOOKED_UP),
    (targets.latest_as_of, targets_sql.TARGET_AT_END_OF_MARCH),
    (targets.replace_impact_report, targets_sql.REPLACE_IMPACT),
    (targets.upsert_change_report, targets_sql.UPSERT_CHANGES),
    (targets.log_summary, targets_sql.LOG_SUMMARY),
    (targets.log_sent_vs_loaded, targets_sql.SENT_AGAINST_LOADED),
    (targets.log_vs_target_check, targets_sql.AUDITS_AGAINST_TARGETS),
    (targets.log_delivery_gaps, targets_sql.DELIVERY_GAPS),
    (targets.log_load_latency, targets_sql.LOAD_LATENCY),
    (targets.volume_bounds_learned, targets_sql.LEARNED_VOLUME_BOUNDS),
    (checks.check_columns, checks_sql.COLUMN_CHECKS),
    (checks.check_table_rules, checks_sql.TABLE_RULES),
    (checks.check_partition_rules, checks_sql.PARTITION_RULES),
    (checks.check_truthy, checks_sql.TRUTHY_PROBES),
    (checks.check_value, checks_sql.VALUE_CHECKS),
    (checks.check_threshold, checks_sql.THRESHOLD_CHECKS),
    (checks.check_interval, checks_sql.WEEK_OVER_WEEK),
    (checks.check_interval_history, checks_sql.VOLUME_HISTORY),
    (checks.check_constraints, checks_sql.INSERT_VERDICTS),
    (checks.branch_on_query, checks_sql.CHOSEN_BRANCH),
    (measures.csv_group_sum_etl, measures_sql.MEASURE_SUMS),
    (measures.csv_table_load, measures_sql.NUMBERED_ROWS),
    (measures.csv_copy_numbered, measures_sql.NUMBERED_COPIES),
    (measures.csv_reject_report, measures_sql.REJECTED_LINES),
    (measures.csv_type_inference, measures_sql.INFERRED_TYPES),
    (staff.staff_csv_prepare, staff_sql.STAFF_INTAKE_UNION),
    (staff.staff_partitioned_csv, staff_sql.GENDER_F),
    (staff.staff_filter, staff_sql.OVER_30_OR_CLUB_WITH_A),
    (staff.staff_one_per_id, staff_sql.DEDUPLICATED_BY_ID),
    (staff.staff_sorted, staff_sql.RANKED),
    (staff.staff_union, staff_sql.STAFF_INTAKE_DISTINCT),
    (staff.staff_gender_stats, staff_sql.GENDER_STATS),
    (staff.staff_without_dept, staff_sql.WITHOUT_DEPARTMENT),
    (staff.staff_name_pivot, staff_sql.NAMES_BY_COUNTRY),
    (staff.staff_name_unpivot, staff_sql.NAME_CELLS),
    (staff.staff_keyed_sample, staff_sql.SAMPLE_BY_ID),
    (staff.staff_custom_sums, staff_sql.ROW_SUMS),
    (staff.staff_python_sums, staff_sql.SALARY_PLUS_AGE),
    (staff.group_aggregate_spec, staff_sql.TEAM_AGGREGATES),
    (databases.sql_script_run, databases_sql.MONTH_TOTALS),
    (databases.sql_bound_parameters, databases_sql.FILTERED_PET_COUNTS),
    (databases.sql_external_table, databases_sql.LONG_PAYLOAD_COUNTS),
    (databases.sql_template_run, databases_sql.MONTHLY_INTAKE),
    (databases.pets_reload, databases_sql.RELOADED_PETS),
    (streams.streaming_upsert_latest, streams_sql.TARGET_WITH_LATEST_VERSIONS),
    (streams.streaming_packet_completion, streams_sql.PACKET_STATES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (case["query"], case["sql"]): pool.submit(
            assert_matches_sql, spark, data_dirs, **case
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(comparisons, query, sql):
    comparisons[query, sql].result()
