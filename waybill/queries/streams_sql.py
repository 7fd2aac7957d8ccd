"""DuckDB reference SQL for the streaming jobs' final results, regardless of how the input arrives."""

from waybill.queries.dataset_sql import (
    ALL_ENVELOPES,
    IS_LATEST,
    packet_states_sql,
    typed_rows_sql,
)

TARGET_WITH_LATEST_VERSIONS = f"""
SELECT * FROM (SELECT * FROM target_latest UNION ALL {typed_rows_sql(ALL_ENVELOPES, "tb_tmp1")})
QUALIFY {IS_LATEST}
"""

PACKET_STATES = f"SELECT * FROM {packet_states_sql(ALL_ENVELOPES)}"
