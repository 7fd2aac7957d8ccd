"""Quality gates that validate a batch before it is imported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.packets import (
    input_check,
    manifest_check,
    filter_by_stream,
    build_packet_reconciliation,
)
from waybill.operators.reshape import union_by_name
from waybill.quality.gate import require_checks_passed
from waybill.sources.folders import save

MANIFEST_GATE = "manifest"


def judge_batch(
    envelopes: DataFrame,
    streams: Sequence[str],
    report_path: str,
    enforce: bool = False,
) -> DataFrame:
    """Evaluate the manifest gate and each stream's input gate, returning one row per gate.

    The manifest gate requires at least one check result, while a stream's gate can pass with none.
    ``may_load`` requires both to pass. All check results, including failures, are written to
    ``report_path``. With ``enforce``, a failed gate raises ``CheckFailed``.
    """
    manifest_checks = manifest_check(envelopes)
    input_checks = filter_by_stream(
        input_check(build_packet_reconciliation(envelopes)), *streams
    )
    checks = save(union_by_name([input_checks, manifest_checks]), report_path)

    stream, failed = F.col("wf_name"), ~F.col("is_ok")
    is_manifest = stream.isNull()
    manifest_passed = (F.count_if(is_manifest) > 0) & (
        F.count_if(is_manifest & failed) == 0
    )
    gates = [(MANIFEST_GATE, is_manifest, manifest_passed)]
    for name in streams:
        gates.append((name, stream == name, F.count_if((stream == name) & failed) == 0))
    gate_results = [
        F.struct(
            F.lit(name).alias("gate"),
            F.count_if(gate_filter).alias("checked_cnt"),
            F.count_if(gate_filter & failed).alias("failed_cnt"),
            passed.alias("passed"),
            (passed & manifest_passed).alias("may_load"),
        )
        for name, gate_filter, passed in gates
    ]
    result = checks.agg(F.array(*gate_results).alias("gates")).select(F.inline("gates"))
    return (
        require_checks_passed(result, f"the import gate (see {report_path})", "passed")
        if enforce
        else result
    )
