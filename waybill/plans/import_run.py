"""The import job: validate, load and audit pending rows, then release them from the source."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from enum import StrEnum
from functools import cached_property, partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.errors import DefinitionError
from waybill.model import CONTROL_STREAM, LoadMode, StreamSpec, validate_unique_streams
from waybill.operators.audit import (
    build_audit_rows,
    measure_loaded,
    output_check,
    summarise_target,
)
from waybill.operators.log_entries import (
    ControlCheck,
    control_check,
    get_logged_announcements,
    build_received_entries,
)
from waybill.operators.packets import (
    get_announcements,
    input_check,
    reconcile_counts,
    manifest_check,
    filter_by_stream,
    count_envelope_rows,
)
from waybill.operators.payloads import parse_envelopes
from waybill.operators.reshape import union_by_name, union_with_source_label
from waybill.plans.exchange import Exchange
from waybill.plans.run_record import RunRecord
from waybill.plans.targets import TargetTable
from waybill.quality.gate import all_checks_passed, get_failure_examples
from waybill.reports.deliveries import profile_streams_from_counts
from waybill.session import run_concurrently
from waybill.sources.literals import create_local_dataframe
from waybill.sources.tables import Folders

T = TypeVar("T")

MAX_STREAMS_IN_MESSAGE = 20

# Append-mode target state: the last drop loaded, and the runs whose rows are not yet audited.
_EMPTY_APPEND_STATE = {"drop": 0, "unaudited": []}

logger = logging.getLogger(__name__)


class Status(StrEnum):
    """The outcome of a run for one stream."""

    MANIFEST_FAILED = "manifest_failed"
    CONTROL_FAILED = "control_failed"
    ABSENT = "absent"
    INPUT_FAILED = "input_failed"
    OUTPUT_FAILED = "output_failed"
    LOADED = "loaded"

    @property
    def is_failure(self) -> bool:
        return self not in (Status.LOADED, Status.ABSENT)


class ImportRun:
    """A single import run, identified by its run time.

    Every step is idempotent and is checkpointed in the run's directory on completion. Restarting
    with the same run time resumes an interrupted run, and restarting a finished run is a no-op.
    ``record`` also stores the results of every check.

    ``after_step`` is called with the name of each completed step. It may raise to abort the run.
    """

    def __init__(
        self,
        exchange: Exchange,
        streams: Sequence[StreamSpec],
        run_time: datetime,
        after_step: Callable[[str], None] | None = None,
    ) -> None:
        self.exchange = exchange
        self.streams = validate_unique_streams(streams)
        self.run_time = run_time.replace(microsecond=0)
        self.record = RunRecord(exchange.warehouse, self.run_time)
        self._notes = self.record.notes
        self._after_step = after_step
        self._started = time.monotonic()
        self._names = [spec.name for spec in streams]
        start_state = self._notes.get("begun")
        if start_state and set(start_state["streams"]) != set(self._names):
            raise DefinitionError(
                f"the run of {run_time} was begun for {start_state['streams']}"
            )
        self._resumed = start_state is not None
        self._last_drop = (
            start_state["last_drop"] if start_state else exchange.source.last_drop()
        )

    @cached_property
    def targets(self) -> dict[str, TargetTable]:
        """Target tables keyed by stream name."""
        return {spec.name: self.exchange.target(spec) for spec in self.streams}

    def run(self) -> dict[str, Status]:
        """Run the full import and return the status of each stream."""
        if not self.check_manifests():
            return dict.fromkeys(self._names, Status.MANIFEST_FAILED)
        if not self.log_control_rows():
            return dict.fromkeys(self._names, Status.CONTROL_FAILED)
        return self.load_streams()

    def check_manifests(self) -> bool:
        """Return whether manifests exist and are all valid. Writes only to the run record.

        A run that fails here has modified no data, so restarting it revalidates the source.
        """
        if self._notes.get("check_manifests") == {"result": False}:
            for state_key in (
                "row_counts",
                "manifest_check",
                "begun",
                "check_manifests",
            ):
                self._notes.clear(state_key)
            self._last_drop = self.exchange.source.last_drop()
        control_df = self._waiting(CONTROL_STREAM)
        counts_df = self._row_counts()
        checks = self._keep(
            "manifest_check", lambda: manifest_check(control_df, counts_df)
        )
        if not (
            passed := self._step(
                "check_manifests", lambda: all_checks_passed(checks, if_empty=False)
            )
        ):
            details = "\n".join(get_failure_examples(checks)) or "there is no manifest"
            logger.error(
                "the manifest check failed, see %s:\n%s", self.record.folder, details
            )
        return passed

    def merge_control_rows(self) -> None:
        """Upsert the control rows into the control log (the first step of ``log_control_rows``)."""

        def merge() -> None:
            self.exchange.log.merge(
                build_received_entries(self._waiting(CONTROL_STREAM), self.run_time)
            )

        self._step("merge_control_rows", merge)

    def log_control_rows(self) -> bool:
        """Log the control rows and validate the log. If it passes, audit and release the rows."""
        check = self.control_check()
        logger.log(
            logging.INFO if check.is_ok else logging.ERROR, "control log: %s", check
        )
        if check.is_ok:
            audit = partial(self._audit, "control_rows", self._logged_control_rows())
            run_concurrently(
                self.exchange.spark, [audit, *([self.profile] if self.streams else [])]
            )
            self._release("control_rows", [CONTROL_STREAM])
        return check.is_ok

    def profile(self) -> DataFrame:
        """Profile every stream found by the run, warning about those without a loader."""
        profile_df = self._keep(
            "profile",
            lambda: profile_streams_from_counts(self._row_counts(), self._names),
        )
        no_loader_df = profile_df.filter("route = 'no_loader'").orderBy(
            F.desc("row_cnt")
        )
        for stream in no_loader_df.take(MAX_STREAMS_IN_MESSAGE):
            logger.warning(
                "%r has no loader; its %d rows stay", stream.wf_name, stream.row_cnt
            )
        return profile_df

    def load_streams(self) -> dict[str, Status]:
        """Validate, load, audit and release each stream. Streams pass or fail independently.

        A stream that fails its output check is not rolled back, but is not audited and remains in
        the source.
        """
        statuses = self.write_targets()
        written_specs = [
            spec for spec in self.streams if statuses[spec.name] is Status.LOADED
        ]
        if written_specs:
            statuses |= dict.fromkeys(
                self._failed_outputs(written_specs), Status.OUTPUT_FAILED
            )
            passed_specs = [
                spec for spec in written_specs if statuses[spec.name] is Status.LOADED
            ]
            self.audit(passed_specs)
            self._release(
                "streams", [spec.name for spec in passed_specs if spec.release_source]
            )
        for name, status in statuses.items():
            level = logging.ERROR if status.is_failure else logging.INFO
            logger.log(
                level,
                "%s: %s; the check rows are in %s",
                name,
                status,
                self.record.folder,
            )
        return statuses

    def write_targets(self) -> dict[str, Status]:
        """Load the streams that pass their input check (the first step of ``load_streams``)."""
        statuses = {
            name: Status(value)
            for name, value in self._step("route", self._route).items()
        }
        ready_targets = [
            self.targets[name]
            for name in self.targets
            if statuses[name] is Status.LOADED
        ]
        run_concurrently(
            self.exchange.spark,
            [partial(self._write, target) for target in ready_targets],
        )
        return statuses

    def audit(self, streams: Sequence[StreamSpec]) -> None:
        """Record in the control log what ``write_targets`` loaded for these streams.

        Also covers rows that earlier runs appended but could not audit.
        """
        if not streams:
            return
        load_metrics = list(map(self._loaded, streams))
        appended_specs = [
            spec for spec in streams if self._notes.get(f"appended_{spec.target}")
        ]
        for spec in appended_specs:
            for prior_run_time in map(
                datetime.fromisoformat, self._appended_before(spec)["unaudited"]
            ):
                record = RunRecord(self.exchange.warehouse, prior_run_time)
                saved_metrics = record.rows(f"loaded_{spec.target}")
                load_metrics.append(
                    saved_metrics or self._measure(spec, prior_run_time, None)
                )
        self._audit("streams", union_by_name(load_metrics))
        for spec in appended_specs:
            self._step(f"audited_{spec.target}", partial(self._note_appended, spec, []))

    def control_check(self) -> ControlCheck:
        """Check that the control log retained all entries of the latest delivery."""
        self.merge_control_rows()
        check = partial(
            control_check, self._waiting(CONTROL_STREAM), self._logged_control_rows()
        )
        return ControlCheck(*self._step("control_check", check))

    def input_check(self) -> DataFrame:
        """Return input check results for every packet found in the run's streams."""
        return input_check(self._ledger())

    def output_check(self) -> DataFrame:
        """Return output check results for every delivery loaded by ``write_targets``."""
        load_metrics = union_by_name(map(self._loaded, self.streams))
        return self._keep(
            "output_check", lambda: output_check(load_metrics, self._ledger())
        )

    def summary(self, statuses: Mapping[str, Status]) -> DataFrame:
        """Return each stream's status and target summary, both overall and for this run."""
        summaries = {}
        for spec in self.streams:
            summary_df = summarise_target(
                self.exchange.target_rows(spec), self.run_time
            )
            status = F.lit(statuses[spec.name].value).alias("status")
            summaries[spec.name] = summary_df.select(
                "scope", status, *summary_df.columns[1:]
            )
        return union_with_source_label(summaries, "wf_name")

    def _waiting(self, stream: str | None = None, after_drop: int = 0) -> DataFrame:
        return self.exchange.source.read(stream, self._last_drop, after_drop)

    def _row_counts(self) -> DataFrame:
        """Count all pending rows in a single scan shared by the checks and the profile."""
        return self._keep("row_counts", lambda: count_envelope_rows(self._waiting()))

    def _ledger(self) -> DataFrame:
        """Reconcile counts against the control log (full run) or the source (standalone load)."""

        def reconcile() -> DataFrame:
            if self._notes.get("merge_control_rows"):
                actual_df = filter_by_stream(self._row_counts(), *self._names)
                expected_df = get_logged_announcements(
                    self.exchange.log.table.read_near(actual_df)
                )
            else:
                actual_df = count_envelope_rows(
                    union_by_name(map(self._waiting, self._names))
                )
                expected_df = get_announcements(self._waiting(CONTROL_STREAM))
            return reconcile_counts(
                actual_df,
                filter_by_stream(expected_df, *self._names),
                with_missing=True,
            )

        return self._keep("ledger", reconcile)

    def _route(self) -> dict[str, Status]:
        """Derive each stream's status from its input check; ``LOADED`` means ready to load."""
        unchecked_streams = [spec.name for spec in self.streams if not spec.check_input]
        can_load = F.bool_and("is_ok") | F.col("wf_name").isin(*unchecked_streams)
        results = (
            self.input_check().groupBy("wf_name").agg(can_load).take(len(self.streams))
        )
        statuses = {
            name: Status.LOADED if ok else Status.INPUT_FAILED for name, ok in results
        }
        return {name: statuses.get(name, Status.ABSENT) for name in self._names}

    def _write(self, target: TargetTable) -> None:
        spec = target.spec
        is_append = target.spec.mode is LoadMode.APPEND
        # Previously appended rows may remain in the source and must not be appended again.
        append_state = self._appended_before(spec) if is_append else _EMPTY_APPEND_STATE

        def load() -> Folders:
            parsed_df = parse_envelopes(
                self._waiting(spec.name, append_state["drop"]),
                spec.fields,
                self.run_time,
            )
            partitions = target.load(parsed_df, again=self._resumed)
            if is_append:
                self._note_appended(
                    spec, [*append_state["unaudited"], self.run_time.isoformat()]
                )
            return partitions

        partitions = self._step(f"write_{spec.target}", load)
        self._keep(
            f"loaded_{spec.target}",
            partial(self._measure, spec, self.run_time, partitions),
        )

    def _appended_before(self, spec: StreamSpec) -> dict:
        state_store = self.targets[spec.name].table.notes
        read_state = partial(state_store.latest, "appended", _EMPTY_APPEND_STATE)
        return self._step(f"appended_{spec.target}", read_state)

    def _note_appended(self, spec: StreamSpec, unaudited_runs: list[str]) -> None:
        state_store = self.targets[spec.name].table.notes
        last_drop = max(
            self._last_drop, state_store.latest("appended", _EMPTY_APPEND_STATE)["drop"]
        )
        state_store.update("appended", {"drop": last_drop, "unaudited": unaudited_runs})

    def _measure(
        self, spec: StreamSpec, run_time: datetime, partitions: Folders
    ) -> DataFrame:
        return measure_loaded(
            self.targets[spec.name].loaded_at(run_time, partitions), spec.name
        )

    def _loaded(self, spec: StreamSpec) -> DataFrame:
        """Return a stream's per-packet load metrics; empty if this run has not written it."""
        return self.record.rows(f"loaded_{spec.target}") or measure_loaded(
            create_local_dataframe(self.exchange.spark, [], spec.schema), spec.name
        )

    def _logged_control_rows(self) -> DataFrame:
        def compute_metrics() -> DataFrame:
            logged_df = self.exchange.log.received_at(
                self.run_time, self._waiting(CONTROL_STREAM)
            )
            return measure_loaded(logged_df, CONTROL_STREAM)

        return self._keep("logged_control_rows", compute_metrics)

    def _failed_outputs(self, written_specs: Sequence[StreamSpec]) -> list[str]:
        checks = filter_by_stream(
            self.output_check(), *[s.name for s in written_specs if s.check_output]
        )
        failures = checks.filter(F.col("is_newest") & ~F.col("is_ok")).take(
            len(written_specs)
        )
        return [row.wf_name for row in failures]

    def _audit(self, step_suffix: str, load_metrics: DataFrame) -> None:
        audit_df = build_audit_rows(load_metrics, time.monotonic() - self._started)
        self._step(
            f"audit_{step_suffix}",
            lambda: self.exchange.log.record(audit_df, again=self._resumed),
        )

    def _release(self, step_suffix: str, streams: list[str]) -> None:
        release = partial(self.exchange.source.release, streams, self._last_drop)
        self._step(f"release_{step_suffix}", release)

    def _keep(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Materialize a DataFrame once per run and read it back from the run record."""
        self._step(name, lambda: self.record.store(name, compute()))
        return self.record.rows(name)

    def _step(self, name: str, action: Callable[[], T]) -> T:
        """Run ``action`` and checkpoint its result, or return the already checkpointed result."""
        if checkpoint := self._notes.get(name):
            return checkpoint["result"]
        if self._notes.get("begun") is None:
            self._notes.put(
                "begun", {"last_drop": self._last_drop, "streams": self._names}
            )
        try:
            result = self._notes.once(name, action)
        except BaseException:
            # The caller may retry on this instance, and the step may already have written rows.
            self._resumed = True
            raise
        logger.info("run %s: %s done", self.run_time, name)
        if self._after_step:
            self._after_step(name)
        return result


def run_import(
    exchange: Exchange, streams: Sequence[StreamSpec], run_time: datetime
) -> DataFrame:
    """Run or resume an import of the exchange's pending rows, and summarize the targets."""
    run = ImportRun(exchange, streams, run_time)
    return run.summary(run.run())
