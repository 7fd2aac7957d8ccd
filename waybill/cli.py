"""Commands for a scheduler to run. They exit with 1 if a check failed, and 2 if misdeclared."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.config import read_config
from waybill.errors import DefinitionError
from waybill.model import OWN_TABLES, StreamSpec, format_run_name
from waybill.operators.csv_lines import infer_columns
from waybill.plans import tabular
from waybill.plans.exchange import Exchange
from waybill.plans.gates import judge_batch
from waybill.plans.import_run import ImportRun
from waybill.quality.gate import get_failed_checks
from waybill.sources.text_files import read_lines

MAX_DISPLAY_ROWS = 200


def _run_land(
    exchange: Exchange, streams: Sequence[StreamSpec], given: argparse.Namespace
) -> bool:
    exchange.land_files(given.path, given.drop or given.path)
    return True


def _run_check(
    exchange: Exchange, streams: Sequence[StreamSpec], given: argparse.Namespace
) -> bool:
    report_path = exchange.warehouse.path("gates", format_run_name(given.run_time))
    results_df = judge_batch(
        exchange.source.read(), [spec.name for spec in streams], report_path
    )
    _show(results_df)
    print(f"The check rows are in {report_path}")
    return get_failed_checks(results_df, "passed").isEmpty()


def _run_import(
    exchange: Exchange, streams: Sequence[StreamSpec], given: argparse.Namespace
) -> bool:
    if not streams:
        raise DefinitionError(f"{given.config} declares no stream to import")
    run = ImportRun(exchange, streams, given.run_time)
    statuses = run.run()
    _show(run.summary(statuses))
    return not any(status.is_failure for status in statuses.values())


def _run_load_csv(
    exchange: Exchange, streams: Sequence[StreamSpec], given: argparse.Namespace
) -> bool:
    if given.table.lower() in [*OWN_TABLES, *[spec.target.lower() for spec in streams]]:
        raise DefinitionError(f"{given.table} is one of the exchange's tables")
    lines_df, columns = read_lines(exchange.spark, given.path), dict(given.columns)
    if not all(columns.values()):
        inferred = infer_columns(lines_df, list(columns))
        columns = {
            name: declared or inferred[name] for name, declared in columns.items()
        }
    target_args = (exchange.warehouse, given.table, given.run_time)
    if given.group or given.aggregate:
        result = tabular.load_aggregates(
            lines_df, columns, given.group, dict(given.aggregate), *target_args
        )
    else:
        result = tabular.load_rows(lines_df, columns, *target_args)
    print(
        f"{result.table.read().count()} rows loaded, {result.rejected_cnt} lines set aside"
    )
    return True


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waybill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument("config", help="TOML file that defines the exchange")
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(UTC).replace(microsecond=0, tzinfo=None),
            help="time that stamps the rows and names the run (default: now, in UTC)",
        )
        return subparser

    land_parser = add_command(
        "land", _run_land, "land envelope CSV files in the source"
    )
    land_parser.add_argument("path", help="a file or a folder of files")
    land_parser.add_argument(
        "--drop", help="name under which each lands only once (default: the path)"
    )

    add_command(
        "check", _run_check, "judge what waits in the source without changing it"
    )
    add_command(
        "import",
        _run_import,
        "import what waits; give an earlier run time to resume that run",
    )

    load_parser = add_command(
        "load-csv", _run_load_csv, "replace a table with the rows or sums of CSV files"
    )
    load_parser.add_argument(
        "path", help="a file or a folder of files, each with a header"
    )
    load_parser.add_argument("table")
    load_parser.add_argument(
        "--columns",
        type=_parse_key_value,
        nargs="+",
        required=True,
        metavar="NAME[=TYPE]",
    )
    load_parser.add_argument("--group", nargs="+", default=[], metavar="NAME")
    load_parser.add_argument(
        "--aggregate", type=_parse_key_value, nargs="+", default=[], metavar="NAME=HOW"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        config = read_config(args.config)
        spark = SparkSession.builder.appName("waybill").getOrCreate()
        exchange = Exchange(spark, config.database, config.location)
        return 0 if args.action(exchange, config.streams, args) else 1
    except DefinitionError as error:
        parser.error(str(error))
