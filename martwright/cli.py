"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from martwright.cleansing.steps import clean_strict
from martwright.errors import InputError
from martwright.marts.export import STATISTICS
from martwright.operators.checks import checks_from_config, count_failures
from martwright.plans.mart_job import run_mart_job
from martwright.plans.mart_refresh import follow_staging
from martwright.plans.quality_job import (
    read_report_overview,
    refresh_quality,
    run_quality_job,
)
from martwright.plans.staging_job import merge_into_staging
from martwright.plans.warehouse_job import STAGES, WarehouseJob
from martwright.quality.rules import RuleBook, retail_rules
from martwright.registry import all_queries
from martwright.session import build_session
from martwright.sources.dialects import (
    LATIN_1,
    UTF_8,
    Dialect,
    QuotedDialect,
    RawDialect,
)
from martwright.sources.folder import MANIFEST
from martwright.sources.tables import LINES
from martwright.storage.datasets import write_dataset
from martwright.storage.scratch import OUTPUT_SETTING
from martwright.storage.store import TableStore
from martwright.streaming.ingest import start_ingest
from martwright.warehouse.merge import (
    QUARANTINED_SALES,
    merge_warehouse,
    initialize_warehouse,
)
from martwright.warehouse.schema import read_tables

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_READERS = {dialect.name: dialect for dialect in (QuotedDialect, RawDialect)}
_SHOW_MAX_ROWS = 40
_SHOW_TRUNCATE_WIDTH = 60


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and show its result.

    The exit status is 2 if the input is unusable, or if Spark cannot find a table or column.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    try:
        result = args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (InputError, AnalysisException) as error:
        print(f"martwright: {str(error).splitlines()[0]}", file=sys.stderr)
        return 2
    if result is not None:
        result.show(_SHOW_MAX_ROWS, _SHOW_TRUNCATE_WIDTH)
    return 0


def quality(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check a folder of order files and write the three quality reports."""
    if args.findings:
        store = TableStore(spark, args.findings)
        refresh_quality(
            store, args.input, args.output, _build_dialect(args), _build_rule_set(args)
        )
    else:
        run_quality_job(
            spark, args.input, args.output, _build_dialect(args), _build_rule_set(args)
        )
    return read_report_overview(spark, args.output)


def marts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cleanse a folder of order files and export the eight marts. Finishes a stopped run."""
    options = {
        "full_key": args.full_key,
        "repair": args.repair,
        "date_formats": args.date_format,
    }
    run_mart_job(spark, args.input, args.output, _build_dialect(args), **options)
    return STATISTICS.read(spark, args.output)


def warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Write reports and marts, then load and audit the warehouse. Finishes a stopped run."""
    job = WarehouseJob(
        spark,
        args.input,
        args.output,
        args.prefix,
        _build_dialect(args),
        _build_rule_set(args),
        args.text_ids,
    )
    job.run(args.until)
    return job.count_outputs() if args.until == STAGES[-1] else None


def stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the new and changed files of a folder into a staging store."""
    store = TableStore(spark, args.output)
    merge_into_staging(store, args.input, _build_dialect(args))
    return store.read(MANIFEST).groupBy("status").count()


def watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the files that arrive in a folder to a staging store, each exactly once."""
    query = start_ingest(
        spark, args.input, args.output, _build_dialect(args), interval=args.interval
    )
    query.awaitTermination()
    return TableStore(spark, args.output).read(MANIFEST).groupBy("status").count()


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry the newly staged and the re-exported files into a store of marts."""
    follow_staging(
        TableStore(spark, args.output),
        TableStore(spark, args.staging),
        args.date_format,
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the staged lines into all nine tables of a warehouse, and count the sales set aside."""
    store = TableStore(spark, args.output)
    lines = TableStore(spark, args.staging).read(LINES)
    if args.start_from and not store.version:
        initialize_warehouse(store, read_tables(spark, args.start_from))
    merge_warehouse(store, clean_strict(lines, args.date_format, reread=True))
    return store.read(QUARANTINED_SALES).groupBy("absent_parents").count()


def check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the rows of any Parquet table that fail the rules in a JSON file."""
    try:
        config = json.loads(Path(args.rules).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise InputError(f"Cannot read the rules in {args.rules}: {error}") from error
    return count_failures(spark.read.parquet(args.table), checks_from_config(config))


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query on the tables of a data folder."""
    queries = all_queries()
    if args.name not in queries:
        raise InputError(
            f"There is no query {args.name}. Choose from {', '.join(sorted(queries))}"
        )
    if not args.output:
        return queries[args.name](spark, args.data)
    spark.conf.set(OUTPUT_SETTING, args.output)
    try:
        return write_dataset(
            queries[args.name](spark, args.data), args.output, args.name
        )
    finally:
        spark.conf.unset(OUTPUT_SETTING)


def _build_dialect(args: argparse.Namespace) -> Dialect:
    return _READERS[args.reader](args.separator, args.encoding)


def _build_rule_set(args: argparse.Namespace) -> RuleBook:
    return retail_rules(
        compare_parsed_dates=args.compare_parsed_dates,
        conflicts_across_files=args.conflicts_across_files,
        list_invalid_dates=args.list_invalid_dates,
        date_formats=args.date_format,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright")
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; omit under spark-submit"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> argparse.ArgumentParser:
        sub = subcommands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        return sub

    sub = _add_rule_options(_add_io_options(add(quality)))
    sub.add_argument(
        "--findings", help="store of earlier findings; check only what has changed"
    )

    sub = _add_date_format_options(_add_io_options(add(marts), reader=RawDialect.name))
    sub.add_argument(
        "--full-key", action="store_true", help="one fact row per line, safe to sum"
    )
    sub.add_argument(
        "--repair", action="store_true", help="first apply and log mechanical fixes"
    )

    sub = _add_rule_options(_add_io_options(add(warehouse)))
    sub.add_argument(
        "--prefix", default="retail", help="start of the namespaces' names"
    )
    sub.add_argument(
        "--text-ids", action="store_true", help="declare the senders' ids as text"
    )
    sub.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="stop after this stage"
    )

    _add_io_options(add(stage))

    sub = _add_io_options(add(watch))
    sub.add_argument(
        "--interval", help="keep watching, and look this often, such as '1 minute'"
    )

    sub = _add_date_format_options(add(refresh))
    sub.add_argument("staging", help="store written by the stage or watch command")
    sub.add_argument("output", help="store of marts")

    sub = _add_date_format_options(add(merge))
    sub.add_argument("staging", help="store written by the stage or watch command")
    sub.add_argument("output", help="store of the warehouse's tables")
    sub.add_argument(
        "--start-from",
        help="folder of the nine tables as NAME.parquet, for a new store",
    )

    sub = add(check)
    sub.add_argument("table")
    sub.add_argument("rules")

    sub = add(query)
    sub.add_argument("name", help="such as row_findings")
    sub.add_argument("data", help="folder that holds each table as NAME.parquet")
    sub.add_argument(
        "--output", help="folder for the whole result, and all else the query writes"
    )
    return parser


def _add_io_options(
    parser: argparse.ArgumentParser, reader: str = QuotedDialect.name
) -> argparse.ArgumentParser:
    parser.add_argument("input", help="folder of order files")
    parser.add_argument("output", help="folder to write into")
    parser.add_argument(
        "--reader", choices=_READERS, default=reader, help=f"default: {reader}"
    )
    parser.add_argument("--separator", default=Dialect.separator)
    parser.add_argument("--encoding", choices=(UTF_8, LATIN_1), default=UTF_8)
    return parser


def _add_date_format_options(
    parser: argparse.ArgumentParser,
) -> argparse.ArgumentParser:
    parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="date pattern, repeatable; default: yyyy-MM-dd and M/d/yyyy",
    )
    return parser


def _add_rule_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    for option, effect in {
        "--compare-parsed-dates": "compare ship and order dates as dates, not as text",
        "--conflicts-across-files": "look for a name's second id in all files",
        "--list-invalid-dates": "report unreadable order dates row by row",
    }.items():
        parser.add_argument(option, action="store_true", help=effect)
    return _add_date_format_options(parser)
