"""The command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from itertools import chain
from pathlib import Path

from pyspark.sql import SparkSession

from daybook.operators.participants import Participants
from daybook.privacy.withdrawal import (
    erase_participants,
    obsolete_paths,
    store_snapshot,
)
from daybook.registry import jobs
from daybook.reports.jobs import publish_reports, refresh_reports
from daybook.reports.ledger import DEFAULT_BATCH_SIZE, open_ledger, run_roster
from daybook.reports.pages import PageStyle
from daybook.reports.records import ReportSettings
from daybook.reports.store import ReportStore
from daybook.session import build_session
from daybook.sources.capture import capture_changes
from daybook.sources.database import Database, extract_database
from daybook.sources.delimited import load_exports
from daybook.sources.merges import CurrentReadings, CurrentSurveys
from daybook.sources.schemas import SourceError
from daybook.sources.study import read_study
from daybook.sources.tables import replace_table

PASSWORD_ENV_VAR = "DAYBOOK_DB_PASSWORD"


def _get_report_options(
    args: argparse.Namespace,
) -> tuple[ReportSettings, PageStyle | None]:
    """The reports' settings, and the style of their pages if any are asked for."""
    style = PageStyle(
        args.font, args.font_size, args.dashed, args.scrollable, args.byline, args.date
    )
    return ReportSettings(args.title, args.file_name), style if args.html else None


def _build_database_config(args: argparse.Namespace) -> Database:
    if args.credentials:
        database = Database.mysql(**json.loads(args.credentials.read_text()))
    else:
        database = Database(args.url, args.user, os.environ.get(PASSWORD_ENV_VAR))
    return replace(database, connections_per_table=args.connections)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _print_obsolete_paths(spark: SparkSession, output: str) -> None:
    for row in obsolete_paths(spark, output).toLocalIterator():
        print(row.path)


def _publish_reports(
    spark: SparkSession, args: argparse.Namespace, roster: Participants | None
) -> int:
    records = publish_reports(
        spark, args.source, args.output, roster, *_get_report_options(args)
    )
    return records.filter("chunk = 0").count()


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the report of every roster participant."""
    roster = None
    if args.roster:
        roster = spark.read.text(args.roster).toDF("pId").filter("pId != ''")
    print(f"published {_publish_reports(spark, args, roster)} reports in {args.output}")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the report of one participant."""
    if not _publish_reports(spark, args, [args.participant]):
        raise SourceError(
            f"participant {args.participant!r} has a phase listed more than once"
        )
    print(f"published the report of {args.participant!r} in {args.output}")


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the roster in batches, carrying on where an earlier run stopped."""
    run_roster(
        spark,
        args.source,
        args.output,
        args.batch_size,
        args.max_batches,
        *_get_report_options(args),
    )
    open_ledger(spark, args.output).read().groupBy("run_no", "status").count().show()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the reports of participants with new or late rows."""
    overview = refresh_reports(
        spark, args.source, args.output, *_get_report_options(args)
    )
    overview.groupBy("revision").count().show()


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one participant's stored report as JSON."""
    pieces = ReportStore(spark, args.output).fetch(args.participant)
    opening = next(pieces, None)
    if opening is None:
        raise SourceError(f"no report of {args.participant!r} in {args.output}")
    sys.stdout.writelines(chain([opening], pieces, ["\n"]))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Gather the current reports in one edition, and print the paths no longer needed."""
    ReportStore(spark, args.output).table.compact()
    _print_obsolete_paths(spark, args.output)


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a copy of the study beside the reports, without anyone erased from there."""
    store_snapshot(spark, args.source, args.output)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take out everyone who withdrew consent, and print the paths that must now be deleted."""
    erase_participants(spark, read_study(spark, args.source).withdrawals, args.output)
    _print_obsolete_paths(spark, args.output)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the study tables from a database into a snapshot."""
    stamp = _utc_now() if args.stamp else None
    extract_database(spark, _build_database_config(args), args.output, stamp).show(
        50, truncate=False
    )


def _capture(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a snapshot current from a source without arrival times, stamping its new rows."""
    changes = capture_changes(
        spark,
        args.files or _build_database_config(args),
        args.at or _utc_now(),
        args.output,
    )
    changes.groupBy("table_name").sum().show(truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV exports of the study tables into a snapshot."""
    load_exports(spark, args.exports, args.output, args.delimiter).show(truncate=False)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of surveys and readings into the stored tables of current ones."""
    batch = read_study(spark, args.source)
    CurrentSurveys(spark, args.output).merge(batch.responses, args.batch)
    CurrentReadings(spark, args.output).merge(batch.readings, args.batch)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job by name and store its result in <output>/<job>."""
    job = jobs()[args.job]
    folder = f"{args.output}/{args.job}"
    keeps_files = "output" in inspect.signature(job).parameters
    result = job(
        spark, args.source, **({"output": f"{folder}/files"} if keeps_files else {})
    )
    replace_table(result, folder).show(10)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="daybook", description="Diary and wearable study jobs."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that can be run by name.")

    def command(action: Callable, reads_study: bool = True) -> argparse.ArgumentParser:
        options = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        options.set_defaults(action=action)
        if reads_study:
            options.add_argument(
                "--source", required=True, help="folder of Parquet tables"
            )
        options.add_argument(
            "--output", required=True, help="folder that holds the results"
        )
        options.add_argument(
            "--master", help="Spark master, unless spark-submit supplies it"
        )
        return options

    reports = command(_reports)
    report = command(_report)
    resume = command(_resume)
    reports.add_argument("--roster", help="text file with one id per line")
    report.add_argument("participant")
    resume.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    resume.add_argument("--max-batches", type=int, help="stop after this many batches")
    for options in (reports, report, resume, command(_refresh)):
        options.add_argument(
            "--title", default=ReportSettings.title, help="%%s is the participant"
        )
        options.add_argument(
            "--file-name", default=ReportSettings.output_name, help="likewise"
        )
        options.add_argument(
            "--html", action="store_true", help="also write HTML pages"
        )
        options.add_argument(
            "--byline", default="", help="the author, shown under the title"
        )
        options.add_argument("--date", type=date.fromisoformat, default=date.today())
        options.add_argument("--font", default=PageStyle.font)
        options.add_argument("--font-size", type=int, default=PageStyle.font_size)
        options.add_argument(
            "--dashed", action="store_true", help="dashed lines between rows"
        )
        options.add_argument(
            "--scrollable", action="store_true", help="tables of fixed height"
        )

    command(_fetch, reads_study=False).add_argument("participant")
    command(_compact, reads_study=False)
    command(_snapshot)
    command(_erase)

    extract = command(_extract, reads_study=False)
    capture = command(_capture, reads_study=False)
    for options in (extract, capture):
        address = options.add_mutually_exclusive_group(required=True)
        address.add_argument("--url", help="JDBC URL")
        address.add_argument(
            "--credentials", type=Path, help="JSON with a MySQL address and login"
        )
        if options is capture:
            address.add_argument("--files", help="folder of Parquet tables")
        options.add_argument(
            "--user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
        )
        options.add_argument(
            "--connections", type=int, default=Database.connections_per_table
        )
    extract.add_argument(
        "--stamp", action="store_true", help="set a missing receivedAt to now"
    )
    capture.add_argument(
        "--at", type=datetime.fromisoformat, help="the pull's time in UTC"
    )
    load = command(_load, reads_study=False)
    load.add_argument("--exports", required=True, help="folder of <table>.csv exports")
    load.add_argument("--delimiter", default=",")
    command(_merge).add_argument(
        "batch", help="a name that stays the same when a batch is rerun"
    )
    command(_run).add_argument("job", choices=jobs(), metavar="JOB")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(jobs().items()):
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except SourceError as error:
        print(f"daybook: {error}", file=sys.stderr)
        return 1
    return 0
