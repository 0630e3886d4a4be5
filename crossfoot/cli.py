"""Ingest mailed feeds and reconcile the ledger, loyalty and partner feeds."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from crossfoot.catalog import QUERIES
from crossfoot.errors import RefusalError
from crossfoot.plans.mail.ingest import ingest_feed, run_searches
from crossfoot.plans.mail.landing import land_mail
from crossfoot.plans.mail.reprocessing import rebuild_feeds
from crossfoot.plans.report.bundle import Report
from crossfoot.plans.report.wording import EXPORT_HEADER
from crossfoot.session import build_session
from crossfoot.sinks.files import FORMAT_OPTIONS, replace_table
from crossfoot.sources.feeds import read_feeds, read_source_names, stream_feeds
from crossfoot.sources.mailbox import read_message_files, read_messages, stream_messages
from crossfoot.sources.matcher_export import read_export
from crossfoot.sources.tables import read_table
from crossfoot.streaming import (
    billing,
    hourly_volume,
    latest_mail,
    live_summary,
    mail_feed,
)

log = logging.getLogger("crossfoot")

Arguments = argparse.Namespace


def _build_report(spark: SparkSession, args: Arguments) -> Report:
    return Report(spark, args.output, args.format, args.summary, args.strict)


def _load_messages(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.message_files:
        return read_message_files(spark, args.message_files)
    return read_messages(spark, args.data)


def daily(spark: SparkSession, args: Arguments) -> int:
    """Replace the report of one statement date."""
    feeds = read_feeds(spark, args.data)
    source_names = read_source_names(spark, args.data)
    _build_report(spark, args).run_day(args.date, feeds, source_names)
    return 0


def backfill(spark: SparkSession, args: Arguments) -> int:
    """Replace the reports of all statement dates."""
    feeds = read_feeds(spark, args.data)
    source_names = read_source_names(spark, args.data)
    _build_report(spark, args).run_all(feeds, source_names, args.run_id)
    return 0


def export(spark: SparkSession, args: Arguments) -> int:
    """Replace the reports of all dates in an export of the upstream matcher."""
    feeds = read_export(spark, args.export)
    source_names = read_source_names(spark, args.data)
    replace(_build_report(spark, args), headers=EXPORT_HEADER).run_all(
        feeds, source_names
    )
    return 0


def land(spark: SparkSession, args: Arguments) -> int:
    """Add the attachments and subjects of all mail to a store."""
    land_mail(_load_messages(spark, args), args.output)
    return 0


def reprocess(spark: SparkSession, args: Arguments) -> int:
    """Rebuild all configured feeds from a store, without the mail. Fails if any is not written."""
    configured = read_table(spark, args.data, "mail_searches")
    return 1 if rebuild_feeds(args.store, configured, args.output).refused else 0


def ingest(spark: SparkSession, args: Arguments) -> int:
    """Combine the files mailed under one subject. Fails if there is no table among them."""
    options = {
        "mode": args.mode,
        "banner_rows": args.banner_rows,
        "on_error": args.on_error,
    }
    feed = ingest_feed(
        _load_messages(spark, args),
        args.subject,
        args.output,
        args.file_name,
        **options,
    )
    return 0 if feed.header else 1


def searches(spark: SparkSession, args: Arguments) -> int:
    """Run all configured mail searches. Fails if any met a bad file or could not be written."""
    configured = read_table(spark, args.data, "mail_searches")
    runs = run_searches(_load_messages(spark, args), configured, args.output)
    shown = runs.outcomes.drop("header", "output_path", "output_file_name")
    shown.orderBy("search_id").show(1000, truncate=False)
    return (
        0 if not runs.refused and shown.filter("outcome LIKE 'bad%'").isEmpty() else 1
    )


def stream(spark: SparkSession, args: Arguments) -> int:
    """Bring a stored table up to date with new files, once or continuously."""
    batch_size = {"max_bytes_per_batch": args.max_bytes_per_batch}

    def feeds(*names: str) -> dict[str, DataFrame]:
        return stream_feeds(spark, args.data, *names, **batch_size)

    def messages() -> DataFrame:
        if args.message_files:
            return read_message_files(spark, args.message_files, streaming=True)
        return stream_messages(spark, args.data, **batch_size)

    target = (args.output, args.interval)
    match args.job:
        case "mail-feed":
            running = mail_feed.start(messages(), *target)
        case "latest-mail":
            configured = read_table(spark, args.data, "mail_searches")
            running = latest_mail.start(messages(), configured, *target)
        case "summary":
            running = live_summary.start(feeds(), *target)
        case "billing":
            running = billing.start(feeds("loyalty", "partner"), *target)
        case _:
            running = hourly_volume.start(feeds("loyalty"), *target)
    running.awaitTermination()
    return 0


def query(spark: SparkSession, args: Arguments) -> int:
    """Run any query, and show the start of its result or write all of it."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        replace_table(result, args.output, args.format)
    else:
        result.show(truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crossfoot", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the queries.").set_defaults(run=None)

    def command(
        run: Callable[[SparkSession, Arguments], int],
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        options.add_argument("--data", required=True, help="folder of the input tables")
        options.add_argument(
            "--output", required=run is not query, help="folder to write to"
        )
        if run in (daily, backfill, export, query):
            options.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
        if run in (daily, backfill, export):
            options.add_argument(
                "--summary", choices=("classic", "total"), default="classic"
            )
            options.add_argument(
                "--strict", action="store_true", help="fail on any invalid row"
            )
        if run in (ingest, searches, land, stream):
            options.add_argument(
                "--message-files", help="take the mail from this folder of files"
            )
        return options

    command(daily).add_argument("--date", required=True, type=dt.date.fromisoformat)
    command(backfill).add_argument(
        "--run-id", help="give the same id again to resume after a stop"
    )
    command(export).add_argument(
        "--export", required=True, help="folder of the exported tables"
    )
    command(searches)
    command(land)
    command(reprocess).add_argument(
        "--store", required=True, help="the output of 'land'"
    )
    command(query).add_argument("name", choices=QUERIES, metavar="name")

    options = command(ingest)
    options.add_argument(
        "--subject", required=True, help="text that the subject must contain"
    )
    options.add_argument("--file-name", default="combined.csv")
    options.add_argument("--mode", choices=("all", "latest"))
    options.add_argument(
        "--banner-rows", type=int, help="rows above the header of XLSX files"
    )
    options.add_argument("--on-error", choices=("skip", "fail"), default="skip")

    options = command(stream)
    jobs = ("mail-feed", "latest-mail", "summary", "billing", "hourly")
    options.add_argument("job", choices=jobs)
    options.add_argument(
        "--interval", help="keep running, with a batch every, say, '5 minutes'"
    )
    options.add_argument("--max-bytes-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, function in QUERIES.items():
            print(f"{name:31}{function.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(), args)
    except RefusalError as refusal:
        log.error("%s", refusal)
        return 1
