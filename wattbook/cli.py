"""The command line: one subcommand per job, for cron or any other scheduler to call."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc_nulls_first

from wattbook.audits.series import MAX_LAG_MINUTES, check_freshness
from wattbook.feeds import FEEDS, FIRST_DAY, Feed
from wattbook.operators.manifest import FIRST_FILE, Days, PickRule
from wattbook.plans.backfill import backfill_by_month
from wattbook.plans.daily import publish_stored_days, store_days
from wattbook.plans.maintenance import (
    import_files,
    promote_staged,
    repartition_by_calendar_month,
    repair_files,
)
from wattbook.plans.publish import Publication, publish, publish_last_day
from wattbook.queries import (
    analytics,
    files,
    publishing,
    quality,
    steps,
    streams,
    transforms,
)
from wattbook.scratch import materialize_with_metrics
from wattbook.session import build_session
from wattbook.sinks.gzip_csv import write_gzip_csv
from wattbook.sinks.price_table import PriceTable
from wattbook.sinks.table import MARKET_BUCKETS
from wattbook.sources.monthly_files import read_published_prices
from wattbook.sources.reports import list_reports
from wattbook.streaming.ingest import ReportIngest

log = logging.getLogger(__name__)

QUERIES = {
    name: function
    for module in (analytics, files, publishing, quality, steps, streams, transforms)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _get_feeds(args: Namespace) -> list[Feed]:
    return [feed for feed in FEEDS if feed.name in args.feeds]


def _get_days(args: Namespace) -> Days:
    return Days.of(args.days) if args.days else Days(args.first, args.last)


def _get_pick_rule(args: Namespace) -> PickRule:
    return PickRule(args.lag_days, args.all_files)


def _list_input_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    return list_reports(spark, args.input, _get_feeds(args), args.market)


def _save_run_summary(run: Publication, args: Namespace) -> None:
    log.info(
        "read %d rows, wrote %d monthly files",
        run.load.n_rows,
        run.merge.files().count(),
    )
    if args.account:
        run.save(args.account)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Merge the reports of some days, or of all, into the monthly files."""
    reports = _list_input_reports(spark, args)
    options = {"rule": _get_pick_rule(args), "strict": args.strict}
    _save_run_summary(
        publish(
            spark, reports, args.output, _get_feeds(args), _get_days(args), **options
        ),
        args,
    )


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Publish the day that has just ended."""
    reports = _list_input_reports(spark, args)
    options = {"rule": _get_pick_rule(args), "strict": args.strict}
    run = publish_last_day(
        spark, reports, args.output, args.at, _get_feeds(args), **options
    )
    _save_run_summary(run, args)


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Store each day's report in a daily table, one table per feed."""
    reports = _list_input_reports(spark, args)
    options = {"rule": _get_pick_rule(args), "strict": args.strict}
    for feed in _get_feeds(args):
        store_days(
            spark,
            reports,
            f"{args.tables}/{feed.name}",
            feed,
            _get_days(args),
            **options,
        )


def _monthly(spark: SparkSession, args: Namespace) -> None:
    """Merge the days that the daily command has stored into the monthly files."""
    merge = publish_stored_days(
        spark, args.tables, args.output, _get_feeds(args), args.months
    )
    log.info("wrote %d monthly files", merge.files().count())


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Fill the price table month by month; run it again to go on after a stop."""
    left = backfill_by_month(
        spark,
        _list_input_reports(spark, args),
        PriceTable(spark, args.table, args.buckets),
        args.progress,
        _get_feeds(args),
        _get_days(args),
        rule=_get_pick_rule(args),
        strict=args.strict,
        max_months=args.max_months,
    )
    log.info("months left: %s", ", ".join(left) or "none")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Fold the reports that are new since the last call into the monthly files."""
    job = ReportIngest(spark, args.progress, args.output, args.buckets)
    job.catch_up(job.watch(args.input, args.market))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the monthly files that have repeated or unsorted rows."""
    log.info(
        "rewrote %d files", repair_files(spark, args.output).filter("rewritten").count()
    )


def _promote(spark: SparkSession, args: Namespace) -> None:
    """Copy staged monthly files to their published keys."""
    promoted, _ = promote_staged(spark, args.output)
    log.info("promoted %d files", promoted.count())


def _import(spark: SparkSession, args: Namespace) -> None:
    """Merge the monthly files into the price table."""
    import_files(args.output, PriceTable(spark, args.table, args.buckets))


def _freshness(spark: SparkSession, args: Namespace) -> None:
    """Fail if any published series lags behind the latest midnight."""
    report = check_freshness(
        read_published_prices(spark, args.output), args.at, args.max_lag_minutes
    )
    stale, found = materialize_with_metrics(report.filter("stale"), count=count("*"))
    if found["count"]:
        stale.orderBy(desc_nulls_first("lag_minutes")).show(truncate=False)
        raise SystemExit(f"{found['count']} series are stale")


def _refile(spark: SparkSession, args: Namespace) -> None:
    """Move the rows of the price table to the month of their own hour."""
    repartition_by_calendar_month(PriceTable(spark, args.table))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the price table as a folder of gzip CSV, in place of the previous export."""
    write_gzip_csv(PriceTable(spark, args.table).read(), args.target)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a dataset, and show or save its result."""
    result = QUERIES[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


_PATH_HELP = {
    "input": "root of the report files, with a folder per market",
    "output": "root of the monthly files",
    "table": "folder of the price table",
    "tables": "folder of the daily tables",
    "progress": "folder in which the job keeps its progress",
    "target": "folder of the export",
    "data": "folder of the dataset's Parquet tables",
}
_MARKET_HELP = "the input root is the bucket of this one market"


def _build_feed_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    names = [feed.name for feed in FEEDS]
    options.add_argument("--feeds", nargs="+", choices=names, default=names)
    return options


def _build_report_options() -> ArgumentParser:
    options = _build_feed_options()
    options.add_argument("--market", help=_MARKET_HELP)
    options.add_argument(
        "--lag-days",
        type=int,
        default=FIRST_FILE.lag_days,
        help="from key date to partition date",
    )
    options.add_argument(
        "--all-files", action="store_true", help="not only each day's first"
    )
    options.add_argument(
        "--strict", action="store_true", help="fail on bad files and rows"
    )
    return options


def _build_day_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--from", dest="first", type=date.fromisoformat, default=FIRST_DAY
    )
    options.add_argument("--to", dest="last", type=date.fromisoformat, default=date.max)
    options.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="instead of a range"
    )
    return options


def _build_clock_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="run time, on the market clock unless it has an offset; default now",
    )
    return options


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wattbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[*]; unset under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, paths: Sequence[str], *options: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.removeprefix("_")
        command = commands.add_parser(name, help=run.__doc__, parents=options)
        for path in paths:
            command.add_argument(f"--{path}", required=True, help=_PATH_HELP[path])
        command.set_defaults(run=run)
        return command

    reports = _build_report_options()
    days = _build_day_options()
    clock = _build_clock_options()
    account = ArgumentParser(add_help=False)
    account.add_argument(
        "--account", help="new folder for tables of what was skipped and written"
    )
    buckets = ArgumentParser(add_help=False)
    buckets.add_argument(
        "--buckets",
        type=int,
        default=MARKET_BUCKETS,
        help="buckets of markets in a new table",
    )
    add(_publish, ["input", "output"], reports, days, account)
    add(_nightly, ["input", "output"], reports, clock, account)
    add(_daily, ["input", "tables"], reports, days)
    add(_monthly, ["tables", "output"], _build_feed_options()).add_argument(
        "--months", nargs="+", help="partition months as yyyyMM; default all"
    )
    add(_backfill, ["input", "table", "progress"], reports, days, buckets).add_argument(
        "--max-months", type=int, help="stop after this many months"
    )
    ingest = add(_ingest, ["input", "output", "progress"], buckets)
    ingest.add_argument("--market", help=_MARKET_HELP)
    add(_repair, ["output"])
    add(_promote, ["output"])
    add(_freshness, ["output"], clock).add_argument(
        "--max-lag-minutes", type=int, default=MAX_LAG_MINUTES
    )
    add(_import, ["output", "table"], buckets)
    add(_refile, ["table"])
    add(_export, ["table", "target"])
    query = add(_query, ["data"])
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("--save", help="new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattbook").setLevel(logging.INFO)
    args.run(build_session(args.master), args)
