"""Video consumption reporting on Spark. Each command is one job, for cron or any scheduler to call."""

import argparse
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from playtally.operators.filters import Exclusions, arrived_between, filter_days
from playtally.operators.rules import RuleError
from playtally.operators.snapshots import Snapshots
from playtally.plans.audits.arrivals import compute_feed_freshness
from playtally.plans.ingest.catalog_changes import StoredCatalog
from playtally.plans.ingest.clickstream import ValidatedClickstream, write_panel
from playtally.plans.ingest.statements import Statements
from playtally.plans.ingest.suite_report import SuiteFigures
from playtally.plans.ingest.upkeep import StoredFeed, erase_expired_visitors
from playtally.plans.kpi import checks, loading
from playtally.plans.kpi.daily import DailyKpi, KpiSettings
from playtally.plans.kpi.from_worksheet import build_from_worksheet
from playtally.plans.kpi.rule_review import validate_sheets
from playtally.plans.networks.traffic import backfill
from playtally.plans.reports import monthly
from playtally.plans.reports.nightly import (
    DAILY_JOBS,
    MONTHLY_JOBS,
    Deliveries,
    run_nightly_jobs,
)
from playtally.queries import get_all_queries
from playtally.plans.reports.warehouse import WarehouseLoads
from playtally.session import build_session
from playtally.sources.catalog_tables import CatalogTable, Target
from playtally.sources.csv_folders import export_csv
from playtally.sources.feeds import Feeds, read_feed_stream
from playtally.sources.schemas import FEED_SCHEMAS, SchemaError
from playtally.sources.sql import store_query_result
from playtally.sources.tables import TARGET_FILE_BYTES, MERGE_EVERY, Table
from playtally.sources.worksheets import save_worksheet, write_worksheets
from playtally.streaming.ads import AdMatching
from playtally.streaming.job import StreamJob
from playtally.streaming.kpi import KpiStream
from playtally.streaming.landing import EventLanding
from playtally.streaming.live_audience import LiveAudience
from playtally.streaming.periods import PERIOD_HOURS
from playtally.streaming.progress import QualifiedPlaybacks, ResumePoints
from playtally.streaming.sessions import ViewingSessions

# A command returns its exit status, or nothing on success.
Command = Callable[[Feeds, Namespace], int | None]


def build_kpi(feeds: Feeds, args: Namespace) -> None:
    """Build the daily KPI table from the start day on."""
    loading.build_table(
        _build_daily_kpi(feeds, args),
        feeds.detail,
        loading.kpi_table(feeds.spark, args.target),
    )


def try_worksheet(feeds: Feeds, args: Namespace) -> None:
    """Build a KPI table by the rules of one saved worksheet, and show the largest values of its keys."""
    totals = build_from_worksheet(
        feeds,
        args.file,
        loading.kpi_table(feeds.spark, args.target),
        _build_kpi_settings(args),
    )
    totals.orderBy(desc("strms")).show(truncate=40)


def load_kpi(feeds: Feeds, args: Namespace) -> None:
    """Add the days that the KPI table lacks, and store and print a notice."""
    target = _build_target(feeds, args, "day_dt")
    loaded = loading.run_daily_load(
        _build_daily_kpi(feeds, args),
        feeds.detail,
        target,
        args.run_time,
        closed_days_only=args.closed_days_only,
        lookback_days=args.lookback_days,
    )
    _print_status(loaded)
    if loaded:
        print(
            loading.notices_table(target).read().orderBy(desc("run_ts")).first().message
        )


def load_warehouse(feeds: Feeds, args: Namespace) -> None:
    """Run the daily and the monthly load against two named tables, and report on both."""
    loads = WarehouseLoads(
        feeds,
        _build_daily_kpi(feeds, args),
        args.daily_table,
        args.monthly_table,
        args.closed_days_only,
    )
    for job, before, after, rows, _, notice in loads.run(args.run_time):
        print(
            f"{job}: from {before} to {after}, {rows} rows"
            + (f", {notice}" if notice else "")
        )


def restate_kpi(feeds: Feeds, args: Namespace) -> None:
    """Recompute the days of the KPI table that late rows touch."""
    target = loading.kpi_table(feeds.spark, args.target)
    days = loading.restate_late_days(
        _build_daily_kpi(feeds, args), feeds.detail, target, args.since, args.run_day
    )
    print(f"Restated {len(days)} day(s).")


def check_kpi(feeds: Feeds, args: Namespace) -> int:
    """List the days on which the KPI table differs from the feed; the exit status is 1 if there are any."""
    target = loading.kpi_table(feeds.spark, args.target)
    days = checks.reconcile_with_feed(
        _build_daily_kpi(feeds, args), feeds.detail, target, args.first_day
    )
    stale = sorted(days.filter(~col("is_current")).collect())
    for day in stale:
        print(
            f"{day.day_dt}: {day.missing_rows} missing, {day.surplus_rows} surplus, {day.changed_rows} changed"
        )
    return int(bool(stale))


def export_rules(feeds: Feeds, args: Namespace) -> None:
    """Write the rule worksheets as CSV files, for editing in a spreadsheet."""
    if args.sheet:
        print(save_worksheet(feeds.rules, args.sheet, args.target))
    else:
        write_worksheets(feeds.rules, args.target)


def check_rules(feeds: Feeds, args: Namespace) -> int:
    """List the missing and invalid KPI rules of worksheets; the exit status is 1 if there are any."""
    faults = (
        validate_sheets(feeds.rules, args.sheets).filter("status != 'ok'").collect()
    )
    for fault in faults:
        print(
            f"{fault.sheet_nm}, stage {fault.stage}, {fault.filter_name}: {fault.message}"
        )
    return int(bool(faults))


def check_freshness(feeds: Feeds, args: Namespace) -> None:
    """Show how far behind each feed is."""
    compute_feed_freshness(feeds, args.run_day).show(truncate=False)


def nightly(feeds: Feeds, args: Namespace) -> None:
    """Deliver all daily and monthly outputs that are due, resuming after an earlier failure."""
    run_nightly_jobs(_build_deliveries(feeds, args))


def deliver(feeds: Feeds, args: Namespace) -> None:
    """Bring one of the nightly outputs up to date, if it is due, whatever the record of finished jobs says."""
    if job := _build_deliveries(feeds, args).jobs().get(args.job):
        job()
    _print_status(job is not None)


def load_brand_months(feeds: Feeds, args: Namespace) -> None:
    """On the first of a month, add the closed months that the brand table lacks."""
    _print_status(
        monthly.load_monthly_brand_totals(
            feeds.detail, _build_target(feeds, args, "month_id"), args.run_time
        )
    )


def report_partners(feeds: Feeds, args: Namespace) -> None:
    """On the first of a month, store the previous month's totals per partner."""
    _print_status(
        monthly.deliver_partner_report(
            feeds.detail, Table(feeds.spark, args.target, "month_id"), args.run_day
        )
    )


def backfill_networks(feeds: Feeds, args: Namespace) -> None:
    """Fill the monthly network table for a range of days."""
    target = Table(feeds.spark, args.target, "month_id")
    backfill(
        feeds.detail, Snapshots(feeds.archive), target, args.first_day, args.last_day
    )


def store_sql(feeds: Feeds, args: Namespace) -> None:
    """Run parameterised SQL and store its result: call 1 creates the target and later calls insert."""
    for feed in args.view:
        feeds.read(feed).createOrReplaceTempView(feed)
    store_query_result(
        args.sql, dict(args.parameter), _build_target(feeds, args), args.call
    )


def validate_clickstream(feeds: Feeds, args: Namespace) -> None:
    """Store clean clickstream rows by day and quarantine the rest."""
    detail = feeds.as_stored("video_detail")
    if args.first_day or args.last_day:
        detail = filter_days(detail, args.first_day, args.last_day)
    ValidatedClickstream(feeds.spark, args.target).validate(detail)


def ingest_statements(feeds: Feeds, args: Namespace) -> None:
    """Store syndicators' statement lines as typed rows and quarantine the bad ones."""
    lines = arrived_between(
        feeds.read("partner_lines"), args.since, None, "received_ts"
    )
    Statements(feeds.spark, args.target).ingest(lines)


def upsert_suite_report(feeds: Feeds, args: Namespace) -> None:
    """Merge the vendor's deliveries into the table of its latest figures."""
    delivery = arrived_between(
        feeds.read("suite_report"), args.since, None, "delivered_ts"
    )
    SuiteFigures(feeds.spark, args.target).upsert(delivery)


def merge_catalog(feeds: Feeds, args: Namespace) -> None:
    """Merge the change feed into the stored catalog, starting the catalog if it is absent."""
    catalog = StoredCatalog(feeds.spark, args.target, args.buckets)
    catalog.start(feeds.content)
    changes = feeds.read("content_changes")
    catalog.merge(
        changes
        if args.first_change is None
        else changes.filter(col("change_id") >= args.first_change)
    )


def compact(feeds: Feeds, args: Namespace) -> None:
    """Merge the small files of a table stored by day."""
    days = Table(feeds.spark, args.target, args.partition_by).compact(
        args.file_mib << 20
    )
    print(f"Compacted {len(days)} day(s).")


def erase_visitors(feeds: Feeds, args: Namespace) -> None:
    """Erase from the stored clickstream and events the identifiers of visitors not seen since a time."""
    stored = {
        "clickstream": StoredFeed.clickstream(
            Table(feeds.spark, args.clickstream, "day_dt")
        ),
        "events": StoredFeed.events(Table(feeds.spark, args.events, "received_dt")),
    }
    (erased,) = (
        erase_expired_visitors(stored, args.cutoff).agg(F.sum("erased_rows")).first()
    )
    print(f"Erased the identifiers on {erased or 0} row(s).")


def draw_panel(feeds: Feeds, args: Namespace) -> None:
    """Store all rows of a repeatable share of the visitors."""
    write_panel(feeds.detail, Table(feeds.spark, args.target), args.share, args.seed)


_STREAM_JOBS: dict[str, Callable[[Feeds, Namespace], StreamJob]] = {
    "kpi": lambda feeds, args: KpiStream(
        feeds.spark, args.target, _build_daily_kpi(feeds, args)
    ),
    "landing": lambda feeds, args: EventLanding(feeds.spark, args.target),
    "live-audience": lambda feeds, args: LiveAudience(
        feeds.spark, args.target, feeds.content, args.period_hours
    ),
    "sessions": lambda feeds, args: ViewingSessions(
        feeds.spark, args.target, args.period_hours
    ),
    "ads": lambda feeds, args: AdMatching(feeds.spark, args.target, args.period_hours),
    "resume-points": lambda feeds, args: ResumePoints(
        feeds.spark, args.target, args.buckets
    ),
    "qualified": lambda feeds, args: QualifiedPlaybacks(
        feeds.spark, args.target, feeds.content, args.period_hours, args.buckets
    ),
}


def stream(feeds: Feeds, args: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    job = _STREAM_JOBS[args.job](feeds, args)
    job.merge_every = args.merge_every
    arrivals = read_feed_stream(
        feeds.spark, job.feed, args.inbox, args.files_per_batch, job.columns
    )
    job.start(arrivals, args.every).awaitTermination()


def query(feeds: Feeds, args: Namespace) -> None:
    """Run a ready-made query and show its first rows, or store them all."""
    result = get_all_queries()[args.name](feeds.spark, feeds.location)
    if args.csv:
        export_csv(result, args.csv)
    elif args.parquet:
        Table(feeds.spark, args.parquet).create(result)
    else:
        result.show(truncate=40)


def _print_status(did_work: bool) -> None:
    print("Done." if did_work else "Nothing to do.")


def _build_target(
    feeds: Feeds, args: Namespace, partition_by: str | None = None
) -> Target:
    return (CatalogTable if args.in_catalog else Table)(
        feeds.spark, args.target, partition_by
    )


def _build_kpi_settings(args: Namespace) -> KpiSettings:
    brand_patterns = {pattern: pattern for pattern in args.exclude_brands}
    return KpiSettings(
        args.start,
        args.sheet,
        Exclusions(args.exclude_partners, args.exclude_suites, brand_patterns),
    )


def _build_daily_kpi(feeds: Feeds, args: Namespace) -> DailyKpi:
    return DailyKpi.of(feeds, _build_kpi_settings(args))


def _build_deliveries(feeds: Feeds, args: Namespace) -> Deliveries:
    return Deliveries(
        feeds,
        args.target,
        args.run_day,
        args.closed_days_only,
        _build_kpi_settings(args),
    )


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    """Groups of options that several commands take."""
    names = (
        "target",
        "catalog",
        "rules",
        "kpi",
        "run_day",
        "run_time",
        "closed",
        "since",
        "buckets",
    )
    groups = {name: ArgumentParser(add_help=False) for name in names}
    now = datetime.now(UTC).replace(tzinfo=None)
    usual = KpiSettings()
    groups["target"].add_argument(
        "--target", required=True, help="folder that the job writes to"
    )
    groups["catalog"].add_argument(
        "--in-catalog",
        action="store_true",
        help="the target is a table name, not a folder",
    )
    groups["rules"].add_argument(
        "--worksheets", metavar="PATH", help="take the rules from these CSV files"
    )
    groups["run_day"].add_argument(
        "--run-day", type=date.fromisoformat, default=now.date(), help="default: today"
    )
    groups["run_time"].add_argument(
        "--run-time", type=_utc_time, default=now, help="UTC; default: now"
    )
    groups["closed"].add_argument(
        "--closed-days-only",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="default: stop at yesterday",
    )
    groups["since"].add_argument(
        "--since", type=_utc_time, help="take only what arrived from this UTC time on"
    )
    groups["buckets"].add_argument(
        "--buckets", type=int, default=16, help="of keyed tables; fixed at creation"
    )
    kpi = groups["kpi"].add_argument
    kpi(
        "--start",
        type=date.fromisoformat,
        default=usual.start,
        help="first day that counts",
    )
    kpi("--sheet", default=usual.sheet, help="worksheet that holds the rules")
    kpi(
        "--exclude-partners",
        nargs="*",
        default=usual.exclusions.partners,
        metavar="CODE",
    )
    kpi("--exclude-suites", nargs="*", default=usual.exclusions.suites, metavar="SUITE")
    kpi(
        "--exclude-brands",
        nargs="*",
        default=list(usual.exclusions.brand_patterns.values()),
        metavar="LIKE",
    )
    return groups


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="playtally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = _build_parent_parsers()

    def add(
        command: Command, *groups: str, reads_feeds: bool = True
    ) -> Callable[..., argparse.Action]:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        own = commands.add_parser(
            name, help=purpose, description=purpose, parents=[shared[g] for g in groups]
        )
        own.add_argument(
            "--feeds",
            required=reads_feeds,
            help="folder of <feed>.parquet, or database:<name>",
        )
        own.set_defaults(command=command, worksheets=None)
        return own.add_argument

    add(build_kpi, "target", "rules", "kpi")
    add(try_worksheet, "target", "kpi")(
        "file", help="CSV file with the columns filter_name and filter_value"
    )
    option = add(load_warehouse, "rules", "kpi", "run_time", "closed")
    option("--daily-table", required=True, metavar="NAME")
    option("--monthly-table", required=True, metavar="NAME")
    option = add(load_kpi, "target", "catalog", "rules", "kpi", "run_time", "closed")
    option(
        "--lookback-days",
        type=int,
        default=0,
        help="also redo this many of the latest loaded days",
    )
    option = add(restate_kpi, "target", "rules", "kpi")
    option(
        "--since",
        type=_utc_time,
        required=True,
        help="rows arriving from this UTC time on are late",
    )
    option(
        "--run-day", type=date.fromisoformat, help="needed for a table kept by load-kpi"
    )
    option = add(check_kpi, "target", "rules", "kpi")
    option("--first-day", type=date.fromisoformat, help="check no earlier day")
    add(export_rules, "target")("--sheet", help="save only this one, as a single file")
    add(check_rules, "rules")("sheets", nargs="+", metavar="SHEET")
    add(check_freshness, "run_day")
    add(nightly, "target", "rules", "kpi", "run_day", "closed")
    add(deliver, "target", "rules", "kpi", "run_day", "closed")(
        "job", choices=DAILY_JOBS + MONTHLY_JOBS
    )
    add(load_brand_months, "target", "catalog", "run_time")
    add(report_partners, "target", "run_day")
    for command, needs_range in (
        (backfill_networks, True),
        (validate_clickstream, False),
    ):
        option = add(command, "target")
        option("--first-day", type=date.fromisoformat, required=needs_range)
        option("--last-day", type=date.fromisoformat, required=needs_range)
    option = add(store_sql, "target", "catalog")
    option("sql", help="SQL text with :name markers")
    option(
        "--view",
        action="append",
        default=[],
        choices=FEED_SCHEMAS,
        metavar="FEED",
        help="a feed it reads",
    )
    option(
        "--parameter",
        action="append",
        default=[],
        type=_name_and_value,
        metavar="NAME=VALUE",
    )
    option("--call", type=int, required=True)
    add(ingest_statements, "target", "since")
    add(upsert_suite_report, "target", "since")
    add(merge_catalog, "target", "buckets")(
        "--first-change", type=int, help="skip changes with a lesser id"
    )
    option = add(compact, "target", reads_feeds=False)
    option("--partition-by", default="day_dt", metavar="COLUMN")
    option("--file-mib", type=int, default=TARGET_FILE_BYTES >> 20)
    option = add(erase_visitors, reads_feeds=False)
    option("--clickstream", required=True, metavar="FOLDER", help="stored by day_dt")
    option("--events", required=True, metavar="FOLDER", help="stored by received_dt")
    option(
        "--cutoff",
        type=_utc_time,
        required=True,
        help="visitors last seen before this UTC time are erased",
    )
    option = add(draw_panel, "target")
    option("--share", type=float, default=0.1)
    option("--seed", type=int, default=0)
    option = add(stream, "target", "rules", "kpi", "buckets")
    option("job", choices=_STREAM_JOBS)
    option("--inbox", required=True, help="folder in which the feed's files arrive")
    option(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; default: take what is there and stop",
    )
    option("--files-per-batch", type=int)
    option(
        "--period-hours",
        type=int,
        default=PERIOD_HOURS,
        help="time that a partition covers; fixed at creation",
    )
    option(
        "--merge-every",
        type=int,
        default=MERGE_EVERY,
        help="micro-batches between compactions",
    )
    option = add(query)
    option(
        "name", choices=get_all_queries(), metavar="NAME", help="see the list command"
    )
    option("--csv", metavar="FOLDER")
    option("--parquet", metavar="FOLDER")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, function in get_all_queries().items():
            print(f"{name}: {function.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        return args.command(Feeds(spark, args.feeds, args.worksheets), args) or 0
    except (RuleError, SchemaError, FileExistsError, FileNotFoundError) as refusal:
        print(f"playtally: {refusal}", file=sys.stderr)
        return 1
