"""Reports and jobs on cancelled order lines."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from orderlapse.jobs import (
    backfill,
    export,
    history,
    ingest,
    merge,
    publish,
    refresh,
    restate,
    sketch,
    update,
)
from orderlapse.jobs.views import register_views
from orderlapse.operators.sketches import estimate_orders_by_fiscal_level
from orderlapse.params import MINUTE_MODES, DEFAULT_PARAMS, ReportParams
from orderlapse.plans.catalog import get_named_queries
from orderlapse.reporting import REPORT_NAMES
from orderlapse.session import build_session
from orderlapse.sources.schemas import (
    CALENDAR,
    CHANGES,
    DELIVERED_CALENDAR,
    HEADERS,
    ITEMS,
    LANDING,
    SCHEMAS,
    SourceError,
)
from orderlapse.sources.tables import Sources
from orderlapse.streaming.base import StreamJob
from orderlapse.streaming.corrections import CorrectedCostStream
from orderlapse.streaming.lines import CancelledAfterPackingStream, CancelledLinesStream
from orderlapse.streaming.monitors import BurstStream, IntradayCostStream
from orderlapse.streaming.reports import (
    AmountReportStream,
    MainReportStream,
    SummaryReportStream,
)

STREAMS = {
    job.table_name: job
    for job in (
        CancelledLinesStream,
        MainReportStream,
        AmountReportStream,
        SummaryReportStream,
        CorrectedCostStream,
        CancelledAfterPackingStream,
        IntradayCostStream,
        BurstStream,
    )
}

Command = Callable[[Sources, ReportParams, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderlapse").setLevel(logging.INFO)
    spark = build_session()
    locations = dict(args.source)
    sources = (
        Sources.in_folder(spark, args.data, **locations)
        if args.data
        else Sources(spark, locations)
    )
    params = ReportParams(
        as_of=args.as_of,
        history_start=args.history_start,
        upfront_minutes=args.upfront_minutes,
        minute_mode=args.minute_mode,
    )
    try:
        sources.check(*args.checked)
        args.run(sources, params, args).show(args.show, truncate=False)
    except (SourceError, FileNotFoundError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def build_parser() -> ArgumentParser:
    """Build the parser with one subcommand per job, each listing the tables to validate first."""
    parser = ArgumentParser(prog="orderlapse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *required_tables: str, needs_output: bool = True
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, checked=required_tables)
        _add_shared_options(command)
        if needs_output:
            command.add_argument(
                "--output", required=True, help="folder of the stored tables"
            )
        return command

    command = add_command("publish", _publish)
    command.add_argument(
        "--report", action="append", choices=REPORT_NAMES, help="default: all"
    )
    command.add_argument(
        "--database", help="also show the reports in this catalog database"
    )
    command = add_command("views", _views, ITEMS, HEADERS, CALENDAR, needs_output=False)
    command.add_argument(
        "--database", required=True, help="the catalog database to put them in"
    )
    add_command("reconcile", _reconcile)
    add_command("refresh", _refresh, ITEMS, CALENDAR)
    command = add_command("backfill", _backfill, ITEMS, HEADERS, CALENDAR)
    command.add_argument(
        "dates", nargs="+", type=date.fromisoformat, help="the as-of dates"
    )
    command.add_argument(
        "--rebuild", action="store_true", help="also redo finished snapshots"
    )
    command = add_command("export", _export, ITEMS, CALENDAR)
    command.add_argument(
        "--period", action="append", type=_parse_period, help="YEAR-PERIOD or 'none'"
    )
    add_command("ingest", _ingest, LANDING)
    add_command("merge", _merge, ITEMS, CHANGES)
    add_command("history", _history, ITEMS, CHANGES)
    add_command("update", _update)
    add_command("restate", _restate, ITEMS, HEADERS, CALENDAR, DELIVERED_CALENDAR)
    add_command("sketch", _sketch, ITEMS, CALENDAR)
    command = add_command("stream", _stream)
    command.add_argument("table", choices=STREAMS)
    command.add_argument(
        "--every", help="batch interval, e.g. '5 minutes'; default: catch up once"
    )
    command.add_argument(
        "--files-per-batch", type=int, default=StreamJob.files_per_batch
    )
    command.add_argument(
        "--salts",
        type=int,
        default=CancelledAfterPackingStream.salts,
        help="for cancelled_after_packing: over how many tasks a shipment's lines are spread",
    )
    command = add_command("query", _query, needs_output=False)
    query_names = sorted(get_named_queries())
    command.add_argument(
        "name", choices=query_names, metavar="name", help="one of: %(choices)s"
    )
    command.add_argument("--save", help="a new folder to write the result to")
    command = add_command("sql", _sql, ITEMS, HEADERS, CALENDAR, needs_output=False)
    command.add_argument("statement")
    return parser


def _add_shared_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--data", help="folder that holds the sources as <table>.parquet"
    )
    command.add_argument(
        "--source",
        action="append",
        default=[],
        type=_parse_source,
        metavar="TABLE=PLACE",
        help="where one table is: a Parquet path, or table:<catalog name>",
    )
    command.add_argument(
        "--as-of", type=date.fromisoformat, help="reporting day; default: today"
    )
    command.add_argument(
        "--history-start",
        type=datetime.fromisoformat,
        default=DEFAULT_PARAMS.history_start,
    )
    command.add_argument(
        "--upfront-minutes", type=int, default=DEFAULT_PARAMS.upfront_minutes
    )
    command.add_argument(
        "--minute-mode", choices=MINUTE_MODES, default=DEFAULT_PARAMS.minute_mode
    )
    command.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )


def _parse_source(text: str) -> tuple[str, str]:
    table, _, location = text.partition("=")
    if table not in SCHEMAS or not location:
        raise ArgumentTypeError(
            f"expected TABLE=PLACE with TABLE one of {', '.join(SCHEMAS)}"
        )
    return table, location


def _parse_period(text: str) -> export.Period:
    if text == "none":
        return None, None
    year, period = text.split("-")
    return int(year), int(period)


def _publish(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Build the seven reports and store them as tables."""
    report_names = args.report or REPORT_NAMES
    return publish.publish_reports(
        sources, args.output, params, report_names, args.database
    )


def _views(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Register the seven reports as persistent views over the source tables."""
    register_views(sources, params, args.database)
    return sources.spark.sql(f"SHOW VIEWS IN {args.database}")


def _reconcile(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Reconcile amounts across the published reports; fail if a week does not balance."""
    weekly_df = publish.reconcile_published(sources.spark, args.output).orderBy(
        "year", "week"
    )
    unbalanced_df = weekly_df.filter("NOT balanced")
    if not unbalanced_df.isEmpty():
        unbalanced_df.show(args.show, truncate=False)
        raise SystemExit("orderlapse: the published reports do not balance")
    return weekly_df


def _refresh(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Update the stored main report from the rows loaded since the last run."""
    return refresh.refresh_main_report(sources, args.output, params)


def _backfill(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Backfill weekly report snapshots for past as-of dates."""
    return backfill.backfill_snapshots(
        sources, args.output, args.dates, params, args.rebuild
    )


def _export(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Export the classified lines, partitioned by fiscal period."""
    return export.build_export_manifest(
        export.export_lines(sources, args.output, params, args.period)
    )


def _ingest(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Ingest the landing table and summarize why records were quarantined."""
    quarantine_df = ingest.ingest_landing(sources, args.output).quarantine
    return (
        quarantine_df.selectExpr("inline(faults)")
        .groupBy("column_name", "fault")
        .count()
    )


def _merge(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Apply the change log to a stored copy of the order lines."""
    return merge.merge_changes(sources, args.output)


def _history(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Apply new changes to the stored version history of the order lines."""
    return history.update_history(sources, args.output)


def _update(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Ingest landing records, changes and the delivered calendar, then publish all reports."""
    return update.update_and_publish(sources, args.output, params)


def _restate(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Upsert the delivered calendar and restate the weekly report."""
    return restate.restate_weeks(sources, args.output, params)


def _sketch(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Store daily sketches of cancelled orders and estimate distinct orders per fiscal level."""
    sketches_df = sketch.store_order_sketches(sources, args.output, params)
    return estimate_orders_by_fiscal_level(sketches_df, sources.calendar)


def _stream(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Start or resume the stream that keeps a table current."""
    job_cls = STREAMS[args.table]
    job_kwargs = {"salts": args.salts} if job_cls is CancelledAfterPackingStream else {}
    job = job_cls(sources, args.output, params, args.files_per_batch, **job_kwargs)
    job.start(args.every).awaitTermination()
    return job.read()


def _query(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Run a named query over the tables in --data."""
    if args.source or not args.data:
        raise SourceError("a named query takes all its tables from --data")
    query = get_named_queries()[args.name]
    query_kwargs = (
        {"params": params} if "params" in inspect.signature(query).parameters else {}
    )
    result_df = query(sources.spark, args.data, **query_kwargs)
    if not args.save:
        return result_df
    result_df.write.parquet(args.save)
    return sources.spark.read.parquet(args.save)


def _sql(sources: Sources, params: ReportParams, args: Namespace) -> DataFrame:
    """Run a SQL statement over the seven report views."""
    register_views(sources, params)
    return sources.spark.sql(args.statement)
