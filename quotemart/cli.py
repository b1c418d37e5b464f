"""Equity price marts. Exits with 1 on a rejected load or failed check, and 2 on invalid input."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemart.functions.clock import to_utc
from quotemart.operators.changes import LOOKBACK_DAYS
from quotemart.operators.metrics import with_metrics
from quotemart.operators.models import PRICE_FACT, REPORT, build_models
from quotemart.operators.responses import preview, parse_responses
from quotemart.operators.staging import stage_companies, stage_prices
from quotemart.plans.build import BuildResult, FactOptions, build_marts
from quotemart.plans.facts import (
    get_fact_table,
    get_merge_cutoff,
    repair_price_fact,
    retract,
    exclude_retracted,
)
from quotemart.plans.load import (
    REJECTED_RESPONSES,
    EmptyFeedError,
    load_backlog,
    load_responses,
)
from quotemart.plans.merges import upserted
from quotemart.plans.nightly import run_nightly
from quotemart.plans.serve import PublishedReport, refresh_report
from quotemart.plans.warehouse import Warehouse
from quotemart.quality.checks import ERROR, PASS, WARN
from quotemart.quality.freshness import table_freshness
from quotemart.quality.stored import audit_marts, diff_reports
from quotemart.quality.suite import build_full_suite
from quotemart.queries.catalog import all_queries
from quotemart.schemas import BAR_KEY, RESPONSES, SECTORS
from quotemart.session import build_session, cached
from quotemart.sources import inputs
from quotemart.sources.feeds import DAILY, FEEDS, OVERVIEW, select_feeds
from quotemart.sources.logs import ParquetLog
from quotemart.sources.scratch import materialize
from quotemart.streaming import prices, responses
from quotemart.streaming.sinks import require_same_source

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 120


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Validate and flatten landed responses, and append them to the raw tables."""
    feeds = select_feeds(*args.feeds)
    responses_df = inputs.read_responses(spark, args.responses, args.format)
    if args.dry_run:
        with cached(preview(parse_responses(responses_df, feeds), feeds)) as summary_df:
            summary_df.show(truncate=False)
            return summary_df.first().would_load
    try:
        report = load_responses(responses_df, args.raw, feeds, args.batch, args.replace)
    except EmptyFeedError as exc:
        log.error("no raw table was written: %s", exc)
        report = exc.report
    report.rejected.show(_MAX_DISPLAY_ROWS, truncate=80)
    log.info("every reject is recorded in %s/%s", args.raw, REJECTED_RESPONSES)
    return not report.empty_feeds


def _backlog(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load a backlog of responses from multiple loader runs. Each run is loaded all-or-nothing."""
    responses_df = inputs.read_responses(spark, args.responses, args.format)
    rejected_df = load_backlog(responses_df, args.raw, args.batch).where(
        ~col("run_loaded")
    )
    rejected_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return rejected_df.isEmpty()


def _build_options(args: argparse.Namespace) -> dict:
    return {
        "run_at": args.run_at,
        "severities": dict(args.severity),
        "fact_options": FactOptions(args.grain, args.lookback_days, args.full_refresh),
        "hold_back_faulty": args.hold_back_faulty,
        "target": args.target,
    }


def _report_check_failures(spark: SparkSession, result: BuildResult) -> bool:
    result.verdict.report(spark).where(col("status") != PASS).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return result.published


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build all models, run the checks and publish the marts if they pass."""
    result = build_marts(spark, args.raw, args.destination, **_build_options(args))
    return _report_check_failures(spark, result)


def _nightly(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load daily and profile responses, then build. Rerun with the same --run-at to restart."""
    options = {"file_format": args.format, **_build_options(args)}
    result = run_nightly(spark, args.responses, args.raw, args.destination, **options)
    return _report_check_failures(spark, result)


def _repair(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Backfill the corrections and history that the price fact's lookback window missed."""
    marts = Warehouse(spark, args.destination).marts
    bars = stage_prices(
        exclude_retracted(inputs.read_raw(spark, args.raw, DAILY), marts)
    )
    repair_price_fact(get_fact_table(marts, PRICE_FACT, args.grain), bars, args.run_at)
    marts.save()
    return True


def _retract(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Retract bad extracts from the price fact now, and from all models at the next build."""
    marts = Warehouse(spark, args.destination).marts
    raw_df = inputs.read_raw(spark, args.raw, DAILY)
    extracts_df = spark.read.parquet(args.extracts)
    retract(
        get_fact_table(marts, PRICE_FACT, args.grain), raw_df, extracts_df, args.run_at
    )
    marts.save()
    return True


def _refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build and check only the dashboard's models, and publish the report if the checks pass."""
    raw_dfs = inputs.read_raw_tables(spark, args.raw, (DAILY, OVERVIEW)).values()
    warehouse = Warehouse(spark, args.destination, args.target)
    result = refresh_report(
        *raw_dfs, warehouse, args.run_at, dict(args.severity), args.grain
    )
    return _report_check_failures(spark, result)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Query the published report for one dashboard panel."""
    report = PublishedReport(Warehouse(spark, args.destination))
    log.info("the report was published at %s", report.published_at)
    panels = {
        "scorecard": report.scorecard,
        "trend": lambda: report.trend(args.days, args.sectors),
        "market-cap": report.market_caps,
    }
    return _show_or_write(panels[args.panel](), args.output)


def _audit(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run data quality checks on the stored marts and list every failing row."""
    audit = audit_marts(
        Warehouse(spark, args.destination).marts, to_utc(args.run_at).date()
    )
    return _show_or_write(audit.violations, args.output) and audit.passed


def _diff(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List the trading sessions in which the reports at two destinations differ."""
    old, new = (
        Warehouse(spark, path).marts.table(REPORT).read() for path in args.destinations
    )
    return _show_or_write(diff_reports(old, new), args.output)


def _freshness(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Report the age of the latest extract in each raw table."""
    raw_tables = inputs.read_raw_tables(spark, args.raw, select_feeds(*args.feeds))
    with cached(table_freshness(raw_tables, args.run_at)) as freshness_df:
        freshness_df.show(truncate=False)
        return freshness_df.where(col("status") == ERROR).isEmpty()


def _violations(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Show the rows that would fail the given check if the models were built now.

    With a destination, the check sees the stored price fact with recent rows upserted, as it
    would in a real build.
    """
    checks = {
        f"{c.relation}.{c.name}": c
        for c in build_full_suite(to_utc(args.run_at).date())
    }
    if args.check not in checks:
        raise ValueError(
            f"there is no check {args.check!r}; choose from {', '.join(checks)}"
        )
    raw = inputs.read_raw_tables(spark, args.raw)
    marts = args.destination and Warehouse(spark, args.destination).marts
    bars = stage_prices(
        exclude_retracted(raw[DAILY.table], marts) if marts else raw[DAILY.table]
    )
    models = build_models(
        with_metrics(bars), stage_companies(raw[OVERVIEW.table]), args.run_at
    )
    if marts and (
        cutoff := get_merge_cutoff(fact := marts.table(PRICE_FACT), args.lookback_days)
    ):
        recent_df = models[PRICE_FACT].where(col("trade_date") >= cutoff)
        models[PRICE_FACT] = upserted(fact.read(), recent_df, BAR_KEY)
    return _show_or_write(checks[args.check].violations(raw | models), args.output)


_RESPONSE_STREAMS = {
    "load": responses.load_continuously,
    "health": responses.track_health,
    "bursts": responses.detect_bursts,
}


def _stream_responses(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a streaming job over a folder of landed responses."""
    stream = inputs.read_stream(spark, args.responses, RESPONSES)
    _RESPONSE_STREAMS[args.job](
        stream, args.destination, interval=args.every
    ).awaitTermination()
    return True


def _stream_prices(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a streaming job over the raw daily table."""
    require_same_source(ParquetLog(spark, args.raw, DAILY.table), args.destination)
    stream = inputs.read_raw_stream(spark, args.raw, DAILY)
    if args.job == "scorecard":
        profiles = inputs.read_raw(spark, args.raw, OVERVIEW)
        companies = materialize(stage_companies(profiles), "companies")
        query = prices.maintain_scorecard(
            stream, companies, args.destination, interval=args.every
        )
    elif args.job == "fact":
        query = prices.upsert_prices(stream, args.destination, args.every)
    elif args.job == "restatements":
        query = prices.track_restatements(stream, args.destination, args.every)
    else:
        query = prices.emit_alerts(stream, args.destination, args.every)
    query.awaitTermination()
    return True


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a predefined query, and show its first rows or write the full result."""
    query = all_queries()[args.name]
    now = to_utc(args.run_at)
    time_args = {"run_at": now, "now": now, "today": now.date()}
    kwargs = {
        name: time_args[name]
        for name in inspect.signature(query).parameters
        if name in time_args
    }
    return _show_or_write(query(spark, args.folder, **kwargs), args.output)


def _show_or_write(df: DataFrame, output_path: str | None) -> bool:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
    return True


def _parse_severity(text: str) -> tuple[str, str]:
    pattern, _, level = text.rpartition("=")
    if not pattern or level not in (WARN, ERROR):
        raise argparse.ArgumentTypeError(f"expected PATTERN={WARN} or PATTERN={ERROR}")
    return pattern, level


_OPTIONS = {
    "--responses": {"required": True, "help": "file or folder of landed responses"},
    "--format": {"choices": ("parquet", "orc", "json"), "default": "parquet"},
    "--raw": {"required": True, "help": "folder of the raw tables"},
    "--destination": {"required": True, "help": "folder of the output tables"},
    "--target": {"help": "names the schemas, as in TARGET_marts"},
    "--feeds": {
        "required": True,
        "nargs": "+",
        "choices": (*(f.name for f in FEEDS), "all"),
    },
    "--batch": {"help": "a name under which the load is done only once"},
    "--replace": {
        "action": "store_true",
        "help": "replace the raw tables instead of appending",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "show what would be loaded and write nothing",
    },
    "--run-at": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC by default; else now",
    },
    "--grain": {
        "choices": ("day", "month", "year"),
        "default": "day",
        "help": "partition size",
    },
    "--lookback-days": {"type": int, "default": LOOKBACK_DAYS},
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild everything from the whole log",
    },
    "--hold-back-faulty": {
        "action": "store_true",
        "help": "publish without the faulty tickers",
    },
    "--severity": {
        "type": _parse_severity,
        "action": "append",
        "default": [],
        "metavar": "PATTERN=LEVEL",
        "help": "change the severity of the checks that match, as in '*.has_company=warn'",
    },
    "--every": {"metavar": "INTERVAL", "help": "keep running, as in '5 minutes'"},
    "--output": {"help": "new folder for the result as Parquet"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand uses its handler's docstring as help text."""
    parser = argparse.ArgumentParser(prog="quotemart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, handler, *options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    load_opts = ("--responses", "--format", "--raw")
    publish_opts = ("--target", "--grain", "--severity")
    build_opts = (
        *publish_opts,
        "--lookback-days",
        "--full-refresh",
        "--hold-back-faulty",
    )
    add_command(
        "load", _load, *load_opts, "--feeds", "--batch", "--replace", "--dry-run"
    )
    add_command("backlog", _backlog, *load_opts, "--batch")
    add_command("build", _build, "--raw", "--destination", "--run-at", *build_opts)
    nightly = add_command("nightly", _nightly, *load_opts, "--destination", *build_opts)
    nightly.add_argument("--run-at", required=True, **_OPTIONS["--run-at"])
    add_command("repair", _repair, "--raw", "--destination", "--run-at", "--grain")
    add_command("freshness", _freshness, "--raw", "--feeds", "--run-at")
    add_command(
        "retract", _retract, "--raw", "--destination", "--run-at", "--grain"
    ).add_argument(
        "extracts", help="Parquet with the symbol and _extracted_at of each extract"
    )
    add_command(
        "refresh", _refresh, "--raw", "--destination", "--run-at", *publish_opts
    )
    dashboard = add_command("dashboard", _dashboard, "--destination", "--output")
    dashboard.add_argument("panel", choices=("scorecard", "trend", "market-cap"))
    dashboard.add_argument("--days", type=int, default=30)
    dashboard.add_argument("--sectors", nargs="+", default=SECTORS)
    add_command("audit", _audit, "--destination", "--run-at", "--output")
    add_command("diff", _diff, "--output").add_argument(
        "destinations", nargs=2, help="old, then new"
    )
    violations = add_command(
        "violations", _violations, "--raw", "--run-at", "--lookback-days", "--output"
    )
    violations.add_argument("check", metavar="RELATION.CHECK")
    violations.add_argument(
        "--destination", help="folder of the marts that the build would merge into"
    )
    add_command(
        "stream-responses", _stream_responses, "--responses", "--destination", "--every"
    ).add_argument("job", choices=_RESPONSE_STREAMS)
    add_command(
        "stream-prices", _stream_prices, "--raw", "--destination", "--every"
    ).add_argument("job", choices=("fact", "scorecard", "restatements", "alerts"))
    query = add_command("query", _query, "--run-at", "--output")
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("folder", help="folder of the input tables")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s %(message)s")
    logging.getLogger("quotemart").setLevel(logging.INFO)
    try:
        return 0 if args.run(spark or build_session(), args) else 1
    except (FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return 2
