"""CLI with one subcommand per job. Each handler's docstring is used as its help text."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from galewatch.catalog import catalog
from galewatch.dashboard.filters import Selection
from galewatch.dashboard.indicators import format_kpis, compute_kpis
from galewatch.dashboard.view import build_serving_view
from galewatch.extraction.live import PUBLIC_SERVICE_URL, LiveService
from galewatch.extraction.outcomes import Service
from galewatch.extraction.replay import RecordedService
from galewatch.functions.risk import RiskThresholds
from galewatch.functions.times import utc_now
from galewatch.jobs import imports, publish, stages
from galewatch.jobs.delivery import run_delivery
from galewatch.jobs.refresh import RefreshFailed, run_refresh
from galewatch.schemas import CITY_LIST, REPLIES, SELECTIONS
from galewatch.session import build_session
from galewatch.sources.database import Database
from galewatch.sources.files import read_whole_files, with_file_ids
from galewatch.sources.landing import stream_bronze, stream_replies, stream_silver
from galewatch.sources.layer_files import write_parquet
from galewatch.streaming import escalations, latest, outages, volume
from galewatch.streaming.bronze import (
    append_deduplicated,
    append_gold,
    refresh_warehouse,
)
from galewatch.warehouse.backfill import backfill
from galewatch.warehouse.compaction import TARGET_FILE_BYTES, compact_facts
from galewatch.warehouse.export import export_warehouse, read_exported
from galewatch.warehouse.ledger import load_new_runs
from galewatch.warehouse.load import LoadedRuns, load_good_rows, load_runs
from galewatch.warehouse.rescore import rescore
from galewatch.warehouse.store import Warehouse
from galewatch.warehouse.sync import sync_warehouse

# Return type of a command handler: an error message, or None on success.
ErrorMessage = str | None

log = logging.getLogger("galewatch")

LOAD_MODES = {"runs": load_runs, "new-runs": load_new_runs, "good-rows": load_good_rows}

STREAMING_JOBS = {
    "gold": (stream_bronze, append_gold),
    "distinct": (stream_bronze, append_deduplicated),
    "latest": (stream_silver, latest.upsert_latest_forecasts),
    "regions": (stream_silver, latest.maintain_region_indicators),
    "volume": (stream_silver, volume.count_extractions),
    "escalations": (stream_silver, escalations.raise_alerts),
    "outages": (stream_replies, outages.track_failures),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit status 1 if input is missing or any run was rejected."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        error_msg = args.run(
            build_session(dict(pair.split("=", 1) for pair in args.conf)), args
        )
    except (FileNotFoundError, RefreshFailed) as error:
        error_msg = str(error)
    if error_msg:
        log.error("%s failed: %s", args.command, error_msg)
    return 1 if error_msg else 0


def _cmd_bronze(spark: SparkSession, args: Namespace) -> ErrorMessage:
    """Fetch a forecast for every listed city."""
    paths = args.city_list, args.bronze, args.failures
    counts = stages.run_bronze(spark, *paths, _build_service(spark, args), args.run_id)
    return None if counts.succeeded else "no city could be fetched"


def _cmd_silver(spark: SparkSession, args: Namespace) -> ErrorMessage:
    """Flatten and clean bronze into silver CSV and Parquet."""
    n_rows, n_failed_runs = stages.run_silver(spark, args.bronze, args.silver)
    if n_failed_runs:
        return f"{n_failed_runs} run(s) hold a malformed date or time"
    return None if n_rows else "no response holds a forecast day"


def _cmd_gold(spark: SparkSession, args: Namespace) -> ErrorMessage:
    """Score silver, write gold and load it into the warehouse."""
    paths = args.silver, args.gold, args.warehouse
    return _format_rejection_error(
        stages.run_gold(spark, *paths, args.format, cut_offs=_build_thresholds(args))
    )


def _cmd_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the bronze, silver and gold stages, or resume an interrupted run."""
    paths = args.city_list, args.run_folder, args.warehouse
    run_refresh(spark, *paths, _build_service(spark, args), args.run_id, must_load=True)


def _cmd_deliver(spark: SparkSession, args: Namespace) -> ErrorMessage:
    """Clean, score and load one bronze delivery as a scheduled task."""
    result = run_delivery(spark, args.bronze, args.run_folder, args.warehouse)
    return f"{result.outcome}: {result.cause}" if result.exit_status else None


def _cmd_load(spark: SparkSession, args: Namespace) -> ErrorMessage:
    """Score silver and load it, without writing gold."""
    gold = stages.read_and_score_silver(
        spark, args.silver, args.format, _build_thresholds(args)
    )
    load_result = LOAD_MODES[args.mode](
        Warehouse(spark, args.warehouse), gold, utc_now()
    )
    if isinstance(load_result, LoadedRuns):
        return _format_rejection_error(load_result)
    return "no row could be stored" if load_result.isEmpty() else None


def _format_rejection_error(load_result: LoadedRuns) -> ErrorMessage:
    n_rejected = load_result.refused_runs.count()
    return (
        f"{n_rejected} run(s) refused; see the warehouse's refused_rows"
        if n_rejected
        else None
    )


def _cmd_follow(spark: SparkSession, args: Namespace) -> ErrorMessage:
    """Incrementally load new bronze deliveries from a landing directory."""
    bronze_stream = stream_bronze(spark, args.landing)
    failure_counts = []
    refresh_warehouse(
        bronze_stream,
        args.warehouse,
        args.folder,
        args.every,
        on_lost_runs=failure_counts.append,
    ).awaitTermination()
    return (
        f"{sum(failure_counts)} run(s) failed in cleaning or were refused"
        if failure_counts
        else None
    )


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a named streaming job on new deliveries in a landing directory."""
    source, job = STREAMING_JOBS[args.job]
    inputs = [source(spark, args.landing)]
    if job is latest.maintain_region_indicators:
        if not args.city_list:
            raise SystemExit("The regions job needs --city-list")
        inputs.append(spark.read.schema(CITY_LIST).parquet(args.city_list))
    job(*inputs, args.folder, args.every).awaitTermination()


def _cmd_report(spark: SparkSession, args: Namespace) -> None:
    """Publish the five standard reports."""
    _show_or_write(
        publish.publish_reports(Warehouse(spark, args.warehouse), args.output)
    )


def _cmd_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the KPIs for every saved selection."""
    selections = spark.read.schema(SELECTIONS).parquet(args.selections)
    _show_or_write(
        publish.refresh_dashboard(
            Warehouse(spark, args.warehouse), selections, args.output
        )
    )


def _cmd_indicators(spark: SparkSession, args: Namespace) -> None:
    """Show the KPIs and alert for the given cities, date range and risk levels."""
    warehouse = Warehouse(spark, args.warehouse)
    view = build_serving_view(warehouse.cities.read(), warehouse.facts.read())
    selection = Selection(args.city, args.start, args.end, args.level)
    _show_or_write(format_kpis(compute_kpis(selection.apply(view))))


def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over dim_cities and fact_weather_forecasts."""
    _show_or_write(Warehouse(spark, args.warehouse).sql(args.statement), args.output)


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory."""
    _show_or_write(catalog()[args.name](spark, args.data_dir), args.output)


def _cmd_rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore the fact table with different risk thresholds."""
    now = utc_now()
    changes_path = args.output or f"{args.warehouse}/rescores/{now:%Y%m%dT%H%M%S.%f}"
    _show_or_write(
        rescore(
            Warehouse(spark, args.warehouse).facts,
            _build_thresholds(args),
            now,
            changes_path,
        )
    )
    log.info("All changes are listed in %s", changes_path)


def _cmd_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing history from archived bronze arrays and silver CSV files."""
    archives = (
        with_file_ids(read_whole_files(spark, path, "archive"))
        for path in (args.arrays, args.silver)
    )
    result = backfill(Warehouse(spark, args.warehouse), *archives, utc_now())
    result.refused_files.write.json(args.refusals, mode="append")
    _show_or_write(result.city_days.groupBy("action").count())


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Copy both tables to a new warehouse, compacting the fact files in each date partition."""
    source = Warehouse(spark, args.warehouse)
    target = Warehouse(spark, args.new_warehouse)
    log.info(
        "%s",
        compact_facts(spark, source.facts.path, target.facts.path, args.file_bytes),
    )
    target.cities.write(source.cities.read(), "errorifexists")


def _cmd_import_bronze(spark: SparkSession, args: Namespace) -> None:
    """Convert bronze runs from JSON arrays to JSON Lines."""
    array_files = with_file_ids(read_whole_files(spark, args.arrays, "bronze arrays"))
    imports.rewrite_bronze_arrays(array_files, args.bronze, args.refusals)


def _cmd_import_database(spark: SparkSession, args: Namespace) -> None:
    """Seed a warehouse from the city and fact tables in a relational database."""
    tables = read_exported(spark, Database.from_settings(spark, args.url))
    Warehouse(spark, args.warehouse).seed(*tables)


def _cmd_export_database(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the city and fact tables in a relational database with the warehouse data."""
    export_warehouse(
        Warehouse(spark, args.warehouse), Database.from_settings(spark, args.url)
    )


def _cmd_sync_database(spark: SparkSession, args: Namespace) -> None:
    """Upsert new and changed cities and facts into a relational database."""
    sync_warehouse(
        Warehouse(spark, args.warehouse), Database.from_settings(spark, args.url)
    )


def _build_service(spark: SparkSession, args: Namespace) -> Service:
    if args.replies:
        return RecordedService(spark.read.schema(REPLIES).parquet(args.replies))
    return LiveService(args.url, args.cities_per_second)


def _build_thresholds(args: Namespace) -> RiskThresholds:
    return RiskThresholds(
        **{field.name: getattr(args, field.name) for field in fields(RiskThresholds)}
    )


def _show_or_write(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        write_parquet(df, output_path)
    else:
        df.show(25, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "galewatch", description="Weather-risk analytics on Spark."
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, as KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    bronze_parser = add_command(
        "bronze", _cmd_bronze, "city_list", "bronze", "failures"
    )
    add_command("silver", _cmd_silver, "bronze", "silver")
    gold_parser = add_command("gold", _cmd_gold, "silver", "gold", "warehouse")
    refresh_parser = add_command(
        "refresh", _cmd_refresh, "city_list", "run_folder", "warehouse"
    )
    add_command("deliver", _cmd_deliver, "bronze", "run_folder", "warehouse")
    load_parser = add_command("load", _cmd_load, "silver", "warehouse")
    follow_parser = add_command("follow", _cmd_follow, "landing", "warehouse", "folder")
    stream_parser = add_command("stream", _cmd_stream, "landing", "folder")
    add_command("report", _cmd_report, "warehouse", "output")
    add_command("dashboard", _cmd_dashboard, "warehouse", "selections", "output")
    indicators_parser = add_command("indicators", _cmd_indicators, "warehouse")
    sql_parser = add_command("sql", _cmd_sql, "warehouse", "statement")
    query_parser = add_command("query", _cmd_query, "data_dir")
    rescore_parser = add_command("rescore", _cmd_rescore, "warehouse")
    add_command("backfill", _cmd_backfill, "arrays", "silver", "warehouse", "refusals")
    compact_parser = add_command("compact", _cmd_compact, "warehouse", "new_warehouse")
    add_command("import-bronze", _cmd_import_bronze, "arrays", "bronze", "refusals")
    add_command("import-database", _cmd_import_database, "url", "warehouse")
    add_command("export-database", _cmd_export_database, "warehouse", "url")
    add_command("sync-database", _cmd_sync_database, "warehouse", "url")

    for command_parser in (bronze_parser, refresh_parser):
        command_parser.add_argument(
            "--run-id", type=int, help="by default taken from the clock"
        )
        command_parser.add_argument("--url", default=PUBLIC_SERVICE_URL)
        command_parser.add_argument(
            "--cities-per-second", type=float, default=LiveService.cities_per_second
        )
        command_parser.add_argument(
            "--replies", help="replay these logged replies instead of asking"
        )
    for command_parser in (gold_parser, load_parser, rescore_parser):
        for field in fields(RiskThresholds):
            flag = "--" + field.name.replace("_", "-")
            command_parser.add_argument(flag, type=float, default=field.default)
    for command_parser in (sql_parser, query_parser, rescore_parser):
        command_parser.add_argument("--output", help="write all rows here as Parquet")
    for command_parser in (gold_parser, load_parser):
        command_parser.add_argument(
            "--format", choices=stages.SILVER_READERS, default="csv"
        )
    for command_parser in (follow_parser, stream_parser):
        command_parser.add_argument(
            "--every", help='keep running and look this often, as "5 minutes"'
        )
    load_parser.add_argument(
        "--mode",
        choices=LOAD_MODES,
        default="runs",
        help="whole valid runs, only those not loaded before, or all valid rows with a quarantine",
    )
    compact_parser.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--city-list", help="the city list as Parquet, for the regions job"
    )
    for filter_flag in ("--city", "--level"):
        indicators_parser.add_argument(filter_flag, action="append")
    for date_flag in ("--start", "--end"):
        indicators_parser.add_argument(date_flag, type=date.fromisoformat)
    query_parser.add_argument("name", choices=catalog(), metavar="name")
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in catalog().items()
    )
    return parser
