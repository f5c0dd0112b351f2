"""Load, build, publish and query air-quality tables."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from typing import Any

from pyspark.sql import SparkSession

from airshed.functions.times import as_utc, timestamp_literal
from airshed.operators import silver
from airshed.operators.gold import GoldRules
from airshed.operators.records import CrawlRules
from airshed.plans import build, ingest, publish, sync, upkeep
from airshed.queries.catalog import QUERIES
from airshed.session import build_session
from airshed.sources.database import Database
from airshed.sources.landing import (
    DEVICES,
    FEEDS,
    LOCATIONS,
    MEASUREMENTS,
    STATIONS,
    Landing,
)
from airshed.sources.warehouse import Warehouse
from airshed.streaming import crawl, refresh, spells, views
from airshed.streaming import ingest as live_ingest
from airshed.streaming.runs import await_streams

STREAMS = {
    "bronze": crawl.start_crawl,
    "stations": live_ingest.start_station_list,
    "devices": live_ingest.start_device_cleaning,
    "trend": views.start_trend,
    "latest": views.start_latest,
    "feed": views.start_feed,
    "forecast": views.start_forecast,
    "alerts": spells.start_critical_alerts,
    "outages": spells.start_outages,
}


def _parse_timestamp(text: str) -> datetime:
    return (
        datetime.now(timezone.utc)
        if text == "now"
        else as_utc(datetime.fromisoformat(text))
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_table_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    tables = [feed.table for feed in FEEDS]
    if table not in tables or not path:
        raise ArgumentTypeError(
            f"expected TABLE=PATH, with TABLE one of {', '.join(tables)}"
        )
    return table, path


_AS_OF_KWARGS = {
    "type": _parse_timestamp,
    "help": "the present: an ISO-8601 time (UTC by default) or 'now'",
}

Options = dict[str, dict[str, Any]]

LANDING_OPTIONS: Options = {
    "--landing": {"required": True, "help": "folder of the raw feeds"},
    "--path": {
        "type": _parse_table_path,
        "action": "append",
        "default": [],
        "metavar": "TABLE=PATH",
        "help": "read one raw table from elsewhere",
    },
    "--files-per-batch": {"type": int, "help": "largest batch of an incremental job"},
}
WAREHOUSE_OPTIONS: Options = {
    "--warehouse": {"required": True, "help": "folder of the stored tables"}
}
AS_OF_OPTIONS: Options = {"--as-of": {**_AS_OF_KWARGS, "required": True}}
OUTPUT_OPTIONS: Options = {
    "--output": {"required": True, "help": "folder for the views"}
}
TABLE_OPTIONS: Options = {
    "--table": {"required": True, "help": "bronze table in the database"}
}
SOURCE_TABLE_OPTIONS: Options = {
    "--silver-table": {"required": True, "help": "silver table in the database"},
    "--gold-table": {"required": True, "help": "gold table in the database"},
}
DATE_RANGE_OPTIONS: Options = {
    "--first": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first date to rebuild",
    },
    "--last": {
        "type": date.fromisoformat,
        "required": True,
        "help": "last date to rebuild",
    },
}
CRAWL_OPTIONS: Options = {
    "--country": {
        "default": CrawlRules.country_code,
        "help": "country code of the records",
    },
    "--pollutants": {
        "nargs": "+",
        "default": CrawlRules.pollutants,
        "help": "parameters to keep",
    },
}
FETCHED_FROM_OPTIONS: Options = {
    "--fetched-from": {
        "type": _parse_timestamp,
        "help": "load only readings fetched at or after this time",
    }
}
GOLD_OPTIONS: Options = {
    "--time-zone": {"default": "UTC", "help": "zone in which a report day begins"}
}

Job = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Job, Options]] = {}


def command(name: str, options: Options) -> Callable[[Job], Job]:
    """Register a job as a subcommand. Its docstring becomes the help text."""

    def register(job: Job) -> Job:
        COMMANDS[name] = job, options
        return job

    return register


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Job failures propagate, so the process exits with a non-zero status."""
    parser = ArgumentParser(prog="airshed", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    args = parser.parse_args(argv)

    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    job, _ = COMMANDS[args.command]
    job(build_session(f"airshed {args.command}"), args)


@command(
    "ingest", LANDING_OPTIONS | WAREHOUSE_OPTIONS | CRAWL_OPTIONS | FETCHED_FROM_OPTIONS
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append records from landing zone responses to bronze."""
    ingest.ingest(
        *_create_landing_and_warehouse(spark, args),
        _build_crawl_rules(args),
        args.fetched_from,
    )


@command(
    "merge", LANDING_OPTIONS | WAREHOUSE_OPTIONS | CRAWL_OPTIONS | FETCHED_FROM_OPTIONS
)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Append only records that are not already in bronze."""
    ingest.merge_new(
        *_create_landing_and_warehouse(spark, args),
        _build_crawl_rules(args),
        args.fetched_from,
    )


@command("import-bronze", LANDING_OPTIONS | WAREHOUSE_OPTIONS)
def _import_bronze(spark: SparkSession, args: Namespace) -> None:
    """Append the landing zone's station_readings table to bronze."""
    ingest.append_bronze(
        _create_landing(spark, args).read(STATIONS), Warehouse(spark, args.warehouse)
    )


@command("import-database", TABLE_OPTIONS | WAREHOUSE_OPTIONS | AS_OF_OPTIONS)
def _import_database(spark: SparkSession, args: Namespace) -> None:
    """Append records from a database table to bronze."""
    database = Database.from_settings(spark)
    warehouse = Warehouse(spark, args.warehouse)
    ingest.import_from_database(database, args.table, warehouse, args.as_of)


@command(
    "ingest-database",
    LANDING_OPTIONS | CRAWL_OPTIONS | FETCHED_FROM_OPTIONS | TABLE_OPTIONS,
)
def _ingest_database(spark: SparkSession, args: Namespace) -> None:
    """Append records from landing zone responses to a database table."""
    database = Database.from_settings(spark)
    landing = _create_landing(spark, args)
    ingest.ingest_to_database(
        landing, database, args.table, _build_crawl_rules(args), args.fetched_from
    )


@command("build", LANDING_OPTIONS | WAREHOUSE_OPTIONS | AS_OF_OPTIONS | GOLD_OPTIONS)
def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver and gold from all readings."""
    landing, warehouse = _create_landing_and_warehouse(spark, args)
    build.build_silver(
        landing.read(STATIONS), landing.read_optional(DEVICES), warehouse
    )
    build.build_gold(
        warehouse.read_silver(), warehouse, args.as_of, GoldRules(args.time_zone)
    )


@command(
    "run",
    LANDING_OPTIONS | WAREHOUSE_OPTIONS | AS_OF_OPTIONS | CRAWL_OPTIONS | GOLD_OPTIONS,
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Ingest landing zone responses, then rebuild silver and gold from the bronze table."""
    rules = _build_crawl_rules(args), GoldRules(args.time_zone)
    build.load_and_build(
        *_create_landing_and_warehouse(spark, args), args.as_of, *rules
    )


@command("refresh", LANDING_OPTIONS | WAREHOUSE_OPTIONS | AS_OF_OPTIONS | GOLD_OPTIONS)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update silver and gold with readings added since the last refresh."""
    refresh.refresh(
        *_create_landing_and_warehouse(spark, args),
        args.as_of,
        GoldRules(args.time_zone),
    )


@command(
    "backfill",
    LANDING_OPTIONS
    | WAREHOUSE_OPTIONS
    | AS_OF_OPTIONS
    | GOLD_OPTIONS
    | DATE_RANGE_OPTIONS,
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill gold for an inclusive date range."""
    landing, warehouse = _create_landing_and_warehouse(spark, args)
    silver_df = silver.build(landing.read(STATIONS), landing.read_optional(DEVICES))
    rules = GoldRules(args.time_zone)
    build.backfill_gold(silver_df, warehouse, args.first, args.last, args.as_of, rules)


@command("publish", WAREHOUSE_OPTIONS | OUTPUT_OPTIONS | AS_OF_OPTIONS)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Materialize the dashboard views from the warehouse's silver and gold tables."""
    source = Warehouse(spark, args.warehouse)
    output = Warehouse(spark, args.output)
    publish.publish_views(source, output, args.as_of).show(truncate=False)


@command("forecast", WAREHOUSE_OPTIONS | OUTPUT_OPTIONS | AS_OF_OPTIONS)
def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Write each city's six-hour forecast and the list of cities where no model could be fitted."""
    source = Warehouse(spark, args.warehouse)
    output = Warehouse(spark, args.output)
    publish.publish_forecast(source, output, args.as_of)


@command("publish-database", SOURCE_TABLE_OPTIONS | OUTPUT_OPTIONS | AS_OF_OPTIONS)
def _publish_database(spark: SparkSession, args: Namespace) -> None:
    """Materialize the dashboard views from silver and gold tables in a database."""
    database = Database.from_settings(spark)
    output = Warehouse(spark, args.output)
    tables = args.silver_table, args.gold_table
    publish.publish_from_database(database, *tables, output, args.as_of).show(
        truncate=False
    )


@command("sync-database", WAREHOUSE_OPTIONS | SOURCE_TABLE_OPTIONS | AS_OF_OPTIONS)
def _sync_database(spark: SparkSession, args: Namespace) -> None:
    """Sync gold and recent silver data to the dashboard database."""
    database = Database.from_settings(spark)
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.one_state():
        gold_df = warehouse.read_gold().withColumn(
            "created_at", timestamp_literal(args.as_of)
        )
        silver_df = warehouse.read_recent_silver(args.as_of)
        sync.sync_gold(gold_df, database, args.gold_table)
        sync.sync_recent_silver(silver_df, database, args.silver_table, args.as_of)


@command("hourly", LANDING_OPTIONS | WAREHOUSE_OPTIONS)
def _hourly(spark: SparkSession, args: Namespace) -> None:
    """Write the quality-controlled hourly table and the rejected readings."""
    landing, warehouse = _create_landing_and_warehouse(spark, args)
    build.build_hourly_record(landing.read(STATIONS), landing.read(DEVICES), warehouse)


@command("compact-silver", WAREHOUSE_OPTIONS)
def _compact_silver(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that incremental refreshes have added to silver."""
    upkeep.compact_silver(Warehouse(spark, args.warehouse))


@command("compact", LANDING_OPTIONS | WAREHOUSE_OPTIONS)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of bronze."""
    landing, warehouse = _create_landing_and_warehouse(spark, args)
    upkeep.compact_bronze(landing.read(STATIONS), warehouse)


@command("quarantine", LANDING_OPTIONS | WAREHOUSE_OPTIONS | CRAWL_OPTIONS)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the readings rejected during ingestion, with their rejection reasons."""
    ingest.quarantine(
        *_create_landing_and_warehouse(spark, args), _build_crawl_rules(args)
    )


@command("screen-devices", LANDING_OPTIONS | WAREHOUSE_OPTIONS)
def _screen_devices(spark: SparkSession, args: Namespace) -> None:
    """Split the device feed into accepted and quarantined rows."""
    landing, warehouse = _create_landing_and_warehouse(spark, args)
    upkeep.quarantine_invalid_readings(landing.read(DEVICES), warehouse)


@command("station-history", LANDING_OPTIONS | WAREHOUSE_OPTIONS)
def _station_history(spark: SparkSession, args: Namespace) -> None:
    """Write each station's version history with effective dates."""
    landing, warehouse = _create_landing_and_warehouse(spark, args)
    upkeep.store_station_history(landing.read(LOCATIONS), warehouse)


@command("sensor-history", LANDING_OPTIONS | WAREHOUSE_OPTIONS)
def _sensor_history(spark: SparkSession, args: Namespace) -> None:
    """Upsert historical measurements from the landing zone into each sensor's history."""
    landing, warehouse = _create_landing_and_warehouse(spark, args)
    ingest.merge_history(landing.read(MEASUREMENTS), warehouse)


@command(
    "stream",
    {"job": {"choices": STREAMS}}
    | LANDING_OPTIONS
    | WAREHOUSE_OPTIONS
    | CRAWL_OPTIONS
    | {
        "--as-of": {**_AS_OF_KWARGS, "default": "now"},
        "--every": {
            "type": _parse_seconds,
            "metavar": "SECONDS",
            "help": "keep running at this pace",
        },
    },
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the available data, or indefinitely with --every."""
    start_stream = STREAMS[args.job]
    kwargs = _filter_supported_kwargs(
        start_stream,
        interval=args.every,
        as_of=args.as_of,
        rules=_build_crawl_rules(args),
    )
    await_streams(start_stream(*_create_landing_and_warehouse(spark, args), **kwargs))


@command(
    "query",
    {
        "name": {
            "choices": QUERIES,
            "metavar": "NAME",
            "help": "see the 'queries' command",
        },
        "--data": {
            "required": True,
            "help": "folder of the raw feeds or of a warehouse",
        },
        "--output": {
            "help": "new folder for the result; without it, the first rows are printed"
        },
        "--as-of": _AS_OF_KWARGS,
        "--city": {"help": "the city of a series or forecast"},
    },
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    query = QUERIES[args.name]
    kwargs = _filter_supported_kwargs(query, as_of=args.as_of, city=args.city)
    if args.city is not None and "city" not in kwargs:
        raise SystemExit(f"{args.name} does not take --city")
    result_df = query(spark, args.data, **kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _create_landing(
    spark: SparkSession, args: Namespace, **default_paths: str
) -> Landing:
    return Landing(
        spark, args.landing, default_paths | dict(args.path), args.files_per_batch
    )


def _create_landing_and_warehouse(
    spark: SparkSession, args: Namespace
) -> tuple[Landing, Warehouse]:
    """Create the landing zone and warehouse. Station readings default to bronze if it exists."""
    warehouse = Warehouse(spark, args.warehouse)
    default_paths = (
        {STATIONS.table: warehouse.bronze.path} if warehouse.bronze.exists() else {}
    )
    return _create_landing(spark, args, **default_paths), warehouse


def _build_crawl_rules(args: Namespace) -> CrawlRules:
    return CrawlRules(args.country, tuple(args.pollutants))


def _filter_supported_kwargs(func: Callable[..., Any], **kwargs: Any) -> dict[str, Any]:
    """Return the keyword arguments named in ``func``'s signature, omitting ``None`` values."""
    parameters = inspect.signature(func).parameters
    return {
        k: value for k, value in kwargs.items() if k in parameters and value is not None
    }
