"""Run farm production jobs and reports on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from fieldmetrics.functions.dates import parse_quarter_bounds, resolve_utc_time
from fieldmetrics.plans import (
    analysis,
    build,
    cleanup,
    compaction,
    loads,
    retention,
    scorecard,
    tables,
    weekly,
)
from fieldmetrics.plans.dashboard import publish_dashboard
from fieldmetrics.plans.farm_copies import copy_by_farm, warehouse_of_farms
from fieldmetrics.plans.outputs import count_rows, publish
from fieldmetrics.plans.sql_access import SqlAccess, publish_catalog, refresh_catalog
from fieldmetrics.plans.update import update_warehouse
from fieldmetrics.queries import QUARTER
from fieldmetrics.queries import analysis as analysis_queries
from fieldmetrics.queries import dashboard as dashboard_queries
from fieldmetrics.queries import quality as quality_queries
from fieldmetrics.queries import warehouse as warehouse_queries
from fieldmetrics.reports.observations import panel_from_warehouse
from fieldmetrics.session import build_session
from fieldmetrics.sources.csv_files import export_csv
from fieldmetrics.sources.panel import load_panel
from fieldmetrics.sources.schemas import (
    CROP_PRICES,
    FACT_INPUTS,
    FACT_YIELD,
    INBOX_BY_TABLE,
    TABLES,
    YIELD_INBOX,
)
from fieldmetrics.sources.store import Store
from fieldmetrics.sources.tables import read_table
from fieldmetrics.sources.warehouse import Slice, Warehouse
from fieldmetrics.streaming import jobs
from fieldmetrics.streaming.runner import read_stream

REPORTS = {
    name: function
    for module in (
        warehouse_queries,
        quality_queries,
        analysis_queries,
        dashboard_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}

STREAMS = {
    "yield-intake": (jobs.take_in_yields, YIELD_INBOX),
    "weekly-kpis": (jobs.track_weekly_kpis, FACT_YIELD),
    "farm-status": (jobs.track_farm_status, FACT_YIELD),
    "input-spend": (jobs.track_input_spend, FACT_INPUTS),
}

ARGUMENTS = {
    "source": {"help": "a folder of source tables, or a built warehouse"},
    "warehouse": {"help": "the warehouse's folder"},
    "output": {"help": "the folder to publish into"},
    "table": {"choices": list(INBOX_BY_TABLE)},
    "facts": {"choices": [FACT_YIELD.name, FACT_INPUTS.name]},
    "farm_code": {"help": "the farm's code"},
    "folders": {
        "type": int,
        "help": "how many folders the farms are dealt into (default: %(default)s)",
    },
    "inbox": {"help": "Parquet submissions for that table"},
    "prices": {"help": "a Parquet table of crop_id and price_ngn_mt"},
    "uploads": {"help": "a folder of CSV files"},
    "report": {
        "choices": sorted(REPORTS),
        "metavar": "report",
        "help": "one of: %(choices)s",
    },
    "statement": {
        "help": "SQL over the star schema, weekly_kpi_summary, vw_monthly_yield or vw_input_utilisation"
    },
    "database": {
        "help": "the catalog database to publish in (default: named after the warehouse's folder)"
    },
    "inboxes": {"help": "a folder that holds farm_inbox, yield_inbox and input_inbox"},
    "crop": {"help": "show only the crops of this name"},
    "farm": {"help": "show only the farms of this name"},
    "live_table": {"choices": list(jobs.MERGE_ON_READ_TABLES)},
    "job": {"choices": list(STREAMS)},
    "landing": {"help": "the folder in which Parquet files land"},
    "reports": {"help": "the folder in which harvest reports land"},
    "bookings": {"help": "the folder in which input bookings land"},
    "quarter": {"help": "such as 'Q1 2025'"},
    "period": {
        "help": "the current quarter, for reports that have one (default: %(default)s)"
    },
    "clock": {
        "type": datetime.fromisoformat,
        "help": "the time to run as of, UTC unless stated (default: now)",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "the time of the last run, UTC unless stated",
    },
    "before": {
        "type": datetime.fromisoformat,
        "help": "when the oldest running job began, UTC unless stated",
    },
    "reset": {"action": "store_true", "help": "also empty the tables that exist"},
    "every": {
        "help": "keep running at this interval, such as '10 minutes' (default: stop once caught up)"
    },
    "file_format": {"choices": ["parquet", "csv"]},
}
PREVIEW_ROWS = 40


def init_command(spark: SparkSession, warehouse: str, reset: bool = False) -> None:
    """Create an empty warehouse, ready for loading."""
    tables.create_tables(Store(spark, warehouse), reset)


def build_command(
    spark: SparkSession, source: str, warehouse: str, clock: datetime | None = None
) -> DataFrame:
    """Rebuild the star schema, its views and its standard reports."""
    return build.build_warehouse(
        Store(spark, warehouse), Warehouse.from_folder(spark, source), clock
    )


def load_command(
    spark: SparkSession, table: str, inbox: str, warehouse: str
) -> loads.LoadResult:
    """Validate new submissions and append them to a warehouse table."""
    submissions_df = spark.read.schema(INBOX_BY_TABLE[table].ddl).parquet(inbox)
    return loads.load_inbox(Store(spark, warehouse), TABLES[table], submissions_df)


def update_command(
    spark: SparkSession, inboxes: str, warehouse: str, clock: datetime | None = None
) -> DataFrame:
    """Load all pending submissions, then refresh the weekly summary and the standard reports."""
    pending_by_table = {
        name: read_table(spark, inboxes, INBOX_BY_TABLE[name])
        for name in ("dim_farm", "fact_yield", "fact_inputs")
    }
    return update_warehouse(Store(spark, warehouse), pending_by_table, clock)


def publish_command(
    spark: SparkSession, warehouse: str, database: str | None = None
) -> DataFrame:
    """Register the star schema, weekly summary and both views in the catalog so other sessions can query them."""
    return spark.sql(
        f"SHOW TABLES IN `{publish_catalog(Store(spark, warehouse), database)}`"
    ).filter("NOT isTemporary")


def load_prices_command(spark: SparkSession, prices: str, warehouse: str) -> DataFrame:
    """Overwrite the warehouse's crop price table, which the revenue card requires."""
    return publish(
        Store(spark, warehouse),
        CROP_PRICES.name,
        spark.read.schema(CROP_PRICES.ddl).parquet(prices),
    )


def refresh_weekly_command(
    spark: SparkSession, warehouse: str, clock: datetime | None = None
) -> weekly.RefreshResult:
    """Upsert the last 14 days into the weekly summary."""
    return weekly.refresh_weekly_kpis(
        Store(spark, warehouse), Warehouse.from_folder(spark, warehouse), clock
    )


def backfill_weekly_command(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill the weekly summary from the full history."""
    merged_df = weekly.backfill_weekly_kpis(
        Store(spark, warehouse), Warehouse.from_folder(spark, warehouse)
    )
    return merged_df.groupBy("merge_action").count()


def scorecard_command(
    spark: SparkSession, warehouse: str, since: datetime | None = None
) -> DataFrame:
    """Write the full quarterly scorecard, or incrementally merge the reports received --since a given time."""
    store = Store(spark, warehouse)
    source = Warehouse.from_folder(spark, warehouse)
    if since is None:
        scorecard.write_scorecard(store, source)
        return store.read(scorecard.SCORECARD_TABLE).groupBy().count()
    reports = source.table(FACT_YIELD.name)
    new_reports = reports.filter(
        reports.created_at.isNull() | (reports.created_at >= resolve_utc_time(since))
    )
    return (
        scorecard.refresh_scorecard(store, source, new_reports)
        .groupBy("merge_action")
        .count()
    )


def remove_resent_command(spark: SparkSession, warehouse: str) -> str:
    """Deduplicate resubmitted reports and archive the superseded versions."""
    return f"{cleanup.deduplicate_reports(Store(spark, warehouse)).count()} versions archived"


def load_uploads_command(spark: SparkSession, uploads: str, output: str) -> DataFrame:
    """Load the CSV files uploaded by farms into a typed table."""
    return (
        analysis.load_uploads(Store(spark, output), uploads).groupBy("status").count()
    )


def statistics_command(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Run summary statistics, significance tests, models, forecasts and exports on the observations."""
    return analysis.run_statistics(Store(spark, output), load_panel(spark, source))


def warehouse_statistics_command(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Run the statistics job on observations derived from the warehouse fact tables."""
    return analysis.run_statistics(
        Store(spark, output), panel_from_warehouse(Warehouse.from_folder(spark, source))
    )


def exports_command(
    spark: SparkSession, source: str, output: str, uploads: str | None = None
) -> DataFrame:
    """Refresh the KPI and forecast CSV exports at fixed paths, from the observations and any --uploads."""
    paths = (
        f"{output}/{name}" for name in (analysis.KPI_EXPORT, analysis.FORECAST_EXPORT)
    )
    return count_rows(
        analysis.refresh_exports(
            Store(spark, output), load_panel(spark, source), uploads, *paths
        )
    )


def dashboard_command(
    spark: SparkSession,
    source: str,
    output: str,
    quarter: str,
    crop: str | None = None,
    farm: str | None = None,
) -> DataFrame:
    """Publish all dashboard tables, optionally filtered by --crop, --farm or both."""
    filters = Slice(crop=crop, farm=farm)
    return publish_dashboard(
        Store(spark, output), Warehouse.from_folder(spark, source), quarter, filters
    )


def report_command(
    spark: SparkSession,
    report: str,
    source: str,
    period: str = QUARTER,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame | str:
    """Preview a report, or publish it in full to --output. Inbox and observation reports require a source folder."""
    quarter_end = parse_quarter_bounds(period)[1]
    date_kwargs = {
        "quarter": period,
        "as_of": quarter_end,
        "clock": datetime.combine(quarter_end, time.min),
    }
    report_params = inspect.signature(REPORTS[report]).parameters
    report_df = REPORTS[report](
        spark,
        source,
        **{name: value for name, value in date_kwargs.items() if name in report_params},
    )
    return _publish_or_return(report, report_df, output, file_format)


def sql_command(
    spark: SparkSession,
    warehouse: str,
    statement: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame | str:
    """Preview the result of a SQL statement, or publish it in full to --output."""
    return _publish_or_return(
        "sql_result",
        SqlAccess(Store(spark, warehouse)).sql(statement),
        output,
        file_format,
    )


def _publish_or_return(
    name: str, df: DataFrame, output: str | None, file_format: str
) -> DataFrame | str:
    """Publish ``df`` and return its path, or return ``df`` unchanged if ``output`` is None."""
    if output is None:
        return df
    store = Store(df.sparkSession, output)
    if file_format == "csv":
        export_csv(df, f"{store.root}/{name}")
        return f"{store.root}/{name}"
    publish(store, name, df)
    return store.snapshot().folders(name)[0]


def stream_command(
    spark: SparkSession,
    job: str,
    landing: str,
    warehouse: str,
    every: str | None = None,
    output: str | None = None,
) -> None:
    """Run a streaming job that updates a table as files land. Concurrent streams each need their own --output."""
    start_query, table = STREAMS[job]
    store = Store(spark, output or warehouse)
    stream_df = read_stream(spark, landing, table)
    start_query(
        store, stream_df, lambda: Warehouse.from_folder(spark, warehouse), every
    ).awaitTermination()


def live_command(
    spark: SparkSession,
    live_table: str,
    warehouse: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame | str:
    """Preview a table maintained by a streaming job, or publish it in full to --output."""
    current_df = jobs.MERGE_ON_READ_TABLES[live_table].read(
        Store(spark, warehouse).snapshot()
    )
    return _publish_or_return(f"current_{live_table}", current_df, output, file_format)


def match_streams_command(
    spark: SparkSession,
    reports: str,
    bookings: str,
    output: str,
    every: str | None = None,
) -> None:
    """Join the input booking and monthly report streams as files land in either."""
    streams = read_stream(spark, reports, FACT_YIELD), read_stream(
        spark, bookings, FACT_INPUTS
    )
    jobs.match_inputs_to_yields(
        Store(spark, output), *streams, every
    ).awaitTermination()


def copy_by_farm_command(
    spark: SparkSession, warehouse: str, folders: int = 32
) -> None:
    """Maintain a copy of the fact tables clustered by farm, so that farm-history scans less data."""
    copy_by_farm(Store(spark, warehouse), folders)


def farm_history_command(
    spark: SparkSession,
    facts: str,
    farm_code: str,
    warehouse: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame | str:
    """Preview one farm's reports or bookings in date order, or publish them in full to --output."""
    snapshot = Store(spark, warehouse).snapshot()
    table = TABLES[facts]
    farms_df = snapshot.read("dim_farm")
    farm_warehouse = warehouse_of_farms(
        snapshot,
        [
            farm.farm_id
            for farm in farms_df.filter(farms_df.farm_code == farm_code).take(1)
        ],
    )
    history_df = (
        farm_warehouse.table(facts)
        .select(*table.stored_columns)
        .orderBy("date_id", table.id_column)
    )
    return _publish_or_return("farm_history", history_df, output, file_format)


def compact_command(spark: SparkSession, warehouse: str) -> str:
    """Compact the small data folders written by batch loads and streaming jobs."""
    store = Store(spark, warehouse)
    stored_tables = store.snapshot().tables
    merge_on_read_reduction = sum(
        table.compact(store)
        for name, table in jobs.MERGE_ON_READ_TABLES.items()
        if name in stored_tables
    )
    regular_reduction = compaction.compact(
        store,
        *(name for name in stored_tables if name not in jobs.MERGE_ON_READ_TABLES),
    )
    return f"{merge_on_read_reduction + regular_reduction} folders fewer"


def folders_command(spark: SparkSession, output: str) -> str:
    """List the data folders of every published table in the current snapshot."""
    snapshot = Store(spark, output).snapshot()
    return "\n".join(
        folder for name in sorted(snapshot.tables) for folder in snapshot.folders(name)
    )


def unused_folders_command(spark: SparkSession, output: str) -> str:
    """List superseded or uncommitted folders for a retention job to clean up."""
    return "\n".join(Store(spark, output).snapshot().unused_folders())


def scratch_folders_command(spark: SparkSession, before: datetime) -> str:
    """List scratch tables written to the shared folder before a cutoff time, for a retention job to clean up."""
    return "\n".join(retention.find_stale_scratch_folders(spark, before))


COMMANDS: dict[str, Callable[..., object]] = {
    "init": init_command,
    "build": build_command,
    "load": load_command,
    "update": update_command,
    "publish": publish_command,
    "load-prices": load_prices_command,
    "refresh-weekly": refresh_weekly_command,
    "backfill-weekly": backfill_weekly_command,
    "scorecard": scorecard_command,
    "remove-resent": remove_resent_command,
    "load-uploads": load_uploads_command,
    "statistics": statistics_command,
    "warehouse-statistics": warehouse_statistics_command,
    "exports": exports_command,
    "dashboard": dashboard_command,
    "report": report_command,
    "sql": sql_command,
    "stream": stream_command,
    "match-streams": match_streams_command,
    "live": live_command,
    "copy-by-farm": copy_by_farm_command,
    "farm-history": farm_history_command,
    "compact": compact_command,
    "folders": folders_command,
    "unused-folders": unused_folders_command,
    "scratch-folders": scratch_folders_command,
}
# Commands whose jobs modify published tables without refreshing the catalog themselves.
WRITE_COMMANDS = {
    "init",
    "load",
    "refresh-weekly",
    "backfill-weekly",
    "remove-resent",
    "stream",
    "copy-by-farm",
}


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from command signatures: required parameters are positional, and the rest are options."""
    parser = argparse.ArgumentParser(prog="fieldmetrics", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option, default=parameter.default, **ARGUMENTS[parameter.name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("fieldmetrics").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    command = args.pop("command")
    result = COMMANDS[command](spark, **args)
    if command in WRITE_COMMANDS:
        refresh_catalog(Store(spark, args["warehouse"]))
    if isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS, truncate=False)
    elif result is not None:
        print(result)
