"""Jobs that write data. Each takes an ``output`` folder, which defaults to a new one in shared cluster storage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, lit

from fieldmetrics.functions.dates import parse_quarter_bounds
from fieldmetrics.operators.frames import decimals_to_doubles, union_all
from fieldmetrics.plans import analysis, build, cleanup, loads, weekly
from fieldmetrics.plans.dashboard import publish_dashboard, build_widget_rows
from fieldmetrics.plans.farm_copies import copy_by_farm, warehouse_of_farms
from fieldmetrics.plans.outputs import publish
from fieldmetrics.plans.sql_access import SqlAccess, publish_catalog
from fieldmetrics.plans.tables import copy_tables, create_tables
from fieldmetrics.plans.update import update_warehouse
from fieldmetrics.queries import (
    DEFAULT_RUN_TIME,
    QUARTER,
    REFRESH_RUN_TIMES,
    UPDATE_RUN_TIME,
)
from fieldmetrics.reports import cards, forecasts, inputs, observations
from fieldmetrics.reports.lookups import Lookup, run_lookups
from fieldmetrics.session import new_scratch_path
from fieldmetrics.sources.csv_files import export_csv
from fieldmetrics.sources.panel import load_panel
from fieldmetrics.sources.schemas import (
    DIM_FARM,
    DIMENSIONS,
    FACT_INPUTS,
    FACT_YIELD,
    FACTS,
    INBOX_BY_TABLE,
    PANEL_UPLOADS,
    Table,
)
from fieldmetrics.sources.store import Snapshot, Store
from fieldmetrics.sources.tables import read_table
from fieldmetrics.sources.warehouse import Warehouse

WEEK_ON_WEEK_SQL = """
SELECT week.week_start_date, int(calendar.week_num) AS week_num, week.farm_name, week.crop_name,
       week.week_yield_mt, week.week_target_mt, week.attainment_pct, week.performance_flag, week.refreshed_at,
       earlier.performance_flag AS previous_flag, week.week_yield_mt - earlier.week_yield_mt AS yield_change_mt
FROM weekly_kpi_summary week
LEFT JOIN dim_date calendar ON calendar.full_date = week.week_start_date
LEFT JOIN weekly_kpi_summary earlier
    ON earlier.week_start_date = date_sub(week.week_start_date, 7)
    AND earlier.farm_name = week.farm_name AND earlier.crop_name = week.crop_name
"""

# Analyst queries on the published warehouse. The stored views already join on the partition columns. A direct query
# on the fact table joins on them explicitly and broadcasts its 14 dates to enable partition pruning.
ANALYST_QUERIES = {
    "month": """
        SELECT farm_name, crop_name, count(*) AS n_rows, sum(yield_mt) AS total FROM vw_monthly_yield
        WHERE report_month BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' GROUP BY ALL""",
    "crop": """
        SELECT farm_name, crop_name, count(*) AS n_rows, sum(yield_mt) AS total FROM vw_monthly_yield
        WHERE crop_name = 'Maize' GROUP BY ALL""",
    "days": """
        SELECT farm_name, crop_name, sum(reports) AS n_rows, sum(tonnes) AS total
        FROM (
            SELECT /*+ BROADCAST(dim_date) */ farm_id, crop_id, count(*) AS reports, sum(yield_mt) AS tonnes
            FROM fact_yield JOIN dim_date ON fact_date = full_date AND quarter_folder = year * 10 + quarter
            WHERE period_type = 'WEEKLY' AND period_folder = period_type
              AND full_date BETWEEN DATE '2025-03-14' AND DATE '2025-03-27'
            GROUP BY ALL
        ) JOIN dim_crop USING (crop_id) JOIN dim_farm USING (farm_id) GROUP BY ALL""",
    "inputs": """
        SELECT farm_name, crop_name, count(*) AS n_rows, sum(total_cost_ngn) AS total FROM vw_input_utilisation
        WHERE quarter_str = 'Q1 2025' GROUP BY ALL""",
}


def get_output_store(spark: SparkSession, output: str | None = None) -> Store:
    """Return the store at ``output``, defaulting to a new one in shared scratch storage."""
    return Store(spark, output or new_scratch_path(spark, "fieldmetrics"))


def warehouse_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the star schema, its views and its six reports, and return their row counts."""
    return build.build_warehouse(
        get_output_store(spark, output), Warehouse.from_folder(spark, source), run_time
    )


def warehouse_update(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = UPDATE_RUN_TIME,
) -> DataFrame:
    """Load all pending submissions and refresh the reports, building the warehouse first if it does not exist."""
    store = get_output_store(spark, output)
    if FACT_YIELD.name not in store.snapshot():
        build.build_warehouse(
            store, Warehouse.from_folder(spark, source), DEFAULT_RUN_TIME
        )
    inboxes = {
        table.name: read_table(spark, source, INBOX_BY_TABLE[table.name])
        for table in (DIM_FARM, *FACTS)
    }
    return decimals_to_doubles(
        update_warehouse(store, inboxes, run_time, report_clock=DEFAULT_RUN_TIME)
    )


def warehouse_catalog_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the warehouse to the catalog and run the analyst queries in a new session, given only the database name.

    The warehouse is built first if it does not exist in ``output``.
    """
    store = get_output_store(spark, output)
    if FACT_YIELD.name not in store.snapshot():
        build.build_warehouse(
            store, Warehouse.from_folder(spark, source), DEFAULT_RUN_TIME, database
        )
    session = spark.newSession()
    session.sql(f"USE `{publish_catalog(store, database)}`")
    queries = ANALYST_QUERIES.items()
    return decimals_to_doubles(
        union_all(
            session.sql(sql).select(lit(name).alias("question"), "*")
            for name, sql in queries
        )
    )


def _load_inbox(
    spark: SparkSession, source: str, output: str | None, table: Table
) -> Snapshot:
    """Load a table's inbox, first seeding the target table from the source if it does not exist."""
    store = get_output_store(spark, output)
    warehouse = Warehouse.from_folder(spark, source)
    if table.name not in store.snapshot():
        copy_tables(store, warehouse, [table])
    loads.load_inbox(
        store, table, read_table(spark, source, INBOX_BY_TABLE[table.name]), warehouse
    )
    return store.snapshot()


def farm_load(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Load new farm registrations and return the outcome of each submission."""
    snapshot = _load_inbox(spark, source, output, DIM_FARM)
    common_cols = ("submission_id", "farm_code", "outcome")
    loaded_df = loads.loaded_rows(snapshot, DIM_FARM).select(
        *common_cols, "farm_id", "area_ha", "is_active"
    )
    rejected_df = snapshot.read(DIM_FARM.quarantine).select(*common_cols)
    return decimals_to_doubles(
        loaded_df.unionByName(rejected_df, allowMissingColumns=True)
    )


def yield_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load harvest submissions and return the appended fact rows."""
    loaded_df = loads.loaded_rows(
        _load_inbox(spark, source, output, FACT_YIELD), FACT_YIELD
    )
    key_cols = ("submission_id", "yield_id", *FACT_YIELD.references, "period_type")
    measure_cols = (
        "area_harvested_ha",
        "yield_mt",
        "target_yield_mt",
        *FACT_YIELD.derived,
    )
    return decimals_to_doubles(
        loaded_df.select(*key_cols, *measure_cols, "is_verified")
    )


def input_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load input usage records and return the outcome of each submission."""
    snapshot = _load_inbox(spark, source, output, FACT_INPUTS)
    common_cols = ("submission_id", "outcome")
    value_cols = (
        "input_usage_id",
        "planned_qty",
        "actual_qty",
        "unit_cost_ngn",
        *FACT_INPUTS.derived,
    )
    loaded_df = loads.loaded_rows(snapshot, FACT_INPUTS).select(
        *common_cols, *value_cols
    )
    rejected_df = snapshot.read(FACT_INPUTS.quarantine).select(*common_cols)
    return decimals_to_doubles(
        loaded_df.unionByName(rejected_df, allowMissingColumns=True)
    )


def yield_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate pending harvest submissions and return all rule violations."""
    inbox_df = read_table(spark, source, INBOX_BY_TABLE[FACT_YIELD.name])
    return loads.screen_inbox(
        get_output_store(spark, output),
        FACT_YIELD,
        inbox_df,
        Warehouse.from_folder(spark, source),
    )


def _run_weekly_refreshes(
    store: Store, warehouse: Warehouse, run_times: Sequence[datetime]
) -> Store:
    for run_time in run_times:
        weekly.refresh_weekly_kpis(store, warehouse, run_time)
    return store


def weekly_kpi_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_times: Sequence[datetime] = REFRESH_RUN_TIMES,
) -> DataFrame:
    """Refresh the weekly KPIs once per scheduled run time and return the summary."""
    summary_df = _run_weekly_refreshes(
        get_output_store(spark, output), Warehouse.from_folder(spark, source), run_times
    ).read(weekly.SUMMARY)
    return decimals_to_doubles(summary_df)


def weekly_summary_sql(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_times: Sequence[datetime] = REFRESH_RUN_TIMES,
) -> DataFrame:
    """Expose the weekly summary to SQL after the first refresh, run the rest, and query week-on-week changes."""
    warehouse = Warehouse.from_folder(spark, source)
    store = _run_weekly_refreshes(
        get_output_store(spark, output), warehouse, run_times[:1]
    )
    publish(store, "dim_date", warehouse.table("dim_date"))
    sql_access = SqlAccess(store)
    _run_weekly_refreshes(store, warehouse, run_times[1:])
    return decimals_to_doubles(sql_access.sql(WEEK_ON_WEEK_SQL))


def weekly_kpi_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_times: Sequence[datetime] = REFRESH_RUN_TIMES,
) -> DataFrame:
    """Run the scheduled refreshes, then backfill the summary from the full history and report the changes."""
    warehouse = Warehouse.from_folder(spark, source)
    store = _run_weekly_refreshes(get_output_store(spark, output), warehouse, run_times)
    return decimals_to_doubles(weekly.backfill_weekly_kpis(store, warehouse))


def resent_report_cleanup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated harvest reports and return the superseded versions."""
    superseded_df = cleanup.deduplicate_reports(
        get_output_store(spark, output), read_table(spark, source, FACT_YIELD)
    )
    return decimals_to_doubles(
        superseded_df.select(
            "yield_id", "kept_yield_id", "n_versions", "yield_change_mt"
        )
    )


def fact_layout_lookup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    quarter: str = QUARTER,
    crop: str = "Maize",
) -> DataFrame:
    """Write both fact tables in the lookup layout and return totals filtered by date, period, crop and farm.

    The farm filter uses the farm with the highest ``farm_code``.
    """
    store = get_output_store(spark, output)
    warehouse = Warehouse.from_folder(spark, source)
    date_range = parse_quarter_bounds(quarter)
    copy_tables(store, warehouse, FACTS)
    farm_ids = [
        farm.farm_id for farm in warehouse.farms.orderBy(desc("farm_code")).take(1)
    ]
    crop_ids = (
        warehouse.table("dim_crop")
        .filter(col("crop_name") == crop)
        .agg(collect_set("crop_id"))
        .first()[0]
    )
    lookups = {
        "yield_all": Lookup("fact_yield"),
        "yield_date": Lookup("fact_yield", date_range),
        "yield_period": Lookup("fact_yield", date_range, period_type="WEEKLY"),
        "yield_farm": Lookup("fact_yield", farm_ids=farm_ids),
        "yield_crop": Lookup("fact_yield", crop_ids=crop_ids),
        "inputs_all": Lookup("fact_inputs"),
        "inputs_date": Lookup("fact_inputs", date_range),
        "inputs_farm": Lookup("fact_inputs", farm_ids=farm_ids),
    }
    return decimals_to_doubles(run_lookups(Warehouse(store.snapshot().read), lookups))


def farm_history_lookup(
    spark: SparkSession, source: str, output: str | None = None, num_farms: int = 5
) -> DataFrame:
    """Copy the fact tables by farm and query the copies for the largest farms' quarterly cost per tonne.

    Selects the top ``num_farms`` by area, breaking ties by farm code. The base tables are written first if they do not
    exist in ``output``.
    """
    store = get_output_store(spark, output)
    if FACT_YIELD.name not in store.snapshot():
        create_tables(store)
        copy_tables(store, Warehouse.from_folder(spark, source), [*DIMENSIONS, *FACTS])
    copy_by_farm(store)
    largest_farms = (
        store.read(DIM_FARM.name).orderBy(desc("area_ha"), "farm_code").take(num_farms)
    )
    return decimals_to_doubles(
        inputs.cost_per_tonne(
            warehouse_of_farms(
                store.snapshot(), [farm.farm_id for farm in largest_farms]
            )
        )
    )


def warehouse_to_panel(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and write the monthly observation table from the warehouse fact tables."""
    observations_df = observations.observations_from_warehouse(
        Warehouse.from_folder(spark, source)
    )
    return publish(
        get_output_store(spark, output), "warehouse_observations", observations_df
    )


def panel_csv_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    uploads: str | None = None,
) -> DataFrame:
    """Parse and load farm CSV records from the ``uploads`` folder or, by default, the source table of raw lines."""
    return analysis.load_uploads(
        get_output_store(spark, output),
        uploads or read_table(spark, source, PANEL_UPLOADS),
    )


def monthly_kpi_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the monthly KPI table to CSV and read back the result."""
    kpis_df = observations.monthly_kpis(load_panel(spark, source))
    return export_csv(
        kpis_df, f"{get_output_store(spark, output).root}/{analysis.KPI_EXPORT}"
    )


def trend_forecast_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the six-month trend forecast per farm and crop to CSV and read back the result."""
    forecast_df = forecasts.trend_forecast(
        forecasts.monthly_yield_series(load_panel(spark, source))
    )
    return export_csv(
        forecast_df,
        f"{get_output_store(spark, output).root}/{analysis.FORECAST_EXPORT}",
    )


def yield_model_scoring(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit and save the yield model, then predict the missing yields."""
    return analysis.train_and_score(
        get_output_store(spark, output), load_panel(spark, source)
    )


def statistics_run(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the full statistical analysis and return the row count of each output."""
    return analysis.run_statistics(
        get_output_store(spark, output), load_panel(spark, source)
    )


def warehouse_statistics_run(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the full statistical analysis on observations derived from the warehouse fact tables."""
    panel = observations.panel_from_warehouse(Warehouse.from_folder(spark, source))
    return analysis.run_statistics(get_output_store(spark, output), panel)


def dashboard_publish(
    spark: SparkSession, source: str, output: str | None = None, quarter: str = QUARTER
) -> DataFrame:
    """Publish all dashboard tables and return the four headline cards."""
    return publish_dashboard(
        get_output_store(spark, output), Warehouse.from_folder(spark, source), quarter
    )


def dashboard_filtered_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    quarter: str = QUARTER,
    crop: str = "Maize",
    farm: str | None = None,
) -> DataFrame:
    """Publish dashboards filtered by crop, by farm and by both to separate folders, and return their widget data."""
    root = get_output_store(spark, output).root
    warehouse = Warehouse.from_folder(spark, source)
    widget_dfs = []
    for data_slice in cards.build_filter_slices(warehouse, crop, farm):
        store = Store(spark, f"{root}/{data_slice.name}")
        publish_dashboard(store, warehouse, quarter, data_slice)
        widget_dfs.append(
            build_widget_rows(store.snapshot(), quarter).select(
                lit(data_slice.name).alias("slice_name"), "*"
            )
        )
    return union_all(widget_dfs)
