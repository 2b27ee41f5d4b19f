"""Streaming jobs whose results are independent of batch boundaries, arrival order and restarts.

Reports can arrive months late and must still be counted, so no watermark would let Spark evict state. The stored table
holds the state instead: each micro-batch is aggregated and appended to a merge-on-read table, so its cost scales with
the batch size. ``dimensions`` is called for every micro-batch to pick up farms that register while a job is running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lead,
    row_number,
    timestamp_micros,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from fieldmetrics.functions.arithmetic import rounded_percent
from fieldmetrics.functions.dates import quarter_label, utc_hour
from fieldmetrics.functions.measures import LOOK_BACK_DAYS, input_cost, performance_flag
from fieldmetrics.operators.merging import MergeOnReadTable
from fieldmetrics.operators.windows import top_n_per_group
from fieldmetrics.plans import weekly
from fieldmetrics.plans.loads import load_submissions, loaded_rows
from fieldmetrics.plans.tables import generation
from fieldmetrics.sources.schemas import FACT_INPUTS, FACT_YIELD
from fieldmetrics.sources.store import Snapshot, Store, Transaction
from fieldmetrics.sources.warehouse import Warehouse, with_derived_columns
from fieldmetrics.streaming.runner import start

LATE_WEEKLY_REPORTS = "late_weekly_reports"
STATUS_KEYS = ["farm_code", "crop_code"]
MICROS_PER_DAY = 86_400_000_000

DimensionLoader = Callable[[], Warehouse]


def take_in_yields(
    store: Store,
    inbox: DataFrame,
    dimensions: DimensionLoader,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest harvest submissions using the batch load logic. Redeliveries are deduplicated regardless of delay.

    A rebuild discards earlier loads, so the stream then reprocesses from the first input file.
    """
    start_generation = generation(store.snapshot(), FACT_YIELD)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if generation(txn, FACT_YIELD) != start_generation:
            raise RuntimeError(
                "The warehouse was rebuilt while its intake ran. Start the intake again."
            )
        load_submissions(txn, FACT_YIELD, batch_df, dimensions())

    return start(store, f"yield_intake_{start_generation}", inbox, process_batch, every)


def hourly_intake(snapshot: Snapshot) -> DataFrame:
    """Count accepted and rejected harvest submissions and sum the accepted yield, per UTC hour of receipt."""
    accepted = loaded_rows(snapshot, FACT_YIELD).select("received_at", "yield_mt")
    rejected = snapshot.read(FACT_YIELD.quarantine).select("received_at")
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy(utc_hour("received_at").alias("hour_start"))
        .agg(
            count("yield_mt").alias("n_accepted"),
            count_if(isnull("yield_mt")).alias("n_rejected"),
            zeroifnull(F.sum("yield_mt")).alias("accepted_yield_mt"),
        )
    )


def track_weekly_kpis(
    store: Store,
    reports: DataFrame,
    dimensions: DimensionLoader,
    every: str | None = None,
    late_days: int = LOOK_BACK_DAYS,
) -> StreamingQuery:
    """Maintain weekly KPIs. Reports created more than ``late_days`` after their report date go to a side table.

    Lateness depends only on the report's date and ``created_at``, never on other records in the stream.
    """
    deadline = timestamp_micros((unix_date("day") + late_days) * MICROS_PER_DAY)
    is_late = isnotnull("created_at") & (col("created_at") > deadline)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        warehouse = dimensions().with_tables(fact_yield=batch_df)
        weekly_reports = warehouse.reports("WEEKLY")
        txn.append(
            LATE_WEEKLY_REPORTS,
            warehouse.known_only(weekly_reports.filter(is_late)).select(
                *FACT_YIELD.columns
            ),
        )
        LIVE_WEEKLY_KPIS.add(
            txn, weekly.weekly_totals(warehouse, weekly_reports.filter(~is_late))
        )

    return start(
        store,
        LIVE_WEEKLY_KPIS.name,
        reports.filter("period_type = 'WEEKLY'"),
        process_batch,
        every,
    )


def track_farm_status(
    store: Store,
    reports: DataFrame,
    dimensions: DimensionLoader,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the report count, latest monthly report and previous performance flag for each farm and crop."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        FARM_STATUS.add(
            txn, _latest_reports(dimensions().with_tables(fact_yield=batch_df))
        )

    return start(
        store,
        FARM_STATUS.name,
        reports.filter("period_type = 'MONTHLY'").drop("notes"),
        process_batch,
        every,
    )


def _newest_first() -> list[Column]:
    return [desc("report_date"), desc("yield_id")]


def _latest_reports(warehouse: Warehouse) -> DataFrame:
    """Select the two latest reports per farm and crop, then join those dimensions. The latest has the report count."""
    keys = ["farm_id", "crop_id"]
    reports = warehouse.reports().withColumnRenamed("day", "report_date")
    latest = top_n_per_group(reports, keys, _newest_first(), 2, "place").join(
        reports.groupBy(*keys).count(), keys
    )
    return warehouse.resolve(with_derived_columns(latest, FACT_YIELD)).select(
        *STATUS_KEYS,
        expr("if(place = 1, count, 0) AS n_reports"),
        "report_date",
        "yield_id",
        "yield_mt",
        performance_flag(col("attainment_pct")).alias("performance_flag"),
    )


def _merge_latest_reports(reports: DataFrame) -> DataFrame:
    """Keep the two latest reports per farm and crop across batches, with the total report count on the latest."""
    window = Window.partitionBy(*STATUS_KEYS)
    row_num = row_number().over(window.orderBy(*_newest_first()))
    columns = {
        "place": row_num,
        "n_reports": when(row_num == 1, F.sum("n_reports").over(window)).otherwise(0),
    }
    return reports.withColumns(columns).filter("place <= 2").drop("place")


def _compute_farm_status(reports: DataFrame) -> DataFrame:
    previous_flag = lead("performance_flag").over(
        Window.partitionBy(*STATUS_KEYS).orderBy(*_newest_first())
    )
    return reports.withColumn("previous_flag", previous_flag).filter("n_reports > 0")


def _with_spend_utilisation(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "quarter_str": quarter_label("quarter_start"),
            "utilisation_pct": rounded_percent("actual_cost_ngn", "planned_cost_ngn"),
            "over_plan": expr("actual_cost_ngn > planned_cost_ngn"),
        }
    )


def _with_match_status(totals: DataFrame) -> DataFrame:
    status = when(col("n_inputs") == 0, "yield_only").when(
        col("n_reports") == 0, "inputs_only"
    )
    return totals.withColumn("match_status", status.otherwise("matched"))


LIVE_WEEKLY_KPIS = MergeOnReadTable.of_sums(
    "live_weekly_kpis", weekly.KEYS, weekly.with_weekly_kpis
)
FARM_STATUS = MergeOnReadTable(
    "farm_status", _merge_latest_reports, _compute_farm_status
)
INPUT_SPEND = MergeOnReadTable.of_sums(
    "input_spend", ["quarter_start", "farm_code"], _with_spend_utilisation
)
INPUT_YIELD_MATCH = MergeOnReadTable.of_sums(
    "input_yield_match", list(FACT_YIELD.references), _with_match_status
)
MERGE_ON_READ_TABLES = {
    table.name: table
    for table in (LIVE_WEEKLY_KPIS, FARM_STATUS, INPUT_SPEND, INPUT_YIELD_MATCH)
}


def track_input_spend(
    store: Store,
    bookings: DataFrame,
    dimensions: DimensionLoader,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain quarterly actual vs. planned spend per farm, from bookings with both quantities and a unit cost."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        warehouse = dimensions().with_tables(fact_inputs=batch_df)
        totals = warehouse.totals(
            warehouse.bookings(),
            ["quarter_start", "farm_code"],
            n_bookings=count("*"),
            planned_cost_ngn=F.sum(
                input_cost(col("planned_qty"), col("unit_cost_ngn"))
            ),
            actual_cost_ngn=F.sum(input_cost(col("actual_qty"), col("unit_cost_ngn"))),
        )
        INPUT_SPEND.add(txn, totals)

    complete_bookings = bookings.dropna(
        subset=["planned_qty", "actual_qty", "unit_cost_ngn"]
    )
    return start(store, INPUT_SPEND.name, complete_bookings, process_batch, every)


def match_inputs_to_yields(
    store: Store, reports: DataFrame, bookings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain input and yield totals and their match status per day, farm and crop, regardless of arrival delay.

    The streams are unioned and aggregated rather than joined, so rows do not fan out and neither side blocks the other.
    """
    keys = list(FACT_YIELD.references)
    yields = reports.filter("period_type = 'MONTHLY'").selectExpr(
        *keys, "true AS is_report", "yield_mt"
    )
    costs = with_derived_columns(bookings, FACT_INPUTS).selectExpr(
        *keys, "false AS is_report", "total_cost_ngn"
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        totals = batch_df.groupBy(*keys).agg(
            expr("count_if(is_report) AS n_reports"),
            expr("count_if(NOT is_report) AS n_inputs"),
            F.sum("yield_mt").alias("yield_mt"),
            F.sum("total_cost_ngn").alias("total_cost_ngn"),
        )
        INPUT_YIELD_MATCH.add(txn, totals)

    return start(
        store,
        INPUT_YIELD_MATCH.name,
        yields.unionByName(costs, allowMissingColumns=True),
        process_batch,
        every,
    )
