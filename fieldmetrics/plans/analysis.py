"""Jobs on the observation panel: loading uploads, exports, model scoring and the full statistical run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from fieldmetrics.operators.numbering import number_rows
from fieldmetrics.plans.outputs import count_rows, publish, write_reports
from fieldmetrics.reports import forecasts, observations, responses, yield_model
from fieldmetrics.reports.overview import Overview
from fieldmetrics.session import materialise, materialise_table, run_concurrently
from fieldmetrics.sources.csv_files import export_csv
from fieldmetrics.sources.panel import RECORD_COLUMNS, parse_uploads, prepare_panel
from fieldmetrics.sources.store import Store

UPLOADED = "uploaded_observations"
MALFORMED = "malformed_upload_lines"
KPI_EXPORT = "monthly_kpi_export"
FORECAST_EXPORT = "trend_forecast_export"
MODEL_TABLE = "yield_model"


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files in a folder as raw lines, with a ``line_id`` that increases within each file."""
    lines_df = spark.read.text(folder, pathGlobFilter="*.csv").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place_in_block"),
        expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
        col("value").alias("line_text"),
    )
    numbered_df, _ = number_rows(
        lines_df, ["file_path", "file_block_start", "place_in_block"], "line_id"
    )
    return numbered_df.select("line_id", "file_name", "line_text")


def load_uploads(store: Store, uploads: DataFrame | str) -> DataFrame:
    """Load valid records from a DataFrame of raw lines or a folder of CSV files, and quarantine malformed lines.

    Returns every record as read back from the store, with its ``status`` and, if that is ``ok``, its typed values.
    """
    lines_df = (
        uploads
        if isinstance(uploads, DataFrame)
        else read_upload_files(store.spark, uploads)
    )
    parsed_df = materialise(parse_uploads(lines_df))
    with store.transaction() as txn:
        writes = [
            partial(
                txn.replace,
                UPLOADED,
                parsed_df.filter("status = 'ok'").drop("line_text", "status"),
            ),
            partial(
                txn.replace,
                MALFORMED,
                parsed_df.filter("status != 'ok'").drop(*RECORD_COLUMNS),
            ),
        ]
        run_concurrently(store.spark, writes)
    valid_df = txn.read(UPLOADED).withColumn("status", lit("ok"))
    return (
        txn.read(MALFORMED)
        .drop("line_text")
        .unionByName(valid_df, allowMissingColumns=True)
    )


def train_and_score(store: Store, panel_df: DataFrame) -> DataFrame:
    """Fit and save the yield model, then use the saved model to estimate missing yields."""
    return yield_model.estimate_missing_yields(
        panel_df, publish(store, MODEL_TABLE, yield_model.fit_on_all(panel_df))
    )


def refresh_exports(
    store: Store,
    records_df: DataFrame,
    uploads: DataFrame | str | None,
    kpi_path: str,
    forecast_path: str,
) -> dict[str, DataFrame]:
    """Overwrite both CSV exports at their fixed paths, then read them back and return them by name.

    The exports cover the observations in ``records_df`` and the valid records of any ``uploads``. Malformed upload
    lines are quarantined in ``store``.
    """
    records_df = records_df.select(*RECORD_COLUMNS)
    if uploads is not None:
        records_df = records_df.unionByName(
            load_uploads(store, uploads).filter("status = 'ok'").select(*RECORD_COLUMNS)
        )
    panel_df = prepare_panel(records_df)
    return _write_exports(panel_df, kpi_path, forecast_path)


def _write_exports(
    panel_df: DataFrame, kpi_path: str, forecast_path: str
) -> dict[str, DataFrame]:
    exports = [
        partial(export_csv, observations.monthly_kpis(panel_df), kpi_path),
        partial(
            export_csv,
            forecasts.trend_forecast(forecasts.monthly_yield_series(panel_df)),
            forecast_path,
        ),
    ]
    return dict(
        zip(
            (KPI_EXPORT, FORECAST_EXPORT),
            run_concurrently(panel_df.sparkSession, exports),
        )
    )


def run_statistics(store: Store, panel_df: DataFrame) -> DataFrame:
    """Publish every summary, test, model output and forecast of prepared observations in one commit, then the exports.

    The panel is materialised once and scanned five times: for its own output, the quarterly KPIs, the model, the five
    :class:`Overview` summaries, and the daily totals. The daily totals are repartitioned by series once and reused by
    all series reports and both exports. Each export is written to a folder named after it. Returns each output's
    ``row_count`` as read back.
    """
    panel_df = materialise_table(panel_df, "panel")
    daily_df = (
        observations.aggregate_by_date(panel_df)
        .repartition(panel_df.rdd.getNumPartitions() or 1, *forecasts.KEYS)
        .persist()
    )
    try:
        return count_rows(
            _publish_statistics(store, panel_df, daily_df)
        ).withColumnRenamed("name", "output_name")
    finally:
        daily_df.unpersist()


def _publish_statistics(
    store: Store, panel_df: DataFrame, daily_df: DataFrame
) -> dict[str, DataFrame]:
    def build_overview() -> tuple[Overview, DataFrame]:
        summaries = Overview.of(panel_df)
        return summaries, materialise(summaries.fertilizer_lines())

    def fit_and_predict() -> tuple[yield_model.HoldoutFit, DataFrame]:
        holdout_fit = yield_model.fit_with_holdout(panel_df)
        return holdout_fit, materialise(holdout_fit.predictions())

    (overview, trend_lines_df), (fit, predictions_df), _ = run_concurrently(
        store.spark, [build_overview, fit_and_predict, daily_df.count]
    )
    series_df = forecasts.monthly_yield_series(daily_df)
    outputs = {
        "panel_prepare": partial(observations.prepared_rows, panel_df),
        "dataset_profile": partial(overview.dataset_profile, daily_df),
        "quarterly_kpis": partial(observations.quarterly_kpis, panel_df),
        "annual_crop_summary": overview.annual_crop_summary,
        "correlation_matrix": overview.correlation_matrix,
        "fertilizer_yield_test": partial(
            responses.fertilizer_yield_test, trend_lines_df
        ),
        "rainfall_response": overview.rainfall_response,
        "fertilizer_trend_line": partial(
            responses.fertilizer_trend_line, trend_lines_df
        ),
        "yield_model_predictions": lambda: predictions_df,
        "yield_model_metrics": partial(yield_model.holdout_metrics, predictions_df),
        "yield_model_top_features": fit.top_features,
        "series_summary": partial(forecasts.series_summary, series_df),
        "difference_normality_test": partial(
            forecasts.difference_normality_test, series_df
        ),
        "forecast_chart_series": partial(forecasts.chart_series, series_df),
    }
    with store.transaction() as txn:
        write_reports(txn, outputs)
    exports = _write_exports(
        daily_df, f"{store.root}/{KPI_EXPORT}", f"{store.root}/{FORECAST_EXPORT}"
    )
    return {name: txn.read(name) for name in outputs} | exports
