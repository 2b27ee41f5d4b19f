"""Statistics, models and forecasts on the observation panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldmetrics.reports import forecasts, observations, responses, yield_model
from fieldmetrics.sources.panel import load_panel


def panel_prepare(spark: SparkSession, source: str) -> DataFrame:
    """Return the observations enriched with calendar columns, ratios and rainfall band."""
    return observations.prepared_rows(load_panel(spark, source))


def dataset_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return a one-row summary of the observations."""
    return observations.dataset_profile(load_panel(spark, source))


def quarterly_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return quarterly totals and means per farm and crop."""
    return observations.quarterly_kpis(load_panel(spark, source))


def annual_crop_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return annual total yield and mean attainment per crop."""
    return observations.annual_crop_summary(load_panel(spark, source))


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return pairwise correlations of yield, fertilizer, labour, rainfall and planted area."""
    return responses.correlation_matrix(load_panel(spark, source))


def fertilizer_yield_test(spark: SparkSession, source: str) -> DataFrame:
    """Test for correlation between fertilizer and yield, overall and per crop."""
    return responses.fertilizer_yield_test(
        responses.fertilizer_lines(load_panel(spark, source))
    )


def fertilizer_trend_line(spark: SparkSession, source: str) -> DataFrame:
    """Return points along the regression line of yield on fertilizer."""
    return responses.fertilizer_trend_line(
        responses.fertilizer_lines(load_panel(spark, source))
    )


def fertilizer_fit_by_farm(spark: SparkSession, source: str) -> DataFrame:
    """Fit the yield response to fertilizer for each farm and crop."""
    return responses.fertilizer_fit_by_farm(load_panel(spark, source))


def robust_fertilizer_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit a fertilizer response per crop that is robust to outliers from mistyped yields."""
    return responses.robust_fertilizer_fit(load_panel(spark, source))


def fertilizer_scatter_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return a deterministic sample per crop for the fertilizer vs. yield scatter plot."""
    return responses.fertilizer_scatter_sample(load_panel(spark, source))


def rainfall_response(spark: SparkSession, source: str) -> DataFrame:
    """Return yield statistics per rainfall band."""
    return responses.rainfall_response(load_panel(spark, source))


def rainfall_peak_by_crop(spark: SparkSession, source: str) -> DataFrame:
    """Return the best-performing rainfall band for each crop."""
    return responses.rainfall_peak_by_crop(load_panel(spark, source))


def model_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the encoded and standardized features for the yield model."""
    return yield_model.features(load_panel(spark, source))


def holdout_split(spark: SparkSession, source: str) -> DataFrame:
    """Return the deterministic 80/20 train/test split."""
    return yield_model.split(load_panel(spark, source)).select(
        "obs_id", "crop", "year", "is_test"
    )


def yield_model_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Return actual vs. predicted yield from the model fitted on the training set."""
    return yield_model.fit_with_holdout(load_panel(spark, source)).predictions()


def yield_model_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the yield model on the test set."""
    return yield_model.fit_with_holdout(load_panel(spark, source)).metrics()


def yield_model_top_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the yield model's six most important features."""
    return yield_model.fit_with_holdout(load_panel(spark, source)).top_features()


def yield_model_coefficients(spark: SparkSession, source: str) -> DataFrame:
    """Return the coefficients and scaling parameters of the model fitted on all complete observations."""
    return yield_model.fit_on_all(load_panel(spark, source))


def yield_model_by_crop(spark: SparkSession, source: str) -> DataFrame:
    """Fit a separate yield model for each crop."""
    return yield_model.fit_per_crop(load_panel(spark, source))


def yield_model_year_validation(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the yield model with leave-one-year-out cross-validation."""
    return yield_model.validate_by_year(load_panel(spark, source))


def series_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return a summary of the monthly yield series for each farm and crop."""
    return forecasts.series_summary(
        forecasts.monthly_yield_series(load_panel(spark, source))
    )


def difference_normality_test(spark: SparkSession, source: str) -> DataFrame:
    """Test the first differences of each monthly series for normality."""
    return forecasts.difference_normality_test(
        forecasts.monthly_yield_series(load_panel(spark, source))
    )


def forecast_chart_series(spark: SparkSession, source: str) -> DataFrame:
    """Return the history of each series followed by its trend forecast and interval."""
    return forecasts.chart_series(
        forecasts.monthly_yield_series(load_panel(spark, source))
    )


def forecast_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest the trend forecast and return errors and interval coverage per crop and horizon."""
    return forecasts.backtest(forecasts.monthly_yield_series(load_panel(spark, source)))


def rolling_trend_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Return a six-month rolling regression forecast for each series."""
    return forecasts.rolling_forecast(
        forecasts.monthly_yield_series(load_panel(spark, source))
    )


def arima_series_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Fit an ARIMA model per series and return six-month forecasts with 95% intervals."""
    return forecasts.arima_forecast(
        forecasts.monthly_yield_series(load_panel(spark, source))
    )


def forecast_method_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare the trend, rolling and ARIMA forecasts with a naive baseline on the last six months of each series."""
    return forecasts.compare_methods(
        forecasts.monthly_yield_series(load_panel(spark, source))
    )
