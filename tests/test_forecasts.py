"""Tests for trend forecasts, ARIMA forecasts and the normality test."""

from datetime import date

import numpy as np
import pytest

from fieldmetrics.functions.dates import shift_month
from fieldmetrics.reports import forecasts
from fieldmetrics.sources.panel import load_panel
from fieldmetrics.sources.tables import literal_table
from tests.support import make_monthly_series, make_panel, values


def make_points(spark, **yields_by_farm):
    rows = [
        row
        for farm, yields in yields_by_farm.items()
        for row in make_monthly_series(farm, yields, date(2024, 7, 1))
    ]
    return forecasts.monthly_yield_series(make_panel(spark, rows))


def make_points_from_matrix(spark, matrix: np.ndarray):
    """Build a DataFrame with one monthly time series per matrix row."""
    num_series, num_months = matrix.shape
    return literal_table(
        spark,
        farm=np.arange(num_series).repeat(num_months),
        crop=["Maize"] * matrix.size,
        month_start=[
            shift_month(date(2010, 1, 1), month) for month in range(num_months)
        ]
        * num_series,
        value=matrix.ravel(),
    )


def test_trend_forecast_matches_known_values(spark):
    series_df = make_points(spark, A=[1766.3, 1597.6, 1622.6, 1611.4, 1668.3, 1649.7])
    assert values(
        forecasts.trend_forecast(series_df),
        "month_label",
        "forecast_mt",
        "ci_lower",
        "ci_upper",
    ) == [
        ("Jan 2025", 1614.4, 1511.0, 1717.9),
        ("Feb 2025", 1603.5, 1500.1, 1707.0),
        ("Mar 2025", 1592.6, 1489.1, 1696.1),
        ("Apr 2025", 1581.7, 1478.2, 1685.2),
        ("May 2025", 1570.8, 1467.3, 1674.2),
        ("Jun 2025", 1559.9, 1456.4, 1663.3),
    ]


def test_forecasts_extrapolate_below_zero_and_skip_short_series(spark):
    series_df = make_points(spark, line=[99, 12, 10, 8, 6, 4, 2], short=[1, 2, 3, 4, 5])
    expected = [0, -2, -4, -6, -8, -10]
    trend_rows = values(
        forecasts.trend_forecast(series_df),
        "farm",
        "forecast_mt",
        "ci_lower",
        "ci_upper",
    )
    assert trend_rows == [("line", y, y, y) for y in expected]
    rolling_values = values(
        forecasts.rolling_forecast(series_df).orderBy("step"), "forecast_mt"
    )
    assert rolling_values == pytest.approx(expected, abs=1e-9)


def test_forecasts_with_custom_window_and_horizon(spark):
    history = [5.0, 9.0, 4.0, 8.0, 13.0]
    series_df = make_points(spark, A=history)
    coeffs = np.polyfit(range(4), history[-4:], 1)
    assert (
        values(forecasts.trend_forecast(series_df, 4, 2), "forecast_mt")
        == np.polyval(coeffs, [4, 5]).round(1).tolist()
    )
    for _ in range(9):
        history.append(np.polyval(np.polyfit(range(4), history[-4:], 1), 4))
    assert values(
        forecasts.rolling_forecast(series_df, 4, 9).orderBy("step"), "forecast_mt"
    ) == pytest.approx(history[5:])


def test_normality_test_has_nominal_false_positive_rate_and_detects_skew(spark):
    rng = np.random.default_rng(3)

    def get_rejection_rate(increments: np.ndarray) -> float:
        results_df = forecasts.difference_normality_test(
            make_points_from_matrix(spark, increments.cumsum(axis=1))
        )
        return np.mean(np.array(values(results_df, "p_value")) < 0.05)

    assert 0.03 < get_rejection_rate(rng.normal(size=(1000, 48))) < 0.08
    assert get_rejection_rate(rng.exponential(size=(200, 48))) > 0.85


@pytest.mark.parametrize(
    ("ar", "ma", "d"),
    [(0, 0, 0), (0.5, 0, 0), (0, 0.7, 0), (0, 0, 1), (0.6, 0, 1), (0, -0.5, 1)],
)
def test_arima_is_close_to_true_model_on_held_out_months(spark, ar, ma, d):
    def simulate(shocks: np.ndarray) -> np.ndarray:
        path = shocks.copy()
        for t in range(1, path.shape[1]):
            path[:, t] += ar * path[:, t - 1] + ma * shocks[:, t - 1]
        return 500 + ((path + 4).cumsum(axis=1) if d else path)

    shocks = np.random.default_rng(11).normal(0, 10, (300, 126))
    series = simulate(shocks)
    oracle_forecast = simulate(shocks * (np.arange(126) < 120))[:, 120:].ravel()
    forecast_pdf = (
        forecasts.arima_forecast(make_points_from_matrix(spark, series[:, :120]))
        .toPandas()
        .sort_values(["farm", "step"])
    )
    actual = series[:, 120:].ravel()
    assert (
        np.abs(forecast_pdf.forecast_mt - actual).mean()
        < 1.1 * np.abs(oracle_forecast - actual).mean()
    )
    assert (
        0.91
        < ((forecast_pdf.ci_lower <= actual) & (actual <= forecast_pdf.ci_upper)).mean()
        < 0.98
    )
    assert forecast_pdf[["p", "d", "q"]].value_counts().idxmax() == (
        ar != 0,
        d,
        ma != 0,
    )


def test_arima_on_degenerate_series(spark):
    series_df = make_points(
        spark, flat=[0.1] * 30, line=[3 * x for x in range(30)], once=[7], twice=[4, 6]
    )
    constant, linear, one_point, two_points = (
        forecasts.arima_forecast(series_df).where("step = 2").orderBy("farm").collect()
    )
    assert (
        constant.forecast_mt,
        constant.ci_lower,
        constant.ci_upper,
    ) == pytest.approx((0.1,) * 3)
    assert (linear.forecast_mt, linear.ci_lower, linear.ci_upper) == pytest.approx(
        (93,) * 3
    )
    assert (one_point.month_start, one_point.forecast_mt, one_point.ci_lower) == (
        date(2024, 9, 1),
        7,
        None,
    )
    assert two_points.ci_lower < two_points.forecast_mt == 5 < two_points.ci_upper


def test_arima_outperforms_trend_forecast_on_sample_panel(spark, medium_folder):
    series_df = forecasts.monthly_yield_series(load_panel(spark, medium_folder))
    train_df = series_df.where("month_start < '2024-07-01'")
    join_keys = ["farm", "crop", "month_start"]
    trend_df = (
        forecasts.chart_series(train_df)
        .where("kind = 'forecast'")
        .select(*join_keys, "yield_mt")
    )
    eval_pdf = (
        forecasts.arima_forecast(train_df)
        .join(trend_df, join_keys)
        .join(series_df, join_keys)
        .toPandas()
    )
    assert (eval_pdf.forecast_mt - eval_pdf.value).abs().mean() < (
        eval_pdf.yield_mt - eval_pdf.value
    ).abs().mean()
    assert (
        eval_pdf.value.between(
            eval_pdf.ci_lower - 1e-6, eval_pdf.ci_upper + 1e-6
        ).mean()
        > 0.88
    )


def test_compare_methods_scores_on_held_out_points(spark):
    series_df = make_points(
        spark, bends=[*range(0, 16, 2), *[14] * 6], short=list(range(11))
    )
    scores = {
        method: metrics
        for _, method, *metrics in values(forecasts.compare_methods(series_df))
    }
    overshoot_metrics = [6, 7, 7, np.sqrt(np.mean(np.arange(2, 14, 2) ** 2))]
    assert scores == {
        "last_value": [6, 0, 0, 0, None],
        "trend": pytest.approx([*overshoot_metrics, 0]),
        "rolling": pytest.approx([*overshoot_metrics, None]),
        "arima": pytest.approx([*overshoot_metrics, 0]),
    }
