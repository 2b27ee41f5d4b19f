"""ARIMA forecasting for many short monthly time series.

Spark aggregates the records into one array per series and distributes them across the cluster. Within a task, series of
equal length are fitted together as one NumPy matrix. Order selection follows Hyndman and Khandakar, Journal of
Statistical Software 27(3), 2008: d by a KPSS test, then p and q by the corrected Akaike information criterion (AICc).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from fieldmetrics.functions.measures import Z_95

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KPSS_CRITICAL_5_PCT = 0.463
MA_GRID = np.arange(-9, 10) / 10
MIN_POINTS_PER_TERM = 5
FORECAST_SCHEMA = "step int, forecast double, std_error double, p int, d int, q int"


def arima_forecast(
    df: DataFrame, keys: Sequence[str], horizon: int = 6, z: float = Z_95
) -> DataFrame:
    """Forecast each series in ``df`` using ARIMA(p, d, q) with a constant, where p <= 2, d <= 1 and q <= 1.

    Returns ``step``, ``month_start``, ``forecast``, a prediction interval of ``z`` standard errors and the selected
    orders. Short series fall back to a mean or drift forecast, and a single observation has no interval.
    """
    history = sort_array(collect_list(struct("month_start", "value")))["value"]
    series = df.groupBy(*keys).agg(
        F.max("month_start").alias("last_month"), history.alias("history")
    )

    def forecast_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, length_group in batch.groupby(batch["history"].map(len)):
                values = np.stack(length_group["history"])
                diff_orders = _needs_differencing(values).astype(int)
                for d in np.unique(diff_orders):
                    metadata = length_group[diff_orders == d].drop(columns="history")
                    forecast_columns = _forecast(values[diff_orders == d], d, horizon)
                    yield metadata.loc[metadata.index.repeat(horizon)].assign(
                        **forecast_columns
                    )

    forecasts = series.mapInPandas(
        forecast_batches, f"{series.drop('history').schema.toDDL()}, {FORECAST_SCHEMA}"
    )
    return forecasts.selectExpr(
        *keys,
        "step",
        "add_months(last_month, step) AS month_start",
        "forecast",
        f"forecast - {z}D * std_error AS ci_lower",
        f"forecast + {z}D * std_error AS ci_upper",
        *"pdq",
    )


def _needs_differencing(values: np.ndarray) -> np.ndarray:
    """Return whether the KPSS test rejects level stationarity for each row."""
    n = values.shape[1]
    centred = values - values[:, :1]
    centred -= centred.mean(axis=1, keepdims=True)
    max_lag = int(3 * n**0.5 / 13)
    long_run_ss = np.sum(centred**2, axis=1)
    for lag in range(1, max_lag + 1):
        long_run_ss += (
            2
            * (1 - lag / (max_lag + 1))
            * np.sum(centred[:, lag:] * centred[:, :-lag], axis=1)
        )
    return (
        np.sum(centred.cumsum(axis=1) ** 2, axis=1)
        > KPSS_CRITICAL_5_PCT * n * long_run_ss
    )


def _fit_arma(centred: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fit ARMA models to each row by conditional least squares and select the best by AICc.

    Returns the constant and AR coefficients, the MA coefficient, p, the last residual and the residual variance. For a
    fixed MA coefficient the residuals are linear in the other parameters, so each grid value needs one small solve.
    """
    num_series, n = centred.shape
    padded = np.pad(centred, ((0, 0), (2, 0)))
    terms = np.stack(
        [np.ones_like(centred), padded[:, 1:-1], padded[:, :-2], centred], axis=-1
    )
    filtered = np.repeat(terms[:, None], len(MA_GRID), axis=1)
    for t in range(1, n):
        filtered[:, :, t] -= MA_GRID[:, None] * filtered[:, :, t - 1]
    gram = filtered.swapaxes(-1, -2) @ filtered

    coefs = np.zeros((num_series, 3, len(MA_GRID), 3))
    for p in range(3):
        normal_matrix = gram[..., : p + 1, : p + 1] * (
            1 + 1e-10 * np.eye(p + 1)
        ) + 1e-12 * np.eye(p + 1)
        coefs[:, p, :, : p + 1] = np.linalg.solve(
            normal_matrix, gram[..., : p + 1, 3:]
        )[..., 0]
    residual_ss = np.maximum(
        gram[:, None, :, 3, 3] - np.sum(coefs * gram[:, None, :, 3, :3], axis=-1), 0
    )

    num_terms = np.arange(3)[:, None] + (MA_GRID != 0)
    ar1, ar2 = coefs[..., 1], coefs[..., 2]
    is_valid = (
        ((num_terms == 0) | (n >= MIN_POINTS_PER_TERM * (num_terms + 1)))
        & (np.abs(ar1) < 1 - ar2)
        & (ar2 > -1)
    )
    aicc = n * np.log(residual_ss / n + 1e-12) + 2 * (num_terms + 2) * n / np.maximum(
        n - num_terms - 3, 1
    )
    p, ma_idx = np.unravel_index(
        np.where(is_valid, aicc, np.inf).reshape(num_series, -1).argmin(axis=1),
        num_terms.shape,
    )

    row_idx = np.arange(num_series)
    best_coefs = coefs[row_idx, p, ma_idx]
    last_terms = filtered[row_idx, ma_idx, -1]
    variance = (
        residual_ss[row_idx, p, ma_idx] / (n - 1 - num_terms[p, ma_idx])
        if n > 1
        else np.full(num_series, np.nan)
    )
    return (
        best_coefs,
        MA_GRID[ma_idx],
        p,
        last_terms[:, 3] - np.sum(best_coefs * last_terms[:, :3], axis=1),
        variance,
    )


def _forecast(values: np.ndarray, d: int, horizon: int) -> dict[str, np.ndarray]:
    """Return forecast columns for differencing order ``d``. Standard errors include the uncertainty of the constant."""
    differenced = np.diff(values, n=d, axis=1)
    mean = differenced.mean(axis=1, keepdims=True)
    coefs, ma, p, last_residual, variance = _fit_arma(differenced - mean)
    constant, ar1, ar2 = coefs.T

    path = list(np.pad(differenced - mean, ((0, 0), (1, 0)))[:, -2:].T)
    impulse_response = [np.zeros_like(ma), np.ones_like(ma)]
    for step in range(horizon):
        ma_coef = ma if step == 0 else 0
        path.append(
            constant + ar1 * path[-1] + ar2 * path[-2] + ma_coef * last_residual
        )
        impulse_response.append(
            ar1 * impulse_response[-1] + ar2 * impulse_response[-2] + ma_coef
        )
    forecast = np.column_stack(path[2:]) + mean
    psi_weights = np.column_stack(impulse_response[1:-1])
    if d:
        forecast = values[:, -1:] + forecast.cumsum(axis=1)
        psi_weights = psi_weights.cumsum(axis=1)
    variance_factor = (psi_weights**2).cumsum(axis=1) + psi_weights.cumsum(
        axis=1
    ) ** 2 / differenced.shape[1]
    return {
        "step": np.tile(np.arange(1, horizon + 1), len(values)),
        "forecast": forecast.ravel(),
        "std_error": np.sqrt(variance[:, None] * variance_factor).ravel(),
        "p": p.repeat(horizon),
        "d": np.full(forecast.size, d),
        "q": (ma != 0).astype(int).repeat(horizon),
    }
