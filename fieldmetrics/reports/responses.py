"""Yield response to fertilizer, labour and rainfall, computed from prepared observations."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, try_divide

from fieldmetrics.functions.arithmetic import round_double, exact_mean
from fieldmetrics.functions.measures import ALL_CROPS, RAINFALL_LABELS, band_label
from fieldmetrics.functions.statistics import SIGNIFICANCE, pair_moments
from fieldmetrics.operators import lines
from fieldmetrics.operators.huber import huber_fit
from fieldmetrics.operators.moments import Moments, exact_moments
from fieldmetrics.operators.sampling import sample_per_group
from fieldmetrics.sources.tables import literal_table

YIELD, FERTILIZER = "yield_mt", "fertilizer_kg_ha"
MEASURES = (YIELD, FERTILIZER, "labour_mandays_ha", "rainfall_mm", "area_planted_ha")


def correlation_matrix(panel: DataFrame) -> DataFrame:
    """Compute pairwise correlations of yield, fertilizer, labour, rainfall and planted area to three decimal places."""
    return round_correlations(lines.correlation_matrix(panel, MEASURES))


def round_correlations(matrix: DataFrame) -> DataFrame:
    """Round ``r`` to three decimal places for reporting."""
    return matrix.withColumn("r", round_double(col("r"), 3))


def fertilizer_lines(panel: DataFrame) -> DataFrame:
    """Fit a least-squares regression of yield on fertilizer, overall (``scope`` is ``all``) and per ``crop``."""
    pairs = panel.dropna(subset=[FERTILIZER, YIELD])
    moment_aggs = pair_moments(FERTILIZER, YIELD)
    overall = pairs.agg(
        lit("all").alias("scope"), lit(ALL_CROPS).alias("crop"), *moment_aggs
    )
    per_crop = (
        pairs.dropna(subset="crop")
        .groupBy("crop")
        .agg(lit("crop").alias("scope"), *moment_aggs)
    )
    return lines.with_regression_stats(overall.unionByName(per_crop))


def fertilizer_yield_test(fitted: DataFrame, alpha: float = SIGNIFICANCE) -> DataFrame:
    """Test each correlation from :func:`fertilizer_lines` for significance. The sign of ``r`` gives its direction."""
    return fitted.select(
        "scope",
        "crop",
        "n",
        "r",
        "p_value",
        (col("p_value") < alpha).alias("significant"),
    )


def fertilizer_trend_line(fitted: DataFrame, points: int = 100) -> DataFrame:
    """Generate the chart's trend line points from the overall fit returned by :func:`fertilizer_lines`."""
    trend_line = lines.line_points(fitted.filter("scope = 'all'"), points)
    return trend_line.select("point_no", "x", "y_hat", "slope", "intercept", "r")


def fertilizer_fit_by_farm(panel: DataFrame) -> DataFrame:
    """Regress yield on fertilizer per farm and crop, with standard errors. Results are null below three observations."""
    fits = lines.linear_fit(
        panel.dropna(subset=["farm", "crop"]), FERTILIZER, YIELD, ["farm", "crop"]
    )
    stat_cols = ("slope", "intercept", "r", "slope_stderr", "p_value")
    return fits.selectExpr(
        "farm",
        "crop",
        "n",
        *(f"if(n >= 3, {name}, NULL) AS {name}" for name in stat_cols),
    )


def robust_fertilizer_fit(panel: DataFrame, min_rows: int = 30) -> DataFrame:
    """Regress yield on fertilizer per crop using Huber loss, which is robust to outliers such as mistyped yields."""
    return huber_fit(panel, FERTILIZER, YIELD, ["crop"], min_rows)


def fertilizer_scatter_sample(panel: DataFrame, size: int = 200) -> DataFrame:
    """Return a deterministic sample of each crop's observations, small enough for a scatter plot."""
    eligible = panel.select("crop", "obs_id", FERTILIZER, YIELD).dropna()
    sample = sample_per_group(eligible, "crop", "obs_id", size)
    return sample.selectExpr(
        "crop", "sample_no", "group_rows AS crop_rows", "obs_id", FERTILIZER, YIELD
    )


def rainfall_response(panel: DataFrame) -> DataFrame:
    """Compute yield statistics for all six rainfall bands, including empty ones, and flag the highest mean.

    Means and standard deviations are exact for yields of any magnitude and need one scan. Ties go to the driest band.
    """
    return rainfall_response_from_moments(
        panel.sparkSession, exact_moments(panel, "band_order", YIELD)
    )


def rainfall_response_from_moments(
    spark: SparkSession, band_moments: Mapping[object, Moments]
) -> DataFrame:
    """Build the :func:`rainfall_response` table from the yield moments of the non-empty bands."""
    band_numbers = range(1, len(RAINFALL_LABELS) + 1)
    peak = max(
        (number for number in band_numbers if number in band_moments),
        key=lambda number: band_moments[number].mean,
        default=None,
    )
    bands = [band_moments.get(number, Moments()) for number in band_numbers]
    return literal_table(
        spark,
        band_order=pa.array(band_numbers, pa.int32()),
        rainfall_bin=list(RAINFALL_LABELS),
        n=[band.n for band in bands],
        mean_yield=pa.array([band.rounded_mean(1) for band in bands], pa.float64()),
        std_yield=pa.array([band.rounded_deviation(1) for band in bands], pa.float64()),
        is_peak=[number == peak for number in band_numbers],
    )


def rainfall_peak_by_crop(panel: DataFrame) -> DataFrame:
    """Compare mean yield in each crop's best rainfall band with its overall mean. Ties go to the driest band."""
    means = (
        panel.dropna(subset=["crop", "band_order", YIELD])
        .groupingSets([["crop", "band_order"], ["crop"]], "crop", "band_order")
        .agg(count("*").alias("n"), exact_mean(YIELD).alias("mean"))
    )
    crop_stats = means.groupBy("crop").agg(
        expr("max(struct(n, mean)) FILTER (WHERE band_order IS NULL) AS overall"),
        expr(
            "max(struct(mean, -band_order, band_order, n)) FILTER (WHERE band_order IS NOT NULL) AS peak"
        ),
    )
    return crop_stats.select(
        "crop",
        "overall.n",
        col("overall.mean").alias("crop_mean"),
        band_label(col("peak.band_order")).alias("peak_bin"),
        col("peak.n").alias("peak_n"),
        col("peak.mean").alias("peak_mean"),
        try_divide("peak.mean", "overall.mean").alias("peak_ratio"),
    )
