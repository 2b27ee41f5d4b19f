"""Five panel summaries from a single scan: profile, annual totals, correlations, rainfall bands and fertilizer fits.

The scan pre-aggregates observations at a grain fine enough for each summary to roll up independently. Rows are grouped
by year, crop, rainfall band, null pattern of the measures and decimal exponent of the yield, so the number of groups
does not grow with the number of farms. If only one summary is needed, its standalone function reads fewer columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from fieldmetrics.functions.measures import ALL_CROPS
from fieldmetrics.operators import lines, moments
from fieldmetrics.operators.frames import union_all
from fieldmetrics.reports import observations, responses
from fieldmetrics.reports.responses import FERTILIZER, MEASURES, YIELD
from fieldmetrics.session import materialise
from fieldmetrics.sources.tables import literal_table


@dataclass(frozen=True)
class Overview:
    """A panel's partial aggregates (``cells``) and exact yield moments (``yields``), keyed by nullable rainfall band."""

    cells: DataFrame
    yields: dict[object, moments.Moments]

    @classmethod
    def of(cls, panel: DataFrame) -> Overview:
        """Build an overview from prepared observations in a single scan."""
        df = moments.with_decimal_parts(
            panel.withColumns({name: col(name).cast("double") for name in MEASURES}),
            YIELD,
        )
        partial_aggs = materialise(
            df.groupBy(
                "year", "crop", "band_order", "power", *lines.missing_flags(MEASURES)
            ).agg(
                *lines.pair_sums(MEASURES),
                *moments.digit_sum_aggregates(),
                observations.count_null_cells(),
                F.min("obs_id").alias("obs_id"),
                F.min("obs_date").alias("first_date"),
                F.max("obs_date").alias("last_date"),
                F.min(FERTILIZER).alias("least_fertilizer"),
                F.max(FERTILIZER).alias("most_fertilizer"),
                F.sum(YIELD).alias("total_yield"),
                F.sum("attainment_pct").alias("total_attainment"),
                count("attainment_pct").alias("n_attainment"),
            )
        )
        return cls(
            partial_aggs, moments.merge_group_moments(partial_aggs, "band_order")
        )

    def dataset_profile(self, farms: DataFrame) -> DataFrame:
        """Equivalent to :func:`observations.dataset_profile`. ``farms`` must supply ``farm``, which the aggregates lack."""
        total_yield = float(round(sum(band.total for band in self.yields.values())))
        totals = self.cells.selectExpr(
            "zeroifnull(sum(n)) AS n_records",
            "min(first_date) AS first_date",
            "max(last_date) AS last_date",
            "zeroifnull(sum(missing_cells)) AS missing_cells",
        )
        extra_cols = {
            "n_farms": farms.agg(count_distinct("farm")).scalar(),
            "total_yield_mt": lit(total_yield),
        }
        return observations.build_profile_row(
            totals.withColumns(extra_cols), self.cells
        )

    def annual_crop_summary(self) -> DataFrame:
        """Equivalent to :func:`observations.annual_crop_summary`."""
        total_yield = expr("zeroifnull(sum(total_yield)) AS total_yield")
        avg_attainment = expr(
            "try_divide(sum(total_attainment), sum(n_attainment)) AS avg_attainment"
        )
        return (
            self.cells.dropna(subset=["year", "crop"])
            .groupBy("year", "crop")
            .agg(total_yield, avg_attainment)
        )

    def correlation_matrix(self) -> DataFrame:
        """Equivalent to :func:`responses.correlation_matrix`."""
        return responses.round_correlations(
            lines.correlations_from_sums(self.cells, MEASURES)
        )

    def rainfall_response(self) -> DataFrame:
        """Equivalent to :func:`responses.rainfall_response`."""
        return responses.rainfall_response_from_moments(
            self.cells.sparkSession, self.yields
        )

    def fertilizer_lines(self) -> DataFrame:
        """Equivalent to :func:`responses.fertilizer_lines`. A placeholder preserves the overall row for an empty panel."""
        partial_moments = lines.select_pair_moments(
            self.cells, MEASURES, FERTILIZER, YIELD
        )
        scoped = partial_moments.withColumn(
            "scope", expr("explode(array('all', 'crop'))")
        )
        scoped = scoped.withColumn(
            "crop", when(col("scope") == "all", ALL_CROPS).otherwise(col("crop"))
        )
        placeholder = literal_table(
            partial_moments.sparkSession, scope=["all"], crop=[ALL_CROPS], n=[0]
        )
        range_aggs = F.min("least_fertilizer").alias("min_x"), F.max(
            "most_fertilizer"
        ).alias("max_x")
        merged = lines.merge_moments(
            union_all([scoped.dropna(subset="crop"), placeholder]),
            ["scope", "crop"],
            *range_aggs,
        )
        return lines.with_regression_stats(merged)
