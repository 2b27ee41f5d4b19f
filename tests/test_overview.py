"""Tests that the statistics job shares panel scans and its outputs match the standalone reports."""

import pytest

from fieldmetrics import session
from fieldmetrics.operators import lines
from fieldmetrics.plans import analysis, outputs
from fieldmetrics.queries import analysis as single_reports
from fieldmetrics.queries import build_standalone_sql
from fieldmetrics.reports import observations, responses
from fieldmetrics.reports.overview import Overview
from fieldmetrics.sources.panel import load_panel
from tests.comparison import assert_matches_sql
from tests.support import make_panel, get_physical_plan, values

SERIES_OUTPUTS = (
    "series_summary",
    "difference_normality_test",
    "forecast_chart_series",
)
SUMMARY_OUTPUTS = (
    "dataset_profile",
    "annual_crop_summary",
    "correlation_matrix",
    "fertilizer_yield_test",
    "fertilizer_trend_line",
    "rainfall_response",
)


@pytest.mark.parametrize("source", ["small_folder", "odd_folder"])
def test_shared_scan_outputs_match_standalone_sql(
    spark, store, request, monkeypatch, source
):
    folder = request.getfixturevalue(source)
    written_tables = {}
    monkeypatch.setattr(
        analysis,
        "count_rows",
        lambda tables: written_tables.update(tables) or outputs.count_rows(tables),
    )
    analysis.run_statistics(store, load_panel(spark, folder))
    for name in (
        *SUMMARY_OUTPUTS,
        *SERIES_OUTPUTS,
        analysis.KPI_EXPORT,
        analysis.FORECAST_EXPORT,
    ):
        assert_matches_sql(written_tables[name], folder, build_standalone_sql(name))


def test_panel_is_scanned_five_times_and_series_reports_do_not_shuffle(
    spark, store, small_folder, monkeypatch
):
    panel_df = load_panel(spark, small_folder)
    rows_read = spark.sparkContext.accumulator(0)
    plans = {}

    def count_batch_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def materialise_with_row_counter(df, purpose):
        return (
            session.materialise_table(df, purpose)
            .repartition(3)
            .mapInArrow(count_batch_rows, df.schema)
        )

    def capture_plans_and_write(changes, reports):
        plans.update(
            {
                name: get_physical_plan(reports[name]()).partition("InMemoryTableScan")
                for name in SERIES_OUTPUTS
            }
        )
        outputs.write_reports(changes, reports)

    monkeypatch.setattr(analysis, "materialise_table", materialise_with_row_counter)
    monkeypatch.setattr(analysis, "write_reports", capture_plans_and_write)
    analysis.run_statistics(store, panel_df).collect()
    assert rows_read.value == 5 * panel_df.count()
    assert [
        name
        for name, (above_scan, scan, _) in plans.items()
        if scan and "Exchange" not in above_scan
    ] == [*SERIES_OUTPUTS]


@pytest.mark.parametrize(
    "yields",
    [(2e16, -1e16, -1e16, 3), (0, 0.25000000002, 0.50000000004), (1.25, 1.25, None)],
)
def test_totals_and_stddevs_stay_exact_across_partial_aggregates(spark, yields):
    panel_df = make_panel(
        spark,
        [
            {"crop": str(n), "rainfall_mm": 50, "yield_mt": value}
            for n, value in enumerate(yields)
        ],
    )
    overview = Overview.of(panel_df)
    assert values(overview.dataset_profile(panel_df)) == values(
        observations.dataset_profile(panel_df)
    )
    assert values(overview.rainfall_response()) == values(
        responses.rainfall_response(panel_df)
    )


def test_empty_panel_outputs_match_standalone_reports(spark, store, empty_folder):
    analysis.run_statistics(store, load_panel(spark, empty_folder))
    for name in SUMMARY_OUTPUTS:
        assert sorted(values(store.read(name))) == sorted(
            values(getattr(single_reports, name)(spark, empty_folder))
        )


@pytest.mark.parametrize(("x", "y"), [("a", "b"), ("b", "a"), ("c", "a")])
def test_regression_from_merged_moments_matches_direct_fit_including_constant_x(
    spark, x, y
):
    df = spark.range(50).selectExpr(
        "id % 2 AS key", "id % 7 AS part", "id / 3 AS a", "nullif(id % 9, 4) / 7 AS b"
    )
    df = df.selectExpr("*", "0.1D AS c")
    columns = ["a", "b", "c"]
    stat_columns = ("n", "slope", "intercept", "r")
    partials_df = df.groupBy("key", "part", *lines.missing_flags(columns)).agg(
        *lines.pair_sums(columns)
    )
    merged_df = lines.with_regression_stats(
        lines.merge_moments(
            lines.select_pair_moments(partials_df, columns, x, y), ["key"]
        )
    )
    expected = values(lines.linear_fit(df, x, y, ["key"]).orderBy("key"), *stat_columns)
    assert values(merged_df.orderBy("key"), *stat_columns) == [
        pytest.approx(row) for row in expected
    ]
