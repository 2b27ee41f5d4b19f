"""Tests for physical plan properties that affect report scalability."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, repeat, spark_partition_id

from fieldmetrics import Warehouse, session
from fieldmetrics.operators import effects
from fieldmetrics.operators.joins import join_salted
from fieldmetrics.operators.windows import with_lags_and_ytd_in_blocks
from fieldmetrics.plans.analysis import run_statistics
from fieldmetrics.plans.dashboard import publish_dashboard
from fieldmetrics.queries import analysis, dashboard, quality, warehouse
from fieldmetrics.reports import charts
from fieldmetrics.sources.panel import load_panel
from fieldmetrics.sources.warehouse import Slice
from tests.support import find_entry_points, get_physical_plan, settings

REPORTS = find_entry_points(warehouse, quality, analysis, dashboard)


@pytest.fixture(autouse=True)
def full_plans(spark, large_cluster):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_unpartitioned_windows(spark, small_folder, name):
    plan = get_physical_plan(REPORTS[name](spark, small_folder))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC) )", plan
    )
    reads_notes = bool(re.search(r"ReadSchema: struct<.*notes", plan))
    assert reads_notes == (name == "missing_value_profile")


def test_facts_are_filtered_at_scan_and_aggregated_before_farm_join(
    spark, small_folder
):
    plan = get_physical_plan(dashboard.crop_mix(spark, small_folder))
    assert "EqualTo(period_type,MONTHLY)" in plan
    assert (
        "struct<date_id:int,farm_id:bigint,crop_id:bigint,period_type:string,yield_mt:decimal(10,2)>"
        in plan
    )
    assert re.search(r"SortMergeJoin \[farm_id.*partial_sum\(yield_mt", plan, re.DOTALL)


@pytest.mark.parametrize("name", ["leaders_and_laggards", "fertilizer_scatter_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, small_folder, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(REPORTS[name](spark, small_folder)),
    )


def test_skewed_window_key_is_spread_across_partitions(spark):
    reports_df = spark.range(90_000).selectExpr(
        "id",
        "if(id < 80000, 'union', string(id)) AS farm",
        "DATE '2025-01-01' AS day",
        "1 AS tonnes",
    )
    history_df = with_lags_and_ytd_in_blocks(
        reports_df, ["farm"], ["day", "id"], "tonnes", depth=2, block_rows=500
    )
    hot_key_df = history_df.withColumn("task", spark_partition_id()).filter(
        "farm = 'union'"
    )
    partition_stats = (
        hot_key_df.groupBy("task")
        .agg(count("*"), count("previous_2"), F.min("year_to_date"))
        .collect()
    )
    _, row_counts, lag_2_counts, ytd_totals = zip(*partition_stats)
    assert max(row_counts) < 20_000
    assert (sum(row_counts), sum(lag_2_counts), set(ytd_totals)) == (
        80_000,
        79_998,
        {80_000},
    )


def get_partition_row_fractions(df) -> list[float]:
    """Return the fraction of rows in each partition, with AQE coalescing off. Assumes auto-broadcast is disabled."""
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return [size / sum(sizes) for size in sizes]


def test_crop_join_avoids_skew_when_dimension_is_too_large_to_broadcast(spark):
    label_exprs = (f"string(id) AS crop_{label}" for label in ("code", "name", "type"))
    crops_df = spark.range(400_000).selectExpr(
        "id AS crop_id", *label_exprs, "1 AS target_yield_mt_ha"
    )
    joined_df = Warehouse(lambda _: crops_df).resolve(
        spark.range(9_000).selectExpr("id", "id div 8000 AS crop_id")
    )
    assert max(get_partition_row_fractions(joined_df)) < 0.6
    assert sorted(joined_df.groupBy("crop_name").count().collect()) == [
        ("0", 8_000),
        ("1", 1_000),
    ]


def test_salted_join_spreads_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(9_000).selectExpr(
        "id", "CASE WHEN id < 8000 THEN 0 WHEN id > 8000 THEN id END AS key"
    )
    lookup_df = spark.range(8_501).selectExpr("nullif(id, 1) AS key", "id AS found")
    joined_df = join_salted(skewed_df, lookup_df, ["key"], ["id"], "left")
    assert max(get_partition_row_fractions(joined_df)) < 0.6
    counts = joined_df.selectExpr(
        "count(*)", "count(found)", "count_if(found = nvl(key, 1))"
    ).first()
    assert counts == (9_000, 8_501, 8_501)


def test_fit_unit_effects_does_not_reshuffle_between_iterations(spark, monkeypatch):
    def materialise_and_capture_plan(df):
        result_df = session.materialise(df)
        plans.append(get_physical_plan(df).partition("== Initial Plan ==")[0])
        return result_df

    plans = []
    monkeypatch.setattr(effects, "materialise", materialise_and_capture_plan)
    cells_df = spark.range(60).selectExpr(
        "id div 3 AS farm", "id % 4 AS month", "2 AS n", "double(id * id % 17) AS total"
    )
    assert effects.fit_unit_effects(cells_df, ["farm"], ["month"]).count() == 20
    assert len(plans) > 4 and not re.search(
        r"hashpartitioning\(farm#\w+, \d+\), ENSURE_REQUIREMENTS", "".join(plans)
    )


def test_dashboard_filters_are_pushed_down_to_scan(spark, small_folder):
    source = Warehouse.from_folder(spark, small_folder)
    filtered_source = source.narrowed(
        [Slice(crop="Maize", farm=source.farms.first().farm_name)]
    )
    (pushed_filters,) = re.findall(
        r"fact_yield.parquet.*PushedFilters: (.*)",
        get_physical_plan(charts.crop_mix(filtered_source)),
    )
    assert re.search(r"(In|EqualTo)\(farm_id", pushed_filters) and re.search(
        r"(In|EqualTo)\(crop_id", pushed_filters
    )


def test_approx_reporting_farms_does_not_shuffle_by_farm_id(spark, small_folder):
    plan = get_physical_plan(REPORTS["approx_reporting_farms"](spark, small_folder))
    assert not re.search(r"hashpartitioning\([^)]*farm_id", plan)


def test_publishing_jobs_scan_each_large_table_once(spark, store, small_folder):
    def with_scan_counter(df):
        scan_counter = spark.sparkContext.accumulator(0.0)
        row_count = df.count()

        def count_scans(batches):
            for batch in batches:
                scan_counter.add(len(batch) / row_count)
                yield batch

        return df.mapInArrow(count_scans, df.schema), scan_counter

    source = Warehouse.from_folder(spark, small_folder)
    tables = (
        source.table("fact_yield"),
        source.table("fact_inputs"),
        load_panel(spark, small_folder),
    )
    (yield_df, inputs_df, panel_df), scan_counters = zip(
        *map(with_scan_counter, tables)
    )
    publish_dashboard(
        store, source.with_tables(fact_yield=yield_df, fact_inputs=inputs_df), "Q1 2025"
    )
    run_statistics(store, panel_df)
    assert [counter.value for counter in scan_counters] == pytest.approx([1, 1, 1])


def test_only_tables_within_size_limit_are_broadcast(spark):
    def is_broadcast(right_df):
        return "BroadcastHashJoin" in get_physical_plan(
            spark.range(10).join(right_df, "id")
        )

    assert is_broadcast(session.broadcast_if_small(spark.range(1_000)))
    assert not is_broadcast(session.broadcast_if_small(spark.range(10**9)))
    assert is_broadcast(session.materialize_lookup(spark.range(1_000)))
    assert not is_broadcast(
        session.materialize_lookup(spark.range(session.MAX_BROADCAST_ROWS * 2))
    )
    assert not is_broadcast(
        session.materialize_lookup(
            spark.range(100).withColumn("wide", repeat(lit("x"), 10**5))
        )
    )
