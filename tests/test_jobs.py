"""Tests for batch job outputs, crash safety and idempotency."""

from datetime import UTC, date, datetime, timedelta

import pandas as pd
import pytest

from fieldmetrics import Warehouse
from fieldmetrics.plans import analysis, cleanup
from fieldmetrics.plans.dashboard import publish_dashboard, build_widget_rows
from fieldmetrics.reports import observations
from fieldmetrics.sources.panel import RECORD_COLUMNS, check_schema, load_panel
from fieldmetrics.sources.schemas import FARM_PANEL, YIELD_INBOX
from fieldmetrics.sources.warehouse import Slice
from tests.support import (
    make_df,
    local_path,
    run_and_crash_before_commit,
    values,
    make_warehouse,
)

BASE_TIMESTAMP = datetime(2026, 2, 1, 12, tzinfo=UTC)


def make_submissions(spark, yields, first_id=1):
    """Build harvest submissions whose ``received_at`` order is the reverse of their ID order."""
    rows = [
        {"yield_mt": text, "received_at": BASE_TIMESTAMP - timedelta(minutes=n)}
        for n, text in enumerate(yields, first_id)
    ]
    return make_df(spark, YIELD_INBOX, rows, first_id)


def make_weekly_reports(*reports):
    return [
        {
            "period_type": "WEEKLY",
            "date_id": date_id,
            "farm_id": farm_id,
            "yield_mt": yield_mt,
            "target_yield_mt": 1000,
        }
        for date_id, farm_id, yield_mt in reports
    ]


def test_deduplication_is_lossless_and_idempotent(spark, store, odd_folder):
    facts_df = Warehouse.from_folder(spark, odd_folder).table("fact_yield")
    assert not cleanup.deduplicate_reports(store, facts_df).isEmpty()
    assert cleanup.deduplicate_reports(store).isEmpty()
    combined_df = (
        store.read("fact_yield")
        .select(facts_df.columns)
        .union(store.read(cleanup.ARCHIVE_TABLE).select(facts_df.columns))
    )
    assert (
        combined_df.orderBy("yield_id").collect()
        == facts_df.orderBy("yield_id").collect()
    )


def test_crash_before_commit_preserves_previous_dashboard(spark, store):
    def publish(target_store, yield_mt):
        return publish_dashboard(
            target_store,
            make_warehouse(spark, fact_yield=[{"yield_mt": yield_mt}]),
            "Q1 2025",
        )

    def get_published_yields():
        table_names = ("yield_card", "crop_mix", "farm_scorecard")
        return {
            y
            for name in table_names
            for y in values(store.read(name), "total_yield_mt")
        }

    publish(store, 1)
    run_and_crash_before_commit(store, lambda target_store: publish(target_store, 2))
    assert get_published_yields() == {1}
    assert ("yield", 2, None) in values(publish(store, 2))
    assert get_published_yields() == {2} and len(store.snapshot().tables) == 10


def test_filters_apply_to_all_dashboard_tables(spark, store):
    harvests = [(1, 1, 10), (1, 2, 30), (2, 2, 500)]
    input_plan = {"planned_qty": 100, "unit_cost_ngn": 1}
    warehouse = make_warehouse(
        spark,
        fact_yield=[
            {"farm_id": f, "crop_id": c, "yield_mt": y, "target_yield_mt": 100}
            for f, c, y in harvests
        ],
        fact_inputs=[
            {"farm_id": f, "crop_id": c, "actual_qty": y} | input_plan
            for f, c, y in harvests
        ],
    )
    cards_df = publish_dashboard(
        store, warehouse, "Q1 2025", Slice(crop="Maize", farm="A")
    )
    assert {("yield", 30), ("utilisation", 30)} < set(
        values(cards_df, "card", "headline")
    )
    widgets_df = build_widget_rows(store.snapshot(), "Q1 2025").dropna(subset="value_1")
    assert sorted(values(widgets_df, "widget", "value_1", "value_2")) == [
        ("actual_forecast_target", 30, 30),
        ("crop_mix", 30, 100),
        ("farm_scorecard", 30, 30),
        ("input_plan_status", 100, 30),
        ("input_shortfalls", 70, 30),
    ]


def test_statistics_rerun_overwrites_previous_output(spark, store, small_folder):
    panel_df = load_panel(spark, small_folder)
    initial_counts = sorted(values(analysis.run_statistics(store, panel_df)))
    run_and_crash_before_commit(
        store, lambda target_store: analysis.run_statistics(target_store, panel_df)
    )
    assert sorted(values(analysis.run_statistics(store, panel_df))) == initial_counts
    for name in (analysis.KPI_EXPORT, analysis.FORECAST_EXPORT):
        csv_parts = [
            pd.read_csv(file) for file in (local_path(store.root) / name).rglob("*.csv")
        ]
        assert sum(map(len, csv_parts)) == dict(initial_counts)[name] > 0


def test_statistics_on_warehouse_facts_reconcile_with_monthly_reports(
    spark, store, odd_folder
):
    warehouse = Warehouse.from_folder(spark, odd_folder)
    row_counts = dict(
        values(
            analysis.run_statistics(store, observations.panel_from_warehouse(warehouse))
        )
    )
    assert len(row_counts) == 16 and all(row_counts.values())
    annual_df = store.read("annual_crop_summary")
    expected = {
        row[:2]: row[2] for row in values(warehouse.yield_totals(["year", "crop_name"]))
    }
    assert {row[:2]: row[2] for row in values(annual_df)} == pytest.approx(expected)
    assert sorted(values(store.read("panel_prepare"), "obs_id")) == list(
        range(1, row_counts["panel_prepare"] + 1)
    )


def test_load_uploads_ingests_csv_files_and_quarantines_malformed_lines(
    store, tmp_path
):
    # The malformed lines are synthetic test data.
    header = ",".join(RECORD_COLUMNS)
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    csv_text = f'﻿{header}\r\n2025-01-01,"Mill, ""Old""",Maïs,1.5,,NaN,3,4,5\r\n\r\n2025-02-30,a,b,1,1,1,1,1,1\r\n'
    (upload_dir / "east + west.csv").write_bytes(csv_text.encode())
    (upload_dir / "north.csv").write_text(f"{header}\ntoo,short\n")
    (upload_dir / "notes.txt").write_text("not an upload")

    statuses = values(
        analysis.load_uploads(store, str(upload_dir)).orderBy("line_id"),
        "file_name",
        "status",
    )
    assert statuses == [
        ("east + west.csv", "ok"),
        ("east + west.csv", "bad_date"),
        ("north.csv", "bad_shape"),
    ]
    parsed_rows = values(store.read(analysis.UPLOADED), *RECORD_COLUMNS)
    assert parsed_rows == [
        (date(2025, 1, 1), 'Mill, "Old"', "Maïs", 1.5, None, None, 3, 4, 5)
    ]
    assert "too,short" in values(store.read(analysis.MALFORMED), "line_text")


def test_check_schema_rejects_missing_and_mistyped_columns(spark):
    panel_df = make_df(spark, FARM_PANEL, [])
    expected_error = (
        "crop should be string but is missing; yield_mt should be double but is string"
    )
    with pytest.raises(ValueError, match=expected_error):
        check_schema(
            panel_df.drop("crop").withColumn("yield_mt", panel_df.farm), FARM_PANEL
        )
