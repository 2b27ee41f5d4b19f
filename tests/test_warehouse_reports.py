"""Tests for warehouse reports on small datasets with hand-calculated expected results."""

from datetime import date

import numpy as np
import pytest

from fieldmetrics import Warehouse
from fieldmetrics.reports import cards, completeness, integrity, views
from fieldmetrics.sources.schemas import FARM_INBOX, YIELD_INBOX
from tests.support import make_df, values, make_warehouse

# Two months of data for four farms: (date, farm, crop, harvested area, yield, target, rainfall).
TWO_MONTH_ROWS = [
    (20250101, 1, 1, 515, 1642.5, 1560, 138.2),
    (20250201, 1, 1, 518, 1558.3, 1560, 102.4),
    (20250101, 2, 2, 455, 1038.2, 980, 142.1),
    (20250201, 2, 2, 456, 992.1, 980, 108.7),
    (20250101, 3, 1, 500, 1700.0, 1560, 135.8),
    (20250201, 3, 1, 503, 1625.0, 1560, 99.1),
    (20250101, 4, 3, 428, 669.4, 720, 130.5),
    (20250201, 4, 3, 425, 631.8, 720, 110.2),
]


@pytest.fixture
def four_farms(spark):
    columns = (
        "date_id",
        "farm_id",
        "crop_id",
        "area_harvested_ha",
        "yield_mt",
        "target_yield_mt",
        "rainfall_mm",
    )
    return make_warehouse(
        spark,
        fact_yield=[
            dict(zip(columns, row), is_verified=row[1] != 4) for row in TWO_MONTH_ROWS
        ],
    )


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (completeness.completeness_audit, ("completeness_pct", "farm_name")),
    ],
)
def test_standard_reports_are_sorted(spark, odd_folder, report, order):
    sort_keys = values(report(Warehouse.from_folder(spark, odd_folder)), *order)
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_completeness_audit(four_farms):
    audit_rows = values(completeness.completeness_audit(four_farms))
    assert [row[2:] for row in audit_rows[:8]] == [(36, 0, 36, 0, 0, 0)] * 8
    assert [row[2:] for row in audit_rows[8:]] == [(36, 2, 34, 5.6, 2, 0)] * 3 + [
        (36, 2, 34, 5.6, 0, 0)
    ]


def test_duplicate_increases_expected_count_and_mid_month_report_is_ignored(spark):
    warehouse = make_warehouse(
        spark,
        fact_yield=[
            {"date_id": d, "yield_mt": 1} for d in (20250101, 20250101, 20250215)
        ],
    )
    scope = completeness.AuditScope(2025, 2025, ("Oil Palm",))
    assert values(completeness.completeness_audit(warehouse, scope))[-1] == (
        "A",
        "Oil Palm",
        13,
        2,
        11,
        15.4,
        0,
        0,
    )
    gaps_df = completeness.reporting_gaps(warehouse, scope).filter("farm_code = 'FA'")
    assert values(gaps_df) == [
        ("FA", "Oil", date(2025, 2, 1), date(2025, 12, 1), 11, True)
    ]


def test_performance_flag_uses_stored_attainment_not_display_value(spark):
    cases = [("949.60", 1000), ("949.95", 1000), (5, None), (5, 0), (-5, -5)]
    warehouse = make_warehouse(
        spark,
        fact_yield=[{"yield_mt": y, "target_yield_mt": target} for y, target in cases],
    )
    views.register_view(warehouse, "vw_monthly_yield")
    actual = values(
        spark.sql(
            "SELECT attainment_pct, performance_flag FROM vw_monthly_yield ORDER BY yield_id"
        )
    )
    assert actual == [
        (95.0, "At Risk"),
        (95.0, "On Track"),
        *[(None, "Below Target")] * 3,
    ]


def test_rule_violations_count_each_submission_once(spark):
    farms_df = make_df(
        spark,
        FARM_INBOX,
        [{"farm_code": "x" * 11, "farm_name": "New", "state": "North"}],
    )
    reports_df = make_df(
        spark,
        YIELD_INBOX,
        [{"yield_mt": "1"}, {"yield_mt": "n/a", "farm_id": 99}, {"yield_mt": "?"}],
    )
    violations_df = integrity.rule_violations(
        make_warehouse(spark),
        {"dim_farm": farms_df, "fact_yield": reports_df.union(reports_df)},
    )
    assert sorted(values(violations_df)) == [
        ("dim_farm", "farm_code", "too_long", 1, 1),
        ("fact_yield", "farm_id", "unknown", 1, 2),
        ("fact_yield", "yield_mt", "not_number", 2, 2),
    ]


def test_headline_cards_apply_slice_filters(four_farms):
    slices = [cards.Slice("palm", crop="Oil Palm"), cards.Slice("nobody", farm="Z")]
    card_values = {
        row[:2]: row[2]
        for row in values(cards.headline_cards(four_farms, "Q1 2025", slices))
    }
    assert card_values["palm", "yield"] == 6525.8
    assert card_values["palm", "completeness"] == pytest.approx(100 * 4 / 12)
    assert [card_values["nobody", card] for card in cards.CARD_METRICS] == [None] * 4


def test_approx_distinct_farm_count_per_period_is_within_tolerance(spark):
    farms_df = spark.range(30_000).selectExpr(
        "id AS farm_id",
        "'F' AS farm_code",
        "'F' AS farm_name",
        "'S' AS state",
        "'R' AS region",
        "true AS is_active",
    )
    reports_df = farms_df.selectExpr(
        "farm_id",
        "1L AS crop_id",
        "'DAILY' AS period_type",
        "explode(array(20250101, 20250102, 20250201)) AS date_id",
    )
    rows = completeness.reporting_farms(
        make_warehouse(spark).with_tables(dim_farm=farms_df, fact_yield=reports_df)
    ).collect()
    counts = sorted((row.grain, row.n_reports) for row in rows)
    assert counts == [
        ("month", 30_000),
        ("month", 60_000),
        ("quarter", 90_000),
        ("year", 90_000),
    ]
    assert [row.approx_farms for row in rows] == [pytest.approx(30_000, rel=0.03)] * 4
