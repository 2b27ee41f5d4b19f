"""Tests for observation summaries, using small inputs with hand-calculated results."""

import math
import random
from datetime import date
from fractions import Fraction

import pytest

from fieldmetrics.operators.moments import Moments, exact_moments
from fieldmetrics.reports import observations, responses
from fieldmetrics.sources.tables import literal_table
from tests.support import make_monthly_series, make_panel, values


def make_observations_by_rainfall(spark, **yields_by_rainfall):
    """Build a single-crop panel; ``mm50=[1, 2]`` creates two observations with 50 mm of rainfall."""
    rows = [
        (float(label.removeprefix("mm")), y)
        for label, yields in yields_by_rainfall.items()
        for y in yields
    ]
    return make_panel(
        spark,
        [
            {"crop": "Maize", "rainfall_mm": rainfall, "yield_mt": y}
            for rainfall, y in rows
        ],
    )


def test_dataset_profile(spark):
    defaults = {
        "fertilizer_kg_ha": 1,
        "labour_mandays_ha": 1,
        "rainfall_mm": 1,
        "area_planted_ha": 1,
        "target_yield_mt": 1,
    }
    rows = [
        defaults
        | {
            "obs_date": date(2024, 3, 9),
            "farm": "A",
            "crop": "Yam",
            "yield_mt": 12344.2,
        },
        defaults
        | {
            "obs_date": date(2023, 1, 1),
            "farm": "A ",
            "crop": "Maize",
            "yield_mt": 0.3,
            "area_planted_ha": 0,
        },
        defaults | {"farm": "A", "crop": "Yam", "yield_mt": math.inf},
    ]
    profile = values(observations.dataset_profile(make_panel(spark, rows)))
    assert profile == [(3, "Jan 2023", "Mar 2024", 2, "Yam, Maize", 12344, "12,344", 8)]


def test_band_statistics_round_half_to_even_and_keep_empty_bands(spark):
    panel_df = make_observations_by_rainfall(
        spark,
        mm60=[0.1, 0.35, 0.6],
        mm90=[7000000.0, 7000000.15, 7000000.3],
        mm350=[5],
        mm351=[1e9],
    )
    assert values(responses.rainfall_response(panel_df)) == [
        (1, "<60mm", 3, 0.4, 0.2, False),
        (2, "60-90", 3, 7000000.2, 0.2, True),
        (3, "90-120", 0, None, None, False),
        (4, "120-160", 0, None, None, False),
        (5, "160-200", 0, None, None, False),
        (6, "200+", 1, 5, None, False),
    ]


def test_band_statistics_are_exact_near_rounding_ties_and_at_extreme_magnitudes(spark):
    panel_df = make_observations_by_rainfall(
        spark,
        mm50=[0, 0.25000000002, 0.50000000004],
        mm70=[-1e-300, 0.25, 0.5],
        mm100=[3e300, -1e300, -2e300, 1],
        mm150=[1e15, 1e15 + 0.5, 1e15 + 1],
    )
    actual = values(responses.rainfall_response(panel_df), "mean_yield", "std_yield")
    assert actual[:4] == [
        (0.3, 0.3),
        (0.2, 0.3),
        (0.2, pytest.approx(2.160246899469287e300)),
        (1e15 + 0.5, 0.5),
    ]


def test_moments_of_random_doubles_match_exact_fractions_in_one_scan(spark):
    rng = random.Random(2)
    rows_read = spark.sparkContext.accumulator(0)
    numbers = [
        round(rng.gauss(0, 10 ** rng.randint(-3, 14)), rng.randint(0, 20))
        for _ in range(3_000)
    ]
    numbers += [
        float(f"{rng.randrange(-999, 999)}e{rng.randint(-300, 300)}")
        for _ in range(3_000)
    ]

    def count_batch_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = literal_table(spark, key=[0, 1, 2] * 2_000, x=numbers)
    actual = exact_moments(df.mapInArrow(count_batch_rows, df.schema), "key", "x")
    exact_groups = [[Fraction(repr(x)) for x in numbers[key::3]] for key in range(3)]
    assert actual == {
        key: Moments(len(group), sum(group), sum(x * x for x in group))
        for key, group in enumerate(exact_groups)
    }
    assert rows_read.value == len(numbers)


def test_yield_totals_avoid_catastrophic_cancellation(spark):
    rows = [
        row | {"obs_date": date(2024, 1, 1)}
        for row in make_monthly_series("A", [2e16, -1e16, -1e16, 3])
    ]
    panel_df = make_panel(spark, [row | {"area_planted_ha": 1} for row in rows])
    assert values(
        observations.dataset_profile(panel_df), "total_yield_mt", "total_yield_text"
    ) == [(3, "3")]
    assert values(
        observations.quarterly_kpis(panel_df), "total_yield", "avg_yield_ha"
    ) == [(3, 0.75)]


def test_peak_tie_resolves_to_driest_band_despite_floating_point_error(spark):
    panel_df = make_observations_by_rainfall(spark, mm50=[0.15], mm100=[0.1, 0.2])
    assert values(
        responses.rainfall_response(panel_df).filter("is_peak"), "band_order"
    ) == [1]
    assert values(responses.rainfall_peak_by_crop(panel_df)) == [
        ("Maize", 3, 0.15, "<60mm", 1, 0.15, 1)
    ]


def test_fertilizer_regression_handles_degenerate_inputs(spark):
    points_by_farm = {
        "flat": [(1, 0.1), (2, 0.1), (4, 0.1)],
        "one dose": [(0.1, 1), (0.1, 2), (0.1, 4)],
        "perfect": [(70.1, 900.3), (70.2, 900.0), (70.4, 899.4)],
        "two rows": [(1, 1), (2, 2)],
    }
    rows = [
        {"farm": farm, "crop": "Maize", "fertilizer_kg_ha": x, "yield_mt": y}
        for farm, points in points_by_farm.items()
        for x, y in points
    ]
    fits_df = (
        responses.fertilizer_fit_by_farm(make_panel(spark, rows))
        .orderBy("farm")
        .drop("farm", "crop")
    )
    flat, one_dose, perfect, two_rows = values(fits_df)
    assert flat == (3, 0, 0.1, None, 0, None)
    assert (one_dose, two_rows) == ((3, *[None] * 5), (2, *[None] * 5))
    assert perfect == (3, pytest.approx(-3), pytest.approx(1110.6), -1, 0, 0)
