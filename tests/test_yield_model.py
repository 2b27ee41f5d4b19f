"""Tests for the train/test split, sampling and regression models, using NumPy as the reference."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from fieldmetrics.plans import analysis
from fieldmetrics.reports import responses, yield_model
from fieldmetrics.sources.panel import load_panel
from tests.support import make_panel, values

FEATURES = list(yield_model.MODEL_SPEC.features)


@pytest.fixture(params=["medium_folder", "odd_folder"])
def panel(spark, request):
    return load_panel(spark, request.getfixturevalue(request.param))


def observations(count: int, seed: int = 0, **overrides) -> list[dict]:
    """Generate random complete observations. Each override is a constant or a function of the row."""
    rng = np.random.default_rng(seed)
    rows = [
        {
            "obs_date": date(2022 + i % 3, rng.integers(1, 13), 1),
            "crop": str(rng.choice(["b", "c", "d"])),
            "yield_mt": rng.normal(500, 50),
            **{name: round(rng.uniform(10, 90), 1) for name in FEATURES[:3]},
        }
        for i in range(count)
    ]
    return [
        row
        | {
            name: value(row) if callable(value) else value
            for name, value in overrides.items()
        }
        for row in rows
    ]


def build_design_matrix(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.get_dummies(
        pdf[[*FEATURES, "crop"]], columns=["crop"], drop_first=True
    ).astype(float)


def fit_numpy_least_squares(
    pdf: pd.DataFrame, train_mask: np.ndarray
) -> tuple[pd.Series, np.ndarray]:
    """Return the minimum-norm standardized least-squares coefficients and the predictions for all rows."""
    design = build_design_matrix(pdf)
    scaled = (
        (design - design.mean()) / design.std(ddof=0).where(design.nunique() > 1)
    ).fillna(0)
    centred = (scaled - scaled[train_mask].mean()).to_numpy()
    label = pdf.yield_mt[train_mask]
    coefficients = np.linalg.lstsq(
        centred[train_mask], label - label.mean(), rcond=1e-9
    )[0]
    return (
        pd.Series(coefficients, design.columns),
        centred @ coefficients + label.mean(),
    )


def assert_fit_matches_numpy(fit: yield_model.HoldoutFit) -> pd.Series:
    pdf = fit.rows.orderBy("obs_id").toPandas()
    coefficients, predicted = fit_numpy_least_squares(pdf, ~pdf.is_test.to_numpy())
    actual = dict(
        values(fit.model.dropna(subset="coefficient"), "feature", "coefficient")
    )
    assert actual == pytest.approx(coefficients.to_dict(), rel=1e-7, abs=1e-7)
    np.testing.assert_allclose(
        values(fit.predictions().orderBy("obs_id"), "predicted"), predicted, rtol=1e-8
    )
    return coefficients


def test_model_metrics_and_top_features(panel):
    fit = yield_model.fit_with_holdout(panel)
    coefficients = assert_fit_matches_numpy(fit)
    top_features = coefficients.abs().nlargest(6).index
    assert values(fit.top_features(), "rank_position", "feature") == list(
        enumerate(top_features, 1)
    )

    scored_pdf = fit.predictions().toPandas()
    test_pdf = scored_pdf[scored_pdf.is_test]
    mse = ((test_pdf.actual - test_pdf.predicted) ** 2).mean()
    expected = (
        1 - mse / test_pdf.actual.var(ddof=0),
        (test_pdf.actual - test_pdf.predicted).abs().mean(),
        mse**0.5,
    )
    assert values(fit.metrics()) == [
        pytest.approx(
            (len(scored_pdf) - len(test_pdf), math.ceil(len(scored_pdf) / 5), *expected)
        )
    ]


def test_model_explains_most_of_the_held_out_variance(spark, medium_folder):
    assert (
        yield_model.fit_with_holdout(load_panel(spark, medium_folder))
        .metrics()
        .first()
        .r2
        > 0.85
    )


@pytest.mark.parametrize(
    ("rows", "is_test"),
    [
        pytest.param(
            observations(40, rainfall_mm=0.1), "obs_id > 30", id="constant feature"
        ),
        pytest.param(
            observations(40, rainfall_mm=lambda row: 3 * row[FEATURES[0]]),
            "obs_id > 30",
            id="proportional",
        ),
        pytest.param(
            observations(40, rainfall_mm=lambda row: ord(row["crop"]) / 7),
            "obs_id > 30",
            id="fixed by crop",
        ),
        pytest.param(observations(40, crop="only"), "obs_id > 30", id="one crop"),
        pytest.param(observations(40), "crop = 'b'", id="baseline not trained"),
        pytest.param(observations(40), "crop = 'd'", id="other crop not trained"),
        pytest.param(observations(12), "obs_id > 4", id="fewer rows than features"),
        pytest.param(
            observations(12), "obs_id > 6 OR crop = 'b'", id="few rows and no baseline"
        ),
        pytest.param(observations(3), "obs_id > 1", id="one training row"),
    ],
)
def test_rank_deficient_fit_returns_minimum_norm_solution(spark, rows, is_test):
    assert_fit_matches_numpy(
        yield_model.fit_with_holdout(
            make_panel(spark, rows).withColumn("is_test", expr(is_test))
        )
    )


def test_empty_training_set_produces_null_predictions(spark):
    fit = yield_model.fit_with_holdout(make_panel(spark, observations(1)))
    assert values(fit.predictions(), "is_test", "predicted") == [(True, None)]
    assert values(fit.metrics()) == [(0, 1, None, None, None)]
    assert fit.top_features().isEmpty()


def test_split_is_balanced_and_independent_of_partitioning(panel):
    pdf = yield_model.split(panel).orderBy("obs_id").toPandas()
    assert pdf.is_test.tolist() == values(
        yield_model.split(panel.repartition(7, "farm")).orderBy("obs_id"), "is_test"
    )
    assert pdf.is_test.tolist() != values(
        yield_model.split(panel, seed=1).orderBy("obs_id"), "is_test"
    )
    for key in (pdf.crop, pdf.year, pdf.index * 10 // len(pdf)):
        for _, group in pdf.groupby(key):
            assert (
                len(group) < 100
                or abs(group.is_test.sum() - len(group) / 5) <= 2 * len(group) ** 0.5
            )


@pytest.mark.parametrize(
    ("count", "share", "held_out"),
    [(2, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7), (9, 0, 0), (9, 1, 9)],
)
def test_split_size_is_exact(spark, count, share, held_out):
    assert (
        yield_model.split(make_panel(spark, observations(count)), share)
        .where("is_test")
        .count()
        == held_out
    )


def test_saved_model_imputes_missing_yields(spark, store):
    labelled_rows = observations(40)
    unlabelled_rows = observations(5, seed=1, yield_mt=math.nan)
    unscorable_rows = observations(1, crop="never grown", yield_mt=None) + observations(
        1, yield_mt=None, rainfall_mm=None
    )
    panel = make_panel(spark, labelled_rows + unlabelled_rows + unscorable_rows)
    _, expected = fit_numpy_least_squares(
        panel.orderBy("obs_id").toPandas()[:45], np.arange(45) < 40
    )
    predictions = values(
        analysis.train_and_score(store, panel).orderBy("obs_id"), "predicted"
    )
    assert predictions == pytest.approx([*expected[40:], None])
    assert sorted(
        values(store.read(analysis.MODEL_TABLE).dropna(subset="level"), "level")
    ) == ["b", "c", "d"]


def test_per_crop_models_match_numpy(panel):
    pdf = yield_model.complete_rows(panel).toPandas()
    fits = {crop: stats for crop, *stats in values(yield_model.fit_per_crop(panel))}
    assert set(fits) == set(pdf.crop)
    for crop, group in pdf.groupby("crop"):
        design = np.column_stack([np.ones(len(group)), group[FEATURES]])
        coefficients, rss, rank, _ = np.linalg.lstsq(design, group.yield_mt)
        expected = [None] * 7
        if len(group) >= 6 and rank == 5:
            mse = rss[0] / len(group)
            expected = [*coefficients, mse**0.5, 1 - mse / group.yield_mt.var(ddof=0)]
        np.testing.assert_allclose(
            np.array(fits[crop], float),
            np.array([len(group), *expected], float),
            rtol=1e-7,
        )


def test_per_crop_models_handle_perfect_fit_constant_label_and_collinearity(spark):
    rows = observations(
        30, crop="exact", yield_mt=lambda row: 7 + 31.1 * row["fertilizer_kg_ha"]
    )
    rows += observations(30, crop="flat", yield_mt=0.1)
    rows += observations(
        30,
        crop="tied",
        rainfall_mm=lambda row: row["fertilizer_kg_ha"] + row["labour_mandays_ha"],
    )
    assert values(
        yield_model.fit_per_crop(make_panel(spark, rows)).orderBy("crop")
    ) == [
        pytest.approx(("exact", 30, 7, 31.1, 0, 0, 0, 0, 1), abs=1e-8),
        ("flat", 30, 0.1, 0, 0, 0, 0, 0, None),
        ("tied", 30, *[None] * 7),
    ]


def test_leave_one_year_out_validation_matches_numpy(panel):
    pdf = yield_model.complete_rows(panel).toPandas()
    folds = values(yield_model.validate_by_year(panel).orderBy("year"))
    assert [year for year, *_ in folds] == sorted(set(pdf.year))
    for year, *actual in folds:
        train_mask = (pdf.year != year).to_numpy()
        scored_mask = ~train_mask & pdf.crop.isin(pdf.crop[train_mask])
        errors = (fit_numpy_least_squares(pdf, train_mask)[1] - pdf.yield_mt)[
            scored_mask
        ]
        row_counts = (
            train_mask.sum(),
            scored_mask.sum(),
            (~train_mask & ~scored_mask).sum(),
        )
        mse = (errors**2).mean()
        metrics = (
            errors.abs().mean(),
            mse**0.5,
            1 - mse / pdf.yield_mt[scored_mask].var(ddof=0),
        )
        assert actual == pytest.approx([*row_counts, *metrics], rel=1e-8)


def test_validation_score_is_null_when_predictions_are_not_estimable(spark):
    rows = observations(
        60,
        rainfall_mm=lambda row: 0.7 if row["obs_date"].year == 2024 else 0.1,
        labour_mandays_ha=3.3,
    )
    scores = values(
        yield_model.validate_by_year(make_panel(spark, rows)).orderBy("year"), "mae"
    )
    assert [score is None for score in scores] == [False, False, True]


def fit_irls_line(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    coefficients = np.polyfit(x, y, 1)
    for _ in range(500):
        coefficients = np.polyfit(
            x,
            y,
            1,
            w=np.sqrt(
                threshold
                / np.maximum(np.abs(y - np.polyval(coefficients, x)), threshold)
            ),
        )
    return coefficients


def test_huber_fit_matches_irls(panel):
    groups = (
        panel.select("crop", "fertilizer_kg_ha", "yield_mt")
        .dropna()
        .toPandas()
        .groupby("crop")
    )
    expected = {}
    for crop, group in groups:
        x = group.fertilizer_kg_ha.to_numpy()
        y = group.yield_mt.to_numpy()
        if len(x) >= 30 and len(set(x)) > 1:
            ols_coefficients = np.polyfit(x, y, 1)
            threshold = 1.345 * np.std(y - np.polyval(ols_coefficients, x))
            expected[crop] = pytest.approx(
                [
                    len(x),
                    ols_coefficients[0],
                    threshold,
                    *fit_irls_line(x, y, threshold),
                ]
            )
    assert {
        crop: stats for crop, *stats in values(responses.robust_fertilizer_fit(panel))
    } == expected


def test_huber_fit_is_robust_to_outlier_and_recovers_exact_line(spark):
    linear_rows = [
        {"fertilizer_kg_ha": x, "yield_mt": 100 + 2.1 * x} for x in range(200)
    ]
    rows = [
        row | {"crop": crop} for crop in ("clean", "mistyped") for row in linear_rows
    ]
    rows[-1]["yield_mt"] *= 10
    clean_fit, outlier_fit = (
        responses.robust_fertilizer_fit(make_panel(spark, rows))
        .orderBy("crop")
        .collect()
    )
    assert (clean_fit.threshold, clean_fit.slope, clean_fit.intercept) == pytest.approx(
        (0, 2.1, 100)
    )
    assert abs(outlier_fit.slope - 2.1) < abs(outlier_fit.ols_slope - 2.1) / 5


@pytest.mark.parametrize("spread", [0, 1])
def test_huber_fit_converges_with_high_leverage_outliers(spark, spread):
    rng = np.random.default_rng(2)
    x = np.append(rng.normal(0, spread, 40), [500, 501])
    y = 2 * x + np.append(rng.normal(0, 0.01, 40), [-900, 1000])
    rows = [
        {"crop": "Maize", "fertilizer_kg_ha": dose, "yield_mt": yield_mt}
        for dose, yield_mt in zip(x, y)
    ]
    fit = responses.robust_fertilizer_fit(make_panel(spark, rows)).first()
    clipped_residuals = np.clip(
        (y - fit.intercept - fit.slope * x) / fit.threshold, -1, 1
    )
    assert (clipped_residuals.sum(), clipped_residuals @ x) == pytest.approx(
        (0, 0), abs=1e-5
    )


def test_scatter_sample_is_deterministic_and_representative(panel):
    eligible_pdf = (
        panel.select("crop", "obs_id", "fertilizer_kg_ha", "yield_mt")
        .dropna()
        .toPandas()
    )
    sample_pdf = responses.fertilizer_scatter_sample(panel).orderBy("obs_id").toPandas()
    assert sample_pdf.equals(
        responses.fertilizer_scatter_sample(panel.repartition(5))
        .orderBy("obs_id")
        .toPandas()
    )
    assert (
        len(sample_pdf.merge(eligible_pdf))
        == sample_pdf.obs_id.nunique()
        == len(sample_pdf)
    )
    for crop, group in eligible_pdf.groupby("crop"):
        crop_sample_pdf = sample_pdf[sample_pdf.crop == crop]
        assert sorted(crop_sample_pdf.sample_no) == list(
            range(1, min(len(group), 200) + 1)
        )
        assert set(crop_sample_pdf.crop_rows) == {len(group)}
        for column in ("obs_id", "fertilizer_kg_ha", "yield_mt"):
            median = group[column].median()
            assert (
                abs(
                    (crop_sample_pdf[column] <= median).mean()
                    - (group[column] <= median).mean()
                )
                < 0.15
            )
