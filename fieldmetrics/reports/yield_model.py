"""Linear regression model that predicts yield from fertilizer, labour, rainfall, month and crop."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from fieldmetrics.operators import regression
from fieldmetrics.operators.sampling import SEED, holdout_split
from fieldmetrics.session import materialise

MODEL_SPEC = regression.ModelSpec(
    label="yield_mt",
    features=("fertilizer_kg_ha", "labour_mandays_ha", "rainfall_mm", "month"),
    category="crop",
)
SLOPE_NAMES = ("b_fertilizer", "b_labour", "b_rainfall", "b_month")


def _drop_missing_features(panel: DataFrame) -> DataFrame:
    return panel.dropna(subset=[*MODEL_SPEC.features, MODEL_SPEC.category])


def complete_rows(panel: DataFrame) -> DataFrame:
    """Drop observations with a missing feature or yield."""
    return _drop_missing_features(panel).dropna(subset=MODEL_SPEC.label)


def features(panel: DataFrame) -> DataFrame:
    """Return the raw and standardized features of each complete observation."""
    return regression.standardize_features(complete_rows(panel), MODEL_SPEC, "obs_id")


def split(panel: DataFrame, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Return complete observations with an ``is_test`` flag. An existing ``is_test`` column is preserved."""
    complete_df = complete_rows(panel)
    return (
        complete_df
        if "is_test" in complete_df.columns
        else holdout_split(complete_df, "obs_id", test_fraction, seed)
    )


@dataclass(frozen=True)
class HoldoutFit:
    """A train/test split (``rows``) and the ``model`` fitted on its training set."""

    rows: DataFrame
    model: DataFrame

    def predictions(self) -> DataFrame:
        """Return actual and predicted yield for training and test rows."""
        scored = regression.predict(self.rows, MODEL_SPEC, self.model)
        return scored.selectExpr(
            "obs_id", "is_test", f"{MODEL_SPEC.label} AS actual", "predicted"
        )

    def metrics(self) -> DataFrame:
        """Return the training and test row counts and the regression metrics on the test set."""
        return holdout_metrics(self.predictions())

    def top_features(self, top_n: int = 6) -> DataFrame:
        """Return the features with the largest effect on yield, in tonnes per standard deviation."""
        return regression.get_top_features(self.model, top_n)


def holdout_metrics(predictions: DataFrame) -> DataFrame:
    """Compute :meth:`HoldoutFit.metrics` from existing predictions."""
    masked = predictions.withColumn("predicted", expr("if(is_test, predicted, NULL)"))
    split_counts = (
        expr("count_if(NOT is_test) AS n_train"),
        expr("count_if(is_test) AS n_test"),
    )
    return masked.agg(
        *split_counts, *regression.regression_metrics("actual", "predicted")
    )


def fit_with_holdout(
    panel: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> HoldoutFit:
    """Split the observations and fit the model on the training set. The panel is scanned once."""
    model_cols = [
        name
        for name in panel.columns
        if name in ("obs_id", "is_test", MODEL_SPEC.category, *MODEL_SPEC.numeric)
    ]
    split_df = split(
        materialise(complete_rows(panel).select(model_cols)), test_fraction, seed
    )
    return HoldoutFit(split_df, regression.fit(split_df, MODEL_SPEC, ~col("is_test")))


def fit_on_all(panel: DataFrame) -> DataFrame:
    """Fit on all complete observations and return the model as a table that includes its crop encoding and scaling."""
    return regression.fit(complete_rows(panel), MODEL_SPEC)


def estimate_missing_yields(panel: DataFrame, model: DataFrame) -> DataFrame:
    """Predict yield for observations that have all features but a null yield."""
    unlabelled = _drop_missing_features(panel).filter(isnull(MODEL_SPEC.label))
    return regression.predict(unlabelled, MODEL_SPEC, model).select(
        "obs_id", "farm", "crop", "predicted"
    )


def fit_per_crop(panel: DataFrame) -> DataFrame:
    """Fit one model per crop and return its unstandardized coefficients and in-sample metrics."""
    fits = regression.fit_per_group(
        complete_rows(panel),
        [MODEL_SPEC.category],
        MODEL_SPEC.features,
        MODEL_SPEC.label,
    )
    slopes = (f"slopes[{index}] AS {name}" for index, name in enumerate(SLOPE_NAMES))
    return fits.selectExpr("crop", "n", "intercept", *slopes, "rmse", "r2")


def validate_by_year(panel: DataFrame) -> DataFrame:
    """Run leave-one-year-out cross-validation and return the metrics for each year."""
    return regression.cross_validate(complete_rows(panel), MODEL_SPEC, "year")
