"""Tests for correlations of columns with missing values, using pandas as the reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fieldmetrics.operators.lines import correlation_matrix


def test_correlation_uses_pairwise_complete_rows_when_missing_not_at_random(spark):
    a, noise = np.random.default_rng(1).standard_normal((2, 500))
    b = np.where(a > 0.5, np.nan, a + noise)
    c = np.where(noise < 0, np.nan, 1e6 - a + noise)
    columns = {
        "a": a,
        "b": b,
        "c": c,
        "constant": np.full(500, 0.1),
        "absent": np.full(500, np.nan),
    }
    pdf = pd.DataFrame(columns)
    correlations = correlation_matrix(
        spark.createDataFrame(pa.table(columns)), list(columns)
    ).collect()
    assert len(correlations) == len(columns) ** 2
    for x_col, y_col, n, r in correlations:
        assert n == (pdf[x_col].notna() & pdf[y_col].notna()).sum()
        if {x_col, y_col} & {"constant", "absent"}:
            assert r is None
        else:
            assert r == pytest.approx(pdf[x_col].corr(pdf[y_col]), abs=1e-9)
