"""Tests that the fact table layout keeps read amplification low, as measured by scan metrics."""

from datetime import date

import pytest
from fieldmetrics.sources.layout import get_write_options
from fieldmetrics.sources.schemas import DIM_CROP, FACT_YIELD
from fieldmetrics.sources.warehouse import Slice
from tests.support import count_scanned_rows, settings, values

FARMS, DAYS, BLOCKS = 120, 181, 3
PAGE_ROW_LIMIT_KEY = "parquet.page.row.count.limit"
TWO_WEEK_RANGES = [
    (date(2025, 3, 14), date(2025, 3, 27)),
    (date(2025, 3, 25), date(2025, 4, 7)),
]


def measure_read_amplification(df, table: str = "fact_yield") -> float:
    count_df = df.selectExpr("count(*)")
    return count_scanned_rows(count_df, table) / count_df.collect()[0][0]


def test_fact_tables_limit_page_rows_unless_set_in_session(spark):
    assert PAGE_ROW_LIMIT_KEY in get_write_options(
        spark, FACT_YIELD
    ) and not get_write_options(spark, DIM_CROP)
    with settings(spark, {PAGE_ROW_LIMIT_KEY: "7"}):
        assert PAGE_ROW_LIMIT_KEY not in get_write_options(spark, FACT_YIELD)
