"""CSV exports at fixed paths: UTF-8, a header, doubled quotes, ISO dates and empty fields for nulls."""

from __future__ import annotations

import csv
import io
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, lit, when

from fieldmetrics.sources.files import Folder

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Unquoted empty fields are always read as null. A null sentinel that never occurs preserves "" as an empty string.
READ_OPTIONS = {
    **WRITE_OPTIONS,
    "multiLine": "true",
    "nullValue": "\uffffnull\uffff",
    "mode": "FAILFAST",
}

PART_FILE_GLOB = "part-???????.csv"

# Enough optional decimal places to represent the smallest double.
PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 340


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Export ``rows`` as CSV to the directory ``path`` and return the export read back with the same schema.

    Part files are numbered from ``part-0000000.csv``, and file name order preserves row order. They are written to a
    sibling staging directory first, so a failure while writing leaves the previous export intact, and a failure while
    publishing is repaired by the next run. Each staged file then replaces its previous version. Leftover part files
    from a larger export are replaced with header-only files. Other files in the directory are not modified.
    """
    spark = rows.sparkSession
    parent_path, _, name = Folder(spark, path).path.rpartition("/")
    parent = Folder(spark, parent_path)
    staging = f"_staging/{uuid.uuid4().hex}"
    format_plain_decimals(rows).write.options(**WRITE_OPTIONS).csv(
        f"{parent.path}/{staging}"
    )
    parts = sorted(parent.glob(f"{staging}/part-*"), key=lambda part: (len(part), part))
    for stale_index in range(len(parts), len(parent.glob(f"{name}/{PART_FILE_GLOB}"))):
        parts.append(f"{staging}/empty-{stale_index}")
        parent.write(parts[-1], _encode_header(rows))
    for index, part in enumerate(parts):
        parent.rename(part, f"{name}/part-{index:07d}.csv", replace=True)
    return (
        spark.read.schema(rows.schema)
        .options(**READ_OPTIONS, pathGlobFilter=PART_FILE_GLOB)
        .csv(f"{parent_path}/{name}")
    )


def _encode_header(rows: DataFrame) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=WRITE_OPTIONS["lineSep"]).writerow(rows.columns)
    return buffer.getvalue().encode()


def format_plain_decimals(df: DataFrame) -> DataFrame:
    """Format doubles without scientific notation. Spark writes twelve million as ``1.2E7``, which some BI tools misread."""

    def format_double(column: Column) -> Column:
        text = column.cast("string")
        return when(
            text.contains("E"),
            call_function("format_number", column, lit(PLAIN_DECIMAL_FORMAT)),
        ).otherwise(text)

    return df.withColumns(
        {
            name: format_double(df[name])
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )
