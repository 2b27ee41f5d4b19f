"""Query entry points. Each takes a SparkSession and a source folder and returns its metrics as doubles.

They run the library's reports and jobs for the current reporting period, which callers can override.
The ``sql`` folder contains an equivalent DuckDB query for each one, used to validate the Spark results.
"""

from datetime import UTC, date, datetime
from importlib.resources import files
from string import Template

# The current reporting period.
QUARTER = "Q1 2025"
AS_OF = date(2025, 3, 31)
DEFAULT_RUN_TIME = datetime(2025, 3, 31, tzinfo=UTC)
REFRESH_RUN_TIMES = tuple(datetime(2025, 3, day, 6, tzinfo=UTC) for day in (13, 20, 27))
UPDATE_RUN_TIME = datetime(2026, 2, 8, 6, tzinfo=UTC)


def expand_sql(sql: str) -> str:
    """Replace each ``$name`` placeholder with the named SQL statement as a subquery."""
    template = Template(sql)
    return template.substitute(
        {
            name: f"(\n{build_standalone_sql(name)})"
            for name in template.get_identifiers()
        }
    )


def build_standalone_sql(name: str) -> str:
    """Return standalone DuckDB SQL over the source tables for the named query or shared subquery."""
    sql_dir = files(__name__) / "sql"
    sql_file = sql_dir / f"{name}.sql"
    return expand_sql(
        (
            sql_file if sql_file.is_file() else sql_dir / "shared" / sql_file.name
        ).read_text(encoding="utf-8")
    )
