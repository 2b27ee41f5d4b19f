"""Schema and constraint definitions for all tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

PERIOD_TYPES = ("DAILY", "WEEKLY", "MONTHLY")

# Maps each foreign key to the dimension table it references.
DIMENSION_BY_KEY = {
    "date_id": "dim_date",
    "farm_id": "dim_farm",
    "crop_id": "dim_crop",
    "input_id": "dim_input_type",
}


@dataclass(frozen=True)
class Table:
    """A table's source schema and the constraints that a row must satisfy to be stored."""

    name: str
    columns: Mapping[str, str]
    derived: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    references: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        """The primary key, which is always the first column."""
        return next(iter(self.columns))

    @property
    def stored_columns(self) -> dict[str, str]:
        """The source columns followed by the derived columns."""
        return {**self.columns, **self.derived}

    @property
    def quarantine(self) -> str:
        """The name of the quarantine table for this table's rejected submissions."""
        return f"{self.name}_quarantine"

    @property
    def receipts(self) -> str:
        """The name of the table that records each submission's outcome and assigned id."""
        return f"{self.name}_receipts"

    @property
    def ddl(self) -> str:
        """The source columns as a DDL schema string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


def _build_inbox_schema(name: str, target: Table) -> Table:
    """Build the submission schema for ``target``, keeping numbers as entered and omitting its id and timestamps."""
    submission_cols = {
        column: (
            "string"
            if dtype.startswith("decimal")
            else "int" if dtype == "smallint" else dtype
        )
        for column, dtype in target.columns.items()
        if column != target.id_column and dtype != "timestamp"
    }
    return Table(
        name, {"submission_id": "bigint", "received_at": "timestamp", **submission_cols}
    )


DIM_FARM = Table(
    "dim_farm",
    {
        "farm_id": "bigint",
        "farm_code": "string",
        "farm_name": "string",
        "state": "string",
        "region": "string",
        "area_ha": "decimal(8,2)",
        "gis_lat": "decimal(9,6)",
        "gis_lng": "decimal(9,6)",
        "established_yr": "smallint",
        "is_active": "boolean",
        "created_at": "timestamp",
    },
    required=("farm_code", "farm_name", "state"),
    unique=("farm_code",),
    max_length={"farm_code": 10, "farm_name": 100, "state": 50, "region": 50},
    defaults={"is_active": True},
)

DIM_CROP = Table(
    "dim_crop",
    {
        "crop_id": "bigint",
        "crop_code": "string",
        "crop_name": "string",
        "crop_type": "string",
        "avg_maturity_days": "smallint",
        "target_yield_mt_ha": "decimal(6,2)",
        "notes": "string",
    },
    required=("crop_code", "crop_name"),
    unique=("crop_code",),
    max_length={"crop_code": 10, "crop_name": 60, "crop_type": 40},
)

DIM_INPUT_TYPE = Table(
    "dim_input_type",
    {
        "input_id": "bigint",
        "input_code": "string",
        "input_name": "string",
        "unit": "string",
        "category": "string",
    },
    required=("input_code", "input_name"),
    unique=("input_code",),
    max_length={"input_code": 10, "input_name": 80, "unit": 20, "category": 40},
)

FACT_YIELD = Table(
    "fact_yield",
    {
        "yield_id": "bigint",
        "date_id": "int",
        "farm_id": "bigint",
        "crop_id": "bigint",
        "period_type": "string",
        "area_planted_ha": "decimal(8,2)",
        "area_harvested_ha": "decimal(8,2)",
        "yield_mt": "decimal(10,2)",
        "target_yield_mt": "decimal(10,2)",
        "rainfall_mm": "decimal(7,2)",
        "avg_temp_c": "decimal(5,2)",
        "data_source": "string",
        "is_verified": "boolean",
        "notes": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    derived={"yield_per_ha": "decimal(8,3)", "attainment_pct": "decimal(6,2)"},
    required=("date_id", "farm_id", "crop_id", "period_type", "yield_mt"),
    references=("date_id", "farm_id", "crop_id"),
    max_length={"data_source": 40},
    allowed={"period_type": PERIOD_TYPES},
    defaults={"is_verified": False},
)

FACT_INPUTS = Table(
    "fact_inputs",
    {
        "input_usage_id": "bigint",
        "date_id": "int",
        "farm_id": "bigint",
        "crop_id": "bigint",
        "input_id": "bigint",
        "planned_qty": "decimal(12,2)",
        "actual_qty": "decimal(12,2)",
        "unit_cost_ngn": "decimal(10,2)",
        "created_at": "timestamp",
    },
    derived={"total_cost_ngn": "decimal(14,2)", "utilisation_pct": "decimal(6,2)"},
    required=("date_id", "farm_id", "crop_id", "input_id"),
    references=("date_id", "farm_id", "crop_id", "input_id"),
)

CROP_PRICES = Table(
    "crop_prices", {"crop_id": "bigint", "price_ngn_mt": "decimal(12,2)"}
)

FARM_INBOX = _build_inbox_schema("farm_inbox", DIM_FARM)
CROP_INBOX = _build_inbox_schema("crop_inbox", DIM_CROP)
INPUT_TYPE_INBOX = _build_inbox_schema("input_type_inbox", DIM_INPUT_TYPE)
YIELD_INBOX = _build_inbox_schema("yield_inbox", FACT_YIELD)
INPUT_INBOX = _build_inbox_schema("input_inbox", FACT_INPUTS)

FARM_PANEL = Table(
    "farm_panel",
    {
        "obs_id": "bigint",
        "obs_date": "date",
        "farm": "string",
        "crop": "string",
        "yield_mt": "double",
        "fertilizer_kg_ha": "double",
        "labour_mandays_ha": "double",
        "rainfall_mm": "double",
        "area_planted_ha": "bigint",
        "target_yield_mt": "double",
    },
)

PANEL_UPLOADS = Table(
    "panel_uploads", {"line_id": "bigint", "file_name": "string", "line_text": "string"}
)

DIMENSIONS = (DIM_FARM, DIM_CROP, DIM_INPUT_TYPE)
FACTS = (FACT_YIELD, FACT_INPUTS)
STAR_SCHEMA = (*DIMENSION_BY_KEY.values(), FACT_YIELD.name, FACT_INPUTS.name)
INBOX_BY_TABLE = {
    DIM_FARM.name: FARM_INBOX,
    DIM_CROP.name: CROP_INBOX,
    DIM_INPUT_TYPE.name: INPUT_TYPE_INBOX,
    FACT_YIELD.name: YIELD_INBOX,
    FACT_INPUTS.name: INPUT_INBOX,
}

# The tables in a source directory, keyed by name.
TABLES = {
    table.name: table
    for table in (
        *DIMENSIONS,
        *FACTS,
        FARM_INBOX,
        YIELD_INBOX,
        INPUT_INBOX,
        CROP_PRICES,
        FARM_PANEL,
        PANEL_UPLOADS,
    )
}
