"""Generate small source tables full of edge cases. All names, numbers and malformed lines are synthetic.

Values are sampled from short lists, so ties, duplicates, zero sums and exact threshold values occur frequently.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fieldmetrics.functions.dates import key_of, shift_month
from fieldmetrics.sources.panel import RECORD_COLUMNS
from fieldmetrics.sources.schemas import TABLES, Table
from fieldmetrics.sources.tables import table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
NAN, INF = float("nan"), float("inf")
NAMES = [
    "Union",
    "Twin",
    "Twin",
    "twin",
    "Twin ",
    "",
    " ",
    "All Subsidiaries",
    'Old "Mill", East — Up — Down',
]
NAMES += [
    "Two\nLines",
    "Windows\r\nLines",
    "Return\r",
    "# Hash",
    "Back\\slash\\",
    "null",
    "Ñandú",
    "Ａ",
    "\U0001f33d",
]
AMOUNTS = [
    "0",
    "0.01",
    "-0.01",
    "1",
    "-1",
    "8",
    "79.99",
    "80",
    "94.96",
    "95",
    "100",
    "100",
    "200",
    "1000",
    "949.95",
]
NUMBER_TEXTS = [
    "",
    " ",
    "n/a",
    "1,204.5",
    "７５",
    "1e3",
    "5\n",
    "\t5",
    ".5",
    "5.",
    "--1",
    "NaN",
    "8" * 45,
    "-0.004",
    "0",
]
NUMBER_TEXTS += [
    "0.005",
    "999.995",
    "999999.994",
    "999999.995",
    "99999999.994",
    "-99999999.995",
    "9999999999.99",
    None,
]
EDGE_CASE_DATE_KEYS = [
    0,
    -20250101,
    20211231,
    20220101,
    20230229,
    20240229,
    20250100,
    20250132,
    20251301,
    20261231,
]
EDGE_CASE_DATE_KEYS += [2**31 - 1]


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. Omitted columns are null; decimals may be strings or numbers."""
    columns = {}
    for name, dtype in table.columns.items():
        values = [row.get(name) for row in rows]
        if dtype.startswith("decimal"):
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(
                decimals, pa.decimal128(*map(int, dtype[8:-1].split(",")))
            )
        else:
            columns[name] = pa.array(values, ARROW_TYPES[dtype])
    return pa.table(columns)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in TABLES.values():
        pq.write_table(
            make_arrow_table(table, tables.get(table.name, [])),
            table_path(folder, table),
        )
    return str(folder)


class EdgeCaseTableGenerator:
    """Generate random rows for every source table from a single seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def write(self, folder: Path) -> str:
        """Write all tables into ``folder``."""
        return write_tables(
            folder,
            dim_farm=[
                self.farm(farm_id, name) for farm_id, name in enumerate(NAMES, 1)
            ],
            dim_crop=[
                {
                    "crop_id": n,
                    "crop_code": f"C{n}",
                    "crop_name": name,
                    "target_yield_mt_ha": self.amount(),
                }
                for n, name in enumerate(
                    ["Maize", "Maize", "Oil Palm", "cassava ", "All Crops", "Cassava"],
                    1,
                )
            ],
            dim_input_type=[
                {
                    "input_id": 1,
                    "input_code": "NPK",
                    "input_name": "Granules",
                    "unit": "kg",
                    "category": "Feed",
                },
                {
                    "input_id": 2,
                    "input_code": "npk",
                    "input_name": "Granules",
                    "unit": "kg",
                    "category": "Feed",
                },
                {
                    "input_id": 3,
                    "input_code": "LAB",
                    "input_name": "Crew",
                    "unit": "day",
                },
                {"input_id": 4, "input_code": "MISC", "input_name": "Sundries"},
            ],
            crop_prices=[
                {"crop_id": self.pick([1, 2, 3, 4, 9]), "price_ngn_mt": self.amount()}
                for _ in range(6)
            ],
            fact_yield=[
                self.report(yield_id)
                for yield_id in self.random.sample(range(-50, 9000), 2500)
            ],
            fact_inputs=[
                self.booking(usage_id)
                for usage_id in self.random.sample(range(9000), 2000)
            ],
            farm_inbox=self.inbox(self.registration, 150),
            yield_inbox=self.inbox(self.submitted_report, 500),
            input_inbox=self.inbox(self.submitted_booking, 400),
            farm_panel=[
                {"obs_id": obs_id, **row}
                for obs_id, row in enumerate(self.observations(), -5)
            ],
            panel_uploads=[
                {"line_id": n, "file_name": f"f{n % 3}.csv", "line_text": self.line()}
                for n in range(400)
            ],
        )

    def pick(
        self,
        common_values: list,
        edge_cases: list | None = None,
        edge_case_rate: float = 0.08,
    ):
        """Sample from ``edge_cases`` with probability ``edge_case_rate``, otherwise from ``common_values``."""
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else common_values
        )

    def amount(self, boundary: str = "999.99") -> str | None:
        return self.pick(
            [*AMOUNTS, f"{self.random.uniform(1, 900):.2f}"],
            [None, None, None, boundary, f"-{boundary}"],
        )

    def farm(self, farm_id: int, name: str) -> dict:
        location = {
            "state": self.pick(["North", "north", "South"]),
            "region": self.pick(["Hills", "Coast", None]),
        }
        active = self.pick([True], [False, None], 0.25)
        return {
            "farm_id": farm_id,
            "farm_code": f"F{farm_id:02d}",
            "farm_name": name,
            "is_active": active,
            **location,
        }

    def keys(self) -> dict:
        month = shift_month(
            date(2024, 4, 1), self.pick(range(15), range(-27, 33), 0.25)
        )
        day = self.pick(
            [month], [date(2025, 2, 20) + timedelta(self.random.randrange(45))], 0.3
        )
        delay = self.pick(
            [timedelta(days=d) for d in (-1, 0, 3, 14, 60)],
            [timedelta(days=14, microseconds=1)],
        )
        created_at = datetime(day.year, day.month, day.day, tzinfo=UTC) + delay
        edge_case_timestamps = [
            None,
            datetime(2025, 7, 1, tzinfo=UTC),
            datetime(2025, 3, 20, 6, tzinfo=UTC),
        ]
        return {
            "date_id": self.pick([key_of(day)], EDGE_CASE_DATE_KEYS, 0.04),
            "farm_id": self.pick([1] * 8 + list(range(1, len(NAMES))), [0, 99], 0.03),
            "crop_id": self.pick([1, 1, 1, 2, 3, 4, 5], [0, 77], 0.03),
            "created_at": self.pick([created_at], edge_case_timestamps, 0.15),
        }

    def report(self, yield_id: int) -> dict:
        return self.keys() | {
            "yield_id": yield_id,
            "period_type": self.pick(
                ["MONTHLY"] * 3 + ["WEEKLY", "DAILY"], ["", "monthly", "a/b="], 0.04
            ),
            "area_planted_ha": self.pick(["10", None], ["0", "-10"]),
            "area_harvested_ha": self.pick(
                ["16", "16", None], ["0", "-3", "0.01", "7"], 0.2
            ),
            "yield_mt": self.amount("99999999.99") or "50",
            "target_yield_mt": self.pick(["100"], [self.amount()], 0.5),
            "rainfall_mm": self.pick(["0.05", None], ["120.25", "-0.05"]),
            "data_source": self.pick(["app", "App", "", None], ["x" * 41]),
            "is_verified": self.pick([True, False, None]),
        }

    def booking(self, usage_id: int) -> dict:
        quantities = {
            name: self.amount("9999999999.99") for name in ("planned_qty", "actual_qty")
        }
        extra = {
            "input_id": self.pick([1, 2, 3, 4], [55]),
            "unit_cost_ngn": self.pick(["0.5"], [self.amount()], 0.6),
        }
        return self.keys() | {"input_usage_id": usage_id} | quantities | extra

    def inbox(self, make_row, n_rows: int) -> list[dict]:
        start = datetime(2026, 2, 1, tzinfo=UTC)
        rows = [
            make_row()
            | {
                "submission_id": row_id,
                "received_at": start + timedelta(minutes=90 * self.pick(range(110))),
            }
            for row_id in range(n_rows)
        ]
        return rows + self.random.choices(rows, k=n_rows // 10)

    def texts(self, *columns: str) -> dict:
        return {
            name: self.pick(
                ["12.5", " 80 ", "+100.005", "-3.335", "007", "0.01"], NUMBER_TEXTS
            )
            for name in columns
        }

    def registration(self) -> dict:
        edge_case_codes = ["F01", "f01", "F01 ", "", "é" * 10, "x" * 11, None]
        return self.texts("area_ha", "gis_lat", "gis_lng") | {
            "farm_code": self.pick([f"N{self.pick(range(60))}"], edge_case_codes, 0.3),
            "farm_name": self.pick(["New"], [None, "\U0001f33d" * 100, "n" * 101]),
            "state": self.pick(["North"], [None, "s" * 51]),
            "region": self.pick(["Hills", None], ["r" * 51]),
            "established_yr": self.pick([1999, None], [32767, 32768, -32769]),
            "is_active": self.pick([True, False, None]),
        }

    def submitted_report(self) -> dict:
        measures = (
            "area_planted_ha",
            "area_harvested_ha",
            "yield_mt",
            "target_yield_mt",
            "rainfall_mm",
            "avg_temp_c",
        )
        return self.with_gaps(self.report(0)) | self.texts(*measures)

    def submitted_booking(self) -> dict:
        return self.with_gaps(self.booking(0)) | self.texts(
            "planned_qty", "actual_qty", "unit_cost_ngn"
        )

    def with_gaps(self, row: dict) -> dict:
        return {name: self.pick([value], [None], 0.02) for name, value in row.items()}

    def observations(self) -> list[dict]:
        def maybe_corrupt(value: float) -> float | None:
            return self.pick([value], [None, NAN, INF, -INF, 0.0], 0.04)

        def make_observation(farm: str, crop: str, month: int) -> dict:
            return {
                "obs_date": shift_month(date(2022, 1, 1), month)
                + timedelta(self.pick([0], [14])),
                "farm": farm,
                "crop": crop,
                "yield_mt": maybe_corrupt(
                    self.pick(
                        [round(self.random.gauss(500, 80), 3)],
                        [101.5, 0.5, -2.5, 1e-5],
                        0.2,
                    )
                ),
                "fertilizer_kg_ha": maybe_corrupt(round(self.random.gauss(80, 9), 1)),
                "labour_mandays_ha": maybe_corrupt(round(self.random.gauss(20, 3), 1)),
                "rainfall_mm": maybe_corrupt(
                    self.pick(
                        [0.0, 60.0, 60.1, 90.0, 110.0, 200.0, 350.0, 351.0, -99.0]
                    )
                ),
                "area_planted_ha": self.pick([100, 200], [None, 0, -4]),
                "target_yield_mt": maybe_corrupt(
                    self.pick([400.0, 1000.0], [-100.0, 1e-3])
                ),
            }

        crops = ["Maize", "Maize", "maize", "", "Yam, white"]
        rows = [
            self.with_gaps(
                make_observation(
                    self.pick(["Union"] * 8 + NAMES),
                    self.pick(crops),
                    self.pick(range(30)),
                )
            )
            for _ in range(1500)
        ]
        for month in range(12):
            rows.append(make_observation("Flat", "Rice", month) | {"yield_mt": 0.1})
            rows.append(
                make_observation("Line", "Rice", month)
                | {"yield_mt": 9 - 1.1 * month, "fertilizer_kg_ha": month}
            )
            rows.append(
                make_observation("Same dose", "Millet", month)
                | {"fertilizer_kg_ha": 70.1}
            )
        return [*rows, make_observation("Once", "Teff", 3)]

    def line(self) -> str:
        dates = [
            "",
            '"2024-02-29"',
            "2025-02-29",
            "01/03/2025",
            "2025-3-1",
            "NaN",
            "0000-01-01",
        ]
        strings = [
            "",
            '""',
            '"a, ""b"""',
            '"open',
            'in"side',
            '"a"b',
            ' "a"',
            " padded ",
            "NaN",
            '"two\nlines"',
            '""""',
        ]
        numbers = [
            "",
            '""',
            '"4"',
            "NaN",
            '"NaN"',
            "nan",
            "tbc",
            " 4",
            "1e3",
            "4.",
            "+4",
            "-4.50",
            "9" * 19,
            "4\n",
        ]
        fields = [
            self.pick(["2025-03-01"], dates, 0.2),
            *(self.pick(["Plain"], strings, 0.2) for _ in range(2)),
        ]
        fields += [self.pick(["12"], numbers) for _ in range(6)]
        edge_case_lines = [
            "",
            " ",
            ",".join(RECORD_COLUMNS),
            ",".join(fields[:-1]),
            ",".join([*fields, ""]),
            "," * 8,
        ]
        return self.pick([",".join(fields)], edge_case_lines)
