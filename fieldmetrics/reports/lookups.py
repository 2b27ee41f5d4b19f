"""Row counts and totals for fact tables filtered by date, period type, farm or crop."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from fieldmetrics.functions.dates import key_of
from fieldmetrics.operators.frames import union_all
from fieldmetrics.sources.layout import id_predicate, filter_facts
from fieldmetrics.sources.warehouse import Warehouse

MAIN_MEASURE = {"fact_yield": "yield_mt", "fact_inputs": "actual_qty"}


@dataclass(frozen=True)
class Lookup:
    """A filter on one fact table. Unset fields match all rows, and foreign keys are not validated."""

    table: str
    days: tuple[date, date] | None = None
    period_type: str | None = None
    farm_ids: Sequence[int] | None = None
    crop_ids: Sequence[int] | None = None

    def rows(self, warehouse: Warehouse) -> DataFrame:
        """Return the matching fact rows. Every filter uses partition pruning or Parquet predicate pushdown."""
        facts = filter_facts(
            warehouse.table(self.table), self.period_type, *map(key_of, self.days or ())
        )
        for key, ids in (("farm_id", self.farm_ids), ("crop_id", self.crop_ids)):
            if ids is not None:
                facts = facts.filter(id_predicate(facts, key, ids))
        return facts


def run_lookups(warehouse: Warehouse, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Return ``n_rows`` and the ``total`` yield or quantity for each named lookup."""
    results = (
        lookup.rows(warehouse).agg(
            lit(name).alias("lookup_name"),
            count("*").alias("n_rows"),
            zeroifnull(F.sum(MAIN_MEASURE[lookup.table])).alias("total"),
        )
        for name, lookup in lookups.items()
    )
    return union_all(results)
