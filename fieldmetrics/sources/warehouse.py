"""The star schema as a set of DataFrames, and the dimension joins shared by all warehouse reports."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fieldmetrics.functions.dates import key_of
from fieldmetrics.functions.measures import derived_columns
from fieldmetrics.operators.joins import join_salted
from fieldmetrics.session import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    estimate_size_bytes,
    is_auto_broadcast,
    materialize_lookup,
    materialise,
)
from fieldmetrics.sources.layout import (
    CROP_FOLDER,
    QUARTER_FOLDER,
    periods_from_partition,
    id_predicate,
    join_dimension,
    filter_facts,
)
from fieldmetrics.sources.schemas import FACT_INPUTS, FACT_YIELD, TABLES, Table
from fieldmetrics.sources.store import Store
from fieldmetrics.sources.tables import FIRST_DAY, LAST_DAY, date_dimension, read_table

# Number of salt buckets per farm when joining unaggregated facts. Spark may split the tasks further.
FARM_SALT_BUCKETS = 16
# Maximum number of ids per filter value to push down to the scan. The dimension join enforces the filter regardless.
MAX_PUSHDOWN_IDS = 1_000


@dataclass(frozen=True)
class Slice:
    """A named combination of dashboard filters. An unset filter matches all rows."""

    name: str = "all"
    crop: str | None = None
    farm: str | None = None

    def filters(self) -> dict[str, str]:
        """Map each filtered dimension, ``crop`` or ``farm``, to the name it must match."""
        return {
            dim: name
            for dim, name in (("crop", self.crop), ("farm", self.farm))
            if name is not None
        }

    def matches(self) -> Column:
        """Return this slice's predicate on ``crop_name`` and ``farm_name``."""
        predicates = (
            col(f"{dim}_name") == name for dim, name in self.filters().items()
        )
        return reduce(operator.and_, predicates, lit(True))


class Warehouse:
    """Dimension and fact tables, loaded lazily by a function that maps a table name to a DataFrame.

    Use :meth:`from_folder` to read from a directory, or ``Warehouse(spark.table)`` to read from the session catalog.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(load_table)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        first_day: date = FIRST_DAY,
        last_day: date = LAST_DAY,
    ) -> Warehouse:
        """Open the latest snapshot in ``folder``, falling back to its source tables and a generated date dimension."""
        snapshot = Store(spark, folder).snapshot()

        def load_table(name: str) -> DataFrame:
            if name in snapshot:
                return snapshot.read(name)
            if name == "dim_date":
                return date_dimension(spark, first_day, last_day)
            return read_table(spark, folder, TABLES[name])

        return cls(load_table)

    def with_tables(self, **tables: DataFrame) -> Warehouse:
        """Return a copy of the warehouse with the given tables overridden."""
        return Warehouse(
            lambda name: tables[name] if name in tables else self.table(name)
        )

    def narrowed(self, slices: Sequence[Slice]) -> Warehouse:
        """Return a warehouse filtered to the crops, farms and facts that match any of ``slices``.

        Names are resolved to ids first, so the filters are pushed down to the fact scans, before any join or shuffle.
        """

        @cache
        def lookup_ids(dim: str, name: str) -> list[int]:
            matching_df = self.table(f"dim_{dim}").filter(col(f"{dim}_name") == name)
            return [
                row[0]
                for row in matching_df.select(f"{dim}_id").take(MAX_PUSHDOWN_IDS + 1)
            ]

        def build_predicate(slice_: Slice, facts: DataFrame) -> Column:
            key_ids = {
                f"{dim}_id": lookup_ids(dim, name)
                for dim, name in slice_.filters().items()
            }
            predicates = (
                id_predicate(facts, key, ids)
                for key, ids in key_ids.items()
                if len(ids) <= MAX_PUSHDOWN_IDS
            )
            return reduce(operator.and_, predicates, lit(True))

        def load_table(table_name: str) -> DataFrame:
            df = self.table(table_name)
            dim = table_name.removeprefix("dim_")
            if table_name in (FACT_YIELD.name, FACT_INPUTS.name):
                return df.filter(
                    reduce(
                        operator.or_, (build_predicate(slice_, df) for slice_ in slices)
                    )
                )
            names = [slice_.filters().get(dim) for slice_ in slices]
            return df if None in names else df.filter(col(f"{dim}_name").isin(names))

        return Warehouse(load_table)

    @cached_property
    def calendar(self) -> DataFrame:
        """The date dimension: each ``date_id`` with its ``day`` and the periods that reports group by."""
        periods = self.table("dim_date").selectExpr(
            "date_id",
            "full_date AS day",
            "year(full_date) AS year",
            "month(full_date) AS calendar_month",
            "trunc(full_date, 'quarter') AS quarter_start",
            "trunc(full_date, 'month') AS month_start",
            "trunc(full_date, 'week') AS week_start_date",
        )
        return broadcast_if_small(periods)

    @cached_property
    def farms(self) -> DataFrame:
        """The farm dimension. It grows with the fact tables, so it has no broadcast hint."""
        return self.table("dim_farm").select(
            "farm_id", "farm_code", "farm_name", "state", "region", "is_active"
        )

    @cached_property
    def crops(self) -> DataFrame:
        """The crop dimension, including yield benchmarks."""
        dim_df = self.table("dim_crop").select(
            "crop_id", "crop_code", "crop_name", "crop_type", "target_yield_mt_ha"
        )
        return broadcast_if_small(dim_df)

    @cached_property
    def input_types(self) -> DataFrame:
        """The input type dimension."""
        columns = (
            "input_id",
            "input_code",
            "input_name",
            "category AS input_category",
            "unit",
        )
        return broadcast_if_small(self.table("dim_input_type").selectExpr(*columns))

    def dimension(self, key: str) -> DataFrame:
        """Return the dimension that a foreign key references."""
        attr_by_key = {
            "date_id": "calendar",
            "farm_id": "farms",
            "crop_id": "crops",
            "input_id": "input_types",
        }
        return getattr(self, attr_by_key[key])

    def reports(
        self,
        period_type: str | None = "MONTHLY",
        first: date | None = None,
        last: date | None = None,
    ) -> DataFrame:
        """Return harvest reports dated from ``first`` to ``last``, joined to the date dimension."""
        return self._dated(FACT_YIELD, period_type, first, last)

    def bookings(
        self, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Return input bookings dated from ``first`` to ``last``, joined to the date dimension."""
        return self._dated(FACT_INPUTS, None, first, last)

    def _dated(
        self,
        table: Table,
        period_type: str | None,
        first: date | None,
        last: date | None,
    ) -> DataFrame:
        facts = filter_facts(
            self.table(table.name),
            period_type,
            first and key_of(first),
            last and key_of(last),
        )
        joined_df = join_dimension(facts, self.calendar, "date_id")
        return (
            joined_df.withColumns(periods_from_partition())
            if QUARTER_FOLDER in facts.columns
            else joined_df
        )

    def resolve(self, df: DataFrame) -> DataFrame:
        """Join ``df`` to the crop, input and farm dimensions it references, dropping rows with an unmatched key."""
        for key in _dimension_keys(df):
            df = self._labelled(df, key)
        return df

    def _labelled(self, df: DataFrame, key: str) -> DataFrame:
        """Join one dimension. Crop and input keys are skewed, so salt those joins when too large to broadcast."""
        dim_df = self.dimension(key)
        if key != "farm_id" and estimate_size_bytes(dim_df) > MAX_BROADCAST_BYTES:
            return join_salted(df, dim_df, [key], df.columns)
        return join_dimension(df, dim_df, key)

    def resolve_each(self, facts: DataFrame, id_column: str) -> DataFrame:
        """Join dimensions to unaggregated facts as :meth:`resolve` does, without triggering a Spark job.

        If the farm dimension is too large to broadcast, its join is also salted to spread large farms across tasks.
        """
        if is_auto_broadcast(self.farms):
            return self.resolve(facts)
        salted_facts = facts.withColumn(
            "salt", pmod(xxhash64(id_column), lit(FARM_SALT_BUCKETS)).cast("int")
        )
        for key in _dimension_keys(facts.drop("farm_id")):
            salted_facts = self._labelled(salted_facts, key)
        salted_farms = self.farms.withColumn(
            "salt", explode(sequence(lit(0), lit(FARM_SALT_BUCKETS - 1)))
        )
        return salted_facts.join(salted_farms, ["farm_id", "salt"]).drop("salt")

    def known_only(self, facts: DataFrame) -> DataFrame:
        """Filter to the facts that :meth:`resolve` would keep. Omitting dimension columns avoids shuffling them."""
        for key in reversed(_dimension_keys(facts)):
            facts = (
                self.mark_unknown(facts, key, "is_unknown")
                .filter("NOT is_unknown")
                .drop("is_unknown")
            )
        return facts

    def resolve_by_size(
        self, facts: DataFrame, max_rows: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Apply :meth:`resolve` separately to farm names with up to ``max_rows`` facts and to larger ones, if any.

        There are few large farms, so their facts use a broadcast join and bypass the shuffle join.
        """
        large_farm_names = self.totals(facts, ["farm_name"], n_rows=count("*")).filter(
            col("n_rows") > max_rows
        )
        large_df = materialise(
            self.farms.join(large_farm_names, "farm_name", "left_semi")
        )
        n_large = large_df.count()
        if not n_large:
            return self.resolve(facts), None
        large_df = broadcast_if_small(large_df, n_large)
        return self.resolve(
            facts.join(large_df, "farm_id", "left_anti")
        ), self.with_tables(dim_farm=large_df).resolve(facts)

    def mark_unknown(self, df: DataFrame, key: str, flag: str) -> DataFrame:
        """Add a boolean column named ``flag`` that is true where a non-null ``key`` is missing from its dimension.

        If the farm dimension is too large to broadcast, the distinct ids are checked instead. The few orphan ids are
        then broadcast, which avoids shuffling ``df``.
        """
        known_ids = self.dimension(key).select(key)
        if key == "farm_id" and not is_auto_broadcast(known_ids):
            orphan_ids = materialize_lookup(
                df.select(key).distinct().join(known_ids, key, "left_anti")
            )
            return df.join(
                orphan_ids.withColumn(flag, lit(True)), key, "left"
            ).withColumn(flag, isnotnull(flag))
        joined_df = df.join(known_ids.withColumn(flag, lit(False)), key, "left")
        return joined_df.withColumn(flag, isnull(flag) & isnotnull(key))

    def totals(
        self,
        facts: DataFrame,
        by: Sequence[str],
        derived: Mapping[str, Column] | None = None,
        **measures: Column,
    ) -> DataFrame:
        """Aggregate additive measures (sums and counts) over facts with valid dimension keys.

        ``by`` may name fact columns, dimension attributes, or ``derived`` columns computed from those attributes.

        If the farm dimension can be broadcast, facts are joined map-side and shuffled once. Otherwise they are
        pre-aggregated by id, so the shuffle join handles only a few rows per farm regardless of skew.
        """
        aggregates = [measure.alias(name) for name, measure in measures.items()]
        if not is_auto_broadcast(self.farms):
            keys = dict.fromkeys(
                key
                for key in (*_dimension_keys(facts), CROP_FOLDER, *by)
                if key in facts.columns
            )
            facts = facts.groupBy(*keys).agg(*aggregates)
            aggregates = [F.sum(name).alias(name) for name in measures]
        return (
            self.resolve(facts).withColumns(derived or {}).groupBy(*by).agg(*aggregates)
        )

    def yield_totals(
        self, by: Sequence[str], reports: DataFrame | None = None
    ) -> DataFrame:
        """Sum ``yield_mt`` and ``target_mt`` per ``by`` over ``reports``, which defaults to all monthly reports."""
        reports = self.reports() if reports is None else reports
        return self.totals(
            reports, by, yield_mt=F.sum("yield_mt"), target_mt=F.sum("target_yield_mt")
        )


def sum_measure(facts: DataFrame, name: str, row_expr: str) -> Column:
    """Sum the pre-aggregated rollup column ``name`` if present, otherwise the SQL expression ``row_expr``."""
    return F.sum(name if name in facts.columns else F.expr(row_expr))


def _dimension_keys(df: DataFrame) -> list[str]:
    return [key for key in ("crop_id", "input_id", "farm_id") if key in df.columns]


def with_derived_columns(facts: DataFrame, table: Table) -> DataFrame:
    """Add a fact table's derived columns, preferring stored values where they are not null."""
    stored = facts.columns
    derived = derived_columns(table.name).items()
    return facts.withColumns(
        {
            name: coalesce(name, expr) if name in stored else expr
            for name, expr in derived
        }
    )
