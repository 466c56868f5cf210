"""Load the analytic rows into a star schema: a visits fact table with origin and state dimensions.

Loads are append-only, so surrogate keys are stable. Facts are published after their dimensions,
so a load that fails in between can safely be rerun.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, struct

from landfall.enrichment.analytic import ANALYTIC_COLUMNS, enrich_arrivals
from landfall.enrichment.lookups import STATE_METRICS, Lookups
from landfall.functions.dates import day_number_between
from landfall.operators.joins import join_lookup
from landfall.quality.gates import TEMPLATES, QualityError, id_column_of
from landfall.session import run_concurrently
from landfall.storage import files
from landfall.storage.versioned import StagedWrite, VersionedTable
from landfall.storage.workspace import Scratch

VISITS = "visits"

# Dimension tables referenced by visits, and the analytic columns moved into each.
DIMENSIONS = {
    "origins": ("origin_airport_code", "origin_city", "origin_country"),
    "states": ("stay_state", *STATE_METRICS),
}


@dataclass(frozen=True)
class Warehouse:
    """Fact and dimension tables under `location`, exposed to SQL in an existing `database`."""

    spark: SparkSession
    location: str
    database: str = "default"

    def load(
        self, arrivals: DataFrame, lookups: Lookups, first: date, last: date
    ) -> None:
        """Append visits with arrival dates from `first` to `last`, and any new dimension rows.

        Loading the same period is idempotent. A period that overlaps a different one is rejected.
        """
        if first > last:
            raise ValueError("The period ends before it starts")
        period = [str(first), str(last)]
        loaded_periods = self._table(VISITS).notes.get("periods", [])
        if period not in loaded_periods:
            if any(
                period[0] <= end and start <= period[1] for start, end in loaded_periods
            ):
                raise ValueError(
                    f"The period from {first} to {last} overlaps an earlier load"
                )
            period_arrivals = arrivals.where(day_number_between("arrdate", first, last))
            with Scratch(self.spark, "warehouse-load") as scratch:
                self._add(
                    scratch.keep(enrich_arrivals(period_arrivals, lookups)),
                    [*loaded_periods, period],
                )
        for name in (*DIMENSIONS, VISITS):
            self._table(name).expose(f"{self.database}.{name}")

    def joined(self) -> DataFrame:
        """Join visits to their dimensions and return the surrogate keys and analytic columns."""
        df = self._table(VISITS).read()
        for name in DIMENSIONS:
            df = join_lookup(df, self._table(name).read(), [id_column_of(name)])
        return df.select(*map(id_column_of, (VISITS, *DIMENSIONS)), *ANALYTIC_COLUMNS)

    def _add(self, df: DataFrame, periods: list[list[str]]) -> None:
        run_concurrently(
            self.spark, [partial(self._extend, name, df) for name in DIMENSIONS]
        )
        for name, columns in DIMENSIONS.items():
            # A struct join key is null-safe: null equals null and NaN equals NaN.
            natural_key = struct(*columns).alias("values")
            key_lookup = (
                self._table(name).read().select(natural_key, id_column_of(name))
            )
            df = join_lookup(
                df.select(natural_key, "*"), key_lookup, ["values"], "left"
            )
            df = df.drop("values", *columns)
        visits = self._table(VISITS)
        staged = _write_validated_draft(visits, VISITS, df)
        for name in DIMENSIONS:
            join_keys = [id_column_of(name)]
            dimension_ids = self._table(name).read().select(join_keys)
            if orphan_count := join_lookup(
                staged.rows, dimension_ids, join_keys, "anti"
            ).count():
                raise QualityError(
                    f"{orphan_count} {VISITS} have none of the {name}",
                    VISITS,
                    orphan_count,
                )
        visits.publish(staged, notes={"periods": periods})

    def _extend(self, name: str, df: DataFrame) -> None:
        table = self._table(name)
        new_rows = df.select(*DIMENSIONS[name]).distinct()
        if table.version:
            new_rows = new_rows.subtract(table.read().select(*DIMENSIONS[name]))
        table.publish(_write_validated_draft(table, name, new_rows))

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, files.join_path(self.location, name))


def _write_validated_draft(
    table: VersionedTable, name: str, df: DataFrame
) -> StagedWrite:
    """Stage rows with IDs above the current maximum, then validate the new and existing IDs."""
    id_column = id_column_of(name)
    max_id = table.version and table.read().agg(F.max(id_column)).first()[0]
    surrogate_key = monotonically_increasing_id() + (max_id or 0) + 1
    staged = table.write(
        df.select(surrogate_key.alias(id_column), "*"), f"load-{table.version + 1}"
    )
    combined_df = (
        staged.rows.unionByName(table.read()) if table.version else staged.rows
    )
    for check_name, template in TEMPLATES.items():
        query = template.format(column=id_column, table="{whole}")
        if violation_count := table.spark.sql(query, whole=combined_df).first()[0]:
            raise QualityError(
                f"Table {name} fails the check {check_name} with {violation_count} rows",
                name,
                violation_count,
            )
    return staged
