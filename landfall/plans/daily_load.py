"""Incrementally load each day's newly filed records into the analytic table.

Loads filter on filing date rather than arrival date, so late-arriving records are picked up on the
day they are filed. Each load is a partition of a versioned table: it never modifies the files of
earlier loads, and a rerun replaces its own rows, even after compaction.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from landfall.enrichment.analytic import REQUIRED_COLUMNS, enrich_arrivals
from landfall.enrichment.lookups import Lookups
from landfall.functions.arrivals import filing_date
from landfall.operators.upsert import collect_partition_names
from landfall.plans.compaction import MONTH_PREFIX, month_partition
from landfall.quality.gates import require_no_nulls
from landfall.storage.versioned import StagedWrite, VersionedTable


@dataclass(frozen=True)
class Filings:
    """A named load of records filed from `first` to `last`, plus undated records if `undated`."""

    name: str
    first: date = date.min
    last: date = date.max
    undated: bool = False

    @classmethod
    def of_day(cls, day: date) -> "Filings":
        return cls(day.isoformat(), day, day)

    def selects(self) -> Column:
        # yyyyMMdd strings sort chronologically, and a string range allows predicate pushdown.
        bounds = [day.isoformat().replace("-", "") for day in (self.first, self.last)]
        in_range = col("dtadfile").between(*bounds)
        if self.undated:
            return in_range | filing_date().isNull()
        return in_range & filing_date().isNotNull()


def load_filings(
    table: VersionedTable, arrivals: DataFrame, lookups: Lookups, filings: Filings
) -> None:
    """Enrich one load's records, check for nulls, and publish them under its `load_name`.

    A load whose filing dates overlap a differently named load is rejected to prevent duplicates.
    """
    if filings.first > filings.last:
        raise ValueError(f"Load {filings.name} ends before it starts")
    if filings.name.startswith(MONTH_PREFIX):
        raise ValueError(
            f"Names that start with {MONTH_PREFIX} are those of compacted months"
        )
    current = {
        "first": str(filings.first),
        "last": str(filings.last),
        "undated": filings.undated,
    }
    loads = {**table.notes.get("loads", {}), filings.name: current}
    for name, other in loads.items():
        dates_overlap = (
            current["first"] <= other["last"] and other["first"] <= current["last"]
        )
        if name != filings.name and (
            dates_overlap or (current["undated"] and other["undated"])
        ):
            raise ValueError(f"Load {filings.name} overlaps the earlier load {name}")

    enriched_df = filed_rows(arrivals.where(filings.selects()), lookups)
    staged = table.write(
        enriched_df.withColumn("load_name", lit(filings.name)), filings.name
    )
    require_no_nulls(staged.rows, REQUIRED_COLUMNS)
    affected_months = []
    if (
        filings.name in table.notes.get("loads", {})
        and filings.name not in table.folders
    ):
        is_same_load = col("load_name") == filings.name
        affected_months = (
            table.read()
            .where(is_same_load)
            .agg(collect_partition_names(month_partition()))
            .first()[0]
        )
        staged_other_loads = table.write(
            table.read(affected_months).where(~is_same_load), month_partition()
        )
        staged = StagedWrite(
            staged.rows, {**staged_other_loads.folders, **staged.folders}
        )
    table.publish(staged, replacing=affected_months, notes={"loads": loads})


def filed_rows(arrivals: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the enriched arrivals with an added `filing_date` column."""
    enriched_df = enrich_arrivals(arrivals, lookups, keep=["dtadfile"])
    return enriched_df.withColumn("filing_date", filing_date()).drop("dtadfile")
