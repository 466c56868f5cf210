"""Load the analytic table one monthly delivery at a time, so a restart reprocesses at most one.

Each delivery is a partition of a versioned table. Its rows and completion marker are published
atomically, so resuming an interrupted run never loses or duplicates data.
"""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, create_map, lit, try_element_at

from landfall.enrichment.analytic import REQUIRED_COLUMNS, enrich_arrivals
from landfall.enrichment.lookups import Lookups
from landfall.quality.gates import require_no_nulls
from landfall.sources.arrival_files import SOURCE_FILE_COLUMN, ArrivalFiles
from landfall.storage.files import FileStatus
from landfall.storage.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthlyLoad:
    """A resumable load into `table` that tags each row with its `delivery` name."""

    arrival_files: ArrivalFiles
    lookups: Lookups
    table: VersionedTable

    def completed(self) -> dict[str, int]:
        """Map each loaded delivery's name to the number of the run that loaded it."""
        return dict(self.table.notes.get("completed", {}))

    def pending(self) -> list[FileStatus]:
        """Return pending deliveries in natural sort order (arrivals_2 before arrivals_10)."""
        completed = self.completed()
        pending = [
            delivery
            for delivery in self.arrival_files.deliveries()
            if delivery.name not in completed
        ]
        return sorted(pending, key=lambda delivery: _natural_sort_key(delivery.name))

    def run(self, run_number: int | None = None) -> list[str]:
        """Load the pending deliveries, check the whole table for nulls, and return their names.

        `run_number` (e.g. a scheduler's attempt number) is recorded with each delivery. It
        defaults to the highest recorded run number plus one.
        """
        run_number = run_number or max(self.completed().values(), default=0) + 1
        pending = self.pending()
        names = [delivery.name for delivery in pending]
        for name, arrivals in zip(names, self.arrival_files.read_each(pending)):
            enriched_df = enrich_arrivals(arrivals, self.lookups).withColumn(
                "delivery", lit(name)
            )
            completed = {**self.completed(), name: run_number}
            self.table.publish(
                self.table.write(enriched_df, name), notes={"completed": completed}
            )
            log.info("Loaded %s", name)
        require_no_nulls(self.table.read(), REQUIRED_COLUMNS)
        return names

    def status(self) -> DataFrame:
        """Report input_rows, stored_rows and, if loaded, completed_in_run per non-empty delivery."""
        input_counts = (
            self.arrival_files.read([SOURCE_FILE_COLUMN])
            .groupBy(SOURCE_FILE_COLUMN)
            .count()
            .groupBy(
                self.arrival_files.delivery_name(SOURCE_FILE_COLUMN).alias("delivery")
            )
            .agg(F.sum("count").alias("input_rows"))
        )
        stored_counts = (
            self.table.read().groupBy("delivery").agg(count("*").alias("stored_rows"))
        )
        run_by_delivery = create_map(
            *[lit(value) for pair in self.completed().items() for value in pair]
        )
        return (
            input_counts.join(stored_counts, "delivery", "left")
            .fillna({"stored_rows": 0})
            .withColumn("completed_in_run", try_element_at(run_by_delivery, "delivery"))
        )


def _natural_sort_key(name: str) -> list[int | str]:
    tokens = re.split(r"((?:(?<=_)-)?[0-9]+)", name)
    return [int(token) if index % 2 else token for index, token in enumerate(tokens)]
