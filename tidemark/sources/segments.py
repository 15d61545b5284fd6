"""Run outputs split into segments, with an inventory of what each run wrote.

A run writes its open and its closed versions to folders of their own.
Its inventory says which of them hold rows, and between which instants
these are valid.  Readers open what the inventory lists: a segment without
rows is no error, a listed one that is gone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.state import RunStore

SEGMENT = "segment"


class SegmentedRuns:
    """Committed outputs with a ``segment`` column, kept in a ``RunStore``."""

    def __init__(self, store: RunStore):
        self.store = store
        self._known: dict[str, dict[str, tuple]] = {}

    def is_committed(self, name: str) -> bool:
        return self.store.is_committed(f"inventory-{name}")

    def write(self, rows: DataFrame, name: str) -> None:
        """Write a run, then its inventory.  The run counts as committed once both are there."""
        if not self.store.is_committed(name):
            self.store.write(rows.sortWithinPartitions(SEGMENT, "valid_from"), name, partition_by=[SEGMENT])
        bounds = self.store.read(name).groupBy(F.lit(name).alias("run"), SEGMENT).agg(
            F.min("valid_from").alias("first_from"), F.max("valid_to").alias("last_to"))
        rows = bounds.collect()  # one per segment
        self.store.write(self.store.spark.createDataFrame(rows, bounds.schema).coalesce(1), f"inventory-{name}")
        self._known[name] = {r[SEGMENT]: (r.first_from, r.last_to) for r in rows}

    def inventory(self, names: list[str]) -> dict[str, dict[str, tuple]]:
        """For each run, its segments and their bounds.  A row per segment comes back."""
        unknown = [n for n in names if n not in self._known]
        if unknown:
            self._known |= {n: {} for n in unknown}
            paths = [self.store.run_path(f"inventory-{n}") for n in unknown]
            for r in self.store.spark.read.parquet(*paths).collect():
                self._known[r.run][r[SEGMENT]] = (r.first_from, r.last_to)
        return {n: self._known[n] for n in names}

    def folders(self, names: list[str], segment: str, instant: dt.datetime | None = None) -> list[str]:
        """Folders of one segment of several runs; with ``instant``, only those that can hold a version valid then."""
        found = []
        for name, segments in self.inventory(names).items():
            if segment not in segments:
                continue
            first_from, last_to = segments[segment]
            if instant is None or (first_from is not None and first_from <= instant
                                   and (last_to is None or instant < last_to)):
                found.append(f"{self.store.run_path(name)}/{SEGMENT}={segment}")
        return found

    def read(self, names: list[str], segment: str, schema: StructType, instant: dt.datetime | None = None) -> DataFrame:
        """One segment of several runs together."""
        folders = self.folders(names, segment, instant)
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
