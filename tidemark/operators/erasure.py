"""Erasing what a table says about some people, while its rows, keys and times stay."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Erasure:
    """Rows whose ``column`` is one of ``values`` lose it, and the columns ``also``."""

    column: str
    values: tuple
    also: tuple[str, ...] = ()

    def _hits(self, value: Column) -> Column:
        return F.coalesce(value.isin(*self.values), F.lit(False))

    def apply(self, rows: DataFrame) -> DataFrame:
        """``rows`` erased.  Those that become equal all stay."""
        hit = self._hits(F.col(self.column))
        return rows.withColumns({c: F.when(~hit, F.col(c)) for c in (self.column, *self.also) if c in rows.columns})

    def apply_to_struct(self, rows: DataFrame, name: str) -> DataFrame:
        """The same for rows held in struct column ``name``."""
        row = F.col(name)
        fields = [f.name for f in rows.schema[name].dataType.fields]
        hit, erased = self._hits(row[self.column]), row
        for c in (self.column, *self.also):
            if c in fields:
                erased = erased.withField(c, F.when(~hit, row[c]))
        return rows.withColumn(name, erased)
