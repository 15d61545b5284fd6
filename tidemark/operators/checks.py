"""Data checks that return their violations as a DataFrame; empty means pass.

Both checks are single aggregations with map-side partial counts, so a
heavily repeated value does not gather its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, cols: list[str], within: list[str] | None = None) -> DataFrame:
    """Values of ``cols`` (none NULL) on more than one row, with ``n`` = their row count.

    ``within`` scopes the check, e.g. per extract.  Exact repeats count as
    separate rows.
    """
    within = within or []
    not_null = None
    for c in cols:
        t = F.col(c).isNotNull()
        not_null = t if not_null is None else (not_null & t)
    return (
        df.where(not_null)
        .groupBy(*within, *cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def not_null_counts(df: DataFrame, cols: list[str], within: list[str] | None = None) -> DataFrame:
    """(``within``..., column_name, violations) for every column with NULLs in its scope."""
    within = within or []
    counts = df.groupBy(*within).agg(
        *[F.count(F.when(F.col(c).isNull(), True)).alias(c) for c in cols])
    stacked = F.array(*[F.struct(F.lit(c.lower()).alias("column_name"),
                                 F.col(c).cast("bigint").alias("violations")) for c in cols])
    return (counts.select(*within, F.inline(stacked))
            .where(F.col("violations") > 0))
