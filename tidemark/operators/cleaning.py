"""Validate a full extract before a history run.

Within one extract, rows equal in every source column count once.  A row
with a NULL key is set aside as ``null_key``.  A key that still has two or
more different rows is *quarantined*: all of its distinct rows are set
aside as ``conflicting_rows`` and the key takes no part in the run (it is
neither a change nor a delete).  Every other key has exactly one clean row.

The decision needs one aggregation per (batch, key): the minimum and
maximum of the row struct are equal exactly when all rows of the key are
equal, NULLs included.  Min and max combine map-side, so a hot key costs
no more than any other and rows never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY = "null_key"
CONFLICTING_ROWS = "conflicting_rows"


def _keys_expr(key: list[str]):
    return [F.col(k) for k in key]


def classify_keys(extract: DataFrame, batch: list[str], key: list[str], payload: list[str]) -> DataFrame:
    """One row per (batch, non-NULL key): ``quarantined`` flag and the clean ``row`` struct.

    ``row`` holds the key and payload columns; it is NULL for a quarantined key.
    """
    cols = key + payload
    row = F.struct(*[F.col(c) for c in cols])
    has_null_key = None
    for k in key:
        test = F.col(k).isNull()
        has_null_key = test if has_null_key is None else (has_null_key | test)
    agg = (
        extract.where(~has_null_key)
        .groupBy(*batch, *key)
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    )
    quarantined = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    return agg.select(
        *batch,
        *key,
        quarantined.alias("quarantined"),
        F.when(quarantined, F.lit(None)).otherwise(F.col("_lo")).alias("row"),
    )


def clean_rows(classified: DataFrame, batch: list[str], key: list[str], payload: list[str]) -> DataFrame:
    """Clean rows from ``classify_keys``: one per (batch, key), values as stored."""
    return classified.where(~F.col("quarantined")).select(
        *batch, *[F.col(f"row.{c}").alias(c) for c in key + payload]
    )


def clean_extract(extract: DataFrame, batch: list[str], key: list[str], payload: list[str]) -> DataFrame:
    """Usable rows of every batch: exact repeats once, NULL and conflicting keys set aside."""
    return clean_rows(classify_keys(extract, batch, key, payload), batch, key, payload)


def quarantine(extract: DataFrame, batch: list[str], key: list[str], payload: list[str]) -> DataFrame:
    """Distinct rows set aside before a run, each with ``reason``.

    Together with ``clean_extract`` it covers every distinct row exactly once.
    """
    cols = batch + key + payload
    has_null_key = None
    for k in key:
        test = F.col(k).isNull()
        has_null_key = test if has_null_key is None else (has_null_key | test)
    null_rows = (
        extract.where(has_null_key).select(*cols).dropDuplicates()
        .withColumn("reason", F.lit(NULL_KEY))
    )
    conflicted = (
        classify_keys(extract, batch, key, payload).where("quarantined").select(*batch, *key)
    )
    # Distinct rows first (copies collapse map-side), then keep those of conflicted keys.
    conflict_rows = (
        extract.where(~has_null_key).select(*cols)
        .dropDuplicates()
        .join(conflicted, on=batch + key, how="left_semi")
        .withColumn("reason", F.lit(CONFLICTING_ROWS))
    )
    return null_rows.unionByName(conflict_rows).select(*batch, "reason", *key, *payload)
