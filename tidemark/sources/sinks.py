"""Sinks and row-level table operations, expressed as DataFrame transformations.

Parquet has no row-level update, so each operation returns the next version
of the table; callers write it to a new location (``write_table``) and never
overwrite a path that the same plan reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.state import state_root


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store a result as a Parquet table at ``path``, which must not exist yet.

    Each version of a table gets a path of its own.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored_as_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as a new version of table ``name`` in the shared state folder, and read back."""
    path = f"{state_root(df.sparkSession)}/tidemark/tables/{name}/{uuid.uuid4().hex}"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view; returns the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def keyed_upsert(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``updates`` replace target rows with the same key; other target rows stay.

    One shuffle on the key: target rows whose key appears in ``updates`` are
    removed with an anti join, then the updates are appended.
    """
    kept = target.join(updates.select(*key).distinct(), on=key, how="left_anti")
    return kept.unionByName(updates, allowMissingColumns=True)


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows by column name; missing columns are NULL."""
    return target.unionByName(rows, allowMissingColumns=True)


def update_where(target: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on the rows that match ``predicate`` (NULL predicate: no match)."""
    cond = F.coalesce(predicate, F.lit(False))
    return target.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})
