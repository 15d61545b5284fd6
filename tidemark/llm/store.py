"""Intermediate tables of multi-step operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.state import state_root


def new_path(spark, name: str) -> str:
    """A fresh folder for one table below the folder that all executors share."""
    return f"{state_root(spark)}/tidemark/corpus/{uuid.uuid4().hex}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table and read back: cuts the lineage and fixes generated ids."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: Column, text_col: Column) -> list[Column]:
    """Two independent 64-bit hashes of a row's id and text, as columns ``key_a`` and ``key_b``.

    Joins on them treat repeated rows alike, tell rows apart that share an
    id but not the text, and match rows whose id or text is null.
    """
    return [F.xxhash64(id_col, text_col, text_col.isNull()).alias("key_a"),
            F.xxhash64(F.lit("b"), text_col, id_col, id_col.isNull()).alias("key_b")]


def without_rows(documents: DataFrame, rejected: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``documents`` without the rows whose ``row_key`` is in ``rejected`` (``key_a``, ``key_b``).

    A row stays if another text under the same id is rejected.
    """
    rows = documents.select(F.struct("*").alias("row"), *row_key(F.col(id_col), F.col(text_col).cast("string")))
    return rows.join(rejected, ["key_a", "key_b"], "left_anti").select("row.*")


#: Rows that a Python worker receives at a time.  Texts can be long, and several workers share an executor's memory.
BATCH_ROWS = 1_000


def map_texts(rows: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` over rows that hold texts, in batches of at most ``BATCH_ROWS``.

    The batch size is a setting of the session, which stays lowered.
    """
    spark, setting = rows.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(setting))
    if not 0 < current <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()  # a worker outlives its task

    return rows.mapInArrow(run, schema)
