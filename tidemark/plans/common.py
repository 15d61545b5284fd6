"""Session preparation, run clocks and small shared helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import largest_table, read_table

LISTING_HISTORY_JOB = "listing_history"
LISTING_DIMENSION_JOB = "listing_dimension"
STATUS_HISTORY_JOB = "status_history"
#: Bytes a task gets, from a shuffle and from files.
TASK_SIZES = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m", "spark.sql.files.maxPartitionBytes": "32m"}

#: Bytes of the largest table for which a shuffle gets one partition, and the most partitions it gets.
SHUFFLE_SHARE, MOST_PARTITIONS = 8 << 20, 20_000


def prepare_session(spark: SparkSession, base_dir: str | None = None) -> None:
    """Settings the jobs rely on.

    Times are UTC wall time, and formatting a timestamp depends on the
    session zone, so the session zone must be UTC.  Adaptive execution
    re-plans joins and partition counts at run time and splits skewed
    partitions.  Tasks get small parts of files and shuffles, unless the
    session says otherwise: extracts and histories compress about tenfold, and
    a task sorts its rows by key and again for the shuffle, so larger ones
    would spill.  A join on several columns may use a shuffle by one of them, so
    that the listing dimension's joins by listing and by version share one.

    Adaptive execution merges small shuffle partitions but doesn't divide
    large ones.  With ``base_dir``, shuffles therefore start with a number of
    partitions that follows from the tables there: with a fixed one, the sorts
    after a shuffle would outgrow memory as tables grow.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    for name, size in TASK_SIZES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)
    if base_dir is not None:
        name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        wanted = min(-(-largest_table(spark, base_dir) // SHUFFLE_SHARE), MOST_PARTITIONS)
        if wanted > int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set(name, str(wanted))


def run_clock(run_log: DataFrame) -> DataFrame:
    """Effective clock per (job, extract): the start of the latest succeeded attempt.

    ``failed_attempts`` counts failed attempts of the same job and extract.
    Pairs without a succeeded attempt give no row.
    """
    ok = F.col("outcome") == "succeeded"
    return (
        run_log.groupBy("job", "extract_id")
        .agg(
            F.max(F.when(ok, F.col("started_at"))).alias("run_ts"),
            F.count(F.when(F.col("outcome") == "failed", True)).alias("failed_attempts"),
        )
        .where(F.col("run_ts").isNotNull())
    )


def clocks_for(spark: SparkSession, base_dir: str, job: str) -> dict[int, dt.datetime]:
    """Run clocks of ``job`` by extract id.

    The scheduler log has a fixed size (a few rows per extract), so
    bringing its clocks to the driver to drive the run loop is safe.
    """
    rows = (
        run_clock(read_table(spark, base_dir, "run_log"))
        .where(F.col("job") == job)
        .select("extract_id", "run_ts")
        .collect()
    )
    return {int(r.extract_id): r.run_ts for r in rows}


def ts_lit(ts: dt.datetime) -> Column:
    return F.to_timestamp_ntz(F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")))


def runs_open_at(valid_from: Column, valid_to: Column, clocks: dict[int, dt.datetime]) -> Column:
    """Array of run ids k whose clock falls in ``[valid_from, valid_to)``.

    NULL ``valid_to`` is unbounded.  The clocks are a handful of literals,
    so this is a plain expression: no join against the clock table.
    """
    ks = sorted(clocks)
    hits = [
        F.when((ts_lit(clocks[k]) >= valid_from)
               & (valid_to.isNull() | (ts_lit(clocks[k]) < valid_to)), F.lit(k).cast("bigint"))
        for k in ks
    ]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())
