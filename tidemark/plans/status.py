"""Order-status jobs: extract validation, sentinel-ended history and reports.

Statuses are extracted in full once a day.  The history versions an order
when its status text changes (exactly as stored: case and blanks count).
Open versions end at the sentinel ``9999-12-31 23:59:59.999``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.markers import SENTINEL_MARKER, is_sentinel, sentinel
from tidemark.operators import cleaning
from tidemark.operators.checks import check_unique
from tidemark.operators.history import HistorySpec, initial_load, version_id_column
from tidemark.operators.intervals import from_change_log
from tidemark.plans.common import STATUS_HISTORY_JOB, clocks_for, prepare_session, runs_open_at
from tidemark.plans.replay import ClassifiedExtracts, ExtractSource, HistoryReplay, WrittenHistory
from tidemark.sources.sinks import stored_as_table
from tidemark.sources.state import RunStore, job_fingerprint
from tidemark.sources.tables import STATUS_SOURCE_COLUMNS, read_table

STATUS = ExtractSource(
    table="status_extract", key=("id",), payload=("status", "updated_at"), clock_job=STATUS_HISTORY_JOB)

# Status history: a status change opens a version; versions end at the sentinel.
STATUS_SPEC = HistorySpec(key=("id",), tracked=("status",), marker=SENTINEL_MARKER)

# The six canonical order statuses.
CANONICAL_STATUSES = ["pending", "paid", "shipped", "delivered", "cancelled", "returned"]

HISTORY_COLUMNS = STATUS_SOURCE_COLUMNS + ["scd_id", "scd_updated_at", "valid_from", "valid_to"]
BATCH, KEY, PAYLOAD = ["extract_id"], ["id"], ["status", "updated_at"]


def status_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "status_extract")


def status_clean_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rows of every status extract: exact repeats once, NULL and conflicting ids set aside."""
    prepare_session(spark, base_dir)
    return cleaning.clean_extract(status_extract(spark, base_dir), BATCH, KEY, PAYLOAD)


def status_extract_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct status rows set aside before history runs, with the reason."""
    prepare_session(spark, base_dir)
    return cleaning.quarantine(status_extract(spark, base_dir), BATCH, KEY, PAYLOAD)


def check_unique_status_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL order ids on more than one row of a status extract, with their row count."""
    prepare_session(spark, base_dir)
    return check_unique(status_extract(spark, base_dir), ["id"], within=BATCH)


def status_spelling_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-canonical status spellings, their canonical form (if any) and row counts."""
    prepare_session(spark, base_dir)
    s = status_extract(spark, base_dir).where(F.col("status").isNotNull())
    counts = s.groupBy("status").agg(F.count(F.lit(1)).alias("row_count"))
    folded = F.lower(F.regexp_replace(F.col("status"), r"^\s+|\s+$", ""))
    return (counts.where(~F.col("status").isin(CANONICAL_STATUSES))
            .select("status", F.when(folded.isin(CANONICAL_STATUSES), folded).alias("canonical"),
                    "row_count"))


def status_time_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes between consecutive clean extracts whose source time does not move forward."""
    prepare_session(spark, base_dir)
    clean = status_clean_extract(spark, base_dir)
    prev = clean.select((F.col("extract_id") + 1).alias("extract_id"), "id",
                        F.col("status").alias("old_status"), F.col("updated_at").alias("old_updated_at"))
    cur = clean.select("extract_id", "id", F.col("status").alias("new_status"),
                       F.col("updated_at").alias("new_updated_at"))
    j = prev.join(cur, on=["extract_id", "id"], how="inner")
    stalled = (F.col("old_updated_at").isNull() | F.col("new_updated_at").isNull()
               | (F.col("new_updated_at") <= F.col("old_updated_at")))
    return (j.where(~F.col("old_status").eqNullSafe(F.col("new_status")) & stalled)
            .select("extract_id", "id", "old_status", "new_status", "old_updated_at", "new_updated_at"))


def status_history_first_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One open version per clean id of status extract 1, at its run clock."""
    prepare_session(spark, base_dir)
    clocks = clocks_for(spark, base_dir, STATUS_HISTORY_JOB)
    first = min(clocks)
    clean = ClassifiedExtracts(spark, base_dir, STATUS, materialize=False).clean(first).drop("extract_id")
    loaded = initial_load(clean, STATUS_SPEC, clocks[first]).select(*HISTORY_COLUMNS)
    return stored_as_table(loaded, "status_history")


def replay(spark: SparkSession, base_dir: str, hard_deletes: bool = False,
           by_updated_at: bool = False, landed_by_clock: bool = False) -> HistoryReplay:
    """The status history maintained run by run from a first load, with committed state."""
    prepare_session(spark, base_dir)
    spec = replace(STATUS_SPEC, hard_deletes=hard_deletes,
                   updated_at="updated_at" if by_updated_at else None)
    return HistoryReplay(spark, base_dir, STATUS, spec, landed_by_clock=landed_by_clock,
                         name="status_history").run()


def status_history_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentinel-ended status history after all ten runs."""
    return replay(spark, base_dir).history()


def status_history_replay_hard_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status history closing the versions of orders purged from the source."""
    return replay(spark, base_dir, hard_deletes=True).history()


def status_history_by_updated_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status history versioned by the source's updated_at, refusing time that stalls or goes back."""
    return replay(spark, base_dir, by_updated_at=True).history()


def status_history_as_scheduled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status history as the scheduled runs saw it: run k uses rows landed by its clock only."""
    return replay(spark, base_dir, landed_by_clock=True).history()


def status_history_set_aside(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows refused by the updated_at-versioned history, with run and reason."""
    return replay(spark, base_dir, by_updated_at=True).set_aside_rows()


def backfilled(spark: SparkSession, base_dir: str, last_extract: int | None = None) -> WrittenHistory:
    """Status history built in one pass from all extracts up to ``last_extract``, ordered by the source's own time.

    The rows of all clean extracts form one change log.  Where an order has
    several entries for one time, the latest extract counts.
    """
    prepare_session(spark, base_dir)
    extracts = ClassifiedExtracts(spark, base_dir, STATUS)
    ids = sorted(k for k in extracts.files() if k is not None and (last_extract is None or k <= last_extract))

    def rows() -> DataFrame:
        clean = extracts.clean().where(F.col("updated_at").isNotNull() & (F.col("extract_id") <= ids[-1]))
        log = clean.groupBy("id", "updated_at").agg(F.max(F.struct("extract_id", "status"))["status"].alias("status"))
        versions = from_change_log(log, KEY, ["status"], "updated_at")
        return versions.select(*STATUS_SOURCE_COLUMNS, version_id_column(KEY, F.col("valid_from")).alias("scd_id"),
                               F.col("valid_from").alias("scd_updated_at"), "valid_from",
                               F.coalesce("valid_to", sentinel()).alias("valid_to"))

    store = RunStore(spark, "status_backfill", base_dir=base_dir)
    return WrittenHistory(store, job_fingerprint(extracts=[extracts.name(k) for k in ids]), rows, STATUS_SPEC, ids[-1])


def status_history_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status history from the change log of all extracts, stored so that later runs can continue it."""
    return backfilled(spark, base_dir).history()


def status_history_null_marker(spark: SparkSession, base_dir: str) -> DataFrame:
    """The status history with sentinel ends shown as NULL."""
    h = status_history_replay(spark, base_dir)
    return h.withColumn("valid_to", F.when(is_sentinel(F.col("valid_to")), F.lit(None))
                        .otherwise(F.col("valid_to")).cast("timestamp_ntz"))


def status_counts_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open status versions per exact status text right after each run."""
    h = status_history_null_marker(spark, base_dir)
    clocks = clocks_for(spark, base_dir, STATUS_HISTORY_JOB)
    runs = h.select("status", F.explode(runs_open_at(F.col("valid_from"), F.col("valid_to"), clocks))
                    .alias("extract_id"))
    return runs.groupBy("extract_id", "status").agg(F.count(F.lit(1)).alias("open_versions"))


def _seconds(c: str):
    return F.unix_micros(F.col(c).cast("timestamp")) / F.lit(1_000_000.0)


def status_dwell_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed status versions per status: count and mean duration in seconds."""
    h = status_history_replay(spark, base_dir).where(~is_sentinel(F.col("valid_to")))
    return h.groupBy("status").agg(
        F.count(F.lit(1)).alias("versions"),
        F.avg(_seconds("valid_to") - _seconds("valid_from")).alias("avg_seconds"))
