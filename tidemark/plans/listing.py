"""Listing jobs: extract validation, Type 2 history runs and replays, and reports.

A ticket marketplace extracts its listings in full once a day.  The history
versions a listing when its seller or event changes; its price is a Type 1
column, kept only as a hash in history and overwritten in the dimension.
Times are UTC wall time; readable version keys use America/Montreal time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import surrogate_hash
from tidemark.functions.markers import NULL_MARKER, is_sentinel
from tidemark.functions.timezones import localize, version_key
from tidemark.operators import cleaning, history as hist
from tidemark.operators.checks import check_unique, not_null_counts
from tidemark.operators.erasure import Erasure
from tidemark.operators.history import HistorySpec, ts_literal
from tidemark.operators import intervals
from tidemark.operators.supply import supply_periods
from tidemark.plans.common import (
    LISTING_HISTORY_JOB, clocks_for, prepare_session, runs_open_at,
)
from tidemark.plans.corrections import CorrectedHistory, ErasedHistory, PublishedHistory
from tidemark.plans.replay import ClassifiedExtracts, ExtractSource, HistoryReplay, compacted
from tidemark.sources.sinks import stored_as_table
from tidemark.sources.state import state_root
from tidemark.sources.tables import LISTING_HISTORY_COLUMNS, LISTING_SOURCE_COLUMNS, read_table

LISTING = ExtractSource(
    table="listing_extract",
    key=("list_id",),
    payload=tuple(LISTING_SOURCE_COLUMNS[1:]),
    clock_job=LISTING_HISTORY_JOB,
)

# History of listings: seller and event changes open versions; price is Type 1.
LISTING_SPEC = HistorySpec(
    key=("list_id",),
    tracked=("seller_id", "event_id"),
    marker=NULL_MARKER,
    version_key="listing_key",
    type1=("total_price",),
)

BATCH = ["extract_id"]
KEY = ["list_id"]
PAYLOAD = LISTING_SOURCE_COLUMNS[1:]


# ----------------------------------------------------------------------------------
# Extract validation
# ----------------------------------------------------------------------------------

def listing_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_extract")


def listing_clean_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rows of every extract: exact repeats once, NULL and conflicting keys set aside."""
    prepare_session(spark, base_dir)
    return cleaning.clean_extract(listing_extract(spark, base_dir), BATCH, KEY, PAYLOAD)


def listing_extract_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct extract rows set aside before history runs, with the reason."""
    prepare_session(spark, base_dir)
    return cleaning.quarantine(listing_extract(spark, base_dir), BATCH, KEY, PAYLOAD)


def check_unique_list_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL list_ids on more than one row of an extract, with their row count."""
    prepare_session(spark, base_dir)
    return check_unique(listing_extract(spark, base_dir), ["list_id"], within=BATCH)


def check_not_null_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of key, tracked and Type 1 columns per extract (only columns with NULLs)."""
    prepare_session(spark, base_dir)
    return not_null_counts(listing_extract(spark, base_dir),
                           ["list_id", "seller_id", "event_id", "total_price"], within=BATCH)


def _next_extract_ts(extract: DataFrame) -> DataFrame:
    """(extract_id, next_extract_ts): the extract time of extract_id + 1."""
    ts = extract.groupBy("extract_id").agg(F.max("extract_ts").alias("next_extract_ts"))
    return ts.select((F.col("extract_id") - 1).alias("extract_id"), "next_extract_ts")


def late_loaded_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that landed after the next extract was taken (the last extract never counts)."""
    prepare_session(spark, base_dir)
    extract = listing_extract(spark, base_dir)
    nxt = _next_extract_ts(extract)
    return (
        extract.select("extract_id", "list_id", "loaded_at")
        .join(nxt, on="extract_id", how="inner")
        .where(F.col("loaded_at") > F.col("next_extract_ts"))
    )


def extract_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-extract quality profile: volumes, keys, repeats, conflicts, late and clean rows."""
    prepare_session(spark, base_dir)
    extract = listing_extract(spark, base_dir)
    nxt = _next_extract_ts(extract)
    base = (
        extract.join(nxt, on="extract_id", how="left")
        .groupBy("extract_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(F.col("list_id").isNull(), True)).alias("null_keys"),
            F.count(F.when(F.col("loaded_at") > F.col("next_extract_ts"), True)).alias("late_rows"),
        )
    )
    distinct_rows = (
        extract.select("extract_id", *KEY, *PAYLOAD).dropDuplicates()
        .groupBy("extract_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    classified = cleaning.classify_keys(extract, BATCH, KEY, PAYLOAD)
    # classify_keys has one row per (extract, non-NULL key): counting its rows
    # gives the distinct keys without a distinct aggregate.
    keys = classified.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("quarantined"), True)).alias("conflicting_keys"),
        F.count(F.when(~F.col("quarantined"), True)).alias("clean_rows"),
    )
    return (
        base.join(distinct_rows, "extract_id", "left").join(keys, "extract_id", "left")
        .select(
            "extract_id", "row_count",
            F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"), "null_keys",
            (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
            F.coalesce("conflicting_keys", F.lit(0)).cast("bigint").alias("conflicting_keys"),
            "late_rows",
            F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
        )
    )


def _consecutive_classified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract k's classified keys full-joined with extract k-1's, for every k with a k-1."""
    classified = cleaning.classify_keys(listing_extract(spark, base_dir), BATCH, KEY, PAYLOAD)
    cur = classified.alias("c")
    prev = classified.select(
        (F.col("extract_id") + 1).alias("extract_id"), "list_id", "quarantined", "row").alias("p")
    ids = classified.select("extract_id").distinct()
    pairs = ids.select((F.col("extract_id") + 1).alias("extract_id")).join(ids, "extract_id", "inner")
    joined = cur.join(prev, on=["extract_id", "list_id"], how="full_outer")
    return joined.join(pairs, on="extract_id", how="left_semi")


def price_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 1 price changes between consecutive clean extracts (which history does not keep)."""
    prepare_session(spark, base_dir)
    j = _consecutive_classified(spark, base_dir)
    both_clean = (~F.col("c.quarantined")) & (~F.col("p.quarantined"))
    return (
        j.where(both_clean & ~F.col("p.row.total_price").eqNullSafe(F.col("c.row.total_price")))
        .select("extract_id", "list_id",
                F.col("p.row.total_price").alias("old_price"),
                F.col("c.row.total_price").alias("new_price"))
    )


def extract_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change capture between consecutive clean extracts: added, removed, changed (with columns)."""
    prepare_session(spark, base_dir)
    j = _consecutive_classified(spark, base_dir)
    in_cur = F.col("c.quarantined").isNotNull()
    in_prev = F.col("p.quarantined").isNotNull()
    any_quarantined = F.coalesce(F.col("c.quarantined"), F.lit(False)) | F.coalesce(
        F.col("p.quarantined"), F.lit(False))
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"p.row.{c}").eqNullSafe(F.col(f"c.row.{c}")), F.lit(c))
                  for c in PAYLOAD]),
        lambda x: x.isNotNull())
    kind = (F.when(in_cur & ~in_prev, F.lit("added"))
            .when(in_prev & ~in_cur, F.lit("removed"))
            .when(F.size(diffs) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (
        j.where(~any_quarantined)
        .select("extract_id", "list_id", kind.alias("kind"),
                F.when(in_cur & in_prev, diffs).otherwise(empty).alias("changed_columns"))
        .where(F.col("kind").isNotNull())
    )


def approx_changed_keys_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings clean in extracts k-1 and k whose seller or event differs, per k.

    Keys are unique within a clean extract, so counting joined pairs gives the
    number of distinct changed listings exactly; the join is what it costs.
    """
    prepare_session(spark, base_dir)
    j = _consecutive_classified(spark, base_dir)
    both_clean = (~F.col("c.quarantined")) & (~F.col("p.quarantined"))
    changed = (~F.col("p.row.seller_id").eqNullSafe(F.col("c.row.seller_id"))) | (
        ~F.col("p.row.event_id").eqNullSafe(F.col("c.row.event_id")))
    ids = listing_extract(spark, base_dir).select("extract_id").distinct()
    pairs = ids.select((F.col("extract_id") + 1).alias("extract_id")).join(ids, "extract_id", "inner")
    counts = j.where(both_clean & changed).groupBy("extract_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.join(counts, "extract_id", "left").select(
        "extract_id", F.coalesce("n", F.lit(0)).cast("double").alias("changed_keys"))


def approx_distinct_sellers_per_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL sellers per extract (all rows, dirty included)."""
    prepare_session(spark, base_dir)
    return listing_extract(spark, base_dir).groupBy("extract_id").agg(
        F.approx_count_distinct("seller_id", rsd=0.005).cast("double").alias("distinct_sellers"))


def heavy_sellers_approx(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of clean extract rows with a seller.

    Counts are partial-aggregated per task before the shuffle, so the hot
    seller costs no more than any other.  The total is a scalar subquery
    over the counts.
    """
    prepare_session(spark, base_dir)
    clean = listing_clean_extract(spark, base_dir).where(F.col("seller_id").isNotNull())
    counts = clean.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return (counts.select("seller_id", (F.col("n") / total).alias("share"))
            .where(F.col("share") >= min_share))


# ----------------------------------------------------------------------------------
# Version keys and hashes
# ----------------------------------------------------------------------------------

def _clock_column(clocks: dict[int, dt.datetime]):
    clock = F.lit(None).cast("timestamp_ntz")
    for k, ts in sorted(clocks.items()):
        clock = F.when(F.col("extract_id") == k, ts_literal(ts)).otherwise(clock)
    return clock


def listing_version_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version key each clean row would get if a version opened in its run."""
    prepare_session(spark, base_dir)
    clocks = clocks_for(spark, base_dir, LISTING_HISTORY_JOB)
    clean = listing_clean_extract(spark, base_dir)
    return clean.select("extract_id", "list_id",
                        version_key(F.col("list_id"), _clock_column(clocks)).alias("listing_key"))


def listing_t1_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 1 change hash of each clean row's price."""
    prepare_session(spark, base_dir)
    clean = listing_clean_extract(spark, base_dir)
    return clean.select("extract_id", "list_id", "total_price",
                        surrogate_hash(F.col("total_price")).alias("t1_key"))


def stored_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored listing history, repeated rows once.

    The de-duplication aggregates map-side before its shuffle, so copies of
    one row collapse in the task that read them.
    """
    return read_table(spark, base_dir, "listing_history").dropDuplicates()


def listing_hash_recheck(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored version keys and hashes that differ from their definition."""
    prepare_session(spark, base_dir)
    h = stored_history(spark, base_dir)
    expected = {
        "listing_key": version_key(F.col("list_id"), F.col("valid_from")),
        "t1_key": surrogate_hash(F.col("total_price")),
        "scd_id": hist.version_id_column(["list_id"], F.col("valid_from")),
    }
    checks = F.array(*[
        F.when(~F.col(c).eqNullSafe(e),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored"), e.alias("expected")))
        for c, e in expected.items()
    ])
    return (h.select("scd_id", F.inline(F.filter(checks, lambda x: x.isNotNull())))
            .dropDuplicates(["scd_id", "column_name", "stored", "expected"]))


def listing_localized_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored history with version times in America/Montreal wall time (sentinel unconverted)."""
    prepare_session(spark, base_dir)
    h = stored_history(spark, base_dir)
    return h.withColumns({c: localize(F.col(c)) for c in ("scd_updated_at", "valid_from", "valid_to")})


def listing_open_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open versions (NULL end) of the stored history; sentinel-ended rows are not open here."""
    prepare_session(spark, base_dir)
    return stored_history(spark, base_dir).where(F.col("valid_to").isNull())


def listing_history_marker_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings with two or more NULL-ended versions, or any sentinel-ended one."""
    prepare_session(spark, base_dir)
    return intervals.marker_audit(stored_history(spark, base_dir), KEY)


def listing_history_marker_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop or reopen sentinel-ended rows left by a run in the wrong marker mode."""
    prepare_session(spark, base_dir)
    repaired = intervals.marker_repair(stored_history(spark, base_dir), KEY, LISTING_SOURCE_COLUMNS)
    return stored_as_table(repaired, "listing_history")


def sentinel_rows_kept_by_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentinel-ended rows the marker repair leaves in place, so their listing keeps two open rows."""
    prepare_session(spark, base_dir)
    return intervals.marker_repair_unchanged(stored_history(spark, base_dir), KEY, LISTING_SOURCE_COLUMNS)


def listing_history_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per offending stored version and problem (intervals, hashes, no-op versions)."""
    prepare_session(spark, base_dir)
    h = stored_history(spark, base_dir).where(~is_sentinel(F.col("valid_to")))
    stale = (
        ~F.col("listing_key").eqNullSafe(version_key(F.col("list_id"), F.col("valid_from")))
        | ~F.col("t1_key").eqNullSafe(surrogate_hash(F.col("total_price")))
        | ~F.col("scd_id").eqNullSafe(hist.version_id_column(["list_id"], F.col("valid_from")))
    )
    return intervals.integrity_problems(h, KEY, ["seller_id", "event_id"], stale)


def history_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge runs of back-to-back versions with equal seller and event into one version."""
    prepare_session(spark, base_dir)
    h = stored_history(spark, base_dir).where(~is_sentinel(F.col("valid_to")))
    return intervals.compact(h, KEY, ["seller_id", "event_id"]).select(*LISTING_HISTORY_COLUMNS)


# ----------------------------------------------------------------------------------
# History runs and replays
# ----------------------------------------------------------------------------------

def _classified(spark, base_dir, landed_by_clock=False, materialize=True) -> ClassifiedExtracts:
    return ClassifiedExtracts(spark, base_dir, LISTING, landed_by_clock, materialize=materialize)


def listing_history_first_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """First load from clean extract 1 alone: one open version per clean key at T1."""
    prepare_session(spark, base_dir)
    clocks = clocks_for(spark, base_dir, LISTING_HISTORY_JOB)
    first = min(clocks)
    clean = _classified(spark, base_dir, materialize=False).clean(first).drop("extract_id")
    loaded = hist.initial_load(clean, LISTING_SPEC, clocks[first]).select(*LISTING_HISTORY_COLUMNS)
    return stored_as_table(loaded, "listing_history")


def _run1_inputs(spark, base_dir):
    clocks = clocks_for(spark, base_dir, LISTING_HISTORY_JOB)
    first = min(clocks)
    flagged = _classified(spark, base_dir, materialize=False).flagged(first)
    stored = stored_history(spark, base_dir)
    return stored, flagged, None, clocks[first]


def listing_history_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advance the stored history by one run on clean extract 1 at its run clock."""
    prepare_session(spark, base_dir)
    stored, clean, qkeys, t1 = _run1_inputs(spark, base_dir)
    return stored_as_table(hist.advance_history(clean, stored, LISTING_SPEC, t1, qkeys), "listing_history")


def listing_changeset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged inserts, updates and deletes that run 1 (with hard deletes) would apply."""
    prepare_session(spark, base_dir)
    stored, clean, qkeys, t1 = _run1_inputs(spark, base_dir)
    spec = replace(LISTING_SPEC, hard_deletes=True)
    open_versions = stored.where(F.col("valid_to").isNull())
    return hist.stage_changeset(open_versions, clean, spec, t1, qkeys)


def listing_changeset_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run-1 change set merged into the stored history by version id."""
    prepare_session(spark, base_dir)
    stored, clean, qkeys, t1 = _run1_inputs(spark, base_dir)
    spec = replace(LISTING_SPEC, hard_deletes=True)
    changes = hist.stage_changeset(stored.where(F.col("valid_to").isNull()), clean, spec, t1, qkeys)
    return hist.merge_changeset(stored, changes, spec)


def _spec(**changes) -> HistorySpec:
    return replace(LISTING_SPEC, **changes)


def replay(spark: SparkSession, base_dir: str, hard_deletes: bool = False,
           from_stored: bool = True, landed_by_clock: bool = False,
           tracked: tuple[str, ...] | None = None) -> HistoryReplay:
    """The listing history maintained run by run across every extract, with committed state."""
    prepare_session(spark, base_dir)
    spec = _spec(hard_deletes=hard_deletes, **({"tracked": tracked} if tracked else {}))
    return HistoryReplay(spark, base_dir, LISTING, spec,
                         start_from_stored="listing_history" if from_stored else None,
                         landed_by_clock=landed_by_clock, name="listing_history").run()


def listing_history_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """History after all ten runs from the stored history, without hard deletes."""
    return replay(spark, base_dir).history()


def listing_history_replay_hard_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """History after all ten runs, closing versions of listings that left the source."""
    return replay(spark, base_dir, hard_deletes=True).history()


def listing_history_from_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rebuilt from the extracts alone: first load, then incremental runs."""
    return replay(spark, base_dir, from_stored=False).history()


def listing_history_as_scheduled(spark: SparkSession, base_dir: str) -> DataFrame:
    """History as the scheduled runs saw it: run k sees rows landed by its clock only."""
    return replay(spark, base_dir, landed_by_clock=True).history()


def listing_history_all_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """History that versions a change in any source column."""
    return replay(spark, base_dir, tracked=tuple(PAYLOAD)).history()


def listing_history_retract_extract(spark: SparkSession, base_dir: str, extract_id: int = 5) -> DataFrame:
    """The hard-delete history as if ``extract_id`` had never been applied; runs before it are reused."""
    replay(spark, base_dir, hard_deletes=True)
    corrected = CorrectedHistory(spark, base_dir, LISTING, _spec(hard_deletes=True), f"without-{extract_id}",
                                 start_from_stored="listing_history").retract(extract_id)
    return stored_as_table(corrected.replay(name="listing_history").history(), "listing_history_corrected")


def listing_history_corrections(spark: SparkSession, base_dir: str, published_run: int = 7) -> DataFrame:
    """What consumers of the history published after ``published_run`` must remove and add to reach the latest one.

    The published runs saw the rows landed by the last of their clocks.  Rows
    that landed later repeat the runs from the first extract they belong to.
    """
    prepare_session(spark, base_dir)
    clocks = clocks_for(spark, base_dir, LISTING_HISTORY_JOB)
    published = PublishedHistory(spark, f"listings of {base_dir}")
    options = dict(start_from_stored="listing_history", name="listing_history")
    spec = _spec(hard_deletes=True)
    old = published.publish(HistoryReplay(spark, base_dir, LISTING, spec, **options, landed_by=clocks[published_run],
                                          runs=[k for k in sorted(clocks) if k <= published_run]))
    new = published.publish(HistoryReplay(spark, base_dir, LISTING, spec, **options))
    return published.corrections(old, new, LISTING_HISTORY_COLUMNS)


def without_sellers(spark: SparkSession, base_dir: str, sellers: tuple[int, ...], after_run: int,
                    root: str | None = None) -> ErasedHistory:
    """The listing history that forgets ``sellers`` and their notes, asked for after run ``after_run``.

    It keeps tables of its own, so that other histories don't lose theirs.
    """
    prepare_session(spark, base_dir)
    runs = [k for k in sorted(clocks_for(spark, base_dir, LISTING_HISTORY_JOB)) if k <= after_run]
    before = HistoryReplay(spark, base_dir, LISTING, LISTING_SPEC, start_from_stored="listing_history", runs=runs,
                           root=root or f"{state_root(spark)}/erased", name="listing_history")
    return ErasedHistory(before, Erasure("seller_id", sellers, also=("notes",)))


def listing_history_seller_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """The maintained history after one seller was erased from it; later runs don't bring the seller back."""
    return without_sellers(spark, base_dir, (10007,), after_run=5).replay().history()


def replay_with_new_column(spark: SparkSession, base_dir: str, column: str = "seat_area",
                           first_run: int = 6) -> HistoryReplay:
    """The listing history that neither holds nor tracks ``column`` before run ``first_run``."""
    prepare_session(spark, base_dir)
    runs = sorted(clocks_for(spark, base_dir, LISTING_HISTORY_JOB))
    before = HistoryReplay(spark, base_dir, LISTING, LISTING_SPEC, start_from_stored="listing_history",
                           name="listing_history", ignore=(column,), runs=[k for k in runs if k < first_run])
    spec = _spec(tracked=(*LISTING_SPEC.tracked, column))
    return HistoryReplay(spark, base_dir, LISTING, spec, name="listing_history", after=before)


def listing_history_new_tracked_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """History that starts to hold and track the seating area in run 6, continuing what run 5 wrote."""
    return replay_with_new_column(spark, base_dir).history()


def listing_history_compacted_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The maintained history with back-to-back versions of equal seller and event merged, stored for later runs."""
    return compacted(replay(spark, base_dir)).history().where(~is_sentinel(F.col("valid_to")))


def sentinel_rows_in_null_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows ending at the sentinel, which a NULL-ended history passes through untouched."""
    prepare_session(spark, base_dir)
    return stored_history(spark, base_dir).where(is_sentinel(F.col("valid_to")))


# ----------------------------------------------------------------------------------
# Reports over the maintained history
# ----------------------------------------------------------------------------------

def _final_without_sentinel(spark, base_dir, **kw) -> DataFrame:
    return replay(spark, base_dir, **kw).history().where(~is_sentinel(F.col("valid_to")))


def listing_as_of(spark: SparkSession, base_dir: str, instant: str = "2023-03-10 00:00:00") -> DataFrame:
    """State of every listing at ``instant`` (UTC) from the maintained history."""
    h = _final_without_sentinel(spark, base_dir)
    return intervals.as_of(h, ts_literal(instant)).select(
        "list_id", "seller_id", "event_id", "total_price", "valid_from", "valid_to")


def listing_history_at(spark: SparkSession, base_dir: str, instants: list[dt.datetime]) -> DataFrame:
    """Versions of the maintained history valid at each of ``instants`` (UTC), with the instant in ``as_of``."""
    r = replay(spark, base_dir)
    found = [r.as_of(i).select(ts_literal(i).alias("as_of"), "list_id", "seller_id", "event_id", "total_price", "scd_id",
                               "valid_from", "valid_to") for i in instants]
    return reduce(DataFrame.unionByName, found)


def listing_history_point_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups before the history, within it, right at a run, and after the last run."""
    prepare_session(spark, base_dir)
    sixth = clocks_for(spark, base_dir, LISTING_HISTORY_JOB)[6]
    return listing_history_at(spark, base_dir, [
        dt.datetime(2023, 1, 1), dt.datetime(2023, 3, 10), sixth, dt.datetime(2100, 1, 1)])


def listing_hours_by_event_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours on offer and listings per event and Montreal calendar day, open versions up to the last run."""
    r = replay(spark, base_dir, hard_deletes=True)
    versions = r.history().where(~is_sentinel(F.col("valid_to")) & F.col("list_id").isNotNull())
    days = intervals.time_per_local_day(versions, ["event_id"], KEY, ts_literal(r.clocks[r.runs[-1]]))
    return days.select("event_id", "local_day", (F.col("microseconds") / 3_600_000_000).alias("listing_hours"),
                       F.col("keys").alias("listings"))


def event_supply_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings on offer and lowest price per event, with the period in which both held.

    The history behind it also versions price changes.
    """
    r = replay(spark, base_dir, hard_deletes=True, tracked=(*LISTING_SPEC.tracked, "total_price"))
    versions = r.history().where(~is_sentinel(F.col("valid_to")) & F.col("list_id").isNotNull())
    return supply_periods(versions, "event_id", "list_id", "total_price").select(
        "event_id", F.col("keys").alias("listings"), F.col("lowest").alias("lowest_price"), "valid_from", "valid_to")


def listing_changes_between(spark: SparkSession, base_dir: str, t1: str = "2023-03-07 00:00:00",
                            t2: str = "2023-03-14 00:00:00") -> DataFrame:
    """Listings that appeared, disappeared or changed seller or event between two instants."""
    h = _final_without_sentinel(spark, base_dir, hard_deletes=True)
    return intervals.changes_between(h, KEY, ["seller_id", "event_id"], ts_literal(t1), ts_literal(t2))


def seller_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of seller, with the instant the new version started."""
    h = _final_without_sentinel(spark, base_dir)
    return intervals.transitions(h, KEY, "seller_id").select(
        "list_id", F.col("from_value").alias("from_seller_id"),
        F.col("to_value").alias("to_seller_id"), "changed_at")


def event_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every move to another event, or to or from no event, with its instant."""
    h = _final_without_sentinel(spark, base_dir)
    return intervals.transitions(h, KEY, "event_id").select(
        "list_id", F.col("from_value").alias("from_event_id"),
        F.col("to_value").alias("to_event_id"), "changed_at")


def versions_per_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many listings have exactly v versions, for each v."""
    h = _final_without_sentinel(spark, base_dir)
    per = h.groupBy("list_id").agg(F.count(F.lit(1)).alias("versions"))
    return per.groupBy("versions").agg(F.count(F.lit(1)).alias("listings"))


def listing_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing: first start, final end (NULL if open), versions and gaps (hard-delete history)."""
    h = _final_without_sentinel(spark, base_dir, hard_deletes=True)
    return intervals.lifetimes(h, KEY)


def listing_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a listing was gone from the source and later came back."""
    h = _final_without_sentinel(spark, base_dir, hard_deletes=True)
    return intervals.gaps(h, KEY)


def open_listings_per_seller_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open listings per seller right after each run (NULL seller is its own group)."""
    prepare_session(spark, base_dir)
    h = _final_without_sentinel(spark, base_dir)
    clocks = clocks_for(spark, base_dir, LISTING_HISTORY_JOB)
    runs = h.select("seller_id", F.explode(runs_open_at(F.col("valid_from"), F.col("valid_to"), clocks))
                    .alias("extract_id"))
    return runs.groupBy("extract_id", "seller_id").agg(F.count(F.lit(1)).alias("listings"))


def version_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable version keys carried by two or more different version ids.  Versions without a key don't count."""
    h = replay(spark, base_dir).history().where(F.col("listing_key").isNotNull())
    return (h.groupBy("listing_key").agg(F.count_distinct("scd_id").alias("n"))
            .where(F.col("n") >= 2))


def run_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: new, changed, unchanged, absent and quarantined listing keys.

    The open versions before every run are tagged with that run and joined
    with all classified extracts in a single full outer join.
    """
    r = replay(spark, base_dir)
    steps = [(k, prev) for k, prev in r.plan() if prev is not None]
    opens = None
    for k, prev in steps:
        o = (r.open_after(prev).where(F.col(hist.LEAD) & F.col("list_id").isNotNull())
             .select(F.lit(k).cast("bigint").alias("extract_id"), "list_id", "seller_id", "event_id",
                     F.lit(True).alias("present")))
        opens = o if opens is None else opens.unionByName(o)
    cur = r.extracts.table().where(F.col("extract_id").isin([k for k, _ in steps]))
    j = opens.alias("h").join(cur.alias("c"), on=["extract_id", "list_id"], how="full_outer")
    h_in = F.coalesce(F.col("h.present"), F.lit(False))
    c_in = F.col("c.quarantined").isNotNull()
    clean = c_in & ~F.col("c.quarantined")
    differs = (~F.col("h.seller_id").eqNullSafe(F.col("c.row.seller_id"))) | (
        ~F.col("h.event_id").eqNullSafe(F.col("c.row.event_id")))
    return j.groupBy("extract_id").agg(
        F.count(F.when(clean & ~h_in, True)).alias("new_keys"),
        F.count(F.when(clean & h_in & differs, True)).alias("changed_keys"),
        F.count(F.when(clean & h_in & ~differs, True)).alias("unchanged_keys"),
        F.count(F.when(h_in & ~c_in, True)).alias("absent_keys"),
        F.count(F.when(c_in & F.col("c.quarantined"), True)).alias("quarantined_keys"),
    )


def approx_version_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of closed-version durations, in seconds."""
    h = _final_without_sentinel(spark, base_dir).where(F.col("valid_to").isNotNull())
    secs = (F.unix_micros(F.col("valid_to").cast("timestamp"))
            - F.unix_micros(F.col("valid_from").cast("timestamp"))) / F.lit(1_000_000.0)
    qs = [0.5, 0.9, 0.99]
    agg = h.agg(F.percentile_approx(secs, qs, 10000).alias("v"))
    return agg.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").cast("array<double>").alias("duration_seconds"))))


def run_clock_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective clock of each job run per extract from the scheduler log (failed attempts ignored)."""
    prepare_session(spark, base_dir)
    from tidemark.plans.common import run_clock
    return run_clock(read_table(spark, base_dir, "run_log"))


# ----------------------------------------------------------------------------------
# The pieces of run 1, each on its own: what a change set is made of
# ----------------------------------------------------------------------------------

def _run1_changes(spark: SparkSession, base_dir: str, change_type: str) -> DataFrame:
    return listing_changeset(spark, base_dir).where(F.col("change_type") == change_type)


def listing_staged_inserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """New versions run 1 would open: keys without an open version, or whose open version changed."""
    return _run1_changes(spark, base_dir, "insert")


def listing_staged_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closes run 1 would apply to changed keys (old version id, new version time)."""
    return _run1_changes(spark, base_dir, "update")


def listing_staged_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closes run 1 would apply, with hard deletes, to open keys gone from the extract."""
    return _run1_changes(spark, base_dir, "delete")


def listing_changed_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open versions paired with the clean extract-1 row that changes their seller or event.

    An inner join on the key with the null-safe change test as a filter.
    """
    prepare_session(spark, base_dir)
    stored, flagged, _, _ = _run1_inputs(spark, base_dir)
    h = stored.where(F.col("valid_to").isNull()).alias("h")
    s = flagged.where(~F.col("quarantined")).alias("s")
    changed = (~F.col("h.seller_id").eqNullSafe(F.col("s.seller_id"))) | (
        ~F.col("h.event_id").eqNullSafe(F.col("s.event_id")))
    return h.join(s, F.col("h.list_id") == F.col("s.list_id"), "inner").where(changed).select(
        F.col("h.list_id").alias("list_id"), F.col("h.scd_id").alias("scd_id"),
        F.col("h.seller_id").alias("old_seller_id"), F.col("s.seller_id").alias("new_seller_id"),
        F.col("h.event_id").alias("old_event_id"), F.col("s.event_id").alias("new_event_id"))


def listing_missing_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open versions whose key is neither clean nor quarantined in extract 1 (an anti join)."""
    prepare_session(spark, base_dir)
    stored, flagged, _, _ = _run1_inputs(spark, base_dir)
    return stored.where(F.col("valid_to").isNull()).join(flagged.select("list_id"), "list_id", "left_anti")
