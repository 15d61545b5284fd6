"""Histories that branch: taken-out extracts, corrections, new columns, merging, lookups and backfills.

Results are compared with the plain-Python statement of the run rules.
"""

import datetime as dt
import os
import tempfile
from collections import Counter
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from tests import bruteforce as bf
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_resume import marker_times
from tidemark.plans import listing, status
from tidemark.plans.corrections import CorrectedHistory, apply_corrections
from tidemark.plans.replay import HistoryReplay, compacted

FOLDERS = ["sf0.001", "odd"]
TRACKED = ["seller_id", "event_id"]


def listing_runs(folder, runs, hard_deletes=True, landed_by=None, history=None, source=None, tracked=TRACKED):
    """The stored listing history after ``runs``, one plain-Python run after another."""
    cl = bf.clocks(folder, "listing_history")
    limit = landed_by and dict.fromkeys(cl, landed_by)
    ex = bf.classify(folder, "listing_extract", "list_id", bf.LISTING_SOURCE[1:], limit)
    hist = bf.distinct(bf.rows(folder, "listing_history"), bf.LISTING_HISTORY) if history is None else history
    for k in runs:
        clean, quarantined = ex.get(k, ({}, set()))
        if source:
            clean = {key: {c: row[c] for c in source} for key, row in clean.items()}
        hist = bf.run(hist, clean, quarantined, cl[k], "list_id", tracked, "null", hard_deletes, "listing_key",
                      ["total_price"])
    return hist


def tuples(hist):
    return [tuple(r.get(c) for c in bf.LISTING_HISTORY) for r in hist]


@pytest.mark.parametrize("folder", FOLDERS)
def test_retracted_extract(spark, folder):
    d = data_dir(folder)
    whole = listing.replay(spark, d, hard_deletes=True)
    early = [whole._run_name(k) for k in (0, 1, 2, 3, 4)]
    before = marker_times(whole.store, early)
    actual = listing.listing_history_retract_extract(spark, d).collect()
    assert_same_rows(actual, tuples(listing_runs(d, [1, 2, 3, 4, 6, 7, 8, 9, 10])), "without extract 5")
    assert marker_times(whole.store, early) == before


def test_later_runs_continue_a_corrected_history(spark):
    d, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="corrected-")

    def corrected():
        return CorrectedHistory(spark, d, listing.LISTING, listing._spec(hard_deletes=True), "test",
                                start_from_stored="listing_history", root=root)

    first = corrected().retract(5).replay(runs=list(range(1, 8)))
    assert first.runs == [1, 2, 3, 4, 6, 7]
    written = marker_times(first.store, [first._run_name(k) for k in first.run_ids()])
    later = corrected().replay()
    assert later.runs == [1, 2, 3, 4, 6, 7, 8, 9, 10]
    assert marker_times(later.store, list(written)) == written
    assert_same_rows(later.history().collect(), tuples(listing_runs(d, later.runs)), "continued")
    assert_same_rows(corrected().retract(8).replay().history().collect(),
                     tuples(listing_runs(d, [1, 2, 3, 4, 6, 7, 9, 10])), "a second extract taken out")


@pytest.mark.parametrize("folder", FOLDERS)
def test_corrections_bring_the_published_history_up_to_date(spark, folder):
    d = data_dir(folder)
    cl = bf.clocks(d, "listing_history")
    old = set(tuples(listing_runs(d, range(1, 8), landed_by=cl[7])))
    new = set(tuples(listing_runs(d, sorted(cl))))
    feed = listing.listing_history_corrections(spark, d)
    assert_same_rows(feed.collect(), [("remove", *r) for r in old - new] + [("add", *r) for r in new - old], "feed")
    published = HistoryReplay(spark, d, listing.LISTING, listing._spec(hard_deletes=True), name="listing_history",
                              start_from_stored="listing_history", landed_by=cl[7], runs=list(range(1, 8)))
    assert_same_rows(apply_corrections(published.history(), feed).collect(), list(new), "applied")


def test_runs_before_the_first_late_row_are_shared(spark):
    d = data_dir("sf0.001")
    cl = bf.clocks(d, "listing_history")
    late = {r["extract_id"] for r in bf.rows(d, "listing_extract") if r["loaded_at"] > cl[7] and r["extract_id"] <= 7}
    whole = listing.replay(spark, d, hard_deletes=True)
    published = HistoryReplay(spark, d, listing.LISTING, whole.spec, name="listing_history", landed_by=cl[7],
                              start_from_stored="listing_history", runs=list(range(1, 8)))
    shared = [k for k in range(1, 8) if published._run_name(k) == whole._run_name(k)]
    assert shared == [k for k in range(1, 8) if k < min(late, default=8)] and shared


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_that_is_tracked_from_run_six(spark, folder):
    d = data_dir(folder)
    narrow = [c for c in bf.LISTING_SOURCE if c != "seat_area"]
    columns = [c for c in bf.LISTING_HISTORY if c != "seat_area"]
    stored = [{c: r[c] for c in columns} for r in bf.distinct(bf.rows(d, "listing_history"), columns)]
    hist = listing_runs(d, range(1, 6), False, history=stored, source=narrow)
    cl = bf.clocks(d, "listing_history")
    clean, _ = bf.classify(d, "listing_extract", "list_id", bf.LISTING_SOURCE[1:])[6]
    # In run 6 no old version can equal a new one, whatever its seating area.
    marked = [dict(r, seat_area=object()) if r["valid_to"] is None else r for r in hist]
    hist = listing_runs(d, [6], False, history=marked, tracked=[*TRACKED, "seat_area"])
    hist = [dict(r, seat_area=None) if r["scd_updated_at"] < cl[6] else r for r in hist]
    hist = listing_runs(d, range(7, 11), False, history=hist, tracked=[*TRACKED, "seat_area"])
    replay = listing.replay_with_new_column(spark, d)
    assert_same_rows(replay.history().collect(), tuples(hist), "new column")
    closed = replay.history().where(f"valid_to = timestamp_ntz '{cl[6]}'").count()
    opened = {r["list_id"] for r in stored if r["valid_to"] is None}
    assert closed >= len(opened & set(clean)) > 0
    names = [replay.after._run_name(k) for k in replay.after.run_ids()]
    assert len(names) == 6 and marker_times(replay.after.store, names)


def merged(hist):
    """Follow every chain of linked versions from its first one."""
    hist = bf.without_sentinel(hist)
    by_key = {}
    for r in hist:
        by_key.setdefault(r["list_id"], []).append(r)

    def lasts(r):
        return r["valid_to"] is None or r["valid_from"] < r["valid_to"]

    out = []
    for key, group in by_key.items():
        following, linked = {}, set()
        for i, a in enumerate(group):
            for j, b in enumerate(group):
                t = a["valid_to"]
                if (key is not None and i != j and t is not None and t == b["valid_from"] and lasts(a) and lasts(b)
                        and all(a[c] == b[c] for c in TRACKED)
                        and sum(t in (x["valid_from"], x["valid_to"]) for x in group) == 2):
                    following[i] = j
                    linked.add(j)
        for i, r in enumerate(group):
            if i not in linked:
                end = i
                while end in following:
                    end = following[end]
                out.append(dict(r, valid_to=group[end]["valid_to"]))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_compacted_history(spark, folder):
    d = data_dir(folder)
    hist = listing_runs(d, range(1, 11), False)
    expected = tuples(merged(hist))
    assert len(expected) < len(bf.without_sentinel(hist))
    assert_same_rows(listing.listing_history_compacted_replay(spark, d).collect(), expected, "compacted")


def test_merging_between_runs_changes_nothing(spark):
    d, root = data_dir("odd"), tempfile.mkdtemp(prefix="compacted-")
    options = dict(start_from_stored="listing_history", root=root)
    half = compacted(HistoryReplay(spark, d, listing.LISTING, listing.LISTING_SPEC, runs=[1, 2, 3, 4, 5], **options))
    rest = HistoryReplay(spark, d, listing.LISTING, listing.LISTING_SPEC, after=half, **options)
    again = compacted(rest).history().where("valid_to is null or year(valid_to) < 9999")
    assert_same_rows(again.collect(), listing.listing_history_compacted_replay(spark, d).collect(), "merged twice")


@pytest.mark.parametrize("folder", FOLDERS)
def test_lookups_at_any_instant(spark, folder):
    d = data_dir(folder)
    hist, cl = bf.without_sentinel(listing_runs(d, range(1, 11), False)), bf.clocks(d, "listing_history")
    columns = ["list_id", "seller_id", "event_id", "total_price", "scd_id", "valid_from", "valid_to"]
    expected = [(a, *[r[c] for c in columns]) for a in (
        dt.datetime(2023, 1, 1), dt.datetime(2023, 3, 10), cl[6], dt.datetime(2100, 1, 1)) for r in hist
        if r["valid_from"] <= a and (r["valid_to"] is None or a < r["valid_to"])]
    assert_same_rows(listing.listing_history_point_lookup(spark, d).collect(), expected, "lookups")
    assert listing.listing_history_at(spark, d, [dt.datetime(1900, 1, 1)]).count() == 0


def test_lookups_skip_segments(spark):
    r = listing.replay(spark, data_dir("sf0.001"))
    early, middle, last = [len(r.folders(instant=r.clocks[k])) for k in (1, 6, 10)]
    assert len(r.folders()) > early > middle > last == 1
    assert len(r.as_of(r.clocks[10]).inputFiles()) < len(r.history().inputFiles())


def test_lost_segment_is_an_error(spark):
    """Segments that held no rows are fine; one that is gone is not."""
    root = tempfile.mkdtemp(prefix="lost-")
    options = dict(start_from_stored="listing_history", root=root, runs=[1, 2])
    r = HistoryReplay(spark, data_dir("sf0.001"), listing.LISTING, listing.LISTING_SPEC, **options).run()
    assert r.history().count() > 0
    lost = urlparse(f"{r.store.run_path(r._run_name(1))}/segment=closed").path
    os.rename(lost, f"{tempfile.mkdtemp(prefix='moved-')}/segment")
    again = HistoryReplay(spark, data_dir("sf0.001"), listing.LISTING, listing.LISTING_SPEC, **options)
    with pytest.raises(AnalysisException):
        again.history().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_backfill(spark, folder):
    d = data_dir(folder)
    log = {}
    for k, (clean, _) in sorted(bf.classify(d, "status_extract", "id", ["status", "updated_at"]).items()):
        for r in clean.values():
            if r["updated_at"] is not None:
                log.setdefault(r["id"], {})[r["updated_at"]] = r["status"]
    expected = []
    for key, entries in log.items():
        steps = sorted(entries.items())
        steps = [s for i, s in enumerate(steps) if i == 0 or s[1] != steps[i - 1][1]]
        for i, (at, text) in enumerate(steps):
            end = steps[i + 1][0] if i + 1 < len(steps) else bf.SENTINEL
            expected.append((key, text, at, bf.md5(key, at), at, at, end))
    assert_same_rows(status.status_history_backfill(spark, d).collect(), expected, "backfill")


def test_runs_continue_a_backfilled_history(spark):
    d = data_dir("sf0.001")
    start = status.backfilled(spark, d, last_extract=8)
    columns = start.history().columns
    expected = [r.asDict() for r in start.history().collect()]
    cl, ex = bf.clocks(d, "status_history"), bf.classify(d, "status_extract", "id", ["status", "updated_at"])
    for k in (9, 10):
        expected = bf.run(expected, *ex[k], cl[k], "id", ["status"], "sentinel")
    rest = HistoryReplay(spark, d, status.STATUS, status.STATUS_SPEC, after=start)
    assert rest.runs == [9, 10]
    assert_same_rows(rest.history().select(*columns).collect(), [tuple(r[c] for c in columns) for r in expected], "continued")
    assert Counter(r["valid_to"] == bf.SENTINEL for r in expected)[True] > 0
