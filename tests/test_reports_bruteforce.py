"""Reports over histories, against the plain-Python statement of their rules, plus job laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.history import SEGMENT
from tidemark.plans import current_state, listing, status
from tests import bruteforce as bf
from tests.compare import assert_same_rows
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def stored(folder):
    return bf.distinct(bf.rows(data_dir(folder), "listing_history"), bf.LISTING_HISTORY)


@pytest.mark.parametrize("folder", FOLDERS)
def test_compaction(spark, folder):
    got = listing.history_compaction(spark, data_dir(folder)).collect()
    assert_same_rows(got, bf.compaction(stored(folder)), "compaction")


@pytest.mark.parametrize("folder", FOLDERS)
def test_integrity(spark, folder):
    got = listing.listing_history_integrity(spark, data_dir(folder)).collect()
    assert_same_rows(got, bf.integrity(stored(folder)), "integrity")


@pytest.mark.parametrize("folder", FOLDERS)
def test_marker_repair(spark, folder):
    got = listing.listing_history_marker_repair(spark, data_dir(folder)).collect()
    assert_same_rows(got, bf.marker_repair(stored(folder)), "marker repair")


@pytest.mark.parametrize("folder", FOLDERS)
def test_hard_delete_reports(spark, folder):
    d = data_dir(folder)
    _, hist = bf.listing_replay(d, hard_deletes=True)
    assert_same_rows(listing.listing_gaps(spark, d).collect(), bf.gaps(hist), "gaps")
    assert_same_rows(listing.listing_lifetimes(spark, d).collect(), bf.lifetimes(hist), "lifetimes")


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_reports(spark, folder):
    d = data_dir(folder)
    _, hist = bf.listing_replay(d)
    assert_same_rows(listing.seller_transfers(spark, d).collect(), bf.transitions(hist, "seller_id"), "sellers")
    assert_same_rows(listing.event_moves(spark, d).collect(), bf.transitions(hist, "event_id"), "events")
    assert_same_rows(listing.listing_as_of(spark, d).collect(), bf.as_of(hist, dt.datetime(2023, 3, 10)), "as of")


@pytest.mark.parametrize("folder", FOLDERS)
def test_type1_current(spark, folder):
    d = data_dir(folder)
    assert_same_rows(current_state.listing_type1_current(spark, d).collect(), bf.type1_current(d), "current")


def test_changeset_merge_equals_first_hard_delete_run(spark):
    d = data_dir("sf0.001")
    merged = listing.listing_changeset_merge(spark, d)
    run1 = listing.replay(spark, d, hard_deletes=True).history(upto=1)
    assert_same_rows(merged.collect(), run1.collect(), "merge law")
    changes = listing.listing_changeset(spark, d)
    kinds = {r.change_type for r in changes.collect()}
    assert kinds <= {"insert", "update", "delete"}
    assert changes.where("change_type = 'delete' and list_id is not null").count() == 0


def test_status_null_marker_law(spark):
    d = data_dir("sf0.001")
    converted = status.status_history_null_marker(spark, d)
    expected = [tuple(None if v == bf.SENTINEL else v for v in r) for r in bf.status_replay(d)]
    assert_same_rows(converted.collect(), expected, "null marker")


def test_run_segments_partition_the_history(spark):
    """Closed rows of every run plus the last open set is the history; no row is in two places."""
    d = data_dir("sf0.001")
    r = listing.replay(spark, d)
    ids = r.run_ids()
    total = sum(r.run_output(k).where(F.col(SEGMENT) == "closed").count() for k in ids)
    total += r.open_after(ids[-1]).count()
    assert total == r.history().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_repair_report_lists_kept_sentinel_rows(spark, folder):
    repaired = {r for r in bf.marker_repair(stored(folder))}
    kept = [r for r in repaired if r[bf.LISTING_HISTORY.index("valid_to")] == bf.SENTINEL]
    got = listing.sentinel_rows_kept_by_repair(spark, data_dir(folder)).collect()
    assert_same_rows(got, kept, "kept by repair")


def test_transitions_have_a_key(spark):
    for job in (listing.seller_transfers, listing.event_moves):
        assert job(spark, data_dir("odd")).where("list_id is null").count() == 0


def test_heavy_sellers_hold_their_share(spark):
    d = data_dir("sf0.001")
    rows = [r for r in listing.listing_clean_extract(spark, d).select("seller_id").collect() if r.seller_id is not None]
    counts = {}
    for r in rows:
        counts[r.seller_id] = counts.get(r.seller_id, 0) + 1
    expected = {s: n / len(rows) for s, n in counts.items() if n / len(rows) >= 0.01}
    assert {r.seller_id: r.share for r in listing.heavy_sellers_approx(spark, d).collect()} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_pieces_of_the_first_run(spark, folder):
    """Changed pairs, missing keys and the whole run agree with the rules applied to one listing at a time."""
    d = data_dir(folder)
    clean, quarantined = bf.classify(d, "listing_extract", "list_id", bf.LISTING_SOURCE[1:])[1]
    history = stored(folder)
    opened = [r for r in history if r["valid_to"] is None]

    pairs = [(r["list_id"], r["scd_id"], r["seller_id"], s["seller_id"], r["event_id"], s["event_id"])
             for r in opened if (s := clean.get(r["list_id"]))
             and (r["seller_id"], r["event_id"]) != (s["seller_id"], s["event_id"])]
    assert pairs
    assert_same_rows(listing.listing_changed_pairs(spark, d).collect(), pairs, "changed pairs")

    missing = [r["scd_id"] for r in opened if r["list_id"] not in clean and r["list_id"] not in quarantined]
    got = listing.listing_missing_keys(spark, d).select("scd_id").collect()
    assert_same_rows(got, [(i,) for i in missing], "missing keys")

    after = bf.run(history, clean, quarantined, bf.clocks(d, "listing_history")[1], "list_id",
                   ("seller_id", "event_id"), version_key="listing_key", type1=["total_price"])
    got = listing.listing_history_run(spark, d).select(*bf.LISTING_HISTORY).collect()
    assert_same_rows(got, [tuple(r[c] for c in bf.LISTING_HISTORY) for r in after], "first run")


@pytest.mark.parametrize("folder", FOLDERS)
def test_version_keys_of_several_versions(spark, folder):
    """Versions without a readable key share none."""
    ids = {}
    for r in bf.listing_replay(data_dir(folder))[1]:
        ids.setdefault(r["listing_key"], set()).add(r["scd_id"])
    expected = [(key, len(found)) for key, found in ids.items() if key is not None and len(found) > 1]
    assert_same_rows(listing.version_key_collisions(spark, data_dir(folder)).collect(), expected, "collisions")
