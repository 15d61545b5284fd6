"""Multi-run history and dimension jobs against the plain-Python statement of their rules."""

import pytest

from tidemark.plans import listing, status
from tests import bruteforce as bf
from tests.compare import assert_same_rows
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("kw", [
    {},
    {"hard_deletes": True},
    {"from_stored": False},
    {"landed": True},
    {"tracked": tuple(bf.LISTING_SOURCE[1:])},
], ids=["replay", "hard_deletes", "from_extracts", "as_scheduled", "all_columns"])
def test_listing_replay(spark, folder, kw):
    d = data_dir(folder)
    expected, _ = bf.listing_replay(d, **kw)
    spark_kw = dict(kw)
    if "landed" in spark_kw:
        spark_kw["landed_by_clock"] = spark_kw.pop("landed")
    actual = listing.replay(spark, d, **spark_kw).history().collect()
    assert_same_rows(actual, expected, f"listing replay {kw}")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("kw", [{}, {"hard_deletes": True}, {"by_updated_at": True}],
                         ids=["replay", "hard_deletes", "by_updated_at"])
def test_status_replay(spark, folder, kw):
    d = data_dir(folder)
    expected = bf.status_replay(d, **kw)
    actual = status.replay(spark, d, **kw).history().collect()
    assert_same_rows(actual, expected, f"status replay {kw}")


def test_replay_laws(spark):
    """At most one NULL-ended version per listing, and a second run changes nothing."""
    d = data_dir("sf0.001")
    h = listing.listing_history_replay(spark, d)
    twice = h.where("valid_to is null").groupBy("list_id").count().where("count > 1").count()
    assert twice == 0
    _, hist = bf.listing_replay(d)
    cl = bf.clocks(d, "listing_history")
    ex = bf.classify(d, "listing_extract", "list_id", bf.LISTING_SOURCE[1:])
    last = max(cl)
    again = bf.run(hist, *ex[last], cl[last], "list_id", ["seller_id", "event_id"], "null", False,
                   "listing_key", ["total_price"])
    assert len(again) == len(hist)


def test_status_as_scheduled(spark):
    d = data_dir("sf0.001")
    cl = bf.clocks(d, "status_history")
    ex = bf.classify(d, "status_extract", "id", ["status", "updated_at"], landed_by=cl)
    hist = []
    for i, k in enumerate(sorted(cl)):
        clean, q = ex.get(k, ({}, set()))
        if i == 0:
            hist = [bf.new_version(s, "id", cl[k], "sentinel") for s in clean.values()]
        else:
            hist = bf.run(hist, clean, q, cl[k], "id", ["status"], "sentinel")
    cols = ["id", "status", "updated_at", "scd_id", "scd_updated_at", "valid_from", "valid_to"]
    expected = [tuple(r[c] for c in cols) for r in hist]
    assert_same_rows(status.status_history_as_scheduled(spark, d).collect(), expected, "status as scheduled")
