"""Sellers erased from a maintained history, against the plain-Python statement of the run rules."""

import tempfile

import pytest

from tests import bruteforce as bf
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_corrections import TRACKED, listing_runs, tuples
from tidemark.operators.erasure import Erasure
from tidemark.plans import listing

SELLER = 10007


def erased(row, sellers=(SELLER,)):
    return dict(row, seller_id=None, notes=None) if row["seller_id"] in sellers else row


def expected_history(d, sellers=(SELLER,), after_run=5):
    hist = [erased(r, sellers) for r in listing_runs(d, range(1, after_run + 1), False)]
    cl, ex = bf.clocks(d, "listing_history"), bf.classify(d, "listing_extract", "list_id", bf.LISTING_SOURCE[1:])
    for k in range(after_run + 1, 11):
        clean, quarantined = ex.get(k, ({}, set()))
        clean = {key: erased(row, sellers) for key, row in clean.items()}
        hist = bf.run(hist, clean, quarantined, cl[k], "list_id", TRACKED, "null", False, "listing_key", ["total_price"])
    return tuples(hist)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erased_seller_stays_away(spark, folder):
    d, root = data_dir(folder), tempfile.mkdtemp(prefix="erased-")
    job = listing.without_sellers(spark, d, (SELLER,), 5, root=root)
    replay = job.replay()
    assert_same_rows(replay.history().collect(), expected_history(d), "erased")
    assert job.still_stored() == []
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").option(
        "mergeSchema", True).parquet(*[s.run_path(n) for s in replay.stores() for n in s.committed() if "inventory" not in n])
    text = files.selectExpr("to_json(struct(*)) as row").where(f"row like '%\"seller_id\":{SELLER},%'")
    assert files.count() > 0 and text.count() == 0
    # Another process finds the erased history and needs none of the removed tables.
    again = listing.without_sellers(spark, d, (SELLER,), 5, root=root)
    assert_same_rows(again.replay().history().collect(), expected_history(d), "again")
    assert again.still_stored() == []


def test_tables_of_earlier_jobs_are_listed_not_removed(spark):
    d, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="erased-")
    earlier = listing.without_sellers(spark, d, (SELLER,), 2, root=root).before.run()
    job = listing.without_sellers(spark, d, (SELLER,), 2, root=root)
    job.replay()
    left = job.still_stored()
    assert earlier.store.run_path(earlier._run_name(2)) in left
    assert_same_rows(earlier.history().collect(), tuples(listing_runs(d, [1, 2], False)), "untouched")


def test_erasure_of_rows(spark):
    """Made-up rows: other sellers, none, and columns the table doesn't have."""
    rows = spark.createDataFrame([(1, 5, "a"), (2, 6, "b"), (3, None, "c"), (4, 5, None)], "id int, seller_id int, notes string")
    gone = Erasure("seller_id", (5, 7), also=("notes", "missing"))
    assert_same_rows(gone.apply(rows).collect(), [(1, None, None), (2, 6, "b"), (3, None, "c"), (4, None, None)])
    nested = rows.selectExpr("id", "if(id = 2, null, struct(seller_id, notes)) as row")
    assert_same_rows(gone.apply_to_struct(nested, "row").selectExpr("id", "row is null", "row.notes").collect(),
                     [(1, False, None), (2, True, None), (3, False, "c"), (4, False, None)])
