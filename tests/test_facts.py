"""Daily offers against plain Python, and loaded day by day."""

import tempfile

import pytest

from tests import bruteforce as bf
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tidemark.plans import listing
from tidemark.plans.facts import OfferFacts, listing_offer_facts
from tidemark.plans.replay import HistoryReplay


def offers(folder):
    """Facts of all extracts, looked up in the history after the last run."""
    clocks = bf.clocks(folder, "listing_history")
    extracts = bf.classify(folder, "listing_extract", "list_id", bf.LISTING_SOURCE[1:])
    _, hist = bf.listing_replay(folder)
    versions = {}
    for row in bf.without_sentinel(hist):
        versions.setdefault(row["list_id"], []).append(row)
    for k, at in clocks.items():
        for key, row in extracts.get(k, ({}, set()))[0].items():
            valid = [v for v in versions.get(key, []) if v["valid_from"] <= at and (v["valid_to"] is None or at < v["valid_to"])]
            last = max((v["valid_from"] for v in valid), default=None)
            names = [v["listing_key"] for v in valid if v["valid_from"] == last and v["listing_key"] is not None]
            yield k, key, min(names, default=None), row["total_price"], row["quantity"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_offers(spark, folder):
    assert_same_rows(listing_offer_facts(spark, data_dir(folder)).collect(), list(offers(data_dir(folder))), "offers")


def test_offers_loaded_after_each_run_and_twice(spark):
    d = data_dir("sf0.001")
    history = HistoryReplay(spark, d, listing.LISTING, listing.LISTING_SPEC, start_from_stored="listing_history",
                            runs=[1, 2, 3], root=tempfile.mkdtemp(prefix="offers-"))
    facts = OfferFacts(history)
    assert facts.table().count() == 0
    for k in (1, 2, 2, 3):
        history.run(upto=k)
        facts.load(k)
    assert_same_rows(facts.table().collect(), [row for row in offers(d) if row[0] <= 3], "loaded by day")
