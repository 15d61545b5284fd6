"""Runs store versions without the keys and hashes that follow from their other columns."""

import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tidemark.operators.history import initial_load, packed, unpacked
from tidemark.plans import listing
from tidemark.plans.replay import HistoryReplay

TEXTS = ["listing_key", "t1_key", "scd_id"]


def test_unpacked_gives_back_every_text(spark):
    source = spark.createDataFrame([(1, 7, None, 250), (2, None, 5, None), (None, 7, 5, 1)],
                                   "list_id long, seller_id long, event_id long, total_price long")
    regular = initial_load(source, listing.LISTING_SPEC, "2023-03-06 12:00:00")
    history = regular
    for text in (None, "", "=", "other"):  # made up: what dirty history may hold instead
        history = history.unionByName(regular.withColumns({c: F.lit(text).cast("string") for c in TEXTS}))
    small = packed(history, listing.LISTING_SPEC)
    assert_same_rows(unpacked(small, listing.LISTING_SPEC).collect(), history.collect(), "unpacked")
    stored = packed(regular.where("list_id is not null"), listing.LISTING_SPEC)
    assert all(r[c] is None for r in stored.collect() for c in TEXTS)


def test_runs_store_no_text_that_follows_from_its_row(spark):
    r = HistoryReplay(spark, data_dir("sf0.001"), listing.LISTING, listing.LISTING_SPEC,
                      root=tempfile.mkdtemp(prefix="packed-"), runs=[1, 2]).run()
    for k in (1, 2):
        rows = r.store.read(r._run_name(k))
        assert rows.count() > 0
        assert rows.where(F.coalesce(*TEXTS).isNotNull()).count() == 0
    assert r.history().where(F.col("scd_id").isNull() | F.col("listing_key").isNull()).count() == 0
