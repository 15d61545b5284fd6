"""Multi-run jobs resume after the last committed run and never re-apply it."""

import dataclasses
import os
import tempfile
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tidemark.plans import listing
from tidemark.plans.replay import HistoryReplay
from tidemark.sources.state import RunStore
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def local_path(path: str) -> str:
    return urlparse(path).path if path.startswith("file:") else path


def marker_times(store, names):
    return {n: os.stat(local_path(f"{store.run_path(n)}/_SUCCESS")).st_mtime_ns for n in names}


def test_interrupted_output_is_left_alone(spark):
    store = RunStore(spark, "interrupted", root=tempfile.mkdtemp(prefix="interrupted-"))
    left = f"{store.path}/data/run-1/attempt-1/_temporary/0"
    os.makedirs(left)
    assert not store.is_committed("run-1") and store.committed("run-") == set()
    with pytest.raises(FileNotFoundError):
        store.read("run-1")
    store.write(spark.range(3), "run-1")
    again = RunStore(spark, "interrupted", root=store.path.split("/tidemark/")[0])
    assert again.committed("run-") == {"run-1"}
    assert again.read("run-1").count() == 3
    assert os.path.isdir(left)


def split_tables(spark, folder, target, extracts):
    """The tables of ``folder`` with one listing file per extract, up to ``extracts``."""
    for name in ("listing_history", "run_log"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    for k in extracts:
        add_extract(spark, folder, target, k)


def add_extract(spark, folder, target, k):
    rows = spark.read.parquet(f"{folder}/listing_extract.parquet").where(f"extract_id = {k}")
    rows.coalesce(1).write.mode("append").parquet(f"{target}/listing_extract.parquet")


def hard_delete_replay(spark, folder, root, runs):
    spec = dataclasses.replace(listing.LISTING_SPEC, hard_deletes=True)
    return HistoryReplay(spark, folder, listing.LISTING, spec, start_from_stored="listing_history", runs=runs,
                         root=root)


def test_new_and_redelivered_extracts_continue_the_history(spark):
    source, target, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="state-")
    split_tables(spark, source, target, [1, 2, 3])
    first = hard_delete_replay(spark, target, root, [1, 2, 3]).run()
    names = [first._run_name(k) for k in first.run_ids()]
    before = marker_times(first.store, names)

    add_extract(spark, source, target, 4)
    grown = hard_delete_replay(spark, target, root, [1, 2, 3, 4]).run()
    assert [grown._run_name(k) for k in grown.run_ids()][:4] == names
    assert marker_times(grown.store, names) == before
    fresh = hard_delete_replay(spark, target, tempfile.mkdtemp(prefix="fresh-"), [1, 2, 3, 4])
    assert_same_rows(grown.history().collect(), fresh.history().collect(), "new extract")
    assert grown.history().where("valid_to is null").count() > 0

    # More rows of extract 3 arrive, made up for the test: its run and the next are redone.
    extra = (spark.read.parquet(f"{source}/listing_extract.parquet").where("extract_id = 3 and list_id is not null")
             .limit(5).withColumn("list_id", F.col("list_id") + 10_000_000))
    extra.coalesce(1).write.mode("append").parquet(f"{target}/listing_extract.parquet")
    again = hard_delete_replay(spark, target, root, [1, 2, 3, 4]).run()
    assert [again._run_name(k) for k in (0, 1, 2)] == names[:3]
    assert again._run_name(3) != names[3]
    assert again.history().where("list_id > 10000000").count() == 5
