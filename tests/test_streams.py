"""Streamed extracts: rows in any order and batch, late rows, and a restart part-way."""

import os
import random
import tempfile

import pyarrow.parquet as pq

from tidemark.plans import current_state, listing, status, streams
from tidemark.sources.state import RunStore
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def write_arrival_files(table_path, folder, files, seed):
    """Split a table into ``files`` Parquet files in a shuffled arrival order.

    Rows are shuffled across files, so rows of an extract arrive before,
    among and after rows of later extracts.  Modification times follow the
    file order, which is the order a file stream picks them up.
    """
    table = pq.read_table(table_path)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    size = -(-len(order) // files)
    paths = []
    for i in range(files):
        part = table.take(order[i * size:(i + 1) * size])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def staged_input(table, files=5, seed=7):
    source = os.path.join(data_dir("sf0.001"), f"{table}.parquet")
    hidden = tempfile.mkdtemp(prefix="arrivals-")
    visible = tempfile.mkdtemp(prefix="stream-in-")
    paths = write_arrival_files(source, hidden, files, seed)
    return paths, visible


def reveal(paths, visible):
    for p in paths:
        target = os.path.join(visible, os.path.basename(p))
        with open(p, "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        st = os.stat(p)
        os.utime(target, (st.st_atime, st.st_mtime))


def test_upsert_stream_with_restart(spark):
    d = data_dir("sf0.001")
    paths, visible = staged_input("listing_extract")
    reveal(paths[:2], visible)
    streams.listing_upsert_stream(spark, d, input_path=visible, max_files_per_trigger=1)
    reveal(paths[2:], visible)
    final = streams.listing_upsert_stream(spark, d, input_path=visible, max_files_per_trigger=1)
    expected = current_state.listing_type1_current(spark, d)
    assert_same_rows(final.collect(), expected.collect(), "upsert stream")


def test_history_streams_with_restart(spark):
    d = data_dir("sf0.001")
    paths, visible = staged_input("listing_extract", files=3, seed=11)
    reveal(paths[:2], visible)
    streams.listing_history_stream(spark, d, input_path=visible, max_files_per_trigger=2)
    reveal(paths[2:], visible)
    final = streams.listing_history_stream(spark, d, input_path=visible, max_files_per_trigger=2)
    assert_same_rows(final.collect(), listing.listing_history_replay(spark, d).collect(), "listing stream")

    paths, visible = staged_input("status_extract", files=2, seed=3)
    reveal(paths, visible)
    got = streams.status_history_stream(spark, d, input_path=visible, max_files_per_trigger=1)
    assert_same_rows(got.collect(), status.status_history_replay(spark, d).collect(), "status stream")


def test_stream_applies_each_extract_once(spark, monkeypatch):
    """Five shuffled files, one per batch, still make one run per extract."""
    d = data_dir("sf0.001")
    paths, visible = staged_input("status_extract", files=5, seed=5)
    reveal(paths, visible)
    written = []
    write = RunStore.write

    def counted(self, df, name, partition_by=None):
        written.append(name.split("-")[:2])
        write(self, df, name, partition_by)

    monkeypatch.setattr(RunStore, "write", counted)
    streams.status_history_stream(spark, d, input_path=visible, max_files_per_trigger=1)
    runs = [k for kind, k in written if kind == "run"]
    assert len(runs) == len(set(runs)) == 10
    assert sum(kind == "batch" for kind, _ in written) == 5


def test_late_extract_rows_rederive_only_later_runs(spark):
    """Rows that land for the last extract leave the runs before it untouched."""
    import pyarrow.compute as pc

    d = data_dir("sf0.001")
    table = pq.read_table(os.path.join(d, "status_extract.parquet"))
    last = pc.max(table["extract_id"]).as_py()
    visible = tempfile.mkdtemp(prefix="stream-in-")
    early = table.filter(pc.not_equal(table["extract_id"], last))
    late = table.filter(pc.equal(table["extract_id"], last))
    pq.write_table(early, os.path.join(visible, "part-000.parquet"))
    os.utime(os.path.join(visible, "part-000.parquet"), (1_700_000_000, 1_700_000_000))
    streams.status_history_stream(spark, d, input_path=visible)

    from tidemark.plans.streams import STATUS, STATUS_SPEC
    from tidemark.sources.tables import table_path
    from tidemark.streaming.extracts import LandedExtract, LandedHistoryReplay

    landed = LandedExtract(spark, STATUS, visible, "status_history")
    before = LandedHistoryReplay(landed, STATUS_SPEC, d, None)
    names_before = {k: before._run_name(k) for k in before.runs}

    pq.write_table(late, os.path.join(visible, "part-001.parquet"))
    os.utime(os.path.join(visible, "part-001.parquet"), (1_700_000_100, 1_700_000_100))
    final = streams.status_history_stream(spark, d, input_path=visible)
    after = LandedHistoryReplay(landed, STATUS_SPEC, d, None)
    assert all(after._run_name(k) == name for k, name in names_before.items())
    assert last in after.runs and last not in names_before
    assert table_path(d, "status_extract")
    assert_same_rows(final.collect(), status.status_history_replay(spark, d).collect(), "late extract")
