"""The status history as it was known, against a plain backfill at every instant when something landed."""

import datetime as dt
import tempfile

import pytest

from tests import bruteforce as bf
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_resume import marker_times
from tidemark.operators.knowledge import first_landings, known_versions, usable_spans
from tidemark.plans import status
from tidemark.plans.knowledge import KnownHistory, status_history_as_known

LAST = dt.datetime(9999, 12, 31, 23, 59, 59, 999000)


def backfill(rows):
    """Versions of one order from its (extract, status, updated_at) rows."""
    log = {}
    for k in sorted({r[0] for r in rows}):
        different = {r[1:] for r in rows if r[0] == k}
        if len(different) == 1:
            text, at = different.pop()
            if at is not None:
                log[at] = text
    steps = sorted(log.items())
    steps = [s for i, s in enumerate(steps) if i == 0 or s[1] != steps[i - 1][1]]
    return {(text, at, steps[i + 1][0] if i + 1 < len(steps) else LAST) for i, (at, text) in enumerate(steps)}


def known(rows):
    """(id, status, valid_from, valid_to, known_from, known_to) of (loaded_at, extract, id, status, updated_at) rows."""
    by_id, out = {}, []
    for r in rows:
        if r[2] is not None:
            by_id.setdefault(r[2], []).append(r)
    for key, group in by_id.items():
        since = {}
        for t in sorted({r[0] for r in group}):
            now = backfill([(r[1], r[3], r[4]) for r in group if r[0] <= t])
            out += [(key, *v, since.pop(v), t) for v in list(since) if v not in now]
            since |= {v: t for v in now if v not in since}
        out += [(key, *v, t, None) for v, t in since.items()]
    return out


def landed(folder, by=LAST):
    rows = [tuple(r[c] for c in ("loaded_at", "extract_id", "id", "status", "updated_at"))
            for r in bf.rows(folder, "status_extract")]
    return [r for r in rows if r[0] <= by]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_known_history(spark, folder):
    d = data_dir(folder)
    table = status_history_as_known(spark, d)
    assert_same_rows(table.collect(), known(landed(d)), "as known")
    believed = table.where("known_to is null").select("id", "status", "valid_from", "valid_to")
    final = status.status_history_backfill(spark, d).select("id", "status", "valid_from", "valid_to")
    assert_same_rows(believed.collect(), final.collect(), "still believed")


def test_newly_landed_rows_extend_the_table(spark):
    d, root = data_dir("odd"), tempfile.mkdtemp(prefix="known-")
    first, second = dt.datetime(2023, 3, 9, 12), dt.datetime(2023, 3, 13)
    assert_same_rows(KnownHistory(spark, d, root).extend(first).table().collect(), known(landed(d, first)), "first")
    middle = KnownHistory(spark, d, root).extend(second)
    assert len(middle.chain) == 2
    assert_same_rows(middle.table().collect(), known(landed(d, second)), "second")
    written = marker_times(middle.store, middle.chain)
    last = KnownHistory(spark, d, root).extend()
    assert last.chain[:2] == middle.chain and marker_times(last.store, middle.chain) == written
    assert_same_rows(last.table().collect(), known(landed(d)), "last")
    assert KnownHistory(spark, d, root).extend().chain == last.chain
    then = {r[:4] for r in known(landed(d, first)) if r[5] is None}
    assert_same_rows(last.as_known(first).select("id", "status", "valid_from", "valid_to").collect(), list(then), "then")


def test_corrections_that_come_and_go(spark):
    """Made-up rows: a repeat, a late entry between two others, a conflict, one without a status, keyless ones."""
    def day(n):
        return dt.datetime(2024, 1, n)
    rows = [
        (day(1), 1, 7, "paid", day(1)), (day(2), 1, 7, "paid", day(1)), (day(3), 3, 7, "paid", day(3)),
        (day(4), 2, 7, "shipped", day(2)), (day(5), 2, 7, None, day(2)), (day(6), 4, 7, None, day(4)),
        (day(1), 1, 8, "paid", day(1)), (day(1), 1, 8, "shipped", day(1)), (day(1), 1, None, "paid", day(1)),
        (day(2), 2, 9, "paid", None), (day(3), 3, 9, "paid", day(3)), (day(4), 4, 9, "late", day(3))]
    extract = spark.createDataFrame(
        rows, "loaded_at timestamp_ntz, extract_id long, id long, status string, updated_at timestamp_ntz")

    def result(extract):
        spans = usable_spans(first_landings(extract, "extract_id", ["id"], ["status", "updated_at"], "loaded_at"),
                             "extract_id", ["id"], ["status", "updated_at"])
        return known_versions(spans, "extract_id", ["id"], ["status"], "updated_at").collect()
    expected = [tuple(None if i == 3 and v == LAST else v for i, v in enumerate(r)) for r in known(rows)]
    assert (7, "paid", day(1), None, day(1), day(4)) in expected
    assert (7, "paid", day(1), None, day(5), day(6)) in expected
    assert_same_rows(result(extract), expected, "made-up rows")
    assert result(extract.limit(0)) == []
