"""Golden tests: the two manual walkthroughs, the starter models and the edge cases.

Inputs are a handful of rows built here; clocks straddle the start of
daylight saving time in America/Montreal (2023-03-12).
"""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tidemark.functions.hashing import surrogate_hash
from tidemark.operators.checks import check_not_null, check_unique
from tidemark.operators.history import (
    HistorySpec, HistoryValidationError, advance_history, merge_changeset, split_open, stage_changeset,
)

T1, T2, T3 = (dt.datetime(2023, 3, d, 12) for d in (11, 12, 13))
B1, B2, B3 = (t + dt.timedelta(minutes=5) for t in (T1, T2, T3))
END = dt.datetime(9999, 12, 31, 23, 59, 59, 999000)

STATUS = HistorySpec(key=("id",), tracked=("status",), marker="sentinel")
LISTING = HistorySpec(key=("list_id",), tracked=("seller_id", "event_id"), version_key="listing_key",
                      type1=("total_price",))

STATUS_DDL = "id BIGINT, status STRING, updated_at TIMESTAMP_NTZ"
LISTING_DDL = "list_id BIGINT, seller_id BIGINT, event_id BIGINT, total_price BIGINT"
RUN1 = [(776, 20797, 1811, 2394), (5736, 32170, 1221, 1768), (6635, 30023, 2426, 400)]


def local(month, day, hour, minute=0):
    return dt.datetime(2023, month, day, hour, minute)


def listing_state(spark, rows):
    return spark.createDataFrame(rows, LISTING_DDL)


def with_row(rows, list_id, **changes):
    cols = ["list_id", "seller_id", "event_id", "total_price"]
    out = []
    for r in rows:
        d = dict(zip(cols, r))
        if d["list_id"] == list_id:
            d.update(changes)
        out.append(tuple(d[c] for c in cols))
    return out


def run_listing(spark, states, spec=LISTING):
    """Histories after each run of ``states`` (list of (rows, clock))."""
    h, out = None, []
    for rows, ts in states:
        h = advance_history(listing_state(spark, rows), h, spec, ts, validate=True).checkpoint()
        out.append(h)
    return out


def by_key(df, cols):
    return {r[cols[0]]: tuple(r[c] for c in cols[1:]) for r in df.collect()}


# -- hashes ---------------------------------------------------------------------------

def test_hash_vectors(spark):
    row = spark.sql("SELECT CAST(2394 AS BIGINT) p, CAST(776 AS BIGINT) k, "
                    "TIMESTAMP_NTZ'2023-03-11 12:00:00' t").select(
        surrogate_hash(F.col("p")).alias("price"),
        surrogate_hash(F.col("k"), (F.col("t"), spark.sql("SELECT TIMESTAMP_NTZ'2023-01-01' x").schema[0].dataType))
        .alias("version")).first()
    assert row.price == "3028b53728a20d38ce69a6bf14019eb2"
    assert row.version == "b4350c5272d8e80a70010c0bcb16f006"


# -- status walkthrough (sentinel-ended) ------------------------------------------------

def test_status_walkthrough(spark):
    s1 = spark.createDataFrame([(1, "pending", dt.datetime(2023, 1, 31))], STATUS_DDL)
    s2 = spark.createDataFrame([(1, "shipped", dt.datetime(2023, 2, 1))], STATUS_DDL)
    h1 = advance_history(s1, None, STATUS, T1, validate=True).checkpoint()
    assert [(r.status, r.valid_from, r.valid_to) for r in h1.collect()] == [("pending", T1, END)]
    h2 = advance_history(s2, h1, STATUS, T2, validate=True)
    got = sorted((r.status, r.scd_updated_at, r.valid_from, r.valid_to) for r in h2.collect())
    assert got == [("pending", T1, T1, T2), ("shipped", T2, T2, END)]


def test_status_versioned_by_updated_at(spark):
    spec = HistorySpec(key=("id",), tracked=("status",), marker="sentinel", updated_at="updated_at")
    s1 = spark.createDataFrame([(1, "pending", dt.datetime(2023, 1, 31))], STATUS_DDL)
    s2 = spark.createDataFrame([(1, "shipped", dt.datetime(2023, 2, 1))], STATUS_DDL)
    h = advance_history(s2, advance_history(s1, None, spec, T1).checkpoint(), spec, T2)
    got = sorted((r.status, r.valid_from, r.valid_to) for r in h.collect())
    assert got == [("pending", dt.datetime(2023, 1, 31), dt.datetime(2023, 2, 1)),
                   ("shipped", dt.datetime(2023, 2, 1), END)]


# -- listing walkthrough (NULL-ended) and dimension -------------------------------------

def walkthrough_states():
    run2 = with_row(RUN1, 776, seller_id=666)
    run3 = with_row(run2, 776, total_price=666)
    return [(RUN1, T1), (run2, T2), (run3, T3)]


def test_listing_walkthrough_history(spark):
    hs = run_listing(spark, walkthrough_states())
    cols = ["listing_key", "seller_id", "total_price", "valid_from", "valid_to"]
    expected = {
        "776-20230311070000": (20797, 2394, T1, T2),
        "5736-20230311070000": (32170, 1768, T1, None),
        "6635-20230311070000": (30023, 400, T1, None),
        "776-20230312080000": (666, 2394, T2, None),
    }
    assert by_key(hs[1], cols) == expected
    assert by_key(hs[2], cols) == expected
    assert hs[2].where("scd_updated_at != valid_from").count() == 0


# -- starter models and checks ------------------------------------------------------------

def test_starter_models(spark):
    first = spark.createDataFrame([(1,), (None,)], "id INT")
    second = first.where(F.col("id") == 1)
    assert check_unique(first, ["id"]).count() == 0
    assert check_not_null(first, "id").count() == 1
    assert second.count() == 1
    assert check_unique(second, ["id"]).count() == 0
    assert check_not_null(second, "id").count() == 0


# -- edge cases -----------------------------------------------------------------------------

def status_after_run1(spark):
    s1 = spark.createDataFrame([(1, "pending", dt.datetime(2023, 1, 31))], STATUS_DDL)
    return advance_history(s1, None, STATUS, T1).checkpoint()


def test_other_marker_is_refused(spark):
    h1 = status_after_run1(spark)
    s2 = spark.createDataFrame([(1, "shipped", dt.datetime(2023, 2, 1))], STATUS_DDL)
    null_mode = HistorySpec(key=("id",), tracked=("status",))
    with pytest.raises(HistoryValidationError, match="other_marker"):
        advance_history(s2, h1, null_mode, T2, validate=True)


def test_run_clock_that_does_not_advance_is_refused(spark):
    h1 = status_after_run1(spark)
    s2 = spark.createDataFrame([(1, "shipped", dt.datetime(2023, 2, 1))], STATUS_DDL)
    with pytest.raises(HistoryValidationError, match="time_not_advancing"):
        advance_history(s2, h1, STATUS, T1, validate=True)


@pytest.mark.parametrize("extra,problem", [((None, 1, 1, 1), "null_key"), ((776, 1, 1, 1), "duplicate_key")])
def test_bad_keys_are_refused(spark, extra, problem):
    h1 = run_listing(spark, [(RUN1, T1)])[0]
    with pytest.raises(HistoryValidationError, match=problem):
        advance_history(listing_state(spark, RUN1 + [extra]), h1, LISTING, T2, validate=True)


def test_hard_delete_and_return(spark):
    spec = replace(LISTING, hard_deletes=True)
    without = [r for r in RUN1 if r[0] != 5736]
    hs = run_listing(spark, [(RUN1, T1), (without, T2), (RUN1, T3)], spec)
    got = sorted((r.valid_from, r.valid_to) for r in hs[2].where("list_id = 5736").collect())
    assert got == [(T1, T2), (T3, None)]


def test_empty_source_closes_everything(spark):
    spec = replace(LISTING, hard_deletes=True)
    h1 = run_listing(spark, [(RUN1, T1)])[0]
    h2 = advance_history(listing_state(spark, []), h1, spec, T2)
    assert sorted(r.valid_to for r in h2.collect()) == [T2, T2, T2]


def test_version_key_collision_when_clocks_go_back(spark):
    a, b = dt.datetime(2023, 11, 5, 5, 30), dt.datetime(2023, 11, 5, 6, 30)
    h = run_listing(spark, [(RUN1, a)])[0]
    with pytest.raises(HistoryValidationError, match="version_key_collision"):
        advance_history(listing_state(spark, with_row(RUN1, 776, seller_id=1)), h, LISTING, b, validate=True)


def test_event_to_null_and_back(spark):
    s2 = with_row(RUN1, 776, event_id=None)
    s4 = with_row(RUN1, 776, event_id=5)
    t4 = dt.datetime(2023, 3, 14, 12)
    hs = run_listing(spark, [(RUN1, T1), (s2, T2), (s2, T3), (s4, t4)])
    got = sorted(((r.valid_from, r.event_id) for r in hs[3].where("list_id = 776").collect()),
                 key=lambda x: x[0])
    assert got == [(T1, 1811), (T2, None), (t4, 5)]


def test_newly_tracked_column(spark):
    h1 = run_listing(spark, [(RUN1, T1)])[0]
    src = listing_state(spark, RUN1).withColumn("channel", F.lit("web"))
    spec = replace(LISTING, tracked=("seller_id", "event_id", "channel"))
    h2 = advance_history(src, h1, spec, T2)
    assert h2.count() == 6
    closed = h2.where("valid_to is not null")
    assert closed.count() == 3 and closed.where("channel is null").count() == 3


def test_fused_run_equals_staged_merge(spark):
    spec = replace(LISTING, hard_deletes=True)
    h1 = run_listing(spark, [(RUN1, T1)])[0]
    s2 = with_row([r for r in RUN1 if r[0] != 6635], 776, seller_id=666) + [(9, 1, 1, 1)]
    src = listing_state(spark, s2)
    fused = advance_history(src, h1, spec, T2)
    open_rows, _ = split_open(h1, spec)
    staged = merge_changeset(h1, stage_changeset(open_rows, src, spec, T2), spec)
    assert sorted(fused.collect()) == sorted(staged.select(*fused.columns).collect())
    again = merge_changeset(staged, stage_changeset(open_rows, src, spec, T2), spec)
    assert sorted(again.collect()) == sorted(staged.collect())
