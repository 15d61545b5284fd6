"""Property tests over random sequences of small source states."""

import datetime as dt
from dataclasses import replace

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tidemark.operators.history import HistorySpec, advance_history, merge_changeset, split_open, stage_changeset
from tests import bruteforce as bf
from tests.compare import normalize

DDL = "list_id BIGINT, seller_id BIGINT, event_id BIGINT, total_price BIGINT"
COLS = ["list_id", "seller_id", "event_id", "total_price"]
SPEC = HistorySpec(key=("list_id",), tracked=("seller_id", "event_id"), version_key="listing_key",
                   type1=("total_price",))
LAYOUT = SPEC.layout(COLS)
CLOCKS = [dt.datetime(2023, 3, 6 + i, 12) for i in range(6)]

row = st.tuples(st.sampled_from([1, 2, None]), st.sampled_from([7, None]), st.sampled_from([100, 200, None]))
state = st.dictionaries(st.integers(min_value=1, max_value=6), row, max_size=6)
states = st.lists(state, min_size=2, max_size=4)


def frame(spark, s):
    return spark.createDataFrame([(k, *v) for k, v in sorted(s.items())], DDL)


def chain(spark, seq, spec):
    hs, h = [], None
    for i, s in enumerate(seq):
        h = advance_history(frame(spark, s), h, spec, CLOCKS[i]).checkpoint()
        hs.append(h)
    return hs


def brute(seq, spec):
    hist = []
    for i, s in enumerate(seq):
        clean = {k: dict(zip(COLS, (k, *v))) for k, v in s.items()}
        if i == 0:
            hist = [bf.new_version(r, "list_id", CLOCKS[0], spec.marker, "listing_key", ["total_price"])
                    for r in clean.values()]
        else:
            hist = bf.run(hist, clean, set(), CLOCKS[i], "list_id", ["seller_id", "event_id"], spec.marker,
                          spec.hard_deletes, "listing_key", ["total_price"])
    return [tuple(r[c] for c in LAYOUT) for r in hist]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seq=states, hard_deletes=st.booleans())
def test_history_laws(spark, seq, hard_deletes):
    spec = replace(SPEC, hard_deletes=hard_deletes)
    hs = chain(spark, seq, spec)
    final = [tuple(r) for r in hs[-1].select(*LAYOUT).collect()]
    assert normalize(final) == normalize(brute(seq, spec))

    by_key = {}
    for r in hs[-1].collect():
        by_key.setdefault(r.list_id, []).append(r)
    for versions in by_key.values():
        assert sum(1 for v in versions if v.valid_to is None) <= 1
        spans = sorted((v.valid_from, v.valid_to or dt.datetime.max) for v in versions)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    for k, v in seq[-1].items():
        opened = [r for r in by_key.get(k, []) if r.valid_to is None]
        assert [(r.seller_id, r.event_id) for r in opened] == [v[:2]]

    for before, after in zip(hs, hs[1:]):
        closed_before = {tuple(r) for r in before.where("valid_to is not null").collect()}
        assert closed_before <= {tuple(r) for r in after.collect()}

    again = advance_history(frame(spark, seq[-1]), hs[-1], replace(spec, hard_deletes=False), CLOCKS[len(seq)])
    assert normalize(again.collect()) == normalize(hs[-1].collect())

    src = frame(spark, seq[-1])
    open_rows, _ = split_open(hs[-2], spec)
    staged = merge_changeset(hs[-2], stage_changeset(open_rows, src, spec, CLOCKS[len(seq) - 1]), spec)
    assert normalize(staged.select(*LAYOUT).collect()) == normalize(final)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seq=states)
def test_marker_modes_agree(spark, seq):
    null_h = chain(spark, seq, SPEC)[-1]
    sent_h = chain(spark, seq, replace(SPEC, marker="sentinel"))[-1]
    mapped = [tuple(None if v == bf.SENTINEL else v for v in r) for r in sent_h.collect()]
    assert normalize(mapped) == normalize(null_h.collect())
