"""Supply per group over time, against a plain-Python look at every instant."""

import datetime as dt
import random

import pytest

from tests import bruteforce as bf
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tidemark.operators.supply import supply_periods
from tidemark.plans import listing


def periods(versions):
    """Periods from (group, key, value, valid_from, valid_to) rows."""
    found, groups = [], {}
    for group, *version in versions:
        groups.setdefault(group, []).append(version)
    for group, rows in groups.items():
        states = []
        for at in sorted({t for r in rows for t in r[2:] if t is not None}):
            valid = [r for r in rows if r[2] <= at and (r[3] is None or at < r[3])]
            state = len({r[0] for r in valid}), min((r[1] for r in valid if r[1] is not None), default=None)
            if not states or states[-1][0] != state:
                states.append((state, at))
        ends = [at for _, at in states[1:]] + [None]
        found += [(group, *state, at, end) for (state, at), end in zip(states, ends, strict=True) if state[0]]
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_supply_of_events(spark, folder):
    d = data_dir(folder)
    _, hist = bf.listing_replay(d, hard_deletes=True, tracked=("seller_id", "event_id", "total_price"))
    versions = [tuple(r[c] for c in ("event_id", "list_id", "total_price", "valid_from", "valid_to"))
                for r in bf.without_sentinel(hist) if r["list_id"] is not None]
    assert_same_rows(listing.event_supply_history(spark, d).collect(), periods(versions), "supply")


def test_supply_of_overlapping_repeated_and_empty_versions(spark):
    draw = random.Random(6)
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    versions = [(draw.choice([None, 1, 2]), draw.randrange(12), draw.choice([None, *range(20)]), draw.choice(days[:30]),
                 draw.choice([None, *days * 2])) for _ in range(150)]
    versions = [v for v in versions if v[4] is None or v[3] <= v[4]]
    versions += versions[:20]
    schema = "g long, k long, v long, valid_from timestamp_ntz, valid_to timestamp_ntz"
    table = spark.createDataFrame(versions, schema)
    lasting = [v for v in versions if v[3] != v[4]]
    assert_same_rows(supply_periods(table, "g", "k", "v").collect(), periods(lasting), "made-up versions")
    assert supply_periods(table.limit(0), "g", "k", "v").count() == 0
