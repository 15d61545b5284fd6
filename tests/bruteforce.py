"""Plain-Python statement of the history and dimension rules, one row at a time.

Deliberately naive (dicts and loops, whole tables in memory) so that it can
serve as an independent check of the Spark jobs on small tables.
"""

import datetime as dt
import hashlib
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

SENTINEL = dt.datetime(9999, 12, 31, 23, 59, 59, 999000)
UTC = dt.timezone.utc
MONTREAL = ZoneInfo("America/Montreal")

LISTING_SOURCE = ["list_id", "seller_id", "event_id", "total_price", "quantity", "seat_area", "notes",
                  "updated_at"]
LISTING_HISTORY = ["listing_key"] + LISTING_SOURCE + ["t1_key", "scd_id", "scd_updated_at", "valid_from",
                                                       "valid_to"]


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def enc(v):
    if v is None:
        return "~"
    t = v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, dt.datetime) else str(v)
    return f"{len(t)}:{t}"


def md5(*vals):
    return hashlib.md5("|".join(enc(v) for v in vals).encode("utf-8")).hexdigest()


def local(ts):
    if ts is None or ts == SENTINEL:
        return ts
    return ts.replace(tzinfo=UTC).astimezone(MONTREAL).replace(tzinfo=None)


def clocks(folder, job):
    out = {}
    for r in rows(folder, "run_log"):
        if r["job"] == job and r["outcome"] == "succeeded":
            k = r["extract_id"]
            out[k] = max(out.get(k, r["started_at"]), r["started_at"])
    return out


def classify(folder, table, key, payload, landed_by=None):
    """{k: (clean {key: row}, quarantined keys)} per extract id."""
    per = {}
    for r in rows(folder, table):
        if landed_by is not None:
            limit = landed_by.get(r["extract_id"])
            if limit is None or r["loaded_at"] is None or r["loaded_at"] > limit:
                continue
        per.setdefault(r["extract_id"], set()).add(tuple(r[c] for c in [key] + payload))
    out = {}
    for k, distinct in per.items():
        by_key = {}
        for t in distinct:
            if t[0] is not None:
                by_key.setdefault(t[0], []).append(t)
        clean = {kv: dict(zip([key] + payload, ts[0])) for kv, ts in by_key.items() if len(ts) == 1}
        quarantined = {kv for kv, ts in by_key.items() if len(ts) > 1}
        out[k] = (clean, quarantined)
    return out


def is_open(row, marker):
    return row["valid_to"] is None if marker == "null" else row["valid_to"] == SENTINEL


def new_version(src, key, vt, marker, version_key=None, type1=None, t1_col="t1_key"):
    row = {}
    if version_key:
        row[version_key] = f"{src[key]}-{local(vt).strftime('%Y%m%d%H%M%S')}"
    row.update(src)
    if type1:
        row[t1_col] = md5(*[src[c] for c in type1])
    row["scd_id"] = md5(src[key], vt)
    row["scd_updated_at"] = vt
    row["valid_from"] = vt
    row["valid_to"] = None if marker == "null" else SENTINEL
    return row


def run(history, clean, quarantined, ts, key, tracked, marker="null", hard_deletes=False,
        version_key=None, type1=None, updated_at=None):
    """One history run; returns the next history (list of dicts)."""
    history = [dict(r) for r in history]
    opens = {}
    for r in history:
        if is_open(r, marker):
            opens.setdefault(r[key], []).append(r)
    for kv in opens:
        opens[kv].sort(key=lambda r: (r["valid_from"], r["scd_id"]), reverse=True)
    added = []
    for kv, src in clean.items():
        vt = src[updated_at] if updated_at else ts
        cur = opens.get(kv, [])
        if updated_at and vt is None:
            continue
        if not cur:
            added.append(new_version(src, key, vt, marker, version_key, type1))
            continue
        changed = [r for r in cur if any(r.get(c) != src[c] for c in tracked)]
        if updated_at and changed and any(vt <= r["valid_from"] for r in changed):
            continue
        for r in changed:
            r["valid_to"] = vt
        if cur[0] in changed:
            added.append(new_version(src, key, vt, marker, version_key, type1))
    if hard_deletes:
        for kv, cur in opens.items():
            if kv not in clean and kv not in quarantined:
                for r in cur:
                    if is_open(r, marker):
                        r["valid_to"] = ts
    return history + added


def distinct(rs, cols):
    seen, out = set(), []
    for r in rs:
        t = tuple(r.get(c) for c in cols)
        if t not in seen:
            seen.add(t)
            out.append(r)
    return out


def listing_replay(folder, hard_deletes=False, from_stored=True, landed=False, tracked=("seller_id", "event_id")):
    cl = clocks(folder, "listing_history")
    ex = classify(folder, "listing_extract", "list_id", LISTING_SOURCE[1:], cl if landed else None)
    hist = distinct(rows(folder, "listing_history"), LISTING_HISTORY) if from_stored else []
    ks = sorted(cl)
    for i, k in enumerate(ks):
        clean, q = ex.get(k, ({}, set()))
        if not from_stored and i == 0:
            hist = [new_version(src, "list_id", cl[k], "null", "listing_key", ["total_price"])
                    for src in clean.values()]
            continue
        hist = run(hist, clean, q, cl[k], "list_id", list(tracked), "null", hard_deletes, "listing_key",
                   ["total_price"])
    return [tuple(r[c] for c in LISTING_HISTORY) for r in hist], hist


def status_replay(folder, hard_deletes=False, by_updated_at=False):
    cl = clocks(folder, "status_history")
    ex = classify(folder, "status_extract", "id", ["status", "updated_at"])
    hist = []
    ua = "updated_at" if by_updated_at else None
    for i, k in enumerate(sorted(cl)):
        clean, q = ex.get(k, ({}, set()))
        if i == 0:
            hist = [new_version(s, "id", s["updated_at"] if ua else cl[k], "sentinel")
                    for s in clean.values() if not ua or s["updated_at"] is not None]
            continue
        hist = run(hist, clean, q, cl[k], "id", ["status"], "sentinel", hard_deletes, updated_at=ua)
    cols = ["id", "status", "updated_at", "scd_id", "scd_updated_at", "valid_from", "valid_to"]
    return [tuple(r[c] for c in cols) for r in hist]


def dimension_replay(folder):
    """Dimension after every listing run, refreshed against the previous dimension."""
    hcl = clocks(folder, "listing_history")
    dcl = clocks(folder, "listing_dimension")
    ex = classify(folder, "listing_extract", "list_id", LISTING_SOURCE[1:])
    hist = distinct(rows(folder, "listing_history"), LISTING_HISTORY)
    prev = None
    for k in sorted(hcl):
        clean, q = ex.get(k, ({}, set()))
        hist = run(hist, clean, q, hcl[k], "list_id", ["seller_id", "event_id"], "null", False, "listing_key",
                   ["total_price"])
        b = local(dcl[k])
        dim = {}
        for h in hist:
            s = clean.get(h["list_id"])
            d = prev.get(h["listing_key"]) if prev is not None else None
            if prev is None:
                differs = s is not None and s["total_price"] != h["total_price"]
                override = h["valid_to"] is None and differs
                price = s["total_price"] if override else h["total_price"]
                upd = b if override else local(h["scd_updated_at"])
            else:
                d_differs = d is not None and s is not None and d["total_price"] != s["total_price"]
                if d is not None and d["valid_to"] is None and d_differs:
                    price = s["total_price"]
                elif d is not None:
                    price = d["total_price"]
                else:
                    price = h["total_price"]
                if h["valid_to"] is None and d_differs:
                    upd = b
                elif d is not None:
                    upd = d["scd_updated_at"]
                else:
                    upd = local(h["scd_updated_at"])
            dim[h["listing_key"]] = dict(
                listing_key=h["listing_key"], list_id=h["list_id"], seller_id=h["seller_id"],
                event_id=h["event_id"], total_price=price, scd_updated_at=upd,
                valid_from=local(h["valid_from"]), valid_to=local(h["valid_to"]))
        prev = dim
    cols = ["listing_key", "list_id", "seller_id", "event_id", "total_price", "scd_updated_at", "valid_from",
            "valid_to"]
    return [tuple(r[c] for c in cols) for r in prev.values()]


def without_sentinel(hist):
    return [r for r in hist if r["valid_to"] != SENTINEL]


def version_sort_key(r):
    """Start, then end with open versions last, then every other column with NULL first."""
    def first(v):
        return (0, 0) if v is None else (1, v)
    end = (1, 0) if r["valid_to"] is None else (0, r["valid_to"])
    rest = [first(r[c]) for c in LISTING_HISTORY if c not in ("valid_from", "valid_to", "scd_id")]
    return (r["valid_from"], end, first(r["scd_id"]), *rest)


def by_list(hist):
    groups = {}
    for r in hist:
        groups.setdefault(r["list_id"], []).append(r)
    for g in groups.values():
        g.sort(key=version_sort_key)
    return groups


def compaction(hist):
    out = []
    for g in by_list(without_sentinel(hist)).values():
        chain = None
        for r in g:
            if (chain is not None and chain[-1]["valid_to"] is not None
                    and chain[-1]["valid_to"] == r["valid_from"]
                    and all(chain[-1][c] == r[c] for c in ("seller_id", "event_id"))):
                chain.append(r)
                continue
            if chain:
                out.append(dict(chain[0], valid_to=chain[-1]["valid_to"]))
            chain = [r]
        if chain:
            out.append(dict(chain[0], valid_to=chain[-1]["valid_to"]))
    return [tuple(r[c] for c in LISTING_HISTORY) for r in out]


def gaps(hist):
    out = []
    for kv, g in by_list(without_sentinel(hist)).items():
        for a, b in zip(g, g[1:]):
            if a["valid_to"] is not None and b["valid_from"] > a["valid_to"]:
                out.append((kv, a["valid_to"], b["valid_from"]))
    return out


def lifetimes(hist):
    out = []
    for kv, g in by_list(without_sentinel(hist)).items():
        ends = [r["valid_to"] for r in g]
        last = None if any(e is None for e in ends) else max(ends)
        n_gaps = sum(1 for a, b in zip(g, g[1:]) if a["valid_to"] is not None and b["valid_from"] > a["valid_to"])
        out.append((kv, min(r["valid_from"] for r in g), last, len(g), n_gaps))
    return out


def transitions(hist, col):
    out = []
    rs = without_sentinel(hist)
    starts = {}
    for r in rs:
        starts.setdefault((r["list_id"], r["valid_from"]), []).append(r)
    for a in rs:
        if a["valid_to"] is None or a["list_id"] is None:  # a move is between versions of one listing
            continue
        for b in starts.get((a["list_id"], a["valid_to"]), []):
            if a[col] != b[col]:
                out.append((a["list_id"], a[col], b[col], a["valid_to"]))
    return out


def as_of(hist, t):
    return [(r["list_id"], r["seller_id"], r["event_id"], r["total_price"], r["valid_from"], r["valid_to"])
            for r in without_sentinel(hist)
            if r["valid_from"] <= t and (r["valid_to"] is None or t < r["valid_to"])]


def integrity(hist):
    rs = without_sentinel(distinct(hist, LISTING_HISTORY))
    out = set()
    groups = by_list(rs)
    inf = dt.datetime.max
    for kv, g in groups.items():
        for r in g:
            a, b = r["valid_from"], r["valid_to"] or inf
            if r["valid_to"] is not None and r["valid_to"] < r["valid_from"]:
                out.add((kv, r["scd_id"], "inverted"))
            for o in g:
                if o is r:
                    continue
                oa, ob = o["valid_from"], o["valid_to"] or inf
                if a < b and oa < ob and a < ob and oa < b:
                    out.add((kv, r["scd_id"], "overlap"))
            if r["valid_to"] is not None and not any(
                    o is not r and o["scd_id"] != r["scd_id"] and o["valid_from"] == r["valid_to"] for o in g):
                out.add((kv, r["scd_id"], "dangling_end"))
            if any(o is not r and o["valid_to"] is not None and o["valid_to"] == r["valid_from"]
                   and o["seller_id"] == r["seller_id"] and o["event_id"] == r["event_id"] for o in g):
                out.add((kv, r["scd_id"], "no_change"))
            key = None if r["list_id"] is None else f"{r['list_id']}-{local(r['valid_from']).strftime('%Y%m%d%H%M%S')}"
            if (r["listing_key"] != key or r["t1_key"] != md5(r["total_price"])
                    or r["scd_id"] != md5(r["list_id"], r["valid_from"])):
                out.add((kv, r["scd_id"], "stale_hash"))
    return sorted(out, key=repr)


def marker_repair(hist):
    rs = distinct(hist, LISTING_HISTORY)
    null_open = {}
    for r in rs:
        if r["valid_to"] is None:
            null_open.setdefault(r["list_id"], []).append(r)
    out = []
    for r in rs:
        if r["valid_to"] == SENTINEL:
            opens = null_open.get(r["list_id"], []) if r["list_id"] is not None else []
            if any(all(o[c] == r[c] for c in LISTING_SOURCE) for o in opens):
                continue
            if not opens:
                r = dict(r, valid_to=None)
        out.append(tuple(r[c] for c in LISTING_HISTORY))
    return out


def type1_current(folder):
    ex = classify(folder, "listing_extract", "list_id", LISTING_SOURCE[1:])
    cur = {}
    for k in sorted(ex):
        for kv, row in ex[k][0].items():
            cur[kv] = tuple(row[c] for c in LISTING_SOURCE) + (k,)
    return list(cur.values())
