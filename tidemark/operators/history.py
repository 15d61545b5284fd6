"""Type 2 history: first load, change set, merge, and the fused history run.

A history has one row per version: an optional readable version key, the
source columns, an optional Type 1 hash, then ``scd_id`` (hash of business
key and version time), ``scd_updated_at``, ``valid_from`` and ``valid_to``.
Validity is the half-open interval ``[valid_from, valid_to)``; an open
version ends at the marker of its mode (NULL or the sentinel).

One run compares a full extract with the open versions:

====================  ===========================  ==============================
key in source         open version                 effect
====================  ===========================  ==============================
yes                   none                         new version from t
yes                   tracked columns equal        nothing
yes                   tracked columns differ       old ends at t, new starts at t
no                    yes                          stays open (or ends at the run
                                                   clock with hard deletes)
quarantined           any                          nothing
====================  ===========================  ==============================

``t`` is the version time: the run clock, or a source column if configured.

The fused run does all of this with a single full outer join of the open
versions and the source on the business key, emitting zero to two rows per
joined pair with ``inline``.  Closed versions never take part: they are
append-only, so a run costs O(open versions + extract), not O(history).
The staged form (``stage_changeset`` then ``merge_changeset``) mirrors a
warehouse MERGE and gives the same result on valid input.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from tidemark.functions.compare import row_changed
from tidemark.functions.hashing import surrogate_hash
from tidemark.functions.markers import NULL_MARKER, SENTINEL_MARKER, is_open, open_marker
from tidemark.functions.timezones import DEFAULT_ZONE, version_key
from tidemark.sources.segments import SEGMENT
from tidemark.sources.sinks import append_rows, update_where

META_COLUMNS = ["scd_id", "scd_updated_at", "valid_from", "valid_to"]
LEAD = "_lead"
SPREAD = "_spread"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class HistorySpec:
    """How a source is versioned.

    key           business key columns
    tracked       columns whose change opens a new version, or ``"all"``
                  for every non-key source column
    marker        ``"null"`` or ``"sentinel"``: how an open version ends
    updated_at    source column holding the version time; None uses the
                  run clock
    hard_deletes  close open versions whose key left the source
    version_key   name of a readable key column ``<key>-<local time>``
                  built from the version time, or None
    type1         columns hashed into ``type1_hash_column``
    zone          zone of the readable version key
    """

    key: tuple[str, ...]
    tracked: tuple[str, ...] | str
    marker: str = NULL_MARKER
    updated_at: str | None = None
    hard_deletes: bool = False
    version_key: str | None = None
    type1: tuple[str, ...] = ()
    type1_hash_column: str = "t1_key"
    zone: str = DEFAULT_ZONE
    guard_version_time: bool = field(default=False)

    def tracked_columns(self, source_columns: list[str]) -> list[str]:
        if self.tracked == "all":
            return [c for c in source_columns if c not in self.key]
        return list(self.tracked)

    def layout(self, source_columns: list[str]) -> list[str]:
        """History column order for a source with ``source_columns``."""
        cols = [self.version_key] if self.version_key else []
        cols += list(source_columns)
        if self.type1:
            cols.append(self.type1_hash_column)
        return cols + META_COLUMNS


def ts_literal(ts: dt.datetime | str) -> Column:
    """A run clock as a ``timestamp_ntz`` literal (UTC wall time)."""
    if isinstance(ts, dt.datetime):
        ts = ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(str(ts)))


def _as_column(ts) -> Column:
    return ts if isinstance(ts, Column) else ts_literal(ts)


def new_version_columns(
    spec: HistorySpec, source_columns: list[str], prefix: str | None, version_time: Column,
    schema: StructType | None = None,
) -> dict[str, Column]:
    """Columns of a new open version built from source row ``prefix``."""

    def col(c):
        return F.col(f"{prefix}.{c}") if prefix else F.col(c)

    out: dict[str, Column] = {}
    if spec.version_key:
        out[spec.version_key] = version_key(col(spec.key[0]), version_time, spec.zone)
    for c in source_columns:
        out[c] = col(c)
    if spec.type1:
        types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
        out[spec.type1_hash_column] = surrogate_hash(*[(col(c), types.get(c)) for c in spec.type1])
    out["scd_id"] = surrogate_hash(*[col(k) for k in spec.key], (version_time, TimestampNTZType()))
    out["scd_updated_at"] = version_time
    out["valid_from"] = version_time
    out["valid_to"] = open_marker(spec.marker)
    return out


def _text_definitions(spec: HistorySpec, schema: StructType) -> dict[str, Column]:
    """What a version's own columns say its text keys and hashes are."""
    made = new_version_columns(spec, [], None, F.col("valid_from"), schema)
    return {c: made[c] for c in (spec.version_key, spec.type1_hash_column if spec.type1 else None, "scd_id") if c}


def packed(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """``history`` with NULL for every version key and hash that follows from its row's other columns.

    They are most of a version's bytes and don't compress.  One that differs
    from its definition, as dirty history can hold, is kept behind a ``=``;
    an empty text stands for NULL.
    """
    return history.withColumns({
        c: F.when(~F.col(c).eqNullSafe(made), F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")))
        for c, made in _text_definitions(spec, history.schema).items()})


def unpacked(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """The history that ``packed`` was given."""
    return history.withColumns({c: unpacked_text(c, spec, history.schema) for c in _text_definitions(spec, history.schema)})


def unpacked_text(column: str, spec: HistorySpec, schema: StructType) -> Column:
    """One version key or hash of a ``packed`` history."""
    made = _text_definitions(spec, schema)[column]
    return F.when(F.col(column).isNull(), made).when(F.col(column) != "", F.substring(column, 2, 2**31 - 1))


def initial_load(source: DataFrame, spec: HistorySpec, run_ts) -> DataFrame:
    """First load: every source row becomes an open version.  No shuffle."""
    source_columns = source.columns
    vt = F.col(spec.updated_at) if spec.updated_at else _as_column(run_ts)
    cols = new_version_columns(spec, source_columns, None, vt, source.schema)
    out = source.select(*[c.alias(n) for n, c in cols.items()])
    if spec.updated_at:
        out = out.where(F.col("valid_from").isNotNull())
    return out


def split_open(history: DataFrame, spec: HistorySpec) -> tuple[DataFrame, DataFrame]:
    """(open versions, every other row) under the spec's marker."""
    open_test = is_open(F.col("valid_to"), spec.marker)
    return history.where(open_test), history.where(~open_test)


def keyless_spread(spec: HistorySpec) -> Column:
    """0 for versions with a business key, a hash of the version for those without.

    Versions without a key match nothing.  As part of the shuffle key this
    spreads them over the tasks instead of gathering them in one.
    """
    keyless = F.lit(False)
    for k in spec.key:
        keyless = keyless | F.col(k).isNull()
    return F.when(keyless, F.xxhash64("scd_id", "valid_from")).otherwise(F.lit(0))


def mark_lead(open_versions: DataFrame, spec: HistorySpec) -> DataFrame:
    """Flag one open version per key as the one a new version replaces.

    Clean history has one open version per key, so every row is the lead.
    Dirty history can have several; the latest (by ``valid_from``, then
    ``scd_id``) leads, so a change opens one new version, not one per copy.
    """
    w = Window.partitionBy(*spec.key, SPREAD).orderBy(F.col("valid_from").desc(), F.col("scd_id").desc())
    return open_versions.withColumn(SPREAD, keyless_spread(spec)).withColumn(LEAD, F.row_number().over(w) == 1)


def source_side(source: DataFrame, quarantined_keys: DataFrame | None, spec: HistorySpec) -> DataFrame:
    """Source rows flagged ``quarantined=False`` plus quarantined keys with NULL payload.

    A source that already carries a boolean ``quarantined`` column (one row
    per key, payload NULL where quarantined) is used as it is, so a cleaned
    extract is scanned once.
    """
    if QUARANTINED in source.columns:
        return source
    src = source.withColumn(QUARANTINED, F.lit(False))
    if quarantined_keys is not None:
        q = quarantined_keys.select(*spec.key).withColumn(QUARANTINED, F.lit(True))
        src = src.unionByName(q, allowMissingColumns=True)
    return src


def _join_open(open_versions: DataFrame, src: DataFrame, spec: HistorySpec) -> DataFrame:
    if SPREAD not in open_versions.columns:
        open_versions = open_versions.withColumn(SPREAD, keyless_spread(spec))
    h = open_versions.withColumn("_h", F.lit(True)).alias("h")
    # Always 0, but not a constant: Spark would drop a constant from the shuffle key.
    zero = F.pmod(F.xxhash64(*spec.key), F.lit(1))
    s = src.withColumn("_s", F.lit(True)).withColumn(SPREAD, zero).alias("s")
    cond = F.col(f"h.{SPREAD}") == F.col(f"s.{SPREAD}")
    for k in spec.key:
        cond = cond & (F.col(f"h.{k}") == F.col(f"s.{k}"))
    return h.join(s, on=cond, how="full_outer")


def _run_terms(open_versions: DataFrame, src: DataFrame, source_columns: list[str],
               spec: HistorySpec, run_ts: Column):
    """Shared predicates of a run over the joined open versions and source."""
    tracked = spec.tracked_columns(source_columns)
    added = [c for c in tracked if c not in open_versions.columns]
    compared = [c for c in tracked if c in open_versions.columns]
    h_present = F.coalesce(F.col("h._h"), F.lit(False))
    s_present = F.coalesce(F.col("s._s"), F.lit(False))
    s_active = s_present & ~F.coalesce(F.col(f"s.{QUARANTINED}"), F.lit(False))
    if added:
        changed = h_present & s_active
    else:
        changed = h_present & s_active & row_changed("h", "s", compared)
    vt = F.col(f"s.{spec.updated_at}") if spec.updated_at else run_ts
    aside = F.lit(False)
    if spec.updated_at:
        aside = s_active & (vt.isNull() | (changed & (vt <= F.col("h.valid_from"))))
    lead = F.coalesce(F.col(f"h.{LEAD}"), F.lit(True)) if LEAD in open_versions.columns else F.lit(True)
    insert = s_active & ~aside & (~h_present | (changed & lead))
    close_change = h_present & s_active & ~aside & changed
    close_delete = h_present & ~s_present if spec.hard_deletes else F.lit(False)
    close_time = F.when(close_change, vt).otherwise(run_ts)
    return dict(
        tracked=tracked, added=added, h_present=h_present, s_present=s_present, s_active=s_active,
        changed=changed, vt=vt, aside=aside, insert=insert, close_change=close_change,
        close_delete=close_delete, close_time=close_time,
    )


def advance_open(open_versions: DataFrame, source: DataFrame, spec: HistorySpec, run_ts,
                 quarantined_keys: DataFrame | None = None, is_packed: bool = False) -> DataFrame:
    """One fused history run over the open versions.

    Returns the open versions (some now closed) and the new versions, with
    a ``segment`` column: ``closed`` for rows this run closed, ``open`` for
    rows open afterwards.  Closed history is not an input: it does not
    change.  Source keys must be unique and non-NULL (see
    ``operators.cleaning``); ``quarantined_keys`` lists keys to leave alone.
    With ``is_packed`` the open versions are ``packed``, and so is the result.
    """
    run_ts = _as_column(run_ts)
    source_columns = [c for c in source.columns if c != QUARANTINED]
    layout = spec.layout(source_columns)
    src = source_side(source, quarantined_keys, spec)
    ov = open_versions
    for c in spec.tracked_columns(source_columns):
        if c not in ov.columns:
            ov = ov.withColumn(c, F.lit(None).cast(source.schema[c].dataType))
    for c in source_columns:
        if c not in ov.columns:
            ov = ov.withColumn(c, F.lit(None).cast(source.schema[c].dataType))
    t = _run_terms(open_versions, src, source_columns, spec, run_ts)
    closing = t["close_change"] | t["close_delete"]

    old_fields = []
    for c in layout:
        if c == "valid_to":
            old_fields.append(F.when(closing, t["close_time"]).otherwise(F.col("h.valid_to")).alias(c))
        else:
            old_fields.append(F.col(f"h.{c}").alias(c))
    old_fields.append(F.when(closing, F.lit("closed")).otherwise(F.lit("open")).alias(SEGMENT))
    old_fields.append(F.coalesce(F.col(f"h.{LEAD}"), F.lit(True)).alias(LEAD)
                      if LEAD in ov.columns else F.lit(True).alias(LEAD))
    new_cols = new_version_columns(spec, source_columns, "s", t["vt"], source.schema)
    if is_packed:
        new_cols |= {c: F.lit(None).cast("string") for c in _text_definitions(spec, source.schema)}
    new_fields = [new_cols[c].alias(c) for c in layout]
    new_fields += [F.lit("open").alias(SEGMENT), F.lit(True).alias(LEAD)]

    joined = _join_open(ov, src, spec)
    old_row = F.when(t["h_present"], F.struct(*old_fields))
    new_row = F.when(t["insert"], F.struct(*new_fields))
    rows = F.filter(F.array(old_row, new_row), lambda r: r.isNotNull())
    return joined.select(F.inline(rows))


def set_aside(open_versions: DataFrame, source: DataFrame, spec: HistorySpec, run_ts) -> DataFrame:
    """Source rows a run in version-time mode refuses, with the reason.

    ``null_version_time``: the version-time column is NULL.
    ``time_not_advancing``: the row changes the open version but its version
    time is not later than that version's ``valid_from``.
    """
    if not spec.updated_at:
        return source.limit(0).withColumn("reason", F.lit(None).cast("string"))
    run_ts = _as_column(run_ts)
    source_columns = [c for c in source.columns if c != QUARANTINED]
    src = source_side(source.select(*source_columns), None, spec)
    src_only = src.withColumn("_s", F.lit(True)).alias("s")
    h = open_versions.withColumn("_h", F.lit(True)).alias("h")
    cond = None
    for k in spec.key:
        c = F.col(f"h.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else (cond & c)
    joined = src_only.join(h, on=cond, how="left")
    t = _run_terms(open_versions, src, source_columns, spec, run_ts)
    reason = (
        F.when(t["vt"].isNull(), F.lit("null_version_time"))
        .when(t["aside"], F.lit("time_not_advancing"))
    )
    return (joined.select(*[F.col(f"s.{c}").alias(c) for c in source_columns], reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def stage_changeset(open_versions: DataFrame, source: DataFrame, spec: HistorySpec, run_ts,
                    quarantined_keys: DataFrame | None = None) -> DataFrame:
    """The tagged change set a run would apply (``change_type`` first).

    ``insert``: the new version.  ``update``: the new row's values with the
    *old* ``scd_id`` and the version time in all three time columns.
    ``delete`` (hard deletes only): NULL payload, the old ``scd_id`` and the
    run clock in all three time columns.
    """
    run_ts = _as_column(run_ts)
    if LEAD not in open_versions.columns:
        open_versions = mark_lead(open_versions, spec)
    source_columns = [c for c in source.columns if c != QUARANTINED]
    layout = spec.layout(source_columns)
    src = source_side(source, quarantined_keys, spec)
    t = _run_terms(open_versions, src, source_columns, spec, run_ts)
    new_cols = new_version_columns(spec, source_columns, "s", t["vt"], source.schema)

    ins = [F.lit("insert").alias("change_type")] + [new_cols[c].alias(c) for c in layout]
    upd = [F.lit("update").alias("change_type")]
    dele = [F.lit("delete").alias("change_type")]
    for c in layout:
        if c == "scd_id":
            upd.append(F.col("h.scd_id").alias(c))
            dele.append(F.col("h.scd_id").alias(c))
        elif c in ("scd_updated_at", "valid_from", "valid_to"):
            upd.append(t["vt"].alias(c))
            dele.append(run_ts.alias(c))
        else:
            upd.append(new_cols[c].alias(c))
            dele.append(F.lit(None).cast(_layout_type(c, source, open_versions)).alias(c))
    joined = _join_open(open_versions, src, spec)
    rows = F.filter(
        F.array(
            F.when(t["insert"], F.struct(*ins)),
            F.when(t["close_change"], F.struct(*upd)),
            F.when(t["close_delete"], F.struct(*dele)),
        ),
        lambda r: r.isNotNull(),
    )
    return joined.select(F.inline(rows))


def _layout_type(c: str, source: DataFrame, history: DataFrame):
    if c in source.columns:
        return source.schema[c].dataType
    if c in history.columns:
        return history.schema[c].dataType
    return "string"


def merge_changeset(history: DataFrame, changes: DataFrame, spec: HistorySpec) -> DataFrame:
    """Apply a change set by ``scd_id``, like a warehouse MERGE.

    A matched ``update`` or ``delete`` sets ``valid_to`` to the change's
    ``valid_to``, but only where the target is open under either marker.
    An unmatched ``insert`` is added without ``change_type``.  Nothing else
    changes, so merging the same change set twice is harmless.
    """
    closes = (
        changes.where(F.col("change_type").isin("update", "delete"))
        .select("scd_id", F.col("valid_to").alias("_new_to"))
        .dropDuplicates(["scd_id"])
    )
    open_either = is_open(F.col("valid_to"), NULL_MARKER) | is_open(F.col("valid_to"), SENTINEL_MARKER)
    target = update_where(history.join(closes, on="scd_id", how="left"),
                          F.col("_new_to").isNotNull() & open_either,
                          {"valid_to": F.col("_new_to")}).select(*history.columns)
    inserts = (
        changes.where(F.col("change_type") == "insert")
        .join(history.select("scd_id"), on="scd_id", how="left_anti")
        .select(*history.columns)
    )
    return append_rows(target, inserts)


class HistoryValidationError(ValueError):
    """A history run was refused because its input would corrupt the history."""


def run_violations(source: DataFrame, history: DataFrame | None, spec: HistorySpec, run_ts) -> DataFrame:
    """Problems that would corrupt a history run, one row per (problem, key text).

    * ``null_key``: a source row has a NULL business key (it would be
      inserted again on every run);
    * ``duplicate_key``: two source rows share a key (they would share a
      version id and fan out);
    * ``other_marker``: a history row ends at the other mode's open marker
      (the key would get a second open version);
    * ``time_not_advancing``: in run-clock mode, an open version starts at
      or after the run clock (the new version id would repeat, or the
      interval would be inverted);
    * ``version_key_collision``: a new version would get a readable
      version key that another new or stored version already has (two runs
      in one local second, or clocks going back).  Checked for every source
      key, changed or not, so it is stricter than needed.
    """
    vt = _as_column(run_ts)
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in spec.key])
    any_null = None
    for k in spec.key:
        t = F.col(k).isNull()
        any_null = t if any_null is None else (any_null | t)
    problems = [
        source.where(any_null).select(F.lit("null_key").alias("problem"), key_text.alias("key")),
        source.where(~any_null).groupBy(*spec.key).count().where(F.col("count") > 1)
        .select(F.lit("duplicate_key").alias("problem"), key_text.alias("key")),
    ]
    if history is not None:
        other = SENTINEL_MARKER if spec.marker == NULL_MARKER else NULL_MARKER
        problems.append(history.where(is_open(F.col("valid_to"), other))
                        .select(F.lit("other_marker").alias("problem"), key_text.alias("key")))
        if not spec.updated_at:
            problems.append(history.where(is_open(F.col("valid_to"), spec.marker) & (F.col("valid_from") >= vt))
                            .select(F.lit("time_not_advancing").alias("problem"), key_text.alias("key")))
    if spec.version_key:
        version_time = F.col(spec.updated_at) if spec.updated_at else vt
        keys = source.where(~any_null).select(version_key(F.col(spec.key[0]), version_time, spec.zone).alias("vk"))
        problems.append(keys.groupBy("vk").count().where(F.col("count") > 1)
                        .select(F.lit("version_key_collision").alias("problem"), F.col("vk").alias("key")))
        if history is not None and spec.version_key in history.columns:
            taken = history.select(F.col(spec.version_key).alias("vk"))
            problems.append(keys.join(taken, on="vk", how="left_semi")
                            .select(F.lit("version_key_collision").alias("problem"), F.col("vk").alias("key")))
    out = problems[0]
    for p in problems[1:]:
        out = out.unionByName(p)
    return out


def advance_history(source: DataFrame, history: DataFrame | None, spec: HistorySpec, run_ts,
                    quarantined_keys: DataFrame | None = None, validate: bool = False) -> DataFrame:
    """A whole history run: first load if ``history`` is None, else the fused run.

    Rows that are not open under the spec's marker (closed versions, and
    rows ending at the other marker) pass through unchanged.  With
    ``validate`` the run first checks ``run_violations`` and raises
    ``HistoryValidationError`` if there are any; the check costs an extra
    pass over source and history.
    """
    if validate:
        bad = run_violations(source, history, spec, run_ts)
        if not bad.isEmpty():
            found = [f"{r.problem}:{r.key}" for r in bad.limit(10).collect()]
            raise HistoryValidationError(f"history run refused: {found}")
    if history is None:
        return initial_load(source, spec, run_ts)
    open_versions, others = split_open(history, spec)
    if LEAD not in open_versions.columns:
        open_versions = mark_lead(open_versions, spec)
    source_columns = [c for c in source.columns if c != QUARANTINED]
    layout = spec.layout(source_columns)
    advanced = advance_open(open_versions, source, spec, run_ts, quarantined_keys)
    return others.unionByName(advanced.select(*layout), allowMissingColumns=True).select(*layout)


def version_id_column(key_cols: list[str], version_time: Column) -> Column:
    """``scd_id`` for key columns (by name) and a version time."""
    return surrogate_hash(*[F.col(k) for k in key_cols], (version_time, TimestampNTZType()))
