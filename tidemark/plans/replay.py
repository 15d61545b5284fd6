"""Multi-run history maintenance with committed per-run state.

Each run k reads the open versions left by run k-1 and the clean rows of
extract k, applies the fused history run, and writes its output split into
two segments:

* ``segment=open``   -- every version open after run k;
* ``segment=closed`` -- the versions that run k closed.

Closed versions never change, so the full history after run k is the union
of the closed segments of runs 0..k plus the open segment of run k.  A run
therefore reads and writes O(open versions + extract), however long the
history grows.  Run 0 is the stored history (or nothing, for a first load).

Runs store and exchange versions ``packed``: their keys and hashes are made
when the history is read.

Outputs are committed through a ``RunStore``: a job that stops resumes
after the last committed run without applying any run twice.

Runs form a chain: a run's name follows the run before it and its own
inputs.  Two replays that agree on their first runs share these, and branch
where they differ: because an extract was taken out, because more of its
rows had landed, or because more columns are tracked from then on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.markers import NULL_MARKER, SENTINEL_MARKER, is_open
from tidemark.operators.cleaning import classify_keys
from tidemark.operators.erasure import Erasure
from tidemark.operators.history import (
    LEAD, SEGMENT, HistorySpec, advance_open, initial_load, keyless_spread, packed, set_aside, unpacked,
    unpacked_text,
)
from tidemark.operators.intervals import merge_linked
from tidemark.plans.common import clocks_for, ts_lit
from tidemark.sources.segments import SegmentedRuns
from tidemark.sources.state import RunStore, files_by, job_fingerprint
from tidemark.sources.tables import read_table


@dataclass(frozen=True)
class ExtractSource:
    """A full-extract source: its table, business key, payload and scheduler job."""

    table: str
    key: tuple[str, ...]
    payload: tuple[str, ...]
    clock_job: str

    @property
    def columns(self) -> list[str]:
        return list(self.key) + list(self.payload)


class ClassifiedExtracts:
    """Every extract cleaned once: per (extract, key) a quarantine flag and the clean row.

    All extracts that are not stored yet are cleaned in one scan of the table.
    Each has a folder named after the files it came in, so a new extract adds
    a folder, a re-delivered one replaces its own, and the others stay.

    ``landed_by_clock`` lets a run see only the rows that had landed
    (``loaded_at``) by its own clock; ``landed_by`` gives all runs the same
    limit.  An extract without later rows is the same with and without a limit.

    ``erasure`` is applied to clean rows before they are stored.  Which keys
    are clean is decided on the original values.
    """

    def __init__(self, spark: SparkSession, base_dir: str, source: ExtractSource,
                 landed_by_clock: bool = False, root: str | None = None, materialize: bool = True,
                 landed_by: dt.datetime | None = None, erasure: Erasure | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.source = source
        self.clocks = clocks_for(spark, base_dir, source.clock_job) if landed_by_clock else None
        self.landed_by = landed_by
        self.erasure = erasure
        identity = {"erasure": repr(erasure)} if erasure else {}
        self.store = RunStore(spark, f"{source.table}_classified", root=root, base_dir=base_dir,
                              landed_by_clock=landed_by_clock, key=source.key, payload=source.payload, **identity)
        self.materialize = materialize
        self._files: dict | None = None
        self._late: set | None = None
        self._folders: dict[str, str | None] = {}
        self._schema: StructType | None = None

    def compute(self, extract: DataFrame | None = None) -> DataFrame:
        if extract is None:
            extract = read_table(self.spark, self.base_dir, self.source.table)
        if self.clocks is not None:
            clock = F.lit(None).cast("timestamp_ntz")
            for k, ts in sorted(self.clocks.items()):
                clock = F.when(F.col("extract_id") == k, ts_lit(ts)).otherwise(clock)
            extract = extract.where(F.col("loaded_at") <= clock)
        if self.landed_by is not None:
            extract = extract.where(F.col("loaded_at") <= ts_lit(self.landed_by))
        classified = classify_keys(extract, ["extract_id"], list(self.source.key), list(self.source.payload))
        return self.erasure.apply_to_struct(classified, "row") if self.erasure else classified

    def files(self) -> dict:
        """Fingerprint of the files of each extract."""
        if self._files is None:
            self._files = files_by(read_table(self.spark, self.base_dir, self.source.table), "extract_id")
        return self._files

    def _has_later_rows(self, k: int | None) -> bool:
        """Whether ``landed_by`` hides rows of extract ``k``.  One row per extract comes back."""
        if self.landed_by is None:
            return False
        if self._late is None:
            table = read_table(self.spark, self.base_dir, self.source.table)
            landed = F.coalesce(F.col("loaded_at") <= ts_lit(self.landed_by), F.lit(False))
            self._late = {r.extract_id for r in table.where(~landed).select("extract_id").distinct().collect()}
        return k in self._late

    def name(self, k: int | None) -> str:
        """Changes whenever the rows of extract ``k`` may have changed."""
        limit = self.clocks.get(k) if self.clocks is not None else None
        if self._has_later_rows(k):
            limit = self.landed_by
        return f"extract-{k}-{job_fingerprint(files=self.files().get(k), clock=limit)}"

    def _folder(self, k: int | None) -> str | None:
        """Folder of extract ``k``, None if none of its rows has a key.  Cleans all missing extracts together."""
        if self.name(k) not in self._folders:
            ids = sorted({*self.files(), k}, key=lambda i: (i is None, i))
            names = {i: self.name(i) for i in ids}
            self._folders |= self.store.partitions("extract", set(names.values()))
            missing = [i for i in ids if names[i] not in self._folders]
            if missing:
                batch = f"batch-{job_fingerprint(extracts=[names[i] for i in missing])}"
                if not self.store.is_committed(batch):
                    label = F.lit(None).cast("string")
                    for i in missing:
                        label = F.when(F.col("extract_id").eqNullSafe(F.lit(i)), names[i]).otherwise(label)
                    extract = read_table(self.spark, self.base_dir, self.source.table)
                    if len(missing) < len(ids):
                        extract = extract.where(label.isNotNull())
                    self.store.write(self.compute(extract).withColumn("extract", label), batch, ["extract"])
                self._folders |= {names[i]: None for i in missing}
                self._folders |= self.store.partitions("extract", {names[i] for i in missing})
        return self._folders[self.name(k)]

    def _read(self, folders: list[str | None]) -> DataFrame:
        found = [f for f in folders if f is not None]
        if self._schema is None:
            self._schema = self.compute().schema
        schema = self._schema
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def table_of(self, k: int | None) -> DataFrame:
        if not self.materialize:
            return self.compute().where(F.col("extract_id") == k)
        return self._read([self._folder(k)])

    def table(self) -> DataFrame:
        """All extracts classified.  Materialized unless ``materialize`` is off.

        Without materializing, a filter on ``extract_id`` is pushed through the
        aggregation to the scan, which suits jobs that use one extract.
        """
        if not self.materialize:
            return self.compute()
        return self._read([self._folder(k) for k in self.files()])

    def clean(self, k: int | None = None) -> DataFrame:
        t = self.table() if k is None else self.table_of(k)
        return t.where(~F.col("quarantined")).select(
            "extract_id", *[F.col(f"row.{c}").alias(c) for c in self.source.columns])

    def flagged(self, k: int) -> DataFrame:
        """Extract k as one row per key: its clean payload (NULL if quarantined) and the flag."""
        key = list(self.source.key)
        return self.table_of(k).select(
            *key, *[F.col(f"row.{c}").alias(c) for c in self.source.payload], "quarantined")

    def quarantined_keys(self, k: int) -> DataFrame:
        return self.table_of(k).where(F.col("quarantined")).select(*self.source.key)


class HistoryReplay:
    """Maintains a Type 2 history across the extracts, one committed run at a time.

    ``runs``     the extracts to apply, in order; by default all that the scheduler log knows
    ``ignore``   source columns that the history does not hold
    ``after``    a replay whose last run this one continues, with a specification of its own;
                 columns that only this one holds are NULL in earlier versions
    ``erasure``  what is erased from every clean row before it is compared or stored
    """

    def __init__(self, spark: SparkSession, base_dir: str, source: ExtractSource, spec: HistorySpec,
                 start_from_stored: str | None = None, landed_by_clock: bool = False,
                 runs: list[int] | None = None, root: str | None = None, name: str = "history",
                 landed_by: dt.datetime | None = None, ignore: tuple[str, ...] = (), after=None,
                 erasure: Erasure | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.source = source
        self.spec = spec
        self.root = root
        self.start_from_stored = start_from_stored
        self.ignore = ignore
        self.after = after
        self.extracts = ClassifiedExtracts(spark, base_dir, source, landed_by_clock, root=root, landed_by=landed_by,
                                           erasure=erasure)
        self.clocks = clocks_for(spark, base_dir, source.clock_job)
        self.runs = runs if runs is not None else sorted(self.clocks)
        if after is not None:
            self.runs = [k for k in self.runs if k > after.runs[-1]]
        identity = {"ignore": ignore} if ignore else {}
        if erasure:
            identity["erasure"] = repr(erasure)
        self.store = RunStore(spark, name, root=root, base_dir=base_dir, source=repr(source),
                              spec=repr(spec), stored=start_from_stored, landed=landed_by_clock, **identity)
        self.segments = SegmentedRuns(self.store)
        self.layout = spec.layout([c for c in source.columns if c not in ignore])
        self._schema_cache: StructType | None = None
        self._idents: dict[int, str] | None = None

    # -- names and schema -------------------------------------------------------------
    def run_ident(self, k: int) -> str:
        """Fingerprint of everything that the history after run ``k`` follows from."""
        if self._idents is None:
            if self.after is not None:
                chain = job_fingerprint(after=self.after.run_ident(self.after.runs[-1]))
            else:
                stored = None
                if self.start_from_stored:
                    table = read_table(self.spark, self.base_dir, self.start_from_stored)
                    stored = files_by(table.withColumn("all", F.lit(1)), "all")
                chain = job_fingerprint(stored=stored)
            self._idents = {0: chain}
            for run in self.runs:
                chain = job_fingerprint(previous=chain, extract=self.extracts.name(run), clock=self.clocks[run])
                self._idents[run] = chain
        return self._idents[k]

    def _run_name(self, k: int) -> str:
        """A new extract adds one run.  A re-delivered extract or a corrected clock repeats its own run and later ones."""
        return f"run-{k:05d}-{self.run_ident(k)}"

    def _state_schema(self) -> StructType:
        if self._schema_cache is None:
            probe = self._run0_frame() if self.start_from_stored else self._first_load_frame()
            self._schema_cache = StructType([f for f in probe.schema.fields if f.name != SEGMENT])
        return self._schema_cache

    def _read_packed(self, k: int, segment: str) -> DataFrame:
        return self.segments.read([self._run_name(k)], segment, self._state_schema())

    def _read_segment(self, k: int, segment: str) -> DataFrame:
        return unpacked(self._read_packed(k, segment), self.spec)

    # -- runs -----------------------------------------------------------------------
    def _run0_frame(self) -> DataFrame:
        """Stored history, repeated rows once, split into open and other rows."""
        stored = packed(read_table(self.spark, self.base_dir, self.start_from_stored).select(*self.layout), self.spec)
        # De-duplicate before any shuffle on the key: the partial aggregation
        # collapses copies map-side, so a row repeated millions of times never
        # lands in one task.
        rows = stored.dropDuplicates()
        version_id = unpacked_text("scd_id", self.spec, rows.schema)
        return with_segments(rows, self.spec, version_id).select(*self.layout, SEGMENT, LEAD)

    def _first_load_frame(self) -> DataFrame:
        k = self.runs[0]
        src = self.extracts.clean(k).drop("extract_id", *self.ignore)
        return packed(initial_load(src, self.spec, self.clocks[k]), self.spec).select(
            *self.layout, F.lit("open").alias(SEGMENT), F.lit(True).alias(LEAD))

    def _run_frame(self, k: int, prev: int) -> DataFrame:
        source = self.extracts.flagged(k).drop(*self.ignore)
        before = self._read_packed(prev, "open") if prev in self.run_ids() else packed(self.open_after(prev), self.spec)
        out = advance_open(before, source, self.spec, self.clocks[k], is_packed=True)
        return out.select(*self.layout, SEGMENT, LEAD)

    def plan(self) -> list[tuple[int, int | None]]:
        """(run, previous run) pairs in order; run 0 is the stored history."""
        steps: list[tuple[int, int | None]] = []
        if self.after is not None:
            prev = self.after.runs[-1]
            todo = self.runs
        elif self.start_from_stored:
            steps.append((0, None))
            prev = 0
            todo = self.runs
        else:
            steps.append((self.runs[0], None))
            prev = self.runs[0]
            todo = self.runs[1:]
        for k in todo:
            steps.append((k, prev))
            prev = k
        return steps

    def run(self, upto: int | None = None) -> "HistoryReplay":
        """Apply every run not yet committed, up to run ``upto`` (default: all)."""
        if self.after is not None:
            self.after.run()
        for k, prev in self.plan():
            if upto is not None and k > upto:
                break
            name = self._run_name(k)
            if self.segments.is_committed(name):
                continue
            if prev is None:
                frame = self._run0_frame() if self.start_from_stored else self._first_load_frame()
            else:
                frame = self._run_frame(k, prev)
            # The run counts as done once its own output is committed, so that comes last.
            self._write_side_outputs(k, prev)
            self.segments.write(frame, name)
        return self

    def _write_side_outputs(self, k: int, prev: int | None) -> None:
        if not self.spec.updated_at:
            return
        src = self.extracts.clean(k).drop("extract_id")
        if prev is None:
            aside = src.where(F.col(self.spec.updated_at).isNull()).withColumn(
                "reason", F.lit("null_version_time"))
        else:
            aside = set_aside(self._read_packed(prev, "open"), src, self.spec, self.clocks[k])
        self.store.write(aside.withColumn("extract_id", F.lit(k).cast("bigint")), f"aside-{self._run_name(k)}")

    def stores(self) -> list[RunStore]:
        """Everything that holds rows of this history, what it continues included."""
        return [self.store, self.extracts.store] + (self.after.stores() if self.after is not None else [])

    # -- results --------------------------------------------------------------------
    def run_ids(self, upto: int | None = None) -> list[int]:
        return [k for k, _ in self.plan() if upto is None or k <= upto]

    def packed_output(self, k: int) -> DataFrame:
        """``run_output`` as it is stored: ``packed``."""
        rest = self._read_packed(k, "closed").unionByName(self._read_packed(k, "foreign"))
        return self._read_packed(k, "open").withColumn(SEGMENT, F.lit("open")).unionByName(
            rest.withColumn(SEGMENT, F.lit("closed")))

    def run_output(self, k: int) -> DataFrame:
        """Run k's rows with their ``segment``: ``open`` after k, or ``closed`` for all others."""
        return unpacked(self.packed_output(k), self.spec)

    def open_after(self, k: int) -> DataFrame:
        if self.after is not None and k not in self.runs:
            return self.after.open_after(k)
        return self._read_segment(k, "open")

    def folders(self, upto: int | None = None, instant: dt.datetime | None = None) -> list[str]:
        """Folders that make up this replay's part of the history after run ``upto``.

        With ``instant``, only those that can hold a version valid then.
        """
        ids = self.run_ids(upto)
        names = [self._run_name(k) for k in ids]
        found = self.segments.folders(names, "closed", instant) + self.segments.folders(names[-1:], "open", instant)
        return found if instant else found + self.segments.folders(names, "foreign")

    def _rows(self, upto: int | None = None, instant: dt.datetime | None = None) -> DataFrame:
        self.run(upto)
        folders = self.folders(upto, instant)
        reader = self.spark.read.schema(self._state_schema())
        rows = reader.parquet(*folders) if folders else self.spark.createDataFrame([], self._state_schema())
        rows = unpacked(rows, self.spec)
        if self.after is not None:
            rows = rows.unionByName(self.after.closed_rows(instant) if self.run_ids(upto) else self.after._rows(
                instant=instant), allowMissingColumns=True)
        return rows.select(*self.layout)

    def closed_rows(self, instant: dt.datetime | None = None) -> DataFrame:
        """The part of the history that no later run changes."""
        rows = self._rows(instant=instant)
        return rows.where(~is_open(F.col("valid_to"), self.spec.marker))

    def history(self, upto: int | None = None) -> DataFrame:
        """Full history after run ``upto`` (default: the last run)."""
        return self._rows(upto)

    def as_of(self, instant: dt.datetime, upto: int | None = None) -> DataFrame:
        """Versions valid at ``instant`` (UTC), by the history after run ``upto`` (default: the last run).

        Segments are skipped by their bounds; in those that remain, rows are
        ordered by start, so Parquet statistics skip most of what begins later.
        Rows that end at the other mode's open marker are left out.
        """
        at = ts_lit(instant)
        return self._rows(upto, instant).where(
            (F.col("valid_from") <= at) & (is_open(F.col("valid_to"), self.spec.marker) | (at < F.col("valid_to"))))

    def set_aside_rows(self) -> DataFrame:
        self.run()
        names = [f"aside-{self._run_name(k)}" for k in self.runs]
        return self.spark.read.parquet(*[self.store.run_path(n) for n in names])


def with_segments(history: DataFrame, spec: HistorySpec, version_id: Column | None = None) -> DataFrame:
    """``history`` with each row's segment, and whether it leads the open versions of its key.

    Rows that end at the other mode's open marker form a segment of their own, ``foreign``.
    ``version_id`` gives the version ids if the history is ``packed``.
    """
    version_id = F.col("scd_id") if version_id is None else version_id
    opened = is_open(F.col("valid_to"), spec.marker)
    foreign = is_open(F.col("valid_to"), SENTINEL_MARKER if spec.marker == NULL_MARKER else NULL_MARKER)
    w = Window.partitionBy(*spec.key, keyless_spread(spec), opened).orderBy(
        F.col("valid_from").desc(), F.when(opened, version_id).desc())
    return history.withColumns({
        SEGMENT: F.when(opened, F.lit("open")).when(foreign, F.lit("foreign")).otherwise(F.lit("closed")),
        LEAD: F.when(opened, F.row_number().over(w) == 1).otherwise(F.lit(True))})


class WrittenHistory:
    """A history written whole in one committed step, which a ``HistoryReplay`` can continue (``after``).

    ``ident`` names what the rows follow from, ``make`` computes them, and
    ``last_run`` is the last extract they cover.
    """

    def __init__(self, store: RunStore, ident: str, make: Callable[[], DataFrame], spec: HistorySpec, last_run: int):
        self.store, self.ident, self.make, self.spec = store, ident, make, spec
        self.runs = [last_run]
        self.segments = SegmentedRuns(store)
        self._name = f"written-{last_run:05d}-{ident}"

    def run_ident(self, k: int) -> str:
        return self.ident

    def run(self) -> "WrittenHistory":
        if not self.segments.is_committed(self._name):
            self.segments.write(with_segments(self.make(), self.spec), self._name)
        return self

    def stores(self) -> list[RunStore]:
        return [self.store]

    def _read(self, segment: str, instant: dt.datetime | None = None) -> DataFrame:
        schema = self.run().store.read(self._name).drop(SEGMENT).schema
        return self.segments.read([self._name], segment, schema, instant)

    def open_after(self, k: int) -> DataFrame:
        return self._read("open")

    def closed_rows(self, instant: dt.datetime | None = None) -> DataFrame:
        closed = self._read("closed", instant)
        return (closed if instant else closed.unionByName(self._read("foreign"))).drop(LEAD)

    def _rows(self, instant: dt.datetime | None = None) -> DataFrame:
        return self.closed_rows(instant).unionByName(self._read("open").drop(LEAD))

    def history(self) -> DataFrame:
        return self._rows()


def compacted(replay: HistoryReplay) -> WrittenHistory:
    """The history after the replay's last run with its chains of equal versions merged.

    The replay may itself continue a compacted history: the result is the
    same whenever the merging is done.
    """
    def merged() -> DataFrame:
        whole = replay.history()
        foreign = is_open(F.col("valid_to"), SENTINEL_MARKER if replay.spec.marker == NULL_MARKER else NULL_MARKER)
        tracked = replay.spec.tracked_columns(whole.columns)
        return merge_linked(whole.where(~foreign), list(replay.spec.key), tracked).unionByName(whole.where(foreign))

    last = replay.runs[-1]
    return WrittenHistory(replay.store, job_fingerprint(compacted=replay.run_ident(last)), merged, replay.spec, last)
