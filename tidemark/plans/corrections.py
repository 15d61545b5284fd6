"""Corrections to a maintained history: extracts taken back out, feeds for its consumers, and people erased.

A history that others have read can change later, because rows arrive late
or an extract turns out to be bad.  Both continue a chain of committed runs
from the last one that is still right, so nothing before it is written again.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.erasure import Erasure
from tidemark.operators.history import HistorySpec, unpacked
from tidemark.plans.replay import ExtractSource, HistoryReplay, WrittenHistory
from tidemark.sources.state import RunStore, job_fingerprint


class CorrectedHistory:
    """A maintained history without the extracts that were taken back out of it.

    ``name`` stands for one corrected history.  What was taken out is recorded
    under it, so later runs continue without these extracts.  Their source
    rows stay in the table, and other histories over it still use them.
    """

    def __init__(self, spark: SparkSession, base_dir: str, source: ExtractSource, spec: HistorySpec, name: str,
                 start_from_stored: str | None = None, root: str | None = None):
        self.options = dict(spark=spark, base_dir=base_dir, source=source, spec=spec, root=root,
                            start_from_stored=start_from_stored)
        self.record = RunStore(spark, "retracted_extracts", root=root, base_dir=base_dir, history=name)

    def retract(self, extract_id: int) -> "CorrectedHistory":
        """Take an extract out for good.  Doing so again changes nothing."""
        name = f"extract-{extract_id}"
        if not self.record.is_committed(name):
            self.record.write(self.record.spark.range(extract_id, extract_id + 1).toDF("extract_id"), name)
        return self

    def retracted(self) -> set[int]:
        return {int(name.removeprefix("extract-")) for name in self.record.committed("extract-")}

    def replay(self, runs: list[int] | None = None, name: str = "history") -> HistoryReplay:
        """The runs of all other extracts; those before the first one taken out are shared with the uncorrected history."""
        whole = HistoryReplay(**self.options, name=name, runs=runs)
        gone = self.retracted()
        return HistoryReplay(**self.options, name=name, runs=[k for k in whole.runs if k not in gone]).run()


class PublishedHistory:
    """States of a maintained history that consumers have read, and what changed between two of them.

    Publishing records which folders make up the history, not its rows.
    """

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.store = RunStore(spark, "published_histories", root=root, history=name)

    def publish(self, replay: HistoryReplay) -> str:
        """Publish the history after the replay's last run.  Returns the name of this state."""
        replay.run()
        state = replay.run_ident(replay.runs[-1])
        if not self.store.is_committed(state):
            layout = replay._state_schema().json(), json.dumps(asdict(replay.spec))
            rows = [(folder, *layout) for folder in replay.folders()]
            self.store.write(
                self.store.spark.createDataFrame(rows, "folder string, schema string, spec string").coalesce(1), state)
        return state

    def _folders(self, state: str) -> tuple[list[str], tuple[str, str]]:
        """A few folders per run, and how to read them."""
        rows = self.store.read(state).collect()
        return [r.folder for r in rows], (rows[0].schema, rows[0].spec)

    def corrections(self, old: str, new: str, columns: list[str]) -> DataFrame:
        """Rows to ``remove`` from state ``old`` and to ``add`` to it, so that it equals ``new``.

        Distinct rows count, and all ``columns`` are compared with NULL equal to
        NULL.  Runs that both states share are not compared row by row: only the
        few differences of the others are looked up there.
        """
        (was, layout), (now, _) = self._folders(old), self._folders(new)
        read = _reader(self.store.spark, *layout, columns)
        sides = (read([f for f in was if f not in now]).withColumn("side", F.lit("remove"))
                 .unionByName(read([f for f in now if f not in was]).withColumn("side", F.lit("add"))))
        changed = (sides.groupBy(*columns).agg(F.min("side").alias("action"), F.max("side").alias("_other"))
                   .where(F.col("action") == F.col("_other")).drop("_other"))
        shared = read([f for f in was if f in now])
        candidates = changed.select("scd_id").distinct()
        in_both = shared.join(candidates, "scd_id", "left_semi").alias("b")
        same = [F.col(f"c.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns]
        return changed.alias("c").join(in_both, same, "left_anti").select("action", *columns)


def _reader(spark: SparkSession, schema: str, spec: str, columns: list[str]):
    types, spec = StructType.fromJson(json.loads(schema)), HistorySpec(**json.loads(spec))

    def read(folders: list[str]) -> DataFrame:
        rows = spark.read.schema(types).parquet(*folders) if folders else spark.createDataFrame([], types)
        return unpacked(rows, spec).select(*columns)
    return read


def apply_corrections(history: DataFrame, corrections: DataFrame) -> DataFrame:
    """``history`` (distinct rows) brought up to date by a feed of corrections."""
    columns = history.columns
    same = [F.col(f"h.{c}").eqNullSafe(F.col(f"r.{c}")) for c in columns]
    removed = corrections.where("action = 'remove'")
    kept = history.distinct().alias("h").join(removed.alias("r"), same, "left_anti")
    return kept.unionByName(corrections.where("action = 'add'").select(*columns))


class ErasedHistory:
    """A maintained history that forgets what an erasure names, in all versions so far and in every later run.

    ``before`` is the history up to the request.  Once its erased copy is
    committed, the original runs and cleaned extracts are removed, if
    ``before`` wrote them.  ``still_stored`` lists what earlier jobs wrote, for
    its owner to delete.  For a further request, pass the continued history
    as ``before``, with an erasure that names everything to forget.
    """

    def __init__(self, before: HistoryReplay, erasure: Erasure):
        self.before, self.erasure = before, erasure
        last = before.runs[-1]
        store = RunStore(before.spark, "erased_history", root=before.root, base_dir=before.base_dir)
        ident = job_fingerprint(erasure=repr(erasure), after=before.run_ident(last))
        self.start = WrittenHistory(store, ident, lambda: erasure.apply(before.history()), before.spec, last)

    def replay(self) -> HistoryReplay:
        """The erased history continued by all later runs."""
        self.start.run()
        for store in self.before.stores():
            store.remove_written()
        b = self.before
        return HistoryReplay(b.spark, b.base_dir, b.source, b.spec, start_from_stored=b.start_from_stored, root=b.root,
                             name="erased_history", ignore=b.ignore, after=self.start, erasure=self.erasure).run()

    def still_stored(self) -> list[str]:
        """Folders that still hold rows from before the request."""
        return sorted(store.run_path(name) for store in self.before.stores() for name in store.committed())
