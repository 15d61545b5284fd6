"""Full extracts read as a stream.

Rows of an extract may arrive in any order and in any micro-batch, even
after rows of the next extract.  Each micro-batch is first *landed*: written
to a folder named by its batch id and then committed.  Spark's streaming
checkpoint replays an unfinished batch with the same id and the same rows,
so a retried batch takes the place of the attempt that failed and nothing is
landed twice.

On top of the landed rows:

* the current-state table is upserted in every micro-batch, for the keys
  that batch touched (a late row can quarantine a key in an old extract,
  so the touched keys are re-derived from all of their landed rows);
* the Type 2 history is maintained by the committed per-run replay over
  the landed rows: each extract is applied once, in extract order, to its
  full set of rows, and a restart resumes after the last committed run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cleaning import classify_keys
from tidemark.operators.history import HistorySpec
from tidemark.plans.replay import ExtractSource, HistoryReplay
from tidemark.sources.segments import SegmentedRuns
from tidemark.sources.state import RunStore, job_fingerprint
from tidemark.sources.tables import schema_of


class LandedExtract:
    """Exactly-once landing of a streamed extract table, plus derived current state."""

    def __init__(self, spark: SparkSession, source: ExtractSource, input_path: str, name: str,
                 root: str | None = None):
        self.spark = spark
        self.source = source
        self.input_path = input_path
        self.store = RunStore(spark, f"stream_{name}", root=root, input=input_path, source=repr(source))
        self.checkpoint = f"{self.store.path}/checkpoint"
        self.landing = f"{self.store.path}/landing"

    # -- landing --------------------------------------------------------------------
    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(schema_of(self.source.table))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(as_glob(self.input_path))

    def landed(self) -> DataFrame:
        """Every committed landed row, with its ``batch_id``."""
        names = sorted(self.store.committed("batch-"))
        schema = schema_of(self.source.table)
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.store.run_path(n) for n in names])

    def _land(self, batch: DataFrame, batch_id: int) -> bool:
        """Land a batch and record the extracts it touched.  False if it was landed before."""
        name, touched = f"batch-{batch_id:09d}", f"extracts-{batch_id:09d}"
        landed_before = self.store.is_committed(name)
        if not landed_before:
            self.store.write(batch, name)
        if not self.store.is_committed(touched):
            ids = self.store.read(name).select("extract_id").distinct()
            self.store.write(ids.withColumn("batch_id", F.lit(batch_id).cast("bigint")), touched)
        return not landed_before

    def batches_by_extract(self) -> dict[int, str]:
        """For each extract id, a fingerprint of the batches that carried it.  One row per extract comes back."""
        names = sorted(self.store.committed("extracts-"))
        if not names:
            return {}
        touched = self.spark.read.parquet(*[self.store.run_path(n) for n in names])
        rows = (touched.where("extract_id is not null").groupBy("extract_id")
                .agg(F.count("*"), F.bit_xor(F.xxhash64("batch_id"))).collect())
        return {int(r[0]): f"{r[1]}-{r[2]:x}" for r in rows}

    # -- current state --------------------------------------------------------------
    def _current_name(self) -> str | None:
        names = sorted(self.store.committed("current-"))
        return names[-1] if names else None

    def current(self) -> DataFrame:
        """The current-state table: last clean values per key and the extract they came from."""
        cols = self.source.columns + ["last_extract_id"]
        name = self._current_name()
        if name is None:
            base = schema_of(self.source.table)
            empty = self.spark.createDataFrame([], base).select(
                *self.source.columns, F.col("extract_id").alias("last_extract_id"))
            return empty
        return self.store.read(name).select(*cols)

    def _upsert_current(self, batch: DataFrame, batch_id: int) -> None:
        key = list(self.source.key)
        touched = batch.select(*key).where(F.col(key[0]).isNotNull()).distinct()
        rows = self.landed().join(touched, on=key, how="left_semi")
        classified = classify_keys(rows, ["extract_id"], key, list(self.source.payload))
        clean = classified.where(~F.col("quarantined"))
        best = clean.groupBy(*key).agg(F.max_by(F.struct("extract_id", "row"), F.col("extract_id")).alias("b"))
        fresh = best.select(*[F.col(f"b.row.{c}").alias(c) for c in self.source.columns],
                            F.col("b.extract_id").alias("last_extract_id"))
        prev = self.current()
        kept = prev.join(touched, on=key, how="left_anti")
        self.store.write(kept.unionByName(fresh), f"current-{batch_id:09d}")

    # -- driving the stream ---------------------------------------------------------
    def run(self, keep_current: bool = False, max_files_per_trigger: int | None = None) -> None:
        """Process everything available now, then stop.  Safe to call again after a stop."""

        def each_batch(batch: DataFrame, batch_id: int) -> None:
            landed_now = self._land(batch, batch_id)
            if keep_current and (landed_now or not self.store.is_committed(f"current-{batch_id:09d}")):
                self._upsert_current(self.store.read(f"batch-{batch_id:09d}"), batch_id)

        query = (self.stream(max_files_per_trigger).writeStream
                 .foreachBatch(each_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()

    def history(self, spec: HistorySpec, tables_dir: str, from_stored: str | None = None) -> DataFrame:
        """Type 2 history over the landed rows, one committed run per extract.

        ``tables_dir`` holds the scheduler log (and the stored history named
        by ``from_stored``, if the history continues one).
        """
        return LandedHistoryReplay(self, spec, tables_dir, from_stored).run().history()


class LandedExtracts:
    """Landed rows of one extract classified once per set of batches that carry them."""

    def __init__(self, landed: LandedExtract, batches: dict[int, str]):
        self.landed = landed
        self.batches = batches
        self.store = RunStore(landed.spark, "landed_classified", landed=landed.store.path)

    def _name(self, k: int) -> str:
        return f"extract-{k:05d}-{job_fingerprint(batches=self.batches.get(k))}"

    def table_of(self, k: int) -> DataFrame:
        name = self._name(k)
        if not self.store.is_committed(name):
            rows = self.landed.landed().where(F.col("extract_id") == k)
            classified = classify_keys(rows, ["extract_id"], list(self.landed.source.key),
                                       list(self.landed.source.payload))
            self.store.write(classified, name)
        return self.store.read(name)

    def flagged(self, k: int) -> DataFrame:
        key = list(self.landed.source.key)
        return self.table_of(k).select(*key, *[F.col(f"row.{c}").alias(c) for c in self.landed.source.payload],
                                       "quarantined")

    def clean(self, k: int | None = None) -> DataFrame:
        return self.table_of(k).where(~F.col("quarantined")).select(
            "extract_id", *[F.col(f"row.{c}").alias(c) for c in self.landed.source.columns])

    def quarantined_keys(self, k: int) -> DataFrame:
        return self.table_of(k).where(F.col("quarantined")).select(*self.landed.source.key)


class LandedHistoryReplay(HistoryReplay):
    """A history replay over landed stream rows that re-derives only what new rows affect.

    Run k is named by a chain of fingerprints of the batches that carried
    extracts up to k.  Rows landing for extract m change the names of runs
    m and later only, so earlier runs are reused and each extract is applied
    once to its full set of landed rows.
    """

    def __init__(self, landed: LandedExtract, spec: HistorySpec, tables_dir: str, from_stored: str | None):
        batches = landed.batches_by_extract()
        super().__init__(landed.spark, tables_dir, landed.source, spec, start_from_stored=from_stored,
                         name="landed_history")
        self.runs = [k for k in sorted(self.clocks) if k in batches]
        self.extracts = LandedExtracts(landed, batches)
        self.store = RunStore(landed.spark, "landed_history", landed=landed.store.path, tables=tables_dir,
                              spec=repr(spec), stored=from_stored)
        self.segments = SegmentedRuns(self.store)
        chain, self._idents = job_fingerprint(stored=from_stored, spec=repr(spec)), {}
        self._idents[0] = chain
        for k in self.runs:
            chain = job_fingerprint(previous=chain, extract=k, batches=batches[k], clock=self.clocks[k])
            self._idents[k] = chain

    def run(self, upto: int | None = None) -> "LandedHistoryReplay":
        if not self.runs and not self.start_from_stored:
            return self
        return super().run(upto)


def as_glob(path: str) -> str:
    """``dir/{name}``: the same file or folder, written as a glob.

    A file stream source treats a plain path as its partition base folder,
    which must be a directory; a glob path works for a single file too.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"
