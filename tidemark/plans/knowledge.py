"""The order-status history as it was known at any time, in a table that grows with newly landed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.markers import sentinel
from tidemark.operators.knowledge import first_landings, known_versions, usable_spans
from tidemark.plans.common import prepare_session, ts_lit
from tidemark.plans.status import KEY, PAYLOAD, status_extract
from tidemark.sources.segments import SEGMENT, SegmentedRuns
from tidemark.sources.state import RunStore, job_fingerprint

COLUMNS = ["id", "status", "valid_from", "valid_to", "known_from", "known_to"]
SCHEMA = "id bigint, status string, " + ", ".join(f"{c} timestamp_ntz" for c in COLUMNS[2:])
TIME_FORMAT = "%Y%m%d%H%M%S%f"


class KnownHistory:
    """Versions of the status history with the period in which each was believed.

    Every extension adds two segments: ``settled``, what stopped being
    believed since the one before, and ``believed``, all that still is.
    Rows that land later can't change what is settled, so an extension
    computes only orders with new rows and copies the other believed ones.

    An extension is named by the rows that had landed by its limit.  If some
    of them have changed since, or more have landed before the limit, it is
    not used any more.
    """

    def __init__(self, spark: SparkSession, base_dir: str, root: str | None = None):
        prepare_session(spark, base_dir)
        self.spark, self.base_dir = spark, base_dir
        self.store = RunStore(spark, "known_status_history", root=root, base_dir=base_dir)
        self.segments = SegmentedRuns(self.store)
        self.chain: list[str] = []

    def _names(self, limits: list[dt.datetime]) -> list[str]:
        """Name of the extension up to each limit.  One scan; one row comes back."""
        row_hash = F.xxhash64("extract_id", *KEY, *PAYLOAD, "loaded_at").cast("decimal(38,0)")
        sums = []
        for i, limit in enumerate(limits):
            landed = F.col("loaded_at") <= ts_lit(limit)
            sums += [F.count_if(landed).alias(f"n{i}"), F.sum(F.when(landed, row_hash)).alias(f"sum{i}")]
        found = status_extract(self.spark, self.base_dir).agg(*sums).first()
        return [f"landed-{limit.strftime(TIME_FORMAT)}-{job_fingerprint(rows=found[f'n{i}'], sum=found[f'sum{i}'])}"
                for i, limit in enumerate(limits)]

    def extend(self, landed_by: dt.datetime | None = None) -> "KnownHistory":
        """Take in the rows that landed since the last extension, up to ``landed_by`` (default: all)."""
        if landed_by is None:
            landed_by = status_extract(self.spark, self.base_dir).agg(F.max("loaded_at")).first()[0] or dt.datetime(1970, 1, 1)
        known = [n.removeprefix("chain-") for n in self.store.committed("chain-")]
        earlier = {n: dt.datetime.strptime(n.split("-")[1], TIME_FORMAT) for n in known}
        limits = sorted({t for t in earlier.values() if t < landed_by}) + [landed_by]
        *usable, name = self._names(limits)
        if not self.segments.is_committed(name):
            last = next((n for n in reversed(usable) if self.segments.is_committed(n)), None)
            chain = self._chain_of(last) + [name] if last else [name]
            if not self.store.is_committed(f"chain-{name}"):
                steps = self.spark.createDataFrame(list(enumerate(chain)), "step int, name string")
                self.store.write(steps.coalesce(1), f"chain-{name}")
            chain = self._chain_of(name)
            last = chain[-2] if len(chain) > 1 else None
            self.segments.write(self._extension(last, earlier.get(last), landed_by), name)
        self.chain = self._chain_of(name)
        return self

    def _chain_of(self, name: str) -> list[str]:
        """The extensions that make up the table, a row each."""
        return [r.name for r in self.store.read(f"chain-{name}").orderBy("step").collect()]

    def _extension(self, last: str | None, since: dt.datetime | None, landed_by: dt.datetime) -> DataFrame:
        rows = status_extract(self.spark, self.base_dir).where(F.col("loaded_at") <= ts_lit(landed_by))
        landings = first_landings(rows, "extract_id", KEY, PAYLOAD, "loaded_at")
        if last:
            touched = landings.where(F.col("landed") > ts_lit(since)).select(*KEY).distinct()
            landings = landings.join(touched, KEY, "left_semi")
        spans = usable_spans(landings, "extract_id", KEY, PAYLOAD)
        versions = known_versions(spans, "extract_id", KEY, ["status"], "updated_at").withColumn(
            "valid_to", F.coalesce("valid_to", sentinel())).select(*COLUMNS)
        if last:
            versions = versions.where(F.col("known_to").isNull() | (F.col("known_to") > ts_lit(since)))
            versions = versions.unionByName(self._read([last], "believed").join(touched, KEY, "left_anti"))
        return versions.withColumn(SEGMENT, F.when(F.col("known_to").isNull(), "believed").otherwise("settled"))

    def _read(self, names: list[str], segment: str) -> DataFrame:
        schema = self.spark.createDataFrame([], SCHEMA).schema
        return self.segments.read(names, segment, schema)

    def table(self) -> DataFrame:
        """All that was ever believed, as of the extension made last."""
        return self._read(self.chain, "settled").unionByName(self._read(self.chain[-1:], "believed"))

    def as_known(self, instant: dt.datetime) -> DataFrame:
        """The status history as it was known at ``instant``."""
        at = ts_lit(instant)
        return self.table().where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (at < F.col("known_to"))))


def status_history_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status versions with the period in which each was believed, stored so that newly landed rows can extend it."""
    return KnownHistory(spark, base_dir).extend().table()
