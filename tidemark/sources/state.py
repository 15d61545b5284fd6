"""Per-run state of multi-run jobs, kept as Parquet tables with a commit log.

A job that applies runs 1..K writes the output of every run to its own
folder.  A run counts as done only once Spark's job commit has marked its
folder, so a job that stops part-way resumes after the last committed run
and never applies a run twice.  Every attempt to write an output has a
folder of its own, so what an interrupted one left is ignored and never
overwritten.  Writing each run also cuts the lineage, so a ten-run job never
builds a ten-deep plan.

The state lives under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import json
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def state_root(spark: SparkSession) -> str:
    """Folder for job state: ``spark.checkpoint.dir``, else the context's checkpoint dir.

    A local-mode session with neither gets a fresh temporary folder, set as
    its checkpoint dir so later jobs of the session share it.  On a cluster
    a missing setting is an error, because executors cannot share a
    machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-state-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


#: Raise this when stored run outputs change their meaning; state of another version is not read.
STATE_VERSION = 5


def job_fingerprint(**parts) -> str:
    """Stable short id for a job's inputs and parameters."""
    text = json.dumps({"state": STATE_VERSION, **parts}, sort_keys=True, default=str)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def files_by(table: DataFrame, column: str) -> dict[object, str]:
    """For each value of ``column``, a fingerprint of the table's files that hold it.

    It changes when such a file is added, removed or rewritten.  The scan
    reads that one column; one row per value comes back.
    """
    files = table.groupBy(column, "_metadata.file_path", "_metadata.file_size",
                          "_metadata.file_modification_time").agg(F.count("*").alias("n"))
    names = [c for c in files.columns if c != column]
    rows = files.groupBy(column).agg(F.bit_xor(F.xxhash64(*names)), F.bit_xor(F.xxhash64(F.lit(1), *names))).collect()
    return {r[0]: f"{r[1]:x}{r[2]:x}" for r in rows}


class RunStore:
    """Committed per-run outputs of one job instance under ``<root>/<job>/<fingerprint>``.

    An output counts as committed once Spark's job commit has written its
    ``_SUCCESS`` marker, so checking needs only a folder listing on the
    driver, not a Spark job.  This relies on the default
    ``mapreduce.fileoutputcommitter.marksuccessfuljobs=true``; a write that
    leaves no marker raises.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None, **identity):
        self.spark = spark
        base = (root or state_root(spark)).rstrip("/")
        self.path = f"{base}/tidemark/{job}/{job_fingerprint(job=job, **identity)}"
        self._committed: dict[str, str] = {}
        self._written: dict[str, str] = {}

    def _find(self, name: str) -> tuple[str | None, str]:
        """The committed attempt to write ``name``, if there is one, and the first folder not taken."""
        attempt = 1
        while self._exists(path := f"{self.path}/data/{name}/attempt-{attempt}"):
            if self._exists(f"{path}/_SUCCESS"):
                return path, path
            attempt += 1
        return None, path

    def run_path(self, name: str) -> str:
        """Folder of a committed output."""
        if not self.is_committed(name):
            raise FileNotFoundError(f"{self.path}/data/{name} holds no committed output")
        return self._committed[name]

    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.text(path)
            return True
        except AnalysisException:
            return False

    def is_committed(self, name: str) -> bool:
        if name not in self._committed:
            found, _ = self._find(name)
            if found:
                self._committed[name] = found
        return name in self._committed

    def committed(self, prefix: str = "") -> set[str]:
        """Names of the committed outputs starting with ``prefix``."""
        try:
            reader = self.spark.read.option("recursiveFileLookup", True)
            files = reader.text(f"{self.path}/data/{prefix}*/attempt-*").inputFiles()
        except AnalysisException:
            return set()
        names = set()
        for f in files:
            rest = f[f.rfind("/data/") + len("/data/"):]
            names.add(rest.split("/", 1)[0])
        return {n for n in names if n.startswith(prefix) and self.is_committed(n)}

    def partitions(self, column: str, values: set[str]) -> dict[str, str]:
        """Folder of each value of partition column ``column`` that a committed output holds."""
        found = {}
        try:
            files = self.spark.read.text(f"{self.path}/data/*/attempt-*/{column}=*").inputFiles()
        except AnalysisException:
            return found
        for folder in {f.rsplit("/", 1)[0] for f in files}:
            value = folder.rsplit(f"/{column}=", 1)[1]
            name = folder[folder.rfind("/data/") + len("/data/"):].split("/", 1)[0]
            if value in values and self.is_committed(name) and folder.rsplit("/", 1)[0].endswith(
                    self.run_path(name).rsplit("/data/", 1)[1]):
                found[value] = folder
        return found

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Write an output; Spark's job commit marks it committed."""
        _, path = self._find(name)
        writer = df.write.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if self._exists(f"{path}/_SUCCESS"):
            self._committed[name] = self._written[name] = path
        else:
            raise RuntimeError(
                f"{path} has no _SUCCESS marker; keep "
                "mapreduce.fileoutputcommitter.marksuccessfuljobs enabled")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.run_path(name))

    def remove_written(self) -> None:
        """Remove the outputs that this object wrote.  Those of earlier jobs stay."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name, path in list(self._written.items()):
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
            del self._written[name], self._committed[name]
