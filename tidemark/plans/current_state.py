"""Current-state tables kept by keyed upserts of clean extracts.

Each clean extract, in order, replaces the rows of its keys and adds new
keys; keys missing from an extract keep their last known values.  Every
upsert is committed, so the job resumes after the last upserted extract.  A new
extract adds one upsert; a re-delivered one repeats its own and later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.common import prepare_session
from tidemark.plans.listing import LISTING
from tidemark.plans.replay import ClassifiedExtracts
from tidemark.sources.sinks import keyed_upsert
from tidemark.sources.state import RunStore, job_fingerprint


def listing_type1_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last known clean values of every listing, with the extract they came from."""
    prepare_session(spark, base_dir)
    extracts = ClassifiedExtracts(spark, base_dir, LISTING)
    store = RunStore(spark, "listing_current", base_dir=base_dir)
    cols = LISTING.columns + ["last_extract_id"]
    prev_name = None
    for k in sorted(k for k in extracts.files() if k is not None):
        name = f"upsert-{k:05d}-{job_fingerprint(previous=prev_name, extract=extracts.name(k))}"
        if not store.is_committed(name):
            rows = extracts.clean(k).select(*LISTING.columns, F.col("extract_id").alias("last_extract_id"))
            state = rows if prev_name is None else keyed_upsert(store.read(prev_name), rows, ["list_id"])
            store.write(state.select(*cols), name)
        prev_name = name
    return store.read(prev_name).select(*cols)
