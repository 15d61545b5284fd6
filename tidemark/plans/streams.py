"""Listing and status jobs fed by the extract tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.common import prepare_session
from tidemark.plans.listing import LISTING, LISTING_SPEC
from tidemark.plans.status import HISTORY_COLUMNS as STATUS_HISTORY_COLUMNS, STATUS, STATUS_SPEC
from tidemark.sources.tables import LISTING_HISTORY_COLUMNS, table_path
from tidemark.streaming.extracts import LandedExtract


def listing_upsert_stream(spark: SparkSession, base_dir: str, input_path: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Current-state listing table upserted from the listing extract stream."""
    prepare_session(spark, base_dir)
    landed = LandedExtract(spark, LISTING, input_path or table_path(base_dir, "listing_extract"), "listing_upsert")
    landed.run(keep_current=True, max_files_per_trigger=max_files_per_trigger)
    return landed.current()


def listing_history_stream(spark: SparkSession, base_dir: str, input_path: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing Type 2 history from the stored history and the listing extract stream."""
    prepare_session(spark, base_dir)
    landed = LandedExtract(spark, LISTING, input_path or table_path(base_dir, "listing_extract"), "listing_history")
    landed.run(max_files_per_trigger=max_files_per_trigger)
    return landed.history(LISTING_SPEC, base_dir, from_stored="listing_history").select(*LISTING_HISTORY_COLUMNS)


def status_history_stream(spark: SparkSession, base_dir: str, input_path: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Sentinel-ended status history from the status extract stream."""
    prepare_session(spark, base_dir)
    landed = LandedExtract(spark, STATUS, input_path or table_path(base_dir, "status_extract"), "status_history")
    landed.run(max_files_per_trigger=max_files_per_trigger)
    return landed.history(STATUS_SPEC, base_dir).select(*STATUS_HISTORY_COLUMNS)
