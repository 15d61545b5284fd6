"""Declared schemas, table reads, sinks and the per-run state store."""

from tidemark.sources.tables import (
    LISTING_SOURCE_COLUMNS,
    LISTING_HISTORY_COLUMNS,
    STATUS_SOURCE_COLUMNS,
    read_table,
    schema_of,
)
from tidemark.sources.sinks import write_table, publish_view, keyed_upsert, append_rows, update_where
from tidemark.sources.state import RunStore, state_root

__all__ = [
    "LISTING_SOURCE_COLUMNS",
    "LISTING_HISTORY_COLUMNS",
    "STATUS_SOURCE_COLUMNS",
    "read_table",
    "schema_of",
    "write_table",
    "publish_view",
    "keyed_upsert",
    "append_rows",
    "update_where",
    "RunStore",
    "state_root",
]
