"""Column-level building blocks: hashes, version keys, markers, zones, change tests."""

from tidemark.functions.hashing import encode_value, surrogate_hash
from tidemark.functions.markers import SENTINEL_TEXT, open_marker, is_open, sentinel
from tidemark.functions.timezones import localize, version_key
from tidemark.functions.compare import row_changed

__all__ = [
    "encode_value",
    "surrogate_hash",
    "SENTINEL_TEXT",
    "open_marker",
    "is_open",
    "sentinel",
    "localize",
    "version_key",
    "row_changed",
]
