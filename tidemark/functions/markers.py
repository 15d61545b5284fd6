"""Open-version markers.

An open version ends either at NULL or at the far-future sentinel
``9999-12-31 23:59:59.999``.  The sentinel is built from text, never from a
Python datetime, and is never converted between zones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The far-future end of an open version in sentinel mode.
SENTINEL_TEXT = "9999-12-31 23:59:59.999"

NULL_MARKER = "null"
SENTINEL_MARKER = "sentinel"


def sentinel() -> Column:
    """The sentinel as a ``timestamp_ntz`` literal."""
    return F.to_timestamp_ntz(F.lit(SENTINEL_TEXT))


def open_marker(marker: str) -> Column:
    """End value of an open version: the sentinel, or a typed NULL."""
    if marker == SENTINEL_MARKER:
        return sentinel()
    if marker == NULL_MARKER:
        return F.lit(None).cast("timestamp_ntz")
    raise ValueError(f"unknown open marker {marker!r}")


def is_open(valid_to: Column, marker: str) -> Column:
    """True where a version is open under ``marker``; never NULL."""
    if marker == SENTINEL_MARKER:
        return F.coalesce(valid_to == sentinel(), F.lit(False))
    if marker == NULL_MARKER:
        return valid_to.isNull()
    raise ValueError(f"unknown open marker {marker!r}")


def is_sentinel(valid_to: Column) -> Column:
    """True where ``valid_to`` is the sentinel; never NULL."""
    return F.coalesce(valid_to == sentinel(), F.lit(False))
