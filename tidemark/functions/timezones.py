"""Time-zone conversion and readable version keys.

History is kept in UTC wall time (``timestamp_ntz``).  Dimensions and
version keys show local wall time.  The conversion uses the zone database,
so daylight-saving changes are handled; NULL stays NULL and the sentinel is
never converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.markers import is_sentinel

DEFAULT_ZONE = "America/Montreal"
VERSION_KEY_FORMAT = "yyyyMMddHHmmss"


def localize(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """UTC wall time to ``zone`` wall time; NULL and the sentinel unchanged."""
    converted = F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)
    return F.when(is_sentinel(ts), ts).otherwise(converted)


def version_key(key: Column, version_time: Column, zone: str = DEFAULT_ZONE) -> Column:
    """``<key>-<local version time as yyyyMMddHHmmss>``, e.g. ``776-20230311070000``."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), version_time)
    return F.concat(key.cast("string"), F.lit("-"), F.date_format(local, VERSION_KEY_FORMAT))


def business_key_of(key: Column) -> Column:
    """The business key, as text, that a readable version key names."""
    return F.regexp_extract(key, "^(.*)-", 1)
