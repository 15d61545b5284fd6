"""Change hashes and version ids.

Every value is encoded as ``<character count>:<text>`` and NULL as ``~``; the
codes are joined with ``|`` and hashed with MD5 (lower-case hex of the UTF-8
bytes).  The length prefix makes the encoding injective, so two rows hash
equal exactly when their values are equal, NULL included.  Integers are
written in decimal and timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.

Everything here is a built-in Spark expression, so hashing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    TimestampNTZType,
    TimestampType,
    DateType,
)

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def value_text(col: Column, dtype: DataType | None = None) -> Column:
    """Text form of one value as used inside a hash.

    Timestamps are formatted with six fractional digits; dates as
    ``yyyy-MM-dd``; everything else uses Spark's string cast (decimal text
    for integers).  The session time zone must be UTC for timestamps, which
    the job entry points guarantee.
    """
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(col, TIMESTAMP_TEXT_FORMAT)
    if isinstance(dtype, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def encode_value(col: Column, dtype: DataType | None = None) -> Column:
    """``<character count>:<text>`` for a value, ``~`` for NULL."""
    text = value_text(col, dtype)
    return F.when(text.isNull(), F.lit("~")).otherwise(
        F.concat(F.char_length(text).cast("string"), F.lit(":"), text)
    )


def surrogate_hash(*cols: tuple[Column, DataType | None] | Column) -> Column:
    """Hex MD5 of the ``|``-joined encodings of the given columns.

    Each argument is a Column or a ``(Column, DataType)`` pair; the type is
    needed only for timestamps and dates.
    """
    parts = []
    for item in cols:
        if isinstance(item, tuple):
            parts.append(encode_value(item[0], item[1]))
        else:
            parts.append(encode_value(item))
    return F.md5(F.concat_ws("|", *parts))


def version_id(key_cols: list[Column], version_time: Column) -> Column:
    """Version id (``scd_id``): hash of the business key and the version time."""
    return surrogate_hash(*key_cols, (version_time, TimestampNTZType()))
