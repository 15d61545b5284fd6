"""Change tests between an old and a new row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_changed(old: str, new: str, cols: list[str]) -> Column:
    """True if any column differs between the ``old`` and ``new`` aliases.

    NULL against a value is a change; NULL against NULL is not.  An empty
    column list means nothing is compared, so nothing changed.
    """
    tests = [~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}")) for c in cols]
    return reduce(lambda a, b: a | b, tests, F.lit(False))
