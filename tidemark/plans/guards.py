"""Key guards on other tables: the uniqueness check a history run needs of its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.checks import check_unique
from tidemark.plans.common import prepare_session
from tidemark.sources.tables import read_table


def repeated_customer_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer keys on more than one order, with their row count (the check fails)."""
    prepare_session(spark, base_dir)
    return check_unique(read_table(spark, base_dir, "orders"), ["o_custkey"])


def duplicate_line_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(order, line number) pairs on more than one line item.

    A history run keyed on this pair must refuse the table as a source
    while this is non-empty.
    """
    prepare_session(spark, base_dir)
    return check_unique(read_table(spark, base_dir, "lineitem"), ["l_orderkey", "l_linenumber"])
