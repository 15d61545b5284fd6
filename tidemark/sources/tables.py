"""Declared schemas of the tables the jobs read, and a reader that enforces them.

Reading with a declared schema skips schema inference, fails fast on a
drifted file, and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Source columns of the listing extract, in order (business key first).
LISTING_SOURCE_COLUMNS = [
    "list_id", "seller_id", "event_id", "total_price",
    "quantity", "seat_area", "notes", "updated_at",
]

# Columns of a stored listing history, in order.
LISTING_HISTORY_COLUMNS = (
    ["listing_key"] + LISTING_SOURCE_COLUMNS
    + ["t1_key", "scd_id", "scd_updated_at", "valid_from", "valid_to"]
)

# Source columns of the order-status extract.
STATUS_SOURCE_COLUMNS = ["id", "status", "updated_at"]

_SCHEMAS = {
    "listing_extract": (
        "extract_id BIGINT, extract_ts TIMESTAMP_NTZ, list_id BIGINT, seller_id BIGINT, "
        "event_id BIGINT, total_price BIGINT, quantity INT, seat_area STRING, notes STRING, "
        "updated_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
    ),
    "listing_history": (
        "listing_key STRING, list_id BIGINT, seller_id BIGINT, event_id BIGINT, "
        "total_price BIGINT, quantity INT, seat_area STRING, notes STRING, "
        "updated_at TIMESTAMP_NTZ, t1_key STRING, scd_id STRING, scd_updated_at TIMESTAMP_NTZ, "
        "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
    ),
    "status_extract": (
        "extract_id BIGINT, extract_ts TIMESTAMP_NTZ, id BIGINT, status STRING, "
        "updated_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
    ),
    "run_log": (
        "run_id BIGINT, job STRING, extract_id BIGINT, started_at TIMESTAMP_NTZ, "
        "finished_at TIMESTAMP_NTZ, outcome STRING"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, "
        "props STRING"
    ),
    "lineitem": "l_orderkey BIGINT, l_linenumber BIGINT",
}


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name``."""
    return StructType.fromDDL(_SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    Tables without a declared schema are read as stored.  Columns of a
    declared schema that the file lacks read as NULL; extra file columns
    are not read.
    """
    path = table_path(base_dir, name)
    if name in _SCHEMAS:
        return spark.read.schema(schema_of(name)).parquet(path)
    return spark.read.parquet(path)


def largest_table(spark: SparkSession, base_dir: str) -> int:
    """Bytes of the largest table with a declared schema below ``base_dir``, from file listings alone."""
    sizes = [0]
    for name in _SCHEMAS:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            sizes.append(files.getContentSummary(path).getLength())
    return max(sizes)
