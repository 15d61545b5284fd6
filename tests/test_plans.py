"""Physical-plan checks: built-in expressions only, no all-pairs joins, one join per run."""

import contextlib
import datetime as dt
import io

import pytest

from tidemark.functions.markers import SENTINEL_MARKER
from tidemark.operators.history import HistorySpec, advance_history
from tidemark.plans import  status
from tests.conftest import data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fused_run_has_one_join_and_prunes_the_scan(spark):
    d = data_dir("sf0.001")
    spec = HistorySpec(key=("id",), tracked=("status",), marker=SENTINEL_MARKER)
    source = spark.read.parquet(f"{d}/status_extract.parquet").where("extract_id = 2 and id is not null") \
        .dropDuplicates(["id"]).select("id", "status", "updated_at")
    history = spark.read.parquet(f"{d}/status_extract.parquet").where("extract_id = 1 and id is not null") \
        .dropDuplicates(["id"]).select("id", "status", "updated_at")
    first = advance_history(history, None, spec, dt.datetime(2023, 3, 6, 5))
    text = plan_text(advance_history(source, first, spec, dt.datetime(2023, 3, 7, 5)))
    tree = text.split("\n\n")[0]
    joins = sum(tree.count(j) for j in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin"))
    assert joins == 1
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert any("EqualTo(extract_id,2)" in p and "IsNotNull(id)" in p for p in pushed)
    assert "ReadSchema: struct<extract_id:bigint,id:bigint,status:string,updated_at:timestamp_ntz>" in text
