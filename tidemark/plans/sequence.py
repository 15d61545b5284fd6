"""History and dimension runs over a short list of source states held as DataFrames.

Used when successive source states are derived by Spark rather than read
from stored extracts.  Each intermediate result is checkpointed to the
session's checkpoint folder, so a run's plan never includes the runs
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators.dimension import DimensionSpec, build_dimension, refresh_dimension
from tidemark.operators.history import HistorySpec, advance_history
from tidemark.sources.state import state_root


def _cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint folder and drop its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{state_root(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)


def history_over_states(states: list[tuple[DataFrame, object]], spec: HistorySpec,
                        quarantined: list[DataFrame | None] | None = None) -> list[DataFrame]:
    """Histories after each run: a first load on the first state, then fused runs.

    ``states`` is a list of (source state, run clock).  Returns one history
    per run, each checkpointed.
    """
    out: list[DataFrame] = []
    h = None
    for i, (source, ts) in enumerate(states):
        q = quarantined[i] if quarantined else None
        h = _cut(advance_history(source, h, spec, ts, q))
        out.append(h)
    return out


def dimension_over_runs(histories: list[DataFrame], sources: list[DataFrame], clocks: list,
                        spec: DimensionSpec) -> list[DataFrame]:
    """Dimension after each run: first build, then refreshes against the previous dimension."""
    dims: list[DataFrame] = []
    prev = None
    for h, s, ts in zip(histories, sources, clocks):
        d = build_dimension(h, s, spec, ts) if prev is None else refresh_dimension(h, s, prev, spec, ts)
        prev = _cut(d)
        dims.append(prev)
    return dims
