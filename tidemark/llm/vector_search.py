"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the space by planes between random pairs of vectors, down
to ``2 ** DEPTH`` leaves.  A query explores all trees through one priority
queue: the next leaf is the one whose cell, over all trees, lies nearest.
The vectors of the leaves it reaches are ranked by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored

TREES, DEPTH = 8, 6
#: Vectors that the planes are drawn from.  All vectors are indexed.
SAMPLE_ROWS = 10_000
#: Part of all leaves that a query reaches.  It suits vectors without clear clusters, the hardest case.
REACHED_LEAVES = 0.16
#: Vectors of the sample that a query reaches in some tree at least.  Small tables are thus searched whole.
LEAST_REACHED = 200
#: Vectors and queries that one task compares at a time.
BLOCK_ROWS = 10_000


class Forest(NamedTuple):
    """Planes in heap order: the children of node i are 2 i + 1 and 2 i + 2."""

    normals: np.ndarray     # tree, node, dimension
    thresholds: np.ndarray  # tree, node
    sizes: np.ndarray       # vectors of the sample in each leaf, numbered over the whole forest


def grow_forest(sample: np.ndarray) -> Forest:
    """Planes from a sample.  Equal vectors always share a leaf."""
    chances = np.random.default_rng(17)
    nodes, sample = 2**DEPTH - 1, np.unique(sample, axis=0)
    forest = Forest(np.zeros((TREES, nodes, sample.shape[1])), np.zeros((TREES, nodes)), np.zeros(0))
    for tree in range(TREES):
        members = {0: sample}
        for node in range(nodes):
            rows = members.pop(node)
            if len(rows):
                normal = np.subtract(*rows[chances.integers(0, len(rows), 2)])
                length = np.linalg.norm(normal)
                normal = normal / length if length else chances.normal(size=len(normal)) / len(normal)**0.5
                along = rows @ normal
                forest.normals[tree, node], forest.thresholds[tree, node] = normal, np.median(along)
                right = along > forest.thresholds[tree, node]
                members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]
            else:
                members[2 * node + 1] = members[2 * node + 2] = rows
    return forest._replace(sizes=np.bincount(leaves_of(forest, sample).ravel(), minlength=TREES * 2**DEPTH))


def leaves_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """Per vector the leaf of each tree, numbered over the whole forest."""
    found = np.zeros((len(vectors), TREES), np.int32)
    for tree in range(TREES):
        node = np.zeros(len(vectors), np.int64)
        for _ in range(DEPTH):
            along = np.einsum("ij,ij->i", vectors, forest.normals[tree, node])
            node = 2 * node + 1 + (along > forest.thresholds[tree, node])
        found[:, tree] = tree * 2**DEPTH + node - (2**DEPTH - 1)
    return found


def nearest_leaves(forest: Forest, query: np.ndarray) -> list[int]:
    """The leaves a query reaches, nearest cell first."""
    margins = forest.normals @ query - forest.thresholds
    queue = [(0.0, tree, 0) for tree in range(TREES)]
    reached: list[int] = []
    within = [0] * TREES
    wanted = max(TREES, round(REACHED_LEAVES * TREES * 2**DEPTH))
    while queue and (len(reached) < wanted or max(within) < LEAST_REACHED):
        distance, tree, node = heapq.heappop(queue)
        if node >= 2**DEPTH - 1:
            reached.append(tree * 2**DEPTH + node - (2**DEPTH - 1))
            within[tree] += forest.sizes[reached[-1]]
            continue
        margin = margins[tree, node]
        near = 2 * node + 1 + (margin > 0)
        heapq.heappush(queue, (distance, tree, near))
        heapq.heappush(queue, (distance + margin**2, tree, 4 * node + 3 - near))
    return reached


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _leaf_table(shipped, search: bool):
    """Task function: each vector with the leaves it lies in, or with those it reaches as a query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(1))
                leaves = ([nearest_leaves(shipped.value, v) for v in vectors] if search
                          else list(leaves_of(shipped.value, vectors)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))],
                                                 ["id", "vector", "leaves"])

    return run


def _ranked(k: int):
    """Task function: the ``k`` nearest vectors of one block for each query that reaches it."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and vectors.num_rows:
            ids = vectors["id"].to_numpy()
            points = _matrix(vectors["vector"].combine_chunks())
            wanted = k + 1 + len(ids) - len(np.unique(ids))  # its own row, and repeated ones
            for query, at in zip(queries["id"].to_pylist(), _matrix(queries["vector"].combine_chunks()), strict=True):
                distance = np.sqrt(((points - at)**2).sum(axis=1))
                near = np.arange(len(ids))
                if len(ids) > wanted:
                    near = np.flatnonzero(distance <= np.partition(distance, wanted - 1)[wanted - 1])
                near = near[np.lexsort((ids[near], distance[near]))]
                near = near[ids[near] != query]
                near = near[np.sort(np.unique(ids[near], return_index=True)[1])][:k]
                found.append((np.full(len(near), query), ids[near], distance[near]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        kinds = pa.int64(), pa.int64(), pa.float64()
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                    ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the
    distance, computed in double precision on the given vectors).  Ties go to
    the smaller id.  A row is no neighbour of its own id.  A repeated id
    counts once, by its nearest vector.  Rows without an id take no part,
    nor do vectors that are null or zero, hold null or non-finite values, or
    are not as long as most.
    """
    spark = vectors.sparkSession

    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("long").alias("id"),
                            F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()
                          & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                          & F.exists("vector", lambda x: x != 0))

    rows = usable(vectors)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = F.size("vector") == length["n"]
    rows, asked = rows.where(same), usable(queries).where(same)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    shipped = spark.sparkContext.broadcast(grow_forest(_matrix(sample["vector"].combine_chunks())))
    shape = "id long, vector array<double>, leaves array<int>"
    index = stored(rows.mapInArrow(_leaf_table(shipped, False), shape)
                   .select("id", "vector", F.explode("leaves").alias("leaf")), "leaves")
    reaching = stored(asked.mapInArrow(_leaf_table(shipped, True), shape)
                      .select("id", "vector", F.explode("leaves").alias("leaf")), "queries")

    def blocks(table: DataFrame) -> int:
        """Into how many blocks the fullest leaf is split."""
        fullest = table.groupBy("leaf").count().agg(F.max("count")).first()[0] or 0
        return -(-fullest // BLOCK_ROWS) or 1

    parts, query_parts = blocks(index), blocks(reaching)

    def dealt(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))

    cell = ["leaf", "part", "query_part"]
    found = (dealt(reaching, "query_part", query_parts, "part", parts).groupBy(*cell)
             .cogroup(dealt(index, "part", parts, "query_part", query_parts).groupBy(*cell))
             .applyInArrow(_ranked(k), "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
