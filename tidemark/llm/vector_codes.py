"""Vectors compressed to a few bytes: one codebook entry per part of the vector.

Components become whole numbers, vectors are cut into equal parts, and each
part position has a codebook fitted by a few rounds of nearest-entry
assignment and averaging.  All distances are squared and whole, so results
do not depend on how rows are spread over tasks.

The nearest entry is found in a geometric near-neighbour access tree over
the entries.  A node has a few split points; every other entry belongs to
the split point nearest to it, and the node stores, for each split point,
how near and how far the entries of every branch lie from it.  A part whose
distance to a split point rules out a whole branch never looks at it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are counted in steps of 1 / STEPS.
STEPS = 4096
#: Components beyond this many steps count as this many, so that sums of squares stay exact.
FURTHEST = 1 << 26
SPLITS = 4
#: Distances of squares below 2 ** 62 are off by far less than this when taken as floats.
SLACK = 1.0


class Node(NamedTuple):
    splits: list[int]        # entries that split the node
    nearest: np.ndarray      # by (split point, branch): least distance from the point to the branch's entries
    furthest: np.ndarray
    branches: list[Node | None]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b)**2).sum(axis=-1)


def build_tree(entries: np.ndarray, members: list[int] | None = None) -> Node | None:
    """A tree over the rows of ``entries``; None without members."""
    members = list(range(len(entries))) if members is None else members
    if not members:
        return None
    splits = [members[0]]
    while len(splits) < min(SPLITS, len(members)):  # the entry furthest from all split points becomes the next one
        gaps = _squares(entries[members][:, None], entries[splits][None]).min(axis=1)
        gaps[[members.index(s) for s in splits]] = -1
        splits.append(members[int(gaps.argmax())])
    others = [m for m in members if m not in splits]
    owner = _squares(entries[others][:, None], entries[splits][None]).argmin(axis=1) if others else []
    groups = [[m for m, o in zip(others, owner, strict=True) if o == i] for i in range(len(splits))]
    reach = [np.sqrt(_squares(entries[splits][:, None], entries[[s, *group]][None])) for s, group in zip(
        splits, groups, strict=True)]
    return Node(splits, np.stack([r.min(axis=1) for r in reach], 1), np.stack([r.max(axis=1) for r in reach], 1),
                [build_tree(entries, group) for group in groups])


def nearest_entries(entries: np.ndarray, tree: Node | None, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lower one in a tie, and its squared distance."""
    best, found = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), len(entries))
    _search(entries, tree, parts, np.arange(len(parts)), best, found)
    return found, best


def _search(entries: np.ndarray, node: Node | None, parts: np.ndarray, rows: np.ndarray, best: np.ndarray,
            found: np.ndarray) -> None:
    if node is None or not len(rows):
        return
    alive = np.ones((len(rows), len(node.splits)), bool)
    for i, split in enumerate(node.splits):
        near = np.flatnonzero(alive[:, i])
        at = rows[near]
        square = _squares(parts[at], entries[split])
        better = (square < best[at]) | ((square == best[at]) & (split < found[at]))
        best[at[better]], found[at[better]] = square[better], split
        distance, radius = np.sqrt(square)[:, None], np.sqrt(best[at])[:, None] + SLACK
        # Strictly further than the best so far, even if every root were off by the slack: an entry there can't tie.
        alive[near] &= (distance - node.furthest[i] <= radius + SLACK) & (node.nearest[i] - distance <= radius + SLACK)
    for i, branch in enumerate(node.branches):
        _search(entries, branch, parts, rows[alive[:, i]], best, found)


def _whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Usable vectors as whole numbers: not null, all components finite, of a length that ``PARTS`` divides."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    step = F.transform(vector_col, lambda x: F.greatest(F.lit(-FURTHEST), F.least(
        F.lit(FURTHEST), F.floor(x.cast("double") * STEPS))).cast("int"))
    return (vectors.where(F.col(vector_col).isNotNull() & usable)
            .where((F.size(vector_col) > 0) & (F.size(vector_col) % PARTS == 0))
            .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), step.alias("steps")))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows by parts by positions."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), PARTS, -1)


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and sum of the parts nearest to each entry, over the whole task."""
    trees = [build_tree(book) for book in books]
    counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
    for batch in batches:
        rows = _matrix(batch.column(0))
        for p, (book, tree) in enumerate(zip(books, trees, strict=True)):
            found, _ = nearest_entries(book, tree, rows[:, p])
            counts[p] += np.bincount(found, minlength=len(book))
            np.add.at(sums[p], found, rows[:, p])
    part, entry = np.nonzero(counts)
    place = np.arange(books.shape[2])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(part, len(place))), pa.array(np.repeat(entry, len(place))), pa.array(np.tile(place, len(part))),
         pa.array(np.repeat(counts[part, entry], len(place))), pa.array(sums[part, entry].ravel())],
        ["part", "entry", "place", "n", "total"])


def fit_codebooks(steps: DataFrame, first: np.ndarray) -> np.ndarray:
    """Codebooks by part, entry and position, from their first entries.

    ``steps`` holds one column of whole-number vectors.  Each round brings one
    row per entry component to the driver, whatever the number of vectors.
    """
    books = first
    for _ in range(ROUNDS):
        sums = steps.mapInArrow(lambda batches, books=books: _sums(batches, books),
                                "part long, entry long, place long, n long, total long")
        rows = sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow()
        at = tuple(rows[c].to_numpy() for c in ("part", "entry", "place"))
        books = books.copy()
        books[at] = rows["total"].to_numpy() // rows["n"].to_numpy()
    return books


def _coded(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    trees = [build_tree(book) for book in books]
    for batch in batches:
        rows = _matrix(batch.column(2))
        results = [nearest_entries(book, tree, rows[:, p]) for p, (book, tree) in enumerate(zip(books, trees, strict=True))]
        codes = np.stack([found for found, _ in results], 1).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([c.tobytes() for c in codes], pa.binary()),
             pa.array(sum(square for _, square in results))], ["id", "label", "code", "error"])


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks they refer to.

    Rows have the id, the label, ``code`` (one byte per part) and ``error``,
    the squared distance in steps between the vector and what its code stands
    for.  Null vectors and those with a null, NaN or infinite component take no
    part, nor do vectors of another length than the one with the smallest
    id.  The codebooks begin with the vectors of the smallest ids; repeated rows
    count as often as they occur, and fewer vectors than entries give
    shorter codebooks.  Without any usable vector both results are empty.
    """
    steps = stored(_whole_numbers(vectors, id_col, vector_col, label_col), "steps")
    seeds = steps.orderBy(F.col("id").asc_nulls_last(), "steps").select("steps")
    leading = seeds.limit(1).toArrow()["steps"].to_pylist()
    length = len(leading[0]) if leading else PARTS
    steps = steps.where(F.size("steps") == length)
    first = np.array(seeds.where(F.size("steps") == length).limit(ENTRIES).toArrow()["steps"].to_pylist(), np.int64)
    books = first.reshape(-1, PARTS, length // PARTS).transpose(1, 0, 2)
    types = {f.name: f.dataType.simpleString() for f in steps.schema}
    schema = f"id {types['id']}, label {types['label']}, code binary, error long"
    if not leading:
        return steps.select("id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), books
    books = fit_codebooks(steps.select("steps"), books)
    return stored(steps.mapInArrow(lambda batches: _coded(batches, books), schema), "codes"), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the summed error of all rows with the same label; nulls count as one label.

    Errors are summed before they are joined back.  Spark broadcasts the
    sums if they turn out small, and splits an uneven label otherwise.
    """
    sums = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of_label")), "left").drop("of_label")
