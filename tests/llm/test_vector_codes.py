"""Vector codes against plain loops over all entries, on small and odd tables."""

import hashlib
import math

import numpy as np
import pytest

from tests.conftest import data_dir
from tidemark.llm import jobs, vector_codes


def expected(rows, parts=8, entries=16, rounds=6):
    """{id: (code, error, label_error)} and the codebooks, by comparing every part with every entry."""
    kept = {i: ([math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    ids = sorted(kept)
    width = len(kept[ids[0]][0]) // parts
    cut = {i: [kept[i][0][p * width:(p + 1) * width] for p in range(parts)] for i in ids}
    books = [[cut[i][p] for i in ids[:entries]] for p in range(parts)]

    def nearest(book, part):
        return min((sum((a - b)**2 for a, b in zip(entry, part)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for i in ids:
                groups.setdefault(nearest(book, cut[i][p])[1], []).append(cut[i][p])
            books[p] = [[sum(column) // len(groups[e]) for column in zip(*groups[e])] if e in groups else entry
                        for e, entry in enumerate(book)]
    found = {i: [nearest(books[p], cut[i][p]) for p in range(parts)] for i in ids}
    errors = {i: sum(square for square, _ in found[i]) for i in ids}
    by_label = {}
    for i in ids:
        by_label[kept[i][1]] = by_label.get(kept[i][1], 0) + errors[i]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{e:02x}" for _, e in found[i]), errors[i], by_label[kept[i][1]]) for i in ids}, digest


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_codes_of_all_vectors(spark, folder):
    tables = data_dir(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet")
            .select("vec_id", "embedding", "label").collect()]
    codes, digest = expected(rows)
    found = jobs.vector_code_table(spark, tables).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == codes
    assert {r.codebooks_sha256 for r in found} == {digest}


def test_tree_finds_the_nearest_entry_and_the_lower_one_in_a_tie():
    chances = np.random.default_rng(5)
    for size in (1, 2, 5, 16, 60):
        entries = chances.integers(-3, 4, (size, 3)) * 1000
        parts = chances.integers(-4, 5, (500, 3)) * 500
        squares = ((parts[:, None] - entries[None])**2).sum(axis=2)
        found, best = vector_codes.nearest_entries(entries, vector_codes.build_tree(entries), parts)
        assert (found == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()


def test_tree_skips_whole_branches():
    """Far from a branch, none of its entries is compared."""
    entries = np.array([[0], [1], [2], [1_000_000], [1_000_001], [1_000_002], [1_000_003], [1_000_004]])
    tree, compared = vector_codes.build_tree(entries), []
    squares = vector_codes._squares
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vector_codes, "_squares", lambda a, b: (compared.append(len(a)), squares(a, b))[1])
        found, _ = vector_codes.nearest_entries(entries, tree, np.full((10, 1), 1_000_002))
    assert set(found) == {5} and sum(compared) < 10 * len(entries)


def test_odd_vectors(spark):
    """Made-up rows: nulls, non-finite and huge components, other lengths, repeated rows, ids and labels."""
    v = [0.5, -0.5, 0.25, 0.0, 1.0, 2.0, -3.0, 4.0]
    rows = [(1, v, 1), (2, v, None), (2, v, None), (3, None, 1), (4, [*v[:7], None], 1), (5, [*v[:7], float("nan")], 1),
            (6, [*v[:7], float("-inf")], 1), (7, v + v, 1), (8, v[:3], 1), (9, [], 1), (None, [1e30] * 8, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "7 as error")
    codes, books = vector_codes.compress(vectors)
    found = vector_codes.with_label_error(codes).collect()
    assert books.shape == (8, 4, 1)
    assert sorted((r.id is None, r.id, bytes(r.code).hex()[:2]) for r in found) == [
        (False, 1, "00"), (False, 2, "00"), (False, 2, "00"), (True, None, "03")]
    empty, books = vector_codes.compress(vectors.limit(0))
    assert vector_codes.with_label_error(empty).count() == 0 and books.size == 0
