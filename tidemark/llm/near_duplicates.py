"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is its set of distinct word shingles.  Two permutations make
its whole MinHash signature: the first scatters the shingles over the
positions 0 .. 2**32 - 1, the second, shifted circularly by k, gives
coordinate k.  Documents that agree in a band of coordinates become
candidates, and links are confirmed on the full sets.

Nothing is quadratic in a group of copies: equal sets are one node from the
start, bands with the same members are checked once, large bands are split
into blocks of bounded size, and tasks return a spanning forest of the links
they find, not the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.store import map_texts, row_key, stored, without_rows
from tidemark.llm.words import NOT_SPACE, as_bytes, gram_hashes, mix, word_chunks

SHINGLE_WORDS = 5
#: Least Jaccard similarity of linked documents, in percent, unless the caller names another.
SIMILARITY_PERCENT = 85
#: A pair at the similarity 0.85 escapes all 24 bands of 4 coordinates with probability 2e-8, one at 0.8 with 3e-6.
BANDS, BAND_ROWS = 24, 4
#: Most shingles and documents of one block; a task compares two blocks at a time.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1_000_000, 1_000
_SLICE = 1 << 14


def _permute(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit values."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def circulant_signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates of a non-empty set of 64-bit shingle hashes."""
    positions = _permute(shingles.astype(np.uint32) ^ np.uint32(0x5BD1E995))
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    least = [_permute(positions[i:i + _SLICE] + shifts).min(axis=1) for i in range(0, len(positions), _SLICE)]
    return np.min(least, axis=0)


def _band_keys(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingle hashes, sorted; fewer words than ``size`` make one shingle, none make none."""
    return np.unique(gram_hashes(words, min(size, len(words)))) if len(words) else np.zeros(0, np.uint64)


def _shingle_sets(texts: list[bytes | None]) -> Iterator[tuple[int, list[np.ndarray]]]:
    for chunk in word_chunks(texts, NOT_SPACE):
        yield chunk.first, [shingle_set(chunk.hashes[a:b], SHINGLE_WORDS)
                            for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:], strict=True)]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text the size of its set, a digest of it and its band keys."""
    for batch in batches:
        for first, sets in _shingle_sets(as_bytes(batch.column("text"))):
            bands = [_band_keys(circulant_signature(s, BANDS * BAND_ROWS)).view(np.int64) if len(s) else None
                     for s in sets]
            # Sums over two mixes of the shingles stand for the set, whatever its order.
            digests = [[int(mix(s ^ np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                       for seed in (11, 12)]
            yield pa.RecordBatch.from_arrays([
                *batch.drop_columns(["text"]).slice(first, len(sets)).columns,
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests[0], pa.int64()), pa.array(digests[1], pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
            ], names=["id", "key_a", "key_b", "n_shingles", "digest_a", "digest_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in _shingle_sets(as_bytes(batch.column("text"))):
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").slice(first, len(sets)),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["row", "shingles"])


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of sets without repeated values."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    found = np.diag(sizes).astype(np.float32)
    columns = int(column.max()) + 1 if len(column) else 0
    width = min(columns, max(1, (1 << 23) // len(sets)))
    for start in range(0, columns, width or 1):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        found += part @ part.T * (1 - np.eye(len(sets), dtype=np.float32))
    return found


def _forest(links: np.ndarray) -> Iterator[tuple[int, int]]:
    """(member, first member) of each component of a boolean link matrix."""
    left = np.ones(len(links), bool)
    for start in range(len(links)):
        if left[start]:
            reached, front = np.zeros(len(links), bool), np.array([start])
            reached[start] = True
            while len(front):
                front = np.flatnonzero(links[front].any(axis=0) & ~reached)
                reached[front] = True
            left &= ~reached
            yield from ((int(i), start) for i in np.flatnonzero(reached) if i != start)


def _confirmed(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found_a, found_b = [], []
        for k in range(batch.num_rows):
            members = batch.column(0)[k].values
            rows = members.field("row").to_numpy()
            lists = members.field("shingles")
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            sets = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            sizes = np.array([len(s) for s in sets])
            both = intersection_sizes(sets).astype(np.int64)
            links = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
            for i, j in _forest(links):
                found_a.append(rows[i])
                found_b.append(rows[j])
        yield pa.RecordBatch.from_arrays([pa.array(found_a, pa.int64()), pa.array(found_b, pa.int64())], ["a", "b"])


def _links(texts: DataFrame, profiles: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (``a``, ``b``) between nodes, enough of them to connect what is connected.

    Only the texts that share a band with another are read again for their full sets.
    """
    kept = profiles.join(nodes, "row", "left_semi")
    bands = stored(kept.select("row", "n_shingles", F.explode("bands").alias("band")), "bands")
    groups = (
        bands.groupBy("band").agg(
            F.count("*").alias("n"), F.sum("n_shingles").alias("total"),
            F.bit_xor(F.xxhash64("row")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "row")).alias("y"))
        .where("n > 1")
        .groupBy("n", "total", "x", "y").agg(F.min("band").alias("band"))
        .select("band", F.greatest(F.ceil(F.col("n") / BLOCK_DOCUMENTS),
                                   F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int").alias("blocks")))
    members = stored(
        bands.join(groups, "band")
        .withColumn("own", F.pmod(F.xxhash64("row", F.lit(2)), "blocks").cast("int"))
        .withColumn("other", F.explode(F.expr(
            "if(blocks = 1, array(0), filter(sequence(0, blocks - 1), i -> i != own))")))
        .select("row", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")), "members")
    candidates = profiles.select("row", "key_a", "key_b").join(members, "row", "left_semi")
    sets = stored(
        texts.select("key_a", "key_b", "text").join(candidates, ["key_a", "key_b"]).select("row", "text")
        .transform(map_texts, _sets, "row long, shingles array<long>").dropDuplicates(["row"]), "sets")
    compared = (
        members.join(sets, "row")
        .groupBy("band", "i", "j").agg(F.collect_list(F.struct("row", "shingles")).alias("members"))
        .select("members"))
    return compared.transform(map_texts, partial(_confirmed, percent), "a long, b long")


def _grouped(documents: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """Per row of ``documents``: ``id``, its two row keys, ``n_shingles``, ``component_id`` and ``kept``.

    ``original_a`` and ``original_b`` are the row keys of the group's kept row.  One row of a group is kept: the first by id, null ids last, then by row key and generated row number.
    """
    text = F.col(text_col).cast("string")
    rows = documents.select(F.col(id_col).cast("long").alias("id"), *row_key(F.col(id_col), text), text.alias("text"))
    profiles = stored(
        rows.transform(map_texts, _profiles, "id long, key_a long, key_b long, n_shingles long, digest_a long, digest_b long, "
                                   "bands array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "profiles")
    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = stored(
        profiles.where("n_shingles > 0").groupBy(*digest)
        .agg(F.min("row").alias("row"), F.min(F.struct(F.isnull("id").alias("no_id"), "id", "key_a", "key_b", "row"))
             .alias("first")), "classes")
    components = connected_components(_links(rows, profiles, classes.select("row"), percent))
    labelled = classes.join(components, classes["row"] == components["node"], "left").select(
        *digest, "first", F.coalesce("component", "row").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("least"))
    named = labelled.join(smallest, "component").select(
        *digest, F.col("least.id").alias("component_id"), F.col("least.row").alias("kept_row"),
        F.col("least.key_a").alias("original_a"), F.col("least.key_b").alias("original_b"))
    return (
        profiles.select("id", "key_a", "key_b", "row", *digest).join(named, digest, "left")
        .select("id", "key_a", "key_b", "n_shingles", "original_a", "original_b",
                F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
                ((F.col("n_shingles") == 0) | (F.col("row") == F.col("kept_row"))).alias("kept")))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Sets are similar from a Jaccard similarity of ``percent`` on.  Far below
    80, more and more similar pairs share no band and are missed.
    Returns per row of ``documents``: the id under its own name,
    ``n_shingles`` (size of its set), ``component_id`` (smallest id that it
    reaches, its own included) and ``kept`` (true for one row of each group,
    which has that id).
    Null, empty and blank texts have no shingles and are linked with
    nothing.  Repeated rows each get a row.  A null id never becomes a
    ``component_id`` unless the group has no other.  An empty table gives
    an empty result.
    """
    return _grouped(documents, id_col, text_col, percent).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", "kept")


def copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Row keys of the documents that ``without_near_duplicates`` drops, and those of the one kept for each.

    Columns ``key_a``, ``key_b``, ``original_a`` and ``original_b``.  Repeated rows share their keys and are left out.
    """
    dropped = _grouped(documents, id_col, text_col, percent).where("not kept")
    return dropped.select("key_a", "key_b", "original_a", "original_b").where(
        "key_a != original_a or key_b != original_b").dropDuplicates(["key_a", "key_b"])


def without_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``documents`` with one row of each group, one with the smallest id.

    Another text under the id of a dropped document stays, and so do all
    rows without shingles.
    """
    keys = ["key_a", "key_b"]
    rejected = stored(
        _grouped(documents, id_col, text_col, percent).groupBy(*keys)
        .agg(F.max("kept").alias("once"), F.min("kept").alias("each")).where("not each").drop("each"), "rejected")
    left = without_rows(documents, rejected.select(*keys), id_col, text_col)
    repeated = rejected.where("once").select(*keys)
    if repeated.isEmpty():
        return left
    # Copies of a kept row share its key, so all of them were rejected and one is put back.
    rows = documents.select(F.struct("*").alias("row"), *row_key(F.col(id_col), F.col(text_col).cast("string")))
    once = rows.join(repeated, keys, "left_semi").dropDuplicates(keys).select("row.*")
    return left.union(once)
