"""Importance resampling towards a target text collection.

A text's features are its words and pairs of neighbouring words, hashed
into buckets.  A bucket gains by how much more often the target uses it
than the source does; a text weighs as much as its features gain on
average.  Adding Gumbel noise to the weights and taking the highest sums
draws texts without replacement, with chances that follow their weights.

Texts are taken apart with Arrow kernels: words are split and numbered by a
dictionary, pairs of neighbouring numbers stand for pairs of words, and only
distinct pairs are written out and hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import map_texts, stored
from tidemark.llm.words import CHUNK_BYTES

BUCKETS = 10_000
#: What lies between words: ASCII characters that are neither digits nor letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Gains and noise are counted in thousandths.
SCALE = 1000


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Whole texts, about ``CHUNK_BYTES`` at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        limit = (ends[first - 1] if first else 0) + CHUNK_BYTES
        last = max(first + 1, int(np.searchsorted(ends, limit, side="right")))
        yield texts.slice(first, last - first)
        first = last


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every feature, sorted by text, and the number of words per text.  Null has none."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    coded, owner = words.filter(real).dictionary_encode(), owner.filter(real).to_numpy()
    at, spelled = coded.indices.to_numpy().astype(np.int64), coded.dictionary.cast(pa.binary()).to_pylist()
    single = np.array([zlib.crc32(w) for w in spelled], np.int64)
    begun = [zlib.crc32(b" ", h) for h in single.tolist()]  # a pair's checksum goes on from its first word's
    together = owner[1:] == owner[:-1]
    pairs, which = np.unique((at[:-1] * len(spelled) + at[1:])[together], return_inverse=True)
    double = np.array([zlib.crc32(spelled[b], begun[a]) for a, b in zip(
        (pairs // max(len(spelled), 1)).tolist(), (pairs % max(len(spelled), 1)).tolist(), strict=True)], np.int64)
    owners = np.concatenate([owner, owner[1:][together]])
    order = np.argsort(owners, kind="stable")
    buckets = np.concatenate([single[at], double[which]]) % BUCKETS
    return owners[order], buckets[order], np.bincount(owner, minlength=len(texts))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for texts in _slices(batch.column(0)):
            counts += np.bincount(feature_buckets(texts)[1], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket.  One row per bucket reaches the driver."""
    rows = map_texts(texts.select(F.col(text_col).cast("string")), _counted, "bucket long, n long")
    found = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in the target over that in the source."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(SCALE * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _weighed(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in _slices(batch.column(1)):
            owner, buckets, words = feature_buckets(texts)
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            sums = np.concatenate([[0], np.cumsum(gains.take(buckets))])
            features = np.diff(bounds)
            weights = np.diff(sums[bounds]) // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(done, len(texts)), pa.array(words.astype(np.int64)),
                 pa.array(features.astype(np.int64)), pa.array(weights)],
                [batch.schema.names[0], "n_words", "n_features", "weight"])
            done += len(texts)


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """Repeatable noise of a row from its id, in thousandths, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(share)))


def ranked(scored: DataFrame, candidate: Column, percent: int, id_col: str = "doc_id") -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the highest scores among the candidates, null for rows not drawn.

    ``percent`` of the candidates are drawn, rounded down.  Rows are counted
    per score first; a row's rank is the number of candidates with a higher
    score plus its place among those with the same one.  So no task sorts
    more than the rows of one score, and noise spreads these thinly.
    """
    counts = scored.where(candidate).groupBy("score").agg(F.count("*").alias("same"))
    # Scores are whole thousandths of bounded logarithms, so this table stays small at any number of rows.
    above = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    total = counts.agg(F.sum("same")).scalar()
    places = counts.select("score", F.coalesce(F.sum("same").over(above), F.lit(0)).alias("higher"),
                           F.floor(F.coalesce(total, F.lit(0)) * percent / 100).alias("drawn")).where("higher < drawn")
    rows = scored.withColumn("candidate", candidate).join(places, "score", "left")
    in_reach = F.col("candidate") & F.col("higher").isNotNull()
    ties = Window.partitionBy("score").orderBy(F.col(id_col).asc_nulls_last(), *[c for c in scored.columns if c != id_col])
    first = (rows.where(in_reach).withColumn("rank", F.col("higher") + F.row_number().over(ties))
             .withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank"))))
    rest = rows.where(~F.coalesce(in_reach, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return first.unionByName(rest).select(*scored.columns, "rank")


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Per row of ``documents``: its id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` if drawn.

    ``percent`` of the documents with at least ``least_words`` words are
    drawn, those that resemble ``target`` with the better chance.  Texts are
    read whole.  Null and empty texts have no features, weigh 0 and are never
    drawn (if ``least_words`` is above 0).  Repeated rows draw the same noise
    and follow each other; rows without an id share theirs.  Ties go to the
    smaller id.  Other columns are not read.  An empty target makes rare
    words gain; an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(documents, text_col), bucket_counts(target, target_text_col))
    rows = documents.select(id_col, F.col(text_col).cast("string").alias("text"))
    weighed = map_texts(rows, lambda batches: _weighed(batches, gains),
                        f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, "
                        "n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(id_col), seed)), "scored")
    return ranked(scored, F.col("n_words") >= least_words, percent, id_col)
