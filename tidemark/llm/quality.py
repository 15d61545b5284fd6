"""Text quality scores from a factorisation machine.

Features are hashed words with their shares of the text, structure
statistics and numeric metadata, the latter two as one-hot bins.  Every
feature has a weight and a short vector, and every pair of features
interacts by the product of their vectors.  The sum over all pairs equals
half the difference of a squared sum and a sum of squares, so scoring is
linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import map_texts
from tidemark.llm.words import ALPHANUMERIC, as_bytes, text_of_word, word_chunks

WORD_BUCKETS, RANK = 1 << 16, 8
#: Bound of the labelled sample that the machine is fitted on.
SAMPLE_ROWS = 10_000
BINS, EPOCHS, BATCH, RATE, PENALTY = 12, 12, 128, 0.1, 1e-5
#: Byte classes whose shares describe a text's structure.
_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,;:'\"-", "!?", "|#*$%&<>{}[]()=+/\\^~@_`"]


class Machine(NamedTuple):
    edges: np.ndarray    # bin edges per statistic
    bias: float
    weights: np.ndarray  # per feature
    vectors: np.ndarray  # per feature, RANK long


def _class_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for i, characters in enumerate(_CLASSES, 1):
        table[list(characters.encode())] = i
    table[128:] = len(_CLASSES) + 1
    return table


_CLASS_OF = _class_table()


def _described(texts: list[bytes | None], metadata: np.ndarray) -> Iterator[tuple[int, np.ndarray, tuple]]:
    """Per run of texts: its first index, their statistics, and their words as (text, bucket, share)."""
    width = len(_CLASSES) + 2
    for chunk in word_chunks(texts, ALPHANUMERIC):
        n = len(chunk.offsets) - 1
        part = [t or b"" for t in texts[chunk.first:chunk.first + n]]
        sizes, words = np.array([len(t) for t in part]), np.diff(chunk.offsets)
        classes = _CLASS_OF[np.frombuffer(b"".join(part), np.uint8)] + width * np.repeat(np.arange(n), sizes)
        shares = np.bincount(classes, minlength=n * width).reshape(n, width) / np.maximum(sizes, 1)[:, None]
        keys, counts = np.unique(text_of_word(chunk.offsets) * WORD_BUCKETS
                                 + (chunk.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
        owner = keys // WORD_BUCKETS
        distinct = np.bincount(owner, minlength=n) / np.maximum(words, 1)
        stutters = text_of_word(chunk.offsets)[1:][chunk.hashes[1:] == chunk.hashes[:-1]]
        stuttered = np.bincount(stutters, minlength=n) / np.maximum(words, 1)
        statistics = np.column_stack([shares, np.log1p(sizes), np.log1p(words), sizes / (words + 1), distinct, stuttered,
                                      metadata[chunk.first:chunk.first + n]])
        yield chunk.first, statistics, (owner, keys % WORD_BUCKETS, counts / np.maximum(words, 1)[owner])


def _metadata(batch: pa.RecordBatch) -> np.ndarray:
    """Numeric metadata columns, after the first two of the batch; null becomes -1."""
    columns = [np.nan_to_num(c.to_numpy(zero_copy_only=False).astype(float), nan=-1) for c in batch.columns[2:]]
    return np.column_stack(columns) if columns else np.zeros((batch.num_rows, 0))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, statistics, (owner, bucket, share) in _described(as_bytes(batch.column(1)), _metadata(batch)):
            bounds = np.searchsorted(owner, np.arange(len(statistics) + 1))
            lists = [[values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)] for values in (bucket, share)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(statistics)), pa.array(list(statistics), pa.list_(pa.float64())),
                 pa.array(lists[0], pa.list_(pa.int32())), pa.array(lists[1], pa.list_(pa.float32()))],
                ["label", "statistics", "at", "share"])


def _rows(edges: np.ndarray, statistics: np.ndarray, words: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features sorted by text: (text, feature, value).  Bins come after the word buckets."""
    n, fields = statistics.shape
    bins = np.column_stack([np.searchsorted(edges[j], statistics[:, j]) for j in range(fields)])
    at = WORD_BUCKETS + bins + np.arange(fields) * (BINS + 1)
    owner = np.concatenate([np.repeat(np.arange(n), fields), words[0]])
    order = np.argsort(owner, kind="stable")
    return owner[order], np.concatenate([at.ravel(), words[1]])[order], np.concatenate(
        [np.full(at.size, fields**-0.5), np.sqrt(words[2])])[order]


def _raw_scores(machine: Machine, n: int, owner: np.ndarray, at: np.ndarray, x: np.ndarray):
    """Scores before the logistic function, and the summed vectors of each text."""
    starts = np.searchsorted(owner, np.arange(n))
    weighted = machine.vectors[at] * x[:, None]
    sums = np.add.reduceat(weighted, starts, axis=0)
    squares = np.add.reduceat((weighted**2).sum(axis=1), starts)
    linear = np.add.reduceat(machine.weights[at] * x, starts)
    return machine.bias + linear + ((sums**2).sum(axis=1) - squares) / 2, sums


def learn_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "label",
                  metadata: tuple[str, ...] = ()) -> Machine | None:
    """A machine from at most ``SAMPLE_ROWS`` labelled texts (0 or 1), or None if there are none."""
    sample = (labelled.select(F.col(label_col).cast("double").alias("label"), F.col(text_col).cast("string"),
                              *[F.col(c).cast("double") for c in metadata])
              .where("label in (0, 1)").limit(SAMPLE_ROWS)
              .transform(map_texts, _sampled, "label double, statistics array<double>, at array<int>, share array<float>")
              .toArrow())
    if not sample.num_rows:
        return None
    statistics = np.stack([s.values.to_numpy() for s in sample["statistics"]])
    labels = sample["label"].to_numpy()
    edges = np.quantile(statistics, np.linspace(0, 1, BINS + 1)[1:], axis=0).T
    chances = np.random.default_rng(3)
    size = WORD_BUCKETS + statistics.shape[1] * (BINS + 1)
    vectors = chances.normal(0, 0.02, (size, RANK))
    share = np.clip(labels.mean(), 0.01, 0.99)
    machine = Machine(edges, float(np.log(share / (1 - share))), np.zeros(size), vectors)
    seen_w, seen_v = np.full(size, 1e-6), np.full((size, RANK), 1e-6)
    at_lists = [a.values.to_numpy() for a in sample["at"]]
    share_lists = [s.values.to_numpy() for s in sample["share"]]
    for _ in range(EPOCHS):
        order = chances.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            part = order[start:start + BATCH]
            words = (np.repeat(np.arange(len(part)), [len(at_lists[i]) for i in part]),
                     np.concatenate([at_lists[i] for i in part]), np.concatenate([share_lists[i] for i in part]))
            owner, at, x = _rows(edges, statistics[part], words)
            raw, sums = _raw_scores(machine, len(part), owner, at, x)
            error = (1 / (1 + np.exp(-raw)) - labels[part])[owner] / len(part)
            used, own = np.unique(at, return_inverse=True)
            slope_w, slope_v = np.zeros(len(used)), np.zeros((len(used), RANK))
            np.add.at(slope_w, own, error * x)
            np.add.at(slope_v, own, (error * x)[:, None] * (sums[owner] - vectors[at] * x[:, None]))
            slope_w += PENALTY * machine.weights[used]
            slope_v += PENALTY * vectors[used]
            seen_w[used] += slope_w**2
            seen_v[used] += slope_v**2
            machine.weights[used] -= RATE * slope_w / np.sqrt(seen_w[used])
            vectors[used] -= RATE * slope_v / np.sqrt(seen_v[used])
    return machine._replace(weights=machine.weights.astype(np.float32), vectors=vectors.astype(np.float32))


def score_quality(documents: DataFrame, machine: Machine | None, id_col: str = "doc_id", text_col: str = "text",
                  metadata: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``documents``: its id and ``score``, the chance from 0 to 1 that its label is 1.

    Null texts score like empty ones.  Without a machine every score is 0.5.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(machine)  # a few megabytes, whatever the input

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shipped.value
        for batch in batches:
            for first, statistics, words in _described(as_bytes(batch.column(1)), _metadata(batch)):
                scores = np.full(len(statistics), 0.5)
                if machine:
                    raw, _ = _raw_scores(machine, len(statistics), *_rows(machine.edges, statistics, words))
                    scores = 1 / (1 + np.exp(-np.clip(raw, -50, 50)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(scores)), pa.array(scores, pa.float64())], [id_col, "score"])

    rows = documents.select(id_col, F.col(text_col).cast("string").alias("text"),
                            *[F.col(c).cast("double") for c in metadata])
    return rows.transform(map_texts, run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, score double")
