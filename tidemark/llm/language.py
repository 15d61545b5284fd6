"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams.  Document
frequencies count every text given for learning.  The weights are learned
with follow-the-regularised-leader steps, whose elastic-net penalty leaves
most of them zero, on a balanced sample.  Every language is learned, however
many there are: a language has weights only for n-grams that its own texts in
the sample hold, and only those other than zero are kept.  A temperature fitted
on held-back rows of the sample calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import map_texts, row_key, without_rows
from tidemark.llm.words import as_bytes, mix

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: The weights are learned from about so many rows in all.  A language gives at most ``MOST_ROWS`` of them, and at least
#: ``LEAST_ROWS`` (or all it has), so that none is missed where there are very many.
SAMPLE_ROWS, MOST_ROWS, LEAST_ROWS = 6_000, 1_500, 20
EPOCHS, ALPHA, BETA, L1, L2 = 3, 0.5, 1.0, 0.02, 0.05
#: Term frequencies are shares of a text's n-grams; this brings them to the order of one.
SCALE = 30.0
UNKNOWN = "und"
_CHUNK = 1 << 19


class Cells(NamedTuple):
    """The pairs of a feature and a language that have a weight.  The last feature is the intercept."""

    begins: np.ndarray  # where each feature's pairs begin, and where the last one's end
    labels: np.ndarray  # the language of each pair

    def of(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of all pairs of ``features``, and how many each feature has."""
        sizes = self.begins[features + 1] - self.begins[features]
        ends = np.cumsum(sizes)
        return np.arange(ends[-1]) + np.repeat(self.begins[features] - ends + sizes, sizes), sizes


class LanguageModel(NamedTuple):
    languages: list[str]
    cells: Cells
    weights: np.ndarray  # per pair, inverse document frequency included
    temperature: float

    def scores(self, features: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Raw score of each language for a text with these features."""
        at, sizes = self.cells.of(features)
        return np.bincount(self.cells.labels[at], np.repeat(x, sizes) * self.weights[at], len(self.languages))


@lru_cache(1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _buckets(texts: list[bytes | None]) -> Iterator[tuple[int, list[np.ndarray], list[np.ndarray], np.ndarray]]:
    """Per run of texts: its first index, and for each n-gram order the buckets and where each text's begin;
    then the number of letters of each text.  What is no letter counts as a blank."""
    first = 0
    while first < len(texts):
        last, size, parts = first, 0, []
        while last < len(texts) and (last == first or size < _CHUNK):
            parts.append((texts[last] or b"").decode("utf-8", "replace").lower())
            size += len(parts[-1])
            last += 1
        points = np.frombuffer(" ".join([*parts, "  "]).encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[points]
        codes = np.where(letter, points, np.uint32(32)).astype(np.uint64)
        starts = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
        letters = np.diff(np.concatenate([[0], np.cumsum(letter)])[starts])
        grams, total = [], np.zeros(len(codes), np.uint64)
        for order in ORDERS:
            shifted = codes[order - 1:]
            total = total[:len(shifted)] * np.uint64(0x110001) + shifted
            grams.append((mix(total + np.uint64(order)) % np.uint64(BUCKETS)).astype(np.int32)[:starts[-1]])
        yield first, grams, starts, letters
        first = last


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each bucket; the last row counts all texts."""
    counts = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for _, grams, starts, letters in _buckets(as_bytes(batch.column(0))):
            for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
                if letters[i]:
                    present = np.zeros(BUCKETS + 1, bool)
                    present[-1] = True
                    for g in grams:
                        present[g[a:b]] = True
                    counts += present
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(counts[at])], ["bucket", "n"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, grams, starts, letters in _buckets(as_bytes(batch.column(1))):
            found = [np.unique(np.concatenate([g[a:b] for g in grams]), return_counts=True)
                     for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(letters)),
                pa.array([f[0] for f in found], pa.list_(pa.int32())),
                pa.array([(f[1] / f[1].sum()).astype(np.float32) for f in found], pa.list_(pa.float32())),
            ], ["lang", "at", "share"]).filter(pa.array(letters > 0))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class _Rows:
    """The sample's features, weighted one row at a time to save memory.  The last feature is the intercept."""

    def __init__(self, sample: pa.Table, inverse: np.ndarray):
        lists = [sample[name].combine_chunks() for name in ("at", "share")]
        self.at, self.share = (x.values.to_numpy() for x in lists)
        self.offsets, self.inverse = lists[0].offsets.to_numpy(), inverse

    def features(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.offsets[i], self.offsets[i + 1])
        at = self.at[part]
        return np.append(at, BUCKETS), np.append(SCALE * self.share[part] * self.inverse[at], 1.0)


def _cells(rows: _Rows, chosen: np.ndarray, labels: np.ndarray, n_labels: int) -> Cells:
    """A pair for every feature that the ``chosen`` rows of a language hold."""
    by_label = chosen[np.argsort(labels[chosen], kind="stable")]
    features = []
    for own in np.split(by_label, np.cumsum(np.bincount(labels[chosen], minlength=n_labels))[:-1]):
        held = np.zeros(BUCKETS + 1, bool)
        held[-1] = True
        for i in own:
            held[rows.features(i)[0]] = True
        features.append(np.flatnonzero(held).astype(np.int32))
    pairs = np.concatenate(features)
    owners = np.repeat(np.arange(n_labels, dtype=np.int32), [len(f) for f in features])
    begins = np.concatenate([[0], np.cumsum(np.bincount(pairs, minlength=BUCKETS + 1))])
    return Cells(begins, owners[np.argsort(pairs, kind="stable")])


def _fit(rows: _Rows, chosen: np.ndarray, labels: np.ndarray, n_labels: int, cells: Cells) -> np.ndarray:
    """FTRL-proximal weights of all ``cells``, learned from the ``chosen`` rows."""
    z, n = np.zeros((2, len(cells.labels)))

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(5)
    for _ in range(EPOCHS):
        for i in order.permutation(chosen):
            features, x = rows.features(i)
            at, sizes = cells.of(features)
            w, x, owners = weights(at), np.repeat(x, sizes), cells.labels[at]
            error = _softmax(np.bincount(owners, x * w, n_labels))
            error[labels[i]] -= 1
            gradient = x * error[owners]
            squares = gradient**2
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / ALPHA * w
            n[at] += squares
    return weights(slice(None))


def _rows_per_language(sizes: np.ndarray) -> int:
    """How many rows each language may give, so that the sample keeps to its bounds."""
    return next(most for most in range(MOST_ROWS, 0, -1)
                if most == LEAST_ROWS or np.minimum(sizes, most).sum() <= SAMPLE_ROWS)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """A model from texts with known languages, or None if there are none.

    Rows without a language or without a letter teach nothing.  Repeated rows
    count as often as they occur, and long texts as a whole.
    """
    known = labelled.select(F.col(lang_col).cast("string").alias("lang"),
                            F.col(text_col).cast("string").alias("text")).where("lang is not null and text is not null")
    counted = known.select("text").transform(map_texts, _frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    frequency = np.zeros(BUCKETS + 1)
    for bucket, n in counted.collect():  # at most one row per bucket
        frequency[bucket] = n
    sizes = known.groupBy("lang").agg(F.count("*").alias("n")).toArrow()  # one row per language, as in the model
    if not sizes.num_rows:
        return None
    # A random share of a language's rows estimates a rank within it, without gathering the rows of a language.
    sample = (known.join(known.sparkSession.createDataFrame(sizes), "lang")
              .where(F.rand(7) * F.col("n") <= _rows_per_language(sizes["n"].to_numpy())).select("lang", "text")
              .transform(map_texts, _features, "lang string, at array<int>, share array<float>").toArrow())
    if not sample.num_rows:
        return None
    inverse = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    languages = sorted(set(sample["lang"].to_pylist()))
    numbers = {name: i for i, name in enumerate(languages)}
    labels = np.array([numbers[x] for x in sample["lang"].to_pylist()])
    rows = _Rows(sample, inverse)
    # Every fifth row of a language is held back, so that each language keeps some to learn from.
    order, sizes = np.argsort(labels, kind="stable"), np.bincount(labels)
    held_back = np.zeros(len(labels), bool)
    held_back[order] = (np.arange(len(labels)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) % 5 == 4
    learned = np.flatnonzero(~held_back)
    cells = _cells(rows, learned, labels, len(languages))
    model = LanguageModel(languages, cells, _fit(rows, learned, labels, len(languages), cells), 1.0)
    temperatures = np.geomspace(0.1, 10, 41)
    loss = np.zeros(len(temperatures))
    for i in np.flatnonzero(held_back):
        loss -= np.log(_softmax(model.scores(*rows.features(i)) / temperatures[:, None])[:, labels[i]] + 1e-12)
    temperature = float(temperatures[loss.argmin()]) if held_back.any() else 1.0
    used = np.flatnonzero(model.weights)
    features = np.repeat(np.arange(BUCKETS + 1), np.diff(cells.begins))[used]
    scaled = model.weights[used] * np.append(SCALE * inverse, 1.0)[features]
    return LanguageModel(languages, Cells(np.searchsorted(features, np.arange(BUCKETS + 2)), cells.labels[used]),
                         scaled.astype(np.float32), temperature)


def without_unknown_languages(documents: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """``documents`` without those whose language cannot be told.  Each row is judged by its own text."""
    text = F.col(text_col).cast("string")
    keyed = documents.select(F.struct(*row_key(F.col(id_col), text)).alias("row"), text.alias("text"))
    unknown = identify_languages(keyed, model, "row").where(F.col("lang_pred") == UNKNOWN).select("row.*").distinct()
    return without_rows(documents, unknown, id_col, text_col)


def identify_languages(documents: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per row of ``documents``: its id, ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter gets ``und`` and the score 0, as
    does every text without a model.  Repeated rows are judged alike, each by
    its whole text.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)  # no larger than the sample it was learned from

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        for batch in batches:
            for first, grams, starts, letters in _buckets(as_bytes(batch.column(1))):
                names, scores = np.full(len(letters), UNKNOWN, object), np.zeros(len(letters))
                for i in np.flatnonzero(letters) if model else ():
                    counts = sum(np.bincount(g[starts[i]:starts[i + 1]], minlength=BUCKETS + 1) for g in grams)
                    total, counts[-1] = counts.sum(), 1
                    features = np.flatnonzero(counts)
                    x = np.append(counts[features[:-1]] / total, 1.0)
                    chances = _softmax(model.scores(features, x) / model.temperature)
                    names[i], scores[i] = model.languages[chances.argmax()], chances.max()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(letters)), pa.array(names, pa.string()), pa.array(scores)],
                    [id_col, "lang_pred", "score"])

    rows = documents.select(id_col, F.col(text_col).cast("string").alias("text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.transform(map_texts, run, f"`{id_col}` {kind}, lang_pred string, score double")
