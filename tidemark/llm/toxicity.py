"""Toxicity scores by multiple-instance learning: a text is toxic if any of its sentences is.

Labels say which texts are toxic, not where.  Every sentence gets a chance
from the words and word beginnings in it, and the noisy-or of these chances
is the chance of the text: one minus the product of all sentences being
clean.  Fitting that to the text labels puts the blame on the sentences
that toxic texts share and clean texts lack, so the same model also points
to the offending sentences.  Only sentences with a telling word can be toxic;
otherwise the small doubts about each would add up in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import map_texts
from tidemark.llm.words import ALPHANUMERIC, CHUNK_BYTES, as_bytes, byte_set, word_spans

BUCKETS = 1 << 18
#: Inflected forms share their first bytes.
STEM_BYTES = 6
#: Longer sentences count as several, so that text without full stops is not one sentence.
SENTENCE_WORDS = 40
#: Bound of the labelled sample that the detector is fitted on.
SAMPLE_ROWS = 10_000
#: A word can only speak for toxicity if it is in this many toxic texts, and this far above chance.
LEAST_TEXTS, DEVIATIONS = 4, 6.0
STEPS, RATE, PENALTY = 300, 0.1, 3e-4
#: Sentences are reported from this chance on.
OFFENDING = 0.5

_NO_END = byte_set(".!?\n")


class Detector(NamedTuple):
    bias: float
    weights: np.ndarray  # per bucket; 0 if its words tell nothing


class Sentences(NamedTuple):
    """Sentences of the texts ``first .. first + texts - 1``, in order."""

    first: int
    texts: int
    owner: np.ndarray   # text of each sentence
    start: np.ndarray   # byte span in its text, from the first word to the end of the last
    end: np.ndarray
    at: np.ndarray      # distinct (sentence, bucket) pairs: the sentence
    bucket: np.ndarray  # and the bucket


def _parts(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts of about ``CHUNK_BYTES``."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text or b"") > CHUNK_BYTES:
            yield first, [t or b"" for t in texts[first:i]]
            first, size = i, 0
        size += len(text or b"")
    if first < len(texts):
        yield first, [t or b"" for t in texts[first:]]


def sentences(texts: list[bytes | None]) -> Iterator[Sentences]:
    """Sentences of ``texts`` and the hashed features in each.  Null has none."""
    for first, part in _parts(texts):
        spans = word_spans(part, ALPHANUMERIC)
        stops = np.flatnonzero(~_NO_END[spans.data])
        between = np.searchsorted(stops, spans.starts)
        begins = np.flatnonzero(np.diff(between, prepend=-1))
        place = np.arange(len(between)) - np.repeat(begins, np.diff(np.append(begins, len(between))))
        begins = np.flatnonzero(place % SENTENCE_WORDS == 0)
        sentence = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(between))))
        text_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in part])])
        owner = np.searchsorted(text_starts, spans.starts[begins], side="right") - 1
        lasts = np.append(begins[1:], len(between)) - 1 if len(begins) else begins
        whole = spans.hashes(spans.ends) % np.uint64(BUCKETS)
        stems = spans.hashes(np.minimum(spans.ends, spans.starts + STEM_BYTES), salt=1) % np.uint64(BUCKETS)
        pairs = np.unique(np.concatenate([sentence, sentence]) * BUCKETS
                          + np.concatenate([whole, stems]).astype(np.int64))
        yield Sentences(first, len(part), owner, spans.starts[begins] - text_starts[owner],
                        spans.ends[lasts] - text_starts[owner], pairs // BUCKETS, pairs % BUCKETS)


def _log_clean(bias: float, weights: np.ndarray, at: np.ndarray, bucket: np.ndarray, count: int) -> np.ndarray:
    """Logarithm of each sentence's chance of being clean."""
    return -np.logaddexp(0, bias + np.bincount(at, weights[bucket], count))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts as the features of all their sentences, each with the sentence's number in its text."""
    for batch in batches:
        for found in sentences(as_bytes(batch.column(1))):
            text = found.owner[found.at]
            bounds = np.searchsorted(text, np.arange(found.texts + 1))
            number = found.at - np.searchsorted(found.owner, found.owner)[found.at]
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))
                     for values in (number, found.bucket)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(found.first, found.texts), *lists],
                                             ["label", "at", "bucket"])


def learn_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> Detector | None:
    """A detector from at most ``SAMPLE_ROWS`` labelled texts (0 or 1), or None if there are none.

    Rows with another label are left out; repeated rows count as often as they occur.
    """
    sample = (labelled.select(F.col(label_col).cast("double").alias("label"), F.col(text_col).cast("string"))
              .where("label in (0, 1)").limit(SAMPLE_ROWS)
              .transform(map_texts, _sampled, "label double, at array<int>, bucket array<int>").toArrow())
    if not sample.num_rows:
        return None
    labels = sample["label"].to_numpy()
    ats = [a.values.to_numpy() for a in sample["at"]]
    buckets = [b.values.to_numpy() for b in sample["bucket"]]
    counts = np.array([a[-1] + 1 if len(a) else 0 for a in ats])
    chosen = _telling(labels, buckets)
    kept = [chosen[b] for b in buckets]
    offsets = np.concatenate([[0], np.cumsum(counts)])
    suspects, at = np.unique(np.concatenate([a[k] + o for a, k, o in zip(ats, kept, offsets, strict=False)]),
                             return_inverse=True)
    owner = np.repeat(np.arange(len(labels)), counts)[suspects]
    return _fit(labels, owner, at, np.concatenate([b[k] for b, k in zip(buckets, kept, strict=True)]))


def _telling(labels: np.ndarray, buckets: list[np.ndarray]) -> np.ndarray:
    """Buckets found in clearly more of the toxic texts than chance would put there."""
    texts, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for label, bucket in zip(labels, buckets, strict=True):
        present = np.unique(bucket)
        texts[present] += 1
        toxic[present] += label
    share = labels.mean()
    spread = np.sqrt(texts * share * (1 - share))
    return (toxic >= LEAST_TEXTS) & (toxic - texts * share > DEVIATIONS * spread)


def _fit(labels: np.ndarray, owner: np.ndarray, at: np.ndarray, bucket: np.ndarray) -> Detector:
    """Bias and weights that explain the text labels best, by Adam over the whole sample.

    ``owner`` is the text of each sentence; ``at`` and ``bucket`` say which sentence has which words.
    """
    used, own = np.unique(bucket, return_inverse=True)
    values = np.append(np.zeros(len(used)), -3.0)  # the bias comes last
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for i in range(1, STEPS + 1):
        clean = _log_clean(values[-1], values, at, own, len(owner))
        all_clean = np.exp(np.bincount(owner, clean, len(labels)))
        blame = np.where(labels == 1, -all_clean / np.maximum(1 - all_clean, 1e-9), 1.0)
        error = -np.expm1(clean) * blame[owner] / len(labels)
        slope = np.append(np.bincount(own, error[at], len(used)) + PENALTY * values[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values -= RATE * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = values[:-1]
    return Detector(float(values[-1]), weights)


def _scored(batches: Iterator[pa.RecordBatch], detector: Detector | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_bytes(batch.column(1))
        for found in sentences(texts):
            scores, offending = np.full(found.texts, 0.5), [[] for _ in range(found.texts)]
            if detector:
                telling = detector.weights[found.bucket] != 0
                suspects, at = np.unique(found.at[telling], return_inverse=True)
                clean = _log_clean(*detector, at, found.bucket[telling], len(suspects))
                scores = np.clip(-np.expm1(np.bincount(found.owner[suspects], clean, found.texts)), 0, 1)
                for s, toxic in zip(suspects, -np.expm1(clean), strict=True):
                    if toxic >= OFFENDING:
                        text = texts[found.first + found.owner[s]][found.start[s]:found.end[s]]
                        offending[found.owner[s]].append({"sentence": text.decode("utf-8", "replace"), "score": toxic})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(found.first, found.texts), pa.array(scores, pa.float64()),
                 pa.array(offending, pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())])))],
                [batch.schema.names[0], "score", "offending"])


def score_toxicity(documents: DataFrame, detector: Detector | None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per row of ``documents``: its id, ``score`` and the ``offending`` sentences, each with its own score.

    ``score`` is the chance from 0 to 1 that the text is toxic.  Texts are
    read whole, however long.  Null texts and texts without words score 0,
    repeated rows score alike, and other columns are not read.  Without a
    detector every score is 0.5; an empty table gives an empty result.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(detector)  # a megabyte, whatever the input
    rows = documents.select(id_col, F.col(text_col).cast("string").alias("text"))
    return map_texts(rows, lambda batches: _scored(batches, shipped.value),
                     f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, score double, "
                     "offending array<struct<sentence: string, score: double>>")
