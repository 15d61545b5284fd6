"""Finding benchmark passages in training documents by winnowing.

Both sides keep, of every window of consecutive k-grams, the one with the
smallest hash.  Two texts that share enough words in a row then share a kept
k-gram, so joining the kept ones finds every document and item that can
match.  The hits are extended on the documents' full texts to the exact
words covered.

A passage counts from ``WINDOW`` words on; an item with fewer words counts
as a whole.  Short items have window sizes of their own, so that the
guarantee holds for them too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import map_texts, row_key, stored, without_rows
from tidemark.llm.words import ALPHANUMERIC, as_bytes, gram_hashes, text_of_word, word_chunks

WINDOW = 13
#: Words of a fingerprint for passages of WINDOW words; a selection window then spans 7 k-grams.
GRAM = 7


def selected(grams: np.ndarray, texts: np.ndarray, span: int) -> np.ndarray:
    """Positions of the smallest gram of each run of ``span`` grams within one text.

    ``grams`` is the hash at each position and ``texts`` the text it lies in.
    """
    count = len(grams) - span + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    least, choice = grams[:count].copy(), np.arange(count)
    for i in range(1, span):
        other = grams[i:i + count]
        smaller = other <= least
        least[smaller], choice[smaller] = other[smaller], (np.arange(count) + i)[smaller]
    return np.unique(choice[texts[:count] == texts[span - 1:span - 1 + count]])


def fingerprints(hashes: np.ndarray, texts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the grams kept for passages of ``length`` words."""
    size = GRAM if length == WINDOW else length
    grams = gram_hashes(hashes, size)
    whole = texts[:len(grams)] == texts[size - 1:]
    if length != WINDOW:
        return texts[:len(grams)][whole], grams[whole]
    # Grams that run into the next text take its number, so that no window counts them.
    owner = np.where(whole, texts[:len(grams)], -1 - np.arange(len(grams)))
    at = selected(grams, owner, WINDOW - GRAM + 1)
    return owner[at], grams[at]


def _kept(lengths: list[int]):
    """Task function: per text its key columns, number of words and distinct fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            keys = batch.drop_columns(["text"])
            for chunk in word_chunks(texts, ALPHANUMERIC):
                n = len(chunk.offsets) - 1
                owner = text_of_word(chunk.offsets)
                pairs = [fingerprints(chunk.hashes, owner, length) for length in lengths]
                table = np.unique(np.rec.fromarrays([np.concatenate([p[k] for p in pairs]) for k in (0, 1)]))
                bounds = np.searchsorted(table.f0, np.arange(n + 1))
                values = pa.array(table.f1.view(np.int64) if len(table) else np.zeros(0, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*keys.slice(chunk.first, n).columns, pa.array(np.diff(chunk.offsets), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)],
                    [*keys.schema.names, "n_words", "prints"])

    return run


def windows_of(words: np.ndarray) -> np.ndarray:
    """Hashes of an item's windows: every WINDOW words, or all words of a shorter item."""
    return gram_hashes(words, min(WINDOW, len(words))) if len(words) else np.zeros(0, np.uint64)


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a document that lie in a passage shared with one of its candidate items."""
    for batch in batches:
        texts = as_bytes(batch.column("text"))
        rows = []
        for k in range(batch.num_rows):
            document = next(word_chunks(texts[k:k + 1], ALPHANUMERIC)).hashes
            candidates = batch.column("items")[k].values
            hit, found, own = np.zeros(len(document) + 1, np.int64), [], {}
            items = as_bytes(candidates.field("item_text"))
            for chunk in word_chunks(items, ALPHANUMERIC):
                for i, (a, b) in enumerate(zip(chunk.offsets[:-1], chunk.offsets[1:], strict=True)):
                    size = min(WINDOW, int(b - a))
                    if size and size not in own:
                        own[size] = gram_hashes(document, size)
                    at = np.flatnonzero(np.isin(own[size], windows_of(chunk.hashes[a:b]))) if size else []
                    if len(at):
                        found.append(candidates.field("item_id")[chunk.first + i].as_py())
                        np.add.at(hit, at, 1)
                        np.add.at(hit, at + size, -1)
            rows.append((int((np.cumsum(hit)[:-1] > 0).sum()), found))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key_a"), batch.column("key_b"), pa.array([r[0] for r in rows], pa.int64()),
             pa.array([r[1] for r in rows], pa.list_(pa.string()))], ["key_a", "key_b", "n_hit", "items"])


def contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id") -> DataFrame:
    """Which benchmark items each document quotes, and how many of its words they cover.

    Returns per row of ``documents``: its id, ``n_words``, ``n_hit`` (words
    inside a shared passage) and ``items`` (ids of the items quoted, as
    sorted distinct strings).  Texts without words, null ones included, have
    no hits on either side; repeated rows and items change nothing; a quoted
    item with a null id covers words but is not listed.  Empty tables are fine.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"),
                             F.col("text").cast("string").alias("item_text"))
    item_words = stored(
        items.select(*row_key(F.col("item_id"), F.col("item_text")), F.col("item_text").alias("text"))
        .transform(map_texts, _kept([WINDOW]), "key_a long, key_b long, n_words long, prints array<long>"), "items")
    short = sorted(r[0] for r in item_words.where(f"n_words between 1 and {WINDOW - 1}")
                   .select("n_words").distinct().collect())  # at most twelve lengths
    lengths = [*short, WINDOW]
    item_prints = stored(
        items.select("item_id", "item_text", F.col("item_text").alias("text"))
        .transform(map_texts, _kept(lengths), "item_id string, item_text string, n_words long, prints array<long>")
        .select("item_id", "item_text", F.explode("prints").alias("print")).distinct(), "item_prints")

    texts = documents.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema[id_col].dataType.simpleString()
    profiles = stored(
        texts.select(*row_key(F.col(id_col), F.col("text")), F.col(id_col), "text")
        .transform(map_texts, _kept(lengths), f"key_a long, key_b long, `{id_col}` {kind}, n_words long, prints array<long>"),
        "documents")
    candidates = stored(
        profiles.select("key_a", "key_b", F.explode("prints").alias("print"))
        .join(item_prints, "print").select("key_a", "key_b", "item_id", "item_text").distinct()
        .groupBy("key_a", "key_b").agg(F.collect_list(F.struct("item_id", "item_text")).alias("items")), "candidates")
    hits = (
        texts.select(*row_key(F.col(id_col), F.col("text")), "text")
        .join(candidates, ["key_a", "key_b"])
        .transform(map_texts, _extended, "key_a long, key_b long, n_hit long, items array<string>")
        .where("n_hit > 0").dropDuplicates(["key_a", "key_b"]))
    return profiles.drop("prints").join(hits, ["key_a", "key_b"], "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.array_compact("items"))), F.array().cast("array<string>")).alias("items"))


def is_contaminated(n_hit, n_words):
    """At least one word in twenty lies in a shared passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``documents`` without the contaminated ones.  Each row is judged by its own text, whatever its id."""
    text = F.col(text_col).cast("string")
    keyed = documents.select(F.struct(*row_key(F.col(id_col), text)).alias("row"), text.alias("text"))
    found = contamination(keyed, benchmark, "row")
    bad = found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("row.*").distinct()
    return without_rows(documents, bad, id_col, text_col)
