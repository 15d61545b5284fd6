"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

A word's encoding is found without replaying merges.  For every prefix
there is exactly one token that its encoding can end with: among the tokens
that are suffixes of the prefix, the one that the encoder would leave next
to the last token of the remaining, shorter prefix.  An automaton over the
vocabulary lists the suffixes, a test on the merge table decides which
neighbours are compatible, and back-pointers from the whole word give the ids.

The tokenizer file is a JSON file of the ``tokenizers`` library with a BPE
model whose words end in a suffix symbol.  It is read where the job is
planned and shipped to the tasks; its size is fixed.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import map_texts
from tidemark.llm.words import as_bytes

#: Encoded words that a task remembers; the memory starts afresh when it is full.
REMEMBERED_WORDS = 300_000
_END = "\uffff"  # stands for the end-of-word suffix in the automaton


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class BytePairCodec:
    """Encodes texts with one vocabulary."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, steps = spec["model"], spec["normalizer"]["normalizers"]
        if model["type"] != "BPE" or [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("only BPE tokenizers for lower-cased NFC words are supported")
        self.suffix = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._bytes = _byte_characters()
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self.vocabulary[left], self.vocabulary[right]
            token = self.vocabulary[left + right]
            self.parts[token], self.rank[token], self.merged[pair] = pair, rank, (rank, token)
        self._automaton = ahocorasick.Automaton()
        for text, token in self.vocabulary.items():
            ended = text.endswith(self.suffix) and len(text) > len(self.suffix)
            key = text[:-len(self.suffix)] + _END if ended else text
            self._automaton.add_word(key, (len(key), token))
        self._automaton.make_automaton()
        self.compatible = functools.lru_cache(400_000)(self._compatible)
        self._known: dict[str, list[int]] = {}

    def close(self) -> None:
        """Let go of what was remembered.  Python workers outlive their tasks, and their memory counts."""
        self._known.clear()
        self.compatible = None  # it refers back to this object

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the encoder leaves ``left`` and ``right`` side by side.

        Takes the two tokens apart in the reverse order of their merges.  They
        are compatible if at no moment the tokens touching at the boundary
        could have merged earlier than the merge that was undone last.
        """
        limit = (len(self.merged), 0)
        while True:
            found = self.merged.get((left, right))
            # Of equal ranks, the leftmost pair merges first.
            if found and (found[0], 1) < limit:
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = (a, 1), self.parts[left][1]
            else:
                limit, right = (b, 2), self.parts[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word of the split text, in its byte characters."""
        text = word + _END
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)  # length and id of each prefix's last token
        for end, (size, token) in self._automaton.iter(text):
            end += 1
            if last[end] is None:
                before = last[end - size]
                if end == size or before is not None and self.compatible(before[1], token):
                    last[end] = size, token
        ids, at = [], len(text)
        while at > 0:
            size, token = last[at]
            ids.append(token)
            at -= size
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text.  Special tokens written out in it keep their own ids."""
        ids: list[int] = []
        start = 0
        for match in self._special_pattern.finditer(text):
            ids += self._encode_plain(text[start:match.start()])
            ids.append(self.special[match.group()])
            start = match.end()
        return ids + self._encode_plain(text[start:]) if start else self._encode_plain(text)

    def _encode_plain(self, text: str) -> list[int]:
        # Lower-casing goes letter by letter, so a final capital sigma has no form of its own.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = self._words.findall(text)
        known = self._known
        try:
            return list(chain.from_iterable(map(known.__getitem__, words)))
        except KeyError:
            ids: list[int] = []
            for word in words:
                found = known.get(word)
                if found is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    found = known[word] = self.encode_word("".join(map(self._bytes.__getitem__, word.encode())))
                ids += found
            return ids


def token_texts(definition: str) -> pa.Array:
    """The text of each token id, special tokens included."""
    spec = json.loads(definition)
    tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)])


def decode_ids(ids: pa.ListArray, texts: pa.Array) -> pa.Array:
    """The tokens of each list, joined by blanks."""
    tokens = pa.ListArray.from_arrays(ids.offsets, texts.take(ids.values))
    return pc.if_else(ids.is_valid(), pc.binary_join(tokens, " "), pa.scalar(None, pa.string()))


def read_definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """Per row of ``documents`` its id and ``ids``, the token ids of its whole text.

    With ``decoded`` there is a column of that name too, as from ``decode``.
    It is made by the same Python worker, so a task never feeds one worker
    from another.  Null and empty texts, and texts of white space only, give
    an empty list.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(shipped.value)
        tokens = token_texts(shipped.value) if decoded else None
        for batch in batches:
            texts = as_bytes(batch.column(1))
            for start in range(0, len(texts), 256):
                ids = pa.array([np.array(codec.encode((t or b"").decode("utf-8", "replace")), np.int32)
                                for t in texts[start:start + 256]], pa.list_(pa.int32()))
                columns = {id_col: batch.column(0).slice(start, len(ids)), "ids": ids}
                if decoded:
                    columns["decoded"] = decode_ids(ids, tokens)
                yield pa.RecordBatch.from_pydict(columns)
        codec.close()

    rows = documents.select(id_col, F.col(text_col).cast("string").alias("text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.transform(map_texts, run, f"`{id_col}` {kind}, ids array<int>" + ", decoded string" * decoded)


def decode(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: its tokens joined by blanks.  A null list gives null."""
    shipped = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    @F.arrow_udf("string")
    def tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = token_texts(shipped.value)
        for column in columns:
            yield decode_ids(column, texts)

    return encoded.withColumn("decoded", tokens(F.col(ids_col)))
