"""Hashes of the words of many texts at once, with numpy over their UTF-8 bytes.

Word characters are given per byte value.  That is exact when only ASCII
characters separate words, because every byte of a longer UTF-8 sequence is
128 or more.  ``A`` to ``Z`` count as ``a`` to ``z``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}

CHUNK_BYTES = 1 << 20


class WordChunk(NamedTuple):
    """Words of the texts ``first .. first + len(offsets) - 2`` of a batch."""

    first: int
    hashes: np.ndarray   # uint64 per word
    offsets: np.ndarray  # words of text i are offsets[i] .. offsets[i + 1]


def byte_set(separators: str) -> np.ndarray:
    """Which byte values belong to words, when exactly the ASCII ``separators`` do not."""
    is_word = np.ones(256, bool)
    is_word[list(separators.encode("ascii"))] = False
    return is_word


#: Words are runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_set("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: Words are runs of anything but ASCII white space.
NOT_SPACE = byte_set(" \t\n\v\f\r")


def powers(multiplier: int, n: int) -> np.ndarray:
    """multiplier ** (0 .. n - 1) modulo 2 ** 64."""
    known = _powers[multiplier]
    while len(known) < n:
        step = np.uint64(pow(multiplier, len(known), 2**64))
        known = np.concatenate([known, known * step])
    if len(known) <= 2 * CHUNK_BYTES:
        _powers[multiplier] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads nearby ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def as_bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def word_chunks(texts: list[bytes | None], is_word: np.ndarray) -> Iterator[WordChunk]:
    """Word hashes of ``texts``, about a megabyte of whole texts at a time.  Null has no words."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last] or b"") <= CHUNK_BYTES):
            size += len(texts[last] or b"") + 1
            last += 1
        yield WordChunk(first, *_hash_words([t or b"" for t in texts[first:last]], is_word))
        first = last


class WordSpans(NamedTuple):
    """Words in the joined bytes of several texts, each text followed by a line feed."""

    data: np.ndarray    # lower-cased bytes
    starts: np.ndarray  # byte positions per word
    ends: np.ndarray
    sums: np.ndarray    # running sums that give the hash of any span

    def hashes(self, ends: np.ndarray, salt: int = 0) -> np.ndarray:
        """Hash of the bytes from each word's start to ``ends``."""
        raw = (self.sums[ends] - self.sums[self.starts]) * powers(_INVERSE, len(self.data))[self.starts]
        return mix(raw + (ends - self.starts + (salt << 32)).astype(np.uint64))


def word_spans(texts: list[bytes], is_word: np.ndarray) -> WordSpans:
    joined = b"\n".join([*texts, b""]).translate(_LOWER)  # a separator ends every text
    data = np.frombuffer(joined, np.uint8)
    inside = is_word[data].view(np.int8)
    edges = np.flatnonzero(np.diff(inside, prepend=np.int8(0)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_MULTIPLIER, len(data)), out=sums[1:])
    return WordSpans(data, edges[::2], edges[1::2], sums)


def _hash_words(texts: list[bytes], is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    spans = word_spans(texts, is_word)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return spans.hashes(spans.ends), np.concatenate([[0], np.searchsorted(spans.starts, text_ends)])


def text_of_word(offsets: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; the last ``n - 1`` positions have none."""
    count = max(0, len(hashes) - n + 1)
    total = np.full(count, n, np.uint64)
    for i, factor in enumerate(powers(_MULTIPLIER, n + 1)[1:]):
        total += hashes[i:i + count] * factor
    return mix(total)
