"""Words of whole texts as 64-bit hashes, computed for a batch of texts at once.

The operators that compare documents need the words of every text, in order. Splitting each
text into Python strings costs more than everything that follows, so this module works on the
UTF-8 bytes of a whole Arrow column: a table says which bytes belong to words, and a polynomial
hash of each word comes from one running sum over the bytes. Separators are ASCII, so bytes
and code points split a text at the same places.

Two different words share a hash with a chance of about 2**-60; texts are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once (each takes about 60 bytes of memory); a longer single text is handled alone.
CHUNK_BYTES = 250_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is False for the bytes of the (first, last) ranges."""
    table = np.ones(256, bool)
    for first, last in ranges:
        table[first : last + 1] = False
    return table


#: Words end at white space: \x20 and \x09 to \x0D.
SPACED = byte_table((0x20, 0x20), (0x09, 0x0D))
#: Words hold ASCII letters and digits and everything beyond ASCII (for lower-cased text).
ALPHANUMERIC = byte_table((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@dataclass
class Words:
    """The words of texts ``first_row`` onwards: word i has bytes ``starts[i]:ends[i]`` of ``data``.

    The words of text j are ``offsets[j]:offsets[j + 1]``.
    """

    first_row: int
    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts and the offset of each text in them; null reads as empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8), offsets.astype(np.int64)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first row, bytes, offsets of the texts in them."""
    data, offsets = utf8(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    global _powers, _inverses
    if len(_powers) < len(data) + 1:
        size = max(len(data), CHUNK_BYTES) + 1
        factors = np.full(size, _BASE, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors, dtype=np.uint64)
        factors[1:] = _INVERSE
        _inverses = np.cumprod(factors, dtype=np.uint64)
    values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def split_words(texts: pa.Array, word_bytes: np.ndarray, fold: np.ndarray | None = LOWER) -> Iterator[Words]:
    """The words of each text: longest runs of the bytes flagged in ``word_bytes``.

    ``fold`` maps bytes before both the test and the hash; by default A-Z become a-z. Empty and
    null texts have no words.
    """
    inside = word_bytes if fold is None else word_bytes[fold]
    for row, data, offsets in chunks(texts):
        padded = np.zeros(len(data) + 2, bool)
        padded[1:-1] = inside[data]
        word = padded[1:-1]
        first, last = word & ~padded[:-2], word & ~padded[2:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        first[edges] = word[edges]
        last[edges - 1] = word[edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        yield Words(row, data, offsets, starts, ends, hash_spans(data, starts, ends, fold), np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and the offset of each text in them.

    A text with fewer words, but at least one, gives its whole word sequence as one shingle.
    """
    counts = np.diff(words.offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(made)))
    starts = np.repeat(words.offsets[:-1] - offsets[:-1], made) + np.arange(offsets[-1])
    length = np.repeat(np.minimum(counts, size), made)
    out = length.astype(np.uint64)
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(length > k, padded[starts + k], np.uint64(0))
    return mix(out), offsets
