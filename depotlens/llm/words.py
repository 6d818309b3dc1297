"""Splitting and hashing the words of many texts at once.

Operators of this package read texts as Arrow columns. The helpers here work
on the UTF-8 bytes of a whole column slice with numpy, so that no Python code
runs per word. Rows keep their order, and a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Text bytes handled at a time; bounds the memory that temporary arrays take.
SLICE_BYTES = 1 << 20

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
LOWER = np.where(_UPPER, _CODES + 32, _CODES).astype(np.uint8)
# A word is a run of characters other than space and \t \n \v \f \r ...
SPACED = ~((_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13)))
# ... or a run of ASCII letters, digits and any characters beyond ASCII.
ALPHANUMERIC = (((_CODES >= 48) & (_CODES <= 57)) | _UPPER | ((_CODES >= 97) & (_CODES <= 122))
                | (_CODES >= 128))

_M1, _M2, _M3 = (np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_LONG_WORD = 64


@dataclass
class Words:
    """The words of consecutive rows. ``data`` holds the rows' bytes, followed by padding;
    row r has the bytes ``rows[r]:rows[r + 1]`` and the words ``first[r]:first[r + 1]``."""

    data: np.ndarray
    rows: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of rows of at most ``max_bytes`` of text each, or a single longer row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at, done = 0, 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield texts.slice(at, stop - at)
        at, done = stop, int(ends[stop - 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows' UTF-8 bytes with 8 zero bytes behind them, and the offset of each row."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    out = np.zeros(int(offsets[-1] - offsets[0]) + 8, np.uint8)
    if len(out) > 8:
        out[:-8] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return out, offsets - offsets[0]


def split_words(texts: pa.Array, inside: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Find the words of each row: the longest runs of bytes that ``inside`` marks."""
    data, rows = text_bytes(texts)
    if lower:
        data = LOWER[data]
    word = inside[data]
    word[-8:] = False
    fresh = word.copy()
    fresh[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    cut = rows[1:-1]
    cut = cut[cut > 0]
    fresh[cut] = word[cut]
    last[cut - 1] = word[cut - 1]
    start, end = np.flatnonzero(fresh), np.flatnonzero(last) + 1
    return Words(data, rows, start, end, np.searchsorted(start, rows))


def count_words(text: Column) -> Column:
    """The number of words between white space; 0 for null."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            data, rows = text_bytes(part)
            word = SPACED[data]
            first = word[1:] & ~word[:-1]
            total = np.concatenate([[0], np.cumsum(np.concatenate([word[:1], first]), dtype=np.int64)])
            cut = rows[:-1]
            # A word that begins a row counts even if the row before ended in one.
            joined = (np.diff(rows) > 0) & (cut > 0) & word[cut] & word[np.maximum(cut, 1) - 1]
            out.append(total[rows[1:]] - total[cut] + joined)
        return pa.array(np.concatenate(out) if out else np.zeros(0, np.int64))

    return count(text)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes all output bits."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; ``data`` has 8 bytes of padding behind it."""
    eight = np.ndarray((len(data) - 7,), "<u8", data.data, strides=(1,))
    size = end - start
    out = size.astype(np.uint64) * _M1
    some, at = np.flatnonzero(size <= _LONG_WORD), 0
    while len(some):
        left = size[some] - at
        # Bits above the span's end are cleared.
        spare = np.uint64(8) * (8 - np.minimum(left, 8)).astype(np.uint64)
        x = (eight[start[some] + at] << spare) >> spare
        out[some] = mix((out[some] ^ x) * _M1 + np.uint64(at + 1))
        at += 8
        some = some[left > 8]
    for i in np.flatnonzero(size > _LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(data[start[i]:end[i]].data)
    return out


def hash_words(words: Words) -> np.ndarray:
    return hash_spans(words.data, words.start, words.end)


def windows(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``n`` consecutive words within a row.

    Returns the hashes and the index of each run's first word. Rows with fewer
    words have none.
    """
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total += hashes[k:len(hashes) - n + 1 + k] * mix(np.array([k + 1], np.uint64) * _M1 | np.uint64(1))
    ok = np.ones(len(total), bool)
    # A run that begins among the last n - 1 words of a row would cross into the next.
    for k in range(1, n):
        at = first[1:] - k
        at = at[(at >= 0) & (at < len(ok))]
        ok[at] = False
    at = np.flatnonzero(ok)
    return mix(total[at]), at
