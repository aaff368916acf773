"""Words and word shingles of whole texts, as 64-bit hashes in numpy arrays.

The functions work on Arrow string arrays inside Spark tasks.  A text is never
cut: :func:`slices` splits a batch between texts, so memory is bounded by the
longest text plus ``max_bytes``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time.
SLICE_BYTES = 2_000_000

#: ASCII white space ends a word; every other character belongs to one.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII digits and letters and everything outside ASCII belong to a word.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]  # A-Z count as a-z


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(n + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(pow(_BASE, -1, 2**64))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows into parts of about ``max_bytes`` of ``column``."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    part = np.cumsum(lengths) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


class Words(NamedTuple):
    """All words of some texts, in order."""

    hashes: np.ndarray  # of the lower-cased word, 64 bits
    offsets: np.ndarray  # words of text i are offsets[i]:offsets[i + 1]
    starts: np.ndarray  # byte positions in the joined texts
    ends: np.ndarray
    data: np.ndarray  # the joined texts


class Spans(NamedTuple):
    """Where words lie in some texts joined to one byte array."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # words of text i are offsets[i]:offsets[i + 1]


def spans(texts: pa.Array, kind: np.ndarray) -> Spans:
    """Find words of bytes for which ``kind`` is true; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    low = int(at[0])
    data = np.frombuffer(data, np.uint8)[low: int(at[-1])] if data is not None else np.zeros(0, np.uint8)
    at = at - low
    n = len(data)
    inside = kind[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < n)]  # a text's end also ends a word
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Spans(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at))


def words(texts: pa.Array, kind: np.ndarray) -> Words:
    """Split texts into words and hash them."""
    data, starts, ends, offsets = spans(texts, kind)
    n = len(data)
    up, down = _powers(1 << max(16, n.bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=total[1:])
    return Words(mix((total[ends] - total[starts]) * down[starts]), offsets, starts, ends, data)


def shingles(w: Words, k: int, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words, the text of each and its first word's position there.

    With ``short``, a text of fewer words (but not none) gives its whole sequence as one shingle.
    """
    counts = np.diff(w.offsets)
    n = np.maximum(counts - k + 1, np.minimum(counts, 1) if short else 0)
    text = np.repeat(np.arange(len(counts)), n)
    position = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    at = w.offsets[text] + position
    length = np.minimum(counts, k)[text]
    out = np.zeros(len(at), np.uint64)
    for j in range(k):
        on = length > j
        out[on] = mix(out[on] * np.uint64(_BASE) + w.hashes[at[on] + j])
    return out, text, position
