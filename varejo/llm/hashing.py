"""Vectorised word splitting and polynomial hashes over Arrow text columns.

A word is a maximal run of bytes other than space and tab to carriage return;
those bytes never occur inside a multi-byte UTF-8 character, so splitting
bytes equals splitting code points.  Hashes are polynomials modulo 2^64 over
random byte values; prefix sums give the hash of any span in one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
WORD_BASE = 0x9E3779B97F4A7C15
GRAM_BASE = 0xD6E8FEB86659FD93
BLOCK_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(WORD_BASE))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept per worker and grown by doubling."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(1 << 16, 1 << int(n).bit_length()), base, U64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=U64)
    return have[:n]


def inverse(base: int) -> int:
    """The inverse of an odd base modulo 2^64."""
    return pow(base, -1, 1 << 64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cuts batches into runs of rows with at most ``max_bytes`` of text (one
    longer text stands alone), with nulls read as empty texts."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(texts):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, end - at), texts.slice(at, end - at).cast(pa.large_string()).fill_null("")
            at = end


@dataclass
class Words:
    """All words of a run of texts: hash and byte span of each word, and the
    index of each text's first word (one more entry at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text; ``lower`` hashes A-Z like a-z."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(U64), none, none, np.zeros(len(texts) + 1, np.int64), data)
    inside = ~SPACES[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    values = LOWER_VALUES if lower else BYTE_VALUES
    hashes = np.empty(len(starts), U64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, "right")))
        n = int(ends[end - 1] - origin)
        terms = values[data[origin:origin + n]] * powers(WORD_BASE, n)
        sums = np.cumsum(terms, dtype=U64)
        s, e = starts[at:end] - origin, ends[at:end] - origin - 1
        hashes[at:end] = (sums[e] - sums[s] + terms[s]) * powers(inverse(WORD_BASE), n)[s]
        at = end
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets), data)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rolling polynomial hash of every ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    if size <= 8:
        total = hashes[:n].copy()
        for j in range(1, size):
            total += hashes[j:j + n] * U64(pow(GRAM_BASE, j, 1 << 64))
        return mix(total)
    out = np.empty(n, U64)
    for at in range(0, n, BLOCK_BYTES):
        part = hashes[at:min(at + BLOCK_BYTES, n) + size - 1]
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(part * powers(GRAM_BASE, len(part)), dtype=U64, out=sums[1:])
        k = len(part) - size + 1
        out[at:at + k] = (sums[size:] - sums[:k]) * powers(inverse(GRAM_BASE), k)
    return mix(out)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct ``size``-word shingle hashes, words
    lower-cased in A-Z; a shorter text has its whole word sequence as one."""
    words = split_words(texts, lower=True)
    grams = window_hashes(words.hashes, size)
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= size:
            yield np.unique(grams[start:end - size + 1])
        elif end > start:
            yield window_hashes(words.hashes[start:end], end - start) + U64(end - start)
        else:
            yield grams[:0]
