"""Hashed word shingles of many texts at once, with numpy.

Words are maximal runs of characters other than blanks and tab to carriage return, with A-Z in
lower case. A text's shingles are its distinct runs of five words; a text with one to four
words has its whole word sequence as the only shingle; a text without words has none.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_IN_SHINGLE = 5
#: Bytes hashed at once; longer texts are hashed in pieces that end between two words.
PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte (0 for word breaks, one value for both cases of A-Z), and which bytes are breaks."""
    values = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    breaks = np.zeros(256, bool)
    breaks[[32, *range(9, 14)]] = True
    return values, breaks


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _piece_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of a run of bytes that cuts no word."""
    values, breaks = _tables()
    gap = np.concatenate(([True], breaks[data], [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    size = PIECE if len(data) <= PIECE else 1 << int(len(data)).bit_length()
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of each word of one text given as UTF-8 bytes, in order."""
    _, breaks = _tables()
    out, at = [], 0
    while at < len(data):
        end, step = min(at + PIECE, len(data)), PIECE
        while end < len(data):
            found = np.flatnonzero(breaks[data[at:end]])
            if len(found):
                end = at + int(found[-1]) + 1
                break
            step *= 2
            end = min(at + step, len(data))
        out.append(_piece_words(data[at:end])[1])
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each run of five words (of all words, where there are fewer), in order, with repeats."""
    k = min(WORDS_IN_SHINGLE, len(words))
    if not k:
        return words
    n = len(words) - k + 1
    total = np.full(n, k, np.uint64)
    for j in range(k):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[j : j + n]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (faster than ``np.unique`` for short arrays)."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def text_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles; none for a null text."""
    if pa.types.is_large_string(texts.type):
        raw, kind = texts.buffers(), np.int64
    else:
        texts = texts.cast(pa.string())
        raw, kind = texts.buffers(), np.int32
    offsets = np.frombuffer(raw[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(raw[2], np.uint8) if raw[2] is not None and raw[2].size else np.zeros(0, np.uint8)
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    for a, b, ok in zip(offsets[:-1].tolist(), offsets[1:].tolist(), valid.tolist(), strict=True):
        yield distinct(shingle_hashes(word_hashes(data[a:b]))) if ok else np.zeros(0, np.uint64)


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Likeness of two shingle sets; 1 for two empty ones."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0
