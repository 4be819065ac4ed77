"""Compact document fingerprints: one-permutation MinHash with optimal densification.

Each shingle hash falls into one of 512 bins and each bin keeps its least hash, so a text is
hashed once however many bins there are. An empty bin takes the value of a filled one, picked by
a hash of the bin and the try until a filled one is met, which is the same for every text. Of
each bin only the low 4 bits are stored; the likeness of two fingerprints is corrected for bits
that agree by chance.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from modulake.llm.batches import texts_of
from modulake.llm.shingles import mix, text_shingles

BINS = 512
BITS = 4
#: Fingerprint of a text without words.
EMPTY = ""


@functools.cache
def _tries(n: int) -> np.ndarray:
    """The bin that each bin looks at in its n-th try."""
    return (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(n * BINS + 1)) % np.uint64(BINS)).astype(np.int64)


def fingerprint(shingles: np.ndarray) -> str:
    """Fingerprint of a sorted set of shingle hashes, as base64 text; empty for an empty set."""
    if not len(shingles):
        return EMPTY
    bins = (shingles >> np.uint64(55)).astype(np.int64)  # the top 9 bits, so the set is sorted by bin and value
    first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[bins[first]], filled[bins[first]] = shingles[first], True
    empty, n = np.flatnonzero(~filled), 0
    while len(empty):
        source = _tries(n)[empty]
        met = filled[source]
        values[empty[met]] = values[source[met]]
        empty, n = empty[~met], n + 1
    low = (mix(values) & np.uint64(2**BITS - 1)).astype(np.uint8)
    return base64.b64encode(low[::2] << np.uint8(BITS) | low[1::2]).decode()


def fingerprint_likeness(a: str, b: str) -> float:
    """Estimated Jaccard likeness of two texts from their fingerprints, 0 to 1; 1 for two empty ones."""
    if not a or not b:
        return float(a == b)
    x = np.frombuffer(base64.b64decode(a), np.uint8) ^ np.frombuffer(base64.b64decode(b), np.uint8)
    equal = (np.count_nonzero(x >> 4 == 0) + np.count_nonzero(x & 15 == 0)) / BINS
    chance = 0.5**BITS
    return max(0.0, (equal - chance) / (1 - chance))


@arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated likeness of two fingerprint columns; null where one is null."""
    return pa.array([None if x is None or y is None else fingerprint_likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())


@arrow_udf(StringType())
def fingerprint_of(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text of a column; a null text counts as empty."""
    return pa.array([fingerprint(s) for s in text_shingles(texts)], pa.string())


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id and the fingerprint of its text.

    Equal texts have equal fingerprints. A null text counts as empty; texts without words have the
    empty fingerprint. Repeated rows and ids are kept.
    """
    return texts_of(docs, id_col, text_col).select("doc_id", fingerprint_of("text").alias("fingerprint"))
