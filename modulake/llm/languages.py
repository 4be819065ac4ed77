"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams (two and three bytes of lower-cased words and the blanks around them),
weighted by TF-IDF and normalised. Labelled texts of each language are clustered on the sphere
into a few centroids. A text gets the language of the centroid with the greatest cosine; one
that is far from all of them is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulake.llm.batches import slices, texts_of
from modulake.llm.shingles import mix
from modulake.sources.store import cut_lineage

FEATURES = 4096
CENTROIDS = 4
#: About this many labelled texts per language are used for fitting.
SAMPLE_PER_LANGUAGE = 1500
#: Texts whose greatest cosine is below this part of the language's usual one are rejected.
REJECT_BELOW = 0.5
UNKNOWN = "und"
_BUCKETS = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(FEATURES)).astype(np.uint16)
_PIECE = 1 << 20


def _letters() -> np.ndarray:
    """Each byte in lower case; everything but letters and bytes of longer characters becomes a blank."""
    table = np.full(256, 32, np.uint8)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


_LETTERS = _letters()


def ngram_counts(text: bytes) -> np.ndarray:
    """Counts of the hashed n-grams of a whole text."""
    counts = np.zeros(FEATURES, np.float32)
    b = np.concatenate(([32], _LETTERS[np.frombuffer(text, np.uint8)], [32]))
    b = b[np.concatenate(([True], (b[1:] != 32) | (b[:-1] != 32)))]  # one blank between words
    for at in range(0, len(b), _PIECE):
        part = b[at : at + _PIECE + 2].astype(np.uint32)
        two = part[:-1] * 256 + part[1:]
        three = (two[:-1] * np.uint32(2654435761) + part[2:] * np.uint32(40503)) >> np.uint32(16)
        counts += np.bincount(_BUCKETS[two[:_PIECE]], minlength=FEATURES)
        counts += np.bincount(_BUCKETS[three], minlength=FEATURES)
    return counts


def _vectors(texts: list[str], weights: np.ndarray | None = None) -> np.ndarray:
    x = np.log1p(np.stack([ngram_counts(t.encode()) for t in texts]))
    if weights is not None:
        x *= weights
        x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    return x


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n = np.zeros(FEATURES, np.int64), 0
    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            held += ngram_counts(text.encode()) > 0
            n += 1
    at = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array([-1, *at.tolist()], pa.int32()), pa.array([n, *held[at].tolist()], pa.int64())], names=["feature", "n"])


def cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of unit vectors by k-means with the cosine; far points start as centroids."""
    centroids = [x.mean(axis=0)]
    near = x @ centroids[0]
    while len(centroids) < min(k, len(x)):
        centroids.append(x[int(near.argmin())])
        near = np.maximum(near, x @ centroids[-1])
    c = np.stack(centroids)
    for _ in range(rounds):
        own = (x @ c.T).argmax(axis=1)
        c = np.stack([x[own == j].mean(axis=0) if (own == j).any() else c[j] for j in range(len(c))])
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-9)
    return c


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample_per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Centroids of each language: lang, centroid (array<float>), usual (median cosine of its sample).

    Fits on about ``sample_per_language`` texts per language, picked by a hash of id and text. Rows
    without a language, or without a letter in the text, are not used.
    """
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL")
    share = cut_lineage(rows.groupBy("lang").agg((F.lit(1e6 * sample_per_language) / F.count("*")).alias("share")))
    sample = rows.where(F.col("text").rlike(r"\p{L}")).join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("doc_id", "text", F.lit(17)), F.lit(1_000_000)) < F.col("share"))
    sample = cut_lineage(sample.select("lang", "text"))
    known = sample.select("text").mapInArrow(_document_frequency, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(FEATURES + 1)
    held[known["feature"]] = known["n"]
    weights = np.log((1 + held[-1]) / (1 + held[:-1])).astype(np.float32) + np.float32(0.1)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        x = _vectors(group["text"].tolist(), weights)
        c = cluster(x, CENTROIDS)
        usual = float(np.median((x @ c.T).max(axis=1)))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(c.astype(np.float32)), "usual": usual, "weights": [weights] * len(c)})

    return sample.groupBy("lang").applyInPandas(fit, "lang string, centroid array<float>, usual double, weights array<float>")


def identify_languages(docs: DataFrame, model: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every text: doc_id, lang_pred, score (greatest cosine, 0 to 1), rejected.

    ``lang_pred`` is ``und`` with score 0 for a null text, one without a letter, or if the model is
    empty. Texts far from every centroid keep the nearest language and have ``rejected`` set. The
    model, some kilobytes per centroid, is gathered and sent to all tasks.
    """
    rows = model.orderBy("lang").collect()
    names = [r["lang"] for r in rows]
    shared = docs.sparkSession.sparkContext.broadcast((
        np.array([r["centroid"] for r in rows], np.float32).reshape(-1, FEATURES), np.array([r["usual"] for r in rows]), np.array(rows[0]["weights"], np.float32) if rows else None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, usual, weights = shared.value
        for whole in slices(batches):
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                lettered = batch.column("lettered").to_numpy(zero_copy_only=False) & bool(names)
                lang, score, rejected = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), np.zeros(batch.num_rows, bool)
                if lettered.any():
                    near = _vectors(batch.column("text").filter(pa.array(lettered)).to_pylist(), weights) @ centroids.T
                    best = near.argmax(axis=1)
                    score[lettered] = np.clip(near[np.arange(len(near)), best], 0, 1)
                    for i, j in zip(np.flatnonzero(lettered).tolist(), best.tolist(), strict=True):
                        lang[i] = names[j]
                    rejected[lettered] = score[lettered] < REJECT_BELOW * usual[best]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang), pa.array(score), pa.array(rejected)], names=["doc_id", "lang_pred", "score", "rejected"])

    source = texts_of(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.withColumn("lettered", F.col("text").rlike(r"\p{L}")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
