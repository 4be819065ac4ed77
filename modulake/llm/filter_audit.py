"""How text filters overlap, for every order in which they could be applied.

Each document has a mask of the filters that it fails, and each order of the filters gives every
filter its place. The min-plus product of masks and places is the step at which an order removes
a document. So documents are counted by mask once, and all orders are worked out from those counts.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulake.llm.batches import slices, texts_of
from modulake.llm.byte_words import words
from modulake.sources.store import cut_lineage

#: A: under 50 words; B: under 65 percent of the words are distinct; C: over 5 percent capitals A-Z;
#: D: holds one of the symbols; E: a document with a smaller id has the same text.
FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_mask(text: str) -> int:
    """Filters A to D that a text fails, as bits from 1 up."""
    n, distinct = 0, set()
    for some in words(text):
        n += len(some)
        distinct.update(some)
    data = text.encode()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return (n < 50) | (100 * len(distinct) < 65 * n) << 1 | (100 * capitals > 5 * len(text)) << 2 | (len(data.translate(None, SYMBOLS)) < len(data)) << 3


def _masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("text").to_pylist()
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("part"), pa.array([text_mask(t) for t in texts], pa.int32()),
            pa.array([hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts], pa.binary())], names=["doc_id", "part", "mask", "digest"])


@functools.cache
def removal_steps(n: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of n filters, and the step (from 0; n: never) at which each order removes each mask."""
    orders = np.array(list(itertools.permutations(range(n))))
    places = np.argsort(orders, axis=1)
    passed = n * (1 - (np.arange(2**n)[:, None] >> np.arange(n) & 1))
    return orders, np.minimum((passed[:, None, :] + places).min(axis=2), n)


def order_counts(filters: str, n_docs: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> pd.DataFrame:
    """Counts for every order and step, from the number of (good, toxic) documents with each mask."""
    n = len(filters)
    orders, steps = removal_steps(n)
    failing = np.arange(2**n)[:, None] >> np.arange(n) & 1

    def removed(weights: np.ndarray) -> np.ndarray:
        out = np.zeros((len(orders), n + 1), np.int64)
        np.add.at(out, (np.arange(len(orders)), steps), weights[:, None])
        return out[:, :n]

    gone = removed(n_docs)
    shapley = np.zeros(n, np.int64)
    np.add.at(shapley, orders, gone)
    counts = (n_docs.sum() - gone.cumsum(axis=1), gone, (n_docs @ failing)[orders] - gone, n_docs[1 << np.arange(n)][orders], removed(good), removed(toxic), shapley[orders])
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], n), "step": np.tile(np.arange(1, n + 1), len(orders)),
    } | {name: values.ravel() for name, values in zip(COUNTS, counts, strict=True)})


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """One row per input row: doc_id, part (empty where null) and mask, the filters it fails as bits from A = 1 up.

    Of rows with equal text, those with the smallest id pass filter E; rows without an id come last. A null text is empty.
    """
    facts = texts_of(docs, id_col, text_col, F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    facts = cut_lineage(facts.mapInArrow(_masks, f"doc_id {facts.schema['doc_id'].dataType.simpleString()}, part string, mask int, digest binary"))
    # The id is part of the join key, so a text with very many copies is spread over all tasks.
    first = facts.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first_id"))
    met = facts.join(first, (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    return met.select("doc_id", "part", F.when(F.col("same").isNull(), F.col("mask") + 16).otherwise(F.col("mask")).alias("mask"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What each filter removes in each part of a corpus, for all orders of the five filters.

    ``labels`` has doc_id, quality (1: good) and toxic (1: toxic); a document with several labels
    counts if one says so. Returns a row per part, filter_order and step (1 to 5), with numbers of
    documents: kept after the step, removed in it, redundant (fail its filter, but went earlier),
    unique_fails (fail no other filter), good_lost, toxic_lost, and shapley (removed by its filter,
    summed over all orders). An empty table has no parts.
    """
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    failed = failed_filters(docs, id_col, text_col, part_col)
    counts = failed.join(known, F.col("doc_id") == F.col("labelled"), "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        by_mask = np.zeros((3, 2 ** len(FILTERS)), np.int64)
        by_mask[:, part["mask"]] = part[["n", "good", "toxic"]].to_numpy().T
        return order_counts(FILTERS, *by_mask).assign(part=part["part"].iloc[0])

    return counts.groupBy("part").applyInPandas(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
