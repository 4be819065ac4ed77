"""Ranked search of a whole corpus for many queries at once.

Queries share terms, and many share the same sets of terms. Such sets are mined from the queries
and become partial sums: each is worked out once for a document, from two terms or smaller sums,
and every query adds up the few sums and terms that make it. Scores are whole numbers, so sharing
changes no result. Texts are read once; what stays are the counts of the queries' terms.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modulake.llm.batches import slices, texts_of
from modulake.llm.byte_words import TERMS, words
from modulake.sources.store import cut_lineage

#: Queries are handled in blocks of about this many terms, which bounds what each task holds.
BLOCK_TERMS = 500_000
#: Numbers in the table of partial sums of the documents that are scored together.
TABLE_CELLS = 4_000_000
#: Parts in which the best documents of a query are picked first.
PICKERS = 32


def shared_sums(queries: list[list[int]], n_terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Sums that queries share, and what each query adds up.

    Terms are 0 to ``n_terms`` - 1; the i-th sum is number ``n_terms`` + i, made of two terms or
    earlier sums. In each round, pairs that stand side by side in several queries become a sum;
    common terms come first in a query, so that queries with equal sets show equal pairs.
    """
    use = Counter(t for query in queries for t in query)
    rest = [sorted(query, key=lambda t: (-use[t], t)) for query in queries]
    sums: list[tuple[int, int]] = []
    while True:
        pairs = Counter(pair for query in rest for pair in zip(query, query[1:]))
        made: dict[tuple[int, int], int] = {}
        for q, query in enumerate(rest):
            out, i = [], 0
            while i < len(query):
                pair = tuple(query[i : i + 2])
                if pairs[pair] > 1:
                    if pair not in made:
                        made[pair] = n_terms + len(sums)
                        sums.append(pair)
                    out.append(made[pair])
                    i += 2
                else:
                    out.append(query[i])
                    i += 1
            rest[q] = out
        if not made:
            return sums, rest


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [sorted(set().union(*words(t, TERMS))) for t in batch.column("text").to_pylist()]
        ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
        yield pa.RecordBatch.from_arrays([ids, pa.array([t for f in found for t in f], pa.binary())], names=["item_id", "term"])


def _count_terms(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in slices(batches):
            sizes, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                n, held = 0, Counter()
                for some in words(text, TERMS):
                    n += len(some)
                    held.update(filter(numbers.__contains__, some))
                sizes.append(n)
                terms.append([numbers[t] for t in held])
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                                             names=["doc_id", "n", "terms", "counts"])

    return run


def _best(found: np.ndarray, top: int) -> np.ndarray:
    """Of rows (query, -score, document), those with the ``top`` highest scores of each query; equal scores by document."""
    found = found[:, np.lexsort(found[::-1])]
    starts = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - starts < top]


def _score(shared, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, sums, queries, n_docs, n_terms = shared.value
        step = max(16, TABLE_CELLS // (1 + len(weights) + len(sums) + len(queries)))
        best, least = np.zeros((3, 0), np.int64), np.ones(len(queries), np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                terms, size = batch.column("terms"), batch.num_rows
                doc = np.repeat(np.arange(size), np.diff(terms.offsets.to_numpy()))
                term, tf = terms.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
                length = 10 + 90 * batch.column("n").to_numpy() * n_docs // n_terms
                table = np.zeros((len(weights) + len(sums), size), np.int64)
                table[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
                for i, (a, b) in enumerate(sums, len(weights)):
                    np.add(table[a], table[b], out=table[i])
                scores = np.stack([table[query].sum(axis=0) for query in queries])
                query, doc = np.nonzero(scores >= least[:, None])
                new = np.stack([query, -scores[query, doc], batch.column("doc_id").to_numpy()[doc]])
                best = _best(np.concatenate((best, new), axis=1), top)
                last = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == top)
                least[last] = -best[1, np.searchsorted(best[0], last, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(best[0], pa.int32()), pa.array(best[2]), pa.array(-best[1])], names=["query", "doc_id", "score"])

    return run


def _search_block(source: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    spark, held = source.sparkSession, {}
    for item_id, term in terms.collect():
        held.setdefault(item_id, []).append(bytes(term))
    ids = sorted(held, key=lambda i: (i is None, i))
    vocabulary = {t: i for i, t in enumerate(sorted({t for own in held.values() for t in own}))}
    counts = cut_lineage(source.mapInArrow(_count_terms(spark.sparkContext.broadcast(vocabulary)), "doc_id long, n long, terms array<int>, counts array<int>"))
    n_docs, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    sums, queries = shared_sums([[vocabulary[t] for t in held[i]] for i in ids], len(vocabulary))
    shared = spark.sparkContext.broadcast((weights, sums, queries, n_docs, n_terms))
    found = counts.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(_score(shared, top), "query int, doc_id long, score long")
    order = [F.desc("score"), F.col("doc_id")]
    some = found.withColumn("picker", F.pmod(F.xxhash64("doc_id"), F.lit(PICKERS)))
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("query", "picker").orderBy(*order))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= top)
    named = spark.createDataFrame(list(enumerate(ids)), f"number int, item_id {terms.schema['item_id'].dataType.simpleString()}")
    return ranked.join(named, F.col("query") == F.col("number")).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` best documents for the text of each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z in lower case. Rare terms
    weigh more, repeats in a document count less and less, and long documents score lower. Only
    scores above 0 are returned, equal ones by ascending doc_id. Null texts have no terms; items
    without terms, or with terms that no document holds, have no rows. Rows that share an item id
    are one item. Rows that share a doc_id are ranked one by one; those without a doc_id count in the
    statistics but can't be found. Document ids are whole numbers.
    """
    source = texts_of(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    asked = texts_of(items, item_col, item_text_col)
    terms = cut_lineage(asked.mapInArrow(_query_terms, f"item_id {asked.schema['doc_id'].dataType.simpleString()}, term binary").distinct())
    blocks = max(1, math.ceil(terms.count() / block_terms))
    found = [_search_block(source, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), top) for b in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
