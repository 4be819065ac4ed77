"""Removal of passages that occurred before, by hashing lines cut at punctuation.

Each text is cut into units: lines, and within them clauses, so that a passage is also found
inside longer lines and where it begins or ends within a sentence. Units are compared in lower case with single blanks.
A unit under five words is too common to tell, so it is compared together with the units after it, up to
five words; such a group starts at every short unit and so matches in any surroundings. Over the whole corpus
the first occurrence of a unit or group (least id, then position) stays and the later ones are repeats.
A run of repeats is removed if it has at least ``min_words`` words, so common short phrases stay;
fewer than five words between two repeats go with them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modulake.llm.batches import slices, texts_of, unused
from modulake.sources.store import cut_lineage, new_work_dir

UNITS = re.compile(r"[^\n.!?,;:。！？，、；：]*(?:[.!?,;:。！？，、；：]+(?:\s+|(?=\S)|$)|\n+|$)")
#: Letters of scripts written without blanks (Thai to Burmese, Khmer, kana, Han); two of them count as a word.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
HASHED_WORDS = 5
#: 96 bits keep chance matches out of any corpus, and most of the disk goes into digests.
DIGEST_BYTES = 12
MIN_WORDS = 20
#: Digests that make up at least this part of all occurrences are handled apart; there can't be more than its inverse.
COMMON_SHARE = 1 / 20_000
#: They are told from one occurrence in so many, of which they need to have a few.
COUNTED_ONE_IN = 1000
COUNTED_AT_LEAST = 20


def units(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Start, end, number of words and normal form of each unit; together they cover the text."""
    unspaced = not text.isascii() and UNSPACED.search(text)
    for match in UNITS.finditer(text):
        if match.end() > match.start():
            words = match.group().lower().split()
            normal = " ".join(words)
            yield match.start(), match.end(), len(words) + (len(UNSPACED.findall(normal)) // 2 if unspaced else 0), normal


def compared(found: list[tuple[int, int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Start, end and normal form of what is looked up: long units, and groups that start at short ones."""
    worded = [unit for unit in found if unit[2]]
    for i, (start, end, n, normal) in enumerate(worded):
        last = i
        while n < HASHED_WORDS and last + 1 < len(worded):
            last += 1
            end, n, normal = worded[last][1], n + worded[last][2], f"{normal} {worded[last][3]}"
        if n >= HASHED_WORDS:
            yield start, end, normal


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids, starts, digests = [], [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            for start, _, normal in compared(list(units(text))):
                ids.append(doc_id)
                starts.append(start)
                digests.append(hashlib.blake2b(normal.encode(), digest_size=DIGEST_BYTES).digest())
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(ids, batch.column("doc_id").type), pa.array(starts, pa.int32())], names=["digest", "doc_id", "start"])


def repeated_runs(text: str, repeats: set[int], min_words: int) -> list[tuple[int, int]]:
    """Spans to remove from a text, given where its repeated units and groups start.

    A group that overlaps its own first occurrence, as in "ha! ha! ha!", is no repeat of it.
    """
    found = list(units(text))
    ends: dict[int, int] = {}
    first: dict[str, int] = {}
    for start, end, normal in compared(found):
        if start not in repeats:
            first[normal] = end
        elif first.get(normal, 0) <= start:
            ends[start] = end
    runs: list[tuple[int, int]] = []
    begin = end = words = between = repeated_to = 0
    for start, stop, n, _ in [*found, (len(text), len(text), HASHED_WORDS, "")]:
        repeated_to = max(repeated_to, ends.get(start, 0))
        if start < repeated_to:
            if not words:
                begin, between = start, 0
            words, end, between = words + n + between, stop, 0
            continue
        between += n
        if between >= HASHED_WORDS:
            if words >= min_words:
                runs.append((begin, end))
            words = 0
    return runs


def _cut(min_words: int, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_at):
            texts, removed = [], []
            for text, starts in zip(batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
                spans = repeated_runs(text, set(starts), min_words) if starts else []
                ends = [0, *(end for _, end in spans)]
                texts.append("".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(text)], strict=True)) if spans else text)
                removed.append([{"start": a, "end": b} for a, b in spans])
            columns = [*batch.columns[:-1], pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
            columns[text_at] = pa.array(texts, batch.column(text_at).type)
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "removed"])

    return run


def later_occurrences(found: DataFrame, counted_one_in: int = COUNTED_ONE_IN) -> DataFrame:
    """Occurrences (digest, doc_id, start) other than the first of their digest.

    A line that stands in very many documents would put all of them into one task of the join. So
    the most common digests are found first, from a part of the rows. Theirs are few first places, which
    are sent to all tasks; the others meet by shuffle. Both ways give the same rows, so it only
    matters for speed which digests count as common.
    """
    place = F.struct("doc_id", "start")
    counted = found.where(F.pmod(F.xxhash64("doc_id", "start"), F.lit(counted_one_in)) == 0).groupBy("digest").count()
    counted = cut_lineage(counted.where(F.col("count") >= min(COUNTED_AT_LEAST, counted_one_in)))
    least = COMMON_SHARE * found.count() / counted_one_in
    common = F.broadcast(cut_lineage(counted.where(F.col("count") >= least).select("digest")))
    first = lambda rows: rows.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    often = found.join(common, "digest", "left_semi")
    seldom = found.join(common, "digest", "left_anti")
    later = often.join(F.broadcast(first(often)), "digest").unionByName(seldom.join(first(seldom), "digest"))
    return later.where(place != F.col("first")).drop("first")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Each row without the passages of its text that occur earlier in the corpus or in the text itself.

    Returns the input's columns, and removed: the spans cut out, as code point offsets (start, end) in
    the original text, in order (a column of that name is replaced). A text that is a copy of an
    earlier one ends up empty or nearly so; no row is dropped. A null text becomes empty. Rows that
    share an id are one document, whose repeats are looked up by position; a row with a null id is never cut.
    """
    source = texts_of(docs, id_col, text_col).where("doc_id IS NOT NULL")
    kind = source.schema["doc_id"].dataType.simpleString()
    schema, work = f"digest binary, doc_id {kind}, start int", new_work_dir(docs.sparkSession, "passages")
    source.mapInArrow(_occurrences, schema).write.parquet(work)  # a third of the size of a checkpoint
    found = docs.sparkSession.read.schema(schema).parquet(work)
    repeats = later_occurrences(found)
    rows = docs.drop("removed").withColumn(text_col, F.coalesce(text_col, F.lit("")))
    columns, own_id, own_starts = rows.columns, unused(rows, "cut_id"), unused(rows, "cut_starts")
    starts = repeats.groupBy(F.col("doc_id").alias(own_id)).agg(F.collect_list("start").alias(own_starts))
    out = T.StructType([*rows.schema.fields, T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))])
    cut = _cut(min_words, [c.lower() for c in columns].index(text_col.lower()))
    return rows.join(starts, F.col(id_col) == F.col(own_id), "left").select(*columns, own_starts).mapInArrow(cut, out)
