"""Token counts of sections, from one encoding of the whole document.

Encoding each section on its own gives other tokens than the document has. Here a document is
encoded once and its tokens are mapped to character spans. A token belongs to the section that
holds its deciding character: the first, the last, or the middle one, which lies where most of
the token does (a tie goes to the earlier section).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulake.llm.batches import slices, texts_of
from modulake.llm.byte_bpe import ByteVocabulary, read_ranks, vocabulary

RULES = ("most", "first", "last")
SECTION = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("n_tokens", pa.int64())])


def token_spans(text: str, vocab: ByteVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of each token; tokens may share a character of several bytes."""
    ids = np.array(vocab.encoding.encode_ordinary(text), np.int64)
    if not len(ids):
        return ids, ids
    ends = np.cumsum(vocab.lengths[ids])
    first, last = ends - vocab.lengths[ids], ends - 1
    if ends[-1] == len(text):
        return first, last
    char = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
    return char[first], char[last]


def deciding_characters(first: np.ndarray, last: np.ndarray, rule: str) -> np.ndarray:
    return {"first": first, "last": last, "most": (first + last) // 2}[rule]


def lines_of(text: str) -> np.ndarray:
    """Start and end of each line, its line feed included."""
    ends = np.flatnonzero(np.array(memoryview(text.encode("utf-32-le")).cast("I")) == 10) + 1 if "\n" in text else np.zeros(0, np.int64)
    if len(text) and (not len(ends) or ends[-1] != len(text)):
        ends = np.append(ends, len(text))
    return np.stack([np.concatenate(([0], ends[:-1])), ends], axis=1) if len(ends) else np.zeros((0, 2), np.int64)


def count_section_tokens(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                         sections_col: str | None = None, rule: str = "most") -> DataFrame:
    """Tokens of every document and of each of its sections.

    ``sections_col`` is an array of structs whose first two fields are a start and an end in code
    points; without it, a document's lines are its sections. Returns one row per input row: doc_id,
    n_tokens, sections (array of start, end, n_tokens, in the given order) and n_outside, the tokens
    in no section (null sections hold none). A null text has no tokens. Where sections overlap, a token counts in each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value)
        for batch in slices(batches):
            given = batch.column("sections").to_pylist() if sections_col else [None] * batch.num_rows
            totals, outside, ends, spans, counts = [], [], [0], [], []
            for text, sections in zip(batch.column("text").to_pylist(), given, strict=True):
                at = deciding_characters(*token_spans(text, vocab), rule)
                if sections_col:
                    own = np.array([list(s.values())[:2] for s in sections or () if s and None not in list(s.values())[:2]], np.int64).reshape(-1, 2)
                else:
                    own = lines_of(text)
                lo, hi = np.searchsorted(at, own[:, 0]), np.searchsorted(at, own[:, 1])
                hi = np.maximum(lo, hi)
                held = np.zeros(len(at) + 1, np.int64)
                np.add.at(held, lo, 1)
                np.add.at(held, hi, -1)
                totals.append(len(at))
                outside.append(int((np.cumsum(held)[:-1] == 0).sum()))
                spans.append(own)
                counts.append(hi - lo)
                ends.append(ends[-1] + len(own))
            flat = np.concatenate(spans)
            sections = pa.StructArray.from_arrays([pa.array(flat[:, 0], pa.int32()), pa.array(flat[:, 1], pa.int32()), pa.array(np.concatenate(counts), pa.int64())], fields=list(SECTION))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(totals, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), sections), pa.array(outside, pa.int64())],
                                             names=["doc_id", "n_tokens", "sections", "n_outside"])

    source = texts_of(docs, id_col, text_col, *([F.col(sections_col).alias("sections")] if sections_col else []))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_tokens long, sections array<struct<start:int,end:int,n_tokens:long>>, n_outside long")
