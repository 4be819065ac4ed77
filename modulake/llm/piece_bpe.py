"""SentencePiece BPE encoding through a table of prefixes, and decoding.

The library's encoder merges the best pair of neighbours again and again. The same ids follow
from one pass: every prefix of a text has one encoding, and its last token is the only
vocabulary piece ending there that is compatible with the last token of the prefix before it.
Two tokens are compatible if merging their joint characters gives just these two. An
Aho-Corasick automaton lists the pieces that end at each position, and the tokens are read off
the table backwards. No piece holds a blank after another character, so words are encoded on
their own and repeated words come from a cache of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from modulake.llm.batches import slices, texts_of

BLANK = "▁"
#: Words and token pairs remembered by one Python worker; each is forgotten as a whole when full.
CACHED_WORDS = 400_000
CACHED_PAIRS = 400_000
LONGEST_CACHED = 40
NEVER = float("-inf")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"


class PieceEncoder(dict):
    """Encodes words; as a dictionary it maps a word to its ids, packed as 32-bit integers."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.library
        self.ids, self.scores = {}, {}
        for i in range(sp.vocab_size()):
            if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                self.ids[sp.id_to_piece(i)] = i
                self.scores[sp.id_to_piece(i)] = sp.get_score(i)
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = np.array([sp.eos_id()], np.int32).tobytes()
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        words = f"{BLANK}*(?:[{_LETTERS}]+|[^{_LETTERS}{BLANK}]+)|{BLANK}+"
        whole = re.compile(words)
        if any(not whole.fullmatch(piece) for piece in self.ids):
            words = f"{BLANK}*[^{BLANK}]+|{BLANK}+"
            whole = re.compile(words)
            if any(not whole.fullmatch(piece) for piece in self.ids):
                words = "(?s:.+)"
        self.words = re.compile(words).findall

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text by repeated merging: the best-scored pair first, the leftmost of equals."""
        parts, score = list(text), self.scores.get
        ranks = [score(a + b, NEVER) for a, b in pairwise(parts)]
        while ranks and (best := max(ranks)) != NEVER:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(ranks):
                ranks[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding; an empty ``left`` means the start."""
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        known = self.pairs[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def tokens(self, word: str) -> list[str]:
        """Pieces of one word, and single characters where the vocabulary has none."""
        last: list[str] = []
        known = self.pairs.get
        for end, piece in self.automaton.iter(word):  # at each end the longest piece comes first
            if end < len(last):
                continue
            while end > len(last):
                last.append(word[len(last)])
            before = end - len(piece)
            left = last[before] if before >= 0 else ""
            fits = known((left, piece))
            if self.compatible(left, piece) if fits is None else fits:
                last.append(piece)
        last.extend(word[len(last) :])
        out, at = [], len(word) - 1
        while at >= 0:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def __missing__(self, word: str) -> bytes:
        ids: list[int] = []
        for token in self.tokens(word):
            known = self.ids.get(token)
            ids += [self.bytes[b] for b in token.encode()] if known is None else [known]
        packed = np.array(ids, np.int32).tobytes()
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, closed by the end id."""
        words = self.words(BLANK + text.replace(" ", BLANK)) if text else ()
        return np.frombuffer(b"".join(map(self.__getitem__, words)) + self.end, np.int32)


_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """This worker's encoder; it outlives the task, and so do its caches."""
    key = hash(model)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text as the sentencepiece library encodes it, and the text they decode to.

    Returns one row per input row: doc_id, ids (array<int>, the end id last), decoded (string).
    A null or empty text has the end id alone. Rows with equal ids or texts are kept apart, and an
    empty table gives an empty one. The model file is read once on the driver and sent along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in slices(batches):
            ids = [encoder.encode(text) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            decoded = [encoder.library.decode(x.tolist()) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))),
                 pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    source = texts_of(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
