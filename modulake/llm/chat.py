"""Chat transcripts as token ids with a loss mask, assembled from separately encoded segments.

A turn is laid out as ``<|turn|>role<|text|>text<|end|>``. The three marks are reserved ids past
the vocabulary, spliced in between the ids of the segments, so no text can produce one. Strings
in a text that look like a mark of this or another common template get a backslash after their
first character (or one more, where some are there), so the plain form can be read back as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulake.llm.byte_bpe import ByteVocabulary, read_ranks, vocabulary
from modulake.session import ship_package

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: Control strings that are escaped in texts; each starts with a sign it holds only once.
CONTROLS = (*MARKS, "<s>", "</s>", "[INST]", "[/INST]")
_HEADS = "".join(sorted({re.escape(c[0]) for c in CONTROLS}))
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_PLAIN = re.compile(rf"([{_HEADS}])(\\*)({_TAILS})")
_ESCAPED = re.compile(rf"([{_HEADS}])\\(\\*)({_TAILS})")
LEARNED_ROLE = "assistant"
#: A long conversation is stored in parts of about this many tokens, each of whole turns.
PART_TOKENS = 200_000


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def assemble(turns: list[tuple[str, str]], vocab: ByteVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of some turns, and the mask of those that a model learns: the texts of assistant turns."""
    encode, (turn, text, end) = vocab.encoding.encode_ordinary, range(vocab.size, vocab.size + 3)
    ids: list[int] = []
    steps: list[tuple[int, int]] = []
    for role, content in turns:
        ids += [turn, *encode(escape(role)), text]
        begin = len(ids)
        ids += [*encode(escape(content)), end]
        if role == LEARNED_ROLE:
            steps += [(begin, 1), (len(ids) - 1, -1)]
    change = np.zeros(len(ids) + 1, np.int64)
    for at, by in steps:
        change[at] += by
    return np.array(ids, np.int32), np.cumsum(change)[:-1] > 0


def disassemble(ids: np.ndarray, mask: np.ndarray, vocab: ByteVocabulary) -> Iterator[tuple[str, str, str, int]]:
    """Role, text, learned text and length in characters of each turn, read back from its ids."""
    turn, text, end = range(vocab.size, vocab.size + 3)
    read = lambda part: vocab.encoding.decode(part.tolist())
    for a, b, c in zip(np.flatnonzero(ids == turn), np.flatnonzero(ids == text), np.flatnonzero(ids == end), strict=True):
        role, content = read(ids[a + 1 : b]), read(ids[b + 1 : c])
        learned = content if mask[b + 1 : c].all() else read(ids[b + 1 : c][mask[b + 1 : c]])
        yield unescape(role), unescape(content), unescape(learned) if mask[a : c + 1].any() else "", len(role) + len(content) + sum(map(len, MARKS))


def _tasks(rows: DataFrame, *order: str) -> DataFrame:
    """All rows of a conversation in one partition and in order; they are then streamed, not gathered."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(turns: DataFrame, ranks_path: str, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Token ids and loss mask of every conversation: conv_id, part, ids (array<int>), learned (array<boolean>).

    Rows are taken by turn number; rows with equal numbers, and repeated rows, follow each other by
    role and text. Null roles and texts count as empty; a null conversation id is one conversation. A
    conversation is one row, or several parts of whole turns if it is very long.
    """
    ship_package(turns.sparkSession)
    shared = turns.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, conv, part, held, size, some = vocabulary(shared.value), None, 0, [], 0, False

        def close(kind: pa.DataType) -> pa.RecordBatch:
            ids, learned = assemble(held, vocab)
            return pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([part], pa.int32()), pa.array([ids], pa.list_(pa.int32())), pa.array([learned], pa.list_(pa.bool_()))],
                                              names=["conv_id", "part", "ids", "learned"])

        for batch in batches:
            kind = batch.column("conv_id").type
            done = []
            for new, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if some and new != conv or size > 4 * PART_TOKENS:
                    done.append(close(kind))
                    part, held, size = part + 1 if new == conv else 0, [], 0
                conv, some = new, True
                held.append((role, text))
                size += len(role) + len(text)
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if some:
            yield close(kind)

    return _tasks(rows, "turn", "role", "text").mapInArrow(run, f"conv_id {kind}, part int, ids array<int>, learned array<boolean>")


def conversation_digests(formatted: DataFrame, ranks_path: str) -> DataFrame:
    """Read formatted conversations back and summarise them, to compare them with their source.

    Returns per conversation: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed of
    each turn), loss_chars and loss_sha256 (of the texts under the loss mask, joined) and
    formatted_chars (length of the plain form, marks and escapes included).
    """
    ship_package(formatted.sparkSession)
    shared = formatted.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, conv, now = vocabulary(shared.value), None, None
        out: list[tuple] = []
        for batch in batches:
            kind = batch.column("conv_id").type
            for i, new in enumerate(batch.column("conv_id").to_pylist()):
                if now is None or new != conv:
                    if now is not None:
                        out.append((conv, now[0], now[1].hexdigest(), now[2], now[3].hexdigest(), now[4]))
                    conv, now = new, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = batch.column("ids")[i].values.to_numpy()
                mask = batch.column("learned")[i].values.to_numpy(zero_copy_only=False)
                for role, text, learned, size in disassemble(ids, mask, vocab):
                    now[0] += 1
                    now[1].update(f"{role}\n{text}\n".encode())
                    now[2] += len(learned)
                    now[3].update(learned.encode())
                    now[4] += size
            if len(out) > 1000:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind if n == 0 else None) for n, x in enumerate(zip(*out, strict=True))], names=names)
                out = []
        if now is not None:
            out.append((conv, now[0], now[1].hexdigest(), now[2], now[3].hexdigest(), now[4]))
            yield pa.RecordBatch.from_arrays([pa.array(x, kind if n == 0 else None) for n, x in enumerate(zip(*out, strict=True))], names=names)

    return _tasks(formatted.select("conv_id", "part", "ids", "learned"), "part").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
