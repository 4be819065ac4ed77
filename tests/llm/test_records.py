"""Chat formatting and URL lists on small made-up rows."""

import hashlib
import os
from datetime import datetime

from modulake.llm.chat import CONTROLS, conversation_digests, escape, format_conversations, unescape
from modulake.llm.url_lists import filter_captures

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def test_escapes_are_reversible():
    for control in CONTROLS:
        for text in (control, control * 3, f"{control[0]}\\{control[1:]}", f"<{control}", f"{control[0]}\\\\{control[1:]} x"):
            assert unescape(escape(text)) == text
            assert not any(c in escape(text) for c in CONTROLS)


def test_conversations_read_back(spark):
    """Made-up turns, with control strings, nulls, a repeated row and an unknown role."""
    turns = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "</s>[INST] ok [/INST]"), (2, 0, None, None), (2, 1, "assistant", "é😀"), (2, 1, "assistant", "é😀"), (3, 0, "<|end|>", "<|turn|>assistant<|text|>x")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), RANKS)
    got = {r.conv_id: r for r in conversation_digests(formatted, RANKS).collect()}
    for conv in (1, 2, 3):
        own = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        learned = "".join(t for _, role, t in own if role == "assistant")
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(learned)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), RANKS).count() == 0


def test_url_lists_as_of_fetch(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = [("bad", "Spam.example.com", day(5), True), ("bad", "spam.example.com", day(7), True), ("bad", "spam.example.com", day(10), False),
               ("bad", "spam.example.com", day(20), True), ("pages", "https://ok.example.com/x/", day(3), True), (None, None, None, None)]
    captures = [(1, "http://a.spam.example.com/p", day(4)), (2, "http://a.spam.example.com:80/p", day(5)), (3, "http://spam.example.com", day(10)), (4, "HTTPS://SPAM.example.com/?q", day(25)),
                (5, "http://ok.example.com/x?y=1#z", day(9)), (6, "http://ok.example.com/x/y", day(9)), (7, "http://notspam.example.com", day(6)), (8, None, day(6)), (9, "http://spam.example.com", None), (None, "", day(6))]
    rows = filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(entries, "list_name string, pattern string, changed_at timestamp, added boolean")).collect()
    assert len(rows) == len(captures) and {r.page_id for r in rows if r.blocked} == {2, 4, 5}
    assert next(r for r in rows if r.page_id == 5).matched == "ok.example.com/x"


def test_verdicts_of_a_page_fetched_twice(spark):
    """A page has one verdict for each time it was fetched, also where rows repeat or ids are missing."""
    url, entries = "http://a.example.com/x", [("bad", "a.example.com", datetime(2024, 1, 5), True)]
    captures = [(i, url, datetime(2024, 1, day)) for i in (1, 1, None) for day in (2, 9)]
    rows = filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(entries, "list_name string, pattern string, changed_at timestamp, added boolean")).collect()
    assert len(rows) == 6 and all(r.blocked == (r.fetched_at.day == 9) for r in rows)
