"""Ranked search and the filter audit on small made-up texts, each compared with a plain Python version."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from modulake.llm.byte_words import PIECE, TERMS, words
from modulake.llm.filter_audit import audit_filters
from modulake.llm.ranked_search import search, shared_sums

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}
ODD = [None, "", " \t", "...", "one", "Ärger! 你好 don't_STOP", "ab " * 40_000, "x" * 50_000, "cd ab", "cd ab"]


def made_up_texts(n, seed):
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdEF", k=r.randint(1, 3))) for _ in range(40)]
    return [" ".join(r.choices(vocabulary, k=r.randint(1, 60))) for _ in range(n)]


def plain_search(docs, items, top):
    held = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n_docs, length = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    asked = {}
    for i, t in items:
        asked.setdefault(i, set()).update(TERM.findall((t or "").translate(LOWER)))
    out = []
    for item, terms in asked.items():
        found = []
        for doc, c in held:
            m = 10 + 90 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            if score > 0 and doc is not None:
                found.append((-score, doc))
        out += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_terms", [500_000, 100])
def test_search_equals_plain_scores(spark, block_terms):
    docs = [*enumerate([*ODD, *made_up_texts(150, 1)]), (None, "ab cd"), (3, "ab"), (3, "ab")]
    items = [*enumerate([*made_up_texts(12, 2), None, "", "absent", "ab ab AB"]), (0, "one"), (5, "ab")]
    found = search(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS rank", "2 AS n", "3 AS terms"),
                   spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS term"), top=4, block_terms=block_terms)
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items, 4)


def test_search_of_nothing(spark):
    docs, items = spark.createDataFrame([(1, "ab")], "doc_id long, text string"), spark.createDataFrame([(1, "ab")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
    assert search(docs, items).count() == 1


def test_shared_sums_add_up():
    r = random.Random(3)
    common = r.sample(range(60), 9)
    queries = [list({*common, *r.sample(range(60), 8)}) for _ in range(30)]
    sums, rest = shared_sums(queries, 60)
    parts = [{t} for t in range(60)]
    for a, b in sums:
        assert parts[a].isdisjoint(parts[b])
        parts.append(parts[a] | parts[b])
    for query, own in zip(queries, rest, strict=True):
        assert sorted(t for p in own for t in parts[p]) == sorted(query)
    assert len(sums) + sum(map(len, rest)) < 0.7 * sum(map(len, queries))


def test_words_of_long_texts():
    text = "ab, Cd " * (PIECE // 3) + "é" * (2 * PIECE)
    assert [w for some in words(text) for w in some] == text.encode().split()
    assert [w.decode() for some in words(text, TERMS) for w in some] == TERM.findall(text.translate(LOWER))


def test_filter_audit_equals_applied_filters(spark):
    """Filters applied one after the other, in all orders, to texts that fail none to all of them."""
    r = random.Random(5)
    texts = [*ODD, *(" ".join(r.choices(["A", "b", "#", *(f"w{i}" for i in range(r.choice([5, 400])))], k=r.choice([20, 60, 90]))) for _ in range(60))]
    rows = [(i, t, r.choice(["s", "t", None])) for i, t in enumerate(texts + texts[:30])] + [(None, texts[20], "s"), (None, "only here", "s")]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 100, 2)] + [(4, 1, 0), (None, 1, 1)]
    found = audit_filters(spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS mask", "2 AS part"),
                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(x.part, x.filter_order, x.step): tuple(x)[3:] for x in found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley").collect()}
    first, good, toxic, docs = {}, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}, []
    for i, t, _ in sorted(rows, key=lambda x: (x[0] is None, x[0])):
        first.setdefault(t or "", i)
    for i, t, part in rows:
        w, t = (t or "").encode().split(), t or ""
        failed = {f for f, bad in zip("ABCDE", (len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), re.search(r"[#$%&*|]", t), first[t] != i), strict=True) if bad}
        docs.append((part or "", failed, i is not None and i in good, i is not None and i in toxic))
    assert len(got) == 3 * 600
    for part in ("", "s", "t"):
        own, shares, rows = [d for d in docs if d[0] == part], Counter(), {}
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                shares[f] += len(gone)
                rows[part, order, step] = (len(left), len(gone), sum(f in d[1] for d in own) - len(gone), sum(d[1] == {f} for d in own), sum(d[2] for d in gone), sum(d[3] for d in gone))
        assert all(got[key] == (*row, shares[key[1][key[2] - 1]]) for key, row in rows.items())
    assert audit_filters(spark.createDataFrame([], "doc_id long, text string, source string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0
