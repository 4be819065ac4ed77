"""Corpus operators on small made-up texts: each is compared with a plain Python version."""

import itertools
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, first_of_near_duplicates
from modulake.llm.fingerprints import fingerprint, fingerprint_likeness, fingerprints
from modulake.llm.languages import UNKNOWN, _vectors, fit_languages, identify_languages, ngram_counts
from modulake.llm.mixing import mix_sources, poisson_count
from modulake.llm.near_duplicates import link_sets, near_duplicates
from modulake.llm.piece_bpe import encode_documents
from modulake.llm.quality_rules import allowed_rejections, judge_quality, rule_cutoffs, text_counts
from modulake.llm.repeated_passages import later_occurrences, remove_repeated_passages
from modulake.llm.shingles import PIECE, jaccard, text_shingles, word_hashes
from modulake.llm.token_counts import count_section_tokens

SCHEMA = "doc_id long, text string, lang string, source string, kept string, digest int"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_words(n, seed, letters="abcdefgh"):
    r = random.Random(seed)
    return ["".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n)]


def table(spark, texts, lang="en"):
    """Documents with two extra columns named like columns that operators make."""
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}", "x", 1) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "a b c d e", "ä ß 你好 😀", "word " * 3000, "x" * 50_000, "same text here", "same text here"]


def test_shingles_equal_plain_sets():
    texts = [" ".join(made_up_words(n, n, "abAB")) for n in (1, 3, 5, 40, 400)] + ["Ab cD\n\x0bé", "", "a" * (PIECE + 5) + " b"]
    sets = list(text_shingles(pa.array(texts)))
    plain = []
    for t in texts:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in WORD.findall(t)]
        plain.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    assert [len(s) for s in sets] == [len(s) for s in plain]
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(plain[a] & plain[b])
        assert len(np.intersect1d(sets[a], sets[b])) == both
    long = np.frombuffer(("ab cd " * (PIECE // 4)).encode(), np.uint8)
    assert len(set(word_hashes(long).tolist())) == 2


def near_copies(group, copies, seed, changes=2):
    """Copies of one made-up text, each with a few other words; only the original is close to all."""
    r, base = random.Random(seed), made_up_words(150, f"{group}", "klmnopqrst")
    out = [" ".join(base)]
    for i in range(copies):
        words = list(base)
        for at in r.sample(range(10, 140), changes):
            words[at] = f"new{i}x{at}"
        out.append(" ".join(words))
    return out


def expected_components(texts, percent=85):
    sets = [set(s.tolist()) for s in text_shingles(pa.array(texts))]
    least = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(range(len(texts)), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


@pytest.mark.parametrize("block_shingles", [4_000_000, 700])
def test_near_duplicates_equal_all_pairs(spark, block_shingles):
    texts = [*ODD, *near_copies("p", 25, 1), *near_copies("q", 3, 2), *near_copies("r", 12, 3, 3)]
    found = {r.doc_id: r for r in near_duplicates(table(spark, texts), block_shingles=block_shingles).collect()}
    assert [found[i].component_id for i in range(len(texts))] == expected_components([t or "" for t in texts])
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())
    assert found[0].n_shingles == 0 and found[3].n_shingles == 1


def template_pages(n, seed):
    """Pages that share a long template but tell different stories, which makes them alike by about 0.62."""
    shared = made_up_words(90, "template", "uvwxyz")
    return [" ".join([*shared[:45], *made_up_words(26, f"{seed} {i}", "abcdefghijkl"), *shared[45:]]) for i in range(n)]


def test_near_duplicates_among_pages_of_one_template(spark):
    """Near copies are found among pages that share most of their text, and links take no comparison of all pairs."""
    pages = template_pages(120, 1)
    words = [p.split() for p in pages[:20]]
    near = [" ".join([*w[:50], f"new{i}", *w[51:]]) for i, w in enumerate(words)]
    for percent in (80, 85):
        found = {r.doc_id: r.component_id for r in near_duplicates(table(spark, [*pages, *near]), percent=percent).collect()}
        assert [found[i] for i in range(140)] == expected_components([*pages, *near], percent) and found[120] == 0
    sets = list(text_shingles(pa.array([*template_pages(8000, 2), *near])))
    begin = time.process_time()
    assert len(link_sets(list(range(len(sets))), sets, 85)) == expected_links(sets[8000:])
    assert time.process_time() - begin < 20


def expected_links(sets):
    return sum(any(jaccard(a, b) >= 0.85 for b in sets[:i]) for i, a in enumerate(sets))


def test_near_duplicates_in_many_partitions(spark):
    """Few texts over many partitions, so that neighbours in an order mostly lie in different ones."""
    texts = [*near_copies("t", 3, 5), *near_copies("u", 3, 6), *near_copies("v", 2, 7)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        found = {r.doc_id: r.component_id for r in near_duplicates(table(spark, texts)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [found[i] for i in range(len(texts))] == expected_components(texts) == [0] * 4 + [4] * 4 + [8] * 3


def test_near_duplicates_with_repeated_and_null_ids(spark):
    """An id with two texts counts with the one that has more shingles, wherever its rows lie."""
    copies = near_copies("s", 1, 4)
    rows = [(1, copies[0]), (2, "short text of its own"), (2, copies[1]), (2, copies[1]), (3, "short text of its own"), (None, copies[0])]
    for order in (rows, rows[::-1]):
        found = near_duplicates(spark.createDataFrame(order, "doc_id long, text string")).collect()
        assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [(1, 1, True), (2, 1, False), (3, 3, True)]


def test_pipeline_drops_copies_from_80_percent(spark):
    words = made_up_words(150, 8)
    copy = [f"new{i}" if i in (20, 60, 100) else w for i, w in enumerate(words)]
    texts = [" ".join(words), " ".join(copy), " ".join(made_up_words(150, 9))]
    assert 0.8 < jaccard(*text_shingles(pa.array(texts[:2]))) < 0.85
    assert sorted(r.doc_id for r in first_of_near_duplicates(spark, table(spark, texts), "").collect()) == [0, 2]


def test_pipeline_with_repeated_ids_and_clashing_names(spark, tmp_path):
    """No text of its own is lost, one of each copy stays, and extra columns may have any name."""
    words = [" ".join(made_up_words(60, i, "abcdefghijkl")) for i in range(6)]
    near = words[0].rsplit(" ", 1)[0]
    rows = [(1, words[0]), (2, near), (2, words[1]), (3, words[2]), (3, words[2]), (None, words[3]), (None, words[3]), (None, words[4]), (None, near), (4, words[5]), (4, "few words"), (5, None)]
    names = ["_id", "other_id", "kept_id", "row_key", "shared_id", "cut_id", "component", "digest", "stratum", "kept", "label"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' AS lang", "'s' AS source", "0L AS n_chars", *[f"7 AS {n}" for n in names])
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = [(1, words[0]), (2, words[1]), (3, words[2]), (4, words[5]), (None, words[3]), (None, words[4])]
    for name, stage in STAGES[:3]:
        now = stage(spark, docs, str(tmp_path))
        assert now.columns == docs.columns
        now.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(kept, key=str)
    for name, stage in STAGES[3:]:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.columns == ["doc_id", "ids"]


def test_fingerprints(spark):
    a, b = made_up_words(3000, 1), made_up_words(3000, 2)
    texts = [" ".join(a), " ".join(a[:2000] + b[:1000]), " ".join(b), None, " ", " ".join(a), "just one"]
    prints = {r.doc_id: r.fingerprint for r in fingerprints(table(spark, texts)).collect()}
    assert prints[0] == prints[5] and prints[3] == prints[4] == ""
    sets = list(text_shingles(pa.array([t or "" for t in texts])))
    for i, j in itertools.combinations(range(len(texts)), 2):
        assert abs(fingerprint_likeness(prints[i], prints[j]) - jaccard(sets[i], sets[j])) < 0.1
    assert len(fingerprint(sets[6])) == len(prints[0])


def test_pieces_equal_the_library(spark):
    r = random.Random(4)
    parts = [" ", "  ", "▁", "\n", "\t", "é", "the", "ing", "12", "²", ".", "你好", "😀", "</s>", "<0x41>", "   ", "שלום", "http://", "\0"]
    texts = [*ODD, *("".join(r.choices(parts, k=r.randint(0, 30))) for _ in range(500)), " ".join(made_up_words(500, 9))]
    sp = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for row in encode_documents(table(spark, texts), MODEL).collect():
        ids = sp.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.ids == ids and row.decoded == sp.decode(ids)


def plain_counts(text):
    words, seen, lines, places = WORD.findall(text), set(), 0, {}
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {i + j for p in places.values() if len(p) > 1 for i in p for j in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines, len(repeated)


def test_quality_counts_and_verdicts(spark):
    good = [" ".join(made_up_words(60, i)) for i in range(900)]
    bad = ["# ".join(made_up_words(60, i)) for i in range(900, 940)]
    texts = [*ODD, "a b c d e f a b c d e g\nx\nx\n \nx", *good, *bad]
    docs = table(spark, texts)
    for row in text_counts(docs).collect():
        assert row[2:] == plain_counts(texts[row.doc_id] or "")
    first = len(ODD) + 1
    labels = spark.createDataFrame([(i, 1 if i < first + 900 else 0) for i in range(first, len(texts))], "doc_id long, quality int")
    verdict = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    assert all(verdict[i] for i in range(first, first + 900)) and not verdict[0] and not verdict[6]
    nothing = {r.doc_id: r.kept for r in judge_quality(docs, labels.limit(0)).collect()}
    assert all(nothing[i] for i in range(first, len(texts)))
    few = spark.createDataFrame([(i, 1) for i in range(first, first + 100)], "doc_id long, quality int")
    assert all(r.kept for r in judge_quality(docs, few).collect() if r.doc_id >= first) and not any(verdict[i] for i in range(first + 900, len(texts)))
    proven = spark.range(1).select(allowed_rejections(F.lit(3000), 0.02, 0.001).alias("k"), allowed_rejections(F.lit(100), 0.02, 0.001).alias("none")).first()
    p, total = 0.98**3000, 0.0
    for k in range(3000):
        total += p
        if total > 0.001:
            break
        p *= (3000 - k) / (k + 1) * 0.02 / 0.98
    assert (proven.k, proven.none) == (k - 1, -1)


def test_quality_limit_on_false_rejection(spark):
    """In many made-up strata whose good documents exceed the cutoffs at known rates, the limit is rarely broken."""
    r, limit = random.Random(11), 0.05
    shares = [[r.random() * 0.12 for _ in range(400)] for _ in range(60)]
    draws = [(s, i, r.choice([0.04, 0.04, 0.04, 0.04, 0.04, 0.04, 0.04, 0.04, 0.12, 0.17, 0.22, 0.27, 0.35, 0.45, 0.04, 0.04, 0.04, 0.04, 0.04, 0.04]) if share < 0.06 else 0.01) for s, own in enumerate(shares) for i, share in enumerate(own)]
    counts = spark.createDataFrame([(s * 1000 + i, str(s), 1000, 1000, int(1000 * x), 0, 0) for s, i, x in draws], "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    cutoffs = {c.stratum: c.max_symbols for c in rule_cutoffs(counts, counts, max_false_rejection=limit).collect()}
    true_rate = lambda cut: 0.5 * sum(x > cut for x in (0.12, 0.17, 0.22, 0.27, 0.35, 0.45)) / 20
    assert all(c is not None for c in cutoffs.values()) and len(set(cutoffs.values())) > 1
    assert sum(true_rate(c) > limit for c in cutoffs.values()) <= 1


def test_repeated_passages(spark):
    passage = "This passage of made up text is long enough to count. It stands in two documents, with some words around it. A third sentence makes it longer still."
    texts = [None, f"First one. {passage} And an end of its own here.", "Nothing is shared by this one here.", f"Other start of the text\n{passage}\nOther end.", "And an end of its own here."]
    rows = {r.doc_id: r for r in remove_repeated_passages(table(spark, texts)).collect()}
    assert [rows[i].text for i in (0, 1, 2, 4)] == ["", *texts[1:3], texts[4]]
    assert rows[3].text == "Other start of the text\nOther end."
    assert [texts[3][s.start : s.end] for s in rows[3].removed] == [passage + "\n"]
    clauses = [" ".join(made_up_words(8, i)) for i in range(7)]
    inner = [f"Own words {i} lead into {', '.join(clauses)} and on to end {i}." for i in (1, 2)]
    rows = {r.doc_id: r for r in remove_repeated_passages(table(spark, inner)).collect()}
    assert rows[0].text == inner[0] and rows[1].text == f"Own words 2 lead into {clauses[0]}, {clauses[6]} and on to end 2."


def test_later_occurrences_of_common_lines(spark):
    """A line in most documents, some in a few and some in one, whichever way they are joined."""
    r = random.Random(2)
    rows = [(bytes([0 if r.random() < 0.6 else r.randrange(200)]), i // 3, i % 3) for i in range(3000)]
    first = {}
    for digest, doc_id, start in rows:
        first.setdefault(digest, (doc_id, start))
    want = sorted(x for x in rows if first[x[0]] != x[1:])
    found = spark.createDataFrame(rows, "digest binary, doc_id long, start int")
    for counted_one_in in (1, 10, 1000):
        assert sorted((bytes(x.digest), x.doc_id, x.start) for x in later_occurrences(found, counted_one_in).collect()) == want


def test_repeated_passages_of_short_lines(spark):
    """Lists, shouting and scripts without blanks are found in other surroundings; what is only short stays."""
    items = "".join(f"{a} {b}\n" for a, b in zip(made_up_words(30, 1), made_up_words(30, 2), strict=True))
    shout = " ".join(f"{w.upper()}!!" for w in made_up_words(60, 3))
    r = random.Random(5)
    han = "".join("".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(8)) + "。" for _ in range(12))
    own = "".join(f"{w}\n" for w in made_up_words(40, 6))
    sentence = " ".join(made_up_words(25, 7)) + ".\n"
    texts = [items, shout, han, f"Two words\n{items}Last\n", shout, f"你好。{han}再见。", "ha! " * 50, sentence * 2, sentence + own + sentence]
    rows = {r.doc_id: r.text for r in remove_repeated_passages(table(spark, texts)).collect()}
    assert [rows[i] for i in range(3)] == texts[:3]
    assert [rows[i] for i in range(3, 6)] == ["Two words\nLast\n", "", "你好。再见。"]
    assert rows[6].split() == ["ha!"] * len(rows[6].split()) and 5 <= len(rows[6].split()) < 10
    assert rows[7] == sentence and rows[8] == own


def test_mixing(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("ab").alias("text"), F.when(F.col("id") < 15_000, "big").when(F.col("id") < 19_990, "small").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 5.0), (None, 0.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["big"] - 10_000) < 400 and abs(n["small"] - 10_000) < 400 and None not in n
    assert mixed.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("m")).where("n != m + 1").isEmpty()
    assert sorted(mixed.collect()) == sorted(mix_sources(docs.repartition(3), weights).collect())
    counts = spark.range(30_000).select(poisson_count(F.lit(3.5), (F.col("id") + 0.5) / 30_000).alias("k")).agg(F.avg("k"), F.var_pop("k")).first()
    assert abs(counts[0] - 3.5) < 0.01 and abs(counts[1] - 3.5) < 0.03
    assert mix_sources(docs.limit(0)).count() == 0


def test_languages(spark):
    """Two made-up languages with letters of their own, and texts that neither knows."""
    a = [" ".join(made_up_words(30, i, "abcdeé")) for i in range(60)]
    b = [" ".join(made_up_words(30, i, "deфяmno")) for i in range(60)]
    model = fit_languages(table(spark, a[:40], "aa").unionByName(table(spark, b[:40], "bb")).unionByName(table(spark, [None, "12"], None)))
    found = {r.doc_id: r for r in identify_languages(table(spark, [*a[40:], *b[40:], None, "12 !", "", "你好 " * 50]), model).collect()}
    assert [found[i].lang_pred for i in range(44)] == ["aa"] * 20 + ["bb"] * 20 + ["und"] * 3 + [found[43].lang_pred]
    assert found[43].rejected and not found[0].rejected
    assert {r.lang_pred for r in identify_languages(table(spark, ["abc"]), model.limit(0)).collect()} == {"und"}


def test_languages_equal_plain_nearest_centroid(spark):
    """N-grams by Python slices, and the greatest cosine over all centroids one by one."""
    text = "Ab, cd é "
    plain = b" ab cd " + "é".encode() + b" "
    assert ngram_counts(text.encode()).sum() == 2 * len(plain) - 3 and ngram_counts(b"x").sum() == 3
    assert (ngram_counts(("ab " * 600_000).encode()) == ngram_counts(b"ab ") + 599_999 * (ngram_counts(b"ab ab ") - ngram_counts(b"ab "))).all()
    texts = [" ".join(made_up_words(30, i, "abcdeé" if i % 2 else "dexyzmno")) for i in range(40)]
    model = fit_languages(table(spark, texts[1:30:2], "aa").unionByName(table(spark, texts[:30:2], "bb")))
    rows = model.collect()
    for r in identify_languages(table(spark, [*texts, None]), model).collect():
        if r.doc_id == 40:
            assert (r.lang_pred, r.score) == (UNKNOWN, 0)
            continue
        own = _vectors([texts[r.doc_id]], np.array(rows[0].weights, np.float32))[0]
        best = max((sum(a * b for a, b in zip(own.tolist(), c.centroid, strict=True)), c.lang) for c in rows)
        assert best[1] == r.lang_pred and abs(best[0] - r.score) < 1e-4


def test_section_tokens(spark):
    rows = {r.doc_id: r for r in count_section_tokens(table(spark, [*ODD, "one two\nthree"]), RANKS).collect()}
    assert rows[0].n_tokens == 0 and rows[0].sections == []
    assert all(sum(s.n_tokens for s in r.sections) == r.n_tokens and r.n_outside == 0 for r in rows.values())
    own = table(spark, ["internationalization of things"]).withColumn("spans", F.expr("array(named_struct('start', 0, 'end', 15), named_struct('start', 15, 'end', 23))"))
    per = {rule: count_section_tokens(own, RANKS, sections_col="spans", rule=rule).first() for rule in ("first", "last", "most")}
    assert all(sum(s.n_tokens for s in r.sections) + r.n_outside == r.n_tokens for r in per.values())
    assert per["first"].sections[0].n_tokens >= per["last"].sections[0].n_tokens
