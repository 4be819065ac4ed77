"""Jobs for readers: annotations, library catalog, lexicon, word index and references, over small made-up tables."""

import gzip
import re
from collections import defaultdict

from modulake.operators import lexicon as X
from modulake.operators import references as RF
from modulake.operators.modules import module_archives
from modulake.plans import library_jobs as LB
from modulake.sources.store import TableStore
from tables import bible_schema, schema, ts, write_tables
from test_archive_import import BIBLE, archive, database, manifest

VERSES = "abr string, book_number int, chapter int, verse int, text string"


def broken_annotation() -> bytes:
    """Made up for the test: a sound header and schema, but a page of the comments is overwritten."""
    content = database({"commentaries": ("book_number, text", [(1, "x" * 90) for _ in range(500)])})
    return content[:-8192] + b"\xff" * 4096 + content[-4096:]


def test_word_index_equals_a_plain_count(spark):
    rows = [("A", 1, 1, 1, "The <b class='x'>the</b>THE word<S>7</S>s"), ("A", 1, 1, 2, "a < b the"), ("A", 1, 1, 2, "the"), ("A", None, 1, 1, "the"),
            ("B", 1, 1, 1, "Éa éa éa ea 12x3y"), ("B", 1, 1, 2, None), ("B", 1, 1, 3, ""), ("B", 1, 1, 4, "<i\n>起初神 創造"), ("C", 1, 1, 1, "long " * 30000)]
    want = defaultdict(lambda: [0, []])
    for abr, *place, text in rows:
        words = re.findall(r"(?:[^\W\d_]|́)+", re.sub("<[^>]*>", " ", text or "").lower())
        for w in words:
            want[w, abr][0] += 1
        for w in set(words):
            want[w, abr][1].append(tuple(place))
    got = {(r.word, r.abr): [r.uses, [tuple(p) for p in r.places]] for r in X.word_index(spark.createDataFrame(rows, VERSES)).collect()}
    assert got == {k: [n, sorted(p, key=lambda x: [(v is not None, v or 0) for v in x])] for k, (n, p) in want.items()}


def test_lexicon_families_run_across_modules(spark):
    entries = spark.createDataFrame([("a", "H1", None, "x"), ("b", "H1", "s", None), ("a", "h1", None, "y"), ("a", None, None, "lost"), ("a", "H9", None, "z")],
                                    "module string, topic string, short_definition string, definition string")
    groups = spark.createDataFrame([("a", 1, "H2"), ("a", 1, "H1"), ("b", 1, "H3"), ("b", 1, "H4"), ("b", 2, "H2"), ("b", 2, "H5"), ("b", 7, None), ("b", None, "H8"), ("a", None, "H9")],
                                   "module string, group_id int, strong_number string")
    got = {r.term: ([tuple(e) for e in r.entries], r.family, r.members) for r in X.merged_lexicon(entries, groups).collect()}
    assert got == {
        "H1": ([("a", None, "x"), ("b", "s", None)], "H1", 3), "H2": ([], "H1", 3), "H5": ([], "H1", 3),
        "H3": ([], "H3", 2), "H4": ([], "H3", 2), "H8": ([], "H8", 1), "H9": ([("a", None, "z")], "H9", 1), "h1": ([("a", None, "y")], "h1", 1)}


def test_lexicon_without_groups(spark):
    entries = spark.createDataFrame([("a", "H1", None, "x")], "module string, topic string, short_definition string, definition string")
    groups = spark.createDataFrame([], "module string, group_id int, strong_number string")
    assert [(r.term, r.family, r.members) for r in X.merged_lexicon(entries, groups).collect()] == [("H1", "H1", 1)]


def test_references(spark):
    place = "abr string, book_number int, chapter int, verse int"
    stories = spark.createDataFrame([("A", 10, 1, 1), ("A", 9, 1, 1), ("A", 9, 1, 1), ("A", 10, 1, None), ("B", 1, 1, 1)], place)
    verses = spark.createDataFrame([("A", 10, 1, 1), ("C", 1, 1, 1)], place)
    got = sorted(tuple(r) for r in RF.audit_reference(stories, verses, RF.BIBLE_REFERENCES[4], "abr").collect())
    assert got == [("A", "stories", "verses", 3, 2, "9 1 1"), ("B", "stories", "verses", 1, 1, "1 1 1")]


def test_annotations(spark, tmp_path):
    columns = "book_number, chapter_number_from, verse_number_from, chapter_number_to, text"
    rows = [(10, 1, " 2 ", None, "<p> a </p>"), (10, 1, " 2 ", None, "<p> a </p>"), (None, "3.0", 1, 1, None)]
    files = {
        (1, "A.commentaries"): database({"commentaries": (columns + ", extra", [(*r, "e") for r in rows])}),
        (2, "A.commentaries"): database({"commentaries": (columns, [(1, 1, 1, 1, "t"), ("1a", 1, 1, 1, "t")])}),
        (1, "B.commentaries"): database(BIBLE),
        (1, "C.commentaries"): b"<html>",
        (1, "D.x.commentaries"): broken_annotation(),
        (1, "A.subheadings"): database({"subheadings": ("book_number, chapter, verse, subheading", [(1, 1, 1, "s")])}),
        (1, "A"): database(BIBLE),
    }
    rows_in = [(v, f"{m}.SQLite3", c) for (v, m), c in files.items()] + [(1, "sub/E.commentaries.SQLite3", b"")]
    spark.createDataFrame(rows_in, "version int, file string, content binary").write.parquet(f"{tmp_path}/module_files.parquet")
    got = [tuple(r) for r in LB.commentary_consolidation(spark, str(tmp_path), work=f"{tmp_path}/out").collect()]
    twice = (1, "A", "A.commentaries", 10, 1, 2, None, None, "<p> a </p>")
    assert sorted(got, key=str) == sorted([twice, twice, (1, "A", "A.commentaries", None, 3, 1, 1, None, None)], key=str)
    store = TableStore(spark, f"{tmp_path}/out")
    errors = {(r.version, r.module): r.error for r in store.read("annotation_errors").collect()}
    assert set(errors) == {(2, "A.commentaries"), (1, "B.commentaries"), (1, "C.commentaries"), (1, "D.x.commentaries")}
    assert errors[2, "A.commentaries"].endswith("in book_number") and errors[1, "B.commentaries"] == "no table commentaries"
    assert [tuple(r)[3:] for r in store.read("subheadings").collect()] == [(1, 1, 1, None, "s")]
    assert store.read("reading_plan").count() == store.read("devotions").count() == store.read("cross_references").count() == 0


def test_archives_that_hold_a_module(spark):
    members = spark.createDataFrame([(1, "B", "M.SQLite3"), (1, "C", "M.SQLite3"), (2, "A", ".SQLite3"), (1, "A", "M.SQLite3"), (1, "C", "sub/N.SQLite3")],
                                    "version int, abr string, member string")
    catalog = spark.createDataFrame([(2, "A", "full")], "version int, abr string, fil string")
    assert sorted(tuple(r) for r in module_archives(members, catalog).collect()) == [("M", "B", 1), ("full", "A", 2)]


def test_library_catalog(spark, folder):
    payload = manifest(1, {"A": ["{m1}A"]}).decode().replace('"abr": "A"', '"abr": "A", "des": "Text A"')
    root = write_tables(
        spark, folder, registry_fetches=[(1, 1, ts(1), payload)], schema_columns=bible_schema("A") + schema("B", "info", "name", "value"),
        archive_members=[(1, "A", ".SQLite3", 9, ts(1), b"SQLite format 3\x00"), (1, "A", "B.SQLite3", 9, ts(1), b"SQLite format 3\x00")],
        info_rows=[("A", "language", " EN\t"), ("A", "Description", "other name")], verse_rows=[("A", "1", "1", "1", "t")])
    assert [tuple(r) for r in LB.library_catalog(spark, root).collect()] == [("A", "A", "bible", "A", 1, "Text A", None, None, None, "en", 1)]


def test_lexicon_of_imported_archives(spark, tmp_path):
    dictionary = database({"info": BIBLE["info"], "dictionary": ("topic, definition", [("G1", "x"), ("G2", "y")]),
                           "cognate_strong_numbers": ("group_id, strong_number", [(1, "G2"), (1, "G7")])})
    spark.createDataFrame([(1, 1, ts(1), gzip.compress(manifest(1, {"A": ["{m1}A"]})))], "fetch_id long, expected_version int, fetched_at timestamp, content binary").write.parquet(f"{tmp_path}/manifest_files.parquet")
    spark.createDataFrame([("http://m1/A", archive(**{".dictionary.SQLite3": dictionary}))], "url string, content binary").write.parquet(f"{tmp_path}/mirror_files.parquet")
    got = {r.term: (len(r.entries), r.family, r.members) for r in LB.merged_lexicon(spark, str(tmp_path)).collect()}
    assert got == {"G1": (1, "G1", 1), "G2": (1, "G2", 2), "G7": (0, "G2", 2)}
