"""Parallel verses, passages and concordance over small made-up tables."""

from modulake.operators import modules as MO
from modulake.operators import scripture as S
from modulake.sources.sqlite import list_module_files

VERSES = [("B", 1, 1, 1, "<S>07</S>x<S>7</S>"), ("A", 1, 1, 1, None), ("A", 1, 1, 2, "two <S>7</S>"), ("A", 1, 2, 1, "three<s>9</s>"), ("A", 2, 1, 1, ""), ("A", None, 1, 1, "<S>0</S>")]
COLUMNS = "abr string, book_number int, chapter int, verse int, text string"


def test_parallel_verses(spark):
    got = {tuple(r)[:3]: r for r in S.parallel_verses(spark.createDataFrame(VERSES, COLUMNS)).collect()}
    assert {k: (r.translations, r.missing) for k, r in got.items()} == {(1, 1, 1): (2, 0), (1, 1, 2): (1, 1), (1, 2, 1): (1, 1), (2, 1, 1): (1, 0)}
    assert [tuple(t) for t in got[1, 1, 1].texts] == [("A", None), ("B", "<S>07</S>x<S>7</S>")]


def test_passages(spark):
    headings = [("A", 1, 1, 2, 2, "b"), ("A", 1, 1, 2, None, "c"), ("A", 1, 1, 2, 1, "z"), ("A", 1, 1, 2, 1, None), ("A", 1, 9, 1, None, None), ("C", 1, 1, 1, None, "t")]
    stories = spark.createDataFrame(headings, "abr string, book_number int, chapter int, verse int, order_if_several int, title string")
    got = sorted(tuple(r) for r in S.story_passages(stories, spark.createDataFrame(VERSES, COLUMNS)).collect())
    assert got == [("A", 1, 1, 2, ["z", "b", "c"], 2, 2, 1, "two <S>7</S>\nthree<s>9</s>"), ("A", 1, 9, 1, [], 0, None, None, None), ("C", 1, 1, 1, ["t"], 0, None, None, None)]


def test_concordance(spark):
    entries = spark.createDataFrame([("G7",), ("H7",), ("h7",), ("H07",), ("H7\n",), ("H8",)], "topic string")
    got = sorted(tuple(r) for r in S.strong_concordance(spark.createDataFrame(VERSES, COLUMNS), entries).collect())
    assert got == [("0", 1, 1, 1, 0), ("7", 3, 2, 2, 2)]


def test_module_names_may_start_with_an_underscore(spark, tmp_path):
    for name in ("_U.SQLite3", "A.SQLite3", ".SQLite3", "readme.txt"):
        (tmp_path / name).write_bytes(b"x")
    assert sorted(r.module for r in list_module_files(spark, str(tmp_path)).collect()) == ["A", "_U"]


def test_total_without_attached_modules(spark):
    none = spark.createDataFrame([("x", None, False)], "module string, mtype string, attached boolean")
    assert [tuple(r) for r in MO.module_count(none).collect()] == [(None, 0)]
