"""Archives and module files read by several tasks, and widths measured while tables are written."""

import sqlite3

import pytest
from pyspark.sql import functions as F

from modulake.operators.consolidate import profile_widths
from modulake.sources.mirrors import read_archives
from modulake.sources.sqlite import row_id_ranges, scan_tables, split_tables
from modulake.sources.store import PublishError, TableStore
from test_archive_import import BIBLE, archive, database


def test_modules_of_one_archive_are_read_side_by_side(spark):
    members = {f"M{i}.SQLite3": database(BIBLE | {"verses": (BIBLE["verses"][0], [(i, 1, 1, "x")])}) for i in range(20)}
    # Made up for the test: a page in place of a module must not disturb the others.
    files = spark.createDataFrame([("u", archive(**members, **{"page.SQLite3": b"<html>"}))], "url string, content binary")
    fetched = spark.createDataFrame([(1, "A", None, "u")], "version int, abr string, fil string, url string")
    read = read_archives(fetched, files).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in read}) > 4
    assert {(r.version, r.abr) for r in read} == {(1, "A")}
    assert sorted((r.module, r["values"][0]) for r in read if (r.kind, r.table_name) == ("row", "verses")) == sorted((f"M{i}", str(i)) for i in range(20))
    assert [r.module for r in read if r.error] == ["page"]


@pytest.fixture(scope="module")
def module_files(spark, tmp_path_factory):
    """Files with row ids far apart, a column that hides the row id, a view, a table without row ids, and no rows."""
    folder = tmp_path_factory.mktemp("large")
    many = [(i, "x" * 100) for i in range(3000)]
    tables = {
        "plain": ["CREATE TABLE verses (verse, text)"],
        "sparse": ["CREATE TABLE verses (verse INTEGER PRIMARY KEY, text)", f"INSERT INTO verses VALUES ({-2**63}, 'least'), ({2**63 - 1}, 'greatest')"],
        "hidden": ["CREATE TABLE verses (verse, text, rowid DEFAULT 7)"],
        "keyed": ["CREATE TABLE verses (verse PRIMARY KEY, text) WITHOUT ROWID"],
        "all hidden": ["CREATE TABLE verses (verse, text, rowid, oid, _rowid_)"],
        "view": ["CREATE TABLE t (verse, text)", "CREATE VIEW verses AS SELECT * FROM t"],
        "none": ["CREATE TABLE verses (verse, text)", "CREATE TABLE t (verse, text)"],
        "other": ["CREATE TABLE t (verse, text)"],
    }
    for name, statements in tables.items():
        con = sqlite3.connect(str(folder / f"{name}.SQLite3"))
        for statement in statements:
            con.execute(statement)
        con.executemany(f"INSERT INTO {'t' if name in ('view', 'none', 'other') else 'verses'} (verse, text) VALUES (?, ?)", many)
        con.commit()
        con.close()
    return spark.createDataFrame([(str(folder / f"{name}.SQLite3"), name) for name in tables], "path string, module string")


def test_large_files_are_read_in_pieces(spark, module_files):
    pieces = {r.module: r["count"] for r in split_tables(module_files, "verses", 50_000).groupBy("module").count().collect()}
    assert pieces["plain"] > 4 and pieces["hidden"] > 4 and pieces["sparse"] > 4
    assert {m for m, n in pieces.items() if n == 1} == {"keyed", "all hidden", "view", "none", "other"}
    split, whole = (scan_tables(module_files, "verses", ["verse", "text"], split_bytes=b).groupBy("module", "verse", "text", "_error").count()
                    for b in (50_000, 1 << 40))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))
    assert {r.module: r["sum(count)"] for r in split.groupBy("module").sum("count").collect()} == {
        "plain": 3000, "sparse": 3002, "hidden": 3000, "keyed": 3000, "all hidden": 3000, "view": 3000}


def test_a_missing_file_is_one_piece():
    assert row_id_ranges("/nowhere/A.SQLite3", "verses", 1) == [(None, None)]


def test_widths_are_kept_with_each_version(spark, folder):
    store = TableStore(spark, folder)
    rows = spark.createDataFrame([(1, "a😀b", None, ""), (2, "ab", None, None)], "id int, name string, gone string, blank string")
    store.publish("texts", rows, key=["id"])
    store.publish("empty", rows.where("id > 5"), key=["id"])
    store.publish("unkeyed", rows.where("id = 2"))
    store.publish("numbers", rows.select("id"), key=["id"])
    expected = profile_widths({"texts": rows, "empty": rows.limit(0), "unkeyed": rows.where("id = 2")})
    assert sorted(map(tuple, store.widths("texts", "empty", "unkeyed", "numbers").collect())) == sorted(map(tuple, expected.collect()))
    with pytest.raises(PublishError):
        store.publish("texts", rows.withColumn("id", F.lit(1)).withColumn("name", F.lit("much longer")), key=["id"])
    assert store.widths("texts").where("column_name = 'name'").first().width == 3
    assert store.read("texts").count() == 2
