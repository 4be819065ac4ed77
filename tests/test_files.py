"""Real module files: SQLite discovery and scans, and archive download with mirror failover."""

import os
import sqlite3
import zipfile

import pytest
from pyspark.sql import functions as F

from modulake.operators.validate import Validation
from modulake.sources import archives as A
from modulake.sources import sqlite as S


def make_module(path, tables):
    """Write a SQLite file holding ``tables``: name -> (column declarations, rows)."""
    con = sqlite3.connect(path)
    for name, (decls, rows) in tables.items():
        con.execute(f'CREATE TABLE "{name}" ({", ".join(decls)})')
        if rows:
            marks = ", ".join("?" for _ in decls)
            con.executemany(f'INSERT INTO "{name}" VALUES ({marks})', rows)
    con.commit()
    con.close()


BIBLE = {
    "info": (["name TEXT", "value TEXT"], [("description", "d")]),
    "books": (["book_number NUMERIC", "book_color TEXT", "short_name TEXT", "long_name TEXT"], [(10, "#f", "G", "Gen")]),
    "verses": (["book_number INTEGER", "chapter INTEGER", "verse", "text TEXT"],  # verse has no affinity
               [(10, 1, 1, "In the beginning"), (10, 1, 2.0, "mixed <S>1</S>"), (10, 1, "3", None)]),
}


@pytest.fixture(scope="module")
def module_folder(tmp_path_factory):
    d = tmp_path_factory.mktemp("modules")
    make_module(str(d / "GOOD.SQLite3"), BIBLE)
    dup = dict(BIBLE)
    dup["verses"] = (BIBLE["verses"][0], [(10, 1, 1, "a"), (10, 1, 1, "b")])
    make_module(str(d / "Q'9+ 文.SQLite3"), dup)
    # Made up for the test: a file with the module suffix that is not a database.
    (d / "BROKEN.SQLite3").write_bytes(b"this is not a database at all")
    (d / "notes.txt").write_text("ignored")
    return str(d)


def test_listing_and_discovery(spark, module_folder):
    files = S.list_module_files(spark, module_folder)
    assert sorted(r.module for r in files.collect()) == ["BROKEN", "GOOD", "Q'9+ 文"]
    disc = S.discover_schemas(files).collect()
    errors = {r.module: r.error for r in disc if r.error}
    assert set(errors) == {"BROKEN"}
    cols = {(r.module, r.table_name, r.column_name): r.declared_type for r in disc if not r.error}
    assert cols[("GOOD", "books", "book_number")] == "NUMERIC"
    assert ("Q'9+ 文", "verses", "text") in cols


def test_scan_reads_text_and_reports_unreadable(spark, module_folder):
    files = S.list_module_files(spark, module_folder)
    rows = S.scan_tables(files, "verses", ["book_number", "chapter", "verse", "text", "absent"]).collect()
    good = sorted((r.verse, r.text, r.absent) for r in rows if r.module == "GOOD")
    assert good == [("1", "In the beginning", None), ("2.0", "mixed <S>1</S>", None), ("3", None, None)]
    assert [r._error is not None for r in rows if r.module == "BROKEN"] == [True]


def test_validation_over_files(spark, module_folder):
    files = S.list_module_files(spark, module_folder)
    tables = S.ModuleFileTables(spark, files)
    mods = files.select("module").where(~F.col("module").contains("."))
    report = {r.module: r.validation_error for r in Validation(tables, "bible", modules=mods).report().collect()}
    assert report["GOOD"] is None
    assert report["Q'9+ 文"] == "\n----- verses ------\nNot unique verses: 10 1 1"
    assert report["BROKEN"].startswith("\n----- info ------\ntable info ")


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)


def test_fetch_fails_over_to_a_working_mirror(spark, tmp_path, module_folder):
    good = open(os.path.join(module_folder, "GOOD.SQLite3"), "rb").read()
    m2, m3 = tmp_path / "m2", tmp_path / "m3"
    m2.mkdir()
    m3.mkdir()
    (m2 / "AAA.zip").write_bytes(b"corrupt archive")  # made up for the test: not a ZIP
    _zip(str(m3 / "AAA.zip"), {".SQLite3": good, ".commentaries.SQLite3": b"x", "../../evil.txt": b"x"})
    pending = spark.createDataFrame(
        [(1, "AAA", "AAA", [f"file://{tmp_path}/m1/AAA.zip", f"file://{m2}/AAA.zip", f"file://{m3}/AAA.zip"]),
         (1, "BBB", "BBB", [f"file://{tmp_path}/m1/BBB.zip"]),
         (1, "CCC", "CCC", None)],
        "version int, abr string, fil string, urls array<string>")
    dest = str(tmp_path / "versions")
    out = {r.abr: r for r in A.archive_fetch(pending, dest, timeout=5).collect()}
    a = out["AAA"]
    assert a.downloaded and a.errors is None and [x.error is None for x in a.attempts] == [False, False, True]
    names = {m.file_name: m.unsafe for m in a.members}
    assert names == {"AAA.SQLite3": False, "AAA.commentaries.SQLite3": False, "AAA../../evil.txt": True}
    assert os.path.exists(os.path.join(dest, "version=1", "AAA", "AAA.SQLite3"))
    assert not os.path.exists(os.path.join(dest, "evil.txt"))
    assert not out["BBB"].downloaded and "BBB.zip" in out["BBB"].errors
    assert out["CCC"].errors == "no mirrors"
    files = S.list_module_files(spark, os.path.join(dest, "version=1", "AAA"))
    assert sorted(r.module for r in files.collect()) == ["AAA", "AAA.commentaries"]
