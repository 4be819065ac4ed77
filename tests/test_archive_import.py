"""The import from compressed manifests and mirrored archives, and the reading of module files."""

import gzip
import io
import json
import sqlite3
import zipfile

from modulake.plans import archive_import as AI
from modulake.specs import SPECS_BY_TYPE
from tables import ts

BIBLE = {
    "info": ("name, value", [("description", "d")]),
    "books": ("book_number, book_color, short_name, long_name", [(10, "#f", "G", "Gen")]),
    "verses": ("book_number, chapter, verse, text", [(10, 1, 1, "a"), (10, 1, 2.0, None), (10, "1", "3", b"\xff")]),
}


def database(tables: dict) -> bytes:
    con = sqlite3.connect(":memory:")
    for name, (columns, rows) in tables.items():
        con.execute(f'CREATE TABLE "{name}" ({columns})')
        con.executemany(f'INSERT INTO "{name}" VALUES ({", ".join("?" * len(columns.split(",")))})', rows)
    con.commit()
    return con.serialize()


def broken_table() -> bytes:
    """Made up for the test: a sound header and schema, but a page of the verses is overwritten."""
    many = BIBLE | {"verses": (BIBLE["verses"][0], [(1, 1, i, "x" * 90) for i in range(500)])}
    content = database(many)
    return content[:-8192] + b"\xff" * 4096 + content[-4096:]


def archive(**members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, content in members.items():
            z.writestr(name, content)
    return out.getvalue()


def manifest(version: int, downloads: dict) -> bytes:
    hosts = [{"alias": a, "path": f"http://{a}/%s", "priority": a} for a in ("m1", "m2")]
    return json.dumps({"version": version, "hosts": hosts, "downloads": [
        {"abr": abr, "fil": abr, "url": urls} for abr, urls in downloads.items()]}).encode()


def test_import_and_rerun(spark, tmp_path):
    good, other = database(BIBLE), database(BIBLE | {"verses": (BIBLE["verses"][0], [])})
    dictionary = database({"info": BIBLE["info"], "dictionary": ("topic, definition", [("G1", "x"), ("G2", "y")])})
    both = ["{m1}", "{m2}"]
    manifests = spark.createDataFrame([
        (1, 1, ts(1), gzip.compress(manifest(1, {"A": ["{m1}old"], "OLD": ["{m2}OLD"]}))),
        (2, 2, ts(2), gzip.compress(manifest(2, {a: [m + a for m in both] for a in ("A", "B", "C")}))),
        (3, 3, ts(3), gzip.compress(manifest(3, {}))[:-9]),
    ], "fetch_id long, expected_version int, fetched_at timestamp, content binary")
    served = {
        "http://m1/A": archive(**{".SQLite3": good})[:-30],  # made up for the test: cut off
        "http://m2/A": archive(**{".SQLite3": good, ".dictionary.SQLite3": dictionary, "sub/X.SQLite3": good,
                                  "both.SQLite3": good, "gap.SQLite3": broken_table(), "cut.SQLite3": good[:5000], ".SQLite3.txt": b""}),
        "http://m1/B": archive(**{"both.SQLite3": other, ".foo.SQLite3": good, ".plan.SQLite3": good, "page.SQLite3": b"<html>"}),
        "http://m2/OLD": archive(**{".SQLite3": good}),
    }
    mirrors = spark.createDataFrame(list(served.items()), "url string, content binary")
    run = AI.ArchiveImport(spark, manifests, mirrors, str(tmp_path))
    first = {r.module: tuple(r)[1:] for r in run.run().collect()}
    assert first == {
        "A": ("A", "bible", True, True, 5),
        "A.dictionary": ("A", "dictionary", True, True, 3),
        "both": ("both", "bible", True, True, 5),  # A's file counts, not B's
        "gap": ("gap", "bible", True, False, 0),
        "cut": ("cut", "bible", False, False, 0),
        "page": ("page", "bible", False, False, 0),
        "B.foo": ("B", None, False, False, 0),
        "B.plan": ("B", "plan", True, False, 0),
        "OLD": ("OLD", "bible", True, True, 5),
    }
    assert run.store.read("bible_verses").count() == 9
    assert [r.fetch_id for r in run.store.read("registry_rejects").collect()] == [3]
    ledger = {(r.version, r.abr): (r.downloaded, r.errors) for r in run.store.read("download_ledger").collect()}
    assert ledger == {(2, "A"): (True, None), (2, "B"): (True, None), (1, "OLD"): (True, None),
                      (2, "C"): (False, "http://m1/C: not served\nhttp://m2/C: not served")}
    # What was downloaded is not fetched again: the rerun works although the mirrors are gone.
    # Nor is anything checked or published again.
    kept = ["module_verdicts", "published_copies", *(s.output for specs in SPECS_BY_TYPE.values() for s in specs)]
    places = {name: run.store.current_location(name) for name in kept}
    again = AI.ArchiveImport(spark, manifests, mirrors.limit(0), str(tmp_path))
    assert {r.module: tuple(r)[1:] for r in again.run().collect()} == first
    assert {(r.version, r.abr): (r.downloaded, r.errors) for r in again.store.read("download_ledger").collect()} == ledger
    assert {name: again.store.current_location(name) for name in kept} == places
    widths = {(r.table_name, r.column_name): r.width for r in again.widths().collect()}
    assert widths["dictionary_entries", "topic"] == 2 and widths["bible_books", "long_name"] == 3
    # A new version brings a new copy of A, with a fault, and C. Only these are checked.
    newer = manifests.union(spark.createDataFrame([(4, 4, ts(4), gzip.compress(manifest(4, {"A": ["{m1}A4"], "C": ["{m1}C4"]})))], manifests.schema))
    twice = database(BIBLE | {"verses": (BIBLE["verses"][0], [(1, 1, 1, "a"), (1, 1, 1, "b")])})
    served = spark.createDataFrame([("http://m1/A4", archive(**{".SQLite3": twice})), ("http://m1/C4", archive(**{".SQLite3": good}))], mirrors.schema)
    third = AI.ArchiveImport(spark, newer, served, str(tmp_path))
    changed = {r.module: tuple(r)[1:] for r in third.run().collect()}
    assert changed["A"] == ("A", "bible", True, False, 0) and changed["C"] == ("C", "bible", True, True, 5)
    assert changed["OLD"] == first["OLD"] and changed["both"] == ("both", "bible", True, True, 2)  # now B's file
    verdicts = {r.module: (r.version, r.valid) for r in third.store.read("module_verdicts").collect()}
    assert (verdicts["A"], verdicts["C"], verdicts["OLD"], verdicts["both"]) == ((4, False), (4, True), (1, True), (2, True))
    assert {r.abr for r in third.store.read("bible_verses").select("abr").distinct().collect()} == {"C", "OLD"}


def test_module_scan(spark, tmp_path):
    files = [(1, "A.SQLite3", database(BIBLE)), (1, "_gap.SQLite3", broken_table()), (1, "sub/B.SQLite3", database(BIBLE)),
             (1, "page.SQLite3", b"<html>"), (1, "none.SQLite3", None), (1, ".SQLite3", b"")]
    spark.createDataFrame(files, "version int, file string, content binary").write.parquet(f"{tmp_path}/module_files.parquet")
    rows = AI.module_scan(spark, str(tmp_path)).collect()
    assert [(r.book_number, r.chapter, r.verse, r.text) for r in rows if r.module == "A"] == [
        ("10", "1", "1", "a"), ("10", "1", "2.0", None), ("10", "1", "3", "�")]
    assert {r.module for r in rows if r.error} == {"_gap", "page", "none"}
