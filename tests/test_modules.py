"""Archive members to module files, classification and attachment."""

import pytest

from modulake.operators import modules as MO
from tables import ts

MAGIC = bytearray(b"SQLite format 3\x00")
JUNK = bytearray(b"PK\x03\x04" + b"\x00" * 12)
MEMBERS = "version int, abr string, member string, size_bytes bigint, modified_at timestamp, magic binary"


@pytest.fixture(scope="module")
def members(spark):
    rows = [
        (1, "AAA", ".SQLite3", 10, ts(1), MAGIC),
        (1, "AAA", ".commentaries.SQLite3", 11, ts(1), MAGIC),
        (1, "AAA", "readme.txt", 1, ts(1), JUNK),
        (1, "Lex", "Lex.dictionary.SQLite3", 12, ts(1), MAGIC),
        (1, "Lex", "docs/../../escape.SQLite3", 1, ts(1), MAGIC),
        (1, "Lex", "../up.SQLite3", 1, ts(1), MAGIC),  # a leading "." takes the fil prefix
        (1, "Lex", "__MACOSX/._Lex.dictionary.SQLite3", 1, ts(1), JUNK),
        (1, "Z", "Z.notes.SQLite3", 5, ts(1), MAGIC),
        (1, "Z", "shared.SQLite3", 5, ts(1), MAGIC),
        (1, "W", "shared.SQLite3", 7, ts(1), JUNK),
        (1, "Q", ".SQLite3", 3, ts(1), JUNK),
        (1, "OLD", ".SQLite3", 3, ts(1), MAGIC),
        (2, "OLD", ".SQLite3", 4, ts(2), JUNK),
    ]
    return spark.createDataFrame(rows, MEMBERS)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(1, "AAA", "AAA"), (1, "Q", "Q'9+ 文")], "version int, abr string, fil string")


def test_extract_names_safety_and_collisions(members, catalog):
    got = {(r.abr, r.member): (r.file_name, r.unsafe, r.collision) for r in MO.archive_extract(members, catalog).collect()}
    assert got[("AAA", ".SQLite3")] == ("AAA.SQLite3", False, False)
    assert got[("Q", ".SQLite3")] == ("Q'9+ 文.SQLite3", False, False)
    assert got[("OLD", ".SQLite3")] == ("OLD.SQLite3", False, False)
    assert got[("Lex", "docs/../../escape.SQLite3")][1] is True
    assert got[("Lex", "../up.SQLite3")] == ("Lex../up.SQLite3", False, False)
    assert got[("Z", "shared.SQLite3")][2] is True and got[("W", "shared.SQLite3")][2] is True


def test_module_list_and_classify(members, catalog):
    listed = MO.module_list(MO.archive_extract(members, catalog))
    mods = {(r.version, r.module): r.size_bytes for r in listed.collect()}
    assert mods[(1, "shared")] == 7
    assert not any("/" in m for _, m in mods)
    cls = {r.module: (r.abr, r.mtype, r.known) for r in MO.module_classify(listed).collect()}
    assert cls["Z.notes"] == ("Z", None, False)
    assert cls["AAA.commentaries"] == ("AAA", "commentaries", True)
    assert cls["Lex.dictionary"] == ("Lex", "dictionary", True)


def test_attach_status(spark, members, catalog):
    sc = spark.createDataFrame(
        [(m, "info", 0, "name", "TEXT", False, 0) for m in ("AAA", "Lex.dictionary", "Z.notes", "shared", "Q'9+ 文", "OLD")],
        "module string, table_name string, cid int, column_name string, declared_type string, notnull boolean, pk int")
    st = {r.module: (r.mtype, r.attached, r.kind) for r in MO.module_attach_status(members, catalog, sc).collect()}
    assert st["AAA"] == ("bible", True, None)
    assert st["AAA.commentaries"] == ("commentaries", False, "no_schema")
    assert st["Z.notes"] == (None, False, "unknown_type")
    assert st["shared"] == ("bible", True, None)          # one of its two files qualifies
    assert st["Q'9+ 文"] == ("bible", False, "not_database")
    assert st["OLD"] == ("bible", False, "not_database")  # only the newest version counts
    counts = {r.mtype: r.attached_modules for r in MO.module_count(MO.module_attach_status(members, catalog, sc)).collect()}
    assert counts == {"bible": 2, "dictionary": 1, None: 3}
