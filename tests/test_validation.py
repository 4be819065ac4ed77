"""Validation verdicts for one module per fault class, built from small staged tables."""

import pytest

from modulake.plans import consolidation_jobs as CJ
from modulake.plans import pipeline as PL
from modulake.operators.validate import Validation
from modulake.plans import validation_jobs as VJ
from modulake.sources.staged import StagedTables
from tables import bible_schema, schema, write_tables


def verses(module, keys, text="t"):
    return [(module, b, c, v, text) for b, c, v in keys]


def books(module, numbers):
    return [(module, "books", n, "#fff", "S", "Long", None, None, None) for n in numbers]


def info(module, names):
    return [(module, n, "v") for n in names]


GOOD = ("1", "1", "1"), ("1", "1", "2"), ("1", "2", "1")


@pytest.fixture(scope="module")
def case_root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("validation"))
    mods = {
        "OK": {},                                    # valid
        "DUPINFO": {"info": ["a", "a"]},             # duplicate info name
        "CASEINFO": {"info": ["Description", "description"]},  # case variants differ: valid
        "BADCAST": {"verses": [("1", "1", "1a"), ("1", "1", "2")]},
        "FRACTION": {"verses": [("1", "1", "2.5")]},
        "WHOLE": {"verses": [("1", "1", "3.0"), ("01", " 1 ", "4")]},  # converts: valid
        "DUPAFTERCAST": {"verses": [("1", "1", "1"), ("1", "1", "01")]},
        "NULLKEYS": {"verses": [("1", "1", None), ("1", "1", None), ("1", "1", "1")]},  # NULL keys never collide
        "EMPTY": {"verses": []},                     # empty verses table passes
        "TWOFAULTS": {"info": ["x", "x"], "verses": [("1", "1", "1"), ("1", "1", "1")]},
        "BIGNUM": {"verses": [("1", "1", "99999999999")]},
    }
    sc, vr, br, ir = [], [], [], []
    for m, spec in mods.items():
        sc += bible_schema(m)
        vr += verses(m, spec.get("verses", GOOD))
        br += books(m, ["10", "20"])
        ir += info(m, spec.get("info", ["description"]))
    # Missing column: text is not declared although rows carry it.
    sc += bible_schema("NOTEXT", skip=(("verses", "text"),))
    vr += verses("NOTEXT", GOOD)
    br += books("NOTEXT", ["10"])
    ir += info("NOTEXT", ["d"])
    # Missing required table: no books declared.
    sc += bible_schema("NOBOOKS", skip=(("books", None),))
    vr += verses("NOBOOKS", GOOD)
    ir += info("NOBOOKS", ["d"])
    # Optional books_all with a duplicate after conversion and a bad is_present.
    sc += bible_schema("BOOKSALL") + schema("BOOKSALL", "books_all", "book_number", "book_color", "short_name",
                                            "long_name", "is_present")
    vr += verses("BOOKSALL", GOOD)
    br += books("BOOKSALL", ["10"]) + [
        ("BOOKSALL", "books_all", "10", "#f", "S", "L", None, "1.0", None),
        ("BOOKSALL", "books_all", "010", "#f", "S", "L", None, "1", None),
    ]
    ir += info("BOOKSALL", ["d"])
    sc += bible_schema("BADPRESENT") + schema("BADPRESENT", "books_all", "book_number", "book_color", "short_name",
                                              "long_name", "is_present")
    vr += verses("BADPRESENT", GOOD)
    br += books("BADPRESENT", ["10"]) + [("BADPRESENT", "books_all", "10", "#f", "S", "L", None, "yes", None)]
    ir += info("BADPRESENT", ["d"])
    # Stories: order_if_several absent, so repeated positions never collide; and a real duplicate.
    sc += bible_schema("STORIES") + schema("STORIES", "stories", "book_number", "chapter", "verse", "title")
    sc += bible_schema("DUPSTORY") + schema("DUPSTORY", "stories", "book_number", "chapter", "verse",
                                            "order_if_several", "title")
    for m in ("STORIES", "DUPSTORY"):
        vr += verses(m, GOOD)
        br += books(m, ["10"])
        ir += info(m, ["d"])
    sr = [("STORIES", "1", "1", "1", None, "a"), ("STORIES", "1", "1", "1", None, "b"),
          ("DUPSTORY", "1", "1", "1", "0", "a"), ("DUPSTORY", "1", "1", "1", "0", "b")]
    # Dictionary modules: topics are case sensitive.
    dsc = schema("D1.dictionary", "info", "name", "value") + schema("D1.dictionary", "dictionary", "topic", "definition")
    dsc += schema("D2.dictionary", "info", "name", "value") + schema("D2.dictionary", "dictionary", "topic", "definition")
    dr = [("D1.dictionary", "H1", "d", None, None, None, None), ("D1.dictionary", "h1", "d", None, None, None, None),
          ("D2.dictionary", "G5", "d", None, None, None, None), ("D2.dictionary", "G5", "e", None, None, None, None)]
    ir += info("D1.dictionary", ["n"]) + info("D2.dictionary", ["n"])
    write_tables(spark, folder, schema_columns=sc + dsc, verse_rows=vr, book_rows=br, info_rows=ir, story_rows=sr,
                 dictionary_rows=dr)
    return folder


@pytest.fixture(scope="module")
def verdicts(spark, case_root):
    return {r.module: (r.valid, r.validation_error) for r in VJ.bible_validation(spark, case_root).collect()}


@pytest.mark.parametrize("module", ["OK", "CASEINFO", "WHOLE", "NULLKEYS", "EMPTY", "STORIES"])
def test_valid_modules(verdicts, module):
    assert verdicts[module] == (True, None)


@pytest.mark.parametrize("module, report", [
    ("DUPINFO", "\n----- info ------\nNot unique info: a"),
    ("BADCAST", "\n----- verses ------\ninvalid integer in verses.verse: '1a'"),
    ("FRACTION", "\n----- verses ------\ninvalid integer in verses.verse: '2.5'"),
    ("DUPAFTERCAST", "\n----- verses ------\nNot unique verses: 1 1 1"),
    ("TWOFAULTS", "\n----- info ------\nNot unique info: x\n----- verses ------\nNot unique verses: 1 1 1"),
    ("BIGNUM", "\n----- verses ------\ninvalid integer in verses.verse: '99999999999'"),
    ("NOTEXT", "\n----- verses ------\ncolumn verses.text is missing"),
    ("NOBOOKS", "\n----- books ------\ntable books is missing"),
    ("BOOKSALL", "\n----- books_all ------\nNot unique books_all: 10"),
    ("BADPRESENT", "\n----- books_all ------\ninvalid integer in books_all.is_present: 'yes'"),
    ("DUPSTORY", "\n----- stories ------\nNot unique stories: 1 1 1 0"),
])
def test_invalid_modules(verdicts, module, report):
    assert verdicts[module] == (False, report)


def test_only_bible_modules_are_judged(verdicts):
    assert not any("." in m for m in verdicts)


def test_dictionary_topics_are_case_sensitive(spark, case_root):
    got = {r.module: r.validation_error for r in VJ.dictionary_validation(spark, case_root).collect()}
    assert got == {"D1.dictionary": None, "D2.dictionary": "\n----- dictionary ------\nNot unique dictionary: G5"}


def test_check_required_lists_every_missing_item(spark, case_root):
    got = sorted(tuple(r) for r in VJ.check_required(spark, case_root).collect())
    assert got == [("NOBOOKS", "books", None), ("NOTEXT", "verses", "text")]


def test_check_casts_counts_and_smallest_example(spark, case_root):
    got = {(r.module, r.table_name, r.column_name): (r.bad_values, r.example)
           for r in VJ.check_casts(spark, case_root).collect()}
    assert got[("BADCAST", "verses", "verse")] == (1, "1a")
    assert got[("BADPRESENT", "books_all", "is_present")] == (1, "yes")
    assert ("WHOLE", "verses", "verse") not in got


def test_duplicate_witness_and_copies(spark, case_root):
    got = {(r.module, r.table_name): (r.witness, r.copies) for r in VJ.check_duplicate_keys(spark, case_root).collect()}
    assert got[("DUPAFTERCAST", "verses")] == ("1 1 1", 2)
    assert ("NULLKEYS", "verses") not in got
    assert ("STORIES", "stories") not in got


def test_optional_tables_get_rows_only_where_declared(spark, case_root):
    got = {r.module for r in VJ.validate_books_all(spark, case_root).collect()}
    assert got == {"BOOKSALL", "BADPRESENT"}
    assert len(VJ.validate_verses(spark, case_root).collect()) == len(
        {r.module for r in VJ.bible_validation(spark, case_root).collect()})


def test_optional_columns_of_words_are_resolved(spark, folder):
    root = write_tables(spark, folder, schema_columns=schema("D.dictionary", "words", "variation", "standard_form", "verse_number") + schema("B", "books", "sorting_order"))
    assert sorted(tuple(r) for r in VJ.resolve_columns(spark, root).collect()) == [
        ("B", "books", "sorting_order", "sorting_order"), ("D.dictionary", "words", "book_number", None),
        ("D.dictionary", "words", "chapter_number", None), ("D.dictionary", "words", "verse_number", "verse_number")]


def test_modules_that_spell_out_their_type_can_collide(spark, folder):
    """A, A.bible and A.x.bible share an abr; an invalid module and other types never count."""
    named = ("A", "A.bible", "A.x.bible", "B.bible", "B.bible.x", "C", "C.bible")
    root = write_tables(spark, folder, schema_columns=[r for m in named for r in bible_schema(m, skip=(("verses", None),) if m == "C" else ())],
                        verse_rows=[("A.x.bible", "1", "1", "1", "t")])
    assert [tuple(r) for r in CJ.abr_collision_check(spark, root).collect()] == [("A", 3, "A")]


def test_verdicts_enter_the_module_ledger(spark, folder):
    root = write_tables(spark, f"{folder}/in", schema_columns=bible_schema("A") + bible_schema("B", skip=(("verses", None),)) + schema("D.dictionary", "info", "name", "value"))
    found = PL.bible_validation(spark, root, f"{folder}/work")
    assert sorted((r.module, r.valid) for r in found.collect()) == [("A", True), ("B", False)]
    PL.dictionary_validation(spark, root, f"{folder}/work")
    ledger = PL.ImportRun(spark, root, f"{folder}/work").module_ledger()
    assert sorted((r.module, r.mtype, r.attached, r.valid, r.validation_error is None) for r in ledger.collect()) == [
        ("A", "bible", True, True, True), ("B", "bible", True, False, False), ("D.dictionary", "dictionary", True, False, False)]


def test_the_catalog_meets_findings_and_not_rows(case_root, spark):
    # Tasks report on every step of their plan, so joins for each table would add up with the number of tasks.
    v = Validation(StagedTables(spark, case_root), "bible")
    plan = v.report()._jdf.queryExecution().optimizedPlan().toString()
    assert sum(" Join " in f" {line.strip(' :+-')} "[:6] for line in plan.splitlines()) <= 6


def test_the_list_of_valid_modules_has_few_partitions(case_root, spark):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert CJ.Consolidation(StagedTables(spark, case_root), "bible").valid_modules().rdd.getNumPartitions() <= 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
