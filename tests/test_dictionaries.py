"""Consolidation of one made-up dictionary that holds every dictionary table."""

import pytest

from modulake.operators import reports as R
from modulake.plans import consolidation_jobs as CJ
from modulake.plans import pipeline as P
from modulake.sources.store import TableStore
from tables import schema, write_tables

MODULE = "D.dictionary"
#: Rows of each table whose values are staged cell by cell, by column.
CELLS = {
    "content_fragments": [{"id": "f1", "fragment": "<b>x</b>"}, {"id": "f2", "fragment": None}],
    "morphology_indications": [{"indication": "N", "applicable_to": "G", "meaning": "noun"}, {"indication": "N", "applicable_to": "H", "meaning": "noun"}],
    "morphology_topics": [{"indication": "N", "topic": "G1"}],
    "cognate_strong_numbers": [{"group_id": "1", "strong_number": "G1"}, {"group_id": " 01 ", "strong_number": "G2"}, {"group_id": "2", "strong_number": "G2"}, {"group_id": "2", "strong_number": "G3"}],
    "words": [{"variation": "ran", "standard_form": "run", "book_number": "10"}, {"variation": "ran", "standard_form": "run", "book_number": "10"}],
    "words_processing": [{"type": "t", "input": "a", "output": "b"}],
}
EXPECTED = {
    "dictionary_info": [("description", "made up")],
    "dictionary_entries": [("G1", "one", "s", None, None, None), ("G2", "two", None, None, None, None)],
    "dictionary_content_fragments": [("f1", "<b>x</b>"), ("f2", None)],
    "dictionary_morphology_indications": [("N", "G", "noun"), ("N", "H", "noun")],
    "dictionary_morphology_topics": [("N", "G1")],
    "dictionary_cognate_strong_numbers": [(1, "G1"), (1, "G2"), (2, "G2"), (2, "G3")],
    "dictionary_words": [("ran", "run", 10, None, None)] * 2,
    "dictionary_words_processing": [("t", "a", "b")],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    columns = schema(MODULE, "info", "name", "value") + schema(MODULE, "dictionary", "topic", "definition", "short_definition")
    cells = []
    for table, rows in CELLS.items():
        columns += schema(MODULE, table, *rows[0])
        cells += [(MODULE, table, n, name, value) for n, row in enumerate(rows) for name, value in row.items()]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("dictionary")), schema_columns=columns, cell_rows=cells,
        info_rows=[(MODULE, "description", "made up")],
        dictionary_rows=[(MODULE, "G1", "one", "s", None, None, None), (MODULE, "G2", "two", None, None, None, None)])


def test_every_dictionary_table_is_published(spark, root, tmp_path):
    assert P.dictionary_consolidation(spark, root, str(tmp_path)).count() == 2
    store = TableStore(spark, str(tmp_path))
    for name, rows in EXPECTED.items():
        found = store.read(name)
        values = [c for c in found.columns if c not in ("abr", "module")]
        assert sorted(map(tuple, found.select(*values).collect()), key=str) == sorted(rows, key=str), name
        assert {r.abr for r in found.select("abr").collect()} == {"D"}


def test_cognate_groups_join_into_one_family(spark, root):
    rows = CJ.cognate_group_closure(spark, root).collect()
    assert {(r.strong_number, r.family) for r in rows} == {("G1", "G1"), ("G2", "G1"), ("G3", "G1")}


def test_modules_that_share_an_abr_collide(spark):
    modules = spark.createDataFrame([("A.dictionary",), ("A.commentaries",), ("B",)], "module string")
    assert [tuple(r) for r in R.abr_collisions(modules).collect()] == [("A", 2, "A.commentaries")]
