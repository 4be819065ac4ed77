"""The end-to-end import, reruns, restarts and atomic publishing."""

import os
from collections import Counter

import pytest

from pyspark.sql import functions as F

from modulake.plans import consolidation_jobs, module_jobs
from modulake.plans import pipeline as P
from modulake.sources.store import PublishError, TableStore
from modulake.specs import spec_by_output


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_rerun_is_a_no_op_and_restart_matches(spark, small, tmp_path_factory):
    work = str(tmp_path_factory.mktemp("import"))
    run = P.ImportRun(spark, small, work)
    first = _rows(run.run())
    rejects = _rows(run.store.read("registry_rejects"))
    again = _rows(P.ImportRun(spark, small, work).run())
    assert first == again
    assert _rows(TableStore(spark, work).read("registry_rejects")) == rejects != []
    assert any(r[4] for r in first)  # some module is valid
    restart_work = str(tmp_path_factory.mktemp("restart"))
    assert _rows(P.import_restart(spark, small, stop_in="attach", work=restart_work)) == first
    store = TableStore(spark, work)
    for name in ("registry", "download_ledger", "downloads_status", "modules_status", "bible_verses",
                 "dictionary_entries", "dictionary_words"):
        assert store.exists(name)
    assert _rows(store.read("bible_verses")) == _rows(TableStore(spark, restart_work).read("bible_verses"))


def test_single_steps_leave_their_tables(spark, small, tmp_path):
    verses = P.bible_verses(spark, small, str(tmp_path / "verses"))
    assert TableStore(spark, str(tmp_path / "verses")).exists("bible_verses") and verses.count() > 0
    assert Counter(verses.collect()) == Counter(consolidation_jobs.bible_verses(spark, small).collect())
    status = P.module_attach_status(spark, small, str(tmp_path / "attach"))
    assert set(status.collect()) == set(module_jobs.module_attach_status(spark, small).collect())
    assert TableStore(spark, str(tmp_path / "attach")).read("modules_status").count() == status.count() > 0


def test_failed_publish_keeps_the_previous_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    ok = spark.createDataFrame([("A", 1), ("A", 2)], "abr string, n int")
    bad = spark.createDataFrame([("B", 1), ("B", 1)], "abr string, n int")
    P.materialize(store, "t", ok, ["abr", "n"])
    got = P.materialize(store, "t", bad, ["abr", "n"])
    assert _rows(got) == [("A", 1), ("A", 2)]
    with pytest.raises(PublishError):
        store.publish("t", bad, key=["abr", "n"])
    assert _rows(store.read("t")) == [("A", 1), ("A", 2)]
    empty = P.materialize(TableStore(spark, str(tmp_path / "other")), "t", bad, ["abr", "n"])
    assert empty.count() == 0 and empty.columns == ["abr", "n"]


def test_publish_sorts_by_key(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.createDataFrame([(i % 7, i) for i in range(200)], "a int, b int")
    out = store.publish("s", df, key=["a", "b"])
    parts = out.rdd.mapPartitions(lambda it: [[(r.a, r.b) for r in it]]).collect()
    for p in parts:
        assert p == sorted(p)


@pytest.fixture()
def uncoalesced(spark):
    """Without this, adaptive execution joins the few test rows into one file."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_unkeyed_table_of_one_module_is_split_over_many_files(spark, tmp_path, uncoalesced):
    spec = spec_by_output("dictionary_words")
    order = P.publish_order(spec)
    assert order[:2] == ["abr", "module"] and len(order) > 2
    rows = [("X", "X.dictionary", f"w{i:04d}", f"s{i % 13}", i % 66, i % 150, None) for i in range(400)]
    df = spark.createDataFrame(rows, "abr string, module string, variation string, standard_form string, "
                                     "book_number int, chapter_number int, verse_number int")
    out = TableStore(spark, str(tmp_path)).publish("words", df, sort_by=order)
    per_file = out.groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in per_file) == 400
    assert len(per_file) > 1


def test_old_versions_are_removed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for i in range(4):
        store.publish("t", spark.createDataFrame([(i,)], "a int"), key=["a"])
    assert _rows(store.read("t")) == [(3,)]
    assert len(os.listdir(tmp_path / "t" / "v")) == 2
