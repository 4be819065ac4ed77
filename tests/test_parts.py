"""Tables replaced part by part, publishing with a key check, and the registry's snapshots."""

import pytest
from pyspark.sql import functions as F

from modulake.plans import registry_jobs as RJ
from modulake.sources.parts import TableParts
from modulake.sources.store import PublishError, TableStore, watch_key
from tables import ts, write_tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def parts(spark, folder):
    return TableParts(spark, f"{folder}/t", spark.createDataFrame([], "k int, v string").schema, "k")


def test_a_write_replaces_only_its_parts(spark, parts):
    table = lambda *r: spark.createDataFrame(list(r), "k int, v string")
    assert rows(parts.read()) == [] and parts.parts() == []
    parts.replace(table((1, "a"), (1, "b"), (2, "c")))
    files = lambda k: set(spark.read.parquet(f"{parts.root}/k={k}").inputFiles())
    before = files(2)
    second = parts.replace(table((1, "d"), (3, "e")))
    assert rows(parts.read()) == [(1, "d"), (2, "c"), (3, "e")] and files(2) == before
    assert rows(parts.read([1, 2])) == [(1, "d"), (2, "c")] and rows(parts.read(before=second)) == [(1, "a"), (1, "b"), (2, "c")]
    parts.replace(table((1, "again")), second)
    assert rows(parts.read([1])) == [(1, "again")]


def test_a_broken_write_is_not_seen(spark, parts):
    parts.replace(spark.createDataFrame([(1, "old"), (2, "old")], "k int, v string"))
    reader = parts.read()
    fail = F.when(F.col("id") == 1, F.raise_error(F.lit("broken off"))).otherwise(F.lit("new"))
    with pytest.raises(Exception, match="broken off"):
        parts.replace(spark.range(2).coalesce(1).select((F.col("id") + 1).cast("int").alias("k"), fail.alias("v")))
    # Rows that arrived before a writer died, without its marker.
    spark.createDataFrame([("half",)], "v string").write.parquet(f"{parts.root}/k=1/write=000000000099")
    assert rows(reader) == rows(parts.read()) == [(1, "old"), (2, "old")]


def test_publishing_finds_repeated_keys_without_a_shuffle(spark, folder):
    """The only exchange sorts the rows; a key with a NULL part never collides; a failed check keeps the old table."""
    store = TableStore(spark, folder)
    good = spark.range(1000).selectExpr("id % 10 AS a", "id DIV 10 AS b", "CAST(id AS string) AS t").unionByName(spark.sql("SELECT 1L a, NULL b, 'x' t UNION ALL SELECT 1L, NULL, 'y'"))
    ordered, _ = watch_key(good.repartitionByRange("a", "b").sortWithinPartitions("a", "b"), ["a", "b"])
    plan = ordered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning" in plan
    assert store.publish("t", good, key=["a", "b"]).count() == 1002
    for repeated in (0, 499, 999):
        bad = good.unionByName(good.where(F.col("t") == str(repeated)))
        with pytest.raises(PublishError, match=rf"'a': {repeated % 10}, 'b': {repeated // 10}\b"):
            store.publish("t", bad, key=["a", "b"])
    assert store.read("t").count() == 1002
    assert store.publish("empty", good.limit(0), key=["a"]).count() == 0


def test_snapshots_keep_versions_apart(spark, folder):
    doc = '{"version": %d, "hosts": [{"alias": "h", "path": "http://h/%%s"}], "downloads": [{"abr": "A", "fil": "f%d", "url": ["{h}a"]}]}'
    fetch = lambda *versions: [(v, v, ts(v), doc % (v, v)) for v in versions]
    first = write_tables(spark, f"{folder}/1", registry_fetches=fetch(1, 2))
    later = write_tables(spark, f"{folder}/2", registry_fetches=fetch(2, 3))
    read = lambda root, version=None: [(r.version, r.abr, r.fil) for r in RJ.snapshot_read(spark, root, version, f"{folder}/catalog").collect()]
    assert read(first) == [(2, "A", "f2")] and read(first, 1) == [(1, "A", "f1")]
    assert read(later) == [(3, "A", "f3")] and read(later, 1) == [(1, "A", "f1")] and read(later, 9) == []
