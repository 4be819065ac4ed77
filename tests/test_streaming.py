"""Streaming intake: out-of-order, repeated and late attempts; restart from the checkpoint."""

import os

from modulake.operators import ledger as L
from modulake.operators import manifest as M
from modulake.sources.staged import STAGED_SCHEMAS
from modulake.streaming.attempts import AttemptLogStream
from modulake.streaming.registry import RegistryFetchStream
from tables import ts

ROWS = [
    (1, 1, "A", "u1", 1, ts(1), None, None, None, "e1;"),
    (2, 1, "A", "u2", 2, ts(1, 5), None, 200, 5, None),
    (3, 1, "B", "u1", 1, ts(2), None, None, None, "b1;"),
    (4, 1, "B", "u2", 2, ts(3), None, None, None, "b2;"),
    (5, 2, "B", "u1", 1, ts(20), None, None, None, "v2;"),
    (6, 2, "C", "u1", 1, ts(21), None, 200, 5, None),
]


def _write(spark, folder, name, rows, schema):
    """Add one Parquet file to a watched folder, the way files arrive: written aside, then
    renamed into place."""
    aside = os.path.join(os.path.dirname(folder), "aside-" + name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(aside)
    part = next(f for f in os.listdir(aside) if f.endswith(".parquet"))
    os.rename(os.path.join(aside, part), os.path.join(folder, name + ".parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_attempt_stream_equals_batch_fold_across_restart(spark, tmp_path):
    src, work = str(tmp_path / "log"), str(tmp_path / "work")
    os.makedirs(src)
    schema = STAGED_SCHEMAS["download_attempts"]
    # Late rows first, then a repeated attempt in a later file.
    _write(spark, src, "part-b", [ROWS[4], ROWS[3]], schema)
    _write(spark, src, "part-a", [ROWS[0], ROWS[2]], schema)
    s1 = AttemptLogStream(spark, src, work, schema=spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
    s1.run_available()
    _write(spark, src, "part-c", [ROWS[1], ROWS[5], ROWS[0]], schema)
    s2 = AttemptLogStream(spark, src, work, schema=spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
    got = s2.run_available()
    want = L.download_ledger_update(spark.createDataFrame(ROWS, schema))
    assert _rows(got) == _rows(want)
    assert spark.read.parquet(f"{work}/attempt_log").count() == len(ROWS)


def test_a_batch_rewrites_only_the_buckets_of_its_archives(spark, tmp_path):
    """Also if the batch is repeated after a restart, or brings rows that are months late."""
    schema = STAGED_SCHEMAS["download_attempts"]
    frame = lambda rows: spark.createDataFrame(rows, schema)
    stream = AttemptLogStream(spark, "", str(tmp_path), schema=frame([]).schema, buckets=16)
    stream.process_batch(frame(ROWS[1:]), 0)
    current = lambda: {f.split("bucket=")[1].split("/")[0]: f for f in stream.state.read().inputFiles()}
    before = current()
    for _ in range(2):
        stream.process_batch(frame([ROWS[0], ROWS[1]]), 1)
    after = current()
    changed = {b for b in after if after[b] != before.get(b)}
    assert len(before) > 1 and changed == {str(r.bucket) for r in frame(ROWS[:1]).select(stream.bucket).collect()}
    assert _rows(stream.ledger()) == _rows(L.download_ledger_update(frame(ROWS)))


def test_registry_stream_keeps_earliest_accepted_fetch(spark, tmp_path):
    src, work = str(tmp_path / "fetches"), str(tmp_path / "work")
    os.makedirs(src)
    schema = STAGED_SCHEMAS["registry_fetches"]
    doc = '{"version": 1, "hosts": [], "downloads": []}'
    late_early = [(2, 1, ts(1), "\ufeff" + doc)]
    first = [(5, 1, ts(5), doc), (6, 2, ts(6), '{"version": 1}'), (7, 2, ts(7), "{trunc")]
    _write(spark, src, "p1", first, schema)
    RegistryFetchStream(spark, src, work, schema=spark.createDataFrame([], schema).schema).run_available()
    _write(spark, src, "p2", late_early, schema)
    s = RegistryFetchStream(spark, src, work, schema=spark.createDataFrame([], schema).schema)
    assert [(r[0], r[1]) for r in _rows(s.registry())] == [(1, 5)]
    s.run_available()
    # A fetch arriving late but fetched earlier replaces the stored one.
    assert [(r[0], r[1]) for r in _rows(s.registry())] == [(1, 2)]
    assert _rows(s.registry()) == _rows(M.registry_append(spark.createDataFrame(first + late_early, schema)))
    assert sorted(r.reason for r in s.rejected().collect()) == ["unparsed", "wrong_version"]
