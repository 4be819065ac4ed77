"""Attempt folding, ledgers and mirror health."""

from datetime import datetime

import pytest

from modulake.operators import ledger as L
from tables import ts

ATTEMPTS = "attempt_id bigint, version int, abr string, url string, attempt_no int, started_at timestamp, " \
           "finished_at timestamp, http_status int, bytes_received bigint, error string"


@pytest.fixture(scope="module")
def attempts(spark):
    rows = [
        (1, 1, "A", "https://M1.example/a.zip", 1, ts(1), ts(1, 5), 404, 0, "e1;"),
        (2, 1, "A", "https://m2.example/a.zip", 2, ts(1), ts(1, 9), 200, 10, None),
        (2, 1, "A", "https://m2.example/a.zip", 2, ts(1), ts(1, 9), 200, 10, None),   # logged twice
        (5, 1, "B", "https://m1.example/b.zip?x=1", 2, ts(3), None, None, None, "late;"),
        (3, 1, "B", "https://m1.example/b.zip?x=1", 1, ts(9), None, None, None, "first;"),
        (4, 1, "B", "ftp://m3.example:21/b.zip", 2, ts(2), None, None, None, "tie;"),
        (6, 2, "A", "https://m1.example/a.zip", 1, ts(20), None, 500, None, "v2;"),
    ]
    return spark.createDataFrame(rows, ATTEMPTS)


def test_fold_orders_errors_and_counts_copies_once(attempts):
    got = {(r.version, r.abr): (r.downloaded, r.errors, r.attempts) for r in L.attempt_errors(attempts).collect()}
    assert got == {(1, "A"): (True, None, 2), (1, "B"): (False, "first;tie;late;", 3), (2, "A"): (False, "v2;", 1)}


def test_ledger_last_attempt_and_rerun_keeps_downloaded(spark, attempts):
    ledger = L.download_ledger_update(attempts)
    got = {(r.version, r.abr): r.last_attempt_at for r in ledger.collect()}
    assert got[(1, "B")] == ts(9)
    more = spark.createDataFrame([(7, 1, "A", "u", 3, ts(25), None, None, None, "again;")], ATTEMPTS)
    merged = {(r.version, r.abr): (r.downloaded, r.errors) for r in L.download_ledger_update(more, ledger).collect()}
    assert merged[(1, "A")] == (True, None)
    assert merged[(1, "B")] == (False, "first;tie;late;")


def test_seed_pending_record(spark):
    ledger = spark.createDataFrame([("A", True, None), ("B", False, "old")], "abr string, downloaded boolean, errors string")
    keys = spark.createDataFrame([("A",), ("C",), ("C",), (None,)], "abr string")
    seeded = {r.abr: (r.downloaded, r.errors) for r in L.ledger_seed(ledger, keys).collect()}
    assert seeded == {"A": (True, None), "B": (False, "old"), "C": (False, None)}
    cat = spark.createDataFrame([(3, "A", "A", ["u"]), (3, "B", "B", None), (3, "D", "D", ["v"])],
                                "version int, abr string, fil string, urls array<string>")
    pending = sorted(r.abr for r in L.ledger_pending(cat, L.ledger_seed(ledger, keys)).collect())
    assert pending == ["B"]
    outcomes = spark.createDataFrame([("B", None), ("A", "boom"), ("Z", None)], "abr string, errors string")
    rec = {r.abr: (r.downloaded, r.errors) for r in L.ledger_record(L.ledger_seed(ledger, keys), outcomes).collect()}
    assert rec == {"A": (False, "boom"), "B": (True, None), "C": (False, None)}


def test_mirror_health(attempts):
    got = {r.host: (r.attempts, r.failures, r.archives) for r in L.mirror_health(attempts).collect()}
    assert got == {"m1.example": (4, 4, 0), "m2.example": (1, 0, 1), "m3.example:21": (1, 1, 0)}


def test_a_late_attempt_joins_the_earlier_ones(spark):
    columns = "attempt_id long, version int, abr string, attempt_no int, started_at timestamp, error string"
    log = spark.createDataFrame([(1, 1, "A", 1, datetime(2024, 1, 9), "e1;")], columns)
    late = spark.createDataFrame([(2, 1, "A", 2, datetime(2024, 1, 3), "e2;")], columns)
    row = L.download_ledger_update(late, L.download_ledger_update(log), log).first()
    assert (row.downloaded, row.errors, row.last_attempt_at) == (False, "e1;e2;", datetime(2024, 1, 9))
