"""Manifest intake: parsing, the registry store, URL resolution and the catalog."""

import json

import gzip
import io
import zipfile

import pytest

from modulake.operators import manifest as M
from modulake.sources.manifests import read_manifest_files
from tables import ts

HOSTS = [
    {"alias": "a", "path": "file:///mirror-a/%s.zip", "priority": 2, "weight": 1},
    {"alias": "b", "path": "file:///mirror-b/%s.zip", "priority": 10, "weight": 5},
    {"alias": "c", "path": "https://c.example/%s/%s.zip", "priority": "3"},
    {"alias": "n", "path": "https://n.example/%s.zip"},
]
DOWNLOADS = [
    {"abr": "AAA", "fil": "AAA", "def": True, "lds": [{"k": "v"}], "url": ["{a}AAA", "{b}AAA", "{c}x"]},
    {"abr": "BBB", "fil": "BBB", "url": ["{unknown}BBB"]},
    {"abr": "CCC", "fil": "CCC", "hid": "TRUE"},
    {"abr": "DDD", "fil": "DDD", "def": "yes", "url": "{n}DDD", "siz": 12},
    {"abr": "EEE", "fil": "EEE", "url": [], "def": "False"},
    {"abr": "FFF", "fil": "FFF", "url": ["{a}F}tail", "{nobrace", 5]},
]


def doc(version, downloads=DOWNLOADS, hosts=HOSTS):
    return json.dumps({"version": version, "hosts": hosts, "downloads": downloads})


@pytest.fixture(scope="module")
def fetches(spark):
    bom = "\ufeff"
    rows = [
        (1, 1, ts(1), bom + doc(1)),
        (2, 2, ts(2), doc(2)[:40]),                   # truncated
        (3, 2, ts(3), bom + doc(1)),                  # older document under a newer request
        (4, 2, ts(4), '{"version": 2, "version": 2}'),  # repeated member name
        (5, 2, ts(5), doc(2)),
        (6, 1, ts(6), doc(1)[:30]),                   # refetch of a stored version, truncated
        (7, 3, ts(7), doc(3, hosts=HOSTS[:1])),
        (8, 3, ts(7), doc(3)),                        # same time, larger id
        (9, 4, ts(8), "\u200b" + doc(4)),            # only a BOM is removed
    ]
    return spark.createDataFrame(rows, "fetch_id bigint, expected_version int, fetched_at timestamp, payload string")


def test_read_strips_one_bom_and_extracts_version(fetches):
    got = {r.fetch_id: (r.parsed, r.version) for r in M.read_fetches(fetches).collect()}
    assert got[1] == (True, 1)
    assert got[2] == (False, None)
    assert got[4] == (False, None)
    assert got[9] == (False, None)


def test_outcomes_follow_fetch_order(fetches):
    got = {r.fetch_id: r.outcome for r in M.fetch_outcomes(fetches).collect()}
    assert got == {1: "stored", 2: "unparsed", 3: "wrong_version", 4: "unparsed", 5: "stored", 6: "skipped",
                   7: "stored", 8: "skipped", 9: "unparsed"}


def test_store_keeps_first_acceptable_fetch(fetches):
    store = M.registry_append(fetches)
    assert sorted((r.version, r.fetch_id) for r in store.collect()) == [(1, 1), (2, 5), (3, 7)]
    assert not store.where("version = 1").first().document.startswith("\ufeff")
    assert M.registry_append(fetches, store).count() == 0


def test_catalog_orders_mirrors_by_priority_text(spark, fetches):
    store = M.registry_append(fetches).where("version = 1")
    cat = {r.abr: r for r in M.download_catalog(store).collect()}
    assert cat["AAA"].urls == ["file:///mirror-b/AAA.zip", "file:///mirror-a/AAA.zip", "https://c.example/x/x.zip"]
    assert cat["BBB"].urls is None and cat["CCC"].urls is None and cat["EEE"].urls is None
    assert cat["DDD"].urls == ["https://n.example/DDD.zip"]
    assert cat["AAA"].lds == '[{"k":"v"}]'
    assert cat["AAA"]["def"] is True
    assert cat["CCC"]["hid"] is True and cat["DDD"]["def"] is None and cat["EEE"]["def"] is False
    assert cat["DDD"].siz == "12"
    assert cat["FFF"].urls == ["file:///mirror-a/F.zip"]


def test_masks_and_parse(spark, fetches):
    store = M.registry_append(fetches).where("version = 1")
    masks = {(r.abr, r.pos): r.mask for r in M.manifest_url_masks(store).collect()}
    assert masks[("DDD", 1)] == "{n}DDD"
    assert masks[("EEE", None)] is None and masks[("CCC", None)] is None
    assert masks[("FFF", 3)] is None
    parsed = {r.mask: (r.alias, r.fname) for r in M.url_mask_parse(M.manifest_url_masks(store)).collect()}
    assert parsed["{a}F}tail"] == ("a", "F")
    assert parsed["{nobrace"] == ("nobrace", "")


def test_flat_catalog_has_one_row_per_mirror_in_abr_order(spark, fetches):
    store = M.registry_append(fetches).where("version = 1")
    rows = [tuple(r) for r in M.url_catalog_versions(store).collect()]
    assert rows == [
        (1, "AAA", "AAA", "file:///mirror-a/AAA.zip", "2", "1", "AAA"),
        (1, "AAA", "AAA", "file:///mirror-b/AAA.zip", "10", "5", "AAA"),
        (1, "AAA", "AAA", "https://c.example/x/x.zip", "3", None, "x"),
        (1, "DDD", "DDD", "https://n.example/DDD.zip", None, None, "DDD"),
        (1, "FFF", "FFF", "file:///mirror-a/F.zip", "2", "1", "F"),
    ]
    resolved = sorted((r.abr, r.url) for r in M.resolved_urls(store).collect())
    assert sorted((r[1], r[3]) for r in rows) == resolved


def test_hosts_as_text(spark, fetches):
    store = M.registry_append(fetches).where("version = 1")
    got = {r.alias: (r.priority, r.weight) for r in M.manifest_hosts(store).collect()}
    assert got == {"a": ("2", "1"), "b": ("10", "5"), "c": ("3", None), "n": (None, None)}


def test_repeated_abr_fails_the_catalog(spark):
    rows = [(1, 1, ts(1), doc(1, downloads=[{"abr": "X", "fil": "X"}, {"abr": "X", "fil": "Y"}]))]
    f = spark.createDataFrame(rows, "fetch_id bigint, expected_version int, fetched_at timestamp, payload string")
    with pytest.raises(ValueError):
        M.download_catalog(M.registry_append(f))


def test_download_plan_orders_priority_then_weight_desc(spark):
    hosts = [{"alias": "p", "path": "u1/%s", "priority": "1", "weight": "1"},
             {"alias": "q", "path": "u2/%s", "priority": "1", "weight": "9"},
             {"alias": "r", "path": "u3/%s", "priority": "1"},
             {"alias": "s", "path": "u4/%s"}]
    d = [{"abr": "A", "fil": "F", "url": ["{p}a", "{q}a", "{r}a", "{s}a"]}, {"abr": "B", "url": ["{p}b"]}]
    f = spark.createDataFrame([(1, 1, ts(1), doc(1, d, hosts))],
                              "fetch_id bigint, expected_version int, fetched_at timestamp, payload string")
    got = {r.abr: r.plan for r in M.download_plan(M.registry_append(f)).collect()}
    assert got["A"] == "F^u3/a F^u2/a F^u1/a F^u4/a"
    assert got["B"] is None


def test_version_current_and_diff(spark, fetches):
    store = M.registry_append(fetches)
    assert tuple(M.version_current(store).first()) == (3, 3)
    empty = store.limit(0)
    assert tuple(M.version_current(empty).first()) == (None, 0)
    with pytest.raises(ValueError):
        M.version_current(store, strict=True)
    diff = {(r.version, r.abr): r.change for r in M.catalog_version_diff(M.download_catalog(store), store).collect()}
    # Version 3 was stored from the fetch listing only host "a".
    assert diff == {(3, "AAA"): "changed", (3, "DDD"): "changed"}
    # A stored version without downloads still comes between the ones around it.
    docs = [(1, '{"version":1,"downloads":[{"abr":"X"}]}'), (2, '{"version":2,"downloads":[]}'), (3, '{"version":3,"downloads":[{"abr":"X"}]}')]
    store = spark.createDataFrame(docs, "version int, document string")
    diff = {(r.version, r.abr): r.change for r in M.catalog_version_diff(M.download_catalog(store), store).collect()}
    assert diff == {(2, "X"): "removed", (3, "X"): "added"}


def test_text_after_the_document_is_not_json(spark):
    payloads = ['{"version":1} xyz', '{"version":1}{"version":1}', '{"version":1},{"version":1}', ' {"version":1} ', '{"version":1']
    rows = [(i, 1, None, p) for i, p in enumerate(payloads)]
    read = M.read_fetches(spark.createDataFrame(rows, "fetch_id long, expected_version int, fetched_at timestamp, payload string"))
    assert [(r.parsed, r.version) for r in read.orderBy("fetch_id").collect()] == [(False, None)] * 3 + [(True, 1), (False, None)]


def test_manifest_files(spark):
    """Both kinds of compression, and damaged files made up for the test."""
    text = '\ufeff{"version":4}'
    packed = gzip.compress(text.encode())
    one, two = io.BytesIO(), io.BytesIO()
    for target, names in ((one, ["a.json"]), (two, ["a", "b"])):
        with zipfile.ZipFile(target, "w") as z:
            for name in names:
                z.writestr(name, text)
    files = [packed, one.getvalue(), two.getvalue(), packed[:-3], one.getvalue()[:-5], text.encode(), b"", gzip.compress(b"\xff")]
    df = spark.createDataFrame([(i, 4, None, bytearray(f)) for i, f in enumerate(files)], "fetch_id long, expected_version int, fetched_at timestamp, content binary")
    got = read_manifest_files(df).orderBy("fetch_id").collect()
    assert [(r.version, r.parsed, r.document) for r in got] == [(4, True, '{"version":4}')] * 2 + [(None, False, None)] * 6


def test_numbers_keep_their_text(spark):
    """Priorities and sizes come back as written, mirrors are ordered by that text, and strings with numbers stay whole."""
    doc = (r'{"version": 1, "hosts": [{"alias": "a", "path": "http://a/%s", "priority": 1.50, "weight": -10.0}, {"alias": "b\"5", "path": "x: 7, 8", "priority": 1e2, "weight": "07"},'
           r' {"alias": "c", "path": "http://c/%s", "priority": 1.5, "weight": null}], "downloads": [{"abr": 10.0, "fil": "f", "siz": 2.50, "lds": {"n": 1}, "url": ["{a}x", "{c}x", 5]}]}')
    store = spark.createDataFrame([(1, doc)], "version int, document string")
    assert [tuple(r)[1:] for r in M.manifest_hosts(store).collect()] == [("a", "http://a/%s", "1.50", "-10.0"), ('b"5', "x: 7, 8", "1e2", "07"), ("c", "http://c/%s", "1.5", None)]
    d = M.manifest_downloads(store).first()
    assert (d.abr, d.siz, d.lds) == ("10.0", "2.50", '{"n":1}')
    assert [(r.pos, r.mask) for r in M.manifest_url_masks(store).collect()] == [(1, "{a}x"), (2, "{c}x"), (3, None)]
    assert M.download_catalog(store).first().urls == ["http://c/x", "http://a/x"]
    many = '{"version": 1, "hosts": [' + ", ".join('{"alias": "a"}' for _ in range(30_000)) + ', {"weight": 1.0}]}'
    assert M.manifest_hosts(spark.createDataFrame([(1, many)], "version int, document string")).where("weight = '1.0'").count() == 1
