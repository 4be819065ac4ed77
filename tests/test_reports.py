"""Reports checked against brute-force answers on small made-up groups."""

import random

from modulake.operators import reports as R


def brute_families(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for m, g, s in edges:
        by_group.setdefault((m, g), []).append((m, s))
    for members in by_group.values():
        for a in members:
            find(a)
        for a, b in zip(members, members[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for nodes in comps.values():
        smallest = min(s for _, s in nodes)
        for m, s in nodes:
            out[(m, s)] = smallest
    return out


def test_cognate_families_match_union_find(spark):
    rnd = random.Random(7)
    edges = set()
    for m in ("M1.dictionary", "M2.dictionary"):
        for _ in range(120):
            edges.add((m, rnd.randint(1, 40), rnd.choice(["H", "G", "h"]) + str(rnd.randint(1, 60))))
    edges.add(("M1.dictionary", 99, "chain1"))
    edges.add(("M1.dictionary", 99, "chain2"))
    df = spark.createDataFrame(sorted(edges) + [("M1.dictionary", None, "H1"), ("M1.dictionary", 5, None)],
                               "module string, group_id int, strong_number string")
    got = {(r.module, r.strong_number): r.family for r in R.cognate_families(df).collect()}
    assert got == brute_families(edges)


def test_cognate_families_of_a_long_chain_need_few_rounds(spark):
    # Numbers linked in one long path through consecutive groups, with names out of order, so
    # propagating labels one step per round would need hundreds of rounds.
    rnd = random.Random(11)
    names = [f"G{i:04d}" for i in range(500)]
    rnd.shuffle(names)
    edges = set()
    for g in range(499):
        edges.add(("M.dictionary", g, names[g]))
        edges.add(("M.dictionary", g, names[g + 1]))
    edges.add(("M.dictionary", 1000, "H1"))
    df = spark.createDataFrame(sorted(edges), "module string, group_id int, strong_number string")
    got = {(r.module, r.strong_number): r.family for r in R.cognate_families(df).collect()}
    assert got == brute_families(edges)
    assert set(got.values()) == {"G0000", "H1"}


def test_approx_distinct_within_five_percent(spark):
    rnd = random.Random(3)
    rows = []
    exact = {}
    for i, n in enumerate([1, 50, 900, 4000]):
        abr = f"A{i}"
        texts = [f"t{j}" for j in range(n)]
        exact[abr] = n
        rows += [(abr, rnd.choice(texts)) for _ in range(n * 2)] + [(abr, t) for t in texts] + [(abr, None)]
    df = spark.createDataFrame(rows, "abr string, text string")
    got = {r.abr: r.distinct_texts for r in R.approx_distinct_texts(df).collect()}
    for abr, n in exact.items():
        assert abs(got[abr] - n) <= 0.05 * n


def test_key_violations_ignore_null_parts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("a", None), ("b", 2)], "k string, n int")
    assert [tuple(r) for r in R.key_violations(df, ["k", "n"]).collect()] == [("a", 1, 2)]


def test_exclusion_audit_kinds(spark):
    verdicts = spark.createDataFrame([("V", True), ("I", False), ("J", False)], "module string, valid boolean")
    excl = spark.createDataFrame([("V", "r"), ("J", "r"), ("J", "again"), (" V", "blank")], "module string, reason string")
    attached = spark.createDataFrame([("V",), ("I",), ("J",), ("C.commentaries",)], "module string")
    got = sorted(tuple(r) for r in R.exclusion_audit(verdicts, excl, attached).collect())
    assert got == [(" V", "unknown_entry"), ("I", "unlisted_invalid"), ("V", "listed_valid")]
