"""Near-duplicate documents through a MinHash LSH forest, confirmed on full shingle sets.

1. Texts with equal shingle sets form a class; only its first document goes on.
2. Each class gets 64 MinHash values. Eight of the forest's orders sort all classes by eight
   values each. A class meets the next few in each order; these share the longest common prefix
   with it, so the depth at which classes meet follows from how crowded the region is. Those with
   signatures not far below the wanted likeness are joined into coarse groups, which are wider
   than the wanted ones: likeness 0.85 twice in a row still means 0.7 between the outer two.
3. Each coarse group is searched for links on its full shingle sets. A group too large for one
   task is cut into blocks, and documents that could link blocks meet every block.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulake.llm.batches import slices, texts_of
from modulake.llm.components import connected_components
from modulake.llm.shingles import text_shingles
from modulake.sources.store import cut_lineage

ORDERS = 8
DEPTH = 8
#: How many of the next classes in an order each class is compared with.
NEIGHBOURS = 4
#: How far below the wanted likeness an estimate from 64 values may lie to stay in a coarse group.
MARGIN = 0.2
#: Shingles of a coarse group that one task searches at once.
BLOCK_SHINGLES = 4_000_000

_FACTORS = np.random.default_rng(7).integers(1, 2**31, (ORDERS * DEPTH, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least of each of 64 hashes over a set, as 32-bit values."""
    high, low = (shingles >> np.uint64(32)).astype(np.uint32), shingles.astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingles), 512):
        np.minimum(least, ((_FACTORS * high[at : at + 512]) ^ low[at : at + 512]).min(axis=1), out=least)
    return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = list(text_shingles(batch.column("text")))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            pa.array([minhash(s).astype(">u4").tobytes() if len(s) else None for s in sets], pa.binary()),
            batch.column("text_key"),
        ], names=["doc_id", "n_shingles", "digest", "signature", "text_key"])


def _root(parent: dict, x):
    while parent.setdefault(x, x) != x:
        parent[x] = x = parent[parent[x]]
    return x


def _meet_neighbours(least_equal: int):
    """Edges (u, v) between classes that stand close together in one partition of an order.

    The first and last rows of the partition follow with a null v, to be compared across its borders.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}
        ids: list = []
        rows = np.zeros((0, ORDERS * DEPTH), np.uint8)
        orders = np.zeros(0, np.int32)
        first: list = []
        last: list = []
        for batch in batches:
            first += batch.slice(0, NEIGHBOURS - len(first)).to_pylist()
            last = [*last, *batch.slice(max(0, batch.num_rows - NEIGHBOURS)).to_pylist()][-NEIGHBOURS:]
            ids += batch.column("doc_id").to_pylist()
            orders = np.concatenate((orders, batch.column("tree").to_numpy(zero_copy_only=False)))
            new = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, ORDERS * DEPTH, 4)[:, :, 3]
            rows = np.concatenate((rows, new))
            for step in range(1, NEIGHBOURS + 1):
                close = (rows[step:] == rows[:-step]).sum(axis=1) >= least_equal
                for i in np.flatnonzero(close & (orders[step:] == orders[:-step])).tolist():
                    a, b = _root(parent, ids[i]), _root(parent, ids[i + step])
                    if a != b:
                        parent[max(a, b)] = min(a, b)
            ids, rows, orders = ids[-NEIGHBOURS:], rows[-NEIGHBOURS:], orders[-NEIGHBOURS:]
        found = [(x, r, None, None) for x in list(parent) if (r := _root(parent, x)) != x]
        border = {(x["tree"], x["doc_id"]): x["signature"] for x in first + last}
        found += [(doc_id, None, tree, signature) for (tree, doc_id), signature in border.items()]
        for at in range(0, len(found), 100_000):
            columns = zip(*found[at : at + 100_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)], names=["u", "v", "tree", "signature"])

    return run


def coarse_groups(classes: DataFrame, similarity: float) -> DataFrame:
    """Classes that the forest puts together, as node and component, however the orders are cut into partitions."""
    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meet = _meet_neighbours(int((similarity - MARGIN) * ORDERS * DEPTH))
    label = F.expr(f"substring(signature, {4 * DEPTH} * tree + 1, {4 * DEPTH})").alias("label")
    edges = "u long, v long, tree int, signature binary"
    trees = classes.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree")).select("tree", label, "doc_id", "signature")
    ordered = trees.repartitionByRange(parts, "tree", "label", "doc_id").sortWithinPartitions("tree", "label", "doc_id")
    within = cut_lineage(ordered.select("tree", "doc_id", "signature").mapInArrow(meet, edges))
    # A few rows per partition: neighbours on both sides of a border stand as close among these as in the whole order.
    borders = within.where("v IS NULL").select("tree", label, F.col("u").alias("doc_id"), "signature").repartition(1).sortWithinPartitions("tree", "label", "doc_id")
    across = borders.select("tree", "doc_id", "signature").mapInArrow(meet, edges)
    return connected_components(within.unionByName(across).where("v IS NOT NULL").select("u", "v"))


def _rare_shingles(flat: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set its rarest shingles, as many as must hold one in common with every set it is linked with.

    A linked set shares at least ``percent`` of a set's shingles, so it can't miss all of the first
    size - ceil(size * percent / 100) + 1 in an order that is the same for all sets. With rare ones first, sets
    that only share a template have none in common. Returns shingles in order, and who holds them.
    """
    order = np.argsort(flat, kind="stable")
    new = np.concatenate(([True], flat[order[1:]] != flat[order[:-1]]))
    held = np.empty(len(flat), np.int64)
    held[order] = np.diff(np.append(np.flatnonzero(new), len(flat)))[np.cumsum(new) - 1]
    rare = np.lexsort((flat, held, owner))
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = rare[place < np.repeat(sizes - -(-sizes * percent // 100) + 1, sizes)]
    rare = rare[np.argsort(flat[rare], kind="stable")]
    return flat[rare], owner[rare]


def _ranges(starts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """All places of several ranges, one after the other."""
    return np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())


def link_sets(ids: list[int], sets: list[np.ndarray], percent: int, asking: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """Links that join the sets into their components: (id, id, number of sets the first one reached).

    Two sets are linked if 100 * intersection >= percent * union. A breadth-first search compares
    each reached set with those not reached yet that share one of its rarest shingles, which misses
    no link. With ``asking``, only pairs with one of those sets count.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    flat, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    rare, owner = _rare_shingles(flat, np.repeat(np.arange(len(sets)), sizes), sizes, percent)
    own = np.split(rare[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=len(sets)))[:-1])
    left = np.ones(len(sets), bool)
    asking = np.ones(len(sets), bool) if asking is None else asking
    links = []
    todo: list[tuple[int, int]] = []
    start, remaining, indexed = 0, len(sets), len(sets)
    while remaining:
        if todo:
            x = heapq.heappop(todo)[1]
        else:
            while not left[start]:
                start += 1
            x, left[start] = start, False
            remaining -= 1
            if not remaining:
                break
        if remaining * 2 < indexed:  # forget the holders that are reached
            keep = left[owner]
            rare, owner, indexed = rare[keep], owner[keep], remaining
        lo = np.searchsorted(rare, own[x], "left")
        met = np.unique(owner[_ranges(lo, np.searchsorted(rare, own[x], "right") - lo)])
        met = met[left[met] & (100 * np.minimum(sizes[met], sizes[x]) >= percent * np.maximum(sizes[met], sizes[x]))]
        if not asking[x]:
            met = met[asking[met]]
        if not len(met):
            continue
        values = flat[_ranges(starts[met], sizes[met])]
        at = np.minimum(np.searchsorted(sets[x], values), len(sets[x]) - 1)
        both = np.add.reduceat((sets[x][at] == values).astype(np.int64), np.cumsum(sizes[met]) - sizes[met])
        hit = 100 * both >= percent * (sizes[met] + sizes[x] - both)
        found = met[hit]
        left[found] = False
        remaining -= len(found)
        for y, shared in zip(found.tolist(), both[hit].tolist(), strict=True):
            links.append((ids[x], ids[y], len(found)))
            heapq.heappush(todo, (-shared, y))
    return links


def _search(percent: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["asking", "doc_id"], ascending=[False, True]).drop_duplicates("doc_id")
        asking = block["asking"].to_numpy(bool)
        sets = list(text_shingles(pa.array(block["text"], pa.large_string())))
        links = link_sets(block["doc_id"].tolist(), sets, percent, asking if asking.any() else None)
        return pd.DataFrame(links, columns=["u", "v", "reached"]).astype("int64")

    return run


def _confirmed(members: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links on full sets within coarse groups: columns u, v. ``members``: doc_id, component, n_shingles, text."""
    size = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    large = cut_lineage(size.where("blocks > 1"))
    search = lambda rows: rows.groupBy("component", "block", "chunk").applyInPandas(_search(percent), "u long, v long, reached long")
    if large.isEmpty():
        return search(members.select("component", F.lit(0).alias("block"), F.lit(0).alias("chunk"), "doc_id", "text", F.lit(False).alias("asking"))).select("u", "v")
    cut = members.join(large, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cut = cut.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    found = cut_lineage(search(cut.select("component", "block", F.lit(0).alias("chunk"), "doc_id", "text", F.lit(False).alias("asking"))))
    wide = cut_lineage(cut.where("blocks > 1"))

    def ask(chosen: DataFrame) -> DataFrame:
        """Compare the chosen members of large groups with every block of their group."""
        chunks = chosen.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("chunks"))
        asked = wide.join(chunks, "component").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        asking = chosen.join(chunks, "component").withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("chunks")).cast("int"))
        asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        columns = ["component", "block", "chunk", "doc_id", "text"]
        return cut_lineage(search(asking.select(*columns, F.lit(True).alias("asking")).unionByName(asked.select(*columns, F.lit(False).alias("asking")))))

    # First the member of each block that reached most others: in a group made from one original, that is the original.
    best = found.join(wide.select(F.col("doc_id").alias("u"), "component", "block"), "u").groupBy("component", "block").agg(F.max(F.struct("reached", "u")).alias("m"))
    links = found.select("u", "v").unionByName(ask(wide.join(best.select(F.col("m.u").alias("doc_id")), "doc_id", "left_semi")).select("u", "v"))
    # Then, for the rest: every member outside its group's largest component.
    parts = connected_components(links)
    named = wide.select("doc_id", "component").join(parts.select(F.col("node").alias("doc_id"), F.col("component").alias("part")), "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    largest = named.groupBy("component", "part").count().groupBy("component").agg(F.max(F.struct("count", "part")).alias("m")).select("component", F.col("m.part").alias("main"))
    rest = named.join(largest, "component").where("part != main").select("doc_id")
    return links.unionByName(ask(wide.join(rest, "doc_id", "left_semi")).select("u", "v"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents linked by 100 * intersection >= ``percent`` * union of their shingle sets.

    Returns one row per id: doc_id, n_shingles, component_id (the least id reachable over links),
    kept (whether that is the document's own). Links hold on full sets of five-word shingles. A
    document without words, or with a null text, is linked with nothing. An id that occurs more
    than once counts with its greatest shingle set; rows with a null id are left out. Ids are whole numbers.
    """
    source = texts_of(docs, id_col, text_col, F.xxhash64(text_col).alias("text_key")).where("doc_id IS NOT NULL").withColumn("doc_id", F.col("doc_id").cast("long"))
    signed = cut_lineage(
        source.mapInArrow(_signatures, "doc_id long, n_shingles long, digest binary, signature binary, text_key long")
        .groupBy("doc_id").agg(F.max(F.struct("n_shingles", "digest", "signature", "text_key")).alias("s")).select("doc_id", "s.*")
    )
    first = signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min(F.struct("doc_id", "text_key")).alias("d"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    first = cut_lineage(first.select("digest", "d.*", "signature", "n_shingles"))
    groups = coarse_groups(first.select("doc_id", "signature"), percent / 100)
    members = first.select("doc_id", "text_key", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    members = source.join(members, ["doc_id", "text_key"])
    parts = connected_components(_confirmed(members, percent, block_shingles))
    named = first.select("digest", "doc_id").join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                      (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))
