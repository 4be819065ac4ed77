"""Reports over consolidated tables and verdicts: counts, estimates, key checks and audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulake.functions import abr_of
from modulake.sources.store import cut_lineage


def verse_counts(verses: DataFrame) -> DataFrame:
    """Books, chapters and verses per abr of a consolidated verses table."""
    return verses.groupBy("abr").agg(
        F.countDistinct("book_number").alias("books"),
        F.countDistinct("book_number", "chapter").alias("chapters"),
        F.count(F.lit(1)).alias("verses"),
    )


def approx_distinct_texts(verses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null texts per abr (relative error ``rsd``).

    Sketches merge map-side, so a hot abr costs one small sketch per task, not a shuffle of
    its texts.
    """
    return verses.groupBy("abr").agg(F.approx_count_distinct("text", rsd).cast("bigint").alias("distinct_texts"))


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by two or more rows; keys with a NULL part never collide."""
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return (
        df.where(complete)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def abr_collisions(valid_modules: DataFrame) -> DataFrame:
    """abr values two or more valid modules would publish under."""
    return (
        valid_modules.select("module", abr_of("module").alias("abr"))
        .groupBy("abr")
        .agg(F.count(F.lit(1)).alias("modules"), F.min("module").alias("first_module"))
        .where(F.col("modules") > 1)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select("module", F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("module", "u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(least, ["module", "u"])
        .select("module", F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    down = edges.select(
        "module", F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    least = down.groupBy("module", "u").agg(F.min("v").alias("m"))
    linked = down.join(least, ["module", "u"]).select("module", F.col("v").alias("u"), F.col("m").alias("v"))
    return (
        linked.unionByName(least.select("module", "u", F.col("m").alias("v")))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def cognate_families(groups: DataFrame) -> DataFrame:
    """Connected components of Strong-style numbers linked by a shared group, per module.

    Each group is first turned into a star: every number of the group is linked to the group's
    smallest number, which gives one edge per row and never all pairs of a group. The
    components of that graph are found with alternating large-star and small-star rounds
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which need
    O(log^2 n) rounds instead of the component diameter. At the end every component is a
    star around its smallest number, which is the family label. Each round's edges are
    checkpointed so the lineage stays short and a lost executor does not redo earlier rounds.
    A node linked to many others (a huge group) is a hot join and grouping key; the minima
    combine map-side and adaptive execution splits the skewed join partitions.
    """
    rows = (
        groups.where(F.col("group_id").isNotNull() & F.col("strong_number").isNotNull())
        .select("module", "group_id", F.col("strong_number").alias("n"))
        .distinct()
    )
    rows = cut_lineage(rows)
    centre = rows.groupBy("module", "group_id").agg(F.min("n").alias("c"))
    edges = cut_lineage(
        rows.join(centre, ["module", "group_id"])
        .where(F.col("n") != F.col("c"))
        .select("module", F.col("n").alias("u"), F.col("c").alias("v"))
        .distinct()
    )
    changed = 1
    while changed:
        new_edges = cut_lineage(_small_star(_large_star(edges)))
        changed = (
            new_edges.withColumn("new", F.lit(True))
            .join(edges.withColumn("old", F.lit(True)), ["module", "u", "v"], "full_outer")
            .where(F.col("new").isNull() | F.col("old").isNull())
            .limit(1).count()
        )
        edges = new_edges
    # Converged: each edge links a number to its component's smallest number.
    nodes = rows.select("module", "n").distinct()
    return nodes.join(edges.select("module", F.col("u").alias("n"), F.col("v").alias("family")), ["module", "n"], "left").select(
        "module", F.col("n").alias("strong_number"), F.coalesce("family", "n").alias("family")
    )


def exclusion_audit(verdicts: DataFrame, exclusion_list: DataFrame, attached: DataFrame | None = None) -> DataFrame:
    """Compare the hand-kept exclusion list with computed verdicts.

    ``listed_valid``: an entry names a module judged valid; ``unlisted_invalid``: a module
    judged invalid has no entry; ``unknown_entry``: an entry names no attached module.
    Entries match module names exactly.
    """
    entries = exclusion_list.select(F.col("module").alias("name")).distinct()
    judged = verdicts.select(F.col("module").alias("name"), "valid")
    known = (attached if attached is not None else verdicts).select(F.col("module").alias("name")).distinct()
    listed_valid = judged.where("valid").join(entries, "name", "left_semi").select("name", F.lit("listed_valid").alias("kind"))
    unlisted_invalid = (
        judged.where(~F.col("valid")).join(entries, "name", "left_anti").select("name", F.lit("unlisted_invalid").alias("kind"))
    )
    unknown = entries.join(known, "name", "left_anti").select("name", F.lit("unknown_entry").alias("kind"))
    return listed_valid.unionByName(unlisted_invalid).unionByName(unknown)
