"""Mixing of sources to target weights by Poisson replication.

A source with share m of the corpus and target share w has a repetition rate of w / m. Each
document is repeated as often as a Poisson variable with that mean says, which is found by
inverting the distribution at a uniform number hashed from the document's id and a seed. So
counts are the same in every run, whatever the partitioning, and need no look at other documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modulake.sources.store import cut_lineage

#: Rates of up to this many sources are broadcast; more are joined by shuffle.
BROADCAST_SOURCES = 100_000


def uniform(*values: Column | str | int, seed: int) -> Column:
    """A number in (0, 1) that depends on the values and the seed only."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.lit(v) if isinstance(v, int) else v for v in values]), 11) + F.lit(0.5)) / F.lit(2.0**53)


def poisson_count(rate: Column, u: Column) -> Column:
    """The least k for which a Poisson variable with mean ``rate`` is k or less with probability above ``u``.

    A rate over 500 is split off in whole parts of 500 copies, since exp(-rate) would be too small.
    """
    whole = F.floor(rate / 500).cast("int") * 500
    rest = rate - whole
    most = (rest + 12 * F.sqrt(rest) + 20).cast("int")
    start = F.struct(F.exp(-rest).alias("p"), F.exp(-rest).alias("sum"), F.lit(0).alias("k"))
    step = lambda s, i: F.when(s["sum"] > u, s).otherwise(F.struct((s["p"] * rest / i).alias("p"), (s["sum"] + s["p"] * rest / i).alias("sum"), i.alias("k")))
    return whole + F.aggregate(F.sequence(F.lit(1), most), start, step, lambda s: s["k"])


def source_rates(docs: DataFrame, weights: DataFrame | None = None, source_col: str = "source", text_col: str = "text",
                 temperature: float = 0.7) -> DataFrame:
    """Repetition rate of each source: its target share of the text over its present share.

    ``weights`` has source and weight; a source that it lacks gets none of the mix. Without it a
    source's weight is its length to the power ``temperature``, which lifts small sources. Sources
    without any text keep each document once on average.
    """
    size = docs.groupBy(F.col(source_col).alias("source")).agg(F.coalesce(F.sum(F.length(text_col)), F.lit(0)).cast("double").alias("size"))
    if weights is None:
        size = size.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").cast("double").alias("weight"))
        size = size.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    size = cut_lineage(size)
    total = size.where("size > 0").agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")).otherwise(0.0)
    return size.crossJoin(F.broadcast(total)).select("source", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", temperature: float = 0.7, seed: int = 1) -> DataFrame:
    """Repeat documents so that sources reach their target shares, in a random global order.

    Returns the input's columns, and copy: 0 for a document's first copy, 1 for the next and so on
    (a column of that name is replaced). Rows are spread over all partitions and sorted by hash, so
    that each output file is a fair sample of the mix. A null source is a source of its own; rows
    with equal ids and sources get equal counts. An empty table gives an empty one.
    """
    rates = cut_lineage(source_rates(docs, weights, source_col, text_col, temperature)).select(F.col("source").alias("_mix_source"), F.col("rate").alias("_mix_rate"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = docs.drop("copy").join(rates, F.col(source_col).eqNullSafe(F.col("_mix_source")), "left")
    names = [c for c in docs.columns if c.lower() != "copy"]
    rows = rows.withColumn("_mix_n", poisson_count(F.col("_mix_rate"), uniform(id_col, source_col, seed=seed))).where("_mix_n > 0")
    rows = rows.select(*names, F.explode(F.sequence(F.lit(0), F.col("_mix_n").cast("int") - 1)).alias("copy"))
    rows = rows.withColumn("_mix_key", F.xxhash64(F.lit(seed + 1), id_col, source_col, "copy"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "_mix_key").sortWithinPartitions("_mix_key").drop("_mix_key")
