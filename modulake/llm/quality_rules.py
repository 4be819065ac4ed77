"""Quality rules whose cutoffs are chosen under a limit on falsely rejected good documents.

Counts of words, symbols, repeated lines and repeated passages give each document a few ratios.
The ratios have cutoffs at fixed levels, from loose to strict. In each stratum the levels are tested
in that order on documents labelled good: a level holds if an exact binomial bound says that all
rules together reject at most the allowed share of good documents, and the first that doesn't hold
ends the tests. In such a fixed sequence every test may use the full risk, so only the number of
strata needs a correction (Bonferroni). All of it is made of built-in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modulake.sources.store import cut_lineage

GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
WINDOW = 5
#: Ratio of each rule (a document over the cutoff is rejected) and its cutoff at each level, loosest first.
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbols": ("n_symbols / word_chars", (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05)),
    "repeated_lines": ("n_dup_lines / n_words", (0.5, 0.3, 0.2, 0.1, 0.05, 0.03, 0.02, 0.015)),
    "repeated_words": ("n_repeat_words / n_words", (0.2, 0.2, 0.2, 0.19, 0.19, 0.18, 0.18, 0.17)),
    "word_length": ("word_chars / n_words", (50.0, 30.0, 20.0, 15.0, 12.0, 10.0, 9.0, 8.0)),
}
LEVELS = 8
#: Strata are few; their cutoffs are broadcast up to this many rows and joined by shuffle beyond.
BROADCAST_STRATA = 10_000


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Counts that the rules use, one row per input row; a null text has no words.

    Columns: doc_id, stratum, n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line) and n_repeat_words (words in five-word windows
    found at least twice in the text).
    """
    out = docs.select(F.col(id_col).alias("doc_id"), F.col(stratum_col).cast("string").alias("stratum"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    out = out.select(
        "doc_id", "stratum", F.array_remove(F.split("text", GAP), "").alias("words"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    out = out.select(
        "doc_id", "stratum", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(WINDOW)]))).alias("windows"),
    )
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    again = F.filter("windows", lambda w, j: (w["h"] == F.get("windows", j + 1)["h"]).eqNullSafe(True) | (w["h"] == F.get("windows", j - 1)["h"]).eqNullSafe(True))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda w: w["i"])),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"])
    return out.select("doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Documents that no cutoff can save: under ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def allowed_rejections(n: Column, rate: float, risk: float | Column) -> Column:
    """The most rejections among ``n`` good documents that still prove a rate of at most ``rate``.

    It is the greatest k for which a binomial count at that rate is k or less with probability of
    at most ``risk``; -1 if not even 0 rejections prove it.
    """
    start = F.struct((n * math.log1p(-rate)).alias("log_p"), F.lit(0.0).alias("p"), F.lit(-1).cast("long").alias("k"))
    step = lambda s, i: F.struct(
        (s["log_p"] + F.log((n - i) / (i + 1.0)) + F.log(F.lit(rate / (1 - rate)))).alias("log_p"),
        (s["p"] + F.exp(s["log_p"])).alias("p"),
        F.when(s["p"] + F.exp(s["log_p"]) <= risk, i).otherwise(s["k"]).alias("k"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * rate)), start, step, lambda s: s["k"])


def _over(cutoffs: list[str | float]) -> Column:
    """Whether a document is over the cutoff of any rule; a cutoff that is null rejects nothing."""
    failed = F.lit(False)
    for (ratio, _), cutoff in zip(RULES.values(), cutoffs, strict=True):
        failed = failed | F.coalesce(F.expr(f"{ratio} > {cutoff}"), F.lit(False))
    return failed


def rule_cutoffs(counts: DataFrame, good: DataFrame, max_false_rejection: float = 0.02, risk: float = 0.05) -> DataFrame:
    """One row per stratum with a cutoff for each rule, all null where no level is proven safe.

    ``good`` holds the doc_id of documents labelled good. All rules together falsely reject at most
    ``max_false_rejection`` of a stratum's good documents, in all strata at once but for ``risk``.
    """
    held = counts.where(~base_failed()).join(good.select("doc_id").distinct(), "doc_id", "left_semi")
    per = held.groupBy("stratum").agg(F.count("*").alias("n"), F.array(*[F.count_if(_over([cuts[level] for _, cuts in RULES.values()])) for level in range(LEVELS)]).alias("rejected"))
    strata = counts.select("stratum").distinct().agg(F.count("*").alias("strata"))
    per = per.crossJoin(F.broadcast(strata)).withColumn("allowed", allowed_rejections(F.col("n"), max_false_rejection, risk / F.col("strata")))
    held_levels = F.aggregate("rejected", F.lit(0), lambda level, k: level + (k <= F.col("allowed")).cast("int"))
    # Stricter levels reject no fewer documents, so the levels that hold are the first ones.
    return per.select("stratum", *[F.get(F.array(*map(F.lit, cuts)), held_levels - 1).alias(f"max_{name}") for name, (_, cuts) in RULES.items()])


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Counts and verdict for every row: those of ``text_counts``, base_failed and kept.

    ``labels`` has doc_id and quality, 1 for good documents; other values and nulls are not used.
    Strata with too few labelled documents, and an empty label table, reject only what fails the
    base rules. A null stratum is a stratum of its own. Repeated rows each get a verdict.
    """
    counts = cut_lineage(text_counts(docs, id_col, text_col, stratum_col))
    cutoffs = cut_lineage(rule_cutoffs(counts, labels.where("quality = 1")))
    if cutoffs.count() <= BROADCAST_STRATA:
        cutoffs = F.broadcast(cutoffs)
    judged = counts.join(cutoffs.withColumnRenamed("stratum", "own"), F.col("stratum").eqNullSafe(F.col("own")), "left").withColumn("base_failed", base_failed())
    over = _over([f"max_{name}" for name in RULES])
    return judged.select(*counts.columns, "base_failed", (~F.col("base_failed") & ~F.when(F.col("base_failed"), True).otherwise(over)).alias("kept"))
