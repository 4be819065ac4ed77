"""One lexicon out of many dictionaries, and an index of the words that verses use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulake.operators.reports import cognate_families

TAG = "<[^>]*>"
WORD = r"[\p{L}\p{M}]+"


def merged_lexicon(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Each term with every module's entry and its family of cognate terms.

    Terms are related if a module lists them under one group. Families run across modules, while equal
    group numbers of different modules mean nothing. A family is named by its smallest term.
    """
    topics = entries.where(F.col("topic").isNotNull()).groupBy(F.col("topic").alias("term")).agg(
        F.sort_array(F.collect_list(F.struct("module", "short_definition", "definition"))).alias("entries"))
    related = groups.where("group_id IS NOT NULL AND strong_number IS NOT NULL").select(
        F.lit("").alias("module"), F.struct("module", "group_id").alias("group_id"), "strong_number")
    families = cognate_families(related).select(F.col("strong_number").alias("term"), "family")
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("members"))
    families = families.join(sizes, "family")
    ungrouped = groups.where("strong_number IS NOT NULL").select(F.col("strong_number").alias("term")).distinct()
    none = F.array().cast(topics.schema["entries"].dataType)
    return topics.join(ungrouped, "term", "full").join(families, "term", "left").select(
        "term", F.coalesce("entries", none).alias("entries"), F.coalesce("family", "term").alias("family"), F.coalesce("members", F.lit(1)).cast("bigint").alias("members"))


def word_index(verses: DataFrame) -> DataFrame:
    """Every word of each translation: how often it is used, and the verses that have it.

    Words are runs of letters and combining marks outside tags, in lower case. The words of a verse are
    sorted, so that its first use of each one is known from the word before it.
    """
    words = F.sort_array(F.transform(F.regexp_extract_all(F.regexp_replace("text", TAG, " "), F.lit(WORD), 0), F.lower))
    sorted_words = verses.select("abr", F.struct("book_number", "chapter", "verse").alias("place"), words.alias("words"))
    marked = F.transform("words", lambda w, i: F.struct(w.alias("word"), (~w.eqNullSafe(F.get("words", i - 1))).alias("first")))
    uses = sorted_words.select("abr", "place", F.inline(marked))
    return uses.groupBy("word", "abr").agg(F.count(F.lit(1)).alias("uses"), F.sort_array(F.collect_list(F.when(F.col("first"), F.col("place")))).alias("places"))
