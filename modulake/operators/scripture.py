"""Reports over the published verse and heading tables: parallel texts, passages, concordance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION = ["book_number", "chapter", "verse"]


def _placed(df: DataFrame) -> DataFrame:
    return df.where("book_number IS NOT NULL AND chapter IS NOT NULL AND verse IS NOT NULL")


def parallel_verses(verses: DataFrame) -> DataFrame:
    """Every translation of each verse, and how many modules with that book lack it.

    A row gathers one text per module, so its size follows the number of translations.
    """
    placed = _placed(verses)
    books = placed.select("book_number", "abr").distinct().groupBy("book_number").agg(F.count("*").alias("modules"))
    lined = placed.groupBy(*POSITION).agg(F.sort_array(F.collect_list(F.struct("abr", "text"))).alias("texts"))
    n = F.size("texts").cast("bigint")
    return lined.join(books, "book_number").select(*POSITION, "texts", n.alias("translations"), (F.col("modules") - n).alias("missing"))


def story_passages(stories: DataFrame, verses: DataFrame) -> DataFrame:
    """Each module's text cut into passages that run from one section heading to the next.

    Headings and verses of a book are put in one order; a verse belongs to the last heading at
    or before it. Verses before a book's first heading belong to none.
    """
    title = F.when(F.col("title").isNotNull(), F.struct(F.col("order_if_several").isNull().alias("last"), "order_if_several", "title"))
    headings = _placed(stories).groupBy("abr", *POSITION).agg(F.transform(F.sort_array(F.collect_list(title)), lambda t: t["title"]).alias("titles"))
    marks = headings.select("abr", *POSITION, "titles", F.lit(None).cast("string").alias("text"), F.struct("chapter", "verse").alias("heading"))
    texts = _placed(verses).select("abr", *POSITION, F.lit(None).cast("array<string>").alias("titles"), "text", F.lit(None).cast("struct<chapter:int,verse:int>").alias("heading"))
    order = Window.partitionBy("abr", "book_number").orderBy("chapter", "verse", F.col("heading").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = marks.unionByName(texts).withColumn("passage", F.last("heading", ignorenulls=True).over(order)).where("passage IS NOT NULL")
    verse = F.when(F.col("heading").isNull(), F.struct("chapter", "verse", "text"))
    passages = rows.groupBy("abr", "book_number", "passage").agg(F.max("titles").alias("titles"), F.sort_array(F.collect_list(verse)).alias("v"))
    end = F.try_element_at("v", F.lit(-1))
    written = F.filter(F.transform("v", lambda x: x["text"]), lambda t: t.isNotNull())
    return passages.select(
        "abr", "book_number", "passage.chapter", "passage.verse", "titles", F.size("v").cast("bigint").alias("verses"),
        end["chapter"].alias("last_chapter"), end["verse"].alias("last_verse"),
        F.when(F.size(written) > 0, F.array_join(written, "\n")).alias("text"))


def strong_concordance(verses: DataFrame, entries: DataFrame) -> DataFrame:
    """Uses of each Strong-style number marked as ``<S>n</S>``, and the dictionary entries that explain it."""
    marks = F.transform(F.regexp_extract_all("text", F.lit("<S>([0-9]+)</S>"), 1), lambda n: F.regexp_replace(n, "^0+(?=[0-9])", ""))
    found = verses.select("abr", marks.alias("marks")).where("size(marks) > 0")
    used = found.select("abr", "marks", F.posexplode("marks").alias("at", "number"))
    per = used.groupBy("number", "abr").agg(F.count("*").alias("uses"), F.count_if(F.array_position("marks", F.col("number")) == F.col("at") + 1).alias("verses"))
    per = per.groupBy("number").agg(F.sum("uses").alias("uses"), F.sum("verses").alias("verses"), F.count("abr").alias("modules"))
    topics = entries.where(F.col("topic").rlike(r"^[HG](0|[1-9][0-9]*)\z")).groupBy(F.substring("topic", 2, 1 << 30).alias("number")).agg(F.count("*").alias("entries"))
    return per.join(topics, "number", "left").select("number", "uses", "verses", "modules", F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"))
