"""References between published tables: which rows name a book, verse, topic or code that their module lacks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    """Rows of ``source`` name rows of ``target`` by the given columns; ``named`` are their names in the target."""

    source: str
    target: str
    columns: tuple[str, ...]
    named: tuple[str, ...] | None = None


BIBLE_REFERENCES = (
    Reference("verses", "books", ("book_number",)),
    Reference("stories", "books", ("book_number",)),
    Reference("introductions", "books", ("book_number",)),
    Reference("books", "verses", ("book_number",)),
    Reference("stories", "verses", ("book_number", "chapter", "verse")),
)
DICTIONARY_REFERENCES = (
    Reference("morphology_topics", "morphology_indications", ("indication",)),
    Reference("morphology_topics", "dictionary", ("topic",)),
    Reference("cognate_strong_numbers", "dictionary", ("strong_number",), ("topic",)),
)


def audit_reference(source: DataFrame, target: DataFrame, ref: Reference, module: str) -> DataFrame:
    """Per module the references, those that lead nowhere and the least of these.

    Equal references are counted before they meet the target, so a module or book with very many
    rows weighs no more than the distinct places it names. References with a NULL part don't count.
    """
    keys = [f"key_{i}" for i in range(len(ref.columns))]
    uses = source.select(F.col(module).alias("module"), *[F.col(c).alias(k) for c, k in zip(ref.columns, keys, strict=True)]).dropna(subset=keys)
    uses = uses.groupBy("module", *keys).agg(F.count(F.lit(1)).alias("n"))
    held = target.select(F.col(module).alias("module"), *[F.col(c).alias(k) for c, k in zip(ref.named or ref.columns, keys, strict=True)]).distinct()
    found = uses.join(held.withColumn("held", F.lit(True)), ["module", *keys], "left")
    lost = F.col("held").isNull()
    per = found.groupBy("module").agg(
        F.sum("n").alias("refs"), F.sum(F.when(lost, F.col("n")).otherwise(0)).alias("orphans"), F.min(F.when(lost, F.struct(*keys))).alias("first"))
    text = F.when(F.col("first").isNotNull(), F.concat_ws(" ", *[F.col(f"first.{k}").cast("string") for k in keys]))
    return per.select("module", F.lit(ref.source).alias("from_table"), F.lit(ref.target).alias("to_table"), "refs", "orphans", text.alias("first_orphan"))


def reference_audit(tables: dict[str, DataFrame], references: tuple[Reference, ...], module: str) -> DataFrame:
    """All given references between ``tables`` (by name); ``module`` is the column that tells modules apart."""
    return reduce(DataFrame.unionByName, [audit_reference(tables[r.source], tables[r.target], r, module) for r in references])
