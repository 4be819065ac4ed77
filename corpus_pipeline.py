"""From raw documents to token ids: quality rules, near duplicates, repeated passages, mixing, encoding.

Each stage takes (spark, docs, root) and returns a DataFrame; its result is written as Parquet and
read again as the next stage's documents. ``root`` holds the corpus tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modulake.llm.jobs import vocabulary_path
from modulake.llm.mixing import mix_sources
from modulake.llm.near_duplicates import near_duplicates
from modulake.llm.piece_bpe import encode_documents
from modulake.llm.quality_rules import judge_quality
from modulake.llm.repeated_passages import remove_repeated_passages
from modulake.llm.row_keys import MADE_KEYS, with_row_keys
from modulake.sources.store import new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, each row judged on its own."""
    keyed = with_row_keys(docs)
    judged = judge_quality(keyed.rows, spark.read.parquet(f"{root}/labels.parquet"), id_col=keyed.key)
    kept = judged.where("kept").select(F.col("doc_id").alias(keyed.key))
    return keyed.rows.join(kept, keyed.key, "left_semi").select(*docs.columns)


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group that is alike from 80 percent up: the one with the least id that no other row has.

    Of rows equal in id and text one stays; of different texts under one id none is lost for the other.
    """
    keyed = with_row_keys(docs)
    others = near_duplicates(keyed.rows, id_col=keyed.key, percent=80).where("NOT kept").select(F.col("doc_id").alias(keyed.key))
    rows = keyed.rows.join(others, keyed.key, "left_anti")
    if keyed.made:
        made = F.col(keyed.key) >= MADE_KEYS
        rows = rows.where(~made).unionByName(rows.where(made).dropDuplicates([keyed.key]))
    return rows.select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that an earlier one has; n_chars follows the new text."""
    keyed = with_row_keys(docs)
    cut = remove_repeated_passages(keyed.rows, id_col=keyed.key)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated so that sources reach their target shares."""
    return mix_sources(docs).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document: doc_id, ids."""
    return encode_documents(docs, vocabulary_path("piece_bpe_32k.model")).select("doc_id", "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("near duplicates", first_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; results of stages go to the shared work folder."""
    docs, work = spark.read.parquet(f"{root}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
