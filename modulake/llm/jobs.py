"""Runnable jobs over a folder of corpus tables: each takes (spark, root) and returns a DataFrame.

``root`` holds ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id,
quality, toxic), ``pages.parquet`` (page_id, url, html) and ``benchmark.parquet`` (item_id, text). Vocabulary files are looked up in the folder that the variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modulake.llm.filter_audit import audit_filters
from modulake.llm.languages import fit_languages, identify_languages
from modulake.llm.mixing import mix_sources
from modulake.llm.near_duplicates import near_duplicates
from modulake.llm.page_text import main_texts
from modulake.llm.piece_bpe import encode_documents
from modulake.llm.quality_rules import judge_quality
from modulake.llm.ranked_search import search
from modulake.llm.repeated_passages import remove_repeated_passages
from modulake.llm.token_counts import count_section_tokens


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return count_section_tokens(_documents(spark, root), vocabulary_path("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled four fifths; held_out marks the others."""
    docs = _documents(spark, root).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    found = identify_languages(docs, fit_languages(docs.where("NOT held_out")))
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return judge_quality(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")).drop("stratum")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages that an earlier document has, and the offsets of what was cut."""
    return remove_repeated_passages(_documents(spark, root).select("doc_id", "text"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text decoded from them."""
    found = encode_documents(_documents(spark, root), vocabulary_path("piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(_documents(spark, root))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with small sources repeated and large ones thinned, in random order."""
    return mix_sources(_documents(spark, root))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, and its length."""
    return main_texts(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return audit_filters(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
