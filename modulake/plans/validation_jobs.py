"""Validation jobs over a folder of staged tables. Each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modulake.operators import validate as V
from modulake.operators.catalog import resolve_columns as _resolve_columns
from modulake.operators.catalog import table_catalog
from modulake.sources.staged import StagedTables
from modulake.specs import BIBLE_SPECS, DICTIONARY_SPECS


def _bible(spark: SparkSession, root: str) -> V.Validation:
    return V.Validation(StagedTables(spark, root), "bible")


def _dictionary(spark: SparkSession, root: str) -> V.Validation:
    return V.Validation(StagedTables(spark, root), "dictionary")


def bible_validation(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and report per bible module (names without '.')."""
    return _bible(spark, root).report()


def dictionary_validation(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and report per dictionary module (names ending in '.dictionary')."""
    return _dictionary(spark, root).report()


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """The bible verdicts with the report column named ``report``."""
    return bible_validation(spark, root).withColumnRenamed("validation_error", "report")


def validate_info(spark: SparkSession, root: str) -> DataFrame:
    return _bible(spark, root).table_verdicts("info")


def validate_books(spark: SparkSession, root: str) -> DataFrame:
    return _bible(spark, root).table_verdicts("books")


def validate_books_all(spark: SparkSession, root: str) -> DataFrame:
    return _bible(spark, root).table_verdicts("books_all")


def validate_verses(spark: SparkSession, root: str) -> DataFrame:
    return _bible(spark, root).table_verdicts("verses")


def validate_introductions(spark: SparkSession, root: str) -> DataFrame:
    return _bible(spark, root).table_verdicts("introductions")


def validate_stories(spark: SparkSession, root: str) -> DataFrame:
    return _bible(spark, root).table_verdicts("stories")


def validate_morphology_indications(spark: SparkSession, root: str) -> DataFrame:
    return _bible(spark, root).table_verdicts("morphology_indications")


def check_required(spark: SparkSession, root: str) -> DataFrame:
    return V.check_required(_bible(spark, root))


def check_optional_tables(spark: SparkSession, root: str) -> DataFrame:
    return V.check_optional_tables(_bible(spark, root))


def check_casts(spark: SparkSession, root: str) -> DataFrame:
    return V.check_casts(_bible(spark, root))


def check_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return V.check_duplicate_keys(_bible(spark, root))


# Optional columns whose source is reported: the optional text and order columns of bible
# books, books_all and stories, and the optional fields of dictionary entries and words.
RESOLVED_TABLES = (("bible", "books"), ("bible", "books_all"), ("bible", "stories"), ("dictionary", "dictionary"), ("dictionary", "words"))


def resolve_columns(spark: SparkSession, root: str) -> DataFrame:
    """Source of each optional column (itself, its fallback or NULL) per module table."""
    catalog = table_catalog(StagedTables(spark, root).schema_columns)
    specs = tuple(s for s in BIBLE_SPECS + DICTIONARY_SPECS if (s.mtype, s.table) in RESOLVED_TABLES)
    return _resolve_columns(catalog, specs)
