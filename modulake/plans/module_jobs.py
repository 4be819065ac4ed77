"""Archive-member, module-file and catalog jobs. Each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modulake.operators import catalog as K
from modulake.operators import modules as MO
from modulake.plans.registry_jobs import catalog
from modulake.sources.staged import read_table


def _members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_members")


def _schema(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "schema_columns")


def archive_extract(spark: SparkSession, root: str) -> DataFrame:
    return MO.archive_extract(_members(spark, root), catalog(spark, root)).select(
        "version", "abr", "member", "file_name", "unsafe", "collision"
    )


def module_list(spark: SparkSession, root: str) -> DataFrame:
    return MO.module_list(MO.archive_extract(_members(spark, root), catalog(spark, root)))


def module_classify(spark: SparkSession, root: str) -> DataFrame:
    return MO.module_classify(module_list(spark, root))


def attach_status(spark: SparkSession, root: str) -> DataFrame:
    """Attach status with the failure kind, for the jobs below."""
    return MO.module_attach_status(_members(spark, root), catalog(spark, root), _schema(spark, root))


def module_attach_status(spark: SparkSession, root: str) -> DataFrame:
    return attach_status(spark, root).drop("kind")


def attach_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return MO.attach_error_summary(attach_status(spark, root))


def module_count(spark: SparkSession, root: str) -> DataFrame:
    return MO.module_count(attach_status(spark, root))


def module_schema_discovery(spark: SparkSession, root: str) -> DataFrame:
    return MO.module_schema_discovery(_members(spark, root), catalog(spark, root), _schema(spark, root))


def module_tables(spark: SparkSession, root: str) -> DataFrame:
    return K.module_tables(_schema(spark, root), read_table(spark, root, "exclusion_list"))


def module_scan_override(spark: SparkSession, root: str) -> DataFrame:
    return K.module_scan_override(_schema(spark, root), read_table(spark, root, "type_overrides"))
