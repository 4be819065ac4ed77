"""Schema catalog operators: which tables and columns each module declares.

The catalog has one row per module table, so its size grows with the number of modules, never
with the number of staged rows. Joins of staged rows to it are left to Spark's adaptive
execution, which broadcasts it when its measured size is under the broadcast threshold and
falls back to a shuffle join (with skew splitting) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulake.functions import abr_of, type_suffix
from modulake.sources.staged import module_type_filter
from modulake.specs import TableSpec


def table_catalog(schema_columns: DataFrame) -> DataFrame:
    """One row per (module, table_name) with the set of its declared column names."""
    return schema_columns.groupBy("module", "table_name").agg(F.collect_set("column_name").alias("columns"))


def spec_presence(catalog: DataFrame, spec: TableSpec, modules: DataFrame) -> DataFrame:
    """(module, columns) for the given modules that declare the spec's table."""
    return (
        catalog.where(F.col("table_name") == spec.table)
        .join(modules, "module", "left_semi")
        .select("module", "columns")
    )


def module_tables(schema_columns: DataFrame, exclusion_list: DataFrame) -> DataFrame:
    """Every declared (module, table_name), minus modules named exactly on the exclusion list."""
    excluded = exclusion_list.select("module").distinct()
    return (
        schema_columns.select("module", "table_name")
        .distinct()
        .join(excluded, "module", "left_anti")
        .select("module", abr_of("module").alias("abr"), type_suffix("module").alias("mtype"), "table_name")
    )


def module_scan_override(schema_columns: DataFrame, type_overrides: DataFrame) -> DataFrame:
    """Effective declared type per column: a forced type where an override matches exactly."""
    overrides = type_overrides.select("module", "table_name", "column_name", "forced_type").distinct()
    return (
        schema_columns.select("module", "table_name", "column_name", "declared_type")
        .distinct()
        .join(overrides, ["module", "table_name", "column_name"], "left")
        .select(
            "module",
            "table_name",
            "column_name",
            F.coalesce("forced_type", "declared_type").alias("effective_type"),
            F.col("forced_type").isNotNull().alias("overridden"),
        )
    )


def resolve_columns(catalog: DataFrame, specs: tuple[TableSpec, ...]) -> DataFrame:
    """Resolve each optional column to itself, its fallback column or NULL, per module table."""
    parts = []
    for spec in specs:
        for c in spec.optional_columns:
            has_it = F.array_contains("columns", c.name)
            source = F.when(has_it, F.lit(c.name))
            if c.fallback:
                source = source.when(F.array_contains("columns", c.fallback), F.lit(c.fallback))
            parts.append(
                catalog.where((F.col("table_name") == spec.table) & module_type_filter(spec.mtype)).select(
                    "module", "table_name", F.lit(c.name).alias("column_name"), source.alias("source")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
