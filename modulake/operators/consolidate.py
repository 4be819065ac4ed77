"""Consolidation: one typed table per spec, the union of that table over eligible modules.

Instead of one query branch per module, each logical table is read once from its staged copy
and joined to the (small, per-module) presence list of eligible modules. Undeclared columns
become typed NULLs, integers follow the whole-number rule and text is kept exactly as stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulake.functions import abr_of
from modulake.functions.text import whole_int_sql
from modulake.operators.catalog import spec_presence
from modulake.operators.validate import declared_sql
from modulake.specs import TableSpec


def conform_types(rows: DataFrame, presence: DataFrame, spec: TableSpec,
                  tags: tuple[str, ...] = ("abr",)) -> DataFrame:
    """Cast staged rows of the modules in ``presence`` to the spec's target schema.

    ``tags`` chooses the leading columns: ``abr`` (text before the module's first '.') and/or
    ``module``. A column the module does not declare is NULL even when a value is staged.
    """
    joined = rows.join(presence, "module")
    tag_cols = {"abr": abr_of("module").alias("abr"), "module": F.col("module")}
    out = []
    for c in spec.columns:
        raw = declared_sql(c.name)
        sql = whole_int_sql(f"({raw})") if c.integer else f"CAST(({raw}) AS STRING)"
        out.append(F.expr(sql).alias(c.name))
    return joined.select(*[tag_cols[t] for t in tags], *out)


def eligible_presence(catalog: DataFrame, spec: TableSpec, valid_modules: DataFrame) -> DataFrame:
    """Valid modules of the spec's type that declare its table (no cap on their number)."""
    return spec_presence(catalog, spec, valid_modules)


def union_tagged(rows: DataFrame, catalog: DataFrame, spec: TableSpec, valid_modules: DataFrame,
                 tags: tuple[str, ...] | None = None) -> DataFrame:
    """The consolidated table: every staged row of every eligible module, repeats kept."""
    if tags is None:
        tags = ("abr", "module") if spec.tag_module else ("abr",)
    return conform_types(rows, eligible_presence(catalog, spec, valid_modules), spec, tags)


def profile_widths(tables: dict[str, DataFrame]) -> DataFrame:
    """Longest value in code points of every text column of each table, with a floor of 1.

    One aggregation per table computes all its widths in a single pass.
    """
    parts = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not text_cols:
            continue
        widths = df.agg(*[F.max(F.length(c)).alias(c) for c in text_cols])
        parts.append(widths.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.greatest(F.coalesce(F.col(c), F.lit(1)), F.lit(1)).cast("int").alias("width"))
            for c in text_cols
        ])).alias("w")).select("w.*"))
    return reduce(DataFrame.unionByName, parts)
