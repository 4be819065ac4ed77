"""Commentaries, cross references, subheadings, devotions and reading plans out of their module files.

A module counts as a whole: it is valid if its file opens, its table can be read to the end and every
number in it is a whole one. Each version's folder stands by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modulake.functions import abr_of, type_suffix
from modulake.functions.text import whole_int_sql
from modulake.specs import TableSpec


def _raw(spec: TableSpec, name: str) -> str:
    return f"get(values, {spec.column_names.index(name)})"


def _first_fault(spec: TableSpec) -> Column:
    """The first column of a row whose number is not a whole one; NULL if there is none."""
    faults = [F.when(F.expr(f"{_raw(spec, c)} IS NOT NULL AND {whole_int_sql(_raw(spec, c))} IS NULL"), F.lit(c)) for c in spec.integer_columns]
    return F.when(F.col("kind") == "row", F.coalesce(*faults))


def annotation_verdicts(records: DataFrame, spec: TableSpec) -> DataFrame:
    """(version, module, valid, error) for every module of the spec's type."""
    per = records.where(type_suffix("module") == spec.mtype).groupBy("version", "module").agg(
        F.min("error").alias("broken"), F.bool_or(F.col("kind") == "columns").alias("has_table"), F.min(_first_fault(spec)).alias("fault"))
    error = F.coalesce(
        F.col("broken"),
        F.when(~F.col("has_table"), F.lit(f"no table {spec.table}")),
        F.concat(F.lit(f"{spec.table}: not a whole number in "), F.col("fault")))
    return per.select("version", "module", error.isNull().alias("valid"), error.alias("error"))


def annotation_rows(records: DataFrame, verdicts: DataFrame, spec: TableSpec) -> DataFrame:
    """The typed rows of the valid modules of the spec's type, repeats kept."""
    rows = records.where((F.col("kind") == "row") & (type_suffix("module") == spec.mtype))
    columns = [F.expr(whole_int_sql(_raw(spec, c.name)) if c.integer else _raw(spec, c.name)).alias(c.name) for c in spec.columns]
    return rows.join(verdicts.where("valid"), ["version", "module"], "left_semi").select("version", abr_of("module").alias("abr"), "module", *columns)
