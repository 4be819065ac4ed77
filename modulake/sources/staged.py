"""Staged module tables: the text rows read out of every module file, one table per kind.

A folder holds one Parquet table per staged kind (``verse_rows``, ``book_rows``, ``info_rows``,
``story_rows``, ``dictionary_rows`` and the cell-per-row ``cell_rows``), plus the schema catalog
``schema_columns`` and the control inputs. Every value is staged as text; typing happens later.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modulake.functions import is_bible_module, is_dictionary_module
from modulake.specs import TableSpec


# Schemas of the input tables, as the import stages them (every module value as text).
STAGED_SCHEMAS = {
    "registry_fetches": "fetch_id bigint, expected_version int, fetched_at timestamp, payload string",
    "download_attempts": (
        "attempt_id bigint, version int, abr string, url string, attempt_no int, started_at timestamp, "
        "finished_at timestamp, http_status int, bytes_received bigint, error string"
    ),
    "archive_members": "version int, abr string, member string, size_bytes bigint, modified_at timestamp, magic binary",
    "schema_columns": (
        "module string, table_name string, cid int, column_name string, declared_type string, notnull boolean, pk int"
    ),
    "verse_rows": "module string, book_number string, chapter string, verse string, text string",
    "book_rows": (
        "module string, table_name string, book_number string, book_color string, short_name string, "
        "long_name string, title string, is_present string, sorting_order string"
    ),
    "info_rows": "module string, name string, value string",
    "story_rows": "module string, book_number string, chapter string, verse string, order_if_several string, title string",
    "dictionary_rows": (
        "module string, topic string, definition string, short_definition string, lexeme string, "
        "transliteration string, pronunciation string"
    ),
    "cell_rows": "module string, table_name string, row_no bigint, column_name string, value string",
    "exclusion_list": "module string, reason string",
    "type_overrides": "module string, table_name string, column_name string, forced_type string",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def module_type_filter(mtype: str, module: Column | str = "module") -> Column:
    """Predicate selecting the modules of one type; pushed down to the Parquet scan."""
    if mtype == "bible":
        return is_bible_module(module)
    if mtype == "dictionary":
        return is_dictionary_module(module)
    col = F.col(module) if isinstance(module, str) else module
    return col.endswith("." + mtype)


class StagedTables:
    """Lazy handles on the input tables of one folder.

    ``of_type`` tells which modules rows are taken of; by default those of the type a spec is for.
    """

    def __init__(self, spark: SparkSession, root: str, of_type: Column | None = None):
        self.spark = spark
        self.root = root
        self.of_type = of_type
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The input table ``name``; each table is resolved (listed, footer read) once."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    @cached_property
    def schema_columns(self) -> DataFrame:
        return self.table("schema_columns")

    def rows(self, spec: TableSpec) -> DataFrame:
        """Staged text rows of one spec table: ``module`` plus the spec's columns as strings.

        Rows are restricted to modules of the spec's type at the scan. Tables staged one cell
        per row are turned back into rows with one grouped aggregation keyed by
        (module, table_name, row_no), which spreads a large module over many tasks.
        """
        names = spec.column_names
        type_ok = self.of_type if self.of_type is not None else module_type_filter(spec.mtype)
        if spec.source == "cell_rows":
            cells = (
                self.table("cell_rows")
                .where((F.col("table_name") == spec.table) & type_ok)
                .select("module", "row_no", "column_name", "value")
            )
            # Copies of one cell are identical, so max() picks the value.
            return cells.groupBy("module", "row_no").agg(
                *[F.max(F.when(F.col("column_name") == n, F.col("value"))).alias(n) for n in names]
            )
        df = self.table(spec.source).where(type_ok)
        if spec.source == "book_rows":
            df = df.where(F.col("table_name") == spec.table)
        return df.select("module", *[F.col(n).cast("string").alias(n) for n in names])

    def read_errors(self, spec: TableSpec) -> DataFrame | None:
        """Modules whose table could not be read; staged tables were read already, so none."""
        return None
