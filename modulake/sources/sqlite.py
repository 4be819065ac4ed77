"""Module files: listing, schema discovery and table scans of SQLite databases.

Folders are listed by tasks, and each task opens its share of the files with Python's ``sqlite3`` in read-only,
immutable mode. Rows leave the task as Arrow batches of bounded size, every value as text
(one SQLite column may hold integers, reals and text). A file that cannot be opened, or that
fails part-way, yields an error row instead of failing the job; validation then drops that
module as a whole. The module folder must be readable by every executor at the same path
(a shared mount); the package must be importable on the executors.
"""

from __future__ import annotations

import os
import sqlite3
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modulake.session import ship_package

SUFFIX = ".SQLite3"
BATCH_ROWS = 4096
SPLIT_BYTES = 64 << 20

DISCOVERY_SCHEMA = (
    "module string, table_name string, cid int, column_name string, declared_type string, "
    "notnull boolean, pk int, error string"
)


def list_module_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, module, size_bytes) for every top-level ``*.SQLite3`` file of ``folder``.

    A task lists the mounted folder, since Spark's own listing hides names that start with '_'
    or '.', which module names may do.
    """
    return list_folders(spark.createDataFrame([(folder,)], "folder string")).select("path", "module", "size_bytes")


def list_folders(folders: DataFrame) -> DataFrame:
    """The module files of many folders (column ``folder``), each folder listed by one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                with os.scandir(local_path(folder)) as entries:
                    found = [(folder, "file:" + e.path, e.name[: -len(SUFFIX)], e.stat().st_size)
                             for e in entries if e.name.endswith(SUFFIX) and len(e.name) > len(SUFFIX) and e.is_file()]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["folder", "path", "module", "size_bytes"])

    ship_package(folders.sparkSession)
    return folders.select("folder").mapInArrow(run, "folder string, path string, module string, size_bytes long")


def local_path(uri: str) -> str:
    """A local filesystem path for a ``file:`` path as Spark lists it (not percent-encoded)."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" in uri:
        raise ValueError(f"module files must be on a mounted filesystem, got {uri}")
    return uri


def _connect(path: str) -> sqlite3.Connection:
    uri = "file:" + quote(local_path(path)) + "?mode=ro&immutable=1"
    return sqlite3.connect(uri, uri=True)


def quote_ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _discover_file(path: str, module: str) -> list[dict]:
    rows = []
    try:
        with open(local_path(path), "rb") as fh:
            if fh.read(16) != b"SQLite format 3\x00":
                return [dict(module=module, error="file is not a SQLite database")]
        con = _connect(path)
        try:
            tables = [r[0] for r in con.execute(
                "SELECT name FROM sqlite_master WHERE type IN ('table', 'view') ORDER BY name")]
            for t in tables:
                for cid, name, decl, notnull, _default, pk in con.execute(f"PRAGMA table_info({quote_ident(t)})"):
                    rows.append(dict(module=module, table_name=t, cid=cid, column_name=name,
                                     declared_type=decl or "", notnull=bool(notnull), pk=pk))
        finally:
            con.close()
    except Exception as e:  # an unreadable module is reported, never fatal
        return [dict(module=module, error=f"{type(e).__name__}: {e}")]
    return rows or [dict(module=module)]


_DISCOVERY_FIELDS = ["module", "table_name", "cid", "column_name", "declared_type", "notnull", "pk", "error"]


def discover_schemas(files: DataFrame) -> DataFrame:
    """One row per declared column of each module file, or one error row per unreadable file."""
    schema = files.sparkSession.createDataFrame([], DISCOVERY_SCHEMA).schema
    arrow_schema = pa.schema([
        ("module", pa.string()), ("table_name", pa.string()), ("cid", pa.int32()), ("column_name", pa.string()),
        ("declared_type", pa.string()), ("notnull", pa.bool_()), ("pk", pa.int32()), ("error", pa.string()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, module in zip(b.column("path").to_pylist(), b.column("module").to_pylist()):
                rows = _discover_file(path, module)
                yield pa.RecordBatch.from_pylist(
                    [{k: r.get(k) for k in _DISCOVERY_FIELDS} for r in rows], schema=arrow_schema)

    ship_package(files.sparkSession)
    return files.select("path", "module").mapInArrow(run, schema)


def scan_schema(columns: list[str]) -> str:
    return ", ".join(["module string"] + [f"`{c}` string" for c in columns] + ["_error string"])


def _row_id(con: sqlite3.Connection, table: str) -> str | None:
    """A name that means the row id in ``table``, which its own columns can hide; None if they hide every one."""
    taken = {r[1].lower() for r in con.execute(f"PRAGMA table_info({quote_ident(table)})")}
    return next((n for n in ("rowid", "_rowid_", "oid") if n not in taken), None)


def row_id_ranges(path: str, table: str, split_bytes: int) -> list[tuple[int | None, int | None]]:
    """First and last row id of each piece that a table is read in: one for every ``split_bytes`` of the file.

    A table without row ids (a view, for instance), and a file that does not open, is one piece without bounds.
    """
    whole = [(None, None)]
    try:
        pieces = -(-os.path.getsize(local_path(path)) // split_bytes)
        if pieces < 2:
            return whole
        con = _connect(path)
        try:
            row_id = _row_id(con, table)
            if row_id is None:
                return whole
            # Each bound on its own is looked up; both in one SELECT would read the whole table.
            first, last = (con.execute(f"SELECT {f}({row_id}) FROM {quote_ident(table)}").fetchone()[0] for f in ("min", "max"))
        finally:
            con.close()
    except (OSError, sqlite3.Error):  # reading the piece reports it
        return whole
    if first is None:
        return whole
    step = (last - first) // pieces + 1
    return [(low, min(low + step - 1, last)) for low in range(first, last + 1, step)]


def split_tables(files: DataFrame, table: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """(path, module, first, last): the pieces of ``table`` in every file, dealt out to all tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("module", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
        for b in batches:
            for path, module in zip(b.column("path").to_pylist(), b.column("module").to_pylist()):
                pieces = row_id_ranges(path, table, split_bytes)
                yield pa.RecordBatch.from_pylist([{"path": path, "module": module, "first": f, "last": t} for f, t in pieces], schema)

    ship_package(files.sparkSession)
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "module").mapInArrow(run, "path string, module string, first long, last long").repartition(tasks, "path", "first")


def scan_tables(files: DataFrame, table: str, columns: list[str], batch_rows: int = BATCH_ROWS, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Rows of ``table`` from every module file as text: (module, *columns, _error).

    A large file is read by several tasks, each taking a range of row ids. Columns a module lacks are NULL. A
    module without the table yields nothing; each piece that fails yields an error row (also after rows it already gave).
    """
    arrow_schema = pa.schema([("module", pa.string())] + [(c, pa.string()) for c in columns] + [("_error", pa.string())])

    def emit(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, type=pa.string()) for c in zip(*rows)], schema=arrow_schema)

    def read_piece(path: str, module: str, first: int | None, last: int | None) -> Iterator[pa.RecordBatch]:
        try:
            con = _connect(path)
        except Exception as e:
            yield emit([(module, *([None] * len(columns)), f"{type(e).__name__}: {e}")])
            return
        try:
            present = {r[1] for r in con.execute(f"PRAGMA table_info({quote_ident(table)})")}
            if not present:
                return
            select = ", ".join(
                f"CAST({quote_ident(c)} AS TEXT)" if c in present else "NULL" for c in columns
            )
            piece, bounds = ("", ()) if first is None else (f" WHERE {_row_id(con, table)} BETWEEN ? AND ?", (first, last))
            cur = con.execute(f"SELECT {select} FROM {quote_ident(table)}{piece}", bounds)
            while True:
                chunk = cur.fetchmany(batch_rows)
                if not chunk:
                    break
                yield emit([(module, *r, None) for r in chunk])
        except Exception as e:
            yield emit([(module, *([None] * len(columns)), f"{type(e).__name__}: {e}")])
        finally:
            con.close()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for piece in zip(*(b.column(c).to_pylist() for c in ("path", "module", "first", "last"))):
                yield from read_piece(*piece)

    return split_tables(files, table, split_bytes).mapInArrow(run, scan_schema(columns))


def module_name_of(path: str) -> str:
    """Module name of a module file path: the file name without ``.SQLite3``."""
    base = os.path.basename(local_path(path))
    return base[: -len(SUFFIX)] if base.endswith(SUFFIX) else base


class ModuleFileTables:
    """Module tables read straight from SQLite files, with the interface of the staged tables.

    ``files`` has one row per module file (path, module). The schema catalog comes from
    discovery and each spec table is one distributed scan, so validation and consolidation
    run unchanged over real files. Scan failures are reported per module by
    :meth:`read_errors`, which makes validation reject the module.
    """

    def __init__(self, spark: SparkSession, files: DataFrame):
        self.spark = spark
        self.files = files.select("path", "module")
        self._discovered = None

    def discovered(self) -> DataFrame:
        if self._discovered is None:
            self._discovered = discover_schemas(self.files).cache()
        return self._discovered

    @property
    def schema_columns(self) -> DataFrame:
        return self.discovered().where(F.col("error").isNull() & F.col("table_name").isNotNull()).drop("error")

    def discovery_errors(self) -> DataFrame:
        return self.discovered().where(F.col("error").isNotNull()).select("module", "error")

    def _scan(self, spec) -> DataFrame:
        from modulake.sources.staged import module_type_filter

        files = self.files.where(module_type_filter(spec.mtype))
        return scan_tables(files, spec.table, spec.column_names)

    def rows(self, spec) -> DataFrame:
        return self._scan(spec).where(F.col("_error").isNull()).drop("_error")

    def read_errors(self, spec) -> DataFrame:
        return self._scan(spec).where(F.col("_error").isNotNull()).select(
            "module", F.col("_error").alias("error")
        )

    def table(self, name: str) -> DataFrame:
        raise KeyError(f"{name} is not read from module files")
