"""Archives read from a table of mirrored files, and the tables of the modules they hold.

``files`` has one row per file that a mirror serves (url, content). Archives are unpacked and their
SQLite files opened in the memory of the task that reads them, so no folder has to be mounted on
the executors. A damaged archive, file or table gives a row with an error and disturbs no other.
"""

from __future__ import annotations

import io
import sqlite3
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulake.session import ship_package
from modulake.sources.sqlite import BATCH_ROWS, SUFFIX, quote_ident
from modulake.specs import SPECS_BY_TYPE, TableSpec

#: What is read of a module: one 'file' record, whose error says why it does not open; per table of its
#: type one 'columns' record with the declared names and one 'row' record per row, values in the order of
#: the table's spec; and an 'error' record for a table that breaks off.
RECORD_SCHEMA = ("version int, abr string, module string, kind string, table_name string, "
                 "values array<string>, error string")
_ARROW_RECORDS = pa.schema([("version", pa.int32()), *((c, pa.string()) for c in ("abr", "module", "kind", "table_name")),
                            ("values", pa.list_(pa.string())), ("error", pa.string())])
_ARROW_FILES = pa.schema([("version", pa.int32()), ("abr", pa.string()), ("module", pa.string()), ("content", pa.binary())])


def archive_fault(content: bytes | None) -> str | None:
    """Why an archive cannot be extracted; None if all its members are sound."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            damaged = archive.testzip()
            return damaged and f"damaged member {damaged}"
    except Exception as e:  # whatever a damaged file raises, the next mirror is tried
        return f"{type(e).__name__}: {e}"


def try_mirrors(pending: DataFrame, files: DataFrame) -> DataFrame:
    """Every mirror of the pending archives (version, abr, urls) with the error that it gives, if any.

    Only the URLs meet the files' side, so file contents are not shuffled while the URLs fit a broadcast.
    """

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            faults = [archive_fault(c.as_py()) for c in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("url"), pa.array(faults, pa.string())], names=["url", "error"])

    ship_package(files.sparkSession)
    tries = pending.select("version", "abr", F.posexplode("urls").alias("attempt_no", "url"))
    tested = files.join(tries.select("url").distinct(), "url", "left_semi").select("url", "content").mapInArrow(test, "url string, error string")
    tested = tested.withColumn("served", F.lit(True))
    return tries.join(tested, "url", "left").select(
        "version", "abr", (F.col("attempt_no") + 1).alias("attempt_no"), "url",
        F.when(F.col("served").isNull(), F.lit("not served")).otherwise(F.col("error")).alias("error"))


def mirror_outcomes(pending: DataFrame, tries: DataFrame) -> DataFrame:
    """Per pending archive the first mirror that gives a sound copy, or the errors of all in their order."""
    sound = F.col("error").isNull()
    failed = F.sort_array(F.collect_list(F.when(~sound, F.struct("attempt_no", "url", "error"))))
    per = tries.groupBy("version", "abr").agg(
        F.min_by(F.when(sound, F.col("url")), F.when(sound, F.col("attempt_no"))).alias("url"),
        F.array_join(F.transform(failed, lambda x: F.concat(x["url"], F.lit(": "), x["error"])), "\n").alias("errors"))
    return pending.select("version", "abr", "fil").join(per, ["version", "abr"], "left").select(
        "version", "abr", "fil", "url", F.col("url").isNotNull().alias("downloaded"),
        F.when(F.col("url").isNull(), F.coalesce("errors", F.lit("no mirrors"))).alias("errors"))


def open_database(content: bytes) -> sqlite3.Connection:
    """A database held in memory; text that is not UTF-8 is read with replacement characters.

    Bytes 18 and 19 say whether writers keep a separate log, which a database in memory cannot have.
    """
    con = sqlite3.connect(":memory:")
    con.text_factory = lambda text: text.decode(errors="replace")
    con.deserialize(content[:18] + b"\x01\x01" + content[20:])
    return con


def table_records(con: sqlite3.Connection, table: str, columns: list[str]) -> Iterator[tuple]:
    """(kind, table, values, error) for one table: its declared columns, then its rows as text."""
    try:
        declared = [r[1] for r in con.execute(f"PRAGMA table_info({quote_ident(table)})")]
        yield "columns", table, declared, None
        cells = ", ".join(f"CAST({quote_ident(c)} AS TEXT)" if c in declared else "NULL" for c in columns)
        for row in con.execute(f"SELECT {cells} FROM {quote_ident(table)}"):
            yield "row", table, list(row), None
    except sqlite3.Error as e:
        yield "error", table, None, f"{type(e).__name__}: {e}"


def module_records(module: str, content: bytes | None, specs_by_type: dict[str, tuple[TableSpec, ...]] = SPECS_BY_TYPE) -> Iterator[tuple]:
    """(kind, table, values, error) for a module file and the tables that its type has."""
    if not (content or b"").startswith(b"SQLite format 3\x00"):
        yield "file", None, None, "file is not a SQLite database"
        return
    try:
        con = open_database(content)
        tables = {name for (name,) in con.execute("SELECT name FROM sqlite_master WHERE type IN ('table', 'view')")}
    except sqlite3.Error as e:
        yield "file", None, None, f"{type(e).__name__}: {e}"
        return
    yield "file", None, None, None
    for spec in specs_by_type.get(module.rpartition(".")[2] if "." in module else "bible", ()):
        if spec.table in tables:
            yield from table_records(con, spec.table, spec.column_names)
    con.close()


def module_members(archive: zipfile.ZipFile, prefix: str) -> dict[str, zipfile.ZipInfo]:
    """Module name to member, for top-level module files; of members with one name the last counts, as on disk."""
    names = ((prefix + m.filename if m.filename.startswith(".") else m.filename, m) for m in archive.infolist())
    return {n[: -len(SUFFIX)]: m for n, m in names if n.endswith(SUFFIX) and "/" not in n and len(n) > len(SUFFIX)}


def _batched(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for record in records:
        held.append(record)
        if len(held) == BATCH_ROWS:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


def _batch(records: list[tuple]) -> pa.RecordBatch:
    columns = zip(*records, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_RECORDS, strict=True)], schema=_ARROW_RECORDS)


def cut_archives(fetched: DataFrame, files: DataFrame) -> DataFrame:
    """The module files (version, abr, module, content) in the fetched archives (version, abr, fil, url).

    A task holds one archive and one of its members at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                version, abr, fil, content = (batch.column(c)[i].as_py() for c in ("version", "abr", "fil", "content"))
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for module, member in module_members(archive, abr if fil is None else fil).items():
                        yield pa.RecordBatch.from_pylist([{"version": version, "abr": abr, "module": module, "content": archive.read(member)}], _ARROW_FILES)

    ship_package(files.sparkSession)
    found = files.join(fetched, "url").select("version", "abr", "fil", "content")
    return found.mapInArrow(run, "version int, abr string, module string, content binary")


def read_archives(fetched: DataFrame, files: DataFrame) -> DataFrame:
    """Records of all modules in the fetched archives (version, abr, fil, url); see RECORD_SCHEMA.

    Modules are dealt out to tasks on their own, so those of a large archive are read side by side. The number
    of tasks is ``spark.sql.shuffle.partitions`` whatever the files' size, since reading rows takes longer than moving them.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return read_modules(cut_archives(fetched, files).repartition(tasks, "version", "abr", "module"), SPECS_BY_TYPE)


def modules_of(files: DataFrame) -> DataFrame:
    """The module files (version, module, content) among the files of version folders; those in subfolders are none."""
    name = F.col("file")
    modules = files.where(name.endswith(SUFFIX) & ~name.contains("/") & (F.length(name) > len(SUFFIX)))
    return modules.select("version", F.substring(name, F.lit(1), F.length(name) - len(SUFFIX)).alias("module"), "content")


def read_modules(modules: DataFrame, specs_by_type: dict[str, tuple[TableSpec, ...]]) -> DataFrame:
    """Records of the given tables of module files (version, module, content, and abr if known); see RECORD_SCHEMA."""

    def records(batch: pa.RecordBatch) -> Iterator[tuple]:
        for i in range(batch.num_rows):
            version, abr, module, content = (batch.column(c)[i].as_py() for c in ("version", "abr", "module", "content"))
            for record in module_records(module, content, specs_by_type):
                yield version, abr, module, *record

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batched(records(batch))

    ship_package(modules.sparkSession)
    abr = F.col("abr") if "abr" in modules.columns else F.lit(None).cast("string").alias("abr")
    return modules.select("version", abr, "module", "content").mapInArrow(run, RECORD_SCHEMA)


def scan_module_files(files: DataFrame, spec: TableSpec) -> DataFrame:
    """One table of every module file (version, file, content) as text, with an error row where it breaks off.

    Returns version, module, the table's columns and ``error``. Files in subfolders are no modules.
    """
    read = read_modules(modules_of(files), {t: tuple(s for s in specs if s.table == spec.table) for t, specs in SPECS_BY_TYPE.items()})
    return read.where((F.col("kind") == "row") | F.col("error").isNotNull()).select(
        "version", "module", *[F.get("values", F.lit(i)).alias(c) for i, c in enumerate(spec.column_names)], "error")
