"""Import of a module collection as mirrors serve it: compressed manifests and archives of SQLite files.

The stages are those of :class:`~modulake.plans.pipeline.ImportRun`. What differs is where rows come
from: archives that are not downloaded yet are fetched and read once, and the records of their modules
are kept in the work folder, one subfolder per run. The download ledger names the subfolder that holds an
archive, so what an interrupted run has left behind is never read. A later run checks only the modules that
are new to it, and publishes again only if the valid modules or their files have changed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modulake.functions import MODULE_TYPES, abr_of, type_suffix
from modulake.operators.validate import Validation
from modulake.plans.pipeline import ImportRun
from modulake.sources.manifests import unpack_manifests
from modulake.sources.mirrors import RECORD_SCHEMA, mirror_outcomes, read_archives, scan_module_files, try_mirrors
from modulake.sources.staged import module_type_filter, read_table
from modulake.sources.store import TableStore, cut_lineage, new_work_dir
from modulake.specs import SPECS_BY_TYPE, TableSpec, spec_for

#: Which copy of a module counts: the run that read it, and the archive it came from.
COPY = ["module", "version", "abr", "batch"]
LEDGER_SCHEMA = "version int, abr string, downloaded boolean, errors string, batch string"


class FetchedTables:
    """Tables of the imported modules, with the interface of the staged tables.

    ``copies`` (module, version, abr, batch) limits them to some modules; by default all that count are read.
    """

    def __init__(self, store: TableStore, fetches: DataFrame, copies: DataFrame | None = None):
        self.store = store
        self.fetches = fetches
        self.copies = copies

    def table(self, name: str) -> DataFrame:
        if name != "registry_fetches":
            raise KeyError(f"{name} is not read from archives")
        return self.fetches

    def all_records(self) -> DataFrame:
        return self.store.spark.read.schema(RECORD_SCHEMA + ", batch string").parquet(f"{self.store.root}/module_records")

    def records(self, kind: str) -> DataFrame:
        """Records of one kind, each module's from the one archive that counts for it."""
        copies = self.copies if self.copies is not None else self.store.read("module_sources")
        return self.all_records().where(F.col("kind") == kind).join(copies.select(COPY), COPY, "left_semi")

    @property
    def schema_columns(self) -> DataFrame:
        return self.records("columns").select("module", "table_name", F.explode("values").alias("column_name"))

    def _of(self, kind: str, spec: TableSpec) -> DataFrame:
        return self.records(kind).where((F.col("table_name") == spec.table) & module_type_filter(spec.mtype))

    def rows(self, spec: TableSpec) -> DataFrame:
        return self._of("row", spec).select("module", *[F.col("values")[i].alias(c) for i, c in enumerate(spec.column_names)])

    def read_errors(self, spec: TableSpec) -> DataFrame:
        return self._of("error", spec).select("module", "error")


class ArchiveImport(ImportRun):
    """One import of ``manifests`` (fetch_id, expected_version, fetched_at, content) and the archives
    that ``mirrors`` (url, content) serve into the folder ``work``."""

    def __init__(self, spark: SparkSession, manifests: DataFrame, mirrors: DataFrame, work: str):
        self.spark = spark
        self.work = work.rstrip("/")
        self.store = TableStore(spark, self.work)
        self.staged = FetchedTables(self.store, cut_lineage(unpack_manifests(manifests)))
        self.mirrors = mirrors

    def newest_archives(self) -> DataFrame:
        """Each archive as the greatest version that catalogs it describes it."""
        catalog = self.all_catalogs().where(F.col("abr").isNotNull())
        return catalog.groupBy("abr").agg(F.max_by(F.struct("version", "fil", "urls"), "version").alias("a")).select("abr", "a.*")

    def stage_downloads(self) -> None:
        """Fetch the archives that the ledger does not call downloaded, and read their modules."""
        known = self.store.exists("download_ledger")
        ledger = self.store.read("download_ledger") if known else self.spark.createDataFrame([], LEDGER_SCHEMA)
        pending = cut_lineage(self.newest_archives().join(ledger.where("downloaded"), ["version", "abr"], "left_anti"))
        if known and pending.isEmpty():
            return
        batch = f"run-{uuid.uuid4().hex}"
        outcomes = cut_lineage(mirror_outcomes(pending, try_mirrors(pending, self.mirrors)))
        fetched = outcomes.where("downloaded").select("version", "abr", "fil", "url")
        read_archives(fetched, self.mirrors).write.partitionBy("kind", "table_name").parquet(f"{self.work}/module_records/batch={batch}")
        news = outcomes.select("version", "abr", "downloaded", "errors", F.when(F.col("downloaded"), F.lit(batch)).alias("batch"))
        kept = ledger.join(news, ["version", "abr"], "left_anti").select(news.columns)
        self.store.publish("download_ledger", kept.unionByName(news), key=["version", "abr"])

    def attach_status(self) -> DataFrame:
        """Every module of the newest archives; of archives that share a module the one with the least abr counts."""
        current = self.store.read("download_ledger").where("downloaded").join(self.newest_archives(), ["version", "abr"], "left_semi")
        files = self.staged.all_records().where(F.col("kind") == "file").join(current.select("version", "abr", "batch"), ["version", "abr", "batch"])
        first = files.groupBy("module").agg(F.min_by(F.struct("version", "abr", "batch", "error"), "abr").alias("s"))
        sources = self.store.publish("module_sources", first.select("module", "s.*"), key=["module"])
        suffix = type_suffix("module")
        known = suffix.isin(*MODULE_TYPES)
        return sources.select(
            "module", abr_of("module").alias("abr"), F.when(known, suffix).alias("mtype"),
            (known & F.col("error").isNull()).alias("attached"),
            F.when(~known, F.concat(F.lit("unknown module type: "), suffix)).otherwise(F.col("error")).alias("attach_error"))

    def stage_validate(self) -> None:
        """Check the modules whose present copy has not been checked yet; the verdicts of all others are kept.

        A copy that cannot be attached is kept with a NULL verdict, so it is not looked at again either. Records lie in one folder per run, so only the folders of new copies are read.
        """
        copies, known = self.store.read("module_sources").select(COPY), None
        pending = copies
        if self.store.exists("module_verdicts"):
            known = self.store.read("module_verdicts").join(copies, COPY, "left_semi")
            pending = cut_lineage(copies.join(known, COPY, "left_anti"))
        if known is None or not pending.isEmpty():
            staged = FetchedTables(self.store, self.staged.fetches, pending)
            attached = self.module_ledger().where("attached").join(pending, "module", "left_semi")
            reports = [Validation(staged, t, modules=attached.where(F.col("mtype") == t).select("module")).report() for t in SPECS_BY_TYPE]
            found = pending.join(reduce(DataFrame.unionByName, reports), "module", "left")
            self.store.publish("module_verdicts", found if known is None else known.unionByName(found), key=["module"])
        judged = self.store.read("module_verdicts").where(F.col("valid").isNotNull()).join(copies, COPY, "left_semi")
        self.record_verdicts(judged.select("module", "valid", "validation_error"))

    def stage_consolidate(self) -> None:
        """Publish all tables, unless those of the last run hold just the copies that are valid now."""
        valid = self.store.read("module_sources").join(self.module_ledger().where("valid"), "module", "left_semi").select(COPY)
        if self.store.exists("published_copies"):
            last = self.store.read("published_copies")
            if valid.exceptAll(last).isEmpty() and last.exceptAll(valid).isEmpty():
                return
        super().stage_consolidate()
        self.store.publish("published_copies", valid, key=["module"])

    def result(self) -> DataFrame:
        """The final module ledger with the rows that each module adds to all published tables."""
        counts = self.staged.records("row").groupBy("module").agg(F.count(F.lit(1)).alias("n"))
        return self.module_ledger().join(counts, "module", "left").select(
            "module", "abr", "mtype", "attached", "valid",
            F.when(F.col("valid"), F.coalesce("n", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("row_count"))


def import_archives(spark: SparkSession, root: str, work: str | None) -> ArchiveImport:
    return ArchiveImport(spark, read_table(spark, root, "manifest_files"), read_table(spark, root, "mirror_files"),
                         work or new_work_dir(spark, "archive-import"))


def archive_import_run(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Import everything that the manifests list and the mirrors serve; returns the final module ledger."""
    return import_archives(spark, root, work).run()


def archive_fetch(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Fetch and unpack each pending archive from its first sound mirror; returns the download ledger."""
    run = import_archives(spark, root, work)
    run.stage_registry()
    run.stage_downloads()
    return run.store.read("download_ledger").select("version", "abr", "downloaded", "errors")


def module_scan(spark: SparkSession, root: str, mtype: str = "bible", table: str = "verses") -> DataFrame:
    """One table of every module file in the version folders, with a row for each file or table that breaks off."""
    return scan_module_files(read_table(spark, root, "module_files"), spec_for(mtype, table))
