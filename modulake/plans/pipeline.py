"""The full import: manifest intake, download ledger, attachment, validation, consolidation.

Every stage reads the input tables and the ledgers of earlier stages, and publishes its own
outputs with :class:`~modulake.sources.store.TableStore` (new version, key check, marker).
Stages are idempotent, so a run stopped anywhere is resumed by running it again: finished
work is found in the ledgers, unfinished work is redone, and the final ledgers and tables
equal those of an uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modulake.functions import abr_of, type_suffix
from modulake.operators import ledger as L
from modulake.operators import manifest as M
from modulake.operators import modules as MO
from modulake.operators.validate import Validation
from modulake.plans.consolidation_jobs import Consolidation
from modulake.sources.staged import StagedTables
from modulake.sources.parts import TableParts
from modulake.sources.store import PublishError, TableStore, cut_lineage, new_work_dir
from modulake.specs import SPECS_BY_TYPE

STAGES = ("registry", "downloads", "attach", "validate", "consolidate")
MODULE_LEDGER = "modules_status"
MODULE_LEDGER_COLUMNS = ["module", "abr", "mtype", "attached", "attach_error", "valid", "validation_error"]


class StageStopped(RuntimeError):
    """Raised when a run is asked to stop inside a stage (used to exercise resumption)."""


def publish_key(spec) -> list[str] | None:
    """Published key of a consolidated table: abr (and module for tagged tables) plus the
    spec key; tables without a key are not checked."""
    if spec.key is None:
        return None
    tags = ["module"] if spec.tag_module else ["abr"]
    return tags + list(spec.key)


def publish_order(spec) -> list[str]:
    """Order a consolidated table is range-partitioned and sorted by when published: its key,
    or for a table without one every column, so that a module holding most of the rows is
    still cut into many ranges instead of landing in one task."""
    key = publish_key(spec)
    if key is not None:
        return key
    tags = ["abr", "module"] if spec.tag_module else ["abr"]
    return tags + list(spec.column_names)


class ImportRun:
    """One import of the tables in ``inputs`` into the folder ``work``.

    ``version`` is the registry version to import; by default the greatest stored one.
    """

    def __init__(self, spark: SparkSession, inputs: str, work: str, version: int | None = None):
        self.spark = spark
        self.staged = StagedTables(spark, inputs)
        self.work = work.rstrip("/")
        self.store = TableStore(spark, self.work)
        self.version = version

    # -- stage 1: registry -------------------------------------------------------------
    def registry_before(self) -> DataFrame | None:
        return self.store.read("registry") if self.store.exists("registry") else None

    def stage_registry(self) -> None:
        fetches = self.staged.table("registry_fetches")
        old = self.registry_before()
        new = M.registry_append(fetches, old)
        registry = new if old is None else old.unionByName(new)
        self.store.publish("registry", registry, key=["version"], sort_by=["version"])
        rejects = M.fetch_outcomes(fetches, old).where(F.col("outcome").isin("unparsed", "wrong_version"))
        if self.store.exists("registry_rejects"):  # a fetch rejected in an earlier run stays recorded
            known = self.store.read("registry_rejects")
            rejects = known.unionByName(rejects.join(known, "fetch_id", "left_anti"))
        self.store.publish("registry_rejects", rejects, key=["fetch_id"])
        catalog = M.download_catalog(self.store.read("registry"))
        self._catalogs(catalog).replace(catalog)

    def _catalogs(self, like: DataFrame) -> TableParts:
        return TableParts(self.spark, f"{self.work}/catalog", like.schema, "version")

    def all_catalogs(self) -> DataFrame:
        return self._catalogs(M.download_catalog(self.store.read("registry"), check_key=False)).read()

    def catalog(self) -> DataFrame:
        """The catalog of the chosen version, or of the greatest stored one."""
        version = self.version
        if version is None:
            version = M.version_current(self.store.read("registry")).first()["current_version"]
        return self.all_catalogs().where(F.col("version") == F.lit(version))

    # -- stage 2: download ledger ----------------------------------------------------------
    def update_ledger(self) -> None:
        attempts = self.staged.table("download_attempts")
        old = self.store.read("download_ledger") if self.store.exists("download_ledger") else None
        ledger = L.download_ledger_update(attempts, old)
        self.store.publish("download_ledger", ledger, key=["version", "abr"])

    def seed_downloads(self) -> DataFrame:
        """Give every archive of the catalog a row in the status ledger; returns that catalog."""
        cat = self.catalog()
        status_old = (
            self.store.read("downloads_status") if self.store.exists("downloads_status")
            else self.spark.createDataFrame([], "abr string, downloaded boolean, errors string")
        )
        self.store.publish("downloads_status", L.ledger_seed(status_old, cat), key=["abr"])
        return cat

    def stage_downloads(self) -> None:
        self.update_ledger()
        cat = self.seed_downloads()
        attempts = self.staged.table("download_attempts")
        outcomes = L.attempt_errors(attempts).join(cat.select("version").distinct(), "version", "left_semi")
        self.store.publish("downloads_status", L.ledger_record(self.store.read("downloads_status"), outcomes), key=["abr"])

    # -- stage 3: attachment -------------------------------------------------------------
    def attach_status(self) -> DataFrame:
        """Every module file of the fetched archives, and why it cannot be attached, if so. Names
        starting with '.' take the fil of their own version's catalog entry."""
        return MO.module_attach_status(self.staged.table("archive_members"), self.all_catalogs(), self.staged.schema_columns)

    def stage_attach(self, stop_inside: bool = False) -> None:
        status = self.attach_status()
        # Known modules keep their row and new ones are seeded first; outcomes follow in a second write.
        seeds = status.select(
            "module", "abr", "mtype", F.lit(False).alias("attached"), F.lit(None).cast("string").alias("attach_error"),
            F.lit(False).alias("valid"), F.lit(None).cast("string").alias("validation_error"),
        )
        if self.store.exists(MODULE_LEDGER):
            old = self.module_ledger()
            seeds = old.unionByName(seeds.join(old.select("module"), "module", "left_anti"))
        self.store.publish(MODULE_LEDGER, seeds, key=["module"])
        if stop_inside:
            raise StageStopped("stopped between the two writes of the attach stage")
        outcome = status.select("module", F.col("attached").alias("a2"), F.col("attach_error").alias("e2"))
        ledger = self.module_ledger().join(outcome, "module", "left").select(
            "module", "abr", "mtype",
            F.coalesce("a2", "attached").alias("attached"),
            F.when(F.col("a2").isNotNull(), F.col("e2")).otherwise(F.col("attach_error")).alias("attach_error"),
            "valid", "validation_error",
        )
        self.store.publish(MODULE_LEDGER, ledger, key=["module"])

    def module_ledger(self) -> DataFrame:
        return self.store.read(MODULE_LEDGER)

    # -- stage 4: validation -------------------------------------------------------------
    def validations(self) -> dict[str, Validation]:
        ledger = self.module_ledger()
        out = {}
        for mtype in SPECS_BY_TYPE:
            attached = ledger.where(F.col("attached") & (F.col("mtype") == mtype)).select("module")
            out[mtype] = Validation(self.staged, mtype, modules=attached)
        return out

    def stage_validate(self) -> None:
        verdicts = None
        for v in self.validations().values():
            r = v.report()
            verdicts = r if verdicts is None else verdicts.unionByName(r)
        self.record_verdicts(verdicts)

    def record_verdicts(self, verdicts: DataFrame, mtype: str | None = None) -> None:
        """Set valid and validation_error in the module ledger: of every module, or of those of one type.

        A module without a verdict is not valid. Modules that were checked but are not in the ledger yet enter it as attached.
        """
        v2 = verdicts.select("module", F.col("valid").alias("v2"), F.col("validation_error").alias("e2"))
        if not self.store.exists(MODULE_LEDGER):
            attached = v2.select("module", abr_of("module").alias("abr"), type_suffix("module").alias("mtype"), F.lit(True).alias("attached"),
                                 F.lit(None).cast("string").alias("attach_error"), F.col("v2").alias("valid"), F.col("e2").alias("validation_error"))
            self.store.publish(MODULE_LEDGER, attached, key=["module"])
            return
        names = ["module", "abr", "mtype", "attached", "attach_error"]
        new = v2.select("module", abr_of("module").alias("new_abr"), type_suffix("module").alias("new_type"), "v2", "e2", F.lit(True).alias("checked"))
        ours = F.lit(True) if mtype is None else F.coalesce("mtype", "new_type") == mtype
        updated = self.module_ledger().join(new, "module", "full").select(
            "module", F.coalesce("abr", "new_abr").alias("abr"), F.coalesce("mtype", "new_type").alias("mtype"), F.coalesce("attached", "checked").alias("attached"), "attach_error",
            F.when(ours, F.coalesce("v2", F.lit(False))).otherwise(F.col("valid")).alias("valid"), F.when(ours, F.col("e2")).otherwise(F.col("validation_error")).alias("validation_error"))
        self.store.publish(MODULE_LEDGER, updated.select(*names, "valid", "validation_error"), key=["module"])

    # -- stage 5: consolidation ----------------------------------------------------------
    def stage_consolidate(self) -> None:
        ledger = self.module_ledger()
        for mtype, specs in SPECS_BY_TYPE.items():
            valid = ledger.where(F.col("valid") & (F.col("mtype") == mtype)).select("module")
            c = Consolidation(self.staged, mtype, Validation(self.staged, mtype, modules=valid), valid_modules=valid)
            for spec in specs:
                table = c.table(spec.output)
                key = publish_key(spec)
                self.store.publish(spec.output, table, key=key, sort_by=publish_order(spec))

    def widths(self) -> DataFrame:
        """The longest value of every text column of the published tables, as measured when they were written."""
        return self.store.widths(*[s.output for specs in SPECS_BY_TYPE.values() for s in specs])

    # -- driver ---------------------------------------------------------------------------
    def run(self, stop_in: str | None = None) -> DataFrame:
        """Run every stage in order; ``stop_in`` names a stage to stop inside (for restarts)."""
        for stage in STAGES:
            if stage == "attach":
                self.stage_attach(stop_inside=(stop_in == "attach"))
            else:
                if stop_in == stage:
                    raise StageStopped(f"stopped inside the {stage} stage")
                getattr(self, f"stage_{stage}")()
        return self.result()

    def result(self) -> DataFrame:
        """The final module ledger with the rows each module contributes to its main table."""
        ledger = self.module_ledger()
        verses = self.store.read("bible_verses").groupBy(F.col("abr").alias("module")).agg(F.count(F.lit(1)).alias("n"))
        entries = self.store.read("dictionary_entries").groupBy("module").agg(F.count(F.lit(1)).alias("n"))
        counts = verses.withColumn("mtype", F.lit("bible")).unionByName(entries.withColumn("mtype", F.lit("dictionary")))
        return ledger.join(counts, ["module", "mtype"], "left").select(
            "module", "abr", "mtype", "attached", "valid",
            F.when(F.col("valid"), F.coalesce("n", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("row_count"),
        )


def full_import_run(spark: SparkSession, root: str, version: int | None = None, work: str | None = None) -> DataFrame:
    """Run the whole import into a fresh folder (or ``work``) and return the module ledger."""
    return ImportRun(spark, root, work or new_work_dir(spark, "import"), version).run()


def import_restart(spark: SparkSession, root: str, stop_in: str = "attach", work: str | None = None) -> DataFrame:
    """Stop an import inside a stage, then run it again over the same folder; returns the
    final module ledger, which equals that of an uninterrupted run."""
    run = ImportRun(spark, root, work or new_work_dir(spark, "restart"))
    try:
        run.run(stop_in=stop_in)
    except StageStopped:
        pass
    return run.run()


def _publish_type(spark: SparkSession, root: str, mtype: str, work: str | None, only: str | None = None) -> TableStore:
    """Publish the tables of one module type, or ``only`` the one of that name."""
    store = TableStore(spark, work or new_work_dir(spark, f"{mtype}-tables"))
    c = Consolidation(StagedTables(spark, root), mtype)
    for spec in SPECS_BY_TYPE[mtype]:
        if only in (None, spec.output):
            store.publish(spec.output, c.table(spec.output), key=publish_key(spec), sort_by=publish_order(spec))
    return store


def bible_verses(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Publish the verses of the valid bible modules, sorted, after their key check."""
    return _publish_type(spark, root, "bible", work, only="bible_verses").read("bible_verses")


def bible_consolidation(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Publish the seven bible tables from the valid bible modules; returns the verses."""
    return _publish_type(spark, root, "bible", work).read("bible_verses")


def dictionary_consolidation(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Publish the eight dictionary tables from the valid dictionary modules; returns the entries."""
    return _publish_type(spark, root, "dictionary", work).read("dictionary_entries")


def materialize(store: TableStore, name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Publish ``df`` as ``name`` if its key holds; otherwise keep what readers saw before.

    Returns the table as readers see it after the attempt (empty, typed, when nothing was
    ever published).
    """
    try:
        store.publish(name, df, key=key)
    except PublishError:
        pass
    if store.exists(name):
        return store.read(name)
    return df.limit(0)


def table_materialize(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Publish the consolidated verses atomically after their key check."""
    store = TableStore(spark, work or new_work_dir(spark, "materialize"))
    verses = Consolidation(StagedTables(spark, root), "bible").table("bible_verses")
    return materialize(store, "bible_verses", verses, ["abr", "book_number", "chapter", "verse"])



def registry_import(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Store new manifest versions, record rejects, rebuild the catalog and seed the download ledger; returns the registry."""
    run = ImportRun(spark, root, work or new_work_dir(spark, "registry"))
    run.stage_registry()
    run.seed_downloads()
    return run.store.read("registry")


def manifest_append(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append new versions to the registry store; returns the outcome of every fetch."""
    run = ImportRun(spark, root, work or new_work_dir(spark, "manifests"))
    outcomes = cut_lineage(M.fetch_outcomes(run.staged.table("registry_fetches"), run.registry_before()))
    run.stage_registry()
    return outcomes


def download_catalog_build(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Write the download catalog of every stored version after its key check, and return it."""
    run = ImportRun(spark, root, work or new_work_dir(spark, "catalogs"))
    run.stage_registry()
    return run.all_catalogs()


def download_ledger_update(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Rewrite the download ledger from the attempt log; rows without attempts stay as they are."""
    run = ImportRun(spark, root, work or new_work_dir(spark, "ledger"))
    run.update_ledger()
    return run.store.read("download_ledger")


def module_attach_status(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Seed the module ledger with the modules of the newest archives and record which can be attached."""
    run = ImportRun(spark, root, work or new_work_dir(spark, "attach"))
    run.stage_registry()
    run.stage_attach()
    return run.module_ledger().select("module", "abr", "mtype", "attached", "attach_error")


def _stored_verdicts(spark: SparkSession, root: str, mtype: str, work: str | None) -> DataFrame:
    run = ImportRun(spark, root, work or new_work_dir(spark, f"{mtype}-verdicts"))
    run.record_verdicts(Validation(run.staged, mtype).report(), mtype)
    return run.module_ledger().where((F.col("mtype") == mtype) & F.col("attached")).select("module", "valid", "validation_error")


def bible_validation(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Check every attached bible module and record its verdict and report in the module ledger."""
    return _stored_verdicts(spark, root, "bible", work)


def dictionary_validation(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Check every attached dictionary module and record its verdict and report in the module ledger."""
    return _stored_verdicts(spark, root, "dictionary", work)
