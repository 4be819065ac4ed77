"""Registry, catalog and download-ledger jobs. Each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modulake.operators import ledger as L
from modulake.operators import manifest as M
from modulake.sources.manifests import read_manifest_files
from modulake.sources.staged import read_table
from modulake.sources.parts import TableParts
from modulake.sources.store import new_work_dir


def _fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry_fetches")


def _attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "download_attempts")


def registry_store(spark: SparkSession, root: str) -> DataFrame:
    """Stored manifest versions (version, fetch_id, fetched_at, document), from an empty store."""
    return M.registry_append(_fetches(spark, root))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return M.download_catalog(registry_store(spark, root))


def _greatest_version(store: DataFrame) -> DataFrame:
    return store.agg(F.max("version").alias("version"))


def manifest_read(spark: SparkSession, root: str) -> DataFrame:
    return M.read_fetches(_fetches(spark, root)).select(
        "fetch_id", "expected_version", "version", "parsed", "document"
    )


def manifest_append(spark: SparkSession, root: str) -> DataFrame:
    return M.fetch_outcomes(_fetches(spark, root))


def registry_import(spark: SparkSession, root: str) -> DataFrame:
    return registry_store(spark, root)


def manifest_hosts(spark: SparkSession, root: str) -> DataFrame:
    return M.manifest_hosts(registry_store(spark, root))


def manifest_downloads(spark: SparkSession, root: str) -> DataFrame:
    return M.manifest_downloads(registry_store(spark, root))


def manifest_url_masks(spark: SparkSession, root: str) -> DataFrame:
    return M.manifest_url_masks(registry_store(spark, root))


def url_mask_parse(spark: SparkSession, root: str) -> DataFrame:
    return M.url_mask_parse(M.manifest_url_masks(registry_store(spark, root))).drop("fil")


def url_resolve(spark: SparkSession, root: str) -> DataFrame:
    return M.resolved_urls(registry_store(spark, root)).drop("fil")


def url_catalog_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored version's mirrors as flat rows, ordered by abr."""
    return M.url_catalog_versions(registry_store(spark, root))


def url_mirror_list(spark: SparkSession, root: str) -> DataFrame:
    return M.url_mirror_list(M.resolved_urls(registry_store(spark, root)))


def download_catalog_build(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root)


def download_plan(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The attempt plan of one version (the greatest stored one by default)."""
    return M.download_plan(registry_store(spark, root), version)


def version_current(spark: SparkSession, root: str) -> DataFrame:
    return M.version_current(registry_store(spark, root))


def catalog_version_diff(spark: SparkSession, root: str) -> DataFrame:
    store = registry_store(spark, root)
    return M.catalog_version_diff(M.download_catalog(store), store)


def snapshot_read(spark: SparkSession, root: str, version: int | None = None, store_dir: str | None = None) -> DataFrame:
    """Write the catalog in parts by version, replacing only the written versions, then read one version
    back, or the greatest stored one."""
    store = registry_store(spark, root)
    rows = M.download_catalog(store).select("version", "abr", "fil", "urls")
    catalog = TableParts(spark, store_dir or new_work_dir(spark, "catalog"), rows.schema, "version")
    catalog.replace(rows)
    if version is None:  # a stored version without downloads is current all the same
        version = M.version_current(store).first()["current_version"]
    return catalog.read([version])


def attempt_errors(spark: SparkSession, root: str) -> DataFrame:
    return L.attempt_errors(_attempts(spark, root))


def download_ledger_update(spark: SparkSession, root: str) -> DataFrame:
    return L.download_ledger_update(_attempts(spark, root))


def mirror_health(spark: SparkSession, root: str) -> DataFrame:
    return L.mirror_health(_attempts(spark, root))


def _seeded_ledger(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(seeded ledger, greatest-version catalog, greatest version) as the seed job defines them:
    the ledger of all older versions (latest row per abr) plus the newest catalog's new keys."""
    store = registry_store(spark, root)
    newest = _greatest_version(store)
    cat = M.download_catalog(store).join(newest, "version", "left_semi")
    older = L.download_ledger_update(_attempts(spark, root)).join(newest, "version", "left_anti")
    ledger = L.latest_per_key(older.select("abr", "version", "downloaded", "errors")).select(*L.LEDGER_COLUMNS)
    return L.ledger_seed(ledger, cat), cat, newest


def ledger_seed(spark: SparkSession, root: str) -> DataFrame:
    return _seeded_ledger(spark, root)[0]


def ledger_pending(spark: SparkSession, root: str) -> DataFrame:
    ledger, cat, _ = _seeded_ledger(spark, root)
    return L.ledger_pending(cat, ledger)


def ledger_record(spark: SparkSession, root: str) -> DataFrame:
    ledger, _, newest = _seeded_ledger(spark, root)
    outcomes = L.attempt_errors(_attempts(spark, root)).join(newest, "version", "left_semi")
    return L.ledger_record(ledger, outcomes)


def manifest_unpack(spark: SparkSession, root: str) -> DataFrame:
    """Decompress manifest files as downloaded, and read each one's version and document."""
    return read_manifest_files(spark.read.parquet(f"{root}/manifest_files.parquet"))
