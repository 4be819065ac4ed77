"""Status ledgers and the attempt log: what was downloaded, what failed and why.

A ledger is a keyed table rewritten as a whole: new keys are seeded with false flags, outcomes
are applied by key, and rows without news are carried over unchanged. That makes every stage
rerunnable: a rerun selects only unfinished work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_COLUMNS = ["abr", "downloaded", "errors"]


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts with logged copies removed (copies share their ``attempt_id``)."""
    return attempts.dropDuplicates(["attempt_id"])


def _ordered_errors() -> Column:
    """Non-null error texts in (attempt_no, attempt_id) order, joined with no separator."""
    items = F.sort_array(F.collect_list(F.when(F.col("error").isNotNull(), F.struct("attempt_no", "attempt_id", "error"))))
    return F.array_join(F.transform(items, lambda x: x["error"]), "")


def fold_attempts(attempts: DataFrame) -> DataFrame:
    """Per (version, abr): downloaded if any attempt succeeded, else the ordered error texts.

    The flag, count and latest start combine map-side. Only the error texts of an archive are
    gathered into its row, which is exactly the text the ledger stores for it.
    """
    d = distinct_attempts(attempts)
    downloaded = F.bool_or(F.col("error").isNull())
    return d.groupBy("version", "abr").agg(
        downloaded.alias("downloaded"),
        F.when(~downloaded, _ordered_errors()).alias("errors"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("started_at").alias("last_attempt_at"),
    )


#: An attempt as kept with its archive.
TRY = "struct<attempt_no:int,attempt_id:bigint,error:string,started_at:timestamp>"


def fold_tries(archives: DataFrame) -> DataFrame:
    """The download ledger from rows that hold all attempts of an archive in ``tries``, in any order."""
    failed = F.filter("tries", lambda t: t["error"].isNotNull())
    downloaded = F.size(failed) < F.size("tries")
    return archives.select(
        "version", "abr", downloaded.alias("downloaded"),
        F.when(~downloaded, F.array_join(F.transform(F.array_sort(failed), lambda t: t["error"]), "")).alias("errors"),
        F.array_max(F.col("tries.started_at")).alias("last_attempt_at"))


def attempt_errors(attempts: DataFrame) -> DataFrame:
    return fold_attempts(attempts).select("version", "abr", "downloaded", "errors", "attempts")


def download_ledger_update(attempts: DataFrame, ledger: DataFrame | None = None, log: DataFrame | None = None) -> DataFrame:
    """The per-(version, abr) download ledger folded from the attempt log.

    With a previous ``ledger``, keys that have attempts in ``attempts`` are recomputed and all
    other rows are kept as they are; an archive that was downloaded stays downloaded. If
    ``attempts`` holds only new attempts, ``log`` gives the earlier ones, which the keys'
    error texts are made of as well.
    """
    if log is not None:
        earlier = log.join(attempts.select("version", "abr").distinct(), ["version", "abr"], "left_semi")
        attempts = attempts.unionByName(earlier.select(attempts.columns))
    fresh = fold_attempts(attempts).select("version", "abr", "downloaded", "errors", "last_attempt_at")
    if ledger is None:
        return fresh
    kept = ledger.join(fresh.select("version", "abr"), ["version", "abr"], "left_anti")
    old = ledger.select("version", "abr", F.col("downloaded").alias("was_downloaded"), F.col("last_attempt_at").alias("was_at"))
    merged = fresh.join(old, ["version", "abr"], "left").select(
        "version", "abr",
        (F.col("downloaded") | F.coalesce("was_downloaded", F.lit(False))).alias("downloaded"),
        F.when(~(F.col("downloaded") | F.coalesce("was_downloaded", F.lit(False))), F.col("errors")).alias("errors"),
        F.greatest("last_attempt_at", "was_at").alias("last_attempt_at"),
    )
    return kept.select(merged.columns).unionByName(merged)


def latest_per_key(ledger: DataFrame, key: str = "abr", order: str = "version") -> DataFrame:
    """One row per key: the row of its greatest ``order`` value."""
    latest = ledger.groupBy(key).agg(F.max_by(F.struct(*[c for c in ledger.columns if c != key]), order).alias("r"))
    return latest.select(key, "r.*")


def ledger_seed(ledger: DataFrame, keys: DataFrame, key: str = "abr") -> DataFrame:
    """Every ledger row unchanged plus absent keys with false flags and NULL errors."""
    new = (
        keys.where(F.col(key).isNotNull()).select(key).distinct()
        .join(ledger.select(key), key, "left_anti")
        .select(key, F.lit(False).alias("downloaded"), F.lit(None).cast("string").alias("errors"))
    )
    return ledger.select(key, "downloaded", "errors").unionByName(new)


def ledger_pending(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Catalog downloads whose ledger row is not downloaded; absent keys are not pending."""
    todo = ledger.where(~F.col("downloaded")).select("abr")
    return catalog.join(todo, "abr", "left_semi").select("version", "abr", "fil", "urls")


def ledger_record(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply outcomes by key: flag = error absent, error text replaced (NULL included)."""
    o = outcomes.select("abr", F.col("errors").alias("o_errors"), F.lit(True).alias("has_outcome"))
    j = ledger.join(o, "abr", "left")
    hit = F.coalesce("has_outcome", F.lit(False))
    return j.select(
        "abr",
        F.when(hit, F.col("o_errors").isNull()).otherwise(F.col("downloaded")).alias("downloaded"),
        F.when(hit, F.col("o_errors")).otherwise(F.col("errors")).alias("errors"),
    )


def mirror_host(url: Column | str) -> Column:
    """Host of a URL: the text after '://' up to the next '/' or '?', lower-cased."""
    u = F.col(url) if isinstance(url, str) else url
    return F.when(u.contains("://"), F.lower(F.regexp_extract(u, r"://([^/?]*)", 1)))


def mirror_health(attempts: DataFrame) -> DataFrame:
    """Attempts, failures, failure rate and archives served per mirror host."""
    d = distinct_attempts(attempts).select(
        mirror_host("url").alias("host"), "version", "abr", F.col("error").isNotNull().alias("failed")
    )
    return d.groupBy("host").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("failed").alias("failures"),
        (F.count_if("failed") / F.count(F.lit(1))).cast("double").alias("failure_rate"),
        F.countDistinct(F.when(~F.col("failed"), F.struct("version", "abr"))).alias("archives"),
    )
