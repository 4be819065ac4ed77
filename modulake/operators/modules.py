"""Archive members to module files: naming, safety, classification and attachment.

Archives are extracted per archive, and a member whose name starts with '.' is named relative
to its archive's ``fil`` (".SQLite3" becomes "<fil>.SQLite3"). A module is a top-level
``*.SQLite3`` file; its abr is the text before the first '.' and its type the text after the
last '.', or 'bible' when there is none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modulake.functions import MODULE_TYPES, abr_of, type_suffix

SQLITE_SUFFIX = ".SQLite3"
# First 16 bytes of every SQLite 3 database file.
SQLITE_MAGIC = b"SQLite format 3\x00"


def member_file_name(member: Column, fil: Column, abr: Column) -> Column:
    """The extracted name: ``fil`` (or abr when unknown) prepended to names starting with '.'."""
    return F.when(member.startswith("."), F.concat(F.coalesce(fil, abr), member)).otherwise(member)


def is_unsafe(name: Column) -> Column:
    """True when the name climbs out of the target folder or is absolute."""
    return F.exists(F.split(name, "/"), lambda s: s == "..") | name.startswith("/")


def _with_fil(members: DataFrame, catalog: DataFrame | None) -> DataFrame:
    if catalog is None:
        return members.withColumn("fil", F.lit(None).cast("string"))
    fils = catalog.select("version", "abr", "fil")
    return members.join(fils, ["version", "abr"], "left")


def archive_extract(members: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Every member with its extracted ``file_name`` and ``unsafe`` / ``collision`` flags.

    A collision is another member of the same version with the same file name, from another
    archive or repeated in the same one. Counting names is a grouped aggregation joined back,
    so a name shared by many archives is combined map-side instead of held in one window.
    """
    m = _with_fil(members, catalog).withColumn(
        "file_name", member_file_name(F.col("member"), F.col("fil"), F.col("abr"))
    )
    counts = m.groupBy("version", "file_name").agg(F.count(F.lit(1)).alias("same_name"))
    return m.join(counts, ["version", "file_name"]).select(
        "version", "abr", "member", "file_name",
        is_unsafe(F.col("file_name")).alias("unsafe"),
        (F.col("same_name") > 1).alias("collision"),
        "size_bytes", "magic",
    )


def _is_module_file(name: Column) -> Column:
    return name.endswith(SQLITE_SUFFIX) & ~name.contains("/") & (F.length(name) > len(SQLITE_SUFFIX))


def _module_name(name: Column) -> Column:
    return F.substring(name, F.lit(1), F.length(name) - len(SQLITE_SUFFIX))


def module_list(extracted: DataFrame) -> DataFrame:
    """(version, module, size_bytes): safe top-level module files, largest size per name."""
    files = extracted.where(~F.col("unsafe") & _is_module_file(F.col("file_name")))
    return files.groupBy("version", _module_name(F.col("file_name")).alias("module")).agg(
        F.max("size_bytes").alias("size_bytes")
    )


def module_classify(modules: DataFrame) -> DataFrame:
    """abr, type and whether the type is known, per distinct module name."""
    suffix = type_suffix("module")
    known = suffix.isin(*MODULE_TYPES)
    return modules.select("module").distinct().select(
        "module", abr_of("module").alias("abr"), F.when(known, suffix).alias("mtype"), known.alias("known")
    )


def newest_members(members: DataFrame) -> DataFrame:
    """Members of each abr's greatest version."""
    newest = members.groupBy("abr").agg(F.max("version").alias("version"))
    return members.join(newest, ["abr", "version"], "left_semi")


def module_archives(members: DataFrame, catalog: DataFrame) -> DataFrame:
    """(module, archive, version): the archive whose greatest version holds the module; of several the one with the least abr."""
    m = _with_fil(newest_members(members), catalog)
    files = m.withColumn("file_name", member_file_name(F.col("member"), F.col("fil"), F.col("abr"))).where(_is_module_file(F.col("file_name")))
    first = files.groupBy(_module_name(F.col("file_name")).alias("module")).agg(F.min(F.struct("abr", "version")).alias("a"))
    return first.select("module", F.col("a.abr").alias("archive"), "a.version")


# Attach failure kinds, in the order they are reported.
UNKNOWN_TYPE, NOT_DATABASE, NO_SCHEMA = "unknown_type", "not_database", "no_schema"


def attach_candidates(members: DataFrame, catalog: DataFrame | None, schema_columns: DataFrame) -> DataFrame:
    """One row per module file of the newest versions, with why it cannot be attached (if so)."""
    m = _with_fil(newest_members(members), catalog)
    name = member_file_name(F.col("member"), F.col("fil"), F.col("abr"))
    files = m.select(name.alias("file_name"), "magic").where(_is_module_file(F.col("file_name")))
    files = files.select(_module_name(F.col("file_name")).alias("module"), "magic")
    listed = schema_columns.select("module").distinct().withColumn("listed", F.lit(True))
    suffix = type_suffix("module")
    known = suffix.isin(*MODULE_TYPES)
    magic_ok = F.col("magic") == F.lit(bytearray(SQLITE_MAGIC))
    kind = (
        F.when(~known, F.lit(UNKNOWN_TYPE))
        .when(~magic_ok, F.lit(NOT_DATABASE))
        .when(F.col("listed").isNull(), F.lit(NO_SCHEMA))
    )
    return files.join(listed, "module", "left").select(
        "module", abr_of("module").alias("abr"), F.when(known, suffix).alias("mtype"), magic_ok.alias("readable"),
        kind.alias("kind"),
    )


_MESSAGES = {
    UNKNOWN_TYPE: "unknown module type",
    NOT_DATABASE: "file is not a SQLite database",
    NO_SCHEMA: "module has no readable schema",
}


def module_attach_status(members: DataFrame, catalog: DataFrame | None, schema_columns: DataFrame) -> DataFrame:
    """One row per module: attached when some file of it is a known-type SQLite database with
    a schema; otherwise ``attach_error`` says why. ``kind`` is the failure kind."""
    c = attach_candidates(members, catalog, schema_columns)
    rank = F.when(F.col("kind") == UNKNOWN_TYPE, 0).when(F.col("kind") == NOT_DATABASE, 1).when(
        F.col("kind") == NO_SCHEMA, 2
    )
    per = c.groupBy("module").agg(
        F.first("abr").alias("abr"),
        F.max("mtype").alias("mtype"),
        F.bool_or(F.col("kind").isNull()).alias("attached"),
        F.min(F.struct(rank.alias("r"), F.col("kind").alias("k"))).alias("worst"),
    )
    kind = F.when(~F.col("attached"), F.col("worst.k"))
    message = F.when(kind == UNKNOWN_TYPE, F.concat(F.lit(_MESSAGES[UNKNOWN_TYPE] + ": "), type_suffix("module")))
    for k in (NOT_DATABASE, NO_SCHEMA):
        message = message.when(kind == k, F.lit(_MESSAGES[k]))
    return per.select("module", "abr", "mtype", "attached", message.alias("attach_error"), kind.alias("kind"))


def attach_error_summary(status: DataFrame) -> DataFrame:
    """Modules failing to attach, counted by (type, failure kind)."""
    return (
        status.where(~F.col("attached"))
        .groupBy("mtype", "kind")
        .agg(F.countDistinct("module").alias("modules"))
    )


def module_count(status: DataFrame) -> DataFrame:
    """Attached modules per type, plus a total row with NULL type."""
    attached = status.where(F.col("attached") & F.col("mtype").isNotNull())
    n = F.count(F.lit(1)).alias("attached_modules")
    total = attached.agg(n).select(F.lit(None).cast("string").alias("mtype"), "attached_modules")
    return attached.groupBy("mtype").agg(n).unionByName(total)


def module_schema_discovery(members: DataFrame, catalog: DataFrame | None, schema_columns: DataFrame) -> DataFrame:
    """Tables and columns of each module file of the newest versions, or an error row.

    Readable modules (SQLite header) give their catalog rows, or one all-NULL row when the
    catalog lists nothing for them; unreadable ones give one row with an error.
    """
    ext = archive_extract(newest_members(members), catalog)
    files = ext.where(~F.col("unsafe") & _is_module_file(F.col("file_name")))
    per = files.groupBy(_module_name(F.col("file_name")).alias("module")).agg(
        F.bool_or(F.col("magic") == F.lit(bytearray(SQLITE_MAGIC))).alias("readable")
    )
    cols = schema_columns.select("module", "table_name", "column_name", "declared_type")
    readable = per.where("readable").join(cols, "module", "left").select(
        "module", "table_name", "column_name", "declared_type", F.lit(None).cast("string").alias("error")
    )
    unreadable = per.where(~F.col("readable")).select(
        "module",
        *[F.lit(None).cast("string").alias(c) for c in ("table_name", "column_name", "declared_type")],
        F.lit(_MESSAGES[NOT_DATABASE]).alias("error"),
    )
    return readable.unionByName(unreadable)
