"""What readers use after an import: the catalog of modules, a merged lexicon, a word index, annotations
to the text, and an audit of references between the published tables. Each job takes (spark, root)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modulake.operators import annotations as A
from modulake.operators import lexicon as X
from modulake.operators import references as RF
from modulake.operators.modules import module_archives
from modulake.plans.archive_import import import_archives
from modulake.plans.consolidation_jobs import Consolidation, bible_verses
from modulake.plans.pipeline import ImportRun
from modulake.sources.mirrors import RECORD_SCHEMA, modules_of, read_modules
from modulake.sources.staged import StagedTables, read_table
from modulake.sources.store import TableStore, new_work_dir
from modulake.functions import type_suffix
from modulake.specs import ANNOTATION_SPECS, SPECS_BY_TYPE


def commentary_consolidation(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Publish commentaries, cross references, subheadings, devotions and reading plans; returns the commentaries.

    Module files are opened once and their records put aside. ``annotation_errors`` says why a module is
    left out; a table no module is valid for is published empty.
    """
    work = work or new_work_dir(spark, "annotations")
    store = TableStore(spark, work)
    specs = {s.mtype: (s,) for s in ANNOTATION_SPECS}
    modules = modules_of(read_table(spark, root, "module_files")).where(type_suffix("module").isin(*specs))
    aside = new_work_dir(spark, "annotation-records")
    read_modules(modules, specs).write.parquet(aside)
    records = spark.read.schema(RECORD_SCHEMA).parquet(aside)
    verdicts = store.publish("annotation_verdicts", reduce(DataFrame.unionByName, [A.annotation_verdicts(records, s) for s in ANNOTATION_SPECS]), key=["version", "module"])
    store.publish("annotation_errors", verdicts.where("NOT valid").select("version", "module", "error"), key=["version", "module"])
    for spec in ANNOTATION_SPECS:
        store.publish(spec.output, A.annotation_rows(records, verdicts, spec), sort_by=["version", "module", *spec.column_names])
    return store.read("commentaries")


def library_catalog(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each valid module with its registry entry, language, description and size."""
    run = ImportRun(spark, root, work or new_work_dir(spark, "library"))
    valid = run.run().where("valid").select("module", "abr", "mtype", "row_count")
    catalog = run.all_catalogs()
    archives = module_archives(run.staged.table("archive_members"), catalog)
    entries = catalog.select(F.col("abr").alias("archive"), "version", "des", "upd", "siz")
    about = run.staged.table("info_rows").where(F.col("name").isin("description", "language")).groupBy("module").agg(
        F.max(F.when(F.col("name") == "description", F.col("value"))).alias("description"),
        F.max(F.when(F.col("name") == "language", F.col("value"))).alias("language"))
    language = F.lower(F.regexp_replace("language", r"^\s+|\s+$", ""))
    return valid.join(archives, "module", "left").join(entries, ["archive", "version"], "left").join(about, "module", "left").select(
        "module", "abr", "mtype", "archive", "version", "des", "upd", "siz", "description", F.nullif(language, F.lit("")).alias("language"), "row_count")


def merged_lexicon(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Import all archives and merge their valid dictionaries into one lexicon."""
    run = import_archives(spark, root, work)
    run.run()
    return X.merged_lexicon(run.store.read("dictionary_entries"), run.store.read("dictionary_cognate_strong_numbers"))


def reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """References between the published tables of each module that lead nowhere."""
    staged = StagedTables(spark, root)
    parts = []
    for mtype, references, module in (("bible", RF.BIBLE_REFERENCES, "abr"), ("dictionary", RF.DICTIONARY_REFERENCES, "module")):
        c = Consolidation(staged, mtype)
        parts.append(RF.reference_audit({s.table: c.table(s.output) for s in SPECS_BY_TYPE[mtype]}, references, module))
    return parts[0].unionByName(parts[1])


def verse_word_index(spark: SparkSession, root: str) -> DataFrame:
    """Every word of the published verses, with the places where each translation uses it."""
    return X.word_index(bible_verses(spark, root))
