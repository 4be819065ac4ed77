"""Consolidated tables and the reports computed over them. Each job takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modulake.functions import abr_of, has_bible_name
from modulake.operators import consolidate as C
from modulake.operators import reports as R
from modulake.operators import scripture as S
from modulake.operators.catalog import spec_presence
from modulake.operators.validate import Validation
from modulake.sources.staged import StagedTables
from modulake.specs import SPECS_BY_TYPE, spec_by_output, spec_for


class Consolidation:
    """The consolidated tables of one module type, built from the valid modules."""

    def __init__(self, staged: StagedTables, mtype: str, validation: Validation | None = None,
                 valid_modules: DataFrame | None = None):
        self.staged = staged
        self.mtype = mtype
        self.validation = validation or Validation(staged, mtype)
        self.catalog = self.validation.catalog
        # The verdicts are computed once and shared by every table of the type; the list has one
        # row per module, so a few partitions hold it and its readers start as few tasks.
        self._valid = (valid_modules if valid_modules is not None else self.validation.valid_modules()).coalesce(8).cache()

    def valid_modules(self) -> DataFrame:
        return self._valid

    def table(self, output: str) -> DataFrame:
        spec = spec_by_output(output)
        return C.union_tagged(self.staged.rows(spec), self.catalog, spec, self.valid_modules())

    def tables(self) -> dict[str, DataFrame]:
        return {s.output: self.table(s.output) for s in SPECS_BY_TYPE[self.mtype]}


def _bible(spark: SparkSession, root: str) -> Consolidation:
    return Consolidation(StagedTables(spark, root), "bible")


def _dictionary(spark: SparkSession, root: str) -> Consolidation:
    return Consolidation(StagedTables(spark, root), "dictionary")


def bible_info(spark: SparkSession, root: str) -> DataFrame:
    return _bible(spark, root).table("bible_info")


def bible_books(spark: SparkSession, root: str) -> DataFrame:
    return _bible(spark, root).table("bible_books")


def bible_books_all(spark: SparkSession, root: str) -> DataFrame:
    return _bible(spark, root).table("bible_books_all")


def bible_verses(spark: SparkSession, root: str) -> DataFrame:
    return _bible(spark, root).table("bible_verses")


def bible_stories(spark: SparkSession, root: str) -> DataFrame:
    return _bible(spark, root).table("bible_stories")


def bible_morphology_indications(spark: SparkSession, root: str) -> DataFrame:
    return _bible(spark, root).table("bible_morphology_indications")


def bible_introductions(spark: SparkSession, root: str) -> DataFrame:
    return _bible(spark, root).table("bible_introductions")


def dictionary_info(spark: SparkSession, root: str) -> DataFrame:
    return _dictionary(spark, root).table("dictionary_info")


def dictionary_entries(spark: SparkSession, root: str) -> DataFrame:
    return _dictionary(spark, root).table("dictionary_entries")


def dictionary_content_fragments(spark: SparkSession, root: str) -> DataFrame:
    return _dictionary(spark, root).table("dictionary_content_fragments")


def dictionary_morphology_indications(spark: SparkSession, root: str) -> DataFrame:
    return _dictionary(spark, root).table("dictionary_morphology_indications")


def dictionary_morphology_topics(spark: SparkSession, root: str) -> DataFrame:
    return _dictionary(spark, root).table("dictionary_morphology_topics")


def dictionary_cognate_strong_numbers(spark: SparkSession, root: str) -> DataFrame:
    return _dictionary(spark, root).table("dictionary_cognate_strong_numbers")


def dictionary_words(spark: SparkSession, root: str) -> DataFrame:
    return _dictionary(spark, root).table("dictionary_words")


def dictionary_words_processing(spark: SparkSession, root: str) -> DataFrame:
    return _dictionary(spark, root).table("dictionary_words_processing")


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """books_all rows of every module declaring books_all, typed, validity not considered."""
    staged = StagedTables(spark, root)
    spec = spec_for("bible", "books_all")
    v = Validation(staged, "bible")
    return C.conform_types(staged.rows(spec), spec_presence(v.catalog, spec, v.modules), spec, ("module",))


def union_tagged(spark: SparkSession, root: str) -> DataFrame:
    """Stories of the valid bible modules that declare them, tagged with abr and module."""
    c = _bible(spark, root)
    spec = spec_for("bible", "stories")
    return C.union_tagged(c.staged.rows(spec), c.catalog, spec, c.valid_modules(), ("abr", "module"))


def module_eligible(spark: SparkSession, root: str, mtype: str = "bible", table: str = "verses") -> DataFrame:
    """Valid modules of one type that declare the table."""
    c = Consolidation(StagedTables(spark, root), mtype)
    spec = spec_for(mtype, table)
    return C.eligible_presence(c.catalog, spec, c.valid_modules()).select("module", abr_of("module").alias("abr"))


def verse_counts_per_module(spark: SparkSession, root: str) -> DataFrame:
    return R.verse_counts(bible_verses(spark, root))


def approx_distinct_verse_texts(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_distinct_texts(bible_verses(spark, root))


def assert_unique(spark: SparkSession, root: str) -> DataFrame:
    """Key violations of the verses table before the validity filter: every attached bible
    module's staged verses, typed. Publishing must refuse when this has rows."""
    staged = StagedTables(spark, root)
    spec = spec_for("bible", "verses")
    v = Validation(staged, "bible")
    typed = C.conform_types(staged.rows(spec), spec_presence(v.catalog, spec, v.modules), spec)
    return R.key_violations(typed, ["abr", *spec.key])


def abr_collision_check(spark: SparkSession, root: str) -> DataFrame:
    """abr values that several valid bible modules share, whether or not their names spell the type out."""
    named = has_bible_name("module")
    return R.abr_collisions(Validation(StagedTables(spark, root, of_type=named), "bible", of_type=named).valid_modules())


def profile_widths(spark: SparkSession, root: str) -> DataFrame:
    staged = StagedTables(spark, root)
    tables = {**Consolidation(staged, "bible").tables(), **Consolidation(staged, "dictionary").tables()}
    return C.profile_widths(tables)


def cognate_group_closure(spark: SparkSession, root: str) -> DataFrame:
    groups = dictionary_cognate_strong_numbers(spark, root)
    return R.cognate_families(groups)


def exclusion_audit(spark: SparkSession, root: str) -> DataFrame:
    staged = StagedTables(spark, root)
    verdicts = Validation(staged, "bible").report().unionByName(Validation(staged, "dictionary").report())
    return R.exclusion_audit(verdicts, staged.table("exclusion_list"), staged.schema_columns)



def parallel_verses(spark: SparkSession, root: str) -> DataFrame:
    return S.parallel_verses(bible_verses(spark, root))


def story_passages(spark: SparkSession, root: str) -> DataFrame:
    c = _bible(spark, root)
    return S.story_passages(c.table("bible_stories"), c.table("bible_verses"))


def strong_concordance(spark: SparkSession, root: str) -> DataFrame:
    return S.strong_concordance(bible_verses(spark, root), dictionary_entries(spark, root))
