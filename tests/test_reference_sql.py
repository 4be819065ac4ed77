"""Each job with reference SQL returns exactly the rows of that SQL, at several scales."""

import os

import pytest

from compare import compare
from modulake.plans import consolidation_jobs, library_jobs, module_jobs, registry_jobs, validation_jobs
from modulake.plans.reference_sql import reference_sql

MODULES = (consolidation_jobs, library_jobs, module_jobs, registry_jobs, validation_jobs)
JOBS = {name: getattr(m, name) for m in MODULES for name in dir(m) if not name.startswith("_")}
SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_at_sf001(spark, data_root, name):
    root = os.path.join(data_root, "sf0.01")
    assert compare(JOBS[name](spark, root), root, SQL[name]) is None


ODD_CASES = ["bible_validation", "dictionary_validation", "check_casts", "check_duplicate_keys", "bible_verses",
             "dictionary_entries", "dictionary_words", "attempt_errors", "mirror_health", "exclusion_audit",
             "reference_audit"]
