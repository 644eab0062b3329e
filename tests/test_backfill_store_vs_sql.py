"""Backfill and store jobs against their SQL statement."""

from __future__ import annotations

import os

import pytest

from cinelake.plans import backfill as B
from cinelake.plans import lookups as L
from cinelake.plans import store as S
from compare import assert_same

CASES = [
    ("backfill_candidates", B.backfill_candidates, B.BACKFILL_CANDIDATES_SQL),
    ("backfill_metadata", B.backfill_metadata, B.BACKFILL_METADATA_SQL),
    ("backfill_until_done", B.backfill_until_done, B.BACKFILL_UNTIL_DONE_SQL),
    ("backfill_audit", B.backfill_audit, B.BACKFILL_AUDIT_SQL),
    ("patch_movies", B.patch_movies, B.PATCH_MOVIES_SQL),
    ("check_constraints", S.check_constraints, S.CHECK_CONSTRAINTS_SQL),
    ("delete_movies_cascade", S.delete_movies_cascade, S.DELETE_MOVIES_CASCADE_SQL),
    ("snapshot_tables", S.snapshot_tables, S.SNAPSHOT_TABLES_SQL),
    ("merge_duplicate_movies", S.merge_duplicate_movies, S.MERGE_DUPLICATE_MOVIES_SQL),
    ("rescue_missed_lookups", L.rescue_missed_lookups, L.RESCUE_MISSED_LOOKUPS_SQL),
    ("unify_genres", S.unify_genres, S.UNIFY_GENRES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, name, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), data_dir, sql)
