"""Lookup and load jobs against their SQL statement."""

from __future__ import annotations

import os

import pytest

from cinelake.plans import load as L
from cinelake.plans import lookups as K
from compare import assert_same

CASES = [
    ("pending_lookups", K.pending_lookups, K.PENDING_LOOKUPS_SQL, ()),
    ("match_catalog", K.match_catalog, K.MATCH_CATALOG_SQL, ()),
    ("merge_responses", K.merge_responses, K.MERGE_RESPONSES_SQL, ()),
    ("lookup_retry_rounds", K.lookup_retry_rounds, K.LOOKUP_RETRY_ROUNDS_SQL, ()),
    ("load_ratings", L.load_ratings, L.LOAD_RATINGS_SQL, ()),
    ("restart_load", L.restart_load, L.RESTART_LOAD_SQL, ()),
    ("load_first_movies", L.load_first_movies, L.LOAD_FIRST_MOVIES_SQL, ()),
    ("load_audit", L.load_audit, L.LOAD_AUDIT_SQL, ()),
    ("resolve_unique_imdb", L.resolve_unique_imdb, L.RESOLVE_UNIQUE_IMDB_SQL, ()),
    ("load_movies", L.load_movies, L.LOAD_MOVIES_SQL, ("created_at",)),
    ("upsert_movies", L.upsert_movies, L.UPSERT_MOVIES_SQL, ("created_at",)),
    ("merge_genres", L.merge_genres, L.MERGE_GENRES_SQL, ()),
    ("merge_movie_genres", L.merge_movie_genres, L.MERGE_MOVIE_GENRES_SQL, ()),
    ("append_ratings", L.append_ratings, L.APPEND_RATINGS_SQL, ()),
    ("append_ratings_null_safe", L.append_ratings_null_safe, L.APPEND_RATINGS_NULL_SAFE_SQL, ()),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ignore", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, name, job, sql, ignore, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), data_dir, sql, ignore)
