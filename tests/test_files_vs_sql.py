"""File jobs against their SQL statement, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from cinelake.plans import files
from compare import assert_same

CASES = [
    ("ingest_movie_rows", files.ingest_movie_rows, files.INGEST_MOVIE_ROWS_SQL),
    ("ingest_rating_rows", files.ingest_rating_rows, files.INGEST_RATING_ROWS_SQL),
    ("ingest_lookup_cache", files.ingest_lookup_cache, files.INGEST_LOOKUP_CACHE_SQL),
    ("conform_ratings", files.conform_ratings, files.CONFORM_RATINGS_SQL),
    ("first_n_movies", files.first_n_movies, files.FIRST_N_MOVIES_SQL),
    ("split_title_year", files.split_title_year, files.SPLIT_TITLE_YEAR_SQL),
    ("lookup_keys", files.lookup_keys, files.LOOKUP_KEYS_SQL),
    ("explode_genres", files.explode_genres, files.EXPLODE_GENRES_SQL),
    ("extract_metadata", files.extract_metadata, files.EXTRACT_METADATA_SQL),
    ("parse_runtime", files.parse_runtime, files.PARSE_RUNTIME_SQL),
    ("parse_release_date", files.parse_release_date, files.PARSE_RELEASE_DATE_SQL),
    ("classify_responses", files.classify_responses, files.CLASSIFY_RESPONSES_SQL),
    ("known_movie_ids", files.known_movie_ids, files.KNOWN_MOVIE_IDS_SQL),
    ("orphan_ratings", files.orphan_ratings, files.ORPHAN_RATINGS_SQL),
    ("rating_session_gaps", files.rating_session_gaps, files.RATING_SESSION_GAPS_SQL),
    ("monthly_ratings", files.monthly_ratings, files.MONTHLY_RATINGS_SQL),
    ("most_active_users", files.most_active_users, files.MOST_ACTIVE_USERS_SQL),
    ("user_rating_profile", files.user_rating_profile, files.USER_RATING_PROFILE_SQL),
    ("rater_retention", files.rater_retention, files.RATER_RETENTION_SQL),
    ("rating_histogram", files.rating_histogram, files.RATING_HISTOGRAM_SQL),
    ("duplicate_rating_lines", files.duplicate_rating_lines, files.DUPLICATE_RATING_LINES_SQL),
    ("relisted_movies", files.relisted_movies, files.RELISTED_MOVIES_SQL),
    ("movie_changes", files.movie_changes, files.MOVIE_CHANGES_SQL),
    ("shared_lookup_keys", files.shared_lookup_keys, files.SHARED_LOOKUP_KEYS_SQL),
    ("enrich_movies", files.enrich_movies, files.ENRICH_MOVIES_SQL),
    ("imdb_collisions", files.imdb_collisions, files.IMDB_COLLISIONS_SQL),
    ("stale_cache_entries", files.stale_cache_entries, files.STALE_CACHE_ENTRIES_SQL),
    ("lookup_coverage", files.lookup_coverage, files.LOOKUP_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, name, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), data_dir, sql)
