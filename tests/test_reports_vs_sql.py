"""Reports against their SQL statement, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from cinelake.plans import reports as P
from compare import assert_same

CASES = [
    ("top_rated_movie", P.top_rated_movie, P.TOP_RATED_MOVIE_SQL),
    ("top_genres", P.top_genres, P.TOP_GENRES_SQL),
    ("top_director", P.top_director, P.TOP_DIRECTOR_SQL),
    ("ratings_by_year", P.ratings_by_year, P.RATINGS_BY_YEAR_SQL),
    ("ratings_by_title_year", P.ratings_by_title_year, P.RATINGS_BY_TITLE_YEAR_SQL),
    ("ratings_by_decade", P.ratings_by_decade, P.RATINGS_BY_DECADE_SQL),
    ("genre_movie_counts", P.genre_movie_counts, P.GENRE_MOVIE_COUNTS_SQL),
    ("top_movies_per_genre", P.top_movies_per_genre, P.TOP_MOVIES_PER_GENRE_SQL),
    ("director_ratings", P.director_ratings, P.DIRECTOR_RATINGS_SQL),
    ("metadata_completeness", P.metadata_completeness, P.METADATA_COMPLETENESS_SQL),
    ("runtime_by_genre", P.runtime_by_genre, P.RUNTIME_BY_GENRE_SQL),
    ("year_mismatch", P.year_mismatch, P.YEAR_MISMATCH_SQL),
    ("genre_yearly_ratings", P.genre_yearly_ratings, P.GENRE_YEARLY_RATINGS_SQL),
    ("user_genre_affinity", P.user_genre_affinity, P.USER_GENRE_AFFINITY_SQL),
    ("box_office_by_rating", P.box_office_by_rating, P.BOX_OFFICE_BY_RATING_SQL),
    ("catalog_title_drift", P.catalog_title_drift, P.CATALOG_TITLE_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, name, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), data_dir, sql)
