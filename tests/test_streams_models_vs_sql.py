"""Streams (after the whole file has passed) and exact model jobs against their SQL."""

from __future__ import annotations

import os

import pytest

from cinelake.plans import models as M
from cinelake.streaming import ratings as S
from compare import assert_same

CASES = [
    ("stream_ratings_append", S.stream_ratings_append, S.STREAM_RATINGS_APPEND_SQL),
    ("stream_movie_rating_stats", S.stream_movie_rating_stats, S.STREAM_MOVIE_RATING_STATS_SQL),
    ("stream_hourly_ratings", S.stream_hourly_ratings, S.STREAM_HOURLY_RATINGS_SQL),
    ("stream_late_ratings", S.stream_late_ratings, S.STREAM_LATE_RATINGS_SQL),
    ("approx_top_movies", M.approx_top_movies, M.APPROX_TOP_MOVIES_SQL),
    ("similar_movies", M.similar_movies, M.SIMILAR_MOVIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, name, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), data_dir, sql)
