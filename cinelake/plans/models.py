"""Sketch-based statistics and learned models over the ratings of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import approx, fairness, ingest, recommend
from cinelake.plans.sqlparts import CONFORMED_CTE, with_ctes
from cinelake.sources.tables import read_input


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.conform_ratings(read_input(spark, data_dir, "rating_rows"))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie of the rating file: lines and an estimate of distinct raters."""
    return approx.approx_distinct_raters(_lines(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored genre: lines and approximate median and 90th percentile rating."""
    return approx.approx_rating_quantiles(
        read_input(spark, data_dir, "ratings_prev"),
        read_input(spark, data_dir, "movie_genres_prev"),
        read_input(spark, data_dir, "genres_prev"),
    )


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most-rated movies of the rating file with their line counts."""
    return approx.approx_top_movies(_lines(spark, data_dir), 20)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored movie with at least 20 raters, its 10 most similar movies by cosine."""
    return recommend.similar_movies(read_input(spark, data_dir, "ratings_prev"))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the held-out stored ratings from factors learned on the rest."""
    return recommend.predict_ratings(read_input(spark, data_dir, "ratings_prev"))


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten unrated stored movies per user from learned factors."""
    return recommend.recommend_movies(read_input(spark, data_dir, "ratings_prev"), read_input(spark, data_dir, "movies_prev"))


def fair_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated movie's score without the leniency of its raters, beside its plain mean."""
    return fairness.fair_movie_scores(read_input(spark, data_dir, "ratings_prev"))


# DuckDB SQL stating what the exact jobs above return (tables as views by name).
APPROX_TOP_MOVIES_SQL = with_ctes(CONFORMED_CTE) + """
SELECT movie_id, count(*) AS lines FROM conformed GROUP BY movie_id ORDER BY lines DESC, movie_id LIMIT 20
"""

SIMILAR_MOVIES_SQL = """
WITH vec AS (SELECT user_id, movie_id, avg(rating) AS v FROM ratings_prev GROUP BY user_id, movie_id),
eligible AS (SELECT movie_id, sqrt(sum(v * v)) AS norm FROM vec GROUP BY movie_id HAVING count(*) >= 20),
ev AS (SELECT vec.* FROM vec JOIN eligible USING (movie_id)),
dots AS (
  SELECT a.movie_id, b.movie_id AS other_id, sum(a.v * b.v) AS dot
  FROM ev a JOIN ev b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id
),
sims AS (
  SELECT e1.movie_id, e2.movie_id AS other_id,
         CASE WHEN e1.norm > 0 AND e2.norm > 0 THEN coalesce(d.dot, 0) / (e1.norm * e2.norm) ELSE 0 END AS similarity
  FROM eligible e1 JOIN eligible e2 ON e1.movie_id <> e2.movie_id
  LEFT JOIN dots d ON d.movie_id = e1.movie_id AND d.other_id = e2.movie_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_id) AS rank FROM sims
)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_id, similarity FROM ranked WHERE rank <= 10
"""
