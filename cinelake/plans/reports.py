"""Reports over the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import reports as R
from cinelake.plans.sqlparts import half_up_sql, micro_sum_sql
from cinelake.sources.tables import read_input


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(spark, data_dir, name)


def top_rated_movie(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Best-rated stored movie with at least 50 ratings."""
    return R.top_rated_movies(_t(spark, data_dir, "movies_prev"), _t(spark, data_dir, "ratings_prev"), 50, k)


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five genres whose ratings average highest, with at least 10 ratings."""
    return R.top_genres(
        _t(spark, data_dir, "genres_prev"), _t(spark, data_dir, "movie_genres_prev"), _t(spark, data_dir, "ratings_prev")
    )


def top_director(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Director credited on the most stored movies."""
    return R.top_directors(_t(spark, data_dir, "movies_prev"), k)


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating per movie year (title year, else release year)."""
    return R.ratings_by_year(_t(spark, data_dir, "movies_prev"), _t(spark, data_dir, "ratings_prev"))


def ratings_by_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating per title year, year-less movies in one null group."""
    return R.ratings_by_title_year(_t(spark, data_dir, "movies_prev"), _t(spark, data_dir, "ratings_prev"))


def ratings_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating per decade of the movie's year."""
    return R.ratings_by_decade(_t(spark, data_dir, "movies_prev"), _t(spark, data_dir, "ratings_prev"))


def genre_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored movies and ratings per genre."""
    return R.genre_movie_counts(
        _t(spark, data_dir, "genres_prev"), _t(spark, data_dir, "movie_genres_prev"), _t(spark, data_dir, "ratings_prev")
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, the three best-rated movies with at least 20 ratings."""
    return R.top_movies_per_genre(
        _t(spark, data_dir, "genres_prev"),
        _t(spark, data_dir, "movie_genres_prev"),
        _t(spark, data_dir, "movies_prev"),
        _t(spark, data_dir, "ratings_prev"),
    )


def director_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating of each director's movies, directors with at least 100 ratings."""
    return R.director_ratings(_t(spark, data_dir, "movies_prev"), _t(spark, data_dir, "ratings_prev"))


def metadata_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stored movies that have each metadata field."""
    return R.metadata_completeness(_t(spark, data_dir, "movies_prev"))


def runtime_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime statistics of stored movies per genre."""
    return R.runtime_by_genre(
        _t(spark, data_dir, "movies_prev"), _t(spark, data_dir, "movie_genres_prev"), _t(spark, data_dir, "genres_prev")
    )


def year_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored movies whose title year differs from their release year."""
    return R.year_mismatch(_t(spark, data_dir, "movies_prev"))


def genre_yearly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and their mean per genre and year of rating time."""
    return R.genre_yearly_ratings(
        _t(spark, data_dir, "genres_prev"), _t(spark, data_dir, "movie_genres_prev"), _t(spark, data_dir, "ratings_prev")
    )


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: ratings, mean and lead over the user's own mean."""
    return R.user_genre_affinity(
        _t(spark, data_dir, "genres_prev"), _t(spark, data_dir, "movie_genres_prev"), _t(spark, data_dir, "ratings_prev")
    )


def box_office_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether better-rated movies earn more: box office by half-star band of the mean rating."""
    return R.box_office_by_rating(_t(spark, data_dir, "movies_prev"), _t(spark, data_dir, "ratings_prev"))


def catalog_title_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored movies whose title no longer matches their catalog entry."""
    return R.catalog_title_drift(_t(spark, data_dir, "movies_prev"), _t(spark, data_dir, "title_catalog"))


# DuckDB SQL stating what the reports return (tables as views by name).
MOVIE_SUMS_CTE = f"""
movie_sums AS (
  SELECT movie_id, count(rating) AS n, {micro_sum_sql('rating')} AS s FROM ratings_prev GROUP BY movie_id
)"""

TOP_RATED_MOVIE_SQL = f"""
WITH {MOVIE_SUMS_CTE}
SELECT m.id, m.title, {half_up_sql('s.s', 's.n')} AS avg_rating, s.n AS num_ratings
FROM movies_prev m JOIN movie_sums s ON s.movie_id = m.id
WHERE s.n >= 50
ORDER BY avg_rating DESC, num_ratings DESC, m.id LIMIT 1
"""

TOP_GENRES_SQL = f"""
WITH {MOVIE_SUMS_CTE},
per_genre AS (
  SELECT g.id, g.name AS genre, sum(s.n) AS n, sum(s.s) AS s
  FROM genres_prev g
  JOIN (SELECT DISTINCT movie_id, genre_id FROM movie_genres_prev) mg ON mg.genre_id = g.id
  JOIN movie_sums s ON s.movie_id = mg.movie_id
  GROUP BY g.id, g.name
)
SELECT genre, {half_up_sql('s', 'n')} AS avg_rating, n AS num_ratings
FROM per_genre WHERE n >= 10
ORDER BY avg_rating DESC, genre LIMIT 5
"""

TOP_DIRECTOR_SQL = """
SELECT director, count(*) AS movie_count FROM movies_prev WHERE director IS NOT NULL
GROUP BY director ORDER BY movie_count DESC, director LIMIT 1
"""

RATINGS_BY_YEAR_SQL = f"""
WITH {MOVIE_SUMS_CTE},
per_year AS (
  SELECT CAST(coalesce(m.year, year(m.released)) AS INTEGER) AS year, sum(s.n) AS n, sum(s.s) AS s
  FROM movies_prev m JOIN movie_sums s ON s.movie_id = m.id GROUP BY 1
)
SELECT year, {half_up_sql('s', 'n')} AS avg_rating, n AS num_ratings FROM per_year ORDER BY year NULLS FIRST
"""

RATINGS_BY_TITLE_YEAR_SQL = f"""
WITH {MOVIE_SUMS_CTE},
per_year AS (
  SELECT m.year, sum(s.n) AS n, sum(s.s) AS s
  FROM movies_prev m JOIN movie_sums s ON s.movie_id = m.id GROUP BY m.year
)
SELECT year, {half_up_sql('s', 'n')} AS avg_rating, n AS num_ratings FROM per_year ORDER BY year NULLS FIRST
"""

RATINGS_BY_DECADE_SQL = f"""
WITH {MOVIE_SUMS_CTE},
per_decade AS (
  SELECT CAST(y - y % 10 AS INTEGER) AS decade, count(*) AS movies, sum(n) AS n, sum(s) AS s
  FROM (SELECT coalesce(m.year, year(m.released)) AS y, s.n, s.s
        FROM movies_prev m JOIN movie_sums s ON s.movie_id = m.id) t
  GROUP BY 1
)
SELECT decade, movies, n AS num_ratings, {half_up_sql('s', 'n')} AS avg_rating FROM per_decade
"""

GENRE_MOVIE_COUNTS_SQL = """
SELECT g.id AS genre_id, g.name AS genre, count(l.movie_id) AS movies, coalesce(sum(r.n), 0) AS ratings
FROM genres_prev g
LEFT JOIN (SELECT DISTINCT movie_id, genre_id FROM movie_genres_prev) l ON l.genre_id = g.id
LEFT JOIN (SELECT movie_id, count(*) AS n FROM ratings_prev GROUP BY movie_id) r ON r.movie_id = l.movie_id
GROUP BY g.id, g.name
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {MOVIE_SUMS_CTE},
rated AS (
  SELECT g.name AS genre, s.movie_id, {half_up_sql('s.s', 's.n')} AS avg_rating, s.n
  FROM genres_prev g
  JOIN (SELECT DISTINCT movie_id, genre_id FROM movie_genres_prev) mg ON mg.genre_id = g.id
  JOIN movie_sums s ON s.movie_id = mg.movie_id
  WHERE s.n >= 20
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, n DESC, movie_id) AS rank FROM rated
)
SELECT r.genre, CAST(r.rank AS INTEGER) AS rank, r.movie_id, m.title, r.avg_rating, r.n AS num_ratings
FROM ranked r LEFT JOIN movies_prev m ON m.id = r.movie_id
WHERE r.rank <= 3
"""

DIRECTOR_RATINGS_SQL = f"""
WITH {MOVIE_SUMS_CTE},
per_director AS (
  SELECT m.director, count(*) AS movies, sum(s.n) AS n, sum(s.s) AS s
  FROM movies_prev m JOIN movie_sums s ON s.movie_id = m.id
  WHERE m.director IS NOT NULL GROUP BY m.director
)
SELECT director, movies, n AS num_ratings, {half_up_sql('s', 'n')} AS avg_rating FROM per_director WHERE n >= 100
"""

METADATA_COMPLETENESS_SQL = """
SELECT field, filled, movies, CASE WHEN movies > 0 THEN filled / movies END AS share FROM (
  SELECT 'year' AS field, count(year) AS filled, count(*) AS movies FROM movies_prev
  UNION ALL SELECT 'imdb_id', count(imdb_id), count(*) FROM movies_prev
  UNION ALL SELECT 'director', count(director), count(*) FROM movies_prev
  UNION ALL SELECT 'plot', count(plot), count(*) FROM movies_prev
  UNION ALL SELECT 'box_office', count(box_office), count(*) FROM movies_prev
  UNION ALL SELECT 'released', count(released), count(*) FROM movies_prev
  UNION ALL SELECT 'runtime_minutes', count(runtime_minutes), count(*) FROM movies_prev
) t
"""

RUNTIME_BY_GENRE_SQL = """
SELECT g.name AS genre, count(*) AS movies, min(m.runtime_minutes) AS min_runtime,
       max(m.runtime_minutes) AS max_runtime, avg(m.runtime_minutes) AS avg_runtime
FROM movies_prev m
JOIN (SELECT DISTINCT movie_id, genre_id FROM movie_genres_prev) mg ON mg.movie_id = m.id
JOIN genres_prev g ON g.id = mg.genre_id
WHERE m.runtime_minutes IS NOT NULL
GROUP BY g.name
"""

YEAR_MISMATCH_SQL = """
SELECT id, title, year, released, CAST(year(released) - year AS INTEGER) AS gap
FROM movies_prev WHERE year IS NOT NULL AND released IS NOT NULL AND year(released) <> year
"""

GENRE_YEARLY_RATINGS_SQL = f"""
WITH per AS (
  SELECT g.name AS genre, year(epoch_ms(r."timestamp" * 1000)) AS rating_year,
         count(r.rating) AS n, {micro_sum_sql('r.rating')} AS s
  FROM ratings_prev r
  JOIN (SELECT DISTINCT movie_id, genre_id FROM movie_genres_prev) mg ON mg.movie_id = r.movie_id
  JOIN genres_prev g ON g.id = mg.genre_id
  GROUP BY 1, 2
)
SELECT genre, CAST(rating_year AS INTEGER) AS rating_year, n AS num_ratings, {half_up_sql('s', 'n')} AS avg_rating FROM per
"""

USER_GENRE_AFFINITY_SQL = f"""
WITH um AS (
  SELECT user_id, movie_id, count(rating) AS n, {micro_sum_sql('rating')} AS s FROM ratings_prev GROUP BY 1, 2
),
overall AS (SELECT user_id, sum(n) AS n_u, sum(s) AS s_u FROM um GROUP BY 1),
per_genre AS (
  SELECT um.user_id, g.name AS genre, sum(um.n) AS n, sum(um.s) AS s
  FROM um
  JOIN (SELECT DISTINCT movie_id, genre_id FROM movie_genres_prev) mg ON mg.movie_id = um.movie_id
  JOIN genres_prev g ON g.id = mg.genre_id
  GROUP BY 1, 2
),
j AS (SELECT p.*, o.n_u, o.s_u, p.s * o.n_u - o.s_u * p.n AS lead_num, p.n * o.n_u AS lead_den
      FROM per_genre p JOIN overall o USING (user_id) WHERE p.n > 0)
SELECT user_id, genre, n AS ratings, {half_up_sql('s', 'n')} AS avg_rating,
       {half_up_sql('lead_num', 'lead_den')} AS affinity
FROM j
"""


def _comparable_sql(col: str) -> str:
    t = f"lower(trim({col}))"
    t = f"regexp_replace({t}, ',\\s*(the|a|an)$', '')"
    t = f"regexp_replace({t}, '^(the|a|an)\\s+', '')"
    return f"trim(regexp_replace({t}, '\\s+', ' ', 'g'))"


CATALOG_TITLE_DRIFT_SQL = f"""
SELECT m.id, m.imdb_id, m.title, c.title AS catalog_title
FROM movies_prev m JOIN title_catalog c ON c.imdb_id = m.imdb_id
WHERE {_comparable_sql('m.title')} <> {_comparable_sql('c.title')}
"""

BOX_OFFICE_BY_RATING_SQL = """
WITH means AS (SELECT movie_id, avg(rating) AS mean FROM ratings_prev WHERE NOT isnan(rating) GROUP BY movie_id),
earned AS (
  SELECT m.id, CAST(replace(substr(m.box_office, 2), ',', '') AS BIGINT) AS amount, floor(r.mean * 2) / 2 AS band
  FROM movies_prev m JOIN means r ON r.movie_id = m.id WHERE regexp_full_match(m.box_office, '[$][0-9]+(,[0-9]+)*')
)
SELECT band, count(*) AS movies, CAST(sum(amount) AS BIGINT) AS total, median(amount) AS median,
       arg_max(id, {'a': amount, 'i': -id}) AS top_movie
FROM earned GROUP BY band
"""
