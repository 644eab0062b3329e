"""Jobs over the raw movie, rating and response files: ingest, cleaning and
file profiles. Each job takes a data folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import text as T
from cinelake.operators import activity, ingest, lookups, merge
from cinelake.sources.tables import read_input, write_new
from cinelake.plans.sqlparts import (
    CONFORMED_CTE,
    MOVIE_LINES_CTE,
    RESPONSES_CTE,
    field_sql,
    key_sql,
    release_sql,
    runtime_sql,
    title_sql,
    with_ctes,
    year_sql,
)


def _movie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "movie_rows")


def _rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "rating_rows")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "lookup_cache")


def ingest_movie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated movie lines with an id and a title; the rest is quarantined.

    The quarantined lines, each with its reason, are written to a new
    location in the work folder for inspection.
    """
    good, bad = ingest.ingest_movie_rows(_movie_rows(spark, data_dir))
    write_new(bad, spark, "quarantine-movie-lines")
    return good


def ingest_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated rating lines with user, movie and a usable rating.

    Lines lacking one of them, or rated NaN, are quarantined with a reason.
    """
    good, bad = ingest.ingest_rating_rows(_rating_rows(spark, data_dir))
    write_new(bad, spark, "quarantine-rating-lines")
    return good


def ingest_lookup_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved provider responses as typed rows with a status, error text withheld."""
    return lookups.ingest_lookup_cache(_responses(spark, data_dir))


def conform_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines renamed and typed for storage, null timestamps kept."""
    return ingest.conform_ratings(_rating_rows(spark, data_dir))


def first_n_movies(spark: SparkSession, data_dir: str, n: int | None = 100) -> DataFrame:
    """The first ``n`` movie lines in file order, invalid ones included."""
    return ingest.first_n_movies(_movie_rows(spark, data_dir), n)


def split_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each titled movie line's title split from its trailing (YYYY) year."""
    lines = ingest.distinct_lines(_movie_rows(spark, data_dir)).filter(F.col("title").isNotNull())
    return lines.select("line_no", T.clean_title(F.col("title")).alias("title"), T.title_year(F.col("title")).alias("year"))


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider lookup key (title||year) of each titled movie line."""
    lines = ingest.distinct_lines(_movie_rows(spark, data_dir)).filter(F.col("title").isNotNull())
    title = T.clean_title(F.col("title"))
    return lines.select("line_no", T.lookup_key(title, T.title_year(F.col("title"))).alias("lookup_key"))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid movie line and genre name, with its list position."""
    lines = ingest.valid_movie_lines(_movie_rows(spark, data_dir)).withColumnRenamed("movieId", "movie_id")
    return ingest.explode_genres(lines)


def extract_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six cleaned metadata fields of every usable saved response."""
    return lookups.extract_metadata(_responses(spark, data_dir))


def parse_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime text of each saved response and its whole minutes."""
    return lookups.parse_runtime(_responses(spark, data_dir))


def parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release text of each saved response and the date it names."""
    return lookups.parse_release_date(_responses(spark, data_dir))


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved responses counted per status, for cache monitoring."""
    return lookups.classify_responses(_responses(spark, data_dir))


def known_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of stored movies and of valid movie lines, with where each occurs."""
    lines = ingest.valid_movie_lines(_movie_rows(spark, data_dir)).withColumnRenamed("movieId", "movie_id")
    return merge.known_movie_ids(read_input(spark, data_dir, "movies_prev"), lines)


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines of unknown movies, per missing movie id."""
    return activity.orphan_ratings(conform_ratings(spark, data_dir), known_movie_ids(spark, data_dir))


def monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines, users and mean rating per UTC month of rating time."""
    return activity.monthly_ratings(conform_ratings(spark, data_dir))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 users with the most rating lines."""
    return activity.most_active_users(conform_ratings(spark, data_dir), 100)


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rating lines, movies, mean rating, first and last rating time."""
    return activity.user_rating_profile(conform_ratings(spark, data_dir))


def rating_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions of rating activity, with the pause before each."""
    return activity.rating_session_gaps(conform_ratings(spark, data_dir))


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who began to rate in a month, how many still rate in each later one."""
    return activity.rater_retention(ingest.conform_ratings(_rating_rows(spark, data_dir)))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines per rating value, off-scale values flagged."""
    return activity.rating_histogram(conform_ratings(spark, data_dir))


def duplicate_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating keys sent on several lines, plain repeats told from re-ratings."""
    return activity.duplicate_rating_lines(conform_ratings(spark, data_dir))


def relisted_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids listed on several lines of the file, with first and last titles."""
    good, _ = ingest.ingest_movie_rows(_movie_rows(spark, data_dir))
    return activity.relisted_movies(good)


def movie_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retitled, unchanged and unlisted ids between the store and the file."""
    keyed = ingest.movie_lines_with_keys(_movie_rows(spark, data_dir))
    return activity.movie_changes(keyed, read_input(spark, data_dir, "movies_prev"))


def shared_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys produced by more than one movie id."""
    return activity.shared_lookup_keys(ingest.movie_lines_with_keys(_movie_rows(spark, data_dir)))


def enrich_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid movie line with the cleaned metadata of its saved response."""
    keyed = ingest.movie_lines_with_keys(_movie_rows(spark, data_dir))
    enriched = lookups.enrich_lines(keyed, _responses(spark, data_dir))
    return enriched.select(
        "line_no", "movie_id", "title", "year", "lookup_key",
        "imdb_id", "director", "plot", "box_office", "released", "runtime_minutes",
    )


def imdb_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """IMDb ids that saved responses give to several movies of the file."""
    return activity.imdb_collisions(enrich_movies(spark, data_dir))


def stale_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved responses whose key no current movie line produces."""
    produced = ingest.movie_lines_with_keys(_movie_rows(spark, data_dir)).select("lookup_key").distinct()
    statuses = lookups.with_status(_responses(spark, data_dir)).select("lookup_key", "status")
    return statuses.join(produced, "lookup_key", "left_anti")


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie lines and lookup keys per status of their saved response."""
    keyed = ingest.movie_lines_with_keys(_movie_rows(spark, data_dir))
    return lookups.lookup_coverage(keyed, _responses(spark, data_dir))


# DuckDB SQL stating what the jobs above return (tables as views by name).

INGEST_MOVIE_ROWS_SQL = """
SELECT movieId AS movie_id, title AS raw_title, genres, line_no
FROM (SELECT DISTINCT * FROM movie_rows) d
WHERE movieId IS NOT NULL AND title IS NOT NULL
"""

INGEST_RATING_ROWS_SQL = with_ctes(CONFORMED_CTE) + """
SELECT user_id, movie_id, rating, "timestamp", line_no, received_at FROM conformed
"""

INGEST_LOOKUP_CACHE_SQL = with_ctes(RESPONSES_CTE) + f"""
SELECT lookup_key, status,
       {field_sql('payload', 'Response')} AS response,
       CASE WHEN status = 'not_found' THEN {field_sql('payload', 'Error')} END AS error,
       {field_sql('payload', 'imdbID')} AS imdb_id,
       {field_sql('payload', 'Title')} AS title_field,
       {field_sql('payload', 'Director')} AS director,
       {field_sql('payload', 'Plot')} AS plot,
       {field_sql('payload', 'BoxOffice')} AS box_office,
       {field_sql('payload', 'Released')} AS released_text,
       {field_sql('payload', 'Runtime')} AS runtime_text
FROM responses
"""

CONFORM_RATINGS_SQL = with_ctes(CONFORMED_CTE) + """
SELECT line_no, user_id, movie_id, rating, "timestamp" FROM conformed
"""

FIRST_N_MOVIES_SQL = """
SELECT DISTINCT line_no, movieId, title, genres FROM movie_rows ORDER BY line_no LIMIT 100
"""

SPLIT_TITLE_YEAR_SQL = f"""
SELECT line_no, {title_sql('title')} AS title, {year_sql('title')} AS year
FROM (SELECT DISTINCT * FROM movie_rows) d WHERE title IS NOT NULL
"""

LOOKUP_KEYS_SQL = f"""
SELECT line_no, {key_sql(title_sql('title'), year_sql('title'))} AS lookup_key
FROM (SELECT DISTINCT * FROM movie_rows) d WHERE title IS NOT NULL
"""

EXPLODE_GENRES_SQL = with_ctes(MOVIE_LINES_CTE) + """
SELECT line_no, movie_id, CAST(position AS INTEGER) AS position, genre FROM (
  SELECT line_no, movie_id, unnest(parts) AS genre, generate_subscripts(parts, 1) - 1 AS position
  FROM (SELECT line_no, movie_id, string_split(genres, '|') AS parts FROM movie_lines WHERE genres IS NOT NULL) s
) t
WHERE genre <> '' AND genre <> '(no genres listed)'
"""

EXTRACT_METADATA_SQL = with_ctes(RESPONSES_CTE) + """
SELECT * FROM metadata
"""

PARSE_RUNTIME_SQL = f"""
SELECT lookup_key, runtime_text, {runtime_sql('runtime_text')} AS runtime_minutes
FROM (SELECT lookup_key, {field_sql('payload', 'Runtime')} AS runtime_text FROM lookup_cache) s
WHERE runtime_text IS NOT NULL
"""

PARSE_RELEASE_DATE_SQL = f"""
SELECT lookup_key, released_text, {release_sql('released_text')} AS released
FROM (SELECT lookup_key, {field_sql('payload', 'Released')} AS released_text FROM lookup_cache) s
WHERE released_text IS NOT NULL
"""

CLASSIFY_RESPONSES_SQL = with_ctes(RESPONSES_CTE) + """
SELECT s.status, count(r.lookup_key) AS responses
FROM (VALUES ('ok'), ('skipped'), ('blocked'), ('not_found'), ('error')) s(status)
LEFT JOIN responses r ON r.status = s.status
GROUP BY s.status
"""

KNOWN_IDS_CTE = """
known AS (
  SELECT coalesce(st.id, fl.id) AS id, st.id IS NOT NULL AS in_store, fl.id IS NOT NULL AS in_file
  FROM (SELECT DISTINCT id FROM movies_prev WHERE id IS NOT NULL) st
  FULL OUTER JOIN (SELECT DISTINCT movieId AS id FROM movie_rows WHERE movieId IS NOT NULL AND title IS NOT NULL) fl
  ON st.id = fl.id
)"""

KNOWN_MOVIE_IDS_SQL = with_ctes(KNOWN_IDS_CTE) + """
SELECT id, in_store, in_file FROM known
"""

ORPHAN_RATINGS_SQL = with_ctes(CONFORMED_CTE, KNOWN_IDS_CTE) + """
SELECT movie_id, count(*) AS lines, count(DISTINCT user_id) AS users
FROM conformed c WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.id = c.movie_id)
GROUP BY movie_id
"""

MONTHLY_RATINGS_SQL = with_ctes(CONFORMED_CTE) + """
SELECT CAST(date_trunc('month', epoch_ms("timestamp" * 1000)) AS DATE) AS month,
       count(*) AS lines, count(DISTINCT user_id) AS users, avg(rating) AS avg_rating
FROM conformed WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

MOST_ACTIVE_USERS_SQL = with_ctes(CONFORMED_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, user_id) AS INTEGER) AS rank, user_id, lines
FROM (SELECT user_id, count(*) AS lines FROM conformed GROUP BY user_id) u
ORDER BY lines DESC, user_id LIMIT 100
"""

USER_RATING_PROFILE_SQL = with_ctes(CONFORMED_CTE) + """
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies, avg(rating) AS avg_rating,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM conformed GROUP BY user_id
"""

RATING_HISTOGRAM_SQL = with_ctes(CONFORMED_CTE) + """
SELECT rating, count(*) AS lines,
       rating >= 0.5 AND rating <= 5.0 AND floor(rating * 2) = rating * 2 AS in_range
FROM conformed GROUP BY rating
"""

DUPLICATE_RATING_LINES_SQL = with_ctes(CONFORMED_CTE) + """
SELECT user_id, movie_id, "timestamp", count(*) AS lines, count(DISTINCT rating) AS ratings,
       arg_min(rating, line_no) AS kept_rating, count(DISTINCT rating) > 1 AS conflict
FROM conformed WHERE "timestamp" IS NOT NULL
GROUP BY user_id, movie_id, "timestamp" HAVING count(*) >= 2
"""

RELISTED_MOVIES_SQL = with_ctes(MOVIE_LINES_CTE) + """
SELECT movie_id, count(*) AS lines, count(DISTINCT raw_title) AS titles,
       arg_min(raw_title, line_no) AS first_title, arg_max(raw_title, line_no) AS last_title
FROM movie_lines GROUP BY movie_id HAVING count(*) >= 2
"""

MOVIE_CHANGES_SQL = with_ctes(MOVIE_LINES_CTE) + """,
latest AS (
  SELECT movie_id AS id, arg_max({'t': title, 'y': year}, line_no) AS f FROM movie_lines GROUP BY movie_id
)
SELECT coalesce(s.id, l.id) AS id,
       CASE WHEN s.id IS NULL THEN 'new' WHEN l.id IS NULL THEN 'unlisted'
            WHEN s.title IS DISTINCT FROM l.f.t OR s.year IS DISTINCT FROM l.f.y THEN 'retitled'
            ELSE 'unchanged' END AS change,
       s.title AS old_title, l.f.t AS new_title, s.year AS old_year, l.f.y AS new_year
FROM movies_prev s FULL OUTER JOIN latest l ON s.id = l.id
"""

SHARED_LOOKUP_KEYS_SQL = with_ctes(MOVIE_LINES_CTE) + """
SELECT lookup_key, count(DISTINCT movie_id) AS movies, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM keyed_lines GROUP BY lookup_key HAVING count(DISTINCT movie_id) >= 2
"""

ENRICH_MOVIES_SQL = with_ctes(MOVIE_LINES_CTE, RESPONSES_CTE) + """
SELECT k.line_no, k.movie_id, k.title, k.year, k.lookup_key,
       m.imdb_id, m.director, m.plot, m.box_office, m.released, m.runtime_minutes
FROM keyed_lines k LEFT JOIN metadata m ON m.lookup_key = k.lookup_key
"""

IMDB_COLLISIONS_SQL = with_ctes(MOVIE_LINES_CTE, RESPONSES_CTE) + """
SELECT m.imdb_id, count(DISTINCT k.movie_id) AS claimants, arg_min(k.movie_id, k.line_no) AS first_movie
FROM keyed_lines k JOIN metadata m ON m.lookup_key = k.lookup_key
WHERE m.imdb_id IS NOT NULL
GROUP BY m.imdb_id HAVING count(DISTINCT k.movie_id) >= 2
"""

STALE_CACHE_ENTRIES_SQL = with_ctes(MOVIE_LINES_CTE, RESPONSES_CTE) + """
SELECT r.lookup_key, r.status FROM responses r
WHERE NOT EXISTS (SELECT 1 FROM keyed_lines k WHERE k.lookup_key = r.lookup_key)
"""

LOOKUP_COVERAGE_SQL = with_ctes(MOVIE_LINES_CTE, RESPONSES_CTE) + """
SELECT s.status, count(l.lookup_key) AS lines, count(DISTINCT l.lookup_key) AS keys
FROM (VALUES ('ok'), ('not_found'), ('skipped'), ('blocked'), ('error'), ('missing')) s(status)
LEFT JOIN (
  SELECT k.lookup_key, coalesce(r.status, 'missing') AS status
  FROM keyed_lines k LEFT JOIN responses r ON r.lookup_key = k.lookup_key
) l ON l.status = s.status
GROUP BY s.status
"""

RATING_SESSION_GAPS_SQL = with_ctes(CONFORMED_CTE) + """
SELECT user_id, session, min("timestamp") AS started, max("timestamp") AS ended, count(*) AS ratings,
       CASE WHEN session > 1 THEN max(since) END AS gap_seconds
FROM (
  SELECT *, CAST(sum(CASE WHEN since IS NULL OR since > 86400 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY "timestamp", rn ROWS UNBOUNDED PRECEDING) AS BIGINT) AS session
  FROM (
    SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", rn) AS since
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp") AS rn
          FROM conformed WHERE "timestamp" IS NOT NULL)
  )
)
GROUP BY user_id, session
"""

RATER_RETENTION_SQL = with_ctes(CONFORMED_CTE) + """,
active AS (
  SELECT DISTINCT user_id, date_trunc('month', make_timestamp("timestamp" * 1000000)) AS month FROM conformed WHERE "timestamp" IS NOT NULL
),
started AS (SELECT user_id, min(month) AS started FROM active GROUP BY user_id),
sizes AS (SELECT started, count(*) AS users FROM started GROUP BY started)
SELECT CAST(s.started AS DATE) AS started, CAST(date_diff('month', s.started, a.month) AS INTEGER) AS months, z.users, count(*) AS active,
       count(*) / z.users AS share
FROM active a JOIN started s ON s.user_id = a.user_id JOIN sizes z ON z.started = s.started
GROUP BY s.started, a.month, z.users
"""
