"""The load: raw movie and rating files into the stored tables.

The movie phase cleans titles, attaches saved provider metadata, settles
IMDb id claims, upserts movies by id and merges genres and links. The rating
phase keeps ratings of known movies and inserts each new
(user, movie, timestamp) once. Every output table goes to a new location, so
a run never overwrites what it reads and a stopped run can simply be rerun
on the tables it left.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.operators import audit, ingest, lookups, merge
from cinelake.plans.sqlparts import CONFORMED_CTE, MOVIE_LINES_CTE, RESPONSES_CTE, with_ctes
from cinelake.session import checkpoint_root
from cinelake.sources.tables import read_input, write_and_reopen, write_new


@dataclass
class StoredTables:
    """The four stored tables as one state."""

    movies: DataFrame
    genres: DataFrame
    movie_genres: DataFrame
    ratings: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> "StoredTables":
        """The tables before a first load."""
        return cls(*(spark.createDataFrame([], schema) for schema in schemas.STORED_TABLES.values()))

    @classmethod
    def previous(cls, spark: SparkSession, data_dir: str) -> "StoredTables":
        """The tables an earlier load left in ``data_dir``."""
        return cls(
            read_input(spark, data_dir, "movies_prev"),
            read_input(spark, data_dir, "genres_prev"),
            read_input(spark, data_dir, "movie_genres_prev"),
            read_input(spark, data_dir, "ratings_prev"),
        )


@dataclass
class MoviePhase:
    movies: DataFrame
    genres: DataFrame
    movie_genres: DataFrame
    lines: DataFrame  # valid keyed lines the phase applied
    quarantine: DataFrame  # lines lacking id or title, with a reason


def movie_phase(
    movie_rows: DataFrame,
    responses: DataFrame,
    stored: StoredTables,
    limit: int | None = None,
    loaded_at: datetime | None = None,
) -> MoviePhase:
    """Plan the movie phase of a load (nothing is written here).

    With ``limit`` only the first ``limit`` distinct lines of the file are
    loaded (invalid ones among them are skipped, not replaced).
    """
    rows = ingest.first_n_movies(movie_rows, limit) if limit else movie_rows
    # The keyed lines feed enrichment, claims, genres and links: materialise
    # them once instead of repeating the de-duplication and title parsing.
    checkpoint_root(movie_rows.sparkSession)
    lines = ingest.movie_lines_with_keys(rows).checkpoint()
    quarantine = ingest.distinct_lines(rows).withColumn("reason", ingest.movie_line_problem()).filter(
        F.col("reason").isNotNull()
    )
    # Both the claims and the movies read the answers, which are costly to parse.
    enriched = lookups.enrich_lines(lines, responses).checkpoint()
    settled = merge.resolve_unique_imdb(enriched, stored.movies)
    movies = merge.upsert_movies(stored.movies, settled, loaded_at)
    exploded = ingest.explode_genres(lines)
    genres = merge.merge_genres(stored.genres, exploded)
    links = merge.merge_movie_genres(stored.movie_genres, merge.genre_links(exploded, genres))
    return MoviePhase(movies, genres, links, lines, quarantine)


def known_ids(stored_movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Ids ratings may refer to: stored movies plus the lines just loaded. Ids may repeat.

    They serve semi- and anti-joins, where repeats do no harm and a grouping
    would keep Spark from splitting a heavily rated movie.
    """
    return stored_movies.select("id").unionByName(lines.select(F.col("movie_id").alias("id")))


#: Why a storable line is not used.
UNKNOWN_MOVIE = "unknown movie"


@dataclass
class RatingPhase:
    lines: DataFrame  # every line once, with the reason why it is not used, if any
    used: DataFrame  # storable lines of known movies
    added: DataFrame  # rows to append to the stored ratings


def rating_phase(rating_rows: DataFrame, known: DataFrame, stored_ratings: DataFrame, null_safe: bool = False) -> RatingPhase:
    """Judge rating lines against the ids in ``known``, and plan what to add to the stored ratings.

    The lines are de-duplicated, judged and written once; what is added,
    rejected and counted is read from there. The known ids are written first, so
    that Spark can split a heavily rated movie in the join.
    """
    spark = rating_rows.sparkSession
    ids = known.select(F.col("id").alias("movieId")).where("movieId is not null").distinct()
    ids = write_and_reopen(ids, spark, "known-movies", ids.schema).withColumn("known", F.lit(True))
    lines = ingest.distinct_lines(rating_rows.withColumn("reason", ingest.rating_line_problem())).join(ids, "movieId", "left")
    lines = lines.withColumn("reason", F.coalesce("reason", F.when(F.col("known").isNull(), UNKNOWN_MOVIE)))
    lines = lines.select(*schemas.RATING_ROWS.fieldNames(), "reason")
    lines = write_and_reopen(lines, spark, "rating-lines", lines.schema)
    used = lines.where("reason is null").select(
        "line_no", F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating", "timestamp"
    )
    return RatingPhase(lines, used, merge.new_ratings(stored_ratings, used, null_safe))


@dataclass
class LoadResult:
    movies: str
    genres: str
    movie_genres: str
    ratings_added: str | None
    responses: str
    skipped: str  # movie lines that cannot be loaded, with a reason


def write_movie_phase(spark: SparkSession, phase: MoviePhase, responses: DataFrame, folder: str | None = None) -> LoadResult:
    """Write the movie phase's tables, its quarantine and the responses it used; the tables under ``folder`` if given."""
    result = LoadResult(
        skipped=write_new(phase.quarantine, spark, "quarantine-movie-lines"),
        movies=write_new(phase.movies, spark, "movies", folder),
        genres=write_new(phase.genres, spark, "genres", folder),
        movie_genres=write_new(phase.movie_genres, spark, "movie_genres", folder),
        ratings_added=None,
        responses=write_new(responses, spark, "responses", folder),
    )
    skipped = spark.read.schema(phase.quarantine.schema).parquet(result.skipped)
    write_new(skipped.groupBy("reason").count(), spark, "skipped-movie-lines")
    return result


def write_rejected(spark: SparkSession, phase: RatingPhase) -> None:
    """Write the unusable rating lines, and how many lines an unknown movie cost."""
    unknown = F.col("reason") == UNKNOWN_MOVIE
    write_new(phase.lines.where(F.col("reason").isNotNull() & ~unknown), spark, "quarantine-rating-lines")
    write_new(phase.lines.agg(F.count_if(unknown).alias("dropped_rating_lines")), spark, "dropped-rating-lines")


def run_load(
    spark: SparkSession,
    stored: StoredTables,
    movie_rows: DataFrame,
    rating_rows: DataFrame,
    responses: DataFrame,
    catalog: DataFrame | None = None,
    limit: int | None = None,
    null_safe: bool = False,
    loaded_at: datetime | None = None,
    folder: str | None = None,
) -> LoadResult:
    """A full (or, with ``limit``, partial) load from raw lines into new table locations, under ``folder`` if given.

    With a ``catalog``, lookups still pending are first answered from it and
    merged into the responses, as a live run would, and how many were open,
    answered and missed is written; without one only the saved responses are used. The movie phase is written before the rating
    phase starts, so a stopped run can be resumed by calling this again on
    the tables it wrote. The counts of ``load_audit`` are written next to them.
    Returns the written locations.
    """
    ingest.check_limit(limit)
    if catalog is not None:
        rows = ingest.first_n_movies(movie_rows, limit) if limit else movie_rows
        pending = lookups.pending_lookups(ingest.movie_lines_with_keys(rows), responses)
        matches = lookups.match_catalog(pending, catalog)
        matches = write_and_reopen(matches, spark, "catalog-answers", matches.schema)
        answered = F.count_if(F.col("tier") > 0)
        write_new(matches.agg(F.count("*").alias("open"), answered.alias("answered"), (F.count("*") - answered).alias("missed")), spark, "lookup-counts")
        fresh = lookups.fresh_responses(matches)
        responses = write_and_reopen(lookups.merge_responses(responses, fresh), spark, "responses", schemas.RESPONSES)
    phase = movie_phase(movie_rows, responses, stored, limit, loaded_at)
    result = write_movie_phase(spark, phase, responses, folder)
    rp = rating_phase(rating_rows, known_ids(stored.movies, phase.lines), stored.ratings, null_safe)
    write_rejected(spark, rp)
    result.ratings_added = write_new(rp.added, spark, "ratings-added", folder)
    skipped = spark.read.schema(phase.quarantine.schema).parquet(result.skipped)
    added = spark.read.schema(schemas.RATINGS).parquet(result.ratings_added)
    write_new(load_counts(stored, phase.lines, skipped, rp.lines, added), spark, "load-audit")
    return result


def reopen(spark: SparkSession, result: LoadResult, previous_ratings: DataFrame) -> StoredTables:
    """The stored tables a load left: its written tables, ratings with the added rows appended."""
    added = spark.read.schema(schemas.RATINGS).parquet(result.ratings_added)
    return StoredTables(
        spark.read.schema(schemas.MOVIES).parquet(result.movies),
        spark.read.schema(schemas.GENRES).parquet(result.genres),
        spark.read.schema(schemas.MOVIE_GENRES).parquet(result.movie_genres),
        previous_ratings.select(*schemas.RATING_COLUMNS).unionByName(added),
    )


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load of the movie file into the stored movies of ``data_dir``.

    Writes movies, genres, movie_genres and the responses used to new
    locations and returns the written movies table.
    """
    stored = StoredTables.previous(spark, data_dir)
    responses = read_input(spark, data_dir, "lookup_cache")
    phase = movie_phase(read_input(spark, data_dir, "movie_rows"), responses, stored)
    result = write_movie_phase(spark, phase, responses)
    return spark.read.schema(schemas.MOVIES).parquet(result.movies)


def _append_added(spark: SparkSession, stored: DataFrame, phase: RatingPhase) -> DataFrame:
    """Write only the added rows and return the stored table with them appended."""
    write_rejected(spark, phase)
    added = write_and_reopen(phase.added, spark, "ratings-added", schemas.RATINGS)
    return stored.select(*schemas.RATING_COLUMNS).unionByName(added)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load of the rating file into the stored ratings of ``data_dir``."""
    stored = StoredTables.previous(spark, data_dir)
    lines = ingest.movie_lines_with_keys(read_input(spark, data_dir, "movie_rows"))
    phase = rating_phase(read_input(spark, data_dir, "rating_rows"), known_ids(stored.movies, lines), stored.ratings)
    return _append_added(spark, stored.ratings, phase)


def load_first_movies(spark: SparkSession, data_dir: str, n: int | None = 1000) -> DataFrame:
    """Limited load: the first ``n`` movie lines, and the rating lines of known movies.

    The movie phase of those lines is written as in ``load_movies``; the
    rating lines of movies neither stored nor among them are dropped and
    counted (written to the work folder as a one-row table).
    """
    ingest.check_limit(n)
    stored = StoredTables.previous(spark, data_dir)
    responses = read_input(spark, data_dir, "lookup_cache")
    phase = movie_phase(read_input(spark, data_dir, "movie_rows"), responses, stored, limit=n)
    write_movie_phase(spark, phase, responses)
    rp = rating_phase(read_input(spark, data_dir, "rating_rows"), known_ids(stored.movies, phase.lines), stored.ratings)
    write_rejected(spark, rp)
    return rp.used.select("line_no", "user_id", "movie_id", "rating", "timestamp")


def restart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun a load that stopped between its movie and rating phases.

    The interrupted state is the movie phase written over the previous
    movies with the previous ratings untouched. All its tables are there, so
    that phase is finished and the rerun goes on with the ratings; applying the
    movie lines again could grant IMDb ids that were still held the first time.
    """
    stored = StoredTables.previous(spark, data_dir)
    responses = read_input(spark, data_dir, "lookup_cache")
    first = write_movie_phase(spark, movie_phase(read_input(spark, data_dir, "movie_rows"), responses, stored), responses)
    movies = spark.read.schema(schemas.MOVIES).parquet(first.movies)
    phase = rating_phase(read_input(spark, data_dir, "rating_rows"), movies.select("id"), stored.ratings)
    return _append_added(spark, stored.ratings, phase)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of one full load: lines read, invalid, orphaned, attempted and inserted."""
    stored = StoredTables.previous(spark, data_dir)
    rows = ingest.distinct_lines(read_input(spark, data_dir, "movie_rows"))
    lines = ingest.movie_lines_with_keys(rows)
    phase = rating_phase(read_input(spark, data_dir, "rating_rows"), known_ids(stored.movies, lines), stored.ratings)
    return load_counts(stored, lines, rows.where(ingest.movie_line_problem().isNotNull()), phase.lines, phase.added)


def load_counts(stored: StoredTables, lines: DataFrame, skipped: DataFrame, rating_lines: DataFrame, added: DataFrame) -> DataFrame:
    """The counts of a load into ``stored``, from what the load made of the files.

    lines and skipped: the movie lines it used and left out; rating_lines: as in
    ``RatingPhase``; added: the ratings it added.
    """
    sides = lines.select(F.lit(False).alias("bad")).unionByName(skipped.select(F.lit(True).alias("bad")))
    movie_counts = sides.agg(F.count("*").alias("movie_lines"), F.count_if("bad").alias("movie_lines_invalid"))
    new_ids = lines.select(F.col("movie_id").alias("id")).distinct().join(stored.movies.select("id"), "id", "left_anti")
    unknown = F.coalesce(F.col("reason") == UNKNOWN_MOVIE, F.lit(False))
    rating_counts = rating_lines.agg(
        F.count("*").alias("rating_lines"),
        F.count_if(F.col("reason").isNotNull() & ~unknown).alias("rating_lines_invalid"),
        F.count_if(unknown).alias("rating_lines_orphaned"),
        F.count_if(F.col("reason").isNull()).alias("ratings_attempted"),
    )
    inserted = added.agg(F.count("*").alias("n"))
    stored_n = stored.ratings.agg(F.count("*").alias("n"))
    totals = (
        inserted.withColumn("_kind", F.lit("inserted"))
        .unionByName(stored_n.withColumn("_kind", F.lit("stored")))
        .agg(
            F.sum(F.when(F.col("_kind") == "inserted", F.col("n"))).alias("ratings_inserted"),
            F.sum("n").alias("ratings_stored_after"),
        )
    )
    parts = [
        audit.stacked(movie_counts, ["movie_lines", "movie_lines_invalid"]),
        audit.metric_rows([("movies_new", new_ids.agg(F.count("*")))]),
        audit.stacked(rating_counts, ["rating_lines", "rating_lines_invalid", "rating_lines_orphaned", "ratings_attempted"]),
        audit.stacked(totals, ["ratings_inserted", "ratings_stored_after"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the file's titles and years into the stored movies, metadata kept."""
    stored = read_input(spark, data_dir, "movies_prev")
    lines = ingest.movie_lines_with_keys(read_input(spark, data_dir, "movie_rows"))
    return merge.upsert_movies(stored, lines.select("line_no", "movie_id", "title", "year"))


def resolve_unique_imdb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which claiming line may hold each IMDb id: the stored holder, else the first claimant."""
    keyed = ingest.movie_lines_with_keys(read_input(spark, data_dir, "movie_rows"))
    enriched = lookups.enrich_lines(keyed, read_input(spark, data_dir, "lookup_cache"))
    claims = enriched.filter(F.col("imdb_id").isNotNull()).select("line_no", "movie_id", "imdb_id")
    return merge.grant_claims(claims, read_input(spark, data_dir, "movies_prev"), "line_no").select(
        "line_no", "movie_id", "imdb_id", "granted"
    )


def _exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = ingest.valid_movie_lines(read_input(spark, data_dir, "movie_rows")).withColumnRenamed("movieId", "movie_id")
    return ingest.explode_genres(lines)


def merge_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored genres plus the file's new names, numbered in first-seen order.

    The merged table is written to a new location and returned from there.
    """
    genres = merge.merge_genres(read_input(spark, data_dir, "genres_prev"), _exploded(spark, data_dir))
    return write_and_reopen(genres, spark, "genres", schemas.GENRES)


def merge_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored movie-genre links plus the file's links, each pair once.

    The merged table is written to a new location and returned from there.
    """
    exploded = _exploded(spark, data_dir)
    genres = merge.merge_genres(read_input(spark, data_dir, "genres_prev"), exploded)
    links = merge.merge_movie_genres(read_input(spark, data_dir, "movie_genres_prev"), merge.genre_links(exploded, genres))
    return write_and_reopen(links, spark, "movie_genres", schemas.MOVIE_GENRES)


def append_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings plus each rating line whose key is new; first line wins."""
    lines = ingest.conform_ratings(read_input(spark, data_dir, "rating_rows"))
    return merge.append_ratings(read_input(spark, data_dir, "ratings_prev"), lines)


def append_ratings_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``append_ratings``, with a null timestamp matching a null timestamp."""
    lines = ingest.conform_ratings(read_input(spark, data_dir, "rating_rows"))
    return merge.append_ratings(read_input(spark, data_dir, "ratings_prev"), lines, null_safe=True)


# DuckDB SQL stating what the load jobs return (tables as views by name).
KNOWN_CTE = """
known AS (
  SELECT id FROM movies_prev UNION SELECT movieId FROM movie_rows WHERE movieId IS NOT NULL AND title IS NOT NULL
)"""

RATING_LOAD_CTE = """
used AS (SELECT * FROM conformed WHERE movie_id IN (SELECT id FROM known)),
first_keyed AS (
  SELECT user_id, movie_id, "timestamp", arg_min(rating, line_no) AS rating
  FROM used WHERE "timestamp" IS NOT NULL GROUP BY user_id, movie_id, "timestamp"
),
added AS (
  SELECT user_id, movie_id, rating, "timestamp" FROM first_keyed f
  WHERE NOT EXISTS (
    SELECT 1 FROM ratings_prev r
    WHERE r.user_id = f.user_id AND r.movie_id = f.movie_id AND r."timestamp" = f."timestamp"
  )
  UNION ALL
  SELECT user_id, movie_id, rating, "timestamp" FROM used WHERE "timestamp" IS NULL
)"""

LOAD_RATINGS_SQL = with_ctes(CONFORMED_CTE, KNOWN_CTE, RATING_LOAD_CTE) + """
SELECT user_id, movie_id, rating, "timestamp" FROM ratings_prev
UNION ALL
SELECT user_id, movie_id, rating, "timestamp" FROM added
"""

# The interrupted run stored no ratings, so the rerun's ratings equal one load's.
RESTART_LOAD_SQL = LOAD_RATINGS_SQL

LOAD_FIRST_MOVIES_SQL = with_ctes(CONFORMED_CTE) + """,
first_lines AS (SELECT DISTINCT line_no, movieId, title FROM movie_rows ORDER BY line_no LIMIT 1000),
known AS (
  SELECT id FROM movies_prev UNION SELECT movieId FROM first_lines WHERE movieId IS NOT NULL AND title IS NOT NULL
)
SELECT line_no, user_id, movie_id, rating, "timestamp" FROM conformed WHERE movie_id IN (SELECT id FROM known)
"""

LOAD_AUDIT_SQL = with_ctes(CONFORMED_CTE, KNOWN_CTE, RATING_LOAD_CTE) + """,
ml AS (SELECT DISTINCT * FROM movie_rows),
rl AS (SELECT DISTINCT * FROM rating_rows)
SELECT 'movie_lines' AS metric, count(*) AS value FROM ml
UNION ALL SELECT 'movie_lines_invalid', count(*) FROM ml WHERE movieId IS NULL OR title IS NULL
UNION ALL SELECT 'movies_new', count(DISTINCT movieId) FROM ml
  WHERE movieId IS NOT NULL AND title IS NOT NULL AND movieId NOT IN (SELECT id FROM movies_prev WHERE id IS NOT NULL)
UNION ALL SELECT 'rating_lines', count(*) FROM rl
UNION ALL SELECT 'rating_lines_invalid', count(*) FROM rl
  WHERE userId IS NULL OR movieId IS NULL OR rating IS NULL OR isnan(rating)
UNION ALL SELECT 'rating_lines_orphaned', count(*) FROM conformed WHERE movie_id NOT IN (SELECT id FROM known)
UNION ALL SELECT 'ratings_attempted', count(*) FROM used
UNION ALL SELECT 'ratings_inserted', count(*) FROM added
UNION ALL SELECT 'ratings_stored_after', (SELECT count(*) FROM ratings_prev) + (SELECT count(*) FROM added)
"""

ENRICHED_CTE = """
enriched AS (
  SELECT k.line_no, k.movie_id, k.title, k.year, m.imdb_id, m.director, m.plot, m.box_office, m.released,
         m.runtime_minutes
  FROM keyed_lines k LEFT JOIN metadata m ON m.lookup_key = k.lookup_key
),
holders AS (SELECT DISTINCT imdb_id, id FROM movies_prev WHERE imdb_id IS NOT NULL),
firsts AS (
  SELECT imdb_id, arg_min(movie_id, line_no) AS first_movie FROM enriched WHERE imdb_id IS NOT NULL GROUP BY imdb_id
),
claims AS (
  SELECT e.line_no, e.movie_id, e.imdb_id,
         EXISTS (SELECT 1 FROM holders h WHERE h.imdb_id = e.imdb_id AND h.id = e.movie_id)
         OR (NOT EXISTS (SELECT 1 FROM holders h WHERE h.imdb_id = e.imdb_id) AND e.movie_id = f.first_movie)
         AS granted
  FROM enriched e JOIN firsts f ON f.imdb_id = e.imdb_id
)"""

RESOLVE_UNIQUE_IMDB_SQL = with_ctes(MOVIE_LINES_CTE, RESPONSES_CTE, ENRICHED_CTE) + """
SELECT line_no, movie_id, imdb_id, granted FROM claims
"""

_FIELDS = ["imdb_id", "director", "plot", "box_office", "released", "runtime_minutes"]

LOAD_MOVIES_SQL = with_ctes(MOVIE_LINES_CTE, RESPONSES_CTE, ENRICHED_CTE) + """,
settled AS (
  SELECT e.line_no, e.movie_id, e.title, e.year,
         CASE WHEN c.granted THEN e.imdb_id END AS imdb_id,
         e.director, e.plot, e.box_office, e.released, e.runtime_minutes
  FROM enriched e LEFT JOIN claims c ON c.line_no = e.line_no
),
collapsed AS (
  SELECT movie_id, arg_max({'t': title, 'y': year}, line_no) AS ty, """ + ", ".join(
    f"arg_max({c}, line_no) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _FIELDS
) + """
  FROM settled GROUP BY movie_id
)
SELECT coalesce(s.id, b.movie_id) AS id,
       CASE WHEN b.movie_id IS NOT NULL THEN b.ty.t ELSE s.title END AS title,
       CASE WHEN b.movie_id IS NOT NULL THEN b.ty.y ELSE s.year END AS year, """ + ", ".join(
    f"coalesce(b.{c}, s.{c}) AS {c}" for c in _FIELDS
) + """, s.created_at
FROM movies_prev s FULL OUTER JOIN collapsed b ON s.id = b.movie_id
"""

UPSERT_MOVIES_SQL = with_ctes(MOVIE_LINES_CTE) + """,
latest AS (SELECT movie_id, arg_max({'t': title, 'y': year}, line_no) AS ty FROM movie_lines GROUP BY movie_id)
SELECT coalesce(s.id, b.movie_id) AS id,
       CASE WHEN b.movie_id IS NOT NULL THEN b.ty.t ELSE s.title END AS title,
       CASE WHEN b.movie_id IS NOT NULL THEN b.ty.y ELSE s.year END AS year,
       s.imdb_id, s.director, s.plot, s.box_office, s.released, s.runtime_minutes, s.created_at
FROM movies_prev s FULL OUTER JOIN latest b ON s.id = b.movie_id
"""

EXPLODED_CTE = """
exploded AS (
  SELECT line_no, movie_id, position, genre FROM (
    SELECT line_no, movie_id, unnest(parts) AS genre, generate_subscripts(parts, 1) - 1 AS position
    FROM (SELECT line_no, movie_id, string_split(genres, '|') AS parts FROM movie_lines WHERE genres IS NOT NULL) s
  ) t WHERE genre <> '' AND genre <> '(no genres listed)'
),
merged_genres AS (
  SELECT id, name FROM genres_prev
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM genres_prev) + row_number() OVER (ORDER BY f) AS id, name
  FROM (SELECT genre AS name, min({'l': line_no, 'p': position}) AS f FROM exploded GROUP BY genre) n
  WHERE name NOT IN (SELECT name FROM genres_prev)
)"""

MERGE_GENRES_SQL = with_ctes(MOVIE_LINES_CTE, EXPLODED_CTE) + """
SELECT CAST(id AS BIGINT) AS id, name FROM merged_genres
"""

MERGE_MOVIE_GENRES_SQL = with_ctes(MOVIE_LINES_CTE, EXPLODED_CTE) + """
SELECT movie_id, genre_id FROM movie_genres_prev
UNION
SELECT e.movie_id, CAST(g.id AS BIGINT) FROM exploded e JOIN merged_genres g ON g.name = e.genre
"""

APPEND_RATINGS_SQL = with_ctes(CONFORMED_CTE) + """,
first_keyed AS (
  SELECT user_id, movie_id, "timestamp", arg_min(rating, line_no) AS rating
  FROM conformed WHERE "timestamp" IS NOT NULL GROUP BY user_id, movie_id, "timestamp"
)
SELECT user_id, movie_id, rating, "timestamp" FROM ratings_prev
UNION ALL
SELECT user_id, movie_id, rating, "timestamp" FROM first_keyed f
WHERE NOT EXISTS (
  SELECT 1 FROM ratings_prev r WHERE r.user_id = f.user_id AND r.movie_id = f.movie_id AND r."timestamp" = f."timestamp"
)
UNION ALL
SELECT user_id, movie_id, rating, "timestamp" FROM conformed WHERE "timestamp" IS NULL
"""

APPEND_RATINGS_NULL_SAFE_SQL = with_ctes(CONFORMED_CTE) + """,
first_keyed AS (
  SELECT user_id, movie_id, "timestamp", arg_min(rating, line_no) AS rating
  FROM conformed GROUP BY user_id, movie_id, "timestamp"
)
SELECT user_id, movie_id, rating, "timestamp" FROM ratings_prev
UNION ALL
SELECT user_id, movie_id, rating, "timestamp" FROM first_keyed f
WHERE NOT EXISTS (
  SELECT 1 FROM ratings_prev r
  WHERE r.user_id = f.user_id AND r.movie_id = f.movie_id AND r."timestamp" IS NOT DISTINCT FROM f."timestamp"
)
"""
