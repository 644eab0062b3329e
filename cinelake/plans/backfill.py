"""Backfill jobs: re-enrich the most-rated stored movies that lack metadata."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions import text as T
from cinelake.operators import backfill as B
from cinelake.operators import lookups, merge
from cinelake.plans.sqlparts import RESPONSES_CTE, key_sql, metadata_select, ok_sql, with_ctes
from cinelake.sources.tables import read_input, write_and_reopen, write_new

log = logging.getLogger(__name__)

BATCH = 500


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        read_input(spark, data_dir, "movies_prev"),
        read_input(spark, data_dir, "ratings_prev"),
        read_input(spark, data_dir, "lookup_cache"),
        read_input(spark, data_dir, "title_catalog"),
    )


def backfill_candidates(spark: SparkSession, data_dir: str, batch: int = BATCH) -> DataFrame:
    """The ``batch`` most-rated stored movies lacking a director or an IMDb id."""
    movies, ratings, _, _ = _inputs(spark, data_dir)
    return B.backfill_candidates(movies, ratings, batch).drop("order")


def backfill_metadata(spark: SparkSession, data_dir: str, batch: int = BATCH) -> DataFrame:
    """One backfill round; returns the whole movies table after it.

    The round's catalog answers are added to the response table, and the
    movies and responses are written to new locations, with the round's
    outcome counts next to them.
    """
    movies, ratings, responses, catalog = _inputs(spark, data_dir)
    movies_next, responses_next, outcomes = B.backfill(movies, ratings, responses, catalog, batch)
    write_new(responses_next, spark, "responses")
    write_new(B.backfill_audit(outcomes), spark, "backfill-audit")
    return write_and_reopen(movies_next, spark, "movies", schemas.MOVIES)


def backfill_audit(spark: SparkSession, data_dir: str, batch: int = BATCH) -> DataFrame:
    """Outcome counts of one backfill round: candidates, enriched, skipped, id collisions."""
    movies, ratings, responses, catalog = _inputs(spark, data_dir)
    _, _, outcomes = B.backfill(movies, ratings, responses, catalog, batch)
    return B.backfill_audit(outcomes)


def backfill_until_done(spark: SparkSession, data_dir: str, batch: int = BATCH) -> DataFrame:
    """Backfill rounds of ``batch`` untried candidates until none is left.

    Ratings never change during a backfill and a patch never empties a
    field, so the candidates of later rounds are exactly the untried rest
    of the first round's ordering, and every round settles IMDb claims in
    that same order. All rounds therefore run as one pass over the whole
    ordered candidate list, and the number of rounds it stands for is
    ceil(candidates / batch). The count is logged and written next to the
    movies table.
    """
    movies, ratings, responses, catalog = _inputs(spark, data_dir)
    movies_next, responses_next, outcomes = B.backfill(movies, ratings, responses, catalog, None)
    rounds = outcomes.agg(F.ceil(F.count("*") / F.lit(batch)).cast("long").alias("rounds"))
    write_new(rounds, spark, "backfill-rounds")
    write_new(responses_next, spark, "responses")
    log.info("backfill finished after %s rounds", rounds.first()["rounds"])
    return write_and_reopen(movies_next, spark, "movies", schemas.MOVIES)


def patch_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch every stored movie from the saved response of its own lookup key."""
    movies = read_input(spark, data_dir, "movies_prev")
    meta = lookups.extract_metadata(read_input(spark, data_dir, "lookup_cache"))
    keyed = movies.select("id", T.lookup_key(F.col("title"), F.col("year")).alias("lookup_key"))
    patches = keyed.join(meta, "lookup_key").drop("lookup_key")
    return merge.patch_movies(movies, patches, order="id")


# DuckDB SQL stating what the backfill jobs return (tables as views by name).
POOL_CTE = """
pool AS (
  SELECT m.id, m.title, m.year, c.n AS num_ratings
  FROM movies_prev m JOIN (SELECT movie_id, count(*) AS n FROM ratings_prev GROUP BY movie_id) c ON c.movie_id = m.id
  WHERE m.director IS NULL OR m.imdb_id IS NULL
)"""

BACKFILL_CANDIDATES_SQL = with_ctes(POOL_CTE) + f"""
SELECT CAST(row_number() OVER (ORDER BY num_ratings DESC, id) AS INTEGER) AS rank, id, title, year, num_ratings
FROM pool ORDER BY num_ratings DESC, id LIMIT {BATCH}
"""

_PATCH_FIELDS = ["director", "plot", "box_office", "released", "runtime_minutes"]


def _round_ctes(limit: int | None) -> str:
    """Candidates, their answers, patches and IMDb claims of a backfill over ``limit`` candidates."""
    qualify = f"QUALIFY rank <= {limit}" if limit else ""
    return with_ctes(RESPONSES_CTE, POOL_CTE) + f""",
cand AS (
  SELECT *, row_number() OVER (ORDER BY num_ratings DESC, id) AS rank FROM pool {qualify}
),
ckey AS (SELECT *, {key_sql('title', 'year')} AS lookup_key FROM cand),
saved AS (SELECT lookup_key, payload FROM responses WHERE status NOT IN ('skipped', 'blocked')),
cat AS (
  SELECT k.id, arg_min(c.payload, {{'r': c.search_rank, 'i': c.imdb_id}}) AS payload
  FROM ckey k JOIN title_catalog c
    ON c.type = 'movie' AND lower(c.title) = lower(k.title) AND (k.year IS NULL OR c.year = k.year)
  WHERE NOT EXISTS (SELECT 1 FROM saved s WHERE s.lookup_key = k.lookup_key)
  GROUP BY k.id
),
answers AS (
  SELECT k.id, k.rank, coalesce(s.payload, c.payload) AS payload
  FROM ckey k LEFT JOIN saved s ON s.lookup_key = k.lookup_key LEFT JOIN cat c ON c.id = k.id
),
cleaned AS (
  SELECT id, rank, {metadata_select('payload')}, {ok_sql('payload')} AS ok FROM answers
),
patch AS (
  SELECT id, rank,
         CASE WHEN ok AND imdb_id <> '' THEN imdb_id END AS imdb_id,
         CASE WHEN ok AND director <> '' THEN director END AS director,
         CASE WHEN ok AND plot <> '' THEN plot END AS plot,
         CASE WHEN ok AND box_office <> '' THEN box_office END AS box_office,
         CASE WHEN ok THEN released END AS released,
         CASE WHEN ok THEN runtime_minutes END AS runtime_minutes
  FROM cleaned
),
holders AS (SELECT DISTINCT imdb_id, id FROM movies_prev WHERE imdb_id IS NOT NULL),
firsts AS (SELECT imdb_id, arg_min(id, rank) AS first_movie FROM patch WHERE imdb_id IS NOT NULL GROUP BY imdb_id),
judged AS (
  SELECT p.*,
         p.imdb_id IS NOT NULL AND (
           EXISTS (SELECT 1 FROM holders h WHERE h.imdb_id = p.imdb_id AND h.id = p.id)
           OR (NOT EXISTS (SELECT 1 FROM holders h WHERE h.imdb_id = p.imdb_id) AND p.id = f.first_movie)
         ) AS granted
  FROM patch p LEFT JOIN firsts f ON f.imdb_id = p.imdb_id
)"""


def _patched_movies_sql(limit: int | None) -> str:
    return _round_ctes(limit) + """
SELECT s.id, s.title, s.year,
       coalesce(CASE WHEN j.granted THEN j.imdb_id END, s.imdb_id) AS imdb_id, """ + ", ".join(
        f"coalesce(j.{c}, s.{c}) AS {c}" for c in _PATCH_FIELDS
    ) + """, s.created_at
FROM movies_prev s LEFT JOIN judged j ON j.id = s.id
"""


BACKFILL_METADATA_SQL = _patched_movies_sql(BATCH)

BACKFILL_UNTIL_DONE_SQL = _patched_movies_sql(None)

BACKFILL_AUDIT_SQL = _round_ctes(BATCH) + """,
outcomes AS (
  SELECT CASE
           WHEN """ + " OR ".join(f"{c} IS NOT NULL" for c in _PATCH_FIELDS) + """ OR granted THEN 'enriched'
           WHEN imdb_id IS NOT NULL THEN 'collision_only'
           ELSE 'skipped' END AS outcome
  FROM judged
)
SELECT 'candidates' AS outcome, count(*) AS movies FROM outcomes
UNION ALL SELECT 'enriched', count(*) FILTER (WHERE outcome = 'enriched') FROM outcomes
UNION ALL SELECT 'skipped', count(*) FILTER (WHERE outcome = 'skipped') FROM outcomes
UNION ALL SELECT 'collision_only', count(*) FILTER (WHERE outcome = 'collision_only') FROM outcomes
"""

PATCH_MOVIES_SQL = with_ctes(RESPONSES_CTE) + f""",
patch AS (
  SELECT s.id AS id,
         CASE WHEN m.imdb_id <> '' THEN m.imdb_id END AS imdb_id,
         m.director, m.plot, m.box_office, m.released, m.runtime_minutes
  FROM movies_prev s JOIN metadata m ON m.lookup_key = {key_sql('s.title', 's.year')}
),
holders AS (SELECT DISTINCT imdb_id, id FROM movies_prev WHERE imdb_id IS NOT NULL),
firsts AS (SELECT imdb_id, min(id) AS first_movie FROM patch WHERE imdb_id IS NOT NULL GROUP BY imdb_id),
judged AS (
  SELECT p.*,
         p.imdb_id IS NOT NULL AND (
           EXISTS (SELECT 1 FROM holders h WHERE h.imdb_id = p.imdb_id AND h.id = p.id)
           OR (NOT EXISTS (SELECT 1 FROM holders h WHERE h.imdb_id = p.imdb_id) AND p.id = f.first_movie)
         ) AS granted
  FROM patch p LEFT JOIN firsts f ON f.imdb_id = p.imdb_id
)
SELECT s.id, s.title, s.year,
       coalesce(CASE WHEN j.granted THEN j.imdb_id END, s.imdb_id) AS imdb_id, """ + ", ".join(
    f"coalesce(j.{c}, s.{c}) AS {c}" for c in _PATCH_FIELDS
) + """, s.created_at
FROM movies_prev s LEFT JOIN judged j ON j.id = s.id
"""
