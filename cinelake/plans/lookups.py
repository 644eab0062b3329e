"""Lookup jobs: what the provider still has to answer, answers from the title
catalog, and the response table that results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions import payload as PL
from cinelake.functions.text import WS
from cinelake.operators import ingest, lookups
from cinelake.plans.sqlparts import MOVIE_LINES_CTE, OUTER_WS_RE, RESPONSES_CTE, status_sql, with_ctes
from cinelake.sources.tables import read_input, write_and_reopen, write_new


def _keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.movie_lines_with_keys(read_input(spark, data_dir, "movie_rows"))


def pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct title-year lookups of the file with no final saved answer."""
    return lookups.pending_lookups(_keyed_lines(spark, data_dir), read_input(spark, data_dir, "lookup_cache"))


def match_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog answers to the pending lookups: tier 1 title match, tier 2 search, 0 a miss."""
    pending = pending_lookups(spark, data_dir)
    return lookups.match_catalog(pending, read_input(spark, data_dir, "title_catalog"))


def next_responses(current: DataFrame, keyed_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One lookup round: ask the catalog what is pending and merge the answers."""
    pending = lookups.pending_lookups(keyed_lines, current)
    fresh = lookups.fresh_responses(lookups.match_catalog(pending, catalog))
    return lookups.merge_responses(current, fresh)


def merge_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next response table, written to a new location and returned from there."""
    merged = next_responses(
        read_input(spark, data_dir, "lookup_cache"), _keyed_lines(spark, data_dir), read_input(spark, data_dir, "title_catalog")
    )
    return write_and_reopen(merged, spark, "responses", schemas.RESPONSES)


def retry_until_stable(
    spark: SparkSession, responses: DataFrame, keyed_lines: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, int]:
    """Repeat lookup rounds until one changes no payload; returns (table, rounds).

    A round only replaces answers that are still retryable, and a catalog
    answers a key the same way every time, so the second round at the latest
    changes nothing. Each round's table is written to a new location before
    the next round, so lineage stays short and a lost executor only repeats
    one round.
    """
    current = responses
    rounds = 0
    while True:
        rounds += 1
        nxt = write_and_reopen(next_responses(current, keyed_lines, catalog), spark, "responses", schemas.RESPONSES)
        changed = (
            nxt.alias("n")
            .join(current.alias("c"), "lookup_key", "full_outer")
            .filter(~F.col("n.payload").eqNullSafe(F.col("c.payload")))
            .limit(1)
            .count()
        )
        current = nxt
        if changed == 0:
            return current, rounds


def lookup_retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response table once repeated catalog rounds stop changing it."""
    final, _ = retry_until_stable(
        spark,
        read_input(spark, data_dir, "lookup_cache"),
        _keyed_lines(spark, data_dir),
        read_input(spark, data_dir, "title_catalog"),
    )
    return final


def rescue_missed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries for lookups that still fail after a round, by plain title and a year off by one at most.

    The response table with the answers found is written to a new location.
    """
    lines = _keyed_lines(spark, data_dir)
    catalog = read_input(spark, data_dir, "title_catalog")
    merged = next_responses(read_input(spark, data_dir, "lookup_cache"), lines, catalog)
    merged = write_and_reopen(merged, spark, "responses", schemas.RESPONSES)
    failed = lookups.with_status(merged).where("status != 'ok'").select("lookup_key")
    requests = lines.select("lookup_key", "title", "year").distinct().join(failed, "lookup_key", "left_semi")
    found = lookups.match_plain_titles(requests, catalog)
    found = write_and_reopen(found, spark, "rescued-lookups", found.schema)
    answers = found.where("payload is not null").select("lookup_key", "payload")
    retry = tuple(s for s in PL.STATUSES if s != "ok")
    write_new(lookups.merge_responses(merged, answers, retry), spark, "responses")
    return found


# DuckDB SQL stating what the lookup jobs return (tables as views by name).
PENDING_CTE = """
pending AS (
  SELECT k.lookup_key, arg_min({'t': k.title, 'y': k.year}, k.line_no) AS req, min(k.line_no) AS first_line
  FROM keyed_lines k
  WHERE NOT EXISTS (
    SELECT 1 FROM responses r WHERE r.lookup_key = k.lookup_key AND r.status IN ('ok', 'not_found')
  )
  GROUP BY k.lookup_key
)"""

PENDING_LOOKUPS_SQL = with_ctes(MOVIE_LINES_CTE, RESPONSES_CTE, PENDING_CTE) + """
SELECT lookup_key, req.t AS title, req.y AS year, first_line FROM pending
"""

MATCH_CTE = f"""
requests AS (
  SELECT lookup_key, req.t AS title, req.y AS year,
         list_filter(regexp_split_to_array(lower(req.t), '{WS}+'), lambda x: x <> '') AS tokens
  FROM pending
),
tier1 AS (
  SELECT q.lookup_key, arg_min({{'i': c.imdb_id, 'p': c.payload}}, {{'r': c.search_rank, 'i': c.imdb_id}}) AS hit
  FROM requests q JOIN title_catalog c
    ON lower(c.title) = lower(q.title) AND (q.year IS NULL OR q.year = 0 OR c.year = q.year)
  GROUP BY q.lookup_key
),
tier2 AS (
  SELECT q.lookup_key, arg_min({{'i': c.imdb_id, 'p': c.payload}}, {{'r': c.search_rank, 'i': c.imdb_id}}) AS hit
  FROM requests q JOIN title_catalog c
    ON c.type = 'movie' AND (q.year IS NULL OR q.year = 0 OR c.year = q.year)
   AND len(list_filter(q.tokens, lambda t: NOT contains(lower(c.title), t))) = 0
  WHERE q.lookup_key NOT IN (SELECT lookup_key FROM tier1)
  GROUP BY q.lookup_key
),
matches AS (
  SELECT q.lookup_key,
         CASE WHEN t1.lookup_key IS NOT NULL THEN 1 WHEN t2.lookup_key IS NOT NULL THEN 2 ELSE 0 END AS tier,
         coalesce(t1.hit, t2.hit).i AS imdb_id, coalesce(t1.hit, t2.hit).p AS payload
  FROM requests q
  LEFT JOIN tier1 t1 ON t1.lookup_key = q.lookup_key
  LEFT JOIN tier2 t2 ON t2.lookup_key = q.lookup_key
)"""

MATCH_CATALOG_SQL = with_ctes(MOVIE_LINES_CTE, RESPONSES_CTE, PENDING_CTE, MATCH_CTE) + """
SELECT lookup_key, CAST(tier AS INTEGER) AS tier, imdb_id, payload FROM matches
"""

NOT_FOUND_SQL = PL.NOT_FOUND_PAYLOAD.replace("'", "''")

MERGED_SELECT = f"""
SELECT coalesce(c.lookup_key, f.lookup_key) AS lookup_key,
       CASE WHEN c.status IN ('ok', 'not_found') THEN c.payload ELSE coalesce(f.payload, c.payload) END AS payload
FROM responses c FULL OUTER JOIN (
  SELECT lookup_key, CASE WHEN tier > 0 THEN payload ELSE '{NOT_FOUND_SQL}' END AS payload FROM matches
) f ON f.lookup_key = c.lookup_key
"""

MERGE_RESPONSES_SQL = with_ctes(MOVIE_LINES_CTE, RESPONSES_CTE, PENDING_CTE, MATCH_CTE) + MERGED_SELECT


def _plain_sql(title: str) -> str:
    cut = f"regexp_replace(lower({title}), '(?s)^(.[^(]*)\\(.*$', '\\1')"
    spaced = f"regexp_replace(regexp_replace({cut}, '{OUTER_WS_RE}', '', 'g'), '{WS}+', ' ', 'g')"
    return f"regexp_replace({spaced}, '(?s)^(.*), (the|a|an)$', '\\2 \\1')"


RESCUE_MISSED_LOOKUPS_SQL = with_ctes(MOVIE_LINES_CTE, RESPONSES_CTE, PENDING_CTE, MATCH_CTE) + f""",
merged AS ({MERGED_SELECT}),
failed AS (
  SELECT DISTINCT k.lookup_key, {_plain_sql('k.title')} AS plain, k.year
  FROM keyed_lines k JOIN merged m ON m.lookup_key = k.lookup_key WHERE {status_sql('m.payload')} <> 'ok'
),
films AS (SELECT *, {_plain_sql('title')} AS plain FROM title_catalog WHERE type = 'movie'),
best AS (
  SELECT f.lookup_key, c.imdb_id, c.title, c.year, c.payload
  FROM failed f JOIN films c ON c.plain = f.plain AND (f.year IS NULL OR abs(c.year - f.year) <= 1)
  QUALIFY row_number() OVER (
    PARTITION BY f.lookup_key ORDER BY CASE WHEN f.year IS NULL THEN 0 ELSE abs(c.year - f.year) END, c.search_rank, c.imdb_id
  ) = 1
)
SELECT f.lookup_key, b.imdb_id, b.title AS matched_title, b.year AS matched_year, b.payload
FROM failed f LEFT JOIN best b ON b.lookup_key = f.lookup_key
"""

# A static catalog answers the same way every round, so the fixed point is one merge.
LOOKUP_RETRY_ROUNDS_SQL = MERGE_RESPONSES_SQL
