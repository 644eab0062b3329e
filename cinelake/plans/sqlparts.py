"""Shared pieces of the DuckDB SQL that states what the jobs return.

The SQL reads the data folder's tables as views named like the tables. It is
an independent statement of each job's result, used by the tests to check the
Spark jobs; nothing in the jobs themselves runs it.
"""

from __future__ import annotations

from cinelake.functions import payload as P
from cinelake.functions.text import NON_WS, WS

# Title split: the same pattern the jobs use, in RE2 syntax.
TITLE_RE = rf"(?s)^(.*){WS}+\(([0-9]{{4}})\)\z"
OUTER_WS_RE = rf"^{WS}+|{WS}+\z"


def title_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{TITLE_RE}') "
        f"THEN regexp_replace(regexp_extract({col}, '{TITLE_RE}', 1), '{OUTER_WS_RE}', '', 'g') "
        f"ELSE {col} END"
    )


def year_sql(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{TITLE_RE}') THEN CAST(regexp_extract({col}, '{TITLE_RE}', 2) AS INTEGER) END"


def key_sql(title: str, year: str) -> str:
    return f"({title} || '||' || coalesce(CAST({year} AS VARCHAR), 'None'))"


def field_sql(payload: str, name: str) -> str:
    return f"json_extract_string({payload}, '$.{name}')"


def ok_sql(payload: str) -> str:
    return (
        f"(coalesce(len(json_keys({payload})), 0) > 0 AND "
        f"{field_sql(payload, 'Response')} IS DISTINCT FROM 'False')"
    )


def _any(err: str, phrases: list[str]) -> str:
    return "(" + " OR ".join(f"contains({err}, '{p}')" for p in phrases) + ")"


def status_sql(payload: str) -> str:
    err = f"lower(coalesce({field_sql(payload, 'Error')}, ''))"
    return (
        f"CASE WHEN {ok_sql(payload)} THEN 'ok' "
        f"WHEN {_any(err, P.SKIPPED_PHRASES)} THEN 'skipped' "
        f"WHEN {_any(err, P.BLOCKED_PHRASES)} THEN 'blocked' "
        f"WHEN {_any(err, P.NOT_FOUND_PHRASES)} THEN 'not_found' "
        "ELSE 'error' END"
    )


def sentinel_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IN ('', 'N/A') THEN NULL ELSE {expr} END"


def runtime_sql(expr: str) -> str:
    tok = f"regexp_extract({expr}, '^{WS}*({NON_WS}+)', 1)"
    return (
        f"CASE WHEN contains({expr}, 'min') AND regexp_matches({tok}, '^[+-]?[0-9]+$') "
        f"THEN TRY_CAST({tok} AS INTEGER) END"
    )


DMY_RE = rf"^([0-9]{{1,2}}){WS}+([A-Za-z]{{3}}){WS}+([0-9]{{4}})$"
YMD_RE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
MONTHS_SQL = "[" + ", ".join(f"'{m}'" for m in P.MONTH_ABBREVIATIONS) + "]"


def _date(y: str, m: str, d: str) -> str:
    return (
        f"CASE WHEN CAST({y} AS INTEGER) >= 1 THEN TRY_CAST(printf('%04d-%02d-%02d', "
        f"CAST({y} AS INTEGER), CAST({m} AS INTEGER), CAST({d} AS INTEGER)) AS DATE) END"
    )


def release_sql(expr: str) -> str:
    month = f"list_position({MONTHS_SQL}, lower(regexp_extract({expr}, '{DMY_RE}', 2)))"
    first = (
        f"CASE WHEN regexp_matches({expr}, '{DMY_RE}') AND coalesce({month}, 0) > 0 THEN "
        + _date(f"regexp_extract({expr}, '{DMY_RE}', 3)", month, f"regexp_extract({expr}, '{DMY_RE}', 1)")
        + " END"
    )
    second = (
        f"CASE WHEN regexp_matches({expr}, '{YMD_RE}') THEN "
        + _date(f"regexp_extract({expr}, '{YMD_RE}', 1)", f"regexp_extract({expr}, '{YMD_RE}', 2)", f"regexp_extract({expr}, '{YMD_RE}', 3)")
        + " END"
    )
    return f"CASE WHEN {expr} <> 'N/A' THEN coalesce({first}, {second}) END"


def metadata_select(payload: str) -> str:
    """The six cleaned metadata columns of a payload, as a select list."""
    return ", ".join(
        [
            f"{field_sql(payload, 'imdbID')} AS imdb_id",
            f"{sentinel_sql(field_sql(payload, 'Director'))} AS director",
            f"{sentinel_sql(field_sql(payload, 'Plot'))} AS plot",
            f"{sentinel_sql(field_sql(payload, 'BoxOffice'))} AS box_office",
            f"{release_sql(field_sql(payload, 'Released'))} AS released",
            f"{runtime_sql(field_sql(payload, 'Runtime'))} AS runtime_minutes",
        ]
    )


def micro_sum_sql(col: str) -> str:
    return f"sum(CAST(CAST({col} AS DECIMAL(20,6)) * 1000000 AS HUGEINT))"


def half_up_sql(s6: str, n: str) -> str:
    """Mean of ``n`` values summing to ``s6`` millionths, rounded half up to 3 decimals."""
    return (
        f"(CASE WHEN {s6} < 0 THEN -1 ELSE 1 END) * "
        f"CAST((abs({s6}) * 2000 + CAST({n} AS HUGEINT) * 1000000) // (CAST({n} AS HUGEINT) * 2000000) AS DOUBLE) / 1000.0"
    )


# Common table expressions.
MOVIE_LINES_CTE = f"""
movie_lines AS (
  SELECT line_no, movieId AS movie_id, title AS raw_title, genres,
         {title_sql('title')} AS title, {year_sql('title')} AS year
  FROM (SELECT DISTINCT * FROM movie_rows) d
  WHERE movieId IS NOT NULL AND title IS NOT NULL
),
keyed_lines AS (
  SELECT *, {key_sql('title', 'year')} AS lookup_key FROM movie_lines
)"""

CONFORMED_CTE = """
conformed AS (
  SELECT DISTINCT line_no, userId AS user_id, movieId AS movie_id, rating, "timestamp", received_at
  FROM rating_rows
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
)"""

RESPONSES_CTE = f"""
responses AS (
  SELECT lookup_key, payload, {status_sql('payload')} AS status FROM lookup_cache
),
metadata AS (
  SELECT lookup_key, {metadata_select('payload')} FROM lookup_cache WHERE {ok_sql('payload')}
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
