"""Typed, validated and de-duplicated lines of the raw movie and rating files.

Re-delivered chunks repeat whole rows, line number included, so a line
number identifies a line: de-duplicating on it alone is the same as
de-duplicating on every column, and hashes one column instead of all. For
the same reason a line's validity is decided before de-duplication, so
valid and quarantined lines each shuffle only their own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import text as T


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per line number (re-delivered copies dropped)."""
    return rows.dropDuplicates(["line_no"])


def movie_line_problem() -> F.Column:
    """Why a movie line cannot be loaded, or null when it can."""
    return (
        F.when(F.col("movieId").isNull() & F.col("title").isNull(), F.lit("missing movieId and title"))
        .when(F.col("movieId").isNull(), F.lit("missing movieId"))
        .when(F.col("title").isNull(), F.lit("missing title"))
    )


def valid_movie_lines(movie_rows: DataFrame) -> DataFrame:
    """Distinct movie lines that carry both an id and a title, raw columns kept."""
    return distinct_lines(movie_rows.filter(F.col("movieId").isNotNull() & F.col("title").isNotNull()))


def ingest_movie_rows(movie_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the movie file into loadable lines and quarantined ones.

    Returns ``(lines, quarantine)``: lines as ``movie_id, raw_title, genres,
    line_no``; quarantine as the raw line plus a ``reason``.
    """
    flagged = movie_rows.withColumn("reason", movie_line_problem())
    good = distinct_lines(flagged.filter(F.col("reason").isNull())).select(
        F.col("movieId").alias("movie_id"),
        F.col("title").alias("raw_title"),
        "genres",
        "line_no",
    )
    bad = distinct_lines(flagged.filter(F.col("reason").isNotNull()))
    return good, bad


def movie_lines_with_keys(movie_rows: DataFrame) -> DataFrame:
    """Valid distinct movie lines with cleaned title, year and lookup key.

    Columns: ``line_no, movie_id, raw_title, title, year, lookup_key, genres``.
    """
    lines = valid_movie_lines(movie_rows)
    return (
        lines.select(
            "line_no",
            F.col("movieId").alias("movie_id"),
            F.col("title").alias("raw_title"),
            T.clean_title(F.col("title")).alias("title"),
            T.title_year(F.col("title")).alias("year"),
            "genres",
        )
        .withColumn("lookup_key", T.lookup_key(F.col("title"), F.col("year")))
    )


def rating_line_problem() -> F.Column:
    """Why a rating line cannot be stored, or null when it can."""
    return (
        F.when(F.col("userId").isNull(), F.lit("missing userId"))
        .when(F.col("movieId").isNull(), F.lit("missing movieId"))
        .when(F.col("rating").isNull(), F.lit("missing rating"))
        .when(F.isnan(F.col("rating")), F.lit("rating is NaN"))
    )


def ingest_rating_rows(rating_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rating file into storable lines and quarantined ones.

    Returns ``(lines, quarantine)``: lines as ``user_id, movie_id, rating,
    timestamp, line_no, received_at``; quarantine as the raw line plus a
    ``reason``. Out-of-range ratings are kept; a null timestamp stays null.
    """
    flagged = rating_rows.withColumn("reason", rating_line_problem())
    good = distinct_lines(flagged.filter(F.col("reason").isNull())).select(
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        "rating",
        "timestamp",
        "line_no",
        "received_at",
    )
    bad = distinct_lines(flagged.filter(F.col("reason").isNotNull()))
    return good, bad


def conform_ratings(rating_rows: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """Storable rating lines renamed for storage.

    Columns ``line_no, user_id, movie_id, rating, timestamp`` (and
    ``received_at`` on request).
    """
    good, _ = ingest_rating_rows(rating_rows)
    cols = ["line_no", "user_id", "movie_id", "rating", "timestamp"]
    if keep_received_at:
        cols.append("received_at")
    return good.select(*cols)


def check_limit(n: int | None, what: str = "n") -> int | None:
    """Validate a row limit: None or 0 mean no limit; negative is an error."""
    if n is None:
        return None
    if n < 0:
        raise ValueError(f"{what} must not be negative, got {n}")
    return n or None


def first_n_movies(movie_rows: DataFrame, n: int | None = 100) -> DataFrame:
    """The first ``n`` distinct lines of the movie file in file order, invalid ones included."""
    limit = check_limit(n)
    lines = distinct_lines(movie_rows).select("line_no", "movieId", "title", "genres")
    if limit is None:
        return lines
    return lines.orderBy("line_no").limit(limit)


def explode_genres(lines: DataFrame) -> DataFrame:
    """One row per line and genre token, with the token's position in the list.

    ``lines`` needs ``line_no, movie_id, genres``. Empty tokens and the
    no-genre placeholder are dropped; positions still count them.
    """
    return (
        lines.filter(F.col("genres").isNotNull())
        .select("line_no", "movie_id", F.posexplode(T.genre_tokens(F.col("genres"))).alias("position", "genre"))
        .filter(T.is_genre_name(F.col("genre")))
        .select("line_no", "movie_id", F.col("position").cast("int").alias("position"), "genre")
    )
