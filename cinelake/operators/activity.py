"""Profiles of the raw files: rating activity, duplicates, relisted movies and
lookup-key sharing, for monitoring what a load is about to receive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rating_month() -> Column:
    """First day of the UTC calendar month of the rating time."""
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(86400)).cast("int"))
    return F.trunc(day, "month")


def monthly_ratings(lines: DataFrame) -> DataFrame:
    """Per UTC calendar month of the rating time: lines, distinct users, mean rating."""
    timed = lines.filter(F.col("timestamp").isNotNull())
    return timed.groupBy(rating_month().alias("month")).agg(
        F.count("*").alias("lines"),
        F.countDistinct("user_id").alias("users"),
        F.avg("rating").alias("avg_rating"),
    )


def most_active_users(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most rating lines, ranked from 1."""
    per = lines.groupBy("user_id").agg(F.count("*").alias("lines"))
    top = per.orderBy(F.desc("lines"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("lines"), F.asc("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "lines")


def user_rating_profile(lines: DataFrame) -> DataFrame:
    """Per user: rating lines, distinct movies, mean rating, first and last rating time."""
    return lines.groupBy("user_id").agg(
        F.count("*").alias("ratings"),
        F.countDistinct("movie_id").alias("movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def rating_histogram(lines: DataFrame) -> DataFrame:
    """Lines per rating value, flagging values off the half-star scale."""
    r = F.col("rating")
    in_range = (r >= 0.5) & (r <= 5.0) & (F.floor(r * 2) == r * 2)
    return lines.groupBy("rating").agg(F.count("*").alias("lines")).withColumn("in_range", in_range)


def duplicate_rating_lines(lines: DataFrame) -> DataFrame:
    """Keys (user, movie, timestamp) sent on several lines: plain repeats or re-ratings."""
    timed = lines.filter(F.col("timestamp").isNotNull())
    per = timed.groupBy("user_id", "movie_id", "timestamp").agg(
        F.count("*").alias("lines"),
        F.countDistinct("rating").alias("ratings"),
        F.min_by("rating", "line_no").alias("kept_rating"),
    )
    return per.filter(F.col("lines") >= 2).withColumn("conflict", F.col("ratings") > 1)


def orphan_ratings(lines: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Rating lines of movies no store or movie line knows, per missing movie id."""
    orphans = lines.join(known_ids.select(F.col("id").alias("movie_id")), "movie_id", "left_anti")
    return orphans.groupBy("movie_id").agg(F.count("*").alias("lines"), F.countDistinct("user_id").alias("users"))


def relisted_movies(lines: DataFrame) -> DataFrame:
    """Movie ids on several lines of the file, with their first and last raw titles.

    ``lines`` needs ``line_no, movie_id, raw_title``.
    """
    per = lines.groupBy("movie_id").agg(
        F.count("*").alias("lines"),
        F.countDistinct("raw_title").alias("titles"),
        F.min_by("raw_title", "line_no").alias("first_title"),
        F.max_by("raw_title", "line_no").alias("last_title"),
    )
    return per.filter(F.col("lines") >= 2)


def movie_changes(keyed_lines: DataFrame, stored_movies: DataFrame) -> DataFrame:
    """Change set between the stored movies and the file's latest line per id.

    Each id is new (file only), unlisted (store only), retitled (title or
    year differ, nulls compared as values) or unchanged.
    """
    latest = keyed_lines.groupBy("movie_id").agg(F.max_by(F.struct("title", "year"), "line_no").alias("f"))
    f = latest.select(F.col("movie_id").alias("id"), F.col("f.title").alias("new_title"), F.col("f.year").alias("new_year"), F.lit(True).alias("_in_file"))
    s = stored_movies.select("id", F.col("title").alias("old_title"), F.col("year").alias("old_year"), F.lit(True).alias("_in_store"))
    j = s.join(f, "id", "full_outer")
    change = (
        F.when(F.col("_in_store").isNull(), F.lit("new"))
        .when(F.col("_in_file").isNull(), F.lit("unlisted"))
        .when(
            ~F.col("old_title").eqNullSafe(F.col("new_title")) | ~F.col("old_year").eqNullSafe(F.col("new_year")),
            F.lit("retitled"),
        )
        .otherwise(F.lit("unchanged"))
    )
    return j.select("id", change.alias("change"), "old_title", "new_title", "old_year", "new_year")


def shared_lookup_keys(keyed_lines: DataFrame) -> DataFrame:
    """Lookup keys produced by several movie ids, with the ids in ascending order."""
    ids = keyed_lines.select("lookup_key", "movie_id").distinct()
    per = ids.groupBy("lookup_key").agg(
        F.count("*").alias("movies"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids")
    )
    return per.filter(F.col("movies") >= 2)


def imdb_collisions(enriched_lines: DataFrame) -> DataFrame:
    """IMDb ids that saved responses give to several movies of the file."""
    claims = enriched_lines.filter(F.col("imdb_id").isNotNull())
    per = claims.groupBy("imdb_id").agg(
        F.countDistinct("movie_id").alias("claimants"),
        F.min_by("movie_id", "line_no").alias("first_movie"),
    )
    return per.filter(F.col("claimants") >= 2)


def rating_session_gaps(lines: DataFrame, gap: int = 86_400) -> DataFrame:
    """Each user's sessions of activity, split where more than ``gap`` seconds pass between ratings.

    Ratings are first reduced to one row per user and stretch of ``gap``
    seconds, which no session boundary can cut, so the window meets few rows
    even of a very active user. Each session is then read off its first and
    last stretch, in the order of the sorted rows, without a table of sessions.
    """
    timed = lines.filter(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
    stretches = timed.groupBy("user_id", F.floor(F.col("timestamp") / F.lit(gap)).alias("stretch")).agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count("*").alias("ratings")
    )
    by_time = Window.partitionBy("user_id").orderBy("started")
    marked = stretches.withColumns({
        "since": F.col("started") - F.lag("ended").over(by_time),
        "until": F.lead("started").over(by_time) - F.col("ended"),
        "upto": F.sum("ratings").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    opens, closes = (F.col(side).isNull() | (F.col(side) > gap) for side in ("since", "until"))
    at_end = lambda name: F.when(closes, F.col(name)).otherwise(F.lead(name).over(by_time))
    edges = marked.where(opens | closes).select(
        "user_id",
        F.sum(opens.cast("long")).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("session"),
        "started",
        at_end("ended").alias("ended"),
        (at_end("upto") - F.col("upto") + F.col("ratings")).alias("ratings"),
        F.col("since").alias("gap_seconds"),
        opens.alias("opens"),
    )
    return edges.where("opens").drop("opens")


def rater_retention(lines: DataFrame) -> DataFrame:
    """How many of the users whose first rating falls in a UTC month rate again in each later one.

    One row per start month (``started``) and number of ``months`` since then
    in which any of them rated: ``users`` who started, ``active`` ones and
    their ``share``.
    """
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(86400)).cast("int"))
    months = (F.year("day") * 12 + F.month("day")).cast("int")
    active = lines.where("timestamp is not null").select("user_id", day.alias("day")).select("user_id", months.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))  # a user's months
    cohorts = active.withColumn("start", first).groupBy("start", (F.col("month") - F.col("start")).alias("months"))
    cohorts = cohorts.agg(F.count("*").alias("active"))
    users = F.max(F.when(F.col("months") == 0, F.col("active"))).over(Window.partitionBy("start"))
    started = F.make_date(F.floor((F.col("start") - 1) / 12).cast("int"), (F.pmod(F.col("start") - 1, F.lit(12)) + 1).cast("int"), F.lit(1))
    return cohorts.withColumn("users", users).select(
        started.alias("started"), "months", "users", "active", (F.col("active") / F.col("users")).alias("share")
    )
