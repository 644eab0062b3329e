"""Titles that a movie has had over time, and the ratings given under each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.sources.tables import write_and_reopen

DAY = 86_400


def title_versions(lines: DataFrame) -> DataFrame:
    """Every title of each movie with the days from ``valid_from`` until before ``valid_to`` (null for the last).

    ``lines`` needs ``line_no, movie_id, title, year, effective`` (a date).
    Of a movie's lines that take effect on one day the last one counts. A
    version begins where title or year change; one that returns is a new one.
    """
    days = lines.groupBy("movie_id", "effective").agg(F.max_by(F.struct("title", "year"), "line_no").alias("named"))
    of_movie = Window.partitionBy("movie_id").orderBy("effective")  # a movie's own lines
    before = F.lag("named").over(of_movie)
    begins = days.withColumn("before", before).where("before is null or not named <=> before")
    return begins.select(
        "movie_id", F.row_number().over(of_movie).alias("version"), "named.title", "named.year",
        F.col("effective").alias("valid_from"), F.lead("effective").over(of_movie).alias("valid_to"),
    )


def title_history(lines: DataFrame, ratings: DataFrame) -> DataFrame:
    """``title_versions`` with the number and mean of the ratings given while each was valid.

    ``ratings`` needs ``movie_id, rating, timestamp`` (epoch seconds). Ratings
    before a movie's first title count for that one; those without a time are
    left out. All versions of a movie meet its ratings in one row, and that
    table is written first, so Spark can split a heavily rated movie.
    """
    spark = lines.sparkSession
    versions = title_versions(lines)
    versions = write_and_reopen(versions, spark, "title-versions", versions.schema)
    starts = versions.groupBy("movie_id").agg(F.collect_list(F.unix_date("valid_from").cast("long") * DAY).alias("starts"))
    starts = write_and_reopen(starts, spark, "title-starts", starts.schema)
    timed = ratings.where("timestamp is not null").select("movie_id", "rating", "timestamp").join(starts, "movie_id")
    begun = F.size(F.filter("starts", lambda start: start <= F.col("timestamp")))
    rated = timed.groupBy("movie_id", F.greatest(begun, F.lit(1)).alias("version"))
    rated = rated.agg(F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating"))
    joined = versions.join(rated, ["movie_id", "version"], "left")
    return joined.withColumn("ratings", F.coalesce("ratings", F.lit(0))).select(*versions.columns, "ratings", "avg_rating")
