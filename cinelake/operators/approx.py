"""Approximate statistics over the rating lines, for dashboards over data too
large to count exactly at every refresh. Each uses counts or a mergeable
sketch that Spark combines map-side, however skewed the movies are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Base-2 logarithm of a full sketch's registers: 2.5 standard deviations stay
# inside a 5% error. Sketches of movies with few raters stay far smaller.
LOG_REGISTERS = 12


def approx_distinct_raters(lines: DataFrame) -> DataFrame:
    """Per movie: exact lines and the estimated number of distinct users."""
    return lines.groupBy("movie_id").agg(
        F.count("*").alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(LOG_REGISTERS))).alias("raters"),
    )


def approx_rating_quantiles(ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre: lines, and the median and 90th percentile rating.

    Each rating counts once in every genre linked to its movie. Ratings are
    counted per movie and value first. Only these counts meet the genres, and
    running sums over them give the percentiles without an error.
    """
    links = movie_genres.select("movie_id", "genre_id").distinct()
    named = links.join(genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")), "genre_id")
    counts = ratings.groupBy("movie_id", "rating").agg(F.count("*").alias("n"))
    values = counts.join(named, "movie_id").groupBy("genre", "rating").agg(F.sum("n").alias("n"))
    genre = Window.partitionBy("genre")
    values = values.withColumns({"upto": F.sum("n").over(genre.orderBy("rating")), "total": F.sum("n").over(genre)})
    quantile = lambda share: F.min(F.when(F.col("upto") >= F.col("total") * share, F.col("rating")))
    return values.groupBy("genre").agg(F.sum("n").alias("lines"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def approx_top_movies(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` movies with the most rating lines and their line counts.

    Per-movie counts are combined map-side before the shuffle, so the
    aggregate holds one small row per movie; with movies far fewer than
    lines that is as cheap as a sketch and its counts are exact, well inside
    any error bound.
    """
    counts = lines.groupBy("movie_id").agg(F.count("*").alias("lines"))
    return counts.orderBy(F.desc("lines"), F.asc("movie_id")).limit(k)
