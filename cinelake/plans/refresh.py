"""Whole runs: a first load from raw files, and a refresh from load to reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.operators import backfill as B
from cinelake.operators import reports as R
from cinelake.plans import load
from cinelake.plans.backfill import BATCH
from cinelake.plans.store import reports
from cinelake.sources import files
from cinelake.sources.tables import read_input, write_and_reopen, write_new


def movie_overview(stored: load.StoredTables) -> DataFrame:
    """Every stored movie with its genres by name, and the number and unrounded mean of its ratings."""
    named = stored.movie_genres.join(stored.genres.withColumnRenamed("id", "genre_id"), "genre_id")
    genres = named.groupBy(F.col("movie_id").alias("id")).agg(F.array_sort(F.collect_set("name")).alias("genres"))
    result = stored.movies.drop("created_at").join(genres, "id", "left").join(R.rating_means(stored.ratings), "id", "left")
    return result.withColumns(
        {"genres": F.coalesce("genres", F.array().cast("array<string>")), "num_ratings": F.coalesce("num_ratings", F.lit(0))}
    )


def load_raw_files(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """First load from the files ``movies*``, ``ratings*`` (CSV with headers) and ``responses*`` (JSON lines) of a folder.

    Writes the four stored tables, the responses, unusable lines with a reason
    and the number of rating lines of unknown movies, and returns the stored
    movies with their genres and ratings. ``n``: movie lines to load, by
    default all. Missing movie or rating files are an error.
    """
    movie_rows = files.scan_movies_csv(spark, f"{data_dir}/movies*")
    rating_rows = files.scan_ratings_csv(spark, f"{data_dir}/ratings*")
    responses = files.scan_response_lines(spark, f"{data_dir}/responses*")
    before = load.StoredTables.empty(spark)
    written = load.run_load(spark, before, movie_rows, rating_rows, responses, limit=n)
    return movie_overview(load.reopen(spark, written, before.ratings))


def load_with_lookups(spark: SparkSession, data_dir: str, catalog: bool = True) -> DataFrame:
    """Load the files after looking up in the catalog what has no usable saved response yet.

    Writes the stored tables, the responses with the new answers, unusable
    lines with a reason, and the counts of lookups and of dropped rating lines.
    Returns every stored movie with its genres and ratings. Without
    ``catalog`` only saved responses are used.
    """
    before = load.StoredTables.previous(spark, data_dir)
    written = load.run_load(
        spark, before, *(read_input(spark, data_dir, t) for t in ("movie_rows", "rating_rows", "lookup_cache")),
        read_input(spark, data_dir, "title_catalog") if catalog else None,
    )
    return movie_overview(load.reopen(spark, written, before.ratings))


def full_refresh(spark: SparkSession, data_dir: str, batch: int = BATCH) -> DataFrame:
    """Load the files into the stored tables, backfill ``batch`` movies, and report on the result.

    Each phase reads what the one before it wrote. The counts of the load and
    the outcomes of the backfill are written next to the tables. Returns the
    rows of the four standard reports, with their place in the report.
    """
    before = load.StoredTables.previous(spark, data_dir)
    movie_rows, rating_rows = (read_input(spark, data_dir, t) for t in ("movie_rows", "rating_rows"))
    written = load.run_load(spark, before, movie_rows, rating_rows, read_input(spark, data_dir, "lookup_cache"))
    stored = load.reopen(spark, written, before.ratings)
    responses = spark.read.schema(schemas.RESPONSES).parquet(written.responses)
    catalog = read_input(spark, data_dir, "title_catalog")
    movies, responses, outcomes = B.backfill(stored.movies, stored.ratings, responses, catalog, batch)
    write_new(responses, spark, "responses")
    write_new(B.backfill_audit(outcomes), spark, "backfill-audit")
    movies = write_and_reopen(movies, spark, "movies", schemas.MOVIES)
    return ranked_reports(
        {"movies": movies, "genres": stored.genres, "movie_genres": stored.movie_genres, "ratings": stored.ratings}
    )


def ranked_reports(tables: dict[str, DataFrame]) -> DataFrame:
    """The standard reports as one table: report, position (from 1), label, avg_rating and num."""
    # What names a row, what it counts, and the report's own order.
    forms = {
        "top_rated_movie": ("title", "num_ratings", [F.desc("avg_rating"), F.desc("num_ratings"), F.asc("id")]),
        "top_genres": ("genre", "num_ratings", [F.desc("avg_rating"), F.asc("genre")]),
        "top_director": ("director", "movie_count", [F.desc("movie_count"), F.asc("director")]),
        "ratings_by_year": ("year", "num_ratings", [F.asc_nulls_first("year")]),
    }
    parts = []
    for name, report in reports(tables).items():
        label, num, order = forms[name]
        mean = F.col("avg_rating") if "avg_rating" in report.columns else F.lit(None).cast("double")
        # A report has a few rows, or one for each year.
        position = F.row_number().over(Window.orderBy(*order))
        parts.append(report.select(
            F.lit(name).alias("report"), position.alias("position"), F.col(label).cast("string").alias("label"),
            mean.alias("avg_rating"), F.col(num).cast("long").alias("num"),
        ))
    return reduce(DataFrame.unionByName, parts)
