"""Integrity and run audits as small metric tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metric_rows(metrics: list[tuple[str, DataFrame]], name_col: str = "metric", value_col: str = "value") -> DataFrame:
    """Union one-row, one-column count tables into ``(name, value)`` rows."""
    parts = [df.select(F.lit(name).alias(name_col), F.col(df.columns[0]).cast("long").alias(value_col)) for name, df in metrics]
    return reduce(DataFrame.unionByName, parts)


def count_where(df: DataFrame, cond: Column) -> DataFrame:
    return df.agg(F.count_if(cond).alias("n"))


def rows_in_repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key (all parts non-null) occurs more than once."""
    non_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    per = df.filter(non_null).groupBy(*keys).agg(F.count("*").alias("c"))
    return per.agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("n"))


def dangling(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``fk`` has no ``pk`` in ``parent``."""
    keys = parent.select(F.col(pk).alias(fk)).filter(F.col(fk).isNotNull())
    return child.filter(F.col(fk).isNotNull()).join(keys, fk, "left_anti").agg(F.count("*").alias("n"))


def check_constraints(movies: DataFrame, genres: DataFrame, movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Violations of each key, unique, not-null and foreign-key rule of the stored tables."""
    checks = [
        ("movies_id_dup", rows_in_repeated_keys(movies, ["id"])),
        ("movies_title_null", count_where(movies, F.col("title").isNull())),
        ("movies_imdb_dup", rows_in_repeated_keys(movies, ["imdb_id"])),
        ("genres_name_dup", rows_in_repeated_keys(genres, ["name"])),
        ("genres_name_null", count_where(genres, F.col("name").isNull())),
        ("movie_genres_pair_dup", rows_in_repeated_keys(movie_genres, ["movie_id", "genre_id"])),
        ("movie_genres_movie_fk", dangling(movie_genres, "movie_id", movies, "id")),
        ("movie_genres_genre_fk", dangling(movie_genres, "genre_id", genres, "id")),
        ("ratings_key_dup", rows_in_repeated_keys(ratings, ["user_id", "movie_id", "timestamp"])),
        ("ratings_rating_null", count_where(ratings, F.col("rating").isNull() | F.isnan("rating"))),
        ("ratings_movie_fk", dangling(ratings, "movie_id", movies, "id")),
    ]
    return metric_rows(checks, "check_name", "violations")


def stacked(df: DataFrame, columns: list[str], name_col: str = "metric", value_col: str = "value") -> DataFrame:
    """One row per column of a one-row aggregate: (column name, value)."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) AS ({name_col}, {value_col})")
