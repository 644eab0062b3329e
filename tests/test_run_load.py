"""End-to-end load: catalog answers, both phases, and a repeated load."""

from __future__ import annotations

from cinelake.operators import audit
from cinelake.plans import load as L
from cinelake.sources.tables import read_input, read_tables, write_tables


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_repeated_load_changes_only_null_timestamp_ratings(spark, sf0001):
    stored = L.StoredTables.previous(spark, sf0001)
    movie_rows = read_input(spark, sf0001, "movie_rows")
    rating_rows = read_input(spark, sf0001, "rating_rows")
    responses = read_input(spark, sf0001, "lookup_cache")
    catalog = read_input(spark, sf0001, "title_catalog")

    first = L.run_load(spark, stored, movie_rows, rating_rows, responses, catalog)
    once = L.reopen(spark, first, stored.ratings)
    second = L.run_load(spark, once, movie_rows, rating_rows, spark.read.parquet(first.responses), catalog)
    twice = L.reopen(spark, second, once.ratings)

    cols = ["id", "title", "year", "imdb_id", "director", "plot", "box_office", "released", "runtime_minutes", "created_at"]
    assert _rows(twice.movies, cols) == _rows(once.movies, cols)
    assert _rows(twice.genres, ["id", "name"]) == _rows(once.genres, ["id", "name"])
    assert _rows(twice.movie_genres, ["movie_id", "genre_id"]) == _rows(once.movie_genres, ["movie_id", "genre_id"])
    added_again = spark.read.parquet(second.ratings_added)
    assert added_again.filter("timestamp IS NOT NULL").count() == 0
    assert added_again.count() == spark.read.parquet(first.ratings_added).filter("timestamp IS NULL").count()

    checks = {r.check_name: r.violations for r in audit.check_constraints(
        once.movies, once.genres, once.movie_genres, once.ratings).collect()}
    for name in ["movies_id_dup", "movies_imdb_dup", "genres_name_dup", "movie_genres_pair_dup",
                 "movie_genres_movie_fk", "movie_genres_genre_fk", "ratings_movie_fk"]:
        assert checks[name] == 0, name


def test_null_safe_load_is_idempotent(spark, sf0001):
    stored = L.StoredTables.previous(spark, sf0001)
    args = (read_input(spark, sf0001, "movie_rows"), read_input(spark, sf0001, "rating_rows"),
            read_input(spark, sf0001, "lookup_cache"))
    once = L.reopen(spark, L.run_load(spark, stored, *args, null_safe=True), stored.ratings)
    second = L.run_load(spark, once, *args, null_safe=True)
    assert spark.read.parquet(second.ratings_added).count() == 0


def test_tables_round_trip_through_locations(spark, sf0001):
    stored = L.StoredTables.previous(spark, sf0001)
    locations = write_tables({"movies": stored.movies, "ratings": stored.ratings}, spark)
    back = read_tables(spark, locations)
    assert back["movies"].count() == stored.movies.count()
    assert back["genres"].count() == 0 and back["responses"].count() == 0
