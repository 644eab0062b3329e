"""Raw file sources: CSV and JSON round trips through fresh folders."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd

from cinelake.sources import files as S
from cinelake.sources.tables import read_parquet, read_stored, write_new
from cinelake import schemas


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="cinelake-src-")


def test_movie_csv_keeps_quotes_order_and_optional_genres(spark):
    folder = _tmp()
    path = os.path.join(folder, "movies.csv")
    # Titles are made up for the test; they exercise quoting and embedded commas.
    rows = pd.DataFrame(
        {
            "movieId": [1, 2, 3, 4],
            "title": ["Paper Harbor (1995)", "Long Tide, The (2001)", 'Say "Hi", Al', "Ünïcode Tale (1999)"],
            "genres": ["Drama|Comedy", "Drama", "(no genres listed)", None],
        }
    )
    rows.to_csv(path, index=False)
    got = S.scan_movies_csv(spark, path).orderBy("line_no").collect()
    assert [r.line_no for r in got] == [1, 2, 3, 4]
    assert [r.title for r in got] == list(rows["title"])
    assert got[3].genres is None

    no_genres = os.path.join(folder, "movies_no_genres.csv")
    rows[["movieId", "title"]].to_csv(no_genres, index=False)
    got = S.scan_movies_csv(spark, no_genres).collect()
    assert all(r.genres is None for r in got)


def test_movie_csv_numbers_lines_across_many_files_in_file_order(spark, sf0001):
    folder = _tmp()
    src = read_parquet(spark, f"{sf0001}/movie_rows.parquet", schemas.MOVIE_ROWS).toPandas()
    src = src.drop_duplicates("line_no").sort_values("line_no")
    parts = [src.iloc[i : i + 17] for i in range(0, len(src), 17)]
    for i, part in enumerate(parts):
        part[["movieId", "title", "genres"]].to_csv(os.path.join(folder, f"part-{i:03d}.csv"), index=False)
    got = S.scan_movies_csv(spark, folder).orderBy("line_no").toPandas()
    assert list(got["line_no"]) == list(range(1, len(src) + 1))
    assert list(got["title"].fillna("<null>")) == list(src["title"].fillna("<null>"))


def test_rating_csv_without_timestamp_column(spark):
    folder = _tmp()
    path = os.path.join(folder, "ratings.csv")
    pd.DataFrame({"userId": [1, 2, 2], "movieId": [1, 1, 3], "rating": [4.0, 3.5, "bad"]}).to_csv(path, index=False)
    got = S.scan_ratings_csv(spark, path).orderBy("line_no").collect()
    assert [r.timestamp for r in got] == [None, None, None]
    assert [r.rating for r in got] == [4.0, 3.5, None]
    assert all(r.received_at is not None for r in got)


def test_responses_json_lines_and_one_object_forms(spark):
    folder = _tmp()
    # Made-up provider answers for the test.
    cache = {
        "Paper Harbor||1995": {"Response": "True", "imdbID": "tt0000001", "Runtime": "81 min"},
        'Say "Hi", Al||None': {"Response": "False", "Error": "No API key set"},
    }
    one = os.path.join(folder, "cache.json")
    with open(one, "w", encoding="utf8") as fh:
        json.dump(cache, fh)
    got = {r.lookup_key: json.loads(r.payload) for r in S.scan_responses_json(spark, one, one_object=True).collect()}
    assert got == cache

    lines = os.path.join(folder, "cache_lines")
    S.write_responses_json(S.scan_responses_json(spark, one, one_object=True), lines)
    again = {r.lookup_key: json.loads(r.payload) for r in S.scan_responses_json(spark, lines).collect()}
    assert again == cache
    assert S.scan_responses_json(spark, os.path.join(folder, "absent.json")).count() == 0


def test_stored_table_round_trip_and_absent_table(spark, sf0001):
    movies = read_parquet(spark, f"{sf0001}/movies_prev.parquet", schemas.MOVIES)
    path = write_new(movies, spark, "movies")
    back = read_stored(spark, path, "movies")
    assert back.schema == schemas.MOVIES
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, movies.collect()))
    empty = read_stored(spark, os.path.join(_tmp(), "nothing"), "ratings")
    assert empty.count() == 0 and empty.schema == schemas.RATINGS
