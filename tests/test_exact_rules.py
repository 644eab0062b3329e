"""Rules that the given tables don't exercise, on small rows made here with results written by hand."""

from __future__ import annotations

import time
from datetime import date, datetime

from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.stats import avg_half_up
from cinelake.functions.text import clean_title, title_year
from cinelake.operators import activity, history, ingest, merge, recommend
from cinelake.plans import load
from cinelake.plans.store import fingerprint
from cinelake.sources.files import scan_movies_csv
from cinelake.streaming.ratings import LINE_SCHEMA, StreamRun, read_part


def test_titles_with_line_breaks(spark):
    df = spark.createDataFrame([("A\nB (1995)",), ("A (1995)\n",)], "t string")
    got = [tuple(r) for r in df.select(clean_title(F.col("t")), title_year(F.col("t"))).collect()]
    assert got == [("A\nB", 1995), ("A (1995)\n", None)]


def test_infinite_and_huge_ratings_count_in_means(spark):
    df = spark.createDataFrame([(1, 4.0), (1, float("inf")), (2, 1e18), (2, 0.0), (3, 4.0005), (3, 4.0), (4, None)], "k int, r double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(avg_half_up(F.col("r")).alias("m")).collect()}
    assert got == {1: float("inf"), 2: 5e17, 3: 4.0, 4: None}


def test_table_fingerprint_sees_where_nulls_are(spark):
    a, b = (spark.createDataFrame([row], "a string, b string") for row in (("x", None), (None, "x")))
    assert fingerprint(a).first() != fingerprint(b).first()


def test_reading_a_stream_before_its_first_batch_leaves_the_schema_alone(spark):
    names = LINE_SCHEMA.fieldNames()
    assert read_part(spark, StreamRun.fresh(spark, "none"), "lines", LINE_SCHEMA).count() == 0
    assert LINE_SCHEMA.fieldNames() == names


def test_csv_files_with_their_own_column_orders(spark, tmp_path):
    (tmp_path / "movies (1) [a]%20.csv").write_text('movieId,title,genres\n1,"One, The (1999)",Drama\n')
    (tmp_path / "movies-2.csv").write_text("genres,movieId,title\nComedy,2,Two (2000)\n")
    (tmp_path / "movies-3.csv").write_text("title,movieId\nThree (2001),3\n")
    got = scan_movies_csv(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [(1, "One, The (1999)", "Drama", 1), (2, "Two (2000)", "Comedy", 2), (3, "Three (2001)", None, 3)]


def test_sessions_split_after_more_than_a_day(spark):
    times = [0, 86_400, 86_400, 172_801, 900_000]
    lines = spark.createDataFrame([(7, t) for t in times] + [(8, None), (9, -5)], "user_id long, timestamp long")
    got = sorted(tuple(r) for r in activity.rating_session_gaps(lines).collect())
    assert got == [(7, 1, 0, 86_400, 3, None), (7, 2, 172_801, 172_801, 1, 86_401), (7, 3, 900_000, 900_000, 1, 727_199), (9, 1, -5, -5, 1, None)]


def test_dense_ids_stand_for_large_ones(spark):
    ids = spark.createDataFrame([(3_000_000_000 + i % 50,) for i in range(200)], "user_id long").repartition(6)
    got = recommend.dense_ids(ids).collect()
    assert sorted(r["n"] for r in got) == list(range(50)) and len({r["user_id"] for r in got}) == 50


def test_many_claims_of_one_id_with_many_releases(spark):
    """Movies take the shared id in turn and leave it for one of their own; everyone else waits."""
    n = 20_000
    claims, line = [], 0
    for i in range(n):
        claims.append((line := line + 1, i, "N/A"))
        if i % 10 == 0:
            claims.append((line := line + 1, i, f"tt{i}"))
    stored = spark.createDataFrame([], schemas.MOVIES)
    held_by, holds, want = {}, {}, {}
    for at, movie, imdb_id in claims:
        want[at] = held_by.get(imdb_id, movie) == movie
        if want[at]:
            held_by.pop(holds.get(movie), None)
            held_by[imdb_id], holds[movie] = movie, imdb_id
    began = time.monotonic()
    table = spark.createDataFrame(claims, "line_no long, movie_id long, imdb_id string")
    got = {r["line_no"]: r["granted"] for r in merge.grant_claims_in_order(table, stored, "line_no", replay_up_to=0).collect()}
    assert got == want and time.monotonic() - began < 120


def test_ratings_go_to_the_title_of_their_time(spark):
    day = lambda n: date(2020, 1, n)
    # Made-up titles; the second line of 3 January counts, and the first title returns.
    lines = [(1, 7, "A", 2000, day(1)), (2, 7, "B", None, day(3)), (3, 7, "B", 2000, day(3)), (4, 7, "B", 2000, day(5)), (5, 7, "A", 2000, day(6)), (6, 8, "C", None, day(2))]
    start = 1_577_836_800  # 1 January
    ratings = [(7, 1.0, 5), (7, 3.0, start + 2 * 86_400 - 1), (7, 5.0, start + 2 * 86_400), (7, 2.0, None), (7, 4.0, 10**11), (9, 1.0, start)]
    got = history.title_history(
        spark.createDataFrame(lines, "line_no long, movie_id long, title string, year int, effective date"),
        spark.createDataFrame(ratings, "movie_id long, rating double, timestamp long"),
    )
    assert sorted(map(tuple, got.collect())) == [
        (7, 1, "A", 2000, day(1), day(3), 2, 2.0), (7, 2, "B", 2000, day(3), day(6), 1, 5.0), (7, 3, "A", 2000, day(6), None, 1, 4.0),
        (8, 1, "C", None, day(2), None, 0, None),
    ]


def test_load_counts_tell_every_kind_of_line_apart(spark):
    """One movie line and one rating line for each way in which a line can be left out."""
    movies = [(1, "Kept (2000)", None, 1), (1, "Kept (2000)", None, 1), (None, "No id", None, 2), (2, None, None, 3), (3, "New", None, 4)]
    ratings = [(5, 1, 3.0, 9), (5, 1, 4.0, 9), (5, 1, 4.0, None), (None, 1, 3.0, 9), (5, None, 3.0, 9), (5, 1, None, 9), (5, 1, float("nan"), 9), (5, 99, 3.0, 9)]
    stored = load.StoredTables.empty(spark)
    stored.movies = spark.createDataFrame([(1, "Kept", 2000, *[None] * 7)], schemas.MOVIES)
    now = datetime(2024, 1, 1)
    rating_rows = spark.createDataFrame([(*r, i, now) for i, r in enumerate(ratings)], schemas.RATING_ROWS)
    rows = spark.createDataFrame(movies, schemas.MOVIE_ROWS).dropDuplicates(["line_no"])
    lines = ingest.movie_lines_with_keys(rows)
    phase = load.rating_phase(rating_rows, load.known_ids(stored.movies, lines), stored.ratings)
    counts = load.load_counts(stored, lines, rows.where("movieId is null or title is null"), phase.lines, phase.added)
    assert {r.metric: r.value for r in counts.collect()} == {
        "movie_lines": 4, "movie_lines_invalid": 2, "movies_new": 1, "rating_lines": 8, "rating_lines_invalid": 4,
        "rating_lines_orphaned": 1, "ratings_attempted": 3, "ratings_inserted": 2, "ratings_stored_after": 2,
    }
