"""Operator edge cases on small hand-built rows (titles and payloads are made up)."""

from __future__ import annotations

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions import payload as P
from cinelake.functions import text as T
from cinelake.operators import backfill, ingest, lookups, merge, reports

NBSP = " "


def movie_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.MOVIE_ROWS)


@pytest.mark.parametrize(
    "raw,title,year",
    [
        ("A (B) (1995)", "A (B)", 1995),
        ("A (1990) (1995)", "A (1990)", 1995),
        ("A(1995)", "A(1995)", None),
        ("A (2006–2007)", "A (2006–2007)", None),
        ("A (1995) ", "A (1995) ", None),
        ("\tA (1995)", "A", 1995),
        (f"A{NBSP}(1995)", "A", 1995),
        ("Name Harbor, The  (1987)", "Name Harbor, The", 1987),
    ],
)
def test_split_title_year(spark, raw, title, year):
    df = spark.createDataFrame([(raw,)], "t string")
    got = df.select(T.clean_title(F.col("t")).alias("title"), T.title_year(F.col("t")).alias("year")).first()
    assert (got.title, got.year) == (title, year)


def test_lookup_key_writes_none_for_missing_year(spark):
    df = spark.createDataFrame([("A", None), ("B", 2001)], "title string, year int")
    assert [r.k for r in df.select(T.lookup_key(F.col("title"), F.col("year")).alias("k")).collect()] == [
        "A||None",
        "B||2001",
    ]


@pytest.mark.parametrize(
    "text,minutes",
    [("81 min", 81), ("0 min", 0), ("1 h 30 min", 1), ("90 minutes", 90), ("90min", None),
     ("1,256 min", None), ("90.5 min", None), ("2 h", None), ("N/A", None), (None, None)],
)
def test_runtime(spark, text, minutes):
    df = spark.createDataFrame([(text,)], "r string")
    assert df.select(P.runtime_minutes(F.col("r")).alias("m")).first().m == minutes


@pytest.mark.parametrize(
    "text,expected",
    [("5 Mar 1999", date(1999, 3, 5)), ("22 NOV 1995", date(1995, 11, 22)), ("1995-1-2", date(1995, 1, 2)),
     ("07  Aug\t2018", date(2018, 8, 7)), ("31 Feb 2001", None), ("5 March 1999", None), ("1995", None),
     ("N/A", None), ("", None)],
)
def test_release_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "r string")
    assert df.select(P.release_date(F.col("r")).alias("d")).first().d == expected


def test_status_order_and_cleaning(spark):
    payloads = [
        ("a", "{}"),
        ("b", '{"Response": "False"}'),
        ("c", '{"imdbID": "N/A", "Director": "N/A", "Plot": "", "BoxOffice": "n/a"}'),
        ("d", '{"Response": "False", "Error": "fast-mode or rate-limited: skipped"}'),
        ("e", '{"Response": "False", "Error": "Request limit reached!"}'),
        ("f", '{"Response": "False", "Error": "HTTP 502"}'),
        ("g", '{"Response": "False", "Error": "Movie not found!"}'),
        ("h", '{"Response": "False", "Error": "Invalid API key!"}'),
    ]
    df = spark.createDataFrame(payloads, schemas.RESPONSES)
    status = {r.lookup_key: r.status for r in lookups.with_status(df).collect()}
    assert status == {"a": "error", "b": "error", "c": "ok", "d": "skipped", "e": "blocked", "f": "error",
                      "g": "not_found", "h": "blocked"}
    meta = {r.lookup_key: r for r in lookups.extract_metadata(df).collect()}
    assert set(meta) == {"c"}
    assert (meta["c"].imdb_id, meta["c"].director, meta["c"].plot, meta["c"].box_office) == ("N/A", None, None, "n/a")
    counts = {r.status: r.responses for r in lookups.classify_responses(df).collect()}
    assert counts == {"ok": 1, "skipped": 1, "blocked": 2, "not_found": 1, "error": 3}


def test_explode_genres_positions_and_placeholders(spark):
    lines = spark.createDataFrame(
        [(1, 10, "A||B|A"), (2, 11, "(no genres listed)"), (3, 12, None), (4, 13, "drama|Comedy ")],
        "line_no long, movie_id long, genres string",
    )
    got = sorted((r.line_no, r.position, r.genre) for r in ingest.explode_genres(lines).collect())
    assert got == [(1, 0, "A"), (1, 2, "B"), (1, 3, "A"), (4, 0, "drama"), (4, 1, "Comedy ")]


def _stored_movies(spark, rows):
    full = []
    for r in rows:
        base = {c: None for c in schemas.MOVIE_COLUMNS}
        base["created_at"] = datetime(2024, 1, 1)
        base.update(r)
        full.append(tuple(base[c] for c in schemas.MOVIE_COLUMNS))
    return spark.createDataFrame(full, schemas.MOVIES)


def test_upsert_overwrites_title_year_and_keeps_metadata(spark):
    stored = _stored_movies(spark, [{"id": 1, "title": "Old", "year": 1995, "director": "X"}])
    batch = spark.createDataFrame(
        [(5, 1, "New", None, None), (7, 2, "Fresh", 2001, "Y"), (9, 2, "Fresher", 2002, None)],
        "line_no long, movie_id long, title string, year int, director string",
    )
    got = {r.id: r for r in merge.upsert_movies(stored, batch, datetime(2025, 1, 1)).collect()}
    assert (got[1].title, got[1].year, got[1].director, got[1].created_at) == ("New", None, "X", datetime(2024, 1, 1))
    assert (got[2].title, got[2].year, got[2].director, got[2].created_at) == ("Fresher", 2002, "Y", datetime(2025, 1, 1))


def test_imdb_claims_stored_holder_then_first_claimant(spark):
    stored = _stored_movies(spark, [{"id": 1, "title": "A", "imdb_id": "tt1"}, {"id": 2, "title": "B", "imdb_id": "tt2"}])
    claims = spark.createDataFrame(
        [(1, 3, "tt9"), (2, 4, "tt9"), (3, 2, "tt1"), (4, 1, "tt1"), (5, 4, "tt9")],
        "line_no long, movie_id long, imdb_id string",
    )
    got = {r.line_no: r.granted for r in merge.grant_claims(claims, stored, "line_no").collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False}


def test_append_ratings_first_line_wins_and_null_timestamps(spark):
    stored = spark.createDataFrame([(1, 1, 3.0, 100), (1, 1, 2.0, None)], schemas.RATINGS)
    batch = spark.createDataFrame(
        [(1, 1, 1, 5.0, 100), (2, 2, 1, 4.0, 200), (3, 2, 1, 2.0, 200), (4, 3, 1, 1.0, None), (5, 1, 1, 2.0, None)],
        "line_no long, user_id long, movie_id long, rating double, timestamp long",
    )
    plain = sorted(map(tuple, merge.append_ratings(stored, batch).collect()), key=str)
    assert plain == sorted(
        [(1, 1, 3.0, 100), (1, 1, 2.0, None), (2, 1, 4.0, 200), (3, 1, 1.0, None), (1, 1, 2.0, None)], key=str
    )
    safe = merge.append_ratings(stored, batch, null_safe=True)
    assert safe.count() == 4
    again = merge.append_ratings(safe, batch, null_safe=True)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, safe.collect()), key=str)


def test_patch_overwrites_supplied_fields_only(spark):
    stored = _stored_movies(spark, [{"id": 1, "title": "A", "director": "X", "plot": "P"},
                                    {"id": 2, "title": "B", "imdb_id": "tt5"}])
    patches = spark.createDataFrame(
        [(1, "tt5", "Y", "", None, None, 0)],
        "id long, imdb_id string, director string, plot string, box_office string, released date, runtime_minutes int",
    )
    got = {r.id: r for r in merge.patch_movies(stored, patches).collect()}
    assert (got[1].director, got[1].plot, got[1].runtime_minutes, got[1].imdb_id) == ("Y", "P", 0, None)
    assert got[2].imdb_id == "tt5"


def _ratings(spark, rows):
    return spark.createDataFrame(rows, schemas.RATINGS)


def test_top_rated_threshold_is_inclusive_and_uses_counts(spark):
    movies = _stored_movies(spark, [{"id": 1, "title": "Few"}, {"id": 2, "title": "Many"}])
    rows = [(u, 1, 5.0, u) for u in range(49)] + [(u, 2, 4.0, u) for u in range(50)]
    got = reports.top_rated_movies(movies, _ratings(spark, rows)).collect()
    assert [(r.id, r.avg_rating, r.num_ratings) for r in got] == [(2, 4.0, 50)]


def test_genre_average_weights_ratings_not_movies(spark):
    genres = spark.createDataFrame([(1, "G")], schemas.GENRES)
    links = spark.createDataFrame([(1, 1), (2, 1)], schemas.MOVIE_GENRES)
    rows = [(u, 1, 5.0, u) for u in range(9)] + [(99, 2, 1.0, 1)]
    got = reports.top_genres(genres, links, _ratings(spark, rows)).collect()
    assert [(r.genre, r.avg_rating, r.num_ratings) for r in got] == [("G", 4.6, 10)]


def test_half_up_rounding_of_exact_ties(spark):
    movies = _stored_movies(spark, [{"id": 1, "title": "T", "year": 2000}])
    # 161.5 / 40 = 4.0375 exactly, which rounds up to 4.038.
    rows = [(u, 1, 4.0, u) for u in range(37)] + [(90, 1, 4.5, 1), (91, 1, 4.5, 2), (92, 1, 4.5, 3)]
    rows = rows[:37] + [(93, 1, 4.5, 4)] + rows[38:]
    total = sum(r[2] for r in rows)
    got = reports.ratings_by_title_year(movies, _ratings(spark, rows)).first()
    expected = float(int((total * 2000 + len(rows)) // (2 * len(rows)))) / 1000
    assert got.avg_rating == expected


def test_year_reports_group_missing_years_differently(spark):
    movies = _stored_movies(spark, [{"id": 1, "title": "A", "released": date(1990, 5, 1)},
                                    {"id": 2, "title": "B", "released": date(2000, 5, 1)}])
    rows = [(1, 1, 3.0, 1), (1, 2, 4.0, 2)]
    assert reports.ratings_by_year(movies, _ratings(spark, rows)).count() == 2
    by_title = reports.ratings_by_title_year(movies, _ratings(spark, rows)).collect()
    assert [(r.year, r.num_ratings) for r in by_title] == [(None, 2)]


def test_backfill_candidates_skip_unrated_and_complete_movies(spark):
    movies = _stored_movies(spark, [{"id": 1, "title": "Unrated"},
                                    {"id": 2, "title": "Plotless", "director": "D", "imdb_id": "tt2"},
                                    {"id": 3, "title": "Bare"}])
    rows = [(1, 2, 3.0, 1), (1, 3, 3.0, 1), (2, 3, 4.0, 2)]
    got = backfill.backfill_candidates(movies, _ratings(spark, rows), 500).collect()
    assert [(r.rank, r.id, r.num_ratings) for r in got] == [(1, 3, 2)]
    with pytest.raises(ValueError):
        backfill.backfill_candidates(movies, _ratings(spark, rows), -1)


def test_first_n_movies_rejects_negative_and_zero_means_all(spark):
    rows = movie_rows(spark, [(1, "A (1999)", "X", 1), (None, "B", "X", 2), (1, "A (1999)", "X", 1)])
    assert ingest.first_n_movies(rows, 0).count() == 2
    assert ingest.first_n_movies(rows, 1).count() == 1
    with pytest.raises(ValueError):
        ingest.first_n_movies(rows, -1)


def test_match_catalog_tiers_and_misses(spark):
    catalog = spark.createDataFrame(
        [("tt1", "A Paper Harbor", 1995, "movie", 5, json.dumps({"Response": "True", "imdbID": "tt1"})),
         ("tt2", "Paper Harbor Redux", 1995, "movie", 2, json.dumps({"Response": "True", "imdbID": "tt2"})),
         ("tt3", "paper harbor", None, "series", 1, json.dumps({"Response": "True", "imdbID": "tt3"})),
         ("tt4", "Harbor of Paper", 2001, "movie", 9, json.dumps({"Response": "True", "imdbID": "tt4"}))],
        schemas.TITLE_CATALOG,
    )
    requests = spark.createDataFrame(
        [("k1", "Paper Harbor", None), ("k2", "Harbor Paper", 1995), ("k3", "Nothing Here", 1995),
         ("k4", "Paper", 2001), ("k5", " ", 2001)],
        "lookup_key string, title string, year int",
    )
    got = {r.lookup_key: (r.tier, r.imdb_id) for r in lookups.match_catalog(requests, catalog).collect()}
    assert got == {"k1": (1, "tt3"), "k2": (2, "tt2"), "k3": (0, None), "k4": (2, "tt4"), "k5": (2, "tt4")}


def _replay_claims(stored: dict[int, str], claims: list[tuple[int, int, str]]) -> dict[int, bool]:
    """Brute force: apply (order, movie, id) claims one at a time."""
    held = dict(stored)
    holder = {v: k for k, v in held.items()}
    out = {}
    for order, movie, imdb in sorted(claims):
        ok = holder.get(imdb, movie) == movie
        out[order] = ok
        if ok:
            old = held.get(movie)
            if old is not None and old != imdb:
                holder.pop(old, None)
            held[movie] = imdb
            holder[imdb] = movie
    return out


@pytest.mark.parametrize(
    "stored,claims",
    [
        # Movie 1 moves to tt2, so movie 2 may take tt1, so movie 3 may take tt5.
        ({1: "tt1", 2: "tt5"}, [(1, 1, "tt2"), (2, 2, "tt1"), (3, 3, "tt5")]),
        # A claim made before the holder moves on is refused.
        ({1: "tt1"}, [(1, 2, "tt1"), (2, 1, "tt2"), (3, 3, "tt1")]),
        # A movie can take back an id nobody took in between.
        ({1: "tt1"}, [(1, 1, "tt2"), (2, 1, "tt1"), (3, 2, "tt2")]),
        # New ids go to the first claimant; repeated claims of the holder succeed.
        ({}, [(1, 4, "tt9"), (2, 5, "tt9"), (3, 4, "tt9"), (4, 4, "tt8"), (5, 5, "tt9")]),
    ],
)
def test_claims_in_order_match_one_at_a_time(spark, stored, claims):
    movies = _stored_movies(spark, [{"id": m, "title": "T", "imdb_id": i} for m, i in stored.items()] +
                            [{"id": m, "title": "T"} for _, m, _ in claims if m not in stored])
    movies = movies.dropDuplicates(["id"])
    df = spark.createDataFrame(claims, "line_no long, movie_id long, imdb_id string")
    for one_task in (0, 1000):
        got = {r.line_no: r.granted for r in merge.grant_claims_in_order(df, movies, "line_no", one_task).collect()}
        assert got == _replay_claims(stored, claims)


def test_random_claims_match_one_at_a_time(spark):
    rng = random.Random(3)
    claims = [(i, rng.randint(1, 25), f"tt{rng.randint(1, 30)}") for i in range(1, 50)]
    stored = {m: f"tt{m}" for m in range(1, 12)}
    movies = _stored_movies(spark, [{"id": m, "title": "T", "imdb_id": stored.get(m)} for m in range(1, 26)])
    # The order may be of any type.
    df = spark.createDataFrame(claims, "line_no long, movie_id long, imdb_id string").withColumn("order", F.struct(F.lit(0).alias("x"), "line_no"))
    for one_task in (0, 1000):
        got = {r.line_no: r.granted for r in merge.grant_claims_in_order(df, movies, "order", one_task).collect()}
        assert got == _replay_claims(stored, claims)


def test_movies_that_swap_ids_all_the_time(spark):
    rng = random.Random(8)
    claims = [(i, rng.randint(1, 25), f"tt{rng.randint(1, 30)}") for i in range(1, 5000)]
    stored = {m: f"tt{m}" for m in range(1, 12)}
    movies = _stored_movies(spark, [{"id": m, "title": "T", "imdb_id": stored.get(m)} for m in range(1, 26)])
    df = spark.createDataFrame(claims, "line_no long, movie_id long, imdb_id string")
    got = {r.line_no: r.granted for r in merge.grant_claims_in_order(df, movies, "line_no").collect()}
    assert got == _replay_claims(stored, claims)


def test_fingerprint_is_order_free_and_catches_changes(spark):
    from cinelake.plans.store import fingerprint

    rows = [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (2, 3, 2.5, None)]
    base = fingerprint(spark.createDataFrame(rows, schemas.RATINGS)).first()
    shuffled = fingerprint(spark.createDataFrame(list(reversed(rows)), schemas.RATINGS).repartition(3)).first()
    changed = fingerprint(spark.createDataFrame([rows[0], rows[1], (2, 3, 3.0, None)], schemas.RATINGS)).first()
    deduped = fingerprint(spark.createDataFrame(rows[1:], schemas.RATINGS)).first()
    assert tuple(base) == tuple(shuffled)
    assert tuple(base) != tuple(changed)
    assert tuple(base) != tuple(deduped)
