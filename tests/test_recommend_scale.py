"""Similar and recommended movies among many: the same answers as brute force, in time that follows the ratings."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from cinelake.operators import recommend


def test_many_movies_with_few_common_raters(spark):
    # Made-up ratings: 12,000 movies with 20 raters each, among 40,000 users.
    ratings = spark.range(240_000).select(
        ((F.col("id") * 31 + F.floor(F.col("id") / 12_000) * 977) % 40_000).alias("user_id"),
        (F.col("id") % 12_000).alias("movie_id"), (F.col("id") % 9 / 2 + 0.5).alias("rating"),
    ).localCheckpoint()
    began = time.monotonic()
    got = recommend.similar_movies(ratings).where("movie_id in (0, 7, 11999)").collect()
    assert time.monotonic() - began < 40
    rows = ratings.toPandas().groupby(["user_id", "movie_id"], as_index=False)["rating"].mean()
    lengths = rows.assign(rating=rows["rating"] ** 2).groupby("movie_id")["rating"].sum() ** 0.5
    for movie in (0, 7, 11_999):
        shared = rows[rows["movie_id"] == movie].merge(rows[rows["movie_id"] != movie], on="user_id")
        dots = (shared["rating_x"] * shared["rating_y"]).groupby(shared["movie_id_y"]).sum()
        similar = sorted(dots / lengths[dots.index] / lengths[movie], reverse=True) + [0] * 10
        mine = sorted((r["rank"], r["similarity"]) for r in got if r["movie_id"] == movie)
        assert np.allclose([s for _, s in mine], similar[:10])


def test_movies_without_similar_ones_get_the_lowest_ids(spark):
    # Made-up ratings: movie 1 is rated below zero by everyone, so all that share no rater with it come first.
    rows = [(u, 1, -1.0) for u in range(3)] + [(u, 2, 2.0) for u in range(3)] + [(u + 9, m, 3.0) for m in (5, 4, 3) for u in range(3)]
    got = recommend.similar_movies(spark.createDataFrame(rows, "user_id long, movie_id long, rating double"), min_raters=3, k=4).collect()
    assert [(r["other_id"], round(r["similarity"], 9)) for r in sorted(got) if r["movie_id"] == 1] == [(3, 0), (4, 0), (5, 0), (2, -1)]


def test_many_users_and_items_in_many_blocks(spark):
    rng = np.random.default_rng(3)
    # Made-up factors for the test.
    users, items = (rng.normal(0.3, 1, (n, 6)).astype("float32") for n in (4_000, 20_000))
    frame = lambda name, rows: spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], f"{name} long, features array<float>")
    rated = spark.createDataFrame([(u, m) for u in range(0, 4_000, 50) for m in range(u, u + 40)], "user_id long, movie_id long")
    tables = frame("user_id", users).localCheckpoint(), frame("movie_id", items).localCheckpoint()
    began = time.monotonic()
    got = recommend.top_unrated(*tables, rated, block_size=64).where("user_id % 100 = 0").collect()
    assert time.monotonic() - began < 60
    for user in range(0, 4_000, 100):
        scores = items.astype(float) @ users[user].astype(float)
        scores[user : user + 40] = -np.inf
        mine = sorted((r["rank"], r["movie_id"]) for r in got if r["user_id"] == user)
        assert [m for _, m in mine] == list(np.argsort(-scores)[:10])
