"""Movie similarity and rating prediction from the stored ratings.

Similarity is the exact cosine between movies' user-rating vectors. Movies are
hashed into blocks, and every two blocks meet in one task. It multiplies only
ratings that a user gave to both movies, and keeps each movie's best partners.

Prediction uses Spark ML's alternating least squares.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import checkpoint_root, ship_package

PAIR_SCHEMA = "movie_id bigint, other_id bigint, similarity double"
#: Ratings of one block of movies (about), and the fewest blocks for many movies.
RATINGS_PER_BLOCK, LEAST_BLOCKS = 4_000_000, 8
#: Similarities, and products of two ratings, that a task holds at once (about).
CELLS_AT_ONCE, PRODUCTS_AT_ONCE = 500_000, 2_000_000


def _by_movie(rows: pa.Table) -> tuple:
    """Movie ids in ascending order, and each rating's movie (its place there), user and value, movie by movie."""
    rows = rows.sort_by("movie_id")
    ids, movie = np.unique(rows["movie_id"].to_numpy(), return_inverse=True)
    return ids, movie, rows["user_id"].to_numpy(), rows["v"].to_numpy()


def _dots(movie: np.ndarray, first: np.ndarray, count: np.ndarray, v: np.ndarray, others: np.ndarray, other_v: np.ndarray, shape: tuple, users: int) -> np.ndarray:
    """Dot products of a few movies with all others: each rating times the ``count`` ratings of its user from ``first`` on."""
    dots, upto, at = np.zeros(shape[0] * shape[1]), np.cumsum(count), 0
    while at < len(movie):
        budget = (upto[at - 1] if at else 0) + PRODUCTS_AT_ONCE
        end = min(at + users, max(at + 1, int(np.searchsorted(upto, budget, side="right"))))
        n = count[at:end]
        entry = np.repeat(first[at:end] - np.cumsum(n) + n, n) + np.arange(n.sum())
        cell = np.repeat(movie[at:end] * shape[1], n) + others[entry]
        dots += np.bincount(cell, np.repeat(v[at:end], n) * other_v[entry], minlength=len(dots))
        at = end
    return dots.reshape(shape)


def _most_similar(k: int, users_per_block: int):
    def compare(rows: pa.Table) -> pa.Table:
        """For each movie of one block, its ``k`` most similar of another block, ties by id."""
        ids, movie, user, v = _by_movie(rows.filter(pc.invert(rows["is_other"])))
        other_ids, other, other_user, other_v = _by_movie(rows.filter(rows["is_other"]))
        if not len(ids) or not len(other_ids):
            return pa.table({"movie_id": pa.array([], pa.int64()), "other_id": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})
        norm, other_norm = np.sqrt(np.bincount(movie, v * v)), np.sqrt(np.bincount(other, other_v * other_v))
        by_user = np.argsort(other_user, kind="stable")
        other_user, other, other_v = other_user[by_user], other[by_user], other_v[by_user]
        first = np.searchsorted(other_user, user)
        count = np.searchsorted(other_user, user, side="right") - first
        found, step = [], max(1, CELLS_AT_ONCE // len(other_ids))
        for start in range(0, len(ids), step):
            stop = min(start + step, len(ids))
            part = slice(*np.searchsorted(movie, [start, stop]))
            shape = (stop - start, len(other_ids))
            dots = _dots(movie[part] - start, first[part], count[part], v[part], other, other_v, shape, users_per_block)
            norms = norm[start:stop, None] * other_norm
            similar = np.divide(dots, norms, out=np.zeros(shape), where=norms > 0)
            similar[ids[start:stop, None] == other_ids] = -np.inf
            least = np.partition(similar, -k, axis=1)[:, -k, None] if k < shape[1] else np.full((shape[0], 1), -np.inf)
            above, equal = similar > least, similar == least
            equal &= np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)
            row, column = np.nonzero((above | equal) & (similar > -np.inf))
            found.append((ids[start + row], other_ids[column], similar[row, column]))
        return pa.table(dict(zip(("movie_id", "other_id", "similarity"), map(np.concatenate, zip(*found)))))

    return compare


def similar_movies(ratings: DataFrame, min_raters: int = 20, k: int = 10, users_per_block: int = 20_000) -> DataFrame:
    """For each movie with at least ``min_raters`` users, its ``k`` most similar movies.

    A movie's vector holds, per user, the mean of that user's ratings of it;
    similarity is the cosine over all users (absent ratings count as 0).
    Columns: ``movie_id, rank, other_id, similarity``. Every two blocks of
    movies meet in one task. It multiplies only ratings that exist, of at most
    ``users_per_block`` raters at once.
    """
    checkpoint_root(ratings.sparkSession)
    ship_package(ratings.sparkSession)
    vec = ratings.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("v"))
    eligible = vec.groupBy("movie_id").agg(F.count("*").alias("users")).filter(F.col("users") >= min_raters).checkpoint()
    size = eligible.agg(F.count("*").alias("movies"), F.coalesce(F.sum("users"), F.lit(0)).alias("ratings")).first()
    blocks = max(1, min(LEAST_BLOCKS, math.ceil(size["movies"] / 64)), math.ceil(size["ratings"] / RATINGS_PER_BLOCK))
    own, every = F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int"), F.sequence(F.lit(0), F.lit(blocks - 1))
    places = F.concat(
        F.transform(every, lambda b: F.struct(own.alias("block"), b.alias("other_block"), F.lit(False).alias("is_other"))),
        F.transform(every, lambda b: F.struct(b.alias("block"), own.alias("other_block"), F.lit(True).alias("is_other"))),
    )
    entries = vec.join(eligible, "movie_id", "left_semi").select(F.explode(places).alias("place"), "user_id", "movie_id", "v")
    entries = entries.select("place.*", "user_id", "movie_id", "v")
    pairs = entries.groupBy("block", "other_block").applyInArrow(_most_similar(k, users_per_block), PAIR_SCHEMA)
    w = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.asc("other_id"))
    ranked = pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("movie_id", F.col("rank").cast("int").alias("rank"), "other_id", "similarity")


def held_out(ratings: DataFrame) -> F.Column:
    """Rows held out for evaluation: (user_id + movie_id) mod 10 = 0."""
    return F.pmod(F.col("user_id") + F.col("movie_id"), F.lit(10)) == 0


def dense_ids(ids: DataFrame) -> DataFrame:
    """Number the distinct ids of a one-column table from 0, as ``n``.

    Each partition numbers its own rows, above the rows of the partitions
    before it; only one row per partition meets in a task.
    """
    checkpoint_root(ids.sparkSession)
    (name,) = ids.columns
    rows = ids.distinct().checkpoint().withColumn("part", F.spark_partition_id())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(name)) - 1
    return rows.withColumn("place", place).join(first, "part").select(name, (F.col("first") + F.col("place")).cast("int").alias("n"))


def fit_factors(train: DataFrame, rank: int = 12, max_iter: int = 12, reg: float = 0.08, seed: int = 7,
                target: str = "rating") -> tuple[DataFrame, DataFrame]:
    """User and movie factors by alternating least squares: ``user_id, features`` and ``movie_id, features``.

    The solver takes only 32-bit ids, so it works on numbers that stand for them.
    """
    users = dense_ids(train.select("user_id")).withColumnRenamed("n", "user").checkpoint()
    movies = dense_ids(train.select("movie_id")).withColumnRenamed("n", "movie").checkpoint()
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
        userCol="user", itemCol="movie", ratingCol=target, nonnegative=False,
    )
    model = als.fit(train.join(users, "user_id").join(movies, "movie_id").select("user", "movie", target))
    return (
        model.userFactors.join(users, F.col("id") == F.col("user")).select("user_id", "features"),
        model.itemFactors.join(movies, F.col("id") == F.col("movie")).select("movie_id", "features"),
    )


def fit_biases(train: DataFrame, shrink_movie: float = 10.0, shrink_user: float = 10.0):
    """Global mean plus shrunken movie and user offsets; returns (mean, movie, user) tables.

    Offsets are sums of residuals over (count + shrink), so movies and users
    with few ratings stay near the mean.
    """
    mean = train.agg(F.avg("rating").alias("m")).first()["m"]
    movie = train.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - F.lit(mean)) / (F.count("*") + F.lit(shrink_movie))).alias("b_movie")
    )
    user = (
        train.join(movie, "movie_id")
        .groupBy("user_id")
        .agg((F.sum(F.col("rating") - F.lit(mean) - F.col("b_movie")) / (F.count("*") + F.lit(shrink_user))).alias("b_user"))
    )
    return mean, movie, user


def predict_ratings(ratings: DataFrame, low: float = 0.5, high: float = 5.0) -> DataFrame:
    """Train on all but the held-out rows and predict those, clipped to the star range.

    The model is the training mean plus shrunken movie and user offsets plus
    ALS factors learned on what the offsets leave unexplained. Where the user
    or the movie was not seen in training, it is the training mean.
    """
    usable = ratings.filter(F.col("rating").isNotNull() & ~F.isnan("rating"))
    train = usable.filter(~held_out(usable))
    test = usable.filter(held_out(usable))
    mean, movie, user = fit_biases(train)
    resid = train.join(movie, "movie_id").join(user, "user_id").withColumn(
        "resid", F.col("rating") - F.lit(mean) - F.col("b_movie") - F.col("b_user")
    )
    user_factors, movie_factors = fit_factors(resid, rank=8, max_iter=15, reg=0.3, target="resid")
    scored = (
        test.join(movie, "movie_id", "left")
        .join(user, "user_id", "left")
        .join(user_factors.withColumnRenamed("features", "u"), "user_id", "left")
        .join(movie_factors.withColumnRenamed("features", "m"), "movie_id", "left")
    )
    factor = F.aggregate(F.zip_with("u", "m", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)
    pred = F.coalesce(F.lit(mean) + F.col("b_movie") + F.col("b_user") + factor, F.lit(mean))
    return scored.select(
        "user_id", "movie_id", "rating", F.least(F.greatest(pred, F.lit(low)), F.lit(high)).alias("prediction")
    )


SCORE_SCHEMA = "user_id bigint, movie_id bigint, score double"
#: Users, and items, that one task scores at most (about).
USERS_PER_TASK, ITEMS_PER_TASK = 65_536, 1_048_576
#: Share of the product of two vectors' lengths by which a single-precision score may be off.
SCORE_ERROR = 1e-5


def _merge_best(rows: np.ndarray, items: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """Of candidates (user row, item, score), each user's ``k`` best, ties by item id."""
    order = np.lexsort((ids[items], -scores, rows))
    rows, items, scores = rows[order], items[order], scores[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    keep = place < k
    return rows[keep], items[keep], scores[keep], place[keep]


def best_unrated(users: np.ndarray, items: np.ndarray, ids: np.ndarray, rated: tuple, k: int, block_size: int) -> tuple:
    """Each user's ``k`` items of the highest scores, without those rated: user rows, items and scores.

    ``rated`` holds user rows and items. A score is the product of a user's and an item's vector.
    Items come in blocks, those likely to score high first. The part of a block's vectors
    along the users' common direction, and the length of the rest, limit what a
    user can find there. Blocks that cannot reach a user's ``k``-th best score so far are left out.
    """
    axis = users.mean(axis=0)
    axis = axis / (np.linalg.norm(axis) or 1.0)
    split = lambda x: (x @ axis, np.linalg.norm(x - np.outer(x @ axis, axis), axis=1))
    (along, across), (item_along, item_across) = split(users), split(items)
    order = np.argsort(-(item_along * along.mean() + item_across * across.mean()), kind="stable")
    starts = np.arange(0, len(items), block_size)
    highest, lowest, widest = np.maximum.reduceat(item_along[order], starts), np.minimum.reduceat(item_along[order], starts), np.maximum.reduceat(item_across[order], starts)
    single_users, single_items = users.astype(np.float32), np.ascontiguousarray(items[order].T, dtype=np.float32)
    errors = SCORE_ERROR * np.linalg.norm(users, axis=1) * np.linalg.norm(items, axis=1).max()
    position = np.empty(len(items), dtype=np.int64)
    position[order] = np.arange(len(items))
    rated_users, rated_at = rated[0], position[rated[1]]
    by_block = np.lexsort((rated_at // block_size, rated_users // block_size))
    rated_users, rated_at = rated_users[by_block], rated_at[by_block]
    rated_block = (rated_users // block_size) * len(starts) + rated_at // block_size
    found = []
    for first in range(0, len(users), block_size):
        part = slice(first, min(first + block_size, len(users)))
        n = part.stop - first
        best_items, best_scores = np.full((n, k), -1), np.full((n, k), -np.inf)
        for b, start in enumerate(starts):
            reach = np.maximum(along[part] * highest[b], along[part] * lowest[b]) + across[part] * widest[b] + errors[part]
            rows = np.flatnonzero(reach >= best_scores[:, -1])
            if not len(rows):
                continue
            scores = single_users[first + rows] @ single_items[:, start : start + block_size]
            lo, hi = np.searchsorted(rated_block, [first // block_size * len(starts) + b, first // block_size * len(starts) + b + 1])
            if hi > lo:
                at = np.full(n, -1)
                at[rows] = np.arange(len(rows))
                at = at[rated_users[lo:hi] - first]
                scores[at[at >= 0], rated_at[lo:hi][at >= 0] - start] = -np.inf
            floor = best_scores[rows, -1] - errors[first + rows]
            new = np.isneginf(floor)
            if new.any() and scores.shape[1] > k:
                floor[new] = np.partition(scores[new], -k, axis=1)[:, -k] - 2 * errors[first + rows[new]]
            hit, item = np.nonzero(scores >= np.maximum(floor, np.finfo(np.float32).min)[:, None].astype(np.float32))
            if not len(hit):
                continue
            item, hit = order[start + item], rows[hit]
            exact = np.einsum("ij,ij->i", users[first + hit], items[item])
            changed = np.unique(hit)
            old = np.nonzero(best_items[changed] >= 0)
            merged = _merge_best(
                np.concatenate([changed[old[0]], hit]), np.concatenate([best_items[changed][old], item]),
                np.concatenate([best_scores[changed][old], exact]), ids, k,
            )
            best_items[merged[0], merged[3]], best_scores[merged[0], merged[3]] = merged[1], merged[2]
        row, place = np.nonzero(best_items >= 0)
        found.append((first + row, best_items[row, place], best_scores[row, place]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _score_part(k: int, block_size: int):
    def score(rows: pa.Table) -> pa.Table:
        """Each user's ``k`` best unrated items among the users, items and rated pairs of one part."""
        user, item = rows["user_id"].is_valid(), rows["movie_id"].is_valid()
        sides = []
        for name, mask in (("user_id", pc.invert(item)), ("movie_id", pc.invert(user))):
            side = rows.filter(mask).sort_by(name).combine_chunks()
            vectors = side["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            sides.append((side[name].to_numpy(), vectors.reshape(side.num_rows, -1) if side.num_rows else None))
        (user_ids, users), (ids, items) = sides
        if users is None or items is None:
            return pa.table({"user_id": pa.array([], pa.int64()), "movie_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        pairs = rows.filter(pc.and_(user, item))
        rated = []
        for name, known in (("user_id", user_ids), ("movie_id", ids)):
            values = pairs[name].to_numpy()
            at = np.minimum(np.searchsorted(known, values), len(known) - 1)
            rated.append((at, known[at] == values))
        both = rated[0][1] & rated[1][1]
        at, found, scores = best_unrated(users, items, ids, (rated[0][0][both], rated[1][0][both]), k, block_size)
        return pa.table({"user_id": user_ids[at], "movie_id": ids[found], "score": scores})

    return score


def top_unrated(
    users: DataFrame, items: DataFrame, rated: DataFrame, k: int = 10, block_size: int = 1024
) -> DataFrame:
    """Per user, the ``k`` items with the highest factor score among those not rated.

    ``users`` has ``user_id, features``, ``items`` has ``movie_id, features``
    (float arrays of one length) and ``rated`` has ``user_id, movie_id``.
    Each part of the users meets each part of the items in one task, which
    goes through them in blocks of ``block_size``. A final rank per user picks
    ``k`` of the item parts' candidates. Columns: ``user_id, rank, movie_id, score``.
    """
    ship_package(users.sparkSession)
    n_users, n_items = users.count(), items.count()
    user_parts = max(1, math.ceil(n_users / USERS_PER_TASK), min(48, math.ceil(n_users / block_size)))
    item_parts = max(1, math.ceil(n_items / ITEMS_PER_TASK))
    up = F.pmod(F.xxhash64("user_id"), F.lit(user_parts)).cast("int").alias("up")
    ip = F.pmod(F.xxhash64("movie_id"), F.lit(item_parts)).cast("int").alias("ip")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    none, vector = F.lit(None).cast("bigint"), F.col("features").cast("array<float>").alias("features")
    rows = users.select(up, every(item_parts).alias("ip"), "user_id", none.alias("movie_id"), vector)
    rows = rows.unionByName(items.select(every(user_parts).alias("up"), ip, none.alias("user_id"), "movie_id", vector))
    pairs = rated.select("user_id", "movie_id").distinct()
    rows = rows.unionByName(pairs.select(up, ip, "user_id", "movie_id", F.lit(None).cast("array<float>").alias("features")))
    candidates = rows.groupBy("up", "ip").applyInArrow(_score_part(k, block_size), SCORE_SCHEMA)
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("movie_id"))
    return candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "score"
    )


def recommend_movies(ratings: DataFrame, movies: DataFrame, k: int = 10, block_size: int = 1024) -> DataFrame:
    """Per user, the ``k`` stored movies with the highest predicted rating among those unrated.

    Factors come from ALS over the stored movies' ratings; scoring is
    ``top_unrated``. Columns: ``user_id, rank, movie_id, score``.
    """
    usable = ratings.filter(F.col("rating").isNotNull() & ~F.isnan("rating")).join(
        movies.select(F.col("id").alias("movie_id")), "movie_id", "left_semi"
    )
    users, items = fit_factors(usable)
    return top_unrated(users, items, usable.select("user_id", "movie_id"), k, block_size)
