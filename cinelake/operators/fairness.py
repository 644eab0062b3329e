"""Movie scores with the leniency of their raters taken out.

Every user and every movie has an offset from the mean rating. The offsets are
those of a ridge regression, fitted exactly: the users' offsets follow from the
movies', which leaves one linear equation per movie, and conjugate gradients
solve these. The ratings stay where they are: all of a user's lie in one part,
and a step sends each part one number for each movie rated there and gets one
back. Nothing but a few totals reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import checkpoint_root
from cinelake.sources.tables import write_new

#: Steps end when the squared error that is left has fallen to this share of the first.
PRECISION = 1e-26
#: Rated pairs of users and movies in a part, about: some tens of MB.
PAIRS_TOGETHER = 1_000_000


def _rated_pairs(ratings: DataFrame, mean: float, together: int) -> tuple[DataFrame, int]:
    """part, user_id, movie_id, n (their ratings) and total (of these, less the mean), and the number of parts."""
    spark = ratings.sparkSession
    pairs = ratings.groupBy("user_id", "movie_id").agg(F.count("*").alias("n"), F.sum(F.col("rating") - F.lit(mean)).alias("total"))
    pairs = spark.read.schema(pairs.schema).parquet(write_new(pairs, spark, "rated-pairs"))
    parts = pairs.count() // together + 1
    return pairs.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int")), parts


def _packed(pairs: DataFrame, parts: int, penalty: float) -> DataFrame:
    """One row for each part, kept in memory or on disk where it is worked on.

    movies: its movies, ascending; movie and user: the places of each pair's
    movie and user; n; weight: each user's ratings and the penalty; start: what
    the raters' first offsets add up to for each movie.
    """

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        movies, movie = np.unique(rows["movie_id"].to_numpy(), return_inverse=True)
        _, user = np.unique(rows["user_id"].to_numpy(), return_inverse=True)
        n = rows["n"].to_numpy(dtype="float64")
        weight = np.bincount(user, n) + penalty
        start = np.bincount(movie, n * (np.bincount(user, rows["total"].to_numpy()) / weight)[user])
        columns = {"movies": movies, "movie": movie.astype("int32"), "user": user.astype("int32"), "n": n, "weight": weight, "start": start}
        return pd.DataFrame({"part": rows["part"].iloc[:1], **{k: [v.tobytes()] for k, v in columns.items()}})

    schema = "part int, movies binary, movie binary, user binary, n binary, weight binary, start binary"
    packed = pairs.repartition(parts, "part").groupBy("part").applyInPandas(pack, schema)
    return packed.repartition(parts, "part").persist()


def _first_backs(packed: DataFrame) -> DataFrame:
    """For each movie what its raters' offsets add up to while all movies have none: movie_id, back."""

    def unpack(batches):
        for batch in batches:
            for movies, start in zip(batch["movies"], batch["start"]):
                yield pd.DataFrame({"movie_id": np.frombuffer(movies, "int64"), "back": np.frombuffer(start)})

    return packed.select("movies", "start").mapInPandas(unpack, "movie_id long, back double").groupBy("movie_id").agg(F.sum("back").alias("back"))


def _through_users(packed: DataFrame, parts: int) -> Callable[[DataFrame], DataFrame]:
    """A function from movie_id, parts and step to movie_id and back: what the steps of movies do to each other through common users."""

    def back(part: pd.DataFrame, steps: pd.DataFrame) -> pd.DataFrame:
        row = part.iloc[0]
        movie, user = np.frombuffer(row["movie"], "int32"), np.frombuffer(row["user"], "int32")
        n, weight = np.frombuffer(row["n"]), np.frombuffer(row["weight"])
        step = steps["step"].to_numpy()[np.argsort(steps["movie_id"].to_numpy())]  # a step for each of the part's movies
        offsets = np.bincount(user, n * step[movie]) / weight
        return pd.DataFrame({"movie_id": np.frombuffer(row["movies"], "int64"), "back": np.bincount(movie, n * offsets[user])})

    def through(state: DataFrame) -> DataFrame:
        sent = state.select(F.explode("parts").alias("part"), "movie_id", "step").repartition(parts, "part")
        backs = packed.drop("start").groupBy("part").cogroup(sent.groupBy("part")).applyInPandas(back, "movie_id long, back double")
        return backs.groupBy("movie_id").agg(F.sum("back").alias("back"))

    return through


def fair_movie_scores(ratings: DataFrame, penalty: float = 5.0, together: int = PAIRS_TOGETHER) -> DataFrame:
    """movie_id, num_ratings, avg_rating and score: the mean of all ratings plus the movie's offset.

    The offsets of users and movies minimise the squared error over all ratings
    plus ``penalty`` times their own squares. Ratings that are null, NaN or
    infinite are left out; repeats count. ``together``: about how many pairs of
    users and movies one task holds at a time.
    """
    checkpoint_root(ratings.sparkSession)
    usable = ratings.where("rating is not null and not isnan(rating) and abs(rating) < double('infinity')").select("user_id", "movie_id", F.col("rating").cast("double"))
    mean = usable.agg(F.avg("rating")).first()[0] or 0.0
    pairs, parts = _rated_pairs(usable.where("user_id is not null and movie_id is not null"), mean, together)
    packed = _packed(pairs, parts, penalty)
    through = _through_users(packed, parts)
    movies = pairs.groupBy("movie_id").agg(F.sum("n").alias("num_ratings"), F.sum("total").alias("total"), F.collect_set("part").alias("parts"))
    left = F.col("total") - F.col("back")
    weight = F.col("num_ratings") + F.lit(penalty)
    state = movies.join(_first_backs(packed), "movie_id")
    state = state.select("movie_id", "parts", "num_ratings", "total", F.lit(0.0).alias("offset"), left.alias("left"), (left / weight).alias("step"))
    state = state.checkpoint()
    first = None
    while True:
        change = weight * F.col("step") - F.col("back")
        tried = state.join(through(state), "movie_id").withColumn("change", change).drop("back").checkpoint()
        products = {"error": ("left", "left"), "cross": ("left", "change"), "square": ("change", "change")}
        sums = tried.agg(F.sum(F.col("step") * F.col("change")).alias("bend"), *(F.sum(F.col(a) * F.col(b) / weight).alias(k) for k, (a, b) in products.items())).first()
        first = first if first is not None else sums["error"]
        if not sums["error"] or sums["error"] <= PRECISION * first:
            packed.unpersist()
            mean_of_movie = F.lit(mean) + F.col("total") / F.col("num_ratings")
            return state.select("movie_id", "num_ratings", mean_of_movie.alias("avg_rating"), (F.lit(mean) + F.col("offset")).alias("score"))
        length = sums["error"] / sums["bend"]
        error = max(0.0, sums["error"] - 2 * length * sums["cross"] + length**2 * sums["square"])
        rest = F.col("left") - F.lit(length) * F.col("change")
        step = rest / weight + F.lit(error / sums["error"]) * F.col("step")
        offset = F.col("offset") + F.lit(length) * F.col("step")
        state = tried.select("movie_id", "parts", "num_ratings", "total", offset.alias("offset"), rest.alias("left"), step.alias("step"))
