"""Movie scores without their raters' leniency, against the same equations solved whole."""

from __future__ import annotations

import os
import random

import numpy as np

from cinelake.operators.fairness import fair_movie_scores
from cinelake.plans import models

SCHEMA = "user_id long, movie_id long, rating double"


def solved(rows, penalty=5.0):
    """num_ratings, avg_rating and score by movie, from one dense system of equations."""
    rows = [r for r in rows if r[2] is not None and np.isfinite(r[2])]
    users, movies = ({k: i for i, k in enumerate(sorted({r[c] for r in rows}))} for c in (0, 1))
    x = np.zeros((len(rows), len(users) + len(movies)))
    for at, (user, movie, _) in enumerate(rows):
        x[at, users[user]] = x[at, len(users) + movies[movie]] = 1
    y = np.array([r[2] for r in rows])
    offsets = np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ (y - y.mean()))
    own = {m: [r[2] for r in rows if r[1] == m] for m in movies}
    return {m: (len(own[m]), np.mean(own[m]), y.mean() + offsets[len(users) + i]) for m, i in movies.items()}


def same(got, want):
    got = {r["movie_id"]: tuple(r)[1:] for r in got.collect()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[m], want[m], rtol=1e-10, atol=1e-10) for m in want)


def test_scores_solve_the_equations(spark):
    rng = random.Random(2)
    # Made-up ratings: one user rates a third of them, some are repeated, out of range or unusable.
    rows = [(rng.choice([0, rng.randrange(1, 60), rng.randrange(1, 60)]), int(40 * rng.random() ** 2), rng.randrange(1, 11) / 2) for _ in range(1500)]
    rows += rows[:50] + [(1, 2, -40.0), (3, 70, 9.5), (3, 71, float("nan")), (3, 72, float("inf")), (4, 2, float("-inf")), (5, 73, None)]
    same(fair_movie_scores(spark.createDataFrame(rows, SCHEMA)), solved(rows))


def test_ratings_stay_where_they_are(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(rng.randrange(90), rng.randrange(40), rng.randrange(1, 11) / 2) for _ in range(2000)]
    plans, frame = [], type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or checkpoint(df))
    same(fair_movie_scores(spark.createDataFrame(rows, SCHEMA), together=300), solved(rows))
    # Steps take the ratings from where they are kept, without reading or shuffling them again.
    steps = [plan.split("InMemoryRelation")[0] for plan in plans[1:]]
    assert len(steps) > 3 and not any("Scan parquet" in step for step in steps)
    assert not any("Exchange" in step.split("FlatMapCoGroupsInPandas")[1] for step in steps)


def test_equal_ratings_and_empty_tables(spark):
    same(fair_movie_scores(spark.createDataFrame([(1, 2, 3.5), (2, 3, 3.5)], SCHEMA)), {2: (1, 3.5, 3.5), 3: (1, 3.5, 3.5)})
    assert fair_movie_scores(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_ratings(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/ratings_prev.parquet").select("user_id", "movie_id", "rating").collect()]
    same(models.fair_movie_scores(spark, data_dir), solved(rows))
