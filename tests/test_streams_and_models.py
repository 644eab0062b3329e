"""Streams survive restarts and any batch split; models beat simple baselines."""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.operators import ingest, merge, recommend
from cinelake.plans import models
from cinelake.sources.tables import read_input
from cinelake.streaming import ratings as S


def _split_rating_file(spark, data_dir: str, parts: int, shuffle: bool) -> tuple[str, list[str]]:
    """Copy the rating file into ``parts`` Parquet files in a fresh folder, not yet visible."""
    rows = read_input(spark, data_dir, "rating_rows").toPandas()
    if shuffle:
        rows = rows.sample(frac=1.0, random_state=3)
    staging = tempfile.mkdtemp(prefix="cinelake-stream-staging-")
    files = []
    size = -(-len(rows) // parts)
    for i in range(parts):
        out = os.path.join(staging, f"chunk-{i:03d}")
        chunk = rows.iloc[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, schemas.RATING_ROWS).coalesce(1).write.parquet(out)
        (written,) = [n for n in os.listdir(out) if n.endswith(".parquet")]
        files.append(os.path.join(out, written))
    return tempfile.mkdtemp(prefix="cinelake-stream-source-"), files


def _publish(files: list[str], source: str) -> None:
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(source, f"{os.path.basename(os.path.dirname(f))}.parquet"))


def _batch_expected(spark, data_dir: str):
    movies = read_input(spark, data_dir, "movies_prev")
    lines = ingest.conform_ratings(read_input(spark, data_dir, "rating_rows")).join(
        movies.select(F.col("id").alias("movie_id")), "movie_id", "left_semi"
    )
    return merge.append_ratings(read_input(spark, data_dir, "ratings_prev"), lines)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("shuffle", [False, True])
def test_stream_append_survives_restart_and_any_split(spark, sf0001, shuffle):
    source, files = _split_rating_file(spark, sf0001, 6, shuffle)
    movies = read_input(spark, sf0001, "movies_prev")
    run = S.StreamRun.fresh(spark, "test-stream-append")
    _publish(files[:3], source)
    S.run_until_caught_up(S.append_stream(spark, S.rating_stream(spark, source, 1), movies, run))
    # The query stops here; a new one resumes from the same checkpoint.
    _publish(files[3:], source)
    S.run_until_caught_up(S.append_stream(spark, S.rating_stream(spark, source, 2), movies, run))
    got = S.appended_ratings(spark, run, read_input(spark, sf0001, "ratings_prev"))
    assert _rows(got) == _rows(_batch_expected(spark, sf0001))


def test_stream_stats_independent_of_batches(spark, sf0001):
    source, files = _split_rating_file(spark, sf0001, 5, True)
    run = S.StreamRun.fresh(spark, "test-stream-stats")
    _publish(files[:2], source)
    S.run_until_caught_up(S.movie_stats_stream(S.rating_stream(spark, source, 1), run))
    _publish(files[2:], source)
    S.run_until_caught_up(S.movie_stats_stream(S.rating_stream(spark, source, 1), run))
    got = {r.movie_id: (r.lines, round(r.avg_rating, 9)) for r in S.movie_stats(spark, run).collect()}
    lines = ingest.conform_ratings(read_input(spark, sf0001, "rating_rows"))
    want = {r.movie_id: (r.n, round(r.a, 9)) for r in lines.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("a")).collect()}
    assert got == want


def test_predictions_beat_movie_means(spark, sf001):
    ratings = read_input(spark, sf001, "ratings_prev")
    pred = recommend.predict_ratings(ratings).toPandas()
    train = ratings.filter(~recommend.held_out(ratings)).toPandas()
    mean = train["rating"].mean()
    movie_mean = train.groupby("movie_id")["rating"].mean()
    base = pred["movie_id"].map(movie_mean).fillna(mean)
    rmse = ((pred["prediction"] - pred["rating"]) ** 2).mean() ** 0.5
    base_rmse = ((base - pred["rating"]) ** 2).mean() ** 0.5
    assert pred["prediction"].between(0.5, 5.0).all()
    assert len(pred) == ratings.filter(recommend.held_out(ratings)).count()
    assert rmse < base_rmse


def test_recommendations_are_unrated_stored_movies(spark, sf0001):
    ratings = read_input(spark, sf0001, "ratings_prev")
    recs = models.recommend_movies(spark, sf0001).toPandas()
    rated = set(map(tuple, ratings.select("user_id", "movie_id").toPandas().itertuples(index=False)))
    stored = {r.id for r in read_input(spark, sf0001, "movies_prev").select("id").collect()}
    assert not any((u, m) in rated for u, m in zip(recs["user_id"], recs["movie_id"]))
    assert set(recs["movie_id"]) <= stored
    assert recs.groupby("user_id")["rank"].max().max() <= 10


def test_approx_distinct_raters_within_bounds(spark, sf001):
    got = models.approx_distinct_raters(spark, sf001).toPandas().set_index("movie_id")
    lines = ingest.conform_ratings(read_input(spark, sf001, "rating_rows")).toPandas()
    exact = lines.groupby("movie_id")["user_id"].nunique()
    rel = (got["raters"] - exact).abs() / exact
    assert (rel <= 0.05).mean() >= 0.95
    sizes = lines.groupby("movie_id").size()
    assert got["lines"].sort_index().to_dict() == sizes.sort_index().to_dict()


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    got = models.approx_rating_quantiles(spark, sf001).toPandas().set_index("genre")
    r = read_input(spark, sf001, "ratings_prev").toPandas()
    links = read_input(spark, sf001, "movie_genres_prev").toPandas().drop_duplicates()
    g = read_input(spark, sf001, "genres_prev").toPandas().rename(columns={"id": "genre_id", "name": "genre"})
    rows = r.merge(links, on="movie_id").merge(g, on="genre_id")
    for genre, grp in rows.groupby("genre"):
        vals = grp["rating"].sort_values().to_numpy()
        n = len(vals)
        assert got.loc[genre, "lines"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            v = got.loc[genre, col]
            lo = (vals < v).sum()
            hi = (vals <= v).sum()
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_continuous_stream_picks_up_new_files(spark, sf0001):
    source, files = _split_rating_file(spark, sf0001, 3, False)
    run = S.StreamRun.fresh(spark, "test-stream-continuous")
    _publish(files[:1], source)
    query = S.run_continuously(S.movie_stats_stream(S.rating_stream(spark, source, 1), run), "1 second")
    try:
        query.processAllAvailable()
        _publish(files[1:], source)
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.movie_id: r.lines for r in S.movie_stats(spark, run).collect()}
    lines = ingest.conform_ratings(read_input(spark, sf0001, "rating_rows"))
    want = {r.movie_id: r.n for r in lines.groupBy("movie_id").agg(F.count("*").alias("n")).collect()}
    assert got == want


def test_similarity_tree_reduction_matches_single_level(spark, sf001):
    ratings = read_input(spark, sf001, "ratings_prev")
    one = {(r.movie_id, r.rank): (r.other_id, round(r.similarity, 9)) for r in recommend.similar_movies(ratings).collect()}
    # Tiny user blocks force several levels of partial sums.
    many = recommend.similar_movies(ratings, users_per_block=4)
    tree = {(r.movie_id, r.rank): (r.other_id, round(r.similarity, 9)) for r in many.collect()}
    assert tree == one


def test_late_lines_are_reported_whole_and_split_independent(spark, sf0001):
    source, files = _split_rating_file(spark, sf0001, 4, True)
    run = S.StreamRun.fresh(spark, "test-stream-late")
    _publish(files[:2], source)
    S.run_until_caught_up(S.late_stream(S.rating_stream(spark, source, 1), run))
    _publish(files[2:], source)
    S.run_until_caught_up(S.late_stream(S.rating_stream(spark, source, 1), run))
    hours = S.late_ratings(spark, run)
    late = S.late_lines(spark, run)
    assert late.count() == hours.agg(F.sum("late_lines")).first()[0]
    assert late.select("line_no").distinct().count() == late.count()
    whole = S.StreamRun.fresh(spark, "test-stream-late-whole")
    S.run_until_caught_up(S.late_stream(S.rating_stream(spark, source), whole))
    assert _rows(S.late_ratings(spark, whole)) == _rows(hours)


def test_top_unrated_matches_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    # Made-up factors for the test.
    uf = {u: rng.normal(size=3).astype("float32") for u in range(1, 40)}
    itf = {m: rng.normal(size=3).astype("float32") for m in range(100, 160)}
    rated = {(u, m) for u in uf for m in itf if rng.random() < 0.3}
    rated |= {(1, m) for m in list(itf)[:55]}  # a user who rated almost everything
    users = spark.createDataFrame([(u, v.tolist()) for u, v in uf.items()], "user_id long, features array<float>")
    items = spark.createDataFrame([(m, v.tolist()) for m, v in itf.items()], "movie_id long, features array<float>")
    rated_df = spark.createDataFrame(sorted(rated), "user_id long, movie_id long")
    got = recommend.top_unrated(users, items, rated_df, k=10, block_size=7).toPandas()
    for u, vec in uf.items():
        scores = sorted(
            ((float(np.dot(vec, itf[m])), m) for m in itf if (u, m) not in rated), key=lambda x: (-x[0], x[1])
        )[:10]
        mine = got[got.user_id == u].sort_values("rank")
        assert list(mine["movie_id"]) == [m for _, m in scores]
        assert np.allclose(mine["score"], [s for s, _ in scores], atol=1e-4)


def test_run_reports_returns_the_four_reports(spark, sf0001):
    import json

    from cinelake.plans import reports, store

    got = {}
    for r in store.run_reports(spark, sf0001).collect():
        got.setdefault(r.report, []).append(json.loads(r.row))
    assert set(got) == {"top_rated_movie", "top_genres", "top_director", "ratings_by_year"}
    top = reports.top_rated_movie(spark, sf0001).first()
    assert got["top_rated_movie"] == [{"id": top.id, "title": top.title, "avg_rating": top.avg_rating,
                                       "num_ratings": top.num_ratings}]
    assert len(got["top_genres"]) == reports.top_genres(spark, sf0001).count()
    assert len(got["ratings_by_year"]) == reports.ratings_by_year(spark, sf0001).count()
    assert spark.sql("SELECT count(*) AS n FROM movies").first().n == read_input(spark, sf0001, "movies_prev").count()
