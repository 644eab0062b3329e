"""Counts of raters and sessions of ratings that need little memory for each movie or session."""

from __future__ import annotations

import re

from cinelake.operators import activity, approx


def test_few_raters_are_counted_by_small_sketches(spark):
    # A sketch of few raters lists them, and so counts without an error; full registers would miss some counts.
    lines = spark.range(40_000).selectExpr("id % 200 as movie_id", "id as user_id")
    assert {r["raters"] for r in approx.approx_distinct_raters(lines.union(lines)).collect()} == {200}


def test_sessions_need_no_table_of_sessions(spark):
    lines = spark.createDataFrame([(u, t * 50_000) for u in range(5) for t in (0, 1, 4, 5, 9)], "user_id long, timestamp long")
    got = activity.rating_session_gaps(lines)
    assert sorted(tuple(r)[1:] for r in got.where("user_id = 3").collect()) == [
        (1, 0, 50_000, 2, None), (2, 200_000, 250_000, 2, 150_000), (3, 450_000, 450_000, 1, 200_000)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not [keys for keys in re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan) if "session" in keys]
