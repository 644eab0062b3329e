"""The command-line runner finds every job and writes results to a new location."""

from __future__ import annotations

import os
import tempfile

from cinelake.__main__ import available_jobs, main


def test_jobs_are_discovered():
    jobs = available_jobs()
    for name in ["load_movies", "top_rated_movie", "stream_ratings_append", "similar_movies", "check_constraints"]:
        assert name in jobs


def test_main_writes_output(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cinelake-cli-"), "top_director")
    main(["top_director", sf0001, "--output", out])
    assert spark.read.parquet(out).count() == 1
