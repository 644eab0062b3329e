"""Physical plan shape: no cross products, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import os
import re

import pytest

from cinelake.plans import backfill, files, load, lookups, models, reports, store
from cinelake.streaming import ratings as streams

JOBS = {
    **{n: getattr(files, n) for n in [
        "ingest_movie_rows", "ingest_rating_rows", "ingest_lookup_cache", "conform_ratings", "first_n_movies",
        "split_title_year", "lookup_keys", "explode_genres", "extract_metadata", "parse_runtime",
        "parse_release_date", "classify_responses", "known_movie_ids", "orphan_ratings", "monthly_ratings",
        "most_active_users", "user_rating_profile", "rating_histogram", "duplicate_rating_lines",
        "relisted_movies", "movie_changes", "shared_lookup_keys", "enrich_movies", "imdb_collisions",
        "stale_cache_entries", "lookup_coverage"]},
    **{n: getattr(lookups, n) for n in ["pending_lookups", "match_catalog"]},
    **{n: getattr(load, n) for n in [
        "load_audit", "upsert_movies", "resolve_unique_imdb", "append_ratings", "append_ratings_null_safe"]},
    **{n: getattr(backfill, n) for n in ["backfill_candidates", "backfill_audit", "patch_movies"]},
    **{n: getattr(store, n) for n in ["check_constraints", "run_reports"]},
    **{n: getattr(reports, n) for n in [
        "top_rated_movie", "top_genres", "top_director", "ratings_by_year", "ratings_by_title_year",
        "ratings_by_decade", "genre_movie_counts", "top_movies_per_genre", "director_ratings",
        "metadata_completeness", "runtime_by_genre", "year_mismatch", "genre_yearly_ratings"]},
    **{n: getattr(models, n) for n in [
        "approx_distinct_raters", "approx_rating_quantiles", "approx_top_movies", "similar_movies",
        "recommend_movies"]},
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cross_products_or_row_python(spark, sf0001, name):
    df = JOBS[name](spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans a {op}"


def test_report_scans_read_only_needed_columns(spark, sf0001):
    plan = reports.top_genres(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    ratings_reads = [s for s in schemas if "rating" in s]
    assert ratings_reads and all(s == "movie_id:bigint,rating:double" for s in ratings_reads)


def test_stream_sink_reads_are_plain_scans(spark, sf0001):
    df = streams.stream_ratings_append(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
