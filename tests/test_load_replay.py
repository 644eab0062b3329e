"""The set-based movie load against a line-by-line replay of the same upserts.

The replay applies lines in file order to a dictionary of movies, refusing an
IMDb id that another movie holds at that moment, exactly as sequential
upserts into a table with a unique column would.
"""

from __future__ import annotations

import os

import pytest

from cinelake.operators import ingest, lookups
from cinelake.plans import load
from cinelake.sources.tables import read_input

FIELDS = ["imdb_id", "director", "plot", "box_office", "released", "runtime_minutes"]


def replay(stored: list[dict], lines: list[dict], meta: dict[str, dict]) -> dict[int, dict]:
    movies = {m["id"]: dict(m) for m in stored}
    holder = {m["imdb_id"]: m["id"] for m in stored if m["imdb_id"] is not None}
    for line in sorted(lines, key=lambda r: r["line_no"]):
        mid = line["movie_id"]
        new = dict(meta.get(line["lookup_key"], {f: None for f in FIELDS}))
        claim = new["imdb_id"]
        if claim is not None and holder.get(claim, mid) != mid:
            new["imdb_id"] = None
        cur = movies.get(mid)
        if cur is None:
            cur = {"id": mid, **{f: None for f in FIELDS}}
            movies[mid] = cur
        old_id = cur["imdb_id"]
        cur["title"], cur["year"] = line["title"], line["year"]
        for f in FIELDS:
            if new[f] is not None:
                cur[f] = new[f]
        if cur["imdb_id"] != old_id:
            if old_id is not None and holder.get(old_id) == mid:
                del holder[old_id]
            holder[cur["imdb_id"]] = mid
    return movies


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_movies_equals_line_by_line_replay(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    stored = [r.asDict() for r in read_input(spark, data_dir, "movies_prev").collect()]
    lines = [r.asDict() for r in ingest.movie_lines_with_keys(read_input(spark, data_dir, "movie_rows")).collect()]
    meta = {r.lookup_key: {f: r[f] for f in FIELDS}
            for r in lookups.extract_metadata(read_input(spark, data_dir, "lookup_cache")).collect()}
    want = replay(stored, lines, meta)
    got = {r.id: r.asDict() for r in load.load_movies(spark, data_dir).collect()}
    assert set(got) == set(want)
    diffs = [(i, {c: (got[i][c], want[i].get(c)) for c in ["title", "year", *FIELDS] if got[i][c] != want[i].get(c)})
             for i in sorted(got)]
    diffs = [d for d in diffs if d[1]]
    assert not diffs, diffs[:5]


def replay_patches(stored: list[dict], patches: list[dict]) -> dict[int, dict]:
    """Apply update-only patches one movie at a time, in the patches' order."""
    movies = {m["id"]: dict(m) for m in stored}
    holder = {m["imdb_id"]: m["id"] for m in stored if m["imdb_id"] is not None}
    for p in patches:
        cur = movies[p["id"]]
        for f in FIELDS:
            value = p[f]
            if value is None or value == "":
                continue
            if f == "imdb_id":
                if holder.get(value, cur["id"]) != cur["id"]:
                    continue
                old = cur["imdb_id"]
                if old is not None and holder.get(old) == cur["id"]:
                    del holder[old]
                holder[value] = cur["id"]
            cur[f] = value
    return movies


def _compare(got: dict, want: dict) -> None:
    assert set(got) == set(want)
    diffs = [(i, c, got[i][c], want[i][c]) for i in sorted(got) for c in ["title", "year", *FIELDS]
             if got[i][c] != want[i][c]]
    assert not diffs, diffs[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patch_movies_equals_replay_in_id_order(spark, folder):
    from cinelake.functions import text as T
    from cinelake.plans import backfill
    from pyspark.sql import functions as F

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    movies = read_input(spark, data_dir, "movies_prev")
    meta = lookups.extract_metadata(read_input(spark, data_dir, "lookup_cache"))
    keyed = movies.select("id", T.lookup_key(F.col("title"), F.col("year")).alias("lookup_key"))
    patches = sorted((r.asDict() for r in keyed.join(meta, "lookup_key").collect()), key=lambda p: p["id"])
    want = replay_patches([r.asDict() for r in movies.collect()], patches)
    got = {r.id: r.asDict() for r in backfill.patch_movies(spark, data_dir).collect()}
    _compare(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_equals_replay_in_candidate_order(spark, folder):
    from cinelake.operators import backfill as B

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    movies = read_input(spark, data_dir, "movies_prev")
    ratings = read_input(spark, data_dir, "ratings_prev")
    candidates = B.backfill_candidates(movies, ratings, 500)
    answers = B.candidate_answers(candidates, read_input(spark, data_dir, "lookup_cache"),
                                  read_input(spark, data_dir, "title_catalog"))
    patches = [r.asDict() for r in B.candidate_patches(answers).join(candidates.select("id", "rank"), "id").collect()]
    patches.sort(key=lambda p: p["rank"])
    want = replay_patches([r.asDict() for r in movies.collect()], patches)
    got = {r.id: r.asDict() for r in B.backfill(movies, ratings, read_input(spark, data_dir, "lookup_cache"),
                                                 read_input(spark, data_dir, "title_catalog"), 500)[0].collect()}
    _compare(got, want)
