"""Reports and rater counts from kept summaries, against the same over all ratings."""

from __future__ import annotations

import os
import tempfile

import pytest

from cinelake import schemas
from cinelake.operators import backfill
from cinelake.operators.raters import monthly_rater_counts
from cinelake.plans import refresh, runs
from cinelake.plans import summaries as S
from cinelake.sources.store import Store
from compare import assert_same, normalise, spark_rows
from test_refresh import Phases


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summaries_after_a_load_equal_all_ratings(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(runs.monthly_rater_counts(spark, data_dir), data_dir, runs.MONTHLY_RATER_COUNTS_SQL)
    phases = Phases(data_dir)
    phases.store({"ratings_prev": runs.AFTER_LOAD_SQL})
    columns, got = spark_rows(runs.reports_after_load(spark, data_dir))
    assert columns == ["report", "position", "label", "avg_rating", "num"]
    assert normalise(got) == normalise(phases.reports())


def _store(spark, sf0001) -> Store:
    return Store.create(spark, os.path.join(tempfile.mkdtemp(prefix="cinelake-store-"), "store"), sf0001)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, schemas.RATINGS)


def test_each_folder_is_summarised_once_and_old_ratings_are_not_read(spark, sf0001):
    store = _store(spark, sf0001)
    S.summarise(store)
    first = store.folders()
    # 40000 and 1 lie in different bitmaps; user 1 rates twice in a month and again in a later batch.
    odd = [(1, 7, 4.0, 0), (1, 8, float("nan"), 86400), (40000, 7, 1e30, 5), (-3, 7, 2.5, None), (0, 7, None, -1)]
    store.replace({}, added={"ratings": store.write(_ratings(spark, odd), "ratings")})
    store.replace({}, added={"ratings": store.write(_ratings(spark, [(1, 7, 0.5, 9)]), "ratings")})
    S.summarise(store)
    after = store.folders()
    assert all(after[name] == first[name] for name in first if " of " in name)
    assert len([name for name in after if " of " in name]) == 2 * len(after["ratings"]) == 6
    read = S.summary(store, "rating_sums").inputFiles() + S.summary(store, "monthly_raters").inputFiles()
    assert not any(folder in path for path in read for folder in after["ratings"])
    tables = dict(zip(schemas.STORED_TABLES, store.read(*schemas.STORED_TABLES)))
    assert normalise(spark_rows(runs.reports(store))[1]) == normalise(spark_rows(refresh.ranked_reports(tables))[1])
    months = {str(r["month"]): r["raters"] for r in monthly_rater_counts(S.summary(store, "monthly_raters")).collect()}
    assert months["1970-01-01"] == 2 and months["1969-12-01"] == 1


def test_replaced_ratings_leave_their_summaries_behind(spark, sf0001):
    store = _store(spark, sf0001)
    S.summarise(store)
    store.replace({"ratings": store.write(_ratings(spark, [(5, 1, 3.0, 0)]), "ratings")})
    assert [r["n"] for r in S.summary(store, "rating_sums").collect()] == [1]
    store.replace({"ratings": store.write(_ratings(spark, []), "ratings")})
    S.summarise(store)
    assert S.summary(store, "monthly_raters").count() == 0 == S.summary(store, "rating_sums").count()


def test_backfill_ranks_movies_by_their_sums(spark, sf0001):
    store = _store(spark, sf0001)
    runs.load(store, movies=False)
    # A rating without a value counts for its movie too.
    store.replace({}, added={"ratings": store.write(_ratings(spark, [(1, 7, None, 5), (2, 7, 3.0, 5)]), "ratings")})
    movies, ratings = store.read("movies", "ratings")
    want = backfill.backfill_candidates(movies, ratings).collect()
    assert want and backfill.backfill_candidates(movies, S.summary(store, "rating_sums")).collect() == want
