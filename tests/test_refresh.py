"""The whole run from load to reports, against its phases stated in SQL one after the other."""

from __future__ import annotations

import json
import os
import tempfile

import duckdb
import pytest

from cinelake.operators import lookups
from cinelake.plans import backfill, load, refresh, reports, runs, script
from cinelake.plans import lookups as lookups_plan
from cinelake.sources.store import Store
from compare import TABLES, normalise, spark_rows


REPORTS = [
    ("top_rated_movie", reports.TOP_RATED_MOVIE_SQL, "title, avg_rating, num_ratings"),
    ("top_genres", reports.TOP_GENRES_SQL, "genre, avg_rating, num_ratings"),
    ("top_director", reports.TOP_DIRECTOR_SQL, "director, NULL, movie_count"),
    ("ratings_by_year", reports.RATINGS_BY_YEAR_SQL, "CAST(year AS VARCHAR), avg_rating, num_ratings"),
]
LOADED = {
    "movies_prev": load.LOAD_MOVIES_SQL,
    "genres_prev": load.MERGE_GENRES_SQL,
    "movie_genres_prev": load.MERGE_MOVIE_GENRES_SQL,
    "ratings_prev": load.LOAD_RATINGS_SQL,
}
OVERVIEW_SQL = """
SELECT m.id, m.title, m.year, m.imdb_id, m.director, m.plot, m.box_office, m.released, m.runtime_minutes,
       coalesce((SELECT list(DISTINCT g.name ORDER BY g.name) FROM movie_genres_prev l JOIN genres_prev g ON g.id = l.genre_id
                 WHERE l.movie_id = m.id), []) AS genres,
       coalesce(r.n, 0) AS num_ratings, r.mean AS avg_rating
FROM movies_prev m LEFT JOIN (SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM ratings_prev GROUP BY movie_id) r ON r.movie_id = m.id
"""


class Phases:
    """The tables of a data folder in DuckDB, replaced phase by phase by what SQL says of the phase."""

    def __init__(self, data_dir: str):
        self.con, self.n = duckdb.connect(), 0
        self.con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            self.con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")

    def store(self, results: dict[str, str]) -> None:
        self.n += 1
        for table, sql in results.items():
            self.con.execute(f"CREATE TABLE phase{self.n}_{table} AS {sql}")
        for table in results:
            self.con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM phase{self.n}_{table}")

    def reports(self) -> list[tuple]:
        found = []
        for name, sql, order in REPORTS:
            rows = self.con.execute(f"SELECT {order} FROM ({sql}) t").fetchall()
            if name == "top_genres":
                rows.sort(key=lambda r: (-r[1], r[0]))
            if name == "ratings_by_year":
                rows.sort(key=lambda r: (r[0] is not None, int(r[0] or 0)))
            found += [(name, i, *row) for i, row in enumerate(rows, 1)]
        return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_full_refresh_and_runs_by_command_equal_their_phases(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    phases = Phases(data_dir)
    phases.store(LOADED)
    phases.store({"movies_prev": backfill.BACKFILL_METADATA_SQL})
    columns, got = spark_rows(refresh.full_refresh(spark, data_dir))
    assert columns == ["report", "position", "label", "avg_rating", "num"]
    assert normalise(got) == normalise(phases.reports())
    store, out = (os.path.join(tempfile.mkdtemp(prefix="cinelake-store-"), x) for x in ("store", "out"))
    for command in (["create", store, "--data", data_dir], ["load", store], ["backfill", store], ["reports", store, "--output", out]):
        runs.main(command)
    assert normalise(map(tuple, spark.read.parquet(out).collect())) == normalise(phases.reports())


@pytest.mark.parametrize("folder", ["odd"])
def test_yearly_runs_equal_their_phases(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    phases = Phases(data_dir)
    phases.con.execute("CREATE TABLE all_ratings AS FROM rating_rows")
    years = [y for (y,) in phases.con.execute("SELECT DISTINCT year(received_at) FROM all_ratings ORDER BY 1").fetchall()]
    want = []
    for i, year in enumerate(years):
        phases.con.execute(f"CREATE OR REPLACE VIEW rating_rows AS SELECT * FROM all_ratings WHERE year(received_at) = {year}")
        phases.store(LOADED if i == 0 else {"ratings_prev": load.LOAD_RATINGS_SQL})
        phases.store({"movies_prev": backfill.BACKFILL_METADATA_SQL})
        want += [(year, *row) for row in phases.reports()]
    columns, got = spark_rows(runs.yearly_runs(spark, data_dir))
    assert columns == ["run_year", "report", "position", "label", "avg_rating", "num"]
    assert normalise(got) == normalise(want) and len(years) > 1


def test_a_stopped_run_leaves_the_last_state(spark, sf0001, monkeypatch):
    store = Store.create(spark, os.path.join(tempfile.mkdtemp(prefix="cinelake-store-"), "store"), sf0001)
    before, ratings = store.folders(), store.read("ratings")[0].count()

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(load, "rating_phase", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        runs.load(store)
    assert store.folders() == before and store.read("ratings")[0].count() == ratings
    monkeypatch.undo()
    runs.load(store)
    assert store.folders()["ratings"][:-1] == before["ratings"] and store.read("ratings")[0].count() > ratings


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_with_lookups_equals_its_phases(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    phases = Phases(data_dir)
    phases.store({"lookup_cache": lookups_plan.MERGE_RESPONSES_SQL})
    phases.store(LOADED)
    columns, got = spark_rows(refresh.load_with_lookups(spark, data_dir))
    want = phases.con.execute(OVERVIEW_SQL)
    assert columns == [c[0] for c in want.description]
    assert normalise(got) == normalise(want.fetchall())


def test_script_goes_on_after_a_failure(spark, sf0001, tmp_path):
    file = tmp_path / "questions.sql"
    file.write_text("""-- semicolons; in comments
        SELECT 'a;b' AS x, CAST(NULL AS INT) AS x; ;
        SELECT nothing FROM nowhere;
        SELECT CAST('x' AS INT);
        SELECT id FROM movies ORDER BY id DESC;
        SELECT 1 WHERE false""")
    rows = [tuple(r) for r in script.run_sql_script(spark, sf0001, str(file)).collect()]
    ids = sorted((r.id for r in spark.read.parquet(f"{sf0001}/movies_prev.parquet").collect()), reverse=True)
    want = [(1, 1, "ok", ["x", "x"], ["a;b", None]), (2, 0, "error", None, None), (3, 0, "error", None, None), (5, 0, "empty", None, None)]
    assert sorted(rows) == sorted(want + [(4, i, "ok", ["id"], [str(x)]) for i, x in enumerate(ids, 1)])
    by_default = script.run_sql_script(spark, sf0001).where("row < 2").collect()
    assert {r.statement: r.status for r in by_default} == {1: "ok", 2: "empty", 3: "error", 4: "ok"}


def test_load_from_files_whose_columns_are_ordered_differently(spark):
    # Made-up films, ratings and answers.
    folder = tempfile.mkdtemp(prefix="cinelake-raw-")
    texts = {
        "movies-1.csv": 'movieId,title,genres\n1,"Long Tide, The (2001)",Drama|Comedy\n2,Paper Harbor,\n,Nobody,Drama\n',
        "movies-2.csv": '"title","movieId"\n"Say ""Hi"" (1999)","3"\n"","4"\n',
        "ratings-1.csv": "userId,movieId,rating,timestamp\n7,1,4.0,100\n7,1,2.0,100\n7,9,5.0,100\n",
        "ratings-2.csv": "rating,movieId,userId\n1.0,1,8\n1.0,1,8\n,1,8\n",
        "responses-1.json": json.dumps({"Long Tide, The||2001": {"Response": "True", "imdbID": "tt1", "Director": "A. Maker"}}) + "\n",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf8") as file:
            file.write(text)
    rows = {r.id: r for r in refresh.load_raw_files(spark, folder).collect()}
    assert {k: (r.title, r.year, r.imdb_id, r.director, r.genres, r.num_ratings, r.avg_rating) for k, r in rows.items()} == {
        1: ("Long Tide, The", 2001, "tt1", "A. Maker", ["Comedy", "Drama"], 3, 2.0),
        2: ("Paper Harbor", None, None, None, [], 0, None),
        3: ('Say "Hi"', 1999, None, None, [], 0, None),
    }
    assert [r.id for r in refresh.load_raw_files(spark, folder, n=1).collect()] == [1]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh.load_raw_files(spark, tempfile.mkdtemp(prefix="cinelake-raw-"))


def test_plain_titles_find_moved_articles_and_near_years(spark):
    # Made-up titles.
    catalog = spark.createDataFrame(
        [("tt1", "The Harbor (Director's Cut)", 2000, "movie", 2, "{}"), ("tt2", "the  HARBOR", 2001, "movie", 1, "{}"),
         ("tt3", "The Harbor", None, "movie", 0, "{}"), ("tt4", "The Harbor", 2000, "series", 0, "{}"), ("tt5", "(Untitled)", 1990, "movie", 5, "{}")],
        "imdb_id string, title string, year int, type string, search_rank long, payload string",
    )
    requests = [("a", "Harbor, The", 2000), ("b", "Harbor, The", 2002), ("c", "harbor, the", None), ("d", "Harbor, The", 2003), ("e", "(Untitled) (again)", 1991)]
    found = lookups.match_plain_titles(spark.createDataFrame(requests, "lookup_key string, title string, year int"), catalog)
    assert {r.lookup_key: r.imdb_id for r in found.collect()} == {"a": "tt1", "b": "tt2", "c": "tt3", "d": None, "e": "tt5"}
