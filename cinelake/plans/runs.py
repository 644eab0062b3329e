"""Load, backfill, reports and SQL as runs of their own on one store.

    python -m cinelake.plans.runs create /shared/store --data /data/catalog
    python -m cinelake.plans.runs load /shared/store --catalog
    python -m cinelake.plans.runs backfill /shared/store
    python -m cinelake.plans.runs reports /shared/store
    python -m cinelake.plans.runs sql /shared/store --script questions.sql

Each run starts from the tables that the one before it left.
"""

from __future__ import annotations

import argparse
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.operators import backfill as B
from cinelake.operators import raters
from cinelake.plans import load as L
from cinelake.plans.backfill import BATCH
from cinelake.plans.refresh import ranked_reports
from cinelake.plans.script import read_script, run_statements
from cinelake.plans.sqlparts import CONFORMED_CTE, with_ctes
from cinelake.plans.summaries import summarise, summary
from cinelake.session import build_session, new_location
from cinelake.sources.store import Store
from cinelake.sources.tables import read_input, write_and_reopen

log = logging.getLogger(__name__)


def _year(received_at: F.Column) -> F.Column:
    """The UTC year of a time, whatever the session's time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds(received_at) / 86400).cast("int")))


def load(store: Store, movies: bool = True, catalog: bool = False, year: int | None = None, limit: int | None = None) -> None:
    """Load the store's raw lines into its tables.

    movies: whether to load movie lines too, the first ``limit`` if given;
    catalog: look up open titles first; year: only rating lines that arrived in it.
    """
    stored = L.StoredTables(*store.read(*schemas.STORED_TABLES))
    movie_rows, rating_rows, responses, titles = store.read("movie_rows", "rating_rows", "responses", "title_catalog")
    if year is not None:
        first, last = (F.timestamp_seconds(F.unix_date(F.lit(f"{y}-01-01").cast("date")) * F.lit(86400)) for y in (year, year + 1))
        rating_rows = rating_rows.where((F.col("received_at") >= first) & (F.col("received_at") < last))
    folder = f"{store.path}/tables"
    if not movies:
        phase = L.rating_phase(rating_rows, stored.movies.select("id"), stored.ratings)
        L.write_rejected(store.spark, phase)
        store.replace({}, added={"ratings": store.write(phase.added, "ratings-added")})
        summarise(store)
        return
    written = L.run_load(store.spark, stored, movie_rows, rating_rows, responses, titles if catalog else None, limit=limit, folder=folder)
    tables = {t: getattr(written, t) for t in ("movies", "genres", "movie_genres", "responses")}
    store.replace(tables, added={"ratings": written.ratings_added})
    summarise(store)


def backfill(store: Store, batch: int = BATCH) -> dict[str, int]:
    """One backfill round on the store's tables; returns its outcomes, which the store keeps too."""
    movies, responses, catalog = store.read("movies", "responses", "title_catalog")
    movies, responses, outcomes = B.backfill(movies, summary(store, "rating_sums"), responses, catalog, batch)
    tables = {"movies": store.write(movies, "movies"), "responses": store.write(responses, "responses")}
    counts = {r["outcome"]: r["movies"] for r in B.backfill_audit(outcomes).collect()}  # four rows
    rows = store.spark.createDataFrame(list(counts.items()), "outcome string, movies long")
    store.replace(tables, added={"backfill_audit": store.write(rows, "backfill_audit")})
    log.info("backfill round: %s", counts)
    return counts


def reports(store: Store) -> DataFrame:
    """The standard reports on the store's tables, from the sums that its loads keep of the ratings."""
    tables = ("movies", "genres", "movie_genres")
    return ranked_reports(dict(zip(tables, store.read(*tables))) | {"ratings": summary(store, "rating_sums")})


def yearly_runs(spark: SparkSession, data_dir: str, batch: int = BATCH) -> DataFrame:
    """Load, backfill and report once for each year in which ratings arrived, on one store, to follow the reports.

    The first run loads the movie lines too. Returns the reports' rows with the run's year.
    """
    years = read_input(spark, data_dir, "rating_rows").select(_year(F.col("received_at")).alias("year")).distinct()
    store = Store.create(spark, new_location(spark, "store"), data_dir)
    parts = []
    for i, year in enumerate(sorted(r["year"] for r in years.collect())):
        load(store, movies=i == 0, year=year)
        backfill(store, batch)
        rows = reports(store).select(F.lit(year).alias("run_year"), "*")
        parts.append(write_and_reopen(rows, spark, "reports", rows.schema))
    return reduce(DataFrame.union, parts) if parts else reports(store).select(F.lit(0).alias("run_year"), "*").where("false")


def _after_rating_load(spark: SparkSession, data_dir: str) -> Store:
    """A store over the tables of a data folder, after a load of the arrived ratings of stored movies."""
    store = Store.create(spark, new_location(spark, "store"), data_dir)
    load(store, movies=False)
    return store


def reports_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard reports after a load of ratings, from kept sums for each movie, without reading stored ratings again."""
    return reports(_after_rating_load(spark, data_dir))


def monthly_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users rated in each UTC month, after a load of ratings, from the bitmaps of users that loads keep."""
    return raters.monthly_rater_counts(summary(_after_rating_load(spark, data_dir), "monthly_raters"))


# DuckDB SQL: the ratings in the store after that load, and what is counted from them (tables as views by name).
AFTER_LOAD_SQL = with_ctes(CONFORMED_CTE, "\nknown AS (SELECT id FROM movies_prev)", L.RATING_LOAD_CTE) + """
SELECT * FROM ratings_prev UNION ALL SELECT user_id, movie_id, rating, "timestamp" FROM added
"""
MONTHLY_RATER_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', make_timestamp("timestamp" * 1000000)) AS DATE) AS month, count(DISTINCT user_id) AS raters
FROM ({AFTER_LOAD_SQL}) WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cinelake.plans.runs", description=__doc__.splitlines()[0])
    parser.add_argument("run", choices=["create", "load", "backfill", "reports", "sql"])
    parser.add_argument("store", help="the store's folder")
    parser.add_argument("--data", help="create: the data folder whose tables the store starts with")
    parser.add_argument("--catalog", action="store_true", help="load: look up open titles in the catalog")
    parser.add_argument("--n", type=int, help="load: movie lines to take")
    parser.add_argument("--batch", type=int, default=BATCH, help="backfill: movies in the round")
    parser.add_argument("--script", help="sql: a file of statements that end with semicolons")
    parser.add_argument("--output", help="reports, sql: write the rows as Parquet to this new location")
    args = parser.parse_args(argv)
    needed = {"create": "data", "sql": "script"}.get(args.run)
    if needed and getattr(args, needed) is None:
        parser.error(f"{args.run} needs --{needed}")
    spark = build_session(app_name=f"cinelake-{args.run}")
    store = Store(spark, args.store)
    if args.run == "create":
        Store.create(spark, args.store, args.data)
    elif args.run == "load":
        load(store, catalog=args.catalog, limit=args.n)
    elif args.run == "backfill":
        print(backfill(store, args.batch))
    else:
        tables = dict(zip(schemas.STORED_TABLES, store.read(*schemas.STORED_TABLES)))
        rows = reports(store) if args.run == "reports" else run_statements(spark, tables, read_script(spark, args.script))
        if args.output:
            rows.write.parquet(args.output)
        else:
            rows.show(1000, truncate=False)


if __name__ == "__main__":
    main()
