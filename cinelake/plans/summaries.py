"""Summaries of a store's ratings that each load adds to, so that reports don't read old ratings again.

Ratings lie in one folder for each load. Every folder is summarised once: sums
for each movie, and a bitmap of users for each month. The store keeps both under
the name of the folder they sum up. Ratings written anew have a new folder, so
no outdated summary is ever read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from cinelake import schemas
from cinelake.operators.raters import monthly_rater_bits
from cinelake.operators.reports import movie_rating_sums
from cinelake.sources.store import Store

#: What is kept of each folder of ratings, and its columns.
KINDS = {
    "rating_sums": (movie_rating_sums, "movie_id long, n long, s decimal(38,0), rest double, lines long"),
    "monthly_raters": (monthly_rater_bits, "month date, part long, bits binary"),
}


def _ratings(store: Store, folders: list[str]) -> DataFrame:
    return store.spark.read.schema(schemas.RATINGS).parquet(*folders)


def summarise(store: Store) -> None:
    """Summarise the folders of ratings that have no summary yet; others are not read."""
    known = store.folders()
    made = {}
    for kind, (summary, _) in KINDS.items():
        for folder in known.get("ratings", []):
            if f"{kind} of {folder}" not in known:
                made[f"{kind} of {folder}"] = store.write(summary(_ratings(store, [folder])), kind)
    if made:
        store.replace(made)


def summary(store: Store, kind: str) -> DataFrame:
    """The summaries of all ratings in the store, one after the other; what has none yet is summarised on the way."""
    known = store.folders()
    folders = known.get("ratings", [])
    make, columns = KINDS[kind]
    kept = [path for folder in folders for path in known.get(f"{kind} of {folder}", [])]
    new = [folder for folder in folders if f"{kind} of {folder}" not in known]
    parts = [store.spark.read.schema(columns).parquet(*kept)] if kept else []
    parts += [make(_ratings(store, new))] if new else []
    return reduce(DataFrame.unionByName, parts) if parts else store.spark.createDataFrame([], columns)
