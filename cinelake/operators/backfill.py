"""Backfill of missing metadata, most-rated movies first.

A candidate is a rated stored movie lacking a director or an IMDb id. Its
answer is the saved response for its lookup key unless that lookup was
skipped or blocked, else the catalog's title match, else nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import payload as P
from cinelake.functions import text as T
from cinelake.operators import lookups, merge
from cinelake.schemas import METADATA_COLUMNS
from cinelake.session import checkpoint_root

# Statuses of a saved answer the backfill asks again for.
REASK_STATUSES = ["skipped", "blocked"]

#: Candidates that fit into every task's memory with their answers.
SMALL_ROUND = 10_000

OUTCOMES = ["candidates", "enriched", "skipped", "collision_only"]


def candidate_pool(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every candidate with its rating count and ``order`` (most-rated first, then id).

    ``ratings`` may also be sums of parts of the ratings (``reports.movie_rating_sums``).
    Columns: ``id, title, year, num_ratings, order``.
    """
    number = F.count("*") if "rating" in ratings.columns else F.sum("lines")
    counts = ratings.groupBy("movie_id").agg(number.alias("num_ratings"))
    lacking = movies.filter(F.col("director").isNull() | F.col("imdb_id").isNull()).select("id", "title", "year")
    pool = lacking.join(counts, lacking.id == counts.movie_id).drop("movie_id")
    return pool.withColumn("order", F.struct((-F.col("num_ratings")).alias("neg_n"), F.col("id").alias("id")))


def backfill_candidates(movies: DataFrame, ratings: DataFrame, batch: int | None = 500) -> DataFrame:
    """The first ``batch`` candidates, ranked from 1 (None means all)."""
    if batch is not None and batch < 0:
        raise ValueError(f"batch must not be negative, got {batch}")
    pool = candidate_pool(movies, ratings).orderBy("order")
    if batch is not None:
        pool = pool.limit(batch)
    w = Window.orderBy("order")
    return pool.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "title", "year", "num_ratings", "order"
    )


def candidate_answers(candidates: DataFrame, responses: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """The payload each candidate's metadata comes from, and the fresh catalog answers.

    Without a catalog only saved responses answer.

    Adds ``lookup_key``, ``payload`` (null when there is no answer) and
    ``from_catalog``.
    """
    keyed = candidates.withColumn("lookup_key", T.lookup_key(F.col("title"), F.col("year")))
    # Only answers to these candidates are parsed.
    known = responses.join(keyed.select("lookup_key"), "lookup_key", "left_semi")
    saved = lookups.with_status(known).filter(~F.col("status").isin(REASK_STATUSES)).select(
        "lookup_key", F.col("payload").alias("saved_payload")
    )
    if catalog is None:
        hits = keyed.sparkSession.createDataFrame([], "lookup_key string, catalog_payload string")
    else:
        requests = keyed.select("lookup_key", "title", "year").distinct()
        asked = requests.join(saved, "lookup_key", "left_anti")
        hits = lookups.match_titles(asked, catalog, movie_only=True, zero_is_year=True).select(
            "lookup_key", F.col("hit.payload").alias("catalog_payload")
        )
    return (
        keyed.join(saved, "lookup_key", "left")
        .join(hits, "lookup_key", "left")
        .withColumn("payload", F.coalesce("saved_payload", "catalog_payload"))
        .withColumn("from_catalog", F.col("saved_payload").isNull() & F.col("catalog_payload").isNotNull())
        .drop("saved_payload", "catalog_payload")
    )


def candidate_patches(answers: DataFrame) -> DataFrame:
    """Cleaned metadata per candidate (nulls when the answer failed or is missing)."""
    parsed = answers.withColumn("parsed", P.parse(F.col("payload")))
    ok = P.is_success(F.col("payload"), F.col("parsed"))
    meta = P.metadata_columns(F.col("parsed"))
    return parsed.select(
        "id", "order",
        *[F.when(ok, c).alias(name) for c, name in zip(meta, METADATA_COLUMNS)],
    )


def backfill_outcomes(settled: DataFrame) -> DataFrame:
    """Per settled patch (``merge.settle_patches``): enriched, skipped or collision_only (see ``backfill_audit``)."""
    writes = reduce(Column.__or__, (F.col(c).isNotNull() for c in METADATA_COLUMNS))
    outcome = F.when(writes, F.lit("enriched")).when(F.col("refused"), F.lit("collision_only")).otherwise(F.lit("skipped"))
    return settled.select("id", outcome.alias("outcome"))


def backfill_audit(outcomes: DataFrame) -> DataFrame:
    """Counts of candidates and of each outcome; every outcome appears."""
    counts = outcomes.agg(
        F.count("*").alias("candidates"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES[1:]],
    )
    stack = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return counts.selectExpr(f"stack({len(OUTCOMES)}, {stack}) as (outcome, movies)")


def backfill(
    movies: DataFrame, ratings: DataFrame, responses: DataFrame, catalog: DataFrame | None, batch: int | None = 500
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One backfill round over the first ``batch`` candidates (None: all of them).

    Returns ``(movies_next, responses_next, outcomes)``. Claims of an IMDb id
    are settled in candidate order. ``ratings`` may also be sums, as in
    ``candidate_pool``.
    """
    if batch is None:
        candidates = candidate_pool(movies, ratings)
    else:
        candidates = backfill_candidates(movies, ratings, batch)
    # A small round travels to the tables, so that these are read but not shuffled.
    few = F.broadcast if batch is not None and batch <= SMALL_ROUND else lambda rows: rows
    # Candidates come from an aggregate over all ratings and are looked up in
    # several tables; their answers feed the patch, the outcomes and the new
    # responses. So both are materialised once.
    checkpoint_root(movies.sparkSession)
    answers = candidate_answers(few(candidates.checkpoint()), responses, catalog).checkpoint()
    settled = merge.settle_patches(movies, candidate_patches(answers), order="order").checkpoint()
    movies_next = merge.apply_patches(movies, few(settled))
    fresh = few(answers.filter(F.col("from_catalog")).select("lookup_key", "payload").distinct())
    responses_next = lookups.merge_responses(responses, fresh)
    return movies_next, responses_next, backfill_outcomes(settled)
