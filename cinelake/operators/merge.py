"""Keyed merges that turn the stored tables and a batch into the next tables.

Plain Parquet has no MERGE or UPDATE, so each merge is a join between the
stored table and a batch collapsed to one row per key, followed by a union.
Every merge returns a new DataFrame; writing it to a new location is the
caller's step (see ``cinelake.sources.tables.write_new``).
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cinelake.schemas import METADATA_COLUMNS, MOVIE_COLUMNS, RATING_COLUMNS
from cinelake.session import checkpoint_root

#: The time of what was stored before a batch: before every claim.
STORED = -(2**63)
#: Claims of ids that change hands which one task applies in turn: some tens of MB, a few seconds.
REPLAY_UP_TO = 1_000_000
#: Days are counted up to this number and from 0 again, so that there are never more of them.
DAYS = 2**16


def known_movie_ids(stored_movies: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct ids of stored movies and of valid movie lines, with where each occurs.

    ``lines`` needs ``movie_id``. Columns: ``id, in_store, in_file``.
    """
    store = stored_movies.select(F.col("id")).filter(F.col("id").isNotNull()).distinct().withColumn("in_store", F.lit(True))
    file = lines.select(F.col("movie_id").alias("id")).distinct().withColumn("in_file", F.lit(True))
    return store.join(file, "id", "full_outer").select(
        "id",
        F.coalesce("in_store", F.lit(False)).alias("in_store"),
        F.coalesce("in_file", F.lit(False)).alias("in_file"),
    )


def grant_claims(claims: DataFrame, stored_movies: DataFrame, order: str) -> DataFrame:
    """Decide which claims of an IMDb id succeed; adds a boolean ``granted``.

    ``claims`` needs ``movie_id``, a non-null ``imdb_id`` and the ``order``
    column. An id already held in the store stays with its holder: the
    holder's claim succeeds, every other is refused. An id nobody holds goes
    to the movie whose claim comes first in ``order``; that movie's repeated
    claims of it all succeed. Claims are judged against the store as it was
    before the batch.

    Per id the work is one aggregate and two joins, never a window, so an id
    claimed by a large share of the lines (such as N/A) is split across tasks.
    """
    holders = (
        stored_movies.filter(F.col("imdb_id").isNotNull())
        .select("imdb_id", F.col("id").alias("movie_id"))
        .distinct()
    )
    first = claims.groupBy("imdb_id").agg(F.min_by("movie_id", F.col(order)).alias("first_movie"))
    holders = holders.join(claims.select("imdb_id"), "imdb_id", "left_semi")
    held = holders.select("imdb_id").distinct().withColumn("held", F.lit(True))
    per_id = first.join(held, "imdb_id", "left")
    return (
        claims.join(per_id, "imdb_id", "left")
        .join(holders.withColumn("is_holder", F.lit(True)), ["imdb_id", "movie_id"], "left")
        .withColumn(
            "granted",
            F.coalesce(F.col("is_holder"), F.lit(False))
            | (~F.coalesce(F.col("held"), F.lit(False)) & (F.col("movie_id") == F.col("first_movie"))),
        )
        .drop("first_movie", "held", "is_holder")
    )


def _with_leave(events: DataFrame) -> DataFrame:
    """Add ``leave``: when the movie, holding the event's id from then on, takes another one.

    ``events`` needs ``movie_id, imdb_id, at`` and ``granted``. The windows run
    per movie and only carry the latest row seen.
    """
    later = Window.partitionBy("movie_id").orderBy("at")
    sooner = Window.partitionBy("movie_id").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    past = later.rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.when(F.col("granted"), F.col("imdb_id")), ignorenulls=True).over(past)
    moves = events.withColumn("_moves", F.col("granted") & ~F.col("imdb_id").eqNullSafe(before))
    # The next move, and the one after it in case the next is to this very id.
    after = F.last(F.when(F.col("_moves"), F.col("at")), ignorenulls=True).over(sooner)
    moves = moves.withColumn("_after", after)
    step = F.last(F.when(F.col("_moves"), F.struct("imdb_id", "at", "_after")), ignorenulls=True).over(sooner)
    moves = moves.withColumn("_next", step)
    leave = F.when(F.col("_next.imdb_id") == F.col("imdb_id"), F.col("_next._after")).otherwise(F.col("_next.at"))
    return moves.withColumn("leave", leave).select("movie_id", "imdb_id", "at", "leave")


def _next_claims(events: DataFrame) -> DataFrame:
    """For each claim whose movie leaves the id again, the first claim of that id after it left: imdb_id, at, next.

    Claims and times of leaving are sorted into ranges, which cut through the
    claims of an id where it has many. Within a range the next claim is looked
    up by a window; behind its last one lies the first of a later range.
    """
    claim = F.struct("imdb_id", "place")
    rows = (
        events.select("imdb_id", F.col("at").alias("place"), F.lit(None).cast("long").alias("at"))
        .unionByName(events.where("leave is not null").select("imdb_id", F.col("leave").alias("place"), "at"))
        .repartitionByRange("imdb_id", "place")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    heads = rows.groupBy("part").agg(F.min(F.when(F.col("at").isNull(), claim)).alias("head"))
    later = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    heads = heads.select("part", F.last("head", ignorenulls=True).over(later).alias("beyond"))
    backwards = Window.partitionBy("part").orderBy(F.desc("imdb_id"), F.desc("place"))
    within = F.last(F.when(F.col("at").isNull(), claim), ignorenulls=True).over(backwards)
    found = rows.withColumn("within", within).where("at is not null").join(heads, "part")
    found = found.select("imdb_id", "at", F.coalesce("within", "beyond").alias("found"))
    return found.where("found.imdb_id = imdb_id").select("imdb_id", "at", F.col("found.place").alias("next"))


def _takes(events: DataFrame) -> DataFrame:
    """The claims by which an id changes hands: imdb_id and at.

    The first claim takes the id, and whoever claims it first after its holder
    left takes it next. These steps are followed by pointer doubling: each round
    doubles the reach of all pointers and the number of takes known, so a chain
    of a million takes needs twenty rounds of joins.
    """
    steps = _next_claims(events).checkpoint()
    takes = events.groupBy("imdb_id").agg(F.min("at").alias("at"))
    while not steps.isEmpty():
        reached = takes.join(steps, ["imdb_id", "at"]).select("imdb_id", F.col("next").alias("at"))
        takes = takes.unionByName(reached).checkpoint()
        further = steps.select("imdb_id", F.col("at").alias("next"), F.col("next").alias("further"))
        steps = steps.join(further, ["imdb_id", "next"]).select("imdb_id", "at", F.col("further").alias("next")).checkpoint()
    return takes


def _settle(events: DataFrame) -> DataFrame:
    """at and granted of each claim, given when its movie would leave the id.

    Besides the takes themselves, those claims are granted that the holder
    makes again before it leaves.
    """
    takes = _takes(events).withColumn("takes", F.lit(True))
    own = Window.partitionBy("imdb_id", "movie_id").orderBy("at")  # one movie's claims of one id
    held = F.last(F.when(F.col("takes"), F.struct(F.coalesce("leave", F.lit(2**63 - 1)).alias("until"))), ignorenulls=True).over(own)
    judged = events.join(takes, ["imdb_id", "at"], "left").withColumn("held", held)
    return judged.where(F.col("at") > STORED).select("at", F.coalesce(F.col("at") < F.col("held.until"), F.lit(False)).alias("granted"))


def _movable_ids(claims: DataFrame, stored_movies: DataFrame) -> DataFrame:
    """Ids some claiming movie may give up: all ids of movies seen with two ids.

    A movie meeting only one id (stored or claimed) never gives it up, so
    claims of any other id are settled by the store-before-the-batch rule.
    """
    stored = stored_movies.filter(F.col("imdb_id").isNotNull()).select(F.col("id").alias("movie_id"), "imdb_id")
    seen = (
        claims.select("movie_id", "imdb_id")
        .unionByName(stored.join(claims.select("movie_id").distinct(), "movie_id", "left_semi"))
        .distinct()
    )
    movers = seen.groupBy("movie_id").count().filter(F.col("count") > 1).select("movie_id")
    return seen.join(movers, "movie_id", "left_semi").select("imdb_id").distinct()


def _replay(events: DataFrame) -> DataFrame:
    """at and granted of each claim, decided by one task that applies them in turn."""

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holder: dict[str, int] = {}
        held: dict[int, str] = {}
        for batch in batches:
            granted = []
            for movie, imdb_id in zip(batch["movie_id"], batch["imdb_id"]):
                granted.append(holder.get(imdb_id, movie) == movie)
                if granted[-1]:
                    holder.pop(held.get(movie), None)
                    holder[imdb_id], held[movie] = movie, imdb_id
            yield pd.DataFrame({"at": batch["at"], "granted": granted})

    in_turn = events.select("movie_id", "imdb_id", "at").repartition(1).sortWithinPartitions("at")
    return in_turn.mapInPandas(decide, "at long, granted boolean").where(F.col("at") > STORED)


def grant_claims_in_order(claims: DataFrame, stored_movies: DataFrame, order: str, replay_up_to: int = REPLAY_UP_TO) -> DataFrame:
    """Decide claims exactly as applying them one at a time in ``order``.

    A claim succeeds unless another movie holds the id at that moment; a
    movie that takes a new id gives up its old one, which the next claim may
    then take. Only ids of movies seen with two ids can change hands, so
    claims of other ids are settled by ``grant_claims`` directly. Of the rest,
    up to ``replay_up_to`` claims and stored ids are applied in turn by one task.
    With more, a pass follows each id from holder to holder, given when each movie
    would leave the id by the current decisions; passes repeat until decisions
    stay the same, at most once per link of the longest chain of give-ups
    (usually one or two), and no task holds all claims of an id. The result is
    the same either way. ``claims`` needs ``movie_id``, a non-null ``imdb_id``
    and a unique ``order``.
    """
    spark = claims.sparkSession
    checkpoint_root(spark)
    claims = claims.checkpoint()
    movable = _movable_ids(claims, stored_movies).checkpoint()
    fixed = grant_claims(claims.join(movable, "imdb_id", "left_anti"), stored_movies, order)
    if movable.isEmpty():
        return fixed
    moving = claims.join(movable, "imdb_id", "left_semi")
    if moving.schema[order].dataType == LongType():
        moving = moving.withColumn("at", F.col(order))
    else:  # number the claims: ids rise from partition to partition, and within each
        ranges = moving.repartitionByRange(order).sortWithinPartitions(order)
        moving = ranges.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    held = stored_movies.join(movable, "imdb_id", "left_semi").groupBy("imdb_id").agg(F.min("id").alias("movie_id"))
    held = held.select("movie_id", "imdb_id", F.lit(STORED).alias("at"), F.lit(True).alias("granted"))
    events = moving.select("movie_id", "imdb_id", "at").unionByName(held.drop("granted"))
    if events.limit(replay_up_to + 1).count() <= replay_up_to:
        return fixed.unionByName(moving.join(_replay(events), "at").select(*fixed.columns))
    decided = grant_claims(moving, stored_movies, "at").checkpoint()
    while True:
        events = _with_leave(decided.select("movie_id", "imdb_id", "at", "granted").unionByName(held)).checkpoint()
        judged = decided.withColumnRenamed("granted", "_old").join(_settle(events), "at").checkpoint()
        decided = judged.drop("_old")
        if judged.where("granted != _old").isEmpty():
            return fixed.unionByName(decided.select(*fixed.columns))


def resolve_unique_imdb(lines: DataFrame, stored_movies: DataFrame, in_order: bool = True) -> DataFrame:
    """Null the ``imdb_id`` of every line whose claim is refused.

    ``lines`` needs ``line_no, movie_id, imdb_id``; other columns pass through.
    With ``in_order`` claims are settled as lines applied one at a time
    (``grant_claims_in_order``), else against the store before the batch
    (``grant_claims``).
    """
    claims = lines.filter(F.col("imdb_id").isNotNull())
    judge = grant_claims_in_order if in_order else grant_claims
    decided = judge(claims.select("line_no", "movie_id", "imdb_id"), stored_movies, "line_no")
    refused = decided.filter(~F.col("granted")).select("line_no", F.lit(True).alias("_refused"))
    return (
        lines.join(refused, "line_no", "left")
        .withColumn("imdb_id", F.when(F.col("_refused").isNull(), F.col("imdb_id")))
        .drop("_refused")
    )


def _last_non_null(col: str, order: str) -> Column:
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order))).alias(col)


def upsert_movies(
    stored_movies: DataFrame,
    batch: DataFrame,
    loaded_at: datetime | Column | None = None,
) -> DataFrame:
    """Apply batch lines to the stored movies in line order, as repeated upserts.

    ``batch`` needs ``line_no, movie_id, title, year`` and may carry any of the
    metadata columns (absent ones count as null). Per id, the last line gives
    title and year (a null year included) and each metadata field takes its
    last non-null value, else the stored one. New ids are inserted with
    ``created_at = loaded_at`` (the current time by default); stored ids keep
    theirs. One row per id of either side.
    """
    for col in METADATA_COLUMNS:
        if col not in batch.columns:
            batch = batch.withColumn(col, F.lit(None))
    collapsed = batch.groupBy("movie_id").agg(
        F.max_by(F.struct("title", "year"), F.col("line_no")).alias("_ty"),
        *[_last_non_null(c, "line_no") for c in METADATA_COLUMNS],
    )
    if loaded_at is None:
        created = F.current_timestamp()
    elif isinstance(loaded_at, Column):
        created = loaded_at
    else:
        created = F.lit(loaded_at)
    s = stored_movies.alias("s")
    b = collapsed.alias("b")
    in_batch = F.col("b.movie_id").isNotNull()
    joined = s.join(b, F.col("s.id") == F.col("b.movie_id"), "full_outer")
    cols = {
        "id": F.coalesce(F.col("s.id"), F.col("b.movie_id")),
        "title": F.when(in_batch, F.col("b._ty.title")).otherwise(F.col("s.title")),
        "year": F.when(in_batch, F.col("b._ty.year")).otherwise(F.col("s.year")),
        **{c: F.coalesce(F.col(f"b.{c}"), F.col(f"s.{c}")) for c in METADATA_COLUMNS},
        "created_at": F.coalesce(F.col("s.created_at"), created),
    }
    return joined.select(*[cols[c].cast(stored_movies.schema[c].dataType).alias(c) for c in MOVIE_COLUMNS])


def merge_genres(stored_genres: DataFrame, exploded: DataFrame) -> DataFrame:
    """Stored genres plus names not yet stored, numbered in first-seen order.

    ``exploded`` needs ``line_no, position, genre``. New ids continue above
    the stored maximum without gaps; stored ids never change. The numbering
    window sees only the distinct new names, which are few.
    """
    first_seen = exploded.groupBy(F.col("genre").alias("name")).agg(
        F.min(F.struct("line_no", "position")).alias("_first")
    )
    new_names = first_seen.join(stored_genres.select("name"), "name", "left_anti")
    top = stored_genres.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = new_names.select(
        (F.row_number().over(Window.orderBy("_first")) + top).cast("long").alias("id"), "name"
    )
    return stored_genres.select("id", "name").unionByName(numbered)


def genre_links(exploded: DataFrame, genres: DataFrame) -> DataFrame:
    """(movie_id, genre_id) of exploded lines, names resolved to ids."""
    return exploded.join(genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")), "genre").select(
        "movie_id", "genre_id"
    )


def merge_movie_genres(stored_links: DataFrame, links: DataFrame) -> DataFrame:
    """Union of stored and new links, each pair once; links are never removed."""
    return stored_links.select("movie_id", "genre_id").unionByName(links.select("movie_id", "genre_id")).distinct()


def new_ratings(stored: DataFrame, batch: DataFrame, null_safe: bool = False) -> DataFrame:
    """Batch rating lines to add: the first line of each key not yet stored.

    ``batch`` needs ``line_no, user_id, movie_id, rating, timestamp``. Keys are
    (user_id, movie_id, timestamp); the smallest line number wins and a stored
    rating is never replaced. A null timestamp is a key of its own on every
    line unless ``null_safe``, in which case it matches other null timestamps.

    Keys are collapsed with an aggregate (partial aggregation before the
    shuffle), so re-sent lines of a hot movie are combined map-side.
    """
    key = ["user_id", "movie_id", "timestamp"]
    keyed = batch.filter(F.col("timestamp").isNotNull())
    first = keyed.groupBy(*key).agg(F.min_by("rating", "line_no").alias("rating"))
    stored_keys = stored.filter(F.col("timestamp").isNotNull()).select(*key)
    added = first.join(_colliding(stored_keys, first, key), key, "left_anti")
    nulls = batch.filter(F.col("timestamp").isNull())
    if null_safe:
        pair = ["user_id", "movie_id"]
        first_null = nulls.groupBy(*pair).agg(F.min_by("rating", "line_no").alias("rating"))
        stored_null = stored.filter(F.col("timestamp").isNull()).select(*pair)
        added_null = first_null.join(_colliding(stored_null, first_null, pair), pair, "left_anti").withColumn(
            "timestamp", F.lit(None).cast("long")
        )
    else:
        added_null = nulls
    return added.select(*RATING_COLUMNS).unionByName(added_null.select(*RATING_COLUMNS))


def _colliding(stored_keys: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Stored keys that also occur in the batch, found without shuffling the store.

    Stored ratings of days on which the batch has none are dropped where they
    are read. The batch's keys are the build side of a semi-join (broadcast when
    the batch is small), so the large stored table is only scanned; the anti-join
    that follows meets just the few colliding keys.
    """
    if "timestamp" in key:
        day = F.pmod(F.floor(F.col("timestamp") / 86400), F.lit(DAYS)).alias("_day")
        days = F.broadcast(batch.select(day).distinct())
        stored_keys = stored_keys.select("*", day).join(days, "_day", "left_semi").drop("_day")
    return stored_keys.join(batch.select(*key).distinct(), key, "left_semi").distinct()


def append_ratings(stored: DataFrame, batch: DataFrame, null_safe: bool = False) -> DataFrame:
    """Stored ratings plus the rows ``new_ratings`` adds, repeats kept."""
    return stored.select(*RATING_COLUMNS).unionByName(new_ratings(stored, batch, null_safe))


def supplied(col: str) -> Column:
    """Whether a patch supplies a value: non-null, and for text non-empty."""
    c = F.col(col)
    if col in ("runtime_minutes", "released"):
        return c.isNotNull()
    return c.isNotNull() & (c != F.lit(""))


def settle_patches(stored_movies: DataFrame, patches: DataFrame, order: str = "id", in_order: bool = True) -> DataFrame:
    """What each patch may write: id, the supplied metadata (else null) and ``refused``.

    ``patches`` needs ``id``, the ``order`` column and the metadata columns;
    at most one patch per id. An ``imdb_id`` is refused, and null here, where
    another movie holds it, with patches applied one at a time in ``order``
    (``grant_claims_in_order``), or judged against the store before the batch
    (``grant_claims``) when ``in_order`` is false.
    """
    p = patches.select(
        "id", F.col(order).alias("_order"), *[F.when(supplied(c), F.col(c)).alias(c) for c in METADATA_COLUMNS]
    )
    claims = p.filter(F.col("imdb_id").isNotNull()).select(F.col("id").alias("movie_id"), "imdb_id", "_order")
    decided = (grant_claims_in_order if in_order else grant_claims)(claims, stored_movies, "_order")
    refused = decided.filter(~F.col("granted")).select(F.col("movie_id").alias("id"), F.lit(True).alias("refused"))
    p = p.drop("_order").join(refused, "id", "left").withColumn("refused", F.coalesce("refused", F.lit(False)))
    return p.withColumn("imdb_id", F.when(~F.col("refused"), F.col("imdb_id")))


def apply_patches(stored_movies: DataFrame, settled: DataFrame) -> DataFrame:
    """Stored movies with the fields of ``settle_patches`` written over theirs, where there are any."""
    s = stored_movies.alias("s")
    joined = s.join(settled.alias("p"), "id", "left")
    cols = {c: F.coalesce(F.col(f"p.{c}"), F.col(f"s.{c}")) for c in METADATA_COLUMNS}
    return joined.select(
        *[(cols[c] if c in cols else F.col(f"s.{c}") if c != "id" else F.col("id")).alias(c) for c in MOVIE_COLUMNS]
    )


def patch_movies(stored_movies: DataFrame, patches: DataFrame, order: str = "id", in_order: bool = True) -> DataFrame:
    """Update-only patch: supplied fields overwrite, the others stay; see ``settle_patches``.

    Title, year and created_at never change and no row is added.
    """
    return apply_patches(stored_movies, settle_patches(stored_movies, patches, order, in_order))


def duplicate_movies(movies: DataFrame) -> DataFrame:
    """Movies with equal title and year (null years are equal) as one, under their lowest id.

    A field that the row with that id lacks takes the first value among the
    others, by id. Adds ``merged_ids``, the other ids ascending.
    """
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in METADATA_COLUMNS]
    films = movies.groupBy("title", "year").agg(
        F.min("id").alias("id"), *first, F.min_by("created_at", "id").alias("created_at"), F.collect_set("id").alias("_ids")
    )
    return films.select(*MOVIE_COLUMNS, F.array_sort(F.array_remove("_ids", F.col("id"))).alias("merged_ids"))


def move_to_kept(links: DataFrame, ratings: DataFrame, films: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Genre links and ratings with each id in ``merged_ids`` replaced by the id that stays.

    Each link is kept once. Of ratings that are then equal in user, movie and
    timestamp, that of the lowest former movie id stays, then the lowest;
    ratings without a timestamp all stay.
    """
    moves = films.select(F.explode("merged_ids").alias("movie_id"), F.col("id").alias("_kept"))
    kept = F.coalesce("_kept", "movie_id")
    links = links.join(moves, "movie_id", "left").select(kept.alias("movie_id"), "genre_id").distinct()
    moved = ratings.join(moves, "movie_id", "left").select(
        "user_id", kept.alias("movie_id"), "rating", "timestamp", F.col("movie_id").alias("_former")
    )
    keyed = moved.where("timestamp is not null").groupBy("user_id", "movie_id", "timestamp")
    keyed = keyed.agg(F.min(F.struct("_former", "rating"))["rating"].alias("rating"))
    return links, keyed.select(*RATING_COLUMNS).union(moved.where("timestamp is null").select(*RATING_COLUMNS))


def delete_movies(
    movies: DataFrame, links: DataFrame, ratings: DataFrame, movie_ids: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the given movies with their genre links and ratings.

    ``movie_ids`` needs ``id``. Returns the remaining (movies, links, ratings);
    rows of other movies are untouched, repeats kept.
    """
    ids = movie_ids.select(F.col("id").alias("movie_id"))
    keep_movies = movies.join(ids.withColumnRenamed("movie_id", "id"), "id", "left_anti")
    keep_links = links.join(ids, "movie_id", "left_anti")
    keep_ratings = ratings.join(ids, "movie_id", "left_anti")
    return keep_movies, keep_links, keep_ratings


def delete_genres(genres: DataFrame, links: DataFrame, genre_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the given genres with their movie links; returns the remaining (genres, links)."""
    ids = genre_ids.select(F.col("id").alias("genre_id"))
    keep_genres = genres.join(ids.withColumnRenamed("genre_id", "id"), "id", "left_anti")
    return keep_genres, links.join(ids, "genre_id", "left_anti")
