"""Structured Streaming jobs over the rating file.

Every job reads the rating lines as a file stream, keeps its progress in a
checkpoint and writes each micro-batch into its own ``batch_id=N`` folder.
A batch that runs again after a failure overwrites only its own folder, so a
restart neither loses nor repeats lines. Lines are de-duplicated by line
number before they reach a batch, so batches write partial sums that reading
adds up, and results that depend on the first line of a key are resolved
when the sink is read: either way the result does not depend on how the
file was cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType

from cinelake import schemas
from cinelake.operators import ingest, merge
from cinelake.plans.sqlparts import CONFORMED_CTE, with_ctes
from cinelake.session import new_location, ship_package


def rating_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rating lines of ``source``: a folder of Parquet files or a file pattern."""
    reader = spark.readStream.schema(schemas.RATING_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "*" in source:
        reader = reader.option("basePath", source.rsplit("/", 1)[0])
    return reader.parquet(source)


def data_folder_source(data_dir: str) -> str:
    """The file pattern of the rating file(s) in a data folder."""
    return f"{data_dir.rstrip('/')}/rating_rows*.parquet"


@dataclass
class StreamRun:
    """Where a stream keeps its progress and writes its micro-batches."""

    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamRun":
        base = new_location(spark, name)
        return cls(f"{base}/checkpoint", f"{base}/output")


def _batch_writer(output: str, split: Callable[[DataFrame], dict[str, DataFrame]]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # each part reads it
        for part, df in split(batch).items():
            df.write.mode("overwrite").parquet(f"{output}/{part}/batch_id={batch_id}")
        batch.unpersist()

    return write


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process everything the source holds now, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_continuously(writer: DataStreamWriter, every: str = "1 minute"):
    """Start a long-running stream that picks up new files every ``every``.

    Returns the running query; stop it with ``query.stop()``. Its checkpoint
    lets a restarted query continue where this one left off.
    """
    return writer.trigger(processingTime=every).start()


def read_part(spark: SparkSession, run: StreamRun, part: str, schema) -> DataFrame:
    """All micro-batches written to ``part`` so far, with their ``batch_id``."""
    path = f"{run.output}/{part}"
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch_id=*")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], StructType([*schema.fields, StructField("batch_id", LongType())]))


# --- appending to the stored ratings ------------------------------------------------------

LINE_SCHEMA = schemas.struct_of(
    ("line_no", LongType()),
    ("user_id", LongType()),
    ("movie_id", LongType()),
    ("rating", DoubleType()),
    ("timestamp", LongType()),
)


def append_stream(
    spark: SparkSession, lines: DataFrame, stored_movies: DataFrame, run: StreamRun
) -> DataStreamWriter:
    """Validate each micro-batch and keep, per key, only the batch's first line.

    Valid lines of stored movies go to the ``lines`` part, invalid ones with
    their reason to ``quarantine``. Known ids are re-read per batch, so the
    small movie dimension is joined (broadcast when AQE sees it is small).
    """

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        good, bad = ingest.ingest_rating_rows(batch)
        good = good.join(stored_movies.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
        keyed = good.filter(F.col("timestamp").isNotNull()).groupBy("user_id", "movie_id", "timestamp").agg(
            F.min_by(F.struct("line_no", "rating"), "line_no").alias("first")
        ).select(F.col("first.line_no").alias("line_no"), "user_id", "movie_id", F.col("first.rating").alias("rating"), "timestamp")
        nulls = good.filter(F.col("timestamp").isNull()).select(*LINE_SCHEMA.fieldNames())
        return {"lines": keyed.unionByName(nulls), "quarantine": bad}

    return (
        lines.writeStream.foreachBatch(_batch_writer(run.output, split))
        .option("checkpointLocation", run.checkpoint)
    )


def appended_ratings(spark: SparkSession, run: StreamRun, stored_ratings: DataFrame) -> DataFrame:
    """The stored ratings with everything the stream has delivered so far.

    Lines written by several batches are resolved here: one row per line
    number, then the first line of each key, exactly as a batch append.
    """
    delivered = ingest.distinct_lines(read_part(spark, run, "lines", LINE_SCHEMA).drop("batch_id"))
    return merge.append_ratings(stored_ratings, delivered)


def stream_ratings_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating file into the stored ratings of ``data_dir``, surviving restarts."""
    run = StreamRun.fresh(spark, "stream-ratings-append")
    movies = spark.read.schema(schemas.MOVIES).parquet(f"{data_dir}/movies_prev.parquet")
    run_until_caught_up(append_stream(spark, rating_stream(spark, data_folder_source(data_dir)), movies, run))
    stored = spark.read.schema(schemas.RATINGS).parquet(f"{data_dir}/ratings_prev.parquet")
    return appended_ratings(spark, run, stored)


# --- running aggregates -------------------------------------------------------------------


#: Line numbers that share one entry of state, at a bit each.
LINES_EACH = 1 << 13
NO_TIME = -(2**63)
UNSEEN_COLUMNS = ["line_no", "user_id", "movie_id", "rating", "timestamp", "received_at"]


def _unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Lines of one range of numbers that did not come before."""
    seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)).astype(bool) if state.exists else np.zeros(LINES_EACH, bool)
    for frame in frames:
        place = frame["line_no"].to_numpy() % LINES_EACH
        new = ~seen[place] & ~frame["line_no"].duplicated().to_numpy()
        seen[place] = True
        yield frame.loc[new, UNSEEN_COLUMNS]
    state.update((np.packbits(seen).tobytes(),))


def distinct_valid_lines(lines: DataFrame) -> DataFrame:
    """Valid lines of the stream, each line number once however often and late it is re-sent.

    The state is one bit for each line number, kept by ranges of numbers.
    """
    ship_package(lines.sparkSession)
    # Times travel as whole numbers, which pandas keeps exact.
    rows = lines.where(ingest.rating_line_problem().isNull()).select(
        "line_no", F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating",
        F.coalesce("timestamp", F.lit(NO_TIME)).alias("timestamp"),
        F.coalesce(F.unix_micros("received_at"), F.lit(NO_TIME)).alias("received_at"),
        F.floor(F.col("line_no") / LINES_EACH).alias("lines"),
    )
    unseen = rows.groupBy("lines").applyInPandasWithState(
        _unseen, "line_no long, user_id long, movie_id long, rating double, timestamp long, received_at long",
        "seen binary", "append", GroupStateTimeout.NoTimeout,
    )
    known = {c: F.when(F.col(c) != NO_TIME, F.col(c)) for c in ("timestamp", "received_at")}
    return unseen.withColumns(known).withColumn("received_at", F.timestamp_micros("received_at"))


MOVIE_STATS_SCHEMA = schemas.struct_of(
    ("movie_id", LongType()),
    ("lines", LongType()),
    ("rating_sum", DoubleType()),
    ("last_received", TimestampType()),
)


def movie_stats_stream(lines: DataFrame, run: StreamRun) -> DataStreamWriter:
    """Per-batch line count, rating sum and latest arrival per movie.

    Lines are de-duplicated before the micro-batch, so each reaches exactly
    one batch; each batch writes its partial sums and reading adds them up.
    The only stream state is the de-duplication.
    """

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        partial = batch.groupBy("movie_id").agg(
            F.count("*").alias("lines"), F.sum("rating").alias("rating_sum"),
            F.max("received_at").alias("last_received"),
        )
        return {"stats": partial}

    return distinct_valid_lines(lines).writeStream.foreachBatch(_batch_writer(run.output, split)).option(
        "checkpointLocation", run.checkpoint
    )


def movie_stats(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Lines, mean rating and latest arrival per movie over every batch written so far."""
    parts = read_part(spark, run, "stats", MOVIE_STATS_SCHEMA)
    total = parts.groupBy("movie_id").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("rating_sum").alias("rating_sum"),
        F.max("last_received").alias("last_received"),
    )
    return total.select(
        "movie_id", "lines", (F.col("rating_sum") / F.col("lines")).alias("avg_rating"), "last_received"
    )


def stream_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: lines, mean rating and latest arrival over the whole rating stream."""
    run = StreamRun.fresh(spark, "stream-movie-rating-stats")
    run_until_caught_up(movie_stats_stream(rating_stream(spark, data_folder_source(data_dir)), run))
    return movie_stats(spark, run)


HOURLY_SCHEMA = schemas.struct_of(
    ("window_start", TimestampType()),
    ("lines", LongType()),
    ("rating_sum", DoubleType()),
)


def _hour_start(epoch_seconds: F.Column) -> F.Column:
    """Start of the UTC hour containing an epoch-seconds time, as a timestamp."""
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(3600)))


def hourly_stream(lines: DataFrame, run: StreamRun) -> DataStreamWriter:
    """Per-batch lines and rating sum per UTC hour of rating time; late lines still count.

    As in ``movie_stats_stream``, batches write partial sums that reading adds up.
    """
    timed = distinct_valid_lines(lines).filter(F.col("timestamp").isNotNull())

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        partial = batch.groupBy(_hour_start(F.col("timestamp")).alias("window_start")).agg(
            F.count("*").alias("lines"), F.sum("rating").alias("rating_sum")
        )
        return {"hours": partial}

    return timed.writeStream.foreachBatch(_batch_writer(run.output, split)).option(
        "checkpointLocation", run.checkpoint
    )


def hourly_ratings(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Lines and mean rating per hour over every batch written so far."""
    parts = read_part(spark, run, "hours", HOURLY_SCHEMA)
    total = parts.groupBy("window_start").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("rating_sum").alias("rating_sum")
    )
    return total.select("window_start", "lines", (F.col("rating_sum") / F.col("lines")).alias("avg_rating"))


def stream_hourly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per UTC hour of rating time over the whole rating stream."""
    run = StreamRun.fresh(spark, "stream-hourly-ratings")
    run_until_caught_up(hourly_stream(rating_stream(spark, data_folder_source(data_dir)), run))
    return hourly_ratings(spark, run)


LATE_SCHEMA = schemas.struct_of(
    ("window_start", TimestampType()),
    ("lines", LongType()),
    ("late_lines", LongType()),
)

LATE_LINE_SCHEMA = schemas.struct_of(
    ("line_no", LongType()),
    ("user_id", LongType()),
    ("movie_id", LongType()),
    ("rating", DoubleType()),
    ("timestamp", LongType()),
    ("received_at", TimestampType()),
    ("window_start", TimestampType()),
)


def late_stream(lines: DataFrame, run: StreamRun, allowed_lateness_seconds: int = 3600) -> DataStreamWriter:
    """Hourly counts that admit a line only if it arrives within the lateness bound.

    A line is late when it arrives more than ``allowed_lateness_seconds``
    after the end of its rating hour. Late lines are left out of ``lines``,
    counted as ``late_lines`` of their hour and written whole to the ``late``
    part. Lines are de-duplicated before the micro-batch, so each reaches
    exactly one batch: every batch writes its own partial hourly counts, and
    reading sums them. Lateness is judged on each line's own arrival time,
    so the result does not depend on how the stream is cut into batches.
    """
    timed = distinct_valid_lines(lines).filter(F.col("timestamp").isNotNull())

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        hour_end = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(3600)) + F.lit(3600)
        deadline = (hour_end + F.lit(allowed_lateness_seconds)) * F.lit(1_000_000)
        flagged = batch.withColumn("window_start", _hour_start(F.col("timestamp"))).withColumn(
            "late", F.unix_micros("received_at") > deadline
        )
        counts = flagged.groupBy("window_start").agg(
            F.count_if(~F.col("late")).alias("lines"), F.count_if(F.col("late")).alias("late_lines")
        )
        late_rows = flagged.filter(F.col("late")).select(*LATE_LINE_SCHEMA.fieldNames())
        return {"hours": counts, "late": late_rows}

    return timed.writeStream.foreachBatch(_batch_writer(run.output, split)).option(
        "checkpointLocation", run.checkpoint
    )


def late_ratings(spark: SparkSession, run: StreamRun) -> DataFrame:
    """On-time and late lines per hour over every batch written so far."""
    parts = read_part(spark, run, "hours", LATE_SCHEMA)
    return parts.groupBy("window_start").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("late_lines").cast("long").alias("late_lines")
    )


def late_lines(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The lines the lateness bound left out, with their rating hour."""
    return read_part(spark, run, "late", LATE_LINE_SCHEMA).drop("batch_id")


def stream_late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly on-time counts with a one-hour lateness bound, late lines counted apart."""
    run = StreamRun.fresh(spark, "stream-late-ratings")
    run_until_caught_up(late_stream(rating_stream(spark, data_folder_source(data_dir)), run))
    return late_ratings(spark, run)


# DuckDB SQL stating what the streams hold once the whole file has passed.
STREAM_RATINGS_APPEND_SQL = with_ctes(CONFORMED_CTE) + """,
used AS (SELECT * FROM conformed WHERE movie_id IN (SELECT id FROM movies_prev)),
first_keyed AS (
  SELECT user_id, movie_id, "timestamp", arg_min(rating, line_no) AS rating
  FROM used WHERE "timestamp" IS NOT NULL GROUP BY user_id, movie_id, "timestamp"
)
SELECT user_id, movie_id, rating, "timestamp" FROM ratings_prev
UNION ALL
SELECT user_id, movie_id, rating, "timestamp" FROM first_keyed f
WHERE NOT EXISTS (
  SELECT 1 FROM ratings_prev r WHERE r.user_id = f.user_id AND r.movie_id = f.movie_id AND r."timestamp" = f."timestamp"
)
UNION ALL
SELECT user_id, movie_id, rating, "timestamp" FROM used WHERE "timestamp" IS NULL
"""

STREAM_MOVIE_RATING_STATS_SQL = with_ctes(CONFORMED_CTE) + """
SELECT movie_id, count(*) AS lines, avg(rating) AS avg_rating, max(received_at) AS last_received
FROM conformed GROUP BY movie_id
"""

STREAM_HOURLY_RATINGS_SQL = with_ctes(CONFORMED_CTE) + """
SELECT make_timestamp(("timestamp" - ("timestamp" % 3600)) * 1000000) AS window_start,
       count(*) AS lines, avg(rating) AS avg_rating
FROM conformed WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

STREAM_LATE_RATINGS_SQL = with_ctes(CONFORMED_CTE) + """
SELECT make_timestamp(("timestamp" - ("timestamp" % 3600)) * 1000000) AS window_start,
       count(*) FILTER (WHERE NOT late) AS lines, count(*) FILTER (WHERE late) AS late_lines
FROM (
  SELECT *, epoch_us(received_at) > ("timestamp" - ("timestamp" % 3600) + 7200) * 1000000 AS late
  FROM conformed WHERE "timestamp" IS NOT NULL
) t GROUP BY 1
"""
