"""Raw inputs as the provider of the files delivers them: headered CSV for
movies and ratings, and saved provider responses as JSON.

CSV columns are read as text by header name and typed with ``try_cast``, so
a column order change or a bad value never shifts or fails a load. Lines are
numbered in file order (``line_no`` from 1), which decides which of
several lines of an id or key wins.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.session import checkpoint_root


def _read_csv(spark: SparkSession, path: str, multi_line: bool) -> list[DataFrame]:
    """One table for each layout: files whose headers are alike are read together.

    Spark takes the columns' order from one file, so files that order them
    differently must not share a read. Of each file only the header is fetched.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line).option("mode", "PERMISSIVE")
    # Spark lists files as encoded addresses, but takes paths as patterns.
    names = [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(x)) for x in sorted(spark.read.text(path).inputFiles())]
    layouts: dict[tuple[str, ...], list[str]] = {}
    for name in names:
        layouts.setdefault(tuple(reader.csv(name).columns), []).append(name)
    return [reader.csv(files) for files in layouts.values()] or [reader.csv(path)]


def _column(df: DataFrame, name: str, dtype: str) -> Column:
    """A header column typed with try_cast; an absent optional column is null."""
    if name in df.columns:
        return F.col(f"`{name}`").try_cast(dtype)
    return F.lit(None).cast(dtype)


def number_lines(df: DataFrame) -> DataFrame:
    """Add ``line_no``: 1, 2, ... in file order (by file path, then position).

    A task reads a file's split from its start to its end, so a line's place in
    the split is its distance from the split's first line, and only the splits
    have to be put in order. The lines are written once, not sorted or dealt
    anew, and keep their ids from then on.
    """
    checkpoint_root(df.sparkSession)
    lines = df.select(
        "*",
        F.col("_file.file_path").alias("_path"),
        F.col("_file.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    ).checkpoint()
    splits = lines.groupBy("_path", "_block").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1
    numbered = lines.join(splits.select("_path", "_block", shift.alias("_shift")), ["_path", "_block"])
    return numbered.withColumn("line_no", F.col("_id") + F.col("_shift")).drop("_path", "_block", "_id", "_shift")


def scan_movies_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a movie CSV (``movieId,title,genres``) into movie lines.

    ``genres`` may be absent. A missing file raises. Returns the movie line
    schema: ``movieId, title, genres, line_no``.
    """
    typed = reduce(DataFrame.unionByName, (raw.select(
        _column(raw, "movieId", "bigint").alias("movieId"),
        _column(raw, "title", "string").alias("title"),
        _column(raw, "genres", "string").alias("genres"),
        F.col("_metadata").alias("_file"),
    ) for raw in _read_csv(spark, path, multi_line)))
    return number_lines(typed).select(*schemas.MOVIE_ROWS.fieldNames())


def scan_ratings_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a rating CSV (``userId,movieId,rating,timestamp``) into rating lines.

    ``timestamp`` may be absent. ``received_at`` is the file's modification
    time, when the lines arrived.
    """
    typed = reduce(DataFrame.unionByName, (raw.select(
        _column(raw, "userId", "bigint").alias("userId"),
        _column(raw, "movieId", "bigint").alias("movieId"),
        _column(raw, "rating", "double").alias("rating"),
        _column(raw, "timestamp", "bigint").alias("timestamp"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata").alias("_file"),
    ) for raw in _read_csv(spark, path, multi_line)))
    return number_lines(typed).select(*schemas.RATING_ROWS.fieldNames())


def scan_responses_json(spark: SparkSession, path: str, one_object: bool = False) -> DataFrame:
    """Read saved provider responses as ``lookup_key, payload`` rows.

    The default form is JSON Lines, one ``{"lookup_key", "payload"}`` object
    per line, which Spark splits across tasks. ``one_object`` reads the
    older single-object form (lookup key to response object); that file is a
    single record, so it is parsed by one task before its entries spread
    out. A missing file gives an empty table.
    """
    try:
        if not one_object:
            return spark.read.schema(schemas.RESPONSES).json(path).filter(F.col("lookup_key").isNotNull())
        whole = spark.read.option("wholetext", True).text(path)
        entries = whole.select(F.explode(F.from_json("value", "map<string,string>")).alias("lookup_key", "payload"))
        return entries.repartition("lookup_key")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schemas.RESPONSES)


def scan_response_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses kept as lines of ``{lookup key: response}``. Missing files give an empty table."""
    try:
        lines = spark.read.text(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schemas.RESPONSES)
    return lines.select(F.explode(F.from_json("value", "map<string,string>")).alias("lookup_key", "payload"))


def write_responses_json(responses: DataFrame, path: str) -> None:
    """Write responses as JSON Lines to a new location."""
    responses.select("lookup_key", "payload").write.mode("errorifexists").json(path)
