"""A file of SQL statements on the stored tables."""

from __future__ import annotations

import logging
import re
from functools import reduce
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.plans.store import STORED, register_tables
from cinelake.sources.tables import read_input, write_and_reopen

log = logging.getLogger(__name__)

ROWS = "statement int, row long, status string, names array<string>, cells array<string>"
#: The script that runs when none is given.
EXAMPLE = Path(__file__).with_name("stored_tables.sql")
#: A statement: everything up to a semicolon outside quotes and comments.
STATEMENT = re.compile(r"""(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|[^;])+""", re.S)


def _numbered(spark: SparkSession, statement: int, result: DataFrame) -> DataFrame:
    """A result's rows as text, numbered from 1 in their order."""
    cells = result.toDF(*(f"c{i}" for i in range(len(result.columns))))
    cells = cells.select(
        F.monotonically_increasing_id().alias("id"), F.array(*(F.col(c).cast("string") for c in cells.columns)).alias("cells")
    )
    # Written once: ids rise in the result's order, and start anew in each partition.
    rows = write_and_reopen(cells, spark, "sql-rows", cells.schema).withColumn("part", F.shiftright("id", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.count("*").alias("n"))  # a row for each partition
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.col("before") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    names = F.array(*(F.lit(c) for c in result.columns))
    numbered = rows.join(parts, "part").select(F.lit(statement).alias("statement"), place.alias("row"), F.lit("ok").alias("status"), names.alias("names"), "cells")
    return _note(spark, statement, "empty") if rows.isEmpty() else numbered


def _note(spark: SparkSession, statement: int, status: str) -> DataFrame:
    return spark.createDataFrame([(statement, 0, status, None, None)], ROWS)


def read_script(spark: SparkSession, path: str) -> str:
    """The text of a file that Spark can reach."""
    return spark.read.text(path, wholetext=True).first()[0]


def run_statements(spark: SparkSession, tables: dict[str, DataFrame], script: str) -> DataFrame:
    """Run SQL statements that end with semicolons on tables that are named as in ``tables``, and return the rows of all.

    One row per result row: statement and
    row (both from 1), status ``ok``, names (of the columns) and cells (as
    text). A statement without rows gives one row with status ``empty``; one
    that fails gives one with status ``error``, its message is logged, and the
    next ones still run.
    """
    register_tables(spark, tables)
    bare = lambda x: re.sub(r"--[^\n]*|/\*.*?\*/", "", x, flags=re.S).strip()
    statements = [x for x in STATEMENT.findall(script) if bare(x)]
    parts = [spark.createDataFrame([], ROWS)]
    for i, statement in enumerate(statements, 1):
        try:
            parts.append(_numbered(spark, i, spark.sql(statement)))
        except PySparkException as err:
            log.error("statement %s failed: %s", i, err)
            parts.append(_note(spark, i, "error"))
    return reduce(DataFrame.union, parts)


def run_sql_script(spark: SparkSession, data_dir: str, script: str | None = None) -> DataFrame:
    """Run a file of SQL statements on the tables movies, genres, movie_genres and ratings; see ``run_statements``."""
    tables = {name: read_input(spark, data_dir, src) for name, src in STORED}
    return run_statements(spark, tables, read_script(spark, script) if script else EXAMPLE.read_text(encoding="utf8"))
