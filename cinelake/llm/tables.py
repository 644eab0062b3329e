"""Intermediate tables and names shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.session import new_location

WORD_BREAK = r"[\x20\x09-\x0D]+"
LAST_ID = 2**63 - 1


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it from there.

    What follows no longer depends on the tasks that made the rows, so a lost
    executor repeats none of them, and the table's size is known to the planner.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened by underscores until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_key(text: str = "text") -> Column:
    """Tells rows apart that share a doc_id; rows equal in both are copies."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))
