"""Reading and writing the Parquet tables a data folder holds.

A data folder keeps one Parquet file or directory per table, named
``<table>.parquet``. Every read binds the declared schema, so a job never
depends on schema inference, and a stored table that does not exist yet reads
as an empty table with its schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinelake import schemas
from cinelake.session import new_location


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType, required: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``.

    A missing path raises when ``required``; otherwise it gives an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if required or "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of a data folder; a missing input is an error."""
    return read_parquet(spark, table_path(data_dir, name), schemas.INPUT_TABLES[name], required=True)


def read_stored(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a stored table from ``path``; an absent table starts empty."""
    return read_parquet(spark, path, schemas.STORED_TABLES[table], required=False)


def write_new(df: DataFrame, spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Write ``df`` to a new location under ``folder``, by default the work folder, and return it.

    Jobs never overwrite a location they read: each write gets its own folder,
    and the caller hands that folder to the next run.
    """
    path = new_location(spark, name, folder)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_and_reopen(df: DataFrame, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Write ``df`` to a new location and read it back, which also cuts lineage."""
    path = write_new(df, spark, name)
    return spark.read.schema(schema).parquet(path)


def write_tables(tables: dict[str, DataFrame], spark: SparkSession) -> dict[str, str]:
    """Write stored tables (and ``responses``, if given) each to a new location.

    Returns the location of each table, to hand to ``read_tables`` or to the
    next run.
    """
    return {name: write_new(df, spark, name) for name, df in tables.items()}


def read_tables(spark: SparkSession, locations: dict[str, str]) -> dict[str, DataFrame]:
    """Reopen stored tables by location; a table not listed or not written starts empty."""
    out = {}
    for name, schema in {**schemas.STORED_TABLES, "responses": schemas.RESPONSES}.items():
        path = locations.get(name)
        out[name] = read_parquet(spark, path, schema, required=False) if path else spark.createDataFrame([], schema)
    return out
