"""One folder in which jobs find each other's tables.

A store is a list of states. Each names, for every table, the folders that hold
its rows; the newest one counts. A job writes new folders first and then adds a
state, which appears in one step as a small file. A job that stops before that
leaves the last state as it was, and no folder in use is ever written again.
One job at a time may write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.sources.tables import table_path, write_new

STATES = "state long, table string, folders array<string>"
#: What a store can hold, besides tables that jobs report in.
TABLES = {
    **schemas.STORED_TABLES,
    "responses": schemas.RESPONSES,
    "movie_rows": schemas.MOVIE_ROWS,
    "rating_rows": schemas.RATING_ROWS,
    "title_catalog": schemas.TITLE_CATALOG,
}


class Store:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, path: str, data_dir: str) -> Store:
        """A new store over the tables of a data folder, which are used where they lie."""
        store = cls(spark, path)
        names = {t: t for t in ("movie_rows", "rating_rows", "title_catalog")} | {"responses": "lookup_cache"}
        names |= {t: f"{t}_prev" for t in schemas.STORED_TABLES}
        store._add_state(0, {table: [table_path(data_dir, name)] for table, name in names.items()}, "errorifexists")
        return store

    def _add_state(self, number: int, folders: dict[str, list[str]], mode: str = "append") -> None:
        rows = self.spark.createDataFrame([(number, *x) for x in folders.items()], STATES)
        rows.coalesce(1).write.mode(mode).json(f"{self.path}/states")

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        states = self.spark.read.schema(STATES).json(f"{self.path}/states")
        newest = states.agg(F.max("state")).first()[0]
        return newest, {r["table"]: r["folders"] for r in states.where(F.col("state") == newest).collect()}

    def folders(self) -> dict[str, list[str]]:
        """The folders of each table."""
        return self._newest()[1]

    def read(self, *tables: str) -> list[DataFrame]:
        """Tables of one state; one that it lacks is empty."""
        folders = self.folders()
        return [
            self.spark.read.schema(TABLES[t]).parquet(*folders[t]) if folders.get(t) else self.spark.createDataFrame([], TABLES[t])
            for t in tables
        ]

    def write(self, df: DataFrame, table: str) -> str:
        """Write rows into the store. They belong to no table until ``replace`` names their folder."""
        return write_new(df, self.spark, table, f"{self.path}/tables")

    def replace(self, folders: dict[str, str], added: dict[str, str] | None = None) -> None:
        """Add a state in which tables consist of these folders, or have them ``added``; others stay."""
        number, current = self._newest()
        current |= {table: [folder] for table, folder in folders.items()}
        current |= {table: [*current.get(table, []), folder] for table, folder in (added or {}).items()}
        self._add_state(number + 1, current)
