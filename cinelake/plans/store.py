"""Jobs over the stored tables as a whole: integrity audit, cascading delete,
snapshots, and the report runner that also exposes the tables to SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.text import strip_ws
from cinelake.operators import audit, merge
from cinelake.operators import reports as R
from cinelake.plans.sqlparts import OUTER_WS_RE
from cinelake.sources.tables import read_input, read_stored, write_and_reopen, write_new

STORED = [
    ("movies", "movies_prev"),
    ("genres", "genres_prev"),
    ("movie_genres", "movie_genres_prev"),
    ("ratings", "ratings_prev"),
]


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, unique, not-null and foreign-key violations of the stored tables."""
    t = {name: read_input(spark, data_dir, src) for name, src in STORED}
    return audit.check_constraints(t["movies"], t["genres"], t["movie_genres"], t["ratings"])


def deletable_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies with no director and no rating: the clean-up list of stale entries.

    Rated movie ids are made distinct first, which Spark combines map-side,
    so the anti-join shuffles one row per movie rather than every rating.
    """
    rated = ratings.select(F.col("movie_id").alias("id")).distinct()
    return movies.filter(F.col("director").isNull()).select("id").join(rated, "id", "left_anti")


def delete_movies_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete stale movies with their links and ratings; the remaining rows, tagged by table.

    The three remaining tables are written to new locations and the tagged
    union is read back from them.
    """
    movies = read_input(spark, data_dir, "movies_prev")
    links = read_input(spark, data_dir, "movie_genres_prev")
    ratings = read_input(spark, data_dir, "ratings_prev")
    keep_m, keep_l, keep_r = merge.delete_movies(movies, links, ratings, deletable_movies(movies, ratings))
    m = spark.read.schema(schemas.MOVIES).parquet(write_new(keep_m, spark, "movies"))
    lk = spark.read.schema(schemas.MOVIE_GENRES).parquet(write_new(keep_l, spark, "movie_genres"))
    r = spark.read.schema(schemas.RATINGS).parquet(write_new(keep_r, spark, "ratings"))
    null_long = F.lit(None).cast("long")
    null_double = F.lit(None).cast("double")
    return reduce(
        DataFrame.unionByName,
        [
            m.select(F.lit("movies").alias("table_name"), F.col("id").alias("movie_id"), null_long.alias("genre_id"),
                     null_long.alias("user_id"), null_double.alias("rating"), null_long.alias("timestamp")),
            lk.select(F.lit("movie_genres").alias("table_name"), "movie_id", "genre_id",
                      null_long.alias("user_id"), null_double.alias("rating"), null_long.alias("timestamp")),
            r.select(F.lit("ratings").alias("table_name"), "movie_id", null_long.alias("genre_id"),
                     "user_id", "rating", "timestamp"),
        ],
    )


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored movies that are one film under several ids; see ``merge.duplicate_movies``.

    Writes movies, links and ratings to new locations and returns each movie
    with the ids merged into it, its number of genres, and the number and mean
    of its ratings.
    """
    films = merge.duplicate_movies(read_input(spark, data_dir, "movies_prev"))
    films = write_and_reopen(films, spark, "merged-movies", films.schema)
    write_new(films.drop("merged_ids"), spark, "movies")
    links, ratings = merge.move_to_kept(
        read_input(spark, data_dir, "movie_genres_prev"), read_input(spark, data_dir, "ratings_prev"), films
    )
    links = write_and_reopen(links, spark, "movie_genres", schemas.MOVIE_GENRES)
    ratings = write_and_reopen(ratings, spark, "ratings", schemas.RATINGS)
    genres = links.groupBy(F.col("movie_id").alias("id")).agg(F.count("*").alias("genres"))
    result = films.join(genres, "id", "left").join(R.rating_means(ratings), "id", "left")
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("genres", "num_ratings")}
    return result.withColumns(zero).select(*films.columns, "genres", "num_ratings", "avg_rating")


def unify_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored genres whose names differ only in case or outer white space.

    The lowest id stays and gets the links of the others, which are deleted
    with theirs. Writes both tables to new locations and returns the links of
    stored genres with the genre's name.
    """
    genres = read_input(spark, data_dir, "genres_prev")
    links = read_input(spark, data_dir, "movie_genres_prev")
    groups = genres.groupBy(F.lower(strip_ws(F.col("name"))).alias("same")).agg(F.min("id").alias("kept_id"))
    spare = genres.join(groups, F.lower(strip_ws(F.col("name"))) == F.col("same")).where("id != kept_id").select("id", "kept_id")
    moved = links.join(spare, F.col("genre_id") == F.col("id")).select("movie_id", F.col("kept_id").alias("genre_id"))
    genres, links = merge.delete_genres(genres, merge.merge_movie_genres(links, moved), spare)
    genres = write_and_reopen(genres, spark, "genres", schemas.GENRES)
    links = write_and_reopen(links, spark, "movie_genres", schemas.MOVIE_GENRES)
    return links.join(genres, links["genre_id"] == genres["id"]).select("movie_id", "genre_id", F.col("name").alias("genre"))


def fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-free multiset fingerprint (two 64-bit hashes summed).

    Computed in one aggregate without a shuffle, so comparing two copies of a
    large table costs one scan of each.
    """
    # Spark's hashes skip nulls, so where the nulls are goes in as well.
    cols = [F.col(c) for c in df.columns]
    cols.append(F.concat(*(F.when(c.isNull(), "0").otherwise("1") for c in cols)))
    return df.agg(
        F.count("*").alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    )


def snapshot_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stored table to a new location, read it back and compare.

    A table whose location does not exist reads back as an empty table with
    its schema.
    """
    rows = []
    for name, src in STORED:
        df = read_input(spark, data_dir, src)
        path = write_new(df, spark, name)
        back = read_stored(spark, path, name)
        sides = fingerprint(df).withColumn("side", F.lit("w")).unionByName(
            fingerprint(back).withColumn("side", F.lit("r"))
        )

        def pick(col: str, side: str) -> F.Column:
            return F.max(F.when(F.col("side") == side, F.col(col)))

        summary = sides.agg(
            pick("rows", "w").alias("rows_written"),
            pick("rows", "r").alias("rows_read"),
            (
                (pick("rows", "w") == pick("rows", "r"))
                & pick("h1", "w").eqNullSafe(pick("h1", "r"))
                & pick("h2", "w").eqNullSafe(pick("h2", "r"))
            ).alias("equal"),
        )
        rows.append(summary.select(F.lit(name).alias("table_name"), "rows_written", "rows_read", "equal"))
    return reduce(DataFrame.unionByName, rows)


REPORTS = ["top_rated_movie", "top_genres", "top_director", "ratings_by_year"]


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose stored tables to ad-hoc SQL under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four standard reports over stored tables keyed by name."""
    return {
        "top_rated_movie": R.top_rated_movies(tables["movies"], tables["ratings"], 50, 1),
        "top_genres": R.top_genres(tables["genres"], tables["movie_genres"], tables["ratings"]),
        "top_director": R.top_directors(tables["movies"], 1),
        "ratings_by_year": R.ratings_by_year(tables["movies"], tables["ratings"]),
    }


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four reports as one job and register the stored tables for SQL.

    The reports come back as one table of ``report`` name and the report
    row as JSON text, so a single action computes all four.
    """
    tables = {name: read_input(spark, data_dir, src) for name, src in STORED}
    register_tables(spark, tables)
    parts = []
    for name, df in reports(tables).items():
        parts.append(df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row")))
    return reduce(DataFrame.unionByName, parts)


# DuckDB SQL stating what the store jobs return (tables as views by name).
def _dup_rows(table: str, keys: list[str]) -> str:
    non_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    cols = ", ".join(keys)
    return f"(SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {table} WHERE {non_null} GROUP BY {cols}) g WHERE c > 1)"


def _dangling(child: str, fk: str, parent: str, pk: str) -> str:
    return (
        f"(SELECT count(*) FROM {child} c WHERE c.{fk} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk}))"
    )


CHECK_CONSTRAINTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS check_name, CAST({expr} AS BIGINT) AS violations"
    for name, expr in [
        ("movies_id_dup", _dup_rows("movies_prev", ["id"])),
        ("movies_title_null", "(SELECT count(*) FROM movies_prev WHERE title IS NULL)"),
        ("movies_imdb_dup", _dup_rows("movies_prev", ["imdb_id"])),
        ("genres_name_dup", _dup_rows("genres_prev", ["name"])),
        ("genres_name_null", "(SELECT count(*) FROM genres_prev WHERE name IS NULL)"),
        ("movie_genres_pair_dup", _dup_rows("movie_genres_prev", ["movie_id", "genre_id"])),
        ("movie_genres_movie_fk", _dangling("movie_genres_prev", "movie_id", "movies_prev", "id")),
        ("movie_genres_genre_fk", _dangling("movie_genres_prev", "genre_id", "genres_prev", "id")),
        ("ratings_key_dup", _dup_rows("ratings_prev", ["user_id", "movie_id", '"timestamp"'])),
        ("ratings_rating_null", "(SELECT count(*) FROM ratings_prev WHERE rating IS NULL OR isnan(rating))"),
        ("ratings_movie_fk", _dangling("ratings_prev", "movie_id", "movies_prev", "id")),
    ]
)

DELETE_MOVIES_CASCADE_SQL = """
WITH doomed AS (
  SELECT id FROM movies_prev m
  WHERE director IS NULL AND NOT EXISTS (SELECT 1 FROM ratings_prev r WHERE r.movie_id = m.id)
)
SELECT 'movies' AS table_name, id AS movie_id, CAST(NULL AS BIGINT) AS genre_id, CAST(NULL AS BIGINT) AS user_id,
       CAST(NULL AS DOUBLE) AS rating, CAST(NULL AS BIGINT) AS "timestamp"
FROM movies_prev WHERE id NOT IN (SELECT id FROM doomed)
UNION ALL
SELECT 'movie_genres', movie_id, genre_id, NULL, NULL, NULL FROM movie_genres_prev
WHERE movie_id IS NULL OR movie_id NOT IN (SELECT id FROM doomed)
UNION ALL
SELECT 'ratings', movie_id, NULL, user_id, rating, "timestamp" FROM ratings_prev
WHERE movie_id IS NULL OR movie_id NOT IN (SELECT id FROM doomed)
"""

SNAPSHOT_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS equal FROM {src}"
    for name, src in STORED
)

MERGE_DUPLICATE_MOVIES_SQL = """
WITH same AS (SELECT *, min(id) OVER (PARTITION BY title, year) AS kept FROM movies_prev),
films AS (
  SELECT kept, any_value(title) AS title, any_value(year) AS year, """ + ", ".join(
    f"arg_min({c}, id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in schemas.METADATA_COLUMNS
) + """, arg_min(created_at, id) AS created_at,
         coalesce(list(id ORDER BY id) FILTER (WHERE id <> kept), []) AS merged_ids
  FROM same GROUP BY kept
),
links AS (
  SELECT s.kept, count(DISTINCT l.genre_id) AS n FROM movie_genres_prev l JOIN same s ON s.id = l.movie_id GROUP BY s.kept
),
moved AS (
  SELECT s.kept, r.rating,
         row_number() OVER (PARTITION BY r.user_id, s.kept, r."timestamp" ORDER BY r.movie_id, r.rating) AS nth, r."timestamp"
  FROM ratings_prev r JOIN same s ON s.id = r.movie_id
),
means AS (SELECT kept, count(*) AS n, avg(rating) AS mean FROM moved WHERE nth = 1 OR "timestamp" IS NULL GROUP BY kept)
SELECT f.kept AS id, f.title, f.year, """ + ", ".join(f"f.{c}" for c in schemas.METADATA_COLUMNS) + """, f.created_at, f.merged_ids,
       coalesce(l.n, 0) AS genres, coalesce(m.n, 0) AS num_ratings, m.mean AS avg_rating
FROM films f LEFT JOIN links l ON l.kept = f.kept LEFT JOIN means m ON m.kept = f.kept
"""

UNIFY_GENRES_SQL = f"""
WITH same AS (
  SELECT id, min(id) OVER (PARTITION BY lower(regexp_replace(name, '{OUTER_WS_RE}', '', 'g'))) AS kept_id FROM genres_prev
)
SELECT DISTINCT l.movie_id, g.id AS genre_id, g.name AS genre
FROM movie_genres_prev l JOIN same s ON s.id = l.genre_id JOIN genres_prev g ON g.id = s.kept_id
"""
