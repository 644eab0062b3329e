"""Schemas of the raw inputs and of the stored tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct_of(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw movie file: one row per line, line_no gives file order.
MOVIE_ROWS = struct_of(
    ("movieId", LongType()),
    ("title", StringType()),
    ("genres", StringType()),
    ("line_no", LongType()),
)

# Raw rating file: one row per line, with the time the line arrived.
RATING_ROWS = struct_of(
    ("userId", LongType()),
    ("movieId", LongType()),
    ("rating", DoubleType()),
    ("timestamp", LongType()),
    ("line_no", LongType()),
    ("received_at", TimestampType()),
)

# Saved provider responses: one JSON payload per lookup key.
RESPONSES = struct_of(("lookup_key", StringType()), ("payload", StringType()))

# The provider's title catalog, which answers lookups the saved responses lack.
TITLE_CATALOG = struct_of(
    ("imdb_id", StringType()),
    ("title", StringType()),
    ("year", IntegerType()),
    ("type", StringType()),
    ("search_rank", LongType()),
    ("payload", StringType()),
)

MOVIES = struct_of(
    ("id", LongType()),
    ("title", StringType()),
    ("year", IntegerType()),
    ("imdb_id", StringType()),
    ("director", StringType()),
    ("plot", StringType()),
    ("box_office", StringType()),
    ("released", DateType()),
    ("runtime_minutes", IntegerType()),
    ("created_at", TimestampType()),
)

GENRES = struct_of(("id", LongType()), ("name", StringType()))

MOVIE_GENRES = struct_of(("movie_id", LongType()), ("genre_id", LongType()))

RATINGS = struct_of(
    ("user_id", LongType()),
    ("movie_id", LongType()),
    ("rating", DoubleType()),
    ("timestamp", LongType()),
)

# Metadata columns a provider response can fill on a stored movie.
METADATA_COLUMNS = ["imdb_id", "director", "plot", "box_office", "released", "runtime_minutes"]

MOVIE_COLUMNS = [f.name for f in MOVIES.fields]
RATING_COLUMNS = [f.name for f in RATINGS.fields]

# Stored tables by the name they are kept under in a data folder.
STORED_TABLES = {
    "movies": MOVIES,
    "genres": GENRES,
    "movie_genres": MOVIE_GENRES,
    "ratings": RATINGS,
}

# Input tables by the name they are kept under in a data folder.
INPUT_TABLES = {
    "movie_rows": MOVIE_ROWS,
    "rating_rows": RATING_ROWS,
    "lookup_cache": RESPONSES,
    "title_catalog": TITLE_CATALOG,
    "movies_prev": MOVIES,
    "genres_prev": GENRES,
    "movie_genres_prev": MOVIE_GENRES,
    "ratings_prev": RATINGS,
}
