"""Reports over the stored tables.

Ratings are the fact table and by far the largest. Every report first
reduces them to one row per movie (count and exact sum, combined map-side
before the shuffle), and only those per-movie rows meet the movie and genre
dimensions, so a heavily rated movie never meets a join as thousands of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.stats import half_up, mean, micro_sum, rest_sum


def movie_rating_sums(ratings: DataFrame) -> DataFrame:
    """Per movie: ``n`` ratings, exact ``s`` (millionths) and ``rest`` (what ``s`` cannot hold), and ``lines``, its rows.

    ``ratings`` may also be such sums of parts of the ratings; they are added up.
    """
    if "rating" not in ratings.columns:
        return ratings.groupBy("movie_id").agg(*(F.sum(c).alias(c) for c in ("n", "s", "rest", "lines")))
    return ratings.groupBy("movie_id").agg(
        F.count("rating").alias("n"),
        micro_sum(F.col("rating")).alias("s"),
        rest_sum(F.col("rating")).alias("rest"),
        F.count("*").alias("lines"),
    )


def rating_means(ratings: DataFrame) -> DataFrame:
    """Per rated movie ``id``: ``num_ratings`` and the unrounded ``avg_rating``."""
    return ratings.groupBy(F.col("movie_id").alias("id")).agg(
        F.count("*").alias("num_ratings"), F.avg("rating").alias("avg_rating")
    )


def _avg() -> F.Column:
    return mean(F.col("s"), F.col("rest"), F.col("n"))


def _rollup(df: DataFrame, keys: list) -> DataFrame:
    """Combine per-movie sums into per-group sums."""
    return df.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("rest").alias("rest"),
        F.count("movie_id").alias("rated_movies"),
    )


def top_rated_movies(movies: DataFrame, ratings: DataFrame, min_ratings: int = 50, k: int | None = 1) -> DataFrame:
    """Best-rated movies with at least ``min_ratings`` ratings (top ``k``).

    Ordered by the rounded average, then the number of ratings, then id.
    """
    stats = movie_rating_sums(ratings).filter(F.col("n") >= min_ratings)
    out = stats.join(movies.select("id", "title"), stats.movie_id == movies.id).select(
        "id", "title", _avg().alias("avg_rating"), F.col("n").alias("num_ratings")
    )
    out = out.orderBy(F.desc("avg_rating"), F.desc("num_ratings"), F.asc("id"))
    return out.limit(k) if k else out


def _genre_movie_sums(genres: DataFrame, movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    links = movie_genres.select("movie_id", "genre_id").distinct()
    sums = movie_rating_sums(ratings)
    named = links.join(genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")), "genre_id")
    return named.join(sums, "movie_id")


def top_genres(
    genres: DataFrame, movie_genres: DataFrame, ratings: DataFrame, min_ratings: int = 10, k: int | None = 5
) -> DataFrame:
    """Genres whose ratings average highest; each rating counts in every genre of its movie."""
    per_genre = _rollup(_genre_movie_sums(genres, movie_genres, ratings), ["genre_id", "genre"])
    out = per_genre.filter(F.col("n") >= min_ratings).select(
        "genre", _avg().alias("avg_rating"), F.col("n").alias("num_ratings")
    )
    out = out.orderBy(F.desc("avg_rating"), F.asc("genre"))
    return out.limit(k) if k else out


def top_directors(movies: DataFrame, k: int | None = 1) -> DataFrame:
    """Directors (exact text) credited on the most stored movies."""
    out = (
        movies.filter(F.col("director").isNotNull())
        .groupBy("director")
        .agg(F.count("*").alias("movie_count"))
        .orderBy(F.desc("movie_count"), F.asc("director"))
    )
    return out.limit(k) if k else out


def _movie_year_sums(movies: DataFrame, ratings: DataFrame, year_col: F.Column) -> DataFrame:
    sums = movie_rating_sums(ratings)
    m = movies.select(F.col("id").alias("movie_id"), year_col.alias("year"))
    return m.join(sums, "movie_id")


def ratings_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Average rating per movie year: the title year, else the release year."""
    year = F.coalesce(F.col("year"), F.year("released"))
    per = _rollup(_movie_year_sums(movies, ratings, year), ["year"])
    return per.select(F.col("year").cast("int").alias("year"), _avg().alias("avg_rating"), F.col("n").alias("num_ratings")).orderBy(
        F.asc_nulls_first("year")
    )


def ratings_by_title_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Average rating per title year; all movies without one form a single null group."""
    per = _rollup(_movie_year_sums(movies, ratings, F.col("year")), ["year"])
    return per.select("year", _avg().alias("avg_rating"), F.col("n").alias("num_ratings")).orderBy(
        F.asc_nulls_first("year")
    )


def ratings_by_decade(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Average rating by decade of the title year, else the release year."""
    year = F.coalesce(F.col("year"), F.year("released"))
    decade = year - year % 10
    per = _rollup(_movie_year_sums(movies, ratings, decade), ["year"])
    return per.select(
        F.col("year").cast("int").alias("decade"),
        F.col("rated_movies").alias("movies"),
        F.col("n").alias("num_ratings"),
        _avg().alias("avg_rating"),
    )


def genre_movie_counts(genres: DataFrame, movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per stored genre: linked movies and their ratings; unlinked genres show 0."""
    links = movie_genres.select("movie_id", "genre_id").distinct()
    counts = ratings.groupBy("movie_id").agg(F.count("*").alias("n"))
    per = (
        links.join(counts, "movie_id", "left")
        .groupBy("genre_id")
        .agg(F.count("movie_id").alias("movies"), F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"))
    )
    return genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")).join(per, "genre_id", "left").select(
        "genre_id",
        "genre",
        F.coalesce("movies", F.lit(0)).cast("long").alias("movies"),
        F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings"),
    )


def top_movies_per_genre(
    genres: DataFrame, movie_genres: DataFrame, movies: DataFrame, ratings: DataFrame,
    min_ratings: int = 20, k: int = 3,
) -> DataFrame:
    """Per genre, the ``k`` best-rated movies with at least ``min_ratings`` ratings.

    The rank filter lets Spark cut each partition to its top ``k`` per genre
    before the shuffle, so a large genre never reaches one task whole.
    """
    per = (
        _genre_movie_sums(genres, movie_genres, ratings)
        .filter(F.col("n") >= min_ratings)
        .withColumn("avg_rating", _avg())
    )
    w = Window.partitionBy("genre").orderBy(F.desc("avg_rating"), F.desc("n"), F.asc("movie_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    titled = ranked.join(movies.select(F.col("id").alias("movie_id"), "title"), "movie_id", "left")
    return titled.select(
        "genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "avg_rating",
        F.col("n").alias("num_ratings"),
    )


def director_ratings(movies: DataFrame, ratings: DataFrame, min_ratings: int = 100) -> DataFrame:
    """Average rating over each director's stored movies, directors with enough ratings."""
    m = movies.filter(F.col("director").isNotNull()).select(F.col("id").alias("movie_id"), "director")
    per = _rollup(m.join(movie_rating_sums(ratings), "movie_id"), ["director"])
    return per.filter(F.col("n") >= min_ratings).select(
        "director", F.col("rated_movies").alias("movies"), F.col("n").alias("num_ratings"), _avg().alias("avg_rating")
    )


METADATA_FIELDS = ["year", "imdb_id", "director", "plot", "box_office", "released", "runtime_minutes"]


def metadata_completeness(movies: DataFrame) -> DataFrame:
    """Per metadata field: filled rows, all rows and the filled share."""
    counts = movies.agg(F.count("*").alias("movies"), *[F.count(c).alias(c) for c in METADATA_FIELDS])
    stack = ", ".join(f"'{c}', `{c}`" for c in METADATA_FIELDS)
    long = counts.selectExpr("movies", f"stack({len(METADATA_FIELDS)}, {stack}) as (field, filled)")
    return long.select(
        "field", "filled", "movies",
        F.when(F.col("movies") > 0, F.col("filled") / F.col("movies")).alias("share"),
    )


def runtime_by_genre(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Runtime statistics per genre over movies with a runtime, once per linked genre."""
    m = movies.filter(F.col("runtime_minutes").isNotNull()).select(F.col("id").alias("movie_id"), "runtime_minutes")
    links = movie_genres.select("movie_id", "genre_id").distinct()
    named = links.join(genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")), "genre_id")
    return (
        named.join(m, "movie_id")
        .groupBy("genre")
        .agg(
            F.count("*").alias("movies"),
            F.min("runtime_minutes").alias("min_runtime"),
            F.max("runtime_minutes").alias("max_runtime"),
            F.avg("runtime_minutes").alias("avg_runtime"),
        )
    )


def year_mismatch(movies: DataFrame) -> DataFrame:
    """Movies whose title year differs from the year of their release date."""
    gap = F.year("released") - F.col("year")
    return movies.filter(F.col("year").isNotNull() & F.col("released").isNotNull() & (gap != 0)).select(
        "id", "title", "year", "released", gap.cast("int").alias("gap")
    )


def genre_yearly_ratings(genres: DataFrame, movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and UTC year of rating time: ratings and their half-up mean.

    Ratings are first reduced per movie and year, so only those rows meet the
    genre links. Ratings without a timestamp form the null year.
    """
    year = F.year(F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(86400)).cast("int")))
    per_movie_year = ratings.groupBy("movie_id", year.alias("rating_year")).agg(
        F.count("rating").alias("n"), micro_sum(F.col("rating")).alias("s"),
        rest_sum(F.col("rating")).alias("rest"),
    )
    links = movie_genres.select("movie_id", "genre_id").distinct()
    named = links.join(genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")), "genre_id")
    per = _rollup(named.join(per_movie_year, "movie_id"), ["genre", "rating_year"])
    return per.select("genre", "rating_year", F.col("n").alias("num_ratings"), _avg().alias("avg_rating"))


def user_genre_affinity(genres: DataFrame, movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user and genre: ratings, mean, and the mean's lead over the user's overall mean.

    Means and the lead are exact fractions rounded half up to 3 decimals. A
    rating counts once in every genre of its movie. Ratings are reduced per
    user and movie first, then per user and genre, so no user's lines meet
    the genre links one by one.
    """
    per_user_movie = ratings.groupBy("user_id", "movie_id").agg(
        F.count("rating").alias("n"), micro_sum(F.col("rating")).alias("s"), rest_sum(F.col("rating")).alias("rest")
    )
    overall = per_user_movie.groupBy("user_id").agg(
        F.sum("n").alias("n_u"), F.sum("s").alias("s_u"), F.sum("rest").alias("rest_u")
    )
    links = movie_genres.select("movie_id", "genre_id").distinct()
    named = links.join(genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")), "genre_id")
    per_genre = (
        per_user_movie.join(named, "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("rest").alias("rest"))
    )
    j = per_genre.join(overall, "user_id")
    lead_num = F.col("s") * F.col("n_u") - F.col("s_u") * F.col("n")
    lead_den = F.col("n") * F.col("n_u")
    return j.filter(F.col("n") > 0).select(
        "user_id", "genre", F.col("n").alias("ratings"),
        _avg().alias("avg_rating"),
        F.when(F.col("rest_u").isNotNull(), _avg() - mean(F.col("s_u"), F.col("rest_u"), F.col("n_u")))
        .otherwise(half_up(lead_num, lead_den))
        .alias("affinity"),
    )


def _comparable_title(title: F.Column) -> F.Column:
    """Title lower-cased with a leading or trailing article (the, a, an) removed."""
    t = F.lower(F.trim(title))
    t = F.regexp_replace(t, r",\s*(the|a|an)$", "")
    t = F.regexp_replace(t, r"^(the|a|an)\s+", "")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def catalog_title_drift(movies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored movies whose title differs from their catalog entry's, ignoring case and articles."""
    m = movies.filter(F.col("imdb_id").isNotNull()).select("id", "title", "imdb_id")
    c = catalog.select("imdb_id", F.col("title").alias("catalog_title"))
    return m.join(c, "imdb_id").filter(_comparable_title(F.col("title")) != _comparable_title(F.col("catalog_title"))).select(
        "id", "imdb_id", "title", "catalog_title"
    )


#: A whole amount in dollars, with or without commas between its digits.
DOLLARS = r"^\$[0-9]+(,[0-9]+)*$"


def box_office_by_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Box office of rated movies by half-star band of their mean rating, NaN ratings left out.

    Movies without a readable amount are left out. Returns ``band, movies,
    total, median, top_movie`` (the highest amount, then the lowest id).
    """
    means = ratings.where("not isnan(rating)").groupBy(F.col("movie_id").alias("id")).agg(F.avg("rating").alias("mean"))
    amount = F.when(F.col("box_office").rlike(DOLLARS), F.regexp_replace("box_office", "[$,]", "").try_cast("bigint"))
    earned = movies.select("id", amount.alias("amount")).where("amount is not null").join(means, "id")
    return earned.groupBy((F.floor(F.col("mean") * 2) / 2).alias("band")).agg(
        F.count("*").alias("movies"), F.sum("amount").alias("total"), F.median("amount").alias("median"),
        F.max_by("id", F.struct("amount", -F.col("id"))).alias("top_movie"),
    )
