"""Provider lookups as table jobs: the saved responses, what still needs asking,
answers from the title catalog and the merge of fresh answers into the cache.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import payload as P
from cinelake.functions import text as T
from cinelake.session import checkpoint_root


def with_status(responses: DataFrame) -> DataFrame:
    """Add the parsed payload (``parsed``) and its ``status``."""
    parsed = responses.withColumn("parsed", P.parse(F.col("payload")))
    return parsed.withColumn("status", P.status(F.col("payload"), F.col("parsed")))


def ingest_lookup_cache(responses: DataFrame) -> DataFrame:
    """Typed rows of the saved responses with their status; raw fields uncleaned.

    The error text is kept only for not-found answers: other errors may quote
    a request URL that carries the provider key.
    """
    r = with_status(responses)
    p = F.col("parsed")
    return r.select(
        "lookup_key",
        "status",
        p["Response"].alias("response"),
        F.when(F.col("status") == "not_found", p["Error"]).alias("error"),
        p["imdbID"].alias("imdb_id"),
        p["Title"].alias("title_field"),
        p["Director"].alias("director"),
        p["Plot"].alias("plot"),
        p["BoxOffice"].alias("box_office"),
        p["Released"].alias("released_text"),
        p["Runtime"].alias("runtime_text"),
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Number of saved responses per status; every status appears."""
    counts = with_status(responses).agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in P.STATUSES]
    )
    stack = ", ".join(f"'{s}', `{s}`" for s in P.STATUSES)
    return counts.selectExpr(f"stack({len(P.STATUSES)}, {stack}) as (status, responses)")


def extract_metadata(responses: DataFrame) -> DataFrame:
    """The six cleaned metadata fields of each usable response.

    Columns: ``lookup_key, imdb_id, director, plot, box_office, released,
    runtime_minutes``. Failed and empty responses give no row.
    """
    parsed = responses.withColumn("parsed", P.parse(F.col("payload")))
    return parsed.filter(P.is_success(F.col("payload"), F.col("parsed"))).select(
        "lookup_key", *P.metadata_columns(F.col("parsed"))
    )


def parse_runtime(responses: DataFrame) -> DataFrame:
    parsed = responses.select("lookup_key", P.parse(F.col("payload"))["Runtime"].alias("runtime_text"))
    return parsed.filter(F.col("runtime_text").isNotNull()).select(
        "lookup_key", "runtime_text", P.runtime_minutes(F.col("runtime_text")).alias("runtime_minutes")
    )


def parse_release_date(responses: DataFrame) -> DataFrame:
    parsed = responses.select("lookup_key", P.parse(F.col("payload"))["Released"].alias("released_text"))
    return parsed.filter(F.col("released_text").isNotNull()).select(
        "lookup_key", "released_text", P.release_date(F.col("released_text")).alias("released")
    )


def enrich_lines(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach cleaned metadata to keyed lines; a miss or failure leaves nulls.

    ``lines`` needs ``lookup_key``. The response side has one row per key, so
    the left join never multiplies lines.
    """
    return lines.join(extract_metadata(responses), "lookup_key", "left")


def settled_keys(responses: DataFrame, retry: tuple[str, ...] = tuple(P.RETRYABLE_STATUSES)) -> DataFrame:
    """Keys whose saved answer is final: any status not in ``retry``."""
    return with_status(responses).filter(~F.col("status").isin(list(retry))).select("lookup_key")


def pending_lookups(
    keyed_lines: DataFrame, responses: DataFrame, retry: tuple[str, ...] = tuple(P.RETRYABLE_STATUSES)
) -> DataFrame:
    """Distinct lookups that still need the provider: no entry, or one whose status is in ``retry``.

    By default skipped, blocked and failed lookups are asked again; with
    ``retry=()`` every saved answer is final. Columns: ``lookup_key, title,
    year, first_line``.
    """
    first = keyed_lines.groupBy("lookup_key").agg(
        F.min_by(F.struct("title", "year"), F.col("line_no")).alias("req"),
        F.min("line_no").alias("first_line"),
    )
    return first.join(settled_keys(responses, retry), "lookup_key", "left_anti").select(
        "lookup_key", F.col("req.title").alias("title"), F.col("req.year").alias("year"), "first_line"
    )


def _best(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the catalog row with the lowest (search_rank, imdb_id)."""
    return df.groupBy(*keys).agg(
        F.min_by(F.struct("imdb_id", "payload"), F.struct("search_rank", "imdb_id")).alias("hit"),
        F.min(F.struct("search_rank", "imdb_id")).alias("hit_rank"),
    )


def _year_is_set(year: F.Column) -> F.Column:
    return year.isNotNull() & (year != 0)


def match_titles(
    requests: DataFrame, catalog: DataFrame, movie_only: bool = False, zero_is_year: bool = False
) -> DataFrame:
    """Tier-1 answers: case-insensitive title equality, year equal when the request has one.

    A request year of 0 means "no year" unless ``zero_is_year``. With
    ``movie_only`` only rows of type movie answer. The catalog is reduced to
    its best row per title (and per title and year) before the join, so a
    common title never fans a request out; titles nobody asks for are dropped
    where they are read. Columns: ``lookup_key, hit``.
    """
    cat = catalog.filter(F.col("type") == "movie") if movie_only else catalog
    req = requests.withColumn("ltitle", F.lower("title"))
    cat = cat.withColumn("ltitle", F.lower("title")).join(req.select("ltitle"), "ltitle", "left_semi")
    has_year = F.col("year").isNotNull() if zero_is_year else _year_is_set(F.col("year"))
    by_title_year = _best(cat.filter(F.col("year").isNotNull()), ["ltitle", "year"])
    by_title = _best(cat, ["ltitle"])
    with_year = req.filter(has_year).join(by_title_year, ["ltitle", "year"])
    without_year = req.filter(~has_year).join(by_title, ["ltitle"])
    return with_year.select("lookup_key", "hit").unionByName(without_year.select("lookup_key", "hit"))


def _tokens(title: F.Column) -> F.Column:
    """Distinct lower-cased whitespace-separated tokens of a title."""
    return F.array_distinct(
        F.filter(F.split(F.lower(title), f"{T.WS}+"), lambda t: t != F.lit(""))
    )


def _grams(text: F.Column, size: int) -> F.Column:
    """All substrings of length ``size`` of ``text``."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text) - F.lit(size - 1), F.lit(1))),
        lambda i: F.substring(text, i, size),
    )


# Longest character gram used to find search candidates.
GRAM_MAX = 4


def search_titles(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tier-2 answers: movie rows whose title contains every request token.

    A title that contains every token contains every gram of them (up to
    ``GRAM_MAX`` characters), so a request only meets the titles that hold its
    rarest gram, in its year if it has one. Grams that no request asks for are
    dropped where titles are read, and titles come along with their grams, so
    each pair is checked where it meets. A request that is one gram itself
    takes that gram's best row; one without tokens takes its year's best row.
    Payloads are fetched for the winners only.
    """
    movies = catalog.filter(F.col("type") == "movie").select(
        "imdb_id", F.lower("title").alias("ltitle"), F.struct("search_rank", "imdb_id").alias("rank"), "year"
    )
    dated = F.coalesce(_year_is_set(F.col("year")), F.lit(False))
    req = requests.select("lookup_key", _tokens(F.col("title")).alias("tokens"), F.when(dated, F.col("year")).alias("year"))
    # Short tokens are in many titles, so they only serve requests that have no other.
    long = F.filter("tokens", lambda t: F.length(t) >= GRAM_MAX)
    wanted = F.flatten(F.transform(F.when(F.size(long) > 0, long).otherwise(F.col("tokens")), lambda t: _grams(t, GRAM_MAX)))
    whole = (F.size("tokens") == 0) | ((F.size("tokens") == 1) & (F.length(F.get("tokens", F.lit(0))) <= GRAM_MAX))
    # The gram "" is in every title.
    asked = req.select("lookup_key", "year", whole.alias("whole"), F.explode(F.when(F.size("tokens") > 0, F.array_distinct(wanted)).otherwise(F.array(F.lit("")))).alias("gram"))

    grams = F.concat(F.array(F.lit("")), *(_grams(F.col("ltitle"), size) for size in range(1, GRAM_MAX + 1)))
    by_gram = movies.select("ltitle", "rank", F.array(F.lit(None).cast("int"), F.col("year")).alias("years"), F.explode(F.array_distinct(grams)).alias("gram"))

    def postings(keys: DataFrame) -> DataFrame:
        """Titles by gram, without a year and with their own, for the grams in ``keys``."""
        used = by_gram.join(keys.select("gram").distinct(), "gram", "left_semi")
        return used.select("gram", "ltitle", "rank", F.explode(F.array_distinct("years")).alias("year"))

    known = postings(asked).groupBy("gram", "year").agg(F.count("*").alias("freq"), F.min("rank").alias("best"))
    same = (F.col("a.gram") == F.col("k.gram")) & F.col("a.year").eqNullSafe(F.col("k.year"))
    counted = asked.alias("a").join(known.alias("k"), same, "left").select("a.*", "freq", "best")
    # A gram that no title holds means that there is no answer.
    pick = F.min_by(F.struct("gram", "year", "best", "whole"), F.struct(F.coalesce("freq", F.lit(0)), "gram")).alias("pick")
    chosen = counted.groupBy("lookup_key").agg(pick).select("lookup_key", "pick.*").filter(F.col("best").isNotNull()).checkpoint()
    rest = chosen.filter(~F.col("whole")).join(req.select("lookup_key", "tokens"), "lookup_key")
    meets = (F.col("c.gram") == F.col("p.gram")) & F.col("c.year").eqNullSafe(F.col("p.year"))
    contains = F.forall("tokens", lambda t: F.col("ltitle").contains(t))
    met = rest.alias("c").join(postings(rest).alias("p"), meets).filter(contains).groupBy("lookup_key").agg(F.min("rank").alias("rank"))
    found = chosen.filter("whole").select("lookup_key", F.col("best").alias("rank")).unionByName(met)
    return found.select("lookup_key", F.col("rank.imdb_id").alias("imdb_id")).join(catalog.select("imdb_id", "payload"), "imdb_id").select(
        "lookup_key", F.struct("imdb_id", "payload").alias("hit")
    )


def match_catalog(requests: DataFrame, catalog: DataFrame, search: bool = True) -> DataFrame:
    """Answer requests from the catalog: title match, then search, else a miss.

    ``requests`` needs ``lookup_key, title, year``. Returns one row per request:
    ``lookup_key, tier, imdb_id, payload`` with tier 1, 2 or 0 for a miss.
    The requests (one row per pending key) are materialised once, since both
    tiers and the final answer read them.
    """
    checkpoint_root(requests.sparkSession)
    requests = requests.select("lookup_key", "title", "year").checkpoint()
    tier1 = match_titles(requests, catalog).withColumn("tier", F.lit(1))
    hits = tier1
    if search:
        rest = requests.join(tier1.select("lookup_key"), "lookup_key", "left_anti")
        tier2 = search_titles(rest, catalog).withColumn("tier", F.lit(2))
        hits = tier1.unionByName(tier2)
    return requests.select("lookup_key").join(hits, "lookup_key", "left").select(
        "lookup_key",
        F.coalesce(F.col("tier"), F.lit(0)).alias("tier"),
        F.col("hit.imdb_id").alias("imdb_id"),
        F.col("hit.payload").alias("payload"),
    )


def fresh_responses(matches: DataFrame) -> DataFrame:
    """Response rows for catalog answers: the hit's payload, or a not-found answer."""
    return matches.select(
        "lookup_key",
        F.when(F.col("tier") > 0, F.col("payload")).otherwise(F.lit(P.NOT_FOUND_PAYLOAD)).alias("payload"),
    )


def merge_responses(
    current: DataFrame, fresh: DataFrame, retry: tuple[str, ...] = tuple(P.RETRYABLE_STATUSES)
) -> DataFrame:
    """Next response table: settled answers stay, fresh ones replace those in ``retry``.

    One row per key of either side. Saved answers are only parsed where there is
    a fresh one, and a few fresh answers reach them without a shuffle.
    """
    new = fresh.select("lookup_key", F.col("payload").alias("new_payload"))
    met = current.select("lookup_key", "payload").join(new, "lookup_key", "left")
    contested = F.when(F.col("new_payload").isNotNull(), F.col("payload"))
    met = met.withColumn("parsed", P.parse(contested)).withColumn("settled", ~P.status(contested, F.col("parsed")).isin(list(retry)))
    replaced = F.col("new_payload").isNotNull() & ~F.coalesce("settled", F.lit(False))
    kept = met.select("lookup_key", F.when(replaced, F.col("new_payload")).otherwise(F.col("payload")).alias("payload"))
    return kept.unionByName(fresh.select("lookup_key", "payload").join(current.select("lookup_key"), "lookup_key", "left_anti"))


def plain_title(title: F.Column) -> F.Column:
    """A title in lower case without what follows a parenthesis, with single spaces and its article in front."""
    plain = F.regexp_replace(F.lower(title), r"(?s)^(.[^(]*)\(.*\z", "$1")
    plain = F.regexp_replace(T.strip_ws(plain), f"{T.WS}+", " ")
    return F.regexp_replace(plain, r"(?s)^(.*), (the|a|an)\z", "$2 $1")


def match_plain_titles(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """The best catalog movie of each request by plain title, with a year that is off by one at most.

    ``requests`` needs ``lookup_key, title, year``; one without a year matches
    any. The nearest year wins, then the lowest search_rank and imdb_id. The
    catalog is reduced to its best row per title and year first, and a request
    asks for three years, so a common title never fans out. Columns:
    ``lookup_key, imdb_id, matched_title, matched_year, payload``, null
    without a match.
    """
    order = F.struct("search_rank", "imdb_id")
    hit = F.struct("imdb_id", F.col("title").alias("matched_title"), F.col("year").alias("matched_year"), "payload")
    movies = catalog.where("type = 'movie'").select(plain_title(F.col("title")).alias("plain"), "year", order.alias("order"), hit.alias("hit"))
    best = [F.min_by("hit", "order").alias("hit"), F.min("order").alias("order")]
    asked = requests.select("lookup_key", plain_title(F.col("title")).alias("plain"), F.col("year").alias("wanted"))
    gaps = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    dated = asked.where("wanted is not null").select("lookup_key", "plain", "wanted", gaps.alias("gap"))
    dated = dated.withColumn("year", F.col("wanted") + F.col("gap"))
    near = dated.join(movies.where("year is not null").groupBy("plain", "year").agg(*best), ["plain", "year"])
    near = near.groupBy("lookup_key").agg(F.min_by("hit", F.struct(F.abs("gap"), "order")).alias("hit"))
    undated = asked.where("wanted is null").join(movies.groupBy("plain").agg(*best), "plain")
    hits = near.union(undated.select("lookup_key", "hit"))
    return requests.select("lookup_key").join(hits, "lookup_key", "left").select("lookup_key", "hit.*")


COVERAGE_STATUSES = ["ok", "not_found", "skipped", "blocked", "error", "missing"]


def lookup_coverage(keyed_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """How the saved responses cover the file: lines and distinct keys per status.

    A key with no saved response counts as ``missing``. Every status appears.
    """
    status = with_status(responses).select("lookup_key", "status")
    lines = keyed_lines.select("lookup_key").join(status, "lookup_key", "left").withColumn(
        "status", F.coalesce("status", F.lit("missing"))
    )
    per = lines.groupBy("status").agg(F.count("*").alias("lines"), F.countDistinct("lookup_key").alias("keys"))
    wanted = ", ".join(f"('{s}')" for s in COVERAGE_STATUSES)
    all_statuses = per.sparkSession.sql(f"SELECT * FROM VALUES {wanted} AS t(status)")
    return all_statuses.join(per, "status", "left").select(
        "status", F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("keys", F.lit(0)).alias("keys")
    )
