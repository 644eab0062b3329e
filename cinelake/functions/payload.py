"""Column expressions over provider response payloads (JSON objects).

A payload is parsed once into a struct of nullable strings. From it come the
response status, which tells usable answers from failures and from failures
worth retrying, and the six metadata fields stored on a movie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cinelake.functions.text import NON_WS, WS

# Fields of a provider response, all read as strings.
PAYLOAD_FIELDS = [
    "Title", "Year", "Released", "Runtime", "Genre", "Director",
    "Plot", "BoxOffice", "imdbID", "Type", "Response", "Error",
]
PAYLOAD_SCHEMA = StructType([StructField(name, StringType(), True) for name in PAYLOAD_FIELDS])

# Response statuses in the order they are tested.
STATUSES = ["ok", "skipped", "blocked", "not_found", "error"]

# Lower-cased error phrases of each failure status. Skipped lookups were never
# asked; blocked ones hit a request limit or a bad key; both are worth retrying.
SKIPPED_PHRASES = ["skipped", "no api key set"]
BLOCKED_PHRASES = ["request limit", "limit reached", "invalid api key"]
NOT_FOUND_PHRASES = ["not found"]

# Statuses whose saved answer is final; the others may be asked again.
SETTLED_STATUSES = ["ok", "not_found"]
RETRYABLE_STATUSES = ["skipped", "blocked", "error"]

# Value the provider uses for "no value".
NOT_AVAILABLE = "N/A"

# English month abbreviations, January first, for release dates like 5 Mar 1999.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

DAY_MONTH_YEAR = rf"^([0-9]{{1,2}}){WS}+([A-Za-z]{{3}}){WS}+([0-9]{{4}})$"
YEAR_MONTH_DAY = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
FIRST_TOKEN = rf"^{WS}*({NON_WS}+)"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"

# A miss answered for a key the catalog does not know.
NOT_FOUND_PAYLOAD = '{"Response": "False", "Error": "Movie not found!"}'


def parse(payload: Column) -> Column:
    """Parse a payload into a struct of the response fields (null when absent)."""
    return F.from_json(payload, PAYLOAD_SCHEMA)


def has_fields(payload: Column) -> Column:
    """Whether the payload is a JSON object with at least one field."""
    return F.coalesce(F.size(F.json_object_keys(payload)), F.lit(0)) > 0


def is_success(payload: Column, parsed: Column) -> Column:
    """A usable answer: some field, and Response is not the string False."""
    return has_fields(payload) & ~parsed["Response"].eqNullSafe(F.lit("False"))


def _contains_any(text: Column, phrases: list[str]) -> Column:
    cond = F.lit(False)
    for phrase in phrases:
        cond = cond | text.contains(phrase)
    return cond


def status(payload: Column, parsed: Column) -> Column:
    """ok, skipped, blocked, not_found or error, tested in that order."""
    err = F.lower(F.coalesce(parsed["Error"], F.lit("")))
    return (
        F.when(is_success(payload, parsed), F.lit("ok"))
        .when(_contains_any(err, SKIPPED_PHRASES), F.lit("skipped"))
        .when(_contains_any(err, BLOCKED_PHRASES), F.lit("blocked"))
        .when(_contains_any(err, NOT_FOUND_PHRASES), F.lit("not_found"))
        .otherwise(F.lit("error"))
    )


def without_placeholder(value: Column) -> Column:
    """Null for an empty value or the provider's N/A (case-sensitive)."""
    return F.when(~value.isin("", NOT_AVAILABLE), value)


def runtime_minutes(text: Column) -> Column:
    """Minutes from runtime text: the first token as a plain integer if the text says min."""
    token = F.regexp_extract(text, FIRST_TOKEN, 1)
    return F.when(
        text.contains("min") & token.rlike(PLAIN_INTEGER),
        token.try_cast("int"),
    )


def _date_from_parts(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", year, month, day)
    return F.when(year.try_cast("int") >= 1, F.try_to_date(text, "yyyy-M-d"))


def release_date(text: Column) -> Column:
    """Release date: '5 Mar 1999' form first, then '1999-03-05', else null."""
    month_index = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
        F.lower(F.regexp_extract(text, DAY_MONTH_YEAR, 2)),
    )
    first = F.when(
        text.rlike(DAY_MONTH_YEAR) & (month_index > 0),
        _date_from_parts(
            F.regexp_extract(text, DAY_MONTH_YEAR, 3),
            month_index.cast("string"),
            F.regexp_extract(text, DAY_MONTH_YEAR, 1),
        ),
    )
    second = F.when(
        text.rlike(YEAR_MONTH_DAY),
        _date_from_parts(
            F.regexp_extract(text, YEAR_MONTH_DAY, 1),
            F.regexp_extract(text, YEAR_MONTH_DAY, 2),
            F.regexp_extract(text, YEAR_MONTH_DAY, 3),
        ),
    )
    return F.when(text != F.lit(NOT_AVAILABLE), F.coalesce(first, second))


def metadata_columns(parsed: Column) -> list[Column]:
    """The six stored metadata fields of a successful response, cleaned."""
    return [
        parsed["imdbID"].alias("imdb_id"),
        without_placeholder(parsed["Director"]).alias("director"),
        without_placeholder(parsed["Plot"]).alias("plot"),
        without_placeholder(parsed["BoxOffice"]).alias("box_office"),
        release_date(parsed["Released"]).alias("released"),
        runtime_minutes(parsed["Runtime"]).alias("runtime_minutes"),
    ]
