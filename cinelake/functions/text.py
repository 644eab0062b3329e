"""Column expressions for movie titles, lookup keys and genre lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() treats as whitespace, written as the
# inside of a regex character class that Java and RE2 both accept.
WHITESPACE_CHARS = (
    r"\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}"
    r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
WS = f"[{WHITESPACE_CHARS}]"
NON_WS = f"[^{WHITESPACE_CHARS}]"

# A title ending in whitespace and a four-digit year in parentheses. The
# leading part is greedy, so only the last year comes off. (?s) lets '.' match
# line breaks too, and \z is the very end, behind a closing line break.
TITLE_YEAR_PATTERN = rf"(?s)^(.*){WS}+\(([0-9]{{4}})\)\z"
OUTER_WS_PATTERN = rf"^{WS}+|{WS}+\z"

# Separator between title and year in a lookup key, and the year text used
# when a title has no year.
KEY_SEPARATOR = "||"
NO_YEAR = "None"

# Genre list separator and the placeholder meaning "no genre".
GENRE_SEPARATOR = "|"
NO_GENRES = "(no genres listed)"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs included)."""
    return F.regexp_replace(col, OUTER_WS_PATTERN, "")


def title_has_year(raw_title: Column) -> Column:
    return F.coalesce(raw_title.rlike(TITLE_YEAR_PATTERN), F.lit(False))


def clean_title(raw_title: Column) -> Column:
    """Title without its trailing year; unchanged (untrimmed) when there is none."""
    return F.when(
        title_has_year(raw_title),
        strip_ws(F.regexp_extract(raw_title, TITLE_YEAR_PATTERN, 1)),
    ).otherwise(raw_title)


def title_year(raw_title: Column) -> Column:
    """The trailing four-digit year of a title as an int, else null."""
    return F.when(
        title_has_year(raw_title),
        F.regexp_extract(raw_title, TITLE_YEAR_PATTERN, 2).try_cast("int"),
    )


def lookup_key(title: Column, year: Column) -> Column:
    """``title||year``, with the text None for a missing year; case-sensitive."""
    return F.concat(title, F.lit(KEY_SEPARATOR), F.coalesce(year.cast("string"), F.lit(NO_YEAR)))


def genre_tokens(genres: Column) -> Column:
    """The genre list split on a literal '|', empty tokens kept for positions."""
    return F.split(genres, r"\|", -1)


def is_genre_name(token: Column) -> Column:
    """Whether a split token names a genre: not empty and not the placeholder."""
    return (token != F.lit("")) & (token != F.lit(NO_GENRES))
