"""Text cleaning and normalization. "Whitespace" always means ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTERS_AND_NUMBERS = r"\p{L}\p{N}"
WHITESPACE = " \t\n\v\f\r"


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into maximal runs of Unicode letters or numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{LETTERS_AND_NUMBERS}]+"), 0)


def strip_whitespace(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return F.coalesce(~F.rlike(text, F.lit(r"\S")), F.lit(True))


def normalize_whitespace(text: Column | str) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def normalize_line_endings(text: Column | str) -> Column:
    return F.replace(text, F.lit("\r\n"), F.lit("\n"))


def remove_digits(text: Column | str) -> Column:
    return F.regexp_replace(text, "[0-9]+", "")


def city_key(city: Column | str) -> Column:
    """Normalize a city name to its storage and lookup key, or null if the result is empty.

    Lowercases the name, removes digits (postal codes) and normalizes whitespace, so
    " Port  Alba 12345" becomes "port alba".
    """
    return F.nullif(normalize_whitespace(remove_digits(F.lower(city))), F.lit(""))


def legacy_city_key(city: Column | str) -> Column:
    """Return the key of older stores. It trims first, so the space before a postal code remains."""
    return remove_digits(F.lower(strip_whitespace(city)))


def word_key(term: Column | str) -> Column:
    """Normalize a search term to its lookup key, or null if the term is blank."""
    return F.nullif(F.lower(strip_whitespace(term)), F.lit(""))


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase the text and keep only letters and numbers. Return null if there are none."""
    return F.nullif(
        F.regexp_replace(F.lower(text), f"[^{LETTERS_AND_NUMBERS}]+", ""), F.lit("")
    )


def clean_for_export(text: Column | str) -> Column:
    """Remove non-ASCII characters and replace commas with spaces for the event CSV."""
    return F.replace(
        F.regexp_replace(text, r"[^\x00-\x7F]+", ""), F.lit(","), F.lit(" ")
    )


def needs_cleaning(text: Column | str) -> Column:
    """Check whether :func:`clean_for_export` would change the text."""
    return F.contains(text, F.lit(",")) | (F.octet_length(text) > F.length(text))


def fingerprint(*columns: str) -> Column:
    """Hash the columns to 128 bits to avoid shuffling long values. Nulls are treated as equal."""
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return F.expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )
