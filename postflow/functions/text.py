"""Column expressions for normalising and hashing text and for tokenising titles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sha2,
    trim,
    unhex,
)

_WHITESPACE = r" \t\r\n"
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def is_blank(text: Column | str) -> Column:
    """Return whether the text contains only spaces, tabs and line breaks; null for null input."""
    return ~rlike(text, lit(f"[^{_WHITESPACE}]"))


def normalise_text(text: Column | str) -> Column:
    """Lowercase, collapse whitespace and trim so that formatting variants compare equal."""
    return trim(regexp_replace(lower(text), f"[{_WHITESPACE}]+", " "))


def terms(title: Column | str) -> Column:
    """Tokenise the lowercased title into runs of letters and digits, keeping duplicates."""
    return regexp_extract_all(lower(title), lit(TERM_PATTERN), 0)


def distinct_terms(title: Column | str) -> Column:
    """Return the title's distinct terms, or an empty array for a null title."""
    return array_distinct(terms(coalesce(title, lit(""))))


def content_hash(content: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a string or binary value; null for null input."""
    return unhex(sha2(content, 256))
