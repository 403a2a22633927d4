"""String column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    octet_length,
    regexp_like,
    substring,
)

# All Latin-1 whitespace characters.
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"


def sql_literal(text: str) -> str:
    """Quote `text` as a SQL string literal, escaping special and non-printable characters."""
    escaped = (
        char if char.isprintable() and char not in "'\\${}" else f"\\U{ord(char):08x}"
        for char in text
    )
    return f"'{''.join(escaped)}'"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex so that it must match the entire string, including line breaks."""
    return rf"(?s)\A(?:{pattern})\z"


def matches_regex(text: Column | str, pattern: str) -> Column:
    """Check whether `text` fully matches a regex."""
    return regexp_like(text, lit(anchor_pattern(pattern)))


def slice_text(text: Column | str, start: int, end: int) -> Column:
    """Return the zero-based substring [start, end), truncated or empty past the end of `text`."""
    return substring(text, start + 1, end - start)


def strip(text: Column | str) -> Column:
    """Trim all leading and trailing Latin-1 whitespace from `text`."""
    return btrim(text, lit(WHITESPACE))


def is_longer_than(text: Column | str, limit: int) -> Column:
    """Check whether `text` exceeds `limit` characters. Byte length short-circuits most rows."""
    return (octet_length(text) > limit) & (length(text) > limit)


def is_tax_id(text: Column | str) -> Column:
    """Check whether `text` has the format of a company tax id (CNPJ): exactly 14 ASCII digits."""
    return matches_regex(text, "[0-9]{14}")
