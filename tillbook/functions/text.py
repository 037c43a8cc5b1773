"""Locale-independent string helpers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import col, translate

# Matches any character that is not Unicode whitespace.
NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"


def sql_literal(text: str) -> str:
    """Quote and escape the text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_blank(column: str) -> Column:
    """Check whether a value is null, empty or all Unicode whitespace; ``trim`` only strips spaces."""
    return col(column).isNull() | ~col(column).rlike(NON_WHITESPACE_PATTERN)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)
