"""Normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
)


def title_name(text: Column) -> Column:
    """Lowercase a title and collapse and trim its whitespace; return null if it is blank."""
    return nullif(trim(regexp_replace(lower(text), r"[ \t\r\n]+", " ")), lit(""))


def branch_name(location_code: Column) -> Column:
    """Trim and lowercase a location code; return ``unknown`` if it is null or blank."""
    return coalesce(nullif(lower(trim(location_code)), lit("")), lit("unknown"))


def single_line(text: Column) -> Column:
    """Replace each carriage return and line feed with a space; return null for empty text."""
    return nullif(translate(text, "\r\n", "  "), lit(""))
