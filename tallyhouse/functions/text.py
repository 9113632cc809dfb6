"""Normalization of names and contact details for matching. Each function returns null for an empty result."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spaces, non-breaking spaces, tabs and line breaks.
_WHITESPACE_PATTERN = r"[ \xA0\t\r\n]+"


def normal_text(text: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def normalize_name(name: Column | str) -> Column:
    """Collapse whitespace to single spaces and apply :func:`normal_text`. Accents are preserved."""
    return normal_text(F.regexp_replace(name, _WHITESPACE_PATTERN, " "))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number. Return null for placeholders with no digits or only zeros."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(digits.rlike("[1-9]"), digits)
