"""Text normalization for comparisons. Values not covered here are compared exactly."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def email_key(column: str = "email") -> Column:
    """Return the email uniqueness key, which ignores case and trailing spaces."""
    return F.lower(F.rtrim(column))


def normalize_text(column: str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def normalize_email(column: str = "email") -> Column:
    """Trim and lowercase an email address, and strip any ``+tag`` before the first ``@``."""
    return F.regexp_replace(normalize_text(column), r"\A([^+@]*)\+[^@]*@", "$1@")


def is_placeholder_name(pattern: str = "customer_%") -> Column:
    """Check whether ``name`` matches a case-insensitive LIKE ``pattern``. ``_`` matches any single character."""
    return F.col("name").ilike(pattern)


def key_to_string(columns: Sequence[str]) -> Column:
    """Concatenate key columns into a pipe-delimited string, or return null if any column is null."""
    return F.expr(" || '|' || ".join(f"`{column}`" for column in columns))
