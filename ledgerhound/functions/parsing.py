"""Strict parsing of typed values from strings.

Spark casts are lenient: they trim whitespace and accept ``1e3``, ``yes`` or ``2025-1-5``. Loads must reject
these values, so strings are validated against the target type's pattern before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhound.functions.times import format_timestamp
from ledgerhound.schema import MONEY_TYPE

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted input pattern for each non-string type.
TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    MONEY_TYPE: r"-?[0-9]+(\.[0-9]+)?",
    "boolean": "[01]",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?",
}


def matches_type_pattern(text: Column, type_name: str) -> Column:
    """Check whether ``text`` fully matches the pattern for ``type_name``."""
    return text.rlike(rf"\A{TYPE_PATTERNS[type_name]}\z")


def to_canonical_string(value: Column, type_name: str) -> Column:
    """Format a typed value as a canonical string that round-trips through a plain cast."""
    return (
        format_timestamp(value)
        if type_name == "timestamp_ntz"
        else value.cast("string")
    )


def canonicalize_text(text: Column, type_name: Column) -> Column:
    """Parse ``text`` as ``type_name`` and return its canonical string, or null if parsing fails."""
    result = F.when(type_name == "string", text)
    for name in TYPE_PATTERNS:
        result = result.when(
            (type_name == name) & matches_type_pattern(text, name),
            to_canonical_string(text.try_cast(name), name),
        )
    return result
