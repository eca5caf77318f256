"""Strict type conversions for raw input strings. Invalid values become null.

Spark's casts are too lenient for ingestion (they trim whitespace and accept ``1d``, ``NaN`` or a
bare year), so each conversion validates the format first.
"""

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]+)?\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^((?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?|\z))"
    r"(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)
_DAY_FIRST_TIMESTAMP_PATTERN = r"^(\d\d)/(\d\d)/((?!0000)\d{4}) (\d\d:\d\d)\z"


def to_integer(text: str, sql_type: str = "int") -> str:
    """Parse an optionally signed integer that fits in ``sql_type``."""
    return (
        f"try_cast(if({text} RLIKE r'{_INTEGER_PATTERN}', {text}, NULL) AS {sql_type})"
    )


def to_double(text: str) -> str:
    """Parse a decimal number with an optional exponent."""
    return f"try_cast(if({text} RLIKE r'{_DECIMAL_PATTERN}', {text}, NULL) AS double)"


def to_timestamp(text: str) -> str:
    """Parse an ISO-8601 timestamp as wall-clock time, ignoring any time zone suffix."""
    return f"try_cast(regexp_extract({text}, r'{_ISO_TIMESTAMP_PATTERN}', 1) AS timestamp_ntz)"


def to_day_first_timestamp(text: str) -> str:
    """Parse a timestamp that exactly matches ``dd/MM/yyyy HH:mm`` and has a valid date."""
    iso_text = (
        f"regexp_replace({text}, r'{_DAY_FIRST_TIMESTAMP_PATTERN}', '$3-$2-$1 $4')"
    )
    return f"try_cast(if({text} RLIKE r'{_DAY_FIRST_TIMESTAMP_PATTERN}', {iso_text}, NULL) AS timestamp_ntz)"


def convert(text: str, sql_type: str) -> str:
    """Convert ``text`` to ``sql_type`` using the matching strict conversion."""
    if sql_type == "string":
        return text
    if sql_type in ("int", "bigint"):
        return to_integer(text, sql_type)
    if sql_type == "double":
        return to_double(text)
    if sql_type == "timestamp_ntz":
        return to_timestamp(text)
    raise ValueError(f"no conversion from text to {sql_type}")
