"""Strict parsers for raw string columns. Unparseable values become null.

Spark's built-in casts are too lenient for validation: they accept `NaN`, `1d`, `2025-1` and
timestamps with a time zone. Each parser therefore requires an exact format, with ASCII digits,
before casting. Leading and trailing whitespace is ignored.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cleanmart.functions.numbers import finite_or_null
from cleanmart.functions.text import SPACE, matches

# Accepted value formats. Year 0000 is not a valid calendar year.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
TRUE_PATTERN = "true|t|yes|y|1"
FALSE_PATTERN = "false|f|no|n|0"
YEAR_PATTERN = "(?!0000)[0-9]{4}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
ISO_TIMESTAMP_PATTERN = (
    rf"{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}(?:[ T]{TIME_PATTERN}(?:\.[0-9]{{1,6}})?)?"
)

# Non-ISO timestamp formats, as (pattern, replacement) pairs that convert them to ISO.
LOCAL_TIMESTAMP_FORMATS = {
    "dotted": (
        rf"([0-9]{{2}})\.([0-9]{{2}})\.({YEAR_PATTERN})( {TIME_PATTERN}|)",
        "$3-$2-$1$4",
    ),
    "slashed": (
        rf"([0-9]{{2}})/([0-9]{{2}})/({YEAR_PATTERN})( {TIME_PATTERN}|)",
        "$3-$1-$2$4",
    ),
}


def to_bigint(text: Column) -> Column:
    """Parse a 64-bit integer. `7`, `007` and `7.0` all parse to the same value."""
    return _extract(text, rf"({INTEGER_PATTERN})(?:\.0++)?").try_cast("bigint")


def to_double(text: Column) -> Column:
    """Parse a finite double. The decimal separator must be a point, not a comma."""
    parsed = _extract(text, f"({DECIMAL_PATTERN})").try_cast("double")
    return F.nullif(F.nullif(parsed, F.lit(math.inf)), F.lit(-math.inf))


def to_boolean(text: Column) -> Column:
    """Parse a boolean, ignoring case."""
    is_true = matches(text, _padded(f"(?i){TRUE_PATTERN}"))
    is_false = matches(text, _padded(f"(?i){FALSE_PATTERN}"))
    return F.when(is_true, True).when(is_false, False)


def to_time(text: Column) -> Column:
    """Parse an ISO date with an optional time and no time zone. Invalid fields don't roll over."""
    return _extract(text, f"({ISO_TIMESTAMP_PATTERN})").try_cast("timestamp_ntz")


def to_time_in_any_notation(text: Column) -> Column:
    """Like `to_time`, but also parse `dd.MM.yyyy` and `MM/dd/yyyy`, detected per value."""
    for pattern, replacement in LOCAL_TIMESTAMP_FORMATS.values():
        text = F.regexp_replace(text, rf"\A{_padded(pattern)}\z", replacement)
    return to_time(text)


def detect_timestamp_format(text: Column) -> Column:
    """Return the name of the matching format, without checking that the timestamp is valid."""
    format_name = F.when(matches(text, _padded(ISO_TIMESTAMP_PATTERN)), "iso")
    for name, (pattern, _) in LOCAL_TIMESTAMP_FORMATS.items():
        format_name = format_name.when(matches(text, _padded(pattern)), name)
    return format_name


PARSERS: dict[str, Callable[[Column], Column]] = {
    "bigint": to_bigint,
    "double": to_double,
    "boolean": to_boolean,
    "timestamp_ntz": to_time,
    "string": lambda text: text,
}


def convert(value: Column, from_type: str, to_type: str) -> Column:
    """Convert a column of any type to a type in `PARSERS` via its string representation."""
    if from_type != to_type:
        return PARSERS[to_type](value.cast("string"))
    return finite_or_null(value) if to_type == "double" else value


def _padded(pattern: str) -> str:
    return f"{SPACE}*+(?:{pattern}){SPACE}*+"


def _extract(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, rf"\A{_padded(pattern)}\z", 1)
