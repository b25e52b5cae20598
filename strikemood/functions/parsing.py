"""Strict parsers for raw text. Malformed input returns null instead of raising an error.

Spark's casts alone are too lenient for data validation: they accept ``1d`` as a number and ``2025`` as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    replace,
    split,
    try_to_date,
    try_to_timestamp,
    when,
)

NUMBER_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
YEAR_PATTERN = r"(?!0000)\d{4}"
ISO_DATE_PATTERN = YEAR_PATTERN + r"-\d\d-\d\d"
TRADE_TIME_PATTERN = ISO_DATE_PATTERN + r" \d\d:\d\d:\d\d[+-]\d\d:\d\d"
PRECISE_TIME_PATTERN = ISO_DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d(\.\d+)?([+-]\d\d:\d\d|Z)"
SEEN_TIME_PATTERN = YEAR_PATTERN + r"\d{4}T\d{6}Z"
SHEET_DATE_PATTERN = r"\d\d?/\d\d?/" + YEAR_PATTERN
SHEET_DATE_FORMAT = "M/d/yyyy"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def parse_number(text: Column) -> Column:
    """Parse a number such as ``3``, ``3.0`` or ``1e-05``."""
    return _null_unless_matches(text, NUMBER_PATTERN).try_cast("double")


def parse_flag(text: Column) -> Column:
    """Parse ``True`` or ``False`` as a boolean."""
    return when(text == "True", True).when(text == "False", False)


def parse_iso_date(text: Column) -> Column:
    """Parse an ISO date such as ``2025-10-17``."""
    return _null_unless_matches(text, ISO_DATE_PATTERN).try_cast("date")


def parse_trade_time(text: Column) -> Column:
    """Parse a timestamp such as ``2025-10-01 14:30:05-04:00``."""
    return _null_unless_matches(text, TRADE_TIME_PATTERN).try_cast("timestamp")


def parse_precise_time(text: Column) -> Column:
    """Parse a trade timestamp with optional fractional seconds, such as ``2025-10-01 14:30:05.25+00:00``."""
    return _null_unless_matches(text, PRECISE_TIME_PATTERN).try_cast("timestamp")


def parse_seen_time(text: Column) -> Column:
    """Parse a UTC timestamp such as ``20251212T101500Z``."""
    return try_to_timestamp(
        _null_unless_matches(text, SEEN_TIME_PATTERN), lit("yyyyMMdd'T'HHmmssX")
    )


def parse_sheet_date(text: Column) -> Column:
    """Parse a month-first date such as ``9/12/2025`` or ``09/12/2025``."""
    return try_to_date(
        _null_unless_matches(text, SHEET_DATE_PATTERN), SHEET_DATE_FORMAT
    )


def strip_bom_and_cr(text: Column) -> Column:
    """Remove byte order marks and carriage returns."""
    return replace(replace(text, lit("\ufeff")), lit("\r"))


def is_filled(line: Column) -> Column:
    return line.rlike(r"\S")


def split_nonblank_lines(text: Column) -> Column:
    """Split file contents into non-blank lines, removing byte order marks and carriage returns."""
    return F.filter(split(strip_bom_and_cr(text), "\n"), is_filled)
