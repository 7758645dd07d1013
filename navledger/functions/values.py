"""Parse strings into typed values. Malformed input returns null instead of raising.

Spark's built-in casts are too lenient for this data (they accept ``NaN``, ``1.5d`` and
``2024-1``), so each cast is guarded by a regex.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, when

CODE_PATTERN = "[0-9]{1,18}"
ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DAY_FIRST_DATE_PATTERN = "([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4})"
FLAG_PATTERN = "(?i:true|false)"
DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def parse_code(text: Column) -> Column:
    """Parse a scheme code of 1 to 18 ASCII digits."""
    return when(_matches_pattern(text, CODE_PATTERN), text.try_cast("bigint"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid, zero-padded ``yyyy-MM-dd`` date."""
    return when(_matches_pattern(text, ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid date in the price service's ``d-M-yyyy`` format, with optional zero padding."""
    # Any other input matches the second alternative and becomes "--", which casts to null.
    year_first = regexp_replace(
        text, rf"(?s)\A(?:{DAY_FIRST_DATE_PATTERN}|.*)\z", "$3-$2-$1"
    )
    return year_first.try_cast("date")


def parse_price(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point, exponent and surrounding spaces."""
    return when(
        _matches_pattern(text, DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_flag(text: Column) -> Column:
    """Parse a case-insensitive ``true`` or ``false`` as a boolean."""
    return when(_matches_pattern(text, FLAG_PATTERN), text.try_cast("boolean"))


def non_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)
