"""Parse raw strings into typed values.

Malformed input yields null; use :func:`required` to raise an error instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)
from pyspark.sql.types import DataType, DecimalType, FractionalType, IntegralType

MONEY = DecimalType(18, 2)

_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)"
_YEAR = r"(?!0000)\d{4}"
_MONTH_AND_DAY = r"(\d{1,2})/(\d{1,2})"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"


def parse_money(text: Column) -> Column:
    """Parse dollar amounts like ``-$1,234.50`` as decimals, rounding half cents away from zero."""
    cleaned = trim(replace(replace(text, lit("$")), lit(",")))
    return regexp_extract(cleaned, _anchor_pattern(_DECIMAL), 0).try_cast(MONEY)


def parse_date(text: Column) -> Column:
    """Parse a month/day/year or ``yyyy-mm-dd`` date, interpreting two-digit years as 20yy.

    The string is normalized to ISO order and cast. Trying each format in turn would throw and
    catch an exception for most rows.
    """
    trimmed = trim(text)
    short_year_re = _anchor_pattern(rf"{_MONTH_AND_DAY}/(\d\d)")
    long_year_re = _anchor_pattern(rf"{_MONTH_AND_DAY}/({_YEAR})")
    iso_date = (
        when(
            trimmed.rlike(short_year_re),
            regexp_replace(trimmed, short_year_re, "20$3-$1-$2"),
        )
        .when(
            trimmed.rlike(long_year_re),
            regexp_replace(trimmed, long_year_re, "$3-$1-$2"),
        )
        .when(trimmed.rlike(_anchor_pattern(rf"{_YEAR}-\d\d-\d\d")), trimmed)
    )
    return iso_date.try_cast("date")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``.

    Numbers must be finite and have no type suffix, so ``NaN`` and ``1d`` yield null.
    """
    if isinstance(data_type, IntegralType):
        return when(
            trim(text).rlike(_anchor_pattern(r"[+-]?\d+")), text.try_cast(data_type)
        )
    if isinstance(data_type, FractionalType):
        value = text.try_cast(data_type)
        is_numeric = trim(text).rlike(_anchor_pattern(rf"{_DECIMAL}(?:[eE][+-]?\d+)?"))
        return when(is_numeric & (F.abs(value) < float("inf")), value)
    return text.try_cast(data_type)


def unreadable(text: Column, parsed: Column) -> Column:
    """Return whether a non-null string, including an empty one, failed to parse."""
    return text.isNotNull() & parsed.isNull()


def required(text: Column, parsed: Column, col_name: str) -> Column:
    """Return ``parsed``, failing the job on the first unparseable string in column ``col_name``."""
    parse_error = raise_error(concat(lit(f"Unreadable {col_name}: '"), text, lit("'")))
    return coalesce(parsed, when(text.isNotNull(), parse_error))
