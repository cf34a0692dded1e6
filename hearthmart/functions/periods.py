"""Calendar keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_date, when


def year_month(date_col: Column | str) -> Column:
    """Return a date's year and month as a sortable ``yyyyMM`` integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if ``year`` or ``month`` is out of range."""
    is_valid = year.between(1, 9999) & month.between(1, 12)
    return when(is_valid, make_date(year, month, lit(1)))
