from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, IntegerType

from hearthmart.functions.parsing import parse_as, parse_date, parse_money, required
from hearthmart.functions.periods import month_start, year_month
from tests.helpers import create_single_column_df, values


def parse_texts(spark, texts, parser) -> dict:
    df = create_single_column_df(spark, list(texts), "string").withColumn(
        "value", parser(col("x"))
    )
    return dict(zip(texts, values(df, "value")))


def test_parse_money(spark):
    expected = {
        "$1,234.50": Decimal("1234.50"),
        "-$1,234.50": Decimal("-1234.50"),
        "$-1,234.50": Decimal("-1234.50"),
        " $12 ": Decimal("12.00"),
        "$3.125": Decimal("3.13"),
        "-$3.125": Decimal("-3.13"),
        "$3.1249": Decimal("3.12"),
        **dict.fromkeys(
            ["($18.40)", "pending", "", "1e3", "1.2.3", "12\n", "9" * 30, None]
        ),
    }
    assert parse_texts(spark, expected, parse_money) == expected


def test_parse_date(spark):
    expected = {
        **dict.fromkeys(
            ["3/7/14", "3/7/2014", " 03/07/2014 ", "2014-03-07"], date(2014, 3, 7)
        ),
        "12/31/99": date(2099, 12, 31),
        "2/29/12": date(2012, 2, 29),
        **dict.fromkeys(
            ["2/29/13", "31/12/2013", "1/2/013", "1/1/0000", "2014-3-7", "2014"]
        ),
        **dict.fromkeys(["2014-03-07 10:00", "TBD", "", None]),
    }
    assert parse_texts(spark, expected, parse_date) == expected


def test_parse_as_integer_returns_null_for_non_integers_and_overflow(spark):
    expected = {"7": 7, "-7": -7, **dict.fromkeys(["7.0", "about 7", "3000000000", ""])}
    assert (
        parse_texts(spark, expected, lambda text: parse_as(text, IntegerType()))
        == expected
    )


def test_parse_as_double_returns_null_for_suffixed_and_non_finite_values(spark):
    expected = {
        "0.5": 0.5,
        "1e2": 100.0,
        **dict.fromkeys(["NaN", "Infinity", "1d", "1e999"]),
    }
    assert (
        parse_texts(spark, expected, lambda text: parse_as(text, DoubleType()))
        == expected
    )


def test_required_allows_null_and_raises_on_unparseable_text(spark):
    def parse_strict(text):
        return required(text, parse_date(text), "order_date")

    assert parse_texts(spark, ["1/2/14", None], parse_strict) == {
        "1/2/14": date(2014, 1, 2),
        None: None,
    }
    with pytest.raises(Exception, match="Unreadable order_date: 'soon'"):
        parse_texts(spark, ["1/2/14", "soon"], parse_strict)


def test_invalid_year_or_month_returns_null(spark):
    months_df = spark.createDataFrame(
        [(0, 2008, 2), (1, 2008, 13), (2, 0, 1), (3, None, 1)],
        "id int, year int, month int",
    )
    keyed_df = months_df.withColumn(
        "key", year_month(month_start(col("year"), col("month")))
    )
    assert values(keyed_df, "key") == [200802, None, None, None]
