import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_order_date
from ledgerline.functions.numbers import cast_int, cast_price, standardize_price
from ledgerline.functions.text import capitalize_words, trim_spaces
from ledgerline.operators.normalize import address_parts


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_order_dates(spark):
    texts = [
        "2/8/95 1:35",
        "02/08/69 01:35:07",
        "02/08/2019 01:35",
        "1/5/2019 12:05:09 AM",
        "1/5/2019 12:05:09 pm",
        "1/5/2019 1:05:09 PM",
        "02/30/19 10:00",
        "02/28/19 10:00:60",
        "02/28/19 24:00",
        "1/5/2019 13:05:09 PM",
        "02/28/19  10:00",
        "02/28/19 10:00\n",
        "02/28/019 10:00",
    ]
    got = _one(spark, texts, parse_order_date)
    assert got[:6] == [
        dt.datetime(1995, 2, 8, 1, 35),
        dt.datetime(2069, 2, 8, 1, 35, 7),
        dt.datetime(2019, 2, 8, 1, 35),
        dt.datetime(2019, 1, 5, 0, 5, 9),
        dt.datetime(2019, 1, 5, 12, 5, 9),
        dt.datetime(2019, 1, 5, 13, 5, 9),
    ]
    assert got[6:] == [None] * 7


def test_numbers(spark):
    assert _one(spark, ["007", "+5", "-12", " 5", "5 ", "1.0", "2147483648", "two", ""], cast_int) == [
        7, 5, -12, None, None, None, None, None, None,
    ]
    assert _one(spark, ["1.005", "12.999", ".5", "5.", "$11.95", "1,700.00", "99999999.995", "-0.5", "."], cast_price) == [
        Decimal("1.01"), Decimal("13.00"), Decimal("0.50"), Decimal("5.00"), None, None, None, Decimal("-0.50"), None,
    ]
    assert _one(spark, ["600", "12.5", "0.5", "007", "1.005", "", "$11.95", "11.95"], standardize_price) == [
        "600.00", "12.50", "0.50", "7.00", "1.005", "", "$11.95", "11.95",
    ]


def test_names(spark):
    got = _one(spark, [" usb-c hub ", "HI-FI fan 3x", "crème", "\tkeep tab "], lambda c: capitalize_words(trim_spaces(c)))
    assert got == ["Usb-C Hub", "Hi-Fi Fan 3x", "Crème", "\tKeep Tab"]


def test_address_parts(spark):
    df = spark.createDataFrame(
        [("1 Elm St, Boston, MA 02215",), ("no commas here",), ("1 Elm St, Boston, MA 02215, USA",), ("1 A St,  X,  TX 1",)],
        "a string",
    )
    rows = df.select(*[v.alias(k) for k, v in address_parts(F.col("a")).items()]).collect()
    assert tuple(rows[0]) == ("1 Elm St", "Boston", "MA", "02215")
    assert tuple(rows[1]) == ("no commas here", "", "", "")
    assert tuple(rows[2]) == ("1 Elm St", "Boston", "MA", "02215")
    assert tuple(rows[3]) == ("1 A St", "X", "", "TX")
