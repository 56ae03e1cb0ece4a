"""Calendar, clock and address parts of cleaned lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import split_part


def _pad2(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Zero-padded text parts: year (4 digits), halfyear, quarter, month, day (2 digits)."""
    month = F.month(ts)
    return {
        "year": F.lpad(F.year(ts).cast("string"), 4, "0"),
        "halfyear": F.when(month <= 6, F.lit("01")).otherwise(F.lit("02")),
        "quarter": _pad2(F.quarter(ts)),
        "month": _pad2(month),
        "day": _pad2(F.dayofmonth(ts)),
    }


def add_calendar_parts(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumns(calendar_parts(F.col("order_date")))


def day_id(parts: DataFrame | None = None) -> Column:
    """Id of the day node: 'D' + year, half, quarter, month, day."""
    return F.concat(F.lit("D"), F.col("year"), F.col("halfyear"), F.col("quarter"), F.col("month"), F.col("day"))


def day_of(time_id: Column) -> Column:
    """The date that a day node's id stands for."""
    year, month, day = (F.substring(time_id, at, size).cast("int") for at, size in ((2, 4), (10, 2), (12, 2)))
    return F.make_date(year, month, day)


def address_parts(address: Column) -> dict[str, Column]:
    """street, city, state, zip_code of 'street, city, STATE zip' ('' when missing).

    The third comma part is split on single spaces; its leading space makes
    the state part 2 and the zip part 3.
    """
    third = split_part(address, ",", 3)
    return {
        "street": split_part(address, ",", 1),
        "city": F.ltrim(split_part(address, ",", 2)),
        "state": split_part(third, " ", 2),
        "zip_code": split_part(third, " ", 3),
    }


def split_address(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumns(address_parts(F.col("purchase_address")))


def normalize(cleaned: DataFrame) -> DataFrame:
    """Cleaned lines with calendar and address parts."""
    return split_address(add_calendar_parts(cleaned))


def add_clock_parts(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumns({"hour": F.hour("order_date"), "minute": F.minute("order_date")})


def split_house_number(normalized: DataFrame) -> DataFrame:
    """House number and first street word: space parts 1 and 2 of the street."""
    return normalized.withColumns(
        {"house_number": split_part(F.col("street"), " ", 1), "street_word": split_part(F.col("street"), " ", 2)}
    )


def has_place(df: DataFrame) -> Column:
    """The line has a state and a zip code, so it can be placed in the location tree."""
    return (F.col("state") != "") & (F.col("zip_code") != "")
