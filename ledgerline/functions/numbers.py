"""Textual validation and typing of quantities, prices and order ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted textual forms. `\z` is the true end of input; Java's `$` would also
# accept a trailing newline.
WELL_FORMED_QUANTITY = r"^[1-9][0-9]*\z"
WELL_FORMED_PRICE = r"^[0-9]+\.[0-9]{2}\z"
# Prices the repair step rewrites to two decimals: digits, optionally a dot and
# one or two digits.
STANDARDIZABLE_PRICE = r"^[0-9]+(\.[0-9]{1,2})?\z"
# Texts that type as an integer: optional sign then ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Texts that type as a price: optional sign, digits with an optional dot and
# further digits, at least one digit overall.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_well_formed_quantity(c: Column) -> Column:
    return c.rlike(WELL_FORMED_QUANTITY)


def is_well_formed_price(c: Column) -> Column:
    return c.rlike(WELL_FORMED_PRICE)


def standardize_price(c: Column) -> Column:
    """'600' -> '600.00', '12.5' -> '12.50', '007' -> '7.00'; other texts unchanged."""
    fixed = c.try_cast("decimal(38,2)").cast("string")
    return F.when(c.rlike(STANDARDIZABLE_PRICE), F.coalesce(fixed, c)).otherwise(c)


def cast_int(c: Column) -> Column:
    """Integer value of a signed digit text within int range, else NULL.

    Spark's own cast trims whitespace, so the text is checked first.
    """
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def cast_price(c: Column) -> Column:
    """decimal(10,2) value rounded half away from zero, NULL when it does not fit."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("decimal(10,2)"))
