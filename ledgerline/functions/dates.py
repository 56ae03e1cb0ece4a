"""Lenient reading of order date texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# M/D/Y H:I, optional :S, optional ' AM' or ' PM' in any case. M, D, H, I, S
# have one or two digits, Y two or four.
ORDER_DATE = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})"
    r"(:([0-9]{1,2}))?( ([AaPp][Mm]))?\z"
)
# Two-digit years below this mean 20yy, the others 19yy.
CENTURY_PIVOT = 70


def parse_order_date(c: Column) -> Column:
    """TIMESTAMP_NTZ of an order date text, or NULL when it does not parse.

    Accepts two- or four-digit years (00-69 -> 20xx, 70-99 -> 19xx), optional
    seconds, one-digit fields and a 12-hour clock with AM/PM. The calendar date
    must exist and minutes and seconds must be 0-59.

    One regex checks the whole form; one split yields the fields, so each row
    runs two regex passes rather than one per field.
    """
    parts = F.split(c, "[/: ]")
    last = F.element_at(parts, -1)
    has_meridiem = last.rlike("^[AaPp][Mm]$")

    def field(i: int) -> Column:
        return F.element_at(parts, i).try_cast("int")

    month, day, hour, minute = field(1), field(2), field(4), field(5)
    year_text = F.element_at(parts, 3)
    year_raw = year_text.try_cast("int")
    year = (
        F.when(F.length(year_text) == 4, year_raw)
        .when(year_raw < CENTURY_PIVOT, year_raw + 2000)
        .otherwise(year_raw + 1900)
    )
    numeric_fields = F.size(parts) - F.when(has_meridiem, F.lit(1)).otherwise(F.lit(0))
    second = F.when(numeric_fields == 6, field(6)).otherwise(F.lit(0))
    meridiem = F.when(has_meridiem, F.upper(last)).otherwise(F.lit(""))
    hour24 = (
        F.when(meridiem == "", hour)
        .when(meridiem == "AM", F.when(hour == 12, F.lit(0)).otherwise(hour))
        .otherwise(F.when(hour == 12, F.lit(12)).otherwise(hour + 12))
    )
    hour_ok = F.when(meridiem == "", hour <= 23).otherwise((hour >= 1) & (hour <= 12))
    valid = c.rlike(ORDER_DATE) & hour_ok & (minute <= 59) & (second <= 59)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour24, minute, second))
