"""Text helpers: space trimming, address parts and word capitalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters and decimal digits, and the runs between them.
_WORD_OR_GAP = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(c)


def capitalize_words(c: Column) -> Column:
    """Upper-case the first character of every run of letters and digits, lower-case the rest.

    ' usb-c hub ' trimmed gives 'Usb-C Hub'; characters outside the runs are unchanged.
    """
    pieces = F.regexp_extract_all(c, F.lit(_WORD_OR_GAP), 1)
    fixed = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^[\p{L}\p{Nd}]"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(c.isNotNull(), F.array_join(fixed, ""))


def split_part(c: Column, sep: str, n: int) -> Column:
    """The n-th part of c split on the literal sep, '' when missing."""
    return F.split_part(c, F.lit(sep), F.lit(n))
