"""Surrogate key text: 'PK_0001' version keys and 'PID_0001' product ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION_KEY_PREFIX = "PK_"
PRODUCT_ID_PREFIX = "PID_"


def format_key(prefix: str, n: Column) -> Column:
    """prefix and n zero-padded to at least four digits (more when needed)."""
    return F.format_string(prefix + "%04d", n.cast("long"))


def key_number(c: Column, prefix: str) -> Column:
    """Numeric suffix of a key with the given prefix, NULL for other texts."""
    digits = F.substring(c, len(prefix) + 1, 1 << 30)
    return F.when(c.startswith(prefix) & digits.rlike(r"^[0-9]+\z"), digits.try_cast("long"))
