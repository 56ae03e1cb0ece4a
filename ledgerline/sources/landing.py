"""Landing tables: the raw lines of a batch with their batch key and input position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import BATCH, ROW, TEXT_FIELDS

# Lines of a file in a batch are ordered by the file's position in the call,
# then by line number; both fit in 31 bits, so one long orders them.
_FILE_SHIFT = 31

LANDING_COLUMNS = [BATCH, ROW, "line_id", "file_name", "line_no", *TEXT_FIELDS]


def line_position(file_pos: Column, line_no: Column) -> Column:
    """Where a line stands in its batch."""
    return file_pos.cast("long") * F.lit(1 << _FILE_SHIFT) + line_no.cast("long")


def file_position(position: Column) -> Column:
    """The position of a line's file in its call, from the line's position in the batch."""
    return F.shiftright(position, _FILE_SHIFT).cast("int")


def single_batch(order_lines: DataFrame, load_id: int = 0) -> DataFrame:
    """All order lines as one batch, in line_id order."""
    return order_lines.select(
        F.lit(load_id).cast("long").alias(BATCH),
        F.col("line_id").cast("long").alias(ROW),
        "line_id",
        "file_name",
        "line_no",
        *TEXT_FIELDS,
    )


def upload_batches(order_lines: DataFrame, uploads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One batch per upload call: the lines of its files, by file position then line number.

    A file named twice appears twice, once per naming. Columns that `keep` names stay too.
    """
    calls = uploads.select(BATCH, "file_pos", "file_name")
    lines = calls.join(order_lines, "file_name", "inner")
    position = line_position(F.col("file_pos"), F.col("line_no"))
    return lines.select(
        F.col(BATCH).cast("long").alias(BATCH),
        position.alias(ROW),
        "line_id",
        "file_name",
        "line_no",
        *TEXT_FIELDS,
        *keep,
    )


def load_order(uploads: DataFrame) -> DataFrame:
    """Per upload call: the time it was made and its place in the apply order (1..n).

    Calls apply in order of their earliest uploaded_at, ties by load_id.
    """
    from ledgerline.operators.numbering import number_rows

    calls = uploads.groupBy(BATCH).agg(
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.count(F.lit(1)).cast("int").alias("files"),
    )
    return number_rows(calls, ["first_uploaded_at", BATCH], name="apply_order")
