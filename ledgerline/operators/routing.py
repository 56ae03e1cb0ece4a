"""Routing landing lines: rejected, already clean, shadowed, or needing repair.

All operators work per batch (`load_id`), so one plan routes a single batch or
every upload call at once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import cast_int, is_well_formed_price, is_well_formed_quantity
from ledgerline.schemas import BATCH, HEADER_LABELS, ROW, TEXT_FIELDS
from ledgerline.session import deal_out


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def is_incomplete(prefix: str = "") -> Column:
    """Any of the six fields is NULL (an empty string is not)."""
    return _any([F.col(prefix + c).isNull() for c in TEXT_FIELDS])


def is_header() -> Column:
    """Some field, lower-cased and untrimmed, equals its own header label."""
    # The length test is cheap and rules out almost every line before lower() runs.
    return _any(
        [
            F.coalesce((F.length(F.col(c)) == len(label)) & (F.lower(F.col(c)) == F.lit(label)), F.lit(False))
            for c, label in HEADER_LABELS.items()
        ]
    )


def is_well_formed() -> Column:
    """No NULL field, and quantity and price already in their accepted textual form."""
    return (
        ~is_incomplete()
        & is_well_formed_quantity(F.col("quantity_ordered"))
        & is_well_formed_price(F.col("price_each"))
    )


def incomplete_rows(landing: DataFrame) -> DataFrame:
    return landing.where(is_incomplete())


def header_rows(landing: DataFrame) -> DataFrame:
    return landing.where(is_header())


def well_formed_rows(landing: DataFrame) -> DataFrame:
    return landing.where(is_well_formed())


def id_occurrences(landing: DataFrame) -> DataFrame:
    """(load_id, order_id, id_rows): how often each exact id text occurs in its batch.

    An aggregate rather than a window, so a hot id is combined before the shuffle.
    NULL ids are left out; they are never unique.
    """
    return (
        landing.where(F.col("order_id").isNotNull())
        .groupBy(BATCH, "order_id")
        .agg(F.count(F.lit(1)).alias("id_rows"))
    )


def unique_id_rows(landing: DataFrame) -> DataFrame:
    """Lines whose order id text occurs exactly once in the batch, rejected lines included."""
    counts = id_occurrences(landing).where(F.col("id_rows") == 1).drop("id_rows")
    return landing.join(counts, [BATCH, "order_id"], "left_semi")


def shadowed_ids(landing: DataFrame) -> DataFrame:
    """(load_id, order_id, shadowing): id texts that clean lines of another text type as, and the first such line.

    Only ids not written as plain numbers, such as '007', type as another text than
    their own. A clean line's own text is unique, so it shadows no other line.
    """
    typed = cast_int(F.col("order_id")).cast("string")
    accepted = F.coalesce(~is_incomplete() & ~is_header() & is_well_formed(), F.lit(False))
    ids = landing.where(typed != F.col("order_id")).groupBy(BATCH, "order_id").agg(
        F.count(F.lit(1)).alias("id_rows"), F.min(ROW).alias("own_row"), F.bool_and(accepted).alias("accepted")
    )
    clean = ids.where((F.col("id_rows") == 1) & F.col("accepted"))
    return clean.groupBy(BATCH, typed.alias("order_id")).agg(F.min("own_row").alias("shadowing"))


def route_lines(landing: DataFrame, derive: Callable[[DataFrame], DataFrame] = lambda routed: routed) -> DataFrame:
    """Add `route` ('invalid', 'clean', 'shadowed', 'repair') and helper columns.

    Added columns: incomplete, header, route, clean_row (for shadowed lines:
    the input position of the clean line whose typed id equals their id text).
    A clean line's id shadows other lines only when it casts; its plain decimal
    text is what the other lines' raw id texts are compared with.

    Lines move once, by their id, to more tasks the more lines there are. What `derive` adds from lines of the same id is
    found where they are then; lines without an id of their own do not pass through it.
    """
    flagged = landing.select("*", is_incomplete().alias("incomplete"), is_header().alias("header"))
    # Blank lines and headers are rejected whatever their id; dealt out by it, they would all share one key.
    has_id = F.coalesce(F.lower("order_id") != HEADER_LABELS["order_id"], F.lit(False))
    # Ids that shadow travel as rows among the lines, and reach those of their id there.
    ids = shadowed_ids(landing).withColumnRenamed("shadowing", "_shadows")
    rows = flagged.where(has_id).withColumn("_shadows", F.lit(None).cast("long")).unionByName(ids, allowMissingColumns=True)
    same_id = Window.partitionBy(BATCH, "order_id")
    met = deal_out(rows, landing.count(), BATCH, "order_id").withColumns(
        {
            "id_rows": F.count(F.when(F.col("_shadows").isNull(), F.lit(1))).over(same_id),
            "shadowing": F.min("_shadows").over(same_id),
        }
    )
    joined = met.where(F.col("_shadows").isNull())
    route = (
        F.when(F.col("incomplete") | F.col("header"), F.lit("invalid"))
        .when((F.col("id_rows") == 1) & is_well_formed(), F.lit("clean"))
        .when(F.col("shadowing").isNotNull(), F.lit("shadowed"))
        .otherwise(F.lit("repair"))
    )
    clean_row = F.when(F.col("route") == "shadowed", F.col("shadowing"))
    routed = joined.withColumn("route", route).withColumn("clean_row", clean_row).select(*flagged.columns, "route", "clean_row")
    rejected = flagged.where(~has_id).withColumn("route", F.lit("invalid"))
    return derive(routed).unionByName(rejected, allowMissingColumns=True)
