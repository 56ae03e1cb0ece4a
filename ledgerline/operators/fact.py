"""Valuing cleaned lines into fact rows.

Two fact builders:

* `build_fact_corrected`: one row per placed line, on exact product and
  address keys, valued at the price in force at the order time.
* `build_fact_reference`: the historical fact, which matches products and
  addresses case-insensitively and repeats a line once per version of its
  product, inflating revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.hierarchies import placed_lines
from ledgerline.operators.normalize import calendar_parts, day_id, has_place
from ledgerline.operators.products import in_interval
from ledgerline.schemas import BATCH, ROW

FACT_OUT = [BATCH, ROW, "line_id", "order_id", "product_id", "location_id", "time_id", "quantity_ordered", "total_sales"]


# The lines of one product are priced in this many parts, so that a product with a
# large share of all lines does not meet its prices in one task.
PRODUCT_SPREAD = 16


def lookup_product(cleaned: DataFrame, dim: DataFrame) -> DataFrame:
    """Every (line, version) pair whose names are equal lower-cased."""
    d = dim.select(BATCH, F.lower("product_name").alias("_name"), "product_key", "product_id")
    lines = cleaned.select(BATCH, ROW, "line_id", F.lower("product").alias("_name"))
    return lines.join(d, [BATCH, "_name"], "inner").drop("_name")


def price_as_of(lines: DataFrame, intervals: DataFrame, on_lower_name: bool) -> DataFrame:
    """Per line and product id its name matches: the price in force at the order time.

    Matching is on the exact name, or on lower-cased names when `on_lower_name`.
    Intervals cover all time, so each match yields one row; the price is NULL
    before the first version. Adds product_id, unit_price and versions.
    """
    iv = intervals.select(
        F.col(BATCH).alias("_b"),
        (F.lower("product_name") if on_lower_name else F.col("product_name")).alias("_name"),
        "product_id",
        F.col("price_each").alias("unit_price"),
        "valid_from",
        "valid_to",
        "versions",
        F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_SPREAD - 1))).alias("_part"),
    )
    key = F.lower("product") if on_lower_name else F.col("product")
    left = lines.withColumn("_lname", key).withColumn("_spread", F.pmod(F.hash(ROW), F.lit(PRODUCT_SPREAD)))
    same = (F.col(BATCH) == F.col("_b")) & (F.col("_lname") == F.col("_name")) & (F.col("_spread") == F.col("_part"))
    matched = left.join(iv, same & in_interval(F.col("order_date"), iv), "inner")
    return matched.drop("_b", "_name", "_lname", "_spread", "_part", "valid_from", "valid_to")


def lookup_location(normalized: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Placed lines with location_id: each street node whose label matches the rebuilt address, case-insensitively."""
    streets = location_dim.where(F.col("level") == 0).select(
        BATCH, F.lower("node_label").alias("_label"), F.col("node_id").alias("location_id")
    )
    rebuilt = F.lower(
        F.concat(F.col("street"), F.lit(", "), F.col("city"), F.lit(", "), F.col("state"), F.lit(" "), F.col("zip_code"))
    )
    lines = normalized.where(has_place(normalized)).withColumn("_label", rebuilt)
    return lines.join(streets, [BATCH, "_label"], "inner").drop("_label")


def build_fact_reference(normalized: DataFrame, intervals: DataFrame, location_dim: DataFrame) -> DataFrame:
    """The historical fact, one row per (line, product id, address match), weighted.

    The historical load repeats each such row once per version of the product
    id; `copies` carries that count so that sums can weight by it instead of
    materializing the repeats. `repeat_copies` expands the rows when they are
    returned as they were stored.
    """
    # As in the corrected fact, the day's parts are read off the order date after lines have moved.
    carried = [BATCH, ROW, "line_id", "order_id", "product", "quantity_ordered", "order_date", "street", "city", "state", "zip_code"]
    located = lookup_location(normalized.select(*carried), location_dim).drop("street", "city", "state", "zip_code")
    return price_as_of(located, intervals, on_lower_name=True).withColumns(calendar_parts(F.col("order_date"))).select(
        BATCH,
        ROW,
        "line_id",
        "order_id",
        "product_id",
        "location_id",
        day_id().alias("time_id"),
        "quantity_ordered",
        (F.col("quantity_ordered") * F.col("unit_price")).alias("total_sales"),
        F.col("versions").alias("copies"),
    )


def repeat_copies(weighted: DataFrame) -> DataFrame:
    """The weighted historical fact with each row repeated `copies` times."""
    return weighted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy", "copies")


def build_fact_corrected(normalized: DataFrame, nodes: DataFrame, intervals: DataFrame) -> DataFrame:
    """One row per placed line: exact product, its own street node, price in force at its time.

    Keeps the line's own price as own_price for audits.
    """
    # The day's parts are read off the order date again below, which is shorter to pass on than their texts.
    carried = [BATCH, ROW, "line_id", "order_id", "product", "quantity_ordered", "price_each", "order_date"]
    located = placed_lines(normalized).select(*carried, "state_key", "zip_code", "city", "street").join(
        nodes.select(BATCH, "state_key", "zip_code", "city", "street", "location_id", "location_name"),
        [BATCH, "state_key", "zip_code", "city", "street"],
        "inner",
    )
    priced = price_as_of(located, intervals, on_lower_name=False).withColumns(calendar_parts(F.col("order_date")))
    return priced.select(
        *FACT_OUT[:3],
        "order_id",
        "product_id",
        "location_id",
        day_id().alias("time_id"),
        "quantity_ordered",
        (F.col("quantity_ordered") * F.col("unit_price")).alias("total_sales"),
        F.col("price_each").alias("own_price"),
        "order_date",
        # The day node's parent and the street node's level-3 ancestor, which
        # the dimensions build from these same parts.
        F.concat(F.lit("MO"), "year", "halfyear", "quarter", "month").alias("month_id"),
        F.col("state_key").alias("state_id"),
        F.col("product").alias("product_name"),
        "location_name",
    )


def unplaced_lines(normalized: DataFrame) -> DataFrame:
    """Cleaned lines without state or zip code; they are quarantined with reason 'address'."""
    return normalized.where(~has_place(normalized))


def distinct_sales(fact: DataFrame) -> DataFrame:
    """One sale per (order_id, product_id, location_id, time_id) per batch.

    Keeps the lowest quantity, then the lowest total, a NULL total counting as
    higher than any value. An aggregate, so repeated rows combine map-side.
    """
    keys = [BATCH, "order_id", "product_id", "location_id", "time_id"]
    best = F.min(
        F.struct(
            F.col("quantity_ordered").alias("q"),
            F.col("total_sales").isNull().alias("n"),
            F.col("total_sales").alias("t"),
        )
    )
    return (
        fact.groupBy(*keys)
        .agg(best.alias("_best"))
        .select(*keys, F.col("_best.q").alias("quantity_ordered"), F.col("_best.t").alias("total_sales"))
    )
