"""The calendar tree and the place tree, as (node_id, node_label, level, parent_id) tables.

Calendar: year (4) > half (3) > quarter (2) > month (1) > day (0).
Places: state (3) > zip (2) > city (1) > street (0); the zip sits above the
city, cities are numbered within their state and streets within their state
and city, in binary order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.normalize import calendar_parts, has_place
from ledgerline.operators.numbering import number_rows
from ledgerline.schemas import BATCH
from ledgerline.session import materialize


def _node(node_id: Column, label: Column, level: int, parent: Column) -> Column:
    return F.struct(
        node_id.alias("node_id"), label.alias("node_label"), F.lit(level).alias("level"), parent.alias("parent_id")
    )


def _explode_nodes(df: DataFrame, nodes: list[Column]) -> DataFrame:
    return df.select(BATCH, F.inline(F.array(*nodes))).distinct()


def build_time_dimension(lines: DataFrame) -> DataFrame:
    """Five nodes per distinct day with sales; labels extend the parent's label."""
    # Parts are derived once for a day, not for each of its lines.
    days = lines.select(BATCH, F.to_date("order_date").alias("_day")).distinct().withColumns(calendar_parts(F.col("_day")))
    y, h, q, m, d = (F.col(c) for c in ("year", "halfyear", "quarter", "month", "day"))
    year_id = F.concat(F.lit("Y"), y)
    half_id = F.concat(F.lit("HY"), y, h)
    quarter_id = F.concat(F.lit("Q"), y, h, q)
    month_id = F.concat(F.lit("MO"), y, h, q, m)
    day_node = F.concat(F.lit("D"), y, h, q, m, d)
    half_label = F.concat(y, F.lit(", half "), h)
    quarter_label = F.concat(half_label, F.lit(", quarter "), q)
    month_label = F.concat(quarter_label, F.lit(", month "), m)
    day_label = F.concat(month_label, F.lit(", day "), d)
    return _explode_nodes(
        days,
        [
            _node(year_id, y, 4, F.lit(None).cast("string")),
            _node(half_id, half_label, 3, year_id),
            _node(quarter_id, quarter_label, 2, half_id),
            _node(month_id, month_label, 1, quarter_id),
            _node(day_node, day_label, 0, month_id),
        ],
    )


def placed_lines(normalized: DataFrame) -> DataFrame:
    """Lines with a state and zip, the state upper-cased into `state_key`."""
    return normalized.where(has_place(normalized)).withColumn("state_key", F.upper("state"))


def rank_cities(placed: DataFrame) -> DataFrame:
    """(load_id, state_key, city, city_rank): cities numbered within their state, across zips."""
    cities = placed.select(BATCH, "state_key", "city").distinct()
    return number_rows(cities, ["city"], [BATCH, "state_key"], name="city_rank").withColumn(
        "city_rank", F.col("city_rank").cast("int")
    )


def rank_streets(placed: DataFrame) -> DataFrame:
    """(load_id, state_key, city, street, street_rank): streets numbered within state and city."""
    streets = placed.select(BATCH, "state_key", "city", "street").distinct()
    return number_rows(streets, ["street"], [BATCH, "state_key", "city"], name="street_rank").withColumn(
        "street_rank", F.col("street_rank").cast("int")
    )


def street_nodes(placed: DataFrame) -> DataFrame:
    """Per distinct (state, zip, city, street): the ids and labels of its four nodes."""
    # Stored once, so that lines are read and moved once for all three uses of their addresses.
    addresses = materialize(placed.select(BATCH, "state_key", "zip_code", "city", "street").distinct())
    ranked = addresses.join(rank_cities(addresses), [BATCH, "state_key", "city"], "inner").join(
        rank_streets(addresses), [BATCH, "state_key", "city", "street"], "inner"
    )
    s, z, c, t = F.col("state_key"), F.col("zip_code"), F.col("city"), F.col("street")
    zip_id = F.concat(s, z)
    city_id = F.concat(zip_id, F.lit("C"), F.col("city_rank").cast("string"))
    street_id = F.concat(city_id, F.lit("S"), F.col("street_rank").cast("string"))
    zip_label = F.concat(s, F.lit(" "), z)
    city_label = F.concat(c, F.lit(", "), zip_label)
    street_label = F.concat(t, F.lit(", "), city_label)
    return ranked.select(
        "*",
        zip_id.alias("zip_id"),
        city_id.alias("city_id"),
        street_id.alias("location_id"),
        zip_label.alias("zip_label"),
        city_label.alias("city_label"),
        street_label.alias("location_name"),
    )


def build_location_dimension(nodes: DataFrame) -> DataFrame:
    """The four-level place tree from street_nodes."""
    s = F.col("state_key")
    return _explode_nodes(
        nodes,
        [
            _node(s, s, 3, F.lit(None).cast("string")),
            _node(F.col("zip_id"), F.col("zip_label"), 2, s),
            _node(F.col("city_id"), F.col("city_label"), 1, F.col("zip_id")),
            _node(F.col("location_id"), F.col("location_name"), 0, F.col("city_id")),
        ],
    )


def ancestors(dim: DataFrame, max_depth: int = 4) -> DataFrame:
    """(load_id, ancestor_id, node_id, depth) for every node and each ancestor up to max_depth, depth 0 included.

    Built by following parent_id one level per join; the result has at most
    max_depth + 1 rows per node.
    """
    step = dim.select(BATCH, F.col("node_id"), F.col("parent_id"))
    current = dim.select(BATCH, F.col("node_id").alias("ancestor_id"), "node_id", F.lit(0).alias("depth"))
    frontier = current
    for depth in range(1, max_depth + 1):
        up = frontier.alias("f").join(
            step.alias("s"), (F.col("f.ancestor_id") == F.col("s.node_id")) & (F.col(f"f.{BATCH}") == F.col(f"s.{BATCH}"))
        )
        frontier = up.select(
            F.col(f"f.{BATCH}").alias(BATCH),
            F.col("s.parent_id").alias("ancestor_id"),
            F.col("f.node_id").alias("node_id"),
            F.lit(depth).alias("depth"),
        ).where(F.col("ancestor_id").isNotNull())
        current = current.unionByName(frontier)
    return current

