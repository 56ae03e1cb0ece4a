"""Hierarchy members and cube slices, answered for whole tables of requests at once.

A member request names a node and a grain (level). Members are found through
an ancestor table (node, ancestor, depth), so no request ever walks the tree
on the driver and no id is ever read as a path: '...C1' is not above '...C10'.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cube import restricted_cube
from ledgerline.schemas import BATCH
from ledgerline.session import materialize

# Deepest walk below a node: levels run 4..0 in the calendar and 3..0 in places.
MAX_DEPTH = 4


def member_rows(
    requests: DataFrame,
    dim: DataFrame,
    closure: DataFrame,
    roots_level: int,
    roots_need_grain: bool,
) -> DataFrame:
    """Nodes answering each request (request_id, grain, node): request_id plus node columns.

    * node NULL: the root nodes (level `roots_level`); when `roots_need_grain`,
      only if the grain is not NULL.
    * node unknown: nothing.
    * grain NULL: every descendant, not the node itself.
    * grain above the node's level: nothing; equal: the node; below: the
      descendants min(level - grain, 4) levels down.
    """
    nodes = dim.select(BATCH, "node_id", "node_label", "level", "parent_id")
    with_node = requests.where(F.col("node").isNotNull())
    located = with_node.join(
        nodes.select(BATCH, F.col("node_id").alias("node"), F.col("level").alias("_top_level")), [BATCH, "node"], "inner"
    )
    wanted = located.withColumn(
        "_depth",
        F.when(F.col("grain").isNull(), F.lit(None))
        .when(F.col("grain") > F.col("_top_level"), F.lit(-1))
        .otherwise(F.least(F.col("_top_level") - F.col("grain"), F.lit(MAX_DEPTH))),
    )
    c = closure.select(BATCH, F.col("ancestor_id").alias("node"), "node_id", F.col("depth").alias("_d"))
    below = wanted.join(c, [BATCH, "node"], "inner").where(
        F.when(F.col("_depth").isNull(), F.col("_d") >= 1).otherwise(F.col("_d") == F.col("_depth"))
    )
    below = below.select(BATCH, "request_id", "node_id").join(nodes, [BATCH, "node_id"], "inner")
    root_requests = requests.where(F.col("node").isNull())
    if roots_need_grain:
        root_requests = root_requests.where(F.col("grain").isNotNull())
    roots = root_requests.select(BATCH, "request_id").join(nodes.where(F.col("level") == roots_level), BATCH, "inner")
    cols = [BATCH, "request_id", "node_id", "node_label", "level", "parent_id"]
    return below.select(*cols).unionByName(roots.select(*cols))


def time_members(requests: DataFrame, time_dim: DataFrame, closure: DataFrame) -> DataFrame:
    return member_rows(requests, time_dim, closure, roots_level=4, roots_need_grain=True)


def location_members(requests: DataFrame, location_dim: DataFrame, closure: DataFrame) -> DataFrame:
    return member_rows(requests, location_dim, closure, roots_level=3, roots_need_grain=False)


def slice_cells(
    requests: DataFrame,
    stored_cube: DataFrame,
    sales: DataFrame,
    time_dim: DataFrame,
    time_closure: DataFrame,
    location_dim: DataFrame,
    location_closure: DataFrame,
) -> DataFrame:
    """Cells answering slice requests (request_id, time_node, location_node, want_product).

    No node: the stored cube. Time node only: cells of the cube of `sales`
    whose day lies at or under it; location node only: likewise for streets.
    Both: cells whose day and street lie strictly under both nodes. A product
    restriction keeps only cells of that product. Output: load_id, request_id
    and the cube columns.

    A cell lies in one day or one street, so its sum is the same for every
    request. The wanted days and streets are cubed once for all requests. Cells
    meet the nodes that requests name, not the requests themselves, so a cell moves
    once however many requests want it, and is repeated for them only in the result.
    """
    keys = [BATCH, "request_id"]
    cube_cols = ["product_id", "time_id", "location_id", "total_sales_sum"]
    by_time, by_place = F.col("time_node").isNotNull(), F.col("location_node").isNotNull()
    kinds = {"plain": ~by_time & ~by_place, "days": by_time & ~by_place, "streets": ~by_time & by_place, "both": by_time & by_place}
    # Only cells of a kind that some request asks for are built: the days of one year do not need the whole cube.
    asked = requests.agg(*[F.max(kind).alias(name) for name, kind in kinds.items()]).first()

    # Pre-aggregate sales to cells once; sums of sums are the same sums.
    cells = sales.groupBy(BATCH, "product_id", "time_id", "location_id").agg(F.sum("total_sales").alias("total_sales"))
    # The stored cube's sum type, kept when cells are summed again.
    cells = cells.withColumn("total_sales", F.col("total_sales").cast(stored_cube.schema["total_sales_sum"].dataType))
    if asked.streets and (asked.days or asked.both):
        cells = materialize(cells)  # read for days and for streets

    def days(kind: str, grain: int | None) -> DataFrame:
        """Days at or under (grain 0) or strictly under (None) each time node that requests of a kind name."""
        node = F.col("time_node")
        req = requests.where(kinds[kind]).select(BATCH, node.alias("request_id"), F.lit(grain).cast("int").alias("grain"), node.alias("node"))
        found = time_members(req.distinct(), time_dim, time_closure).where("level = 0")
        # A day has a few nodes above it, so the calendar bounds this table.
        return F.broadcast(found.select(BATCH, F.col("request_id").alias("time_node"), F.col("node_id").alias("time_id")))

    def streets(kind: str, grain: int | None) -> DataFrame:
        node = F.col("location_node")
        req = requests.where(kinds[kind]).select(BATCH, node.alias("request_id"), F.lit(grain).cast("int").alias("grain"), node.alias("node"))
        found = location_members(req.distinct(), location_dim, location_closure).where("level = 0")
        return found.select(BATCH, F.col("request_id").alias("location_node"), F.col("node_id").alias("location_id"))

    def answered(found: DataFrame, kind: str, nodes: list[str]) -> DataFrame:
        """The cells found for the nodes of each request of a kind; requests are few next to cells."""
        asking = F.broadcast(requests.where(kinds[kind]).select(*keys, *nodes, F.col("want_product")))
        wanted = F.col("want_product").isNull() | (F.col("product_id") == F.col("want_product"))
        return found.join(asking, [BATCH, *nodes]).where(wanted).select(*keys, *cube_cols)

    parts = []
    if asked.plain:
        # No node: the stored cube, read once for all requests.
        parts.append(answered(stored_cube, "plain", []))
    if asked.days or asked.both:
        only_days, both_days = days("days", 0), days("both", None)
        in_days = cells.join(F.broadcast(only_days.unionByName(both_days).select(BATCH, "time_id").distinct()), [BATCH, "time_id"], "left_semi")
        day_cells = restricted_cube(in_days, ["time_id"], [BATCH])
        # Stored only where two kinds of requests read it.
        day_cells = materialize(day_cells) if asked.days and asked.both else day_cells
        if asked.days:
            parts.append(answered(day_cells.join(only_days, [BATCH, "time_id"]), "days", ["time_node"]))
        if asked.both:
            within = day_cells.join(streets("both", None), [BATCH, "location_id"]).join(both_days, [BATCH, "time_id"])
            parts.append(answered(within, "both", ["time_node", "location_node"]))
    if asked.streets:
        only_streets = streets("streets", 0)
        in_streets = cells.join(only_streets, [BATCH, "location_id"], "left_semi")
        street_cells = restricted_cube(in_streets, ["location_id"], [BATCH])
        parts.append(answered(street_cells.join(only_streets, [BATCH, "location_id"]), "streets", ["location_node"]))
    return reduce(DataFrame.unionByName, parts) if parts else stored_cube.join(requests.select(*keys), BATCH).select(*keys, *cube_cols)
