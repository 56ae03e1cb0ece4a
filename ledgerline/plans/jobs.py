"""Jobs over a folder of input tables, each returning one DataFrame.

Every job takes a SparkSession and the folder holding the input Parquet
tables. Jobs named for a single stage treat all of `order_lines` as one batch,
in line_id order; the load jobs in `ledgerline.plans.loads` split it into
upload calls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_order_date
from ledgerline.functions.numbers import cast_int, cast_price
from ledgerline.functions.text import capitalize_words, trim_spaces
from ledgerline.operators import addresses, analytics, cleansing, demand, fact as fact_ops, normalize, numbering, products, routing, slicing
from ledgerline.plans.batch import BatchRun
from ledgerline.schemas import BATCH, NODE_COLUMNS, PRODUCT_COLUMNS, TEXT_FIELDS
from ledgerline.sources import landing as landing_src
from ledgerline.sources.outputs import output_folder
from ledgerline.sources.tables import read_table

LINE_COLUMNS = ["line_id", *TEXT_FIELDS]


def single_run(spark: SparkSession, tables: str) -> BatchRun:
    """All order lines of the folder as one batch."""
    return BatchRun(landing_src.single_batch(read_table(spark, tables, "order_lines")))


def _landing(spark: SparkSession, tables: str) -> DataFrame:
    return landing_src.single_batch(read_table(spark, tables, "order_lines"))


# Routing ---------------------------------------------------------------------


def incomplete_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Lines with a NULL among the six fields; they are rejected."""
    return routing.incomplete_rows(_landing(spark, tables)).select(*LINE_COLUMNS)


def header_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated CSV header lines; they are rejected."""
    return routing.header_rows(_landing(spark, tables)).select(*LINE_COLUMNS)


def well_formed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose quantity and price already have the accepted textual form."""
    return routing.well_formed_rows(_landing(spark, tables)).select(*LINE_COLUMNS)


def unique_id_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose exact order id text occurs once in the batch."""
    return routing.unique_id_rows(_landing(spark, tables)).select(*LINE_COLUMNS)


def route_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each line's single route: invalid, clean, shadowed or repair."""
    return single_run(spark, tables).routed.select("line_id", "route")


def shadowed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines lost because their id text equals a clean line's typed id."""
    routed = single_run(spark, tables).routed
    return routed.where(F.col("route") == "shadowed").select(
        "line_id", F.col("clean_row").alias("clean_line_id"), *TEXT_FIELDS
    )


def cast_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Typed values of the four typed fields of every complete line, and whether all type."""
    complete = _landing(spark, tables).where(~routing.is_incomplete())
    typed = complete.select(
        "line_id",
        cast_int(F.col("order_id")).alias("cast_order_id"),
        cast_int(F.col("quantity_ordered")).alias("cast_quantity"),
        cast_price(F.col("price_each")).alias("cast_price"),
        parse_order_date(F.col("order_date")).alias("cast_order_ts"),
    )
    return typed.withColumn(
        "castable",
        F.col("cast_order_id").isNotNull()
        & F.col("cast_quantity").isNotNull()
        & F.col("cast_price").isNotNull()
        & F.col("cast_order_ts").isNotNull(),
    )


def parse_order_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct order date text and the time it reads as (NULL when it does not parse)."""
    texts = read_table(spark, tables, "order_lines").where(F.col("order_date").isNotNull()).select("order_date").distinct()
    return texts.select("order_date", parse_order_date(F.col("order_date")).alias("order_ts"))


def find_order(spark: SparkSession, tables: str, order_id: str | None = None) -> DataFrame:
    """Every line of one order id text, with its route.

    Without an id, inspects the most repeated id text (ties: the smallest), the
    first suspect of a duplicate audit.
    """
    routed = single_run(spark, tables).routed
    if order_id is None:
        counts = routing.id_occurrences(routed)
        top = counts.orderBy(F.col("id_rows").desc(), F.col("order_id").asc()).limit(1).select("order_id")
        return routed.join(top, "order_id", "left_semi").select("line_id", "route", *TEXT_FIELDS)
    return routed.where(F.col("order_id") == F.lit(order_id)).select("line_id", "route", *TEXT_FIELDS)


def number_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line numbered 1..n without gaps in line_id order."""
    lines = read_table(spark, tables, "order_lines").select("line_id")
    return numbering.number_rows(lines, ["line_id"], name="row_number")


# Cleansing -------------------------------------------------------------------


def standardize_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Repair-route prices rewritten to two decimals where they are plain numbers."""
    return single_run(spark, tables).cleansed.repair.select("line_id", F.col("price_each").alias("price_fixed"))


def keep_one_duplicate(spark: SparkSession, tables: str) -> DataFrame:
    """The earliest copy of each group of identical repair lines, with the group size."""
    return single_run(spark, tables).cleansed.kept.select("line_id", "copies")


def quarantine_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The second copy of each group of identical repair lines, quarantined."""
    return single_run(spark, tables).cleansed.second_copies.select(*LINE_COLUMNS)


def drop_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Repair lines in no duplicate group: the working set still to settle."""
    return single_run(spark, tables).cleansed.working.select("line_id", "order_id")


def split_unique_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Working-set lines whose id text is now unique; they are accepted as they are."""
    return single_run(spark, tables).cleansed.unique.select("line_id", "order_id")


def rekey_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Colliding repair lines with their new order ids."""
    return single_run(spark, tables).cleansed.rekeyed.select("line_id", "old_order_id", "new_order_id")


def trim_text(spark: SparkSession, tables: str) -> DataFrame:
    """Product names and addresses of cleaned lines without outer spaces."""
    run = single_run(spark, tables)
    return run.candidates.where(F.col("castable")).select(
        "line_id",
        trim_spaces(F.col("product")).alias("product_trimmed"),
        trim_spaces(F.col("purchase_address")).alias("address_trimmed"),
    )


CLEANED_COLUMNS = ["line_id", "order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address", "rekeyed"]


def cleanse_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The typed cleaned lines of the batch; they and the rejected lines are stored in the output folder."""
    run = single_run(spark, tables)
    folder = output_folder(spark, "cleanse_lines")
    rejected = cleansing.quarantine_lines(run.routed, run.cleansed, run.candidates)
    rejected.select("line_id", "reason", *TEXT_FIELDS).write.parquet(os.path.join(folder, "quarantine"))
    cleaned = run.cleaned.select(*CLEANED_COLUMNS)
    cleaned.write.parquet(os.path.join(folder, "cleaned"))
    return spark.read.schema(cleaned.schema).parquet(os.path.join(folder, "cleaned"))


def quarantine_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every rejected line with its reason."""
    run = single_run(spark, tables)
    q = cleansing.quarantine_lines(run.routed, run.cleansed, run.candidates)
    return q.select("line_id", "reason", *TEXT_FIELDS)


def audit_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct cleaned rows (six typed columns), flagged 'T' when still repeated."""
    cols = ["order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address"]
    return analytics.audit_duplicates(single_run(spark, tables).cleaned, cols).select(*cols, "repeated")


# Normalization ---------------------------------------------------------------


def add_calendar_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Zero-padded year, half, quarter, month and day of each cleaned line."""
    return single_run(spark, tables).normalized.select("line_id", "year", "halfyear", "quarter", "month", "day")


def split_address(spark: SparkSession, tables: str) -> DataFrame:
    """Street, city, state and zip of each cleaned line's address."""
    return single_run(spark, tables).normalized.select("line_id", "street", "city", "state", "zip_code")


def add_clock_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Hour and minute of each cleaned line."""
    return normalize.add_clock_parts(single_run(spark, tables).cleaned).select("line_id", "hour", "minute")


def split_house_number(spark: SparkSession, tables: str) -> DataFrame:
    """House number and first street word of each cleaned line."""
    return normalize.split_house_number(single_run(spark, tables).normalized).select(
        "line_id", "house_number", "street_word"
    )


# Dimensions ------------------------------------------------------------------


def price_points(spark: SparkSession, tables: str) -> DataFrame:
    """When each product was first sold at each price."""
    return single_run(spark, tables).points.select("product", "price_each", "first_seen")


def build_product_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """The versioned product dimension."""
    return single_run(spark, tables).product_dim.select(*PRODUCT_COLUMNS)


def build_time_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """The calendar tree over days with sales."""
    return single_run(spark, tables).time_dim.select(*NODE_COLUMNS)


def build_location_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """The place tree: state > zip > city > street."""
    return single_run(spark, tables).location_dim.select(*NODE_COLUMNS)


def rank_cities(spark: SparkSession, tables: str) -> DataFrame:
    """Cities numbered alphabetically within their state."""
    from ledgerline.operators.hierarchies import rank_cities as ranks

    return ranks(single_run(spark, tables).placed).select(F.col("state_key").alias("state"), "city", "city_rank")


def rank_streets(spark: SparkSession, tables: str) -> DataFrame:
    """Streets numbered alphabetically within their state and city."""
    from ledgerline.operators.hierarchies import rank_streets as ranks

    return ranks(single_run(spark, tables).placed).select(
        F.col("state_key").alias("state"), "city", "street", "street_rank"
    )


def product_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each price version with its validity interval."""
    h = products.price_history(single_run(spark, tables).product_dim)
    return h.select("product_key", "product_id", "product_name", "price_each", "valid_from", "valid_to")


def next_key(spark: SparkSession, tables: str) -> DataFrame:
    """The next free version key and product id."""
    return products.next_keys(single_run(spark, tables).product_dim)


def list_location_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """The place dimension numbered 1..n, states first and streets last, by id within a level."""
    dim = single_run(spark, tables).location_dim.select(*NODE_COLUMNS)
    return numbering.number_rows(dim, [F.col("level").desc(), F.col("node_id")], name="position").select("position", *NODE_COLUMNS)


def list_time_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """The calendar dimension numbered 1..n by level descending, then label descending."""
    dim = single_run(spark, tables).time_dim.select(*NODE_COLUMNS)
    order = [F.col("level").desc(), F.col("node_label").desc()]
    return numbering.number_rows(dim, order, name="position").select(*NODE_COLUMNS, "position")


# Facts and cubes -------------------------------------------------------------


def lookup_product(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned lines matched to every version whose name equals theirs case-insensitively."""
    run = single_run(spark, tables)
    return fact_ops.lookup_product(run.cleaned, run.product_dim).select("line_id", "product_key", "product_id")


def lookup_location(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned lines matched to street nodes by the rebuilt address, case-insensitively."""
    run = single_run(spark, tables)
    return fact_ops.lookup_location(run.normalized, run.location_dim).select("line_id", "location_id")


def price_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """The price in force at each line's time, per product id its name matches."""
    run = single_run(spark, tables)
    priced = fact_ops.price_as_of(run.normalized, run.intervals, on_lower_name=True)
    return priced.select("line_id", "product_id", F.col("unit_price").alias("price_each"))


FACT_COLUMNS = ["order_id", "product_id", "location_id", "time_id", "quantity_ordered", "total_sales"]
CUBE_COLUMNS = ["product_id", "time_id", "location_id", "total_sales_sum"]


def build_fact(spark: SparkSession, tables: str) -> DataFrame:
    """The historical fact, one row per version of the line's product per address match."""
    return single_run(spark, tables).fact_reference_rows.select(*FACT_COLUMNS)


def list_fact(spark: SparkSession, tables: str) -> DataFrame:
    """The historical fact numbered 1..n by order id, then by its other columns, NULL totals last."""
    order = [*FACT_COLUMNS[:-1], F.col("total_sales").asc_nulls_last()]
    numbered = numbering.number_rows(build_fact(spark, tables), order, name="position")
    return numbered.select("position", *FACT_COLUMNS)


def build_fact_corrected(spark: SparkSession, tables: str) -> DataFrame:
    """The fact with one row per placed cleaned line; lines without a place are stored in the output folder."""
    run = single_run(spark, tables)
    unplaced = run.quarantine.where(F.col("reason") == "address").select("line_id", "reason", *TEXT_FIELDS)
    unplaced.write.parquet(os.path.join(output_folder(spark, "build_fact_corrected"), "quarantine"))
    return run.fact.select(*FACT_COLUMNS)


def distinct_sales(spark: SparkSession, tables: str) -> DataFrame:
    """One historical sale per order, product, place and day."""
    return single_run(spark, tables).distinct_sales.select(*FACT_COLUMNS)


def sales_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Cube of the historical fact over product, day and street."""
    return single_run(spark, tables).cube_reference.select(*CUBE_COLUMNS)


def sales_cube_corrected(spark: SparkSession, tables: str) -> DataFrame:
    """Cube of the corrected fact over product, day and street."""
    return single_run(spark, tables).cube.select(*CUBE_COLUMNS)


def load_check(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the cube was filled, and whether it holds any revenue."""
    run = single_run(spark, tables)
    rows = run.cube_reference.select(F.lit(1).alias("_row"), F.lit(None).cast("boolean").alias("_revenue"))
    grand = run.cube.where(
        F.col("product_id").isNull() & F.col("time_id").isNull() & F.col("location_id").isNull()
    ).select(F.lit(0).alias("_row"), F.col("total_sales_sum").isNotNull().alias("_revenue"))
    # One global aggregate over both inputs: always exactly one row.
    checked = rows.unionByName(grand).agg(
        F.coalesce(F.sum("_row"), F.lit(0)).cast("long").alias("cube_rows"),
        F.coalesce(F.max("_revenue"), F.lit(False)).alias("has_revenue"),
    )
    return checked.select("cube_rows", (F.col("cube_rows") > 0).alias("loaded"), "has_revenue")


def ordered_cube(spark: SparkSession, tables: str) -> DataFrame:
    """The historical cube numbered by product, day and street, totals first."""
    cube = single_run(spark, tables).cube_reference.select(*CUBE_COLUMNS)
    return numbering.number_rows(cube, ["product_id", "time_id", "location_id"], name="position")


# Hierarchy members and slices ------------------------------------------------


def _one_request(spark: SparkSession, grain, node) -> DataFrame:
    return spark.createDataFrame([(0, 0, grain, node)], f"{BATCH} long, request_id long, grain int, node string")


def time_members(spark: SparkSession, tables: str, grain: int | None = 0, node: str | None = None) -> DataFrame:
    """Calendar nodes at `grain` under `node`; by default the days of the first year with sales."""
    run = single_run(spark, tables)
    if node is None:
        node = run.time_dim.where(F.col("level") == 4).agg(F.min("node_id")).first()[0]
    req = _one_request(spark, grain, node)
    return slicing.time_members(req, run.time_dim, run.time_closure).select(*NODE_COLUMNS)


def location_members(spark: SparkSession, tables: str, grain: int | None = 1, node: str | None = None) -> DataFrame:
    """Place nodes at `grain` under `node`; by default the cities of the first state."""
    run = single_run(spark, tables)
    if node is None:
        node = run.location_dim.where(F.col("level") == 3).agg(F.min("node_id")).first()[0]
    req = _one_request(spark, grain, node)
    return slicing.location_members(req, run.location_dim, run.location_closure).select(*NODE_COLUMNS)


def _slice_requests(run: BatchRun, requests: DataFrame) -> DataFrame:
    return slicing.slice_cells(
        requests,
        run.cube_reference,
        run.distinct_sales,
        run.time_dim,
        run.time_closure,
        run.location_dim,
        run.location_closure,
    )


def slice_sales(spark: SparkSession, tables: str, time_node: str | None = None, location_node: str | None = None,
                use_default: bool = True) -> DataFrame:
    """Cube cells inside a time node and/or a location node; by default the first year with sales."""
    run = single_run(spark, tables)
    if use_default and time_node is None and location_node is None:
        time_node = run.time_dim.where(F.col("level") == 4).agg(F.min("node_id")).first()[0]
    req = spark.createDataFrame(
        [(0, 0, time_node, location_node, None)],
        f"{BATCH} long, request_id long, time_node string, location_node string, want_product string",
    )
    return _slice_requests(run, req).select(*CUBE_COLUMNS)


def answer_slice_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored slice request answered against the sales of all order lines."""
    run = single_run(spark, tables)
    requests = read_table(spark, tables, "slice_requests").where(F.col("kind") == "slice").select(
        F.lit(0).cast("long").alias(BATCH), "request_id", "time_node", "location_node", F.col("product_id").alias("want_product")
    )
    return _slice_requests(run, requests).select("request_id", *CUBE_COLUMNS)


def answer_member_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored member request answered from the built dimensions."""
    run = single_run(spark, tables)
    requests = read_table(spark, tables, "slice_requests").select(
        F.lit(0).cast("long").alias(BATCH), "request_id", "kind", "grain", "time_node", "location_node"
    )
    t = requests.where(F.col("kind") == "time_members").select(BATCH, "request_id", "grain", F.col("time_node").alias("node"))
    l_ = requests.where(F.col("kind") == "location_members").select(
        BATCH, "request_id", "grain", F.col("location_node").alias("node")
    )
    out = slicing.time_members(t, run.time_dim, run.time_closure).unionByName(
        slicing.location_members(l_, run.location_dim, run.location_closure)
    )
    return out.select("request_id", *NODE_COLUMNS)


# Analyses --------------------------------------------------------------------


def revenue_by_month_and_state(spark: SparkSession, tables: str) -> DataFrame:
    """Sales rolled up to month and state."""
    return analytics.revenue_by_month_and_state(single_run(spark, tables).fact).select(
        "month_id", "state_id", "lines", "quantity", "revenue"
    )


def top_products_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """The five products with the highest revenue per month."""
    return analytics.top_products_per_month(single_run(spark, tables).fact).select(
        "month_id", "rank", "product_id", "revenue"
    )


def drill_down_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Each place node's children with their revenue and share."""
    run = single_run(spark, tables)
    return analytics.drill_down_locations(run.fact, run.location_dim, run.location_closure).select(
        "parent_id", "child_id", "child_label", "revenue", "share"
    )


def price_mismatch_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per product, lines valued at another price than their own."""
    return analytics.price_mismatch_lines(single_run(spark, tables).fact).select(
        "product_id", "mismatched_lines", "difference"
    )


def revenue_inflation(spark: SparkSession, tables: str) -> DataFrame:
    """How much the historical fact overstates revenue per product."""
    run = single_run(spark, tables)
    return analytics.revenue_inflation(run.product_dim, run.fact_reference, run.fact).select(
        "product_id", "versions", "reference_total", "corrected_total", "ratio"
    )


def rekeyed_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Orders that lost their id in cleansing and the ids their lines received."""
    return analytics.rekeyed_orders(single_run(spark, tables).cleansed.rekeyed).select(
        "old_order_id", "lines", "first_new_id", "last_new_id", "products"
    )


def order_line_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Orders by number of lines."""
    run = single_run(spark, tables)
    return analytics.order_line_counts(run.cleaned, run.cleansed.rekeyed).select("lines_per_order", "orders", "lines")


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """How often two products are bought in one order, by the order ids customers had."""
    pairs = analytics.products_bought_together(single_run(spark, tables).cleaned)
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b")


def double_entered_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases entered more than once with different quantities or prices, and the money at stake."""
    found = analytics.double_entered_purchases(single_run(spark, tables).cleaned)
    return found.select(
        "order_id", "product", "order_date", "purchase_address", "lines", "total_value", "lowest_value", "highest_value"
    )


def price_periods(spark: SparkSession, tables: str) -> DataFrame:
    """The periods in which each product sold at one price, and how daily sales changed with it."""
    return demand.price_periods(single_run(spark, tables).cleaned).drop(BATCH)


def repair_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Each purchase address with the well-written address it means."""
    return addresses.repair_addresses(single_run(spark, tables).cleaned)


def approx_distinct_addresses_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and estimated distinct purchase addresses per month."""
    return analytics.approx_distinct_addresses_by_month(single_run(spark, tables).cleaned).select(
        "month", "lines", "distinct_addresses"
    )


def approx_line_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile line value per state."""
    return analytics.approx_line_value_quantiles(single_run(spark, tables).fact).select(
        "state_id", "lines", "p50", "p90", "p99"
    )


def capitalize_names(spark: SparkSession, tables: str) -> DataFrame:
    """How requested product names are trimmed and capitalized before they are stored."""
    names = read_table(spark, tables, "catalog_requests").where(F.col("product_name").isNotNull()).select(
        "product_name"
    ).distinct()
    trimmed = trim_spaces(F.col("product_name"))
    return names.select("product_name", trimmed.alias("trimmed"), capitalize_words(trimmed).alias("capitalized"))


# Catalog maintenance ---------------------------------------------------------


def _write_rejected(spark: SparkSession, rejected: DataFrame, job: str) -> None:
    from ledgerline.sources.outputs import output_folder

    rejected.write.mode("overwrite").parquet(output_folder(spark, job) + "/rejected")


def _catalog(spark: SparkSession, tables: str, actions: tuple[str, ...], job: str) -> DataFrame:
    from ledgerline.operators.catalog import apply_catalog_requests as apply

    dim = single_run(spark, tables).product_dim
    requests = read_table(spark, tables, "catalog_requests")
    final, rejected = apply(dim, requests, actions)
    _write_rejected(spark, rejected, job)
    return final.select(*PRODUCT_COLUMNS)


def apply_catalog_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The product dimension after every by-name price change and new-product request."""
    return _catalog(spark, tables, ("change_price", "add_product"), "apply_catalog_requests")


def change_prices(spark: SparkSession, tables: str) -> DataFrame:
    """The product dimension after the by-name price change requests only."""
    return _catalog(spark, tables, ("change_price",), "change_prices")


def add_products(spark: SparkSession, tables: str) -> DataFrame:
    """The product dimension after the new-product requests only."""
    return _catalog(spark, tables, ("add_product",), "add_products")


def edit_version_prices(spark: SparkSession, tables: str) -> DataFrame:
    """The product dimension after the direct price edits by version key."""
    from ledgerline.operators.catalog import edit_version_prices as edit

    dim = single_run(spark, tables).product_dim
    final, rejected = edit(dim, read_table(spark, tables, "version_edits"))
    _write_rejected(spark, rejected, "edit_version_prices")
    return final.select(*PRODUCT_COLUMNS)
