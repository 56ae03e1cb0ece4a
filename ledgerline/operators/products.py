"""The type-2 versioned product dimension and its validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.keys import PRODUCT_ID_PREFIX, VERSION_KEY_PREFIX, format_key, key_number
from ledgerline.operators.numbering import number_rows
from ledgerline.schemas import BATCH


def price_points(cleaned: DataFrame) -> DataFrame:
    """When each product (exact text) was first sold at each price: (load_id, product, price_each, first_seen)."""
    return cleaned.groupBy(BATCH, "product", "price_each").agg(F.min("order_date").alias("first_seen"))


def build_product_dimension(points: DataFrame) -> DataFrame:
    """One version per (product, price), numbered in (product, first_seen, price) binary order.

    product_key 'PK_0001'.. numbers versions, product_id 'PID_0001'.. numbers
    distinct products. A product's first version is 'I', later ones 'U'; only
    its last version is active ('Y'). Case variants are separate products.
    """
    keyed = number_rows(points, ["product", "first_seen", "price_each"], [BATCH], name="_version_no")
    products = number_rows(points.select(BATCH, "product").distinct(), ["product"], [BATCH], name="_product_no")
    w = Window.partitionBy(BATCH, "product")
    joined = keyed.join(products, [BATCH, "product"], "inner")
    joined = joined.withColumn("_first", F.min("_version_no").over(w)).withColumn("_last", F.max("_version_no").over(w))
    return joined.select(
        BATCH,
        format_key(VERSION_KEY_PREFIX, F.col("_version_no")).alias("product_key"),
        format_key(PRODUCT_ID_PREFIX, F.col("_product_no")).alias("product_id"),
        F.col("product").alias("product_name"),
        "price_each",
        F.col("first_seen").alias("last_update_date"),
        F.when(F.col("_version_no") == F.col("_last"), F.lit("Y")).otherwise(F.lit("N")).alias("active_status"),
        F.when(F.col("_version_no") == F.col("_first"), F.lit("I")).otherwise(F.lit("U")).alias("action_flag"),
    )


def price_history(dim: DataFrame) -> DataFrame:
    """Each version with valid_from and valid_to.

    valid_to is the next version's valid_from, versions of a product_id ordered
    by last_update_date, then by the number of their key; NULL for the last. A sale at time x
    takes the version with valid_from <= x < valid_to.
    """
    w = Window.partitionBy(BATCH, "product_id").orderBy("last_update_date", key_number(F.col("product_key"), VERSION_KEY_PREFIX))
    return dim.select(
        *[c for c in dim.columns],
        F.col("last_update_date").alias("valid_from"),
        F.lead("last_update_date").over(w).alias("valid_to"),
        F.count(F.lit(1)).over(Window.partitionBy(BATCH, "product_id")).alias("versions"),
    )


def price_intervals(dim: DataFrame) -> DataFrame:
    """Validity intervals per product_id, plus one priceless interval before the first version.

    Columns: load_id, product_id, product_name, price_each, valid_from, valid_to,
    versions. A NULL valid_from is open to the past, a NULL valid_to to the
    future, so every time falls in exactly one interval of its product_id.
    """
    history = price_history(dim)
    first = history.groupBy(BATCH, "product_id").agg(
        F.min("valid_from").alias("valid_to"),
        F.first("versions").alias("versions"),
        F.min("product_name").alias("product_name"),
    )
    before = first.select(
        BATCH,
        "product_id",
        "product_name",
        F.lit(None).cast("decimal(10,2)").alias("price_each"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        "valid_to",
        "versions",
    )
    cols = [BATCH, "product_id", "product_name", "price_each", "valid_from", "valid_to", "versions"]
    return history.select(*cols).unionByName(before)


def in_interval(ts, intervals: DataFrame):
    """Join condition: ts lies in the interval [valid_from, valid_to)."""
    start, end = F.col("valid_from"), F.col("valid_to")
    return (start.isNull() | (start <= ts)) & (end.isNull() | (ts < end))


def next_keys(dim: DataFrame) -> DataFrame:
    """Next free version key and product id: one more than the highest number in use."""
    return dim.agg(
        format_key(
            VERSION_KEY_PREFIX,
            F.coalesce(F.max(key_number(F.col("product_key"), VERSION_KEY_PREFIX)), F.lit(0)) + 1,
        ).alias("next_product_key"),
        format_key(
            PRODUCT_ID_PREFIX,
            F.coalesce(F.max(key_number(F.col("product_id"), PRODUCT_ID_PREFIX)), F.lit(0)) + 1,
        ).alias("next_product_id"),
    )

