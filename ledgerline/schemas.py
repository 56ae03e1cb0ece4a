"""Declared schemas of the warehouse tables. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The six CSV fields of an order line, in file order, landed as text.
TEXT_FIELDS = ["order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address"]

# What each field holds on a header line (compared lower-cased).
HEADER_LABELS = {
    "order_id": "order id",
    "product": "product name",
    "quantity_ordered": "quantity ordered",
    "price_each": "price each",
    "order_date": "order date",
    "purchase_address": "purchase address",
}

RAW_LINE = T.StructType([T.StructField(c, T.StringType()) for c in TEXT_FIELDS])

PRODUCT_DIMENSION = T.StructType(
    [
        T.StructField("product_key", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price_each", T.DecimalType(10, 2)),
        T.StructField("last_update_date", T.TimestampNTZType()),
        T.StructField("active_status", T.StringType()),
        T.StructField("action_flag", T.StringType()),
    ]
)

PRODUCT_COLUMNS = [f.name for f in PRODUCT_DIMENSION.fields]
NODE_COLUMNS = ["node_id", "node_label", "level", "parent_id"]
FACT_COLUMNS = ["order_id", "product_id", "location_id", "time_id", "quantity_ordered", "total_sales"]
CUBE_COLUMNS = ["product_id", "time_id", "location_id", "total_sales_sum"]

# Batch key and input position of a landing row. A batch is one upload call;
# the position orders its rows by file, then line.
BATCH = "load_id"
ROW = "batch_row"
