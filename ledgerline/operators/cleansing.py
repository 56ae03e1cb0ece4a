"""Repairing, deduplicating, re-keying and typing the routed lines of a batch.

The steps run in this order on the lines routed 'repair':

1. prices written without cents, or with one decimal, get two decimals;
2. of each group of lines equal on all six texts, the earliest copy is kept
   for the cleaned table and the second goes to quarantine; later copies are
   dropped;
3. of the remaining lines, those whose id text is now unique are accepted;
4. every other line gets a new id above the largest id already cleaned, in
   input order.

Clean-route lines and accepted repair lines are then typed; a line whose
fields do not type is quarantined as 'uncastable'.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_order_date
from ledgerline.functions.numbers import cast_int, cast_price, standardize_price
from ledgerline.functions.text import trim_spaces
from ledgerline.operators.numbering import number_rows
from ledgerline.schemas import BATCH, ROW, TEXT_FIELDS

GROUP_KEY = [BATCH, *TEXT_FIELDS]


def repair_rows(routed: DataFrame) -> DataFrame:
    """Lines routed 'repair', with price_each standardized (original kept as raw_price)."""
    return (
        routed.where(F.col("route") == "repair")
        .withColumn("raw_price", F.col("price_each"))
        .withColumn("price_each", standardize_price(F.col("price_each")))
    )


def count_copies(routed: DataFrame) -> DataFrame:
    """Add to repair lines `copies`, `copy_no` and `alone`; they are NULL for other lines.

    `copies` is the size of the line's group of lines equal on all six texts,
    `copy_no` its place in that group, and `alone` whether, with all groups of two
    or more taken out, no other repair line has its id text. Equal lines have equal
    ids, so lines dealt out by their id do not move for this.
    """
    repair = F.col("route") == "repair"
    texts = routed.withColumn("_price", standardize_price(F.col("price_each")))
    group = Window.partitionBy(*["_price" if c == "price_each" else c for c in GROUP_KEY], "route")
    numbered = texts.withColumn("copy_no", F.when(repair, F.row_number().over(group.orderBy(ROW))))
    sized = numbered.withColumn("copies", F.when(repair, F.count(F.lit(1)).over(group)))
    left = F.count(F.when(F.col("copies") == 1, F.lit(1))).over(Window.partitionBy(BATCH, "order_id"))
    return sized.withColumn("alone", F.when(repair, (F.col("copies") == 1) & (left == 1))).drop("_price")


def keep_one_duplicate(sized: DataFrame) -> DataFrame:
    """The earliest line of every duplicate group (two or more copies), with `copies`."""
    return sized.where((F.col("copies") >= 2) & (F.col("copy_no") == 1))


def quarantine_duplicates(sized: DataFrame) -> DataFrame:
    """The second-earliest line of every duplicate group; later copies vanish."""
    return sized.where(F.col("copy_no") == 2)


def drop_duplicate_groups(sized: DataFrame) -> DataFrame:
    """Repair lines that belong to no duplicate group: the working set still to settle."""
    return sized.where(F.col("copies") == 1)


def split_unique_orders(working: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(unique, colliding): working lines whose id text is now unique in the batch, and the rest."""
    return working.where("alone"), working.where("NOT alone")


def accepted_lines(routed: DataFrame) -> DataFrame:
    """Lines accepted under their own id: clean ones, one of each duplicate group, and repair lines alone with their id.

    Adds `source` ('clean', 'kept' or 'unique'); repair lines carry their standardized price.
    """
    first = (F.col("copies") >= 2) & (F.col("copy_no") == 1)
    source = F.when(F.col("route") == "clean", F.lit("clean")).when(first, F.lit("kept")).when(F.col("alone"), F.lit("unique"))
    price = F.when(F.col("route") == "repair", standardize_price(F.col("price_each"))).otherwise(F.col("price_each"))
    return routed.withColumn("source", source).where(F.col("source").isNotNull()).withColumn("price_each", price)


def largest_clean_id(accepted: DataFrame) -> DataFrame:
    """Per batch, the largest typed order id among the accepted lines (0 when none types)."""
    return accepted.groupBy(BATCH).agg(F.coalesce(F.max(cast_int(F.col("order_id"))), F.lit(0)).cast("long").alias("max_id"))


def rekey_orders(colliding: DataFrame, max_ids: DataFrame) -> DataFrame:
    """Give every colliding line id max_id + n, n numbering them 1.. in input order per batch.

    Adds old_order_id and new_order_id; the sum is formed in 64 bits.
    """
    numbered = number_rows(colliding, [ROW], [BATCH], name="_n", few_groups=True)
    joined = numbered.join(F.broadcast(max_ids), BATCH, "left")
    new_id = (F.coalesce(F.col("max_id"), F.lit(0)) + F.col("_n")).try_cast("int")
    return joined.withColumn("old_order_id", F.col("order_id")).withColumn("new_order_id", new_id).drop("_n", "max_id")


def type_lines(df: DataFrame) -> DataFrame:
    """Typed fields of accepted lines: cast_order_id, cast_quantity, cast_price, cast_order_ts, castable."""
    typed = df.select(
        "*",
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


CANDIDATE_COLUMNS = [BATCH, ROW, "line_id", *TEXT_FIELDS, "rekeyed", "old_order_id", "source"]


class Cleansed:
    """The repair steps over routed lines with counted copies, of one or many batches."""

    def __init__(self, routed: DataFrame):
        self.accepted = accepted_lines(routed)
        self.repair = repair_rows(routed)
        # The two earliest lines of every group.
        self.sized = self.repair.where("copy_no <= 2")
        self.kept = keep_one_duplicate(self.sized)
        self.second_copies = quarantine_duplicates(self.sized)
        self.working = drop_duplicate_groups(self.sized)
        self.unique, self.colliding = split_unique_orders(self.working)

    @cached_property
    def rekeyed(self) -> DataFrame:
        return rekey_orders(self.colliding, largest_clean_id(self.accepted))

    @cached_property
    def candidates(self) -> DataFrame:
        """Every line that would enter cleaned, typed."""
        own = self.accepted.withColumns({"rekeyed": F.lit(False), "old_order_id": F.lit(None).cast("string")})
        new = self.rekeyed.withColumns({"rekeyed": F.lit(True), "source": F.lit("rekeyed"), "order_id": F.col("new_order_id").cast("string")})
        return type_lines(own.select(*CANDIDATE_COLUMNS).unionByName(new.select(*CANDIDATE_COLUMNS)))


def cleaned_lines(candidates: DataFrame) -> DataFrame:
    """The cleaned table: typed accepted lines, product and address trimmed of outer spaces."""
    return candidates.where(F.col("castable")).select(
        BATCH,
        ROW,
        "line_id",
        F.col("cast_order_id").alias("order_id"),
        trim_spaces(F.col("product")).alias("product"),
        F.col("cast_quantity").alias("quantity_ordered"),
        F.col("cast_price").alias("price_each"),
        F.col("cast_order_ts").alias("order_date"),
        trim_spaces(F.col("purchase_address")).alias("purchase_address"),
        "rekeyed",
        "old_order_id",
    )


QUARANTINE_COLUMNS = [BATCH, ROW, "line_id", "reason", *TEXT_FIELDS]


def quarantine_lines(routed: DataFrame, cleansed: Cleansed, candidates: DataFrame | None = None) -> DataFrame:
    """Every rejected line with its reason: incomplete, header, duplicate or uncastable.

    Repair lines carry their standardized price. Shadowed lines and third or
    later duplicate copies are not listed.
    """
    invalid = routed.where(F.col("route") == "invalid").withColumn(
        "reason", F.when(F.col("incomplete"), F.lit("incomplete")).otherwise(F.lit("header"))
    )
    dup = cleansed.second_copies.withColumn("reason", F.lit("duplicate"))
    uncastable = (candidates if candidates is not None else cleansed.candidates).where(~F.col("castable")).withColumn("reason", F.lit("uncastable"))
    # A re-keyed line's own id text is the one it landed with.
    uncastable = uncastable.withColumn(
        "order_id", F.when(F.col("rekeyed"), F.col("old_order_id")).otherwise(F.col("order_id"))
    )
    return (
        invalid.select(*QUARANTINE_COLUMNS)
        .unionByName(dup.select(*QUARANTINE_COLUMNS))
        .unionByName(uncastable.select(*QUARANTINE_COLUMNS))
    )
